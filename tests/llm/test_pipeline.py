"""Tests that each pipeline stage removes exactly the content injected for it. All texts are synthetic."""

import pytest

import corpus_pipeline
from panelcast.runtime import materialize
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_df,
    sorted_rows,
    random_words,
    random_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = random_text("question", 20)
FOOTER = f"{random_text('upper', 8)}\n{random_text('lower', 8)}"
CLEAN_DOCS = {
    doc_id: "\n".join(
        random_text(f"{doc_id}/{line}", 40) for line in range(1 + doc_id % 4)
    )
    for doc_id in range(60)
}
LOW_QUALITY_DOCS = {
    doc_id: "### ".join(random_words(doc_id, 80)).upper() for doc_id in range(60, 90)
}
INJECTED_DOCS = {
    100: f"{random_text(100, 90)}\n{FOOTER}",
    101: f"{random_text(101, 90)}\n{FOOTER}",
    102: CLEAN_DOCS[3],
    103: f"{CLEAN_DOCS[4]} more",
    104: f"{random_text(104, 60)} {QUESTION}",
    105: None,
    106: "",
    107: f"{CLEAN_DOCS[7]} more",
}


def create_documents_df(spark, texts):
    rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in texts
    ]
    return with_clashing_columns(
        create_df(spark, rows, SCHEMA),
        "score",
        "removed_lines",
        "component_id",
        "contaminated",
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in (*CLEAN_DOCS, *LOW_QUALITY_DOCS)
    ]
    create_documents_df(
        spark, (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ).write.parquet(f"{path}/documents.parquet")
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    create_df(spark, [(0, QUESTION)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder, monkeypatch):
    stage_outputs = []

    def materialize_and_record(df, name):
        stage_outputs.append(materialize(df, name))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_record)
    assert corpus_pipeline.run(spark, folder) is stage_outputs[-1]
    remaining_ids = {*CLEAN_DOCS, *LOW_QUALITY_DOCS, *INJECTED_DOCS}
    for output_df, removed_ids in zip(
        stage_outputs,
        [{*LOW_QUALITY_DOCS, 105, 106}, {102, 107}, {103}, {104}, set()],
        strict=True,
    ):
        remaining_ids -= removed_ids
        assert {row.doc_id for row in output_df.collect()} == remaining_ids
    assert all(
        output_df.dtypes == create_documents_df(spark, []).dtypes
        for output_df in stage_outputs[:-1]
    )
    first, second = stage_outputs[-2].where("doc_id >= 100").sort("doc_id").collect()
    assert (first.text, second.text, second.n_chars) == (
        INJECTED_DOCS[100],
        random_text(101, 90),
        len(random_text(101, 90)),
    )
    assert_extra_columns_preserved(second)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    clean_rows = [
        (1, CLEAN_DOCS[1]),
        (1, CLEAN_DOCS[1]),
        (2, CLEAN_DOCS[2]),
        (None, CLEAN_DOCS[3]),
        (4, random_text(4, 30_000)),
    ]
    blank_rows = [(5, None), (6, ""), (None, None)]
    actual_df = stage(
        spark, create_documents_df(spark, clean_rows + blank_rows), folder
    )
    if name == "packing":
        packed_ids = actual_df.where("start = 0").select("doc_id").collect()
        assert sorted_rows(packed_ids) == sorted_rows(
            row[:1] for row in clean_rows + blank_rows
        )
    else:
        expected = (
            clean_rows if name == "quality_classifier" else clean_rows + blank_rows
        )
        assert sorted_rows(actual_df.collect()) == sorted_rows(
            create_documents_df(spark, expected).collect()
        )
    assert stage(spark, create_documents_df(spark, []), folder).collect() == []
