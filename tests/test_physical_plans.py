"""Tests for physical plan and session properties whose regressions would otherwise show up only on a cluster."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from panelcast import runtime
from panelcast.features import STANDARD_FEATURES
from panelcast.operators.feature_table import build_features
from panelcast.operators.forecast_start import summarize_history
from panelcast.operators.ingest import parse_history, parse_and_store_history
from panelcast.operators.reshape import wide_to_panel
from panelcast.operators.scoring import score
from panelcast.operators.splits import holdout_split, is_usable, usable_rows, with_label
from panelcast.queries.dataset import Dataset
from panelcast.queries.inputs import calendar_gaps
from panelcast.sources.uploads import read_uploads
from tests import awkward
from tests.support import settings
from tests.worked_example import MODEL


@pytest.fixture
def data(spark, awkward_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield Dataset(spark, str(awkward_tables.folder))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_features_holdout_and_linear_scores_share_one_shuffle_and_sort(data, plan_of):
    plan = plan_of(score(holdout_split(data.history()), MODEL))
    assert (plan.count("Exchange "), plan.count("- Sort ")) == (1, 1)
    assert "Python" not in plan


def test_extra_pass_for_skewed_series_pushes_down_location_filter(
    data, plan_of, tiny_pieces
):
    plan = plan_of(build_features(data.history()))
    assert (
        plan.count(f"EqualTo(location,{awkward.SKEWED_LOCATION})")
        == plan.count("FileScan") - 1
        > 0
    )
    assert "NestedLoop" not in plan and "SinglePartition" not in plan


def test_holdout_split_computes_skewed_series_once(data, plan_of, tiny_pieces):
    scans = [
        line
        for line in plan_of(holdout_split(data.history())).splitlines()
        if "FileScan" in line
    ]
    assert len(scans) == 3 and sum("case_history" in line for line in scans) == 1


def test_panel_is_scanned_once_for_skewed_series(
    data, plan_of, tiny_pieces, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    holdout_split(data.history())
    assert (
        sum(
            "FileScan" in line and "case_history" in line
            for line in "".join(plans).splitlines()
        )
        == 1
    )


def test_usable_rows_skips_join_for_unsplit_series(data, plan_of, tiny_pieces):
    actual_df = usable_rows(data.history())
    plan = plan_of(actual_df)
    assert plan.count("case_history") == 1 and plan.index("case_history") < plan.index(
        "Join"
    )
    expected_df = with_label(
        build_features(data.history()).where(is_usable(STANDARD_FEATURES.names))
    )
    assert dict(actual_df.dtypes) == dict(expected_df.dtypes)
    for actual_row, expected_row in zip(
        sorted(actual_df.collect()),
        sorted(expected_df.select(actual_df.columns).collect()),
        strict=True,
    ):
        expected_values = (
            (
                pytest.approx(value, rel=1e-9, nan_ok=True)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
        assert list(actual_row) == list(expected_values)


def test_queries_leave_session_config_unchanged(spark, awkward_tables):
    session = spark.newSession()
    for name in runtime.PREFERRED_SETTINGS:
        session.conf.unset(name)
    original_conf = session.conf.getAll
    calendar_gaps(session, str(awkward_tables.folder))
    assert session.conf.getAll == original_conf


def test_skewed_series_is_split_even_if_already_partitioned_by_location(
    data, plan_of, tiny_pieces
):
    plan = plan_of(build_features(data.history().repartition("location")))
    assert "_block" in next(line for line in plan.splitlines() if "Exchange " in line)


def test_history_is_partially_aggregated_before_shuffle(data, plan_of):
    lines = plan_of(summarize_history(data.history())).splitlines()
    shuffle_inputs = [
        lines[i + 1] for i, line in enumerate(lines) if "Exchange " in line
    ]
    assert len(shuffle_inputs) == 2 and all(
        "partial" in line.lower() for line in shuffle_inputs
    )


def test_materialized_history_is_not_reparsed(data, plan_of):
    raw_df = data.table("case_history").selectExpr("*", "1 AS kept", "2 AS `a.b c`")
    for stored_df, lazy_df in zip(
        parse_and_store_history(raw_df), parse_history(raw_df), strict=True
    ):
        assert (
            "case_history" not in plan_of(stored_df)
            and stored_df.dtypes == lazy_df.dtypes
        )
        assert (
            sorted(stored_df.collect(), key=repr)
            == sorted(lazy_df.collect(), key=repr)
            != []
        )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data, plan_of):
    assert "ReadSchema: struct<time_period:string,location:string>" in plan_of(
        calendar_gaps(spark, data.folder)
    )
    conversion_plan = plan_of(wide_to_panel(data.table("wide_export")))
    assert (
        "In(dataname" in conversion_plan
        and "datadescription" not in conversion_plan
        and conversion_plan.count("Exchange ") == 1
    )


def test_uploads_are_parsed_without_shuffle_or_python_udfs(data, plan_of):
    plan = plan_of(read_uploads(data.table("panel_files")).kept)
    assert "Exchange" not in plan and "Python" not in plan


def test_materialize_truncates_lineage_using_checkpoint_dir(spark):
    files = runtime.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_features_are_stored_without_dictionary_encoding(data):
    footers = [
        pq.read_metadata(path.removeprefix("file://"))
        for path in data.labelled("rainfall").inputFiles()
    ]
    assert {
        footer.row_group(0).column(0).has_dictionary_page
        for footer in footers
        if footer.num_rows
    } == {False}


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
