"""End-to-end tests for the three main jobs, from CSV input to CSV output."""

import json

import numpy as np
import pytest

from panelcast.__main__ import main
from panelcast.features import STANDARD_FEATURES, Feature, UndefinedFeatureError
from panelcast.models.families import FAMILIES
from panelcast.models.fitting import build_model
from panelcast.models.predictors import Linear
from panelcast.operators.forecast_start import ForecastStart
from panelcast.operators.ingest import apply_adapters
from panelcast.operators.quality import validate_history
from panelcast.operators.reshape import INDICATORS
from panelcast.plans.ingestion import convert, export_panel
from panelcast.plans.per_file import forecast_requests, read_request
from panelcast.plans.prediction import predict
from panelcast.schema import ORIGIN, EXTRA_FIELDS_FLAG, PANEL_COLUMNS
from panelcast.sources.model_store import save_model
from panelcast.sources.readers import read_csv, read_rows
from panelcast.sources.sinks import write_csv
from tests.support import panel, read_csv_folder, series, settings, write_csv_file
from tests.worked_example import EXPECTED_FORECASTS, FUTURE, HISTORY, MODEL

LABELS = {measure: label for label, measure in INDICATORS.items()}
FUTURE_COLUMNS = [
    "time_period",
    "rainfall",
    "mean_temperature",
    "location",
    "population",
]


def read_json_folder(path):
    return [
        json.loads(line)
        for part in sorted(path.glob("part-*.json"))
        for line in part.read_text().splitlines()
    ]


def fail_on_rerun(*args):
    raise AssertionError("a finished stage ran again")


@pytest.fixture
def history_csv(tmp_path):
    indexed_rows = ({"": i, **row} for i, row in enumerate(HISTORY))
    return write_csv_file(
        tmp_path / "history.csv", indexed_rows, ["", *PANEL_COLUMNS[::-1]]
    )


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("saved") / "model")
    save_model(spark, MODEL, path)
    return path


def test_convert(spark, tmp_path):
    columns = [
        "organisationunitid",
        "organisationunitname",
        "dataname",
        "January 2022",
        "February 2022",
        "Total",
    ]
    rows = [
        ["u1", "A", LABELS["disease_cases"], "", 7, 7],
        ["u2\nrenamed", "A", LABELS["disease_cases"], 3, 9, 12],
        ["u1", "A", LABELS["rainfall"], 1.5, "", 1.5],
        ["u1", "A", "other", 4, 4, 8],
        ["u3", "B", LABELS["rainfall"], "", 2.5, 2.5],
        ["u4", "", LABELS["disease_cases"], 8, 8, 16],
    ]
    export_csv = write_csv_file(
        tmp_path / "export.csv", (dict(zip(columns, row)) for row in rows), columns
    )
    main(["convert", export_csv, str(tmp_path / "new" / "panel.csv")])
    output_pdf = read_csv_folder(tmp_path / "new" / "panel.csv")
    assert list(output_pdf.columns) == list(PANEL_COLUMNS)
    assert output_pdf.fillna(-1).to_numpy().tolist() == [
        ["2022-01", "A", 1.5, -1, -1, 3],
        ["2022-02", "A", -1, -1, -1, 7],
        ["2022-02", "B", 2.5, -1, -1, -1],
    ]
    with open(export_csv, "a", encoding="utf-8", newline="") as file:
        file.write(f"u5,C,{LABELS['rainfall']},1,5,2,3.5\r\n")
    with pytest.raises(Exception, match="row 7 has more fields"):
        convert(spark, export_csv, str(tmp_path / "shifted"))
    with pytest.raises(ValueError, match="only metadata"):
        convert(
            spark,
            write_csv_file(tmp_path / "bare.csv", [], columns[:3]),
            str(tmp_path / "nothing"),
        )


def test_code_defined_feature_must_be_passed_to_predict(spark, history_csv, tmp_path):
    class Doubled(Feature):
        def value(self, row, fn):
            return 2 * row["rainfall"]

    features = STANDARD_FEATURES.plus(Doubled("doubled"))
    save_model(
        spark,
        build_model("coded", Linear(0.0, (0.01,)), ["doubled"], [0.0], features),
        str(tmp_path / "model"),
    )
    paths = (
        str(tmp_path / "model"),
        history_csv,
        write_csv_file(tmp_path / "future.csv", FUTURE[:1], FUTURE_COLUMNS),
    )
    with pytest.raises(UndefinedFeatureError, match="'doubled'"):
        predict(spark, *paths, str(tmp_path / "out"))
    assert (
        predict(spark, *paths, str(tmp_path / "out"), features=features).first().doubled
        == 2 * FUTURE[0]["rainfall"]
    )


def test_predict_preserves_extra_columns_and_quarantines_invalid_rows(
    spark, model_path, history_csv, tmp_path
):
    extras = {
        "step": "mine",
        "cases_growth": "also mine",
        "note, v1.0": 'say "so"\nplease',
    }
    rows = [row | extras | {"disease_cases": 999} for row in FUTURE[::-1]] + [
        FUTURE[0] | {"time_period": "soon"}
    ]
    columns = [*FUTURE_COLUMNS[:4], *extras]
    future_csv = write_csv_file(
        tmp_path / "future.csv", rows, [*columns, "disease_cases"]
    )
    with open(future_csv, "a", encoding="utf-8", newline="") as file:
        file.write("2023-07,1,2,Upper, loc1,x,y,z,0\r\n")
    predict(spark, model_path, history_csv, future_csv, str(tmp_path / "forecasts.csv"))

    forecasts = read_csv_folder(tmp_path / "forecasts.csv")
    appended_columns = [
        name for name in STANDARD_FEATURES.derived if name != "cases_growth"
    ]
    assert list(forecasts.columns) == [
        *columns,
        "population",
        "sample_0",
        *appended_columns,
    ]
    assert list(forecasts.sample_0) == pytest.approx(EXPECTED_FORECASTS, abs=1e-6)
    assert forecasts[[*extras, "population"]].drop_duplicates().to_numpy().tolist() == [
        [*extras.values(), 50_000]
    ]
    shap_pdf = read_csv_folder(tmp_path / "shap_values.csv")
    feature_columns = [
        prefix + name
        for prefix in ("shap__", "value__")
        for name in STANDARD_FEATURES.names
    ]
    assert list(shap_pdf.columns) == [
        "location",
        "time_period",
        "expected_value",
        *feature_columns,
    ]
    assert shap_pdf.value__cases_growth[0] == pytest.approx(0.873786, abs=1e-6)
    rejected_df = spark.read.parquet(
        str(tmp_path / "forecasts.csv.quarantine" / "future")
    )
    assert sorted(rejected_df.select("row_id", "reject_reason").collect()) == [
        (7, "bad_period"),
        (8, "too_many_fields"),
    ]


def test_empty_future_writes_full_schema_and_no_shap_values(
    spark, model_path, tmp_path
):
    history_csv = write_csv_file(
        tmp_path / "history.csv", HISTORY, ["location", "time_period"]
    )
    future_csv = write_csv_file(tmp_path / "future.csv", [], FUTURE_COLUMNS)
    forecasts_df = predict(
        spark, model_path, history_csv, future_csv, str(tmp_path / "forecasts.csv")
    )
    assert forecasts_df.isEmpty() and not (tmp_path / "shap_values.csv").exists()
    assert list(read_csv_folder(tmp_path / "forecasts.csv")) == [
        *FUTURE_COLUMNS,
        "sample_0",
        *STANDARD_FEATURES.derived,
    ]


def test_bare_estimator_does_not_require_history(spark, sample_tables, tmp_path):
    panel(spark, FUTURE).drop("row_id").createOrReplaceTempView("asked")
    models_path = sample_tables.path("saved_models")
    output_path = str(tmp_path / "forecasts.csv")
    predict(spark, models_path, None, "table:asked", output_path, model_name="bare")
    shap_pdf = read_csv_folder(tmp_path / "shap_values.csv")
    total = shap_pdf.expected_value + shap_pdf.filter(like="shap__").sum(axis=1)
    assert shap_pdf.shape == (6, 9) and list(total) == pytest.approx(
        list(read_csv_folder(output_path).sample_0)
    )
    with pytest.raises(ValueError, match="history"):
        predict(
            spark, models_path, None, "table:asked", output_path, model_name="linear"
        )


def test_csv_rows_are_numbered_in_source_order_across_files_and_splits(spark, tmp_path):
    for name, numbers in (("b.csv", range(300, 2000)), ("a.csv", range(300))):
        write_csv_file(
            tmp_path / name,
            ({"number": number} for number in numbers),
            ["Unnamed: 0", "number"],
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_rows(spark, str(tmp_path))
    assert df.columns == ["row_id", "number", EXTRA_FIELDS_FLAG, ORIGIN]
    assert [row[ORIGIN].line_no for row in sorted(df.collect())] == [
        *range(2, 302),
        *range(2, 1702),
    ]
    assert sorted(df.drop(ORIGIN).collect()) == [
        (number + 1, str(number), False) for number in range(2000)
    ]


def test_large_csv_file_is_read_by_multiple_tasks(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "large.csv",
        ({"cell": f'say "{n}", twice'} for n in range(2000)),
        ["cell"],
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        pdf = (
            read_csv(spark, path, "cell STRING")
            .selectExpr("cell", "spark_partition_id() AS task")
            .toPandas()
        )
    assert pdf.cell.nunique() == 2000 and pdf.task.nunique() > 4


def test_csv_reader_uses_per_file_headers_and_preserves_quoted_newlines(
    spark, tmp_path
):
    write_csv_file(tmp_path / "a.csv", [{"x": 1, "y": 2}], ["x", "y"])
    write_csv_file(
        tmp_path / "b [new] 100%.csv",
        [{"x": "two\nlines", "y": 4}, {"x": 5, "y": 6}],
        ["x", "y"],
    )
    write_csv_file(tmp_path / "c.csv", [{"x": 7, "y": 8}], ["", "y", "x"])
    write_csv_file(tmp_path / "d.csv", [{"y": 9}], ["y"])
    (tmp_path / "e.csv").touch()
    df = read_rows(spark, str(tmp_path)).select("row_id", "x", "y")
    expected = [
        (1, "1", "2"),
        (2, "two\nlines", "4"),
        (3, "5", "6"),
        (4, "7", "8"),
        (5, None, "9"),
    ]
    assert sorted(df.collect()) == expected


def test_sorted_export_replaces_and_archives_previous_output(
    spark, tmp_path, tiny_pieces
):
    locations = ["b", "a\r\nb", " a ", "a\rb", "#a", "01", '"', "\\N"]
    rows = [
        row
        for location in locations
        for row in series(location, "2020-01", rainfall=[0.1 + 0.2, None] * 4)
    ]
    path = tmp_path / "panel.csv"
    write_csv(panel(spark, HISTORY), str(path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exported_df = export_panel(panel(spark, rows), str(path))
    assert (
        sorted(exported_df.drop("position", "series_position").collect())
        == panel(spark, rows).collect()
    )
    assert len(list(path.glob("part-*.csv"))) > 1
    assert list(read_csv_folder(path).position) == list(range(1, len(rows) + 1))
    (archived_path,) = (tmp_path / "_replaced").iterdir()
    assert len(read_csv_folder(archived_path)) == len(HISTORY)


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    write_csv(panel(spark, HISTORY), str(tmp_path / "panel.csv"))
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('power cut'), id) AS n"
    )
    with pytest.raises(Exception, match="power cut"):
        write_csv(failing_df, str(tmp_path / "panel.csv"))
    assert len(read_csv_folder(tmp_path / "panel.csv")) == len(HISTORY)


def test_write_csv_does_not_overwrite_unrelated_files(spark, history_csv, tmp_path):
    for path in (history_csv, str(tmp_path)):
        with pytest.raises(FileExistsError):
            write_csv(panel(spark, HISTORY), path)


def test_column_aliases_are_configurable_and_preserve_case(spark):
    df = panel(spark, HISTORY[:1])
    assert (
        apply_adapters(df).columns[7:]
        == "Cases E month ID_year ID_spat rainsum meantemperature".split()
    )
    assert apply_adapters(df, {"Jahr": "year", "Regen": "rainfall"}).first()[-2:] == (
        2022,
        5,
    )


def test_read_request_returns_forecasts_for_single_file(
    spark, awkward_tables, tmp_path
):
    files_df = spark.read.parquet(awkward_tables.path("panel_files"))
    forecasts_df = forecast_requests(
        files_df,
        ForecastStart.from_history(panel(spark, HISTORY)),
        MODEL,
        str(tmp_path),
    )
    all_rows = sorted(forecasts_df.collect())
    request_df = read_request(spark, str(tmp_path), all_rows[0].file_id)
    assert sorted(request_df.collect()) == [
        row for row in all_rows if row.file_id == all_rows[0].file_id
    ]
