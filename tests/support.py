"""Helpers for building small inputs and comparing results."""

import csv
import inspect
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.runtime import create_small_df

TABLE_NAMES = (
    "case_history",
    "future_climate",
    "case_reports",
    "wide_export",
    "panel_files",
    "saved_models",
)

TYPED_FUTURE = "row_id BIGINT, location STRING, time_period STRING, rainfall DOUBLE, mean_temperature DOUBLE, population DOUBLE"
TYPED_HISTORY = f"{TYPED_FUTURE}, disease_cases DOUBLE"


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def count_spark_jobs(spark, action):
    """Return the number of Spark jobs triggered by ``action``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def discover_queries(module):
    """Return the module's functions that take a ``data_dir`` parameter, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if "data_dir" in inspect.signature(query).parameters
    }


class Tables:
    """Access to a data directory through a dedicated Spark session and DuckDB. Spark query results are cached."""

    def __init__(self, spark, folder, session_conf):
        self.spark = spark.newSession()
        self.folder = Path(folder)
        for name, value in session_conf.items():
            self.spark.conf.set(name, value)
        self.duck = duckdb.connect()
        for name in TABLE_NAMES:
            self.duck.read_parquet(self.path(name)).create_view(name)
        self.models = {
            record["model_name"]: record
            for record in pq.read_table(self.path("saved_models")).to_pylist()
        }
        self._results, self._started = {}, {}

    def path(self, table):
        return str(self.folder / f"{table}.parquet")

    @contextmanager
    def running_ahead(self, queries):
        """Prefetch query results concurrently, since a single query on tiny tables leaves most cores idle."""
        pool = ThreadPoolExecutor(4)
        self._started |= {query: pool.submit(self._compute, query) for query in queries}
        try:
            yield
        finally:
            pool.shutdown(cancel_futures=True)

    def _compute(self, query):
        return query(self.spark, str(self.folder)).toArrow()

    def arrow(self, query):
        if query not in self._results:
            future = self._started.pop(query, None)
            self._results[query] = (
                self._compute(query)
                if future is None or future.cancel()
                else future.result()
            )
        return self._results[query]

    def run(self, query):
        return self.arrow(query).to_pandas()

    def sql(self, statement):
        return self.duck.sql(statement).df()


def assert_same_rows(actual: pa.Table, expected: pa.Table, tolerance=1e-7):
    """Assert that two tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    exact_cols = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    ]
    sort_keys = [(name, "ascending") for name in exact_cols]
    if sort_keys:
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_values, expected_values = (
            actual[name].to_pylist(),
            expected[name].to_pylist(),
        )
        if name in exact_cols:
            assert [
                pair
                for pair in zip(actual_values, expected_values)
                if pair[0] != pair[1]
            ][:5] == [], name
            continue
        if pa.types.is_nested(actual[name].type):
            assert list(map(len, actual_values)) == list(
                map(len, expected_values)
            ), name
            actual_values, expected_values = (
                [value for row in column for value in row]
                for column in (actual_values, expected_values)
            )
        assert actual_values.count(None) == expected_values.count(None), name
        actual_values, expected_values = np.array(actual_values, dtype=float), np.array(
            expected_values, dtype=float
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-11, atol=tolerance, err_msg=name
        )


def assert_same_frames(actual, expected):
    assert_same_rows(actual.select(*expected.columns).toArrow(), expected.toArrow())


def month_range(first, count):
    """Return ``count`` consecutive monthly periods starting at ``first``."""
    return [str(period) for period in pd.period_range(first, periods=count, freq="M")]


def series(location, first, **measures):
    """Build consecutive monthly rows for one location from a list of values per measure."""
    length = len(next(iter(measures.values())))
    defaults = {"rainfall": 50.0, "mean_temperature": 25.0, "population": 1000.0}
    return [
        {
            "location": location,
            "time_period": period,
            **defaults,
            **{name: values[i] for name, values in measures.items()},
        }
        for i, period in enumerate(month_range(first, length))
    ]


def panel(spark, rows, schema=TYPED_HISTORY):
    """Create a typed DataFrame, assigning ``row_id`` in input order."""
    return create_small_df(
        spark, ({"row_id": row_id, **row} for row_id, row in enumerate(rows, 1)), schema
    )


def write_csv_file(path, rows, columns):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def read_csv_folder(path):
    """Read CSV part files in filename order, as a non-Spark consumer would."""
    parts = [
        pd.read_csv(part, dtype={"location": str})
        for part in sorted(Path(path).glob("part-*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def measure_shuffle_rows(spark, action):
    """Return the shuffle write record count for each stage of ``action``, in descending order."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # In long-running sessions, skipped stages are quickly evicted from the status store.
    retained_stages = filter(tracker.getStageInfo, stages)
    return sorted(
        (
            store.lastStageAttempt(stage).shuffleWriteRecords()
            for stage in retained_stages
        ),
        reverse=True,
    )
