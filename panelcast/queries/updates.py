"""Queries that apply incremental batch updates to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.features import STANDARD_FEATURES
from panelcast.operators.latest import deduplicate_history
from panelcast.operators.reshape import wide_to_panel
from panelcast.plans.updates import (
    INITIAL_BATCH,
    PANEL_WITH_UPLOADS,
    ActualsStore,
    FeatureStore,
    PanelStore,
    history_as_versions,
    in_batches,
    merge_cells,
    uploads_as_versions,
)
from panelcast.queries.dataset import Dataset
from panelcast.schema import MEASURES, PANEL_COLUMNS, PANEL_KEY, TARGET
from panelcast.sources.batch_table import BatchTable
from panelcast.sources.uploads import HISTORY, filter_by_kind, read_uploads

NUM_BATCHES = 3


def panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the panel table from the history, then upsert the uploaded corrections and new months."""
    dataset = Dataset(spark, data_dir)
    store = PanelStore(spark, dataset.output("panel"))
    store.start(dataset.history())
    for batch_id, files in in_batches(dataset.uploads(), "file_id", NUM_BATCHES):
        store.merge_uploads(files, batch_id)
    return store.panel.read().select(
        *PANEL_KEY, *MEASURES, "source_file_id", "versions"
    )


def actuals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert case reports into a table of the latest actuals per location and month."""
    dataset = Dataset(spark, data_dir)
    store = ActualsStore(spark, dataset.output("actuals"))
    for batch_id, reports in in_batches(
        dataset.table("case_reports"), "report_id", NUM_BATCHES
    ):
        store.merge_reports(reports, batch_id)
    return store.actuals.read().select(*PANEL_KEY, TARGET, "report_id", "reports")


def wide_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated history as a panel table, then merge the wide export into it cell by cell."""
    dataset = Dataset(spark, data_dir)
    panel_table = BatchTable(spark, dataset.output("panel"), PANEL_KEY)
    panel_table.write(
        deduplicate_history(dataset.history()).select(*PANEL_COLUMNS), INITIAL_BATCH
    )
    return merge_cells(panel_table, wide_to_panel(dataset.export()), "export")


def feature_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, refresh it with the uploaded history rows and return the inserted or recomputed rows."""
    dataset = Dataset(spark, data_dir)
    store = FeatureStore(spark, dataset.output("features"), PANEL_WITH_UPLOADS)
    uploads_df = read_uploads(filter_by_kind(dataset.uploads(), HISTORY)).kept
    store.add_rows(history_as_versions(dataset.history()), INITIAL_BATCH)
    store.add_rows(uploads_as_versions(uploads_df), "uploads")
    changes_df = store.features.changes("uploads")
    return changes_df.select(
        "location",
        "series_position",
        "time_period",
        "is_new",
        TARGET,
        *STANDARD_FEATURES.names
    )
