"""Access to the tables in a data folder and the derived views shared by queries."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.features import STANDARD_FEATURES, FeatureSet
from panelcast.models.model import Model
from panelcast.operators.forecast import forecast
from panelcast.operators.forecast_start import ForecastStart
from panelcast.operators.ingest import parse_future, parse_history, parse_reports
from panelcast.operators.latest import get_latest_actuals
from panelcast.operators.splits import holdout_split
from panelcast.runtime import materialize, new_scratch_path, run_concurrently
from panelcast.schema import COVARIATES, ROW_KEY
from panelcast.sources.model_store import load_model, load_models
from panelcast.sources.readers import repartition_if_few_files

# Saved model names, including the default forecast model and the base models used in ensembles.
MAIN_MODEL = "final_blend"
BARE_MODEL = "bare"
BASE_MODELS = (
    "boosted_deep",
    "boosted_shallow",
    "extra_trees",
    "linear",
    "random_forest",
)


@dataclass(frozen=True)
class Dataset:
    """A folder of Parquet tables named ``<table>.parquet``.

    ``case_history`` and ``future_climate`` are raw panels, ``case_reports`` is the feed of cases observed later,
    ``wide_export`` has one column per month, ``panel_files`` holds uploaded CSV files, and ``saved_models`` holds
    trained models.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        """Read a raw table."""
        return self.spark.read.parquet(self.path(table))

    def export(self) -> DataFrame:
        """Read the wide export, repartitioned if needed for unpivoting."""
        return repartition_if_few_files(
            self.table("wide_export"), self.path("wide_export"), "row_id"
        )

    def uploads(self) -> DataFrame:
        """Read the uploaded files, repartitioned if needed for exploding into lines."""
        return repartition_if_few_files(
            self.table("panel_files"), self.path("panel_files"), "file_id"
        )

    def output(self, label: str) -> str:
        """Return a new scratch path for query output."""
        return new_scratch_path(self.spark, label)

    def history(self) -> DataFrame:
        """Return the parsed, valid history rows."""
        return parse_history(self.table("case_history")).kept

    def future(self) -> DataFrame:
        """Return the parsed, valid rows to forecast, with only their key and covariate columns."""
        future = parse_future(self.table("future_climate")).kept
        return future.select(
            *(name for name in (*ROW_KEY, *COVARIATES) if name in future.columns)
        )

    def actuals(self) -> DataFrame:
        """Return the latest reported cases per location and month."""
        return get_latest_actuals(parse_reports(self.table("case_reports")).kept)

    def labelled(self, *columns: str) -> DataFrame:
        """Return the usable history rows with features, label and holdout flag, materialized for reuse."""
        return materialize(
            holdout_split(self.history()).select(*columns or "*"),
            "labelled",
            dictionaries=False,
        )

    def model(self, name: str = MAIN_MODEL) -> Model:
        """Load a saved model."""
        return load_model(self.spark, self.path("saved_models"), name)

    def models(self, *names: str) -> dict[str, Model]:
        """Load the named models, or all saved models if no names are given."""
        return load_models(self.spark, self.path("saved_models"), names or None)

    def start(self, features: FeatureSet = STANDARD_FEATURES) -> ForecastStart:
        """Build the initial forecast state from the history."""
        return ForecastStart.from_history(self.history(), features)

    def forecast_inputs(
        self, name: str = MAIN_MODEL
    ) -> tuple[DataFrame, ForecastStart, Model]:
        """Load the future rows, the initial forecast state and a saved model concurrently."""
        future, start, model = run_concurrently(
            self.spark, self.future, self.start, partial(self.model, name)
        )
        return future, start, model

    def forecasts(self) -> DataFrame:
        """Compute recursive forecasts with the main model."""
        return forecast(*self.forecast_inputs())
