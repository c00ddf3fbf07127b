"""Feature tables and their training, validation and holdout splits."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.features import (
    STANDARD_FEATURES,
    FeatureSet,
    Formula,
    Lag,
    RollingMean,
    RunningMean,
)
from panelcast.operators import splits
from panelcast.operators.feature_table import build_features, lag_report
from panelcast.operators.parity import check_feature_parity
from panelcast.operators.quantiles import profile_columns
from panelcast.plans.training import IMPORTANCE_ROWS
from panelcast.queries.dataset import Dataset
from panelcast.schema import ROW_KEY, SEED, TARGET
from panelcast.sources.sinks import write_table

# Annual seasonality features. They have a longer lookback than the built-in features and no cold-start defaults.
SEASONAL = FeatureSet(
    (
        Lag("cases_lag_12", TARGET, 12),
        Lag("rainfall_lag_2", "rainfall", 2),
        RollingMean("cases_roll_mean_12", TARGET, 12),
        RunningMean("temp_mean_prior", "mean_temperature"),
        Formula(
            "temp_anomaly",
            lambda row, fn: row["mean_temperature"] - row["temp_mean_prior"],
        ),
    ),
    cold_start=False,
)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write the 18 built-in features for every history row."""
    dataset = Dataset(spark, data_dir)
    feature_df = build_features(dataset.history()).select(
        *ROW_KEY, TARGET, *STANDARD_FEATURES.names
    )
    return write_table(feature_df, dataset.output("features"))


def custom_feature_table(
    spark: SparkSession, data_dir: str, features: FeatureSet = SEASONAL
) -> DataFrame:
    """Compute a custom feature set instead of the built-in features."""
    return build_features(Dataset(spark, data_dir).history(), features).select(
        *ROW_KEY, *features.names
    )


def lag_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which case lags are usable for training, and how many locations have too little history for each."""
    return lag_report(
        Dataset(spark, data_dir).history(), STANDARD_FEATURES.case_lags.values()
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the usable rows with their label and features, partitioned by ``is_holdout``."""
    dataset = Dataset(spark, data_dir)
    labelled_df = splits.holdout_split(dataset.history()).select(
        *ROW_KEY, TARGET, *STANDARD_FEATURES.names, "label", "is_holdout"
    )
    return write_table(labelled_df, dataset.output("split"), ["is_holdout"]).drop(
        *STANDARD_FEATURES.names
    )


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the non-holdout rows 80/20 into training and validation sets in panel order, as model search does."""
    training_df = (
        Dataset(spark, data_dir)
        .labelled(*ROW_KEY, "is_holdout")
        .where("NOT is_holdout")
    )
    return splits.validation_split(training_df, training_df.count()).select(
        *ROW_KEY, "position", "is_validation"
    )


def training_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows per location that are dropped (warm-up or missing data), used in training, or held out."""
    return splits.count_rows_by_split(Dataset(spark, data_dir).history())


def training_sample(
    spark: SparkSession, data_dir: str, size: int = IMPORTANCE_ROWS, seed: int = SEED
) -> DataFrame:
    """Draw the deterministic sample of usable rows used to explain a newly trained model."""
    sample = splits.sample_rows(
        splits.usable_rows(Dataset(spark, data_dir).history()), size, seed
    )
    return sample.select("draw_no", *ROW_KEY, "label", *STANDARD_FEATURES.names)


def feature_parity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that training and forecasting compute the same features for every history row."""
    return check_feature_parity(Dataset(spark, data_dir).history())


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature with approximate quantiles."""
    feature_df = build_features(Dataset(spark, data_dir).history())
    return profile_columns(
        feature_df, STANDARD_FEATURES.names, {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    )
