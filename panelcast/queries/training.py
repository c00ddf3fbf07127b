"""Queries for model training, hyperparameter search and model selection."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession

from panelcast.features import STANDARD_FEATURES, Covariate, FeatureSet, LogLag
from panelcast.functions.metrics import OBJECTIVES
from panelcast.functions.sql import quoted, text
from panelcast.models.analogues import AnalogueRegressor
from panelcast.models.families import LeastSquares
from panelcast.models.fitting import Regressor, fit_model, fit_regressor
from panelcast.models.model import Model
from panelcast.models.search import Budget
from panelcast.models.tuning import SIZE_GRID, GridPoint
from panelcast.operators.evaluation import with_actuals, with_baseline
from panelcast.operators.forecast import forecast
from panelcast.operators.forecast_start import ForecastStart
from panelcast.operators.scoring import score
from panelcast.operators.splits import usable_rows, validation_predicate
from panelcast.plans.backtest import backtest_method
from panelcast.plans.export_forecast import forecast_export
from panelcast.plans.per_file import train_per_file
from panelcast.plans.prediction import predict
from panelcast.plans.promotion import promote_model, retrain
from panelcast.plans.training import (
    BY_GRID,
    EVALUATION_SECONDS,
    FINAL_SECONDS,
    TrainingOptions,
    read_leaderboard,
    run_search,
    train,
    training_report,
)
from panelcast.plans.tree_reports import random_tree_nodes, select_lengths
from panelcast.plans.tuning import tune
from panelcast.queries import updates
from panelcast.queries.dataset import Dataset
from panelcast.queries.evaluation import BACKTEST_ORIGINS
from panelcast.queries.features import SEASONAL
from panelcast.runtime import materialize, run_concurrently
from panelcast.schema import MEASURES, PANEL_KEY, ROW_KEY, SEED, TARGET
from panelcast.sources.model_store import load_model, save_model

# Seasonal features, current rainfall and lag-1 cases. The lag is log-scaled like the label, which suits a linear model.
SEASONAL_AND_RECENT = FeatureSet(
    (Covariate("rainfall"), *SEASONAL.features, LogLag("log_cases_lag_1", TARGET, 1)),
    cold_start=False,
)

# A time-budgeted search stops early after this long without improvement.
PATIENCE_SECONDS = 30


def save_and_reload_model(dataset: Dataset, model: Model) -> Model:
    """Save a fitted model and return it as a later run would load it."""
    path = dataset.output("model")
    save_model(dataset.spark, model, path)
    return load_model(dataset.spark, path, allow_pickle=True)


def _holdout_predictions(rows: DataFrame, model: Model) -> DataFrame:
    return score(rows.where("is_holdout"), model).select(
        *ROW_KEY, "label", "raw", "prediction"
    )


def _fit_and_predict(dataset: Dataset, family: str) -> DataFrame:
    labelled_df = dataset.labelled()
    return _holdout_predictions(
        labelled_df,
        save_and_reload_model(
            dataset, fit_model(labelled_df.where("NOT is_holdout"), family)
        ),
    )


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression on log cases and predict on the holdout set."""
    return _fit_and_predict(Dataset(spark, data_dir), "linear")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on bootstrap samples and predict on the holdout set."""
    return _fit_and_predict(Dataset(spark, data_dir), "random_forest")


def fit_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit extra trees (random split thresholds, no bootstrapping) and predict on the holdout set."""
    return _fit_and_predict(Dataset(spark, data_dir), "extra_trees")


def fit_boosted_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with up to 32 leaves each and predict on the holdout set."""
    return _fit_and_predict(Dataset(spark, data_dir), "boosted_deep")


def fit_boosted_shallow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit shallow boosted trees with early stopping on validation loss and predict on the holdout set."""
    dataset = Dataset(spark, data_dir)
    labelled_df = dataset.labelled()
    train_df = labelled_df.where("NOT is_holdout")
    is_validation = validation_predicate(train_df, train_df.count())
    fitted_model = fit_model(
        train_df.where(~is_validation),
        "boosted_shallow",
        validation=train_df.where(is_validation),
    )
    model = save_and_reload_model(dataset, fitted_model)
    return _holdout_predictions(labelled_df, model).selectExpr(
        "*", f"{len(model.predictor.roots)} AS tree_count"
    )


def model_search(
    spark: SparkSession,
    data_dir: str,
    objective: str = "rmse",
    options: TrainingOptions = BY_GRID,
) -> DataFrame:
    """Grid-search each model family on the training set, then rank the best model per family and their blend."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.output("search")
    run_search(
        dataset.labelled().where("NOT is_holdout"),
        STANDARD_FEATURES.names,
        output_dir,
        [objective],
        options=options,
    )
    best_per_family = read_leaderboard(spark, output_dir).where("is_family_best")
    return best_per_family.drop(
        "objective",
        "settings",
        "fit_seconds",
        "is_family_best",
        "kept_trees",
        "is_cancelled",
    )


def tune_model_settings(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[GridPoint] = SIZE_GRID,
    objective: str = "rmse",
) -> DataFrame:
    """Grid-search tree depth and tree count on the training set, rank the candidates and save the best."""
    dataset = Dataset(spark, data_dir)
    return tune(
        dataset.labelled().where("NOT is_holdout"),
        dataset.output("tuning"),
        grid,
        objective,
    )


def time_budget_search(
    spark: SparkSession,
    data_dir: str,
    evaluation_seconds: int = EVALUATION_SECONDS,
    final_seconds: int = FINAL_SECONDS,
    patience: float = PATIENCE_SECONDS,
) -> DataFrame:
    """Search hyperparameters for every model family within a time budget and return the full leaderboard.

    The ``evaluation`` stage excludes the holdout set; the ``final`` stage uses all rows. The stages run concurrently,
    and each cancels its running fits early enough to blend and save within its time limit. A stage stops early if its
    best loss has not improved for ``patience`` seconds; pass infinity to use the full budget.
    """
    dataset = Dataset(spark, data_dir)
    labelled_df = dataset.labelled()
    output_dir = dataset.output("search")

    def run_stage(name: str, train_df: DataFrame, budget_seconds: int) -> DataFrame:
        budget = Budget(budget_seconds, explore=True, patience=patience)
        run_search(
            train_df,
            STANDARD_FEATURES.names,
            f"{output_dir}/{name}",
            OBJECTIVES,
            budget,
        )
        leaderboard = read_leaderboard(spark, f"{output_dir}/{name}")
        return leaderboard.selectExpr(
            f"{text(name)} AS stage", f"{budget_seconds:d} AS time_limit_seconds", "*"
        )

    run_evaluation = partial(
        run_stage, "evaluation", labelled_df.where("NOT is_holdout"), evaluation_seconds
    )
    evaluation_df, final_df = run_concurrently(
        spark, run_evaluation, partial(run_stage, "final", labelled_df, final_seconds)
    )
    return evaluation_df.unionByName(final_df)


def boosted_length_selection(
    spark: SparkSession, data_dir: str, tree_count: int = 50
) -> DataFrame:
    """Compute per-iteration losses for both boosted families and save the tree count selected by each objective."""
    dataset = Dataset(spark, data_dir)
    return select_lengths(
        dataset.labelled().where("NOT is_holdout"),
        dataset.output("lengths"),
        tree_count,
    )


def extra_trees_nodes(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] = (SEED, SEED + 1)
) -> DataFrame:
    """Fit one extra-trees model per seed and return all tree nodes with each model's holdout error."""
    dataset = Dataset(spark, data_dir)
    return random_tree_nodes(dataset.labelled(), dataset.output("models"), seeds)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads into the panel, search for a challenger model and evaluate it against the main model."""
    dataset = Dataset(spark, data_dir)
    registry_dir = dataset.output("registry")
    promote_model(spark, dataset.model(), registry_dir)
    # The panel has one row per location and month, so row_id is never needed as a sort tiebreaker.
    row_id_expr = f"xxhash64({', '.join(PANEL_KEY)}) AS row_id"
    return retrain(
        updates.panel_upsert(spark, data_dir).selectExpr(
            row_id_expr, *PANEL_KEY, *MEASURES
        ),
        registry_dir,
    )


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return its single-row report."""
    dataset = Dataset(spark, data_dir)
    return training_report(
        spark,
        train(
            spark, dataset.path("case_history"), f"{dataset.output('training')}/model"
        ),
    )


def _join_actuals(
    dataset: Dataset, forecasts: DataFrame, mean_label: float
) -> DataFrame:
    joined_df = with_actuals(with_baseline(forecasts, mean_label), dataset.actuals())
    return joined_df.select(*ROW_KEY, "step", "sample_0", "baseline", "actual")


def train_then_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job, forecast from its saved artifacts and return the forecasts with a baseline and actuals."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.output("run")
    history_path = dataset.path("case_history")
    training_result = train(spark, history_path, f"{output_dir}/model")
    forecasts = predict(
        spark,
        f"{output_dir}/model",
        history_path,
        dataset.path("future_climate"),
        f"{output_dir}/forecasts.csv",
    )
    return _join_actuals(dataset, forecasts, training_result.metrics["mean_label"])


def custom_feature_bundle(
    spark: SparkSession, data_dir: str, features: FeatureSet = SEASONAL_AND_RECENT
) -> DataFrame:
    """Train a least-squares model on custom features, then forecast and explain using only the saved artifacts."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.output("run")
    history_path = dataset.path("case_history")
    options = TrainingOptions(
        features, lags=tuple(features.case_lags.values()), regressor=LeastSquares()
    )
    train_row_count = train(
        spark, history_path, f"{output_dir}/model", options
    ).metrics["usable_rows"]
    forecasts = predict(
        spark,
        f"{output_dir}/model",
        history_path,
        dataset.path("future_climate"),
        f"{output_dir}/forecasts.csv",
    )
    feature_cols = map(quoted, features.names)
    return forecasts.selectExpr(
        *ROW_KEY,
        "step",
        f"{train_row_count:d}L AS train_rows",
        *feature_cols,
        "sample_0",
    )


def _forecast_with_regressor(dataset: Dataset, regressor: Regressor) -> DataFrame:
    history_df = materialize(dataset.history(), "history", "zstd")

    def fit() -> tuple[Model, float]:
        labelled_df = materialize(usable_rows(history_df), "labelled")
        return (
            save_and_reload_model(dataset, fit_regressor(labelled_df, regressor)),
            labelled_df.selectExpr("avg(label)").first()[0],
        )

    (model, mean_label), initial_state = run_concurrently(
        dataset.spark, fit, partial(ForecastStart.from_history, history_df)
    )
    return _join_actuals(
        dataset, forecast(dataset.future(), initial_state, model), mean_label
    )


def fit_custom_model(
    spark: SparkSession, data_dir: str, regressor: Regressor | None = None
) -> DataFrame:
    """Train, save and forecast with a custom regressor (default: analogue regression on the rolling mean of cases)."""
    default_regressor = AnalogueRegressor(
        STANDARD_FEATURES.names.index("cases_roll_mean_3")
    )
    return _forecast_with_regressor(
        Dataset(spark, data_dir), regressor or default_regressor
    )


def fit_mllib_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and forecast with an MLlib estimator, using MLlib persistence and scoring only through ``transform``."""
    return _forecast_with_regressor(
        Dataset(spark, data_dir),
        DecisionTreeRegressor(maxDepth=7, minInstancesPerNode=20, seed=0),
    )


def fit_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one small model per uploaded history file and report the results for each."""
    dataset = Dataset(spark, data_dir)
    return train_per_file(dataset.uploads(), dataset.output("file-models"))


def export_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape the wide export, train on all but the last six months and forecast the held-out months."""
    dataset = Dataset(spark, data_dir)
    return forecast_export(
        spark, dataset.path("wide_export"), dataset.output("export-run")
    )


def backtest_with_refit(
    spark: SparkSession, data_dir: str, origins: Sequence[str] = BACKTEST_ORIGINS
) -> DataFrame:
    """Backtest a random forest against the baseline over a six-month horizon, refitting at each forecast origin."""
    dataset = Dataset(spark, data_dir)
    return backtest_method(
        dataset.history(), "random_forest", origins, dataset.output("backtest")
    )
