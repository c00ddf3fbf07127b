"""Evaluate predictions against actuals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.features import STANDARD_FEATURES, FeatureSet
from panelcast.functions.metrics import (
    METRICS,
    OBJECTIVES,
    composite_score,
    holdout_aggregates,
    mean_absolute,
    root_mean_square,
)
from panelcast.functions.sql import (
    to_aliased_columns,
    double,
    inline,
    struct,
    text,
    with_expressions,
)
from panelcast.functions.target import invert_target, transform_target
from panelcast.models.model import Model
from panelcast.operators.scoring import input_expressions, with_outputs
from panelcast.operators.series import top_rows
from panelcast.runtime import create_small_df
from panelcast.schema import PANEL_KEY, TARGET

LOG_MEAN = "log_mean"

# A baseline is a pair of SQL expressions: the raw log-scale output and the predicted case count.
Baseline = tuple[str, str]

_LAST_CASES = "greatest(disease_cases_lag_1, 0D)"
PREVIOUS_ROW_BASELINE: Baseline = transform_target(_LAST_CASES), _LAST_CASES


def constant_baseline(mean_label: float | None) -> Baseline:
    """Return a baseline that always predicts the mean training label. Any model should outperform it."""
    return double(mean_label), invert_target(double(mean_label))


def mean_training_label(labelled_df: DataFrame) -> float | None:
    """Return the mean label of the non-holdout rows, or None if there are none."""
    return labelled_df.where("NOT is_holdout").selectExpr("avg(label)").first()[0]


def with_baseline(forecasts_df: DataFrame, mean_label: float) -> DataFrame:
    """Add a ``baseline`` column with the case count predicted by ``constant_baseline``."""
    return with_expressions(
        forecasts_df, {"baseline": constant_baseline(mean_label)[1]}
    )


def pad_groups(df: DataFrame, key: str, values: Sequence) -> DataFrame:
    """Append a null-filled placeholder row per value of ``key`` so that aggregations include empty groups."""
    key_type = df.schema[key].dataType.simpleString()
    placeholder_df = create_small_df(
        df.sparkSession, ({key: value} for value in values), f"{key} {key_type}"
    )
    return df.unionByName(placeholder_df.coalesce(1), allowMissingColumns=True)


def metrics_by(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``test_rows`` and the six metrics per group from the target, ``raw`` and ``prediction`` columns."""
    return scored_df.groupBy(*keys).agg(
        *to_aliased_columns(holdout_aggregates(TARGET, "prediction", "raw"))
    )


def compare_predictors(
    holdout_df: DataFrame,
    models: Mapping[str, Model],
    baselines: Mapping[str, Baseline] | None = None,
    features: FeatureSet = STANDARD_FEATURES,
) -> DataFrame:
    """Evaluate models and baselines in one pass over the holdout set, returning a metrics row per ``predictor``."""
    baselines, outputs = dict(baselines or {}), {}
    for i, (name, model) in enumerate(models.items()):
        raw = f"_raw{i}"
        outputs[raw] = model.predictor, input_expressions(model, features)
        baselines[name] = raw, invert_target(raw, model.target_transform)
    predictions = (
        {"predictor": text(name), "raw": raw, "prediction": cases}
        for name, (raw, cases) in baselines.items()
    )
    scored_df = with_outputs(holdout_df, outputs).selectExpr(
        TARGET, inline(predictions)
    )
    return metrics_by(pad_groups(scored_df, "predictor", list(baselines)), "predictor")


def rank_objectives(
    metrics_df: DataFrame, objectives: Sequence[str] = OBJECTIVES
) -> DataFrame:
    """Score each objective's model against the baseline and rank them. Ties keep the order of ``objectives``.

    ``metrics_df`` is the output of ``compare_predictors`` for ``log_mean`` and predictors named after the objectives.
    """

    def build_metrics_expr(name: str) -> str:
        return f"first({struct(METRICS)}) FILTER (WHERE predictor = {text(name)})"

    baseline = build_metrics_expr(LOG_MEAN)
    comparisons = (
        {
            "eval_metric": text(name),
            "preference": str(i),
            "metrics": build_metrics_expr(name),
            "baseline": baseline,
        }
        for i, name in enumerate(objectives)
    )
    scores_df = with_expressions(
        metrics_df.selectExpr(inline(comparisons)),
        composite_score("metrics", "baseline"),
    )
    ranked_df = top_rows(
        scores_df, len(objectives), [F.asc_nulls_last("score"), "preference"]
    )
    return ranked_df.selectExpr("*", "place = 1 AS is_selected").drop("preference")


def with_actuals(
    forecasts_df: DataFrame, actuals_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``actual`` by joining to ``actuals_df``, which must have one row per location and month."""
    return forecasts_df.join(
        actuals_df.selectExpr(*PANEL_KEY, f"{TARGET} AS actual"), list(PANEL_KEY), how
    )


def match_forecasts_to_actuals(
    forecasts_df: DataFrame, actuals_df: DataFrame
) -> DataFrame:
    """Inner join non-null forecasts to their actuals for evaluation."""
    return with_actuals(forecasts_df.where("sample_0 IS NOT NULL"), actuals_df, "inner")


def forecast_metrics(matched_df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``test_rows`` and the six metrics per group of matched forecasts."""
    aggregates = holdout_aggregates("actual", "sample_0", transform_target("sample_0"))
    return matched_df.groupBy(*keys).agg(*to_aliased_columns(aggregates))


def accuracy_by_step(matched_df: DataFrame) -> DataFrame:
    """Compute metrics per forecast step, with the overall metrics reported as step 0."""
    exploded_df = matched_df.selectExpr(
        "explode(array(0, step)) AS step", "actual", "sample_0"
    )
    return forecast_metrics(pad_groups(exploded_df, "step", [0]), "step")


def errors_by(matched_df: DataFrame, key: str) -> DataFrame:
    """Compute ``test_rows`` and the MAE, RMSE and bias in case counts per group of matched forecasts."""
    error = "sample_0 - actual"
    aggregates = {
        "test_rows": "count(*)",
        "mae": mean_absolute(error),
        "rmse": root_mean_square(error),
    }
    return matched_df.groupBy(key).agg(
        *to_aliased_columns(aggregates | {"bias": f"avg({error})"})
    )
