"""Champion/challenger retraining: a new model is promoted only if it outperforms the live model.

A *registry* is a folder of releases, and the forecast job accepts its path in place of a model path. Each release
contains the live ``model``. Releases created by retraining also contain both ``contenders`` with their metrics, the
``decision`` and the challenger's ``search``. Use ``ReleaseStore.restore`` to roll back to a previous model.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.metrics import METRICS
from panelcast.functions.sql import to_aliased_columns
from panelcast.models.fitting import NoUsableRowsError
from panelcast.models.model import Model
from panelcast.operators.evaluation import (
    LOG_MEAN,
    compare_predictors,
    constant_baseline,
    rank_objectives,
)
from panelcast.operators.splits import holdout_split
from panelcast.plans.training import BY_GRID, TrainingOptions, run_search
from panelcast.runtime import materialize, create_small_df
from panelcast.sources.model_store import (
    LIVE_MODEL,
    load_model,
    save_model,
    save_models,
)
from panelcast.sources.releases import ReleaseStore
from panelcast.sources.sinks import write_table

CURRENT, CHALLENGER = "current", "challenger"

DECISION_SCHEMA = (
    "role STRING, train_rows BIGINT, test_rows BIGINT, baseline_rmse_log DOUBLE, "
    + "".join(f"{name} DOUBLE, " for name in METRICS)
    + "score DOUBLE, is_live BOOLEAN"
)


def promote_model(spark: SparkSession, model: Model, registry: str) -> None:
    """Promote a model without evaluating it, as is required for a registry's first model."""
    with ReleaseStore(spark, registry).publishing() as path:
        save_model(spark, model, f"{path}/{LIVE_MODEL}")


def retrain(
    history: DataFrame,
    registry: str,
    options: TrainingOptions = BY_GRID,
    objective: str = "rmse",
) -> DataFrame:
    """Tune a challenger on the training split of a typed history, and compare it with the live model on the holdout.

    The challenger uses the live model's feature definitions; ``options`` sets the search and the holdout size.
    Both models are scored the same way as training objectives, and promotion requires a strictly lower score.
    Returns the decision with one row per ``role``. On failure, the registry is left unchanged.
    """
    spark = history.sparkSession
    with ReleaseStore(spark, registry).publishing() as path:
        current = load_model(spark, registry)
        options = replace(options, features=current.feature_set())
        rows = materialize(
            holdout_split(history, options.features, horizon=options.holdout_rows),
            "labelled",
        )
        count_exprs = {
            "train_rows": "count_if(NOT is_holdout)",
            "test_rows": "count_if(is_holdout)",
        }
        *counts, mean_label = rows.select(
            *to_aliased_columns(
                count_exprs | {"mean": "avg(if(is_holdout, NULL, label))"}
            )
        ).first()
        if mean_label is None:
            raise NoUsableRowsError()
        search_args = f"{path}/search", [objective], options.final_budget, options
        (challenger,) = run_search(
            rows.where("NOT is_holdout"), options.features.names, *search_args
        ).values()

        models = {CURRENT: current, CHALLENGER: challenger}
        metrics_df = compare_predictors(
            rows.where("is_holdout"),
            models,
            {LOG_MEAN: constant_baseline(mean_label)},
            options.features,
        )
        for row in rank_objectives(metrics_df, list(models)).collect():
            summary = dict(zip(count_exprs, counts)) | {
                "baseline_rmse_log": row.baseline.rmse_log,
                "score": row.score,
            }
            models[row.eval_metric] = replace(
                models[row.eval_metric], metrics=summary | row.metrics.asDict()
            )
        scores = [models[role].metrics["score"] for role in (CHALLENGER, CURRENT)]
        live_role = (
            CHALLENGER if None not in scores and scores[0] < scores[1] else CURRENT
        )

        save_models(
            spark,
            (replace(model, name=role) for role, model in models.items()),
            f"{path}/contenders",
        )
        save_model(spark, models[live_role], f"{path}/{LIVE_MODEL}")
        decision = (
            {"role": role, **model.metrics, "is_live": role == live_role}
            for role, model in models.items()
        )
        return write_table(
            create_small_df(spark, decision, DECISION_SCHEMA).coalesce(1),
            f"{path}/decision",
        )
