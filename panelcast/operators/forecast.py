"""Recursive forecasting, which feeds each prediction back as history, and direct forecasting."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from panelcast.features import STANDARD_FEATURES, FeatureSet
from panelcast.functions.sql import (
    to_aliased_columns,
    double,
    inline,
    quoted,
    text,
    with_expressions,
)
from panelcast.models.model import Model
from panelcast.operators.forecast_start import STATE, ForecastStart, with_population
from panelcast.operators.recursion import GIVEN_RAW, LOOKAHEAD, NEXT_STATE, walk_forward
from panelcast.operators.scoring import input_expressions, with_outputs
from panelcast.operators.series import PANEL, Series, number_rows
from panelcast.runtime import materialize
from panelcast.schema import (
    CLIMATE,
    COVARIATES,
    MEASURES,
    ROW_KEY,
    TARGET,
    VALUE_PREFIX,
)

BASE_SCENARIO = "base"

# A raw output has converged if it changes by no more than this between two passes.
CONVERGENCE_TOLERANCE = 1e-12

# Overhead dominates passes with fewer rows than this, so with few series each pass scores several steps per series.
ROWS_PER_PASS = 10_000


def forecast(
    future: DataFrame, start: ForecastStart, model: Model, series: Series = PANEL
) -> DataFrame:
    """Recursively forecast each series in the typed ``future`` rows, feeding predictions back as inputs.

    Adds ``step``, ``raw``, the forecast ``sample_0`` and a ``value__`` column for each feature. If a prediction
    overflows, ``sample_0`` is null from that step on.
    """
    input_df = with_population(future, start.defaults)
    return forecast_from_states(
        input_df, start.states_for(future, series), model, start.features, series
    )


def forecast_from_states(
    rows: DataFrame,
    states_df: DataFrame,
    model: Model,
    features: FeatureSet,
    series: Series = PANEL,
    keep_state: bool = False,
) -> DataFrame:
    """Forecast from ``states_df``, which holds each series' keys and ``state``. ``keep_state`` adds ``next_state``."""
    if not isinstance(model.predictor, Transformer):
        return walk_forward(
            rows, states_df, [model], features, series, keep_state
        ).drop("model_name")
    forecasts_df = _forecast_in_passes(rows, states_df, model, features, series)
    return forecasts_df if keep_state else forecasts_df.drop(NEXT_STATE)


def _forecast_in_passes(
    rows: DataFrame,
    states_df: DataFrame,
    model: Model,
    features: FeatureSet,
    series: Series,
) -> DataFrame:
    """Forecast iteratively with an MLlib model, which can only score entire DataFrames.

    Each pass scores the next step of every unfinished series and carries one state per series forward. With few series,
    it also speculatively scores a bounded number of later steps using the previous pass's outputs. These are final up
    to and including the first step whose output changed. Final steps are never rescored, so the cost is linear in the
    horizon.
    """
    keys = list(series.keys)
    numbered_df = materialize(
        number_rows(rows, series, "_step").sortWithinPartitions("_step"), "steps"
    )
    horizons_df = numbered_df.groupBy(keys).agg(
        *to_aliased_columns({"_steps": "max(_step)"})
    )
    progress_df = horizons_df.join(states_df, keys).selectExpr(
        "*", "0L AS _done", "array(0D) AS _guesses"
    )
    progress_aggs = {
        "_done": "max(_step) FILTER (WHERE _final)",
        STATE: f"max_by({NEXT_STATE}, _step) FILTER (WHERE _final)",
        "_guesses": "sort_array(collect_list(struct(_step, raw)) FILTER (WHERE NOT _final)).raw",
    }
    finalized_dfs = []
    while True:
        progress_df = materialize(progress_df.where("_done < _steps"), "progress")
        num_active, min_done, max_done = (
            progress_df.selectExpr("count(*)", "min(_done)", "max(_done)")
            .fillna(0)
            .first()
        )
        if finalized_dfs and not num_active:
            return reduce(DataFrame.unionByName, finalized_dfs).drop(
                "model_name", GIVEN_RAW, "_step", "_steps", "_final"
            )
        lookahead = min(max(ROWS_PER_PASS // max(num_active, 1), 1), LOOKAHEAD)
        steps_expr = f"sequence(_done + 1, least(_done + {lookahead}, _steps))"
        pending_df = progress_df.selectExpr(
            "*", f"posexplode({steps_expr}) AS (_k, _step)"
        )
        pending_df = pending_df.selectExpr(
            *keys, "_step", "_steps", f"coalesce(get(_guesses, _k), 0D) AS {GIVEN_RAW}"
        )
        batch_df = numbered_df.where(
            f"_step BETWEEN {min_done + 1} AND {max_done + lookahead}"
        ).join(pending_df, [*keys, "_step"])
        scored_df = materialize(
            _score_speculatively(batch_df, progress_df, model, features, series), "pass"
        )
        finalized_dfs.append(scored_df.where("_final"))
        progress_df = scored_df.groupBy(*keys, "_steps").agg(
            *to_aliased_columns(progress_aggs)
        )


def _score_speculatively(
    rows: DataFrame,
    states_df: DataFrame,
    model: Model,
    features: FeatureSet,
    series: Series,
) -> DataFrame:
    """Score features built from estimated outputs, then rerun the recursion with those scores.

    ``_final`` flags the rows whose results are exact.
    """
    replay_models = [replace(model, predictor=None)]
    inputs = input_expressions(model, features, VALUE_PREFIX)
    scored_df = with_outputs(
        walk_forward(rows, states_df, replay_models, features, series),
        {"_raw": (model.predictor, inputs)},
    )
    changed_step = f"if(_raw <=> {GIVEN_RAW} OR abs(_raw - {GIVEN_RAW}) <= {double(CONVERGENCE_TOLERANCE)}, NULL, _step)"
    update_exprs = {
        GIVEN_RAW: "_raw",
        "_final": f"_step <= coalesce(min({changed_step}) OVER (PARTITION BY {', '.join(series.keys)}), _step)",
    }
    scored_df = with_expressions(scored_df, update_exprs).selectExpr(
        *map(quoted, rows.columns), "_final"
    )
    return walk_forward(
        scored_df, states_df, replay_models, features, series, keep_state=True
    )


def forecast_per_model(
    future: DataFrame, start: ForecastStart, models: Sequence[Model]
) -> DataFrame:
    """Forecast with each model, labelling rows by ``model_name``. Non-MLlib models share one shuffle and sort."""
    input_df = with_population(future, start.defaults)
    states_df = start.states_for(future)
    non_mllib_models = [
        model for model in models if not isinstance(model.predictor, Transformer)
    ]
    forecasts_df = walk_forward(
        input_df, states_df, non_mllib_models, start.features, PANEL
    )
    for model in models:
        if isinstance(model.predictor, Transformer):
            mllib_df = forecast_from_states(input_df, states_df, model, start.features)
            forecasts_df = forecasts_df.unionByName(
                with_expressions(mllib_df, {"model_name": text(model.name)})
            )
    return forecasts_df


def forecast_scenarios(
    future: DataFrame,
    start: ForecastStart,
    model: Model,
    scenarios: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Forecast the unmodified ``base`` scenario and each of ``scenarios``, adding ``change_from_base``.

    A scenario maps climate columns to SQL expressions, such as ``{"rainfall": "rainfall * 1.25"}``.
    """
    scenario_exprs = (
        {
            "scenario": text(name),
            **{f"_{column}": overrides.get(column, column) for column in CLIMATE},
        }
        for name, overrides in {BASE_SCENARIO: {}, **scenarios}.items()
    )
    scenarios_df = future.selectExpr("*", inline(scenario_exprs)).drop(*CLIMATE)
    scenarios_df = scenarios_df.withColumnsRenamed(
        {f"_{column}": column for column in CLIMATE}
    )
    base_forecast = f"max(if(scenario = {text(BASE_SCENARIO)}, sample_0, NULL)) OVER (PARTITION BY row_id)"
    forecasts_df = forecast(scenarios_df, start, model, PANEL.within("scenario"))
    return with_expressions(
        forecasts_df, {"change_from_base": f"sample_0 - {base_forecast}"}
    )


def forecast_direct(future: DataFrame, model: Model) -> DataFrame:
    """Predict each row from its own covariates using only the estimator. Supports streaming DataFrames.

    A missing population column defaults to 0. The output is neither inverse-transformed nor clipped.
    """
    if "population" not in future.columns:
        future = with_expressions(future, {"population": double(0)})
    input_df = with_expressions(
        future, {VALUE_PREFIX + name: name for name in COVARIATES}
    )
    scored_df = with_outputs(
        input_df,
        {"raw": (model.predictor, input_expressions(model, STANDARD_FEATURES))},
    )
    return with_expressions(scored_df, {"sample_0": "raw"})


def extend_history(history: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Append forecasts to the history as if they were observations, flagged by ``is_forecast``."""
    observed_df = history.selectExpr("false AS is_forecast", *ROW_KEY, *MEASURES)
    predicted_df = forecasts_df.selectExpr(
        "true AS is_forecast", *ROW_KEY, *COVARIATES, f"sample_0 AS {TARGET}"
    )
    return observed_df.unionByName(predicted_df)
