"""Aggregation of historical data into a compact initial forecast state per location."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelcast.features import MONTH, STANDARD_FEATURES, FeatureSet, default_name
from panelcast.functions.arithmetic import SQL_BACKEND, Term, terms
from panelcast.functions.moments import moments_from_columns
from panelcast.functions.periods import month_of
from panelcast.functions.sql import to_aliased_columns, double, struct, with_expressions
from panelcast.operators.past import (
    PRIOR_ROWS,
    Lookback,
    past_after_summary,
    summarize_series,
    total_aggregates,
)
from panelcast.operators.series import PANEL, Series, first_rows
from panelcast.runtime import materialize
from panelcast.schema import COVARIATES, MEASURES

STATE = "state"
STEPS_DONE = "steps_done"
OVERFLOWED = "overflowed"

Defaults = Mapping[str, float | None]


def summary_lookback(features: FeatureSet) -> Lookback:
    """Return the lookback for a summary: the lags that ``features`` need and the moments used to compute defaults."""
    return Lookback(features.lookback.depths, MEASURES)


def summarize_history(
    history_df: DataFrame, features: FeatureSet = STANDARD_FEATURES
) -> DataFrame:
    """Return one mergeable summary per location."""
    return summarize_series(history_df, PANEL, summary_lookback(features))


def location_totals(history_df: DataFrame) -> DataFrame:
    """Aggregate only the per-location totals needed to compute defaults."""
    return history_df.groupBy("location").agg(
        *to_aliased_columns(total_aggregates(Lookback({}, MEASURES)))
    )


def location_means() -> dict[str, Term]:
    """Return expressions for a location's defaults: each measure's mean from its summary, or null without values."""
    return {
        measure: moments_from_columns(measure).mean(SQL_BACKEND) for measure in MEASURES
    }


def pooled_means(totals_df: DataFrame) -> DataFrame:
    """Return one row with the total row count and row-weighted means. The means are 0 if the history is empty."""
    agg_exprs = {PRIOR_ROWS: f"coalesce(sum({PRIOR_ROWS}), 0)"}
    for measure in MEASURES:
        count, total, _ = moments_from_columns(measure)
        agg_exprs[measure] = (
            f"if(count(*) = 0, 0D, try_divide(sum({total}), sum({count})))"
        )
    return totals_df.select(*to_aliased_columns(agg_exprs))


def global_defaults(totals_df: DataFrame) -> Defaults:
    """Return the global means used as defaults for locations without history."""
    return pooled_means(totals_df).select(*MEASURES).first().asDict()


def _state_struct(
    lookback_exprs: Mapping[str, str], defaults: Mapping[str, object]
) -> str:
    progress = {STEPS_DONE: double(0), OVERFLOWED: double(0)}
    return struct(
        {
            **lookback_exprs,
            **progress,
            **{default_name(measure): defaults[measure] for measure in MEASURES},
        }
    )


def build_initial_states(summaries_df: DataFrame, features: FeatureSet) -> DataFrame:
    """Return each ``location`` with its initial ``state``: lookback values, progress fields and defaults."""
    state_expr = _state_struct(past_after_summary(features.lookback), location_means())
    return summaries_df.selectExpr("location", f"{state_expr} AS {STATE}")


@dataclass(frozen=True)
class ForecastStart:
    """Initial states and defaults derived from a history, reusable across models and forecast inputs."""

    states: DataFrame
    defaults: Defaults
    features: FeatureSet

    @classmethod
    def from_history(
        cls, history_df: DataFrame, features: FeatureSet = STANDARD_FEATURES
    ) -> "ForecastStart":
        """Summarize a typed history once and materialize the summaries in the shared directory."""
        summaries_df = materialize(summarize_history(history_df, features), "summaries")
        return cls(
            build_initial_states(summaries_df, features),
            global_defaults(summaries_df),
            features,
        )

    def states_for(self, future_df: DataFrame, series: Series = PANEL) -> DataFrame:
        """Return the keys and initial ``state`` of each series in ``future_df``."""
        return self.attach(future_df.select(*series.keys).distinct())

    def attach(self, df: DataFrame) -> DataFrame:
        """Join each row to its location's ``state``. Unseen locations get an empty lookback and global defaults."""
        lookback = self.features.lookback
        empty_lookback = {
            name: double(0 if name in lookback.totals else None)
            for name in lookback.columns
        }
        fallback = _state_struct(
            empty_lookback,
            {measure: double(value) for measure, value in self.defaults.items()},
        )
        return with_expressions(
            df.join(self.states, "location", "left"),
            {STATE: f"coalesce({STATE}, {fallback})"},
        )


def with_population(future_df: DataFrame, defaults: Defaults) -> DataFrame:
    """Add a ``population`` column set to the global mean if the column is missing."""
    if "population" in future_df.columns:
        return future_df
    return with_expressions(future_df, {"population": double(defaults["population"])})


def impute_population(future_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Impute ``population`` using the forecasting rules and record each value's source in ``population_source``."""
    totals_df = materialize(location_totals(history_df), "totals")
    global_mean = double(global_defaults(totals_df)["population"])
    if "population" not in future_df.columns:
        return with_expressions(
            future_df, {"population": global_mean, "population_source": "'global'"}
        )
    means_df = totals_df.selectExpr(
        "location", f"{location_means()['population']} AS _mean", "true AS _known"
    )
    impute_exprs = {
        "population": f"coalesce(population, if(_known, _mean, {global_mean}))",
        "population_source": "if(population IS NOT NULL, 'row', if(_known, 'location', 'global'))",
    }
    return with_expressions(
        future_df.join(means_df, "location", "left"), impute_exprs
    ).drop("_mean", "_known")


def first_step_features(future_df: DataFrame, start: ForecastStart) -> DataFrame:
    """Return each location's first forecast row, with features computed using the cold-start rules."""
    first_step_df = start.attach(
        first_rows(with_population(future_df, start.defaults), PANEL, 1)
    )
    state = terms(first_step_df.schema[STATE].dataType.names, inside=STATE)
    inputs = state | terms(COVARIATES) | {MONTH: Term(month_of("time_period"))}
    return with_expressions(
        first_step_df, start.features.evaluate(inputs, SQL_BACKEND, forecasting=True)
    ).drop(STATE)
