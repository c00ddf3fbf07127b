"""Persisted forecast tables that later runs extend or revise."""

from itertools import count

from pyspark.sql import DataFrame

from panelcast.features import STANDARD_FEATURES, FeatureSet
from panelcast.functions.sql import quoted, text, with_expressions
from panelcast.models.model import Model
from panelcast.operators.forecast import forecast, forecast_from_states
from panelcast.operators.forecast_start import (
    STATE,
    STEPS_DONE,
    ForecastStart,
    with_population,
)
from panelcast.operators.ingest import add_step_numbers
from panelcast.operators.recursion import NEXT_STATE, OBSERVED
from panelcast.operators.series import PANEL, last_rows
from panelcast.plans.updates import INITIAL_BATCH, Store
from panelcast.runtime import materialize, create_small_df
from panelcast.schema import COVARIATES, MEASURES, PANEL_KEY, ROW_KEY, TARGET
from panelcast.sources.batch_table import BatchTable


class ResumableForecast(Store):
    """A forecast computed incrementally over several runs, with the same result as a single run."""

    @property
    def forecasts(self) -> BatchTable:
        """The completed forecast rows, each tagged with the ``run_no`` that produced it."""
        return self.table("forecasts")

    @property
    def _states(self) -> BatchTable:
        return self.table("states", PANEL.keys)

    def begin(self, start: ForecastStart) -> None:
        """Persist the initial states and defaults so that later runs do not read the history."""
        defaults = create_small_df(
            self.spark,
            [start.defaults],
            ", ".join(f"{name} DOUBLE" for name in MEASURES),
        )
        self.table("defaults").write(defaults.coalesce(1), INITIAL_BATCH)
        self._states.write(start.states, INITIAL_BATCH)

    def run(
        self,
        future: DataFrame,
        model: Model,
        last_step: int | None = None,
        features: FeatureSet = STANDARD_FEATURES,
    ) -> None:
        """Forecast the pending steps up to ``last_step``, completing any interrupted run first."""
        run_no = next(
            number for number in count(1) if not self._states.has(f"run{number}")
        )
        batch = f"run{run_no}"
        was_interrupted = self.forecasts.has(batch)
        if not was_interrupted:
            start = ForecastStart(
                self._states.read(),
                self.table("defaults").read().first().asDict(),
                features,
            )
            progress = start.states.selectExpr(
                "location", f"{STATE}.{STEPS_DONE} AS _done"
            )
            predicate = "step > coalesce(_done, 0)" + (
                "" if last_step is None else f" AND step <= {last_step:d}"
            )
            pending = (
                add_step_numbers(future)
                .join(progress, "location", "left")
                .where(predicate)
                .drop("step", "_done")
            )
            pending = with_population(pending, start.defaults)
            forecasts = forecast_from_states(
                pending, start.states_for(future), model, features, keep_state=True
            )
            output_exprs = (
                *map(quoted, future.columns),
                "step",
                f"{run_no} AS run_no",
                "sample_0",
                NEXT_STATE,
            )
            forecasts = materialize(forecasts.selectExpr(*output_exprs), "run")
            if run_no > 1 and forecasts.isEmpty():
                return
            self.forecasts.write(forecasts, batch)
        latest_rows = last_rows(self.forecasts.changes(batch), PANEL, 1)
        self._states.write(
            latest_rows.selectExpr("location", f"{NEXT_STATE} AS {STATE}"), batch
        )
        if was_interrupted:
            self.run(future, model, last_step, features)


class RollingForecast(Store):
    """Persisted forecasts that are rolled forward as actuals arrive for their earliest months."""

    @property
    def forecasts(self) -> BatchTable:
        """The initial forecast for each future row, plus its observed cases or, if unobserved, its current forecast."""
        return self.table("forecasts", ("location", "row_id"))

    def begin(self, future: DataFrame, start: ForecastStart, model: Model) -> None:
        """Compute and persist the initial forecasts."""
        initial_forecasts = forecast(future, start, model).select(
            *ROW_KEY, *COVARIATES, "step", "sample_0"
        )
        extra_columns = {OBSERVED: "double(NULL)", "previous_sample_0": "sample_0"}
        self.forecasts.write(
            with_expressions(initial_forecasts, extra_columns), INITIAL_BATCH
        )

    def feed_back(
        self, actuals: DataFrame, cutoff: str, start: ForecastStart, model: Model
    ) -> None:
        """Recompute forecasts using ``actuals`` in place of predictions for months up to and including ``cutoff``.

        Only locations whose actuals differ from the stored values are recomputed and upserted, so revised actuals are
        always applied and repeating a call is a no-op.
        """
        observed = actuals.where(f"time_period <= {text(cutoff)}").selectExpr(
            *PANEL_KEY, f"{TARGET} AS {OBSERVED}"
        )
        stored = self.forecasts.read().selectExpr(
            *ROW_KEY, *COVARIATES, "previous_sample_0", f"{OBSERVED} AS _before"
        )
        joined = stored.join(observed, list(PANEL_KEY), "left")
        affected = materialize(
            joined.where(f"NOT _before <=> {OBSERVED}").select("location").distinct(),
            "affected",
        )
        if affected.isEmpty():
            return
        affected_rows = materialize(
            joined.join(affected, "location", "left_semi").drop("_before"), "observed"
        )
        revised = forecast(affected_rows, start, model).selectExpr(
            *affected_rows.columns,
            "step",
            f"if({OBSERVED} IS NULL, sample_0, NULL) AS sample_0",
        )
        self.forecasts.write(revised, f"revision{len(self.forecasts.batches())}")
