"""Parallel forecasting for series whose horizon is too long for a single task.

Each step depends on the previous one, so a series is split into blocks that run in parallel from *estimated* start
states. Each block's end state then corrects the start state of the next, and blocks whose start state changed are
recomputed (based on the parareal method of Lions, Maday and Turinici, 2001). Lag effects decay quickly and running
moments change little, so any number of blocks converges in a few passes. In the worst case, one block converges
per pass.
"""

from collections import Counter
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arithmetic import NUMPY_BACKEND
from panelcast.functions.moments import Moments
from panelcast.models.model import Model
from panelcast.operators.forecast import forecast
from panelcast.operators.forecast_start import (
    OVERFLOWED,
    STATE,
    STEPS_DONE,
    ForecastStart,
    with_population,
)
from panelcast.operators.past import PRIOR_ROWS, Lookback
from panelcast.operators.recursion import NEXT_STATE, walk_forward
from panelcast.operators.series import BLOCK, PANEL, Blocks, Series, plan_blocks
from panelcast.runtime import materialize, create_small_df

# Session config: repeated passes multiply the work, so a series is only split if it spans at least this many blocks.
MIN_FUTURE_BLOCKS = "spark.panelcast.minFutureBlocks"
DEFAULT_MIN_FUTURE_BLOCKS = 32

# Relative tolerance for comparing states, which allows for floating-point differences due to summation order.
STATE_TOLERANCE = 1e-11

State = dict[str, np.float64]
States = dict[tuple, State]


def forecast_in_blocks(
    future: DataFrame,
    start: ForecastStart,
    model: Model,
    series: Series = PANEL,
    agreement: float = STATE_TOLERANCE,
) -> DataFrame:
    """Return the same rows as ``forecast``, splitting very long series across tasks.

    ``agreement`` is the relative convergence tolerance; 0 gives bitwise-identical results. Only one state per block is
    collected to the driver, and ``plan_blocks`` limits the number of blocks. MLlib models cannot run inside
    ``walk_forward``, so their series are not split.
    """
    blocks = (
        Blocks(series, ())
        if isinstance(model.predictor, Transformer)
        else _plan_long_series_blocks(future, series)
    )
    if not blocks.cuts:
        return forecast(future, start, model, series)
    long_df = materialize(
        blocks.label(with_population(future.where(blocks.is_cut), start.defaults)),
        "long-futures",
    )
    block_series = Series(tuple(blocks.keys), series.order)
    initial_states_df = start.states_for(long_df, block_series).select(
        *block_series.keys, STATE
    )

    def run_pass(start_states: States, keep_state: bool) -> DataFrame:
        records = (
            dict(zip(block_series.keys, key)) | {STATE: state}
            for key, state in start_states.items()
        )
        states_df = create_small_df(
            long_df.sparkSession, records, initial_states_df.schema.simpleString()
        )
        pending_df = long_df.join(
            F.broadcast(states_df.select(*block_series.keys)), blocks.keys, "left_semi"
        ).select(*long_df)
        return walk_forward(
            pending_df, states_df, [model], start.features, block_series, keep_state
        ).drop("model_name")

    start_states, end_states = {}, {}
    changed = _collect_states(initial_states_df)
    while changed:
        start_states |= changed
        end_states |= _collect_states(
            run_pass(changed, True)
            .groupBy(*block_series.keys)
            .agg(F.max_by(NEXT_STATE, "step"))
        )
        corrected = _corrected_starts(start_states, end_states, start.features.lookback)
        changed = {
            key: state
            for key, state in corrected.items()
            if not _states_match(state, start_states[key], agreement)
        }
    short_forecasts_df = forecast(future.where(~blocks.is_cut), start, model, series)
    return short_forecasts_df.unionByName(run_pass(start_states, False).drop(BLOCK))


def _plan_long_series_blocks(future: DataFrame, series: Series) -> Blocks:
    min_blocks = int(
        future.sparkSession.conf.get(MIN_FUTURE_BLOCKS, str(DEFAULT_MIN_FUTURE_BLOCKS))
    )
    boundaries = plan_blocks(future, series).cuts
    num_keys = len(series.keys)
    counts = Counter(boundary[:num_keys] for boundary in boundaries)
    return Blocks(
        series,
        tuple(
            boundary
            for boundary in boundaries
            if counts[boundary[:num_keys]] + 1 >= min_blocks
        ),
    )


def _collect_states(states_df: DataFrame) -> States:
    return {
        tuple(key): dict(zip(state.__fields__, np.array(state, float)))
        for *key, state in states_df.collect()
    }


def _states_match(one: State, other: State, agreement: float) -> bool:
    return np.allclose(
        list(one.values()),
        [other[name] for name in one],
        rtol=agreement,
        atol=0,
        equal_nan=True,
    )


def _corrected_starts(
    start_states: States, end_states: Mapping[tuple, State], lookback: Lookback
) -> States:
    """Start each block from the previous block's adjusted end state. The first block of each series is unchanged."""
    corrected = dict(start_states)
    for prev_key, key in pairwise(sorted(start_states)):
        if prev_key[:-1] == key[:-1]:
            corrected[key] = _adjust_end_state(
                start_states[prev_key],
                end_states[prev_key],
                corrected[prev_key],
                lookback,
            )
    return corrected


def _adjust_end_state(
    start: State, end: State, new_start: State, lookback: Lookback
) -> State:
    """Estimate a block's end state from ``new_start``, assuming the same predictions as from ``start``."""
    if _states_match(start, new_start, 0):
        return end
    new_end = end | {
        name: end[name] - start[name] + new_start[name]
        for name in (PRIOR_ROWS, STEPS_DONE, OVERFLOWED)
    }
    new_end[OVERFLOWED] = np.minimum(new_end[OVERFLOWED], 1.0)
    with np.errstate(all="ignore"):
        for measure in lookback.running:
            start_moments, end_moments = Moments.read(start, measure), Moments.read(
                end, measure
            )
            delta = Moments(*np.subtract(end_moments, start_moments))
            delta = delta._replace(
                scatter=np.maximum(
                    delta.scatter - start_moments.scatter_between(delta, NUMPY_BACKEND),
                    0.0,
                )
            )
            new_end |= (
                Moments.read(new_start, measure)
                .merge(delta, NUMPY_BACKEND)
                .named(measure)
            )
    return new_end
