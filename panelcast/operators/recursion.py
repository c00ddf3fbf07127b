"""Recursive multi-step forecasting.

A window function cannot read its own output, so this is the only place where rows are processed sequentially. Spark
partitions and sorts the series. Each task then streams them in Arrow batches, advances all series in a batch one step
at a time, and carries over only the state of the batch's last series. Memory use is independent of series length.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from panelcast.features import MONTH, FeatureSet
from panelcast.functions.arithmetic import NUMPY_BACKEND
from panelcast.functions.periods import month_of
from panelcast.functions.sql import with_expressions
from panelcast.models.model import Model
from panelcast.operators.forecast_start import OVERFLOWED, STATE, STEPS_DONE
from panelcast.operators.series import Series
from panelcast.schema import COVARIATES, TARGET, VALUE_PREFIX

# Optional input columns: observed cases to feed back instead of the prediction, and precomputed raw model outputs.
OBSERVED = "observed_cases"
GIVEN_RAW = "_given_raw"

NEXT_STATE = "next_state"

# Vectorizing across only a few series is mostly overhead, so they are processed individually unless they are short.
FEW_SERIES = 8
SHORT_SERIES = 24
LOOKAHEAD = 512

Arrays = dict[str, np.ndarray]

# Row indices within a batch, the results for those rows, and the updated states.
StepResult = tuple[np.ndarray | slice, Arrays, Arrays]


def walk_forward(
    rows: DataFrame,
    states: DataFrame,
    models: Sequence[Model],
    features: FeatureSet,
    series: Series,
    keep_state: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """Forecast ``rows`` recursively with each model. ``states`` holds the keys and initial ``state`` of each series.

    Adds ``model_name``, ``step``, ``raw``, ``sample_0`` and a ``value__`` column per feature. With ``keep_state``,
    ``next_state`` holds the state after each row. Instead of being joined, each initial state is unioned in as an
    extra row that sorts first in its series. If ``ranges`` is set, the series are range-partitioned into that many
    partitions and the result is sorted.
    """
    double_cols = ["raw", "sample_0", *(VALUE_PREFIX + name for name in features.names)]
    added_fields = [
        StructField("model_name", StringType()),
        StructField("step", IntegerType()),
    ]
    added_fields += [StructField(name, DoubleType()) for name in double_cols]
    if keep_state:
        added_fields.append(StructField(NEXT_STATE, states.schema[STATE].dataType))
    schema = StructType([*rows.schema, *added_fields]).toNullable()
    input_cols = rows.columns

    def forecast_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_states = {}
        for batch, starts, initial_states in _split_rows_and_states(batches):
            inputs = batch_to_arrays(batch, (*COVARIATES, MONTH, OBSERVED, GIVEN_RAW))
            for model in models:
                state = batch_to_arrays(
                    pa.record_batch(initial_states.flatten(), initial_states.type.names)
                )
                if not initial_states[0].is_valid:
                    for name, value in last_states[model.name].items():
                        state[name][0] = value
                results, next_states = _forecast_batch(
                    inputs, starts, state, model, features
                )
                last_states[model.name] = {
                    name: values[-1] for name, values in next_states.items()
                }
                columns = [
                    *batch.select(input_cols).columns,
                    pa.repeat(model.name, len(batch)),
                ]
                columns += [
                    pa.array(next_states[STEPS_DONE].astype(np.int32)),
                    *(as_column(results[n]) for n in double_cols),
                ]
                if keep_state:
                    columns.append(
                        pa.StructArray.from_arrays(
                            list(map(as_column, next_states.values())),
                            list(next_states),
                        )
                    )
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    combined_df = rows.unionByName(
        states.select(*series.keys, STATE), allowMissingColumns=True
    )
    # Repartition by a hash of the keys. Spark would skip a shuffle on the keys themselves if both sides of the union
    # were already partitioned by them, then coalesce each side independently, separating a series from its state.
    partitioned_df = (
        combined_df.repartitionByRange(ranges, *series.keys)
        if ranges
        else combined_df.repartition(F.xxhash64(*series.keys))
    )
    sorted_df = partitioned_df.sortWithinPartitions(*series.columns)
    return with_expressions(sorted_df, {MONTH: month_of("time_period")}).mapInArrow(
        forecast_partition, schema
    )


def batch_to_arrays(
    batch: pa.RecordBatch, names: Sequence[str] | None = None
) -> Arrays:
    """Copy the named columns (all by default) to float arrays, mapping null to NaN. Missing columns are skipped."""
    selected_cols = [
        name for name in batch.schema.names if names is None or name in names
    ]
    return {
        name: batch[name].to_numpy(zero_copy_only=False).astype(float)
        for name in selected_cols
    }


def as_column(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column, mapping NaN to null."""
    return pa.array(values, pa.float64(), from_pandas=True)


def _split_rows_and_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.Array]]:
    """Yield each batch's data rows, series start offsets and initial states.

    The state is null for a series that continues from the previous batch.
    """
    pending_state = None
    for batch in filter(len, batches):
        batch = (
            batch
            if pending_state is None
            else pa.concat_batches([pending_state, batch])
        )
        is_state = batch[STATE].is_valid().to_numpy(zero_copy_only=False)
        pending_state = batch[-1:] if is_state[-1] else None
        row_indices = np.flatnonzero(~is_state)
        starts = np.flatnonzero(np.diff(row_indices, prepend=-2) > 1)
        if len(row_indices):
            yield batch.take(row_indices), starts, batch[STATE].take(
                np.maximum(row_indices[starts] - 1, 0)
            )


def _forecast_batch(
    inputs: Arrays,
    starts: np.ndarray,
    state: Arrays,
    model: Model,
    features: FeatureSet,
) -> tuple[Arrays, Arrays]:
    """Return the forecast results and updated state for every row in a batch."""
    row_count = len(inputs[MONTH])
    results = defaultdict(lambda: np.empty(row_count))
    next_states = defaultdict(lambda: np.empty(row_count))
    with np.errstate(all="ignore"):
        for indices, *outputs in _advance_all_series(
            inputs, starts, np.append(starts[1:], row_count), state, model, features
        ):
            for buffers, arrays in zip((results, next_states), outputs):
                for name, values in arrays.items():
                    buffers[name][indices] = values
    return results, next_states


def _take(arrays: Arrays, at: np.ndarray | slice) -> Arrays:
    return {name: values[at] for name, values in arrays.items()}


def _advance_all_series(
    inputs: Arrays,
    at: np.ndarray,
    ends: np.ndarray,
    state: Arrays,
    model: Model,
    features: FeatureSet,
) -> Iterator[StepResult]:
    """Advance all series one row per step. Once only a few long series remain, finish them individually."""
    while len(at) > FEW_SERIES or 0 < (ends - at).max(initial=0) <= SHORT_SERIES:
        result, state = _step(_take(inputs, at), state, model, features)
        yield at, result, state
        unfinished = at + 1 < ends
        at = at[unfinished] + 1
        ends = ends[unfinished]
        state = _take(state, unfinished)
    for index, (first, end) in enumerate(zip(at, ends)):
        yield from _advance_single_series(
            inputs, first, end, _take(state, slice(index, index + 1)), model, features
        )


def _advance_single_series(
    inputs: Arrays,
    first: int,
    end: int,
    state: Arrays,
    model: Model,
    features: FeatureSet,
) -> Iterator[StepResult]:
    """Advance one long series many rows at a time, with results identical to row-by-row evaluation.

    Each iteration speculatively predicts a lookahead window, feeding back the previous iteration's predictions. Rows
    are accepted up to and including the first changed prediction, because all values fed back to them were correct.
    """
    cases = np.zeros(end)
    while first < end:
        window = slice(first, min(first + LOOKAHEAD, end))
        rows, estimates = _take(inputs, window), cases[window]
        states = {
            name: np.repeat(value, len(estimates)) for name, value in state.items()
        }
        states |= features.lookback.along(state, rows | {TARGET: estimates})
        states[STEPS_DONE] += np.arange(len(estimates))
        states[OVERFLOWED] = np.maximum.accumulate(
            np.concatenate([state[OVERFLOWED], np.isnan(estimates[:-1])])
        )
        result, next_states = _step(rows, states, model, features)
        changed = np.flatnonzero(
            ~np.isclose(result[TARGET], estimates, rtol=0, atol=0, equal_nan=True)
        )
        num_accepted = changed[0] + 1 if len(changed) else len(estimates)
        yield slice(first, first + num_accepted), _take(
            result, slice(num_accepted)
        ), _take(next_states, slice(num_accepted))
        cases[window] = result[TARGET]
        first, state = first + num_accepted, _take(
            next_states, slice(num_accepted - 1, num_accepted)
        )


def _step(
    inputs: Arrays, state: Arrays, model: Model, features: FeatureSet
) -> tuple[Arrays, Arrays]:
    """Predict the next row of each series and update its state with the prediction, or observed cases if present."""
    row = state | inputs
    values = features.evaluate(row, NUMPY_BACKEND, forecasting=True)
    if GIVEN_RAW in inputs:
        raw = inputs[GIVEN_RAW]
    else:
        feature_matrix = np.empty((len(model.features), len(inputs[MONTH])))
        for i, value in enumerate(model.inputs(values, features, NUMPY_BACKEND)):
            feature_matrix[i] = value
        raw = model.predictor.predict(feature_matrix.T)
    observed = inputs.get(OBSERVED, np.nan)
    predicted = np.where(state[OVERFLOWED] > 0, np.nan, model.cases(raw))
    row[TARGET] = NUMPY_BACKEND.fill(observed, predicted)
    progress = {
        STEPS_DONE: state[STEPS_DONE] + 1,
        OVERFLOWED: np.maximum(state[OVERFLOWED], np.isnan(row[TARGET])),
    }
    result = {"raw": raw, "sample_0": predicted, TARGET: row[TARGET]}
    result |= {VALUE_PREFIX + name: value for name, value in values.items()}
    return result, state | features.lookback.advance(row, NUMPY_BACKEND) | progress
