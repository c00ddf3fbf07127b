"""Training, validation and holdout splits."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.features import STANDARD_FEATURES, FeatureSet
from panelcast.functions.sql import (
    to_aliased_columns,
    nested_literal,
    quoted,
    with_expressions,
)
from panelcast.functions.target import transform_target
from panelcast.operators.feature_table import build_features, features_by_block
from panelcast.operators.series import (
    BLOCK,
    PANEL,
    Blocks,
    mark_last,
    number_rows,
    plan_blocks,
    row_at,
    top_rows,
)
from panelcast.runtime import materialize
from panelcast.schema import SEED, TARGET

# Number of latest usable rows held out per location, and the percentage of the rest that a search fits on.
HOLDOUT_ROWS = 6
FIT_PERCENT = 80


def is_usable(names: Sequence[str]) -> str:
    """Return a SQL predicate that requires non-null features and a target that can be log-transformed."""
    return " AND ".join(
        [*(f"{quoted(name)} IS NOT NULL" for name in names), f"{TARGET} > -1"]
    )


def with_label(rows: DataFrame) -> DataFrame:
    """Add ``label``, the transformed case count that models train on."""
    return with_expressions(rows, {"label": transform_target(TARGET)})


def usable_rows(
    panel: DataFrame,
    features: FeatureSet = STANDARD_FEATURES,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Return the labelled rows that have every feature in ``names``. Features are computed before filtering."""

    def build_usable_rows(rows: DataFrame, blocks: Blocks) -> DataFrame:
        return (
            features_by_block(rows, blocks, features)
            .where(is_usable(names or features.names))
            .drop(BLOCK)
        )

    return with_label(_build_by_series_size(panel, build_usable_rows))


def holdout_split(
    panel: DataFrame,
    features: FeatureSet = STANDARD_FEATURES,
    names: Sequence[str] | None = None,
    horizon: int = HOLDOUT_ROWS,
) -> DataFrame:
    """Return ``usable_rows`` with an ``is_holdout`` flag on the last ``horizon`` rows of each location.

    Series that must be split into blocks are computed separately and materialized once in the shared folder. All
    others need one scan and one shuffle.
    """

    def build_split(rows: DataFrame, blocks: Blocks) -> DataFrame:
        usable_df = features_by_block(rows, blocks, features).where(
            is_usable(names or features.names)
        )
        return with_label(
            mark_last(usable_df, blocks, horizon, "is_holdout").drop(BLOCK)
        )

    return _build_by_series_size(panel, build_split)


def _build_by_series_size(
    panel: DataFrame, build: Callable[[DataFrame, Blocks], DataFrame]
) -> DataFrame:
    """Apply ``build`` to short and long series separately, so that short series skip the cross-block joins."""
    blocks = plan_blocks(panel, PANEL)
    if not blocks.cuts:
        return build(panel, blocks)
    short_series_df = build(
        panel.where(~blocks.is_cut), Blocks(PANEL, (), blocks.tasks)
    )
    return short_series_df.unionByName(
        build(materialize(panel.where(blocks.is_cut), "long-series"), blocks)
    )


def fit_row_count(training_rows: int) -> int:
    """Return the number of training rows that a hyperparameter search fits on. The rest are used for validation."""
    return training_rows * FIT_PERCENT // 100


def validation_split(train_df: DataFrame, row_count: int) -> DataFrame:
    """Add ``position`` in panel order, and flag the last 20% of the ``row_count`` rows as ``is_validation``.

    The panel is sorted by location first, so the validation set holds the last *locations*, not the latest months.
    """
    numbered = number_rows(train_df, PANEL.end_to_end(), "position")
    return with_expressions(
        numbered, {"is_validation": f"position > {fit_row_count(row_count)}"}
    )


def validation_predicate(train_df: DataFrame, row_count: int) -> Column:
    """Express ``is_validation`` as a comparison with the first validation row, to avoid numbering every row."""
    if not row_count:
        return F.lit(True)
    sort_keys = train_df.select(*PANEL.columns)
    boundary_row = row_at(sort_keys, PANEL.columns, fit_row_count(row_count) + 1)
    return F.struct(*PANEL.columns) >= nested_literal(
        boundary_row.asDict(), sort_keys.schema
    )


def count_rows_by_split(
    panel: DataFrame,
    features: FeatureSet = STANDARD_FEATURES,
    horizon: int = HOLDOUT_ROWS,
) -> DataFrame:
    """Count the total, warm-up, incomplete, training and holdout rows of each location."""
    is_warmup = f"series_position <= {max(features.case_lags.values(), default=0)}"
    count_exprs = {
        "history_rows": "count(*)",
        "warmup_rows": f"count_if({is_warmup})",
        "incomplete_rows": f"count_if(NOT usable AND NOT {is_warmup})",
        "train_rows": f"greatest(count_if(usable) - {horizon:d}, 0)",
        "holdout_rows": f"least(count_if(usable), {horizon:d})",
    }
    rows = with_expressions(
        build_features(panel, features), {"usable": is_usable(features.names)}
    )
    return rows.groupBy("location").agg(*to_aliased_columns(count_exprs))


def sample_rows(rows: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Return a deterministic sample numbered by ``draw_no``. It depends on row ids and the seed, not on data layout."""
    hashed_df = with_expressions(rows, {"_draw": f"md5(concat('{seed:d}:', row_id))"})
    return top_rows(hashed_df, size, ["_draw", "row_id"], "draw_no").drop("_draw")
