"""Feature engineering for historical rows, with full and incremental builds."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.features import MONTH, STANDARD_FEATURES, FeatureSet
from panelcast.functions.arithmetic import SQL_BACKEND, Term, terms
from panelcast.functions.periods import month_of
from panelcast.functions.sql import (
    to_aliased_columns,
    inline,
    quoted,
    struct,
    with_expressions,
)
from panelcast.operators.past import PRIOR_ROWS, extend_past, with_past
from panelcast.operators.series import BLOCK, PANEL, Blocks, Series, plan_blocks
from panelcast.runtime import materialize
from panelcast.schema import COVARIATES, MEASURES

# PAST is the lookback state stored with each row. START is the lookback state a series resumes from on refresh.
PAST = "_past"
START = "_start"


def feature_expressions(features: FeatureSet) -> dict[str, Term]:
    """Return a SQL expression for each feature, based on a row's covariates, month and lookback columns."""
    inputs = terms([*COVARIATES, *features.lookback.columns]) | {
        MONTH: Term(month_of("time_period"))
    }
    return features.evaluate(inputs, SQL_BACKEND)


def features_by_block(
    panel_df: DataFrame, blocks: Blocks, features: FeatureSet
) -> DataFrame:
    """Add features like ``build_features``, keeping the block column so later windows can reuse the partitioning."""
    lookback = features.lookback
    exprs = feature_expressions(features) | {"series_position": f"{PRIOR_ROWS} + 1"}
    return with_expressions(
        with_past(blocks.label(panel_df), blocks, lookback), exprs
    ).drop(*lookback.columns)


def build_features(
    panel_df: DataFrame,
    features: FeatureSet = STANDARD_FEATURES,
    series: Series = PANEL,
) -> DataFrame:
    """Add the feature columns and a 1-based ``series_position`` to a typed panel."""
    return features_by_block(panel_df, plan_blocks(panel_df, series), features).drop(
        BLOCK
    )


def build_incremental_features(
    df: DataFrame,
    features: FeatureSet = STANDARD_FEATURES,
    series: Series = PANEL,
    latest_df: DataFrame | None = None,
) -> DataFrame:
    """Build features for complete series, or incrementally for the output of ``rows_to_refresh``.

    For an incremental build, pass the same ``latest_df`` that was passed to ``rows_to_refresh``. Each output row
    includes its lookback state so that later runs can resume from it.
    """
    blocks = plan_blocks(df, series)
    lookback = features.lookback
    labelled_df = blocks.label(df)
    df = with_past(labelled_df.drop(START), blocks, lookback)
    if latest_df is not None:
        # The rows are already partitioned and sorted by block, so this join only shuffles the start states.
        start_states_df = blocks.copy_to_blocks(
            _starts(labelled_df, latest_df, features, series), labelled_df
        )
        joined_df = df.join(start_states_df.hint("merge"), blocks.keys, "left").select(
            *map(quoted, df.columns), START
        )
        df = with_expressions(joined_df, extend_past(START, lookback))
    state_exprs = {
        "series_position": f"bigint({PRIOR_ROWS}) + 1",
        PAST: _pack_past(terms(lookback.columns), features),
    }
    return with_expressions(df, feature_expressions(features) | state_exprs).drop(
        *lookback.columns, BLOCK, START
    )


def rows_to_refresh(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    latest_df: DataFrame,
    features: FeatureSet,
    series: Series = PANEL,
) -> DataFrame:
    """Return incoming rows that are not yet stored, flagged ``is_new``, and the later stored rows they invalidate.

    ``stored_df`` is the output of ``build_incremental_features`` and may omit months before the earliest incoming one.
    ``latest_df`` holds the last stored row of each series. Stored rows are returned with their previous lookback state.

    Incoming and stored rows are only shuffled where their time ranges overlap. The first new row of each series is
    materialized before the join so that Spark can split skewed partitions.
    """
    keys = list(series.keys)
    sort_key = struct(series.order)
    (last_month,) = latest_df.selectExpr("coalesce(max(time_period), '')").first()
    is_late = F.col("time_period") <= last_month
    cutoffs = incoming_df.where(is_late).groupBy(
        F.expr(f"{series.bucket()} AS _bucket")
    )
    cutoffs = F.broadcast(cutoffs.agg(F.min("time_period").alias("_since")))
    # Use an inner join: a semi join would be pushed down into the plan of stored_df and lose its broadcast hint.
    overlap_df = stored_df.join(
        cutoffs, F.expr(f"{series.bucket()} = _bucket AND time_period >= _since")
    )
    state = _pack_past(terms(features.lookback.columns, inside=PAST), features)
    overlap_df = materialize(
        overlap_df.selectExpr(*map(quoted, incoming_df.columns), f"{state} AS {START}"),
        "tails",
        "zstd",
    )

    late_df = incoming_df.where(is_late).join(
        overlap_df, list(series.columns), "left_anti"
    )
    first_new_df = materialize(
        late_df.groupBy(keys).agg(
            *to_aliased_columns({"_first_new": f"min({sort_key})"})
        ),
        "first-new",
    )
    stale_df = (
        overlap_df.join(first_new_df, keys)
        .where(f"{sort_key} > _first_new")
        .drop("_first_new")
    )
    new_df = late_df.unionByName(incoming_df.where(~is_late)).selectExpr(
        "*", "true AS is_new"
    )
    refresh_df = new_df.unionByName(
        stale_df.selectExpr("*", "false AS is_new"), allowMissingColumns=True
    )
    return materialize(refresh_df, "refreshed", "zstd")


def _starts(
    refresh_df: DataFrame, latest_df: DataFrame, features: FeatureSet, series: Series
) -> DataFrame:
    """Return each series' starting lookback state: that of its first stale row, or the state after its last row."""
    keys = list(series.keys)
    lookback = features.lookback
    next_state = lookback.advance(
        terms(lookback.columns, inside=PAST) | terms(MEASURES), SQL_BACKEND
    )
    stale_df = (
        refresh_df.where("NOT is_new")
        .groupBy(keys)
        .agg(*to_aliased_columns({START: f"min_by({START}, {struct(series.order)})"}))
    )
    joined_df = latest_df.join(stale_df, keys, "left")
    return joined_df.selectExpr(
        *keys, f"coalesce({START}, {_pack_past(next_state, features)}) AS {START}"
    )


def _pack_past(lookback_exprs: Mapping[str, Term], features: FeatureSet) -> str:
    return struct(
        {name: f"double({lookback_exprs[name]})" for name in features.lookback.columns}
    )


def lag_report(panel_df: DataFrame, candidate_lags: Iterable[int]) -> DataFrame:
    """Report, for each candidate lag, whether all locations have enough rows and how many do not."""
    lag_checks = (
        {
            "lag_no": f"{lag:d}",
            "smallest_size": "min(count)",
            "short_locations": f"count_if(count <= {lag:d})",
            "is_kept": f"coalesce(min(count) > {lag:d}, false)",
        }
        for lag in candidate_lags
    )
    return panel_df.groupBy("location").count().selectExpr(inline(lag_checks))


def select_lags(
    panel_df: DataFrame, features: FeatureSet = STANDARD_FEATURES
) -> tuple[int, ...]:
    """Return the case lags usable for training, ascending. A lag is excluded if any location has too few rows."""
    candidate_lags = sorted(set(features.case_lags.values()))
    if not candidate_lags:
        return ()
    return tuple(
        sorted(
            row.lag_no
            for row in lag_report(panel_df, candidate_lags).where("is_kept").collect()
        )
    )
