"""Reshape and aggregate SHAP attributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.features import STANDARD_FEATURES, FeatureSet
from panelcast.functions.sql import (
    to_aliased_columns,
    double,
    inline,
    quoted,
    struct,
    text,
)
from panelcast.models.model import Model
from panelcast.operators.scoring import input_expressions
from panelcast.operators.series import top_rows
from panelcast.schema import SHAP_PREFIX, VALUE_PREFIX

# Features with a value range below this are plotted at the midpoint of the colour scale.
RANGE_TOLERANCE = 1e-9


def _shap_column(name: str) -> str:
    return quoted(SHAP_PREFIX + name)


def unimputed_inputs(
    model: Model, features: FeatureSet = STANDARD_FEATURES
) -> dict[str, str]:
    """Return the SQL expression for each model input before imputation, keyed by feature name."""
    known_names = model.known_features(features)
    return {
        name: quoted(VALUE_PREFIX + name) if name in known_names else double(0)
        for name in model.features
    }


def to_wide_format(
    shap_df: DataFrame,
    model: Model,
    keys: Sequence[str],
    features: FeatureSet = STANDARD_FEATURES,
) -> DataFrame:
    """Select the explanations file columns: ``keys``, ``expected_value``, SHAP values, then feature values."""
    values = {
        VALUE_PREFIX + name: value
        for name, value in unimputed_inputs(model, features).items()
    }
    return shap_df.select(
        *keys,
        "expected_value",
        *map(_shap_column, model.features),
        *to_aliased_columns(values),
    )


def to_long_format(
    shap_df: DataFrame,
    model: Model,
    keys: Sequence[str],
    *extra_cols: str,
    features: FeatureSet = STANDARD_FEATURES,
) -> DataFrame:
    """Unpivot to one row per input row and feature, with the imputed model input as ``feature_value``."""
    inputs = input_expressions(model, features, VALUE_PREFIX)
    feature_exprs = (
        {
            "feature": text(name),
            "feature_value": value,
            "shap_value": _shap_column(name),
        }
        for name, value in zip(model.features, inputs)
    )
    return shap_df.selectExpr(
        *keys, inline(feature_exprs), "expected_value", *extra_cols
    )


def rank_features(shap_df: DataFrame, model: Model) -> DataFrame:
    """Rank features by descending global importance, returning ``feature``, ``mean_abs_shap`` and ``place``."""
    means = (
        {"feature": text(name), "mean_abs_shap": f"avg(abs({_shap_column(name)}))"}
        for name in model.features
    )
    return top_rows(
        shap_df.selectExpr(inline(means)),
        len(model.features),
        [F.desc("mean_abs_shap"), "feature"],
    )


def summary_plot_points(
    shap_df: DataFrame, model: Model, features: FeatureSet = STANDARD_FEATURES
) -> DataFrame:
    """Return summary plot points: each SHAP value with its feature's rank and min-max scaled value.

    ``shap_df`` is scanned twice; the first pass computes the ranks and ranges.
    """
    values = unimputed_inputs(model, features)
    stat_exprs = (
        f"struct(avg(abs({_shap_column(name)})), min({value}), max({value}))"
        for name, value in values.items()
    )
    feature_stats = dict(zip(values, shap_df.selectExpr(*stat_exprs).first()))
    ranking = sorted(values, key=lambda name: (-(feature_stats[name][0] or 0.0), name))

    def min_max_scale(name: str) -> str:
        _, min_value, max_value = feature_stats[name]
        if min_value is None or max_value - min_value < RANGE_TOLERANCE:
            return f"if({values[name]} IS NULL, NULL, 0.5D)"
        return (
            f"({values[name]} - {double(min_value)}) / {double(max_value - min_value)}"
        )

    points = (
        {
            "feature": text(name),
            "feature_place": str(rank),
            "shap_value": _shap_column(name),
            "scaled_value": min_max_scale(name),
        }
        for rank, name in enumerate(ranking, 1)
    )
    return shap_df.selectExpr("row_id", inline(points))


def top_features_by(
    shap_df: DataFrame, model: Model, key: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` features per ``key`` by mean absolute SHAP value, along with their signed means."""
    means = (
        struct(
            {
                "weakness": f"-avg(abs({_shap_column(name)}))",
                "feature": text(name),
                "mean_shap": f"avg({_shap_column(name)})",
            }
        )
        for name in model.features
    )
    top_features_expr = f"slice(sort_array(array({', '.join(means)})), 1, {top_n:d})"
    return (
        shap_df.groupBy(key)
        .agg(*to_aliased_columns({"strongest": top_features_expr}))
        .selectExpr(key, "posexplode(strongest) AS (rank, top)")
        .selectExpr(
            key,
            "rank + 1 AS place",
            "top.feature",
            "abs(top.weakness) AS mean_abs_shap",
            "top.mean_shap",
        )
    )


def group_effects(
    shap_df: DataFrame, key: str, groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Sum each row's SHAP values by feature group, then return the mean and mean absolute sum per ``key`` and group."""
    effects = (
        {"feature_group": text(group), "effect": " + ".join(map(_shap_column, names))}
        for group, names in groups.items()
    )
    aggregates = {
        "forecast_rows": "count(*)",
        "mean_effect": "avg(effect)",
        "mean_abs_effect": "avg(abs(effect))",
    }
    return (
        shap_df.selectExpr(key, inline(effects))
        .groupBy(key, "feature_group")
        .agg(*to_aliased_columns(aggregates))
    )
