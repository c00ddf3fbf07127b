"""Publish forecasts and their explanations as a versioned release, and compare consecutive releases.

A release contains ``forecasts.csv`` and ``shap_values.csv`` in the forecast job's output format, with ``row_id`` as the
first column, and a ``manifest.json`` with the model name and the schemas of both files.
"""

import json
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.functions.sql import (
    to_aliased_columns,
    double,
    quoted,
    struct,
    text,
    with_expressions,
)
from panelcast.models.predictors import Linear, Trees, flatten_blend
from panelcast.operators.attributions import to_wide_format
from panelcast.operators.explain import BLACK_BOX_METHOD, explain
from panelcast.operators.series import PANEL
from panelcast.plans.prediction import (
    EXPLANATIONS_NAME,
    ForecastInputs,
    sorted_forecasts,
)
from panelcast.runtime import materialize, run_concurrently
from panelcast.schema import ROW_KEY, SHAP_PREFIX
from panelcast.sources.files import read_text, write_text
from panelcast.sources.readers import read_csv
from panelcast.sources.releases import ReleaseStore
from panelcast.sources.sinks import write_csv

FORECASTS_NAME = "forecasts.csv"
MANIFEST_NAME = "manifest.json"

# Attribution changes whose magnitudes are within this tolerance are treated as ties.
CHANGE_TOLERANCE = 1e-9


class PublishedRelease(NamedTuple):
    """The forecasts and explanations published by a single run."""

    number: int
    model_name: str
    forecasts: DataFrame
    explanations: DataFrame


def publish_forecasts(
    inputs: ForecastInputs,
    folder: str,
    validate: Callable[[DataFrame], object] | None = None,
    black_box_method: str = BLACK_BOX_METHOD,
) -> None:
    """Run the forecast job and commit its output as the current release in ``folder`` once all writes succeed.

    ``validate`` is called with the written forecasts before explanations are computed, and can raise to abort the run.
    A failed run propagates its error and leaves existing releases unchanged. No cleanup is needed before the next run.
    """
    spark = inputs.future.sparkSession
    model = inputs.model
    features = inputs.features
    with ReleaseStore(spark, folder).publishing() as path, sorted_forecasts(inputs) as (
        feature_df,
        forecasts,
    ):
        write_forecasts = partial(write_csv, forecasts, f"{path}/{FORECASTS_NAME}")
        run_concurrently(
            spark, write_forecasts, *inputs.quarantines(f"{path}/quarantine")
        )
        if validate:
            validate(forecasts)
        explanations = to_wide_format(
            explain(feature_df, model, features, black_box_method),
            model,
            ROW_KEY,
            features,
        )
        # Exact explainers preserve row order; black-box explainers repartition, so their output must be sorted again.
        if not all(
            isinstance(member, (Linear, Trees))
            for _, member in flatten_blend(model.predictor)
        ):
            explanations = materialize(explanations, "explanations").orderBy(
                *PANEL.columns
            )
        write_csv(explanations, f"{path}/{EXPLANATIONS_NAME}")
        schemas = {
            FORECASTS_NAME: forecasts.schema.jsonValue(),
            EXPLANATIONS_NAME: explanations.schema.jsonValue(),
        }
        write_text(
            spark,
            f"{path}/{MANIFEST_NAME}",
            json.dumps({"model_name": model.name, "schemas": schemas}),
        )


def read_published(
    spark: SparkSession, folder: str, number: int | None = None
) -> PublishedRelease:
    """Read a release (default: current). Both tables come from the same run and are unaffected by later releases."""
    number, path = ReleaseStore(spark, folder).get(number)
    manifest = json.loads(read_text(spark, f"{path}/{MANIFEST_NAME}"))
    schemas = {
        name: StructType.fromJson(manifest["schemas"][name])
        for name in (FORECASTS_NAME, EXPLANATIONS_NAME)
    }
    tables = (
        read_csv(spark, f"{path}/{name}", schema) for name, schema in schemas.items()
    )
    return PublishedRelease(number, manifest["model_name"], *tables)


def compare_releases(
    spark: SparkSession, folder: str, number: int | None = None
) -> DataFrame:
    """Compare each forecast in a release (default: current) with the matching row in the previous release.

    ``explained_raw`` is the expected value plus all attributions. ``main_feature`` is the feature whose attribution
    changed most, with ties broken by name, and ``main_change`` is that change. A feature missing from one model has an
    attribution of 0 there. Columns that depend on the previous release are null for unmatched rows.
    """
    current = read_published(spark, folder, number)
    previous = read_published(spark, folder, current.number - 1)
    columns = {*current.explanations.columns, *previous.explanations.columns}
    shap_columns = sorted(name for name in columns if name.startswith(SHAP_PREFIX))

    def project_release(
        release: PublishedRelease, prefix: str, *extra_exprs: str
    ) -> DataFrame:
        shap_exprs = [
            quoted(name) if name in release.explanations.columns else double(0)
            for name in shap_columns
        ]
        expressions = {
            f"{prefix}explained_raw": " + ".join(["expected_value", *shap_exprs])
        }
        expressions[f"{prefix}shares"] = f"array({', '.join(shap_exprs)})"
        forecasts = release.forecasts.selectExpr(
            *ROW_KEY, *extra_exprs, f"sample_0 AS {prefix}sample_0"
        )
        return forecasts.join(
            release.explanations.select(*ROW_KEY, *to_aliased_columns(expressions)),
            list(ROW_KEY),
        )

    change_exprs = (
        struct(
            {
                "feature": text(name.removeprefix(SHAP_PREFIX)),
                "change": f"shares[{i}] - previous_shares[{i}]",
            }
        )
        for i, name in enumerate(shap_columns)
    )
    step_expr = "step" if "step" in current.forecasts.columns else "int(NULL) AS step"
    joined = project_release(current, "", step_expr).join(
        project_release(previous, "previous_"), list(ROW_KEY), "left"
    )
    joined = with_expressions(joined, {"changes": f"array({', '.join(change_exprs)})"})
    joined = with_expressions(
        joined, {"largest": "array_max(transform(changes, own -> abs(own.change)))"}
    )
    main_change_expr = f"get(filter(changes, own -> abs(own.change) >= largest - {double(CHANGE_TOLERANCE)}), 0)"
    return with_expressions(joined, {"main": main_change_expr}).selectExpr(
        *ROW_KEY,
        "step",
        f"{current.number:d} AS release_no",
        "sample_0",
        "previous_sample_0",
        "explained_raw",
        "previous_explained_raw",
        "main.feature AS main_feature",
        "main.change AS main_change",
    )
