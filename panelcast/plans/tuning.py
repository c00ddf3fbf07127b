"""Hyperparameter tuning job: run a grid search over model sizes, report every candidate, and save the best model."""

import json
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from panelcast.features import STANDARD_FEATURES, FeatureSet
from panelcast.functions.metrics import OBJECTIVES
from panelcast.models.families import FAMILIES, fit_inputs
from panelcast.models.fitting import NoUsableRowsError, build_model
from panelcast.models.tuning import SIZE_GRID, GridPoint, fit_grid, rank_grid
from panelcast.operators.quantiles import approximate_medians
from panelcast.operators.splits import fit_row_count, validation_predicate
from panelcast.runtime import run_concurrently
from panelcast.schema import SEED
from panelcast.sources.model_store import save_model
from panelcast.sources.sinks import write_table


def tune(
    training_df: DataFrame,
    folder: str,
    grid: Sequence[GridPoint] = SIZE_GRID,
    objective: str = "rmse",
    features: FeatureSet = STANDARD_FEATURES,
    seed: int = SEED,
) -> DataFrame:
    """Fit each candidate on the first 80% of the materialized labelled rows, in panel order, and rank on the rest.

    Writes ``leaderboard`` and ``model`` (the best candidate with its hyperparameters) under ``folder``, and returns
    the leaderboard.
    """
    if not grid or objective not in OBJECTIVES:
        raise ValueError(
            f"Tuning needs a grid and one of the objectives {', '.join(OBJECTIVES)}"
        )
    spark = training_df.sparkSession
    feature_names = features.names
    row_count = training_df.count()
    if not fit_row_count(row_count):
        raise NoUsableRowsError()
    split_df = training_df.withColumn(
        "is_validation", validation_predicate(training_df, row_count)
    )
    fit_df = split_df.where("NOT is_validation")
    candidates = ((FAMILIES[point.family], point.settings) for point in grid)
    with fit_inputs(fit_df, feature_names, fit_row_count(row_count), candidates) as (
        vectors,
        shared,
    ):
        fit = partial(fit_grid, vectors, feature_names, grid, seed, shared)
        fitted, medians = run_concurrently(
            spark, fit, partial(approximate_medians, fit_df, feature_names)
        )

    leaderboard = write_table(
        rank_grid(split_df, feature_names, fitted, objective), f"{folder}/leaderboard"
    )
    best = GridPoint(*leaderboard.where("place = 1").select(*GridPoint._fields).first())
    model = build_model(
        best.family, fitted[best], feature_names, medians, features, objective
    )
    save_model(
        spark,
        replace(model, settings=json.dumps({**best.settings, "seed": seed})),
        f"{folder}/model",
    )
    return leaderboard
