"""The forecast job. It writes ``shap_values.csv`` and rejected input rows alongside the forecasts."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from panelcast.features import STANDARD_FEATURES, FeatureSet
from panelcast.functions.sql import to_aliased_columns, quoted
from panelcast.models.model import Model
from panelcast.operators.attributions import unimputed_inputs, to_wide_format
from panelcast.operators.explain import BLACK_BOX_METHOD, explain
from panelcast.operators.forecast import forecast_direct
from panelcast.operators.forecast_start import ForecastStart, with_population
from panelcast.operators.ingest import parse_future, parse_and_store_history
from panelcast.operators.long_futures import forecast_in_blocks
from panelcast.operators.recursion import walk_forward
from panelcast.operators.series import PANEL, plan_blocks
from panelcast.runtime import cached, materialize, estimate_num_tasks, run_concurrently
from panelcast.schema import CLIMATE, COVARIATES, ROW_KEY, require_columns
from panelcast.sources.files import replacing_all, archive_output, sibling_path
from panelcast.sources.model_store import load_model
from panelcast.sources.readers import read_rows
from panelcast.sources.sinks import write_csv, write_table

EXPLANATIONS_NAME = "shap_values.csv"

# Target number of forecast rows per task when explaining and writing.
FORECASTS_PER_TASK = 20_000


@dataclass(frozen=True)
class ForecastInputs:
    """The model and typed rows for one run, plus the ``rejected`` rows keyed by input name.

    Copies made with ``replace`` share the ``starts`` cache, so several models can reuse one summary of a history.
    """

    model: Model
    history: DataFrame | None
    future: DataFrame
    features: FeatureSet = STANDARD_FEATURES
    rejected: Mapping[str, DataFrame] = field(default_factory=dict)
    starts: dict[tuple[DataFrame, str], ForecastStart] = field(
        default_factory=dict, compare=False, repr=False
    )

    def start(self) -> ForecastStart:
        """Return the initial forecast state, cached per history and feature set."""
        key = self.history, self.features.digest()
        if key not in self.starts:
            self.starts[key] = ForecastStart.from_history(self.history, self.features)
        return self.starts[key]

    def quarantines(self, folder: str) -> list[Callable[[], object]]:
        """Return one callable per input that writes its rejected rows under ``folder``."""
        return [
            partial(write_table, rows, f"{folder}/{name}")
            for name, rows in self.rejected.items()
        ]


def read_inputs(
    spark: SparkSession,
    model: Model,
    history_path: str | None,
    future_path: str,
    features: FeatureSet | None = None,
    strict: bool = False,
) -> ForecastInputs:
    """Read and parse a model's inputs. A bare estimator needs no history."""
    features = model.feature_set(features)
    history = None
    rejected = {}
    raw_future = read_rows(spark, future_path, strict)
    require_columns(raw_future, CLIMATE, "future")
    future, rejected["future"] = parse_future(raw_future)
    if model.is_bundle:
        if history_path is None:
            raise ValueError(
                f"Model {model.name} forecasts from a history, but none was given"
            )
        history, rejected["history"] = parse_and_store_history(
            read_rows(spark, history_path, strict)
        )
    return ForecastInputs(model, history, future, features, rejected)


def predict(
    spark: SparkSession,
    model_path: str,
    history_path: str | None,
    future_path: str,
    output_path: str,
    *,
    model_name: str | None = None,
    features: FeatureSet | None = None,
    allow_pickle: bool = False,
    black_box_method: str = BLACK_BOX_METHOD,
    strict: bool = False,
) -> DataFrame:
    """Forecast the rows of a CSV file or table with a saved model, write forecasts and explanations, and return
    the forecasts.

    A bundle forecasts each location recursively, one month at a time. A bare estimator predicts from each row's
    covariates without reading the history. Feature definitions are saved with the model, so ``features`` is only
    needed for those defined in code. ``black_box_method`` explains models that are neither linear nor tree-based.
    CSV lines with malformed quoting are quarantined, or fail the job if ``strict`` is set.
    """
    output_path = output_path.rstrip("/")
    model = load_model(spark, model_path, model_name, allow_pickle)
    inputs = read_inputs(spark, model, history_path, future_path, features, strict)
    job = partial(
        predict_on_panel,
        model,
        inputs.history,
        inputs.future,
        output_path,
        inputs.features,
        black_box_method,
    )
    return run_concurrently(
        spark, job, *inputs.quarantines(f"{output_path}.quarantine")
    )[0]


def predict_on_panel(
    model: Model,
    history: DataFrame | None,
    future: DataFrame,
    output_path: str,
    features: FeatureSet = STANDARD_FEATURES,
    black_box_method: str = BLACK_BOX_METHOD,
) -> DataFrame:
    """Run the ``predict`` job on typed DataFrames.

    The output has the columns of ``future``, ``sample_0`` and the model's other features, sorted by location and month.
    The returned rows also have ``row_id`` and, for a bundle, ``step``. Existing forecasts and explanations are replaced
    together, and only if both writes succeed.
    """
    spark = future.sparkSession
    rows, forecasts = materialize_forecasts(model, history, future, features)
    metadata_cols = ["row_id"] if "step" in future.columns else ["row_id", "step"]
    with replacing_all(
        spark, output_path, sibling_path(output_path, EXPLANATIONS_NAME)
    ) as (forecasts_path, shap_path):
        run_concurrently(
            spark,
            partial(
                write_csv,
                forecasts.orderBy(*PANEL.columns).drop(*metadata_cols),
                forecasts_path,
            ),
            partial(
                write_explanations, rows, model, shap_path, features, black_box_method
            ),
        )
    return forecasts


def materialize_forecasts(
    model: Model, history: DataFrame | None, future: DataFrame, features: FeatureSet
) -> tuple[DataFrame, DataFrame]:
    """Materialize the forecasts and return two views of them: the input for explanations and the job's output."""
    rows = materialize(
        _forecast(
            model,
            history,
            future.withColumnsRenamed(_passthrough_aliases(future)),
            features,
        ),
        "forecasts",
    )
    return rows, _select_output_columns(rows, model, future, features)


@contextmanager
def sorted_forecasts(inputs: ForecastInputs) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the same views as ``materialize_forecasts``, cached in panel order so that outputs need no further sort.

    Short series are forecast in that order. If any series is long, the rows are range-partitioned and sorted
    afterwards, which spreads that series across tasks.
    """
    model, features = inputs.model, inputs.features
    future = inputs.future.withColumnsRenamed(_passthrough_aliases(inputs.future))
    num_tasks = estimate_num_tasks(future.count(), FORECASTS_PER_TASK)
    if (
        model.is_bundle
        and not isinstance(model.predictor, Transformer)
        and not plan_blocks(future, PANEL).cuts
    ):
        start = inputs.start()
        prepared_future = with_population(future, start.defaults)
        states = start.states_for(future)
        rows = walk_forward(
            prepared_future, states, [model], features, PANEL, ranges=num_tasks
        ).drop("model_name")
    else:
        rows = materialize(
            _forecast(model, inputs.history, future, features), "forecasts"
        )
        rows = rows.repartitionByRange(num_tasks, *PANEL.columns).sortWithinPartitions(
            *PANEL.columns
        )
    with cached(rows):
        yield rows, _select_output_columns(rows, model, inputs.future, features)


def _passthrough_aliases(future: DataFrame) -> dict[str, str]:
    """Map passthrough columns to temporary aliases to avoid collisions with internal column names."""
    passthrough_cols = [
        name for name in future.columns if name not in (*ROW_KEY, *COVARIATES)
    ]
    return {name: f"_extra{index}" for index, name in enumerate(passthrough_cols)}


def _forecast(
    model: Model, history: DataFrame | None, future: DataFrame, features: FeatureSet
) -> DataFrame:
    if model.is_bundle:
        return forecast_in_blocks(
            future, ForecastStart.from_history(history, features), model
        )
    return forecast_direct(future, model)


def _select_output_columns(
    rows: DataFrame, model: Model, future: DataFrame, features: FeatureSet
) -> DataFrame:
    aliases = _passthrough_aliases(future)
    output_cols = {
        name: aliases.get(name, name)
        for name in (*future.columns, "population")
        if name != "row_id"
    }
    output_cols["sample_0"] = "sample_0"
    output_cols |= {
        name: value
        for name, value in unimputed_inputs(model, features).items()
        if name not in output_cols
    }
    metadata_cols = {
        name: quoted(name)
        for name in ("row_id", "step")
        if name in rows.columns and name not in output_cols
    }
    return rows.select(*to_aliased_columns(metadata_cols | output_cols))


def write_explanations(
    forecasts: DataFrame,
    model: Model,
    path: str,
    features: FeatureSet = STANDARD_FEATURES,
    black_box_method: str = BLACK_BOX_METHOD,
) -> DataFrame:
    """Compute explanations for materialized forecasts, write them as CSV in panel order, and return them with ``row_id``.

    If there are no forecasts, nothing is written and any explanations from a previous run are archived.
    """
    explanations = to_wide_format(
        explain(forecasts, model, features, black_box_method), model, ROW_KEY, features
    )
    if forecasts.isEmpty():
        archive_output(forecasts.sparkSession, path)
        return explanations
    explanations = materialize(explanations, "explanations")
    write_csv(explanations.orderBy(*PANEL.columns).drop("row_id"), path)
    return explanations
