"""Command-line entry point. Run with ``python -m panelcast <job>`` or ``spark-submit``."""

import argparse
import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from panelcast.features import FeatureSet
from panelcast.models.families import LeastSquares
from panelcast.models.search import Budget
from panelcast.operators.explain import BLACK_BOX_METHOD
from panelcast.operators.ingest import parse_history
from panelcast.plans.ingestion import convert, recover_history
from panelcast.plans.prediction import predict, read_inputs
from panelcast.plans.promotion import promote_model, retrain
from panelcast.plans.publication import publish_forecasts
from panelcast.plans.training import BY_GRID, TrainingOptions, train, training_report
from panelcast.runtime import PREFERRED_SETTINGS
from panelcast.sources.model_store import load_model
from panelcast.sources.readers import read_rows
from panelcast.sources.releases import ReleaseStore
from panelcast.sources.sinks import write_table

_SOURCE_HELP = "a CSV or Parquet path, or table:<name>"
_STRICT_HELP = "fail on a CSV line with broken quoting, instead of quarantining it"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Explainable forecasts of monthly case counts."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    convert_parser = subparsers.add_parser(
        "convert", help="turn an export with a column per month into a panel"
    )
    convert_parser.add_argument("export", help=_SOURCE_HELP)
    convert_parser.add_argument("output", help="the folder of CSV files to write")

    recover_parser = subparsers.add_parser(
        "recover", help="store the sound records of a damaged CSV history"
    )
    recover_parser.add_argument("history", help="a CSV file or a folder of them")
    recover_parser.add_argument(
        "output", help="the folder for the tables rows and quarantine"
    )
    recover_parser.add_argument("--strict", action="store_true", help=_STRICT_HELP)

    train_parser = subparsers.add_parser(
        "train", help="search, evaluate and save a model"
    )
    train_parser.add_argument("history", help=_SOURCE_HELP)
    train_parser.add_argument(
        "model", help="the folder to save the model in; its reports go beside it"
    )
    train_parser.add_argument(
        "--features",
        help="a JSON file of feature definitions, in place of the built-in ones",
    )
    train_parser.add_argument(
        "--all-lags",
        action="store_true",
        help="keep case lags that some location is too short for",
    )
    train_parser.add_argument("--strict", action="store_true", help=_STRICT_HELP)
    train_parser.add_argument(
        "--time-limits",
        nargs=2,
        type=float,
        default=(BY_GRID.evaluation_budget.seconds, BY_GRID.final_budget.seconds),
        metavar=("EVALUATION", "FINAL"),
        help="the seconds after which each search has to be done, or inf; by default %(default)s",
    )
    train_parser.add_argument(
        "--patience",
        type=float,
        default=math.inf,
        help="seconds without gain that end --thorough",
    )
    method_group = train_parser.add_mutually_exclusive_group()
    method_group.add_argument(
        "--thorough",
        action="store_true",
        help="use the time left after the grids for random settings",
    )
    method_group.add_argument(
        "--least-squares",
        action="store_true",
        help="fit one linear model instead of searching",
    )

    predict_parser = subparsers.add_parser(
        "predict", help="forecast with a saved model, and explain each forecast"
    )
    _add_forecast_arguments(
        predict_parser,
        "the folder of CSV files to write; the explanations go beside it",
    )
    publish_parser = subparsers.add_parser(
        "publish",
        help="the same, as a new release that readers get whole or not at all",
    )
    _add_forecast_arguments(publish_parser, "the folder of releases")

    adopt_parser = subparsers.add_parser(
        "adopt", help="make a saved model the live one of a registry"
    )
    _add_model_arguments(adopt_parser)
    adopt_parser.add_argument(
        "registry", help="the folder that forecasts then name as their model"
    )

    retrain_parser = subparsers.add_parser(
        "retrain", help="train a challenger, which goes live if it beats the live model"
    )
    retrain_parser.add_argument("history", help=_SOURCE_HELP)
    retrain_parser.add_argument(
        "registry", help="a folder in which a model has been adopted"
    )

    restore_parser = subparsers.add_parser(
        "restore", help="make an earlier model or release of forecasts current again"
    )
    restore_parser.add_argument("folder", help="a registry, or a folder of releases")
    restore_parser.add_argument("number", type=int, help="the release, counted from 1")
    return parser


def _add_model_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "model", help="the folder of a saved model, a table of models, or a registry"
    )
    parser.add_argument(
        "--model-name", help="which model to use from a table of several"
    )
    parser.add_argument(
        "--allow-pickle",
        action="store_true",
        help="load a pickled model that you trust",
    )


def _add_forecast_arguments(parser: argparse.ArgumentParser, output_help: str) -> None:
    _add_model_arguments(parser)
    parser.add_argument("history", help=_SOURCE_HELP)
    parser.add_argument("future", help=_SOURCE_HELP)
    parser.add_argument("output", help=output_help)
    parser.add_argument("--strict", action="store_true", help=_STRICT_HELP)
    parser.add_argument(
        "--black-box-method",
        choices=("exact", "permutation", "kernel"),
        default=BLACK_BOX_METHOD,
        help="how to explain a model that is neither linear nor trees",
    )


def _build_training_options(
    spark: SparkSession, args: argparse.Namespace
) -> TrainingOptions:
    evaluation_budget, final_budget = (
        Budget(seconds, args.thorough, args.patience) for seconds in args.time_limits
    )
    options = TrainingOptions(
        evaluation_budget=evaluation_budget, final_budget=final_budget
    )
    if args.features:
        features_json = spark.read.text(args.features, wholetext=True).first().value
        options = replace(options, features=FeatureSet.from_json(features_json))
    if args.all_lags:
        options = replace(options, lags=tuple(options.features.case_lags.values()))
    return replace(options, regressor=LeastSquares()) if args.least_squares else options


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested job."""
    args = _build_parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"panelcast {args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    for name, value in PREFERRED_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    if args.job == "convert":
        convert(spark, args.export, args.output)
    elif args.job == "recover":
        recover_history(spark, args.history, args.output, args.strict).groupBy(
            "status"
        ).count().show()
    elif args.job == "train":
        model = train(
            spark,
            args.history,
            args.model,
            _build_training_options(spark, args),
            args.strict,
        )
        training_report(spark, model).show(vertical=True, truncate=False)
    elif args.job == "predict":
        paths = args.model, args.history, args.future, args.output
        options = {
            name: vars(args)[name]
            for name in ("model_name", "allow_pickle", "black_box_method", "strict")
        }
        predict(spark, *paths, **options)
    elif args.job == "publish":
        model = load_model(spark, args.model, args.model_name, args.allow_pickle)
        inputs = read_inputs(
            spark, model, args.history, args.future, strict=args.strict
        )
        publish_forecasts(inputs, args.output, black_box_method=args.black_box_method)
    elif args.job == "adopt":
        promote_model(
            spark,
            load_model(spark, args.model, args.model_name, args.allow_pickle),
            args.registry,
        )
    elif args.job == "retrain":
        history_df, rejected_df = parse_history(read_rows(spark, args.history))
        write_table(rejected_df, f"{args.registry.rstrip('/')}.quarantine")
        retrain(history_df, args.registry).show(vertical=True, truncate=False)
    else:
        ReleaseStore(spark, args.folder).restore(args.number)


if __name__ == "__main__":
    main()
