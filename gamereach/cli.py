"""Run the library's jobs from the command line."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gamereach.catalog import GAMES, STORE, Layout, SchemaError
from gamereach.jobs import catalog, exports, features, monitoring, scoring, training
from gamereach.jobs.catalog import open_catalog
from gamereach.model.recipe import Recipe
from gamereach.model.training import TrainingError
from gamereach.operators.forest import ForestSettings
from gamereach.operators.labels import Buckets
from gamereach.operators.profile import profile_missing_values, summarize_columns
from gamereach.operators.scale import fit_scales
from gamereach.runtime import TooLargeError, build_session
from gamereach.sources.records import read_records
from gamereach.sources.tables import stream_parquet
from gamereach.streaming import catalog as catalog_streams
from gamereach.streaming import monitors
from gamereach.streaming import scoring as scoring_streams

Command = Callable[[SparkSession, Namespace], None]
Options = Callable[[ArgumentParser], None]

_PATH_HELP = {
    "buckets": "Parquet table of the ownership ranges and their numbers",
    "catalog": "Parquet table of games, or the output folder of ingest or refresh",
    "crawls": "Parquet table of crawls",
    "files": "CSV file, folder or pattern",
    "model": "output folder of a training job, or one version in it",
    "output": "folder to publish the results in",
    "records": "Parquet table of CSV records",
    "requests": "Parquet table of scoring requests",
    "sheets": "CSV file, folder or pattern with the feature rows to score",
}


def _show(report: DataFrame, n_rows: int = 100) -> None:
    report.show(n_rows, truncate=False)


def _build_training_config(
    spark: SparkSession, args: Namespace, layout: Layout = GAMES
) -> Recipe:
    return Recipe(
        layout=layout,
        max_missing_share=args.max_missing_share,
        significance=args.significance,
        test_share=args.test_share,
        n_folds=args.folds,
        seed=args.seed,
        split_first=args.split_first,
        classes=(
            Buckets.of(spark.read.parquet(args.buckets)).ranges
            if args.buckets
            else None
        ),
        classify=args.classify,
        forest=ForestSettings(args.trees, args.depth, args.bins, args.seed),
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Read catalog CSV files into a typed table, setting bad records aside."""
    catalog.ingest_files(spark, args.files, args.output)


def scan(spark: SparkSession, args: Namespace) -> None:
    """Read any CSV files into one table, with names from their headers and inferred types."""
    catalog.scan_records(read_records(spark, args.files), args.output).printSchema()


def profile(spark: SparkSession, args: Namespace) -> None:
    """Print the catalog's missing values and the statistics of its measures."""
    games = open_catalog(spark, args.catalog)
    _show(profile_missing_values(games.select(GAMES.model_columns)))
    _show(summarize_columns(games, GAMES.measures))


def validate(spark: SparkSession, args: Namespace) -> None:
    """List the values that training would reject, replace or merge."""
    ranges = Buckets.of(spark.read.parquet(args.buckets)).ranges
    problems = catalog.validate(open_catalog(spark, args.catalog), ranges, args.output)
    _show(
        problems.groupBy("column_name", "problem")
        .count()
        .orderBy("column_name", "problem")
    )


def prune(spark: SparkSession, args: Namespace) -> None:
    """Store the catalog without its descriptive and mostly empty columns."""
    _show(catalog.prune(open_catalog(spark, args.catalog), args.output))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge crawls into the stored copy of a catalog."""
    catalog.refresh(
        open_catalog(spark, args.catalog), spark.read.parquet(args.crawls), args.output
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the feature table as CSV, with the fitted state that made it."""
    features.export_features(
        open_catalog(spark, args.catalog),
        args.output,
        _build_training_config(spark, args),
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and publish a model from a catalog table."""
    games = open_catalog(spark, args.catalog)
    recipe = _build_training_config(spark, args)
    recipe = recipe.narrowed_to(games) if args.allow_absent else recipe
    _show(training.train(games, args.output, recipe).report)


def train_from_csv(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and publish a model from catalog CSV files."""
    train_on = exports.train_files if args.by_name else training.train_from_files
    recipe = _build_training_config(spark, args, STORE if args.by_name else GAMES)
    _show(train_on(spark, args.files, args.output, recipe).report)


def prepare_exports(spark: SparkSession, args: Namespace) -> None:
    """Write the feature table of the store's CSV exports, whose columns come by name."""
    exports.prepare_files(
        spark, args.files, args.output, _build_training_config(spark, args, STORE)
    )


def train_and_score(spark: SparkSession, args: Namespace) -> None:
    """Train on the store's CSV exports, then score feature sheets of the same spelling."""
    recipe = _build_training_config(spark, args, STORE)
    exports.train_and_score_files(
        spark, args.files, args.sheets, args.model, args.output, recipe
    )


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Publish the next model version, fitted on a catalog with crawls merged in."""
    games = open_catalog(spark, args.catalog)
    crawls = spark.read.parquet(args.crawls)
    _show(
        training.retrain(
            games, crawls, args.output, _build_training_config(spark, args)
        ).report
    )


def tune(spark: SparkSession, args: Namespace) -> None:
    """Publish the model whose size and depth do best in cross-validation."""
    games = open_catalog(spark, args.catalog)
    _show(training.tune(games, args.output, _build_training_config(spark, args)).report)


def importances(spark: SparkSession, args: Namespace) -> None:
    """Print the features that matter most to a saved model."""
    top = scoring.top_features(spark, args.model, args.top)
    _show(
        top.selectExpr("*", "repeat('#', int(ceil(importance * 40))) AS bar"), args.top
    )


def score_games(spark: SparkSession, args: Namespace) -> None:
    """Score raw catalog rows."""
    scoring.score_games(open_catalog(spark, args.catalog), args.model, args.output)


def score_files(spark: SparkSession, args: Namespace) -> None:
    """Score the records of feature CSV files."""
    scoring.score_feature_files(
        spark,
        args.model,
        args.files,
        args.output,
        already_scaled=args.already_scaled,
        quoting=args.quoting,
        any_spelling=args.any_spelling,
        count_defaults=args.count_defaults,
        carried=args.carry,
    )


def score_requests(spark: SparkSession, args: Namespace) -> None:
    """Score a table of name-value requests."""
    scoring.score_requests(spark.read.parquet(args.requests), args.model, args.output)


def update_predictions(spark: SparkSession, args: Namespace) -> None:
    """Bring stored predictions in line with a catalog, scoring only what changed."""
    games = open_catalog(spark, args.catalog)
    current = scoring.update_predictions(games, args.model, args.output, args.run_id)
    _show(current.groupBy("change_kind").count())


def evaluate_served(spark: SparkSession, args: Namespace) -> None:
    """Report day by day how well answers to requests matched the classes observed next."""
    requests = spark.read.parquet(args.requests)
    crawls = spark.read.parquet(args.crawls)
    report = monitoring.evaluate_served(requests, crawls, args.model, args.output)
    _show(report.orderBy("request_day"))


def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest catalog CSV records as they arrive."""
    records = stream_parquet(spark, args.records)
    catalog_streams.ingest_records(records, args.output, every=args.every).finish()


def stream_refresh(spark: SparkSession, args: Namespace) -> None:
    """Keep the catalog's model columns current as crawls arrive."""
    games = open_catalog(spark, args.catalog)
    crawls = stream_parquet(spark, args.crawls)
    catalog_streams.refresh(games, crawls, args.output, every=args.every).finish()


def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score requests as they arrive, each exactly once."""
    requests = stream_parquet(spark, args.requests)
    scoring_streams.score_requests(
        requests, args.model, args.output, args.every
    ).finish()


def watch_gaps(spark: SparkSession, args: Namespace) -> None:
    """Keep a daily profile of the crawl feed's missing values."""
    monitors.daily_gaps(
        stream_parquet(spark, args.crawls), args.output, every=args.every
    ).finish()


def watch_anova(spark: SparkSession, args: Namespace) -> None:
    """Keep scaler statistics and F values current as crawls revise games."""
    crawls = stream_parquet(spark, args.crawls)
    _show(monitors.running_anova(crawls, args.output, every=args.every).finish())


def watch_tokens(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of the tokens in the crawl feed that training never saw."""
    games = open_catalog(spark, args.catalog)
    crawls = stream_parquet(spark, args.crawls)
    monitors.monitor_new_tokens(
        crawls, Recipe().labelled(games), args.output, every=args.every
    ).finish()


def watch_requests(spark: SparkSession, args: Namespace) -> None:
    """Keep a daily report of how requests differ from the catalog."""
    scales = fit_scales(open_catalog(spark, args.catalog), GAMES.measures)
    requests = stream_parquet(spark, args.requests)
    monitors.monitor_request_drift(requests, scales, args.output, args.every).finish()


def _recipe_options(parser: ArgumentParser) -> None:
    usual = Recipe()
    for flag, default, meaning in (
        (
            "--max-missing-share",
            usual.max_missing_share,
            "columns with more gaps are dropped",
        ),
        (
            "--significance",
            usual.significance,
            "features with a lower p-value are kept",
        ),
        ("--test-share", usual.test_share, "share of the games to hold out"),
        ("--folds", usual.n_folds, "cross-validation folds"),
        ("--seed", usual.seed, "seed of the split and of the forest"),
        ("--trees", usual.forest.n_trees, "trees in the forest"),
        ("--depth", usual.forest.max_depth, "depth limit of a tree, at most 30"),
        ("--bins", usual.forest.max_bins, "thresholds tried per feature"),
    ):
        parser.add_argument(
            flag,
            type=type(default),
            default=default,
            help=f"{meaning} (default {default})",
        )
    parser.add_argument(
        "--buckets", help="code classes in the order of this table of ranges"
    )
    parser.add_argument(
        "--split-first", action="store_true", help="prepare on training games only"
    )
    parser.add_argument(
        "--classify", action="store_true", help="also predict class probabilities"
    )


def _train_options(parser: ArgumentParser) -> None:
    _recipe_options(parser)
    parser.add_argument(
        "--allow-absent", action="store_true", help="skip columns that are absent"
    )


def _train_csv_options(parser: ArgumentParser) -> None:
    _recipe_options(parser)
    parser.add_argument(
        "--by-name",
        action="store_true",
        help="take columns by the store's names, in any order",
    )


def _run_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-id", help="name of the run; a finished run is not done again"
    )


def _file_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--already-scaled", action="store_true", help="do not scale the values"
    )
    parser.add_argument(
        "--quoting", action="store_true", help="names and values may be quoted"
    )
    parser.add_argument(
        "--any-spelling", action="store_true", help="take Peak CCU for peak_ccu"
    )
    parser.add_argument(
        "--count-defaults", action="store_true", help="count features read as 0"
    )
    parser.add_argument(
        "--carry", nargs="+", default=(), help="columns to copy to the predictions"
    )


def _top_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--top", type=int, default=scoring.TOP_FEATURES, help="features to list"
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        help="keep running, with this time between batches, such as '5 minutes'",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gamereach", description=__doc__)
    commands = parser.add_subparsers(metavar="command", required=True)

    def add(run: Command, paths: str, options: Options | None = None) -> None:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for path in paths.split():
            command.add_argument(path, help=_PATH_HELP[path])
        if options:
            options(command)

    add(ingest, "files output")
    add(scan, "files output")
    add(profile, "catalog")
    add(validate, "catalog buckets output")
    add(prune, "catalog output")
    add(refresh, "catalog crawls output")
    add(export, "catalog output", _recipe_options)
    add(train, "catalog output", _train_options)
    add(train_from_csv, "files output", _train_csv_options)
    add(prepare_exports, "files output", _recipe_options)
    add(train_and_score, "files sheets model output", _recipe_options)
    add(retrain, "catalog crawls output", _recipe_options)
    add(tune, "catalog output", _recipe_options)
    add(importances, "model", _top_option)
    add(score_games, "model catalog output")
    add(score_files, "model files output", _file_options)
    add(score_requests, "model requests output")
    add(update_predictions, "model catalog output", _run_option)
    add(evaluate_served, "model requests crawls output")
    add(stream_ingest, "records output", _stream_options)
    add(stream_refresh, "catalog crawls output", _stream_options)
    add(stream_scores, "model requests output", _stream_options)
    add(watch_gaps, "crawls output", _stream_options)
    add(watch_anova, "crawls output", _stream_options)
    add(watch_tokens, "catalog crawls output", _stream_options)
    add(watch_requests, "catalog requests output", _stream_options)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Faults in the input give a message and status 1, not a stack trace."""
    args = build_parser().parse_args(arguments)
    try:
        args.run(build_session(f"gamereach {args.run.__name__}"), args)
    except (FileNotFoundError, SchemaError, TooLargeError, TrainingError) as error:
        print(f"gamereach: {error}", file=sys.stderr)
        return 1
    return 0
