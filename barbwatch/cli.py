"""Command-line interface with one subcommand per job. See ``python -m barbwatch --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from barbwatch.errors import BarbwatchError
from barbwatch.functions import text
from barbwatch.functions.keywords import DEFAULT_KEYWORDS
from barbwatch.model import NUM_BUCKETS
from barbwatch.operators.classifier import DEFAULT_FIT_SETTINGS, FitSettings
from barbwatch.operators.labelling import label_comments
from barbwatch.operators.sampling import SAMPLE_SIZE
from barbwatch.plans import (
    calibration,
    cleaned_folders,
    end_to_end,
    export,
    features,
    idf_history,
    ingest,
    intake,
    latest_comments,
    preprocess,
    relabel,
    release,
    scoring,
    training,
)
from barbwatch.queries.catalog import all_queries
from barbwatch.session import session_builder
from barbwatch.sources import schemas
from barbwatch.sources.csv_intake import Columns
from barbwatch.sources.model_store import ModelRegistry
from barbwatch.sources.tables import read_validated, replace_table, stream_parquet
from barbwatch.streaming import counters, flareups, model_refresh, review_join
from barbwatch.streaming import preprocess as live_preprocess
from barbwatch.streaming import scoring as live_scoring

Args = argparse.Namespace

# argparse options for each argument that is not a plain positional argument.
_ARGUMENT_SPECS = {
    "dumps": {"nargs": "+", "help": "Parquet dump files"},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "query",
        "help": "one of %(choices)s",
    },
    "--limit": {"type": int, "default": SAMPLE_SIZE},
    "--row-cap": {"type": int},
    "--archived": {
        "action": "store_true",
        "help": "the input is a Parquet table of CSV files",
    },
    "--keywords": {"nargs": "+", "default": DEFAULT_KEYWORDS},
    "--separator": {
        "default": text.SPACE,
        "help": r"pattern between tokens, such as '\s'",
    },
    "--buckets": {"type": int, "default": NUM_BUCKETS},
    "--replace": {"action": "store_true", "help": "replace a model at that path"},
    "--max-iterations": {"type": int, "default": DEFAULT_FIT_SETTINGS.max_iterations},
    "--penalty": {"type": float, "default": DEFAULT_FIT_SETTINGS.penalty},
    "--model": {"help": "a saved model; without one, a model is fitted"},
    "--output": {"help": "write the result there as Parquet"},
    "--newest": {
        "action": "store_true",
        "help": "follow the newest model with that name prefix",
    },
    "--column": {
        "action": "append",
        "default": [],
        "help": "for other dumps, such as body=text",
    },
    "--text-column": {
        "help": "read CSV with any columns, taking the text from this one"
    },
    "--id-column": {
        "help": "with --text-column, carry this integer column along as record_id"
    },
    "--source": {
        "action": "append",
        "nargs": 4,
        "required": True,
        "metavar": ("NAME", "PATH", "parquet|csv|samples", "TEXT_COLUMN[,ID_COLUMN]"),
    },
    "--keep-maps": {
        "action": "store_true",
        "help": "apply the stored maps without fitting again",
    },
    "--min-per-class": {
        "type": int,
        "default": model_refresh.RefreshSettings.min_per_class,
        "help": "publish nothing until there are this many verdicts of each kind",
    },
    "--interval": {
        "help": "keep running, with this trigger interval, such as '1 minute'"
    },
}

_COMMANDS: dict[str, tuple[Callable, tuple[str, ...]]] = {}


def _register_command(name: str, *arguments: str) -> Callable:
    def register(handler: Callable) -> Callable:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _read_comment_stream(spark: SparkSession, args: Args) -> DataFrame:
    return stream_parquet(spark, args.comments, schemas.RAW_COMMENTS)


def _read_review_stream(spark: SparkSession, args: Args) -> DataFrame:
    return stream_parquet(spark, args.reviews, schemas.REVIEWS)


@_register_command("run-all", "work_dir", "dumps")
def _run_all(spark: SparkSession, args: Args):
    """Run every stage from dumps to saved model and report, resuming an interrupted run."""
    return end_to_end.run_all(spark, args.dumps, args.work_dir)


@_register_command("ingest", "raw", "dumps", "--column")
def _ingest(spark: SparkSession, args: Args):
    """Ingest monthly dumps into the raw table."""
    column_mapping = {pair.split("=")[0]: pair.split("=")[-1] for pair in args.column}
    return ingest.describe_dumps(
        ingest.land_dumps(spark, args.dumps, args.raw, column_mapping)
    )


@_register_command("sample", "raw", "output", "--limit")
def _sample(spark: SparkSession, args: Args):
    """Export the first records of the raw table as a CSV sample."""
    export.export_sample(spark, args.raw, args.output, args.limit)


@_register_command("export", "raw", "output")
def _export(spark: SparkSession, args: Args):
    """Export all ids and bodies in the raw table as CSV."""
    export.export_corpus(spark, args.raw, args.output)


@_register_command("gather", "output", "--source")
def _gather(spark: SparkSession, args: Args):
    """Combine comments from heterogeneous sources into one labelled table."""
    sources = [
        intake.Source(*spec, Columns(*cols.split(",", 1)))
        for *spec, cols in args.source
    ]
    intake.gather_sources(spark, sources, args.output)
    return (
        intake.read_file_statuses(spark, args.output)
        .groupBy("source", "status")
        .count()
    )


@_register_command("validate", "input", "rejected", "--archived")
def _validate(spark: SparkSession, args: Args):
    """Validate raw CSV files and quarantine the invalid ones."""
    validate = (
        preprocess.validate_archive if args.archived else preprocess.validate_folder
    )
    return validate(spark, args.input, args.rejected).groupBy("status").count()


@_register_command(
    "preprocess",
    "input",
    "output",
    "--row-cap",
    "--archived",
    "--text-column",
    "--id-column",
)
def _preprocess(spark: SparkSession, args: Args):
    """Convert raw CSV files to cleaned text and list the rejected files."""
    columns = Columns(args.text_column, args.id_column) if args.text_column else None
    preprocess.preprocess(
        spark, args.input, args.output, args.row_cap, args.archived, columns
    )
    return preprocess.read_rejected(spark, args.output)


@_register_command("clean", "raw", "output")
def _clean(spark: SparkSession, args: Args):
    """Convert the raw table to cleaned text, preserving record ids."""
    preprocess.clean_raw_table(spark, args.raw, args.output)


@_register_command("label-folders", "folders", "--archived")
def _label_folders(spark: SparkSession, args: Args):
    """Show the class balance of the cleaned-text folders from previous runs."""
    return cleaned_folders.summarize_folder_labels(spark, args.folders, args.archived)


@_register_command(
    "features", "input", "output", "--keywords", "--separator", "--buckets"
)
def _features(spark: SparkSession, args: Args):
    """Build the labelled TF-IDF feature table from cleaned text."""
    settings = features.FeatureSettings(args.keywords, args.separator, args.buckets)
    return features.build_features(spark, args.input, args.output, settings)


@_register_command(
    "train", "features", "model", "--replace", "--max-iterations", "--penalty"
)
def _train(spark: SparkSession, args: Args):
    """Train the classifier on a feature table and save it."""
    settings = FitSettings(args.max_iterations, args.penalty)
    return training.train(spark, args.features, args.model, args.replace, settings)


@_register_command("evaluate", "features", "--model")
def _evaluate(spark: SparkSession, args: Args):
    """Report the classifier's metrics on the held-out records."""
    return training.evaluate(spark, args.features, args.model)


@_register_command("compare", "features", "report")
def _compare(spark: SparkSession, args: Args):
    """Compare logistic regression with naive Bayes and a linear SVM on the held-out records."""
    training.compare_classifiers(spark, args.features, args.report)
    return spark.read.parquet(args.report)


@_register_command("calibrate", "log", "maps", "output", "--keep-maps")
def _calibrate(spark: SparkSession, args: Args):
    """Fit a calibration map for each logged classifier and apply it to the scores."""
    if not args.keep_maps:
        calibration.fit_calibration_maps(spark, args.log, args.maps)
    calibration.calibrate_scores(spark, args.log, args.maps, args.output)


@_register_command("tune", "raw", "reviews", "model", "--replace")
def _tune(spark: SparkSession, args: Args):
    """Tune the regularization penalty on moderator verdicts and save the best model."""
    return release.tune_verdict_model(
        spark, args.raw, args.reviews, args.model, args.replace
    )


@_register_command("release", "raw", "registry", "name")
def _release(spark: SparkSession, args: Args):
    """Fit the standard model on the full raw table and publish it to a registry."""
    release.release_keyword_model(spark, args.raw, args.registry, args.name)


@_register_command("publish", "model", "registry", "name")
def _publish(spark: SparkSession, args: Args):
    """Publish a saved model to a registry under the given name."""
    scoring.publish_saved_model(spark, args.model, args.registry, args.name)


@_register_command("models", "registry")
def _models(spark: SparkSession, args: Args):
    """List registered models with their weight counts and training settings."""
    return ModelRegistry(spark, args.registry).inventory().orderBy(desc("saved_at"))


@_register_command("score", "registry", "name", "input", "output")
def _score(spark: SparkSession, args: Args):
    """Score a table of comments with a registered model."""
    scoring.score_corpus(spark, args.registry, args.name, args.input, args.output)


@_register_command("merge", "table", "dumps")
def _merge(spark: SparkSession, args: Args):
    """Upsert dumps into the table of each comment's latest text and label."""
    for path in args.dumps:
        latest_comments.merge_dump(ingest.read_dump(spark, path), args.table)


@_register_command("update-idf", "table", "dumps")
def _update_idf(spark: SparkSession, args: Args):
    """Add a version of the IDF weights for each unprocessed dump."""
    for path in args.dumps:
        for name, dump in ingest.dumps_in_order(ingest.read_dump(spark, path)):
            idf_history.add_dump(name, dump, args.table)


@_register_command("label", "raw", "table", "--keywords")
def _label(spark: SparkSession, args: Args):
    """Store the raw table's comments as a labelled corpus."""
    comments = read_validated(spark, args.raw, schemas.KEYED_RAW_TEXT)
    relabel.store_corpus(label_comments(comments, keywords=args.keywords), args.table)


@_register_command("relabel", "table", "lexicons", "name")
def _relabel(spark: SparkSession, args: Args):
    """Relabel a corpus with a different keyword list and count the changed labels."""
    lexicons = read_validated(spark, args.lexicons, schemas.LEXICONS)
    entries = lexicons.filter(col("lexicon") == args.name)
    if entries.isEmpty():
        raise BarbwatchError(f"{args.lexicons} has no lexicon named {args.name!r}")
    return (
        relabel.relabel(spark, args.table, entries)
        .groupBy("old_label", "new_label")
        .count()
    )


@_register_command("stream-preprocess", "inbox", "folder", "--interval")
def _stream_preprocess(spark: SparkSession, args: Args):
    """Clean and label raw CSV files as they arrive."""
    return live_preprocess.start_from_folder(
        spark, args.inbox, args.folder, args.interval
    )


@_register_command(
    "stream-score", "registry", "name", "comments", "folder", "--newest", "--interval"
)
def _stream_score(spark: SparkSession, args: Args):
    """Score incoming comments and append the flagged ones to a moderation table."""
    start = (
        live_scoring.start_scoring_with_newest
        if args.newest
        else live_scoring.start_scoring
    )
    registry = ModelRegistry(spark, args.registry)
    return start(
        _read_comment_stream(spark, args),
        registry,
        args.name,
        args.folder,
        args.interval,
    )


@_register_command("stream-hourly", "comments", "folder", "--interval")
def _stream_hourly(spark: SparkSession, args: Args):
    """Maintain hourly counts of total and toxic comments per community."""
    comments = _read_comment_stream(spark, args)
    return counters.start_hourly_toxicity(comments, args.folder, args.interval)


@_register_command("stream-flareups", "comments", "folder", "--interval")
def _stream_flareups(spark: SparkSession, args: Args):
    """Maintain a table of toxic comment bursts per thread."""
    return flareups.start_flareups(
        _read_comment_stream(spark, args), args.folder, args.interval
    )


@_register_command("stream-reviews", "comments", "reviews", "folder", "--interval")
def _stream_reviews(spark: SparkSession, args: Args):
    """Join moderator verdicts with the keyword labels of the reviewed comments."""
    streams = _read_comment_stream(spark, args), _read_review_stream(spark, args)
    return review_join.start_review_join(*streams, args.folder, args.interval)


@_register_command("stream-metrics", "log", "folder", "--interval")
def _stream_metrics(spark: SparkSession, args: Args):
    """Maintain daily metrics for each classifier in a prediction log."""
    prediction_log = stream_parquet(spark, args.log, schemas.PREDICTION_LOG)
    return counters.start_daily_metrics(prediction_log, args.folder, args.interval)


@_register_command(
    "stream-refresh",
    "registry",
    "comments",
    "reviews",
    "folder",
    "--interval",
    "--min-per-class",
)
def _stream_refresh(spark: SparkSession, args: Args):
    """Train incrementally on incoming verdicts and publish each new model version."""
    streams = _read_comment_stream(spark, args), _read_review_stream(spark, args)
    registry = ModelRegistry(spark, args.registry)
    settings = model_refresh.RefreshSettings(min_per_class=args.min_per_class)
    return model_refresh.start_model_refresh(
        *streams, registry, args.folder, args.interval, settings
    )


@_register_command("query", "query", "data_dir", "--output")
def _query(spark: SparkSession, args: Args):
    """Run a predefined query over a directory of the standard tables."""
    result = all_queries()[args.query](spark, args.data_dir)
    return replace_table(result, args.output) if args.output else result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "barbwatch", description="Find toxic comments with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENT_SPECS.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barbwatch").setLevel(logging.INFO)
    try:
        result = args.run(session_builder().getOrCreate(), args)
    except BarbwatchError as exc:
        print(f"barbwatch: {exc}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif result is not None:
        print(result)
    return 0
