"""Run one corpus operator, from a Parquet table with ``doc_id`` and ``text`` to a new folder."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barbwatch.errors import BarbwatchError, OutputExists
from barbwatch.llm import (
    decontamination,
    jaccard,
    language,
    quality,
    unigram,
    wordpiece,
)
from barbwatch.llm.cross_entropy import cross_entropy_difference
from barbwatch.llm.licenses import find_license_spans
from barbwatch.llm.sharding import write_shards
from barbwatch.llm.token_files import write_token_files
from barbwatch.operators.layout import repartition_small_scan
from barbwatch.session import session_builder
from barbwatch.sources import filesystem


def filter_quality(docs: DataFrame, given: Namespace) -> None:
    """Keep the documents that pass every quality rule."""
    quality.drop_low_quality(
        repartition_small_scan(docs), quality.plan_cascade(docs)
    ).write.parquet(given.output)


def filter_language(docs: DataFrame, given: Namespace) -> None:
    """Keep the documents that are clearly in one of the labelled languages."""
    labelled = docs.sparkSession.read.parquet(given.labelled or given.documents)
    model = language.fit_dictionaries(labelled)
    language.drop_unidentified(
        repartition_small_scan(docs), model, given.min_margin
    ).write.parquet(given.output)


def deduplicate(docs: DataFrame, given: Namespace) -> None:
    """Keep one document of each group of exact and near copies."""
    rule = jaccard.Similarity(given.width, given.percent)
    jaccard.drop_near_duplicates(repartition_small_scan(docs), rule).write.parquet(
        given.output
    )


def decontaminate(docs: DataFrame, given: Namespace) -> None:
    """Keep the documents that hold little or no benchmark text."""
    items = docs.sparkSession.read.parquet(given.benchmark)
    kept = decontamination.drop_contaminated(docs, items, given.window, given.percent)
    kept.write.parquet(given.output)


def find_licenses(docs: DataFrame, given: Namespace) -> None:
    """List the spans in which documents name or quote a license."""
    find_license_spans(docs).write.parquet(given.output)


def score(docs: DataFrame, given: Namespace) -> None:
    """Score how much each document reads like the target ones; lower is more alike."""
    cross_entropy_difference(
        repartition_small_scan(docs), expr(given.target)
    ).write.parquet(given.output)


def count_tokens(docs: DataFrame, given: Namespace) -> None:
    """Count the greedy word pieces of each document."""
    pieces = wordpiece.load_word_pieces(given.vocabulary)
    wordpiece.count_tokens(repartition_small_scan(docs), pieces).write.parquet(
        given.output
    )


def encode(docs: DataFrame, given: Namespace) -> None:
    """Turn each document into SentencePiece ids."""
    unigram.encode_pieces(
        repartition_small_scan(docs), unigram.load_model(given.model)
    ).write.parquet(given.output)


def pack(docs: DataFrame, given: Namespace) -> None:
    """Write the token ids of all documents as Simple-8b files."""
    write_token_files(docs, given.output, given.tokenizer, given.end_id, given.by_word)


def shard(docs: DataFrame, given: Namespace) -> None:
    """Deal the documents into shards, so that few have to move when more are added."""
    write_shards(docs, given.output, given.shards, given.key, then_by=["text"])


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m barbwatch.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable[[DataFrame, Namespace], None]) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        own = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        own.add_argument("documents", help="Parquet table to read")
        own.add_argument("output", help="new folder for the result")
        own.set_defaults(job=job)
        return own

    command(filter_quality)

    option = command(filter_language).add_argument
    option(
        "--labelled",
        help="table of text and lang to learn from; by default the documents",
    )
    option(
        "--min-margin",
        type=float,
        default=language.MIN_MARGIN,
        help="least lead, 0 to 1",
    )

    option = command(deduplicate).add_argument
    option(
        "--width", type=int, default=jaccard.Similarity.width, help="words in a shingle"
    )
    option(
        "--percent",
        type=int,
        default=jaccard.Similarity.percent,
        help="least similarity",
    )

    option = command(decontaminate).add_argument
    option("--benchmark", required=True, help="table with item_id and text")
    option(
        "--window",
        type=int,
        default=decontamination.WINDOW_WORDS,
        help="words in a hit",
    )
    option(
        "--percent",
        type=int,
        default=decontamination.CONTAMINATED_PERCENT,
        help="share hit",
    )

    command(find_licenses)
    command(score).add_argument(
        "--target", required=True, help="SQL condition on the documents"
    )
    command(count_tokens).add_argument(
        "--vocabulary", required=True, help=".txt, .json or .model"
    )
    command(encode).add_argument(
        "--model", required=True, help="SentencePiece .model file"
    )

    option = command(pack).add_argument
    option("--tokenizer", required=True, help=".json file of the tokenizers library")
    option("--end-id", type=int, required=True, help="id that follows each document")
    option(
        "--by-word",
        action="store_true",
        help="faster, if it splits at spaces and punctuation",
    )

    option = command(shard).add_argument
    option("--shards", type=int, required=True, help="how many to make")
    option("--key", default="doc_id", help="column that decides a row's shard")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    given = build_parser().parse_args(arguments)
    spark = session_builder("barbwatch-llm").getOrCreate()
    try:
        # Some operators do most of their work before they write, so this is checked first.
        if filesystem.exists(spark, given.output):
            raise OutputExists(f"{given.output} already exists")
        given.job(spark.read.parquet(given.documents), given)
    except BarbwatchError as problem:
        raise SystemExit(f"error: {problem}") from problem
