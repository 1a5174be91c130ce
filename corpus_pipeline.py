"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage consumes the output of the previous one. All but the last preserve the input columns,
regardless of their names. Every stage processes texts without truncation, and returns an empty
DataFrame for empty input.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from barbwatch.llm.decontamination import drop_contaminated
from barbwatch.llm.jaccard import drop_near_duplicates
from barbwatch.llm.language import drop_unidentified, fit_dictionaries
from barbwatch.llm.quality import drop_low_quality, plan_cascade
from barbwatch.llm.queries import PIECE_MODEL, read_benchmark, read_documents
from barbwatch.llm.unigram import encode_pieces, load_model
from barbwatch.llm.vocabularies import resolve_tokenizer_path
from barbwatch.operators.layout import repartition_small_scan
from barbwatch.scratch import stash, workspace
from barbwatch.session import session_builder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule.

    Null or blank texts are dropped as too short; texts exactly at a threshold are kept. Only the
    text is checked, so nulls in other columns are ignored and duplicate rows get the same result.
    """
    return drop_low_quality(repartition_small_scan(docs), plan_cascade(docs))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language dictionaries on labelled documents, and drop documents with no clear match.

    Rows with a null ``lang`` are excluded from fitting but still classified; if no row is labelled,
    all are dropped. Null texts, texts without letters and ties between languages are dropped. Ids
    are ignored, and duplicate rows get the same result.
    """
    return drop_unidentified(docs, fit_dictionaries(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster.

    Null ids sort last, ties on id are broken by a hash of the text, and identical rows are kept
    once. Null or blank texts never match another document, and are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text.

    Null or empty texts are kept, as are all documents if the benchmark has no words. Duplicate rows
    get the same result, and rows with a shared or null id are evaluated on their own text.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that they decode to the original text.

    Each input row yields one output row, including duplicates and rows with a null id. A null text
    yields null token ids and an empty text an empty array. Ties between segmentations are broken
    in favour of the longer last piece.
    """
    return encode_pieces(docs, load_model(resolve_tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing intermediate results to Parquet."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as store:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return stash(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
