"""Queries that run each operator on a data directory's ``documents``, some with reference SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    every,
    isnull,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from barbwatch.llm import quality, sharding, token_files
from barbwatch.llm.cross_entropy import cross_entropy_difference
from barbwatch.llm.decontamination import find_contamination
from barbwatch.llm.jaccard import find_near_duplicate_components
from barbwatch.llm.language import fit_dictionaries, identify_language
from barbwatch.llm.licenses import scan_licenses
from barbwatch.llm.unigram import encode_pieces, load_model
from barbwatch.llm.vocabularies import resolve_tokenizer_path
from barbwatch.llm.wordpiece import count_tokens, load_word_pieces
from barbwatch.operators.layout import broadcast_if_small, repartition_small_scan
from barbwatch.scratch import scratch_path, stash
from barbwatch.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
N_SHARDS = 16

# Broadcast up to this many ids. Above this threshold, the join shuffles the texts.
_MAX_BROADCAST_IDS = 10_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 80% on 5-word shingles."""
    return find_near_duplicate_components(
        repartition_small_scan(read_documents(spark, data_dir))
    )


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token ids and read back each document's metadata."""
    path = scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    docs = read_documents(spark, data_dir)
    token_files.write_token_files(
        docs, path, tokenizer_path, END_OF_DOCUMENT, by_word=True
    )
    return token_files.read_token_files(spark, path, with_ids=False)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as 16 shards; return each document's location and its shard out of 17."""
    path = scratch_path(spark, "shards")
    sharding.write_shards(
        read_documents(spark, data_dir), path, N_SHARDS, then_by=["text"]
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharding.read_shards(spark, path).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.assign_shard(col("doc_id"), N_SHARDS + 1).alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 80% of the documents and run it on all of them."""
    docs = read_documents(spark, data_dir)
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 5
    model = fit_dictionaries(docs.filter(fold != 0))
    return identify_language(repartition_small_scan(docs), model).select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score", "rejected"
    )


def likeness_to_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference; lower is closer to those labelled good."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    doc_labels = labels.groupBy("doc_id").agg(every(col("quality") == 1).alias("good"))
    good_ids = broadcast_if_small(stash(doc_labels.filter("good")), _MAX_BROADCAST_IDS)
    docs = repartition_small_scan(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cross_entropy_difference(docs.join(good_ids, "doc_id", "left"), col("good"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license names and notices in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using greedy WordPiece matching."""
    pieces = load_word_pieces(resolve_tokenizer_path(PIECE_MODEL))
    return count_tokens(repartition_small_scan(read_documents(spark, data_dir)), pieces)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, with flags for failing base rules and passing the cascade."""
    docs = read_documents(spark, data_dir)
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = quality.evaluate_quality(
        repartition_small_scan(docs), quality.plan_cascade(docs), metrics
    )
    too_short, repetitive = (rule.rejects(results) for rule in quality.BASE_RULES)
    return results.select(
        "doc_id",
        *metrics,
        (too_short | repetitive).alias("base_failed"),
        isnull("rejected_by").alias("kept"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from the benchmark."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    item_ids_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that the encoding round-trips."""
    model = load_model(resolve_tokenizer_path(PIECE_MODEL))
    return encode_pieces(repartition_small_scan(read_documents(spark, data_dir)), model)


_WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_WHITESPACE_TOKEN_PATTERN}') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]
    ) AS shingle
    FROM texts WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
in_common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM in_common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

QUALITY_VERDICTS_SQL = f"""
WITH texts AS (
    SELECT row_number() OVER () AS line, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '{_WHITESPACE_TOKEN_PATTERN}') AS w,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '{_WHITESPACE_TOKEN_PATTERN}')] AS lines
    FROM documents),
windows AS (
    SELECT line, unnest(range(1, len(w) - 6)) AS start,
        unnest([array_to_string(w[i:i + 7], ' ') FOR i IN range(1, len(w) - 6)]) AS passage
    FROM texts),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY line, passage) > 1),
repeats AS (
    SELECT line, count(DISTINCT start + step) AS n
    FROM repeated, range(8) steps(step) GROUP BY ALL),
measured AS (
    SELECT doc_id, len(w) AS n_words,
        length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
        len(regexp_extract_all(body, '[[:punct:][:digit:]]')) AS n_non_letters,
        len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len([pair FOR pair IN list_zip(w, w[2:]) IF pair[1] = pair[2]]) AS n_echo_words,
        coalesce(n, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (line))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT (base_failed OR 10 * n_symbols > n_words OR 2 * n_dup_lines > n_lines
        OR 4 * n_echo_words > n_words OR 2 * word_chars < 5 * n_words OR word_chars > 15 * n_words
        OR 5 * n_capitals > 2 * word_chars OR 2 * n_non_letters > word_chars) AS kept
FROM measured
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_ALPHANUMERIC_WORD_PATTERN}') AS w
    FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_ALPHANUMERIC_WORD_PATTERN}') AS w, least(len(w), 13) AS width
    FROM benchmark),
wanted AS (
    SELECT item_id, unnest(
        [array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS passage
    FROM items WHERE width > 0),
windows AS (
    SELECT line, width, unnest(range(1, len(w) - width + 2)) AS start, unnest(
        [array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM items WHERE width > 0)),
covered AS (
    SELECT line, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + width)) AS word
    FROM windows JOIN wanted USING (passage)),
hits AS (
    SELECT line, count(DISTINCT word) AS words, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM covered GROUP BY ALL)
SELECT doc_id, len(w) AS n_words, coalesce(words, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (line)
"""
