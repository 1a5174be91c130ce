"""Queries for the individual text cleaning and tokenization steps, and for corpus row limits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, length, size

from barbwatch.functions import text
from barbwatch.operators import cleaning, sampling
from barbwatch.operators.layout import repartition_small_scan
from barbwatch.queries import inputs
from barbwatch.queries import sql_parts as sql

_WITH_TEXT = "FROM raw_comments WHERE body IS NOT NULL"
_CLEANED = f"SELECT record_id, {sql.clean_text_sql('body')} AS clean_text {_WITH_TEXT}"


def _token_listing_sql(tokens: str) -> str:
    return f"""
SELECT record_id, len(tokens)::INT AS n_tokens, coalesce(array_to_string(tokens, '|'), '') AS tokens
FROM (SELECT record_id, {tokens} AS tokens FROM ({_CLEANED}))"""


def _format_tokens(df: DataFrame, tokens_col: str) -> DataFrame:
    """Join tokens with ``|``, which never occurs in cleaned text, so empty tokens are visible."""
    joined = concat_ws("|", tokens_col)
    return df.select(
        "record_id", size(tokens_col).alias("n_tokens"), joined.alias("tokens")
    )


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_words(
        cleaning.clean_comments(
            repartition_small_scan(inputs.comments(spark, data_dir))
        )
    )


PROJECT_COLUMNS_SQL = (
    "SELECT record_id, body, length(body)::INT AS n_chars FROM raw_comments"
)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each record's ID, body and body length, pruning all other columns from the scan."""
    comments = inputs.comments(spark, data_dir)
    return comments.select("record_id", "body", length("body").alias("n_chars"))


DROP_NULL_TEXT_SQL = f"SELECT record_id, body {_WITH_TEXT}"


def drop_null_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records with a null body."""
    return cleaning.drop_null_text(inputs.comments(spark, data_dir)).select(
        "record_id", "body"
    )


HEAD_SAMPLE_SQL = """
SELECT * FROM (SELECT record_id, body FROM raw_comments ORDER BY record_id LIMIT 50000)
WHERE body IS NOT NULL"""


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the first 50,000 records of the corpus, then drop those with a null body."""
    return sampling.head_sample(inputs.comments(spark, data_dir)).select(
        "record_id", "body"
    )


ROW_CAP_SQL = f"SELECT record_id, body {_WITH_TEXT} ORDER BY record_id LIMIT 200000"


def row_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically limit the corpus to 200,000 records with a non-null body."""
    return sampling.cap_rows(inputs.comments(spark, data_dir)).select(
        "record_id", "body"
    )


# DuckDB lowercases character by character, so apply Unicode's two special casing rules
# (dotted capital I and final sigma) explicitly.
LOWERCASE_TEXT_SQL = rf"""
SELECT record_id, lower(regexp_replace(
    replace(body, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS text
{_WITH_TEXT}"""


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text after the first cleaning step: lowercasing."""
    lowered = text.lowercase("body").alias("text")
    return drop_null_text(spark, data_dir).select("record_id", lowered)


STRIP_URLS_SQL = f"""
SELECT record_id, {sql.remove_urls("text")} AS text FROM ({LOWERCASE_TEXT_SQL})"""


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text after the second cleaning step: removing URLs."""
    return lowercase_text(spark, data_dir).withColumn("text", text.strip_urls("text"))


STRIP_NON_LETTERS_SQL = f"SELECT record_id, clean_text AS text FROM ({_CLEANED})"


def strip_non_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text after the third cleaning step: keeping only a-z and whitespace."""
    return strip_urls(spark, data_dir).withColumn(
        "text", text.strip_non_letters("text")
    )


CLEAN_COMMENTS_SQL = _CLEANED


def clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each record's text without trimming whitespace or dropping empty results."""
    cleaned = cleaning.clean_comments(inputs.comments(spark, data_dir))
    return cleaned.select("record_id", "clean_text")


CLEANING_LOSS_REPORT_SQL = rf"""
SELECT dump_file, count(*) AS n_records, count(*) FILTER (body IS NULL) AS n_null,
       count(*) FILTER (NOT regexp_matches(clean_text, '[a-z]')) AS n_no_letters,
       n_records - n_null - n_no_letters AS n_kept,
       count(*) FILTER ({sql.remove_urls("body")} <> lower(body)) AS n_with_link,
       count(*) FILTER (regexp_matches(body, '[\r\n]')) AS n_multiline,
       coalesce(sum(length(body)), 0)::BIGINT AS chars_before,
       coalesce(sum(length(clean_text)), 0)::BIGINT AS chars_after
FROM (SELECT *, {sql.clean_text_sql("body")} AS clean_text FROM raw_comments) GROUP BY dump_file"""


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of comments and characters removed by cleaning for each dump file."""
    return cleaning.summarize_cleaning_loss(
        repartition_small_scan(inputs.comments(spark, data_dir)), ["dump_file"]
    )


SPLIT_ON_SPACE_SQL = _token_listing_sql("string_split(clean_text, ' ')")


def split_on_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split cleaned text on spaces only, keeping empty tokens, as done for labels and features."""
    tokenized = clean_comments(spark, data_dir).withColumn(
        "tokens", text.split_tokens("clean_text")
    )
    return _format_tokens(tokenized, "tokens")


TOKENIZE_WHITESPACE_SQL = _token_listing_sql(sql.split_on_whitespace("clean_text"))


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split cleaned text on each whitespace character, dropping only trailing empty tokens."""
    return _format_tokens(_words(spark, data_dir), "words")


REMOVE_STOPWORDS_SQL = _token_listing_sql(
    sql.remove_stop_words(sql.split_on_whitespace("clean_text"))
)


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English stop words from each record's tokens."""
    words = _words(spark, data_dir)
    return _format_tokens(
        cleaning.remove_stop_words(words, "words", "filtered"), "filtered"
    )
