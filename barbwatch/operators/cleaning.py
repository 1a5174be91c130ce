"""Clean raw comments and split them into tokens and words, preserving all other columns."""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, length

from barbwatch.functions import text
from barbwatch.functions.numeric import total
from barbwatch.operators.layout import with_computed


def drop_null_text(comments: DataFrame, text_col: str = "body") -> DataFrame:
    """Drop rows with null text, keeping empty strings. The filter is pushed down to the scan."""
    return comments.filter(col(text_col).isNotNull())


def clean_comments(comments: DataFrame, text_col: str = "body") -> DataFrame:
    """Drop rows with null text and add untrimmed ``clean_text``, keeping empty results."""
    return drop_null_text(comments, text_col).withColumn(
        "clean_text", text.clean(text_col)
    )


def _tokenize_non_empty(trimmed: DataFrame, separator: str) -> DataFrame:
    non_empty = trimmed.filter(col("clean_text") != "")
    return non_empty.withColumn("tokens", text.split_tokens("clean_text", separator))


def tokenize(
    comments: DataFrame, text_col: str = "body", separator: str = text.SPACE
) -> DataFrame:
    """Add trimmed ``clean_text`` and its ``tokens``, dropping rows with no letters left."""
    non_null = drop_null_text(comments, text_col)
    trimmed = with_computed(non_null, "clean_text", text.normalize(text_col))
    return _tokenize_non_empty(trimmed, separator)


def tokenize_cleaned(cleaned: DataFrame, separator: str = text.SPACE) -> DataFrame:
    """Like `tokenize`, but for stored ``clean_text``. Skips cleaning, which is not idempotent."""
    trimmed = with_computed(cleaned, "clean_text", text.trim("clean_text"))
    return _tokenize_non_empty(trimmed, separator)


def stop_words() -> list[str]:
    """Return Spark's default English stop words."""
    return StopWordsRemover.loadDefaultStopWords("english")


def with_words(cleaned: DataFrame) -> DataFrame:
    """Split ``clean_text`` into ``words`` at each whitespace, dropping trailing empty strings."""
    return (
        Tokenizer().setInputCol("clean_text").setOutputCol("words").transform(cleaned)
    )


def remove_stop_words(df: DataFrame, words_col: str, output_col: str) -> DataFrame:
    """Add a column with stop words removed, preserving order, duplicates and empty strings."""
    # Cleaned text is already lower-case, so match case-sensitively to skip lower-casing each word.
    remover = (
        StopWordsRemover(caseSensitive=True)
        .setInputCol(words_col)
        .setOutputCol(output_col)
    )
    return remover.transform(df)


def with_content_words(cleaned: DataFrame) -> DataFrame:
    """Add ``content_words``: the alphabetic words in ``clean_text``, excluding stop words."""
    tokenized = cleaned.withColumn("letter_runs", text.extract_words("clean_text"))
    return remove_stop_words(tokenized, "letter_runs", "content_words").drop(
        "letter_runs"
    )


def summarize_cleaning_loss(
    comments: DataFrame, group_cols: Sequence[str], text_col: str = "body"
) -> DataFrame:
    """Summarize how many comments and characters cleaning removes in each group, and why."""
    has_letters = col("clean_text").rlike("[a-z]")
    return (
        with_computed(comments, "clean_text", text.clean(text_col))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_records"),
            count_if(col(text_col).isNull()).alias("n_null"),
            count_if(~has_letters).alias("n_no_letters"),
            count_if(has_letters).alias("n_kept"),
            count_if(text.has_link(text_col)).alias("n_with_link"),
            count_if(text.is_multiline(text_col)).alias("n_multiline"),
            total(length(text_col)).alias("chars_before"),
            total(length("clean_text")).alias("chars_after"),
        )
    )
