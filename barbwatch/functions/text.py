"""Text cleaning and tokenization for comments."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    collate,
    contains,
    explode_outer,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
)

# Patterns removed from lowercased text: URLs first, then everything but letters and whitespace.
LINK_PATTERN = r"http\S+"
NON_LETTER_PATTERN = r"[^a-z\s]"

# The characters matched by \s in the patterns above: space, tab, LF, VT, FF and CR.
WHITE_SPACE = " \t\n\x0b\f\r"

# Token separators. Labels, features and registered models use SPACE by default.
SPACE = " "
ANY_WHITE_SPACE = r"\s"


def lowercase(text: Column | str) -> Column:
    """Lowercase text using the Unicode collation, so the result is independent of JVM locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def strip_urls(text: Column | str) -> Column:
    """Remove everything from ``http`` up to the next whitespace. A bare ``http`` is kept."""
    return regexp_replace(text, LINK_PATTERN, "")


def strip_non_letters(text: Column | str) -> Column:
    """Remove everything but a-z and whitespace. No separator is inserted, so words may merge."""
    return regexp_replace(text, NON_LETTER_PATTERN, "")


def clean(text: Column | str) -> Column:
    """Lowercase, strip URLs, then strip non-letters. Whitespace is preserved."""
    return strip_non_letters(strip_urls(lowercase(text)))


def trim(text: Column | str) -> Column:
    """Remove leading and trailing whitespace of every kind that `clean` preserves."""
    return btrim(text, lit(WHITE_SPACE))


def normalize(text: Column | str) -> Column:
    """Clean and trim comment text for labelling and model input."""
    return trim(clean(text))


def normalize_sql(column: str) -> str:
    """Return `normalize` as a SQL expression string that can be saved with a model."""
    lowered = f"string(lower(`{column}` COLLATE UNICODE))"
    without_urls = f"regexp_replace({lowered}, r'{LINK_PATTERN}', '')"
    letters_only = f"regexp_replace({without_urls}, r'{NON_LETTER_PATTERN}', '')"
    return f"btrim({letters_only}, '{WHITE_SPACE}')"


def split_tokens(text: Column | str, separator: str = SPACE) -> Column:
    """Split at each match of ``separator``, keeping empty tokens."""
    return split(text, separator)


def explode_tokens(tokens: Column | str) -> Column:
    """Explode a split result, which is never empty, into one ``token`` row per element.

    With a plain ``explode``, Spark would add an empty-array filter that re-evaluates the split.
    """
    return explode_outer(tokens).alias("token")


def extract_words(text: Column | str) -> Column:
    """Extract the non-empty, whitespace-delimited words from cleaned text."""
    return regexp_extract_all(text, lit("[a-z]+"), 0)


def has_link(text: Column | str) -> Column:
    """Return whether the raw text contains a URL that cleaning would remove."""
    return lowercase(text).rlike(LINK_PATTERN)


def is_multiline(text: Column | str) -> Column:
    """Return whether the text contains a CR or an LF."""
    return contains(text, lit("\n")) | contains(text, lit("\r"))
