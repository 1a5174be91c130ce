"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.functions import lit

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_DIGITS_TO_LETTERS = str.maketrans(string.digits, "aeioubdkmt")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row words size digest shingles node first verdict score label labels hash at start ids "
    "n_words n_tokens in_target origin tie task shift text_hash draw part rank component_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two\twords \n",
    "ÉCOLE école İstanbul ΟΔΟΣ straße K",
    "no break em\u0085next\x1cfile \x00nul é ́alone",
    "日本語のテキスト 😀👩‍👩‍👧 ▁marker▁ \U0010ffff �",
    "don't, it's... $3.50 <|endoftext|> a.'s a,b.c ##part <s> <0x41>",
    "x" * 5_000,
]


def make_random_words(seed: int, n_words: int, vocabulary: int = 5_000) -> list[str]:
    """Generate random lowercase words."""
    rng = random.Random(seed)
    numbers = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return ["w" + number.translate(_DIGITS_TO_LETTERS) for number in numbers]


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Build rows with unusual and very long texts, null and extreme ids, duplicate rows and ids."""
    duplicate_text = " ".join(make_random_words(-1, 40))
    return [
        *enumerate(EDGE_CASE_TEXTS, 1_000),
        (2_000, " ".join(make_random_words(2_000, long_text_words))),
        (2_001, duplicate_text),
        (2_001, duplicate_text),
        (2_001, " ".join(make_random_words(2_001, 40))),
        (None, " ".join(make_random_words(2_002, 40))),
        (None, None),
        (-(2**63), "the least id"),
        (2**63 - 1, "the greatest id"),
    ]


def documents(spark, rows, id_column: str = "doc_id", partitions: int = 3):
    """Create a DataFrame of (id, text) rows, with extra columns to test for name collisions."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    df = spark.createDataFrame(table).repartition(partitions)
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def normalized_words(text: str | None) -> list[str]:
    return re.findall("[a-z0-9\x80-\U0010ffff]+", lower_ascii(text))
