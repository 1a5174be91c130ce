"""Tests for text cleaning, tokenization and keyword labelling, using synthetic comments."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, expr, lit, size

from barbwatch.functions import keywords, text
from barbwatch.operators import cleaning, labelling
from barbwatch.sources.schemas import REVIEWS
from tests.comparison import collect_sorted_rows
from tests.made_up import make_dataframe, make_review

# Each case: raw text, cleaned text, whitespace-split words, words without stop words, label.
CASES = [
    (
        "You are an IDIOT!",
        "you are an idiot",
        ["you", "are", "an", "idiot"],
        ["idiot"],
        1,
    ),
    ("see HTTPS://x.example/hate now", "see  now", ["see", "", "now"], ["see", ""], 0),
    ("[a](http://x.example) ok", "a ok", ["a", "ok"], ["ok"], 0),
    ("http httpd", "http ", ["http"], ["http"], 0),
    ("idiots skill", "idiots skill", ["idiots", "skill"], ["idiots", "skill"], 0),
    ("stupid,idiot", "stupididiot", ["stupididiot"], ["stupididiot"], 0),
    ("k1ill 100%", "kill ", ["kill"], ["kill"], 1),
    ("so\nstupid", "so\nstupid", ["so", "stupid"], ["stupid"], 0),
    ("so\x0bdumb", "so\x0bdumb", ["so", "dumb"], ["dumb"], 0),
    ("so\u00a0dumb", "sodumb", ["sodumb"], ["sodumb"], 0),
    ("I don't know", "i dont know", ["i", "dont", "know"], ["dont", "know"], 0),
    ("Die Tür", "die tr", ["die", "tr"], ["die", "tr"], 1),
    (" a  b ", " a  b ", ["", "a", "", "b"], ["", "", "b"], 0),
    ("123!!!", "", [""], [""], 0),
    ("   ", "   ", [], [], 0),
    ("&gt; jerk", "gt jerk", ["gt", "jerk"], ["gt", "jerk"], 1),
]

TEXT_FRAGMENTS = [
    "http",
    "HTTP",
    "h.ttp",
    "\u0130",
    "\u212a",
    "\u00a0",
    "\x1c",
    "\x85",
    *text.WHITE_SPACE,
]
RAW_TEXT = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=8
).map("".join)


def make_body_df(spark, texts):
    return make_dataframe(spark, enumerate(texts), "id long, body string")


def test_text_processing_matches_worked_examples(spark):
    words_df = cleaning.with_words(
        cleaning.clean_comments(make_body_df(spark, [c[0] for c in CASES]))
    )
    result_df = cleaning.remove_stop_words(words_df, "words", "filtered").withColumn(
        "label", keywords.keyword_label(text.split_tokens("clean_text"))
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == CASES


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(RAW_TEXT, min_size=20, max_size=40))
def test_column_and_sql_normalization_match_python_reference(spark, texts):
    def reference_normalize(raw: str) -> str:
        without_urls = re.sub(r"http\S+", "", raw.lower(), flags=re.ASCII)
        valid_chars = (
            c for c in without_urls if "a" <= c <= "z" or c in text.WHITE_SPACE
        )
        return "".join(valid_chars).strip()

    result_df = make_body_df(spark, texts).select(
        "id", text.normalize("body"), expr(text.normalize_sql("body"))
    )
    assert collect_sorted_rows(result_df) == [
        (i, reference_normalize(raw), reference_normalize(raw))
        for i, raw in enumerate(texts)
    ]


def test_normalization_is_unaffected_by_turkish_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        comments_df = spark.range(1).select(explode(lit(["IDIOT é"])).alias("body"))
        result_df = comments_df.select(
            text.normalize("body"), expr(text.normalize_sql("body"))
        )
        assert collect_sorted_rows(result_df) == [("idiot", "idiot")]
    finally:
        locale.setDefault(original_locale)


def test_detects_keyword_at_end_of_very_long_comment(spark):
    labelled_df = labelling.label_comments(
        make_body_df(spark, ["Fine, " * 500_000 + "idiot"])
    )
    assert tuple(labelled_df.select("label", size("tokens")).first()) == (1.0, 500_001)


def test_stored_text_is_not_cleaned_again(spark):
    cleaned_df = cleaning.clean_comments(make_body_df(spark, [" h.ttpx ", "?", None]))
    assert collect_sorted_rows(cleaning.tokenize_cleaned(cleaned_df), "tokens") == [
        (["httpx"],)
    ]


def test_keywords_and_separator_are_configurable(spark):
    comments_df = make_body_df(spark, ["so\nstupid", "what a zorp", "idiot"])

    def collect_labels(**options):
        return [
            row[-1]
            for row in collect_sorted_rows(
                labelling.label_comments(comments_df, **options)
            )
        ]

    assert collect_labels() == [0, 0, 1]
    assert collect_labels(separator=text.ANY_WHITE_SPACE) == [1, 0, 1]
    assert collect_labels(keywords=["zorp"]) == [0, 1, 0]
    assert collect_labels(keywords=[]) == [0, 0, 0]


def test_null_tokens_are_not_toxic(spark):
    label = keywords.keyword_label(text.split_tokens("body"))
    assert collect_sorted_rows(make_body_df(spark, [None]).select(label)) == [(0.0,)]


def test_verdict_is_latest_non_null_decision(spark):
    reviews = [
        make_review(9, record_id=1, toxic=True, minutes=0),
        make_review(2, record_id=1, toxic=False, minutes=5),
        make_review(3, record_id=1, toxic=None, minutes=9),
        make_review(4, record_id=2, toxic=True),
        make_review(5, record_id=2, toxic=False),
        make_review(6, record_id=3, toxic=None),
    ]
    assert collect_sorted_rows(
        labelling.get_latest_verdicts(make_dataframe(spark, reviews * 2, REVIEWS))
    ) == [
        (1, False),
        (2, False),
    ]
