import random
import re

import pytest

from barbwatch.llm.license_templates import BASE_PHRASES, NOTICES, Template
from barbwatch.llm.licenses import find_license_spans, scan_licenses
from barbwatch.llm.queries import license_mentions, read_documents
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    normalized_words,
    documents,
    make_edge_case_rows,
    sort_rows,
    make_random_words,
)

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def reference_license_matches(rows):
    phrases = [(phrase.label, normalized_words(phrase.text)) for phrase in BASE_PHRASES]
    for doc_id, text in rows:
        words = normalized_words(text)
        matches = [
            (start, label)
            for label, phrase in phrases
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        first = min(starts, default=None)
        last = max(starts, default=None)
        yield doc_id, len(words), len(matches), first, last, ",".join(labels)


def test_base_phrases_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "MIT",
        "license",
        "Apache",
        "general",
        "PUBLIC",
        "License",
        "licenses",
        "é",
        "\n",
        "_",
    ]
    rows = [
        *((i, " ".join(rng.choices(fragments, k=i))) for i in range(150)),
        *make_edge_case_rows(),
        *[(300, "mit license mit-license"), (None, "MIT license")] * 2,
        (300, "general public license"),
        (301, " ".join([*make_random_words(1, 50_000), *["apache license"] * 2_000])),
        (303, "general public license " * 20_000),
        (302, "submit license, émit license, mit license"),
    ]
    result_df = scan_licenses(documents(spark, rows))
    assert collect_sorted_rows(result_df, *BASE_COLUMNS) == sort_rows(
        reference_license_matches(rows)
    )


def test_query_labels_extend_base_labels(spark, medium_dir):
    rows = read_documents(spark, medium_dir).select("doc_id", "text").collect()
    actual = license_mentions(spark, medium_dir).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(
        reference_license_matches(rows)
    )
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in actual
    )
    assert {"cc-by-nc", "all-rights-reserved"} <= {row.labels for row in actual}
    assert all(row.score == bool(row.labels) for row in actual)


def test_fuzzy_matches_are_merged_and_verified(spark):
    words = [f"term{i}" for i in range(40)]
    edited = [*words[:10], "added", *words[10:20], *words[22:30], "other", *words[31:]]
    swapped = [
        word for i in range(0, 40, 10) for word in words[i + 5 : i + 10] + words[i:][:5]
    ]
    texts = [
        ["before", *words, "after"],
        edited,
        words[:27],
        words[:28],
        swapped,
        words + words,
    ]
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    spans = find_license_spans(docs, [Template("made-up", " ".join(words), 70)])
    assert collect_sorted_rows(
        spans, "doc_id", "first_word", "last_word", "similarity"
    ) == [
        (0, 1, 40, 1.0),
        (1, 0, 38, 0.9),
        (3, 0, 27, 0.7),
        (5, 0, 39, 1.0),
        (5, 40, 79, 1.0),
    ]


def test_detects_reworded_notices_without_license_names(spark):
    reworded = (
        re.sub(r"License\b", "Terms", notice.text, count=1) for notice in NOTICES
    )
    texts = [text.replace(" ", "\n * ", 3) for text in reworded]
    actual = (
        scan_licenses(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in actual] == [notice.label for notice in NOTICES]
    assert all(row.n_base == 0 and row.score > 0.9 for row in actual)


def test_empty_table_and_template_without_words(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_license_spans(documents(spark, []), [Template("none", "...")])
