from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barbwatch.llm.measures import SYMBOLS, Measures
from barbwatch.llm.quality import (
    DEFAULT_RULES,
    QualityRule,
    CascadeStep,
    drop_low_quality,
    evaluate_quality,
    order_rules,
    plan_cascade,
)
from barbwatch.llm.queries import quality_verdicts
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sort_rows,
    make_random_words,
    split_on_whitespace,
)

REPORT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
)
TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a ", "é ", "a\n", "a a a a ", "\r\n", " ", "#", " "]
)


def brute_force(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in SYMBOLS for character in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(8)}),
        sum(prev_word == word for prev_word, word in zip(words, words[1:])),
    )


def make_zero_cost_steps(rules):
    return [CascadeStep(rule, 0.0, 0.0) for rule in rules]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join),
        min_size=2,
        max_size=6,
    )
)
def test_measures_match_brute_force(texts):
    measures = Measures(pa.array(texts, pa.string())[1:])
    assert list(zip(*(measures[name] for name in REPORT_COLUMNS))) == list(
        map(brute_force, texts[1:])
    )


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = documents(spark, rows)
    cascade = plan_cascade(docs)
    result_df = evaluate_quality(docs, cascade, REPORT_COLUMNS)
    expected = sort_rows((doc_id, *brute_force(text)) for doc_id, text in rows)
    assert collect_sorted_rows(result_df, "doc_id", *REPORT_COLUMNS) == expected
    filtered_df = drop_low_quality(docs, cascade)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (2_000,),
        (2_001,),
        (2_001,),
        (2_001,),
        (None,),
    ]


def test_each_rule_rejects_its_violation_regardless_of_order(spark):
    # Synthetic low-quality texts, keyed by the rule they violate.
    words = make_random_words(1, 60)
    violations = {
        "too_short": words[:19],
        "repetitive": words[:50] + words[:10],
        "many_symbols": words + ["|"] * 7,
        "repeated_lines": words + ["\nmenu"] * 5 + ["\n"],
        "stuttering": [word for word in words[:10] for _ in range(5)],
        "short_words": [a + b for a in "abcde" for b in "fghij"],
        "long_words": [word * 4 for word in words],
        "shouting": [word.upper() for word in words],
        "few_letters": [str(1_000 + i) for i in range(30)],
    }
    boundary_cases = [words[:20], words[:51] + words[:9], words[:54] + ["|"] * 6]
    boundary_cases.append(words[:14] + ["again"] * 6)
    docs = documents(
        spark, list(enumerate(map(" ".join, [*violations.values(), *boundary_cases])))
    )
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        result_df = evaluate_quality(docs, make_zero_cost_steps(rules))
        assert collect_sorted_rows(result_df) == list(
            enumerate([*violations, None, None, None, None])
        )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [QualityRule(name, None) for name in ("slow", "shadowed", "best", "narrow")]
    steps = order_rules(
        rules, [50.0, 1.0, 1.0, 1.0], {0b0111: 40, 0b0101: 5, 1: 45, 0b1000: 10}
    )
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("best", 0.45),
        ("narrow", 0.1),
        ("slow", 0.45),
        ("shadowed", 0.0),
    ]


def test_cascade_orders_by_measured_cost_and_short_circuits(spark):
    def cheap_predicate(measures):
        return measures["n_words"] < 3

    def costly_predicate(measures):
        sum(range(3_000_000))
        return measures["n_words"] < 3

    def raise_on_short_texts(measures):
        if measures["n_words"].min() < 3:
            raise RuntimeError("the cascade did not stop")
        return measures["n_words"] > 99

    docs = documents(spark, [(i, "word " * i) for i in range(10)], partitions=1)
    rules = [
        QualityRule("costly", costly_predicate),
        QualityRule("cheap", cheap_predicate),
    ]
    cascade = plan_cascade(docs, rules)
    planned_steps = [(step.rule.name, step.selectivity) for step in cascade]
    assert planned_steps == [("cheap", 0.3), ("costly", 0)]
    guarded_cascade = cascade + make_zero_cost_steps(
        [QualityRule("last", raise_on_short_texts)]
    )
    assert drop_low_quality(docs, guarded_cascade).count() == 7


def test_keeps_high_quality_and_drops_low_quality_documents(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    results = quality_verdicts(spark, large_dir).join(labels, "doc_id").toPandas()
    assert results[(results.quality == 1) & ~results.base_failed].kept.mean() > 0.999
    assert results[results.quality == 0].kept.mean() < 0.02


def test_empty_table(spark):
    docs = documents(spark, [])
    cascade = plan_cascade(docs)
    assert cascade == make_zero_cost_steps(DEFAULT_RULES)
    assert evaluate_quality(docs, cascade, REPORT_COLUMNS).collect() == []
