"""Quality filtering with a short-circuiting cascade of rules.

A text is dropped if any rule rejects it, so rule order affects only the cost of filtering. Each
rule is profiled on a sample, and the rule that rejects the most texts per second runs first. Later
rules are evaluated only on the remaining texts.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count

from barbwatch.llm.batches import slice_bounds, slice_text_batches
from barbwatch.llm.measures import Measures


class QualityRule(NamedTuple):
    """A named predicate that returns a boolean mask of the texts to reject in a batch."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


class CascadeStep(NamedTuple):
    """A rule with its cost (seconds per sampled text) and the fraction of the sample it removed."""

    rule: QualityRule
    cost: float
    selectivity: float


# These two rules use only arithmetic, so they also work on DataFrame columns.
BASE_RULES = (
    QualityRule("too_short", lambda counts: counts["n_words"] < 20),
    QualityRule(
        "repetitive",
        lambda counts: 100 * counts["n_repeat_words"] > 30 * counts["n_words"],
    ),
)

DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule(
        "many_symbols", lambda counts: 10 * counts["n_symbols"] > counts["n_words"]
    ),
    QualityRule(
        "repeated_lines", lambda counts: 2 * counts["n_dup_lines"] > counts["n_lines"]
    ),
    QualityRule(
        "stuttering", lambda counts: 4 * counts["n_echo_words"] > counts["n_words"]
    ),
    QualityRule(
        "short_words", lambda counts: 2 * counts["word_chars"] < 5 * counts["n_words"]
    ),
    QualityRule(
        "long_words", lambda counts: counts["word_chars"] > 15 * counts["n_words"]
    ),
    QualityRule(
        "shouting", lambda counts: 5 * counts["n_capitals"] > 2 * counts["word_chars"]
    ),
    QualityRule(
        "few_letters", lambda counts: 2 * counts["n_non_letters"] > counts["word_chars"]
    ),
)


def order_rules(
    rules: Sequence[QualityRule],
    cpu_seconds: Sequence[float],
    mask_counts: Mapping[int, int],
) -> list[CascadeStep]:
    """Greedily order rules by rejections per second, counting only texts that pass earlier rules.

    ``mask_counts`` maps each bitmask of rejecting rules to its number of sampled texts.
    Ties are broken by lowest cost, then by input order.
    """
    n_texts = max(sum(mask_counts.values()), 1)
    remaining, steps = list(range(len(rules))), []
    while remaining:
        rejected = {
            i: sum(n for mask, n in mask_counts.items() if mask >> i & 1)
            for i in remaining
        }
        best = min(
            remaining,
            key=lambda i: (-rejected[i] / max(cpu_seconds[i], 1e-9), cpu_seconds[i]),
        )
        steps.append(
            CascadeStep(
                rules[best], cpu_seconds[best] / n_texts, rejected[best] / n_texts
            )
        )
        remaining.remove(best)
        mask_counts = {
            mask: n for mask, n in mask_counts.items() if not mask >> best & 1
        }
    return steps


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = 2_000,
) -> list[CascadeStep]:
    """Profile up to 63 rules independently on about ``sample_rows`` texts, then order them."""
    if not 0 < len(rules) < 64:
        raise ValueError("a cascade takes 1 to 63 rules")

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            masks = np.zeros(len(batch), np.int64)
            seconds_per_text = []
            for i, rule in enumerate(rules):
                start_time = time.thread_time()
                masks |= rule.rejects(Measures(batch["text"])).astype(np.int64) << i
                seconds_per_text.append((time.thread_time() - start_time) / len(batch))
            yield pa.record_batch(
                {"mask": masks, "seconds": [seconds_per_text] * len(batch)}
            )

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    seconds_per_rule = array(*(F.sum(col("seconds")[i]) for i in range(len(rules))))
    mask_stats = (
        sample.mapInArrow(profile_rules, "mask long, seconds array<double>")
        .groupBy("mask")
        .agg(count("*").alias("n_texts"), seconds_per_rule.alias("seconds"))
        .collect()
    )
    cpu_seconds = [sum(row.seconds[i] for row in mask_stats) for i in range(len(rules))]
    return order_rules(
        rules, cpu_seconds, {row.mask: row.n_texts for row in mask_stats}
    )


def _apply_cascade(cascade: Sequence[CascadeStep], metrics: Sequence[str]) -> Column:
    rules = [step.rule for step in cascade]
    rule_names = pa.array([*(rule.name for rule in rules), None], pa.string())

    def evaluate_batch(texts: pa.Array) -> pa.StructArray:
        measures = Measures(texts)
        metric_columns = [pa.array(measures[name], pa.int64()) for name in metrics]
        first_failed_rule = np.full(len(texts), len(rules))
        remaining = np.arange(len(texts))
        for i, rule in enumerate(rules):
            rejected = rule.rejects(measures)
            first_failed_rule[remaining[rejected]] = i
            if rejected.all():
                break
            measures, remaining = measures.subset(~rejected), remaining[~rejected]
        columns = [*metric_columns, rule_names.take(first_failed_rule)]
        return pa.StructArray.from_arrays(columns, [*metrics, "rejected_by"])

    @arrow_udf(", ".join([*(f"{name} long" for name in metrics), "rejected_by string"]))
    def run_cascade(texts: pa.Array) -> pa.Array:
        slices = slice_bounds(pc.binary_length(texts))
        return pa.concat_arrays([evaluate_batch(texts[rows]) for rows in slices])

    return run_cascade("text")


def evaluate_quality(
    docs: DataFrame, cascade: Sequence[CascadeStep], metrics: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, the requested ``metrics``, and the first rule that rejects it.

    ``rejected_by`` is null for texts that pass. Requested metrics are computed for every text,
    and others only as the cascade needs them. Texts are not truncated. All metrics are 0 for a null
    or blank text, which the default rules reject as too short. A text exactly at a threshold passes.
    Rows are evaluated independently, regardless of their ids. Empty input produces empty output.
    """
    result = _apply_cascade(cascade, metrics).alias("verdict")
    return docs.select("doc_id", result).select("doc_id", "verdict.*")


def drop_low_quality(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Return the rows that pass `evaluate_quality`."""
    return docs.filter(_apply_cascade(cascade, ())["rejected_by"].isNull())
