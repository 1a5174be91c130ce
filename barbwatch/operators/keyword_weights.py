"""Estimate each keyword's odds ratio for a toxic verdict, controlling for the other keywords."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    find_in_set,
    lit,
    posexplode,
    transform,
    when,
)

from barbwatch.functions.keywords import (
    DEFAULT_KEYWORDS,
    keyword_hits,
    format_keyword_hits,
)
from barbwatch.functions.numeric import total
from barbwatch.operators.classifier import predict, require_both_classes
from barbwatch.scratch import materialize

INTERCEPT_TERM = "(intercept)"


def _group_by_keyword_pattern(
    labelled: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Aggregate records with the same keywords and label into one equivalent weighted row."""
    matched_keywords = format_keyword_hits(keyword_hits("tokens", keywords)).alias(
        "held"
    )
    indicators = transform(
        lit(list(keywords)), lambda word: (find_in_set(word, "held") > 0).cast("double")
    )
    patterns = labelled.groupBy(matched_keywords, "label").agg(
        count("*").alias("n_records")
    )
    return patterns.select(
        "label",
        "n_records",
        array_to_vector(indicators).alias("features"),
        array_append(indicators, 1.0).alias("terms"),
    )


def _aggregate_derivatives(
    patterns: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Compute the record count, log loss gradient and Hessian row for each observed term."""
    n_records = col("n_records")
    probability = col("probability")
    curvature = n_records * probability * (1 - probability)
    return (
        predict(model, patterns)
        .select("*", posexplode("terms").alias("term", "present"))
        .filter(col("present") == 1)
        .groupBy("term")
        .agg(
            F.sum(n_records).alias("n_records"),
            F.sum(n_records * (probability - col("label"))).alias("gradient"),
            Summarizer.sum(array_to_vector("terms"), curvature).alias("hessian"),
        )
    )


def keyword_odds(
    labelled: DataFrame,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    penalty: float = 1.0,
) -> DataFrame:
    """Estimate each keyword's ``odds_ratio`` and the base odds by logistic regression of ``label``.

    The fit minimizes the summed log loss plus ``penalty / 2`` times the squared keyword
    coefficients, so odds ratios of rare keywords stay near 1. MLlib's solver converges to about six
    digits; one Newton step, which costs one extra aggregation, doubles the number of digits.
    """
    patterns = materialize(_group_by_keyword_pattern(labelled, keywords))
    class_counts = [
        total(when(col("label") == label, col("n_records"))) for label in (1, 0)
    ]
    n_toxic, n_non_toxic = patterns.agg(*class_counts).first()
    require_both_classes(n_toxic, n_non_toxic)
    model = LogisticRegression(
        weightCol="n_records",
        regParam=penalty / (n_toxic + n_non_toxic),
        standardization=False,
        maxIter=1_000,
        tol=1e-10,
    ).fit(patterns)

    coefficients = np.append(model.coefficients.toArray(), model.intercept)
    hessian = np.diag([float(penalty)] * len(keywords) + [0.0])
    gradient = hessian @ coefficients
    n_records = np.zeros(len(coefficients), dtype=np.int64)
    for row in _aggregate_derivatives(patterns, model).collect():
        n_records[row.term] = row.n_records
        gradient[row.term] += row.gradient
        hessian[row.term] += row.hessian.toArray()
    odds_ratios = np.exp(coefficients - np.linalg.solve(hessian, gradient))

    columns = {
        "term": [*keywords, INTERCEPT_TERM],
        "n_records": n_records,
        "odds_ratio": odds_ratios,
    }
    return labelled.sparkSession.createDataFrame(pa.table(columns))
