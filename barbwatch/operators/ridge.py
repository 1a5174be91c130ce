"""Logistic regression with an L2 penalty on the unscaled weights, fitted to convergence.

After the MLlib fit, one aggregation computes the gradient, which bounds the optimality gap. This
convergence check fails only on extreme data: MLlib scales features by their standard deviation,
so a single huge comment can stall it. Optimization then continues on the unscaled weights,
warm-started from MLlib's solution.
"""

import logging
from functools import partial
from itertools import islice

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p, when

from barbwatch.errors import ConvergenceError
from barbwatch.functions.numeric import sigmoid
from barbwatch.model import LinearModel
from barbwatch.operators.classifier import require_both_classes
from barbwatch.operators.descent import Point, iterate_lbfgs, dot
from barbwatch.operators.labelling import class_balance
from barbwatch.operators.layout import merge_bucket
from barbwatch.operators.scoring import score_vectors
from barbwatch.operators.tfidf import Featurizer, fit_idf

log = logging.getLogger(__name__)

# If MLlib converges at all, it does so in fewer than this many iterations.
_MLLIB_ITERATIONS = 150


def _evaluate_objective(
    examples: DataFrame, penalty: float, position: np.ndarray
) -> Point:
    """Compute the objective and gradient in one aggregation, grouped by merge bucket and label."""
    coefficients = position[:-1]
    weight = col("weight")
    error_margin = col("margin") * (1 - 2 * col("label"))
    loss = greatest(error_margin, lit(0.0)) + log1p(exp(-F.abs(error_margin)))
    # Summarizer.sum needs positive weights, so the sign is restored from the label afterwards.
    abs_residual = greatest(weight * sigmoid(error_margin), lit(1e-150))
    partial_sums = (
        score_vectors(examples, "features", coefficients, float(position[-1]))
        .groupBy(merge_bucket(), "label")
        .agg(
            F.sum(weight * loss),
            Summarizer.sum(col("features"), abs_residual),
            F.sum(abs_residual),
        )
    )
    objective = penalty / 2 * dot(coefficients, coefficients)
    gradient = np.append(penalty * coefficients, 0.0)
    for _, label, loss_sum, coef_grad, intercept_grad in partial_sums.collect():
        objective += loss_sum
        gradient += (1 - 2 * label) * np.append(coef_grad.toArray(), intercept_grad)
    return Point(position, objective, gradient)


def _estimate_optimality_gap(point: Point, penalty: float) -> float:
    """Estimate how far the objective is above its minimum.

    Uses the L2 penalty's strong convexity bound for the coefficients, plus the absolute gradient
    for the intercept.
    """
    coef_grad = point.gradient[:-1]
    intercept_grad = point.gradient[-1]
    return dot(coef_grad, coef_grad) / (2 * penalty) + abs(intercept_grad)


def fit_ridge(
    train: DataFrame,
    penalty: float,
    balance_classes: bool = False,
    tolerance: float = 1e-5,
    max_iterations: int = 1_000,
) -> LinearModel:
    """Fit IDF weights and coefficients on ``term_counts`` and ``label``.

    The objective is the mean log loss plus ``penalty / 2`` times the sum of the squared
    coefficients; with ``balance_classes`` both classes have equal total weight in that mean. The
    objective is logged for each iteration. Its final value is within a relative ``tolerance`` of
    the minimum and is stored in the model's metadata.
    """
    if penalty <= 0:
        raise ValueError("without a penalty there may be no optimum to converge to")
    class_stats = class_balance(train).first()
    require_both_classes(class_stats.toxic, class_stats.non_toxic)
    toxic_fraction = 0.5 if balance_classes else class_stats.toxic_rate
    weight = when(col("label") == 1, toxic_fraction / class_stats.toxic).otherwise(
        (1 - toxic_fraction) / class_stats.non_toxic
    )
    idf = fit_idf(train)
    examples = (
        Featurizer(idf).weigh(train).select("label", "features", weight.alias("weight"))
    )
    mllib_model = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        maxIter=min(max_iterations, _MLLIB_ITERATIONS),
        tol=tolerance / 1_000,
    ).fit(examples)
    history = mllib_model.summary.objectiveHistory
    for iteration, objective in enumerate(history):
        log.info("iteration %d: objective %.9f", iteration, objective)

    warm_start = np.append(mllib_model.coefficients.toArray(), mllib_model.intercept)
    points = iterate_lbfgs(partial(_evaluate_objective, examples, penalty), warm_start)
    params = {
        "regParam": penalty,
        "standardization": False,
        "balanceClasses": balance_classes,
    }
    for extra_steps, point in enumerate(
        islice(points, max_iterations - len(history) + 2)
    ):
        gap = _estimate_optimality_gap(point, penalty)
        iteration = len(history) - 1 + extra_steps
        log.info(
            "iteration %d: objective %.9f, up to %.1e to go",
            iteration,
            point.objective,
            gap,
        )
        if gap <= tolerance * point.objective:
            metadata = dict(
                paramMap=params, objective=point.objective, corrections=extra_steps
            )
            return LinearModel(
                float(point.position[-1]), idf, point.position[:-1], metadata
            )
    raise ConvergenceError(
        f"the objective still fell after {max_iterations} iterations"
    )
