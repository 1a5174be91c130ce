"""Estimate how well the classifier generalizes by holdout, backtesting or cross-validation.

Each method takes records with ``tokens`` and a ``label``, hashes them once, and fits both the IDF
weights and the classifier on training rows only.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, least, lit

from barbwatch.model import LinearModel
from barbwatch.operators import roc
from barbwatch.operators.classifier import (
    FitSettings,
    fit_classifier,
    fit_standard,
    fit_text_classifier,
    require_both_classes,
)
from barbwatch.operators.labelling import class_balance
from barbwatch.operators.layout import run_concurrently
from barbwatch.operators.metrics import accuracy
from barbwatch.operators.sampling import train_rows, with_fold, with_split
from barbwatch.operators.scoring import score_counts, score_with_models
from barbwatch.operators.tfidf import Featurizer, fit_idf, with_term_counts
from barbwatch.scratch import materialize, stash

CANDIDATE_PENALTIES = (0.0, 0.01, 0.1, 1.0)

# A function that fits a model on the ``term_counts`` and ``label`` of training rows.
FitFunction = Callable[[DataFrame], LinearModel]


def _materialize_term_counts(labelled: DataFrame, *keep: str) -> DataFrame:
    """Materialize hashed term counts to avoid cleaning the text again on each training pass."""
    return stash(with_term_counts(labelled).select(*keep, "label", "term_counts"))


def fit_on_all(labelled: DataFrame, fit: FitFunction = fit_standard) -> LinearModel:
    """Fit on all records, with no holdout set."""
    return fit(_materialize_term_counts(labelled))


def holdout_predictions(
    labelled: DataFrame,
    fit: FitFunction = fit_standard,
    id_col: str = "record_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fit on the train split, and score the records of both splits."""
    examples = _materialize_term_counts(
        with_split(labelled, id_col), id_col, "split", *keep
    )
    return score_counts(examples, fit(train_rows(examples))).drop("term_counts")


def backtest(
    labelled: DataFrame, period_col: str, fit: FitFunction = fit_standard
) -> DataFrame:
    """Evaluate each period after the first with a model trained on all earlier periods.

    ``auc`` and ``accuracy`` are null where the earlier periods are missing a class.
    """
    examples = _materialize_term_counts(labelled, period_col)
    period = col(period_col)
    # The unpartitioned window is small: one row per period, and each period requires a model fit.
    train_window = Window.orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    period_counts = class_balance(examples, [period_col]).select(
        period,
        F.sum("total").over(train_window).alias("n_train"),
        col("total").alias("n_test"),
        col("toxic").alias("n_test_toxic"),
        least(
            F.sum("toxic").over(train_window), F.sum("non_toxic").over(train_window)
        ).alias("n_rarer"),
    )
    period_counts = materialize(period_counts.filter(col("n_train") > 0))
    test_periods = [row[period_col] for row in period_counts.collect() if row.n_rarer]
    period_counts = period_counts.drop("n_rarer")
    if not test_periods:
        return period_counts.withColumns(
            dict.fromkeys(("auc", "accuracy"), lit(None).cast("double"))
        )

    def score_period(test_period) -> DataFrame:
        train = examples.filter(period < test_period)
        test = examples.filter(period == test_period)
        return score_counts(test, fit(train))

    predictions = reduce(
        DataFrame.union,
        run_concurrently(labelled.sparkSession, score_period, test_periods),
    )
    metrics = roc.evaluate(predictions, [period_col], "margin").withColumn(
        "accuracy", accuracy()
    )
    return period_counts.join(
        metrics.select(period, "auc", "accuracy"), period_col, "left"
    )


def tune_penalty(
    labelled: DataFrame,
    penalties: Sequence[float] = CANDIDATE_PENALTIES,
    n_folds: int = 3,
    id_col: str = "record_id",
) -> tuple[DataFrame, PipelineModel]:
    """Select the L2 penalty by cross-validated AUC, breaking ties by the larger penalty.

    Returns one row per candidate, and the best model refitted on all records as a pipeline that
    scores raw text.
    """
    spark = labelled.sparkSession
    examples = _materialize_term_counts(with_fold(labelled, n_folds, id_col), "fold")
    counts = class_balance(examples, ["fold"]).collect()
    counts_by_fold = {row.fold: (row.toxic, row.non_toxic) for row in counts}
    for fold in range(n_folds):
        require_both_classes(*counts_by_fold.get(fold, (0, 0)), data=f"fold {fold + 1}")

    def score_fold(fold: int) -> DataFrame:
        in_fold = col("fold") == fold
        train = examples.filter(~in_fold)
        validation = examples.filter(in_fold)
        featurizer = Featurizer(fit_idf(train))

        def fit(penalty: float) -> LinearModel:
            model = fit_classifier(
                featurizer.weigh(train), FitSettings.penalized(penalty)
            )
            return LinearModel(
                model.intercept, featurizer.idf, model.coefficients.toArray()
            )

        scored = score_with_models(
            validation, run_concurrently(spark, fit, penalties, at_once=2)
        )
        return scored.select("model", "fold", "label", "margin", "prediction")

    predictions = reduce(
        DataFrame.union, run_concurrently(spark, score_fold, range(n_folds))
    )
    penalty = lit([float(penalty) for penalty in penalties])[col("model")]
    summary = materialize(
        roc.evaluate(predictions, ["model", "fold"], "margin")
        .groupBy((col("model") + 1).alias("candidate"), penalty.alias("penalty"))
        .agg(
            F.sum(col("n_toxic") + col("n_non_toxic")).alias("n_records"),
            avg("auc").alias("mean_auc"),
            F.min("auc").alias("min_auc"),
            F.max("auc").alias("max_auc"),
        )
    )
    best = summary.orderBy(desc("mean_auc"), desc("penalty")).first()
    report = summary.withColumn("is_best", col("candidate") == best.candidate)
    return report, fit_text_classifier(examples, FitSettings.penalized(best.penalty))
