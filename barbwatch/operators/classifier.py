"""Train and apply the toxicity classifier, a logistic regression on hashed TF-IDF features."""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from barbwatch.errors import MissingClassError
from barbwatch.model import LinearModel
from barbwatch.operators.labelling import class_balance
from barbwatch.operators.scoring import score_vectors
from barbwatch.operators.tfidf import Featurizer, fit_idf

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitSettings:
    """Training hyperparameters. The defaults give the standard model: ten iterations, no penalty.

    The objective is the mean log loss plus ``penalty / 2`` times the sum of the squared
    coefficients, which are those of standardized features if ``standardize`` is set.
    """

    max_iterations: int = 10
    penalty: float = 0.0
    standardize: bool = True

    @classmethod
    def penalized(cls, penalty: float) -> "FitSettings":
        """Return settings with default iterations and an L2 penalty on unscaled coefficients."""
        return cls(penalty=penalty, standardize=False)


DEFAULT_FIT_SETTINGS = FitSettings()


def require_both_classes(
    n_toxic: int, n_non_toxic: int, data: str = "the training data"
) -> None:
    """Raise if either class is missing, since MLlib would silently fit an infinite intercept."""
    if not n_toxic or not n_non_toxic:
        raise MissingClassError(
            f"both labels are needed, but {data} holds {n_toxic} toxic "
            f"and {n_non_toxic} non-toxic records"
        )


def fit_classifier(
    train: DataFrame,
    settings: FitSettings = DEFAULT_FIT_SETTINGS,
    classes_checked: bool = False,
) -> LogisticRegressionModel:
    """Fit ``label`` on ``features``, and log the objective for each iteration."""
    if not classes_checked:
        class_counts = class_balance(train).first()
        require_both_classes(class_counts.toxic, class_counts.non_toxic)
    estimator = LogisticRegression(
        family="binomial",
        maxIter=settings.max_iterations,
        regParam=settings.penalty,
        standardization=settings.standardize,
    )
    model = estimator.fit(train.select("label", "features"))
    for iteration, objective in enumerate(model.summary.objectiveHistory):
        log.info("iteration %d: objective %.9f", iteration, objective)
    return model


def fit_text_classifier(
    train: DataFrame, settings: FitSettings = DEFAULT_FIT_SETTINGS
) -> PipelineModel:
    """Fit IDF weights and the classifier on ``term_counts``, returning a pipeline for raw text."""
    featurizer = Featurizer(fit_idf(train))
    return featurizer.as_mllib(fit_classifier(featurizer.weigh(train), settings))


def fit_standard(train: DataFrame) -> LinearModel:
    """Run `fit_text_classifier` with default settings and return the result as a `LinearModel`."""
    return LinearModel.from_mllib(fit_text_classifier(train))


def predict(model: PipelineModel | LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Apply an MLlib classifier, adding scalar ``margin``, ``probability`` and ``prediction``.

    Only its coefficients are sent to the executors. A newly fitted classifier also holds its
    training summary, which references the session and cannot always be serialized.
    """
    *feature_stages, classifier = (
        model.stages if isinstance(model, PipelineModel) else [model]
    )
    features = PipelineModel(feature_stages).transform(df)
    coefficients = classifier.coefficients.toArray()
    return score_vectors(features, "features", coefficients, classifier.intercept)
