"""Random forest and Gaussian naive Bayes classifiers with the same scoring interface as the linear models."""

import math
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.ml.classification import (
    NaiveBayes,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.numbers import flag
from wardline.models.examples import Examples, with_features
from wardline.models.linear import LinearModel
from wardline.operators.encoding import Design
from wardline.operators.sampling import DEFAULT_SEED

FOREST_TREES = 40
FOREST_DEPTH = 6
FOREST_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class GaussianModel(LinearModel):
    """Naive Bayes in log-odds form: a coefficient per indicator, and class means and variances per numeric term."""

    moments: list[tuple[list[float], list[float]]] = field(default_factory=list)

    def effects(self, x: Column) -> list[Column]:
        numeric_effects = [
            _log_density_ratio(x[i], *moments) for i, moments in enumerate(self.moments)
        ]
        return numeric_effects + super().effects(x)[len(numeric_effects) :]


@dataclass(frozen=True)
class Forest:
    """A fitted random forest, or a constant classifier if the training set had only one class."""

    design: Design
    fitted: RandomForestClassificationModel | None
    only_class: int = 0

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``score`` (probability of class 1) and ``predicted`` class columns."""
        if self.fitted is None:
            scored_df = df.withColumn("score", F.lit(float(self.only_class)))
        else:
            probability = vector_to_array(F.col("probability"))[1].alias("score")
            scored_df = self.fitted.transform(with_features(df, self.design)).select(
                *df.columns, probability
            )
        return scored_df.withColumn("predicted", flag(F.col("score") > 0.5))

    def importances(self) -> dict[str, float]:
        """Return normalized impurity-based feature importances, or uniform values if the forest has no splits."""
        names = self.design.names
        values = (
            self.fitted.featureImportances.toArray().tolist() if self.fitted else []
        )
        return (
            dict(zip(names, values, strict=True))
            if any(values)
            else dict.fromkeys(names, 1 / len(names))
        )


def fit_naive_bayes(examples: Examples, label_col: str) -> LinearModel:
    """Fit a Gaussian naive Bayes model, using the class frequencies as priors."""
    design = examples.design
    if not examples.has_both_classes(label_col):
        return replace(
            LinearModel.blank(design),
            intercept=math.inf if examples.train_positives[label_col] else -math.inf,
        )
    model = NaiveBayes(modelType="gaussian", labelCol=label_col).fit(
        with_features(examples.train, design)
    )
    # A variance is 0 only if every predictor is constant, in which case any positive value gives the same result.
    means = model.theta.toArray().T
    variances = model.sigma.toArray().T
    moments = list(
        zip(
            means.tolist(),
            np.where(variances > 0, variances, 1.0).tolist(),
            strict=True,
        )
    )

    intercept = float(model.pi[1] - model.pi[0])
    coefficients = dict.fromkeys(design.numeric, 0.0)
    for name, term_moments in list(zip(design.names, moments, strict=True))[
        len(design.numeric) :
    ]:
        intercept += _log_density_ratio(0.0, *term_moments)
        coefficients[name] = _log_density_ratio(
            1.0, *term_moments
        ) - _log_density_ratio(0.0, *term_moments)
    return GaussianModel(
        design, intercept, coefficients, moments=moments[: len(design.numeric)]
    )


def fit_forest(
    examples: Examples,
    label_col: str,
    num_trees: int = FOREST_TREES,
    max_depth: int = FOREST_DEPTH,
    seed: int = DEFAULT_SEED,
) -> Forest:
    """Fit a seeded random forest. All trees are trained together, one level per pass over the training set.

    Bootstrap sampling depends on partitioning and row order, so rows are repartitioned and sorted by ``uid``
    to make the fit reproducible.
    """
    if not examples.has_both_classes(label_col):
        return Forest(
            examples.design,
            None,
            only_class=int(examples.train_positives[label_col] > 0),
        )
    num_partitions = math.ceil(examples.train_count / FOREST_ROWS_PER_TASK)
    train_df = with_features(
        examples.train.repartition(num_partitions, "uid").sortWithinPartitions("uid"),
        examples.design,
    )
    estimator = RandomForestClassifier(
        labelCol=label_col, numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    # Copying drops the training summary, which references the session and cannot always be serialized for tasks.
    return Forest(examples.design, estimator.fit(train_df).copy())


def _log_density_ratio[Value: (float, Column)](
    value: Value, means: list[float], variances: list[float]
) -> Value:
    """Return the Gaussian log-likelihood ratio of class 1 to class 0 at ``value``."""
    negative, positive = (
        (value - mean) ** 2 / variance + math.log(variance)
        for mean, variance in zip(means, variances, strict=True)
    )
    return (negative - positive) / 2
