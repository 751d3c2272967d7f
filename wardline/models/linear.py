"""Linear models with named coefficients, and L2-regularized logistic regression."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from statistics import fmean
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.numbers import flag, double_array_literal, row_sum
from wardline.models.examples import with_features
from wardline.operators.encoding import INTERCEPT, Design
from wardline.operators.frames import inline_table

# A fit that reaches this iteration limit raises NotConvergedError.
MAX_ITERATIONS = 10_000


class NotConvergedError(ArithmeticError):
    """Raised when a fit does not converge within its iteration limit."""


def logistic(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per design term, scored with native column expressions."""

    design: Design
    intercept: float
    coefficients: Mapping[str, float]
    gives_probability: bool = True

    @classmethod
    def blank(cls, design: Design) -> Self:
        """Return an untrained model whose intercept and coefficients are all zero."""
        return cls(design, 0.0, dict.fromkeys(design.names, 0.0))

    def effects(self, x: Column) -> list[Column]:
        """Return the margin contribution of each element of the encoded array ``x``."""
        effects = [
            x[i] * self.coefficients[name] for i, name in enumerate(self.design.numeric)
        ]
        for column, level_index in self.design.level_numbers(x).items():
            weights = [
                self.coefficients[name] for name in self.design.indicator_names(column)
            ]
            effects.append(double_array_literal([*weights, 0])[level_index])
        return effects

    def margin(self, x: Column) -> Column:
        """Return the sum of the intercept and all effects."""
        return row_sum([F.lit(self.intercept), *self.effects(x)], skip_nulls=False)

    def score(self, df: DataFrame, margin: Column | None = None) -> DataFrame:
        """Add the ``score`` and ``predicted`` class columns.

        The score is the probability of class 1 if ``gives_probability`` is set, and the raw margin otherwise.
        """
        margin = self.margin(F.col("x")) if margin is None else margin
        score = logistic(margin) if self.gives_probability else margin
        return df.withColumns({"score": score, "predicted": flag(margin > 0)})

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of each ``term`` and its ``coefficient``, starting with the intercept."""
        terms = [(INTERCEPT, self.intercept), *self.coefficients.items()]
        return inline_table(spark, terms, "term string, coefficient double")

    def ranking(self, spark: SparkSession) -> DataFrame:
        """Return the predictors and their odds ratios, ranked by signed coefficient in ascending order."""
        sorted_names = sorted(
            self.coefficients, key=lambda name: (self.coefficients[name], name)
        )
        rows = [
            (name, self.coefficients[name], rank)
            for rank, name in enumerate(sorted_names, start=1)
        ]
        ranked_df = inline_table(
            spark, rows, "predictor string, coefficient double, rank_no int"
        )
        return ranked_df.select(
            "predictor",
            "coefficient",
            F.exp("coefficient").alias("odds_ratio"),
            "rank_no",
        )


def fit_logistic(
    df: DataFrame,
    design: Design,
    label_col: str,
    row_count: int,
    weight: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> LinearModel:
    """Fit an L2-regularized logistic regression on unscaled predictors.

    The objective is the total log loss plus half the sum of squared coefficients. ``design`` must have an indicator
    for every level. ``row_count`` is the number of rows, or the sum of their weights; Spark regularizes the mean
    loss, so the penalty is divided by ``row_count``.
    """
    if not row_count:
        return LinearModel.blank(design)
    estimator = LogisticRegression(
        labelCol=label_col, regParam=1 / row_count, standardization=False, tol=1e-10
    )
    estimator = estimator.setWeightCol(weight) if weight else estimator
    return _centre_indicators(
        fit_to_convergence(estimator, with_features(df, design), design, max_iterations)
    )


def fit_to_convergence(
    estimator: LogisticRegression,
    features_df: DataFrame,
    design: Design,
    max_iterations: int,
) -> LinearModel:
    """Fit a Spark ML estimator and return a ``LinearModel``. Raise ``NotConvergedError`` at the iteration limit."""
    model = estimator.setMaxIter(max_iterations).fit(features_df)
    if model.summary.totalIterations >= max_iterations:
        raise NotConvergedError(
            f"the model of {estimator.getLabelCol()} did not converge in {max_iterations} passes"
        )
    weights = model.coefficients.toArray().tolist()
    return LinearModel(
        design, model.intercept, dict(zip(design.names, weights, strict=True))
    )


def _centre_indicators(model: LinearModel) -> LinearModel:
    """Centre each categorical predictor's coefficients and add their mean to the intercept.

    This minimizes the penalty without changing predictions. The loss is flat in this direction, so the optimizer
    would need many iterations to get there. Levels absent from the training data keep a zero coefficient.
    """
    intercept, coefficients = model.intercept, dict(model.coefficients)
    for column in model.design.levels:
        if nonzero_terms := [
            name
            for name in model.design.indicator_names(column)
            if coefficients[name] != 0
        ]:
            mean = fmean(coefficients[name] for name in nonzero_terms)
            intercept += mean
            coefficients |= {name: coefficients[name] - mean for name in nonzero_terms}
    return replace(model, intercept=intercept, coefficients=coefficients)
