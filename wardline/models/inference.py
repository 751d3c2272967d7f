"""Unpenalized logistic regression for testing the significance of each term."""

import logging

from pyspark.errors import UnsupportedOperationException
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.models.examples import Examples, with_features
from wardline.models.linear import NotConvergedError
from wardline.operators.encoding import INTERCEPT
from wardline.operators.frames import inline_table

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 50
_WALD_TEST_SCHEMA = (
    "term string, estimate double, std_error double, z_value double, p_value double"
)


def wald_tests(
    examples: Examples, label_col: str, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return each term's maximum-likelihood estimate, standard error, z-value, two-sided p-value and odds ratio.

    The design must drop one reference level per categorical predictor. If there is no unique finite optimum, or the
    fit does not converge, all values are null and the reason is logged as a warning. Spark ML inverts the information
    matrix, which it supports for at most 4,096 terms.
    """
    terms = [*examples.design.names, INTERCEPT]
    try:
        columns = _fit(examples, label_col, max_iterations)
    except NotConvergedError as error:
        logger.warning("no estimates for %s: %s", label_col, error)
        columns = [[None] * len(terms)] * 4
    results_df = inline_table(
        examples.rows.sparkSession, zip(terms, *columns, strict=True), _WALD_TEST_SCHEMA
    )
    return results_df.withColumn("odds_ratio", F.exp("estimate"))


def _fit(examples: Examples, label_col: str, max_iterations: int) -> list[list[float]]:
    if not examples.has_both_classes(label_col) or _has_single_class_level(
        examples, label_col
    ):
        raise NotConvergedError("all rows, or all with some level, have the same class")
    estimator = GeneralizedLinearRegression(
        family="binomial", labelCol=label_col, tol=1e-8, maxIter=max_iterations
    )
    model = estimator.fit(with_features(examples.train, examples.design))
    summary = model.summary
    if summary.numIterations >= max_iterations:
        raise NotConvergedError(f"the fit did not converge in {max_iterations} passes")
    try:
        wald_stats = [
            summary.coefficientStandardErrors,
            summary.tValues,
            summary.pValues,
        ]
    except UnsupportedOperationException as error:
        raise NotConvergedError("some terms are collinear") from error
    return [[*model.coefficients.toArray().tolist(), model.intercept], *wald_stats]


def _has_single_class_level(examples: Examples, label_col: str) -> bool:
    level_indices = F.array(*examples.design.level_numbers(F.col("x")).values()).cast(
        "array<int>"
    )
    grouped = examples.train.select(label_col, F.posexplode(level_indices)).groupBy(
        "pos", "col"
    )
    return (
        not grouped.agg((F.min(label_col) == F.max(label_col)).alias("is_pure"))
        .filter("is_pure")
        .isEmpty()
    )
