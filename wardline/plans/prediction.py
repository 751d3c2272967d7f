"""Jobs that model the study outcomes from covariates and medications.

``predictors`` selects columns of the study table; string columns are treated as categorical. Rows with a missing
predictor are dropped. The default predictors exclude the questionnaire items and the other outcome.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.clinical.study import (
    COVARIATES,
    OUTCOME_PREDICTORS,
    OUTCOMES,
    with_outcomes,
)
from wardline.models.classifiers import (
    FOREST_DEPTH,
    FOREST_TREES,
    Forest,
    fit_forest,
    fit_naive_bayes,
)
from wardline.models.elastic_net import Penalty, cross_validate, fit_elastic_net
from wardline.models.evaluation import (
    accuracy_and_auc,
    metrics_from_ranked_scores,
    permutation_importance,
    rank_scores,
    roc_points,
    score_counts,
)
from wardline.models.examples import Examples
from wardline.models.inference import wald_tests
from wardline.models.linear import LinearModel, fit_logistic
from wardline.models.neighbors import predict_knn
from wardline.models.svm import Scaling, fit_svm
from wardline.operators.distributions import density_curves
from wardline.operators.frames import inline_table, union_tables, union_tagged
from wardline.operators.sampling import DEFAULT_SEED, TEST_SHARE
from wardline.scratch import discarding_intermediates
from wardline.session import run_concurrently
from wardline.sources.store import Commit, Store
from wardline.sources.tables import read_table


@discarding_intermediates()
def ptsd_outcome_models(
    spark: SparkSession,
    data_dir: str,
    *,
    predictors: Sequence[str] = COVARIATES,
    seed: int = DEFAULT_SEED,
    test_share: float = TEST_SHARE,
    output: str | None = None,
) -> DataFrame:
    """Fit a logistic regression per outcome on the training set, score all rows and evaluate on the test set.

    Writes ``predictions``, ``coefficients`` in ascending order and, for the test set, ``metrics`` (accuracy and
    AUC), ``roc`` points and the ``density`` of the predicted probabilities by observed class.
    """
    examples = build_study_examples(spark, data_dir, test_share, seed, predictors)
    models = _fit_logistic_models(examples)
    phat1 = F.round("score", 4)
    scored_df = _score_outcomes(models, examples.rows).withColumns(
        {"phat0": F.round(1 - phat1, 4), "phat1": phat1}
    )
    columns = ("outcome", "uid", "split", "observed", "phat0", "phat1", "predicted")

    test_df = scored_df.filter(F.col("split") == "test").withColumn(
        "score", F.col("phat1")
    )
    with Store(spark, output).commit() as commit:
        write_steps = (
            lambda: commit.write("predictions", scored_df.select(*columns)),
            lambda: commit.write(
                "coefficients", _rank_predictors(spark, models).coalesce(1)
            ),
            lambda: _write_evaluation(
                commit, score_counts(test_df, "observed", ["outcome"])
            ),
        )
        return run_concurrently(spark, operator.call, write_steps)[0]


@discarding_intermediates()
def logistic_coefficient_ranking(
    spark: SparkSession, data_dir: str, *, predictors: Sequence[str] = COVARIATES
) -> DataFrame:
    """Rank each outcome's predictors by coefficient in a penalized logistic regression fitted on the full study.

    An outcome with only one class has no model and is omitted from the result.
    """
    examples = build_study_examples(
        spark, data_dir, test_share=0.0, predictors=predictors
    )
    rankings_df = _rank_predictors(spark, _fit_logistic_models(examples))
    return rankings_df.filter(
        F.col("outcome").isin(*filter(examples.has_both_classes, OUTCOMES))
    )


@discarding_intermediates()
def logistic_inference(
    spark: SparkSession,
    data_dir: str,
    *,
    predictors: Mapping[str, Sequence[str]] = OUTCOME_PREDICTORS,
) -> DataFrame:
    """Fit unpenalized logistic regressions and report standard errors, p-values and odds ratios.

    The first level of each categorical predictor is the reference level. Each model uses all rows that are complete
    for its own predictors.
    """
    study_df = with_outcomes(read_table(spark, data_dir, "study_cohort"))

    def run_wald_tests(outcome: str) -> tuple[str, DataFrame]:
        columns_by_type = _split_predictors_by_type(study_df, predictors[outcome])
        examples = Examples.prepare(
            study_df, [outcome], *columns_by_type, test_share=0.0, drop_first=True
        )
        return outcome, wald_tests(examples, outcome)

    return union_tagged(
        dict(run_concurrently(spark, run_wald_tests, predictors)), "outcome"
    )


@discarding_intermediates()
def elastic_net_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    predictors: Sequence[str] = COVARIATES,
    outcome: str = "ptsd",
    strengths: Sequence[float] = (0.001, 0.01, 0.1),
    l1_shares: Sequence[float] = (0.5, 1.0),
    folds: int = 5,
    seed: int = DEFAULT_SEED,
    test_share: float = TEST_SHARE,
    output: str | None = None,
) -> DataFrame:
    """Select a lasso or elastic-net penalty by cross-validation on the training set.

    Only the best model, refitted on the full training set, is evaluated on the test set. Writes its ``coefficients``.
    """
    examples = build_study_examples(spark, data_dir, test_share, seed, predictors)
    penalties = [
        Penalty(strength, l1_share) for strength in strengths for l1_share in l1_shares
    ]
    cv_aucs = cross_validate(examples, outcome, penalties, folds, seed)
    best_penalty = max(cv_aucs, key=lambda penalty: cv_aucs[penalty] or 0.0)
    model = fit_elastic_net(examples, outcome, best_penalty)
    with Store(spark, output).commit() as commit:
        commit.write("coefficients", model.table(spark).coalesce(1))

    test_auc = accuracy_and_auc(model.score(examples.test), outcome).first().auc
    rows = [
        (
            *penalty,
            auc,
            penalty == best_penalty,
            test_auc if penalty == best_penalty else None,
        )
        for penalty, auc in cv_aucs.items()
    ]
    return inline_table(
        spark,
        rows,
        "strength double, l1_share double, cv_auc double, chosen boolean, test_auc double",
    )


@discarding_intermediates()
def random_forest_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    predictors: Sequence[str] = COVARIATES,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
    seed: int = DEFAULT_SEED,
    test_share: float = TEST_SHARE,
    output: str | None = None,
) -> DataFrame:
    """Train a random forest per outcome and rank the predictors by impurity-based feature importance.

    Writes ``importances``.
    """
    examples = build_study_examples(spark, data_dir, test_share, seed, predictors)
    forests = _run_per_outcome(
        spark, lambda outcome: fit_forest(examples, outcome, trees, depth, seed)
    )
    rows = []
    for outcome, forest in forests.items():
        ranked = sorted(
            forest.importances().items(), key=lambda item: (-item[1], item[0])
        )
        rows += [
            (outcome, predictor, importance, rank)
            for rank, (predictor, importance) in enumerate(ranked, start=1)
        ]

    scored_df = _score_outcomes(forests, examples.test)
    auc_df = accuracy_and_auc(scored_df, "observed", ["outcome"]).select(
        "outcome", F.col("auc").alias("test_auc")
    )
    importances_df = inline_table(
        spark, rows, "outcome string, predictor string, importance double, rank_no int"
    )
    with Store(spark, output).commit() as commit:
        return commit.write(
            "importances", importances_df.join(auc_df, "outcome", "left")
        )


@discarding_intermediates()
def linear_svm_weights(
    spark: SparkSession, data_dir: str, *, predictors: Sequence[str] = COVARIATES
) -> DataFrame:
    """Fit a linear SVM per outcome, standardizing the predictors so that their weights are comparable."""
    examples = build_study_examples(
        spark, data_dir, test_share=0.0, predictors=predictors
    )
    scaling = Scaling.of(examples)
    weights = _run_per_outcome(
        spark, lambda outcome: fit_svm(examples, outcome, scaling).table(spark)
    )
    return union_tagged(weights, "outcome").withColumnRenamed("coefficient", "weight")


@discarding_intermediates()
def naive_bayes_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    predictors: Sequence[str] = COVARIATES,
    outcome: str = "ptsd",
    seed: int = DEFAULT_SEED,
    test_share: float = TEST_SHARE,
    output: str | None = None,
) -> DataFrame:
    """Predict an outcome with Gaussian naive Bayes.

    Writes ``predictions`` and, for the test set, ``metrics`` and each predictor's permutation ``importance``.
    """
    examples = build_study_examples(spark, data_dir, test_share, seed, predictors)
    model = fit_naive_bayes(examples, outcome)
    scored_df = model.score(_with_observed_outcome(examples.rows, outcome))
    with Store(spark, output).commit() as commit:
        return commit.write_all(
            predictions=scored_df.select(
                "uid",
                "split",
                "observed",
                F.col("score").alias("probability"),
                "predicted",
            ),
            metrics=accuracy_and_auc(model.score(examples.test), outcome),
            importance=permutation_importance(model, examples, outcome, seed),
        )["predictions"]


def nearest_neighbor_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    predictors: Sequence[str] = COVARIATES,
    outcome: str = "ptsd",
    neighbors: int = 5,
    seed: int = DEFAULT_SEED,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Predict an outcome for each test participant from their k nearest neighbors in the training set."""
    examples = build_study_examples(spark, data_dir, test_share, seed, predictors)
    predictions_df = _with_observed_outcome(
        predict_knn(examples, outcome, neighbors), outcome
    )
    return predictions_df.select(
        "uid", "split", "observed", "neighbors", "probability", "predicted"
    )


@discarding_intermediates()
def model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    predictors: Sequence[str] = COVARIATES,
    seed: int = DEFAULT_SEED,
    test_share: float = TEST_SHARE,
    output: str | None = None,
) -> DataFrame:
    """Compare logistic regression, random forest and linear SVM on the same train/test split.

    Flags the model with the highest AUC for each outcome. Writes ``comparison``.
    """
    examples = build_study_examples(spark, data_dir, test_share, seed, predictors)
    scaling = Scaling.of(examples)
    trainers = {
        "logistic": lambda outcome: fit_logistic(
            examples.train, examples.design, outcome, examples.train_count
        ),
        "random_forest": lambda outcome: fit_forest(examples, outcome, seed=seed),
        "linear_svm": lambda outcome: scaling.undo(fit_svm(examples, outcome, scaling)),
    }
    candidates = list(product(OUTCOMES, trainers))

    def fit_and_score(candidate: tuple[str, str]) -> DataFrame:
        outcome, model_name = candidate
        scored_df = trainers[model_name](outcome).score(
            _with_observed_outcome(examples.test, outcome)
        )
        return scored_df.withColumns(
            {"outcome": F.lit(outcome), "model": F.lit(model_name)}
        )

    metrics_df = accuracy_and_auc(
        union_tables(run_concurrently(spark, fit_and_score, candidates)),
        "observed",
        ["outcome", "model"],
    )
    auc_window = Window.partitionBy("outcome").orderBy(F.desc("auc"), "model")
    candidates_df = inline_table(spark, candidates, "outcome string, model string")
    comparison_df = candidates_df.join(metrics_df, ["outcome", "model"], "left").select(
        "outcome",
        "model",
        F.lit(examples.row_count).cast("bigint").alias("kept_rows"),
        F.lit(examples.test_count).cast("bigint").alias("test_rows"),
        "accuracy",
        "auc",
        (F.row_number().over(auc_window) == 1).alias("is_best"),
    )
    with Store(spark, output).commit() as commit:
        return commit.write("comparison", comparison_df)


def build_study_examples(
    spark: SparkSession,
    data_dir: str,
    test_share: float,
    seed: int = DEFAULT_SEED,
    predictors: Sequence[str] = COVARIATES,
) -> Examples:
    """Build examples from the study's complete cases, with both outcomes and one-hot encoded categorical predictors."""
    study_df = with_outcomes(read_table(spark, data_dir, "study_cohort"))
    return Examples.prepare(
        study_df,
        OUTCOMES,
        *_split_predictors_by_type(study_df, predictors),
        test_share,
        seed,
    )


def _split_predictors_by_type(
    study: DataFrame, predictors: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Return the predictor names as ``(numeric, categorical)`` lists."""
    categorical_columns = [
        name
        for name, data_type in study.select(*predictors).dtypes
        if data_type == "string"
    ]
    return [
        name for name in predictors if name not in categorical_columns
    ], categorical_columns


def _run_per_outcome[Result](
    spark: SparkSession, action: Callable[[str], Result]
) -> dict[str, Result]:
    return dict(zip(OUTCOMES, run_concurrently(spark, action, OUTCOMES), strict=True))


def _fit_logistic_models(examples: Examples) -> dict[str, LinearModel]:
    def fit(outcome: str) -> LinearModel:
        return fit_logistic(
            examples.train, examples.design, outcome, examples.train_count
        )

    return _run_per_outcome(examples.rows.sparkSession, fit)


def _write_evaluation(commit: Commit, counts: DataFrame) -> None:
    """Write the ``metrics``, ``roc`` and ``density`` reports from score counts.

    Probabilities rounded to four decimals have at most 10,001 distinct values, so a single partition is enough.
    """
    counts = counts.coalesce(1)
    ranked_df = rank_scores(counts, ["outcome"])
    exploded_counts = F.posexplode(F.array("negatives", "positives")).alias(
        "observed", "frequency"
    )
    class_counts_df = counts.select(
        "outcome", F.col("score").alias("value"), exploded_counts
    ).filter(F.col("frequency") > 0)
    commit.write_all(
        metrics=metrics_from_ranked_scores(ranked_df, ["outcome"]),
        roc=roc_points(ranked_df, ["outcome"]),
        density=density_curves(
            class_counts_df, ["outcome", "observed"], is_counted=True
        ),
    )


def _rank_predictors(
    spark: SparkSession, models: Mapping[str, LinearModel]
) -> DataFrame:
    return union_tagged(
        {outcome: model.ranking(spark) for outcome, model in models.items()}, "outcome"
    )


def _score_outcomes(
    models: Mapping[str, LinearModel | Forest], rows: DataFrame
) -> DataFrame:
    scores_by_outcome = {
        outcome: model.score(_with_observed_outcome(rows, outcome))
        for outcome, model in models.items()
    }
    return union_tagged(scores_by_outcome, "outcome")


def _with_observed_outcome(rows: DataFrame, outcome: str) -> DataFrame:
    return rows.withColumn("observed", F.col(outcome))
