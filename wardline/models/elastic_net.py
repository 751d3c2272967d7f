"""Lasso and elastic-net logistic regression using Spark ML, with the penalty chosen by cross-validation."""

from collections.abc import Mapping, Sequence
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.numbers import flag
from wardline.models.evaluation import accuracy_and_auc
from wardline.models.examples import Examples, with_features
from wardline.models.linear import MAX_ITERATIONS, LinearModel, fit_to_convergence
from wardline.operators.encoding import Design
from wardline.operators.frames import union_tables
from wardline.operators.sampling import DEFAULT_SEED, fold_number
from wardline.session import run_concurrently


class Penalty(NamedTuple):
    """Elastic-net regularization parameters.

    ``strength * (l1_share * sum|b| + (1 - l1_share) * sum(b^2) / 2)`` is added to the mean log loss, where ``b``
    are the coefficients of the standardized predictors. Fitted models apply to predictors on their original scale.
    """

    strength: float
    l1_share: float


# A (penalty, held-out fold) pair.
Trial = tuple[Penalty, int]
NO_FOLD = -1


def cross_validate(
    examples: Examples,
    label_col: str,
    penalties: Sequence[Penalty],
    num_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> dict[Penalty, float | None]:
    """Return each penalty's mean AUC over seeded folds of the training set, or ``None`` if no fold has an AUC."""
    train_df = examples.train.withColumn(
        "fold", fold_number(F.col("uid"), num_folds, seed)
    )
    nonempty_folds = sorted(
        fold for (fold,) in train_df.select("fold").distinct().collect()
    )
    if len(nonempty_folds) < 2:
        return dict.fromkeys(penalties)
    trials = list(product(penalties, nonempty_folds))
    aucs = _held_out_aucs(
        train_df,
        label_col,
        dict(
            zip(
                trials,
                fit_grid(train_df, examples.design, label_col, trials),
                strict=True,
            )
        ),
    )
    aucs_by_penalty = {
        penalty: [
            aucs[penalty, fold] for fold in nonempty_folds if (penalty, fold) in aucs
        ]
        for penalty in penalties
    }
    return {
        penalty: fmean(values) if values else None
        for penalty, values in aucs_by_penalty.items()
    }


def fit_elastic_net(
    examples: Examples, label_col: str, penalty: Penalty
) -> LinearModel:
    """Fit a model on the full training set with the given penalty."""
    if not examples.train_count:
        return LinearModel.blank(examples.design)
    return fit_grid(
        examples.train.withColumn("fold", F.lit(0)),
        examples.design,
        label_col,
        [(penalty, NO_FOLD)],
    )[0]


def fit_grid(
    df: DataFrame,
    design: Design,
    label_col: str,
    trials: Sequence[Trial],
    max_iterations: int = MAX_ITERATIONS,
) -> list[LinearModel]:
    """Fit one model per trial concurrently, excluding each trial's held-out ``fold`` from its training data."""
    features_df = with_features(df, design)

    def fit_trial(trial: Trial) -> LinearModel:
        (strength, l1_ratio), fold = trial
        estimator = LogisticRegression(
            labelCol=label_col, regParam=strength, elasticNetParam=l1_ratio
        )
        return fit_to_convergence(
            estimator, features_df.filter(F.col("fold") != fold), design, max_iterations
        )

    return run_concurrently(df.sparkSession, fit_trial, trials)


def _held_out_aucs(
    df: DataFrame, label_col: str, models: Mapping[Trial, LinearModel]
) -> dict[Trial, float]:
    """Return each model's AUC on its held-out fold, skipping folds that do not contain both classes."""
    trials = list(models)

    def score_fold(fold: int) -> DataFrame:
        scores = (
            F.struct(
                F.lit(i).alias("trial_no"),
                models[trial].margin(F.col("x")).alias("score"),
            )
            for i, trial in enumerate(trials)
            if trial[1] == fold
        )
        return df.filter(F.col("fold") == fold).select(
            label_col, F.inline(F.array(*scores))
        )

    scored_df = union_tables(map(score_fold, sorted({fold for _, fold in trials})))
    metrics_df = accuracy_and_auc(
        scored_df.withColumn("predicted", flag(F.col("score") > 0)),
        label_col,
        ["trial_no"],
    )
    return {
        trials[row.trial_no]: row.auc
        for row in metrics_df.dropna(subset="auc").collect()
    }
