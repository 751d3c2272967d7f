"""Jobs that fit and persist outcome models, then reuse them to score other participants."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.clinical.study import OUTCOME_PREDICTORS, with_derivable_outcomes
from wardline.functions.names import named
from wardline.models.evaluation import (
    metrics_from_ranked_scores,
    rank_scores,
    roc_points,
    score_counts,
)
from wardline.models.stored import ModelStore, predict_from_terms, fit_terms
from wardline.operators.frames import union_tagged
from wardline.operators.sampling import DEFAULT_SEED, TEST_SHARE, train_test_split
from wardline.scratch import discarding_intermediates
from wardline.session import run_concurrently
from wardline.sources.store import Store
from wardline.sources.tables import read_source, read_table

# Participants on these drugs are excluded from training to show how a model performs on an unseen category.
HELD_OUT_DRUGS = ("phenelzine",)


def outcome_model_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str,
    study: str | None = None,
    outcome: str = "ptsd",
    predictors: Sequence[str] = OUTCOME_PREDICTORS["ptsd"],
) -> DataFrame:
    """Fit a logistic regression of ``outcome`` on ``predictors``, save it to ``models`` and return its terms.

    ``study`` may be any table. The outcome is either a 0/1 column or is derived from the questionnaire answers.
    """
    participants_df = _read_participants(spark, data_dir, study)
    return ModelStore(spark, models).save(
        outcome, fit_terms(participants_df, outcome, predictors)
    )


@discarding_intermediates()
def outcome_model_score(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str,
    study: str | None = None,
    key: Sequence[str] = ("uid",),
    output: str | None = None,
) -> DataFrame:
    """Score participants with every model stored in ``models``, without refitting.

    ``study`` needs only the ``key`` and the predictors. If it lacks an outcome's questionnaire, ``observed`` is null.
    Writes ``scores`` and, for rows with an observed outcome, ``metrics`` (accuracy and AUC) and ``roc`` points.
    """
    store = ModelStore(spark, models)
    scores_df = _score_with_stored_models(
        store, store.outcomes(), _read_participants(spark, data_dir, study), key
    )
    return _write_scores(scores_df, F.col("observed").isNotNull(), output)


@discarding_intermediates()
def stored_model_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    study: str | None = None,
    predictors: Mapping[str, Sequence[str]] = OUTCOME_PREDICTORS,
    held_out_drugs: Sequence[str] = HELD_OUT_DRUGS,
    new_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Fit and save a model per outcome on the training set, then score all participants with the stored models.

    The ``new`` split is a holdout set: a random fraction of participants plus everyone on a held-out drug. A model
    already in ``models`` with the same predictors is reused. Writes ``scores`` and, for the holdout set, ``metrics``
    and ``roc``.
    """
    is_holdout = F.col("ptsd_rx").isin(*held_out_drugs) | (
        train_test_split(F.col("uid"), new_share, seed) == "test"
    )
    participants_df = _read_participants(spark, data_dir, study).withColumn(
        "split", F.when(is_holdout, "new").otherwise("train")
    )
    store = ModelStore(spark, models)
    train_df = participants_df.filter(F.col("split") == "train")
    outcomes_to_fit = [
        outcome for outcome in predictors if not store.has(outcome, predictors[outcome])
    ]
    for outcome, terms in run_concurrently(
        spark,
        lambda name: (name, fit_terms(train_df, name, predictors[name])),
        outcomes_to_fit,
    ):
        store.save(outcome, terms)
    return _write_scores(
        _score_with_stored_models(
            store, list(predictors), participants_df, ["uid", "split"]
        ),
        F.col("split") == "new",
        output,
    )


def _read_participants(
    spark: SparkSession, data_dir: str, study: str | None
) -> DataFrame:
    return with_derivable_outcomes(
        read_source(spark, study)
        if study
        else read_table(spark, data_dir, "study_cohort")
    )


def _score_with_stored_models(
    store: ModelStore, outcomes: Sequence[str], rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    def score_outcome(outcome: str) -> DataFrame:
        observed = named(outcome) if outcome in rows.columns else F.lit(None)
        return predict_from_terms(
            store.load(outcome),
            rows,
            [*map(named, key), observed.cast("int").alias("observed")],
        )

    return union_tagged(
        {outcome: score_outcome(outcome) for outcome in outcomes}, "outcome"
    )


def _write_scores(
    scores_df: DataFrame, evaluation_filter: Column, output: str | None
) -> DataFrame:
    with Store(scores_df.sparkSession, output).commit() as commit:
        written_df = commit.write("scores", scores_df)
        evaluation_df = written_df.filter(evaluation_filter).withColumnRenamed(
            "probability", "score"
        )
        ranked_df = rank_scores(
            score_counts(evaluation_df, "observed", ["outcome"]), ["outcome"]
        )
        commit.write_all(
            metrics=metrics_from_ranked_scores(ranked_df, ["outcome"]),
            roc=roc_points(ranked_df, ["outcome"]),
        )
    return written_df
