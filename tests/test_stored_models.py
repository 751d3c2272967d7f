"""Tests that stored models match a reference fit, are reused across runs and score unseen data."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.made_files import write_files
from tests.support import assert_same_rows, get_physical_plan, settings
from wardline.clinical.study import OUTCOME_PREDICTORS
from wardline.models.stored import TERMS_SCHEMA, predict_from_terms, fit_terms
from wardline.operators.frames import inline_table
from wardline.plans import scoring
from wardline.sources.schemas import to_ddl
from wardline.sources.store import Store


def reference_probabilities(pdf, predictors):
    """Score all rows with an L2-regularized logistic regression fitted by Newton's method.

    Only the training split is used to fit the model and choose the category levels to one-hot encode.
    """
    train_pdf = pdf[pdf.split == "train"]
    terms = pd.get_dummies(train_pdf[predictors]).columns
    x_train, x_all = (
        np.c_[
            np.ones(len(subset)),
            pd.get_dummies(subset[predictors])
            .reindex(columns=terms, fill_value=0)
            .astype(float),
        ]
        for subset in (train_pdf, pdf)
    )
    weights = np.zeros(x_train.shape[1])
    penalty = np.diag([0.0] + [1.0] * len(terms))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        gradient = (
            x_train.T @ (probs - train_pdf.observed.to_numpy()) + penalty @ weights
        )
        weights -= np.linalg.solve(
            x_train.T * probs * (1 - probs) @ x_train + penalty, gradient
        )
    return 1 / (1 + np.exp(-x_all @ weights))


def test_scores_match_reference_and_are_reproduced_without_refitting(
    spark, sample_data, tmp_path, monkeypatch
):
    options = {"models": str(tmp_path / "models"), "output": str(tmp_path / "out")}
    first_run_df = scoring.stored_model_scoring(spark, sample_data, **options)
    study = pd.read_parquet(f"{sample_data}/study_cohort.parquet").replace(
        [math.inf, -math.inf], math.nan
    )
    metrics, roc = (
        Store(spark, options["output"]).latest(name).toPandas()
        for name in ("metrics", "roc")
    )
    for outcome, rows in (
        first_run_df.toPandas().merge(study, on="uid").groupby("outcome")
    ):
        predictors = list(OUTCOME_PREDICTORS[outcome])
        complete = rows.dropna(subset=predictors)
        is_held_out = rows.ptsd_rx == "phenelzine"
        assert len(rows) == len(study) and (rows[is_held_out].split == "new").all()
        assert (rows[~is_held_out].split == "new").mean() == pytest.approx(
            0.2, abs=0.04
        )
        assert (
            (rows.status == "incomplete").sum()
            == rows.probability.isna().sum()
            == len(rows) - len(complete)
        )
        assert (
            (complete.status == "unseen")
            == ((complete.ptsd_rx == "phenelzine") & (outcome == "ptsd"))
        ).all()
        assert complete.probability.to_numpy() == pytest.approx(
            reference_probabilities(complete, predictors), abs=1e-3
        )

        holdout = complete[complete.split == "new"]
        pairwise_diffs = np.subtract.outer(
            *(holdout[holdout.observed == y].probability.to_numpy() for y in (1, 0))
        )
        (outcome_metrics,) = metrics[metrics.outcome == outcome].itertuples()
        assert outcome_metrics.auc == pytest.approx(
            (np.sign(pairwise_diffs).mean() + 1) / 2
        )
        assert outcome_metrics.accuracy == pytest.approx(
            (holdout.predicted == holdout.observed).mean()
        )
        assert (roc.outcome == outcome).sum() == holdout.probability.nunique()

    monkeypatch.delattr(scoring, "fit_terms")
    assert_same_rows(
        scoring.stored_model_scoring(spark, sample_data, **options), first_run_df
    )


def test_scores_new_patients_from_csv_without_questionnaire(
    spark, sample_data, tmp_path
):
    models_dir = str(tmp_path / "models")
    terms_df = scoring.outcome_model_fit(
        spark,
        sample_data,
        models=models_dir,
        outcome="srb",
        predictors=["ptsd_rx", "age"],
    )
    coefs = {term.level or term.kind: term.coefficient for term in terms_df.collect()}
    # Synthetic test data.
    input_dir = write_files(
        tmp_path / "new",
        {"a.csv": "UID,Age,PTSD Rx\nA,50,sertraline\nB,50,newdrug\nC,,sertraline\n"},
    )
    scores_df = scoring.outcome_model_score(
        spark, "unused", models=models_dir, study=input_dir
    ).drop("predicted")
    base_logit = coefs["intercept"] + 50 * coefs["number"]
    known_prob, unseen_prob = (
        1 / (1 + math.exp(-logit))
        for logit in (base_logit + coefs["sertraline"], base_logit)
    )
    expected = [
        ("A", "ok", known_prob),
        ("B", "unseen", unseen_prob),
        ("C", "incomplete", None),
    ]
    assert_same_rows(
        scores_df, [("srb", uid, None, status, prob) for uid, status, prob in expected]
    )


def test_predicts_from_manual_coefficients_without_broadcast(spark):
    terms = [
        ("intercept", None, None, -1.0),
        ("number", "a.b", None, 0.5),
        ("category", "status", None, 0.0),
    ]
    terms += [
        ("category", "status", f"level {i}", math.log(3) * i) for i in range(5000)
    ]
    rows = [
        (1, 2.0, "level 1"),
        (2, 2.0, "level 0"),
        (3, 2.0, "Level 1"),
        (4, math.inf, "other"),
        (5, 2.0, None),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        terms_df = inline_table(
            spark, [("y", *term) for term in terms], to_ddl(TERMS_SCHEMA)
        )
        scores_df = predict_from_terms(
            terms_df,
            inline_table(spark, rows, "id int, `a.b` double, status string"),
            ["id"],
        )
        assert "Broadcast" not in get_physical_plan(scores_df)
    incomplete_rows = [(row_id, "incomplete", None, None) for row_id in (4, 5)]
    assert_same_rows(
        scores_df,
        [
            (1, "ok", 0.75, 1),
            (2, "ok", 0.5, 0),
            (3, "unseen", 0.5, 0),
            *incomplete_rows,
        ],
    )
    with pytest.raises(ValueError, match="lack the predictors"):
        predict_from_terms(terms_df, spark.range(1), ["id"])


@pytest.mark.parametrize(
    ("size", "expected"), [(0, ("unseen", 0.5, 0)), (2, ("ok", 1.0, 1))]
)
def test_fit_handles_empty_or_single_class_training_data(spark, size, expected):
    df = inline_table(
        spark, [(1, 1.0, "a"), (1, 2.0, "a")], "y int, x double, count string"
    )
    assert_same_rows(
        predict_from_terms(fit_terms(df.limit(size), "y", ["x", "count"]), df, ["y"]),
        [(1, *expected)] * 2,
    )
