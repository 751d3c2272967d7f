"""Test model jobs against NumPy reference implementations and held-out metrics."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    rows_of,
    run_sql,
    read_table_rows,
    write_tables,
)
from wardline.clinical.study import (
    CATEGORICAL_COVARIATES,
    NUMERIC_COVARIATES,
    OUTCOMES,
    with_outcomes,
)
from wardline.models import elastic_net, neighbors
from wardline.models.evaluation import accuracy_and_auc, roc_curve
from wardline.models.examples import Examples, with_features
from wardline.models.inference import wald_tests
from wardline.models.linear import NotConvergedError, fit_logistic
from wardline.models.neighbors import with_neighbors
from wardline.models.svm import Scaling, fit_svm
from wardline.operators.encoding import Design
from wardline.operators.frames import inline_table
from wardline.operators.sampling import fold_number
from wardline.plans import prediction
from wardline.plans.opioids import opioid_mortality_model
from wardline.plans.opioids_sql import PATIENTS_CTE
from wardline.plans.study import study_design_matrix, study_train_test_split
from wardline.plans.study_sql import SCORED_CTE
from wardline.sources.store import Store
from wardline.sources.tables import read_table


def build_design_matrix(
    data_dir,
    numeric=NUMERIC_COVARIATES,
    categorical=CATEGORICAL_COVARIATES,
    drop_first=False,
):
    """Return the design matrix and outcomes for complete cases, indexed by uid."""
    columns = [*numeric, *categorical]
    study = (
        run_sql(f"WITH {SCORED_CTE} FROM scored", data_dir)
        .to_pandas()
        .set_index("uid")
        .dropna(subset=columns)
    )
    return (
        pd.get_dummies(study[columns], prefix_sep="=", drop_first=drop_first).astype(
            float
        ),
        study[list(OUTCOMES)],
    )


def write_study_with_levels(data_dir, output_dir, num_levels):
    """Write up to 4,600 complete cases with `num_levels` synthetic values of `ptsd_rx`."""
    complete_uids = set(build_design_matrix(data_dir)[0].index)
    rows = [
        row
        for row in read_table_rows(data_dir, "study_cohort")
        if row["uid"] in complete_uids
    ][:4_600]
    return write_tables(
        output_dir,
        study_cohort=[
            row | {"ptsd_rx": f"drug {i % num_levels}"} for i, row in enumerate(rows)
        ],
    )


def predict_probabilities(x, coefficients):
    return 1 / (1 + np.exp(-x.assign(intercept=1.0) @ coefficients))


def fit_logistic_newton(x, y, penalty=1.0):
    """Fit a logistic regression with Newton's method and return its coefficients and standard errors."""
    design = x.assign(intercept=1.0)
    ridge = np.diag([penalty] * x.shape[1] + [0.0])
    coefficients = pd.Series(0.0, design.columns)
    for _ in range(30):
        p = predict_probabilities(x, coefficients)
        hessian = design.T @ design.mul(p * (1 - p), axis=0) + ridge
        coefficients += np.linalg.solve(
            hessian, design.T @ (y - p) - ridge @ coefficients
        )
    return coefficients, pd.Series(
        np.sqrt(np.diag(np.linalg.inv(hessian))), design.columns
    )


def pairwise_auc(scores, labels):
    scores, labels = np.asarray(scores), np.asarray(labels)
    negatives = scores[labels == 0]
    return np.mean(
        [
            (score > negatives).mean() + (score == negatives).mean() / 2
            for score in scores[labels == 1]
        ]
    )


@pytest.fixture(scope="module")
def attainable_auc(large_sample_data):
    x, y = build_design_matrix(large_sample_data)
    return {
        name: pairwise_auc(
            predict_probabilities(x, fit_logistic_newton(x, y[name])[0]), y[name]
        )
        for name in OUTCOMES
    }


@pytest.fixture(scope="module")
def one_class_data(tmp_path_factory, sample_data):
    """Single-class cohort: all participants have suicidal ideation and none screen positive for PTSD."""
    overrides = {"phq_q9_6mo": 2.0, "ptsd_q6_6mo": 0, "ptsd_q7_6mo": 0}
    rows = [
        row | overrides for row in read_table_rows(sample_data, "study_cohort")[:60]
    ]
    return write_tables(tmp_path_factory.mktemp("one_class"), study_cohort=rows)


@pytest.fixture(scope="module")
def clumped_data(tmp_path_factory, sample_data):
    """Cohort in which a third of the participants have identical predictor values."""
    overrides = dict(
        zip(
            NUMERIC_COVARIATES + CATEGORICAL_COVARIATES,
            (40, 12, 0, 20, 40, "<125% FPL", "sertraline"),
            strict=True,
        )
    )
    rows = [
        row if i % 3 else row | overrides
        for i, row in enumerate(read_table_rows(sample_data, "study_cohort"))
    ]
    return write_tables(tmp_path_factory.mktemp("clumped"), study_cohort=rows)


def test_auc_and_roc_match_reference(spark):
    rng = random.Random(1)
    rows = [
        (score := round(rng.random(), 2), int(score > 0.5), int(rng.random() < score))
        for _ in range(500)
    ]
    scored_df = inline_table(spark, rows, "score double, predicted int, y int")
    scores, predicted, labels = map(np.array, zip(*rows, strict=True))
    num_correct = (predicted == labels).sum()
    expected = (
        labels.sum(),
        (1 - labels).sum(),
        num_correct,
        num_correct / 500,
        pairwise_auc(scores, labels),
    )
    assert_same_rows(accuracy_and_auc(scored_df, "y"), [expected])

    points = [
        (cutoff, labels[scores >= cutoff].sum(), (1 - labels)[scores >= cutoff].sum())
        for cutoff in set(scores)
    ]
    assert_same_rows(
        roc_curve(scored_df, "y"),
        [
            (cutoff, tp, fp, tp / expected[0], fp / expected[1])
            for cutoff, tp, fp in points
        ],
    )


def test_auc_handles_ties_single_class_and_empty_input(spark):
    rows = [
        ("tied", 0.3, 0, 0),
        ("tied", 0.3, 0, 1),
        ("one_class", 0.2, 0, 1),
        ("one_class", 0.9, 1, 1),
    ]
    scored_df = inline_table(
        spark, rows, "case string, score double, predicted int, y int"
    )
    assert_same_rows(
        accuracy_and_auc(scored_df, "y", ["case"]).select("case", "auc"),
        [("tied", 0.5), ("one_class", None)],
    )
    assert_same_rows(accuracy_and_auc(scored_df.limit(0), "y"), [(0, 0, 0, None, None)])


@pytest.mark.parametrize("data", ["large_sample_data", "awkward_data"])
def test_ranked_coefficients_match_l2_regularized_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    x, y = build_design_matrix(data_dir)
    result = prediction.logistic_coefficient_ranking(spark, data_dir).toPandas()
    for outcome in OUTCOMES:
        ranked = (
            result[result.outcome == outcome]
            .sort_values("rank_no")
            .set_index("predictor")
        )
        assert (
            sorted(ranked.index) == sorted(x.columns)
            and ranked.coefficient.is_monotonic_increasing
        )
        np.testing.assert_allclose(
            ranked.coefficient,
            fit_logistic_newton(x, y[outcome])[0][ranked.index],
            atol=1e-3,
        )
        np.testing.assert_allclose(ranked.odds_ratio, np.exp(ranked.coefficient))


def test_outcome_models_fit_on_train_split_and_evaluate_on_test_split(
    spark, sample_data, tmp_path
):
    x, y = build_design_matrix(sample_data)
    result = prediction.ptsd_outcome_models(
        spark, sample_data, seed=11, test_share=0.3, output=str(tmp_path)
    ).toPandas()
    reports = {
        name: Store(spark, tmp_path).latest(name).toPandas()
        for name in ("metrics", "roc", "density", "coefficients")
    }
    split_by_uid = dict(
        rows_of(study_train_test_split(spark, sample_data, seed=11, test_share=0.3))
    )

    for outcome in OUTCOMES:
        rows = result[result.outcome == outcome].set_index("uid").loc[x.index]
        is_train = rows.split == "train"
        test_rows = rows[rows.split == "test"]
        assert list(rows.split) == [split_by_uid[uid] for uid in x.index] and list(
            rows.observed
        ) == list(y[outcome])
        np.testing.assert_allclose(
            rows.phat1,
            predict_probabilities(
                x, fit_logistic_newton(x[is_train], y[outcome][is_train])[0]
            ),
            atol=5e-4,
        )
        np.testing.assert_allclose(rows.phat0 + rows.phat1, 1)

        metrics, roc, density, coefficients = (
            report[report.outcome == outcome] for report in reports.values()
        )
        assert metrics.auc.item() == pytest.approx(
            pairwise_auc(test_rows.phat1, test_rows.observed)
        )
        assert metrics.accuracy.item() == pytest.approx(
            (test_rows.predicted == test_rows.observed).mean()
        )
        assert set(roc.threshold) == set(test_rows.phat1) and len(density) == 400
        assert (
            coefficients.coefficient.is_monotonic_increasing
            and len(coefficients) == x.shape[1]
        )
    assert len(result) == 2 * len(x)


def test_inference_matches_maximum_likelihood(spark, sample_data):
    result = prediction.logistic_inference(spark, sample_data).toPandas()
    predictors = {
        "srb": (("age",), ("income_cat",)),
        "ptsd": (NUMERIC_COVARIATES, CATEGORICAL_COVARIATES),
    }
    for outcome, (numeric, categorical) in predictors.items():
        x, y = build_design_matrix(sample_data, numeric, categorical, drop_first=True)
        estimates, std_errors = fit_logistic_newton(x, y[outcome], penalty=0.0)
        terms = result[result.outcome == outcome].set_index("term")
        assert sorted(terms.index) == sorted(estimates.index)
        z_values = (estimates / std_errors)[terms.index]
        np.testing.assert_allclose(terms.estimate, estimates[terms.index], rtol=1e-7)
        np.testing.assert_allclose(terms.std_error, std_errors[terms.index], rtol=1e-7)
        np.testing.assert_allclose(terms.z_value, z_values, rtol=1e-7)
        np.testing.assert_allclose(
            terms.p_value,
            [math.erfc(abs(z) / math.sqrt(2)) for z in z_values],
            atol=1e-7,
        )


def test_inference_handles_constant_predictor(spark, awkward_data):
    x, _ = build_design_matrix(awkward_data, drop_first=True)
    terms_df = (
        prediction.logistic_inference(spark, awkward_data)
        .where(F.col("outcome") == "ptsd")
        .select("term")
    )
    assert_same_rows(terms_df, zip([*x.columns, "intercept"]))


def compute_min_hinge_loss(x, signs):
    """Approximate the minimum L2-regularized hinge loss by progressively reducing the smoothing."""
    design = np.column_stack([x, np.ones(len(x))]) * signs[:, None]
    ridge = np.diag([1.0] * x.shape[1] + [1e-9])
    weights = np.zeros(x.shape[1] + 1)
    for smoothing in np.geomspace(1, 1e-4, 300):
        irls_weights = 1 / (2 * np.hypot(1 - design @ weights, smoothing))
        weights = np.linalg.solve(
            ridge + design.T @ (design * irls_weights[:, None]),
            design.T @ (irls_weights + 0.5),
        )
    return np.maximum(0, 1 - design @ weights).sum() + weights[:-1] @ weights[:-1] / 2


@pytest.mark.parametrize("data", ["sample_data", "clumped_data", "awkward_data"])
def test_svm_loss_is_near_optimal(spark, request, data):
    data_dir = request.getfixturevalue(data)
    x, y = build_design_matrix(data_dir)
    x = ((x - x.mean()) / x.std()).fillna(0)
    result = prediction.linear_svm_weights(spark, data_dir).toPandas()
    for outcome in OUTCOMES:
        weights = result[result.outcome == outcome].set_index("term").weight
        signs = 2 * y[outcome].to_numpy() - 1
        margins = signs * (x.assign(intercept=1.0) @ weights)
        loss = (
            np.maximum(0, 1 - margins).sum()
            + (weights.drop("intercept") ** 2).sum() / 2
        )
        assert loss <= 1.005 * compute_min_hinge_loss(x.to_numpy(), signs)


def test_svm_converges_where_mllib_linear_svc_is_suboptimal(spark):
    rng = np.random.default_rng(1)
    names = list("abcdefgh")
    x = rng.integers(3, size=(300, len(names))).astype(float)
    x[:100] = x[0]
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = (x.sum(axis=1) + rng.normal(size=len(x)) > 1).astype(int)
    df = inline_table(
        spark, zip(x.tolist(), labels.tolist()), "x array<double>, label int"
    ).coalesce(1)

    def optimality_gap(intercept, weights):
        loss = (
            np.maximum(0, 1 - (2 * labels - 1) * (x @ weights + intercept)).sum()
            + weights @ weights / 2
        )
        return loss / compute_min_hinge_loss(x, 2 * labels - 1) - 1

    estimator = LinearSVC(
        regParam=1 / len(x), standardization=False, maxIter=10_000, tol=1e-9
    )
    mllib_model = estimator.fit(df.withColumn("features", array_to_vector("x")))
    examples = Examples(
        df.withColumn("split", F.lit("train")),
        Design(names, {}),
        300,
        300,
        {"label": labels.sum()},
    )
    model = fit_svm(examples, "label", Scaling.of(examples))
    assert (
        optimality_gap(mllib_model.intercept, mllib_model.coefficients.toArray()) > 0.01
    )
    assert (
        optimality_gap(model.intercept, np.array(list(model.coefficients.values())))
        < 0.002
    )


def test_naive_bayes_matches_gaussian_posterior(spark, sample_data, tmp_path):
    x, y = build_design_matrix(sample_data)
    predictions_df = prediction.naive_bayes_predictions(
        spark, sample_data, output=str(tmp_path)
    )
    result = predictions_df.toPandas().set_index("uid").loc[x.index]
    is_train = result.split == "train"
    test_rows = result[result.split == "test"]

    def log_joint(label):
        x_class = x[is_train & (y.ptsd == label)]
        variance = x_class.var(ddof=0) + 1e-9 * x[is_train].var(ddof=0).max()
        return (
            math.log(len(x_class))
            - (((x - x_class.mean()) ** 2 / variance) + np.log(variance)).sum(axis=1)
            / 2
        )

    np.testing.assert_allclose(
        result.probability, 1 / (1 + np.exp(log_joint(0) - log_joint(1))), atol=1e-6
    )
    assert Store(spark, tmp_path).latest("metrics").first().auc == pytest.approx(
        pairwise_auc(test_rows.probability, test_rows.observed)
    )

    auc_drops = (
        Store(spark, tmp_path)
        .latest("importance")
        .toPandas()
        .set_index("predictor")
        .auc_drop
    )
    assert sorted(auc_drops.index) == sorted(x.columns)
    assert auc_drops.idxmax() in x.corrwith(y.ptsd).abs().nlargest(2).index


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_knn_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    x, y = build_design_matrix(data_dir)
    result = (
        prediction.nearest_neighbor_predictions(spark, data_dir)
        .toPandas()
        .set_index("uid")
    )
    train_rows = result[result.split == "train"]
    assert sorted(result.index) == sorted(x.index) and train_rows[
        ["neighbors", "probability", "predicted"]
    ].isna().all(axis=None)
    candidates = x.loc[sorted(train_rows.index)]
    for row in result[result.split == "test"].itertuples():
        distances = ((candidates - x.loc[row.Index]) ** 2).sum(axis=1)
        neighbor_uids = row.neighbors.split(",")
        assert neighbor_uids == list(distances.sort_values(kind="stable").index[:5])
        assert (row.probability, row.predicted) == (
            y.ptsd[neighbor_uids].mean(),
            y.ptsd[neighbor_uids].mean() > 0.5,
        )


@pytest.mark.parametrize("size", [0, 3, 6_000])
def test_knn_handles_duplicates_and_fewer_than_k_points(spark, size):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(size, 3))
    queries = np.vstack([rng.normal(size=(200, 3)), np.zeros((50, 3)), [[1e6, 0, 0]]])
    points[: size // 3] = 0
    results = with_neighbors(
        inline_table(spark, zip(queries.tolist()), "x array<double>"),
        inline_table(
            spark,
            [(str(uid), 0, x) for uid, x in enumerate(points.tolist())],
            "uid string, label int, x array<double>",
        ),
        count=5,
    ).collect()
    assert len(results) == len(queries)
    for row in results:
        expected_distances = np.sort(np.linalg.norm(points - row.x, axis=1))[:5]
        assert [neighbor.distance for neighbor in row.found] == pytest.approx(
            expected_distances
        )
        assert len({neighbor.uid for neighbor in row.found}) == len(expected_distances)


def test_random_forest_auc_is_close_to_reference(
    spark, large_sample_data, attainable_auc
):
    result = prediction.random_forest_importance(spark, large_sample_data).toPandas()
    for outcome in OUTCOMES:
        ranked = result[result.outcome == outcome].sort_values("rank_no")
        assert (
            len(ranked) == 15
            and ranked.importance.sum() == pytest.approx(1)
            and ranked.importance.is_monotonic_decreasing
        )
        assert ranked.test_auc.unique().item() == pytest.approx(
            attainable_auc[outcome], abs=0.04
        )


def test_model_comparison_selects_highest_auc(spark, large_sample_data, attainable_auc):
    result = prediction.model_comparison(spark, large_sample_data).toPandas()
    assert set(result.kept_rows) == {len(build_design_matrix(large_sample_data)[0])}
    assert (result.test_rows / result.kept_rows).between(0.19, 0.21).all()
    for outcome in OUTCOMES:
        models = result[result.outcome == outcome]
        assert list(models.auc) == pytest.approx(
            [attainable_auc[outcome]] * 3, abs=0.04
        )
        assert models[models.is_best].auc.item() == models.auc.max()


@pytest.mark.parametrize("levels", [3, 120])
def test_elastic_net_satisfies_kkt_conditions_at_low_and_high_cardinality(
    spark, sample_data, tmp_path, levels
):
    data_dir = write_study_with_levels(sample_data, tmp_path, levels)
    examples, (x, y) = prediction.build_study_examples(
        spark, data_dir, test_share=0.0
    ), build_design_matrix(data_dir)
    strength, l1_ratio = penalty = elastic_net.Penalty(0.02, 0.5)
    model = elastic_net.fit_elastic_net(examples, "srb", penalty)

    weights = pd.Series(model.coefficients | {"intercept": model.intercept})
    residuals = predict_probabilities(x, weights) - y.srb
    scaled_weights = weights[x.columns] * x.std()
    gradient = (x - x.mean()).T @ residuals / len(x) / x.std() + strength * (
        1 - l1_ratio
    ) * scaled_weights
    nonzero = scaled_weights != 0
    assert nonzero.any() and not nonzero.all() and abs(residuals.mean()) < 5e-4
    np.testing.assert_allclose(
        gradient[nonzero],
        -strength * l1_ratio * np.sign(scaled_weights[nonzero]),
        atol=5e-4,
    )
    assert (gradient[~nonzero].abs() < strength * l1_ratio + 5e-4).all()


def test_fit_grid_holds_out_each_trials_validation_fold(spark, awkward_data):
    examples = prediction.build_study_examples(spark, awkward_data, test_share=0.0)
    df = examples.rows.withColumn("fold", fold_number(F.col("uid"), 4))
    trials = [(elastic_net.Penalty(5.0, 1.0), 0), (elastic_net.Penalty(0.05, 0.5), 1)]
    high_reg_model, low_reg_model = elastic_net.fit_grid(
        df, examples.design, "srb", trials
    )

    estimator = LogisticRegression(labelCol="srb", regParam=0.05, elasticNetParam=0.5)
    expected = estimator.fit(
        with_features(df.where(F.col("fold") != 1), examples.design)
    )
    assert not any(high_reg_model.coefficients.values()) and any(
        low_reg_model.coefficients.values()
    )
    assert [
        low_reg_model.intercept,
        *low_reg_model.coefficients.values(),
    ] == pytest.approx(
        [expected.intercept, *expected.coefficients.toArray()], abs=1e-3, rel=0.01
    )


def test_non_convergence_is_reported(spark, sample_data, caplog):
    examples = prediction.build_study_examples(spark, sample_data, test_share=0.0)
    df = examples.rows.withColumn("fold", F.lit(0))
    design = examples.design
    fit_functions = [
        lambda: fit_logistic(df, design, "ptsd", examples.row_count, max_iterations=2),
        lambda: elastic_net.fit_grid(
            df, design, "ptsd", [(elastic_net.Penalty(0.01, 1), 1)], max_iterations=2
        ),
        lambda: fit_svm(examples, "ptsd", Scaling.of(examples), max_passes=2),
    ]
    for fit in fit_functions:
        with pytest.raises(NotConvergedError, match="2 passes"):
            fit()

    study_df = with_outcomes(read_table(spark, sample_data, "study_cohort"))
    wald_df = wald_tests(
        Examples.prepare(study_df, ["ptsd"], NUMERIC_COVARIATES, [], 0.0),
        "ptsd",
        max_iterations=1,
    )
    assert {row.estimate for row in wald_df.collect()} == {
        None
    } and "did not converge" in caplog.text


@pytest.fixture(scope="module")
def many_levels_data(tmp_path_factory, large_sample_data):
    return write_study_with_levels(
        large_sample_data, tmp_path_factory.mktemp("many_levels"), 4_500
    )


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (prediction.ptsd_outcome_models, {}),
        (prediction.logistic_inference, {}),
        (
            prediction.elastic_net_cross_validation,
            {"strengths": [0.1], "l1_shares": [1.0], "folds": 2},
        ),
        (prediction.naive_bayes_predictions, {"test_share": 0.02}),
        (prediction.nearest_neighbor_predictions, {}),
        (prediction.model_comparison, {}),
    ],
)
def test_models_handle_high_cardinality_predictor(
    spark, many_levels_data, job, options
):
    assert job(spark, many_levels_data, **options).count() > 0


def test_design_matrix_handles_high_cardinality_predictor(
    spark, many_levels_data, tmp_path
):
    matrix_df = study_design_matrix(
        spark, many_levels_data, categories=["ptsd_rx"], output=str(tmp_path)
    )
    participant = read_table_rows(many_levels_data, "study_cohort")[4_321]
    features = dict(
        matrix_df.where(F.col("uid") == participant["uid"]).drop("uid").collect()
    )
    assert len(features) == 4_500 and {term for term in features if features[term]} == {
        "intercept",
        "ptsd_rx=drug 4321",
    }
    wide = pd.read_parquet(
        next(tmp_path.glob("*/wide")), columns=["uid", "ptsd_rx_drug_4321"]
    )
    assert list(wide.uid[wide.ptsd_rx_drug_4321 == 1]) == [participant["uid"]]


def test_random_forest_is_independent_of_row_order(spark, sample_data, tmp_path):
    reversed_data = write_tables(
        tmp_path, study_cohort=read_table_rows(sample_data, "study_cohort")[::-1]
    )
    assert_same_rows(
        *(
            prediction.random_forest_importance(spark, data, trees=8)
            for data in (sample_data, reversed_data)
        )
    )


def test_knn_splits_skewed_cell_across_tasks(spark, monkeypatch):
    original_search = neighbors._search_cell

    def bounded_search(queries, points, *args):
        if max(len(queries), len(points)) > 100:
            raise MemoryError("too many rows in one task")
        return original_search(queries, points, *args)

    monkeypatch.setattr(neighbors, "ROWS_PER_LANE", 50)
    monkeypatch.setattr(neighbors, "_search_cell", bounded_search)
    rng = np.random.default_rng(4)
    points = rng.normal(size=(900, 2))
    queries = 5 + rng.random((400, 2))
    rows = [(str(uid), 0, x) for uid, x in enumerate(points.tolist())]
    points_df = inline_table(spark, rows, "uid string, label int, x array<double>")
    results = with_neighbors(
        inline_table(spark, zip(queries.tolist()), "x array<double>"),
        points_df,
        count=5,
    ).collect()
    assert len(results) == len(queries)
    for row in results:
        assert [int(neighbor.uid) for neighbor in row.found] == list(
            np.argsort(np.linalg.norm(points - row.x, axis=1))[:5]
        )


def test_cross_validation_rejects_penalty_that_zeroes_all_weights(
    spark, large_sample_data, attainable_auc, tmp_path
):
    options = {
        "strengths": [10.0, 0.001],
        "l1_shares": [1.0],
        "folds": 3,
        "output": str(tmp_path),
    }
    high_reg_row, low_reg_row = prediction.elastic_net_cross_validation(
        spark, large_sample_data, **options
    ).collect()
    assert tuple(high_reg_row) == (10.0, 1.0, 0.5, False, None) and low_reg_row.chosen
    assert [low_reg_row.cv_auc, low_reg_row.test_auc] == pytest.approx(
        [attainable_auc["ptsd"]] * 2, abs=0.03
    )
    assert Store(spark, tmp_path).latest("coefficients").count() == 16


def test_cross_validation_excludes_test_split(spark, sample_data, tmp_path):
    split_by_uid = dict(rows_of(study_train_test_split(spark, sample_data)))
    rows = read_table_rows(sample_data, "study_cohort")
    perturbed_data = write_tables(
        tmp_path,
        study_cohort=[
            row | {"age": 500.0} if split_by_uid[row["uid"]] == "test" else row
            for row in rows
        ],
    )
    before, after = (
        prediction.elastic_net_cross_validation(
            spark, data, strengths=[0.01], l1_shares=[0.5], folds=2
        ).first()
        for data in (sample_data, perturbed_data)
    )
    assert after.cv_auc == pytest.approx(before.cv_auc)


def test_jobs_handle_single_class_outcome(spark, one_class_data):
    assert prediction.logistic_coefficient_ranking(spark, one_class_data).isEmpty()
    assert {
        row.estimate
        for row in prediction.logistic_inference(spark, one_class_data).collect()
    } == {None}
    assert {
        (row.accuracy, row.auc)
        for row in prediction.model_comparison(spark, one_class_data).collect()
    } == {(1.0, None)}


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_mortality_model_matches_patient_level_fit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    patients = run_sql(
        f"WITH {PATIENTS_CTE} FROM linked WHERE deceased IS NOT NULL", data_dir
    ).to_pandas()
    exposures = {
        "dual": patients.enrollment == "dual",
        "opioid_both": patients.opioid_first + patients.opioid_second == 2,
        "high_dose": patients.mme_total >= 120,
    }
    expected, _ = fit_logistic_newton(
        pd.DataFrame(exposures).astype(float), patients.deceased
    )
    result = opioid_mortality_model(spark, data_dir).toPandas().set_index("term")
    np.testing.assert_allclose(result.coefficient[expected.index], expected, atol=1e-3)
    assert list(result.patients) == [len(patients)] * 4


def test_predictors_are_configurable(spark, sample_data):
    ranking_df = prediction.logistic_coefficient_ranking(
        spark, sample_data, predictors=["income_cat", "age"]
    )
    assert {row.predictor.partition("=")[0] for row in ranking_df.collect()} == {
        "income_cat",
        "age",
    }
    inference_df = prediction.logistic_inference(
        spark, sample_data, predictors={"srb": ["social_support"]}
    )
    assert_same_rows(
        inference_df.select("outcome", "term"),
        [("srb", "intercept"), ("srb", "social_support")],
    )
