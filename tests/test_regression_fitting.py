"""Test that the shared-scan trainer converges to MLlib's optimum and computes exact rankings."""

from dataclasses import astuple, replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator
from pyspark.sql.functions import col

from flowsieve.errors import UntrainableDataError
from flowsieve.functions.sampling import fold
from flowsieve.operators.curves import (
    best_thresholds_from_counts,
    pruned_score_counts,
    score_counts,
)
from flowsieve.plans import inputs
from flowsieve.regression.blocks import ALL_POINTS, Subset, cache_point_blocks
from flowsieve.regression.fitting import FitRequest, fit_model, fit_models
from flowsieve.regression.loss import TrialGroup, sum_losses
from flowsieve.regression.model import (
    TUNED_SETTINGS,
    TUNING_GRID,
    LogisticModel,
    Settings,
)
from flowsieve.regression.moments import Scaling
from flowsieve.regression.newton import LossTerms, NewtonSearch, minimize_quadratic
from flowsieve.regression.ranking import Curve, compute_auc_bounds, compute_aucs
from flowsieve.regression.scoring import score
from flowsieve.regression.tuning import (
    Folds,
    GridSearch,
    cross_validate,
    cross_validate_with_pruning,
)
from flowsieve.workspace import create_local_dataframe
from tests import brute_force

POINT_COLUMNS = "features array<double>, label int"


def make_fold_columns():
    return {"third": col("record_id") % 3}


def test_tuning_grid_has_54_distinct_settings():
    assert len(set(TUNING_GRID)) == 54


@pytest.mark.parametrize(
    "chosen",
    [
        Settings(0.8, True, 250, 0.3),
        Settings(0.0, True, 250, 0.01),
        Settings(0.5, False, 250, 0.01),
        Settings(0.0, False, 250, 2.0),
    ],
)
def test_converged_models_match_mllib(spark, tiny, chosen):
    points = inputs.load_history(spark, tiny)
    vectors = points.select("label", array_to_vector("features").alias("features"))
    expected = LogisticRegression(
        elasticNetParam=chosen.elastic_net,
        fitIntercept=chosen.fit_intercept,
        regParam=chosen.reg_param,
        maxIter=1000,
        tol=1e-12,
    ).fit(vectors)
    fit = fit_model(points, chosen)
    assert fit.objective == pytest.approx(
        expected.summary.objectiveHistory[-1], rel=1e-8
    )
    assert fit.model.intercept == pytest.approx(expected.intercept, abs=1e-3)
    np.testing.assert_allclose(
        fit.model.weights, expected.coefficients, rtol=1e-2, atol=1e-4
    )
    assert fit.model.nonzero_weights == expected.coefficients.numNonzeros()


def test_grid_search_matches_mllib_cross_validator(spark, tiny):
    grid = (
        Settings(0.5, False, 100, 0.5),
        Settings(1.0, True, 100, 2.0),
        TUNED_SETTINGS,
    )
    points = inputs.load_history(spark, tiny)
    search = GridSearch(Folds(seed=5), grid=grid)
    with cache_point_blocks(points, search.folds.of_all("record_id")) as blocks:
        [scores] = cross_validate(blocks, [search])

    estimator = LogisticRegression()
    param_names = ("elasticNetParam", "fitIntercept", "maxIter", "regParam")
    params = [estimator.getParam(name) for name in param_names]
    validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=[
            dict(zip(params, astuple(hyperparams))) for hyperparams in grid
        ],
        evaluator=BinaryClassificationEvaluator(numBins=0),
        foldCol="fold",
    )
    columns = {
        "features": array_to_vector("features"),
        "fold": fold("record_id", seed=5),
    }
    expected = validator.fit(points.withColumns(columns)).avgMetrics
    np.testing.assert_allclose(list(map(scores.mean_auc, grid)), expected, atol=1e-4)
    assert scores.best == grid[np.argmax(expected)]


def test_batched_fits_match_individual_fits(spark, awkward):
    points = inputs.load_history(spark, awkward)
    train_subset = Subset("third", (0, 2))
    requests = [
        FitRequest(TUNED_SETTINGS, train_subset, (0, 4, 7, 20)),
        FitRequest(replace(TUNED_SETTINGS, max_iter=1), train_subset, (0, 4, 7, 20)),
        FitRequest(Settings(0.5, False, 100, 0.01), train_subset),
    ]
    with cache_point_blocks(points.repartition(5), make_fold_columns()) as blocks:
        _, *batched_fits = fit_models(
            blocks, [FitRequest(TUNED_SETTINGS), *requests]
        ).values()
    assert len(batched_fits[1].objectives) == 2 < len(batched_fits[0].objectives)
    for request, fit in zip(requests, batched_fits):
        expected = fit_model(
            points.filter("record_id % 3 <> 1"), request.settings, request.features
        )
        assert fit.n_points == expected.n_points
        np.testing.assert_allclose(fit.objectives, expected.objectives, rtol=1e-9)
        np.testing.assert_allclose(fit.model.weights, expected.model.weights, rtol=1e-6)


def fit_cold_and_warm_start(points, hyperparams: Settings):
    """Return a cold-start fit and one warm-started from a model trained on two of three folds."""
    with cache_point_blocks(points, make_fold_columns()) as blocks:
        requests = [
            FitRequest(hyperparams),
            FitRequest(hyperparams, Subset("third", (0, 1))),
        ]
        cold_fit, subset_fit = fit_models(blocks, requests).values()
        [warm_fit] = fit_models(
            blocks, [FitRequest(hyperparams, start=subset_fit.model)]
        ).values()
    return cold_fit, warm_fit


@pytest.mark.parametrize("chosen", [TUNED_SETTINGS, Settings(1.0, False, 100, 0.01)])
def test_warm_start_converges_to_same_optimum(spark, tiny, chosen):
    cold_fit, warm_fit = fit_cold_and_warm_start(
        inputs.load_history(spark, tiny), chosen
    )
    assert warm_fit.objective == pytest.approx(cold_fit.objective, rel=1e-9)


def test_warm_start_reduces_iterations_on_larger_dataset(spark, small):
    cold_fit, warm_fit = fit_cold_and_warm_start(
        inputs.load_history(spark, small), TUNED_SETTINGS
    )
    assert warm_fit.objective == pytest.approx(cold_fit.objective, rel=1e-9)
    assert len(warm_fit.objectives) < len(cold_fit.objectives)


def test_fit_is_numerically_stable_on_edge_case_features(spark):
    """Cover a perfectly separating feature, a large offset, tiny values, an outlier and a constant."""
    rng = np.random.default_rng(0)
    labels = np.arange(400) % 2
    noise = rng.normal(labels, 1, (3, 400))
    features = np.column_stack(
        [
            labels,
            1e9 + noise[0],
            1e-30 * noise[1],
            np.r_[1e30, noise[2][1:]],
            np.full(400, 0.1),
        ]
    )
    points = create_local_dataframe(
        spark, zip(features.tolist(), labels.tolist()), POINT_COLUMNS
    )
    fit = fit_model(points, TUNED_SETTINGS, range(5))
    reference_fit = brute_force.fit_logistic_regression(features, labels, 0.01, 0.0)
    assert fit.objective == pytest.approx(
        brute_force.objective(features, labels, *reference_fit, 0.01, 0.0)
    )
    assert fit.model.weights[4] == 0


def test_fit_without_intercept_converges_quickly_on_large_offset_features(spark):
    labels = np.arange(400) % 2
    features = 1e6 + np.random.default_rng(0).normal([labels, -labels]).T
    points = create_local_dataframe(
        spark, zip(features.tolist(), labels.tolist()), POINT_COLUMNS
    )
    fit = fit_model(points, replace(TUNED_SETTINGS, fit_intercept=False), range(2))
    assert len(fit.objectives) < 15
    assert fit.objective == pytest.approx(
        fit_model(points, TUNED_SETTINGS, range(2)).objective, rel=0.01
    )


@pytest.mark.parametrize("fit_intercept", [True, False])
def test_constant_features_yield_intercept_only_model(spark, fit_intercept):
    points = create_local_dataframe(
        spark, [([0.3], 1), ([0.3], 1), ([0.3], 0)], POINT_COLUMNS
    )
    model = fit_model(
        points, replace(TUNED_SETTINGS, fit_intercept=fit_intercept), [0]
    ).model
    assert model.weights == (0.0,)
    assert model.intercept == pytest.approx(np.log(2) * fit_intercept)


def test_fit_raises_on_empty_subset(spark, awkward):
    with cache_point_blocks(
        inputs.load_history(spark, awkward), make_fold_columns()
    ) as blocks:
        with pytest.raises(UntrainableDataError, match="0 normal and 0 anomalous"):
            fit_models(blocks, [FitRequest(TUNED_SETTINGS, Subset("third", (7,)))])


def test_tree_aggregation_merges_many_partitions(spark, awkward):
    features, labels = brute_force.to_features_and_labels(
        brute_force.load_labeled_records(awkward)
    )
    with cache_point_blocks(
        inputs.load_history(spark, awkward).repartition(40)
    ) as blocks:
        moments = blocks.moments(ALL_POINTS)
        label_counts = blocks.aggregate(
            lambda block: [((int(y),), np.ones(1)) for y in block.labels], fan_in=3
        )
    assert label_counts == {(0,): len(labels) - labels.sum(), (1,): labels.sum()}
    assert moments.positives == labels.sum()
    expected = np.cov(np.column_stack([features, labels]).T)
    np.testing.assert_allclose(moments.scatter / (len(labels) - 1), expected, atol=1e-9)


@pytest.mark.parametrize("scores_per_range", [10**6, 200, 20])
def test_auc_is_exact_regardless_of_range_partitioning(
    spark, awkward, scores_per_range
):
    records = brute_force.load_labeled_records(awkward)
    models = [
        LogisticModel(0.0, (0, 4), (1.0, -0.01)),
        LogisticModel(2.0, (22,), (-1.0,)),
        LogisticModel(1.0),
    ]
    subsets = {
        ALL_POINTS: records,
        Subset("third", (1,)): records[records.index % 3 == 1],
        Subset("label", (0,)): records[records.label == 0],
        Subset("third", (7,)): records[:0],
    }
    curves = [Curve(model, subset) for model in models for subset in subsets]
    points = inputs.load_history(spark, awkward).repartition(6)
    with cache_point_blocks(
        points, make_fold_columns() | {"label": col("label")}
    ) as blocks:
        aucs = compute_aucs(blocks, curves, scores_per_range)
    for model, subset in curves:
        features, labels = brute_force.to_features_and_labels(subsets[subset])
        margins = brute_force.log_odds(
            features[:, list(model.features)], 0, model.weights
        )
        assert aucs[model, subset] == brute_force.auc(margins, labels)
        assert blocks.count(subset) == len(labels)


def test_scores_stay_between_0_and_1_when_products_overflow(spark):
    model = LogisticModel(0.0, (0, 1), (4.0, -4.0))
    rows = [([1e308, 1e308], 0), ([1e308, 9e307], 0), ([-1e308, 1e308], 0)]
    scores = (
        create_local_dataframe(spark, rows, POINT_COLUMNS)
        .select(score(model))
        .collect()
    )
    assert [row.score for row in scores] == [0.5, 1.0, 0.0]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(seed=st.integers(0, 2**32), size=st.integers(1, 12), strength=st.floats(0, 3))
def test_minimize_quadratic_satisfies_optimality_conditions(seed, size, strength):
    rng = np.random.default_rng(seed)
    factors = rng.normal(size=(size, size)) + 3 * rng.normal(size=size)
    hessian = factors @ factors.T + 1e-4 * np.eye(size)
    linear_term = rng.normal(size=size)
    l1 = strength * rng.integers(0, 2, size)
    x = minimize_quadratic(
        hessian, linear_term, l1, rng.normal(size=size) * rng.integers(0, 2, size)
    )
    neg_gradient = linear_term - hessian @ x
    np.testing.assert_allclose(
        neg_gradient[x != 0], (l1 * np.sign(x))[x != 0], atol=1e-7
    )
    assert (np.abs(neg_gradient) <= l1 + 1e-7).all()


def test_newton_search_backtracks_on_overshoot():
    """Undamped Newton steps on sqrt(1 + x^2) diverge from any initial point with |x| > 1."""
    search = NewtonSearch(np.array([5.0]), np.zeros(1), np.zeros(1), max_iter=50)
    while (x := search.trial) is not None:
        loss = np.sqrt(1 + x @ x)
        search.observe(LossTerms(loss, x / loss, np.array([[loss**-3]])))
    assert search.objectives == sorted(search.objectives, reverse=True)
    assert search.path[-1] == pytest.approx(0, abs=1e-4)


@pytest.mark.parametrize("folder", ["small", "awkward"], indirect=True)
def test_pruned_cross_validation_selects_same_model_as_full_search(spark, folder):
    near_ties = [
        replace(TUNED_SETTINGS, reg_param=0.01 + n * 1e-5) for n in (-2, -1, 1, 2)
    ]
    search = GridSearch(Folds(5), grid=(*TUNING_GRID[::-1], *near_ties))
    with cache_point_blocks(
        inputs.load_history(spark, folder), search.folds.of_all("record_id")
    ) as blocks:
        [full], [pruned] = cross_validate(
            blocks, [search]
        ), cross_validate_with_pruning(blocks, [search])
        lower_bounds, upper_bounds = compute_auc_bounds(blocks, full.aucs)
    assert all(
        lower_bounds[curve] <= auc <= upper_bounds[curve]
        for curve, auc in full.aucs.items()
    )
    assert pruned.refit == full.refit and len(pruned.aucs) < len(full.aucs)
    assert (
        replace(full, search=replace(search, grid=TUNING_GRID[::-1])).best.max_iter
        == 10
    )


@pytest.mark.parametrize(
    ("last_feature", "n_shared_sums"),
    [
        ("id % 5", 1),
        ("if(id = 3, 1e300, id % 5)", 2),
        ("1e9 + id % 7", 3),
        ("1e-200 * id", 3),
    ],
)
def test_loss_sums_shared_across_folds_match_per_model_sums(
    spark, monkeypatch, last_feature, n_shared_sums
):
    points = spark.range(0, 6000, 1, 2).selectExpr(
        "id AS record_id",
        f"array(sin(id), if(id % 11 = 0, id, 0), double(id = 4), {last_feature}) AS features",
        "int(pmod(hash(id), 5) < 2) AS label",
    )
    rng = np.random.default_rng(0)
    groups = []
    scan_results = []
    with cache_point_blocks(points, make_fold_columns()) as blocks:
        for train_folds in ((0, 1), (0, 2), (1, 2)):
            scaling = Scaling.of(blocks.moments(Subset("third", train_folds)), range(4))
            coefficients = rng.normal(0, 0.1, (3, 1 + len(scaling.features)))
            groups.append(
                TrialGroup(Subset("third", train_folds), scaling, coefficients)
            )
        single_model_groups = [
            replace(g, coefficients=row[None]) for g in groups for row in g.coefficients
        ]
        expected = sum_losses(blocks, single_model_groups)
        original_aggregate = blocks.aggregate

        def aggregate_spy(measure):
            scan_results.append(original_aggregate(measure))
            return scan_results[-1]

        monkeypatch.setattr(blocks, "aggregate", aggregate_spy)
        actual = [terms for group in sum_losses(blocks, groups) for terms in group]
    assert list(map(len, scan_results)) == [n_shared_sums]
    for terms, [expected_terms] in zip(actual, expected, strict=True):
        for term, expected_term in zip(astuple(terms), astuple(expected_terms)):
            np.testing.assert_allclose(
                term, expected_term, rtol=1e-11, atol=1e-9, equal_nan=False
            )


def test_score_pruning_reduces_rows_and_preserves_best_threshold(spark):
    scored = spark.range(0, 240_000, 1, 4).selectExpr(
        "id % 3 AS model_id",
        "if(id % 7 = 0, 0.4D, id / 240000) AS score",
        "CASE id % 3 WHEN 2 THEN int(pmod(hash(id), 240000) < id) ELSE int(id % 3) END AS label",
    )
    pruned, full = (
        count_fn(scored, ["model_id"])
        for count_fn in (pruned_score_counts, score_counts)
    )
    assert (
        pruned.filter("model_id = 2").count() < full.filter("model_id = 2").count() / 10
    )
    actual, expected = (
        sorted(best_thresholds_from_counts(df, ["model_id"]).collect())
        for df in (pruned, full)
    )
    assert actual == expected and len(actual) == 3
