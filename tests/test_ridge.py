"""Check the linear models against a NumPy reference that builds the full design matrix."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pytest
from formcast.ml.registry import PLAYER_PENALTIES
from formcast.ml.ridge import PENALTIES, Ridge
from formcast.queries import design, inspection
from formcast.queries.features_sql import FEATURE_TABLE
from formcast.schemas import MODEL_INPUTS
from formcast.sources.tables import create_local_dataframe
from tests.comparing import collect_sorted_rows, run_sql

CATEGORIES = {
    "target_team": "opponent",
    "team_code": "team",
    "element_type": "position",
}


@pytest.fixture(scope="module")
def everything(awkward_tables):
    pdf = run_sql(awkward_tables, FEATURE_TABLE).to_pandas()
    return pdf.sort_values(["gameweek", "id"], ignore_index=True)


def build_design_matrices(pdf, gameweek, one_hot=False, products=False, top_k=None):
    """Return the scaled training matrix, training targets and scaled test matrix for a fold."""
    terms = pdf[list(MODEL_INPUTS)].astype(float)
    if one_hot:
        levels = (
            terms[list(CATEGORIES)].fillna(999).astype(int).rename(columns=CATEGORIES)
        )
        indicators = pd.get_dummies(levels, columns=list(levels), dtype=float)
        terms = terms.drop(columns=list(CATEGORIES)).join(indicators)
    eligible = pdf.target.notna() & (pdf.target_minutes > 60)
    train = eligible & (pdf.gameweek < gameweek)
    test = eligible & (pdf.gameweek == gameweek)
    terms = terms.fillna(terms[train].mean()).dropna(axis=1)
    if products:
        pairs = combinations_with_replacement(sorted(terms), 2)
        terms = terms.join(
            pd.DataFrame({f"{a}*{b}": terms[a] * terms[b] for a, b in pairs})
        )
    col_min = terms[train].min()
    col_max = terms[train].max()
    terms = (terms - col_min) / (col_max - col_min).replace(0, 1)
    if top_k:
        terms = terms[
            rank_terms_by_r_squared(terms[train], pdf.target[train]).index[:top_k]
        ]
    return terms[train], pdf.target[train], terms[test]


def rank_terms_by_r_squared(terms, target):
    non_constant = terms.loc[:, terms.max() > terms.min()]
    return (non_constant.corrwith(target) ** 2).sort_values(ascending=False)


def build_solver_matrix(terms, penalty):
    """Return the matrix that maps targets to the ridge intercept and coefficients."""
    augmented = np.c_[np.ones(len(terms)), terms]
    normal_matrix = augmented.T @ augmented + np.diag([0] + [penalty] * terms.shape[1])
    # Some OpenBLAS builds deadlock in ``solve`` after the fork that starts Spark.
    return np.linalg.pinv(normal_matrix, hermitian=True) @ augmented.T


def leave_one_out_mse(terms, target, penalty):
    hat_matrix = np.c_[np.ones(len(terms)), terms] @ build_solver_matrix(terms, penalty)
    return np.mean(((target - hat_matrix @ target) / (1 - np.diag(hat_matrix))) ** 2)


def tune_ridge(terms, target, penalties=PENALTIES):
    best_penalty = min(
        penalties, key=lambda penalty: leave_one_out_mse(terms, target, penalty)
    )
    return best_penalty, build_solver_matrix(terms, best_penalty) @ target


def test_coefficients_and_penalty_search(spark, awkward_tables, everything):
    train, target, _ = build_design_matrices(everything, 36, one_hot=True)
    penalty, weights = tune_ridge(train, target)
    actual = inspection.ridge_coefficients(spark, awkward_tables).collect()
    assert {row.alpha for row in actual} == {penalty}
    expected = dict(zip(train.columns, weights[1:], strict=True))
    assert {row.feature: row.coefficient for row in actual} == pytest.approx(
        expected, abs=1e-8
    )
    assert sorted(inspection.ridge_penalty_search(spark, awkward_tables).collect()) == [
        (p, pytest.approx(leave_one_out_mse(train, target, p), rel=1e-9), p == penalty)
        for p in PENALTIES
    ]


def fit_with_player_effects(pdf, gameweek):
    """Fit with one-hot player IDs and return the penalty, player effects and test predictions."""
    train, target, test = build_design_matrices(pdf, gameweek, one_hot=True)
    players = pd.get_dummies(
        pdf.id[pdf.target.notna() & (pdf.target_minutes > 60)], dtype=float
    )
    train = train.join(players)
    test = test.join(players)
    penalty, weights = tune_ridge(train, target, PLAYER_PENALTIES)
    effects = dict(zip(players.columns, weights[-players.shape[1] :], strict=True))
    return penalty, effects, weights[0] + test @ weights[1:]


def test_player_effects(spark, awkward_tables, empty_tables, everything):
    penalty, expected, _ = fit_with_player_effects(everything, 36)
    actual = inspection.player_effects(spark, awkward_tables).collect()
    assert {row.alpha for row in actual} == {penalty}
    assert {row.id: row.effect for row in actual} == pytest.approx(expected, abs=1e-8)
    assert inspection.player_effects(spark, empty_tables).isEmpty()


def test_selects_top_terms_by_f_score(spark, awkward_tables, everything):
    train, target, _ = build_design_matrices(everything, 36, products=True)
    r_squared = rank_terms_by_r_squared(train, target)
    f_scores = (len(train) - 2) * r_squared / (1 - r_squared)
    selected = collect_sorted_rows(design.select_best_terms(spark, awkward_tables))
    ranks, terms, actual_scores = zip(*selected, strict=True)
    assert ranks == tuple(range(1, 33)) and len(set(terms)) == 32
    assert (
        actual_scores
        == pytest.approx(f_scores[:32].tolist())
        == f_scores[list(terms)].tolist()
    )


def test_leave_one_out_errors_match_explicit_refits(spark):
    rng = np.random.default_rng(2)
    inputs = np.c_[rng.normal(size=25), 1e7 + rng.normal(size=25)]
    target = inputs[:, 0] + rng.normal(size=25)
    df = create_local_dataframe(
        spark, np.c_[inputs, target].tolist(), "a double, b double, target double"
    )
    scaled = (inputs - inputs.min(axis=0)) / np.ptp(inputs, axis=0)
    for penalty, error in Ridge(inputs=["a", "b"]).fit(df).left_out_errors.items():
        loo_predictions = [
            np.r_[1, scaled[i]]
            @ build_solver_matrix(np.delete(scaled, i, 0), penalty)
            @ np.delete(target, i)
            for i in range(len(target))
        ]
        assert error == pytest.approx(
            np.mean(np.square(loo_predictions - target)), rel=1e-8
        )


def test_constant_inputs_get_zero_weight_and_all_null_inputs_are_dropped(spark):
    values = [
        (n, 0.1 if n % 4 else None, None, n + 5 * (n % 4 == 0)) for n in range(40)
    ]
    df = create_local_dataframe(
        spark, values, "a double, constant double, empty double, target double"
    )
    coefficients = Ridge(inputs=["a", "constant", "empty"]).fit(df).coefficients
    assert list(coefficients) == ["a", "constant"]
    assert coefficients["a"] > 0 and coefficients["constant"] == 0


@pytest.mark.parametrize(
    "estimator", [Ridge(one_hot=True), Ridge(products=True, keep=32)]
)
def test_fit_on_single_row_predicts_its_target(features, estimator):
    train_df = (
        features.where("id = 1 AND target IS NOT NULL").orderBy("gameweek").limit(1)
    )
    predictions_df = (
        estimator.fit(train_df).transform(features).select("prediction").distinct()
    )
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        train_df, "target"
    )


def test_fit_rejects_empty_input_and_too_many_terms(spark, features):
    with pytest.raises(ValueError, match="no training rows"):
        Ridge().fit(features.limit(0))
    high_cardinality_df = spark.range(3000).selectExpr(
        *[f"id AS {name}" for name in CATEGORIES]
    )
    with pytest.raises(ValueError, match="more than 2000"):
        Ridge(one_hot=True).fit(high_cardinality_df)
