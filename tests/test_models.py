"""Test solvers against brute-force NumPy references, and models on their held-out accuracy."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from loanloom.models.evaluation import compute_auc
from loanloom.models.logistic import TrainingConfig, Trial, fit_logistic
from loanloom.sources.tables import read_table
from tests.support import rows


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def fit_reference_baseline(
    features: np.ndarray, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Fit the baseline on training rows by gradient descent; return probabilities for all rows."""
    train_pdf = pd.DataFrame(features[train_mask])
    non_constant = train_pdf.min() < train_pdf.max()
    scaled_pdf = (
        (pd.DataFrame(features) - train_pdf.mean()) / train_pdf.std(ddof=0)
    ).loc[:, non_constant]
    x_all = np.c_[np.ones(len(features)), scaled_pdf.fillna(0)]
    x_train = x_all[train_mask]
    weights = np.zeros(x_all.shape[1])
    step_size = 1 / (np.linalg.norm(x_train, 2) ** 2 / len(x_train) / 4 + 0.01)
    gradient = np.ones(1)
    while np.abs(gradient).max() > 1e-13:
        errors = (1 + np.tanh(x_train @ weights / 2)) / 2 - labels[train_mask]
        gradient = x_train.T @ errors / len(x_train) + 0.01 * np.r_[0, weights[1:]]
        weights -= step_size * gradient
    return (1 + np.tanh(x_all @ weights / 2)) / 2


def make_examples_df(spark, features: np.ndarray, labels: np.ndarray):
    ids = np.arange(len(labels))
    columns = {"sk_id_curr": ids, "fold": ids % 5, "target": labels, "label": labels}
    feature_vectors = pa.array(
        features.tolist(), pa.list_(pa.float64()), from_pandas=True
    )
    return spark.createDataFrame(pa.table({**columns, "values": feature_vectors}))


@pytest.fixture(scope="module")
def planted() -> tuple[np.ndarray, np.ndarray]:
    """Generate synthetic features and labels.

    The label depends on feature 0 and on whether feature 1 is missing. Feature 3 is constant
    and feature 4 is always missing.
    """
    rng = np.random.default_rng(4)
    features = rng.normal(size=(1500, 5))
    is_missing = rng.random(1500) < 0.3
    labels = (
        features[:, 0] + 1.5 * is_missing + rng.normal(size=1500) / 2 > 1.5
    ).astype(int)
    features[is_missing, 1], features[7, 2], features[:, 3], features[:, 4] = (
        np.nan,
        1e9,
        0.1,
        np.nan,
    )
    return features, labels


def test_auc_counts_ties_as_half(table):
    rng = np.random.default_rng(5)
    scores = np.r_[rng.random(200).round(1), 0.5 + rng.random(200) * 1e-7, 0, 1]
    labels = (rng.random(len(scores)) < scores).astype(int)
    records = [("mixed", *pair) for pair in zip(labels, scores)] + [
        ("one label", 1, 0.3)
    ]
    auc_df = compute_auc(
        table("part string, label bigint, probability double", *records), "part"
    )
    expected = pytest.approx(pairwise_auc(labels, scores))
    assert rows(auc_df) == [("mixed", expected), ("one label", None)]


def test_models_fitted_together_each_match_reference(spark, planted):
    features, labels = planted
    trials = [Trial(range(5)), Trial([0, 2], held_out_fold=2), Trial([3, 4])]
    fits = fit_logistic(
        make_examples_df(spark, features, labels), trials, TrainingConfig()
    )
    for trial, fit in zip(trials, fits):
        train_mask = np.arange(len(labels)) % 5 != trial.held_out_fold
        expected = fit_reference_baseline(
            features[:, list(trial.positions)], labels, train_mask
        )
        assert (
            fit.converged and fit.iterations < 10 and fit.n_examples == train_mask.sum()
        )
        np.testing.assert_allclose(
            fit.model.probabilities(features), expected, atol=1e-8
        )


def test_newton_and_lbfgs_converge_to_same_optimum(spark, planted):
    examples_df = make_examples_df(spark, *planted)
    trials = [Trial(range(5), 1), Trial([0])]
    newton_fits = fit_logistic(examples_df, trials, TrainingConfig(clip=3))
    lbfgs_fits = fit_logistic(
        examples_df, trials, TrainingConfig(clip=3, solver="lbfgs")
    )
    for fit, newton_fit in zip(lbfgs_fits, newton_fits):
        assert fit.converged
        np.testing.assert_allclose(
            fit.model.coefficients, newton_fit.model.coefficients, atol=1e-5
        )


@pytest.mark.parametrize("solver", ["newton", "lbfgs"])
def test_fit_reports_non_convergence_at_max_iterations(spark, planted, solver):
    config = TrainingConfig(max_iterations=1, solver=solver)
    (fit,) = fit_logistic(make_examples_df(spark, *planted), [Trial([0])], config)
    assert (fit.iterations, fit.converged) == (1, False)
