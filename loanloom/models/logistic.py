"""Fit multiple L2-regularised logistic regression models at once using Newton's method.

Cross-validation and feature comparisons train many models on the same rows. With MLlib, each model
needs its own cached copy of the data and about forty passes. Here a single pass sums the gradients
and Hessians for all models, and training converges in about six passes. Only these sums, whose size
depends solely on the feature count, are collected to the driver. With thousands of features the
Hessian becomes too large, so ``TrainingConfig`` can select MLlib's L-BFGS solver instead.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.models import logistic_model
from loanloom.models.logistic_model import (
    LogisticModel,
    matrix_to_arrow,
    arrow_to_matrix,
)
from loanloom.operators.frames import aggregate

# Pickle the model module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(logistic_model)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and solver settings.

    Attributes:
        penalty: L2 regularisation strength. The objective is the mean loss plus this value times
            the sum of squared weights.
        clip: standardised values are clipped to plus or minus this many standard deviations.
        tolerance: a fit has converged once no component of the objective's gradient exceeds this
            in absolute value. Applies to both solvers.
        solver: ``newton`` uses 4 bytes times the squared feature count per model in each task.
            ``lbfgs`` avoids that memory cost but needs about ten times as many passes.
    """

    penalty: float = 0.005
    clip: float = math.inf
    tolerance: float = 1e-6
    max_iterations: int = 300
    solver: Literal["newton", "lbfgs"] = "newton"


@dataclass(frozen=True)
class Trial:
    """The feature indices to train one model on, and an optional fold to hold out."""

    positions: Sequence[int]
    held_out_fold: int | None = None


@dataclass
class FitResult:
    """A model and its training state. Predicts a smoothed base rate if either class is absent."""

    trial: Trial
    model: LogisticModel
    n_examples: int
    has_both_labels: bool
    iterations: int = 0
    converged: bool = False
    loss: float = math.inf
    last_step: np.ndarray | None = None


def fit_logistic(
    examples: DataFrame, trials: Sequence[Trial], config: TrainingConfig
) -> list[FitResult]:
    """Fit one model per trial. ``examples`` also needs a ``fold`` column and is read once per pass.

    The held-out fold is excluded from both training and standardisation to prevent leakage.
    """
    moments = _compute_fold_moments(examples)
    fits = [_initialise_fit(trial, moments, config.clip) for trial in trials]

    def get_active_fits() -> list[FitResult]:
        trainable = (fit for fit in fits if fit.has_both_labels and not fit.converged)
        return [fit for fit in trainable if fit.iterations < config.max_iterations]

    if config.solver == "lbfgs":
        for fit in get_active_fits():
            _fit_with_mllib(examples, fit, config)
        return fits
    while active_fits := get_active_fits():
        for fit, terms in zip(active_fits, _sum_loss_terms(examples, active_fits)):
            _take_newton_step(fit, terms / fit.n_examples, config)
    return fits


def probabilities(models: Sequence[LogisticModel]) -> Column:
    """Score ``values`` and return an array column with each model's probability of label 1."""

    def score(values: pa.Array) -> pa.Array:
        rows = arrow_to_matrix(values)
        return matrix_to_arrow(
            np.column_stack([model.probabilities(rows) for model in models])
        )

    return F.arrow_udf(score, "array<double>")("values")


def _compute_fold_moments(examples: DataFrame) -> pd.DataFrame:
    """Compute counts, min, max, mean and variance per fold and feature."""
    exploded = examples.selectExpr(
        "fold", "label", "posexplode(values) AS (position, value)"
    )
    moments = aggregate(
        exploded,
        ["fold", "position"],
        "count(*) AS n_examples",
        "sum(label) AS n_positive",
        "count(value) AS n",
        "min(value) AS low",
        "max(value) AS high",
        "avg(value) AS centre",
        "var_pop(value) AS spread",
    )
    return (
        moments.toArrow()
        .to_pandas()
        .sort_values(["position", "fold"])
        .set_index("position")
    )


def _initialise_fit(trial: Trial, moments: pd.DataFrame, clip: float) -> FitResult:
    """Initialise an intercept-only model from the smoothed base rate of the training folds."""
    folds = moments[moments.fold != trial.held_out_fold]
    n_examples, n_positive = folds.drop_duplicates("fold")[
        ["n_examples", "n_positive"]
    ].sum()
    positions, means, stddevs = _pool_fold_moments(
        folds[folds.index.isin(trial.positions)]
    )
    coefficients = np.zeros(1 + len(positions))
    coefficients[0] = math.log((n_positive + 0.5) / (n_examples - n_positive + 0.5))
    model = LogisticModel(positions, means, stddevs, coefficients, clip)
    return FitResult(
        trial, model, int(n_examples), has_both_labels=bool(0 < n_positive < n_examples)
    )


def _pool_fold_moments(
    moments: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return indices, pooled means and standard deviations of non-empty, non-constant features."""
    folds = moments[moments.n > 0]
    by_feature = folds.groupby("position")

    def weighted_mean(values: pd.Series) -> pd.Series:
        return (values * folds.n).groupby("position").sum() / by_feature.n.sum()

    means = weighted_mean(folds.centre)
    stddevs = (
        weighted_mean(folds.spread + (folds.centre - means.reindex(folds.index)) ** 2)
        ** 0.5
    )
    non_constant = means.index[
        (by_feature.low.min() < by_feature.high.max()) & (stddevs > 0)
    ]
    return (
        non_constant.to_numpy(int),
        means[non_constant].to_numpy(),
        stddevs[non_constant].to_numpy(),
    )


def _sum_loss_terms(
    examples: DataFrame, fits: Sequence[FitResult], with_hessian: bool = True
) -> list[np.ndarray]:
    """Sum each model's loss terms in one pass, merging per-partition sums with a shuffle."""
    model_folds = [(fit.model, fit.trial.held_out_fold) for fit in fits]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in filter(len, batches):
            values = arrow_to_matrix(batch["values"])
            labels = batch["label"].to_numpy()
            folds = batch["fold"].to_numpy()
            for index, (model, held_out_fold) in enumerate(model_folds):
                train_rows = (
                    slice(None) if held_out_fold is None else folds != held_out_fold
                )
                terms = model.loss_terms(
                    values[train_rows], labels[train_rows], with_hessian
                )
                sums[index] = sums.get(index, 0) + terms
        for index, terms in sums.items():
            keys = {"model": np.full(len(terms), index), "term": np.arange(len(terms))}
            yield pa.record_batch({**keys, "part": terms})

    partial_sums = examples.select("fold", "label", "values").mapInArrow(
        sum_partition, "model bigint, term bigint, part double"
    )
    totals = (
        aggregate(partial_sums, ["model", "term"], "sum(part) AS total")
        .toArrow()
        .sort_by("term")
    )
    model_ids = totals["model"].to_numpy()
    terms = totals["total"].to_numpy()
    return [terms[model_ids == index] for index in range(len(fits))]


def _take_newton_step(
    fit: FitResult, mean_terms: np.ndarray, config: TrainingConfig
) -> None:
    """Take a Newton step, or backtrack by halving the previous step if it increased the loss."""
    coefficients = fit.model.coefficients
    size = len(coefficients)
    penalties = np.r_[0, np.full(size - 1, config.penalty)]
    loss = mean_terms[0] + penalties @ coefficients**2
    if loss > fit.loss and not math.isclose(loss, fit.loss, rel_tol=1e-12):
        fit.last_step = fit.last_step / 2
        step = -fit.last_step
    else:
        gradient = _check_convergence(fit, mean_terms, config)
        upper = np.zeros((size, size))
        upper[np.triu_indices(size)] = mean_terms[1 + size :]
        hessian = upper + np.triu(upper, 1).T + np.diag(2 * penalties)
        step = fit.last_step = -np.linalg.solve(hessian, gradient)
        fit.loss = float(loss)
    fit.model = replace(fit.model, coefficients=coefficients + step)
    fit.iterations += 1


def _check_convergence(
    fit: FitResult, mean_terms: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Update ``fit.converged`` and return the regularised gradient used for the check."""
    weights = fit.model.coefficients[1:]
    gradient = mean_terms[1 : 2 + len(weights)] + 2 * config.penalty * np.r_[0, weights]
    fit.converged = bool(np.abs(gradient).max() <= config.tolerance)
    return gradient


def _fit_with_mllib(
    examples: DataFrame, fit: FitResult, config: TrainingConfig
) -> None:
    """Minimise the same objective with MLlib's L-BFGS, which needs more passes but no Hessian."""
    model = fit.model

    def standardise(values: pa.Array) -> pa.Array:
        return matrix_to_arrow(model.inputs(arrow_to_matrix(values))[:, 1:])

    train_examples = examples.where(~F.col("fold").eqNullSafe(fit.trial.held_out_fold))
    features = array_to_vector(F.arrow_udf(standardise, "array<double>")("values"))
    mllib_model = LogisticRegression(
        regParam=2 * config.penalty,
        standardization=False,
        tol=config.tolerance**2,
        maxIter=config.max_iterations,
    ).fit(train_examples.select("label", features.alias("features")))
    fit.model = replace(
        model,
        coefficients=np.r_[mllib_model.intercept, mllib_model.coefficients.toArray()],
    )
    fit.iterations = mllib_model.summary.totalIterations
    (terms,) = _sum_loss_terms(examples, [fit], with_hessian=False)
    _check_convergence(fit, terms / fit.n_examples, config)
