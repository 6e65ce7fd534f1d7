"""Logistic regression model with the per-batch scoring and loss computations run on executors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def arrow_to_matrix(values: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix, with nulls as NaN."""
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model over standardised features.

    Attributes:
        positions: indices into ``values`` of the features the model uses.
        means, deviations: per-feature means and standard deviations used for standardisation.
            Missing values are imputed as 0 after scaling.
        coefficients: the intercept, followed by one weight per feature.
        clip: standardised values are clipped to plus or minus this many standard deviations.
    """

    positions: np.ndarray
    means: np.ndarray
    deviations: np.ndarray
    coefficients: np.ndarray
    clip: float = np.inf

    def inputs(self, values: np.ndarray) -> np.ndarray:
        """Build the design matrix: a column of ones followed by the standardised features."""
        inputs = np.ones((len(values), len(self.coefficients)))
        scaled = inputs[:, 1:]
        np.subtract(values.take(self.positions, axis=1), self.means, out=scaled)
        scaled /= self.deviations
        np.clip(scaled, -self.clip, self.clip, out=scaled)
        scaled[np.isnan(scaled)] = 0
        return inputs

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        return _sigmoid(self.inputs(values) @ self.coefficients)

    def loss_terms(
        self, values: np.ndarray, labels: np.ndarray, with_hessian: bool
    ) -> np.ndarray:
        """Return the summed loss, gradient and optional Hessian upper triangle as one vector."""
        inputs = self.inputs(values)
        margins = inputs @ self.coefficients
        probs = _sigmoid(margins)
        loss = np.sum(np.logaddexp(0, margins) - labels * margins)
        gradient = inputs.T @ (probs - labels)
        if not with_hessian:
            return np.concatenate([[loss], gradient])
        inputs *= np.sqrt(probs * (1 - probs))[:, None]
        hessian = inputs.T @ inputs
        return np.concatenate(
            [[loss], gradient, hessian[np.triu_indices_from(hessian)]]
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
