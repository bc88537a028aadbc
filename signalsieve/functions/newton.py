"""Newton's method for regularized logistic regression.

The loss, gradient and Hessian are sums over rows, so tasks compute partial sums that Spark
aggregates. A fit converges in a few passes over the data, and many fits can share each pass.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from signalsieve.functions.arrays import register_pickle_by_value

TOLERANCE = 1e-9
MAX_PASSES = 100

register_pickle_by_value(__name__)


class NotConvergedError(RuntimeError):
    """Raised when a fit does not converge within MAX_PASSES iterations."""


@dataclass(frozen=True)
class Problem:
    """Log loss summed over ``rows`` rows, plus a quadratic penalty centered on ``anchor``.

    The weight vector holds the intercept followed by the standardized feature coefficients.
    Features with a scale of 0 are ignored.
    """

    centers: np.ndarray
    scales: np.ndarray
    rows: int
    anchor: np.ndarray
    stiffness: np.ndarray

    @classmethod
    def ridge(cls, centers, scales, rows: int, penalty: float) -> "Problem":
        """Build an L2 problem: mean log loss + ``penalty`` / 2 * ||w||^2, intercept unpenalized."""
        diagonal = np.array([0.0] + [rows * penalty] * len(centers))
        return cls(
            np.asarray(centers),
            np.asarray(scales),
            rows,
            0 * diagonal,
            np.diag(diagonal),
        )

    def for_part(self, rows: int) -> "Problem":
        """Return the problem for a subset of the rows, with the penalty scaled proportionally."""
        return replace(self, rows=rows, stiffness=self.stiffness * rows / self.rows)

    def design(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept column followed by the standardized features."""
        design = np.ones((len(features), len(self.anchor)), order="F")
        design[:, 1:] = (features - self.centers) / np.where(
            self.scales > 0, self.scales, np.inf
        )
        return design


@dataclass(frozen=True)
class NewtonState:
    """Solver state: the next candidate weights (final once ``done``) and the best iterate so far."""

    weights: np.ndarray
    best: np.ndarray | None = None
    objective: float = math.inf
    curvature: np.ndarray | None = None
    done: bool = False


def compute_loss_terms(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the summed loss, gradient and flattened Hessian, concatenated into one array."""
    margins = design @ weights
    softplus = np.logaddexp(0, margins)
    probabilities = np.exp(margins - softplus)
    weighted_design = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
    return np.concatenate(
        [
            [np.sum(softplus - labels * margins)],
            (probabilities - labels) @ design,
            (weighted_design.T @ weighted_design).ravel(),
        ]
    )


def newton_step(
    problem: Problem,
    state: NewtonState,
    terms: np.ndarray,
    tolerance: float = TOLERANCE,
) -> NewtonState:
    """Take a Newton step from ``state.weights``, or halve the last step if the objective increased.

    The solver converges when the predicted decrease is at most ``tolerance`` per row.
    """
    n_weights = len(state.weights)
    offset = state.weights - problem.anchor
    objective = terms[0] + offset @ problem.stiffness @ offset / 2
    if objective > state.objective:
        return replace(state, weights=(state.weights + state.best) / 2)

    gradient = terms[1 : n_weights + 1] + problem.stiffness @ offset
    hessian = terms[n_weights + 1 :].reshape(n_weights, n_weights) + problem.stiffness
    step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
    predicted_decrease = gradient @ step / 2
    converged = bool(predicted_decrease <= tolerance * problem.rows)
    new_objective = objective - predicted_decrease if converged else objective
    return NewtonState(
        state.weights - step, state.weights, float(new_objective), hessian, converged
    )


def solve(
    problem: Problem,
    design: np.ndarray,
    labels: np.ndarray,
    tolerance: float = TOLERANCE,
) -> NewtonState:
    """Run Newton's method to convergence on in-memory data within a single task."""
    state = NewtonState(problem.anchor)
    for _ in range(MAX_PASSES):
        state = newton_step(
            problem, state, compute_loss_terms(design, labels, state.weights), tolerance
        )
        if state.done:
            return state
    raise NotConvergedError(f"No optimum found for {problem.rows} rows")
