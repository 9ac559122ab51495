"""Linear SVM solver with a provable bound on suboptimality.

The ``LinearSVC`` solver expects a smooth loss. On the hinge loss it needs hundreds of passes over
the data and can still stall far from the optimum. This solver instead takes Newton steps on a
smoothed hinge loss and gradually reduces the smoothing. Each step is one aggregation over the
examples. The duality gap is the stopping criterion, and is usually small enough within ten steps.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cheatsift.models.linear import (
    MAX_STEPS,
    Loss,
    TrialStats,
    Trial,
    initial_directions,
    evaluate_trials,
)
from cheatsift.models.training_data import Examples

logger = logging.getLogger(__name__)

SVM_PENALTY = 0.01

_STEP_LENGTHS = (1.0, 0.5, 0.2, 0.05)


@dataclass(frozen=True)
class SvmFit:
    """Fitted weights and their objective: mean hinge loss plus ``penalty / 2 * ||weights||^2``."""

    penalty: float
    weights: np.ndarray
    objective: float


def fit_svms(
    train: Examples, penalties: Sequence[float], tolerance: float = 0.002
) -> list[SvmFit]:
    """Fit one SVM per penalty, to within a relative ``tolerance`` of its minimum objective.

    All penalties share the same passes over the data.
    """
    solvers = [_SolverState(penalty, train.width, tolerance) for penalty in penalties]
    with train.cached() as train:
        for _ in range(MAX_STEPS):
            active_solvers = [solver for solver in solvers if not solver.converged]
            if not active_solvers:
                break
            trials = [trial for solver in active_solvers for trial in solver.trials()]
            trial_stats = iter(evaluate_trials(train, trials))
            for solver in active_solvers:
                solver.advance([next(trial_stats) for _ in solver.candidates])
        else:
            logger.warning(
                "The SVM fit stopped after %d steps without converging.", MAX_STEPS
            )
    return [solver.best for solver in solvers]


def _smoothed_hinge(smoothing: float) -> Loss:
    """Build a smoothed hinge loss. Its slope, from 0 to 1, is an example's dual variable."""

    def hinge_loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
        slack = 1 - margins
        smooth_abs = np.hypot(slack, smoothing)
        slope = (1 + slack / smooth_abs) / 2
        curvature = smoothing**2 / (2 * smooth_abs**3)
        return np.maximum(slack, 0), (slack + smooth_abs) / 2, slope, curvature

    return hinge_loss


class _SolverState:
    """Optimization state for one penalty."""

    def __init__(self, penalty: float, width: int, tolerance: float) -> None:
        self.penalty, self.tolerance = penalty, tolerance
        self.candidates = [np.zeros(width)]
        self.directions = initial_directions(width)
        self.smoothing = 1.0
        self.best = SvmFit(penalty, np.zeros(width), math.inf)
        self.lower_bound = 0.0

    @property
    def converged(self) -> bool:
        return self.best.objective <= (1 + self.tolerance) * self.lower_bound

    def trials(self) -> list[Trial]:
        """Return the trials to evaluate in the next pass."""
        loss_fn = _smoothed_hinge(self.smoothing)
        return [Trial(weights, loss_fn, self.directions) for weights in self.candidates]

    def advance(self, trial_stats: list[TrialStats]) -> None:
        """Update the best fit and the dual lower bound, then choose the next candidates."""
        for stats in trial_stats:
            objective = stats.loss + self._cost(stats.weights)
            if objective < self.best.objective:
                self.best = SvmFit(self.penalty, stats.weights, objective)
            dual_objective = stats.slope - self._cost(stats.pull / self.penalty)
            self.lower_bound = max(self.lower_bound, dual_objective)

        current = min(
            trial_stats, key=lambda stats: stats.smooth_loss + self._cost(stats.weights)
        )
        step, self.directions = current.step(self.penalty)
        predicted_decrease = (current.pull - self.penalty * current.weights) @ step / 2
        self.candidates = [current.weights + length * step for length in _STEP_LENGTHS]

        # Reduce the smoothing once it accounts for a significant part of the remaining duality gap.
        smoothing_gap = current.loss - (current.slope - current.pull @ current.weights)
        if smoothing_gap > max(
            predicted_decrease / 2, self.tolerance * self.best.objective / 2
        ):
            self.smoothing /= 3

    def _cost(self, weights: np.ndarray) -> float:
        return self.penalty / 2 * weights @ weights
