"""Logistic regression without intercept or penalty, run to convergence.

``LogisticRegression`` gives a feature without spread the weight 0, which is far from the optimum if
there is no intercept to stand in for it. These steps have no such gap, and need fewer passes.
"""

import logging
from dataclasses import dataclass

import numpy as np

from cheatsift.models.linear import (
    MAX_STEPS,
    Trial,
    initial_directions,
    evaluate_trials,
)
from cheatsift.models.training_data import Examples

logger = logging.getLogger(__name__)

# An op that only one label performs has no finite best weight. The long step gets near it sooner.
_STEP_LENGTHS = (2.0, 1.0, 0.3, 0.03)


@dataclass(frozen=True)
class LogisticFit:
    """Weights without intercept or penalty, and their mean loss."""

    weights: np.ndarray
    log_loss: float


def fit_logistic(train: Examples, tolerance: float = 1e-6) -> LogisticFit:
    """Take steps until the next one promises to lower the mean loss by less than ``tolerance``."""

    def log_loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
        loss = np.logaddexp(0, -margins)
        slope = -np.expm1(-loss)
        return loss, loss, slope, slope * (1 - slope)

    with train.cached() as train:
        start = Trial(np.zeros(train.width), log_loss, initial_directions(train.width))
        [best] = evaluate_trials(train, [start])
        step, directions = best.step()
        for _ in range(MAX_STEPS - 1):
            if best.pull @ step / 2 < tolerance:
                break
            trials = [
                Trial(best.weights + n * step, log_loss, directions)
                for n in _STEP_LENGTHS
            ]
            reached = min(evaluate_trials(train, trials), key=lambda probe: probe.loss)
            if reached.loss < best.loss:
                best, (step, directions) = reached, reached.step()
            else:
                step = step * min(_STEP_LENGTHS) / max(_STEP_LENGTHS) / 2
        else:
            logger.warning(
                "The logistic fit stopped after %d steps without converging.", MAX_STEPS
            )
    return LogisticFit(best.weights, best.loss)
