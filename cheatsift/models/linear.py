"""Margin computation and the quasi-Newton solver step shared by the linear models.

The full Hessian is never built. Each pass over the data computes the gradient, the Hessian diagonal
and Hessian-vector products for a fixed number of directions, so its output is linear in the number
of features. The solver takes a Newton step in the subspace those directions span and uses the
diagonal approximation outside it, as in the block BFGS update of Gower, Goldfarb and Richtárik
(ICML 2016). Between passes, the directions rotate to where that approximation is least accurate.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F

from cheatsift.conventions import SEED
from cheatsift.functions import vectors
from cheatsift.models.training_data import WEIGHT, Examples

MAX_STEPS = 100
N_DIRECTIONS = 64

# Logins equal logouts, so the Hessian is singular unless this fraction of its diagonal is added.
_DAMPING = 1e-9

# Maps signed margins to each example's loss, smoothed loss, negated slope and curvature.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def margin(weights: Sequence[float]) -> Column:
    """Return the dot product of ``weights`` and each row's ``features``."""
    return vectors.dot(F.col("features"), vectors.array_literal(weights, "double"))


def initial_directions(width: int) -> np.ndarray:
    """Return random directions for the first pass, when nothing is known about the Hessian."""
    return np.random.default_rng(SEED).standard_normal(
        (width, min(width, N_DIRECTIONS))
    )


class Trial(NamedTuple):
    """Candidate weights and a loss to evaluate. ``directions`` has one column per direction."""

    weights: np.ndarray
    loss: Loss
    directions: np.ndarray


@dataclass(frozen=True)
class TrialStats:
    """Loss and derivative statistics for one trial, averaged over the examples.

    ``pull`` is the negative gradient of the smoothed loss, ``diagonal`` is its Hessian diagonal,
    and ``products`` holds the Hessian-vector products for ``directions``.
    """

    weights: np.ndarray
    directions: np.ndarray
    loss: float
    smooth_loss: float
    slope: float
    pull: np.ndarray
    diagonal: np.ndarray
    products: np.ndarray

    def step(self, penalty: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight update under an L2 ``penalty`` and the directions for the next pass.

        Slots that no example uses stay at 0. The rest are scaled to a unit Hessian diagonal.
        """
        step = np.zeros_like(self.weights)
        next_directions = np.zeros_like(self.directions)
        active = self.diagonal > np.finfo(float).eps ** 2
        scale = np.sqrt(self.diagonal[active] + penalty)[:, None]
        neg_gradient = (self.pull - penalty * self.weights)[active, None] / scale

        basis, singular_values, vh = np.linalg.svd(
            self.directions[active] * scale, full_matrices=False
        )
        rank_mask = singular_values > 1e-6 * singular_values.max(initial=0)
        products = (self.products + penalty * self.directions)[active] / scale
        basis = basis[:, rank_mask]
        products = products @ vh[rank_mask].T / singular_values[rank_mask]
        products += _DAMPING * basis

        hessian = basis.T @ products
        subspace_step = np.linalg.solve(hessian, basis.T @ neg_gradient)
        residual = neg_gradient - products @ subspace_step
        scaled_step = residual + basis @ (
            subspace_step - np.linalg.solve(hessian, products.T @ residual)
        )

        candidate_directions = np.hstack(
            [scaled_step, products, self.directions[active] * scale]
        )
        next_basis = np.linalg.qr(candidate_directions[:, : self.directions.shape[1]])[
            0
        ]
        step[active] = (scaled_step / scale)[:, 0]
        next_directions[active, : next_basis.shape[1]] = next_basis / scale
        return step, next_directions


def evaluate_trials(train: Examples, trials: Sequence[Trial]) -> list[TrialStats]:
    """Evaluate several trials in one pass, weighting rows by the ``weight`` column if present."""
    width = train.width
    n_columns = 2 + trials[0].directions.shape[1]
    trial_tuples = [tuple(trial) for trial in trials]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scalars = np.zeros((len(trial_tuples), 3))
        slot_sums = np.zeros((len(trial_tuples), width, n_columns))
        for batch in batches:
            labels, sample_weights = (column.to_numpy() for column in batch.columns[:2])
            features = batch["features"].flatten().to_numpy().reshape(-1, width)
            # Skip all-zero slots, as stored vectors are mostly padding.
            active = np.flatnonzero(features.any(axis=0))
            signed_features = features[:, active] * (2 * labels - 1)[:, None]
            squared_features = signed_features * signed_features
            for trial_index, (weights, loss_fn, directions) in enumerate(trial_tuples):
                terms = (
                    np.stack(loss_fn(signed_features @ weights[active]))
                    * sample_weights
                )
                slope, curvature = terms[2:]
                scalars[trial_index] += terms[:3].sum(axis=1)
                slot_sums[trial_index, active, 0] += slope @ signed_features
                slot_sums[trial_index, active, 1] += curvature @ squared_features
                factors = [
                    signed_features.T * curvature,
                    signed_features,
                    directions[active],
                ]
                slot_sums[trial_index, active, 2:] += np.linalg.multi_dot(factors)
        # Emit chunks so that the partial sums of thousands of tasks are spread over many reducers.
        sums = np.concatenate([scalars.ravel(), slot_sums.ravel()])
        chunks = np.array_split(sums, n_columns)
        yield pa.record_batch({"piece": np.arange(n_columns), "sums": chunks})

    sample_weight = F.col(WEIGHT) if WEIGHT in train.rows.columns else F.lit(1.0)
    totals = dict(
        train.packed()
        .select("label", sample_weight.alias(WEIGHT), "features")
        .mapInArrow(compute_partial_sums, "piece bigint, sums array<double>")
        .groupBy("piece")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    )
    means = (
        np.concatenate([totals[chunk_id].toArray() for chunk_id in range(n_columns)])
        / train.size
    )
    scalars, slot_means = np.split(means, [3 * len(trials)])
    trial_results = zip(
        trials, scalars.reshape(-1, 3), slot_means.reshape(-1, width, n_columns)
    )
    return [
        TrialStats(
            trial.weights,
            trial.directions,
            *trial_scalars,
            columns[:, 0],
            columns[:, 1],
            columns[:, 2:]
        )
        for trial, trial_scalars, columns in trial_results
    ]
