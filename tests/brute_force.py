"""Brute-force Python reference implementations of the library's logic, used as test oracles."""

import calendar
import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from tests.made_up import LOGIN, LOGOUT, OPS, PLAYER_INDEXES, Tables

_OP_PATTERN = r"(?:PLAYER|LOGIN)\|\[([0-9]{7})"
_TRIM_CHARS = "".join(map(chr, range(33)))

SessionKey = tuple[str, str]


class Event(NamedTuple):
    line_id: int
    server: str
    player: str
    d: str
    op: str
    ms: int


def line_fields(line: str | None) -> tuple[str | None, str | None, str | None]:
    """Parse the op code, timestamp and player from a log line."""
    op_match = re.search(_OP_PATTERN, line or "")
    timestamp_match = re.match(r"2016-\d\d-\d\d \d\d:\d\d:\d\d", line or "", re.ASCII)
    record_match = re.search(_OP_PATTERN + "\\][^\n\r\x85\u2028\u2029]*", line or "")
    op, player = op_match and op_match[1], None
    if record_match and op in PLAYER_INDEXES:
        fields = record_match[0].rstrip("]").rpartition("]")[2].rstrip(",").split(",")
        if PLAYER_INDEXES[op] < len(fields):
            player = fields[PLAYER_INDEXES[op]].strip(_TRIM_CHARS)
    return op, timestamp_match and timestamp_match[0], player


def epoch_millis(timestamp: str) -> int:
    year, month, day, hour, minute, second = map(int, re.split("[- :]", timestamp))
    year_offset, month = divmod(month - 1, 12)
    return 1000 * calendar.timegm(
        (year + year_offset, month + 1, day, hour, minute, second)
    )


def events(log: Iterable[tuple]) -> list[Event]:
    parsed = ((line_id, server, *line_fields(line)) for line_id, server, _, line in log)
    return [
        Event(line_id, server, player, timestamp[:10], op, epoch_millis(timestamp))
        for line_id, server, op, timestamp, player in parsed
        if timestamp and player is not None
    ]


def sessions(log: Iterable[tuple]) -> dict[SessionKey, list[Event]]:
    grouped = defaultdict(list)
    for event in events(log):
        grouped[event.player, event.d].append(event)
    return grouped


def compute_session_totals(
    session: list[Event],
) -> tuple[int, int, int, float | None, str]:
    """Return a session's event, login and logout counts, hours online and status."""
    logins, logouts = ([e.ms for e in session if e.op == op] for op in (LOGIN, LOGOUT))
    if len(logins) != len(logouts):
        return len(session), len(logins), len(logouts), None, "unbalanced"
    hours = (sum(logouts) - sum(logins)) / 3_600_000
    return (
        len(session),
        len(logins),
        len(logouts),
        hours,
        "usable" if hours > 0 else "not_positive",
    )


def labelled_rates(tables: Tables) -> list[tuple[str, str, float, list[float]]]:
    """Return the player, date, label and hourly op rates of each usable session."""
    plugin_keys = {(player, d) for d, player, _ in tables["plugin_list"]}
    rows = []
    for key, session in sessions(tables["game_log"]).items():
        *_, hours, status = compute_session_totals(session)
        if status == "usable":
            counts = Counter(event.op for event in session)
            rows.append(
                (
                    *key,
                    float(key not in plugin_keys),
                    [counts[op] / hours for op in OPS],
                )
            )
    return rows


def normalize_vectors(vectors: Sequence[Sequence[float]]) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.asarray(vectors) / np.where(norms > 0, norms, 1)


def bucket(text: str, n_buckets: int) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % n_buckets


def auc(scores: Sequence[float], labels: Sequence[float]) -> float:
    """Compute pairwise ROC AUC with ordinary players as the positive class. Ties count as half."""
    scores = np.asarray(scores)
    is_positive = np.asarray(labels) == 1
    return float(
        (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2
    )


def recall_by_class(
    predictions: Sequence[float], labels: Sequence[float]
) -> list[float]:
    """Return the recall for plugin users and for ordinary players, in that order."""
    predictions, labels = np.asarray(predictions), np.asarray(labels)
    return [float((predictions[labels == label] == label).mean()) for label in (0, 1)]


def svm_objective(
    x: np.ndarray, labels: np.ndarray, weights: np.ndarray, reg_param: float
) -> float:
    hinge = np.maximum(1 - (2 * labels - 1) * (x @ weights), 0)
    return hinge.mean() + reg_param / 2 * weights @ weights


def fit_reference_svm(
    x: np.ndarray, labels: np.ndarray, reg_param: float, n_passes: int = 200
) -> np.ndarray:
    """Fit linear SVM weights by dual coordinate descent. Rows of ``x`` must be unit vectors."""
    signed_x = x * (2 * labels - 1)[:, None]
    upper_bound = 1 / (reg_param * len(x))
    duals = np.zeros(len(x))
    weights = np.zeros(x.shape[1])
    rng = np.random.default_rng(0)
    for _ in range(n_passes):
        for i in rng.permutation(len(x)):
            delta = (
                min(max(duals[i] + 1 - signed_x[i] @ weights, 0), upper_bound)
                - duals[i]
            )
            duals[i] += delta
            weights += delta * signed_x[i]
    return weights


def log_loss(x: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    return np.logaddexp(0, -(2 * labels - 1) * (x @ weights)).mean()


def fit_reference_logistic(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights by Newton's method with a step-halving line search."""
    weights = np.zeros(x.shape[1])
    for _ in range(100):
        p = (1 + np.tanh(x @ weights / 2)) / 2
        step = np.linalg.lstsq(
            (x.T * (p * (1 - p))) @ x, x.T @ (labels - p), rcond=None
        )[0]
        candidates = [weights + step / 2**n for n in range(12)]
        weights = min([weights, *candidates], key=lambda w: log_loss(x, labels, w))
    return weights


def bayes_joint_log_likelihood(
    x: np.ndarray, labels: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Return multinomial naive Bayes joint log-likelihoods for ``x_test``, one column per label."""
    columns = []
    for label in (0, 1):
        smoothed_counts = x[labels == label].sum(axis=0) + 1
        prior = ((labels == label).sum() + 1) / (len(labels) + 2)
        columns.append(
            np.log(prior) + x_test @ np.log(smoothed_counts / smoothed_counts.sum())
        )
    return np.column_stack(columns)
