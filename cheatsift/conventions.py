"""Constants and log format settings shared across the library."""

import re
from dataclasses import dataclass

# Class labels. The ordinary player is the positive class, so a low score is suspicious.
PLUGIN_LABEL = 0.0
ORDINARY_LABEL = 1.0
LABELS = (PLUGIN_LABEL, ORDINARY_LABEL)

# Random seed for the train/test split and all randomised model fitting.
SEED = 22

# A session consists of all events for one player on one date.
SESSION_KEY = ["player", "d"]

# Event direction: the sign applied to the event's timestamp when summing session duration.
LOGIN, ACTION, LOGOUT = -1, 0, 1


@dataclass(frozen=True)
class LogFormat:
    """Log parsing settings: the year to read and the login and logout op codes."""

    year: int = 2016
    login_op: str = "5300030"
    logout_op: str = "5300035"

    def __post_init__(self) -> None:
        ops = {self.login_op, self.logout_op}
        if len(ops) != 2 or not all(re.fullmatch("[0-9]{7}", op) for op in ops):
            raise ValueError(
                f"Login and logout need two different seven-digit ops, not {ops}"
            )
        if self.year not in range(1000, 10_000):
            raise ValueError(f"The year needs four digits, not {self.year!r}")


DEFAULT_LOG_FORMAT = LogFormat()
