"""Defaults of the queries when called with only a session and a tables folder."""

# Scoring date of a run over the landed fetch window (fetches fall in
# 2022-11-01 .. 2022-11-17).
RUN_DATE = "2022-11-15"

# Scoring date of the run after it, which read only new and changed datasets again.
REFRESH_DATE = "2022-11-17"

# Reporting snapshot inspected by the history checks.
SNAPSHOT = "2022-07-18"

# Reporting snapshot rules of the history: (first day, last day, label), applied
# once to the original run date; a date matching no rule keeps its value.
SNAPSHOT_RULES = (
    ("2022-07-18", "2022-08-27", "2022-07-18"),
    ("2022-06-01", "2022-07-17", "2022-07-15"),
    ("2022-08-29", None, "2022-08-27"),
)
