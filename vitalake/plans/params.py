"""Run parameters shared by every job of one run."""

from __future__ import annotations

import datetime as dt

# The date ages and coverage status are computed for, unless a run names another.
DEFAULT_AS_OF = dt.date(2025, 10, 1)


def resolve_run_ts(run_ts: dt.datetime | None, as_of: dt.date = DEFAULT_AS_OF) -> dt.datetime:
    """The run's logical timestamp: given explicitly, else midnight UTC of ``as_of``.

    A logical (not wall-clock) default keeps reruns over the same inputs identical.
    """
    if run_ts is not None:
        return run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.combine(as_of, dt.time(0, 0), tzinfo=dt.timezone.utc)
