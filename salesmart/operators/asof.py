"""As-of joins against versioned dimensions.

A versioned dimension holds one row per version of a key with a validity
interval ``[valid_from, valid_to)`` (``valid_to`` NULL for the current one),
as produced by :func:`salesmart.operators.history.change_history`.  Each
event takes the version of its key that was valid at the event's time.

The join is an equi-join on the key with a range condition; a key has few
versions, so the range condition only filters a handful of candidates per
event, and the planner is free to broadcast the dimension when it is
measured small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_of_join(events: DataFrame, versions: DataFrame, key: str, event_time: str, prefix: str = "v_") -> DataFrame:
    """Left join every event to the version of its key valid at ``event_time``.

    Version columns other than the key come back with ``prefix``; events
    without a valid version keep NULLs.
    """
    renamed = versions.select(
        F.col(key).alias(f"{prefix}{key}"),
        *[F.col(c).alias(f"{prefix}{c}") for c in versions.columns if c != key],
    )
    t = F.col(event_time)
    cond = (
        (F.col(key) == F.col(f"{prefix}{key}"))
        & (t >= F.col(f"{prefix}valid_from"))
        & (F.col(f"{prefix}valid_to").isNull() | (t < F.col(f"{prefix}valid_to")))
    )
    return events.join(renamed, cond, "left").drop(f"{prefix}{key}")
