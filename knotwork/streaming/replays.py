"""Deduplicate a stream with bounded state when duplicates can arrive arbitrarily late.

A watermark alone would drop late rows, and state without a watermark grows without bound. Only
recent rows therefore go through the state store. All other rows bypass it, and the sink
deduplicates them against the stored data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_DEDUP_WINDOW = timedelta(days=2)
# Retain state this long past the deduplication window, in case the clock is behind after a restart.
_CLOCK_SKEW_TOLERANCE = timedelta(hours=1)


def deduplicate_recent_events(
    df: DataFrame,
    key_cols: Sequence[str],
    event_time: Column,
    dedup_window: timedelta,
    clock: Column | None,
) -> DataFrame:
    """Add ``recent`` and ``postdated`` flags, and deduplicate the recent rows on ``key_cols``.

    A row is recent if its ``event_time`` falls within ``dedup_window`` before ``clock`` (default:
    the batch timestamp). It is postdated if its event time is after ``clock``. Both flags are false
    if the event time is null. An emitted recent row is a first occurrence, unless it previously
    arrived as a postdated row.
    """
    now = F.current_timestamp() if clock is None else clock
    time_col = F.col("taken")
    conditions = {
        "recent": time_col.between(now - F.lit(dedup_window), now),
        "postdated": time_col > now,
    }
    flags = {name: condition.eqNullSafe(True) for name, condition in conditions.items()}
    flagged_df = df.withColumn("taken", event_time).withColumns(flags)
    watermark_delay = (
        f"{int((dedup_window + _CLOCK_SKEW_TOLERANCE).total_seconds())} seconds"
    )
    deduped_df = (
        flagged_df.filter("recent")
        .withWatermark("taken", watermark_delay)
        .dropDuplicates([*key_cols, "taken"])
    )
    return deduped_df.drop("taken").union(flagged_df.filter("NOT recent").drop("taken"))
