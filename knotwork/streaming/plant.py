"""Incrementally update the stored plant graph from streams of sensor readings and feed writes.

A dataset supports one writer at a time. To update one graph from both streams, run them
sequentially. To run them concurrently, give each a different ``name``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from knotwork.functions.times import parse_iso_instant
from knotwork.plans.plant import loading
from knotwork.plans.plant.loading import GRAPH, PlantGraphStore
from knotwork.plans.plant.model import (
    IS_COMPLETE_READING,
    READING_COLUMNS,
    get_machine_numbers,
)
from knotwork.sources.store import ChangeSet
from knotwork.streaming.batches import Sink
from knotwork.streaming.replays import DEFAULT_DEDUP_WINDOW, deduplicate_recent_events


def start_readings(
    logs: DataFrame,
    sink: Sink,
    name: str = GRAPH,
    *,
    remember: timedelta = DEFAULT_DEDUP_WINDOW,
    clock: Column | None = None,
) -> StreamingQuery:
    """Merge readings into the graph, skipping duplicates and quarantining incomplete rows.

    The state store only deduplicates readings with an event time in the ``remember`` window before
    ``clock`` (default: the batch timestamp). All other readings bypass it and are checked against
    the stored edges, so late data is never dropped. ``remember`` may be decreased on a later run,
    but not increased.
    """

    def build_changes(batch_df: DataFrame) -> ChangeSet:
        incomplete_df = loading.find_rejected_readings(batch_df.select(logs.columns))
        rejected = ChangeSet(append={loading.REJECTED_READINGS_TABLE: incomplete_df})
        return (
            PlantGraphStore(sink.store, name).merge_streamed_readings(batch_df)
            | rejected
        )

    event_time = F.when(F.expr(IS_COMPLETE_READING), parse_iso_instant("ts"))
    readings = deduplicate_recent_events(
        logs, READING_COLUMNS, event_time, remember, clock
    )
    return sink.maintain(name, readings, build_changes, stream=f"{name}_readings")


def start_feeds(
    feeds: DataFrame, machines: DataFrame, sink: Sink, name: str = GRAPH
) -> StreamingQuery:
    """Upsert feed writes between known machines. A late write never overwrites a newer one."""
    known_machines = get_machine_numbers(machines)

    def build_changes(batch_df: DataFrame) -> ChangeSet:
        rejected = ChangeSet(
            append={
                loading.REJECTED_FEEDS_TABLE: loading.find_rejected_feeds(
                    batch_df, known_machines
                )
            }
        )
        return (
            PlantGraphStore(sink.store, name).upsert_feeds(batch_df, known_machines)
            | rejected
        )

    return sink.maintain(name, feeds, build_changes, stream=f"{name}_feeds")
