"""Compute routes for a stream of trip requests, avoiding closed stations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from knotwork.algorithms.paths import Router
from knotwork.operators.frames import union_all
from knotwork.operators.projection import exclude_nodes
from knotwork.plans.transit.network import (
    build_network,
    build_station_crosswalk,
    get_station_ids,
)
from knotwork.plans.transit.routing import (
    HAS_UNKNOWN_STATION,
    resolve_trips,
    route_with_closures,
)
from knotwork.runtime import materialize, run_concurrently
from knotwork.sources.layout import Layout
from knotwork.sources.store import ROWS_TABLE, ChangeSet, Store
from knotwork.streaming.batches import Sink
from knotwork.streaming.replays import DEFAULT_DEDUP_WINDOW, deduplicate_recent_events

ANSWERS_DATASET = "trip_answers"

# Keys of all processed requests, and of the subset whose event time was in the future on arrival.
_ANSWERED_TABLE = "answered"
_POSTDATED_TABLE = "postdated"
_REQUEST_KEY = ["request_id", "requested_at"]
_MONTHLY_LAYOUT = Layout(_REQUEST_KEY, partition="left(string(requested_at), 7)")

_OUTCOME_EXPR = f"""
    CASE WHEN {HAS_UNKNOWN_STATION} THEN 'unknown_station'
         WHEN end_closed THEN 'end_closed'
         WHEN path IS NULL THEN 'no_route'
         ELSE 'routed' END AS outcome"""


def start_trip_routes(
    requests: DataFrame,
    stations: DataFrame,
    links: DataFrame,
    closures: DataFrame,
    sink: Sink,
    *,
    remember: timedelta = DEFAULT_DEDUP_WINDOW,
    clock: Column | None = None,
) -> StreamingQuery:
    """Append ``request_id, outcome, station_ids`` to ``trip_answers`` for each new request.

    A replayed request has the same id and timestamp as the original. Spark's deduplication state
    holds only requests made within the ``remember`` window before ``clock``; older ones are looked
    up in their monthly partition. ``remember`` may be decreased later, but not increased. The
    network is built once at startup, so restart the stream to pick up changes to the closures.
    """
    closed_ids = get_station_ids(closures)
    router, crosswalk = run_concurrently(
        sink.store.spark,
        lambda: Router(exclude_nodes(build_network(stations, links), closed_ids).edges),
        lambda: materialize(build_station_crosswalk(stations)),
    )

    def compute_changes(batch: DataFrame) -> ChangeSet:
        new_requests = materialize(_filter_new_requests(sink.store, batch))
        trips = materialize(
            resolve_trips(new_requests.select(requests.columns), crosswalk)
        )
        routes = route_with_closures(router, trips, closed_ids)
        tables = {
            ROWS_TABLE: routes.selectExpr(
                "request_id", _OUTCOME_EXPR, "path AS station_ids"
            ),
            _ANSWERED_TABLE: new_requests.select(_REQUEST_KEY),
            _POSTDATED_TABLE: new_requests.filter("postdated").select(_REQUEST_KEY),
        }
        return ChangeSet(
            append=tables,
            layouts=dict.fromkeys([_ANSWERED_TABLE, _POSTDATED_TABLE], _MONTHLY_LAYOUT),
        )

    event_time = F.expr("try_to_timestamp(string(requested_at) || 'Z')")
    deduplicated = deduplicate_recent_events(
        requests, ["request_id"], event_time, remember, clock
    )
    return sink.maintain(ANSWERS_DATASET, deduplicated, compute_changes)


def _filter_new_requests(store: Store, batch: DataFrame) -> DataFrame:
    """Deduplicate the batch by request id and drop requests processed in earlier batches."""
    requests_by_table = {
        _ANSWERED_TABLE: batch.filter("NOT recent"),
        _POSTDATED_TABLE: batch.filter("recent"),
    }
    processed_keys = union_all(
        store.find(
            ANSWERS_DATASET,
            table,
            rows.select(_REQUEST_KEY),
            like=rows.select(_REQUEST_KEY),
        )
        for table, rows in requests_by_table.items()
    )
    return batch.dropDuplicates(["request_id"]).join(
        processed_keys, "request_id", "left_anti"
    )
