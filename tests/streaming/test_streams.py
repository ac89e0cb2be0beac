"""Tests that streaming results match batch results, regardless of arrival order or restarts."""

from __future__ import annotations

import math
import random
from collections import Counter
from contextlib import ExitStack
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from knotwork.__main__ import main
from knotwork.plans.patients import sql as patients_sql
from knotwork.plans.patients.cohort import KIDNEY_REASONS
from knotwork.plans.payments import sql as payments_sql
from knotwork.plans.payments.model import read_nodes
from knotwork.plans.plant import loading
from knotwork.plans.plant import sql as plant_sql
from knotwork.plans.transit import sql as transit_sql
from knotwork.runtime import TASK_EDGES, materialize
from knotwork.sources.schemas import SCHEMAS
from knotwork.sources.store import Store
from knotwork.sources.tables import read_table, read_tables
from knotwork.streaming import jobs, patients, payments, plant, rings, transit
from knotwork.streaming.batches import Sink, read_stream
from tests.awkward import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    frame,
    get_physical_plan,
    rows,
    count_scanned_rows,
    settings,
    fetch_sql_rows,
    write_tables,
)

NODES_SCHEMA = "id BIGINT, labels ARRAY<STRING>, fraud_money_transfer INT"


class LandingZone:
    """A landing directory for one table, with a stream that reads one file per micro-batch."""

    def __init__(self, spark, parent_dir: Path, table: str) -> None:
        self._folder = parent_dir / "landing"
        self._table = table
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_stream(spark, str(self._folder), table, files_per_batch=1)

    def deliver(self, records: list[tuple]) -> None:
        pq.write_table(
            create_arrow_table(records, SCHEMAS[self._table]), self._folder / "_draft"
        )
        (self._folder / "_draft").rename(
            self._folder / f"{next(self._numbers)}.parquet"
        )


class FailAfterCommitStore(Store):
    """A store that raises right after a commit, leaving the batch stored but not checkpointed."""

    def commit(self, *args, **options):
        super().commit(*args, **options)
        raise InterruptedError("stopped")


@pytest.fixture
def replay(spark, tmp_path, store):
    """Stream an edge-case table in three random batches, with a failure and a compaction."""

    def run(table: str, start_query) -> None:
        landing = LandingZone(spark, tmp_path, table)
        records = generate_edge_case_tables()[table]
        random.Random(1).shuffle(records)
        landing.deliver(records[0::3])
        start_query(landing.stream, Sink(store)).awaitTermination()
        landing.deliver(records[1::3])
        with pytest.raises(StreamingQueryException, match="stopped"):
            start_query(
                landing.stream, Sink(FailAfterCommitStore(spark, store.root))
            ).awaitTermination()
        landing.deliver(records[2::3])
        start_query(landing.stream, Sink(store, max_folders=1)).awaitTermination()

    return run


def test_daily_totals(replay, store, awkward_dir):
    replay("pay_edges", payments.start_daily_totals)
    expected_sql = """
        SELECT rel_type, created_at::DATE, count(*),
               round(sum(if(isfinite(total_amount), total_amount, 0)), 2)
        FROM pay_edges GROUP BY ALL"""
    assert_rows_equal(
        rows(store.read(payments.DAILY_TOTALS_DATASET)),
        fetch_sql_rows(expected_sql, awkward_dir),
    )


def test_card_links(spark, replay, store, awkward_dir):
    nodes = read_nodes(spark, awkward_dir)
    replay("pay_edges", lambda edges, sink: rings.start_card_links(edges, nodes, sink))
    expected_sql = (
        f"SELECT src_id, dst_id FROM ({payments_sql.FRAUD_SHARED_CARD_LINKS})"
    )
    assert_matches_sql(store.read(rings.CARD_LINKS_DATASET), expected_sql, awkward_dir)


def test_fraud_groups(spark, replay, store, awkward_dir):
    nodes = read_nodes(spark, awkward_dir)
    replay(
        "pay_edges", lambda edges, sink: rings.start_fraud_groups(edges, nodes, sink)
    )
    groups = store.read(rings.FRAUD_GROUPS_DATASET).select(
        "id", "flagged", "wcc_id", "fraud_risk"
    )
    assert_rows_equal(
        rows(groups), fetch_sql_rows(payments_sql.FRAUD_RING_JOB, awkward_dir)
    )


def test_incremental_update_for_late_edges_matches_batch(
    spark, tmp_path, store, data_dir
):
    landing = LandingZone(spark, tmp_path, "pay_edges")
    edges = fetch_sql_rows("FROM pay_edges", data_dir)
    random.Random(2).shuffle(edges)
    for records in (edges[600:], edges[:600]):
        landing.deliver(records)
        for job in (jobs.CARD_LINKS, jobs.FRAUD_GROUPS):
            job.start(landing.stream, Sink(store), data_dir).awaitTermination()
    expected_sql = (
        f"SELECT src_id, dst_id FROM ({payments_sql.FRAUD_SHARED_CARD_LINKS})"
    )
    assert_matches_sql(store.read(rings.CARD_LINKS_DATASET), expected_sql, data_dir)
    groups = store.read(rings.FRAUD_GROUPS_DATASET).select(
        "id", "flagged", "wcc_id", "fraud_risk"
    )
    assert_rows_equal(
        rows(groups), fetch_sql_rows(payments_sql.FRAUD_RING_JOB, data_dir)
    )


def test_fraud_groups_update_for_new_hubs_users_and_flags(spark, tmp_path, store):
    users = [(1, ["User"], 1), (2, ["User"], 0), (3, ["User"], 0), (4, ["User"], 0)]
    landing = LandingZone(spark, tmp_path, "pay_edges")

    def ingest_and_read_groups(edges: list[tuple]) -> list[tuple]:
        landing.deliver([(0, *edge) for edge in edges])
        nodes = frame(spark, users, NODES_SCHEMA)
        rings.start_fraud_groups(landing.stream, nodes, Sink(store)).awaitTermination()
        return rows(
            store.read(rings.FRAUD_GROUPS_DATASET).select("id", "wcc_id", "fraud_risk")
        )

    shared_links = [(100, "USED"), (101, "HAS_IP"), (102, "HAS_IP")]
    other_edges = [(3, 4, "P2P"), (3, 200, "HAS_CC"), (4, 200, "HAS_CC")]
    merged_groups = ingest_and_read_groups(
        [(user, *link) for user in (1, 2) for link in shared_links] + other_edges
    )
    assert merged_groups == [(1, 1, 1), (2, 1, 1), (3, 3, None), (4, 3, None)]
    users[3:] = [(4, ["User"], 1), (5, ["User"], None)]
    split_groups = ingest_and_read_groups(
        [(other_id, 100, "USED") for other_id in range(50, 59)]
    )
    assert split_groups == [(1, 1, 1), (2, 2, None), (3, 3, 1), (4, 3, 1), (5, 5, None)]


def test_bulk_loads_merge_and_split_groups_without_looking_up_edges(
    spark, tmp_path, store, monkeypatch
):
    landing = LandingZone(spark, tmp_path, "pay_edges")
    queried_tables = set()
    original_find = Store.find
    monkeypatch.setattr(
        Store,
        "find",
        lambda *args, like: queried_tables.add(args[2])
        or original_find(*args, like=like),
    )
    nodes = frame(
        spark, [(1, ["User"], 1), *((n, ["User"], 0) for n in (2, 3, 4))], NODES_SCHEMA
    )

    def ingest_and_read_groups(edges: list[tuple]) -> list[tuple]:
        landing.deliver([(0, *edge) for edge in edges])
        with settings(spark, {TASK_EDGES: 50}):
            rings.start_fraud_groups(
                landing.stream, nodes, Sink(store)
            ).awaitTermination()
        return rows(
            store.read(rings.FRAUD_GROUPS_DATASET).select("id", "wcc_id", "fraud_risk")
        )

    shared_links = [(100, "USED"), (101, "HAS_IP"), (102, "HAS_IP")]
    first_batch = [
        (3, 4, "P2P"),
        (3, 200, "HAS_CC"),
        *((n, *link) for n in (1, 2) for link in shared_links),
    ]
    assert ingest_and_read_groups(first_batch) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, None),
        (4, 4, None),
    ]
    second_batch = [
        (4, 200, "HAS_CC"),
        *((other_id, 100, "USED") for other_id in range(50, 59)),
    ]
    assert ingest_and_read_groups(second_batch) == [
        (1, 1, 1),
        (2, 2, None),
        (3, 3, None),
        (4, 3, None),
    ]
    assert "history" not in queried_tables


def test_alerts_are_emitted_exactly_once_across_restarts(spark, tmp_path, store):
    landing = LandingZone(spark, tmp_path, "pay_edges")
    at_risk_users = frame(spark, [(1,)], "id BIGINT")
    first_batch = [(1, 1, 2, "P2P"), (2, 1, 2, "USED")]
    last_batch = [(3, 2, 1, "P2P"), (4, 1, 1, "P2P")]
    for records in (first_batch, [(5, 2, 3, "P2P")], last_batch):
        landing.deliver(records)
        payments.start_risk_alerts(
            landing.stream, at_risk_users, Sink(store)
        ).awaitTermination()
    alerts = payments.read_alerts(store).select("edge_id", "risk_side")
    assert rows(alerts) == [(1, "sender"), (3, "receiver"), (4, "both")]


def test_readings(replay, store, awkward_dir):
    replay("sensor_logs", plant.start_readings)
    expected_sql = f"{plant_sql.WITH_PLANT} SELECT * FROM readings"
    assert_matches_sql(
        loading.PlantGraphStore(store).readings(), expected_sql, awkward_dir
    )
    rejected = store.read(loading.GRAPH, loading.REJECTED_READINGS_TABLE).drop("reason")
    incomplete = [
        row for row in generate_edge_case_tables()["sensor_logs"] if None in row
    ]
    assert_rows_equal(rows(rejected), incomplete)


def test_readings_are_stored_exactly_once_after_state_eviction(spark, tmp_path, store):
    def make_readings(day: int, sensor_ids: range = range(10)) -> list[tuple]:
        return [(n, 1, "noise", 1.0, f"2024-03-{day}T08:00:00Z") for n in sensor_ids]

    landing = LandingZone(spark, tmp_path, "sensor_logs")
    expected = set()
    postdated = make_readings(20, range(1))
    undated = [(1, 1, "noise", 1.0, "n/a")]
    late = make_readings(11)
    for today, extra_readings in (
        (10, postdated + undated),
        (20, make_readings(10) + undated + late),
    ):
        landing.deliver(2 * make_readings(today) + extra_readings)
        expected |= {*make_readings(today), *extra_readings}
        clock = F.expr(f"TIMESTAMP '2024-03-{today} 12:00:00Z'")
        query = plant.start_readings(landing.stream, Sink(store), clock=clock)
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 10
        assert_rows_equal(rows(loading.PlantGraphStore(store).readings()), expected)


def test_readings_merge_avoids_extra_materialization_and_join(spark, store, snapshots):
    first_batch = [
        (1, 1, "noise", math.nan, "2024-03-10T08:00:00Z"),
        (1, 1, "noise", 0.0, ""),
    ]
    second_batch = [(1, 1, "noise", 2.0, ""), (2, 3, "", 0.0, "n/a")]
    plant_store = loading.PlantGraphStore(store)
    incomplete = [(None, 7, "noise", 1.0, ""), (7, 7)]
    for records in (2 * first_batch, [], first_batch + 2 * second_batch + incomplete):
        logs = frame(spark, records, SCHEMAS["sensor_logs"])
        batch_df = materialize(
            logs.selectExpr("*", "false AS recent", "false AS postdated")
        )
        snapshots.clear()
        changes = plant_store.merge_streamed_readings(batch_df)
        plan = get_physical_plan(changes.append[loading.STREAMED_EDGES])
        assert [columns for columns, _ in snapshots] == [["label", "number"]]
        plant_store.commit(changes)
    assert "LeftSemi" in plan and "LeftAnti" not in plan
    assert_rows_equal(rows(plant_store.readings()), first_batch + second_batch)
    endpoints = [("Machine", 1), ("Machine", 3), ("Sensor", 1), ("Sensor", 2)]
    assert (
        rows(store.load_graph(loading.GRAPH).nodes.select("label", "number"))
        == endpoints
    )


def test_feeds(spark, replay, store, awkward_dir):
    machines = read_table(spark, awkward_dir, "machines")
    replay(
        "machine_feeds", lambda feeds, sink: plant.start_feeds(feeds, machines, sink)
    )
    stored_feeds = loading.PlantGraphStore(store).feeds()
    assert_matches_sql(stored_feeds, plant_sql.PLANT_UPSERT_FEEDS, awkward_dir)


def test_cohort(replay, store, awkward_dir):
    replay("patient_procedures", patients.start_cohort)
    history = fetch_sql_rows(patients_sql.PATIENT_COHORT, awkward_dir)
    expected = []
    for patient, row_count in Counter(row[1] for row in history).items():
        patient_rows = [row for row in history if row[1] == patient]
        first_match = min(row[0] for row in patient_rows if row[3] in KIDNEY_REASONS)
        expected.append(
            (
                patient,
                first_match,
                row_count,
                sorted({row[2] for row in patient_rows} - {None}),
            )
        )
    assert_rows_equal(rows(store.read(patients.COHORT_DATASET)), expected)


def test_trip_routes(spark, replay, store, awkward_dir):
    static_tables = read_tables(
        spark, awkward_dir, "stations", "station_links", "station_closures"
    )
    replay(
        "trip_requests",
        lambda trips, sink: transit.start_trip_routes(trips, *static_tables, sink),
    )
    expected_sql = f"""{transit_sql.WITH_NETWORK}
        SELECT request_id,
               CASE WHEN source IS NULL OR target IS NULL THEN 'unknown_station'
                    WHEN end_closed THEN 'end_closed'
                    ELSE if(route_after IS NULL, 'no_route', 'routed') END,
               route_after
        FROM routed"""
    assert_rows_equal(
        rows(store.read(transit.ANSWERS_DATASET)),
        fetch_sql_rows(expected_sql, awkward_dir),
    )


def test_requests_are_answered_exactly_once_after_state_eviction(
    spark, tmp_path, store
):
    def make_requests(month: int, offsets: range = range(5)) -> list[tuple]:
        return [
            (100 * month + n, "Quay", "Mill", datetime(2024, month, 1, 8))
            for n in offsets
        ]

    stations = [(1, 1, "Quay"), (2, 2, "Mill")]
    links = [(1, 2, "GOES_TO", 60)]
    static_dir = write_tables(
        tmp_path / "static", stations=stations, station_links=links
    )
    static_tables = read_tables(
        spark, static_dir, "stations", "station_links", "station_closures"
    )
    landing, sent_ids = LandingZone(spark, tmp_path, "trip_requests"), set()
    postdated = make_requests(5, range(1))
    late = make_requests(4)
    for month, extra_requests in ((3, 2 * postdated), (5, make_requests(3) + 2 * late)):
        landing.deliver(2 * make_requests(month) + extra_requests)
        sent_ids |= {request[0] for request in make_requests(month) + extra_requests}
        clock = F.expr(f"TIMESTAMP '2024-{month}-01 08:30:00Z'")
        query = transit.start_trip_routes(
            landing.stream, *static_tables, Sink(store), clock=clock
        )
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 5
        assert rows(store.read(transit.ANSWERS_DATASET)) == [
            (n, "routed", [1, 2]) for n in sorted(sent_ids)
        ]


def test_cli_runs_streaming_job(spark, tmp_path, store, awkward_dir):
    LandingZone(spark, tmp_path, "machine_feeds").deliver(
        generate_edge_case_tables()["machine_feeds"]
    )
    main(
        [
            "stream-feeds",
            str(tmp_path / "landing"),
            store.root,
            "--static-dir",
            awkward_dir,
        ]
    )
    stored_feeds = loading.PlantGraphStore(store).feeds()
    assert_matches_sql(stored_feeds, plant_sql.PLANT_UPSERT_FEEDS, awkward_dir)


def make_payment_edge(n: int) -> tuple:
    """Return edge n. Each group of three links two accounts by a shared card and a transfer."""
    base_id = n - n % 3
    return (n, base_id, n - 1, "P2P") if n % 3 == 2 else (n, n, -base_id - 1, "HAS_CC")


@pytest.mark.parametrize(
    ("job", "record"),
    [
        (jobs.CARD_LINKS, make_payment_edge),
        (jobs.FRAUD_GROUPS, make_payment_edge),
        (jobs.READINGS, lambda n: (n, n, "noise", 1.0, "noon")),
        (jobs.FEEDS, lambda n: (n, n, n, 1)),
        (jobs.COHORT, lambda n: (n, str(n), 1, KIDNEY_REASONS[0])),
        (jobs.TRIP_ROUTES, lambda n: (n, "here", "there")),
    ],
    ids=["card links", "fraud groups", "readings", "feeds", "cohort", "trip routes"],
)
def test_small_batch_avoids_full_scan_and_rewrite(
    spark, tmp_path, store, monkeypatch, job, record
):
    num_rows = 30_000
    landing = LandingZone(spark, tmp_path, job.table)
    accounts, machines = zip(*(((n, ["User"]), (n, n)) for n in range(num_rows + 6)))
    static_dir = write_tables(
        tmp_path / "static", pay_nodes=accounts, machines=machines
    )

    def ingest_and_list_files(record_ids: range) -> set[tuple]:
        landing.deliver([record(n) for n in record_ids])
        query.processAllAvailable()
        return {
            (f, pq.read_metadata(f).num_rows)
            for f in Path(store.root).rglob("*.parquet")
        }

    with settings(spark, {"parquet.page.row.count.limit": 100}), ExitStack() as stack:
        query = job.start(
            landing.stream, Sink(store, interval="100 milliseconds"), static_dir
        )
        stack.callback(query.stop)
        base_files = ingest_and_list_files(range(num_rows + 2))
        opened_dfs = []
        original_open = Store._open
        monkeypatch.setattr(
            Store,
            "_open",
            lambda *args: opened_dfs.append(original_open(*args)) or opened_dfs[-1],
        )
        changed_files = (
            ingest_and_list_files(range(num_rows + 2, num_rows + 6)) ^ base_files
        )
    assert 0 < sum(row_count for _, row_count in changed_files) < 30
    assert sum(map(count_scanned_rows, opened_dfs)) < num_rows / 4
