"""End-to-end tests for transit jobs and reports, from CSV input to named itineraries."""

from __future__ import annotations

import pytest

from knotwork.__main__ import main
from knotwork.plans.transit import job, queries, sql
from tests import brute_force
from tests.support import assert_rows_equal, rows, fetch_sql_rows

INPUT_CSV_LINES = {
    "stations": [
        "line_no,station_id,station_name",
        '1,1,"Quay, East"',
        "2,2,Mill",
        "3,3,Old Yard",
    ]
    + ["4,4,Écluse", "5,3,New Yard"],
    "station_links": ["source_node_id,target_node_id,relationship_type,run_seconds"]
    + [
        "1,2,GOES_TO,60 ",
        "4,2,,",
        "1,3,GOES_TO,60",
        "3,4,GOES_TO,60",
        "4,9,GOES_TO,60",
        ",1,,",
    ],
    "trip_requests": ["request_id,source_station,target_station,requested_at"]
    + ['1,"Quay, East",Écluse,2024-05-01T08:00:00', "2,Mill,mill,2024-05-01T08:00:00"],
    "station_closures": ["station_id,announced_at,notice", '2,,"Shut for\nrepairs"'],
}


@pytest.fixture
def delivery(tmp_path) -> str:
    for table, lines in INPUT_CSV_LINES.items():
        (tmp_path / f"{table}.csv").write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    return str(tmp_path)


def test_station_closure_reroutes_trip(spark, delivery, store):
    job.plan_disruption(spark, delivery, store.root)

    assert rows(store.read(job.ROUTES_DATASET)) == [
        (1, [1, 2, 4], [1, 3, 4], "same_length"),
        (2, None, None, "unknown_station"),
    ]
    stops = store.read("itineraries_after").select("step_no", "station_name")
    assert rows(stops) == [(0, "Quay, East"), (1, "New Yard"), (2, "Écluse")]
    assert rows(store.read("repeated_stations")) == [(3, 2)]
    assert rows(store.read("rejected_links").select("reason")) == [
        ("null_end",),
        ("unknown_end",),
    ]
    assert rows(store.read("unknown_names").select("target_station")) == [("mill",)]
    assert rows(store.graph_size(job.NETWORK_DATASET)) == [(4, 8)]
    assert rows(store.graph_size(job.OPEN_NETWORK_DATASET)) == [(3, 4)]


def test_routes_single_trip_by_station_name(spark, delivery, capsys):
    main(["route", delivery, "Quay, East", "Écluse", "--closed", "Mill"])
    assert capsys.readouterr().out == "0\t1\tQuay, East\n1\t3\tNew Yard\n2\t4\tÉcluse\n"
    assert rows(job.route_by_name(spark, delivery, "Old Yard", "New Yard")) == [
        (0, 3, "New Yard")
    ]
    with pytest.raises(ValueError, match="'mill'"):
        job.route_by_name(spark, delivery, "Mill", "mill")


def test_requests_without_a_route_are_reported(spark, delivery, scratch_store):
    queries.transit_named_routes(spark, delivery)
    assert rows(scratch_store.read("unrouted_requests")) == [
        (2, "Mill", "mill", "unknown_station")
    ]


def test_fallback_routes_cover_every_intermediate_stop(spark, any_dir, scratch_store):
    in_stations = "IN (SELECT station_id FROM stations)"
    endpoints = "source_node_id a, target_node_id b"
    links_sql = f"SELECT {endpoints} FROM station_links WHERE a {in_stations} AND b {in_stations}"
    adjacency = brute_force.build_adjacency(
        brute_force.to_undirected(fetch_sql_rows(links_sql, any_dir))
    )
    crosswalk = fetch_sql_rows(sql.TRANSIT_STATION_CROSSWALK, any_dir)
    id_by_name = {row[0]: row[1] for row in crosswalk}
    name_by_id = {r[1]: r[0] for r in crosswalk if r[3]}

    def find_route(source, target, closed) -> list | None:
        hops = brute_force.bfs_distances(adjacency, target, closed)
        path = [source]
        while hops.get(path[-1]):
            path.append(
                min(n for n in adjacency[path[-1]] if hops.get(n) == hops[path[-1]] - 1)
            )
        return path if source in hops else None

    expected, unrouted = [], []
    for pair in set(
        fetch_sql_rows(
            "SELECT source_station, target_station FROM trip_requests", any_dir
        )
    ):
        endpoints = [id_by_name.get(name) for name in pair]
        if None in endpoints or not (baseline := find_route(*endpoints, None)):
            unrouted.append(
                (*pair, "unknown_station" if None in endpoints else "no_route")
            )
            continue
        for closed in (None, *baseline[1:-1]):
            path = find_route(*endpoints, closed)
            details = (
                (list(map(name_by_id.get, path)), len(path) - len(baseline))
                if path
                else (None, None)
            )
            expected.append((*pair, closed, path, *details))
    assert_rows_equal(rows(queries.transit_fallback_routes(spark, any_dir)), expected)
    assert_rows_equal(rows(scratch_store.read("unrouted_journeys")), unrouted)
