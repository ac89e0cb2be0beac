"""Tests for importing synthetic CSV files with custom headers and no sequence column."""

from __future__ import annotations

import json

import pytest

from knotwork.__main__ import main
from knotwork.plans.plant.loading import PlantGraphStore
from knotwork.sources.importing import import_csv
from knotwork.sources.tables import read_table
from tests.support import rows

FILES = {
    "stations.csv/b.csv": 'Name,Id\r\nMill,3\r\n"Two\r\nlines ",2\r\n',
    "stations.csv/a.csv": "Name,Id\r\nQuay,1\r\nMill,9\r\n,\r\n",
    "station_links.csv": "to,from\n2,1\n3,2\n",
    "trip_requests.csv": "no,start,end,remark\n1,Quay,Mill,soon\n",
    "station_closures.csv": "",
    "machines.csv": "ID,KIND\n1,Press\n2,Saw\n",
    "machine_feeds.csv": "A,B,RATE\n1,2,10\n1,2,30\n",
}
MAPPING = {
    "stations": {"id": "station_id", "name": "station_name"},
    "station_links": {"from": "source_node_id", "to": "target_node_id"},
    "trip_requests": {
        "no": "request_id",
        "start": "source_station",
        "end": "target_station",
        "remark": None,
    },
    "station_closures": {"id": "station_id"},
    "machines": {"ID": "machine_id", "KIND": "machine_type"},
    "machine_feeds": {
        "A": "src_machine_id",
        "B": "dst_machine_id",
        "RATE": "throughput_rate",
    },
}


@pytest.fixture
def delivery(tmp_path) -> str:
    for name, text in FILES.items():
        path = tmp_path / "delivery" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "delivery")


def test_jobs_run_on_imported_tables(spark, delivery, tmp_path, store):
    tables_dir = str(tmp_path / "tables")
    for _ in range(2):
        main(["import-csv", delivery, tables_dir, "--mapping", json.dumps(MAPPING)])
    assert rows(read_table(spark, tables_dir, "stations")) == [
        (1, 1, "Quay"),
        (2, 9, "Mill"),
        (3, None, None),
        (4, 3, "Mill"),
        (5, 2, "Two\r\nlines "),
    ]
    main(["transit-disruption", tables_dir, store.root])
    assert rows(store.read("routes")) == [(1, [1, 2, 3], [1, 2, 3], "same_length")]
    main(["plant-load", tables_dir, store.root])
    assert rows(PlantGraphStore(store).feeds()) == [(1, 2, 30, 2)]


@pytest.mark.parametrize(
    "headers",
    [
        {"ID": "machine_id"},
        {"ID": "machine_id", "KIND": "machine_type", "RISK": "risk_level"},
        {"ID": "machine_id", "KIND": "colour"},
        {"ID": "machine_id", "KIND": "machine_id"},
    ],
)
def test_rejects_invalid_column_mapping(spark, delivery, store, headers):
    with pytest.raises(ValueError, match="machines.csv"):
        import_csv(spark, delivery, store.root, {"machines": headers})


def test_rejects_header_mismatch_in_later_file(spark, delivery, tmp_path, store):
    (tmp_path / "delivery/stations.csv/c.csv").write_bytes(b"Id,Name\r\n4,Dock\r\n")
    with pytest.raises(Exception, match="header does not conform"):
        import_csv(spark, delivery, store.root, {"stations": MAPPING["stations"]})
    assert not store.exists("stations")
