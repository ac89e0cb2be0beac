"""Small input tables with the data quality issues of real exports. All values are synthetic.

They contain nulls in every nullable column, duplicate rows and keys, dangling edge endpoints,
min and max 64-bit ids, NaN and infinite amounts, and strings that differ only in case.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime

BIGINT_LIMITS = [-(2**63), 2**63 - 1]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2024, 1, 5),
    datetime(2024, 2, 1),
    datetime(2024, 10, 1, 0, 0, 0, 1),
]
TIMESTAMP_STRINGS = [
    *[
        "2024-03-09T14:05:00Z",
        " 2024-03-09T16:05:00+02:00  ",
        "2024-12-31T23:59:59-05:30",
    ],
    *[
        "2024-02-30T00:00:00Z",
        "2024-03-09T24:00:00Z",
        "2024-03-09T14:05:00",
        "2024-03-09T14",
    ],
    *["2025-01-01T00:00:00Z\n", "n/a", "", None],
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    'a, "quoted" \\ text',
    "two\nlines\r\nor\rthree",
    '"',
    "\\",
    "µ 漢",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    generators = (
        _generate_payment_tables,
        _generate_plant_tables,
        _generate_transit_tables,
        _generate_patient_tables,
        _generate_embedding_tables,
        _generate_supply_tables,
    )
    return {
        name: rows for generate in generators for name, rows in generate(rng).items()
    }


def _sample_rows(
    chance: random.Random, num_rows: int, *column_values: list
) -> list[tuple]:
    return [
        tuple(chance.choice(values) for values in column_values)
        for _ in range(num_rows)
    ]


def _add_row_numbers(chance: random.Random, rows: list[tuple]) -> list[tuple]:
    row_numbers = chance.sample(range(-500, 5000), len(rows))
    return [(row_number, *row) for row_number, row in zip(row_numbers, rows)]


def _generate_payment_tables(chance: random.Random) -> dict:
    accounts = [*BIGINT_LIMITS, *range(60)]
    identifiers = list(range(100, 190))
    labels = [["User"]] * 6 + [
        ["Verified", "User", "User", None],
        ["user"],
        ["Business"],
        [None],
    ]
    flags = [0] * 8 + [1, None, 2]
    nodes = [
        (n, *map(chance.choice, (labels, EDGE_CASE_STRINGS, flags))) for n in accounts
    ]
    nodes = nodes[:-3] + [
        (n, chance.choice([["Card"], []]), None, None) for n in identifiers[3:]
    ]
    nodes.append((70, ["FlaggedUser", "FraudRiskUser", "User"], None, 0))
    amounts = [10.25, 0.1, 0.2, -0.3, 4000.0, 0.0, None, math.nan, math.inf, -math.inf]
    edge_types = ["HAS_CC", "HAS_CC", "USED", "HAS_IP", "has_cc"]
    edges = _sample_rows(
        chance, 220, accounts, identifiers, edge_types, [None], EDGE_CASE_TIMESTAMPS
    )
    edges += _sample_rows(
        chance,
        110,
        accounts,
        identifiers[:3],
        [*edge_types, *["HAS_IP"] * 5],
        [1.0],
        EDGE_CASE_TIMESTAMPS,
    )
    edges += _sample_rows(
        chance, 90, accounts, accounts, ["P2P"], amounts, EDGE_CASE_TIMESTAMPS
    )
    edges += [
        (n, n, "P2P", 5.0, EDGE_CASE_TIMESTAMPS[1]) for n in accounts[:20]
    ] + edges[:30]
    return {"pay_nodes": nodes, "pay_edges": _add_row_numbers(chance, edges)}


def _generate_plant_tables(chance: random.Random) -> dict:
    ids = [*BIGINT_LIMITS, *range(40)]
    statuses = ["idle", "Idle", "idle ", "", None]
    machines = _sample_rows(
        chance, 90, ids, ["Press", "press", None], statuses, statuses
    )
    endpoints = [*ids, None, 99]
    edges = _sample_rows(chance, 70, endpoints, endpoints, [None, 0, -4, 7, 100, 2**62])
    edges += [(n, n + offset, 5) for n in (3, 4, 20) for offset in (-1, 0, 1)]
    edges += [(n, dst, 1) for n in (50, 51, 52) for dst in (53, n)] + [
        (53, 54, 2),
        (53, 54, 3),
    ]
    feeds = _add_row_numbers(chance, edges)
    values = [1.5, 0.0, -999.0, 1e-320, math.nan, -math.inf, None]
    logs = [
        (sensor, machine, *reading)
        for sensor, machine in _sample_rows(chance, 25, endpoints, endpoints)
        for reading in _sample_rows(
            chance, 4, [" noise", "NOISE ", "a,b", "", None], values, TIMESTAMP_STRINGS
        )
    ]
    return {
        "machines": _add_row_numbers(
            chance, machines + [(n, "Saw", None, None) for n in range(50, 56)]
        ),
        "sensors": _sample_rows(chance, 40, ids, ["noise", None]),
        "machine_feeds": feeds + feeds[:10],
        "sensor_logs": logs + logs[:40],
    }


def _generate_transit_tables(chance: random.Random) -> dict:
    station_ids = [*BIGINT_LIMITS, *range(38)]
    names = [f"Stop {n}" for n in station_ids]
    stations = [
        *zip(station_ids, names),
        *_sample_rows(chance, 8, station_ids, [*names[:4], "stop 1", "", None]),
    ]
    endpoints = [*station_ids, None, 99]
    links = _sample_rows(
        chance,
        58,
        endpoints,
        endpoints,
        ["GOES_TO", None],
        [0, 0, 60, 60, 2**31 - 1, -1, None],
    )
    requested_names = [*names, "Stop 1 ", "", None]
    requests = _add_row_numbers(
        chance,
        _sample_rows(
            chance, 200, requested_names, requested_names, EDGE_CASE_TIMESTAMPS[1:]
        ),
    )
    return {
        "stations": _add_row_numbers(chance, stations),
        "station_links": links + links[:5],
        "trip_requests": requests + requests[:9],
        "station_closures": [
            (n, None, chance.choice(EDGE_CASE_STRINGS))
            for n in (3, 3, 11, 17, 25, 99, None)
        ],
    }


def _generate_patient_tables(chance: random.Random) -> dict:
    patient_ids = [*(f"p{n}" for n in range(45)), "P1", "p1 ", ""]
    codes = [*range(1, 25), *[7] * 8, -5, 10**18 - 1, None]
    reasons = [None] * 8 + [1, 431857002, 698306007]
    procedures = _sample_rows(
        chance,
        260,
        [*patient_ids, None],
        codes,
        reasons,
        EDGE_CASE_TIMESTAMPS,
        EDGE_CASE_STRINGS,
    )
    procedures += [
        ("no codes", None, 46177005, None, None),
        ("alone", 99, 161665007, None, None),
    ]
    patients = _sample_rows(
        chance,
        50,
        [*patient_ids, "untreated"],
        [date(1970, 1, 1), None],
        EDGE_CASE_STRINGS,
        EDGE_CASE_STRINGS,
    )
    return {
        "patients": patients,
        "patient_procedures": _add_row_numbers(chance, procedures),
    }


def _generate_embedding_tables(chance: random.Random) -> dict:
    vectors = [
        list(v)
        for dim in (2, 3)
        for v in _sample_rows(chance, 30, *[[-1.0, 0.0, 2.0]] * dim)
    ]
    vectors += [None, [], [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [1.0] * 4]
    return {
        "embeddings": _add_row_numbers(chance, [(vector, None) for vector in vectors])
    }


def _generate_supply_tables(chance: random.Random) -> dict:
    texts = [
        None,
        "",
        " ",
        "007",
        "a,b",
        '"',
        "two\r\nlines",
        "ends\r",
        "ends\n",
        "e\u0301 ",
    ]
    amounts = [None, -0.5, 1e22, math.nan]
    keys = [None, *range(14)]
    timestamps = [None, datetime(2024, 3, 31, 2, 30, 0, 1)]
    return {
        "supplier": [
            (key, *row)
            for key, row in enumerate(_sample_rows(chance, 12, texts, amounts))
        ],
        "part": [
            (key, *row)
            for key, row in enumerate(_sample_rows(chance, 20, texts, [None, 3]))
        ],
        "lineitem": _sample_rows(
            chance, 40, [1, 2**62], keys, keys, amounts, timestamps, texts
        )
        * 2,
    }
