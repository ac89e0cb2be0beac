"""Tests for patient id mapping and the quality of similarity and community detection results."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from knotwork.plans.patients import job, keys, queries, sql
from knotwork.plans.patients.cohort import KIDNEY_REASONS
from knotwork.sources.schemas import SCHEMAS
from tests import brute_force
from tests.support import frame, rows, fetch_sql_rows, write_tables

PROCEDURE_CODES_SQL = """SELECT patient_id, procedure_code FROM patient_procedures
           WHERE patient_id IS NOT NULL AND procedure_code IS NOT NULL"""


def reference_peer_edges(data_dir: str) -> list[tuple]:
    peers = fetch_sql_rows(sql.PATIENT_SIMILARITY, data_dir)
    return sorted({(min(a, b), max(a, b), 1) for a, _, b, _ in peers})


def assert_good_communities(community: dict, edges: list[tuple]) -> None:
    reference = brute_force.louvain(edges)
    assert community.keys() == reference.keys()
    reference_modularity = brute_force.modularity(edges, reference)
    assert brute_force.modularity(edges, community) > reference_modularity - 0.03
    component = brute_force.weak_components(community, edges)
    community_components = {
        (label, component[node]) for node, label in community.items()
    }
    assert len(community_components) == len(set(community.values()))


def test_community_quality_and_cohesion_metrics(spark, any_dir):
    actual = rows(queries.patient_communities(spark, any_dir))
    edges = reference_peer_edges(any_dir)
    assert {row[0]: row[1] for row in actual} == Counter(
        node for edge in edges for node in edge[:2]
    )
    community = {row[0]: row[2] for row in actual}
    assert_good_communities(community, edges)

    cohesion = rows(queries.patient_community_cohesion(spark, any_dir))
    assert {row[0]: row[1] for row in cohesion} == Counter(community.values())
    assert sum(row[2] + row[3] / 2 for row in cohesion) == len(edges)
    modularity = brute_force.modularity(edges, community)
    assert sum(row[4] for row in cohesion) == pytest.approx(modularity)


def test_community_programs_contain_majority_procedures(spark, any_dir):
    code_sets = brute_force.build_adjacency(
        fetch_sql_rows(PROCEDURE_CODES_SQL, any_dir)
    )
    actual = rows(queries.patient_community_programs(spark, any_dir))
    assert_good_communities(
        {row[0]: row[2] for row in actual}, reference_peer_edges(any_dir)
    )
    for patient, patient_codes, community, program, missing in actual:
        member_codes = [code_sets[row[0]] for row in actual if row[2] == community]
        counts = Counter(code for codes in member_codes for code in codes)
        assert patient_codes == sorted(code_sets[patient])
        assert program == sorted(
            code for code in counts if counts[code] > len(member_codes) / 2
        )
        assert missing == sorted(set(program) - code_sets[patient])


def test_approximate_similarity_is_close_to_exact_over_all_patients(spark, any_dir):
    code_sets = brute_force.build_adjacency(
        fetch_sql_rows(PROCEDURE_CODES_SQL, any_dir)
    )
    actual = rows(queries.patient_similarity_approx(spark, any_dir))
    assert [row[:2] for row in actual] == sorted(
        (patient, len(code_sets[patient])) for patient in code_sets
    )
    for patient, _, peers, scores in actual:
        assert len(set(peers) - {patient}) == len(peers) <= 10
        assert scores == [
            brute_force.jaccard(code_sets[patient], code_sets[peer]) for peer in peers
        ]
        assert scores == sorted(scores, reverse=True)
    exact_total = sum(row[3] for row in brute_force.most_similar_sets(code_sets, 10))
    assert sum(sum(row[3]) for row in actual) > 0.95 * exact_total


def test_journey_job_writes_communities_and_similarity_graph(spark, any_dir, store):
    job.map_patient_journeys(spark, any_dir, store.root)
    surrogate_keys = {
        row[0]: row[1] for row in fetch_sql_rows(sql.PATIENT_REKEY, any_dir)
    }
    code_sets = brute_force.build_adjacency(
        fetch_sql_rows(PROCEDURE_CODES_SQL, any_dir)
    )
    peers = defaultdict(list)
    for patient, _, peer, _ in fetch_sql_rows(sql.PATIENT_SIMILARITY, any_dir):
        peers[patient].append(surrogate_keys[peer])
    cohort = sorted({row[1] for row in fetch_sql_rows(sql.PATIENT_COHORT, any_dir)})

    actual = rows(store.read(job.COMMUNITIES))
    assert [row[:4] for row in actual] == [
        (p, surrogate_keys[p], len(code_sets[p]), peers[p]) for p in cohort
    ]
    assert_good_communities(
        {r[0]: r[4] for r in actual if r[4] is not None}, reference_peer_edges(any_dir)
    )
    assert store.load_graph(job.SIMILARITY_GRAPH).edges.count() == sum(
        map(len, peers.values())
    )


def test_job_fails_when_code_overlaps_patient_id_range(spark, tmp_path, store):
    input_dir = write_tables(
        tmp_path / "in", patient_procedures=[(1, "a", 10**18, 46177005)]
    )
    with pytest.raises(ValueError, match="reaches the patient ids"):
        job.map_patient_journeys(spark, input_dir, store.root)
    assert not store.exists(keys.REKEYED)


def test_extend_mapping_is_idempotent(spark, store):
    first = frame(spark, [(7, "b"), (9, "a"), (8, None)], SCHEMAS["patient_procedures"])
    second = frame(spark, [(1, "a"), (3, "c"), (2, "d")], SCHEMAS["patient_procedures"])
    loads = [first, first, second, first, second]
    insert_counts = [
        keys.extend_mapping(store, load, n, first_id=100)
        for n, load in enumerate(loads)
    ]
    assert insert_counts == [2, 0, 2, 0, 0]
    assert rows(store.read(keys.MAPPING)) == [
        ("a", 101, 0),
        ("b", 100, 0),
        ("c", 103, 2),
        ("d", 102, 2),
    ]


def test_new_patients_are_assigned_most_common_peer_community(spark, any_dir):
    cohort_sql = f"""
        SELECT patient_id, min(line_no), count_if(qualifies AND performed_at < '2024-04-01') > 0
        FROM (SELECT *, reason_code IN {KIDNEY_REASONS} AS qualifies FROM patient_procedures)
        WHERE patient_id IS NOT NULL GROUP BY ALL HAVING bool_or(qualifies)"""
    cohort = fetch_sql_rows(cohort_sql, any_dir)
    code_sets = brute_force.build_adjacency(
        fetch_sql_rows(PROCEDURE_CODES_SQL, any_dir)
    )
    first_lines = {
        patient: line for patient, line, is_existing in cohort if is_existing
    }
    actual = rows(queries.patient_intake_job(spark, any_dir))
    assert [row[:2] for row in actual] == [
        (patient, not is_existing) for patient, _, is_existing in cohort
    ]

    community = {row[0]: row[3] for row in actual if not row[1] and row[3] is not None}
    peer_edges = {
        (*sorted([row[0], peer]), 1) for row in actual if not row[1] for peer in row[2]
    }
    if peer_edges:
        assert_good_communities(community, sorted(peer_edges))
    for patient, is_new, peers, assigned_community in actual:
        patient_codes = code_sets[patient]
        scores = {
            p: brute_force.jaccard(patient_codes, code_sets[p])
            for p in first_lines
            if code_sets[p] & patient_codes
        }
        assert (
            peers
            == sorted(
                scores.keys() - {patient}, key=lambda p: (-scores[p], first_lines[p])
            )[:10]
        )
        votes = [community[peer] for peer in peers if peer in community]
        assert not is_new or assigned_community == max(
            votes, key=votes.count, default=None
        )
