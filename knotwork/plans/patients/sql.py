"""DuckDB reference SQL for the patient queries, written for clarity rather than performance."""

QUALIFIES = "reason_code IN (431857002, 46177005, 161665007, 698306007)"

WITH_COHORT = f"""
WITH
numbers AS (
    SELECT patient_id, 999999999999999999 + row_number() OVER (ORDER BY min(line_no)) AS node_id
    FROM patient_procedures WHERE patient_id IS NOT NULL GROUP BY patient_id),
history AS (
    FROM patient_procedures
    WHERE patient_id IN (SELECT patient_id FROM patient_procedures WHERE {QUALIFIES})),
had AS (
    SELECT *, count(*) OVER (PARTITION BY patient_id) AS size
    FROM (SELECT DISTINCT patient_id, procedure_code FROM history WHERE procedure_code IS NOT NULL)
    JOIN numbers USING (patient_id)),
scored AS (
    SELECT a.patient_id, b.patient_id AS peer_id, b.node_id,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM had a JOIN had b ON a.procedure_code = b.procedure_code AND a.node_id != b.node_id
    GROUP BY a.patient_id, a.size, b.patient_id, b.node_id, b.size),
peers AS (
    SELECT patient_id,
           (row_number() OVER (PARTITION BY patient_id ORDER BY similarity DESC, node_id))::INT
           AS peer_rank,
           peer_id, similarity
    FROM scored QUALIFY peer_rank <= 10)"""

PATIENT_CODE_PROFILE = """
SELECT length(procedure_code::VARCHAR)::INT AS code_length, count(*) AS row_count,
       count(*) OVER () = 1 AS all_same_length
FROM patient_procedures WHERE procedure_code IS NOT NULL GROUP BY 1"""

PATIENT_REKEY = f"""{WITH_COHORT}
SELECT patient_id, node_id,
       (SELECT count(*) FROM patient_procedures r WHERE r.patient_id = k.patient_id)
       AS procedure_rows,
       (SELECT count(*) FROM patients r WHERE r.patient_id = k.patient_id) AS patient_rows
FROM (SELECT patient_id FROM numbers UNION SELECT patient_id FROM patients) k
LEFT JOIN numbers USING (patient_id)"""

PATIENT_REKEY_APPEND = """
WITH firsts AS (
    SELECT DISTINCT ON (patient_id)
           patient_id, if(performed_at < TIMESTAMP '2024-02-01', 1, 2) AS load_no, line_no
    FROM patient_procedures WHERE patient_id IS NOT NULL ORDER BY load_no, line_no)
SELECT patient_id, 999999999999999999 + row_number() OVER (ORDER BY load_no, line_no) AS node_id,
       load_no
FROM firsts"""

PATIENT_COHORT = f"{WITH_COHORT} SELECT * FROM history"

PATIENT_PROCEDURE_GRAPH = f"""{WITH_COHORT}
SELECT node_id AS source_node_id, procedure_code AS target_node_id FROM had"""

PATIENT_SIMILARITY = f"{WITH_COHORT} SELECT * FROM peers"

PATIENT_SIMILARITY_GRAPH = f"""{WITH_COHORT}
SELECT id AS patient_id, (SELECT count(*) FROM peers p WHERE p.patient_id = id) AS out_degree,
       (SELECT count(*) FROM peers WHERE peer_id = id) AS in_degree,
       (SELECT count(*) FROM peers a JOIN peers b ON a.peer_id = b.patient_id
        WHERE a.patient_id = id AND b.peer_id = id) AS mutual_count,
       (SELECT coalesce(sum(similarity), 0) FROM peers WHERE peer_id = id) AS in_weight
FROM (SELECT patient_id AS id FROM peers UNION SELECT peer_id FROM peers)"""

PATIENT_PROCEDURE_SUGGESTIONS = f"""{WITH_COHORT}
SELECT p.patient_id, theirs.procedure_code, count(*) AS peer_count, sum(similarity) AS score
FROM peers p JOIN had theirs ON theirs.patient_id = peer_id
ANTI JOIN had own ON own.patient_id = p.patient_id AND own.procedure_code = theirs.procedure_code
GROUP BY ALL"""

PATIENT_CARE_PATHWAYS = f"""{WITH_COHORT},
visits AS (
    SELECT DISTINCT patient_id, performed_at::DATE AS day, procedure_code AS code,
           dense_rank() OVER (PARTITION BY patient_id ORDER BY performed_at::DATE) AS visit
    FROM history WHERE procedure_code IS NOT NULL AND performed_at IS NOT NULL)
SELECT a.code AS from_code, b.code AS to_code, count(*) AS transition_count,
       count(DISTINCT a.patient_id) AS patient_count, median(b.day - a.day) AS median_days
FROM visits a JOIN visits b ON a.patient_id = b.patient_id AND b.visit = a.visit + 1
GROUP BY ALL"""
