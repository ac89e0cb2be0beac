"""DuckDB reference SQL for the plant queries, written for clarity rather than performance."""

from knotwork.plans.common_sql import components_sql, cycles_sql, pagerank_sql

# Offset sensor ids beyond the 64-bit range so they cannot collide with machine ids.
_SENSOR_SHIFT = "(1::HUGEINT << 80)"

WITH_PLANT = f"""
WITH RECURSIVE
listed AS (SELECT DISTINCT machine_id AS id FROM machines),
flow AS (
    SELECT src_machine_id AS src, dst_machine_id AS dst, throughput_rate, write_seq
    FROM machine_feeds WHERE src IN (FROM listed) AND dst IN (FROM listed)
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY write_seq DESC) = 1),
readings AS (SELECT DISTINCT * FROM sensor_logs WHERE COLUMNS(*) IS NOT NULL),
edges AS (
    SELECT src::HUGEINT AS src, dst::HUGEINT AS dst, 1 AS weight FROM flow
    UNION ALL
    SELECT src_sensor_id + {_SENSOR_SHIFT}, dst_machine_id, 1 FROM readings),
nodes AS (
    SELECT id, id < {_SENSOR_SHIFT} // 2 AS is_machine,
           if(is_machine, id, id - {_SENSOR_SHIFT})::BIGINT AS number
    FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges))"""

_MACHINE_RECORDS = "SELECT DISTINCT * EXCLUDE (line_no) FROM machines"

PLANT_GRAPH_LOAD_JOB = f"""{WITH_PLANT}
SELECT *, 0::BIGINT AS added_by_replay FROM (
    SELECT 'Machine' AS element_kind, count(*) AS rows_read, 0 AS rows_rejected,
           (SELECT count(*) FROM ({_MACHINE_RECORDS})) + (
               SELECT count(DISTINCT dst_machine_id) FROM readings
               WHERE dst_machine_id NOT IN (FROM listed)) AS stored_count
    FROM machines
    UNION ALL
    SELECT 'Sensor', count(*), 0,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM sensors)) + (
               SELECT count(DISTINCT src_sensor_id) FROM readings
               WHERE src_sensor_id NOT IN (SELECT sensor_id FROM sensors))
    FROM sensors
    UNION ALL
    SELECT 'FEEDS_INTO', count(*), count(*) - count(src), (SELECT count(*) FROM flow)
    FROM machine_feeds LEFT JOIN flow ON src = src_machine_id AND dst = dst_machine_id
    UNION ALL
    SELECT 'LOGS', count(*),
           count(*) - (SELECT count(*) FROM sensor_logs WHERE COLUMNS(*) IS NOT NULL),
           (SELECT count(*) FROM readings)
    FROM sensor_logs)"""

_COLUMNS = {
    "machines": "line_no machine_id machine_type current_status risk_level",
    "sensors": "sensor_id sensor_type",
    "machine_feeds": "write_seq src_machine_id dst_machine_id throughput_rate",
    "sensor_logs": "src_sensor_id dst_machine_id reading_type reading_value ts",
}

PLANT_TABLES_RELOAD_JOB = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
        FROM {table}"""
    for table, columns in _COLUMNS.items()
    for column in columns.split()
)

PLANT_MERGE_NODES = f"""
SELECT 'Machine' AS node_label, machine_id AS node_id, machine_type, current_status, risk_level,
       NULL AS sensor_type
FROM ({_MACHINE_RECORDS})
UNION
SELECT 'Sensor', sensor_id, NULL, NULL, NULL, sensor_type FROM sensors"""

PLANT_UPSERT_FEEDS = f"""{WITH_PLANT}
SELECT src AS src_machine_id, dst AS dst_machine_id, throughput_rate, write_seq AS last_write_seq
FROM flow"""

PLANT_MERGE_READINGS = f"""{WITH_PLANT}
SELECT *, src_sensor_id IN (SELECT sensor_id FROM sensors) AS sensor_listed,
       dst_machine_id IN (FROM listed) AS machine_listed
FROM readings"""

PLANT_FULL_PROJECTION = f"""{WITH_PLANT}
SELECT if(is_machine, 'Machine', 'Sensor') AS node_label, number AS node_id,
       (SELECT count(*) FROM flow WHERE dst = id) AS feeds_in,
       (SELECT count(*) FROM flow WHERE src = id) AS feeds_out,
       (SELECT count(*) FROM readings WHERE dst_machine_id = id)
       + (SELECT count(*) FROM readings WHERE src_sensor_id + {_SENSOR_SHIFT} = id) AS log_edges
FROM nodes"""

PLANT_CONNECTIVITY = f"""{WITH_PLANT}
SELECT (row_number() OVER (ORDER BY count(*) DESC, c.component))::INT AS size_rank,
       c.component::BIGINT AS component, count(*) AS machine_count
FROM nodes JOIN {components_sql("nodes", "edges")} c USING (id)
WHERE is_machine GROUP BY c.component QUALIFY size_rank <= 5"""

PLANT_MACHINE_COMPONENTS = f"""{WITH_PLANT}
SELECT id AS machine_id, c.component AS wcc, coalesce(l.component, id) AS scc
FROM {components_sql("listed", "flow")} c LEFT JOIN {cycles_sql("flow")} l USING (id)"""

PLANT_SUBSYSTEM_BLIND_SPOTS = f"""{WITH_PLANT}
SELECT c.component::BIGINT AS component, count(*) FILTER (is_machine) AS machine_count,
       count(*) FILTER (NOT is_machine) AS sensor_count,
       count(*) FILTER (is_machine AND number NOT IN (SELECT dst_machine_id FROM readings))
       AS unmonitored_count,
       count(l.size) AS looped_count
FROM nodes JOIN {components_sql("nodes", "edges")} c USING (id)
LEFT JOIN {cycles_sql("flow")} l USING (id) GROUP BY c.component"""

PLANT_REWORK_LOOPS = f"""{WITH_PLANT}
SELECT id AS machine_id, component AS scc, size AS loop_size FROM {cycles_sql("flow")}"""

PLANT_CRITICAL_MACHINES = f"""{WITH_PLANT}
SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, number))::INT AS score_rank,
       number AS machine_id, score
FROM nodes JOIN {pagerank_sql("nodes", "edges")} USING (id) WHERE is_machine QUALIFY score_rank <= 10"""

READING_TIME = r"""
CASE WHEN regexp_full_match(trim(ts, ' '),
                            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)')
     THEN try_cast(trim(ts, ' ') AS TIMESTAMPTZ) END"""

PLANT_MONITORING_WATCHLIST = f"""{WITH_PLANT},
latest AS (SELECT DISTINCT ON (machine_id) * FROM machines ORDER BY line_no DESC)
SELECT machine_id, score, risk_level, count(DISTINCT src_sensor_id) AS sensor_count,
       make_timestamp(epoch_us(max({READING_TIME}))) AS last_reading_time
FROM latest LEFT JOIN {pagerank_sql("nodes", "edges")} ON id = machine_id
LEFT JOIN readings ON dst_machine_id = machine_id GROUP BY machine_id, score, risk_level"""

PLANT_THROUGHPUT_RANK = f"""{WITH_PLANT},
running AS (SELECT src, dst, throughput_rate AS weight FROM flow WHERE throughput_rate > 0)
SELECT id AS machine_id, score FROM {pagerank_sql("listed", "running")}"""

PLANT_DOWNSTREAM_IMPACT = f"""{WITH_PLANT},
distances(origin, reached, hops) USING KEY (origin, reached) AS (
    SELECT id, id, 0 FROM listed
    UNION ALL
    SELECT DISTINCT d.origin, dst, d.hops + 1 FROM distances d JOIN flow ON src = d.reached
    ANTI JOIN recurring.distances seen ON seen.origin = d.origin AND seen.reached = dst)
SELECT origin AS machine_id, count(*) FILTER (hops = 1) AS direct_count,
       count(*) - 1 AS downstream_count, max(hops) AS max_hops
FROM distances GROUP BY origin"""

PLANT_INTERCHANGEABLE_MACHINES = f"""{WITH_PLANT},
places AS (
    SELECT id, array(SELECT src FROM flow WHERE dst = id AND src != id ORDER BY src) AS suppliers,
           array(SELECT dst FROM flow WHERE src = id AND dst != id ORDER BY dst) AS consumers
    FROM listed)
SELECT id AS machine_id, min(id) OVER alike AS group_id, count(*) OVER alike AS group_size,
       len(suppliers) AS supplier_count, len(consumers) AS consumer_count
FROM places WHERE len(suppliers) + len(consumers) > 0
WINDOW alike AS (PARTITION BY suppliers, consumers) QUALIFY group_size > 1"""

MACHINE_RISKS = f"""{WITH_PLANT}
SELECT id::BIGINT AS number, c.component::BIGINT AS wcc,
       coalesce(l.component, n.number) AS scc, score AS pagerank
FROM listed FULL JOIN (FROM nodes WHERE is_machine) n USING (id)
LEFT JOIN {components_sql("nodes", "edges")} c USING (id)
LEFT JOIN {cycles_sql("flow")} l USING (id)
LEFT JOIN {pagerank_sql("nodes", "edges")} USING (id)"""

PLANT_GRAPH_REFRESH_JOB = f"""{WITH_PLANT},
feeds AS (SELECT src, dst, 1 AS weight FROM flow),
fed AS (SELECT src AS id FROM flow UNION SELECT dst FROM flow)
SELECT records.*, first.component AS first_wcc, ranked.score AS first_pagerank, wcc, scc, pagerank
FROM ({_MACHINE_RECORDS} UNION BY NAME
      SELECT dst_machine_id AS machine_id FROM readings
      WHERE machine_id NOT IN (FROM listed)) records
LEFT JOIN {components_sql("fed", "feeds")} first ON first.id = machine_id
LEFT JOIN {pagerank_sql("fed", "feeds")} ranked ON ranked.id = machine_id
LEFT JOIN ({MACHINE_RISKS}) final ON final.number = machine_id"""
