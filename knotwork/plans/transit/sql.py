"""DuckDB reference SQL for the transit results, written for clarity rather than performance."""

from knotwork.plans.common_sql import components_sql


def _build_routes_sql(nodes: str, hops: str) -> str:
    """Build SQL for shortest paths (``source, target, cost, ids``) from any node to trip targets."""
    return f"""(
    WITH RECURSIVE best(source, target, label) USING KEY (source, target) AS (
        SELECT id, id, {{'cost': 0::BIGINT, 'length': 0, 'ids': [id]}} FROM {nodes}
        WHERE id IN (SELECT target FROM trips)
        UNION ALL
        SELECT o.source, o.target, min(o.label) FROM (
            SELECT src AS source, b.target,
                   {{'cost': b.label.cost + seconds, 'length': b.label.length + 1,
                     'ids': [src] || b.label.ids}} AS label
            FROM best b JOIN {hops} ON dst = b.source) o
        ANTI JOIN recurring.best held
        ON held.source = o.source AND held.target = o.target AND held.label <= o.label
        GROUP BY o.source, o.target)
    SELECT source, target, label.cost AS cost, label.ids AS ids FROM best)"""


WITH_NETWORK = f"""
WITH RECURSIVE
nodes AS (SELECT DISTINCT station_id AS id FROM stations),
closed AS (SELECT id FROM nodes WHERE id IN (SELECT station_id FROM station_closures)),
open_nodes AS (FROM nodes EXCEPT FROM closed),
accepted AS (
    FROM station_links WHERE source_node_id IN (FROM nodes) AND target_node_id IN (FROM nodes)),
two_way AS (
    FROM accepted
    UNION ALL
    SELECT target_node_id, source_node_id, relationship_type, run_seconds FROM accepted),
hops AS (
    SELECT DISTINCT source_node_id AS src, target_node_id AS dst, 1 AS seconds
    FROM two_way WHERE src != dst),
open_hops AS (FROM hops WHERE src IN (FROM open_nodes) AND dst IN (FROM open_nodes)),
meanings AS (
    SELECT station_name, arg_max(station_id, line_no) AS id, max(line_no) AS last_line,
           count(DISTINCT station_id) AS id_count
    FROM stations WHERE station_name IS NOT NULL GROUP BY station_name),
shown AS (
    SELECT id AS station_id, arg_max(station_name, last_line) AS station_name
    FROM meanings GROUP BY id),
trips AS (
    SELECT DISTINCT request_id, s.id AS source, t.id AS target FROM trip_requests
    LEFT JOIN meanings s ON s.station_name = source_station
    LEFT JOIN meanings t ON t.station_name = target_station),
routed AS (
    SELECT request_id, source, target, b.ids AS route_before, a.ids AS route_after,
           source IN (FROM closed) OR target IN (FROM closed) AS end_closed
    FROM trips LEFT JOIN {_build_routes_sql("nodes", "hops")} b USING (source, target)
    LEFT JOIN {_build_routes_sql("open_nodes", "open_hops")} a USING (source, target))"""


def _build_stops_sql(routes_table: str, route_col: str) -> str:
    return f"""
SELECT request_id, step_no::INT AS step_no, station_id, station_name
FROM (SELECT request_id, unnest(range(len({route_col}))) AS step_no, unnest({route_col}) AS station_id
      FROM {routes_table})
LEFT JOIN shown USING (station_id)"""


TRANSIT_DISRUPTION_JOB = f"""{WITH_NETWORK}
SELECT request_id, route_before, route_after,
       CASE WHEN source IS NULL OR target IS NULL THEN 'unknown_station'
            WHEN route_before IS NULL THEN 'no_route' WHEN end_closed THEN 'end_closed'
            WHEN route_after IS NULL THEN 'cut_off'
            WHEN len(route_after) > len(route_before) THEN 'longer'
            ELSE 'same_length' END AS outcome
FROM routed"""

TRANSIT_GRAPH_CONSTRUCT = f"{WITH_NETWORK} SELECT * FROM two_way"

TRANSIT_STATION_CROSSWALK = f"""{WITH_NETWORK}
SELECT station_name, id AS station_id, id_count,
       station_name IN (SELECT station_name FROM shown) AS is_display_name
FROM meanings"""

TRANSIT_NAMED_ROUTES = WITH_NETWORK + _build_stops_sql("routed", "route_before")

TRANSIT_QUICKEST_ROUTES = f"""{WITH_NETWORK},
timed AS (
    SELECT source_node_id AS src, target_node_id AS dst, min(run_seconds) AS seconds
    FROM two_way WHERE run_seconds >= 0 GROUP BY ALL)
SELECT request_id, cost AS total_seconds, (len(ids) - 1)::INT AS hops, ids AS station_ids
FROM trips JOIN {_build_routes_sql("nodes", "timed")} USING (source, target)"""

TRANSIT_CLOSE_STATIONS = f"""{WITH_NETWORK}
SELECT id AS station_id, (SELECT count(*) FROM hops WHERE src = id) AS neighbors_before,
       (SELECT count(*) FROM open_hops WHERE src = id) AS neighbors_after
FROM open_nodes"""

TRANSIT_CLOSURE_REROUTE = f"""{WITH_NETWORK},
affected AS (FROM routed WHERE list_has_any(route_before, array(FROM closed)))
{_build_stops_sql("affected", "route_after")}"""

TRANSIT_STATION_LOAD_SHIFT = f"""{WITH_NETWORK}
SELECT id AS station_id,
       (SELECT count(*) FROM routed WHERE list_contains(route_before, id)) AS trips_before,
       (SELECT count(*) FROM routed WHERE list_contains(route_after, id)) AS trips_after
FROM nodes"""

TRANSIT_CLOSURE_IMPACT = f"""{WITH_NETWORK},
networks AS {components_sql("nodes", "hops")},
exposed AS (
    SELECT c.id, r.source, r.target, len(route_before) AS usual
    FROM routed r JOIN networks t ON t.id = r.target JOIN networks c USING (component)
    WHERE route_before IS NOT NULL AND c.id IN (FROM closed)),
detours(shut, target, source, length) USING KEY (shut, target, source) AS (
    SELECT DISTINCT id, target, target, 1 FROM exposed WHERE id != target
    UNION ALL
    SELECT DISTINCT d.shut, d.target, src, d.length + 1
    FROM detours d JOIN hops ON dst = d.source AND src != d.shut
    ANTI JOIN recurring.detours seen
    ON seen.shut = d.shut AND seen.target = d.target AND seen.source = src),
effects AS (
    SELECT id, id IN (e.source, e.target) AS blocked, d.length - usual AS rise
    FROM exposed e
    LEFT JOIN detours d ON d.shut = id AND d.source = e.source AND d.target = e.target)
SELECT id AS station_id, count(*) FILTER (blocked) AS trips_blocked,
       count(*) FILTER (NOT blocked AND rise IS NULL) AS trips_cut_off,
       count(*) FILTER (rise > 0) AS trips_longer, coalesce(sum(rise), 0)::BIGINT AS extra_hops
FROM closed LEFT JOIN effects USING (id) GROUP BY id"""

TRANSIT_CUT_OFF_STATIONS = f"""{WITH_NETWORK},
placed AS (
    SELECT id AS station_id, b.component AS network_id, a.component AS piece_id,
           count(*) OVER (PARTITION BY a.component) AS piece_size
    FROM {components_sql("nodes", "hops")} b JOIN {components_sql("open_nodes", "open_hops")} a USING (id))
SELECT * FROM placed
QUALIFY rank() OVER (PARTITION BY network_id ORDER BY piece_size DESC, piece_id) > 1"""

TRANSIT_CRITICAL_STATIONS = f"""{WITH_NETWORK},
floods(removed, start, id) AS (
    SELECT src, dst, dst FROM hops
    UNION
    SELECT removed, start, dst FROM floods JOIN hops ON src = id WHERE dst != removed),
pieces AS (SELECT DISTINCT removed, min(id), count(*) AS size FROM floods GROUP BY removed, start)
SELECT removed AS station_id, count(*) AS piece_count,
       (sum(size) - max(size))::BIGINT AS stranded_count
FROM pieces GROUP BY removed HAVING count(*) > 1"""
