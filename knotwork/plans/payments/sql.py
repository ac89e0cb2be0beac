"""DuckDB reference SQL for the payment queries, written for clarity rather than performance."""

from knotwork.plans.common_sql import components_sql, cycles_sql, pagerank_sql


def _card_links_sql(edges: str) -> str:
    return f"""
    SELECT t.src_id, t.dst_id, count(DISTINCT a.dst_id) AS shared
    FROM {edges} t
    JOIN {edges} a ON a.src_id = t.src_id AND a.rel_type = 'HAS_CC'
    JOIN {edges} b ON b.src_id = t.dst_id AND b.rel_type = 'HAS_CC' AND b.dst_id = a.dst_id
    WHERE t.rel_type = 'P2P' AND a.edge_id != b.edge_id AND t.src_id IN (SELECT id FROM users)
    GROUP BY ALL"""


def _id_links_sql(edges: str) -> str:
    return f"""
    WITH personal AS (
        SELECT * FROM {edges} WHERE rel_type IN ('HAS_CC', 'USED')
        AND dst_id IN (SELECT dst_id FROM {edges} GROUP BY dst_id HAVING count(*) <= 10)),
    owned AS (
        SELECT src_id AS id, list(DISTINCT dst_id) AS ids FROM {edges}
        WHERE rel_type IN ('HAS_CC', 'USED', 'HAS_IP') GROUP BY src_id)
    SELECT DISTINCT a.src_id, b.src_id AS dst_id, len(list_intersect(x.ids, y.ids)) AS shared
    FROM personal a JOIN personal b ON a.dst_id = b.dst_id AND a.src_id < b.src_id
    JOIN owned x ON x.id = a.src_id JOIN owned y ON y.id = b.src_id
    WHERE shared > 2 AND a.src_id IN (SELECT id FROM users)"""


def _links_sql(edges: str) -> str:
    return f"""
    SELECT src_id, dst_id, 'P2P_WITH_SHARED_CARD' AS rel_type FROM ({_card_links_sql(edges)})
    UNION ALL
    SELECT src_id, dst_id, 'SHARED_IDS' FROM ({_id_links_sql(edges)})"""


WITH_GRAPH = """
WITH RECURSIVE
users AS (
    SELECT node_id AS id, coalesce(fraud_money_transfer = 1, false) AS flagged, *
    FROM pay_nodes WHERE list_contains(node_labels, 'User')),
transfers AS (
    SELECT *, src_id AS src, dst_id AS dst, 1 AS weight,
           CASE WHEN isfinite(total_amount) THEN total_amount ELSE 0 END AS money
    FROM pay_edges WHERE rel_type = 'P2P'),
held AS (
    SELECT DISTINCT src_id, dst_id, rel_type FROM pay_edges
    WHERE rel_type IN ('HAS_CC', 'USED', 'HAS_IP')),
rarely_held AS (
    SELECT DISTINCT src_id, dst_id FROM held
    WHERE dst_id IN (SELECT dst_id FROM pay_edges GROUP BY dst_id HAVING count(*) <= 10))"""

WITH_GROUPS = f"""{WITH_GRAPH},
links AS (
    SELECT least(src_id, dst_id) AS src, greatest(src_id, dst_id) AS dst, rel_type
    FROM ({_links_sql("pay_edges")}) WHERE src_id != dst_id AND dst_id IN (SELECT id FROM users)),
grouped AS (
    SELECT id, flagged, node_labels, component AS wcc_id,
           bool_or(flagged) OVER (PARTITION BY component) AS at_risk
    FROM users JOIN {components_sql("users", "links")} USING (id))"""

_BOTH_ENDS = (
    "transfers LEFT JOIN grouped s ON s.id = src LEFT JOIN grouped d ON d.id = dst"
)

FRAUD_RING_JOB = f"""{WITH_GROUPS}
SELECT id AS user_id, flagged, wcc_id, CASE WHEN at_risk THEN 1 END AS fraud_risk FROM grouped"""

FRAUD_FLAG_USERS = f"""{WITH_GRAPH}
SELECT fraud_money_transfer, count(*) AS user_count,
       count(*) FILTER (flagged OR list_contains(node_labels, 'FlaggedUser')) AS labelled_count
FROM users GROUP BY fraud_money_transfer"""

FRAUD_SHARED_CARD_LINKS = f"""{WITH_GRAPH}
SELECT src_id, dst_id, shared AS shared_cards FROM ({_card_links_sql("pay_edges")})"""

FRAUD_SHARED_ID_LINKS = f"""{WITH_GRAPH}
SELECT src_id, dst_id, shared AS shared_count FROM ({_id_links_sql("pay_edges")})"""

GRAPH_MERGE_DERIVED_EDGES = f"""{WITH_GRAPH},
older AS (SELECT * FROM pay_edges WHERE created_at < TIMESTAMP '2024-10-01'),
runs AS (
    SELECT *, 1 AS run FROM ({_links_sql("older")}) UNION ALL SELECT *, 2 FROM ({_links_sql("pay_edges")}))
SELECT src_id, dst_id, rel_type,
       CASE WHEN min(run) = 2 THEN 'created' WHEN max(run) = 1 THEN 'kept' ELSE 'matched' END
       AS merge_state
FROM runs GROUP BY src_id, dst_id, rel_type"""

FRAUD_LINK_PROJECTION = f"""{WITH_GROUPS}
SELECT id AS source_id, dst AS target_id, rel_type FROM users LEFT JOIN links ON src = id"""

FRAUD_ENTITY_RESOLUTION = f"""{WITH_GROUPS}
SELECT wcc_id, list(id ORDER BY id) AS member_ids, count(*) AS member_count,
       count(*) FILTER (flagged) AS flagged_count
FROM grouped GROUP BY wcc_id"""

FRAUD_RISK_PROPAGATION = f"""{WITH_GROUPS}
SELECT id AS user_id, wcc_id,
       list_sort(list_distinct(node_labels || ['FraudRiskUser', if(flagged, 'FlaggedUser', NULL)]))
       AS node_labels,
       NOT flagged AS newly_found
FROM grouped WHERE at_risk"""

FRAUD_RISK_SUMMARY = f"""{WITH_GROUPS}
SELECT count(*) AS user_count, count(*) FILTER (flagged) AS flagged_count,
       count(*) FILTER (flagged AND size = 1) AS flagged_alone_count,
       count(*) FILTER (at_risk AND NOT flagged) AS newly_found_count,
       round(newly_found_count / nullif(flagged_count, 0), 3) AS increase,
       round(newly_found_count / nullif(user_count, 0), 3) AS share_of_users
FROM (SELECT *, count(*) OVER (PARTITION BY wcc_id) AS size FROM grouped)"""

FRAUD_COMMUNITY_REPORT = f"""{WITH_GROUPS},
sizes AS (SELECT count(*) AS n, count(*) FILTER (at_risk) AS risky FROM grouped GROUP BY wcc_id)
SELECT CASE WHEN n <= 3 THEN ' ' || n WHEN n <= 10 THEN ' 4-10' WHEN n <= 50 THEN '11-50'
            ELSE '>50' END AS component_size,
       count(*) AS number_of_components, sum(n)::BIGINT AS total_user_count,
       sum(risky)::BIGINT AS fraud_user_count
FROM sizes GROUP BY 1"""

FRAUD_FLAGGED_FLOW_SHARE = f"""{WITH_GROUPS}
SELECT round(sum(if(s.at_risk AND d.at_risk, money, 0)) / nullif(sum(money), 0), 3) AS p
FROM {_BOTH_ENDS} WHERE (s.flagged IS TRUE) != (d.flagged IS TRUE)"""

FRAUD_TOTAL_FLOW_SHARE = f"""{WITH_GROUPS}
SELECT round(sum(if(s.at_risk AND NOT s.flagged, money, 0)
                 + if(d.at_risk AND NOT d.flagged AND src != dst, money, 0))
             / nullif(sum(money) FILTER (s.id IS NOT NULL), 0), 3) AS p
FROM {_BOTH_ENDS}"""

FRAUD_RING_MONEY_PROFILE = f"""{WITH_GROUPS},
moves AS (SELECT s.wcc_id AS payer, d.wcc_id AS payee, money FROM {_BOTH_ENDS}),
rings AS (SELECT wcc_id, count(*) AS member_count FROM grouped WHERE at_risk GROUP BY wcc_id)
SELECT wcc_id, member_count,
       round(coalesce(sum(money) FILTER (payer = payee), 0), 2) AS amount_inside,
       round(coalesce(sum(money) FILTER (payer IS DISTINCT FROM wcc_id), 0), 2) AS amount_in,
       round(coalesce(sum(money) FILTER (payee IS DISTINCT FROM wcc_id), 0), 2) AS amount_out
FROM rings LEFT JOIN moves ON wcc_id IN (payer, payee) GROUP BY wcc_id, member_count"""

FRAUD_DISTANCE_TO_FLAGGED = f"""{WITH_GRAPH},
arcs AS (SELECT src, dst FROM transfers UNION SELECT dst, src FROM transfers),
nearest(id, hops, origin) USING KEY (id) AS (
    SELECT id, 0, id FROM users WHERE flagged
    UNION ALL
    SELECT dst, min(hops) + 1, min(origin) FROM nearest JOIN arcs ON src = id
    WHERE dst NOT IN (SELECT id FROM recurring.nearest) GROUP BY dst)
SELECT id AS user_id, hops, origin AS nearest_flagged_id FROM users LEFT JOIN nearest USING (id)"""

FRAUD_RISK_EVIDENCE_PATHS = f"""{WITH_GROUPS},
steps AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
chains(id, ids) USING KEY (id) AS (
    SELECT id, [id] FROM users WHERE flagged
    UNION ALL
    SELECT dst, min([dst] || ids) FROM chains JOIN steps ON src = id
    WHERE dst NOT IN (SELECT id FROM recurring.chains) GROUP BY dst)
SELECT id AS user_id, ids[-1] AS flagged_id, (len(ids) - 1)::INT AS hops, ids AS chain_ids
FROM chains WHERE len(ids) > 1"""

USER_IDENTIFIER_SIMILARITY = f"""{WITH_GRAPH},
owned AS (SELECT id, list(DISTINCT dst_id) AS ids FROM held JOIN users ON id = src_id GROUP BY id),
scored AS (
    SELECT DISTINCT x.id AS user_id, y.id AS peer_id,
           len(list_intersect(x.ids, y.ids)) / len(list_distinct(x.ids || y.ids)) AS similarity
    FROM rarely_held a JOIN rarely_held b ON a.dst_id = b.dst_id AND a.src_id != b.src_id
    JOIN owned x ON x.id = a.src_id JOIN owned y ON y.id = b.src_id)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, peer_id))::INT
       AS peer_rank,
       peer_id, similarity
FROM scored QUALIFY peer_rank <= 10"""

GRAPH_LABEL_COUNTS = """
SELECT node_label, count(*) AS node_count
FROM (SELECT unnest(list_distinct(node_labels)) AS node_label FROM pay_nodes) GROUP BY node_label"""

GRAPH_EDGE_TYPE_COUNTS = """
SELECT rel_type, count(*) AS relationship_count FROM pay_edges GROUP BY rel_type"""

GRAPH_HUB_NODES = """
SELECT dst_id AS node_id, count(*) AS in_degree, count(DISTINCT src_id) AS source_count,
       list_sort(list(DISTINCT rel_type)) AS rel_types
FROM pay_edges GROUP BY dst_id HAVING count(*) > 10"""

GRAPH_EXPAND_TRANSFERS = f"""{WITH_GRAPH}
SELECT edge_id, src_id, dst_id, total_amount, s.fraud_money_transfer AS src_flag,
       d.fraud_money_transfer AS dst_flag, d.node_labels AS dst_labels
FROM transfers JOIN users s ON s.id = src JOIN pay_nodes d ON d.node_id = dst"""

GRAPH_USER_EXCHANGE_TOTALS = f"""{WITH_GRAPH},
seen AS (
    SELECT src AS own, dst AS other, money FROM transfers
    UNION ALL
    SELECT dst, src, money FROM transfers WHERE src != dst)
SELECT u.id AS user_id, count(other) AS transfer_count, count(DISTINCT other) AS partner_count,
       round(coalesce(sum(money), 0), 2) AS amount,
       round(coalesce(sum(money) FILTER (p.flagged), 0), 2) AS flagged_amount
FROM users u LEFT JOIN seen ON own = u.id LEFT JOIN users p ON p.id = other GROUP BY u.id"""

GRAPH_OPTIONAL_FLAGGED_PAYEES = f"""{WITH_GRAPH},
suspect AS (FROM transfers WHERE src != dst AND dst IN (SELECT id FROM users WHERE flagged))
SELECT id AS user_id, edge_id, dst AS payee_id, total_amount
FROM users LEFT JOIN suspect ON src = id"""

GRAPH_SHARED_NEIGHBOR_PAIRS = f"""{WITH_GRAPH}
SELECT a.src_id AS first_id, b.src_id AS second_id, list(a.dst_id ORDER BY a.dst_id) AS shared_ids,
       count(*) AS shared_count
FROM rarely_held a JOIN rarely_held b ON a.dst_id = b.dst_id AND a.src_id < b.src_id GROUP BY ALL"""

GRAPH_PAIR_COMMON_NEIGHBORS = f"""{WITH_GRAPH}
SELECT src AS src_id, dst AS dst_id, count(*) FILTER (a.rel_type = 'HAS_CC') AS shared_cards,
       count(*) FILTER (a.rel_type = 'USED') AS shared_devices,
       count(*) FILTER (a.rel_type = 'HAS_IP') AS shared_ips
FROM (SELECT DISTINCT src, dst FROM transfers WHERE src != dst)
JOIN held a ON a.src_id = src
JOIN held b ON b.src_id = dst AND b.dst_id = a.dst_id AND b.rel_type = a.rel_type
GROUP BY src, dst"""

GRAPH_PROPERTY_PROJECTION = """
WITH kept AS (SELECT * FROM pay_nodes WHERE fraud_money_transfer IS NOT NULL)
SELECT s.node_id AS source_id, d.node_id AS target_id, s.fraud_money_transfer AS source_flag,
       d.fraud_money_transfer AS target_flag, s.node_labels AS source_labels,
       d.node_labels AS target_labels
FROM kept s LEFT JOIN (pay_edges JOIN kept d ON d.node_id = dst_id) ON s.node_id = src_id"""

GRAPH_WRITE_NODE_PROPERTY = f"""{WITH_GRAPH}
SELECT node_id, node_labels, guid, fraud_money_transfer,
       nullif((SELECT count(*) FROM transfers WHERE src = id), 0) AS transfers_sent
FROM users"""

GRAPH_SAVE_REPLACE = f"""{WITH_GRAPH}
SELECT 2 AS step_no, true AS graph_exists, (SELECT count(*) FROM pay_nodes) AS node_count,
       count(*) AS edge_count, count(DISTINCT rel_type) AS type_count
FROM pay_edges
UNION ALL
SELECT 3, true, (SELECT count(*) FROM users), count(*), count(DISTINCT rel_type) FROM transfers
WHERE src IN (SELECT id FROM users) AND dst IN (SELECT id FROM users)
UNION ALL
VALUES (1, false, NULL, NULL, NULL), (4, false, NULL, NULL, NULL)"""

GRAPH_WEAK_COMPONENTS = f"""
WITH nodes AS (SELECT node_id AS id FROM pay_nodes),
edges AS (SELECT src_id AS src, dst_id AS dst FROM pay_edges)
SELECT id AS node_id, component, count(*) OVER (PARTITION BY component) AS component_size
FROM {components_sql("nodes", "edges")}"""

TRANSFER_CYCLES = f"""{WITH_GRAPH},
pairs AS (SELECT DISTINCT src, dst FROM transfers)
SELECT id AS node_id, component, size AS component_size FROM {cycles_sql("pairs")}"""

TRANSFER_PAGERANK = f"""{WITH_GRAPH},
accounts AS (SELECT src AS id FROM transfers UNION SELECT dst FROM transfers)
SELECT id AS node_id, score FROM {pagerank_sql("accounts", "transfers")}"""
