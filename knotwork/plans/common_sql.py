"""Shared helpers for the DuckDB reference queries. Each returns a subquery."""


def components_sql(nodes: str, edges: str) -> str:
    """Build SQL for the weakly connected components of ``nodes(id)`` and ``edges(src, dst)``.

    The subquery returns ``id, component``.
    """
    return f"""(
    WITH RECURSIVE
    arcs AS (SELECT src, dst FROM {edges} UNION SELECT dst, src FROM {edges}),
    smallest(id, component) USING KEY (id) AS (
        SELECT id, id FROM {nodes}
        UNION ALL
        SELECT a.dst, min(s.component)
        FROM smallest s JOIN arcs a ON a.src = s.id JOIN recurring.smallest held ON held.id = a.dst
        WHERE s.component < held.component GROUP BY a.dst)
    SELECT * FROM smallest)"""


def cycles_sql(edges: str) -> str:
    """Build SQL for the strongly connected components of ``edges(src, dst)``.

    The subquery returns ``id, component, size`` and excludes single-node components.
    """
    return f"""(
    WITH RECURSIVE reaches(a, b) AS (
        SELECT src, dst FROM {edges}
        UNION
        SELECT r.a, e.dst FROM reaches r JOIN {edges} e ON e.src = r.b)
    SELECT x.a AS id, min(x.b) AS component, count(*) AS size
    FROM reaches x JOIN reaches y ON x.a = y.b AND x.b = y.a GROUP BY x.a HAVING count(*) > 1)"""


def pagerank_sql(nodes: str, edges: str) -> str:
    """Build SQL for PageRank on ``nodes(id)`` and ``edges(src, dst, weight)``.

    The subquery returns ``id, score`` after 20 iterations.
    """
    return f"""(
    WITH RECURSIVE
    shares AS (
        SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share FROM {edges}
        UNION ALL
        SELECT id, id, 0 FROM {nodes}),
    scores(step, id, score) AS (
        SELECT 0, id, 0.15::DOUBLE FROM {nodes}
        UNION ALL
        SELECT step + 1, dst, 0.15 + 0.85 * sum(share * score)
        FROM scores JOIN shares ON src = id WHERE step < 20 GROUP BY step, dst)
    SELECT id, score FROM scores WHERE step = 20)"""
