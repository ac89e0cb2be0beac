"""DuckDB reference query for the input audit."""

from knotwork.plans.audit.queries import EDGE_TABLES

GRAPH_INPUT_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS edge_table, count(*) AS edge_rows,
           count(*) FILTER (null_end) AS null_end_rows,
           count(*) FILTER (NOT null_end AND NOT sound) AS dangling_rows,
           count(*) FILTER (sound) AS sound_rows,
           count(*) FILTER (sound AND a = b AND {source.table == target.table}) AS self_loop_rows,
           count(DISTINCT (a, b)) FILTER (sound) AS distinct_pairs,
           (SELECT count(*) FROM (
                SELECT 1 FROM {source.table} GROUP BY {source.key} HAVING count(*) > 1))
           AS repeated_node_ids
    FROM (SELECT {source.column} AS a, {target.column} AS b, a IS NULL OR b IS NULL AS null_end,
                 a IN (SELECT {source.key} FROM {source.table})
                 AND b IN (SELECT {target.key} FROM {target.table}) AS sound
          FROM {table})""" for table, (source, target) in EDGE_TABLES.items())
