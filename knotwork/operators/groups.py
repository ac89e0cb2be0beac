"""Per-group operators that tolerate skewed keys.

A window partitioned by a key sends the key's whole group to one task. These operators aggregate
instead, which reduces hot keys on the map side, and join back in a way that Spark can split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join of ``df`` to a per-key table that lets Spark split skewed partitions.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. A plain join reuses the partitioning of an aggregate on the same key, and so
    stays skewed. Null-safe equality partitions on different expressions, which forces the shuffle.
    """
    join_keys = [on] if isinstance(on, str) else on
    aliases = {key: f"_other_{key}" for key in join_keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_group_totals(
    df: DataFrame, keys: str | Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to all of its rows. ``df`` is read twice."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return skew_join(df, df.groupBy(keys).agg(*agg_exprs), keys)


def relabel_by_min_id(members_df: DataFrame, group_col: str) -> DataFrame:
    """Return ``id`` and ``group_col``, with each group relabelled by its minimum id."""
    min_id_df = with_group_totals(members_df, group_col, smallest=F.min("id"))
    return min_id_df.selectExpr("id", f"smallest AS {group_col}")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle (by default for ``k`` up to 1000), so a hot
    key shuffles only ``k`` rows from each map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows overall, with a 1-based rank as the first column."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def with_ranked_list(
    nodes: DataFrame, ranked_df: DataFrame, output_col: str
) -> DataFrame:
    """Add each node's top-k rows (``src, rank, ...``) as a possibly empty array of structs."""
    fields = ", ".join(f"`{c}`" for c in ranked_df.columns if c not in ("src", "rank"))
    sorted_list = F.expr(
        f"sort_array(collect_list(struct(rank, {fields}))) AS {output_col}"
    )
    lists_df = ranked_df.groupBy(F.col("src").alias("id")).agg(sorted_list)
    return nodes.join(lists_df, "id", "left").withColumn(
        output_col, F.coalesce(output_col, F.array())
    )
