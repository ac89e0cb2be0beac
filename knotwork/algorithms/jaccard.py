"""Top-k node similarity by the Jaccard index of out-neighbour sets.

The exact search sorts each set by ascending item frequency and scores a pair at its first shared
item, where only the two *suffixes* starting at that item can overlap. Two pruning rules prevent a
frequent item from pairing up all the sets that contain it:

* Among sets with the same suffix, only the smallest few can be a top-k match. An item that occurs
  in nearly every set sorts last, so its bucket shrinks to a few rows.
* A suffix covering a fraction s of its set cannot score above s (the prefix filter of Xiao et al.,
  "Top-k Set Similarity Joins", 2009). Long suffixes are searched first, and a short one only if it
  could still improve on their matches.

The approximate search compares sets that share a MinHash bucket (see ``forest``). Its cost is
close to linear, and the reported scores are exact.

Both searches pack each set into one row. Sets too large for that are handled by ``large_sets``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.blocks import encode
from knotwork.algorithms.forest import HASH_DIGITS, search_lsh_forest
from knotwork.algorithms.large_sets import add_large_set_matches
from knotwork.algorithms.tiles import TILE_ROWS, TopKSearch
from knotwork.operators.frames import union_all
from knotwork.operators.groups import skew_join, top_per_group
from knotwork.runtime import Snapshot, materialize, snapshot

TOP_K = 10
# Larger sets are never packed into one row; they are scored by joins instead.
MAX_PACKED_SET = 1024

_LONG_TAIL_SHARE = 0.5
_TARGET_RECALL = 0.9
# Item sort key: frequency first, with equally frequent items hashed into 16 partitions.
_PART_EXPR = "holders * 16 + pmod(xxhash64(item), 16)"
# Any overlap scores far above this threshold, so it only excludes disjoint sets.
_MIN_SIMILARITY = 1e-9
_ITEMS_PER_PRODUCT = 2048


def node_similarity(
    edges: DataFrame,
    k: int = TOP_K,
    *,
    among: DataFrame | None = None,
    exact: bool = True,
    tile_rows: int = TILE_ROWS,
    max_packed_set: int = MAX_PACKED_SET,
) -> DataFrame:
    """Return ``src, rank, dst, similarity`` for up to ``k`` most similar sources per edge source.

    Only nodes that share a target can match. Ties are broken by the smaller id, so the result need
    not be symmetric. Parallel edges are deduplicated. If ``exact`` is false, some matches may be
    missed, but the result is deterministic. If ``among`` is given, its ``id`` values are the
    candidates and all other nodes are the queries.
    """
    item_stats = _compute_item_stats(edges)
    has_large_sets = (item_stats.metrics["largest"] or 0) > max_packed_set
    shared_items = item_stats.frame.filter("holders > 1").selectExpr(
        "id", "size", "item", f"{_PART_EXPR} AS part"
    )
    small_set_items, large_set_items = (
        shared_items.filter(f"size {op} {max_packed_set}") for op in ("<=", ">")
    )
    items_by_frequency = F.expr(
        "sort_array(collect_list(struct(part, item))).item AS items"
    )
    sets = small_set_items.groupBy("id", "size").agg(items_by_frequency)
    if has_large_sets:
        digest = F.array(
            *(F.bit_xor(F.xxhash64(F.lit(seed), "size", "item")) for seed in range(2))
        )
        sets = union_all(
            [sets, large_set_items.groupBy("id", "size").agg(digest.alias("digest"))]
        )

    search = TopKSearch(
        sets.columns[1:], _compute_jaccard_matrix, k, decimals=15, tile_rows=tile_rows
    )
    candidates, queries = sets, None
    if among is not None:
        among = among.select("id").distinct()
        candidates, queries = (
            sets.join(among, "id", how) for how in ("left_semi", "left_anti")
        )
    entries = snapshot(search.entries(candidates, queries))
    packed_entries = (
        snapshot(entries.frame.filter("items IS NOT NULL"))
        if has_large_sets
        else entries
    )
    if exact:
        matches = search.merge(
            _search_by_suffixes(search, packed_entries.frame, item_stats)
        )
    else:
        matches = search_lsh_forest(
            search, packed_entries, _compute_minhashes, _TARGET_RECALL, _MIN_SIMILARITY
        )
    if has_large_sets:
        matches = add_large_set_matches(
            search, entries.frame, large_set_items.drop("size"), matches, exact
        )
    return search.share_out(
        sets if queries is None else queries, entries.frame, matches
    )


def _compute_item_stats(edges: DataFrame) -> Snapshot:
    """Return distinct ``id, item`` rows with the set ``size`` and item frequency (``holders``)."""
    valid_edges = edges.filter("src IS NOT NULL AND dst IS NOT NULL")
    set_items = valid_edges.selectExpr("src AS id", "dst AS item").distinct()
    with_size = skew_join(
        set_items, set_items.groupBy("id").agg(F.expr("count(*) AS size")), "id"
    )
    with_frequency = skew_join(
        with_size, set_items.groupBy("item").agg(F.expr("count(*) AS holders")), "item"
    )
    return snapshot(with_frequency, largest=F.max("size"), crowding=F.avg("holders"))


def _search_by_suffixes(
    search: TopKSearch, entries: DataFrame, item_stats: Snapshot
) -> DataFrame:
    probes = entries.filter("probe")
    suffixes = _explode_suffixes(probes.withColumn("floor", F.lit(0.0)))
    indexed = _explode_suffixes(entries.filter("indexed"))
    indexed = top_per_group(indexed, ["item", "items"], ["size", "id"], search.k + 1)
    if (item_stats.metrics["crowding"] or 0) <= search.tile_rows / 2:
        return search.compare(suffixes, indexed, ["item"], item_stats.rows)

    indexed = materialize(indexed)
    suffix_ratio_expr = "size(items) / size"
    long_suffixes = suffixes.filter(f"{suffix_ratio_expr} > {_LONG_TAIL_SHARE}")
    matches = materialize(
        search.merge(search.compare(long_suffixes, indexed, ["item"], item_stats.rows))
    )
    suffixes_with_floor = _explode_suffixes(
        search.with_floor(probes, matches, lowest=0.0)
    )
    short_suffixes = suffixes_with_floor.filter(
        f"{suffix_ratio_expr} BETWEEN floor AND {_LONG_TAIL_SHARE}"
    )
    return matches.drop("rank").unionByName(
        search.compare(short_suffixes, indexed, ["item"], item_stats.rows)
    )


def _explode_suffixes(sets: DataFrame) -> DataFrame:
    """Return one row per set and ``item``, with ``items`` sliced to the suffix starting there."""
    exploded = sets.selectExpr("*", "posexplode(items) AS (place, item)")
    return exploded.withColumn("items", F.expr("slice(items, place + 1, size(items))"))


def _compute_minhashes(entries: DataFrame, tables: range) -> DataFrame:
    """Compute one MinHash value per digit and table. Each table starts as a single bucket."""
    minhash_exprs = (
        f"array_min(transform(items, x -> xxhash64(table, {d}, x)))"
        for d in range(HASH_DIGITS)
    )
    per_table = entries.selectExpr(
        "*", f"explode(sequence({tables[0]}L, {tables[-1]}L)) AS table"
    )
    digits_expr = f"array({', '.join(minhash_exprs)}) AS digits"
    return per_table.selectExpr(
        "id", "probe", "indexed", "table AS bucket", digits_expr
    )


def _compute_jaccard_matrix(probes: pa.Table, indexed: pa.Table) -> np.ndarray:
    """Compute pairwise Jaccard scores by multiplying indicator matrices over the shared items."""
    sides = (probes, indexed)
    _, item_codes = encode(*(pc.list_flatten(side["items"]) for side in sides))
    row_indices = [
        pc.list_parent_indices(side["items"].combine_chunks()).to_numpy()
        for side in sides
    ]
    shared_items = np.intersect1d(*item_codes)
    overlap = np.zeros((probes.num_rows, indexed.num_rows))
    for start in range(0, len(shared_items), _ITEMS_PER_PRODUCT):
        columns = shared_items[start : start + _ITEMS_PER_PRODUCT]
        left, right = (
            np.zeros((side.num_rows, len(columns)), np.float32) for side in sides
        )
        for matrix, rows, codes in zip((left, right), row_indices, item_codes):
            in_batch = np.isin(codes, columns)
            matrix[rows[in_batch], np.searchsorted(columns, codes[in_batch])] = 1
        overlap += left @ right.T
    return overlap / (
        probes["size"].to_numpy()[:, None] + indexed["size"].to_numpy() - overlap
    )
