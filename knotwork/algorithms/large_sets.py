"""Jaccard matching for pairs in which a set is too large to pack into one row.

A large set is stored as one row per item, and pairs are scored by joins over all their items, so
the goal is to generate few candidate pairs. Each set first gets a shortlist, at a cost linear in
its size:

* for each item, it is paired with the few sets that have the longest suffix at that item;
* large sets are paired with those that share MinHash values, aggregated over all their items.

The approximate search stops there. The exact search uses the kth best score so far as a lower
bound (``floor``). Items are partitioned by frequency, and a set's suffix length (``tail``) at an
item counts its items in that partition and later ones. By the pigeonhole principle, sets whose
first shared item is there overlap by at most the shorter suffix. Each item's postings are bucketed
by a signature of suffix length and set size, and a set probes only the buckets that could reach its
lower bound. Frequent items sort last, so most of their long posting lists are pruned.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.tiles import TopKSearch
from knotwork.operators.frames import union_all
from knotwork.operators.groups import skew_join, top_per_group
from knotwork.runtime import materialize, snapshot

_SHORTLIST_PER_MATCH = 3
_NUM_HASH_TABLES = 8
# Number of a table's MinHash values per bucket key; longer bands select more similar sets.
_BAND_LENGTHS = (1, 2, 4)
_PAIR_COLUMNS = ["src", "src_size", "dst", "dst_size"]
# The epsilon lets scores equal to the lower bound pass despite rounding error.
_UPPER_BOUND_FILTER = "least(src_tail, dst_tail) / (src_size + dst_size - least(src_tail, dst_tail)) >= floor - 1E-12"

log = logging.getLogger(__name__)


def add_large_set_matches(
    search: TopKSearch,
    entries: DataFrame,
    items: DataFrame,
    matches: DataFrame,
    exact: bool,
) -> DataFrame:
    """Extend the merged ``matches`` between small ``entries`` with those involving a large set.

    ``items`` holds the ``id, item, part`` rows of the large sets, where ``part`` increases with item
    frequency. Their entries have a ``digest`` instead of ``items``.
    """
    postings = materialize(_build_postings(search, entries, items))
    matches = materialize(matches)
    large_set_items = postings.filter("large").select("item").distinct()
    indexed = skew_join(
        postings.filter("indexed"), large_set_items, "item", "left_semi"
    ).selectExpr(
        "item",
        "id AS dst",
        "size AS dst_size",
        "tail AS dst_tail",
        "large AS dst_large",
    )

    def build_probes(current_matches: DataFrame) -> DataFrame:
        """Build probe rows. Small sets were already compared, so they only probe large sets."""
        dst_large_expr = (
            "explode(if(large, array(true, false), array(true))) AS dst_large"
        )
        probes_with_floor = search.with_floor(
            postings.filter("probe"), current_matches, lowest=0.0
        )
        src_columns = "id AS src", "size AS src_size", "tail AS src_tail"
        return probes_with_floor.selectExpr(
            "item", *src_columns, "floor", dst_large_expr
        )

    def score_and_merge(current_matches: DataFrame, pairs: DataFrame) -> DataFrame:
        new_pairs = snapshot(
            pairs.select(_PAIR_COLUMNS)
            .distinct()
            .join(current_matches, ["src", "dst"], "left_anti")
        )
        log.info("Scoring %d pairs with a large set", new_pairs.rows)
        return search.merge(
            current_matches.drop("rank").unionByName(
                _score_pairs(new_pairs.frame, postings)
            )
        )

    shortlists = _find_candidates_by_top_postings(
        search, build_probes(matches), indexed
    ), _find_candidates_by_minhash(search, postings)
    matches = score_and_merge(
        matches, union_all([*shortlists, _find_duplicate_pairs(entries)])
    )
    if not exact:
        return matches
    matches = materialize(matches)
    return score_and_merge(
        matches, _find_candidates_by_signature(build_probes(matches), indexed)
    )


def _build_postings(
    search: TopKSearch, entries: DataFrame, items: DataFrame
) -> DataFrame:
    """Return ``id, size, probe, indexed, large, item, tail`` for items found in any large set."""
    large_entries = entries.filter("digest IS NOT NULL").select(
        "id", "size", "probe", "indexed"
    )
    part_counts = items.groupBy("id", "part").count().join(large_entries, "id")
    suffix_length_expr = "sum(count) OVER (PARTITION BY id ORDER BY part DESC) AS tail"
    suffix_lengths = part_counts.selectExpr(
        *large_entries.columns, "part", suffix_length_expr, "true AS large"
    )

    exploded = entries.selectExpr("*", "posexplode(items) AS (place, item)").selectExpr(
        *large_entries.columns,
        "item",
        "bigint(size(items) - place) AS tail",
        *(
            f"xxhash64({seed}, slice(items, place + 1, size(items))) AS rest_{seed}"
            for seed in range(2)
        ),
    )
    overlapping = skew_join(
        exploded, items.select("item").distinct(), "item", "left_semi"
    )
    # Among small sets with the same suffix, only the smallest few can be a top-k match.
    suffix_key = ["item", "rest_0", "rest_1"]
    smallest_sets = top_per_group(
        overlapping.filter("indexed"), suffix_key, ["size", "id"], search.k + 1
    )
    small_postings = overlapping.join(
        smallest_sets.select("id", "item", "rank"), ["id", "item"], "left"
    ).selectExpr(
        "id",
        "size",
        "probe",
        "rank IS NOT NULL AS indexed",
        "false AS large",
        "item",
        "tail",
    )
    return small_postings.unionByName(
        skew_join(items, suffix_lengths, ["id", "part"]).drop("part")
    )


def _find_candidates_by_top_postings(
    search: TopKSearch, probes: DataFrame, indexed: DataFrame
) -> DataFrame:
    """For each probe, shortlist the sets that appear most often in its items' top postings."""
    join_key = ["item", "dst_large"]
    order_by = [F.desc("dst_tail"), "dst_size", "dst"]
    pairs = skew_join(
        probes, top_per_group(indexed, join_key, order_by, search.k + 1), join_key
    ).filter(_UPPER_BOUND_FILTER)
    return _select_top_candidates(
        search, pairs, "count / (src_size + dst_size - count)"
    )


def _find_candidates_by_minhash(search: TopKSearch, postings: DataFrame) -> DataFrame:
    """For each large probe, shortlist the large sets that share the most LSH buckets with it."""
    digits = range(max(_BAND_LENGTHS))
    signature_exprs = (
        f"array({', '.join(f'min(xxhash64({table}, {digit}, item))' for digit in digits)})"
        for table in range(_NUM_HASH_TABLES)
    )
    large_sets = postings.filter("large").groupBy("id", "size", "probe", "indexed")
    signatures = large_sets.agg(
        F.expr(f"array({', '.join(signature_exprs)}) AS tables")
    )
    bucket_exprs = ", ".join(
        f"xxhash64(slice(digits, 1, {length}))" for length in _BAND_LENGTHS
    )
    per_table = signatures.selectExpr("*", "explode(tables) AS digits")
    bucketed = per_table.selectExpr("*", f"explode(array({bucket_exprs})) AS bucket")
    indexed = bucketed.filter("indexed").selectExpr(
        "bucket", "id AS dst", "size AS dst_size"
    )
    sampled = top_per_group(
        indexed, ["bucket"], [F.xxhash64("bucket", "dst")], 2 * (search.k + 1)
    )
    probes = bucketed.filter("probe").selectExpr(
        "bucket", "id AS src", "size AS src_size"
    )
    return _select_top_candidates(search, skew_join(probes, sampled, "bucket"), "count")


def _select_top_candidates(
    search: TopKSearch, pairs: DataFrame, score_expr: str
) -> DataFrame:
    pair_counts = pairs.groupBy(_PAIR_COLUMNS).count()
    limit = _SHORTLIST_PER_MATCH * (search.k + 1)
    return top_per_group(
        pair_counts, ["src"], [F.expr(score_expr).desc(), "dst"], limit
    )


def _find_duplicate_pairs(entries: DataFrame) -> DataFrame:
    """Pair each large probe with the few indexed sets that share its digest, including itself."""
    probes = entries.filter("probe").selectExpr(
        "digest", "id AS src", "size AS src_size"
    )
    indexed = entries.filter("indexed").selectExpr(
        "digest", "id AS dst", "size AS dst_size"
    )
    return probes.join(indexed, "digest")


def _find_candidates_by_signature(probes: DataFrame, indexed: DataFrame) -> DataFrame:
    """Return every pair that could reach the probe's ``floor`` from its first shared item."""
    signature_expr = "floor(2 * log2(dst_tail)) * 1000 + floor(2 * log2(dst_size))"
    bucketed = indexed.selectExpr("*", f"{signature_expr} AS signature")
    join_key = ["item", "dst_large"]
    bucket_bounds = bucketed.groupBy(*join_key, "signature").agg(
        F.expr("max(dst_tail) AS dst_tail"), F.expr("min(dst_size) AS dst_size")
    )
    candidate_buckets = (
        skew_join(probes, bucket_bounds, join_key)
        .filter(_UPPER_BOUND_FILTER)
        .drop("dst_tail", "dst_size")
    )
    return skew_join(candidate_buckets, bucketed, [*join_key, "signature"]).filter(
        _UPPER_BOUND_FILTER
    )


def _score_pairs(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Return ``src, dst, similarity``, looking up the smaller set's items in the larger set."""
    oriented = pairs.selectExpr(
        "*",
        "if(src_size <= dst_size, src, dst) AS smaller",
        "if(src_size <= dst_size, dst, src) AS larger",
    )
    smaller_items = skew_join(
        oriented, postings.selectExpr("id AS smaller", "item"), "smaller"
    )
    larger_items = postings.filter("large").selectExpr("id AS larger", "item")
    overlaps = (
        skew_join(smaller_items, larger_items, ["larger", "item"], "left_semi")
        .groupBy(_PAIR_COLUMNS)
        .count()
    )
    return overlaps.selectExpr(
        "src", "dst", "count / (src_size + dst_size - count) AS similarity"
    )
