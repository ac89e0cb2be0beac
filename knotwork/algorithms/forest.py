"""Approximate top-k search over seeded LSH tables, adding tables until a target recall is met.

In each table, similar rows tend to share a bucket. An oversized bucket is split on the next hash
digit, so dense regions are partitioned more finely (Bawa, Condie and Ganesan, "LSH Forest", 2005).
The cost per row and table is thus independent of input size; only the table count grows, slowly.

Recall is estimated from the number of tables that found each match. A high ratio of matches found
once to matches found twice indicates that many are still missing (Chao, "Estimating the Population
Size for Capture-Recapture Data with Unequal Catchability", 1987).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.tiles import TopKSearch, compute_bucket_sizes
from knotwork.operators.groups import skew_join
from knotwork.runtime import Snapshot, snapshot

HASH_DIGITS = 6
# Scoring a bucket costs probes * indexed rows, so its load is the smaller of the two counts.
BUCKET_LOAD_EXPR = "least(probes, members)"

# Maps entries and table indices to one ``id, probe, indexed, bucket, digits`` row per entry and table.
Hasher = Callable[[DataFrame, range], DataFrame]

_INITIAL_TABLES = 8
_BUCKETS_PER_TILE = 8

log = logging.getLogger(__name__)


def target_bucket_load(search: TopKSearch) -> int:
    """Return the target load per bucket."""
    return max(search.tile_rows // _BUCKETS_PER_TILE, 4 * (search.k + 1))


def search_lsh_forest(
    search: TopKSearch,
    entries: Snapshot,
    hasher: Hasher,
    target_recall: float,
    min_similarity: float,
) -> DataFrame:
    """Return merged top-k matches above ``min_similarity``, with an estimated ``target_recall``."""
    if not 0 < target_recall < 1:
        raise ValueError(f"The recall must lie between 0 and 1, not at {target_recall}")
    tables = range(_INITIAL_TABLES)
    top_matches = None
    num_scored = 0
    payload = entries.frame.selectExpr("id", "probe AS asks", *search.content)
    payload_with_floor = payload.withColumn("floor", F.lit(min_similarity))
    while True:
        hashed = snapshot(
            hasher(entries.frame, tables).withColumn("asks", F.col("probe"))
        )
        bucketed, bucket_sizes = _split_oversized_buckets(
            hashed.frame, target_bucket_load(search)
        )
        # Only ids are bucketed; the payload is joined in after tile assignment. The ids are stored
        # too compactly for Spark to estimate whether they are small enough to broadcast.
        tiles = search.in_tiles(bucketed.drop("digits"), ["bucket"], bucket_sizes.frame)
        tiles_with_payload = tiles.join(
            payload_with_floor.hint("shuffle_hash"), ["id", "asks"]
        )
        matches = search.score(tiles_with_payload, ["bucket"], hashed.rows).withColumn(
            "finds", F.lit(1)
        )
        to_release = [hashed, bucket_sizes]
        if top_matches:
            matches = matches.unionByName(top_matches.frame.drop("rank"))
            to_release.append(top_matches)
        conditions = {"all": "finds > 0", "once": "finds = 1", "twice": "finds = 2"}
        metrics = {
            key: F.expr(f"count_if(src != dst AND {conditions[key]})")
            for key in conditions
        }
        top_matches = snapshot(
            search.merge(matches, F.expr("sum(finds) AS finds")), **metrics
        )
        for stale_snapshot in to_release:
            stale_snapshot.release()

        num_seen, seen_once, seen_twice = map(top_matches.metrics.get, conditions)
        estimated_unseen = seen_once * (seen_once - 1) / (2 * (seen_twice + 1))
        miss_rate = estimated_unseen / max(num_seen + estimated_unseen, 1)
        num_scored = num_scored + (bucket_sizes.metrics["pairs"] or 0)
        log.info(
            "%d tables scored %d pairs; recall is about %.3f",
            tables.stop,
            num_scored,
            1 - miss_rate,
        )
        if miss_rate <= 1 - target_recall:
            return top_matches.frame.drop("finds")
        payload_with_floor = search.with_floor(
            payload, top_matches.frame, min_similarity
        )
        growth_factor = min(3, 1.2 * math.log(1 - target_recall) / math.log(miss_rate))
        tables = range(tables.stop, math.ceil(tables.stop * growth_factor))


def _split_oversized_buckets(
    df: DataFrame, target_load: int
) -> tuple[DataFrame, Snapshot]:
    """Return the rows with their final ``bucket``, and the bucket sizes with a ``pairs`` total.

    Rows with identical digits stay in one bucket regardless of its size; tiling splits that work.
    """
    for digit in range(HASH_DIGITS + 1):
        num_splits = F.expr(f"ceil({BUCKET_LOAD_EXPR} / {target_load})")
        loads = compute_bucket_sizes(df, ["bucket"]).withColumn("parts", num_splits)
        bucket_sizes = snapshot(
            loads, pairs=F.expr("sum(probes * members)"), parts=F.max("parts")
        )
        if digit == HASH_DIGITS or (bucket_sizes.metrics["parts"] or 0) <= 3:
            break
        sub_bucket_expr = (
            f"if(parts IS NULL, bucket, xxhash64(bucket, pmod(digits[{digit}], parts)))"
        )
        power_of_two_expr = "shiftleft(1L, int(ceil(log2(parts)))) AS parts"
        oversized = bucket_sizes.frame.filter("parts > 3").selectExpr(
            "bucket", power_of_two_expr
        )
        df = skew_join(df, oversized, "bucket", "left").withColumn(
            "bucket", F.expr(sub_bucket_expr)
        )
        df = df.drop("parts")
    return df, bucket_sizes
