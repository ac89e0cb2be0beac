"""An exact Jaccard self-join of documents on their word shingles.

Words are split on ASCII whitespace, with A-Z lower-cased, and shingles are identified by 64-bit
fingerprints. No step introduces false negatives:

1. Identical texts are deduplicated into one node.
2. Sets with too many shingles that occur in no other set cannot match and are pruned. Counting one
   hash range of the shingles over the whole corpus is enough to prune most sets.
3. The remaining sets sort their shingles by ascending frequency and are bucketed by min-hash into
   families.
4. In a large family, links among the sets near the centroid are inferred from their overlap with it.
5. Families are split into bundles (``SetCluster``). Bundles whose prefixes overlap in a
   block-skipping index are compared through their pivots (see ``set_relations``), unless step 4 has
   already resolved them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_bounds,
    distinct,
    from_list_array,
    splitmix64,
    to_list_array,
)
from knotwork.llm.links import (
    LINK_FIELDS,
    MIN_CHUNK_SIZE,
    chunk_count,
    group_by_content,
    build_clique_links,
    in_tiles,
    build_link_rows,
    compute_linked_groups,
    get_clique_ids,
    with_groups,
)
from knotwork.llm.set_relations import (
    SetCluster,
    build_index_entries,
    probe_posting_lists,
)
from knotwork.llm.tasks import (
    checkpoint,
    digest,
    distinct_texts,
    map_batches,
    map_groups,
    map_texts,
)
from knotwork.llm.text import NON_SPACE, Texts
from knotwork.operators.groups import skew_join, top_per_group, with_group_totals
from knotwork.runtime import Snapshot

# The sampled hash range covers this multiple of the unshared shingles a matching set may have.
_PROOF_MARGIN = 1.6
_BUNDLE_SHINGLES = 1 << 19
_ENTRY_COLUMNS = ("shingle", "size", "reach")


def find_similar_documents(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for every row of ``doc_id, text``.

    Each document is the set of distinct shingles in its full text; a text shorter than a shingle
    yields one. Two rows are linked if ``100 * intersection >= percent * union``. ``n_links`` counts
    directly linked rows, and ``component_id`` is the smallest id in the row's connected component.

    A null or blank text has an empty set and no links. Duplicate rows link to each other; sharing
    only a ``doc_id`` does not create a link. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored.
    """
    rows, groups = _run_similarity_join(docs, shingle_words, percent, count_links=True)
    return with_groups(rows, groups, "doc_id").select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def deduplicate_similar_documents(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each component of ``find_similar_documents``.

    All rows without words are kept, and all columns are preserved.
    """
    _, groups = _run_similarity_join(docs, shingle_words, percent, count_links=False)
    duplicates = checkpoint(groups.filter("NOT leads").select("content")).frame
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.filter(has_words).select(
        F.struct("*").alias("row"), digest("text").alias("content")
    )
    distinct_rows = top_per_group(
        rows, ["content"], [F.asc_nulls_last("row.doc_id")], 1
    )
    deduplicated = distinct_rows.join(duplicates, "content", "left_anti").select(
        "row.*"
    )
    return deduplicated.union(docs.filter(~has_words))


def _run_similarity_join(
    docs: DataFrame, shingle_words: int, percent: int, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id, n_shingles, content`` and the ``compute_linked_groups`` result.

    The groups have ``n_links`` only with ``count_links``; components alone need fewer comparisons.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs at least one word, and percent must be 1 to 100"
        )
    hash_fraction = min(1, _PROOF_MARGIN * (100 - percent) / 100)
    keyed = docs.select("doc_id", "text", digest("text").alias("content"))
    shingled = _with_shingles(
        keyed, ["doc_id", "content"], shingle_words, hash_fraction
    )
    linkable_content = F.expr("if(n_shingles > 0, content, NULL)")
    first_pass = checkpoint(shingled.withColumn("content", linkable_content))
    rows = checkpoint(first_pass.frame.drop("shingles")).frame
    nodes = group_by_content(rows, "doc_id", F.first("n_shingles").alias("n_shingles"))
    candidates = checkpoint(_prune_unlinkable_nodes(nodes, first_pass.frame, percent))
    first_pass.release()

    texts = distinct_texts(docs).join(candidates.frame, "content")
    sets = checkpoint(_with_shingles(texts, ["node", "copies"], shingle_words))
    sorted_sets = checkpoint(_sort_shingles_by_frequency(sets.frame, percent))
    sets.release()
    cliques = _find_cliques(sorted_sets.frame, percent, count_links)
    bundles = checkpoint(_build_bundles(sorted_sets.frame, cliques.frame, percent))
    sorted_sets.release()
    links = _compare(bundles.frame, _find_candidate_pairs(bundles.frame), percent)
    groups = compute_linked_groups(
        nodes, links.union(build_clique_links(cliques.frame))
    )
    for snapshot in (candidates, cliques, bundles):
        snapshot.release()
    return rows, groups if count_links else groups.drop("n_links")


def _with_shingles(
    docs: DataFrame, keep: Sequence[str], shingle_words: int, hash_fraction: float = 1
) -> DataFrame:
    """Add the set size ``n_shingles`` and the ``shingles`` in the lowest ``hash_fraction`` of hashes."""
    max_hash = np.uint64(min(int(hash_fraction * 2**64), 2**64 - 1))

    def compute_shingles(texts: Texts) -> Sequence:
        words = texts.words(NON_SPACE)
        # Zero-pad every text so that a short text still yields one full shingle.
        padded = np.insert(words.hashes, np.repeat(words.bounds[1:], shingle_words), 0)
        hashes = padded.copy()
        for distance in range(1, shingle_words):
            hashes *= GOLDEN_GAMMA
            hashes[:-distance] += padded[distance:]
        hashes, counts = splitmix64(hashes), np.diff(words.bounds)
        starts = words.bounds[:-1] + shingle_words * np.arange(len(texts))
        stops = starts + np.maximum(counts - shingle_words + 1, counts > 0)
        sets = [distinct(hashes[start:stop]) for start, stop in zip(starts, stops)]
        samples = [s[: s.searchsorted(max_hash, "right")].view(np.int64) for s in sets]
        return list(map(len, sets)), _rows_to_list_array(samples)

    return map_texts(
        docs, compute_shingles, "n_shingles bigint, shingles array<bigint>", keep
    )


def _prune_unlinkable_nodes(
    nodes: DataFrame, rows: DataFrame, percent: int
) -> DataFrame:
    """Drop nodes that provably have too many unshared shingles to reach the threshold."""
    owner = F.xxhash64("content").alias("owner")
    postings = rows.select(owner, "shingles").selectExpr(
        "owner", "explode(shingles) AS shingle"
    )
    min_max = F.min("owner").alias("owner"), F.max("owner").alias("last")
    owner_ranges = postings.groupBy("shingle").agg(*min_max)
    unshared_counts = owner_ranges.filter("owner = last").groupBy("owner").count()
    joined = nodes.select("*", owner).join(unshared_counts, "owner", "left")
    linkable = joined.filter(
        f"100 * (n_shingles - coalesce(count, 0)) >= {percent} * n_shingles"
    )
    return linkable.select("content", "node", "copies")


def _sort_shingles_by_frequency(sets: DataFrame, percent: int) -> DataFrame:
    """Return the linkable sets with their ``family`` and shared ``shingles``, rarest first."""
    postings = sets.withColumn("shingle", F.explode("shingles")).drop("shingles")
    shared_counts = postings.groupBy("shingle").count().filter("count > 1")
    sorted_shingles = F.expr(
        "sort_array(collect_list(struct(count, shingle))).shingle AS shingles"
    )
    with_counts = skew_join(postings, shared_counts, "shingle")
    sorted_sets = with_counts.groupBy("node", "n_shingles", "copies").agg(
        sorted_shingles
    )
    linkable = sorted_sets.filter(f"100L * size(shingles) >= {percent} * n_shingles")
    # Min-hash the middle of the frequency order to exclude edits (rare) and boilerplate (common).
    middle = (
        "slice(shingles, int(size(shingles) / 4) + 1, int((size(shingles) + 1) / 2))"
    )
    return linkable.withColumn("family", F.expr(f"array_min({middle})"))


def _compute_family_sizes(sets: DataFrame) -> DataFrame:
    """Return each ``family`` with its number of ``members`` and of task-sized ``parts``."""
    parts = F.greatest(
        chunk_count(F.count("*")), F.ceil(F.sum("n_shingles") / _BUNDLE_SHINGLES)
    )
    return sets.groupBy("family").agg(
        F.count("*").alias("members"), parts.alias("parts")
    )


def _assign_bundles(sets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Hash-partition the sets of each family in ``sizes``, with one ``bundle`` id per part."""
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    return skew_join(sets, sizes, "family").withColumn(
        "bundle", F.xxhash64("family", part)
    )


def _find_majority_shingles(sets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return ``crowd, members, shingle`` for shingles in most sets of most of a family's bundles."""

    def find_majorities(
        batch: pa.RecordBatch, bundles: np.ndarray
    ) -> Iterator[Sequence]:
        majorities = []
        for start, stop in pairwise(bundles):
            shingles = batch["shingles"][start:stop].flatten().to_numpy()
            values, counts = np.unique(shingles, return_counts=True)
            majorities.append(values[2 * counts > stop - start])
        families = batch.select(["family", "members", "parts"]).take(bundles[:-1])
        yield *families.columns, _rows_to_list_array(majorities)

    schema = "family bigint, members bigint, parts bigint, shingle array<bigint>"
    per_bundle = map_groups(
        _assign_bundles(sets, sizes), ["bundle"], find_majorities, schema
    )
    votes = (
        per_bundle.withColumn("shingle", F.explode("shingle"))
        .groupBy(*per_bundle.columns)
        .count()
    )
    majority = votes.filter("2 * count > parts")
    return majority.selectExpr("xxhash64(family) AS crowd", "members", "shingle")


def _find_cliques(sets: DataFrame, percent: int, count_links: bool) -> Snapshot:
    """Return ``node, copies, crowd`` for sets whose links follow from a large family's centroid.

    The overlap of two sets is at least the centroid's size minus the centroid shingles each one
    lacks, so they link if their ``slack`` values sum to 0 or more. With ``count_links``, all sets in
    a clique (``crowd``) link pairwise; otherwise they only need to link to the set with most slack.
    """
    sizes = _compute_family_sizes(sets)
    majority = checkpoint(
        _find_majority_shingles(sets, sizes.filter(f"members > {MIN_CHUNK_SIZE}"))
    )
    centroids = majority.frame.groupBy("crowd").agg(
        F.collect_list("shingle").alias("centre")
    )
    # An edit can move a near-duplicate to another family, keyed by another shingle of the centroid.
    largest = F.expr("max(struct(members, crowd)).crowd AS crowd")
    family_cliques = (
        majority.frame.groupBy(F.col("shingle").alias("family"))
        .agg(largest)
        .join(sizes, "family")
    )

    surplus = "2L * size(array_intersect(shingles, centre)) - size(centre)"
    slack = f"{100 + percent} * ({surplus}) - {2 * percent} * n_shingles AS slack"
    with_centroids = skew_join(
        sets, skew_join(family_cliques, centroids, "crowd"), "family"
    )
    comparable = with_centroids.filter("size(centre) <= 2 * n_shingles")
    scored = checkpoint(comparable.selectExpr("node", "copies", "crowd", slack))
    majority.release()
    if count_links:
        members = scored.frame.filter("slack >= 0")
    else:
        members = with_group_totals(scored.frame, "crowd", most=F.max("slack")).filter(
            "slack >= -most"
        )
    cliques = checkpoint(members.select("node", "copies", "crowd"))
    scored.release()
    return cliques


def _build_bundles(sets: DataFrame, cliques: DataFrame, percent: int) -> DataFrame:
    """Return one row per ``bundle`` with its ``crowd``, ``SetCluster`` fields and index entries."""
    with_cliques = sets.join(cliques.select("node", "crowd"), "node", "left")
    families = with_cliques.withColumn("family", F.coalesce("crowd", "family"))
    assigned = _assign_bundles(families, _compute_family_sizes(families))

    def build_rows(
        batch: pa.RecordBatch, group_bounds: np.ndarray
    ) -> Iterator[Sequence]:
        rows = []
        for start, stop in pairwise(group_bounds):
            members = batch[start:stop]
            nodes, sizes, copies = (
                members[c].to_numpy() for c in ("node", "n_shingles", "copies")
            )
            bounds, shingles = from_list_array(members["shingles"])
            shingle_lists = bounds, shingles.to_numpy()
            bundle = SetCluster.of(nodes, sizes, copies, *shingle_lists)
            rows.append((*bundle, *build_index_entries(sizes, *shingle_lists, percent)))
        keys = batch.select(["bundle", "crowd"]).take(group_bounds[:-1])
        yield *keys.columns, *map(_rows_to_list_array, zip(*rows))

    array_fields = ", ".join(
        f"{name} array<bigint>" for name in (*SetCluster._fields, *_ENTRY_COLUMNS)
    )
    return map_groups(
        assigned, ["bundle"], build_rows, f"bundle bigint, crowd bigint, {array_fields}"
    )


def _find_candidate_pairs(bundles: DataFrame) -> DataFrame:
    """Return the ``low, high`` bundle pairs that may contain a new link, including self-pairs."""

    def probe(batch: pa.RecordBatch, list_bounds: np.ndarray) -> Iterator[Sequence]:
        columns = ("bundle", "side", "size", "reach")
        bundle, side, size, reach = (batch[name].to_numpy() for name in columns)
        bundle_ids, bundle = np.unique(bundle, return_inverse=True)
        clique_ids = get_clique_ids(batch, "bundle")
        for left, right in probe_posting_lists(list_bounds, size, reach):
            low, high = np.sort([bundle[left], bundle[right]], axis=0)
            is_candidate = (side[left] + side[right] == 0) & (
                clique_ids[left] != clique_ids[right]
            )
            pairs = distinct((low * len(bundle_ids) + high)[is_candidate])
            yield bundle_ids[pairs // len(bundle_ids)], bundle_ids[
                pairs % len(bundle_ids)
            ]

    entries = bundles.select("bundle", "crowd", F.inline(F.arrays_zip(*_ENTRY_COLUMNS)))
    postings = in_tiles(entries, ["shingle"], "bundle")
    order = ["size", F.desc("reach")]
    pairs = map_groups(
        postings, ["shingle", "tile"], probe, "low bigint, high bigint", order
    )
    unresolved = bundles.filter("crowd IS NULL AND size(nodes) > 1")
    return pairs.distinct().union(unresolved.select("bundle", "bundle"))


def _compare(bundles: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Compare each pair of bundles and return their links as ``LINK_FIELDS`` rows."""
    for side in ("low", "high"):
        payload = F.struct(*SetCluster._fields).alias(f"{side}_sets")
        pairs = skew_join(
            pairs, bundles.select(F.col("bundle").alias(side), payload), side
        )
    tiles = pairs.selectExpr("low = high AS same", "low_sets", "high_sets")
    return map_batches(tiles, partial(_link_bundles, percent=percent), LINK_FIELDS)


def _link_bundles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[Sequence]:
    for batch in batches:
        link_rows = []
        lows = _unpack_bundles(batch["low_sets"])
        highs = _unpack_bundles(batch["high_sets"])
        for is_self_pair, low, high in zip(batch["same"].to_pylist(), lows, highs):
            left, right = low.links(high, percent)
            if is_self_pair:
                is_ordered = left < right
                link_rows.append(
                    build_link_rows(
                        low.nodes, low.copies, left[is_ordered], right[is_ordered]
                    )
                )
            elif len(left):
                nodes = np.append(low.nodes, high.nodes)
                copies = np.append(low.copies, high.copies)
                link_rows.append(
                    build_link_rows(nodes, copies, left, len(low.nodes) + right)
                )
        if link_rows:
            yield np.ascontiguousarray(np.hstack(link_rows))


def _unpack_bundles(column: pa.StructArray) -> Iterator[SetCluster]:
    fields = (from_list_array(field) for field in column.flatten())
    return map(
        SetCluster,
        *(np.split(values.to_numpy(), bounds[1:-1]) for bounds, values in fields),
    )


def _rows_to_list_array(rows: Sequence[np.ndarray]) -> pa.Array:
    return to_list_array(counts_to_bounds(list(map(len, rows))), np.concatenate(rows))
