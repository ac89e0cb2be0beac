"""Detect and remove benchmark passages in training text.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching
ignores ASCII case, punctuation and spacing. Documents are scanned without a shuffle, using a
broadcast suffix automaton of the test items. Items that do not fit in one automaton are matched only
against the candidate texts from ``window_sieve``, and their findings are joined to the documents once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.arrays import (
    counts_to_bounds,
    from_list_array,
    bounds_to_row_indices,
    to_list_array,
)
from knotwork.llm.suffix_automaton import SuffixAutomaton
from knotwork.llm.tasks import (
    checkpoint,
    digest,
    distinct_texts,
    map_texts,
    named,
    broadcast_model,
    unique_column_name,
)
from knotwork.llm.text import (
    ALPHANUMERIC,
    SPANS_TYPE,
    Texts,
    from_span_lists,
    maximal_runs,
    split_around_spans,
    to_span_lists,
)
from knotwork.llm.window_sieve import find_candidate_texts
from knotwork.operators.frames import union_all
from knotwork.operators.groups import skew_join
from knotwork.runtime import Snapshot

_FINDINGS_TYPE = (
    "struct<n_words: bigint, n_hit: bigint, longest_match: bigint, "
    f"item_ids: array<string>, spans: {SPANS_TYPE}>"
)
_EMPTY_FINDINGS_EXPR = f"CAST(struct(0, 0, 0, array(), array()) AS {_FINDINGS_TYPE})"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    keep_columns: Sequence[str] = ("doc_id",),
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each row's ``keep_columns`` and the overlap between its full ``text`` and ``items``.

    Every run of ``window`` consecutive words in an item (``item_id, text``) is a window. A shorter
    item is a single window, and an item without words has none. The added columns are ``n_words``;
    ``n_hit``, the number of words covered by a matched window; ``spans``, the UTF-8 byte ranges of
    the matches, merged where they overlap; ``item_ids``, the distinct ids of the matched items as
    sorted strings; and ``longest_match``, the longest run of words that is shared with one item and
    includes one of its windows.

    A null text has no words. An item with a null id is matched but omitted from ``item_ids``.
    Duplicate rows and rows with null ids are preserved, and the added columns replace any kept
    columns of the same name. Items are sharded across automata of about ``automaton_bytes`` of text
    each. The shard count does not affect the result, and ``docs`` is read at most twice.
    """
    scanned, findings_column = _scan_documents(
        docs, items, window, keep_columns, automaton_bytes
    )
    added_columns = scanned.schema[findings_column].dataType.names
    passthrough_columns = [
        named(name) for name in keep_columns if name.lower() not in added_columns
    ]
    distinct_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    return scanned.select(*passthrough_columns, f"{findings_column}.*").withColumn(
        "item_ids", distinct_ids
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from the ``text`` column of ``docs``.

    Removing a span makes the surrounding words adjacent, which may create a new match, so modified
    rows are rescanned until they are clean. A row is dropped if the fraction of matched words
    exceeds ``max_coverage`` in any scan. Rows without a match are returned unchanged, including
    null texts and all other columns.
    """
    columns = list(map(named, docs.columns))
    clean_dfs = []
    modified = None
    while True:
        scanned, findings_column = _scan_documents(
            docs, items, window, docs.columns, automaton_bytes
        )
        n_hit = F.col(f"{findings_column}.n_hit")
        n_words = F.col(f"{findings_column}.n_words")
        retained = checkpoint(
            scanned.filter(n_hit <= max_coverage * n_words), hit=F.count_if(n_hit > 0)
        )
        if modified:
            modified.release()
        clean_dfs.append(retained.frame.filter(n_hit == 0).select(columns))
        if not retained.metrics["hit"]:
            return reduce(DataFrame.union, clean_dfs)
        contaminated = retained.frame.filter(n_hit > 0)
        input_columns = ("text", findings_column)
        # Checkpoint here: removing spans and rescanning in one task would need two Python workers per core.
        modified = checkpoint(
            map_texts(contaminated, _cut, "text string", docs.columns, input_columns)
        )
        docs = modified.frame.select(columns)


def _cut(texts: Texts, found: pa.StructArray) -> Sequence:
    clean_segments = split_around_spans(
        texts, *from_span_lists(texts.bounds, found.field("spans"))
    )
    return [
        pa.array(list(map(b"".join, clean_segments)), pa.binary()).view(pa.string())
    ]


def _scan_documents(
    docs: DataFrame,
    items: DataFrame,
    window: int,
    keep_columns: Sequence[str],
    automaton_bytes: int,
) -> tuple[DataFrame, str]:
    """Return a DataFrame of ``keep_columns`` plus a findings struct, and the struct's unique column name."""
    distinct_items = items.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    snapshot = checkpoint(
        distinct_items, size=F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    )
    n_shards = math.ceil((snapshot.metrics["size"] or 1) / automaton_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    *other_shards, last_shard = (
        snapshot.frame.filter(shard_id == i) for i in range(n_shards)
    )

    findings_column = unique_column_name(docs, "findings")
    df = docs.withColumn(findings_column, F.expr(_EMPTY_FINDINGS_EXPR))
    if other_shards:
        digest_column = unique_column_name(docs, "content")
        matches = _find_matching_texts(docs, snapshot, other_shards, window).toDF(
            digest_column, findings_column
        )
        keyed_docs = docs.withColumn(
            digest_column, digest(F.col("text").cast("string"))
        )
        df = skew_join(keyed_docs, matches, digest_column, "left")
        df = df.withColumn(
            findings_column, F.coalesce(findings_column, F.expr(_EMPTY_FINDINGS_EXPR))
        )
    match_fn = partial(_accumulate_matches, _broadcast_automaton(last_shard, window))
    snapshot.release()
    return (
        map_texts(
            df,
            match_fn,
            f"{findings_column} {_FINDINGS_TYPE}",
            keep_columns,
            ("text", findings_column),
        ),
        findings_column,
    )


def _find_matching_texts(
    docs: DataFrame, items: Snapshot, shards: Sequence[DataFrame], window: int
) -> DataFrame:
    """Return the digest and findings of each text that matches ``shards``, with word counts left at 0."""
    prefiltered = find_candidate_texts(
        docs, items.frame, window, cells=items.metrics["size"]
    )
    candidates = checkpoint(distinct_texts(prefiltered))
    shard_matches = []
    initial_df = candidates.frame.withColumn("found", F.expr(_EMPTY_FINDINGS_EXPR))
    for shard in shards:
        broadcast = _broadcast_automaton(shard, window)
        match_fn = partial(_accumulate_matches, broadcast)
        scanned = map_texts(
            initial_df,
            match_fn,
            f"found {_FINDINGS_TYPE}",
            ["content"],
            ("text", "found"),
        )
        shard_matches.append(
            checkpoint(scanned.select("content", "found.*").filter("n_hit > 0")).frame
        )
        broadcast.destroy()
    candidates.release()
    list_aggs = "flatten(collect_list(item_ids)), flatten(collect_list(spans))"
    merged = F.expr(f"struct(0, 0, max(longest_match), {list_aggs})").cast(
        _FINDINGS_TYPE
    )
    return checkpoint(
        union_all(shard_matches).groupBy("content").agg(merged.alias("found"))
    ).frame


def _broadcast_automaton(shard: DataFrame, window: int) -> Broadcast:
    """Build the suffix automaton for a shard of items and broadcast it with the item ids."""
    ids, texts = (column.combine_chunks() for column in shard.toArrow().columns)
    automaton = SuffixAutomaton(Texts.of(texts).words(ALPHANUMERIC), window)
    return broadcast_model(shard.sparkSession, (automaton, ids))


def _accumulate_matches(
    shared: Broadcast, texts: Texts, so_far: pa.StructArray
) -> Sequence:
    """Merge one automaton's matches in a batch of texts into the accumulated findings ``so_far``."""
    automaton, item_ids = shared.value
    words = texts.words(ALPHANUMERIC)
    doc_indices = bounds_to_row_indices(words.bounds)
    states, match_lengths = automaton.walk(words)
    last_words, sizes, window_states = automaton.windows(states, match_lengths)
    longest = so_far.field("longest_match").to_numpy().copy()
    np.maximum.at(
        longest,
        doc_indices[last_words],
        np.where(sizes < automaton.window, sizes, match_lengths[last_words]),
    )

    prev_starts, prev_ends = from_span_lists(texts.bounds, so_far.field("spans"))
    starts = np.append(prev_starts, words.starts[last_words - sizes + 1])
    starts, ends = maximal_runs(
        texts, starts, np.append(prev_ends, words.ends[last_words])
    )
    start_words, end_words = np.searchsorted(words.starts, (starts, ends))
    n_hit = np.bincount(
        doc_indices[start_words], end_words - start_words, len(texts)
    ).astype(np.int64)

    prev_bounds, prev_ids = from_list_array(so_far.field("item_ids"))
    matched_docs, matched_items = automaton.items_of(
        doc_indices[last_words], window_states
    )
    id_doc_indices = np.append(bounds_to_row_indices(prev_bounds), matched_docs)
    ids = pa.concat_arrays([prev_ids, item_ids.take(matched_items)]).take(
        np.argsort(id_doc_indices)
    )
    id_lists = to_list_array(
        counts_to_bounds(np.bincount(id_doc_indices, minlength=len(texts))), ids
    )

    spans = to_span_lists(texts.bounds, starts, ends)
    columns = np.diff(words.bounds), n_hit, longest, id_lists, spans
    return [pa.StructArray.from_arrays(columns, [field.name for field in so_far.type])]
