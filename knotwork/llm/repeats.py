"""Exact substring deduplication using a distributed sparse suffix array.

The goal follows Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022.
Instead of sorting every suffix on one machine, only suffixes at anchor positions are sorted (see
``anchors``), bucketed by anchor hash (see ``deep_shallow``). Only the piece of text surrounding
each anchor is shuffled with its suffix, and only if the anchor occurs more than once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from knotwork.llm.anchors import (
    CHUNK_BYTES,
    PIECE_FIELDS,
    AnchorSplitter,
    choose_anchor_bytes,
)
from knotwork.llm.arrays import counts_to_bounds, from_list_array, bounds_to_row_indices
from knotwork.llm.deep_shallow import compute_match_extents
from knotwork.llm.tasks import (
    checkpoint,
    digest,
    distinct_texts,
    map_batches,
    map_groups,
    map_texts,
    named,
    iter_text_blocks,
    unique_column_name,
)
from knotwork.llm.text import (
    SPANS_TYPE,
    Texts,
    from_span_lists,
    maximal_runs,
    split_around_spans,
    to_span_lists,
)
from knotwork.operators.frames import union_all
from knotwork.operators.groups import skew_join
from knotwork.runtime import Snapshot

BUCKET_LIMIT = 256
_OCCURRENCE_SCHEMA = (
    "owner binary, window int, start bigint, key bigint, lead bigint, piece binary"
)


def find_repeats(
    docs: DataFrame,
    min_bytes: int,
    keep: Sequence[str] = ("doc_id",),
    bucket_limit: int = BUCKET_LIMIT,
    report_bytes: int | None = None,
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_bytes, spans, kept`` for each row's full ``text``.

    A UTF-8 byte is removed if it belongs to a substring of ``min_bytes`` bytes that also occurs at
    another position, in the same row or any other. Occurrences may overlap but never cross rows,
    and all of them are removed. ``spans`` holds the maximal removed ranges and ``kept`` the
    remaining bytes, which may split multibyte characters. If a lower threshold ``report_bytes`` is
    given, the same search adds ``n_repeated``, the number of bytes that threshold would remove.
    This reveals duplicated paragraphs that a conservative ``min_bytes`` misses.

    A null text is treated as empty. Duplicate rows count as repeats of each other, ids are ignored,
    and output columns replace ``keep`` columns of the same name. Buckets with more than
    ``bucket_limit`` distinct pieces are split further, which does not affect the result.
    """

    def count_covered_bytes(texts: Texts, span_lists: pa.Array) -> np.ndarray:
        starts, ends = maximal_runs(texts, *from_span_lists(texts.bounds, span_lists))
        return np.diff(
            counts_to_bounds(ends - starts)[np.searchsorted(starts, texts.bounds)]
        )

    def compute_repeat_columns(
        texts: Texts, span_lists: pa.Array, *report_span_lists: pa.Array
    ) -> Sequence:
        spans = maximal_runs(texts, *from_span_lists(texts.bounds, span_lists))
        retained_bytes = list(map(b"".join, split_around_spans(texts, *spans)))
        repeated_counts = (
            count_covered_bytes(texts, column) for column in report_span_lists
        )
        return (
            np.diff(texts.bounds),
            to_span_lists(texts.bounds, *spans),
            retained_bytes,
            *repeated_counts,
        )

    windows = [min_bytes]
    schema = f"n_bytes bigint, spans {SPANS_TYPE}, kept binary"
    if report_bytes is not None:
        windows = [min_bytes, report_bytes]
        schema = f"{schema}, n_repeated bigint"
    joined, *span_cols = _join_spans(
        docs, _find_spans_by_text(docs, windows, bucket_limit)
    )
    return map_texts(joined, compute_repeat_columns, schema, keep, ("text", *span_cols))


def remove_repeats(
    docs: DataFrame, min_bytes: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Remove the ``find_repeats`` spans from ``text``, along with any partial characters.

    Rows whose text is entirely removed are dropped. Rows without repeats, including those with
    null or empty text, are returned unchanged with all of their columns.
    """

    def remove_spans(
        texts: Texts, original: pa.Array, span_lists: pa.Array
    ) -> Sequence:
        segments = split_around_spans(
            texts, *maximal_runs(texts, *from_span_lists(texts.bounds, span_lists))
        )
        cleaned_texts = [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in segments
        ]
        return [
            pa.array(
                cleaned_texts,
                pa.string(),
                mask=original.is_null().to_numpy(zero_copy_only=False),
            )
        ]

    joined, span_col = _join_spans(
        docs, _find_spans_by_text(docs, [min_bytes], bucket_limit)
    )
    cleaned = map_texts(
        joined, remove_spans, "text string", joined.columns, ("text", "text", span_col)
    )
    return cleaned.where(f"{span_col} IS NULL OR text != ''").select(
        *map(named, docs.columns)
    )


def _join_spans(docs: DataFrame, spans_by_text: DataFrame) -> tuple:
    """Left-join spans to ``docs`` on text digest. Return the result, then the span column names."""
    join_key, *span_cols = (
        unique_column_name(docs, name) for name in spans_by_text.columns
    )
    keyed = docs.withColumn(join_key, digest("text"))
    return (
        skew_join(
            keyed, spans_by_text.toDF(join_key, *span_cols), join_key, "left"
        ).drop(join_key),
        *span_cols,
    )


def _find_spans_by_text(
    docs: DataFrame, windows: Sequence[int], bucket_limit: int
) -> DataFrame:
    """Return the ``owner`` digest of each text with repeats, plus one span column per window size.

    Spans may overlap, and a column is null if that window size has none. All window sizes share
    every stage, so adding one requires no extra scan or shuffle of the texts.
    """
    if not all(1 < window <= CHUNK_BYTES for window in windows):
        raise ValueError(f"A repeat must be 2 to {CHUNK_BYTES} bytes long")
    piece_metadata = checkpoint(_build_piece_metadata(docs, sorted(set(windows))))
    trivial_spans = checkpoint(_find_trivial_spans(piece_metadata.frame))
    shared_pieces = checkpoint(_find_shared_pieces(piece_metadata.frame))
    piece_metadata.release()
    occurrences = checkpoint(_extract_occurrences(docs, shared_pieces.frame))
    shared_pieces.release()
    matched_spans = _find_repeated_spans(
        occurrences, max(windows), bucket_limit, parts=1
    )

    grouped_spans = union_all([matched_spans.frame, trivial_spans.frame]).groupBy(
        "owner"
    )
    collect_exprs = (
        f"collect_set(if(window = {window}, struct(start, end), NULL))"
        for window in windows
    )
    span_cols = (
        F.expr(f"if(size({expr}) > 0, {expr}, NULL) AS spans_{i}")
        for i, expr in enumerate(collect_exprs)
    )
    spans_by_text = checkpoint(grouped_spans.agg(*span_cols))
    trivial_spans.release()
    matched_spans.release()
    return spans_by_text.frame


def _build_piece_metadata(docs: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Return ``owner, window`` and ``PIECE_FIELDS`` for each text at least one window long."""
    splitters = [AnchorSplitter(window) for window in windows]
    piece_schema = to_arrow_schema(StructType.fromDDL(PIECE_FIELDS))

    def split_texts(texts: Texts) -> Iterator[pa.Array]:
        for splitter in splitters:
            yield pa.record_batch(
                list(splitter(texts)), schema=piece_schema
            ).to_struct_array()

    output_schema = ", ".join(
        f"cut_{window} struct<{PIECE_FIELDS}>" for window in windows
    )
    keyed = docs.select(digest("text").alias("owner"), "text")
    splits = map_texts(keyed, split_texts, output_schema, ["owner"], limit=CHUNK_BYTES)
    stack_args = ", ".join(f"{window}, cut_{window}" for window in windows)
    stacked = splits.selectExpr(
        "owner", f"stack({len(windows)}, {stack_args}) AS (window, cut)"
    )
    return stacked.select("owner", "window", "cut.*").where("size(pieces) > 0")


def _find_trivial_spans(piece_metadata: DataFrame) -> DataFrame:
    """Return ``owner, window, start, end`` of duplicate texts and periodic runs (no sort needed)."""
    key_cols = "owner", "window"
    full_spans = piece_metadata.selectExpr(
        *key_cols, "0L AS start", "element_at(pieces.end, -1) AS end"
    )
    duplicates = (
        full_spans.groupBy(*full_spans.columns).count().where("count > 1").drop("count")
    )
    return union_all(
        [duplicates, piece_metadata.selectExpr(*key_cols, "inline(periodic)")]
    )


def _find_shared_pieces(piece_metadata: DataFrame) -> DataFrame:
    """Per ``content`` digest, collect ``pieces`` whose anchor recurs, ignoring duplicate texts."""
    exploded = piece_metadata.selectExpr("owner", "window", "inline(pieces)")
    # A single well-distributed key sorts much faster than a composite key starting with window.
    pieces = exploded.withColumn("key", F.xxhash64("key", "window"))
    position_hash = F.xxhash64("owner", "start")
    key_flags = pieces.groupBy("key").agg(
        (F.min(position_hash) != F.max(position_hash)).alias("shared")
    )
    shared_pieces = skew_join(
        pieces, key_flags.where("shared").select("key"), "key", "left_semi"
    )
    pieces_agg = F.collect_set(F.struct("start", "end", "lead", "key", "window")).alias(
        "pieces"
    )
    return shared_pieces.groupBy(F.col("owner").alias("content")).agg(pieces_agg)


def _extract_occurrences(docs: DataFrame, shared_pieces: DataFrame) -> DataFrame:
    """Extract ``shared_pieces`` from the deduplicated texts as ``_OCCURRENCE_SCHEMA`` rows."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for rows, texts in iter_text_blocks(batches):
            bounds, pieces = from_list_array(rows["pieces"])
            spans = zip(
                *(
                    offsets.tolist()
                    for offsets in from_span_lists(texts.bounds, rows["pieces"])
                )
            )
            metadata = map(pieces.field, ("window", "start", "key", "lead"))
            yield rows["content"].take(bounds_to_row_indices(bounds)), *metadata, [
                texts.data[a:b] for a, b in spans
            ]

    return map_batches(
        distinct_texts(docs).join(shared_pieces, "content"), extract, _OCCURRENCE_SCHEMA
    )


def _find_repeated_spans(
    occurrences: Snapshot, max_window: int, bucket_limit: int, parts: int
) -> Snapshot:
    """Return ``owner, window, start, end`` of the repeats among ``_OCCURRENCE_SCHEMA`` rows.

    Each piece contains at most ``ceil(window / parts)`` windows. Identical pieces are deduplicated
    before sorting. Releases the ``occurrences`` snapshot.
    """
    pieces = occurrences.frame
    piece_id = digest(F.expr("concat(binary(window || ':'), piece)"))
    piece_counts = pieces.groupBy("key", "window", "lead", "piece").count()
    distinct_pieces = checkpoint(piece_counts.withColumn("id", piece_id))
    bucket_sizes = (
        distinct_pieces.frame.where(f"window > {parts}").groupBy("key").count()
    )
    skewed_keys = checkpoint(
        bucket_sizes.where(f"count > {bucket_limit} AND {max_window > parts}").select(
            "key"
        )
    )

    unskewed_pieces = skew_join(
        distinct_pieces.frame, skewed_keys.frame, "key", "left_anti"
    ).drop("count")
    match_dfs = [
        map_groups(
            unskewed_pieces,
            ["key", "window"],
            _sort_buckets,
            "id binary, low bigint, high bigint",
        ),
        distinct_pieces.frame.where("count > 1").selectExpr(
            "id", "0L AS low", "length(piece) AS high"
        ),
    ]
    to_release = [occurrences, distinct_pieces, skewed_keys]
    if skewed_keys.rows:
        skewed_pieces = skew_join(
            distinct_pieces.frame, skewed_keys.frame, "key", "left_semi"
        )
        subpieces = checkpoint(_split_pieces(skewed_pieces, 8 * parts))
        to_release.append(
            _find_repeated_spans(subpieces, max_window, bucket_limit, 8 * parts)
        )
        match_dfs.append(to_release[-1].frame.drop("window").toDF("id", "low", "high"))

    # Every span in a piece contains its anchor, so their union is a single contiguous span.
    extent_aggs = F.min("low").alias("low"), F.max("high").alias("high")
    extents = union_all(match_dfs).groupBy("id").agg(*extent_aggs)
    joined = skew_join(
        pieces.select("owner", "window", "start", piece_id.alias("id")), extents, "id"
    )
    bound_exprs = "start + low AS start", "start + high AS end"
    spans = checkpoint(joined.selectExpr("owner", "window", *bound_exprs))
    for snapshot in to_release:
        snapshot.release()
    return spans


def _split_pieces(pieces: DataFrame, parts: int) -> DataFrame:
    """Split pieces into ``_OCCURRENCE_SCHEMA`` rows of up to ``stride`` windows with finer keys.

    Windows are grouped into bands by how far before their anchor they start, so identical windows
    stay together. All windows in a band share a substring of nearly the window length, which is
    hashed to form a more selective key. At a stride of 1 the key covers the whole window, so no
    bucket contains two distinct pieces.
    """
    min_lead_expr = "lead - length(piece) + window"
    band_expr = f"explode(sequence(({min_lead_expr}) div stride * stride, lead, stride)) AS band"
    bound_exprs = (
        f"greatest({min_lead_expr}, band) AS near",
        "least(lead, band + stride - 1) AS far",
    )
    return (
        pieces.selectExpr("*", f"ceil(window / {parts}) AS stride")
        .selectExpr("*", band_expr)
        .selectExpr("*", *bound_exprs)
        .selectExpr(
            "id AS owner",
            "window",
            "lead - far AS start",
            "xxhash64(window, band, substring(piece, lead - band + 1, window - stride + 1)) AS key",
            "far AS lead",
            "substring(piece, lead - far + 1, window + far - near) AS piece",
        )
    )


def _sort_buckets(batch: pa.RecordBatch, buckets: np.ndarray) -> Iterator[Sequence]:
    """Yield ``id, low, high``: each piece's range covered by long matches with other pieces."""
    in_shared_bucket = np.repeat(np.diff(buckets) > 1, np.diff(buckets))
    windows = batch["window"].to_numpy()
    for window in np.unique(windows[in_shared_bucket]).tolist():
        rows = batch.filter(in_shared_bucket & (windows == window))
        pieces = Texts.of(rows["piece"])
        leads = rows["lead"].to_numpy()
        before, after = compute_match_extents(
            pieces, leads, choose_anchor_bytes(window), window
        )
        match_indices = np.flatnonzero(after)
        yield rows["id"].take(match_indices), (leads - before)[match_indices], (
            leads + after
        )[match_indices]
