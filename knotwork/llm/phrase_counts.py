"""Count all short phrases (n-grams) in a corpus using one FM-index per shard.

Text is split into shards of a few megabytes. Each shard is indexed over its own word ids (see
``fm_index``) and checkpointed, and phrase counts are then summed across shards. Most phrases occur
only once, so they are shuffled as packed 64-bit fingerprints rather than text. Each frequent phrase
is then decoded by one of the shards that contain it. A phrase is shuffled once per shard,
regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_bounds,
    splitmix64,
    bounds_to_row_indices,
    concat_ranges,
    find_run_bounds,
    iter_row_slices,
    to_binary_array,
)
from knotwork.llm.fm_index import SEPARATOR_ID, FMIndex, Phrases
from knotwork.llm.tasks import (
    LARGE_ROW_READ_CONF,
    SMALL_BATCH_CONF,
    LARGE_ROW_WRITE_OPTIONS,
    checkpoint,
    temporary_conf,
    map_batches,
    release_memory,
    iter_text_blocks,
)
from knotwork.llm.text import Texts, hash_spans
from knotwork.runtime import Snapshot

SHARD_BYTES = 4 << 20
UNKNOWN_LANGUAGE = "und"

# Byte lookup tables for segment delimiters and word characters.
_ENDS_PIECE = bytes(byte in b".,;:!?\n\v\f\r" for byte in range(256))
_IN_WORD = bytes(not _ENDS_PIECE[byte] and byte not in b" \t" for byte in range(256))
# Tokenization chunk size in bytes. Tokenizing uses many times the memory of the input text.
_SCAN = 1 << 18
# Re-sort and merge a bucket's running totals after receiving this many bytes of partial counts.
_SUM_BYTES = 8 << 20

_SHARD_FIELDS = (
    "length bigint, index binary, vocabulary binary, totals map<string, bigint>"
)
_TALLY_FIELDS = "shard bigint, prints binary, counts binary"


@dataclass(frozen=True)
class PhraseCounts:
    """Frequent phrases (``lang, phrase, size, count``) and total word counts (``lang, n``)."""

    frequent: Snapshot
    totals: DataFrame


def count_phrases(
    docs: DataFrame, max_words: int, min_count: int, shard_bytes: int = SHARD_BYTES
) -> PhraseCounts:
    """Count phrases of 1 to ``max_words`` words occurring at least ``min_count`` times per ``lang``.

    ASCII letters are lowercased. Text is split into segments on ``.,;:!?`` and line breaks, and
    into words on spaces and tabs. Phrases never cross segments. Overlapping occurrences and
    duplicate rows are all counted. A null ``text`` is treated as empty, a null ``lang`` as ``und``,
    and other columns are ignored. A text longer than ``shard_bytes`` gets its own shard; this
    setting does not affect the result.
    """
    if max_words < 1 or min_count < 1:
        raise ValueError("max_words and min_count must be at least 1")
    spark = docs.sparkSession
    texts = docs.selectExpr(
        f"coalesce(string(lang), '{UNKNOWN_LANGUAGE}') AS lang", "string(text) AS text"
    )
    indexes = map_batches(
        texts,
        partial(_build_shard_indexes, depth=max_words, limit=shard_bytes),
        _SHARD_FIELDS,
    )
    with temporary_conf(spark, SMALL_BATCH_CONF | LARGE_ROW_WRITE_OPTIONS):
        shards = checkpoint(indexes, row_id="shard", length=F.sum("length"))
    totals = shards.frame.selectExpr("explode(totals) AS (lang, n)").groupBy("lang")
    totals = checkpoint(totals.agg(F.sum("n").alias("n")))

    # Size the buckets so that each receives about as many phrases as a full shard produces.
    buckets = max(
        1, math.ceil(2 * max_words * (shards.metrics["length"] or 0) / shard_bytes)
    )
    count_fn = partial(_count_shard_phrases, depth=max_words, buckets=buckets)
    partial_counts = map_batches(
        shards.frame.drop("totals"), count_fn, f"bucket bigint, {_TALLY_FIELDS}"
    )
    counts_by_shard = _sum_across_shards(partial_counts, buckets, min_count).groupBy(
        "shard"
    )
    with temporary_conf(
        spark, LARGE_ROW_READ_CONF | SMALL_BATCH_CONF | LARGE_ROW_WRITE_OPTIONS
    ):
        lookups = checkpoint(
            counts_by_shard.agg(F.expr("collect_list(struct(prints, counts)) AS lists"))
        )

    shards_to_decode = shards.frame.drop("totals").join(lookups.frame, "shard")
    schema = "lang string, phrase string, size int, count bigint"
    with temporary_conf(spark, LARGE_ROW_READ_CONF | SMALL_BATCH_CONF):
        frequent = checkpoint(
            map_batches(
                shards_to_decode, partial(_decode_phrases, depth=max_words), schema
            )
        )
    shards.release()
    lookups.release()
    return PhraseCounts(frequent, totals.frame)


def _process_shards_sequentially(
    func: Callable[..., Iterable], shards: Iterable[tuple]
) -> Iterator[Sequence]:
    """Yield the output of ``func`` for each shard, releasing memory between shards."""
    for shard in shards:
        yield from func(*shard)
        release_memory()


def _build_shard_indexes(
    batches: Iterator[pa.RecordBatch], depth: int, limit: int
) -> Iterator[Sequence]:
    """Yield one ``_SHARD_FIELDS`` row for each block of texts that contains words."""

    def build_index(rows: pa.RecordBatch, texts: Texts) -> Iterator[Sequence]:
        sequence, vocabulary = _encode_words(rows, texts)
        if len(sequence):
            word_counts = vocabulary.append_column("n", [np.bincount(sequence)[1:]])
            totals = word_counts.group_by("lang", use_threads=False).aggregate(
                [("n", "sum")]
            )
            yield (
                [len(sequence)],
                [FMIndex.build(sequence, depth).to_bytes()],
                [_serialize_table(vocabulary)],
                [list(zip(totals["lang"].to_pylist(), totals["n_sum"].to_pylist()))],
            )

    return _process_shards_sequentially(
        build_index,
        iter_text_blocks(_rebatch_by_text_bytes(batches, limit), limit=limit),
    )


def _rebatch_by_text_bytes(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch holds as many as fit in ``limit`` bytes of text."""
    remainder = []
    for batch in _coalesce_batches(filter(len, batches), limit):
        rows = pa.concat_batches([*remainder, batch])
        lengths = pc.binary_length(rows["text"]).fill_null(0).to_numpy()
        chunks = [
            rows[row_slice]
            for row_slice in iter_row_slices(counts_to_bounds(lengths + 1), limit)
        ]
        yield from chunks[:-1]
        remainder = chunks[-1:]
    yield from remainder


def _encode_words(rows: pa.RecordBatch, texts: Texts) -> tuple[np.ndarray, pa.Table]:
    """Return word ids, with ``SEPARATOR_ID`` before each segment, and a ``lang, word`` vocabulary."""
    chunks = [
        _words(rows[row_slice], texts.bounds[row_slice.start])
        for row_slice in iter_row_slices(texts.bounds, _SCAN)
    ]
    hashes, starts, lengths, is_segment_start = map(np.concatenate, zip(*chunks))
    del chunks
    encoded = pc.dictionary_encode(hashes)
    ids = encoded.indices.to_numpy()
    sample_indices = np.empty(len(encoded.dictionary), np.int64)
    sample_indices[ids] = np.arange(len(ids))
    starts = starts[sample_indices]
    lengths = lengths[sample_indices]
    word_bytes = np.frombuffer(texts.data.lower(), np.uint8)[
        concat_ranges(starts, lengths)
    ]
    word_strings = to_binary_array(counts_to_bounds(lengths), word_bytes).cast(
        pa.string()
    )
    langs = rows["lang"].take(texts.bounds.searchsorted(starts, "right") - 1)
    sequence = np.insert(ids + 1, np.flatnonzero(is_segment_start), SEPARATOR_ID)
    return sequence, pa.table({"lang": langs, "word": word_strings})


def _words(rows: pa.RecordBatch, offset: int) -> tuple[np.ndarray, ...]:
    """Return each word's language-specific hash, start offset, length and segment-start flag."""
    texts = Texts.of(rows["text"])
    words = texts.words(_IN_WORD)
    hashes = (
        words.hashes
        ^ _language_hashes(rows["lang"])[bounds_to_row_indices(words.bounds)]
    )
    is_segment_start = np.zeros(len(hashes) + 1, bool)
    is_segment_start[words.bounds] = True
    is_segment_start[
        words.starts.searchsorted(np.flatnonzero(texts.translated(_ENDS_PIECE)))
    ] = True
    starts = words.starts + offset
    lengths = words.ends - words.starts
    return (
        hashes,
        starts.astype(np.uint32),
        lengths.astype(np.int32),
        is_segment_start[:-1],
    )


def _language_hashes(langs: pa.Array) -> np.ndarray:
    encoded = langs.dictionary_encode()
    hashes = [
        xxhash.xxh3_64_intdigest(lang.encode())
        for lang in encoded.dictionary.to_pylist()
    ]
    return np.array(hashes, np.uint64)[encoded.indices.to_numpy()]


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class _ShardIndex:
    """A shard's index, deserialized in a task. Word id ``i`` is row ``i - 1`` of ``vocabulary``."""

    def __init__(self, batch: pa.RecordBatch, row: int, depth: int) -> None:
        self.number, length, index, vocabulary = (
            batch[name][row].as_py()
            for name in ("shard", "length", "index", "vocabulary")
        )
        self.index = FMIndex.from_bytes(index, length, depth)
        self.vocabulary = pa.ipc.open_stream(vocabulary).read_next_batch()

    def phrases(self) -> Iterator[tuple[Phrases, np.ndarray]]:
        """Yield the phrases of each length, with fingerprints that are consistent across shards."""
        words = Texts.of(self.vocabulary["word"])
        hashes = hash_spans(words.data, words.bounds[:-1], np.diff(words.bounds))
        hashes ^= _language_hashes(self.vocabulary["lang"])
        for ngrams in self.index.phrases():
            fingerprints = np.zeros(len(ngrams.counts), np.uint64)
            for ids in ngrams.words.T:
                fingerprints = splitmix64(fingerprints * GOLDEN_GAMMA + hashes[ids - 1])
            yield ngrams, fingerprints


def _iter_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, int]]:
    return ((batch, row) for batch in batches for row in range(batch.num_rows))


def _count_shard_phrases(
    batches: Iterator[pa.RecordBatch], depth: int, buckets: int
) -> Iterator[Sequence]:
    """Yield each shard's phrase fingerprints and counts, packed into one row per bucket."""

    def count_shard(batch: pa.RecordBatch, row: int) -> Iterator[Sequence]:
        shard = _ShardIndex(batch, row, depth)
        counts_by_length = (
            (fingerprints, ngrams.counts.astype(np.uint32))
            for ngrams, fingerprints in shard.phrases()
        )
        fingerprints, counts = map(np.concatenate, zip(*counts_by_length))
        bucket_ids = (fingerprints % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        keys, *packed = _pack_by_key(bucket_ids, fingerprints, counts)
        yield keys.astype(np.int64), np.full(len(keys), shard.number), *packed

    return _process_shards_sequentially(count_shard, _iter_rows(batches))


def _pack_by_key(keys: np.ndarray, *columns: np.ndarray) -> list:
    """Return the distinct keys and, for each column, its values packed as raw bytes per key."""
    order = np.argsort(keys, kind="stable")
    bounds = find_run_bounds(keys[order])
    return [
        keys[order[bounds[:-1]]],
        *(to_binary_array(bounds, column[order]) for column in columns),
    ]


def _unpack_column(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(Texts.of(column).data, kind)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that all but the last contain at least ``min_bytes`` bytes."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            rows = pa.concat_batches(buffered)
            buffered = []
            buffered_bytes = 0
            yield rows
    if buffered:
        yield pa.concat_batches(buffered)


def _sum_across_shards(
    partial_counts: DataFrame, buckets: int, min_count: int
) -> DataFrame:
    """Return frequent fingerprints and their total counts, packed by one shard containing each."""

    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprints, counts, shard_ids = (
            np.empty(0, dtype) for dtype in (np.uint64, np.int64, np.int64)
        )
        for batch in _coalesce_batches(batches, _SUM_BYTES):
            sizes = (
                pc.binary_length(batch["prints"]).to_numpy() // fingerprints.itemsize
            )
            shard_ids = np.concatenate(
                (shard_ids, np.repeat(batch["shard"].to_numpy(), sizes))
            )
            counts = np.concatenate(
                (counts, _unpack_column(batch["counts"], np.uint32))
            )
            fingerprints = np.concatenate(
                (fingerprints, _unpack_column(batch["prints"], np.uint64))
            )
            order = np.argsort(fingerprints)
            group_starts = find_run_bounds(fingerprints[order])[:-1]
            counts = np.add.reduceat(counts[order], group_starts)
            fingerprints = fingerprints[order[group_starts]]
            shard_ids = shard_ids[order[group_starts]]
        if (is_frequent := counts >= min_count).any():
            packed = _pack_by_key(
                shard_ids[is_frequent], fingerprints[is_frequent], counts[is_frequent]
            )
            yield pa.record_batch(packed, ["shard", "prints", "counts"])

    grouped = partial_counts.repartition(buckets, "bucket").groupBy("bucket")
    return grouped.applyInArrow(aggregate_bucket, _TALLY_FIELDS)


def _decode_phrases(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[Sequence]:
    """Decode the fingerprints assigned to each shard into ``lang, phrase, size, count`` rows."""

    def decode_shard(batch: pa.RecordBatch, row: int) -> Iterator[Sequence]:
        shard = _ShardIndex(batch, row, depth)
        lookups = batch["lists"][row].values
        target_fingerprints = pa.array(
            _unpack_column(lookups.field("prints"), np.uint64)
        )
        totals = pa.array(_unpack_column(lookups.field("counts"), np.int64))
        for ngrams, fingerprints in shard.phrases():
            match_indices = pc.index_in(fingerprints, target_fingerprints)
            ids = (
                ngrams.words[match_indices.is_valid().to_numpy(zero_copy_only=False)].T
                - 1
            )
            phrases = pc.binary_join_element_wise(
                *map(shard.vocabulary["word"].take, ids), " "
            )
            langs = shard.vocabulary["lang"].take(ids[0])
            counts = totals.take(match_indices.drop_null())
            yield langs, phrases, np.full(len(phrases), len(ids)), counts

    return _process_shards_sequentially(decode_shard, _iter_rows(batches))
