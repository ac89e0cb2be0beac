"""Token ids stored in raw binary shards, with constant-time document lookup by key.

A store is a directory of little-endian files:

- ``*.ids``: raw token ids in ``doc_id`` order, 16 bits wide if the vocabulary allows, else 32.
- ``*.keys``: one ``KEY_DTYPE`` record per document in the shard, used to list the store.
- ``*.index``: for one hash partition of the keys, a minimal perfect hash function
  (``perfect_hash``), the bounds of each slot's entries, and the ``ENTRY_DTYPE`` records. An entry
  stores a fingerprint instead of its key, so absent keys have a false positive rate of 1 in 2**32.
- ``manifest.json``: the list of committed files. It is written last, and every task attempt uses
  unique file names, so a lost executor leaves at most some orphaned files.

Tasks open the files with PyArrow, so the directory must be on a file system that PyArrow supports.
"""

from __future__ import annotations

import json
import math
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm.arrays import (
    counts_to_bounds,
    merge_spans,
    concat_ranges,
    find_run_bounds,
    iter_row_slices,
    to_binary_array,
)
from knotwork.llm.perfect_hash import WORD_DTYPE, build, lookup_slots
from knotwork.llm.tasks import (
    BLOCK_BYTES,
    map_batches,
    map_groups,
    broadcast_model,
    iter_text_blocks,
)
from knotwork.llm.tokens import Encoder
from knotwork.sources import files

KEY_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("length", "<u4")])
ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u4"), ("length", "<u4")]
)
_BOUND_DTYPE = np.dtype("<u4")

# The seed of Spark's xxhash64, which is also the hash it returns for null.
_SEED = 42
_HASH_EXPRS = (
    "xxhash64(doc_id) AS hash",
    "crc32(coalesce(string(doc_id), '')) AS fingerprint",
)
_LOCATION_SCHEMA = "doc_id bigint, shard bigint, offset bigint, length bigint"
# Reads separated by fewer than this many bytes are coalesced.
_READ_GAP = 4_096


class TokenStore:
    """Reader for a token store. ``get`` needs no Spark session, so a data loader can call it."""

    def __init__(self, directory: str, manifest: dict | None = None) -> None:
        self.folder = directory.rstrip("/")
        if manifest is None:
            with self._reading("manifest.json") as source:
                manifest = json.loads(source.read())
        self._manifest = manifest
        self._id_type = np.dtype(manifest["id_type"])
        self._shard_starts = counts_to_bounds(
            [shard["tokens"] for shard in manifest["shards"]]
        )

    def get(self, doc_id: int | None) -> list[np.ndarray]:
        """Return the token ids of each document under ``doc_id``, using a few small reads."""
        key_hash, key_bytes = _SEED, b""
        if doc_id is not None:
            key_hash = xxhash.xxh64_intdigest(
                doc_id.to_bytes(8, "little", signed=True), _SEED
            )
            key_bytes = str(doc_id).encode()
        hashes = np.array([key_hash], np.uint64).view(np.int64)
        partition = hashes[0] % len(self._manifest["index"])
        _, entries = self._entries(partition, hashes, np.array([zlib.crc32(key_bytes)]))
        return [
            self._payloads(e["shard"], [e["offset"]], [e["length"]]) for e in entries
        ]

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return self._listing(spark).select("doc_id")

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for documents whose ``doc_id`` is in ``keys_df``.

        ``start`` is the document's token offset in the whole store, and ``ids`` holds little-endian
        unsigned 32-bit integers. Unknown keys produce no row, and repeated keys are deduplicated.
        """
        broadcast_store = broadcast_model(keys_df.sparkSession, self)

        def lookup_locations(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            for partition, rows in _runs(batches, "part"):
                hashes = rows["hash"].to_numpy()
                fingerprints = rows["fingerprint"].to_numpy()
                row_idx, entries = broadcast_store.value._entries(
                    partition, hashes, fingerprints
                )
                locations = (
                    entries[name].astype(np.int64)
                    for name in ("shard", "offset", "length")
                )
                yield rows["doc_id"].take(row_idx), *locations

        def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            store = broadcast_store.value
            for shard, rows in _runs(batches, "shard"):
                offsets = rows["offset"].to_numpy()
                lengths = rows["length"].to_numpy()
                for chunk in iter_row_slices(counts_to_bounds(lengths), BLOCK_BYTES):
                    ids = store._payloads(shard, offsets[chunk], lengths[chunk]).astype(
                        "<u4"
                    )
                    starts = store._shard_starts[shard] + offsets[chunk]
                    payloads = to_binary_array(counts_to_bounds(lengths[chunk]), ids)
                    yield rows["doc_id"][chunk], starts, lengths[chunk], payloads

        distinct_keys_df = keys_df.selectExpr("bigint(doc_id) AS doc_id").distinct()
        partitioned_df = _with_index_partition(
            distinct_keys_df, len(self._manifest["index"])
        ).repartition("part")
        locations_df = map_batches(
            partitioned_df.sortWithinPartitions("part"),
            lookup_locations,
            _LOCATION_SCHEMA,
        )
        sorted_df = locations_df.repartition("shard").sortWithinPartitions(
            "shard", "offset"
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_batches(sorted_df, fetch_tokens, schema)

    def _entries(
        self, partition: int, hashes: np.ndarray, fingerprints: np.ndarray
    ) -> tuple:
        """Look up keys by hash and fingerprint, returning ``(key indices, matching entries)``."""
        metadata = self._manifest["index"][partition]
        if metadata is None:
            return np.empty(0, np.int64), np.empty(0, ENTRY_DTYPE)
        bounds_offset = sum(metadata["levels"]) * WORD_DTYPE.itemsize
        entries_offset = bounds_offset + (metadata["slots"] + 1) * _BOUND_DTYPE.itemsize
        with self._reading(f"{metadata['name']}.index") as source:
            slots = lookup_slots(
                hashes.view(np.uint64),
                metadata["levels"],
                partial(_read_records, source, 0, WORD_DTYPE),
            )
            key_idx = np.flatnonzero(slots >= 0)
            bounds = _read_records(
                source,
                bounds_offset,
                _BOUND_DTYPE,
                np.append(slots[key_idx], slots[key_idx] + 1),
            )
            starts, ends = bounds.astype(np.int64).reshape(2, -1)
            entries = _read_records(
                source,
                entries_offset,
                ENTRY_DTYPE,
                concat_ranges(starts, ends - starts),
            )
        key_idx = np.repeat(key_idx, ends - starts)
        is_match = entries["fingerprint"] == fingerprints[key_idx]
        return key_idx[is_match], entries[is_match]

    def _payloads(
        self, shard: int, offsets: Sequence[int], lengths: Sequence[int]
    ) -> np.ndarray:
        """Read and concatenate documents' token ids from a shard, coalescing adjacent reads."""
        starts = np.array(offsets, np.int64) * self._id_type.itemsize
        ends = starts + np.array(lengths, np.int64) * self._id_type.itemsize
        with self._reading(f"{self._manifest['shards'][shard]['name']}.ids") as source:
            chunks = [
                source.read_at(end - start, start)
                for start, end in zip(*merge_spans(starts, ends))
            ]
        return np.frombuffer(b"".join(chunks), self._id_type)

    def _listing(self, spark: SparkSession) -> DataFrame:
        """Return the key and location of every document, read from the shards' key files."""
        broadcast_store = broadcast_model(spark, self)

        def scan_key_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            store = broadcast_store.value
            for shard, _ in _runs(batches, "id"):
                with store._reading(
                    f"{store._manifest['shards'][shard]['name']}.keys"
                ) as source:
                    keys = np.frombuffer(source.read(), KEY_DTYPE)
                doc_ids = pa.array(keys["doc_id"].copy(), mask=keys["is_null"].copy())
                bounds = counts_to_bounds(keys["length"])
                yield doc_ids, np.full(len(keys), shard), bounds[:-1], np.diff(bounds)

        return map_batches(
            spark.range(len(self._manifest["shards"])), scan_key_files, _LOCATION_SCHEMA
        )

    def _reading(self, filename: str) -> pa.NativeFile:
        filesystem, path = _locate(self.folder)
        return filesystem.open_input_file(f"{path}/{filename}")


def write_token_store(
    docs: DataFrame,
    directory: str,
    encoder: Encoder,
    tokens_per_shard: int = 2**27,
    index_keys: int = 2**16,
) -> TokenStore:
    """Tokenize each ``text`` without truncation and write a new store, sorted by ``doc_id``.

    A shard holds up to about ``tokens_per_shard`` tokens and never splits a document; an index file
    holds about ``index_keys`` keys. A null or empty text is encoded as just the end token. Rows
    with the same ``doc_id`` are all stored, ordered by a hash of their text, and null is a valid
    key that sorts last. Other columns are ignored. Empty input produces an empty store. Raises
    ``FileExistsError`` if ``directory`` already contains a store.
    """
    spark = docs.sparkSession
    directory = files.qualify_path(spark, directory)
    if files.exists(spark, f"{directory}/manifest.json"):
        raise FileExistsError(f"{directory} already holds a token store")
    id_dtype = "<u2" if encoder.largest_id < 2**16 else "<u4"
    shards = _write_shards(docs, directory, encoder, id_dtype, tokens_per_shard)
    manifest = {"id_type": id_dtype, "end_id": encoder.end_id, "shards": shards}
    num_partitions = max(
        1, math.ceil(sum(shard["docs"] for shard in shards) / index_keys)
    )
    manifest["index"] = _write_index(
        TokenStore(directory, manifest)._listing(spark), directory, num_partitions
    )
    files.publish_text(spark, f"{directory}/manifest.json", json.dumps(manifest))
    return TokenStore(directory)


def _write_shards(
    docs: DataFrame,
    directory: str,
    encoder: Encoder,
    id_dtype: str,
    tokens_per_shard: int,
) -> list[dict]:
    """Write the id and key files, and return each shard's ``name, docs, tokens`` in order."""
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        token_offset = 0
        for rows, texts in iter_text_blocks(batches):
            ids, bounds = broadcast_encoder.value.encode(texts)
            keys = np.empty(len(texts), KEY_DTYPE)
            keys["doc_id"], keys["is_null"] = (
                rows["doc_id"].fill_null(0),
                rows["doc_id"].is_null(),
            )
            keys["length"] = np.diff(bounds)
            shard_idx = (token_offset + bounds[:-1]) // tokens_per_shard
            for start, end in pairwise(find_run_bounds(shard_idx)):
                yield shard_idx[start], keys[start:end], ids[
                    bounds[start] : bounds[end]
                ]
            token_offset += len(ids)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for _, blocks in groupby(encode_blocks(batches), key=lambda block: block[0]):
            name = uuid.uuid4().hex
            num_docs = 0
            num_tokens = 0
            with _open_output_stream(
                directory, f"{name}.ids"
            ) as ids_file, _open_output_stream(directory, f"{name}.keys") as keys_file:
                for _, keys, ids in blocks:
                    ids_file.write(ids.astype(id_dtype).tobytes())
                    keys_file.write(keys.tobytes())
                    num_docs, num_tokens = num_docs + len(keys), num_tokens + len(ids)
            yield [name], [num_docs], [num_tokens]

    input_df = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    sorted_df = input_df.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    shards_df = map_batches(
        sorted_df, write_partition, "name string, docs bigint, tokens bigint"
    )
    return [shard.asDict() for shard in shards_df.collect()]


def _write_index(
    locations_df: DataFrame, directory: str, num_partitions: int
) -> list[dict | None]:
    """Write the index files and return ``name, levels, slots`` per partition (None if empty)."""

    def write_index_files(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[Sequence]:
        for partition, rows in _runs([batch], "part"):
            keys, inverse = np.unique(
                rows["hash"].to_numpy().view(np.uint64), return_inverse=True
            )
            words, levels = build(keys)
            slots = lookup_slots(keys, levels, words.take)[inverse]
            entries = np.empty(len(rows), ENTRY_DTYPE)
            for field in ENTRY_DTYPE.names:
                entries[field] = rows[field].to_numpy()
            name = uuid.uuid4().hex
            with _open_output_stream(directory, f"{name}.index") as index_file:
                index_file.write(words.tobytes())
                index_file.write(
                    counts_to_bounds(np.bincount(slots)).astype(_BOUND_DTYPE).tobytes()
                )
                index_file.write(entries[np.argsort(slots, kind="stable")].tobytes())
            yield [partition], [{"name": name, "levels": levels, "slots": len(keys)}]

    schema = (
        "part bigint, about struct<name: string, levels: array<bigint>, slots: bigint>"
    )
    metadata_df = map_groups(
        _with_index_partition(locations_df, num_partitions),
        ["part"],
        write_index_files,
        schema,
        ["shard", "offset"],
    )
    metadata_by_partition = {
        partition: metadata.asDict() for partition, metadata in metadata_df.collect()
    }
    return [metadata_by_partition.get(partition) for partition in range(num_partitions)]


def _with_index_partition(df: DataFrame, num_partitions: int) -> DataFrame:
    return df.selectExpr("*", *_HASH_EXPRS).withColumn(
        "part", F.pmod("hash", F.lit(num_partitions))
    )


def _runs(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(value, rows)`` for each run of consecutive rows with equal ``column`` in a batch."""
    for batch in batches:
        values = batch[column].to_numpy()
        for start, end in pairwise(find_run_bounds(values)):
            yield int(values[start]), batch[start:end]


def _read_records(
    source: pa.NativeFile, base: int, record: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read the records at ``indices`` from the array that starts at byte offset ``base``."""
    gap = _READ_GAP // record.itemsize
    starts, ends = merge_spans(indices, indices + 1 + gap)
    sizes = ends - gap - starts
    byte_ranges = zip(base + starts * record.itemsize, sizes * record.itemsize)
    records = np.frombuffer(
        b"".join(source.read_at(size, offset) for offset, size in byte_ranges), record
    )
    range_idx = np.searchsorted(starts, indices, "right") - 1
    return records[counts_to_bounds(sizes)[range_idx] + indices - starts[range_idx]]


def _locate(directory: str) -> tuple[fs.FileSystem, str]:
    if "://" in directory:
        return fs.FileSystem.from_uri(directory)
    return fs.LocalFileSystem(), directory.removeprefix("file:")


def _open_output_stream(directory: str, filename: str) -> pa.NativeFile:
    filesystem, path = _locate(directory)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(f"{path}/{filename}", compression=None)
