"""Tests for the FM-index, phrase counts and collocations against brute-force phrase counting."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from knotwork.llm import phrase_counts
from knotwork.llm.collocations import mine_collocations, rank_collocations
from knotwork.llm.fm_index import SEPARATOR_ID, LEFT, RIGHT, FMIndex
from knotwork.llm.phrase_counts import (
    SHARD_BYTES,
    PhraseCounts,
    _build_shard_indexes,
    _count_shard_phrases,
    count_phrases,
)
from knotwork.llm.queries import phrase_collocations
from knotwork.llm.sql import PHRASE_COLLOCATIONS
from knotwork.llm.tasks import BLOCK_BYTES, map_batches
from knotwork.runtime import snapshot
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, frame, rows


def make_corpus_df(spark, docs):
    df = with_conflicting_columns(
        frame(spark, docs, "lang STRING, text STRING").repartition(3)
    )
    return df.selectExpr("*", "1 AS phrase", "2 AS shard", "3 AS a")


def count_all_phrases(docs: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in docs:
        for words in map(
            split_on_whitespace, re.split(r"[.,;:!?\x0A-\x0D]", text or "")
        ):
            for size in range(1, max_words + 1):
                phrases = zip(*(words[start:] for start in range(size)))
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    return counts


def reference_collocations(counts: Counter, min_count: int, top_k: int) -> list[tuple]:
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    totals = Counter()
    subsumed = set()
    scored_by_lang = {}
    for (lang, words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    for (lang, words), count in candidates.items():
        subphrases = {words[i:j] for j in range(len(words) + 1) for i in range(j)} - {
            words
        }
        subsumed |= {
            (lang, subphrase)
            for subphrase in subphrases
            if 100 * count >= 50 * counts[lang, subphrase]
        }
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left_count, right_count = min(
            (10**6 * count * count // (x * y), k, x, y) for k, x, y in splits
        )
        scored_by_lang.setdefault(lang, []).append(
            (-score, -count, " ".join(words).encode(), left_count, right_count)
        )
    return sorted(
        (
            lang,
            rank,
            phrase.decode(),
            -neg_count,
            left_count,
            right_count,
            totals[lang],
            -neg_score,
        )
        for lang, scored in scored_by_lang.items()
        for rank, (neg_score, neg_count, phrase, left_count, right_count) in enumerate(
            sorted(scored)[:top_k], 1
        )
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([SEPARATOR_ID, 1, 2, 3, 70_000]), max_size=80),
    st.integers(1, 6),
)
def test_index_lists_phrases_with_left_and_right_context(ids, depth):
    ids = [SEPARATOR_ID, *ids]
    original_index = FMIndex.build(np.array(ids, np.int32), depth)
    index = FMIndex.from_bytes(original_index.to_bytes(), len(ids), depth)
    padded_ids = [*ids, SEPARATOR_ID]
    for size, level in enumerate(index.phrases(), 1):
        positions = {}
        for start in range(len(ids) - size + 1):
            if SEPARATOR_ID not in (phrase := tuple(ids[start : start + size])):
                positions.setdefault(phrase, []).append(start)
        assert sorted(map(tuple, level.words.tolist())) == sorted(positions)
        for side, offset in ((LEFT, -1), (RIGHT, size)):
            for words, start, count in zip(
                level.words.tolist(), level.starts[side], level.counts
            ):
                context_ids = sorted(
                    padded_ids[position + offset]
                    for position in positions[tuple(words)]
                )
                assert (
                    sorted(index.transforms[side][start : start + count]) == context_ids
                )


def test_phrase_collocations_matches_sql(spark, data_dir):
    assert_matches_sql(
        phrase_collocations(spark, data_dir), PHRASE_COLLOCATIONS, data_dir
    )


@pytest.mark.parametrize("max_words, shard_bytes", [(3, 1 << 22), (4, 300_000)])
def test_ties_overlaps_languages_and_edge_case_rows(spark, max_words, shard_bytes):
    docs = [
        (["en", None, "und", ""][n % 4], generate_text(n % 30, 200)) for n in range(80)
    ]
    docs += [("en", "NEW\tYork, new york City; É é. la la la la! new\nyork 😀 ￿")] * 6
    docs += [("fr", "new york: 😀 a, ￿ b")] * 4 + [("xx", "too rare")]
    docs += [("de", text) for _, text in make_edge_case_rows()]
    options = {
        "max_words": max_words,
        "min_count": 4,
        "top": 150,
        "shard_bytes": shard_bytes,
    }
    actual = rows(mine_collocations(make_corpus_df(spark, docs), **options))
    assert [row[:8] for row in actual] == reference_collocations(
        count_all_phrases(docs, max_words), 4, 150
    )


def test_counts_phrase_below_min_count_in_every_shard(spark):
    docs = [("en", f"w{n} red herring v{n}") for n in range(10)]
    counts = count_phrases(
        make_corpus_df(spark, docs), max_words=3, min_count=10, shard_bytes=20
    )
    assert rows(counts.totals) == [("en", 40)]
    assert rows(counts.frequent.frame.drop("lang")) == [
        ("herring", 1, 10),
        ("red", 1, 10),
        ("red herring", 2, 10),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**15
    left_count = 10**15
    right_count = 10**15 + 1
    records = [
        ("en", "x y", 2, phrase_count),
        ("en", "x", 1, left_count),
        ("en", "y", 1, right_count),
    ]
    frequent = snapshot(
        frame(spark, records, "lang STRING, phrase STRING, size INT, count BIGINT")
    )
    counts = PhraseCounts(
        frequent,
        frame(spark, [("en", left_count + right_count)], "lang STRING, n BIGINT"),
    )
    assert rows(rank_collocations(counts, 50, 10).select("score")) == [(999_999,)]


@pytest.mark.parametrize("docs", [[], [("en", None), (None, " .,\n")]])
def test_corpus_without_words_returns_no_rows(spark, docs):
    assert rows(mine_collocations(make_corpus_df(spark, docs))) == []


def test_task_peak_memory_is_bounded_by_shard_size():
    """The texts consist of random numbers so that nearly every phrase is distinct."""
    numbers = np.random.default_rng(1).integers(10_000, 99_999, (4_000, 340)).tolist()
    texts = [" ".join(map(str, words)) for words in numbers]
    batch = pa.record_batch({"lang": ["en"] * len(texts), "text": texts})
    tracemalloc.start()
    try:
        shard_indexes = _build_shard_indexes(iter([batch]), depth=3, limit=SHARD_BYTES)
        column_names = ["shard", "length", "index", "vocabulary"]
        shards = [
            pa.record_batch([[n], *row[:3]], column_names)
            for n, row in enumerate(shard_indexes)
        ]
        bucket_counts = list(
            map(
                lambda row: len(row[0]),
                _count_shard_phrases(iter(shards), depth=3, buckets=5),
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert bucket_counts == [5, 5]
    assert peak_bytes < 20 * SHARD_BYTES


def test_small_input_batches_are_combined_into_full_shards(
    spark, monkeypatch, snapshots
):
    def map_batches_with_size_check(df, kernel, fields):
        def check_batch_sizes(batches):
            for batch in batches:
                if batch[:-1].nbytes > 2 * BLOCK_BYTES:
                    raise MemoryError(f"A batch of {batch.nbytes} bytes")
                yield batch

        return map_batches(
            df, lambda batches: kernel(check_batch_sizes(batches)), fields
        )

    monkeypatch.setattr(phrase_counts, "map_batches", map_batches_with_size_check)
    docs_df = spark.range(0, 600, 1, 1).selectExpr(
        "'en' lang", "repeat('red herring. ', 1000) text"
    )
    counts = count_phrases(docs_df, max_words=3, min_count=10)
    assert rows(counts.frequent.frame.select("phrase", "count")) == [
        (phrase, 600_000) for phrase in ("herring", "red", "red herring")
    ]
    assert [
        sum(row_counts) for columns, row_counts in snapshots if "index" in columns
    ] == [2]
