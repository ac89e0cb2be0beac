"""Tests for the corpus pipeline stages, using documents with known defects."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from knotwork import runtime
from knotwork.runtime import materialize
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    get_physical_plan,
    rows,
    settings,
)

# Synthetic benchmark question written for these tests.
QUESTION = "If seven boats leave at dawn and two return by noon, how many are still out at sea?"
PASSAGE = generate_text("passage", 51)


def write_corpus(corpus_dir, texts=(), labels=(), items=()) -> str:
    docs = [
        (doc_id, text, "xx", "web", text and len(text) or 0) for doc_id, text in texts
    ]
    for name, records, schema in [
        (
            "documents",
            docs,
            "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG",
        ),
        ("labels", labels, "doc_id BIGINT, quality INT"),
        ("benchmark", items, "item_id BIGINT, text STRING"),
    ]:
        pq.write_table(
            create_arrow_table(records, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def unpack_sequences(sequences_df) -> list[tuple]:
    """Return ``doc_id, ids`` for every piece in the packed sequences."""
    pieces = []
    for _, ids, doc_ids, offsets in sequences_df.collect():
        assert len(ids) <= 4 * 2_048 and offsets[0] == 0
        parts = np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        pieces += zip(doc_ids, (part.tolist() for part in parts))
    return pieces


def encode_expected_pieces(docs) -> list[tuple]:
    """Tokenize and split the documents, returning ``doc_id, ids`` for each expected piece."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    pieces = []
    for doc_id, text, *_ in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces += [
            (doc_id, ids[max(end - 2_048, 0) : end])
            for end in range(len(ids), 0, -2_048)
        ]
    return pieces


def test_each_stage_changes_only_rows_with_its_target_defect(spark, tmp_path):
    clean = [(n, generate_text(n, 60 + 3 * n)) for n in range(100)]
    # Text that is deliberately corrupted for the test.
    low_quality = [
        (n, "!!! ".join(generate_text(n, n).upper().split())) for n in range(100, 130)
    ]
    duplicates = [(200, clean[50][1]), (201, clean[60][1] + " Ba.")]
    overlapping = [
        (n, f"{generate_text(n, 90)} {PASSAGE} {generate_text(-n, 90)}")
        for n in (300, 301)
    ]
    contaminated = [
        (400, f"{generate_text(400, 90)} {QUESTION} {generate_text(-400, 90)}")
    ]
    labels = [(n, int(n < 100)) for n in range(130)]
    texts = clean + low_quality + duplicates + overlapping + contaminated
    corpus_dir = write_corpus(tmp_path, texts, labels, [(1, QUESTION)])

    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    for (_, stage), expected_changed in zip(
        corpus_pipeline.STAGES, [low_quality, duplicates, overlapping, contaminated]
    ):
        result_df = materialize(stage(spark, docs_df, corpus_dir))
        assert result_df.dtypes == docs_df.dtypes
        assert (
            sorted(row[:2] for row in set(rows(docs_df)) - set(rows(result_df)))
            == expected_changed
        )
        docs_df = result_df
    retained = rows(docs_df.select("doc_id", "text", "n_chars"))
    assert [doc_id for doc_id, _, _ in retained] == [*range(100), 300, 301, 400]
    assert all(
        len(t) == n_chars and PASSAGE not in t and "boats" not in t
        for _, t, n_chars in retained
    )
    assert sorted(unpack_sequences(corpus_pipeline.run(spark, corpus_dir))) == sorted(
        encode_expected_pieces(retained)
    )


def test_pipeline_retains_and_deduplicates_edge_case_rows(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, make_edge_case_rows(), labels=[(n, 0) for n in range(900, 905)]
    )
    pieces = unpack_sequences(corpus_pipeline.run(spark, corpus_dir))
    output_doc_ids = [(doc_id,) for doc_id, ids in pieces if ids[-1] == 0]
    assert_rows_equal(
        output_doc_ids, list(zip([None, -(2**63), 900, 901, 902, 903, 904, 904]))
    )


def test_edge_case_rows_with_trained_classifier_and_benchmark_items(spark, tmp_path):
    clean = [(n, generate_text(n, 3 * n)) for n in range(100)]
    # Text that is deliberately corrupted for the test.
    low_quality = [
        (n, "!!! ".join(generate_text(n, 99).upper().split()))
        for n in [*range(100, 130), None]
    ]
    contaminated = (
        None,
        f"{generate_text(400, 90)} {QUESTION} {generate_text(-400, 90)}",
    )
    labels = [(n, int(not 100 <= n < 130)) for n in [*range(130), *range(900, 905)]]
    items = [(None, QUESTION), (1, None), (2, "")]
    corpus_dir = write_corpus(
        tmp_path,
        [*clean, *low_quality, contaminated, contaminated, *make_edge_case_rows()],
        labels,
        items,
    )
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    filtered_df = materialize(
        corpus_pipeline.filter_low_quality(spark, docs_df, corpus_dir)
    )
    retained = rows(filtered_df.select("doc_id", "text"))
    assert not set(retained) & set(low_quality) and retained.count(contaminated) == 2
    decontaminated_df = corpus_pipeline.remove_benchmark_passages(
        spark, filtered_df, corpus_dir
    ).select("doc_id", "text")
    expected = [
        (doc_id, text and text.replace(QUESTION, "?")) for doc_id, text in retained
    ]
    assert_rows_equal(rows(decontaminated_df), expected)


def test_empty_input(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []


def test_decontamination_and_packing_use_one_python_worker_per_task(
    spark, tmp_path, monkeypatch
):
    plans, original_write = [], runtime.write_measured

    def spy_write(df, path, **metrics):
        plans.append(get_physical_plan(df))
        return original_write(df, path, **metrics)

    monkeypatch.setattr(runtime, "write_measured", spy_write)
    texts = [(1, f"{generate_text(1, 90)} {QUESTION} {generate_text(2, 90)}")]
    corpus_dir = write_corpus(tmp_path, texts, items=[(1, QUESTION)])
    df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for stage in (
        corpus_pipeline.remove_benchmark_passages,
        corpus_pipeline.pack_sequences,
    ):
        df = materialize(stage(spark, df, corpus_dir))
    assert unpack_sequences(df) == encode_expected_pieces(
        [(1, texts[0][1].replace(QUESTION, "?"))]
    )
    assert max(plan.count("InArrow") for plan in plans) == 1


def test_small_intermediate_tables_do_not_write_one_file_per_partition(
    spark, tmp_path, snapshots
):
    corpus_dir = write_corpus(
        tmp_path, [(n, f"{generate_text(n, 60)} {PASSAGE}") for n in range(300)]
    )
    cores = spark.sparkContext.defaultParallelism
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": 4 * cores,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, no_coalesce_conf):
        docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
        retained = rows(
            corpus_pipeline.remove_repeated_passages(spark, docs_df, corpus_dir).select(
                "text"
            )
        )
    assert len(retained) == 300 and not any(PASSAGE in text for (text,) in retained)
    assert max(len(part_files) for _, part_files in snapshots) <= cores
