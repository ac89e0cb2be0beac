"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All but the
last return the columns of ``documents``, including any extra columns regardless of name. Texts are
never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm.decontamination import decontaminate
from knotwork.llm.jaccard_join import deduplicate_similar_documents
from knotwork.llm.quality import fit_quality, filter_by_quality
from knotwork.llm.queries import read_corpus_table, training_labels, training_sequences
from knotwork.llm.repeats import remove_repeats
from knotwork.llm.tasks import checkpoint
from knotwork.runtime import snapshot_scope

# Low enough to catch fifty short words, high enough to ignore stock phrases and licence lines.
MIN_REPEAT_BYTES = 200


def filter_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop the documents it rejects.

    Null text is treated as empty, and duplicate rows get the same prediction. If the labels do not
    contain both classes, all documents are kept.
    """
    return filter_by_quality(
        docs, fit_quality(docs, training_labels(spark, sf_dir, "quality"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents transitively at 80% Jaccard similarity of their 5-word shingles.

    Each cluster keeps its smallest id, and duplicate rows collapse to one. Null, empty and blank
    texts are always kept.
    """
    return deduplicate_similar_documents(docs, shingle_words=5, percent=80)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that still occur more than once, and drop documents with no text left.

    Null, empty and short texts are unchanged. Duplicate rows count as repeats of each other.
    """
    return _refresh_char_counts(remove_repeats(docs, MIN_REPEAT_BYTES))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove word 10-grams found in the benchmark, and drop mostly contaminated documents.

    Null and empty texts are unchanged, and duplicate rows are processed identically.
    """
    return _refresh_char_counts(
        decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all token ids into training sequences: ``sequence_id, ids, doc_ids, offsets``.

    ``ids`` holds little-endian unsigned 32-bit integers; ``doc_ids`` and ``offsets`` give the start
    of each document's segment. Null or empty text becomes a single end token. Every row is packed,
    including duplicates.
    """
    return training_sequences(docs)


STAGES = [
    ("quality", filter_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    outer_context = copy_context()
    for _, stage in STAGES:
        # Intermediate tables are released with the scope; only the result is written outside it.
        with snapshot_scope(spark):
            stage_checkpoint = outer_context.run(checkpoint, stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.release()
        docs = stage_checkpoint.frame
        previous_checkpoint = stage_checkpoint
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column is present."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
