"""Queries that apply each corpus operator to a full table, given a session and an input folder.

The folder contains these tables as ``<name>.parquet``: ``documents`` (``doc_id, text, lang``),
``labels`` (``doc_id, quality, toxic``), ``pages`` (``page_id, url, html``), ``benchmark``
(``item_id, text``) and ``embeddings`` (``vec_id, embedding, label``). Tokenizer files are read from
``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``. See each operator for edge-case handling.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm.collocations import mine_collocations
from knotwork.llm.decontamination import find_contamination
from knotwork.llm.embedding_dedup import find_near_duplicate_vectors
from knotwork.llm.html_extraction import (
    load_example_pages,
    extract_main_text,
    fit_block_tree,
    label_blocks,
)
from knotwork.llm.jaccard_join import find_similar_documents
from knotwork.llm.language_model import fit_language_model, score_language
from knotwork.llm.packing import split_into_pieces, pack_pieces, pack_and_assemble
from knotwork.llm.quality import fit_quality, score_quality
from knotwork.llm.repeats import find_repeats
from knotwork.llm.token_store import write_token_store
from knotwork.llm.tokens import Encoder
from knotwork.llm.toxicity import fit_toxicity, score_toxicity
from knotwork.runtime import new_scratch_path

SEQUENCE_TOKENS = 2_048


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table with all of its columns."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def training_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Return ``doc_id, label`` from a column of ``labels``, excluding the held-out third."""
    labels = read_corpus_table(spark, folder, "labels")
    return labels.filter(~_in_fold(1, of=3)).select(
        "doc_id", F.col(column).alias("label")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id, held_out, score, predicted``, predicting high quality at ``score >= 0.5``."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_quality(docs, training_labels(spark, folder, "quality"))
    return score_quality(docs, model).select(*_prediction_columns(0.5))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models trained on six of seven folds."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _in_fold(2, of=7)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    count_cols = "n_tokens", "n_known", train_tokens
    scored = score_language(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(read_corpus_table(spark, folder, "documents"), tokenizer_dir)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece of ``docs`` with its token id checksum and training sequence position."""
    pieces = _tokenize_pieces(docs, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs`` into training sequences: ``sequence_id, ids, doc_ids, offsets``."""
    return pack_and_assemble(_tokenize_pieces(docs, tokenizer_dir), SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each document as toxic at ``score >= 0.7`` and count its offending sentences."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_toxicity(docs, training_labels(spark, folder, "toxic"))
    n_offending = F.size("offending").alias("n_offending")
    return score_toxicity(docs, model).select(*_prediction_columns(0.7), n_offending)


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents with 4-word shingle Jaccard similarity >= 85%."""
    docs = read_corpus_table(spark, folder, "documents")
    return find_similar_documents(docs, shingle_words=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 400 bytes and hash the remaining text.

    A duplicated fifty-word paragraph is often shorter than that, so ``n_repeated`` also reports
    the bytes in repeats of at least 200 bytes.
    """
    docs = read_corpus_table(spark, folder, "documents")
    return find_repeats(docs, min_bytes=400, report_bytes=200).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "n_repeated",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    tree = fit_block_tree(label_blocks(load_example_pages(spark)))
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"), tree)
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find same-label near-duplicates at cosine 0.98 and flag each component's representative."""
    components = find_near_duplicate_vectors(
        read_corpus_table(spark, folder, "embeddings"), threshold=0.98
    )
    return components.withColumn("kept", F.expr("vec_id <=> component_id"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and hash the item ids."""
    docs, items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def stored_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, fetch each by its key, and checksum its ids."""
    docs = read_corpus_table(spark, folder, "documents")
    encoder = _create_encoder(tokenizer_dir, "word_bpe_49k.json", 2)
    store = write_token_store(docs, new_scratch_path(spark, "tokens"), encoder)
    fetched = store.read(store.keys(spark))
    return fetched.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 bigram and trigram collocations with 10+ occurrences."""
    docs = read_corpus_table(spark, folder, "documents")
    return mine_collocations(
        docs, max_words=3, min_count=10, absorb_percent=50, top=2_000
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Null ids are in no fold."""
    return F.expr(f"crc32(string(doc_id)) % {of} <=> {fold}")


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", _in_fold(1, of=3).alias("held_out"), "score", predicted]


def _tokenize_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return split_into_pieces(
        docs, _create_encoder(tokenizer_dir, "byte_bpe_50k.json", 0), SEQUENCE_TOKENS
    )


def _create_encoder(tokenizer_dir: str | None, filename: str, eos_id: int) -> Encoder:
    return Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename), eos_id
    )
