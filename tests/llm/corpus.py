"""Synthetic documents for the corpus tests, and edge-case rows that every operator must handle."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.brute_force import bfs_distances, build_adjacency
from tests.support import frame

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
LABELS_SCHEMA = "doc_id BIGINT, label INT"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score count content owner found findings spans row node label key id piece pieces shingles "
    "offset sequence_id n_words draw copies crowd component_id mean space suspect a.b"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba co di é fu ga hi jo ku la me ni ño pa ru si tu ü vo za".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng, parts = random.Random(str(seed)), []
    for position in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 3])))
        separator = rng.choice([". ", ".\n"]) if position % 9 == 8 else " "
        parts.append((word if position % 9 else word.capitalize()) + separator)
    return "".join(parts).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return null, empty, blank and very long texts; null, negative and duplicate ids; a duplicate row."""
    duplicate_row = (904, generate_text("twice", 70))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, generate_text("long", 200_000)),
        duplicate_row,
        duplicate_row,
        (904, generate_text("same id", 30)),
        (None, generate_text("no id", 30)),
        (-(2**63), "One\x00word " + "x" * 300 + " 😀 <|endoftext|>"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to ``df`` whose names conflict with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition ``doc_id, text`` DataFrame with extra conflicting columns."""
    return with_conflicting_columns(
        frame(spark, records, DOCS_SCHEMA).repartition(3, "doc_id")
    )


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input table as a list of tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def split_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def summarize_components(ids: list[int | None], edges: list[tuple]) -> list[tuple]:
    """Return each row's degree and its component's smallest id; ``edges`` must list both directions."""
    adjacency, component_ids = build_adjacency(edges), {}
    for row in range(len(ids)):
        if row not in component_ids:
            members = bfs_distances(adjacency, row)
            non_null_ids = [
                ids[member] for member in members if ids[member] is not None
            ]
            component_ids |= dict.fromkeys(members, min(non_null_ids, default=None))
    return [
        (len(adjacency.get(row, ())), component_ids[row]) for row in range(len(ids))
    ]
