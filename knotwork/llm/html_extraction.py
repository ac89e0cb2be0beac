"""Extract the main text of web pages by classifying each block with a small decision tree.

Based on Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection Using Shallow Text Features", 2010.
The features are the word count and link density of a block and its two neighbours, and the kind of
element that encloses the block (see ``html_blocks``). The words themselves are not used, so a tree
trained on a few pages in one language generalizes to other languages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from importlib import resources
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm.arrays import counts_to_bounds
from knotwork.llm.decision_tree import Tree, fit_tree, predict
from knotwork.llm.html_blocks import (
    FEATURES,
    Block,
    compute_block_features,
    flatten,
    extract_text_blocks,
)
from knotwork.llm.tasks import map_batches, map_texts, iter_text_blocks
from knotwork.llm.text import Texts
from knotwork.operators.frames import create_literal_df

_BLOCK_SEPARATOR = "\n\n"
_MAIN_TEXT_MARKER = "¶"
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)=(?:"[^"]*"|'[^']*'|[^\s>]*)"""
)
_REGION_TAG_PATTERN = re.compile(
    r"(</?)(?:article|aside|footer|form|header|main|nav|section)\b"
)
_TEXT_TAG_PATTERN = re.compile(r"</?(?:blockquote|h[1-6]|p|pre)\b[^>]*>")


def load_example_pages(spark: SparkSession) -> DataFrame:
    """Load the hand-labelled pages bundled with the library as ``html, main_text``.

    Each page is augmented with its ``strip_region_markup`` and ``strip_semantic_markup`` variants,
    so that the tree learns to use neighbouring blocks instead of relying on semantic markup.
    """
    source = (
        resources.files(__package__).joinpath("labelled_pages.html").read_text("utf-8")
    )
    text_by_html = {}
    for page in source.split("<!doctype html>")[1:]:
        main_blocks = [
            block.text
            for block in extract_text_blocks(page)
            if _MAIN_TEXT_MARKER in block.text
        ]
        html, text = (
            x.replace(_MAIN_TEXT_MARKER, "")
            for x in (page, _BLOCK_SEPARATOR.join(main_blocks))
        )
        text_by_html |= dict.fromkeys(
            [html, strip_region_markup(html), strip_semantic_markup(html)], text
        )
    return create_literal_df(
        spark, list(text_by_html.items()), "html: string, main_text: string"
    )


def strip_region_markup(html: str) -> str:
    """Remove class, id and role attributes, and replace region tags with ``div``."""
    return _REGION_TAG_PATTERN.sub(r"\1div", _NAME_ATTRIBUTE_PATTERN.sub("", html))


def strip_semantic_markup(html: str) -> str:
    """Apply ``strip_region_markup`` and replace heading and paragraph tags with ``<hr>``."""
    return _TEXT_TAG_PATTERN.sub("<hr>", strip_region_markup(html))


def label_blocks(pages_df: DataFrame) -> DataFrame:
    """Return the ``FEATURES`` of each ``html`` block, with ``is_main`` true if it is in ``main_text``."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for rows, html_texts in iter_text_blocks(batches, "html"):
            blocks, features = _parse(html_texts)
            main_text_sets = (
                set((x or "").split(_BLOCK_SEPARATOR))
                for x in rows["main_text"].to_pylist()
            )
            labels = [
                block.text in main_texts
                for page, main_texts in zip(blocks, main_text_sets)
                for block in page
            ]
            yield *np.ascontiguousarray(features.T), labels

    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    return map_batches(
        pages_df.select("html", "main_text"),
        label_batches,
        f"{feature_schema}, is_main boolean",
    )


def fit_block_tree(
    blocks: DataFrame,
    max_examples: int = 100_000,
    max_depth: int = 8,
    min_leaf: int = 2,
) -> Tree:
    """Fit a decision tree on up to ``max_examples`` rows from ``label_blocks``, sampled by hash.

    Rows containing nulls are dropped. With no training rows, the tree rejects every block.
    """
    non_null_df = blocks.select(*FEATURES, "is_main").dropna()
    sample = (
        non_null_df.orderBy(F.xxhash64(*non_null_df.columns))
        .limit(max_examples)
        .toArrow()
    )
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return fit_tree(features, sample["is_main"].to_numpy(), max_depth, min_leaf)


def extract_main_text(
    pages_df: DataFrame, tree: Tree, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns and the main ``text`` extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line between them. Null or empty pages, and pages with no main
    content, produce an empty string. Duplicate rows and rows with null ids are preserved. A column
    named ``text`` in ``keep`` is overwritten.
    """

    def extract_batch(html_texts: Texts) -> Sequence:
        blocks, features = _parse(html_texts)
        is_main = predict(tree, features).tolist()
        page_spans = pairwise(counts_to_bounds(list(map(len, blocks))))
        main_blocks = (
            compress(page, is_main[start:stop])
            for page, (start, stop) in zip(blocks, page_spans)
        )
        return [
            [
                _BLOCK_SEPARATOR.join(block.text for block in page)
                for page in main_blocks
            ]
        ]

    return map_texts(pages_df, extract_batch, "text string", keep, inputs=["html"])


def _parse(html_texts: Texts) -> tuple[list[list[Block]], np.ndarray]:
    """Return each page's blocks and a feature matrix with one row per block across all pages."""
    pages = [flatten(html.decode(errors="replace")) for html in html_texts]
    feature_rows = [row for page in pages for row in compute_block_features(*page)]
    return [blocks for blocks, _ in pages], np.array(feature_rows, np.float64).reshape(
        -1, len(FEATURES)
    )
