"""Detect and collapse periodic runs: spans of text that consecutively repeat a word sequence.

Such runs come from broken generators, scraped menus and spam, and teach a model to repeat itself.
Each text is processed in a single pass over its words (see ``square_catching``), with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from knotwork.llm.square_catching import Run, detect_runs
from knotwork.llm.tasks import map_texts
from knotwork.llm.text import Texts

MIN_RUN_WORDS = 12

_RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_words, runs, collapsed`` for each row's full ``text``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    span of at least ``min_words`` words that repeats its smallest period at least twice. ``runs``
    lists all runs, including overlapping and nested ones, sorted by start and then period.
    ``collapsed`` drops every word after the first period of any run and joins the remaining words
    with single spaces.

    A null or blank text has no words, no runs and an empty ``collapsed``. Rows are processed
    independently, regardless of id. Output columns replace ``keep`` columns of the same name.
    """
    if min_words < 2:
        raise ValueError(f"A run has at least two words, not {min_words}")

    def compute_run_columns(texts: Texts) -> Sequence:
        results = []
        for text in texts:
            words = text.split()
            runs = sorted(
                detect_runs(words, min_words), key=lambda run: (run.start, run.period)
            )
            results.append((len(words), runs, b" ".join(_collapse_runs(words, runs))))
        return list(map(list, zip(*results)))

    return map_texts(
        docs,
        compute_run_columns,
        f"n_words bigint, runs {_RUNS_TYPE}, collapsed string",
        keep,
    )


def _collapse_runs(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """Return the words that remain after truncating each run to its first period."""
    retained_words, position = [], 0
    for start, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        retained_words += words[position:start]
        position = max(position, end)
    return retained_words + words[position:]
