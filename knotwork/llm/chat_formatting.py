"""Format conversations as training texts with loss masks, using any chat template.

Spark groups and sorts each conversation's turns, and a task renders them (see
``chat_templates``). Rendering every prefix is quadratic in the number of turns, so long
conversations are split into parts that are distributed across the cluster independently.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.chat_templates import INSTRUCTION_TEMPLATE, ChatTemplate, Turn
from knotwork.llm.tasks import checkpoint, map_batches
from knotwork.llm.text import SPANS_TYPE
from knotwork.operators.frames import get_column_type
from knotwork.operators.groups import skew_join, with_group_totals
from knotwork.operators.numbering import number_rows

TURNS_PER_PART = 256

_SORT_COLUMNS = ["conv_id", "unnumbered", "turn", "role", "text"]
_TURN_FIELDS = (
    "role: string, start: bigint, end: bigint, text_start: bigint, text_end: bigint"
)
_RENDERED_FIELDS = f"text string, turns array<struct<{_TURN_FIELDS}>>, loss {SPANS_TYPE}, rewritten_at array<bigint>"
_DIGEST_FIELDS = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, rewrites_history boolean"
)
_BATCH_ROWS = 256


def format_chats(
    df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows as training texts with loss masks.

    Returns ``conv_id, part, n_parts, text, turns, loss, rewritten_at``. ``turns`` holds the
    zero-based code point offsets of each turn and its text, and ``loss`` holds the text spans of
    the roles in ``loss_roles``. ``rewritten_at`` lists the indices of the turns that made the
    template change earlier output. A text that the template omits or renders twice has null
    offsets and is excluded from the loss.

    A conversation with more than ``part_turns`` turns is split into parts of that size, numbered
    from 0, and each is rendered as a separate conversation. Rows are sorted by ``turn``, nulls
    last, then by role and text, and duplicate rows are kept. A null role or text is treated as
    empty, rows with a null ``conv_id`` form one conversation, and other columns are ignored. Empty
    input produces empty output.
    """
    if part_turns < 1:
        raise ValueError(f"A part holds at least one turn, not {part_turns}")
    string_exprs = (
        f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")
    )
    turns = df.selectExpr(
        "conv_id", "turn IS NULL AS unnumbered", "turn", *string_exprs
    )
    part_counts = turns.groupBy("conv_id").agg(
        F.expr(f"ceil(count(*) / {part_turns}) AS n_parts")
    )
    long_convs = checkpoint(part_counts.filter("n_parts > 1"))
    key_columns = ["conv_id", "part", "n_parts"]
    schema = f"conv_id {get_column_type(turns, 'conv_id')}, part bigint, n_parts bigint, {_RENDERED_FIELDS}"

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for part_key, rows in groupby(
            _iter_row_tuples(batches, *key_columns, "role", "text"), itemgetter(0, 1, 2)
        ):
            text, spans, rewritten_at = template.locate(
                [Turn(*row[-2:]) for row in rows]
            )
            loss_spans = [
                s for s in spans if s.role in loss_roles and s.text_start is not None
            ]
            yield *part_key, text, spans, [
                (s.text_start, s.text_end) for s in loss_spans
            ], rewritten_at

    def render_parts(parts: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
        sorted_parts = parts.repartition("conv_id", "part").sortWithinPartitions(
            *sort_columns
        )
        return map_batches(
            sorted_parts,
            lambda batches: _iter_column_batches(render_batches(batches)),
            schema,
        )

    short_conv_turns = skew_join(turns, long_convs.frame, "conv_id", "left_anti")
    # Reapply these literals to the output so that a filter on multi-part conversations can prune this branch.
    single_part = {"part": F.expr("0L"), "n_parts": F.expr("1L")}
    formatted = render_parts(
        short_conv_turns.withColumns(single_part), _SORT_COLUMNS
    ).withColumns(single_part)
    if not long_convs.rows:
        return formatted
    numbered = number_rows(
        skew_join(turns, long_convs.frame, "conv_id"), _SORT_COLUMNS, "place"
    )
    with_offsets = with_group_totals(numbered, "conv_id", first=F.min("place"))
    parts = with_offsets.withColumn("part", F.expr(f"(place - first) div {part_turns}"))
    return formatted.unionByName(render_parts(parts, ["place"]))


def compute_chat_digests(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse and hash formatted conversations so that they can be validated against their source.

    Returns one row per ``conv_id``. ``n_turns`` and ``turns_sha256`` (role, LF, text, LF for each
    turn) come from parsing the text. ``loss_chars`` and ``loss_sha256`` cover the text in the loss
    spans, unescaped and in order. The last columns are ``formatted_chars`` and ``rewrites_history``.
    Hashing is sequential, so a conversation's parts stream through a single task in small batches.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        parts = _iter_row_tuples(batches, "conv_id", "text", "loss", "rewritten_at")
        for conv_id, conv_parts in groupby(parts, itemgetter(0)):
            turns_hash, loss_hash = sha256(), sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            rewrites_history = False
            for _, text, loss, rewritten_at in conv_parts:
                turns = template.read(text)
                loss_text = "".join(
                    template.unescape(text[s["start"] : s["end"]]) for s in loss
                )
                turns_hash.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
                rewrites_history |= bool(rewritten_at)
            digests = n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
            yield conv_id, *digests, formatted_chars, rewrites_history

    def digest_parts(parts: DataFrame) -> DataFrame:
        schema = f"conv_id {get_column_type(formatted, 'conv_id')}, {_DIGEST_FIELDS}"
        return map_batches(
            parts.drop("turns"),
            lambda batches: _iter_column_batches(digest_batches(batches)),
            schema,
        )

    multi_part = formatted.filter("n_parts > 1").repartition("conv_id")
    sorted_parts = multi_part.sortWithinPartitions("conv_id", "part")
    return digest_parts(formatted.filter("n_parts = 1")).unionByName(
        digest_parts(sorted_parts)
    )


def _iter_row_tuples(
    batches: Iterator[pa.RecordBatch], *columns: str
) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _BATCH_ROWS):
            yield from zip(
                *(
                    batch[name].slice(offset, _BATCH_ROWS).to_pylist()
                    for name in columns
                )
            )


def _iter_column_batches(rows: Iterable[tuple]) -> Iterator[list[list]]:
    rows = iter(rows)
    while batch := list(islice(rows, _BATCH_ROWS)):
        yield list(map(list, zip(*batch)))
