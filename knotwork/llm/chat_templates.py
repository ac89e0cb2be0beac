"""Render black-box chat templates and locate each turn in the output.

A template is any function from turns to text; nothing is assumed about its layout. Rendering one
more turn shows what that turn adds. Rendering it again with two different one-character probes
gives the offsets of its text. A template *rewrites history* if a new turn changes earlier output,
for example by moving the system prompt to the last question or dropping earlier reasoning. A model
trained on such output sees different contexts during training and inference.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

_PROBE_TEXTS = "0", "1"


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class TurnSpan(NamedTuple):
    """Code point offsets of a turn and its text. The text offsets are None if it is not found."""

    role: str
    start: int
    end: int
    text_start: int | None
    text_end: int | None


class Rendering(NamedTuple):
    """A rendered conversation, its turn spans, and the indices of the turns that rewrote history."""

    text: str
    turns: list[TurnSpan]
    rewritten_at: list[int]


class ChatTemplate:
    """A ``render`` function, the ``control_tokens`` that delimit its turns, and an optional parser.

    Roles and texts are escaped before rendering to prevent turn injection: a backslash is
    inserted after the first character of every control token, and after every backslash.
    """

    def __init__(
        self,
        render: Callable[[Sequence[Turn]], str],
        control_tokens: Sequence[str],
        parse: Callable[[str], list[Turn]] | None = None,
    ) -> None:
        if any(len(token) < 2 or "\\" in token for token in control_tokens):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        self._render, self._parse = render, parse
        start_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        self._unsafe = re.compile("|".join([r"\\", *start_patterns]))

    def escape(self, text: str) -> str:
        """Escape ``text`` so that it contains no control tokens."""
        return self._unsafe.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def read(self, text: str) -> list[Turn]:
        """Parse a rendered conversation back into its original turns."""
        if self._parse is None:
            raise ValueError("This template has no parse function")
        return [Turn(*map(self.unescape, turn)) for turn in self._parse(text)]

    def locate(self, turns: Sequence[Turn]) -> Rendering:
        """Render every prefix of ``turns`` and locate each turn by diffing consecutive renderings.

        Spans always refer to the final text. A turn rewritten by a later one is located again by
        probing the full conversation, and its span then covers only its text.
        """
        turns = [Turn(*map(self.escape, turn)) for turn in turns]
        text, spans, rewritten_at = "", [], []
        for index, turn in enumerate(turns):
            prev_text = text
            text = self._render(turns[: index + 1])
            if not text.startswith(prev_text):
                rewritten_at.append(index)
            text_span = self._text_slot(turns[: index + 1], index, text)
            spans.append(
                TurnSpan(
                    turn.role,
                    _common_prefix_length(prev_text, text),
                    len(text),
                    *text_span,
                )
            )

        stable_prefix_length = len(text)
        for index, span in reversed(list(enumerate(spans))):
            if span.end > stable_prefix_length:
                start, end = self._text_slot(turns, index, text)
                spans[index] = TurnSpan(span.role, start or 0, end or 0, start, end)
            stable_prefix_length = min(stable_prefix_length, span.start)
        return Rendering(text, spans, rewritten_at)

    def _text_slot(
        self, turns: list[Turn], index: int, text: str
    ) -> tuple[int | None, int | None]:
        """Return the offsets of the text of ``turns[index]`` in ``text``, the rendering of ``turns``."""
        first, second = (
            self._render(
                [*turns[:index], Turn(turns[index].role, probe), *turns[index + 1 :]]
            )
            for probe in _PROBE_TEXTS
        )
        start = _common_prefix_length(first, second)
        prefix, suffix = first[:start], first[start + 1 :]
        rendered_once = first != second and second[start + 1 :] == suffix
        if rendered_once and text.startswith(prefix) and text.endswith(suffix, start):
            return start, len(text) - len(suffix)
        return None, None


def _common_prefix_length(a: str, b: str) -> int:
    """Return the common prefix length, searching backward because it is usually close to ``len(a)``."""
    high, step = len(a), 16
    while not b.startswith(a[: (low := max(0, high - step))]):
        high, step = low, 4 * step
    ends = range(low + 1, high + 1)
    return low + bisect_left(
        ends, True, key=lambda end: not b.startswith(a[low:end], low)
    )


# Instruction format: a BOS token, two delimiters per standard role, and three for any custom role.
_BOS_TOKEN = "<s>"
_ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
_ROLE = "[ROLE]"
_SAYS = "[SAYS]"
_DONE = "[/ROLE]"

_CONTROL_TOKENS = [
    _BOS_TOKEN,
    *(token for pair in _ROLE_DELIMITERS.values() for token in pair),
    _ROLE,
    _SAYS,
    _DONE,
]
_CONTROL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, _CONTROL_TOKENS))})")


def _render_instructions(turns: Sequence[Turn]) -> str:
    parts = [_BOS_TOKEN]
    for role, text in turns:
        start_token, end_token = _ROLE_DELIMITERS.get(role) or (
            _ROLE + role + _SAYS,
            _DONE,
        )
        parts += start_token, text, end_token
    return "".join(parts)


def _parse_instructions(text: str) -> list[Turn]:
    role_by_token = {
        start_token: role for role, (start_token, _) in _ROLE_DELIMITERS.items()
    }
    parts = _CONTROL_TOKEN_PATTERN.split(text)
    turns = []
    for before, token, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if token in role_by_token or token == _SAYS:
            turns.append(Turn(role_by_token.get(token, before), after))
    return turns


INSTRUCTION_TEMPLATE = ChatTemplate(
    _render_instructions, _CONTROL_TOKENS, _parse_instructions
)
