"""Chat formatting with typed content parts.

A turn's content is a list of parts: text, images, audio and documents.  A
visitor flattens it into one string in which every attachment has a
placeholder in its place, and records where the attachments come from, how
many tokens they take once expanded, and which characters a model learns from.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.grouped import map_rows

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
# Strings that steer a model, this template's and those of other common ones; no text may hold them as they are.
CONTROLS = (
    TURN, SAYS, END, *PLACEHOLDERS.values(),
    "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
)
# A backslash after a control string's first character breaks it; one more is added where there are some already.
# No control string holds "<" or "[" but at its begin, so each can be found and mended on its own.
_INSIDE = "(?=" + "|".join(re.escape(control[1:]) for control in CONTROLS) + ")"
_CONTROL = re.compile(r"([<\[]\\*)" + _INSIDE)
_ESCAPED = re.compile(r"([<\[]\\*)\\" + _INSIDE)
_PIECES = re.compile("(" + "|".join(map(re.escape, PLACEHOLDERS.values())) + ")")

# Tokens that attachments take: one for each square of so many pixels a side, for a second, and for a page.
PATCH_PIXELS = 28
SECOND_TOKENS = 25
PAGE_TOKENS = 256

PART = "struct<kind string, text string, ref string, size array<double>>"
FORMATTED = (
    "conv_id bigint, turn bigint, formatted string, learned array<struct<begin bigint, stop bigint>>, "
    "attachments array<struct<kind string, ref string, begin bigint, n_tokens bigint>>"
)


def escape(text: str) -> str:
    """``text`` without control strings; :func:`unescape` gives it back."""
    return _CONTROL.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class Flattener:
    """Visits the parts of one turn in order."""

    def __init__(self, role: str):
        self.pieces = [TURN, escape(role), SAYS]
        self.length = sum(map(len, self.pieces))
        self.texts: list[tuple[int, int]] = []
        self.attachments: list[tuple[str, str | None, int, int]] = []

    def add(self, piece: str) -> int:
        begin = self.length
        self.pieces.append(piece)
        self.length += len(piece)
        return begin

    def _attach(self, part: dict, n_tokens: float) -> None:
        begin = self.add(PLACEHOLDERS[part["kind"]])
        self.attachments.append((part["kind"], part["ref"], begin, max(1, math.ceil(n_tokens))))

    def visit(self, part: dict | None) -> None:
        if part:
            getattr(self, f"visit_{part['kind'] if part['kind'] in PLACEHOLDERS else 'text'}")(part)

    def visit_text(self, part: dict) -> None:
        if part["text"]:
            begin = self.add(escape(part["text"]))
            if self.texts and self.texts[-1][1] == begin:
                begin = self.texts.pop()[0]
            self.texts.append((begin, self.length))

    def visit_image(self, part: dict) -> None:
        self._attach(part, math.prod(math.ceil(side / PATCH_PIXELS) for side in self._size(part, 2)))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, self._size(part, 1)[0] * SECOND_TOKENS)

    def visit_document(self, part: dict) -> None:
        self._attach(part, self._size(part, 1)[0] * PAGE_TOKENS)

    @staticmethod
    def _size(part: dict, sides: int) -> list[float]:
        known = [side if side and math.isfinite(side) and side > 0 else 0 for side in part["size"] or ()]
        return (known + [0] * sides)[:sides]


def format_turns(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One formatted string for each row ``conv_id, turn, role, content``, an array of ``PART``.

    A conversation's strings, joined by ``turn``, are the model's input; each
    row is formatted alone, so long conversations are spread like others.
    ``learned`` has the places, in characters, of the texts that the model
    learns from: those of ``learned_role``.  ``attachments`` lists each
    placeholder's source, place and ``n_tokens``, the tokens that it expands
    to: at least one, also where ``size`` (an image's width and height in
    pixels, an audio's seconds, a document's pages) is missing.

    A NULL role, content or text is empty.  Parts of unknown kind count as
    text.  Control strings in texts and roles are escaped.  Other columns are
    not read.
    """

    def flatten(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, turn, role, content in rows:
            visitor = Flattener(role or "")
            for part in content or ():
                visitor.visit(part)
            visitor.add(END)
            learned = visitor.texts if role == learned_role else []
            yield conv_id, turn, "".join(visitor.pieces), learned, visitor.attachments

    return map_rows(turns.select("conv_id", "turn", "role", "content"), flatten, FORMATTED)


def text_parts(text: str) -> Column:
    """The content of a turn that has only a text."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            F.col(text).alias("text"),
            F.lit(None).cast("string").alias("ref"),
            F.lit(None).cast("array<double>").alias("size"),
        )
    )


def read_turn(formatted: str) -> tuple[str, list[tuple[str, str | None]]]:
    """The role and the parts ``(kind, text)`` of a formatted turn."""
    role, content = formatted[len(TURN) : -len(END)].split(SAYS, 1)
    kinds = {placeholder: kind for kind, placeholder in PLACEHOLDERS.items()}
    pieces = [piece for piece in _PIECES.split(content) if piece]
    return unescape(role), [(kinds[p], None) if p in kinds else ("text", unescape(p)) for p in pieces]
