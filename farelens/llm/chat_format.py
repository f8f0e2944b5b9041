"""Conversations with typed content parts as training text.

A visitor walks through the parts of every turn. Text is written with its control strings escaped;
an image, a sound or a document becomes a placeholder, and its reference and the number of tokens
that it will take are recorded in the order of the placeholders. The spans that a model learns
from, the assistant's texts, are recorded as well. ``parse`` turns a formatted conversation back
into its turns.

A turn is written ``<|turn|>role<|text|>content<|end|>``. Inside texts, ``\\`` becomes ``\\\\`` and
``|`` becomes ``\\|``, so no text, and no two texts in a row, can open, close or imitate a turn or a
placeholder.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"

PIXELS_PER_TOKEN = 28  # side of the square of an image that is one token
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 256

PART_TYPE = ("struct<kind: string, text: string, ref: string, width: int, height: int, "
             "seconds: double, pages: int>")
FORMATTED_TYPE = ("formatted string, attachments array<struct<kind: string, ref: string, "
                  "tokens: bigint>>, learned array<struct<start: bigint, length: bigint>>")


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("|", "\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def text_part(text: Column) -> Column:
    """A content of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"))).cast(
        "array<struct<kind: string, text: string>>")


@dataclass
class ContentVisitor:
    """Writes one conversation, part by part."""

    written: list[str] = field(default_factory=list)
    length: int = 0
    attachments: list[dict] = field(default_factory=list)
    learned: list[dict] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def turn(self, role: str | None, parts: Any) -> None:
        self.write(TURN + escape(role or "") + TEXT)
        for part in parts if parts is not None else ():
            if part is not None:
                visit = getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_other)
                visit(part, role == LEARNED_ROLE)
        self.write(END)

    def visit_text(self, part: dict, learn: bool) -> None:
        text = escape(part["text"] or "")
        if learn and text:
            self.learned.append({"start": self.length, "length": len(text)})
        self.write(text)

    def attach(self, part: dict, tokens: float) -> None:
        self.write(f"<|{part['kind']}|>")
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "tokens": int(tokens)})

    def visit_image(self, part: dict, learn: bool) -> None:
        self.attach(part, math.prod(math.ceil((part[side] or 0) / PIXELS_PER_TOKEN)
                                    for side in ("width", "height")))

    def visit_audio(self, part: dict, learn: bool) -> None:
        seconds = part["seconds"] or 0
        self.attach(part, math.ceil(seconds * TOKENS_PER_SECOND) if math.isfinite(seconds) else 0)

    def visit_document(self, part: dict, learn: bool) -> None:
        self.attach(part, (part["pages"] or 0) * TOKENS_PER_PAGE)

    def visit_other(self, part: dict, learn: bool) -> None:
        raise ValueError(f"unknown kind of content part: {part['kind']}")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for every ``conv_id``: ``formatted``, ``attachments``, ``learned``.

    ``turns`` has ``conv_id, turn, role, parts``, where a part has a ``kind`` (``text``, ``image``,
    ``audio`` or ``document``; null is text) and the fields of ``PART_TYPE`` that its kind needs.
    Turns are in the order of ``turn``, then role and parts; null texts, roles and parts are empty,
    and repeated rows are repeated turns. ``learned`` has the spans of ``formatted``, in
    characters, that hold the assistant's texts. A conversation has to fit into one row.
    """
    @F.pandas_udf(FORMATTED_TYPE)
    def write(conversations: pd.Series) -> pd.DataFrame:
        rows = []
        for conversation in conversations:
            visitor = ContentVisitor()
            for turn in conversation:
                visitor.turn(turn["role"], turn["parts"])
            rows.append(("".join(visitor.written), visitor.attachments, visitor.learned))
        return pd.DataFrame(rows, columns=["formatted", "attachments", "learned"])

    return (turns.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))
            .select("conv_id", write("turns").alias("written")).select("conv_id", "written.*"))


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation, without placeholders."""
    turns = []
    for turn in formatted.split(TURN)[1:]:
        role, _, content = turn.removesuffix(END).partition(TEXT)
        turns.append((unescape(role), unescape(re.sub(r"<\|\w+\|>", "", content))))
    return turns


def learned_text(formatted: str, learned: Any) -> str:
    """The texts under the learned spans, one after the other."""
    return "".join(unescape(formatted[span["start"]:span["start"] + span["length"]])
                   for span in learned)
