"""Chat formatting by a declarative template and a finite-state machine over roles.

The machine's state is the role of the last turn; the template says which roles may follow
it. Every turn becomes three text segments, opening mark, text and end mark, each with a flag that
says whether the training loss counts there. Texts may hold the template's own marks: these are
escaped so that a mark in the output is always a real one, and ``read_turns`` gives back every turn.

Turns are streamed in order through tasks that hold one turn at a time, so a
conversation may have any number of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around a turn's role and text, the roles to learn from, and the roles that may follow a state.

    No mark may begin with its own end, or hold a backslash.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    learn: tuple[str, ...] = ("assistant",)
    follow: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)

    def escape(self, text: str) -> str:
        """Double each backslash and put one inside each mark."""
        text = text.replace("\\", "\\\\")
        for mark in (self.turn, self.text, self.end):
            text = text.replace(mark, f"{mark[0]}\\{mark[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        return [(self.turn + self.escape(role) + self.text, False), (self.escape(text), role in self.learn), (self.end, False)]


SEGMENTS = "conv_id long, position long, text string, loss boolean, in_order boolean"
SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
           "in_order boolean")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], kinds[t]) for i, t in enumerate(types)], names)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """The text segments of every conversation, numbered by ``position``; joined in order, they are its text.

    ``in_order`` turns false at the first turn whose role may not follow, or at a last turn whose
    role may not end a conversation. Such conversations are formatted all the same. Null roles and texts
    count as empty, rows with the same turn number go by role and text, and null ids form one conversation.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, valid, position = "", True, 0
        for batch in batches:
            out = []
            for conv, role, text, is_last in zip(*(c.to_pylist() for c in batch.columns)):
                valid = valid and role in template.follow.get(state, ()) and (not is_last or role in template.last)
                for piece, loss in template.segments(role, text):
                    out.append((conv, position, piece, loss, valid))
                    position += 1
                state, valid, position = ("", True, 0) if is_last else (role, valid, position)
            yield _batch(out, SEGMENTS)

    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # The window leaves each conversation in one partition and in order, which the stream relies on.
    in_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.select("conv_id", "role", "text", F.lead(F.lit(True)).over(in_turn).isNull().alias("is_last"))
    return rows.mapInArrow(emit, SEGMENTS)


class TurnReader:
    """Reads turns back from formatted text that arrives in pieces of any length."""

    def __init__(self, template: Template):
        self.template, self.rest = template, ""
        self.turns, self.chars, self.loss_chars = 0, 0, 0
        self.all, self.learnt = hashlib.sha256(), hashlib.sha256()

    def feed(self, text: str, loss: bool) -> None:
        self.chars += len(text)
        self.rest += text
        if loss:
            plain = self.template.unescape(text)
            self.loss_chars += len(plain)
            self.learnt.update(plain.encode())
        while text.endswith(self.template.end) and self.template.end in self.rest:
            turn, _, self.rest = self.rest.partition(self.template.end)
            role, _, said = turn.removeprefix(self.template.turn).partition(self.template.text)
            self.turns += 1
            self.all.update(f"{self.template.unescape(role)}\n{self.template.unescape(said)}\n".encode())


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation, read from its formatted text and loss flags alone.

    ``turns_sha256`` is the digest of role, line feed, text, line feed of each turn; ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss flag; ``formatted_chars`` is the formatted length.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, valid = TurnReader(template), True
        for batch in batches:
            out = []
            for conv, text, loss, in_order, is_last in zip(*(c.to_pylist() for c in batch.columns)):
                reader.feed(text, loss)
                valid = valid and in_order
                if is_last:
                    out.append((conv, reader.turns, reader.all.hexdigest(), reader.loss_chars, reader.learnt.hexdigest(),
                                reader.chars, valid))
                    reader, valid = TurnReader(template), True
            yield _batch(out, SUMMARY)

    ordered = Window.partitionBy("conv_id").orderBy("position")
    return segments.select("conv_id", "text", "loss", "in_order", F.lead(F.lit(True)).over(ordered).isNull().alias("is_last")).mapInArrow(
        read, SUMMARY)
