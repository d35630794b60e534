"""Formats conversations for training, and reads the formatted text back.

A turn consists of typed parts: text, images, audio and documents.  A visitor
flattens them in order: text is kept, every attachment becomes a numbered
placeholder, and its reference is recorded with the number of tokens that the
placeholder later expands to.

Turns are marked by control strings that start with ``<|``.  Inside texts a
backslash is put after ``<`` wherever ``|`` or a backslash follows, so that no
text can imitate a control string, and taking it out restores the text.

Turns stream through sorted partitions; no conversation is held in memory, so
one of any length can be formatted and read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
LEARNED_ROLE = "assistant"
#: Tokens for an image tile of 512 x 512 pixels, a second of audio and a page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
PARTS = "array<struct<type: string, text: string, ref: string, units: int>>"
FORMATTED = ("conv_id long, turn long, formatted string, learn_from int, learn_to int, "
             "attachments array<struct<place: int, type: string, ref: string, tokens: int>>")


def escaped(text: str) -> str:
    return re.sub(r"<(?=[|\\])", r"<\\", text)


def unescaped(text: str) -> str:
    return text.replace("<\\", "<")


class Flattener:
    """Visits the parts of one turn in order."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self.pieces.append(escaped(part["text"] or ""))

    def attach(self, part: dict) -> None:
        place = len(self.attachments)
        self.pieces.append(f"<|{part['type']}:{place}|>")
        self.attachments.append({"place": place, "type": part["type"], "ref": part["ref"],
                                 "tokens": TOKENS_PER_UNIT[part["type"]] * max(part["units"] or 1, 1)})

    visit_image = visit_audio = visit_document = attach

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"unknown content part: {part['type']}")


def format_turn(role: str | None, parts: list[dict]) -> tuple[str, int, int, list[dict]]:
    """Formatted turn, the span of it that is learned (empty unless the assistant speaks), and its attachments."""
    flat = Flattener()
    for part in parts:
        flat.visit(part)
    head, body = f"{TURN}{escaped(role or '')}{TEXT}", "".join(flat.pieces)
    end = len(head) + len(body) if role == LEARNED_ROLE else len(head)
    return head + body + END, len(head), end, flat.attachments


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders of attachments stay."""
    role, body = formatted.removeprefix(TURN).split(TEXT, 1)
    return unescaped(role), unescaped(body.removesuffix(END))


def formatted_turns(turns: DataFrame) -> DataFrame:
    """One row of FORMATTED per row of ``turns`` (conv_id, turn, role, and parts or text), in order within partitions.

    Null texts and roles count as empty.  Rows that repeat a turn all stay,
    ordered by role and text.  Rows without a conv_id form one conversation.
    """
    parts = F.col("parts").cast(PARTS) if "parts" in turns.columns else F.array(F.struct(
        F.lit("text").alias("type"), F.col("text"), F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("int").alias("units")))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [format_turn(role, content or []) for role, content in zip(
                batch.column("role").to_pylist(), batch.column("parts").to_pylist())]
            texts, starts, ends, attachments = map(list, zip(*rows)) if rows else ([], [], [], [])
            attached = pa.struct([("place", pa.int32()), ("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(texts, pa.string()), pa.array(starts, pa.int32()),
                 pa.array(ends, pa.int32()), pa.array(attachments, pa.list_(attached))],
                ["conv_id", "turn", "formatted", "learn_from", "learn_to", "attachments"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", parts.alias("parts"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "parts").mapInArrow(
        formatted, FORMATTED)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads formatted turns, one conversation after the other."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    current, state = None, None

    def closed() -> list:
        return [current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]

    for batch in batches:
        done = []
        for conv_id, formatted, start, end in zip(*(batch.column(c).to_pylist() for c in (
                "conv_id", "formatted", "learn_from", "learn_to"))):
            if state is None or conv_id != current:
                if state is not None:
                    done.append(closed())
                current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = read_turn(formatted)
            learned = unescaped(formatted[start:end])
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += len(formatted)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(closed(), types)], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text says when it is read back: turns, learned text and length."""
    return formatted_turns(turns).select("conv_id", "formatted", "learn_from", "learn_to").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long")
