"""Chat formatting: conversations as training text with a loss mask and placeholders for attachments.

A turn's content is a list of typed parts.  A visitor flattens them in order: text is escaped, while an image,
an audio clip or a document becomes a placeholder, whose number leads to a reference to the file and to the
tokens it will take once expanded.

    <|turn|>user<|says|>What is on <|image 0|>?<|end|><|turn|>assistant<|says|>A cat.<|end|>

Only markers hold `<|`: where a text has it, or had it before escaping, a backslash comes in between, and
`unescape` takes it out again.  Turns are cut into pieces of bounded length wherever they lie, so a conversation
of any size is formatted by many tasks; nearly every conversation is one piece.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
_PIECE = (
    "piece long, n_turns long, text string, loss array<struct<start:long,length:long>>, "
    "attachments array<struct<number:long,kind:string,ref:string,tokens:long>>"
)
_PIECE_ARROW = {
    "piece": pa.int64(),
    "n_turns": pa.int64(),
    "text": pa.string(),
    "loss": pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()})),
    "attachments": pa.list_(pa.struct({"number": pa.int64(), "kind": pa.string(), "ref": pa.string(), "tokens": pa.int64()})),
}
_DIGEST = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGEST_ARROW = {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
_TURN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.DOTALL)
_PLACEHOLDER = re.compile(r"<\|[a-z]+ (\d+)\|>")


def escape(text: str) -> str:
    """The text without any `<|`."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass(frozen=True)
class TokenCosts:
    """Tokens that an attachment takes: by image tile, second of audio and document page."""

    tile_pixels: int = 512
    tile: int = 170
    second: int = 25
    page: int = 600


@dataclass
class PartVisitor:
    """Flattens the parts of one piece, keeping count of its characters and attachments."""

    costs: TokenCosts
    trained_roles: frozenset[str]
    out: list[str] = field(default_factory=list)
    size: int = 0
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    n_turns: int = 0

    def write(self, text: str) -> None:
        self.out.append(text)
        self.size += len(text)

    def turn(self, role: str, parts: list[dict]) -> None:
        self.write(f"<|turn|>{escape(role)}<|says|>")
        for kind, own in groupby(parts, lambda part: part["kind"] or "text"):
            if kind == "text":  # texts in a row are one, as a `<` and a `|` could meet between them
                own = [{"text": "".join(part["text"] or "" for part in own)}]
            for part in own:
                getattr(self, f"visit_{kind}", self.visit_other)(part, role in self.trained_roles)
        self.write("<|end|>")
        self.n_turns += 1

    def visit_text(self, part: dict, trained: bool) -> None:
        text = escape(part["text"])
        if trained and text:
            self.loss.append({"start": self.size, "length": len(text)})
        self.write(text)

    def visit_image(self, part: dict, trained: bool) -> None:
        tiles = [max(1, math.ceil((part[side] or 0) / self.costs.tile_pixels)) for side in ("width", "height")]
        self.attach("image", part, tiles[0] * tiles[1] * self.costs.tile)

    def visit_audio(self, part: dict, trained: bool) -> None:
        seconds = part["seconds"] or 0.0
        self.attach("audio", part, math.ceil(max(seconds, 0.0) * self.costs.second) if math.isfinite(seconds) else 0)

    def visit_document(self, part: dict, trained: bool) -> None:
        self.attach("document", part, max(part["pages"] or 0, 0) * self.costs.page)

    def visit_other(self, part: dict, trained: bool) -> None:
        self.attach("file", part, 0)

    def attach(self, kind: str, part: dict, tokens: int) -> None:
        number = len(self.attachments)
        self.attachments.append({"number": number, "kind": kind, "ref": part["ref"], "tokens": tokens})
        self.write(f"<|{kind} {number}|>")


def text_part(text: Column) -> Column:
    """The parts of a turn that is text alone."""
    part = T.DataType.fromDDL(PARTS).elementType
    return F.array(F.struct(*[{"kind": F.lit("text"), "text": text.cast("string")}.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in part]))


def format_conversations(
    turns: DataFrame, costs: TokenCosts = TokenCosts(), trained_roles: tuple[str, ...] = ("assistant",), max_chars: int = 1_000_000
) -> DataFrame:
    """Pieces of formatted conversations.

    `turns` has conv_id, turn, role and either `parts` (see PARTS) or `text`; other columns are ignored.  Returns
    conv_id, piece (rises along the conversation), n_turns, text, loss (spans of the text that are trained on, in
    characters) and attachments (of this piece's placeholders).  A piece ends after `max_chars` characters, and
    where a task's share of the turns ends; a turn is never cut.

    Turns follow each other by number, a missing one first; equal numbers by role and content.  Repeated turns
    stay.  A null role or text is an empty one, and turns without conv_id form one conversation.  Parts of an
    unknown kind become files.
    """
    parts = F.coalesce(F.col("parts").cast(PARTS), F.array().cast(PARTS)) if "parts" in turns.columns else text_part(F.col("text"))
    rows = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), parts.alias("parts"))
    order = ["conv_id", "turn", "role", "content"]
    rows = rows.withColumn("content", F.xxhash64(F.to_json("parts")))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "parts")
    roles = frozenset(trained_roles)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        open_id, visitor = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if visitor and (row["conv_id"] != open_id or visitor.size >= max_chars):
                    done.append((open_id, number, visitor))
                    number, visitor = number + 1, None
                visitor = visitor or PartVisitor(costs, roles)
                open_id = row["conv_id"]
                visitor.turn(row["role"], [x for x in row["parts"] if x])
            id_type = batch.schema.field("conv_id").type
            yield _piece_rows(done, id_type)
        if visitor:
            yield _piece_rows([(open_id, number, visitor)], id_type)

    return rows.mapInArrow(pieces, T.StructType([rows.schema["conv_id"], *T.DataType.fromDDL(_PIECE)]))


def _piece_rows(done: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    rows = [dict(conv_id=i, piece=n, n_turns=v.n_turns, text="".join(v.out), loss=v.loss, attachments=v.attachments) for i, n, v in done]
    return pa.RecordBatch.from_pylist(rows, pa.schema({"conv_id": id_type} | _PIECE_ARROW))


def read_turns(text: str) -> list[tuple[str, list[str | int]]]:
    """(role, content) of the turns of a piece; content is texts and the numbers of attachments by turns,
    beginning and ending with a text."""
    turns = []
    for role, content in _TURN.findall(text):
        parts = _PLACEHOLDER.split(content)
        turns.append((unescape(role), [int(x) if k % 2 else unescape(x) for k, x in enumerate(parts)]))
    return turns


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """What the formatted text of each conversation says when it is read back, as digests.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, texts, newline of every turn), loss_chars and
    loss_sha256 (of the text under the loss mask, without escapes) and formatted_chars.  A digest needs its text in
    order, so one task reads a whole conversation, piece by piece.
    """
    rows = pieces.select("conv_id", "piece", "text", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "piece")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, turns, loss = None, None, None
        closed = lambda: row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}
        for batch in batches:
            done = []
            for conv_id, own in groupby(batch.to_pylist(), lambda x: x["conv_id"]):
                if row is None or row["conv_id"] != conv_id:
                    if row:
                        done.append(closed())
                    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                for piece in own:
                    text = piece["text"]
                    for role, content in read_turns(text):
                        turns.update("".join([role, "\n", *content[::2], "\n"]).encode())
                        row["n_turns"] += 1
                    for span in piece["loss"]:
                        trained = unescape(text[span["start"] : span["start"] + span["length"]])
                        loss.update(trained.encode())
                        row["loss_chars"] += len(trained)
                    row["formatted_chars"] += len(text)
            kind = pa.schema({"conv_id": batch.schema.field("conv_id").type} | _DIGEST_ARROW)
            yield pa.RecordBatch.from_pylist(done, kind)
        if row:
            yield pa.RecordBatch.from_pylist([closed()], kind)

    return rows.mapInArrow(digests, T.StructType([pieces.schema["conv_id"], *T.DataType.fromDDL(_DIGEST)]))
