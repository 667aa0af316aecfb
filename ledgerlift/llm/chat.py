"""Format chats with typed content parts for training.

A message is a list of parts: text, or an image, audio or document attached by
reference.  A visitor flattens them in order: text is copied with control
strings escaped, an attachment becomes a numbered placeholder, and its
reference and the tokens the model will expand it to are recorded.

    <|turn|>user<|says|>What is this? <|image:0|><|end|>

Control strings begin with "<" or "["; inside texts a backslash follows that
character, and one more where backslashes stand there already, so unescaping
gives back exactly the text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# After "<" or "[": this template's own marks and other models' marks for texts and turns.
_REST = r"(?=\\*(?:\||/?s>|/?INST\]))"
_CONTROL = re.compile(r"([<\[])" + _REST)
_ESCAPED = re.compile(r"([<\[])\\" + _REST)
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.S)

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
FORMATTED = (
    "conv_id {id}, block long, formatted string, n_turns long, loss array<struct<start:long,end:long>>, "
    "attachments array<struct<type:string,ref:string,start:long,tokens:long>>"
)

# A longer conversation goes on in another row, so that no row outgrows a task.
BLOCK_CHARS = 1 << 20


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class Visitor:
    """Flattens the parts of consecutive messages into one text.

    Subclass it to change what an attachment costs or to add a type of part.
    """

    tile, tile_tokens = 512, 170
    tokens_per_second = 25
    page_tokens = 800

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = self.turns = 0
        self.loss: list[dict[str, int]] = []
        self.attachments: list[dict[str, Any]] = []

    def write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def message(self, role: str, parts: list[dict[str, Any]]) -> None:
        self.write(f"{TURN}{escape(role)}{SAYS}")
        for kind, same in groupby(parts, lambda part: part["type"] or "text"):
            start = self.length
            if kind == "text":
                # Adjoining texts are one text, or a control string could be put together from two.
                same = [{"type": kind, "text": "".join(part["text"] or "" for part in same)}]
            for part in same:
                getattr(self, f"visit_{kind}")(part)
            if role == "assistant" and kind == "text" and self.length > start:
                self.loss.append({"start": start, "end": self.length})
        self.write(END)
        self.turns += 1

    def visit_text(self, part: dict[str, Any]) -> None:
        self.write(escape(part["text"] or ""))

    def visit_image(self, part: dict[str, Any]) -> None:
        tiles = math.ceil((part["width"] or 1) / self.tile) * math.ceil((part["height"] or 1) / self.tile)
        self.attach("image", part, tiles * self.tile_tokens)

    def visit_audio(self, part: dict[str, Any]) -> None:
        self.attach("audio", part, math.ceil((part["seconds"] or 0) * self.tokens_per_second))

    def visit_document(self, part: dict[str, Any]) -> None:
        self.attach("document", part, (part["pages"] or 1) * self.page_tokens)

    def attach(self, kind: str, part: dict[str, Any], tokens: int) -> None:
        self.attachments.append({"type": kind, "ref": part["ref"], "start": self.length, "tokens": tokens})
        self.write(f"<|{kind}:{len(self.attachments) - 1}|>")


def _format(batches: Iterator[pa.RecordBatch], visitor: type[Visitor], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows come in order of conversation and turn; a conversation's blocks follow each other."""

    def row() -> pa.RecordBatch:
        values = [current, block, "".join(chat.pieces), chat.turns, chat.loss, chat.attachments]
        return pa.record_batch([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

    done: list[pa.RecordBatch] = []
    current, block, chat = None, 0, visitor()
    for batch in batches:
        for conv_id, role, parts in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "parts"))):
            if chat.turns and (conv_id != current or chat.length >= BLOCK_CHARS):
                done.append(row())
                block, chat = (block + 1 if conv_id == current else 0), visitor()
            current = conv_id
            chat.message(role or "", parts or [])
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
            done = []
    if chat.turns:
        yield row()


def text_part(text) -> Any:
    """A column with a message of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *[
        F.lit(None).cast(kind).alias(name)
        for name, kind in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))
    ]))


def _arrow_schema(id_type: str) -> pa.Schema:
    ids = {"bigint": pa.int64(), "int": pa.int32()}.get(id_type, pa.string())
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    attachment = pa.struct([("type", pa.string()), ("ref", pa.string()), ("start", pa.int64()), ("tokens", pa.int64())])
    return pa.schema([("conv_id", ids), ("block", pa.int64()), ("formatted", pa.string()), ("n_turns", pa.int64()), ("loss", pa.list_(span)), ("attachments", pa.list_(attachment))])


def format_chats(messages: DataFrame, visitor: type[Visitor] = Visitor) -> DataFrame:
    """Format conversations from their messages (``conv_id, turn, role, parts``; see PART).

    Returns for each conversation its ``formatted`` text, ``n_turns``, the spans of
    it that training should predict (``loss``: texts of the assistant) and its
    ``attachments`` with the place of the placeholder and the tokens it expands
    to.  Places count code points from the start of the row's text.  A
    conversation over BLOCK_CHARS goes on in further rows, numbered by ``block``;
    a turn is never split.

    Messages are in order of turn, NULL first, and equal turns in order of role
    and parts; repeated rows are repeated messages.  A NULL role or text is empty,
    a message without parts has no text, and messages without an id form one
    conversation.  Other columns are ignored; no messages give no rows.
    """
    id_type = messages.schema["conv_id"].dataType.simpleString()
    ordered = messages.select("conv_id", "turn", "role", "parts").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "parts")
    schema = _arrow_schema(id_type)
    return ordered.mapInArrow(lambda batches: _format(batches, visitor, schema), FORMATTED.format(id=id_type))


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The role and text of every turn of a formatted text, unescaped; placeholders stay."""
    for turn in _TURNS.finditer(formatted):
        yield unescape(turn[1]), unescape(turn[2])


def _checksums(batches: Iterator[pa.RecordBatch], ids: pa.DataType) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def out(row: list) -> pa.RecordBatch:
        row = [x.hexdigest() if hasattr(x, "hexdigest") else x for x in row]
        return pa.record_batch([pa.array([v], ids if i == 0 else None) for i, v in enumerate(row)], names)

    current: list | None = None
    for batch in batches:
        done = []
        for conv_id, block, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "block", "formatted", "loss"))):
            if block == 0:
                if current:
                    done.append(out(current))
                current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, said in read_turns(text):
                current[1] += 1
                current[2].update(f"{role}\n{said}\n".encode())
            for span in loss:
                said = unescape(text[span["start"] : span["end"]])
                current[3] += len(said)
                current[4].update(said.encode())
            current[5] += len(text)
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if current:
        yield out(current)


def checksums(formatted: DataFrame) -> DataFrame:
    """Read formatted chats back and digest them, to prove that nothing was lost or added.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, line feed, text and
    line feed of each turn; ``loss_chars`` and ``loss_sha256`` of the text under the
    loss mask; ``formatted_chars``.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    ids = _arrow_schema(kind).field("conv_id").type
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    blocks = formatted.select("conv_id", "block", "formatted", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return blocks.mapInArrow(lambda batches: _checksums(batches, ids), schema)
