"""Token ids of a corpus in binary shard files.

Documents are sorted by id over all tasks; each task tokenizes its range and
writes one shard to the shared folder.  A shard is self-contained:

    b"TOKS8B1\\n"
    frames, each: counts (4 x uint64: documents, ids, words, block offsets),
                  whether each document has an id (uint8),
                  document ids (int64), ids in each document (uint32),
                  word offset of each block (uint32), Simple-8b words (uint64)

all little-endian.  A frame holds whole documents, so a reader needs no more
memory than the longest run of them.  A task that is run again writes another
file; only files named by tasks that succeeded are read.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlift.llm.shared_files import open_input, open_output
from ledgerlift.llm.simple8b import pack, unpack
from ledgerlift.llm.words import slices, text_bytes
from ledgerlift.session import run_folder
from ledgerlift.sinks.files import write_and_read

MAGIC = b"TOKS8B1\n"
COUNTS = struct.Struct("<4Q")
# Pieces of text whose ids a tokenizing process remembers.
REMEMBERED = 400_000


def _piece_bounds(raw: bytes, offsets: np.ndarray) -> np.ndarray:
    """Places where byte-level BPE never joins what lies before and after.

    The tokenizer's pattern takes words with one leading space, and keeps
    letters, punctuation and white space apart.  So a text can be cut before a
    space that a visible character follows, around a single line feed between
    visible characters, and between an ASCII letter and a comma or full stop.
    Bytes that may begin a non-ASCII space count as not visible.
    """
    text = np.frombuffer(raw, np.uint8)
    if not len(text):
        return offsets
    visible = np.frombuffer(raw.translate(_VISIBLE), np.bool_)
    letter = np.frombuffer(raw.translate(_LETTER), np.bool_)
    cut = np.zeros(len(text) + 1, np.bool_)
    cut[:-2] = (text[:-1] == 32) & visible[1:]
    feed = np.flatnonzero((text[1:-1] == 10) & visible[:-2] & visible[2:]) + 1
    cut[feed] = True
    cut[feed + 1] = True
    cut[1:-1] |= ((text[1:] == 44) | (text[1:] == 46)) & letter[:-1]
    cut[offsets] = True
    return np.flatnonzero(cut)


_VISIBLE = bytes(c not in b" \t\n\x0b\x0c\r\xc2\xe1\xe2\xe3" for c in range(256))
_LETTER = bytes(65 <= c <= 90 or 97 <= c <= 122 for c in range(256))


# One visible word, with at most one space before it.
_WORD = r"^ ?[^\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$"
_WORDS_AT_ONCE = 40


class Encoder:
    """Encodes many texts at once, each distinct piece of them only once."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to other tasks
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.line_feed = self.tokenizer.encode("\n", add_special_tokens=False).ids
        # Pieces seen before, the number of ids of each, and all their ids.
        self.known = pa.array([], pa.large_string())
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The pieces in some order, the number of ids of each, and all their ids."""
        plain = pc.match_substring_regex(pieces, _WORD)
        if len(self.line_feed) != 1:
            plain = pc.and_(plain, False)
        words, others = pieces.filter(plain), pieces.filter(pc.invert(plain))
        other_ids = self._ids(others.to_pylist())
        sizes, ids = [np.fromiter(map(len, other_ids), np.int64, len(others))], [np.fromiter(chain.from_iterable(other_ids), np.uint32)]
        # A line feed keeps words apart and is an id of its own, so many are encoded as one text.
        listed = words.to_pylist()
        joined = ["\n".join(listed[i : i + _WORDS_AT_ONCE]) + "\n" for i in range(0, len(listed), _WORDS_AT_ONCE)]
        for lines in self._ids(joined):
            line = np.array(lines, np.uint32)
            ends = np.flatnonzero(line == self.line_feed[0])
            sizes.append(np.diff(ends, prepend=-1) - 1)
            ids.append(np.delete(line, ends))
        return pa.concat_arrays([others, words]), np.concatenate(sizes), np.concatenate(ids)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, ``end_id`` after each text, and the number of ids of each text."""
        raw, offsets = text_bytes(texts)
        bounds = _piece_bounds(raw, offsets)
        pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(raw))
        coded = pc.dictionary_encode(pieces)
        distinct = coded.dictionary
        new, new_sizes, new_ids = self._encode_pieces(distinct.filter(pc.invert(pc.is_in(distinct, value_set=self.known))))
        known = pa.concat_arrays([self.known, new])
        sizes, ids = np.concatenate([self.sizes, new_sizes]), np.concatenate([self.ids, new_ids])
        if len(self.known) < REMEMBERED:
            self.known, self.sizes, self.ids = known, sizes, ids
        which = pc.index_in(distinct, value_set=known).to_numpy()[coded.indices.to_numpy()]
        n = sizes[which]
        ends = np.cumsum(n)
        places = np.repeat((np.cumsum(sizes) - sizes)[which] - (ends - n), n)
        places += np.arange(len(places))
        text_ends = np.concatenate([[0], ends])[np.searchsorted(bounds, offsets[1:])]
        counts = np.diff(text_ends, prepend=0) + 1
        out = np.full(len(places) + len(counts), end_id, np.uint32)
        from_text = np.ones(len(out), np.bool_)
        from_text[np.cumsum(counts) - 1] = False
        out[from_text] = ids[places]
        return out, counts


@cache
def _encoder(tokenizer_file: str) -> Encoder:
    """One encoder for all tasks that a Python process runs, with what it remembers."""
    return Encoder(tokenizer_file)


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, name = None, f"{folder}/{uuid.uuid4().hex}.tok"
    first, documents, total = None, 0, 0
    out = None
    try:
        for batch in batches:
            for part in slices(batch, "text"):
                if out is None:
                    encoder, out = _encoder(tokenizer_file), open_output(name)
                    out.write(MAGIC)
                    first = part.column("id")[0].as_py()
                ids, counts = encoder.encode(part.column("text"), end_id)
                words, offsets = pack(ids)
                keys = part.column("id")
                out.write(COUNTS.pack(len(counts), len(ids), len(words), len(offsets)))
                out.write(keys.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8).tobytes())
                out.write(pc.fill_null(keys, 0).to_numpy().astype("<i8").tobytes())
                for array, kind in ((counts, "<u4"), (offsets, "<u4"), (words, "<u8")):
                    out.write(array.astype(kind).tobytes())
                documents, total = documents + len(counts), total + len(ids)
    finally:
        if out is not None:
            out.close()
    if out is not None:
        yield pa.record_batch([[name], pa.array([first], pa.int64()), [documents], [total]], ["shard", "first_id", "documents", "ids"])


def read_shard(path: str) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Frame by frame: document ids, ids in each document, and all their ids."""
    with open_input(path) as source:
        if source.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        while head := source.read(COUNTS.size):
            documents, ids, words, blocks = COUNTS.unpack(head)
            valid = np.frombuffer(source.read(documents), np.uint8)
            keys = np.frombuffer(source.read(8 * documents), "<i8")
            counts = np.frombuffer(source.read(4 * documents), "<u4")
            offsets = np.frombuffer(source.read(4 * blocks), "<u4")
            packed = np.frombuffer(source.read(8 * words), "<u8")
            yield [int(k) if v else None for k, v in zip(keys, valid)], counts, unpack(packed, offsets, ids)


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("shard").to_pylist(), batch.column("start").to_pylist()):
            for keys, counts, ids in read_shard(path):
                ends = np.cumsum(counts, dtype=np.int64)
                starts = ends - counts
                raw = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts, ends)]
                columns = [pa.array(keys, pa.int64()), start + starts, counts.astype(np.int64), np.array(sums, np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], ["id", "start", "n_tokens", "ids_crc32"])
                start += int(ends[-1])


def write_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int = 2,
    by_id: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize whole texts and write their ids to shards, in ascending order of document id.

    Without ``by_id`` the rows stay where and as they are, so documents that
    were mixed or shuffled before keep that order within each shard.

    Every text (NULL: empty) is followed by ``end_id``.  Returns a row per
    shard: ``shard`` (its path below the shared folder), ``first_id``,
    ``documents``, ``ids`` and ``start``, the number of ids in all shards before
    it.  The ids of documents are integers; NULL comes first, and rows that
    repeat an id follow each other.  An empty table gives no shards.
    """
    folder = run_folder(documents.sparkSession, "tokens")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    write = partial(_write_shard, folder=f"{folder}/shards", tokenizer_file=tokenizer_file, end_id=end_id)
    if by_id:
        texts = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    shards = texts.mapInArrow(write, "shard string, first_id long, documents long, ids long")
    shards = write_and_read(shards, f"{folder}/index")
    # One row a shard.  Equal ids share a range, so first_id orders the shards of sorted documents.
    order = Window.orderBy(F.col("first_id").asc_nulls_first(), "shard")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_tokens(shards: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Read shards back: for each document its id, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with
    the end id, and the checksum is over its ids as little-endian 32-bit integers.
    """
    each = shards.select("shard", "start").repartition(max(1, shards.count()))  # a task for each shard
    return each.mapInArrow(_read_shards, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_column)
