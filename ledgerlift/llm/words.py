"""Word shingles of whole texts, hashed a slice of an Arrow batch at a time.

Words are runs of characters other than the six ASCII white-space characters,
with A-Z in lower case.  Everything works on the UTF-8 bytes of many texts at
once, so the cost per word is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
IN_WORD = bytes(c not in SPACES for c in range(256))

# Bytes hashed at once; bounds the temporary arrays however long a text is.
CHUNK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def _powers(base: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64."""
    factors = np.full(CHUNK_BYTES + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class _Tables:
    """Hashing tables, built on first use in each process."""

    byte_values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)
    powers: np.ndarray | None = None
    inverse_powers: np.ndarray | None = None


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_ranges(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of raw[start:end] for each range; ranges are ascending and disjoint."""
    if _Tables.powers is None:
        _Tables.powers, _Tables.inverse_powers = _powers(_MULTIPLIER), _powers(_INVERSE)
    out = np.empty(len(starts), np.uint64)
    data = np.frombuffer(raw, np.uint8)
    first = 0
    while first < len(starts):
        base = int(starts[first])
        last = int(np.searchsorted(ends, base + CHUNK_BYTES, "right"))
        if last == first:  # a single word longer than a chunk: fold its pieces
            value = np.uint64(0)
            for at in range(base, int(ends[first]), CHUNK_BYTES):
                piece = np.array([at]), np.array([min(at + CHUNK_BYTES, int(ends[first]))])
                value = mix(np.array([value], np.uint64) + _hash_ranges(raw, *piece))[0]
            out[first] = value
            first += 1
            continue
        values = _Tables.byte_values[data[base : int(ends[last - 1])]]
        values *= _Tables.powers[: len(values)]
        sums = np.empty(len(values) + 1, np.uint64)
        sums[0] = 0
        np.add.accumulate(values, out=sums[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[b] - sums[a]) * _Tables.inverse_powers[a] + (b - a).astype(np.uint64)
        first = last
    return mix(out)


def word_hashes(texts: pa.Array, in_word: bytes = IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the index where each text's words begin (and end).

    ``in_word`` says for each of the 256 bytes whether words hold it.
    """
    raw, offsets = text_bytes(texts)
    in_word = np.frombuffer(raw.translate(in_word), np.bool_)
    # Position i is an edge if byte i - 1 or byte i cannot continue a word across it.
    edge = np.zeros(len(raw) + 1, np.bool_)
    edge[offsets] = True
    before, after = edge.copy(), edge
    before[1:] |= ~in_word
    after[:-1] |= ~in_word
    starts = np.flatnonzero(in_word & before[:-1])
    ends = np.flatnonzero(in_word & after[1:]) + 1
    return _hash_ranges(raw.translate(LOWER), starts, ends), np.searchsorted(starts, offsets)


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) and the offsets between them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = data[int(offsets[0]) : int(offsets[-1])].to_pybytes() if data else b""
    return raw, offsets - offsets[0]


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words in order, and the bounds of each text's share.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    total = len(words)
    hashes = np.full(total, width, np.uint64)
    for k in range(width):
        hashes[: total - k] = mix(hashes[: total - k] + words[k:])
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    text_of = np.repeat(np.arange(len(counts)), counts)
    keep = np.arange(total) - bounds[:-1][text_of] < per_text[text_of]
    for short in np.flatnonzero((counts > 0) & (counts < width)):
        value = np.array([counts[short]], np.uint64)
        for word in words[bounds[short] : bounds[short + 1]]:
            value = mix(value + word)
        hashes[bounds[short]] = value[0]
    return hashes[keep], np.concatenate([[0], np.cumsum(per_text)])


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most ``most_bytes`` of text, or a single longer row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end
