"""Word-aligned packing of small integers.

A 64-bit word holds a 4-bit selector and as many values as fit its other 60
bits at the selector's width.  A value wider than the widest field escapes: a
word with selector 15 is followed by the value in a word of its own.  Values
are packed in blocks that start on a word of their own, so blocks are packed
and unpacked side by side, and any block can be read alone.
"""

from __future__ import annotations

import numpy as np

# Values in a word, by selector; each takes 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = 15
BLOCK = 1024


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned integers; return the words and the number of words before each block (and in all)."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    starts = np.arange(0, n, BLOCK)
    limit = np.minimum(starts + BLOCK, n)
    # For each position the selector that takes most values; zeros after a block's end fit anywhere.
    bits = np.zeros(len(starts) * BLOCK, np.uint8)
    bits[:n] = np.frexp(values.astype(np.float64))[1]
    bits = bits.reshape(-1, BLOCK)
    position = np.arange(BLOCK, dtype=np.int16)
    best = np.full(bits.shape, ESCAPE, np.uint8)
    for i in range(len(COUNTS) - 1, -1, -1):
        wide = np.where(bits > np.uint8(WIDTHS[i]), position, np.int16(2 * BLOCK))
        next_wide = np.minimum.accumulate(wide[:, ::-1], axis=1)[:, ::-1]
        np.copyto(best, np.uint8(i), where=next_wide - position >= np.int16(COUNTS[i]))
    selector = best.ravel()
    # Walk all blocks at once, word by word.
    at, active, begins, owners = starts.copy(), np.arange(len(starts)), [], []
    takes = np.append(COUNTS, [1, 1])
    while len(active):
        begins.append(at[active])
        owners.append(active)
        at[active] += takes[selector[at[active]]]
        active = active[at[active] < limit[active]]
    begin = np.concatenate(begins) if begins else np.zeros(0, np.int64)
    owner = np.concatenate(owners) if owners else begin
    order = np.argsort(begin, kind="stable")
    begin, owner = begin[order], owner[order]
    chosen = selector[begin]
    size = 1 + (chosen == ESCAPE)
    place = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), np.uint64)
    words[place] = chosen.astype(np.uint64) << np.uint64(60)
    escaped = chosen == ESCAPE
    words[place[escaped] + 1] = values[begin[escaped]]
    for i, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        of = np.flatnonzero(chosen == i)
        for k in range(count):
            source = begin[of] + k
            of, source = of[source < limit[owner[of]]], source[source < limit[owner[of]]]
            words[place[of]] |= values[source] << np.uint64(k * width)
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.add.at(offsets, owner + 1, size)
    return words, np.cumsum(offsets)


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values packed in ``words``; ``offsets`` as from ``pack``."""
    top = (words >> np.uint64(60)).astype(np.uint8)
    is_value = np.zeros(len(words) + 1, np.bool_)
    # An escaped value may look like any selector: follow runs of escapes from their start.
    for at in np.flatnonzero(top == ESCAPE):
        is_value[at + 1] = not is_value[at]
    begin = np.flatnonzero(~is_value[:-1])
    chosen = top[begin]
    count = np.append(COUNTS, [1, 1])[chosen]
    block = np.searchsorted(offsets, begin, "right") - 1
    first = np.searchsorted(begin, offsets[:-1])
    total = np.cumsum(count) - count
    target = total - total[first][block] + block * BLOCK if len(begin) else total
    limit = np.minimum((block + 1) * BLOCK, n)
    out = np.zeros(n, np.uint64)
    escaped = chosen == ESCAPE
    out[target[escaped]] = words[begin[escaped] + 1]
    for i, (each, width) in enumerate(zip(COUNTS, WIDTHS)):
        of = np.flatnonzero(chosen == i)
        mask = np.uint64((1 << int(width)) - 1)
        for k in range(each):
            of = of[target[of] + k < limit[of]]
            out[target[of] + k] = (words[begin[of]] >> np.uint64(k * width)) & mask
    return out
