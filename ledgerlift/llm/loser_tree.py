"""Merging many sorted runs with one comparison per level for each item."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

_DONE = object()


def merge_runs(runs: Iterable[Iterable[Any]]) -> Iterator[Any]:
    """All items of sorted ``runs`` in order; equal items come in order of their runs.

    Inner nodes of the tree keep the loser of the match played there, so after
    the winner is taken only the matches on its path to the top are played anew.
    """
    sources = [iter(run) for run in runs]
    heads = [next(source, _DONE) for source in sources]
    n = len(sources)

    def beats(a: int, b: int) -> bool:
        if heads[a] is _DONE or heads[b] is _DONE:
            return heads[b] is _DONE and (heads[a] is not _DONE or a < b)
        return heads[a] < heads[b] or (a < b and not heads[b] < heads[a])

    losers = [0] * n
    winners = [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    top = winners[1] if n > 1 else 0
    while n and heads[top] is not _DONE:
        yield heads[top]
        heads[top] = next(sources[top], _DONE)
        node = (top + n) // 2
        while node:
            if beats(losers[node], top):
                losers[node], top = top, losers[node]
            node //= 2
