"""Find licence texts and notices inside documents by comparing word pairs.

A document seldom is a licence; it carries one, as a block of many lines or
within a sentence.  So passages are compared: runs of words that begin and end
with a word pair of the template, as any others are less similar.  A passage
carries a licence if the Dice coefficient of its word pairs and those of one of
the licence's templates is high enough.  That is possible only for passages about as long as the template
and with about as many pairs of the template in them, which leaves few texts to
compare with few templates.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from ledgerlift.llm.words import mix, slices, word_hashes

# How licences are called in one-line notices.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL-2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL-3.0", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL-2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
}
NOTICES = [
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the {}",
    "This work is licensed under the {}",
    "This work is licensed under a {}",
    "This project is licensed under the {}",
    "SPDX-License-Identifier: {}",
]


def known_licences() -> dict[str, list[str]]:
    """Templates of common licences: their text or standard header, and one-line notices.

    A text's file is named after its licence, then ``_`` and a word if the licence has another.
    """
    texts = {name: [notice.format(n) for n in names for notice in NOTICES] for name, names in NAMES.items()}
    for file in resources.files("ledgerlift.llm").joinpath("licence_texts").iterdir():
        texts[file.name.removesuffix(".txt").split("_")[0]].append(file.read_text("utf-8"))
    return texts


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The normalised pieces of all texts in order, and the index where each text's pieces begin (and end).

    Letters are in lower case, anything but letters and digits is a blank, and
    British spelling of the one word that matters becomes American.
    """
    plain = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    plain = pc.replace_substring_regex(plain, r"[.!?](\s|$)", "\n")
    plain = pc.replace_substring_regex(plain, r"[^\p{L}\p{M}\p{N}\n]+", " ")
    split = pc.split_pattern(pc.replace_substring(plain, "licence", "license"), "\n")
    return split.flatten(), split.offsets.to_numpy()


def _pairs(words: np.ndarray) -> np.ndarray:
    """A hash of every two adjacent words."""
    return mix(mix(words[:-1]) + words[1:])


def _apart(passages: list[tuple]) -> list[tuple]:
    """The passages (score, first word, end, ...) that overlap none before them in the list."""
    kept: list[tuple] = []
    starts: list[int] = []  # of those kept, in order, with their ends
    ends: list[int] = []
    for passage in passages:
        at = bisect_right(starts, passage[1])
        if (at and ends[at - 1] > passage[1]) or (at < len(starts) and starts[at] < passage[2]):
            continue
        starts.insert(at, passage[1])
        ends.insert(at, passage[2])
        kept.append(passage)
    return kept


class Templates:
    """Licence templates as bags of word pairs, with the sizes that a similar passage can have."""

    def __init__(self, licences: Mapping[str, Sequence[str]], percent: int):
        named = sorted({(name, text) for name, texts in licences.items() for text in texts})
        pieces, bounds = _pieces(pa.array([text for _, text in named], pa.large_string()))
        words, cuts = word_hashes(pieces)
        bags = [_pairs(words[a:b]) for a, b in zip(cuts[bounds[:-1]], cuts[bounds[1:]])]
        kept = [i for i, bag in enumerate(bags) if len(bag)]
        self.percent = percent
        self.names = [named[i][0] for i in kept]
        self.sizes = np.array([len(bags[i]) for i in kept], np.int64)
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *bags]))
        self.counts = np.zeros((len(kept), len(self.known)), np.int64)
        for row, i in enumerate(kept):
            np.add.at(self.counts[row], np.searchsorted(self.known, bags[i]), 1)
        # 200 * common >= percent * (passage + template), and common is at most either size.
        self.least = -(-percent * self.sizes // (200 - percent))
        self.most = (200 - percent) * self.sizes // percent

    def _passages(self, k: int, hits: np.ndarray, pairs: np.ndarray) -> list[tuple[float, int, int]]:
        """For each first word the passage most like template k, if like enough, as (score, first word, end).

        They may overlap; which of them count depends on those of other templates.

        ``hits`` are the places of the template's pairs and ``pairs`` which they are.
        """
        n, least, most, counts = self.sizes[k], self.least[k], self.most[k], self.counts[k]
        enough = np.searchsorted(hits, hits + most) - np.arange(len(hits)) >= least
        if not enough.any():
            return []
        # One more of the template's pairs in front makes a passage more similar, unless the passage
        # has that pair as often as the template already.
        order = np.argsort(pairs, kind="stable")
        later = np.arange(len(hits)) + counts[pairs[order]]
        same = np.flatnonzero(later < len(hits))
        same = same[pairs[order[later[same]]] == pairs[order[same]]]
        spare = np.zeros(len(hits), np.bool_)
        spare[order[same]] = hits[order[later[same]]] <= hits[order[same]] + most
        enough[1:] &= (hits[1:] > hits[:-1] + 1) | spare[:-1]
        found = []
        for at in np.flatnonzero(enough):
            start = hits[at]
            near = slice(at, np.searchsorted(hits, start + most))
            order = np.argsort(pairs[near], kind="stable")
            ordered = pairs[near][order]
            nth = np.empty(len(order), np.int64)
            nth[order] = np.arange(len(order)) - np.searchsorted(ordered, ordered, "left")
            shared, total = np.cumsum(nth < counts[pairs[near]]), hits[near] - start + 1 + n
            scores = 2 * shared / total
            top = int(scores.argmax())
            if 200 * shared[top] >= self.percent * total[top]:
                found.append((float(scores[top]), int(start), int(hits[near][top]) + 2))
        return found

    def matches(self, texts: pa.Array) -> list[tuple[int, str, float, str]]:
        """(position of the text, licence, score, passage) of every licence carried."""
        pieces, bounds = _pieces(texts)
        words, cuts = word_hashes(pieces)
        if len(words) < 2 or not self.names:
            return []
        pairs = _pairs(words)
        at = np.minimum(np.searchsorted(self.known, pairs), len(self.known) - 1)
        hits = np.flatnonzero(self.known[at] == pairs)
        at, edges = at[hits], cuts[bounds]
        text_of = np.searchsorted(edges, hits, "right") - 1
        found: dict[int, list[tuple[float, int, int, str]]] = {}
        for k, name in enumerate(self.names):
            own = self.counts[k][at] > 0
            places, kinds = hits[own], at[own]
            for text in np.flatnonzero(np.bincount(text_of[own], minlength=len(texts)) >= self.least[k]):
                inside = slice(*np.searchsorted(places, edges[text : text + 2]))
                found.setdefault(int(text), []).extend((*p, name) for p in self._passages(k, places[inside], kinds[inside]))
        out = []
        for text, passages in sorted(found.items()):
            taken: dict[str, tuple[float, int, int]] = {}
            # The most similar template explains a passage, the longer one if two are equally similar.
            for score, start, end, name in _apart(sorted(passages, key=lambda p: (-p[0], p[1] - p[2], p[1], p[3]))):
                taken.setdefault(name, (score, start, end))
            for name, (score, start, end) in sorted(taken.items()):
                a, b = np.searchsorted(cuts, start, "right") - 1, np.searchsorted(cuts, end, "left")
                passage = " ".join(pieces[int(a) : int(b)].to_pylist()).split()[start - cuts[a] : end - cuts[a]]
                out.append((text, name, score, " ".join(passage)))
        return out


def _found(batches: Iterator[pa.RecordBatch], templates: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            rows = templates.value.matches(part.column("text"))
            columns = [
                part.column("id").take(pa.array([r[0] for r in rows], pa.int64())),
                pa.array([r[1] for r in rows], pa.string()),
                pa.array([r[2] for r in rows], pa.float64()),
                pa.array([r[3] for r in rows], pa.string()),
            ]
            yield pa.record_batch(columns, ["id", "licence", "score", "passage"])


def find_licences(
    documents: DataFrame,
    licences: Mapping[str, Sequence[str]] | None = None,
    percent: int = 90,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """List the licences that documents carry.

    ``licences`` gives each licence's templates (default: ``known_licences``);
    they are sent to every task, so they should be licences, not documents.
    Returns a row for each document and licence: the id, ``licence``, ``score``
    (the Dice coefficient of the most similar passage, at least ``percent``
    hundredths) and ``passage`` (its words, normalised).  Where passages of two
    licences overlap, the one with the higher score counts, then the longer
    one, then the earlier one, then the first name by code point.

    NULL and empty texts carry nothing, and a template of fewer than two words
    is nowhere.  Repeated rows give repeated results.  Other columns are
    ignored; an empty table gives an empty result.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    templates = Templates(known_licences() if licences is None else licences, percent)
    sent = documents.sparkSession.sparkContext.broadcast(templates)
    schema = f"id {texts.schema['id'].dataType.simpleString()}, licence string, score double, passage string"
    return texts.mapInArrow(partial(_found, templates=sent), schema).withColumnRenamed("id", id_column)
