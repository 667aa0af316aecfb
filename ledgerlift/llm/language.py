"""Language identification by cross-parsing with suffix automata.

For each language a suffix automaton holds every substring of a sample of
labelled texts.  A text is parsed against it greedily: follow the automaton as
far as the text matches, count a phrase, start again.  Text in the sample's
language falls into fewer, longer phrases.  Phrases also grow with the logarithm
of the sample, so their number is multiplied by that, and the language with the
least product wins.

The automata work on the bytes of lower-case UTF-8, with everything but letters as
one symbol, and share one hash table of moves.  Texts are cut into stretches that
are parsed side by side, one look-up for each byte and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlift.llm.words import slices, text_bytes

# The training sample: this many whole texts of each language.
SAMPLE_DOCUMENTS = 16
STRETCH = 512
UNKNOWN = "und"


def _symbols() -> bytes:
    """Bytes to symbols: 0 pads, 1 is any ASCII character but a letter, the rest stand for themselves."""
    kept = [*range(97, 123), *range(128, 256)]
    return bytes(kept.index(c) + 2 if c in kept else 1 for c in range(256))


SYMBOLS = _symbols()
ALPHABET = max(SYMBOLS) + 1


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The automaton of all substrings of ``text``: for each state the next one by symbol.

    State 0 is the start.  Symbol 0 parts the samples and is in no substring.
    """
    step: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in text:
        if symbol == 0:
            last = 0
            continue
        known = step[last].get(symbol)
        if known is not None and length[known] == length[last] + 1:
            last = known
            continue
        state = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and symbol not in step[at]:
            step[at][symbol] = state
            at = link[at]
        if at != -1:
            target = step[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(step)
                step.append(dict(step[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at != -1 and step[at].get(symbol) == target:
                    step[at][symbol] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    return step


def _listed_moves(text: bytes) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The number of states of the automaton of ``text``, and for each move its state, symbol and next state.

    The automaton itself takes many times the memory of these, so it ends here.
    """
    steps = suffix_automaton(text)
    of_state = np.repeat(np.arange(len(steps)), [len(moves) for moves in steps])
    symbols = np.fromiter((symbol for moves in steps for symbol in moves), np.int64, len(of_state))
    targets = np.fromiter((state for moves in steps for state in moves.values()), np.int64, len(of_state))
    return len(steps), of_state, symbols, targets


class Moves:
    """A hash table from keys, 0 or more, to values; a key lies in the first free slot from its hash on."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.zeros(1 << self.bits, np.int32)
        slots = self._slots(keys)
        while len(keys):
            # Of keys that want the same free slot the first gets it; the others go on to the next.
            wanted, first = np.unique(slots, return_index=True)
            first = first[self.keys[wanted] == -1]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
            left = np.ones(len(keys), np.bool_)
            left[first] = False
            keys, values, slots = keys[left], values[left], self._next(slots[left])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self.bits) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where there is none."""
        slots = self._slots(keys)
        held = self.keys.take(slots)
        found = np.where(held == keys, self.values.take(slots), -1)
        searching = np.flatnonzero((held != keys) & (held != -1))
        while len(searching):
            slots[searching] = at = self._next(slots[searching])
            held = self.keys.take(at)
            hit = held == keys[searching]
            found[searching[hit]] = self.values.take(at[hit])
            searching = searching[~hit & (held != -1)]
        return found


@dataclass
class LanguageModel:
    """The moves of all languages' automata; ``starts`` has each one's start and ``first`` its moves from there."""

    languages: list[str]
    starts: np.ndarray
    first: np.ndarray
    weights: np.ndarray
    moves: Moves

    @classmethod
    def of(cls, samples: dict[str, list[str]]) -> "LanguageModel":
        languages, starts, weights, keys, values, states = sorted(samples), [], [], [], [], 0
        first = np.zeros((len(languages), ALPHABET), np.int64)
        for row, language in enumerate(languages):
            raw = b"\0".join(s.lower().encode().translate(SYMBOLS) for s in samples[language])
            size, of_state, symbols, targets = _listed_moves(raw)
            first[row] = states
            from_start = of_state == 0
            first[row, symbols[from_start]] = targets[from_start] + states
            keys.append((of_state + states) * ALPHABET + symbols)
            values.append(targets + states)
            starts.append(states)
            weights.append(np.log(len(raw) + 2))
            states += size
        joined = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
        return cls(languages, np.array(starts, np.int64), first, np.array(weights), Moves(joined(keys), joined(values)))

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """The number of phrases of each text in each language: [language, text]."""
        raw, offsets = text_bytes(pc.utf8_lower(texts))
        raw = raw.translate(SYMBOLS)
        stretches = -(-np.diff(offsets) // STRETCH)
        bounds = np.concatenate([[0], np.cumsum(stretches)])
        laid = np.zeros(int(bounds[-1]) * STRETCH, np.uint8)
        for at, a, b in zip(bounds * STRETCH, offsets, offsets[1:]):
            laid[at : at + b - a] = np.frombuffer(raw, np.uint8, int(b - a), int(a))
        # Long rows first, so that the rows still going are always a leading part.
        laid = laid.reshape(-1, STRETCH)
        lengths = STRETCH - (laid[:, ::-1] != 0).argmax(axis=1) if len(laid) else np.zeros(0, np.int64)
        order = np.argsort(-lengths, kind="stable")
        columns = np.ascontiguousarray(laid[order].T)
        going = np.searchsorted(-lengths[order], -np.arange(STRETCH), "left")
        state = np.repeat(self.starts[:, None], len(laid), axis=1)
        ended = np.zeros(state.shape, np.int64)
        for symbols, n in zip(columns, going):
            if not n:
                break
            move = self.moves.find((state[:, :n] * ALPHABET + symbols[:n]).ravel()).reshape(-1, n)
            # Where no move goes on, a phrase ends and the next one begins with this symbol.
            ends = move < 0
            ended[:, :n] += ends
            state[:, :n] = np.where(ends, self.first[:, symbols[:n]], move)
        ended[:, order] = ended.copy()
        total = np.concatenate([np.zeros((len(ended), 1), np.int64), np.cumsum(ended, axis=1)], axis=1)
        return total[:, bounds[1:]] - total[:, bounds[:-1]] + 1


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Build the automata from whole texts of labelled documents.

    The sample is at most SAMPLE_DOCUMENTS different texts of each label, those
    with the least hashes; ids play no part in it.  Rows without a label or a
    letter teach nothing.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("label"))
    rows = rows.filter(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("pick", F.xxhash64("text"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("pick"))
    # Only hashes are sorted; the few that are picked go to the texts.
    picked = rows.select("label", "pick").distinct().withColumn("rank", rank).filter(F.col("rank") <= SAMPLE_DOCUMENTS)
    sample = rows.join(F.broadcast(picked.drop("rank")), ["label", "pick"]).dropDuplicates(["label", "pick"])
    samples: dict[str, list[str]] = {}
    for row in sample.orderBy("label", "pick").collect():
        samples.setdefault(row["label"], []).append(row["text"])
    return LanguageModel.of(samples)


def _identify(texts: pa.Array, model: LanguageModel) -> tuple[pa.Array, pa.Array]:
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if not model.languages:
        return pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))
    phrases = model.phrases(pc.fill_null(texts, "")) * model.weights[:, None]
    ranked = np.sort(phrases, axis=0)
    score = 1 - ranked[0] / ranked[1] if len(ranked) > 1 else np.ones(len(texts))
    names = np.array([*model.languages, UNKNOWN], object)
    best = np.where(lettered, phrases.argmin(axis=0), len(model.languages))
    return pa.array(names[best], pa.string()), pa.array(np.where(lettered, score, 0.0))


def _predicted(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield pa.record_batch([part.column("id"), *_identify(part.column("text"), model.value)], ["id", "lang_pred", "score"])


def identify(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns the id, ``lang_pred`` and ``score``, 1 less the winner's weighted
    phrases as a share of the runner-up's.  A text that is NULL or has no letter, and
    every text if nothing was learned, is ``und`` with score 0; equal counts go
    to the first label by code point.  Other columns are ignored, repeated rows
    stay, and an empty table gives an empty result.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sent = documents.sparkSession.sparkContext.broadcast(model)
    schema = f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return texts.mapInArrow(partial(_predicted, model=sent), schema).withColumnRenamed("id", id_column)


def _recognised(batches: Iterator[pa.RecordBatch], model: Broadcast, text_column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, text_column):
            yield part.filter(pc.not_equal(_identify(part.column(text_column), model.value)[0], UNKNOWN))


def recognised(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The documents, all columns unchanged, whose text is in some language (not ``und``)."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    return documents.mapInArrow(partial(_recognised, model=sent, text_column=text_column), documents.schema)
