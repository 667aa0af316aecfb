"""Secrets in texts, found through a trigram inverted index.

Every rule is a regular expression, from which a Boolean trigram query is
derived.  One pass over the texts writes the postings of the trigrams that any
rule asks for; intersecting them gives each rule its candidate documents, and
only there does the expression run.  Texts outside the shortest posting lists
can't be candidates, so they are not moved to meet the index.  A rule without
mandatory trigrams runs over all documents, where they lie.  The work is done by
DataFrame functions alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlift.llm.trigrams import ANY, trigram_query


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like; matches whose ``group`` is shorter than ``least`` don't count."""

    kind: str
    pattern: str
    any_case: bool = False
    group: int = 0
    least: int = 0

    @property
    def expression(self) -> str:
        return f"(?i){self.pattern}" if self.any_case else self.pattern


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        any_case=True,
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row ``trigram, id`` for each of the trigrams in each text, in any case."""
    # A column of its own, or each trigram would lower-case the text anew.
    lowered = texts.select("id", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select(F.explode(held).alias("trigram"), "id")


def alternatives(rules: tuple[Rule, ...]) -> list[tuple[int, list[str]]]:
    """The number of each rule with the trigrams of each alternative of its query."""
    return [(number, sorted(a)) for number, rule in enumerate(rules) for a in sorted(map(sorted, trigram_query(rule.pattern)))]


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """For each text that some rule's trigram query accepts: its id and the numbers of the rules."""
    asked = [
        (number, i, trigram, 1 << bit, (1 << len(trigrams)) - 1)
        for i, (number, trigrams) in enumerate(alternatives(rules))
        for bit, trigram in enumerate(trigrams)
    ]
    # As many rows as the rules have trigrams.
    queries = index.sparkSession.createDataFrame(asked, "rule int, alternative int, trigram string, bit long, whole long")
    return (
        index.join(F.broadcast(queries), "trigram")
        .groupBy("id", "rule", "alternative", "whole")
        .agg(F.bit_or("bit").alias("found"))
        .filter("found = whole")
        .groupBy("id")
        .agg(F.collect_set("rule").alias("rules"))
    )


def may_be_candidate(index: DataFrame, rules: tuple[Rule, ...]) -> Column:
    """True for each ``text`` on the shortest posting list of some alternative; no other can be a candidate."""
    # As many rows as the rules have trigrams.
    lengths = {row["trigram"]: row["n"] for row in index.groupBy("trigram").agg(F.count("*").alias("n")).collect()}
    rarest = {min(trigrams, key=lambda t: (lengths.get(t, 0), t)) for _, trigrams in alternatives(rules) if trigrams}
    # Passed on in a list, the text is lower-cased once for all trigrams.
    held = lambda low: reduce(Column.__or__, [F.contains(low, F.lit(t)) for t in sorted(rarest & lengths.keys())], F.lit(False))
    return F.exists(F.array(F.lower("text")), held)


def _spans(number: int, rule: Rule) -> Column:
    """Spans of a rule's matches from the lengths of the matches and of the text between them."""
    at = F.arrays_zip(F.col(f"gaps{number}").alias("gap"), F.col(f"matches{number}").alias("match"), F.col(f"groups{number}").alias("inner"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rule:int,end:int>>").alias("spans"))

    def following(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["gap"]
        end = begin + F.coalesce(piece["match"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(number).alias("rule"), end.alias("end"))
        counts = piece["match"].isNotNull() & (piece["inner"] >= rule.least)
        return F.struct(end.alias("at"), F.when(counts, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(at, start, following, lambda done: done["spans"])


def _search(rows: DataFrame, rules: dict[int, Rule], asked: Callable[[int], Column]) -> DataFrame:
    """Where a rule is ``asked`` for, add the lengths of its matches, of their groups and of the text between them."""
    none = F.array().cast("array<string>")
    lengths = lambda strings: F.transform(strings, lambda s: F.length(s))
    for number, rule in rules.items():
        matches = F.regexp_extract_all("text", F.lit(rule.expression), F.lit(0))
        rows = rows.withColumn(f"matches{number}", F.when(asked(number), matches).otherwise(none))
    columns = {}
    for number, rule in rules.items():
        some = F.size(f"matches{number}") > 0
        inner = F.regexp_extract_all("text", F.lit(rule.expression), F.lit(rule.group)) if rule.group else F.col(f"matches{number}")
        columns |= {
            f"gaps{number}": lengths(F.when(some, F.split("text", rule.expression, -1)).otherwise(none)),
            f"groups{number}": lengths(F.when(some, inner).otherwise(none)),
            f"matches{number}": lengths(F.col(f"matches{number}")),
        }
    return rows.withColumns(columns)


def find_secrets(
    documents: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Find the spans of all rules' matches in whole texts.

    Returns a row for each row of ``documents``: the id and ``spans``, an array of
    ``kind, start, end`` in order of start, then of the rules.  Positions count
    code points and ``end`` is exclusive.  Matches of one rule are leftmost and
    don't overlap; those of different rules may.

    NULL texts are empty and have no spans; rows that repeat an id are searched
    each on its own.  Other columns are ignored.  An empty table gives an empty
    result.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    indexed = {n: rule for n, rule in enumerate(rules) if trigram_query(rule.pattern) != ANY}
    # Stored, as it is used twice.
    index = postings(texts, sorted({t for _, trigrams in alternatives(rules) for t in trigrams})).checkpoint(eager=True)
    found = candidates(index, rules).withColumnRenamed("id", "_id")
    rows = _search(texts, {n: rule for n, rule in enumerate(rules) if n not in indexed}, lambda n: F.lit(True))
    # Every row is shuffled to meet its rules, but only texts that may be candidates go with it.
    rows = rows.withColumn("text", F.when(may_be_candidate(index, rules), F.col("text")).otherwise(""))
    rows = rows.join(found, F.col("id").eqNullSafe(F.col("_id")), "left")
    rows = _search(rows, indexed, lambda n: F.array_contains("rules", n))
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    spans = F.array_sort(F.concat(*[_spans(number, rule) for number, rule in enumerate(rules)]))
    named = F.transform(spans, lambda s: F.struct(kinds[s["rule"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.select(F.col("id").alias(id_column), named.alias("spans"))
