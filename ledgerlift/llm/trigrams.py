"""Boolean trigram queries derived from regular expressions.

A query is a set of alternatives, each a set of trigrams: every text that the
expression matches holds all trigrams of at least one alternative, in lower
case.  An alternative without trigrams says that any text may match.
"""

from __future__ import annotations

from itertools import product

Query = frozenset[frozenset[str]]
ANY: Query = frozenset([frozenset()])

# More strings than this are not spelled out.
MOST_STRINGS = 48
_CLASSES = "dDsSwWbBAZ"


def _least(alternatives) -> Query:
    """Without alternatives that ask for more than another one."""
    sets = set(alternatives)
    return frozenset(a for a in sets if not any(b < a for b in sets))


def _both(a: Query, b: Query) -> Query:
    return _least(x | y for x, y in product(a, b))


def _any_of(strings: frozenset[str]) -> Query:
    return _least(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


class _Reader:
    """Reads an expression part by part; a part is the strings it can be, or None, and its query."""

    def __init__(self, pattern: str):
        self.pattern, self.at = pattern, 0

    def peek(self) -> str:
        return self.pattern[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.pattern[self.at - 1]

    def choice(self) -> tuple[frozenset[str] | None, Query]:
        parts = [self.sequence()]
        while self.peek() == "|":
            self.take()
            parts.append(self.sequence())
        strings = frozenset().union(*(s or () for s, _ in parts))
        known = all(s is not None for s, _ in parts) and len(strings) <= MOST_STRINGS
        return strings if known else None, _least(a for _, q in parts for a in q)

    def sequence(self) -> tuple[frozenset[str] | None, Query]:
        run, query, whole = frozenset([""]), ANY, True
        while self.peek() not in ("", "|", ")"):
            strings, needs = self.repeated()
            if strings is not None and len(run) * len(strings) <= MOST_STRINGS:
                run = frozenset(a + b for a, b in product(run, strings))
            else:
                query, run, whole = _both(_both(query, _any_of(run)), needs), frozenset([""]), False
        return run if whole else None, _both(query, _any_of(run))

    def repeated(self) -> tuple[frozenset[str] | None, Query]:
        strings, query = self.atom()
        sign = self.peek()
        if sign not in ("?", "*", "+", "{") or not sign:
            return strings, query
        self.take()
        least = {"?": 0, "*": 0, "+": 1}.get(sign)
        if least is None:
            bounds = self.pattern[self.at : self.pattern.index("}", self.at)]
            self.at += len(bounds) + 1
            least = int(bounds.split(",")[0] or 0)
        if self.peek() in ("?", "+"):
            self.take()
        if sign == "?" and strings is not None:
            return strings | {""}, ANY
        return None, query if least else ANY

    def atom(self) -> tuple[frozenset[str] | None, Query]:
        sign = self.take()
        if sign == "(":
            if self.peek() == "?":
                self.take()
                if self.take() != ":":
                    raise ValueError(f"only plain and (?: groups can be indexed: {self.pattern}")
            found = self.choice()
            self.take()
            return found
        if sign == "[":
            return self.characters()
        if sign == ".":
            return None, ANY
        if sign in "^$":
            return frozenset([""]), ANY
        return self.known(self.escaped() if sign == "\\" else sign)

    def known(self, *characters: str | None) -> tuple[frozenset[str] | None, Query]:
        if None in characters or len(characters) > 8:
            return None, ANY
        strings = frozenset(c.lower() for c in characters if c)
        return strings, _any_of(strings)

    def escaped(self) -> str | None:
        sign = self.take()
        if sign == "x":
            self.at += 2
            return chr(int(self.pattern[self.at - 2 : self.at], 16))
        if sign in _CLASSES:
            return None
        return {"n": "\n", "t": "\t", "r": "\r"}.get(sign, sign)

    def characters(self) -> tuple[frozenset[str] | None, Query]:
        found: list[str | None] = []
        if self.peek() == "^":
            found.append(None)
        while not found or self.peek() != "]":
            sign = self.take()
            if sign == "-" and found and self.peek() != "]":
                found.append(None)  # a range
            else:
                found.append(self.escaped() if sign == "\\" else sign)
        self.take()
        return self.known(*found)


def trigram_query(pattern: str) -> Query:
    """The trigrams that texts matching ``pattern`` must hold (see the module).

    Understands literals, escapes, classes, groups, choices and repeats.
    """
    return _Reader(pattern).choice()[1]
