"""Connected components against a plain search, and the size of the plans that find them."""

from __future__ import annotations

import random

from ledgerlift.llm import components as found

LINKS = "a binary, b binary"


def least_reachable(links):
    root = {n: n for link in links if None not in link and link[0] != link[1] for n in link}
    for a, b in links:
        if a in root and b in root:
            low, high = sorted((root[a], root[b]))
            root = {n: low if r == high else r for n, r in root.items()}
    return root


def test_equals_a_plain_search(spark):
    """Links made up for the test: a long path, a star, chance ones, repeats, loops and NULLs."""
    draw = random.Random(3)
    name = lambda i: i.to_bytes(2, "big")
    path = [(name(i), name(i + 1)) for i in range(40)]
    star = [(name(150), name(i)) for i in range(100, 200) if i != 150]
    chance = [(name(draw.randrange(300, 500)), name(draw.randrange(300, 500))) for _ in range(90)]
    links = [*path, *star, *chance, *path[:5], (b"x", b"x"), (b"y", None), (None, b"z"), (None, None)]
    draw.shuffle(links)
    got = [(bytes(r.node), bytes(r.root)) for r in found.components(spark.createDataFrame(links, LINKS)).collect()]
    assert sorted(got) == sorted(least_reachable(links).items())
    assert found.components(spark.createDataFrame([], LINKS)).collect() == []


def test_a_step_reads_its_links_a_few_times_only(spark, monkeypatch):
    """The driver plans every step, so its memory grows with the scans that a step's plan repeats."""
    scans, stored = [], found.write_and_read

    def counted(df, path):
        scans.append(df._jdf.queryExecution().optimizedPlan().toString().count("Relation ["))
        return stored(df, path)

    monkeypatch.setattr(found, "write_and_read", counted)
    result = found.components(spark.createDataFrame([(b"a", b"b"), (b"c", b"b"), (b"c", b"d")], LINKS))
    assert len(scans) > 2 and max(scans) <= 4
    assert result._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
