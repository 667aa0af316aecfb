"""Mixing: targets by hand, every source near its target, no document taken too often."""

from __future__ import annotations

from collections import defaultdict

from ledgerlift.llm.mixing import mix, mixed


def documents(spark):
    """Rows made up for the test: a large source, small ones, one without words and one without a name."""
    rows = [(i, "w " * (1 + i * 7 % 50), "a" if i % 3 else "b") for i in range(3000)]
    rows += [(5000 + i, "x\ty z", "c") for i in range(40)] + [(6000, None, "d"), (6001, " ", "d")]
    rows += [(7000 + i, "one two", None) for i in range(30)] + [(None, "five words of no id", "a"), (8000, "w " * 9, "b"), (8000, "w " * 9, "b")]
    return spark.createDataFrame([(*r, 1.5, 0) for r in rows], "doc_id long, text string, source string, target double, slot int")


def filled(sizes, weights, most=3):
    """Share the sum of sizes by weight; what exceeds a cap is shared again."""
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(w for s, w in weights.items() if s not in full)
        target = {s: most * sizes[s] if s in full else left * weights[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_targets_and_taken_words(spark):
    docs = documents(spark)
    got = mix(docs).collect()
    assert len(got) == docs.count()
    source_of = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken, target, longest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in got:
        s = source_of[r.doc_id]
        sizes[s] += r["size"]
        taken[s] += r.taken
        target[s] = r.target
        longest[s] = max(longest[s], r["size"])
        assert r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"])
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    for s, expected in filled(sizes, weights).items():
        assert abs(target[s] - expected) < 1e-6
        assert expected - longest[s] <= taken[s] <= expected
    assert sorted(map(str, got)) == sorted(map(str, mix(docs.repartition(7)).collect()))


def test_long_documents_do_not_end_a_source(spark):
    """Sources made up for the test: in each, documents too long for the target stand among short ones."""
    rows = [(i, "w " * (900 if i % 10 == 0 else 5 + i % 7), "abc"[i % 3]) for i in range(300)]
    docs = spark.createDataFrame(rows + [(1000 + i, "w " * 100, "d") for i in range(9)], "doc_id long, text string, source string")
    for seed in range(3):
        plan = mix(docs, weights=(40, 3, 1, 1), seed=seed)
        got = plan.join(docs, "doc_id").groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
        assert len(got) == 4
        for r in got:
            # All documents of the last source are equally long: the nearest number of them is taken.
            assert abs(r["sum(taken)"] - r["max(target)"]) <= (50 if r.source == "d" else 0.01 * r["max(target)"]), r
        assert mixed(docs, plan).count() == sum(r.copies for r in plan.collect())


def test_order_keeps_sources_in_proportion(spark):
    docs = documents(spark).dropDuplicates(["doc_id"]).withColumnsRenamed({"target": "_id", "slot": "_at"})
    plan = mix(docs)
    rows = mixed(docs, plan).collect()
    assert set(docs.columns) == set(rows[0].asDict())
    assert len(rows) == sum(r.copies for r in plan.collect())
    half = [len(r.text.split()) * (r.source == "a") for r in rows[: len(rows) // 2]]
    assert abs(sum(half) / sum(len(r.text.split()) for r in rows[: len(rows) // 2]) - 5 / 8) < 0.1


def test_empty_and_wordless_tables(spark):
    docs = documents(spark)
    assert mix(docs.limit(0)).collect() == []
    none = mix(docs.filter("source = 'd'")).collect()
    assert [(r["size"], r.taken, r.target) for r in none] == [(0, 0, 0.0)] * 2
