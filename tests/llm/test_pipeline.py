"""The corpus pipeline: each stage acts on what the one before it kept."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_repeated_rows_are_kept_once(spark):
    """Documents made up for the test: one twice, one id with two texts, and a copy under another id."""
    texts = [" ".join(f"{w}{i}" for i in range(30)) for w in "abc"]
    rows = [(1, texts[0], "x"), (1, texts[0], "x"), (2, texts[1], "x"), (2, texts[2], "x"), (3, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], *sorted(rows[2:4])]


def test_a_copy_does_not_take_other_texts_of_its_id_along(spark):
    """Documents made up for the test: id 2 has a copy and a text of its own; two rows without an id are alike."""
    texts = [" ".join(f"{w}{i}" for i in range(30)) for w in "abc"]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[2]), (None, None)]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, count int, text_hash int"), "")
    assert sorted((str(r.doc_id), r.text or "") for r in kept.collect()) == [("1", texts[0]), ("2", texts[1]), ("None", ""), ("None", texts[2])]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_stages(spark, odd_folder):
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, odd_folder).checkpoint()
        ids = {r.doc_id for r in out.select("doc_id").collect()}
        assert ids and ids <= {r.doc_id for r in docs.select("doc_id").collect()}, name
        if name != "tokens":
            assert out.columns == columns
        if name in ("near duplicates", "decontamination", "language"):
            assert out.count() < before, name
        docs, before = out, out.count()
    assert "n_tokens" in docs.columns
    assert corpus_pipeline.run(spark, odd_folder).count() == before
