"""Token shards: exact round trips of ids, packed words and files."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from ledgerlift.llm import simple8b
from ledgerlift.llm.queries import tokenizer_file
from ledgerlift.llm.token_files import read_tokens, write_tokens


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=2500))
def test_packing_round_trip(values):
    values = np.array(values, np.uint64)
    words, offsets = simple8b.pack(values)
    assert (simple8b.unpack(words, offsets, len(values)) == values).all()


def expected(rows):
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_file(tokenizer_file()), 0
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        yield doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_ids_equal_the_tokenizer_on_whole_texts(spark, odd_folder):
    """Odd spacing made up for the test, and all documents of a small table."""
    odd = [None, "", " ", "\n", " a", "a ", "a  b", "a \n b", "a\n\nb", "a\nb", "a\r\nb.c,d ,e", "it's we'll.", "  x  ", "a  b", "É.é,ß", "<|endoftext|> a<|endoftext|>", "1,2.3", "x" * 200_000, "日本 語\n。"]
    rows = [(i * 3 - 9, t) for i, t in enumerate(odd)] + [(None, "no id"), (0, "same id"), (0, "same id")]
    rows += [(r.doc_id + 1000, r.text) for r in spark.read.parquet(f"{odd_folder}/documents.parquet").collect()]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(5)
    shards = write_tokens(docs, tokenizer_file())
    got = sorted(map(tuple, read_tokens(shards).collect()), key=lambda r: r[1])
    assert got == list(expected(rows))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_empty_table(spark):
    assert read_tokens(write_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file())).collect() == []
