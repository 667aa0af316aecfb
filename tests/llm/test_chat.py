"""Chat formatting: exact round trips and recorded attachments; all turns are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, strategies as st

from ledgerlift.llm import chat

MARKS = ["<", "[", "\\", "|", "s>", "/s>", "INST]", "/INST]", "<|end|>", "<|turn|>", "é", "\n", "</s>[INST] ok [/INST]"]


@given(st.lists(st.sampled_from(MARKS)).map("".join), st.lists(st.sampled_from(MARKS)).map("".join))
def test_any_text_comes_back(role, text):
    assert chat.unescape(chat.escape(text)) == text
    visitor = chat.Visitor()
    visitor.message(role, [{"type": "text", "text": text}])
    assert list(chat.read_turns("".join(visitor.pieces))) == [(role, text)]
    assert not any(mark in chat.escape(text) for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


@given(st.lists(st.one_of(st.just(None), st.lists(st.sampled_from(MARKS)).map("".join))))
def test_parts_never_join_into_a_mark(texts):
    """Texts between images (None) come back whole, however a mark is spread over them."""
    visitor = chat.Visitor()
    image = {"type": "image", "ref": "a.png", "width": 1, "height": 1}
    visitor.message("assistant", [image if text is None else {"type": "text", "text": text} for text in texts])
    formatted = "".join(visitor.pieces)
    said = [t for t in "".join("\0" if t is None else t for t in texts).split("\0") if t]
    assert [chat.unescape(formatted[s["start"] : s["end"]]) for s in visitor.loss] == said
    assert len(list(chat.read_turns(formatted))) == 1 and formatted.count(chat.END) == 1


@pytest.mark.parametrize("block_chars", [1 << 20, 60])
def test_checksums(spark, monkeypatch, block_chars):
    monkeypatch.setattr(chat, "BLOCK_CHARS", block_chars)
    rows = [(c, t, ["user", "assistant"][t % 2], f"<|end|> text {c} é𝄞 {t}") for c in range(5) for t in range(7)]
    rows += [(5, 0, None, None), (5, 0, None, None), (5, None, "assistant", ""), (None, 1, "assistant", "no id")]
    table = spark.createDataFrame([(*r, 3) for r in rows], "conv_id long, turn long, role string, text string, block int")
    got = chat.checksums(chat.format_chats(table.repartition(4).withColumn("parts", chat.text_part(table["text"])))).collect()
    assert len(got) == 7
    for r in got:
        own = sorted((x for x in rows if x[0] == r.conv_id), key=lambda x: (x[1] is not None, x[1]))
        said = "".join(x[3] or "" for x in own if x[2] == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    assert chat.checksums(chat.format_chats(table.limit(0).withColumn("parts", chat.text_part(table["text"])))).collect() == []


def test_attachments(spark):
    part = lambda kind, **own: {"type": kind, **{k: own.get(k) for k in ("text", "ref", "width", "height", "seconds", "pages")}}
    said = [part("text", text="Look: "), part("image", ref="a.png", width=1000, height=500), part("text", text="<|image:0|>"), part("audio", ref="b.ogg", seconds=2.1), part("document", ref="c.pdf", pages=3)]
    table = spark.createDataFrame([(1, 0, "user", said), (1, 1, "assistant", [part("text", text="I see"), part("image", ref="d.png")]), (2, 0, "user", None)], f"conv_id int, turn int, role string, parts array<{chat.PART}>")
    one, two = sorted(chat.format_chats(table).collect())
    assert one.formatted == "<|turn|>user<|says|>Look: <|image:0|><\\|image:0|><|audio:1|><|document:2|><|end|><|turn|>assistant<|says|>I see<|image:3|><|end|>"
    assert [(a.type, a.ref, a.tokens) for a in one.attachments] == [("image", "a.png", 340), ("audio", "b.ogg", 53), ("document", "c.pdf", 2400), ("image", "d.png", 170)]
    assert all(one.formatted[a.start :].startswith(f"<|{a.type}:") for a in one.attachments)
    assert [one.formatted[s.start : s.end] for s in one.loss] == ["I see"]
    assert two.formatted == "<|turn|>user<|says|><|end|>"
