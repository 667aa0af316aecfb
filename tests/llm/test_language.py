"""Language identification: phrases against a plain parse, and accuracy on rows held out."""

from __future__ import annotations

import pyarrow as pa

from ledgerlift.llm import language
from ledgerlift.llm.queries import document_languages


def plain_phrases(sample: str, text: str) -> int:
    """Greedy parse of each stretch by searching the sample itself."""
    known = [p.lower().encode().translate(language.SYMBOLS) for p in sample]
    raw = text.lower().encode().translate(language.SYMBOLS)
    phrases = 1
    for at in range(0, len(raw), language.STRETCH):
        phrase = b""
        for i in range(at, min(at + language.STRETCH, len(raw))):
            longer = phrase + raw[i : i + 1]
            if any(longer in k for k in known):
                phrase = longer
            else:
                phrases += 1
                phrase = raw[i : i + 1] if any(raw[i : i + 1] in k for k in known) else b""
    return phrases


def test_phrases_equal_a_plain_parse():
    samples = {"x": ["abracadabra, abba", "Banana"], "y": ["el perro negro", "año"]}
    texts = ["", "banana", "Abra el año!", "zzz", "perro abracadabra " * 90]
    got = language.LanguageModel.of(samples).phrases(pa.array(texts))
    assert got.tolist() == [[plain_phrases(samples[k], t) for t in texts] for k in "xy"]


def test_accuracy_on_held_out_documents(spark, mid_folder):
    got = document_languages(spark, mid_folder)
    assert got.columns == ["doc_id", "held_out", "lang_pred", "score"]
    true = {r.doc_id: r.lang for r in spark.read.parquet(f"{mid_folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = got.collect()
    assert len(rows) == len(true) and all(0 <= r.score <= 1 for r in rows)
    held = [r.lang_pred == true[r.doc_id] for r in rows if r.held_out]
    assert len(held) > 150 and sum(held) / len(held) > 0.97


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "el gato y el perro", "es"), (3, None, "en"), (4, "", None), (5, "12 34 !", None), (None, "the dog", None), (1, "el perro " * 50_000, None)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, lang string, label int")
    model = language.fit(docs)
    assert model.languages == ["en", "es"]
    got = sorted(((r.doc_id, r.lang_pred) for r in language.identify(docs, model).collect()), key=str)
    assert got == [(1, "en"), (1, "es"), (2, "es"), (3, "und"), (4, "und"), (5, "und"), (None, "en")]
    assert language.recognised(docs, model).count() == 4
    nothing = language.fit(docs.limit(0))
    assert {(r.lang_pred, r.score) for r in language.identify(docs, nothing).collect()} == {("und", 0.0)}
    assert language.identify(docs.limit(0), model).collect() == []
