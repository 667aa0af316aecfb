"""Licences in documents against a plain comparison of every passage with every template."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerlift.llm.licences import find_licences, known_licences


def words_of(text):
    return re.findall(r"[a-z0-9]+", (text or "").lower().replace("licence", "license"))


def bag(words):
    return Counter(zip(words, words[1:]))


def best_score(text, template):
    """The best score of any run of words."""
    words, wanted = words_of(text), bag(words_of(template))
    best = 0
    for i in range(len(words)):
        own, common = Counter(), 0
        for n, pair in enumerate(zip(words[i:], words[i + 1 :]), 1):
            own[pair] += 1
            common += own[pair] <= wanted[pair]
            best = max(best, 2 * common / (n + wanted.total()))
    return best


def test_equals_plain_comparison(spark):
    """Licences and texts made up for the test; no two licences share words, so none hides another."""
    draw = random.Random(5)
    words = lambda n, letters: ["".join(draw.choices(letters, k=2)) for _ in range(n)]
    broken = lambda w: re.sub(r" (\w+) (\w+) (\w+) (\w+)", lambda m: draw.choice([" ", "\n", ". "]).join(["", *m.groups()]), " ".join(w))
    licences = {"long": [broken(words(120, "abc"))], "short": [broken(words(6, "def"))], "two": [broken(words(30, "ghi")), "xx yy"]}
    texts = [None, "", "xx", "XX, yy!", "xx\n\nyy"]
    for _ in range(60):
        template = draw.choice(draw.choice(list(licences.values()))).split(" ")
        changed = [w if draw.random() < 0.97 else "zz" for w in template]
        texts.append(draw.choice([" ", "\n", ". "]).join([broken(words(40, "abcdefghi")), " ".join(changed), broken(words(20, "adg"))]))
    wanted = {}
    for i, text in enumerate(texts):
        for name, templates in licences.items():
            score = max(best_score(text, t) for t in templates)
            if score >= 0.9:
                wanted[i, name] = round(score, 9)
    assert 20 < len(wanted) < 65
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    found = find_licences(docs.repartition(3), licences).collect()
    assert {(r.doc_id, r.licence): round(r.score, 9) for r in found} == wanted
    assert len(found) == len(wanted)


def test_known_licences(spark):
    known = known_licences()
    rows = [
        ("MIT", "Copyright 2024 A. Person\n\n" + known["MIT"][-1] + "\nint main() { return 0; }"),
        ("BSD-2-Clause", "# " + known["BSD-2-Clause"][-1].replace("\n", "\n# ")),
        ("BSD-3-Clause", known["BSD-3-Clause"][-1].replace("\n", " ")),
        ("GPL-3.0", "Some words. This work is licensed under the GNU General Public License, version 3."),
        ("GPL-2.0", "Some words.\nThis work is licensed under the GNU General Public Licence, version 2.\nMore."),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
        (None, "The driver is licensed to carry passengers under the age of ten."),
    ]
    docs = spark.createDataFrame([(t, n) for n, t in rows], "text string, doc_id string")
    assert {(r.doc_id, r.licence) for r in find_licences(docs).collect()} == {(n, n) for n, _ in rows if n}


def test_standard_headers_of_the_gnu_licences(spark):
    header = """
        This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2}General
        Public License as published by the Free Software Foundation{3} either version {4} of the License, or (at your
        option) any later version. This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {2}General
        Public License for more details. You should have received a copy of the GNU {2}General Public License along with
        this {0}{5}"""
    web = ". If not, see <https://www.gnu.org/licenses/>."
    post = "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."
    rows = [
        ("GPL-3.0", header.format("program", ":", "", ",", "3", web)),
        ("AGPL-3.0", header.format("program", ":", "Affero ", ",", "3", web)),
        ("LGPL-3.0", header.format("program", ":", "Lesser ", ",", "3", web)),
        ("GPL-2.0", header.format("program", ";", "", ";", "2", web)),
        ("GPL-2.0", header.format("program", ";", "", ";", "2", post)),
        ("LGPL-2.1", header.format("library", ";", "Lesser ", ";", "2.1", web)),
        ("LGPL-2.1", header.format("library", ";", "Lesser ", ";", "2.1", post)),
    ]
    docs = spark.createDataFrame([(i, "Some words.\n" + t + "\nimport os") for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    found = sorted((r.doc_id, r.licence, r.score) for r in find_licences(docs).collect())
    assert found == [(i, name, 1.0) for i, (name, _) in enumerate(rows)]


def test_a_changed_header_beside_another_licence(spark):
    """Each header counts where it stands, though one template is like both."""
    texts = {name: next(t for t in all_texts if "redistribute it" in t) for name, all_texts in known_licences().items() if name in ("GPL-3.0", "AGPL-3.0")}
    changed = texts["AGPL-3.0"].replace("useful", "handy", 1).replace("details", "particulars", 1)
    rows = [(1, changed), (2, texts["GPL-3.0"] + "\n\n" + changed), (3, texts["GPL-3.0"] + "\n\n" + texts["GPL-3.0"])]
    got = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == [(1, "AGPL-3.0"), (2, "AGPL-3.0"), (2, "GPL-3.0"), (3, "GPL-3.0")]


def test_notices_within_sentences(spark):
    """Sentences made up for the test."""
    rows = [
        ("MIT", "This library is licensed under the MIT License", "licensed under the mit license"),
        ("Apache-2.0", "The code is licensed under the Apache License, Version 2.0", "licensed under the apache license version 2 0"),
        ("Apache-2.0", "Copyright 2024 Jane Doe, licensed under the Apache License, Version 2.0", "licensed under the apache license version 2 0"),
        ("ISC", "One. All of it, released under the ISC License, comes as it is. Two.", "released under the isc license"),
    ]
    docs = spark.createDataFrame([(i, t) for i, (_, t, _) in enumerate(rows)], "doc_id long, text string")
    found = sorted(find_licences(docs).collect())
    assert [(r.doc_id, r.licence, r.score, r.passage) for r in found] == [(i, n, 1.0, p) for i, (n, _, p) in enumerate(rows)]


def test_empty_and_repeated(spark):
    docs = spark.createDataFrame([(None, "Released under the MIT License.")] * 2, "doc_id long, text string")
    assert [(r.doc_id, r.licence, r.passage) for r in find_licences(docs).collect()] == [(None, "MIT", "released under the mit license")] * 2
    assert find_licences(docs.limit(0)).collect() == []
    assert find_licences(docs, {}).collect() == []
    assert find_licences(docs, {"none": ["", "word"]}).collect() == []
