from __future__ import annotations

import re

from corpus import DOCUMENT_SCHEMA, documents, make_texts

from feedloom.llm.licenses import NOTICES, PHRASES, notice_finder, scan_licenses

NOTICE_TEXTS = [
    "Code. Released under the MIT License.",
    "x y Relaesed undr the MIT-License, and under the MIT License!",
    "LICENSED under the\nApache License,  Version 2.0 é CC BY-NC, cc by nc cc by nc",
    "This work is licensed under the GNU General Public License, version 3.",
    "license the under mit version apache",
    "cc by ncé",
]


def test_base_phrases_equal_comparing_all_words(spark):
    texts = make_texts() + NOTICE_TEXTS
    for row in scan_licenses(documents(spark, texts)).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, v) for k, v in PHRASES.items() for i in range(len(found)) if found[i : i + len(k.split())] == k.split()]
        assert row.n_words == len(found) and row.n_base == len(places)
        assert row.base_labels == sorted({v for _, v in places})
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))


def test_notices_are_found_with_errors(spark):
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, NOTICE_TEXTS)).collect()}
    assert rows[0].labels == ["mit"] and rows[0].errors == [0] and (rows[0].starts, rows[0].ends) == ([1], [6])
    assert rows[1].base_labels == ["mit"] and rows[3].labels == ["gpl-3"]
    assert rows[4].labels == [] and rows[4].score == 0
    misspelt = [n.replace("e", "", 1) for n in NOTICES]
    for row in scan_licenses(documents(spark, misspelt)).collect():
        assert row.labels == [list(NOTICES.values())[row.doc_id]] and row.errors == [1]


def test_a_misspelt_notice_before_a_correct_one_is_found():
    for notice, label in NOTICES.items():
        found = notice_finder().fuzzy(f"{notice.replace('e', '', 1)} {notice}")
        assert [(errors, name) for _, _, errors, _, name in found] == [(1, label), (0, label)]


def test_notices_begin_and_end_with_words():
    finder = notice_finder()
    for text in ("we call rights reserved seats", "overall rights reserved", "all rights reservedness"):
        assert finder.find(text)[5] == []
    assert finder.find("seats: All Rights Reserved.")[5] == ["all-rights-reserved"]


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], DOCUMENT_SCHEMA)).count() == 0
