from __future__ import annotations

import hashlib
import random
import re

from corpus import DOCUMENT_SCHEMA, documents, make_texts

from feedloom.llm.personal_data import KINDS, TERM, find_personal_data, personal_data, sanitise

# Addresses and numbers made up for the test.
PIECES = [
    "ann@example.org", "a.b+c@x-y.example.com.", "x@y", "a@b.c_d@e.f@g.h", "1.2.3.4.5.6.7.8", "300.1.1.1", "010.0.0.255",
    "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111 4111111111111111", "+1 (555) 010-9999 ", "+12", "+44..20.7946.0000--",
    "+1 4111111111111111", "é😀", "7", "12", "-", " ", "\n", "word", "+", "@", ".",
]


def base_spans(text):
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", m[0])]
            luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits[::-1])) % 10 == 0
            valid = [True, all(int(p) < 256 for p in m[0].split(".") if kind == 1), 16 <= len(digits) <= 19 and luhn, 8 <= len(digits) <= 15]
            if valid[kind]:
                yield kind, m.start(), m.end()


def test_values_equal_plain_matching(spark):
    rng = random.Random(6)
    texts = make_texts() + ["".join(rng.choices(PIECES, k=rng.randrange(1, 12))) for _ in range(400)]
    texts += ["9" * 30_000 + " " + "1-" * 20_000, "a" * 50_000 + "@" + "b." * 5_000 + "c"]
    got = {r.doc_id: [tuple(s)[:3] for s in r.spans if s.kind < TERM] for r in find_personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert got.get(i, []) == list(base_spans(text or "")), text[:300]
    assert {s[0] for spans in got.values() for s in spans} == set(range(len(KINDS)))


def test_query_counts_values_of_each_kind(spark, scratch_dir):
    # Addresses and numbers made up for the test.
    texts = ["1.2.3.4, a@example.org, 5.6.7.8 and b@example.org", "4111 1111 1111 1111 or +1 (555) 010-9999, +1 (555) 010-9998", "none", None]
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r.doc_id: r for r in personal_data(spark, scratch_dir).collect()}
    for i, text in enumerate(texts):
        base = list(base_spans(text or ""))
        assert [rows[i][f"n_{k}"] for k in KINDS] == [sum(s[0] == kind for s in base) for kind in range(len(KINDS))]
        listed = ",".join(f"{list(KINDS)[kind]}:{start}:{end}" for kind, start, end in base)
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_words_that_occur_with_one_value_only_are_taken_out(spark):
    rng = random.Random(8)
    common = ["the", "and", "with", "from", "house"]
    texts = [" ".join(rng.choices(common, k=30)) for _ in range(200)]
    texts += [f"{rng.choice(common)} {i} Zebulon, ann@example.org wrote {' '.join(rng.choices(common, k=9))}" for i in range(4)]
    texts += ["call the house Quillfeather bob@example.org now"] * 5 + [None, ""]
    rows = {r.doc_id: r.text for r in sanitise(documents(spark, texts)).collect()}
    assert all("Zebulon" not in rows[i] and "ann@" not in rows[i] and "[email]" in rows[i] for i in range(200, 204))
    assert rows[204] == "call the house Quillfeather [email] now"  # copies of one text are no evidence
    assert all(rows[i] == texts[i] for i in range(200)) and rows[209] is None and rows[210] == ""


def test_revealing_words_are_taken_out_of_all_texts(spark):
    # Names and addresses made up for the test.
    texts = [f"{'the house and ' * 40}{i} Zebulon, zebulon@example.org wrote {i}" for i in range(4)]
    far = "é😀 the (Zebulon) house " + "and the house " * 20 + "of ZEBULON/the"
    rows = {r.doc_id: r.text for r in sanitise(documents(spark, [*texts, far])).collect()}
    assert rows[4] == far.replace("Zebulon", "[word]").replace("ZEBULON", "[word]")
    assert all(rows[i].endswith(f"{i} [word], [email]  {i}") for i in range(4))
    quoted = "the 'Zebulon' and Zebulon-like, Zebulon's - house " + "and the house " * 1500 + "''Zebulon''"
    rows = {r.doc_id: r.text for r in sanitise(documents(spark, [*texts, quoted])).collect()}
    assert rows[4] == quoted.replace("'Zebulon'", "'[word]'")


def test_overlapping_values_and_empty_table(spark):
    docs = documents(spark, ["a 1.2.3.4@example.org b 1.2.3.4, c"])
    assert sanitise(docs).first().text == "a [email] b [ip], c"
    assert find_personal_data(spark.createDataFrame([], DOCUMENT_SCHEMA)).count() == 0
