from __future__ import annotations

from corpus import DOCUMENT_SCHEMA, documents, make_texts, split_words

from feedloom.llm.repeats import remove_repeats


def brute_force(texts, width=20):
    seen, out = set(), []
    for text in texts:
        found = split_words(text)
        gone = [False] * len(found)
        for i in range(len(found) - width + 1):
            window = tuple(found[i : i + width])
            if window in seen:
                gone[i : i + width] = [True] * width
            seen.add(window)
        out.append((len(found), sum(gone), " ".join(w for w, g in zip(found, gone) if not g)))
    return out


def test_equals_comparing_every_window(spark):
    texts = make_texts()
    rows = remove_repeats(documents(spark, texts)).collect()
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows}
    assert got == dict(enumerate(brute_force(texts)))
    assert sum(r.n_removed for r in rows) > 200
    assert all(sum(r.removed[1::2]) - sum(r.removed[::2]) == r.n_removed for r in rows)


def test_null_and_repeated_ids(spark):
    text = " ".join(f"x{i}" for i in range(25))
    rows = [(None, text), (1, text), (1, text), (2, None)]
    docs = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], DOCUMENT_SCHEMA)
    got = {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()}
    assert got == {None: 0, 1: 25, 2: 0}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], DOCUMENT_SCHEMA)).count() == 0
