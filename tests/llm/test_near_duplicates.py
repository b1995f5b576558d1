from __future__ import annotations

import random

from corpus import DOCUMENT_SCHEMA, documents, make_texts, split_words, words

from feedloom.llm.near_duplicates import near_duplicates


def brute_force(texts, size, percent):
    sets = []
    for text in texts:
        w = split_words((text or "").lower())
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))}


def edited_copies(rng: random.Random) -> list[str]:
    """Chains of copies, each a few words from the one before, so that the ends of a chain differ much."""
    texts = []
    for n in (30, 120, 300):
        text = words(rng, n, 5000)
        for _ in range(14):
            texts.append(" ".join(text))
            for _ in range(max(1, n // 80)):
                text[rng.randrange(n)] = f"new{rng.randrange(9999)}"
    rng.shuffle(texts)
    return texts


def test_groups_equal_comparing_all_pairs(spark):
    texts = make_texts() + edited_copies(random.Random(2)) + ["One two", "one TWO", "one two three"]
    for size in (4, 5):
        rows = near_duplicates(documents(spark, texts), size=size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == brute_force(texts, size, 80)
        assert sum(not r.kept for r in rows) > 30


def test_blocks_do_not_change_groups(spark):
    """A few documents or characters a task: crowded keys and large clusters are cut into many blocks."""
    texts = edited_copies(random.Random(3)) + make_texts()
    rows = near_duplicates(documents(spark, texts), block_rows=3, block_chars=2000).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == brute_force(texts, 5, 80)


def test_null_and_repeated_ids_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None)]
    docs = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], DOCUMENT_SCHEMA)
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {None: (None, True), 1: (None, False), 2: (2, True)}
    assert near_duplicates(spark.createDataFrame([], DOCUMENT_SCHEMA)).count() == 0
