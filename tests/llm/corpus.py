"""Small invented corpora for the tests: repeats, copies, odd rows and a few very long texts."""

from __future__ import annotations

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, shelf string"


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def split_words(text: str | None) -> list[str]:
    """Words as the operators see them: other blanks, like U+00A0, do not part words."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_texts(seed: int = 7) -> list[str | None]:
    """Texts that share passages, repeat themselves, are copies, are empty or are null."""
    rng = random.Random(seed)
    passages = [words(rng, n) for n in (12, 19, 20, 21, 35, 60)]
    texts: list[str | None] = [None, "", " \t\n ", "one", "one", "Über\xa0maß 😀 é"]
    for i in range(60):
        parts = words(rng, rng.randrange(0, 80))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(parts) + 1)
            parts[at:at] = rng.choice(passages)
        texts.append(rng.choice([" ", "  ", "\n", "\t "]).join(parts))
        if i % 9 == 0:
            texts.append(texts[-1])
    texts.append("a " * 50)
    texts.append(" ".join(words(rng, 20_000)))
    return texts


def documents(spark, texts=None):
    """A documents table with two extra columns whose names the operators use themselves."""
    texts = make_texts() if texts is None else texts
    rows = [(i, t, "en", "s", len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)
