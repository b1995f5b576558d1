"""Find license notices in texts, also misspelt ones.

A notice with at most k wrong letters, cut into k + 1 seeds, keeps at least one seed unchanged. One
automaton over all seeds finds the places to look at; there, matching with a bounded number of errors
confirms the notice and tells where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.tables import read_table

#: Phrases that name a license by themselves, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Short notices as their licenses word them, in lower-case words, and the license's label.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under the gnu general public license version 2": "gpl-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "creative commons attribution 4 0 international license": "cc-by",
    "creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "this is free and unencumbered software released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
#: One wrong letter is allowed for so many letters of a notice.
LETTERS_AN_ERROR = 12

_FOUND = "labels array<string>, starts array<long>, ends array<long>, errors array<long>, score double"
SCHEMA = f"n_words long, n_base long, first_word long, last_word long, base_labels array<string>, {_FOUND}"


def _plain_words() -> bytes:
    """A table that turns A-Z into a-z and every other ASCII character that is no digit into a blank."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for b in (*range(48, 58), *range(97, 123)):
        table[b] = b
    for b in range(65, 91):
        table[b] = b + 32
    return bytes(table)


PLAIN = _plain_words()


class NoticeFinder:
    def __init__(self) -> None:
        seeds: dict[str, list[tuple[int, int]]] = {}
        self.patterns = []
        for i, (notice, label) in enumerate(NOTICES.items()):
            errors = len(notice) // LETTERS_AN_ERROR
            cuts = np.linspace(0, len(notice), errors + 2).astype(int).tolist()
            for begin, end in zip(cuts, cuts[1:]):
                seeds.setdefault(notice[begin:end], []).append((i, begin))
            # A notice begins and ends where words do: "we call rights reserved" holds no "all rights reserved".
            pattern = regex.compile(f"(?be)(?<![^ ])(?:{regex.escape(notice, literal_spaces=True)}){{e<={errors}}}(?![^ ])")
            self.patterns.append((pattern, len(notice), errors, label))
        self.seeds = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.seeds.add_word(seed, (len(seed), uses))
        self.seeds.make_automaton()

    def fuzzy(self, text: str) -> list[tuple[int, int, int, int, str]]:
        """Begin, end, errors, length and label of each notice; of overlapping ones, the one with fewest errors."""
        areas: dict[int, list[list[int]]] = {}
        for end, (size, uses) in self.seeds.iter(text):
            for i, offset in uses:
                _, length, errors, _ = self.patterns[i]
                begin = max(0, end + 1 - size - offset - errors)
                known = areas.setdefault(i, [])
                if known and begin <= known[-1][1]:
                    known[-1][1] = max(known[-1][1], begin + length + 2 * errors)
                else:
                    known.append([begin, begin + length + 2 * errors])
        found = []
        for i, places in areas.items():
            pattern, length, most, label = self.patterns[i]
            areas_left = [(begin, min(end + 1, len(text))) for begin, end in places]  # with the letter behind a notice
            while areas_left:
                begin, end = areas_left.pop()
                # The best match of an area comes first, so others may lie on either side of it.
                m = pattern.search(text, begin, end) if end - begin >= length - most else None
                if m:
                    found.append((sum(m.fuzzy_counts), -length, m.start(), m.end(), label))
                    areas_left += [(begin, m.start()), (m.end(), end)]
        kept: list[tuple[int, int, int, int, str]] = []
        for errors, length, begin, end, label in sorted(found):
            if all(end <= b or begin >= e for b, e, *_ in kept):
                kept.append((begin, end, errors, -length, label))
        return sorted(kept)

    def find(self, text: str | None) -> tuple:
        found = (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()
        plain = b" ".join(found).decode("latin-1")
        framed, places, base = f" {plain} ", [], set()
        for phrase, label in PHRASES.items():
            at = framed.find(f" {phrase} ")
            while at >= 0:
                places.append(plain.count(" ", 0, at))
                base.add(label)
                at = framed.find(f" {phrase} ", at + 1)
        notices = self.fuzzy(plain)
        starts = [plain.count(" ", 0, b) for b, *_ in notices]
        ends = [plain.count(" ", 0, e) + 1 for _, e, *_ in notices]
        score = max([1 - e / n for _, _, e, n, _ in notices] + [1.0] * bool(base), default=0.0)
        first, last = (min(places), max(places)) if places else (None, None)
        labels = [x[4] for x in notices]
        return len(found), len(places), first, last, sorted(base), labels, starts, ends, [x[2] for x in notices], score


@lru_cache(1)
def notice_finder() -> NoticeFinder:
    return NoticeFinder()


def license_scan() -> Column:
    """A function of a text column that says which license notices the text holds, and where."""

    @F.pandas_udf(SCHEMA)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = notice_finder()
        columns = [field.strip().split(" ")[0] for field in SCHEMA.split(",")]
        for batch in batches:
            out = pd.DataFrame([finder.find(t) for t in batch], columns=columns)
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id`` and what license notices its text holds.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case, numbered from 0.
    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the exact phrases; ``labels``, ``starts``,
    ``ends`` (words, end exclusive) and ``errors`` (wrong letters) of each notice found with errors allowed.
    ``score`` is 1 for an exact find, less with errors, 0 for none. Null and empty texts hold none.
    """
    return docs.select("doc_id", license_scan()("text").alias("found")).select("doc_id", "found.*")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of every document, to decide which may be used."""
    found = scan_licenses(read_table(spark, sf_dir, "documents"))
    labels = F.array_sort(F.array_union("base_labels", "labels"))
    return found.select(
        *("doc_id", "n_words", "n_base", "first_word", "last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        "score",
    )
