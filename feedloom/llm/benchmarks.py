"""Find documents that hold benchmark questions, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units of measure become typed placeholders, other
words are compared in lower case without punctuation. Windows of template words, and of the plain words
behind them, are looked up among the windows of all benchmark items. From there a match goes on as long as the
words or their placeholders are equal. Identical passages always count. In others the words behind the
placeholders must correspond: wherever the item repeats a number or a name, so must the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import words
from feedloom.llm.tables import read_table

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons pound pounds "
    "ounce ounces ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week "
    "weeks month months year years cent cents dollar dollars euro euros percent degree degrees meter meters metre metres"
).split()
NUMBER, NAME, UNIT = (np.uint64(n) for n in (1, 2, 3))

#: Characters of benchmark text that go to every task at once; a larger benchmark is searched block by block.
BLOCK_CHARS = 16_000_000
#: Items of fewer words are too common to tell anything.
LEAST_WORDS = 5

_PUNCTUATION = words.SPACE.copy()
_PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True
_DIGIT = np.zeros(256, dtype=np.int64)
_DIGIT[48:58] = 1
_CODES = words.byte_codes(fold_case=True, ignored=_PUNCTUATION)
_UNITS = np.sort(words.hash_words(UNITS, _CODES)[0])


class Template:
    """Template words of some texts, the plain words behind them, and each text's bounds."""

    def __init__(self, texts: list[str | None]) -> None:
        data, begins = words.joined_bytes(texts)
        starts = words.word_starts(data)
        plain = words.hash_runs(data, starts, _CODES) if len(starts) else np.zeros(0, np.uint64)
        letters = np.add.reduceat(_CODES[data] != 0, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
        starts, plain = starts[letters > 0], plain[letters > 0]
        self.bounds = np.searchsorted(starts, begins)
        self.plain, self.words = plain, plain.copy()
        if len(starts):
            before = np.maximum(starts - 2, 0)
            first = np.zeros(len(starts) + 1, dtype=bool)
            first[self.bounds[:-1]] = True
            opens = first[:-1] | np.isin(data[before], list(b".!?:")) | (data[starts - 1] == 10)
            capital = (data[starts] >= 65) & (data[starts] <= 90)
            self.words[capital & ~opens] = NAME
            self.words[words.is_in(plain, _UNITS)] = UNIT
            self.words[np.add.reduceat(_DIGIT[data], starts) > 0] = NUMBER


class Items:
    """Windows of benchmark items, of template words and of plain words, sorted by hash."""

    def __init__(self, ids: np.ndarray, texts: list[str | None], width: int) -> None:
        self.width, self.ids, self.template = width, ids, Template(texts)
        self.sizes = np.diff(self.template.bounds)
        self.item = np.repeat(np.arange(len(ids)), self.sizes)
        self.by_size = [
            (size, kind, *self.sorted_windows(kind, size)) for size in range(1, width + 1) for kind in ("words", "plain")
        ]

    def sorted_windows(self, kind: str, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and first words; an item shorter than a window is one shorter window."""
        keys, at = words.windows(getattr(self.template, kind), self.template.bounds, size)
        sizes = self.sizes[self.item[at]]
        fits = np.flatnonzero(sizes >= size if size == self.width else sizes == size)
        order = fits[np.argsort(keys[fits], kind="stable")]
        return keys[order], at[order]

    def matches(self, texts: list[str | None], least: int) -> Iterator[tuple]:
        """Text, item, first word, words matched, changed placeholders of each passage found in the texts."""
        found = Template(texts)
        hits = [np.zeros((2, 0), dtype=np.int64)]
        for size, kind, keys, places in self.by_size:
            if not len(keys):
                continue
            k, at = words.windows(getattr(found, kind), found.bounds, size)
            low = np.searchsorted(keys, k)
            hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == k)
            low, n = low[hit], np.searchsorted(keys, k[hit], side="right") - low[hit]
            which = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
            hits.append(np.stack([np.repeat(at[hit], n), places[which]]))
        at, place = np.concatenate(hits, axis=1)
        doc, item = np.searchsorted(found.bounds, at, side="right") - 1, self.item[place]
        order = np.lexsort((at, at - place, item, doc))
        at, place, doc, item = (x[order] for x in (at, place, doc, item))
        new = np.ones(len(at), dtype=bool)
        new[1:] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(at - place) != 0) | (np.diff(at) > 1)
        reached = (-1, -1, 0, 0)
        for i in np.flatnonzero(new):
            text, number, shift = int(doc[i]), int(item[i]), int(at[i] - place[i])
            if reached[:3] == (text, number, shift) and at[i] < reached[3]:
                continue
            begin, end = self.extent(found, text, number, shift, int(at[i]))
            reached = (text, number, shift, end)
            if end - begin >= min(least, self.sizes[number]):
                for first, n, changed in self.passages(found, begin, end, shift, min(least, self.sizes[number])):
                    yield text, self.ids[number], first - int(found.bounds[text]), n, changed

    def extent(self, found: Template, text: int, item: int, shift: int, at: int) -> tuple[int, int]:
        """How far text and item agree, word by word, around a word where they do."""
        low = max(int(found.bounds[text]), int(self.template.bounds[item]) + shift)
        high = min(int(found.bounds[text + 1]), int(self.template.bounds[item + 1]) + shift)
        here, there = slice(low, high), slice(low - shift, high - shift)
        differ = np.flatnonzero((found.plain[here] != self.template.plain[there]) & (found.words[here] != self.template.words[there])) + low
        k = int(np.searchsorted(differ, at))
        return int(differ[k - 1]) + 1 if k else low, int(differ[k]) if k < len(differ) else high

    def passages(self, found: Template, begin: int, end: int, shift: int, least: int) -> Iterator[tuple[int, int, int]]:
        """First word, words and changed placeholders of what counts as a copy between two words of the texts.

        Each value of the item must stand for one value of the text; two values may become equal. Where this
        fails, or too few words are left beside the placeholders, the unchanged stretches still count.
        """
        mine, theirs = found.plain[begin:end], self.template.plain[begin - shift : end - shift]
        changed = np.flatnonzero(mine != theirs)
        slots = self.template.words[begin - shift : end - shift] <= UNIT
        pairs = set(zip(mine[slots].tolist(), theirs[slots].tolist()))
        if 2 * int(slots.sum()) <= end - begin and len(pairs) == len({item for _, item in pairs}):
            yield begin, end - begin, len(changed)
            return
        edges = np.concatenate([[-1], changed, [end - begin]])
        for before, n in zip(edges[:-1], np.diff(edges) - 1):
            if n >= max(least, LEAST_WORDS):
                yield begin + int(before) + 1, int(n), 0


def item_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The items' ids and texts, in blocks of about ``BLOCK_CHARS`` characters that are sent to all tasks in turn."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows = [r for r in rows if len(r.text.split()) >= LEAST_WORDS]
        yield benchmark.sparkSession.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows]))


def search(table: Broadcast, texts: list[str | None], least: int, width: int) -> Iterator[tuple]:
    """As ``Items.matches``, with the text's place in the whole list."""
    ids, item_texts = table.value
    if ids:
        index = Items(np.array(ids, dtype=np.int64), item_texts, width)
        for part in words.slices(texts):
            for text, *found in index.matches(texts[part], least):
                yield part.start + text, *found


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, least: int = 13, width: int = 8) -> DataFrame:
    """Passages of at least ``least`` successive words that documents share with a benchmark item.

    An item of fewer words must occur whole, and one of fewer than five is not searched for. At least half of a
    passage must be words, not placeholders, unless it is identical. Returns a row for each passage: ``doc_id``, ``item_id``,
    ``first_word``, ``n_words`` and ``n_changed`` (placeholders that stand for something else than in the item).
    Rows with a null text or item give none; equal rows of either table give equal results.
    """
    columns = ["doc_id", "item_id", "first_word", "n_words", "n_changed"]

    def passages(table: Broadcast) -> DataFrame:
        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids = batch["doc_id"].astype("Int64")
                rows = [(ids.iloc[i], *found) for i, *found in search(table, words.text_list(batch["text"]), least, width)]
                yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

        texts = docs.select(F.col("doc_id").cast("long"), "text")
        return texts.mapInPandas(find, ", ".join(f"{c} long" for c in columns))

    return reduce(DataFrame.unionByName, map(passages, item_blocks(benchmark)))


def drop_benchmark_items(docs: DataFrame, benchmark: DataFrame, least: int = 13, width: int = 8) -> DataFrame:
    """The table without the rows in whose text ``find_benchmark_items`` finds a passage."""

    def is_clean(table: Broadcast) -> Column:
        @F.pandas_udf("boolean")
        def clean(texts: pd.Series) -> pd.Series:
            out = np.ones(len(texts), dtype=bool)
            out[[i for i, *_ in search(table, words.text_list(texts), least, width)]] = False
            return pd.Series(out)

        return clean("text")

    for table in item_blocks(benchmark):
        docs = docs.where(is_clean(table))
    return docs


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of a benchmark item found in the documents, so that they can be left out of training."""
    return find_benchmark_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
