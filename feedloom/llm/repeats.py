"""Remove passages that repeat an earlier document or an earlier place in the same one.

Every document is cut into fixed, non-overlapping blocks of ten words, the anchors. A passage of
twenty words or more always covers a whole anchor of any other text that holds it. So a rolling window
of ten words over each document, compared with the anchors of all documents, finds every place where
a long repeat can lie, and only there are the full windows of twenty words compared. Overlapping
repeated windows merge into maximal repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import words
from feedloom.llm.shelves import deal, one_row_per_id, pack, real_id, shelve, unpack_all
from feedloom.llm.tables import read_table

#: Bits of an anchor's hash that travel. A false match only costs a comparison of full windows.
ANCHOR_BITS = 48


def remove_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """Drop each word that lies in a window of ``width`` words which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or nearer the start of the same one. Windows
    are compared as the texts came in, not as they are after removals. Words are compared as written.

    Returns one row per ``doc_id``: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the other words, joined
    by single blanks) and ``removed`` (start and end of each removed run, in words). A null or empty
    text has no words and an empty ``kept_text``. Repeated ids count as one document, a null id sorts first.
    """
    block = width // 2
    codes = words.byte_codes(fold_case=False)
    shelved, parts = shelve(one_row_per_id(docs))
    by_shelf = shelved.groupBy("shelf")
    shift = np.uint64(64 - ANCHOR_BITS)

    def hashed(docs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return words.hash_all(words.text_list(docs["text"]), codes)

    def anchor_entries(docs: pd.DataFrame) -> pd.DataFrame:
        hashes, bounds = hashed(docs)
        keys, at = words.windows(hashes, bounds, block)
        begins = np.repeat(bounds[:-1], np.diff(bounds))[at]
        rolling = ((at - begins) % block != 0).astype(np.uint64)
        marked = np.sort((keys >> shift) * np.uint64(2) + rolling)  # an anchor sorts before its equals
        keys = marked >> np.uint64(1)
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys, anchors = keys[first], marked[first] % np.uint64(2) == 0
        shelf = docs["shelf"].iloc[0]
        return pd.DataFrame(
            [(part, shelf, pack(keys[run]), np.packbits(anchors[run]).tobytes()) for part, run in deal(keys, parts, ANCHOR_BITS)],
            columns=["part", "shelf", "keys", "anchors"],
        )

    def shared_anchors(entries: pd.DataFrame) -> pd.DataFrame:
        keys, edges = unpack_all(entries["keys"])
        anchors = np.concatenate(
            [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(entries["anchors"], np.diff(edges))]
        )
        order = np.argsort(keys)
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        sizes = np.diff(first, append=len(keys))
        shared = np.empty(len(keys), dtype=bool)
        shared[order] = np.repeat((sizes > 1) & (np.maximum.reduceat(anchors[order], first) > 0), sizes)
        return answers(entries["shelf"], keys, edges, shared)

    def window_entries(docs: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(docs) and len(shared):
            hashes, bounds = hashed(docs)
            keys, at = words.windows(hashes, bounds, block)
            found = np.zeros(len(hashes) + block + 2, dtype=np.int64)
            found[at[words.is_in(keys >> shift, np.sort(unpack_all(shared["keys"])[0]))] + 1] = 1
            found = np.cumsum(found)
            keys, at = words.windows(hashes, bounds, width)
            keys = np.unique(keys[found[at + width - block + 1] > found[at]])
            rows = [(part, docs["shelf"].iloc[0], pack(keys[run])) for part, run in deal(keys, parts)]
        return pd.DataFrame(rows, columns=["part", "shelf", "keys"])

    def later_windows(entries: pd.DataFrame) -> pd.DataFrame:
        entries = entries.sort_values("shelf")
        keys, edges = unpack_all(entries["keys"])
        order = np.argsort(keys, kind="stable")
        later = np.zeros(len(keys), dtype=bool)
        later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        return answers(entries["shelf"], keys, edges, later)

    def without_repeats(docs: pd.DataFrame, later: pd.DataFrame) -> pd.DataFrame:
        rows = []
        docs = docs.sort_values("doc_id")
        hashes, bounds = hashed(docs)
        keys, at = words.windows(hashes, bounds, width)
        order = np.argsort(keys, kind="stable")
        again = np.zeros(len(keys), dtype=bool)
        again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        again |= words.is_in(keys, np.sort(unpack_all(later["keys"])[0]))
        cover = np.zeros(len(hashes) + width + 1, dtype=np.int64)
        cover[at[again]] += 1
        cover[at[again] + width] -= 1
        gone = np.cumsum(cover)[: len(hashes)] > 0
        for doc_id, text, begin, end in zip(docs["doc_id"], docs["text"], bounds[:-1], bounds[1:]):
            kept = text.encode("utf-8", "surrogatepass").split() if isinstance(text, str) else []
            lost = gone[begin:end]
            runs = np.flatnonzero(np.diff(lost, prepend=False, append=False))
            if len(runs):
                kept = [w for w, out in zip(kept, lost.tolist()) if not out]
            rows.append((doc_id, end - begin, int(lost.sum()), b" ".join(kept).decode("utf-8", "surrogatepass"), runs))
        return pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_text", "removed"])

    sent = by_shelf.applyInPandas(anchor_entries, "part int, shelf int, keys binary, anchors binary")
    shared = sent.groupBy("part").applyInPandas(shared_anchors, "shelf int, keys binary")
    sent = by_shelf.cogroup(shared.groupBy("shelf")).applyInPandas(window_entries, "part int, shelf int, keys binary")
    later = sent.groupBy("part").applyInPandas(later_windows, "shelf int, keys binary")
    result = by_shelf.cogroup(later.groupBy("shelf")).applyInPandas(
        without_repeats, "doc_id long, n_words long, n_removed long, kept_text string, removed array<long>"
    )
    return result.select(real_id(), "n_words", "n_removed", "kept_text", "removed")


def answers(shelves: pd.Series, keys: np.ndarray, edges: np.ndarray, chosen: np.ndarray) -> pd.DataFrame:
    """The chosen keys of each row, addressed to the shelf that sent them."""

    def rows() -> Iterator[tuple[int, bytes]]:
        for shelf, begin, end in zip(shelves, edges[:-1], edges[1:]):
            if chosen[begin:end].any():
                yield shelf, pack(keys[begin:end][chosen[begin:end]])

    return pd.DataFrame(list(rows()), columns=["shelf", "keys"])


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's word counts before and after repeated passages of 20 words go, with a digest."""
    found = remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
