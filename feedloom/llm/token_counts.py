"""Count word-piece tokens without building them.

Greedy longest-match cutting takes, again and again, the longest vocabulary entry that begins the rest
of a word. A trie of the vocabulary with failure links does this in one pass: where no branch goes on,
the failure link says which state the rest of the matched text leads to, and a count stored with it how
many tokens were completed on the way. Only these counts are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import words
from feedloom.llm.tables import read_table
from feedloom.llm.vocabulary import default_vocabulary, parse_tokens, read_vocabulary


class PieceCounter:
    """The automaton of one vocabulary, held as arrays. Its tokens must include every single byte."""

    def __init__(self, tokens: list[bytes]) -> None:
        branches: list[dict[int, int]] = [{}]
        complete = {0}
        for token in tokens:
            node = 0
            for byte in token:
                if byte not in branches[node]:
                    branches[node][byte] = len(branches)
                    branches.append({})
                node = branches[node][byte]
            complete.add(node)
        if any(branches[0].get(b) not in complete for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes, so some words could not be cut")
        #: Where the rest leads after the longest tokens are taken off a state's text, and how many they are.
        self.rest = np.zeros(len(branches), dtype=np.int64)
        self.taken = np.zeros(len(branches), dtype=np.int64)
        rest, taken = [0] * len(branches), [0] * len(branches)
        level = [0]
        while level:
            below = []
            for node in level:
                for byte, child in branches[node].items():
                    below.append(child)
                    if child in complete:
                        taken[child] = 1
                        continue
                    at, n = rest[node], taken[node]
                    while byte not in branches[at]:
                        n += taken[at]
                        at = rest[at]
                    rest[child], taken[child] = branches[at][byte], n
            level = below
        self.rest[:], self.taken[:] = rest, taken
        edges = sorted((node * 256 + byte, child) for node, to in enumerate(branches) for byte, child in to.items())
        self.edges, self.targets = np.array(edges, dtype=np.int64).T.copy()

    def count(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Tokens of each word; all words advance together, byte by byte. Each has a blank before it."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        state = np.full(len(starts), self.step(np.zeros(1, np.int64), np.array([32]))[0][0])
        counts = np.zeros(len(starts), dtype=np.int64)
        for k in range(int(sizes[0]) if len(sizes) else 0):
            going = np.searchsorted(-sizes, -k, side="left")  # words longer than k
            byte = data[starts[:going] + k].astype(np.int64)
            state[:going], there = self.step(state[:going], byte)
            left = np.flatnonzero(~there)
            while len(left):
                counts[left] += self.taken[state[left]]
                state[left], there = self.step(self.rest[state[left]], byte[left])
                left = left[~there]
        while state.any():
            counts += self.taken[state]
            state = self.rest[state]
        out = np.empty_like(counts)
        out[order] = counts
        return out

    def step(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state where a branch goes on, else the same state."""
        wanted = state * 256 + byte
        at = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
        there = self.edges[at] == wanted
        return np.where(there, self.targets[at], state), there


@lru_cache(1)
def piece_counter(source: str) -> PieceCounter:
    return PieceCounter(list(parse_tokens(source)))


def piece_counts(spark: SparkSession, vocabulary: str) -> Column:
    """A function of a text column: its number of words and of greedy longest-match tokens."""
    source = spark.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.pandas_udf("n_words long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = piece_counter(source.value)
        for batch in batches:
            texts, rows = words.text_list(batch), [np.zeros((2, 0), dtype=np.int64)]
            for part in words.slices(texts):
                found = words.distinct_words(texts[part], fold_case=False)
                tokens = counter.count(found.data, found.starts, found.sizes)[found.which]
                rows.append(np.stack([np.diff(found.bounds), words.sums(tokens, found.bounds)]))
            yield pd.DataFrame(np.concatenate(rows, axis=1).T, columns=["n_words", "n_tokens"])

    return count


def count_pieces(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row.

    Words are runs of anything but white space; a word is cut with a blank before it, so entries that begin
    with a blank serve as word beginnings and the others as continuations. Null and empty texts count
    0. Each row is handled by itself; repeated and null ids stay as they are.
    """
    count = piece_counts(docs.sparkSession, vocabulary or default_vocabulary())
    return docs.select("doc_id", count("text").alias("n")).select("doc_id", "n.n_words", "n.n_tokens")


def word_piece_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The length of every document in word-piece tokens, for budgeting context windows."""
    return count_pieces(read_table(spark, sf_dir, "documents"))
