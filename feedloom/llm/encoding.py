"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of any prefix of a piece of text is itself a prefix of encodings: each prefix has exactly
one last token. An automaton over the vocabulary yields the tokens that end at each place; the one that
may follow the last token of the text before it is that prefix's last token. Following the last tokens
back from the end gives the ids that repeated merging would give, in time linear in the text.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.tables import read_table
from feedloom.llm.vocabulary import default_vocabulary, parse_tokens, read_vocabulary, token_bytes

#: How this vocabulary cuts text into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space as Unicode has it; Python's own class also holds four control characters.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs within which pieces lie: a word with one blank before it, or white space.
RUNS = re.compile(f" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")
#: Runs and pieces whose ids a task remembers, twice as many at most, and the longest that it remembers.
REMEMBERED, LONGEST = 200_000, 40
#: Pairs of tokens for which a task remembers whether they can stand side by side.
PAIRS = 500_000


class BytePairs:
    """An encoder and decoder for one vocabulary."""

    def __init__(self, source: str) -> None:
        parsed = json.loads(source)
        ids = parse_tokens(source)
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.texts = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.rank = dict.fromkeys(ids.values(), -1)
        for rank, (left, right) in enumerate(parsed["model"]["merges"]):
            left, right = token_bytes(left), token_bytes(right)
            pair, token = (ids[left], ids[right]), ids[left + right]
            self.merged[pair] = rank
            self.halves[token] = pair
            self.rank[token] = rank
        self.matches = ahocorasick.Automaton()
        for text, token in ids.items():
            if len(text) == 1 or token in self.halves:
                self.matches.add_word(text.decode("latin-1"), (token, len(text)))
        self.matches.make_automaton()
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.follows: dict[int, bool] = {}
        self.known: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}

    def can_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens leaves exactly these two.

        Takes back the merges of both, latest first. If at some moment the tokens then on either side of
        the border had a merge that was due before the one taken back, merging would have joined them.
        """
        pair, due = left << 32 | right, float("inf")
        if (answer := self.follows.get(pair)) is None:
            answer = True
            while True:
                if self.merged.get((left, right), due) < due:
                    answer = False
                    break
                if self.rank[left] > self.rank[right]:
                    due = self.rank[left]
                    left = self.halves[left][1]
                elif self.rank[right] >= 0:
                    due = self.rank[right] + 0.5  # of two equal merges, the left one is done first
                    right = self.halves[right][0]
                else:
                    break
            if len(self.follows) > PAIRS:
                self.follows.clear()
            self.follows[pair] = answer
        return answer

    def encode_piece(self, piece: str) -> list[int]:
        text = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        follows = self.follows
        last: list[int | None] = [None] * (len(text) + 1)
        sizes = [0] * (len(text) + 1)
        for end, (token, size) in self.matches.iter(text):
            end += 1
            if last[end] is None:
                if size < end:
                    before = last[end - size]
                    if before is None:
                        continue
                    fits = follows.get(before << 32 | token)
                    if not (self.can_follow(before, token) if fits is None else fits):
                        continue
                last[end], sizes[end] = token, size
        out, at = [], len(text)
        while at:
            out.append(last[at])
            at -= sizes[at]
        return out[::-1]

    def remembered(self, text: str) -> list[int] | None:
        """Ids kept from the last generation of texts; they move on to the present one."""
        ids = self.older.get(text)
        return None if ids is None else self.remember(text, ids)

    def remember(self, text: str, ids: list[int]) -> list[int]:
        if len(text) <= LONGEST:
            if len(self.known) >= REMEMBERED:
                self.older, self.known = self.known, {}
            self.known[text] = ids
        return ids

    def encode_run(self, run: str) -> list[int]:
        if (ids := self.remembered(run)) is not None:
            return ids
        pieces = PIECES.findall(run)
        if len(pieces) == 1:
            return self.remember(run, self.encode_piece(run))
        out: list[int] = []
        for piece in pieces:
            ids = self.known.get(piece) or self.remembered(piece)
            out += self.remember(piece, self.encode_piece(piece)) if ids is None else ids
        return self.remember(run, out)

    def encode(self, text: str | None) -> list[int]:
        out: list[int] = []
        for part in self.split.split(text or "") if self.split else [text or ""]:
            if part in self.special:
                out.append(self.special[part])
                continue
            known = self.known
            for run in RUNS.findall(part):
                ids = known.get(run)
                if ids is None:
                    ids = self.encode_run(run)
                    known = self.known
                out += ids
        return out

    def decode(self, ids) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(1)
def byte_pairs(source: str) -> BytePairs:
    """One encoder for each worker process and vocabulary."""
    return BytePairs(source)


def encoder(spark: SparkSession, vocabulary: str) -> Callable[[str], Column]:
    """A function of a text column that gives a struct: token ``ids``, and ``decoded``, the text that these stand for.

    ``vocabulary`` is the path of a byte-level tokenizer file; it is read once, on the driver. A null text
    encodes as the empty one does, to no ids.
    """
    source = spark.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = byte_pairs(source.value)
        for batch in texts:
            flat, ends, decoded = array("i"), array("i", [0]), []
            for text in batch:
                ids = model.encode(text.as_py())
                flat.extend(ids)
                ends.append(len(flat))
                decoded.append(model.decode(ids))
            ids = pa.ListArray.from_arrays(pa.array(np.asarray(ends)), pa.array(np.asarray(flat)))
            yield pa.StructArray.from_arrays([ids, pa.array(decoded, pa.string())], ["ids", "decoded"])

    return encode


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (the text that the ids stand for) of every row, in no order.

    Each row is handled by itself: repeated rows and ids give repeated results, a null id stays null.
    """
    encode = encoder(docs.sparkSession, vocabulary or default_vocabulary())
    return docs.select("doc_id", encode("text").alias("encoded")).select("doc_id", "encoded.*")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, to compare encoders across systems."""
    encoded = encode_documents(read_table(spark, sf_dir, "documents"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
