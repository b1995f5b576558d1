"""Group documents that are nearly the same.

A document is the set of its word shingles, and a signature of 64 minimum hashes stands for the set: two
signatures agree in about as large a share of places as the sets do. Half of the signature is cut into
eight chunks of four. Signatures that differ there in at most fifteen places have a chunk with at most one
difference, so each chunk is indexed four times, each time with one place left out: such pairs always
meet under a key. Sets with a similarity of 0.8 differ in more than fifteen places once in ten thousand
times, and even then seldom miss each other in all chunks.

Documents with close signatures form clusters, and no link leads out of a cluster. Each cluster's texts
are then brought together once, and full sets confirm the links. A large cluster is cut into blocks.
Nowhere are all pairs of a group written out: a document is compared only with those not yet in its group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import words
from feedloom.llm.shelves import first_row_per_id, one_row_per_id, real_id
from feedloom.llm.tables import read_table
from feedloom.operators.graph import connected_components
from feedloom.session import ensure_checkpoint_dir

CHUNKS, CHUNK, PLACES = 8, 4, 64
#: Places in which the signatures of similar sets agree; of sets with a similarity of 0.8, one pair in 100,000 has fewer.
LEAST_EQUAL = 36
#: Documents under one key, and characters of text, that are compared in one task.
BLOCK_ROWS, BLOCK_CHARS = 4_000, 4_000_000
_FACTORS = np.random.default_rng(5).integers(1, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES = words.byte_codes(fold_case=True)
#: What is kept of a document under each key: its id, the size of its set, and eight bits of each minimum hash.
ENTRY = np.dtype([("doc", "<i8"), ("size", "<i8"), ("marks", "u1", PLACES)])


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a text with fewer words than a shingle is one."""
    hashes, bounds = words.hash_all(texts, _CODES)
    keys, at = words.windows(hashes, bounds, size)
    edges = np.searchsorted(at, bounds)
    sets = [np.unique(keys[b:e]) for b, e in zip(edges[:-1], edges[1:])]
    for i in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < size)):
        own = hashes[bounds[i] : bounds[i + 1]]
        sets[i] = words.windows(own, np.array([0, len(own)]), len(own))[0]
    return sets


def minimum_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """The signature of each set; zeros for an empty one."""
    least = np.zeros((len(sets), PLACES), dtype=np.uint32)
    counts = np.array([len(s) for s in sets], dtype=np.int64)
    full = np.flatnonzero(counts)
    if len(full):
        joined, starts = np.concatenate(sets), (np.cumsum(counts) - counts)[full]
        for k, factor in enumerate(_FACTORS):
            least[full, k] = np.minimum.reduceat(((joined * factor) >> np.uint64(32)).astype(np.uint32), starts)
    return least


def chunk_keys(least: np.ndarray) -> np.ndarray:
    """All keys of each signature: each chunk with each of its places left out once."""
    keys = []
    for chunk in range(CHUNKS):
        for out in range(CHUNK):
            key = np.full(len(least), chunk * CHUNK + out + 1, dtype=np.uint64)
            for place in range(CHUNK):
                if place != out:
                    key = words.mix(key ^ least[:, chunk * CHUNK + place]) * _FACTORS[place]
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """For each document: the sizes of its set and text, two sums that tell sets apart, its keys and its entry."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = words.text_list(batch["text"])
            for part in words.slices(texts):
                sets, ids = shingle_sets(texts[part], size), batch["doc_id"].iloc[part]
                least, entries = minimum_hashes(sets), np.zeros(len(sets), dtype=ENTRY)
                entries["doc"], entries["size"], entries["marks"] = ids, [len(s) for s in sets], least.astype(np.uint8)
                yield pd.DataFrame(
                    {
                        "doc_id": ids,
                        "n_chars": [len(t or "") for t in texts[part]],
                        "n_shingles": entries["size"],
                        "sum_a": np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
                        "sum_b": np.array([words.mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
                        "keys": list(chunk_keys(least)),
                        "entry": [e.tobytes() for e in entries],
                    }
                )

    form = "doc_id long, n_chars long, n_shingles long, sum_a long, sum_b long, keys array<long>, entry binary"
    return docs.mapInPandas(sign, form)


def close(sizes: np.ndarray, marks: np.ndarray, one: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Which of the others have a signature close to that of one, and a set of similar size."""
    size = np.minimum(sizes[others], sizes[one]) * 100 >= np.maximum(sizes[others], sizes[one]) * percent
    size[size] = (marks[others[size]] == marks[one]).sum(axis=1) >= LEAST_EQUAL
    return size


def group_leads(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of each item's group. ``linked`` tells which of some items are linked with one."""
    lead, rest = np.arange(n), np.arange(n)
    while len(rest):
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and len(rest):
            hit = linked(queue.pop(), rest)
            lead[rest[hit]] = first
            queue.extend(rest[hit])
            rest = rest[~hit]
    return lead


class ShingleSets:
    """The full sets of some texts."""

    def __init__(self, texts: pd.Series, size: int, percent: int) -> None:
        self.sets, self.percent = shingle_sets(words.text_list(texts), size), percent
        self.sizes = np.array([len(s) for s in self.sets], dtype=np.int64)
        self.marks = minimum_hashes(self.sets).astype(np.uint8)

    def linked(self, one: int, others: np.ndarray) -> np.ndarray:
        """Which of the others share enough shingles with one."""
        hit = close(self.sizes, self.marks, one, others, self.percent)
        for i in np.flatnonzero(hit):
            both = len(np.intersect1d(self.sets[one], self.sets[others[i]], assume_unique=True))
            hit[i] = 100 * both >= self.percent * (self.sizes[one] + self.sizes[others[i]] - both)
        return hit


def close_signatures(sets: DataFrame, percent: int, block_rows: int) -> DataFrame:
    """Links (``src``, ``dst``) that join all documents with close signatures, but not each pair of them.

    Where more than ``block_rows`` documents share a key, its blocks are joined whether they are close or not.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            src, dst = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for packed, anchor, blocks in zip(batch["entries"], batch["anchor"], batch["blocks"]):
                found = np.sort(np.frombuffer(b"".join(packed), dtype=ENTRY), order="doc")
                docs, sizes, marks = found["doc"], found["size"], found["marks"]
                lead = group_leads(len(found), lambda one, others: close(sizes, marks, one, others, percent))
                src += [docs, docs if blocks > 1 else docs[:0]]
                dst += [docs[lead], np.full(len(docs) if blocks > 1 else 0, anchor)]
            links = pd.DataFrame({"src": np.concatenate(src), "dst": np.concatenate(dst)})
            yield links[links["src"] != links["dst"]].drop_duplicates()

    entries = sets.select(F.explode("keys").alias("key"), "doc_id", "entry")
    shared = entries.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("anchor")).where("n > 1")
    shared = shared.select("key", "anchor", F.ceil(F.col("n") / block_rows).alias("blocks"))
    members = entries.join(shared, "key").withColumn("block", F.expr("pmod(xxhash64(doc_id), blocks)"))
    # The join may split a crowded key among tasks; after it, each block has a task of its own.
    members = members.repartition("key", "block").groupBy("key", "block")
    blocks = members.agg(F.collect_list("entry").alias("entries"), F.first("anchor").alias("anchor"), F.first("blocks").alias("blocks"))
    return blocks.select("entries", "anchor", "blocks").mapInPandas(join, "src long, dst long").distinct()


def groups_in_blocks(placed: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The smallest id of each document's group among the documents of its cluster and block."""

    def group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cluster", "doc_id"], ignore_index=True)
        sets, ids, labels = ShingleSets(rows["text"], size, percent), rows["doc_id"].to_numpy(), []
        edges = np.append(np.flatnonzero(np.diff(rows["cluster"], prepend=rows["cluster"].iloc[0] - 1)), len(rows))
        for begin, end in zip(edges[:-1], edges[1:]):
            lead = group_leads(end - begin, lambda one, others: sets.linked(begin + one, begin + others))
            labels.append(ids[begin + lead])
        return pd.DataFrame({"doc_id": ids, "label": np.concatenate(labels)})

    rows = texts.join(placed.select("doc_id", "cluster", "bin", "block"), "doc_id")
    return rows.groupBy("bin", "block").applyInPandas(group, "doc_id long, label long")


def links_across_blocks(
    placed: DataFrame, visitors: DataFrame, texts: DataFrame, size: int, percent: int, block_chars: int
) -> DataFrame:
    """Links between the groups of ``visitors`` and all other groups of their cluster, in any block."""

    def meet(key: tuple, here: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
        rows = pd.concat([guests, here], ignore_index=True)
        sets, label, links = ShingleSets(rows["text"], size, percent), rows["label"].to_numpy(), set()
        group = label.copy()  # groups that are found linked count as one from then on
        for guest in range(len(guests) if len(here) else 0):
            others = len(guests) + np.flatnonzero(group[len(guests) :] != group[guest])
            for other in others[sets.linked(guest, others)]:
                if group[other] != group[guest]:
                    links.add((label[guest], label[other]))
                    group[group == group[other]] = group[guest]
        return pd.DataFrame(list(links), columns=["src", "dst"])

    visits = visitors.groupBy("cluster").agg(F.ceil(F.sum("n_chars") / block_chars).alias("visits"))
    here = placed.join(visits, "cluster").withColumn("visit", F.explode(F.expr("sequence(0, visits - 1)")))
    guests = visitors.join(visits, "cluster").withColumn("visit", F.expr("pmod(xxhash64(doc_id), visits)"))
    guests = guests.withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    block = ["cluster", "visit", "block"]
    here, guests = (texts.join(side.select("doc_id", "label", *block), "doc_id") for side in (here, guests))
    guests = guests.toDF(*guests.columns)  # columns of its own, as both sides stem from the same tables
    return here.groupBy(*block).cogroup(guests.groupBy(*block)).applyInPandas(meet, "src long, dst long")


def confirmed_groups(
    spark: SparkSession, clusters: DataFrame, texts: DataFrame, size: int, percent: int, block_chars: int
) -> DataFrame:
    """``doc_id`` and ``label``, the smallest id of the group, for ``clusters`` of ``doc_id``, ``n_chars`` and ``cluster``."""
    sums = clusters.groupBy("cluster").agg(F.sum("n_chars").alias("chars"))
    bins = int((sums.agg(F.sum("chars")).first()[0] or 0) // block_chars) + 1
    sums = sums.select("cluster", F.ceil(F.col("chars") / block_chars).alias("blocks"))
    small = F.pmod(F.xxhash64("cluster"), F.lit(bins))  # many small clusters share a bin
    placed = clusters.join(sums, "cluster").withColumn("bin", F.when(F.col("blocks") > 1, F.xxhash64("cluster")).otherwise(small))
    placed = placed.withColumn("block", F.expr("pmod(xxhash64(doc_id), blocks)")).checkpoint()
    groups = groups_in_blocks(placed, texts, size, percent).checkpoint()
    wide = placed.where("blocks > 1")
    if wide.isEmpty():
        return groups
    # One document of a cluster's largest group meets all blocks, which joins most of them. Then all documents
    # still outside the largest group meet all blocks, so that no pair of different groups is left out.
    for everybody in (False, True):
        wide_groups = wide.join(groups, "doc_id")
        largest = wide_groups.groupBy("cluster", "label").count().groupBy("cluster").agg(F.max_by("label", F.struct("count", "label")).alias("largest"))
        visitors = wide_groups.join(largest, "cluster").where("label <> largest" if everybody else "doc_id = largest")
        links = links_across_blocks(wide_groups, visitors, texts, size, percent, block_chars).checkpoint()
        ends = links.select(F.col("src").alias("id")).union(links.select("dst"))
        merged = connected_components(spark, ends, links).select(F.col("id").alias("label"), F.col("label").alias("merged"))
        groups = groups.join(merged, "label", "left").select("doc_id", F.coalesce("merged", "label").alias("label")).checkpoint()
    return groups


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, block_rows: int = BLOCK_ROWS, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Groups of documents linked by shingle sets that share at least ``percent`` % of their union.

    Shingles are ``size`` successive words, A-Z in lower case. Returns one row per ``doc_id``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id that links lead to, its own included) and ``kept`` (whether
    that is its own). Documents without words, or with a null text, are linked with nothing. Repeated ids count
    as one document; a null id sorts before all others. ``block_rows`` and ``block_chars`` bound what one task
    compares and do not change the result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = one_row_per_id(docs)
    signed = signatures(docs, size).checkpoint()
    same = ["n_shingles", "sum_a", "sum_b"]
    first = F.min_by(F.struct("n_chars", "keys", "entry"), "doc_id").alias("first")
    sets = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc_id"), first)
    sets = sets.select(*same, "doc_id", "first.*").checkpoint()

    links = close_signatures(sets, percent, block_rows).checkpoint()
    ends = links.select(F.col("src").alias("id")).union(links.select("dst"))
    clusters = connected_components(spark, ends, links).select(F.col("id").alias("doc_id"), F.col("label").alias("cluster"))
    clusters = clusters.join(sets.select("doc_id", "n_chars"), "doc_id").checkpoint()
    groups = confirmed_groups(spark, clusters, docs, size, percent, block_chars)

    leads = sets.select(*same, "doc_id").join(groups, "doc_id", "left").select(*same, F.coalesce("label", "doc_id").alias("component_id"))
    grouped = signed.select("doc_id", *same).join(leads, same, "left")
    grouped = grouped.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    kept = F.col("component_id") == F.col("doc_id")
    return grouped.select(real_id(), "n_shingles", real_id("component_id"), kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The table without the rows whose group has a document with a smaller id; a repeated id keeps one row."""
    kept = near_duplicates(docs, size, percent).where("kept").select(F.col("doc_id").alias("_kept_id"))
    docs = first_row_per_id(docs)
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by shingles of four words."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), size=4)
