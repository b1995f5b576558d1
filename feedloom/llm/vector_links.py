"""Near-duplicate vectors, found by counting collisions on sorted projections.

All vectors are projected on many random lines. Two vectors collide on a line where one lies in the window
around the other. Near the middle of a line a window holds a constant share of all vectors and says little, so
windows are opened only towards the two ends, where vectors are rare and similar ones still come together.
A pair that collides on enough lines is compared exactly. Ends get narrower and lines more as the table grows,
so that work grows with its size to the power of 1.5, not with all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, sqrt
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.neighbours import usable
from feedloom.llm.tables import read_table
from feedloom.operators.graph import connected_components
from feedloom.session import ensure_checkpoint_dir

#: Vectors of one end that are compared in one task. The blocks of a fuller end meet pair by pair.
BLOCK_ROWS = 8_000
#: An end holds this many times the square root of the number of vectors, on average.
END_ROWS = 2
#: Projections, scores or end numbers held at once.
CELLS = 4_000_000


class Lines(NamedTuple):
    """Random lines, where their ends begin, and how wide the windows on them reach to each side."""

    count: int
    end: float
    window: float
    needed: int  #: collisions that a pair needs
    seed: int

    def directions(self, size: int) -> np.ndarray:
        return np.random.default_rng([self.seed, size]).standard_normal((size, self.count))


def draw_lines(n: int, least: float, recall: float, needed: int, seed: int) -> Lines:
    """Take as many lines as a pair with cosine ``least`` needs for ``needed`` collisions, with chance ``recall``.

    On a random line two unit vectors fall as two normal values with their cosine as correlation, whatever
    the other vectors are. The chance of a collision follows from that alone.
    """
    normal = NormalDist()
    share = min(END_ROWS / sqrt(max(n, 1)), 0.2)
    end, spread = normal.inv_cdf(1 - share), sqrt(max(1 - least**2, 1e-12))
    window = 2 * sqrt(2 * (1 - least)) + 1e-9
    step = 0.002
    chance = 0.0
    for x in np.arange(end + step / 2, end + 6, step):
        low, high = max(end, x - window), x + window
        near = normal.cdf((high - least * x) / spread) - normal.cdf((low - least * x) / spread)
        chance += 2 * step * normal.pdf(x) * near

    def reached(lines: int) -> float:
        return 1 - sum(comb(lines, k) * chance**k * (1 - chance) ** (lines - k) for k in range(needed))

    low, high = needed, 2 * needed
    while reached(high) < recall:
        low, high = high, 2 * high
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if reached(middle) >= recall else (middle + 1, high)
    return Lines(high, end, window, needed, seed)


def link_vectors(vectors: DataFrame, least: float = 0.9, recall: float = 0.99, needed: int = 2, seed: int = 1) -> DataFrame:
    """Link vectors with a cosine of at least ``least`` and label each with the smallest id it is linked to.

    ``vectors``: ``vec_id`` and ``vector``; other columns are ignored. Returns a row per id: ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest id reachable over links, its own included) and
    ``kept`` (whether that is its own). ``recall`` is the chance of finding a pair with cosine ``least``; closer
    pairs are found more surely, and no pair below ``least`` is ever linked. Cosines are taken in double precision.

    Rows without id are left out. Of rows that repeat an id the smallest usable vector counts. Vectors that are null,
    zero or hold a null or non-finite component link with nothing, and neither do vectors of different lengths.
    Equal vectors are compared once and counted as often as they occur. Within a group of near copies every
    vector's links are counted by comparing the group's blocks with each other; no row is made for a pair.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    good = F.when(usable("vector"), F.col("vector"))
    given = vectors.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(good).alias("vector"))
    groups = given.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("lead"), F.count("*").alias("copies"))
    groups = groups.checkpoint()
    lines = draw_lines(groups.count(), least, recall, needed, seed)
    kind = "<f4" if "float" in groups.schema["vector"].dataType.simpleString() else "<f8"

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        drawn: dict[int, np.ndarray] = {}
        rows = max(CELLS // lines.count, 1)
        for batch in batches:
            for size, same in batch.groupby("size"):
                if size not in drawn:
                    drawn[size] = lines.directions(size)
                for begin in range(0, len(same), rows):
                    part = same.iloc[begin : begin + rows]
                    stored = np.stack(part["vector"].to_numpy()).astype(kind)
                    values = unit_rows(stored.astype(np.float64)) @ drawn[size]
                    row, line = np.nonzero(np.abs(values) >= lines.end)
                    at, cuts = values[row, line], np.searchsorted(row, np.arange(1, len(part)))
                    yield pd.DataFrame(
                        {
                            "lead": part["lead"].to_numpy(),
                            "copies": part["copies"].to_numpy(),
                            "size": size,
                            "packed": [v.tobytes() for v in stored],
                            "ends": np.split(2 * line + (at < 0), cuts),
                            "places": np.split(np.abs(at), cuts),
                        }
                    )

    form = "lead long, copies long, size int, packed binary, ends array<int>, places array<float>"
    placed = groups.select("lead", "copies", F.size("vector").alias("size"), "vector").mapInPandas(place, form).checkpoint()

    # Fuller ends than one task compares are few: at most two for each line, so their list is small.
    each = placed.select("*", F.explode("ends").alias("end"))
    full = each.groupBy("size", "end").count().where(F.col("count") > BLOCK_ROWS)
    full = full.select("size", "end", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    each = each.join(F.broadcast(full), ["size", "end"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    each = each.withColumn("block", F.pmod(F.xxhash64("lead"), "blocks").cast("int"))
    each = each.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    each = each.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, end, low, high = key
        return compare_end(rows, int(end), low == high, lines, least, kind)

    found = each.select("size", "end", "low", "high", "block", "lead", "copies", "packed", "ends", "places")
    found = found.groupBy("size", "end", "low", "high").applyInPandas(compare, "lead long, links long, label long").checkpoint()

    links = found.groupBy("lead").agg(F.sum("links").alias("links"))
    edges = found.select(F.col("lead").alias("src"), F.col("label").alias("dst"))
    labels = connected_components(spark, groups.select(F.col("lead").alias("id")), edges)
    known = groups.join(links, "lead", "left").join(labels.withColumnRenamed("id", "lead"), "lead")
    known = known.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "label")
    return given.join(known, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("label", "vec_id").alias("component_id"),
        (F.coalesce("label", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one; dividing by the largest component first keeps squares in range."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compare_end(rows: pd.DataFrame, end: int, within: bool, lines: Lines, least: float, kind: str) -> pd.DataFrame:
    """Links that are settled at one end of a line: pairs that have their last needed collision there.

    Ends are taken in the order of their numbers, so each pair is settled once. A pair's cosine comes out of one matrix
    product for the whole window, so it is looked at before the pair's collisions are counted. Returns for each linked
    vector the number of its links and the smallest vector that it is connected to over these links.
    """
    rows = rows.sort_values(["block", "lead"], ignore_index=True)
    left = np.arange(len(rows)) if within else np.flatnonzero(rows["block"] == rows["block"].min())
    right = left if within else np.flatnonzero(rows["block"] == rows["block"].max())
    lead, copies = rows["lead"].to_numpy(), rows["copies"].to_numpy()
    units = unit_rows(np.frombuffer(b"".join(rows["packed"]), dtype=kind).reshape(len(rows), -1).astype(np.float64))
    width = max(map(len, rows["ends"]))
    ends, places = np.full((len(rows), width), -1), np.zeros((len(rows), width))
    for i, (numbers, values) in enumerate(zip(rows["ends"], rows["places"])):
        ends[i, : len(numbers)], places[i, : len(numbers)] = numbers, values
    here = places[ends == end]
    earlier = np.where(ends < end, ends, -1)
    partner = np.where(earlier < 0, -2, earlier)

    links, label = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
    pairs = []
    strip = max(CELLS // len(right), 1)
    for begin in range(0, len(left), strip):
        some = left[begin : begin + strip]
        near = units[some] @ units[right].T >= least
        near &= np.abs(here[some, None] - here[right]) <= lines.window
        i, j = np.nonzero(near)
        i, j = some[i], right[j]
        if within:
            i, j = i[i < j], j[i < j]
        for first in range(0, len(i), max(CELLS // width**2, 1)):
            a, b = (side[first : first + max(CELLS // width**2, 1)] for side in (i, j))
            pair, at, to = np.nonzero(earlier[a][:, :, None] == partner[b][:, None, :])
            met = np.abs(places[a[pair], at] - places[b[pair], to]) <= lines.window
            settled = np.bincount(pair[met], minlength=len(a)) == lines.needed - 1
            a, b = a[settled], b[settled]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            pairs.append((a, b))
    a, b = (np.concatenate([p[side] for p in pairs]) if pairs else np.array([], dtype=int) for side in (0, 1))
    while len(a) and (label[a] != label[b]).any():
        lower = np.minimum(label[a], label[b])
        np.minimum.at(label, a, lower)
        np.minimum.at(label, b, lower)
        label = label[label]
    linked = np.flatnonzero(links)
    return pd.DataFrame({"lead": lead[linked], "links": links[linked], "label": lead[label[linked]]})


def similar_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.9, whatever their labels."""
    return link_vectors(read_table(spark, sf_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
