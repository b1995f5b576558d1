"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Each table projects vectors on a few random directions and cuts each direction into cells; a bucket is a
combination of cells. A neighbour of known similarity falls near the query's own projections, so for
each query the chance of every bucket to hold such a neighbour can be computed. Buckets are visited in
the order of these chances until they add up to the wanted recall. Candidates of all tables are scored
exactly and merged.

Vectors are dealt to blocks at random, so that each block holds a share of every bucket. A query goes to a block
once, however many buckets it visits there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from feedloom.llm.tables import read_table
from feedloom.session import ensure_checkpoint_dir

#: Queries whose neighbours are found by comparing all vectors, to learn how similar neighbours are.
PROBED_QUERIES = 64
#: Vectors that a bucket should hold on average; about so many vectors and queries meet in one task at once.
BUCKET_ROWS, BLOCK_ROWS, BLOCK_QUERIES = 4_000, 20_000, 10_000
#: Cells along one direction; all but the outer two are as wide as the projections' standard deviation.
CELLS = 5


class Tables(NamedTuple):
    """The random directions of all tables (table, hash, dimension) and the first cell's edge along each."""

    directions: np.ndarray
    edges: np.ndarray
    length: float  #: of the longest vector; shorter ones get one more component that makes them as long
    similarity: float  #: cosine to the query, in that space, that neighbours are expected to have
    recall: float

    def projections(self, vectors: np.ndarray, pad: bool) -> np.ndarray:
        """Projections in units of their standard deviation: (vector, table, hash)."""
        norms = np.linalg.norm(vectors, axis=1)
        if pad:
            rest = np.sqrt(np.maximum(self.length**2 - norms**2, 0))
            scaled = np.column_stack([vectors, rest]) / self.length
        else:
            scaled = np.column_stack([vectors / norms[:, None], np.zeros(len(vectors))])
        return np.einsum("nd,thd->nth", scaled, self.directions)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        cells = np.clip(np.floor(self.projections(vectors, True) - self.edges) + 1, 0, CELLS - 1).astype(np.int64)
        return cells @ CELLS ** np.arange(cells.shape[2])

    def visits(self, vectors: np.ndarray, similarity: np.ndarray) -> np.ndarray:
        """Whether a query visits a bucket: (query, table, bucket). ``similarity``: that its neighbours have at least."""
        means = self.projections(vectors, False) * similarity[:, None, None]
        spread = np.sqrt(np.maximum(1 - similarity**2, 1e-6))[:, None, None, None]
        below = normal_share((self.edges[..., None] + np.arange(CELLS - 1) - means[..., None]) / spread)
        edges = np.concatenate([np.zeros_like(below[..., :1]), below, np.ones_like(below[..., :1])], axis=-1)
        chances = np.diff(edges, axis=-1)
        total = chances[:, :, 0]
        for k in range(1, chances.shape[2]):
            total = (chances[:, :, k, :, None] * total[:, :, None, :]).reshape(*total.shape[:2], -1)
        order = np.argsort(-total, axis=-1)
        reached = np.cumsum(np.take_along_axis(total, order, -1), axis=-1)
        # A neighbour may be missed only if every table misses it.
        wanted = 1 - (1 - self.recall) ** (1 / total.shape[1])
        before = np.concatenate([np.zeros_like(reached[..., :1]), reached[..., :-1]], axis=-1)
        visited = np.zeros(total.shape, dtype=bool)
        np.put_along_axis(visited, order, before < wanted, axis=-1)
        return visited


def normal_share(x: np.ndarray) -> np.ndarray:
    """The normal distribution function (Abramowitz and Stegun 7.1.26; off by less than 1e-6)."""
    z = np.abs(x) / np.sqrt(2)
    t = 1 / (1 + 0.3275911 * z)
    tail = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429)))) * np.exp(-z * z)
    return np.where(x < 0, tail / 2, 1 - tail / 2)


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def best(scores: np.ndarray, leads: np.ndarray, k: int) -> list[np.ndarray]:
    """For each row of scores the places of its k highest, ties to the smaller lead."""
    width = max(scores.shape[1] // (8 * k), 1)
    runs = scores.shape[1] // width
    if runs > k:
        # The k-th highest of the highest in each run of columns is no more than the k-th highest of all.
        tops = scores[:, : runs * width].reshape(len(scores), runs, width).max(axis=2)
        least = np.partition(tops, runs - k, axis=1)[:, runs - k]
    else:
        least = np.full(len(scores), -np.inf)
    out = []
    for row, limit in zip(scores, least):
        at = np.flatnonzero(row >= limit)
        out.append(at[np.lexsort((leads[at], -row[at]))[:k]])
    return out


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97, tables: int = 2, seed: int = 1
) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, itself left out.

    ``vectors``: ``vec_id`` and ``vector``. ``is_query`` picks the queries among them. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the inner product in double precision; ties go to the smaller id. Null ids and
    vectors that are null, zero, of another length than most, or hold a null or non-finite component take no part.
    A repeated id counts once for each different vector.

    Equal vectors are searched once: of each, the ``k`` + 1 smallest ids are enough for any answer.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    given = vectors.where(F.col("vec_id").isNotNull() & usable("vector")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    size = given.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return spark.createDataFrame([], schema)
    given = given.where(F.size("vector") == size[0]).distinct()
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    some = given.select("vec_id", "vector").distinct().withColumn("place", first).where(F.col("place") <= k + 1)
    groups = some.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    groups = groups.withColumn("lead", F.xxhash64("vector", F.col("ids")[0])).checkpoint()
    queries = given.where("asks").select("vec_id", "vector").join(groups.select("vector", "lead"), "vector").checkpoint()
    asked = queries.select("lead", "vector").dropDuplicates(["lead"])

    fitted = fit_tables(groups, asked, size[0], k, recall, tables, seed)
    if fitted is None:
        return spark.createDataFrame([], schema)
    shared = spark.sparkContext.broadcast(fitted)

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(asked):
            leads, first, stored = rows["lead"].to_numpy(), rows["first"].to_numpy(), matrix(rows["vector"])
            buckets = shared.value.buckets(stored)
            held = [(table, b, np.flatnonzero(buckets[:, table] == b)) for table in range(tables) for b in np.unique(buckets[:, table])]
            for begin in range(0, len(asked), 128):
                part = asked.iloc[begin : begin + 128]
                wanted = matrix(part["vector"])
                visited = shared.value.visits(wanted, part["similarity"].to_numpy())
                scores = np.full((len(part), len(rows)), -np.inf)
                for table, bucket, at in held:
                    who = np.flatnonzero(visited[:, table, bucket])
                    scores[np.ix_(who, at)] = wanted[who] @ stored[at].T
                for query, row, at in zip(part["lead"], scores, best(scores, first, k + 1)):
                    at = at[row[at] > -np.inf]
                    out.append((query, -row[at], first[at], leads[at]))
        return pd.DataFrame(out, columns=["query", "less", "first", "lead"])

    stored = groups.select("lead", F.col("ids")[0].alias("first"), "vector")
    row_blocks = stored.count() // BLOCK_ROWS + 1
    block = ["row_block", "query_block"]

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Deal one side to its blocks, and send it to every block of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        # Both sides stem from one table. Named anew, their columns stay apart.
        return side.select(*[F.col(c).alias(c) for c in side.columns], F.pmod(F.xxhash64("lead"), F.lit(blocks)).cast("int").alias(own), every)

    def found_by(asked: DataFrame) -> DataFrame:
        """``query`` and its best ``hits`` in the buckets that its ``similarity`` makes it visit."""
        query_blocks = asked.count() // BLOCK_QUERIES + 1
        hits = dealt(stored, "row_block", row_blocks, "query_block", query_blocks).groupBy(*block).cogroup(
            dealt(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy(*block)
        ).applyInPandas(search, "query long, less array<double>, first array<long>, lead array<long>")
        return merged(hits.select("query", F.arrays_zip("less", "first", "lead").alias("hits"))).checkpoint()

    def merged(hits: DataFrame) -> DataFrame:
        """The best hits of each query. A second search may name a vector again, so twice as many are kept."""
        every = F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits"))))
        return hits.groupBy("query").agg(F.slice(every, 1, 2 * (k + 1)).alias("hits"))

    found = found_by(asked.withColumn("similarity", F.lit(fitted.similarity)))
    # Where the last neighbour found is less similar than assumed, others like it may lie in buckets not visited yet.
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    last = -F.get(F.array_sort(F.array_distinct("hits.less")), F.lit(k)) / norm / fitted.length
    again = asked.join(found.withColumnRenamed("query", "lead"), "lead", "left").withColumn("similarity", F.greatest(F.coalesce(last, F.lit(0.0)), F.lit(0.0)))
    more = found_by(again.where(F.col("similarity") < fitted.similarity).select("lead", "vector", "similarity").checkpoint())
    found = merged(found.unionByName(more))

    # Products of one pair can differ in their last bits from search to search; the largest of them counts.
    each = found.select("query", F.explode("hits").alias("hit")).groupBy("query", "hit.lead").agg(F.max(-F.col("hit.less")).alias("score"))
    each = each.join(groups.select("lead", "ids"), "lead").select("query", "score", F.explode("ids").alias("vec_id"))
    order = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id")))
    ranked = each.groupBy("query").agg(order.alias("hits"))
    answers = queries.select(F.col("vec_id").alias("query_id"), F.col("lead").alias("query")).join(ranked, "query")
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.less")).alias("score")
    )


def fit_tables(
    groups: DataFrame, asked: DataFrame, size: int, k: int, recall: float, tables: int, seed: int
) -> Tables | None:
    """Draw the directions, and learn from a few queries how similar their ``k`` nearest vectors are."""
    spark = groups.sparkSession
    n, length = groups.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    probes = asked.orderBy(F.xxhash64("lead")).limit(PROBED_QUERIES).toPandas()
    if not len(probes):
        return None
    wanted = spark.sparkContext.broadcast(matrix(probes["vector"]))

    def highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = np.full((len(wanted.value), 0), 0.0)
        for batch in batches:
            top = np.column_stack([top, wanted.value @ matrix(batch["vector"]).T])
            top = -np.sort(-top, axis=1)[:, : k + 1]
        yield pd.DataFrame({"query": np.repeat(np.arange(len(top)), top.shape[1]), "score": top.ravel()})

    seen = groups.select("vector").mapInPandas(highest, "query int, score double").toPandas()
    norms, length = np.linalg.norm(wanted.value, axis=1), float(np.sqrt(length))
    last = seen.groupby("query")["score"].apply(lambda s: s.nlargest(k + 1).min()).to_numpy()
    similarity = float(np.clip(np.quantile(last / norms / length, 0.5), 0, 0.999))
    hashes = int(np.clip(round(np.log(max(n / BUCKET_ROWS, 1)) / np.log(CELLS)), 1, 6))
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((tables, hashes, size + 1))
    return Tables(directions, rng.uniform(-2, -1, (tables, hashes)), length, similarity, recall)


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors to every vector whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
