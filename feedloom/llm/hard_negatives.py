"""Hard negatives for contrastive training, from exact integer scores.

Anchors and candidates are cut into tiles, and every tile of anchors meets every tile of candidates in a task.
Scores of two tiles come from Strassen's recursive multiplication on 64-bit integers, so they are exact and ties
are real ties. Each task keeps only the best few rows of each anchor, which Spark merges into the final ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import ensure_checkpoint_dir

#: Sides of a tile: so many anchors and candidates meet in one task at most.
TILE_ANCHORS, TILE_ROWS = 4_096, 32_768
#: Sides of the pieces whose scores are held at once.
PIECE_ANCHORS, PIECE_ROWS = 512, 8_192
#: Matrices with a side of at most this length are multiplied directly.
LEAF = 16
#: Scores stay below this, so that they can be multiplied by percentages.
SCORE_LIMIT = 2**55

LOWEST = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two integer matrices, with seven products of quarters in place of eight.

    Sides of odd length get a row or column of zeros. Sums may wrap around; the product is right as long as it
    fits into 64 bits itself.
    """
    if min(*a.shape, b.shape[1]) <= LEAF:
        return a @ np.asfortranarray(b)
    rows, columns = len(a), b.shape[1]
    a = np.pad(a, [(0, side % 2) for side in a.shape])
    b = np.pad(b, [(0, side % 2) for side in b.shape])
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def highest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id; ``LOWEST`` marks places that don't count."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero((scores >= least) & (scores > LOWEST))
    else:
        at = np.flatnonzero(scores > LOWEST)
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def matrix(column: pd.Series, width: int) -> np.ndarray:
    """Vectors as one matrix; shorter ones are filled with zeros."""
    if all(len(v) == width for v in column):
        return np.stack(column.to_numpy()).astype(np.int64)
    return np.array([np.pad(np.asarray(v, dtype=np.int64), (0, width - len(v))) for v in column], dtype=np.int64)


def scored_pieces(anchors: pd.DataFrame, rows: pd.DataFrame):
    """Scores of two tiles, piece by piece: anchors, rows and their scores."""
    width = max(max(map(len, anchors["vector"])), max(map(len, rows["vector"])))
    left, right = matrix(anchors["vector"], width), matrix(rows["vector"], width)
    if np.linalg.norm(left.astype(float), axis=1).max() * np.linalg.norm(right.astype(float), axis=1).max() >= SCORE_LIMIT:
        raise ValueError("vectors are too long for exact integer scores; use a smaller scale")
    for a in range(0, len(left), PIECE_ANCHORS):
        for b in range(0, len(right), PIECE_ROWS):
            scores = strassen(left[a : a + PIECE_ANCHORS], right[b : b + PIECE_ROWS].T)
            yield anchors.iloc[a : a + PIECE_ANCHORS], rows.iloc[b : b + PIECE_ROWS], scores


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels in a window.

    ``vectors``: ``vec_id``, ``label`` and ``vector``; ``is_anchor`` picks the anchors among them. Components are
    multiplied by ``scale`` and rounded down; a row's score is its inner product with the anchor. An anchor's
    positives are the ``positives`` best other rows of its label. Negatives have another label and between ``low``
    and ``high`` percent of the positive's score; the best ``negatives`` of them are returned. Too few rows give
    fewer results. Ties go to the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part if their id, label, vector or one of its components is null, or a component is not finite.
    Of rows that repeat an id, the one with the smallest label and vector counts. Shorter vectors count as filled up
    with zeros. Vectors whose scores could leave the range of 64-bit integers end in an error.

    Every anchor has to meet every row, in tiles of bounded size. Nothing else is sent but the best of each tile.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    given = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks")
    )
    given = given.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("vec_id", "row.*").checkpoint()
    count, asking = given.agg(F.count("*"), F.count_if("asks")).first()
    row_tiles = max(-(-count // TILE_ROWS), min(spark.sparkContext.defaultParallelism, -(-count // PIECE_ROWS)), 1)
    anchor_tiles = max(-(-asking // TILE_ANCHORS), 1)

    def tiled(side: DataFrame, own: str, own_tiles: int, other: str, other_tiles: int) -> DataFrame:
        # Named anew, as both sides of a later join come from the same rows.
        columns = [F.col(name).alias(name) for name in side.columns]
        every = F.explode(F.sequence(F.lit(0), F.lit(other_tiles - 1)))
        return side.select(*columns, F.pmod(F.xxhash64("vec_id"), F.lit(own_tiles)).cast("int").alias(own), every.alias(other))

    rows = tiled(given.drop("asks"), "row_tile", row_tiles, "anchor_tile", anchor_tiles).groupBy("anchor_tile", "row_tile")

    def nearest_of_label(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(rows):
            for some, others, scores in scored_pieces(anchors, rows):
                ids, labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
                for anchor, label, own in zip(some["vec_id"], some["label"], scores):
                    at = highest(np.where((labels == label) & (ids != anchor), own, LOWEST), ids, positives)
                    out += [(anchor, ids[i], own[i]) for i in at]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])

    anchors = tiled(given.where("asks").drop("asks"), "anchor_tile", anchor_tiles, "row_tile", row_tiles)
    near = anchors.groupBy("anchor_tile", "row_tile").cogroup(rows)
    near = near.applyInPandas(nearest_of_label, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores")
    )

    def within_window(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(rows):
            for some, others, scores in scored_pieces(anchors, rows):
                ids, labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
                wanted = zip(some["vec_id"], some["label"], some["positive_ids"], some["positive_scores"], scores)
                for anchor, label, positive_ids, positive_scores, own in wanted:
                    own = np.where(labels != label, own, LOWEST)
                    for positive, score in zip(positive_ids, positive_scores):
                        # The window's borders as whole scores, rounded inwards.
                        inside = (own >= -(-low * int(score) // 100)) & (own <= high * int(score) // 100)
                        at = highest(np.where(inside, own, LOWEST), ids, negatives)
                        out += [(anchor, positive, score, ids[i], own[i]) for i in at]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    anchors = tiled(
        given.where("asks").drop("asks").join(near.checkpoint(), "vec_id"), "anchor_tile", anchor_tiles, "row_tile", row_tiles
    )
    far = anchors.groupBy("anchor_tile", "row_tile").cogroup(rows).applyInPandas(
        within_window, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    far = far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return far.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
