"""Score texts for toxicity with two letter models, one of toxic and one of ordinary documents.

Both are Kneser-Ney models that predict each byte of a word from the bytes before it. They discount
their own counts and give what is left to shorter contexts, whose continuation counts they share. So a
rare expression counts as toxic if it is built like toxic ones, and where neither class has seen a
context, the models agree. A text's score compares its log-likelihoods under both, by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import words
from feedloom.llm.tables import read_table

#: Bytes of context and predicted byte together; they fit one 64-bit number.
ORDER = 7
DISCOUNT = 0.75
#: A word's letters must tell at least this much (natural logarithm) before they count for a class.
MARGIN = 3.0
#: Labelled documents of each class that a model is fitted on, and those that the scale is fitted on.
FIT_DOCUMENTS, SCALE_DOCUMENTS = 6_000, 1_500

LETTERS = np.ones(256, dtype=bool)
LETTERS[128:] = LETTERS[65:91] = LETTERS[97:123] = False
BEGIN, END = 1, 2


class LetterModel(NamedTuple):
    """Log-likelihood differences, toxic less ordinary, of seen letter sequences and of seen contexts."""

    grams: np.ndarray
    gram_values: np.ndarray
    contexts: np.ndarray
    context_values: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def word_evidence(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        grams, word = letter_grams(data, starts, sizes)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        context = grams >> np.uint64(8)
        back = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        unseen = np.where(self.contexts[back] == context, self.context_values[back], 0.0)
        values = np.where(self.grams[at] == grams, self.gram_values[at], unseen)
        return np.bincount(word, values, len(starts))

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """The texts' log-likelihood differences, by length, from words that tell the classes apart."""
        out = [np.zeros(0)]
        for part in words.slices(texts):
            found = words.distinct_words(texts[part], fold_case=True, between=LETTERS)
            value = self.word_evidence(found.data, found.starts, found.sizes)
            value = np.maximum(value - MARGIN, 0) + np.minimum(value + 3 * MARGIN, 0)
            total = words.sums(value[found.which], found.bounds)
            out.append(total / np.maximum(np.diff(found.bounds), 1) ** 0.75)
        return np.concatenate(out)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scaled(self.evidence(texts)) + self.shift, -500, 500)))


def scaled(evidence: np.ndarray) -> np.ndarray:
    return np.sign(evidence) * np.log1p(10 * np.abs(evidence))


def letter_grams(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every letter of the words and each word's end: it and up to six bytes before, and its word."""
    word = np.repeat(np.arange(len(starts)), sizes + 2)
    begins = np.cumsum(sizes + 2) - (sizes + 2)
    place = np.arange(len(word)) - begins[word]
    text = np.full(len(word), BEGIN, dtype=np.uint64)
    text[place == sizes[word] + 1] = END
    inner = (place > 0) & (place <= sizes[word])
    text[inner] = data[(starts[word] + place - 1)[inner]]
    grams = text.copy()
    for k in range(1, ORDER):
        grams[k:] |= np.where(place[k:] >= k, text[:-k], 0).astype(np.uint64) << np.uint64(8 * k)
    return grams[place > 0], word[place > 0]


def shared_probability(grams: np.ndarray) -> np.ndarray:
    """Kneser-Ney probability of each sequence's last byte after a context shorter by one byte.

    Counts, for every length, in how many different longer sequences a shorter one occurs.
    """
    levels, longer = [], grams
    for size in range(ORDER - 1, 0, -1):
        longer, count = np.unique(longer & np.uint64(2 ** (8 * size) - 1), return_counts=True)
        levels.append((longer, count))
    known, chance = np.zeros(1, dtype=np.uint64), np.full(1, 1 / 256)
    for size, (shorter, count) in enumerate(reversed(levels), 1):
        _, first, which = np.unique(shorter >> np.uint64(8), return_index=True, return_inverse=True)
        total, kinds = np.bincount(which, count), np.bincount(which)
        below = chance[np.searchsorted(known, shorter & np.uint64(2 ** (8 * (size - 1)) - 1))]
        chance = (count - DISCOUNT + DISCOUNT * kinds[which] * below) / total[which]
        known = shorter
    return chance[np.searchsorted(known, grams & np.uint64(2 ** (8 * (ORDER - 1)) - 1))]


def count_letters(word_counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The letter sequences of the words, sorted, and how often each occurs in ordinary and in toxic documents.

    ``word_counts``: distinct words with their counts, ``ordinary`` and ``toxic``. Only the sequences' sums leave Spark.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data, begins = words.joined_bytes(batch["word"].tolist())
            grams, word = letter_grams(data, begins[:-1], np.diff(begins) - 1)
            grams, which = np.unique(grams, return_inverse=True)
            sums = {c: np.bincount(which, batch[c].to_numpy()[word], len(grams)).astype(np.int64) for c in ("ordinary", "toxic")}
            yield pd.DataFrame({"gram": grams.view(np.int64), **sums})

    grams = word_counts.mapInPandas(cut, "gram long, ordinary long, toxic long")
    found = grams.groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toPandas()
    order = np.argsort(found["gram"].to_numpy())
    counts = np.stack([found[c].to_numpy(dtype=np.float64)[order] for c in ("ordinary", "toxic")])
    return found["gram"].to_numpy(dtype=np.int64)[order].view(np.uint64), counts


def fit_letters(grams: np.ndarray, own: np.ndarray) -> LetterModel:
    """``grams`` and ``own``: what ``count_letters`` returns."""
    contexts, context = np.unique(grams >> np.uint64(8), return_inverse=True)
    shared, chance, left = shared_probability(grams), [], []
    for n in own:
        total = np.bincount(context, n, len(contexts))
        rest = np.where(total > 0, DISCOUNT * np.bincount(context, n > 0, len(contexts)) / np.maximum(total, 1), 1.0)
        seen = np.where(total[context] > 0, np.maximum(n - DISCOUNT, 0) / np.maximum(total[context], 1), 0.0)
        chance.append(seen + rest[context] * shared)
        left.append(rest)
    values = (np.log(chance[1] / chance[0]).astype(np.float32), np.log(left[1] / left[0]).astype(np.float32))
    return LetterModel(grams, values[0], contexts, values[1])


def fit_scale(evidence: np.ndarray, toxic: np.ndarray, stands_for: np.ndarray) -> tuple[float, float]:
    """Logistic slope and shift by Newton's method, with a weak pull to a slope of 1.

    ``stands_for``: how many labelled documents each row represents; only the ratios matter.
    """
    share = stands_for / stands_for.mean()
    x, weights = np.stack([scaled(evidence), np.ones(len(evidence))]), np.array([1.0, -1.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(weights @ x, -30, 30)))
        slope = x @ (share * (chance - toxic)) + 0.1 * (weights - [1.0, -1.0])
        bend = (x * (share * chance * (1 - chance))) @ x.T + 0.1 * np.eye(2)
        weights = weights - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(weights[0]), float(weights[1])


def fold_of(doc_id: Column, folds: int) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> LetterModel | None:
    """Learn from labelled documents (``labels``: ``doc_id`` and ``toxic``, 0 or 1).

    At most ``FIT_DOCUMENTS`` + ``SCALE_DOCUMENTS`` of each class are read, drawn by a hash of the id, so
    what is sent to all tasks has a fixed bound. The scale weighs both classes by their numbers among all labels.
    Without documents of both classes there is no model.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = known.withColumn("draw", F.xxhash64("doc_id", F.lit(1)))
    most = FIT_DOCUMENTS + SCALE_DOCUMENTS
    rows = [r for c in (0, 1) for r in drawn.where(F.col("toxic") == c).orderBy("draw", "doc_id").limit(most).collect()]
    spark = docs.sparkSession
    schema = "doc_id long, toxic int, for_scale boolean"
    every = most // SCALE_DOCUMENTS
    sample = spark.createDataFrame([(r.doc_id, int(r.toxic), i % every == 0) for i, r in enumerate(rows)], schema)
    read = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text is not null")
    word = F.explode(F.split(F.lower("text"), r"[\x00-\x60\x7B-\x7F]+")).alias("word")
    counts = (
        read.where("not for_scale").select("toxic", word).where("word <> ''").groupBy("word")
        .agg(F.count_if(F.col("toxic") == 0).alias("ordinary"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    )
    grams, own = count_letters(counts)
    if not own.any(axis=1).all():
        return None
    model = fit_letters(grams, own)
    table = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series(table.value.evidence(words.text_list(texts)))

    measured = read.where("for_scale").select("toxic", evidence("text").alias("evidence")).toPandas()
    if measured["toxic"].nunique() < 2:
        return model
    labelled = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    stands_for = measured["toxic"].map({c: n / min(n, most) for c, n in labelled.items()})
    slope, shift = fit_scale(measured["evidence"].to_numpy(), measured["toxic"].to_numpy(), stands_for.to_numpy())
    return model._replace(slope=slope, shift=shift)


def toxicity_score(spark: SparkSession, model: LetterModel | None) -> Column:
    """A function of a text column: 0 to 1, higher for texts more likely toxic; 0 without a model."""
    table = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            known = table.value
            yield pd.Series(known.scores(words.text_list(batch)) if known else np.zeros(len(batch)))

    return score


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The table without the rows whose text scores 0.5 or more, by a model learned from all labels."""
    return docs.where(toxicity_score(docs.sparkSession, fit_toxicity(docs, labels))("text") < 0.5)


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document. Labels of every fifth document, by a hash of its id, are not learned from."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    score = toxicity_score(spark, fit_toxicity(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
