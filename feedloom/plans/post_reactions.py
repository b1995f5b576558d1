"""How coin prices move after posts about the coin."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.time import epoch_millis
from feedloom.operators.asof import as_of_join
from feedloom.plans.social_posts import POST_SEARCH_LANDING_SQL, post_search_landing
from feedloom.sources.feeds import read_feed

#: Words that make a post one about a pair.
PAIR_WORDS = {"btcusd": ["bitcoin", "btc"], "ethusd": ["ether", "eth"]}
#: A price is known for this many seconds after its bar has ended.
PRICE_AGE = 300
BAR_SECONDS = 60


def has_word(text: str, words: Sequence[str]) -> Column:
    """Whether a text has one of the words, in any case and with no letter, digit or underscore beside it."""
    return F.col(text).rlike(rf"(?i)(^|[^\p{{L}}\p{{N}}_])({'|'.join(words)})($|[^\p{{L}}\p{{N}}_])")


def closing_prices(bars: DataFrame, pairs: Sequence[str]) -> DataFrame:
    """``pair``, ``ended_at`` and ``close`` of the pairs' bars; of bars with equal time the greatest close counts."""
    pair = F.substring_index("src_file", ".", 1)
    told = bars.where(pair.isin(*pairs) & F.col("time").isNotNull())
    told = told.groupBy(pair.alias("pair"), epoch_millis(F.col("time") + BAR_SECONDS * 1000).alias("ended_at"))
    return told.agg(F.max("close").alias("close"))


def build_post_price_reaction(
    posts: DataFrame, bars: DataFrame, minutes: int = 15, pair_words: Mapping[str, Sequence[str]] = PAIR_WORDS
) -> DataFrame:
    """Relative price change in the ``minutes`` after posts, per pair and sentiment.

    ``posts``: ``text``, ``tweet_date`` and ``sentiment``. The price at an instant is the close of the latest bar that had
    ended by then, at most five minutes earlier. Posts without both prices count in ``posts`` only.
    """
    about = F.array_compact(F.array(*[F.when(has_word("text", words), pair) for pair, words in pair_words.items()]))
    at = F.col("tweet_date").cast("timestamp")
    posts = posts.select("sentiment", F.explode(about).alias("pair"), at.alias("posted_at"))
    posts = posts.withColumn("later", F.col("posted_at") + F.make_dt_interval(mins=F.lit(minutes)))
    prices = closing_prices(bars, list(pair_words))
    posts = as_of_join(posts, prices, ["pair"], "posted_at", "ended_at", PRICE_AGE, "first")
    posts = as_of_join(posts, prices, ["pair"], "later", "ended_at", PRICE_AGE, "last")
    moved = F.when(F.col("first.close") > 0, F.col("last.close") / F.col("first.close") - 1)
    posts = posts.withColumn("reaction", moved)
    return posts.groupBy("pair", "sentiment").agg(
        F.count("*").alias("posts"),
        F.count("reaction").alias("priced_posts"),
        F.avg("reaction").alias("mean_reaction"),
        F.avg((F.col("reaction") > 0).cast("double")).alias("share_up"),
    )


def post_price_reaction(spark: SparkSession, base_dir: str, minutes: int = 15) -> DataFrame:
    """Price reactions to the landed posts about bitcoin and ether, per sentiment."""
    return build_post_price_reaction(post_search_landing(spark, base_dir), read_feed(spark, base_dir, "price_bars"), minutes)


POST_PRICE_REACTION_SQL = rf"""
WITH posts AS (
  SELECT pair, sentiment, CAST(tweet_date AS TIMESTAMP) AS t
  FROM ({POST_SEARCH_LANDING_SQL}), (VALUES ('btcusd', 'bitcoin|btc'), ('ethusd', 'ether|eth')) w(pair, words)
  WHERE regexp_matches(text, '(?i)(^|[^\p{{L}}\p{{N}}_])(' || words || ')($|[^\p{{L}}\p{{N}}_])')
),
numbered AS (SELECT row_number() OVER () AS n, * FROM posts),
prices AS (
  SELECT split_part(src_file, '.', 1) AS pair, epoch_ms(time + 60000) AS e, max(close) AS close
  FROM price_bars WHERE time IS NOT NULL GROUP BY 1, 2
),
moves AS (
  SELECT n, pair, sentiment,
    (SELECT max_by(close, e) FROM prices p WHERE p.pair = q.pair AND e <= t AND e >= t - INTERVAL 5 MINUTE) AS a,
    (SELECT max_by(close, e) FROM prices p WHERE p.pair = q.pair AND e <= t + INTERVAL 15 MINUTE AND e >= t + INTERVAL 10 MINUTE) AS b
  FROM numbered q
),
r AS (SELECT pair, sentiment, CASE WHEN a > 0 THEN b / a - 1 END AS r FROM moves)
SELECT pair, sentiment, count(*) AS posts, count(r) AS priced_posts, avg(r) AS mean_reaction,
       avg(CASE WHEN r > 0 THEN 1.0 WHEN r IS NOT NULL THEN 0.0 END) AS share_up
FROM r GROUP BY pair, sentiment
"""
