"""The market as a whole: an index of the top coins, and how closely trading pairs move together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.text import file_stem
from feedloom.plans.crypto_listings import successful_entries
from feedloom.sources.feeds import read_feed

MINUTE_MS = 60_000


def _positive(c: str) -> Column:
    return (F.col(c) > 0) & (F.col(c) < float("inf"))


def build_top_coin_index(listings: DataFrame, top: int = 100) -> DataFrame:
    """Per listing response: an index of the coins ranked ``top`` or better, weighted by market value, 100 at first.

    Each response is compared with the one before it, over the coins that had a rank and supply then and have a price
    in both. Coins that come, go or change their supply therefore don't move the index; prices do.
    """
    responses = listings.where((F.col("status.error_code") == 0) & F.col("data").isNotNull()).select("request_id", "fetched_at").distinct()
    # One small row per response is ordered here, not its coins.
    in_order = Window.orderBy("fetched_at", "request_id")
    responses = responses.withColumn("earlier", F.lag("request_id").over(in_order))

    def last(c: str) -> list[Column]:
        return [F.col(c).isNull().alias(f"no_{c}"), (-F.col(c)).alias(f"minus_{c}")]

    entry = F.struct(F.col("cmc_rank").isNull().alias("unranked"), "cmc_rank", *last("curr_price"), *last("circulating_supply"))
    coins = successful_entries(listings).where("crypto_id is not null").groupBy("request_id", "crypto_id").agg(F.min(entry).alias("e"))
    coins = coins.select(
        "request_id", "crypto_id", "e.cmc_rank", (-F.col("e.minus_curr_price")).alias("price"), (-F.col("e.minus_circulating_supply")).alias("supply")
    ).where(_positive("price"))
    before = coins.where((F.col("cmc_rank") <= top) & _positive("supply")).select(
        F.col("request_id").alias("earlier"), "crypto_id", "supply", F.col("price").alias("price_before")
    )
    now = coins.select("request_id", "crypto_id", "price").join(responses, "request_id")
    changes = now.join(before, ["earlier", "crypto_id"]).groupBy("request_id").agg(
        F.count("*").alias("coins"),
        (F.sum(F.col("supply") * F.col("price")) / F.sum(F.col("supply") * F.col("price_before"))).alias("change"),
    )
    level = 100 * F.product(F.coalesce("change", F.lit(1.0))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return responses.join(changes, "request_id", "left").select(
        "request_id", "fetched_at", F.coalesce("coins", F.lit(0)).alias("coins"), level.alias("index_value")
    )


def top_coin_index(spark: SparkSession, base_dir: str, top: int = 100) -> DataFrame:
    """Index of the top-ranked coins over all listing responses."""
    return build_top_coin_index(read_feed(spark, base_dir, "coin_listings"), top)


def minute_returns(bars: DataFrame) -> DataFrame:
    """``pair``, ``time`` and ``change``: the logarithm of a close over the close exactly one minute earlier."""
    closes = bars.where(F.col("time").isNotNull() & _positive("close"))
    closes = closes.groupBy(file_stem("src_file").alias("pair"), "time").agg(F.max("close").alias("close"))
    earlier = closes.select("pair", (F.col("time") + MINUTE_MS).alias("time"), F.col("close").alias("before"))
    return closes.join(earlier, ["pair", "time"]).select("pair", "time", F.log(F.col("close") / F.col("before")).alias("change"))


def build_pair_return_correlation(bars: DataFrame, least_minutes: int = 30) -> DataFrame:
    """For every two trading pairs, the correlation of their returns over the minutes in which both have one.

    Pairs meet minute by minute, so work is spread over time, and each task sums up what it joins before anything is
    sent on. A minute holds at most one row for each trading pair.
    """
    returns = minute_returns(bars)
    a = returns.select("time", F.col("pair").alias("pair_a"), F.col("change").alias("a"))
    b = returns.select("time", F.col("pair").alias("pair_b"), F.col("change").alias("b"))
    sums = a.join(b, "time").where("pair_a < pair_b").groupBy("pair_a", "pair_b").agg(
        F.count("*").alias("minutes"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("moves"),
        F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("r"),
    )
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r"))
    return sums.where(F.col("minutes") >= least_minutes).select("pair_a", "pair_b", "minutes", F.when(F.col("moves"), within).alias("correlation"))


def pair_return_correlation(spark: SparkSession, base_dir: str, least_minutes: int = 30) -> DataFrame:
    """How closely the prices of every two trading pairs move together."""
    return build_pair_return_correlation(read_feed(spark, base_dir, "price_bars"), least_minutes)


TOP_COIN_INDEX_SQL = """
WITH ok AS (SELECT request_id, fetched_at, data FROM coin_listings WHERE status.error_code = 0 AND data IS NOT NULL),
r AS (
  SELECT *, lag(request_id) OVER (ORDER BY fetched_at, request_id) AS earlier FROM (SELECT DISTINCT request_id, fetched_at FROM ok)
),
e AS (
  SELECT request_id, c.id AS coin, c.cmc_rank AS rank, c.quote.USD.price AS price, c.circulating_supply AS supply
  FROM (SELECT request_id, unnest(data) AS c FROM ok) WHERE c.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id, coin ORDER BY rank NULLS LAST, price DESC NULLS LAST, supply DESC NULLS LAST) = 1
),
m AS (
  SELECT r.request_id, count(*) AS coins, sum(b.supply * n.price) / sum(b.supply * b.price) AS change
  FROM r JOIN e n USING (request_id) JOIN e b ON b.request_id = r.earlier AND b.coin = n.coin
  WHERE b.rank <= 100 AND b.supply > 0 AND b.price > 0 AND n.price > 0
    AND isfinite(CAST(b.supply AS DOUBLE)) AND isfinite(b.price) AND isfinite(n.price)
  GROUP BY r.request_id
)
SELECT r.request_id, r.fetched_at AT TIME ZONE 'UTC' AS fetched_at, coalesce(coins, 0) AS coins,
       100 * exp(sum(ln(coalesce(change, 1))) OVER (ORDER BY r.fetched_at, r.request_id)) AS index_value
FROM r LEFT JOIN m USING (request_id)
"""

PAIR_RETURN_CORRELATION_SQL = """
WITH c AS (
  SELECT split_part(src_file, '.', 1) AS pair, time, max(close) AS close FROM price_bars
  WHERE time IS NOT NULL AND close > 0 AND isfinite(close) GROUP BY ALL
),
r AS (SELECT c.pair, c.time, ln(c.close / p.close) AS x FROM c JOIN c p ON p.pair = c.pair AND p.time = c.time - 60000)
SELECT a.pair AS pair_a, b.pair AS pair_b, count(*) AS minutes,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM r a JOIN r b ON a.time = b.time AND a.pair < b.pair GROUP BY ALL HAVING count(*) >= 30
"""
