"""Coin listings: landing of API responses, warehouse tables and market reports.

A listings response carries up to a few thousand coin entries in one array. Landing keeps
successful responses, explodes the entries (bounded per response by the API's page size) and
keeps the latest record per coin. The latest record is chosen by one ``max`` over a struct
led by the response time, so the choice is a partial aggregation: no coin's history is ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.sources.feeds import read_feed

PRICE_DECIMAL = T.DecimalType(38, 12)



def successful_entries(listings: DataFrame) -> DataFrame:
    """One row per coin entry of every successful response, with the response's id and time."""
    ok = listings.where((F.col("status.error_code") == 0) & F.col("data").isNotNull())
    return ok.select("request_id", "fetched_at", F.explode("data").alias("e")).select(
        "request_id",
        "fetched_at",
        F.col("e.id").alias("crypto_id"),
        F.col("e.cmc_rank").alias("cmc_rank"),
        F.col("e.name").alias("name"),
        F.col("e.symbol").alias("symbol"),
        F.col("e.date_added").alias("date_added_text"),
        F.col("e.max_supply").alias("max_supply"),
        F.col("e.num_market_pairs").alias("num_market_pairs"),
        F.col("e.total_supply").alias("total_supply"),
        F.col("e.circulating_supply").alias("circulating_supply"),
        F.col("e.quote.USD.price").alias("curr_price"),
        F.col("e.quote.USD.volume_24h").alias("curr_volume_24h"),
    )


def build_coin_listings_landing(listings: DataFrame) -> DataFrame:
    """Latest record per coin: latest response, then lowest rank, then highest price."""
    e = successful_entries(listings)
    pick = F.max(
        F.struct(
            F.col("fetched_at"),
            (-F.col("cmc_rank")).alias("neg_rank"),
            F.col("curr_price"),
            F.col("request_id"),
            *[F.col(c) for c in ["name", "symbol", "date_added_text", "max_supply",
                                 "num_market_pairs", "curr_volume_24h", "total_supply",
                                 "circulating_supply", "cmc_rank"]],
        )
    ).alias("w")
    latest = e.groupBy("crypto_id").agg(pick)
    return latest.select(
        "crypto_id",
        F.col("w.cmc_rank").alias("cmc_rank"),
        F.col("w.name").alias("name"),
        F.col("w.symbol").alias("symbol"),
        F.col("w.date_added_text").try_cast("timestamp").alias("date_added"),
        F.col("w.max_supply").alias("max_supply"),
        F.col("w.num_market_pairs").alias("num_market_pairs"),
        F.col("w.curr_price").alias("curr_price"),
        F.col("w.curr_volume_24h").alias("curr_volume_24h"),
        F.col("w.total_supply").alias("total_supply"),
        F.col("w.circulating_supply").alias("circulating_supply"),
        F.col("w.fetched_at").alias("fetched_at"),
    )


def land_listings(listings: DataFrame, path: str) -> DataFrame:
    """Land listing responses as one JSON record per coin; a later response overwrites it.

    Responses may arrive in any order: the stored record changes only for a response at
    least as new as the one it came from (same rule as the landing query).
    """
    from feedloom.operators.merge import merge_latest

    landed = build_coin_listings_landing(listings)
    order = [F.col("fetched_at"), -F.col("cmc_rank"), F.col("curr_price")]
    return merge_latest(landed, path, ["crypto_id"], order)


def coin_listings_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened listings: the latest record of every coin."""
    return build_coin_listings_landing(read_feed(spark, base_dir, "coin_listings"))


def build_fact_listings(landed: DataFrame) -> DataFrame:
    """Landed listings with prices and circulating supply as decimal(38,12)."""
    return landed.select(
        "crypto_id",
        "cmc_rank",
        "name",
        "symbol",
        "date_added",
        "max_supply",
        "num_market_pairs",
        F.col("curr_price").cast(PRICE_DECIMAL).alias("curr_price"),
        F.col("curr_volume_24h").cast(PRICE_DECIMAL).alias("curr_volume_24h"),
        "total_supply",
        F.col("circulating_supply").cast(PRICE_DECIMAL).alias("circulating_supply"),
    )


def fact_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings fact: latest record per coin with typed prices and supplies."""
    return build_fact_listings(coin_listings_landing(spark, base_dir))


def build_dim_top_coins(landed: DataFrame, n: int = 100) -> DataFrame:
    """Coins ranked n or better, ties kept (a filter on the rank, not a sort and limit)."""
    return landed.where(F.col("cmc_rank") <= n).select(
        "crypto_id",
        "cmc_rank",
        "name",
        "symbol",
        F.col("curr_price").cast(PRICE_DECIMAL).alias("curr_price"),
        F.col("curr_volume_24h").cast(PRICE_DECIMAL).alias("curr_volume_24h"),
        "total_supply",
    )


def dim_top_coins(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """Top coins dimension: the coins ranked n (default 100) or better."""
    return build_dim_top_coins(coin_listings_landing(spark, base_dir), n)


def coins_above_price(spark: SparkSession, base_dir: str, price: float = 100) -> DataFrame:
    """Coins whose current price is at or above ``price``."""
    fact = fact_listings(spark, base_dir)
    return fact.where(F.col("curr_price") >= F.lit(price)).select(
        "crypto_id", "name", "circulating_supply", "cmc_rank", "curr_price"
    )


def top_coin_price_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest and highest price among the top coins, truncated toward zero to integers."""
    top = dim_top_coins(spark, base_dir)
    return top.agg(
        F.min("curr_price").cast("bigint").alias("min_price"),
        F.max("curr_price").cast("bigint").alias("max_price"),
    )


def build_listing_rank_moves(listings: DataFrame) -> DataFrame:
    """Rank change of each coin between consecutive successful responses.

    Responses are numbered on a one-row-per-response table (small: one row per API call),
    then each coin's best rank per response is joined to its rank in the previous response.
    """
    e = successful_entries(listings)
    responses = listings.where(
        (F.col("status.error_code") == 0) & F.col("data").isNotNull()
    ).select("request_id", "fetched_at")
    w = Window.orderBy("fetched_at", "request_id")
    responses = responses.select(
        "request_id", "fetched_at", F.lag("request_id").over(w).alias("prev_request_id")
    )
    ranks = e.groupBy("request_id", "crypto_id").agg(F.min("cmc_rank").alias("cmc_rank"))
    cur = ranks.join(responses, "request_id")
    prev = ranks.select(
        F.col("request_id").alias("prev_request_id"),
        "crypto_id",
        F.col("cmc_rank").alias("prev_rank"),
    )
    moved = cur.join(prev, ["prev_request_id", "crypto_id"])
    return moved.select(
        "crypto_id",
        "fetched_at",
        "prev_rank",
        "cmc_rank",
        (F.col("prev_rank") - F.col("cmc_rank")).cast("int").alias("rank_change"),
    )


def listing_rank_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coin and response, its rank change since the previous response."""
    return build_listing_rank_moves(read_feed(spark, base_dir, "coin_listings"))


def build_coin_market_share(listings: DataFrame, top: int = 10) -> DataFrame:
    """Each top coin's share of the total listed market value of its response."""
    e = successful_entries(listings).withColumn(
        "market_value", F.col("curr_price") * F.col("circulating_supply")
    ).where(F.col("market_value").isNotNull())
    per_coin = e.groupBy("request_id", "fetched_at", "crypto_id").agg(
        F.min(F.struct(F.col("cmc_rank").isNull().alias("unranked"), "cmc_rank", "symbol", "market_value")).alias("b")
    ).select("request_id", "fetched_at", "crypto_id", "b.cmc_rank", "b.symbol", "b.market_value")
    totals = per_coin.groupBy("request_id").agg(F.sum("market_value").alias("total"))
    return (
        per_coin.where(F.col("cmc_rank") <= top)
        .join(totals, "request_id")
        .select(
            "fetched_at",
            "crypto_id",
            "symbol",
            "market_value",
            (F.col("market_value") / F.col("total")).alias("share"),
        )
    )


def coin_market_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per response, the market-value share of every coin ranked 10 or better."""
    return build_coin_market_share(read_feed(spark, base_dir, "coin_listings"))


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# --------------------------------------------------------------------------------------------

_ENTRIES_SQL = """
SELECT request_id, fetched_at, e.id AS crypto_id, e.cmc_rank, e.name, e.symbol, e.date_added,
       e.max_supply, e.num_market_pairs, e.total_supply, e.circulating_supply,
       e.quote.USD.price AS curr_price, e.quote.USD.volume_24h AS curr_volume_24h
FROM (SELECT request_id, fetched_at, unnest(data) AS e FROM coin_listings
      WHERE status.error_code = 0 AND data IS NOT NULL)
"""

COIN_LISTINGS_LANDING_SQL = f"""
WITH e AS ({_ENTRIES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY crypto_id
        ORDER BY fetched_at DESC, cmc_rank ASC NULLS LAST, curr_price DESC NULLS LAST) AS rn FROM e)
SELECT crypto_id, cmc_rank, name, symbol, CAST(date_added AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS date_added,
       max_supply, num_market_pairs, curr_price, curr_volume_24h, total_supply,
       circulating_supply, fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM r WHERE rn = 1
"""

FACT_LISTINGS_SQL = f"""
SELECT crypto_id, cmc_rank, name, symbol, date_added, max_supply, num_market_pairs,
       CAST(curr_price AS DECIMAL(38,12)) AS curr_price,
       CAST(curr_volume_24h AS DECIMAL(38,12)) AS curr_volume_24h, total_supply,
       CAST(circulating_supply AS DECIMAL(38,12)) AS circulating_supply
FROM ({COIN_LISTINGS_LANDING_SQL})
"""

DIM_TOP_COINS_SQL = f"""
SELECT crypto_id, cmc_rank, name, symbol, CAST(curr_price AS DECIMAL(38,12)) AS curr_price,
       CAST(curr_volume_24h AS DECIMAL(38,12)) AS curr_volume_24h, total_supply
FROM ({COIN_LISTINGS_LANDING_SQL}) WHERE cmc_rank <= 100
"""

COINS_ABOVE_PRICE_SQL = f"""
SELECT crypto_id, name, circulating_supply, cmc_rank, curr_price
FROM ({FACT_LISTINGS_SQL}) WHERE curr_price >= 100
"""

TOP_COIN_PRICE_RANGE_SQL = f"""
SELECT CAST(trunc(min(curr_price)) AS BIGINT) AS min_price, CAST(trunc(max(curr_price)) AS BIGINT) AS max_price
FROM ({DIM_TOP_COINS_SQL})
"""

LISTING_RANK_MOVES_SQL = f"""
WITH e AS ({_ENTRIES_SQL}),
resp AS (SELECT request_id, fetched_at,
                lag(request_id) OVER (ORDER BY fetched_at, request_id) AS prev_request_id
         FROM (SELECT DISTINCT request_id, fetched_at FROM e)),
rk AS (SELECT request_id, crypto_id, min(cmc_rank) AS cmc_rank FROM e GROUP BY 1, 2)
SELECT c.crypto_id, r.fetched_at AT TIME ZONE 'UTC' AS fetched_at, p.cmc_rank AS prev_rank, c.cmc_rank,
       CAST(p.cmc_rank - c.cmc_rank AS INTEGER) AS rank_change
FROM rk c JOIN resp r ON c.request_id = r.request_id
JOIN rk p ON p.request_id = r.prev_request_id AND p.crypto_id = c.crypto_id
"""

COIN_MARKET_SHARE_SQL = f"""
WITH e AS (SELECT *, curr_price * circulating_supply AS market_value FROM ({_ENTRIES_SQL})
           WHERE curr_price * circulating_supply IS NOT NULL),
c AS (SELECT *, row_number() OVER (PARTITION BY request_id, crypto_id
        ORDER BY cmc_rank NULLS LAST, symbol NULLS FIRST, market_value NULLS FIRST) AS rn FROM e),
b AS (SELECT * FROM c WHERE rn = 1),
t AS (SELECT request_id, sum(market_value) AS total FROM b GROUP BY 1)
SELECT fetched_at AT TIME ZONE 'UTC' AS fetched_at, crypto_id, symbol, market_value,
       market_value / total AS share
FROM b JOIN t USING (request_id) WHERE cmc_rank <= 10
"""
