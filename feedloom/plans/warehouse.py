"""Warehouse namespace reset: every staging, fact and dimension table, typed and empty.

Table definitions live in one place (:data:`TABLE_SPECS`), so drops and creates can never
drift apart. A reset drops the catalogue entries and creates every table again at a fresh
folder of the run; tables are external, so dropping an entry never deletes data files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.plans import crypto_listings as cl
from feedloom.plans import crypto_prices as cp
from feedloom.plans import social_posts as sp
from feedloom.sources.feeds import read_feed


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


STR, INT, LONG, DBL, TS, BOOL = (
    T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.BooleanType()
)
DEC = T.DecimalType(38, 12)

TABLE_SPECS: dict[str, T.StructType] = {
    # music
    "staging_events": _s(("artist", STR), ("auth", STR), ("first_name", STR), ("gender", STR),
                         ("item_in_session", INT), ("last_name", STR), ("length", DBL), ("level", STR),
                         ("location", STR), ("method", STR), ("page", STR), ("registration", LONG),
                         ("session_id", LONG), ("song", STR), ("status", INT), ("ts", TS),
                         ("user_agent", STR), ("user_id", INT)),
    "staging_songs": _s(("num_songs", INT), ("artist_id", STR), ("artist_latitude", DBL),
                        ("artist_longitude", DBL), ("artist_location", STR), ("artist_name", STR),
                        ("song_id", STR), ("title", STR), ("duration", DBL), ("year", INT)),
    "songplays": _s(("songplay_id", LONG), ("start_time", TS), ("user_id", INT), ("level", STR),
                    ("song_id", STR), ("artist_id", STR), ("session_id", LONG), ("location", STR),
                    ("user_agent", STR)),
    "users": _s(("user_id", INT), ("first_name", STR), ("last_name", STR), ("gender", STR), ("level", STR)),
    "songs": _s(("song_id", STR), ("title", STR), ("artist_id", STR), ("year", INT), ("duration", DBL)),
    "artists": _s(("artist_id", STR), ("name", STR), ("location", STR), ("latitude", DBL), ("longitude", DBL)),
    "time": _s(("start_time", TS), ("hour", INT), ("day", INT), ("week", INT), ("month", INT),
               ("year", INT), ("weekday", INT)),
    # crypto
    "staging_prices": _s(("price_timestamp", TS), ("price_open", DBL), ("price_close", DBL),
                         ("price_high", DBL), ("price_low", DBL), ("volume", DBL), ("currency_name", STR)),
    "staging_listings": _s(("crypto_id", LONG), ("cmc_rank", INT), ("name", STR), ("symbol", STR),
                           ("date_added", TS), ("max_supply", STR), ("num_market_pairs", LONG),
                           ("curr_price", DBL), ("curr_volume_24h", DBL), ("total_supply", STR),
                           ("circulating_supply", DBL), ("fetched_at", TS)),
    "staging_posts": _s(("tweet_id", STR), ("tweet_user_id", STR), ("name", STR), ("nickname", STR),
                        ("user_location", STR), ("followers_count", LONG), ("tweets_count", LONG),
                        ("user_join_date", STR), ("is_verified", BOOL), ("text", STR), ("likes", LONG),
                        ("retweets", LONG), ("tweet_date", STR), ("tweet_location", STR), ("source", STR),
                        ("sentiment", STR), ("search_term", STR)),
    "fact_price_history": _s(("crypto_id", LONG), ("price_timestamp", TS), ("price_open", DEC),
                             ("price_close", DEC), ("price_high", DEC), ("price_low", DEC),
                             ("volume", DEC), ("currency_name", STR)),
    "dim_pair_price": _s(("price_timestamp", TS), ("price_open", DEC), ("price_close", DEC),
                         ("price_high", DEC), ("price_low", DEC), ("volume", DEC), ("currency_name", STR)),
    "dim_price_time": _s(("price_timestamp", TS), ("hours", INT), ("day", INT), ("week", INT),
                         ("month", INT), ("year", INT), ("weekday", INT)),
    "fact_posts": _s(("tweet_id", STR), ("tweet_user_id", STR), ("name", STR), ("nickname", STR),
                     ("user_location", STR), ("followers_count", LONG), ("tweets_count", LONG),
                     ("user_join_date", TS), ("is_verified", BOOL), ("text", STR), ("likes", LONG),
                     ("retweets", LONG), ("tweet_date", TS), ("tweet_location", STR), ("source", STR),
                     ("sentiment", STR), ("search_term", STR)),
    "dim_post_users": _s(("tweet_user_id", STR), ("name", STR), ("nickname", STR), ("user_location", STR),
                         ("followers_count", LONG), ("tweets_count", LONG), ("user_join_date", TS),
                         ("is_verified", BOOL), ("source", STR)),
    "dim_user_sentiment": _s(("tweet_user_id", STR), ("name", STR), ("user_location", STR),
                             ("followers_count", LONG), ("tweets_count", LONG), ("tweet_date", TS),
                             ("tweet_location", STR), ("sentiment", STR), ("search_term", STR)),
    "fact_listings": _s(("crypto_id", LONG), ("cmc_rank", INT), ("name", STR), ("symbol", STR),
                        ("date_added", TS), ("max_supply", STR), ("num_market_pairs", LONG),
                        ("curr_price", DEC), ("curr_volume_24h", DEC), ("total_supply", STR),
                        ("circulating_supply", DEC)),
    "dim_top_coins": _s(("crypto_id", LONG), ("cmc_rank", INT), ("name", STR), ("symbol", STR),
                        ("curr_price", DEC), ("curr_volume_24h", DEC), ("total_supply", STR)),
}


def reset_warehouse(spark: SparkSession, database: str, root: str,
                    specs: dict[str, T.StructType] = TABLE_SPECS) -> str:
    """Drop the namespace's tables and create every table of ``specs`` empty.

    Each reset places the tables in a new folder ``<root>/<database>/run=<id>``; earlier
    folders are left untouched. Returns that folder.
    """
    run_dir = f"{root.rstrip('/')}/{database}/run={uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in specs:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    for name, schema in specs.items():
        spark.catalog.createTable(
            f"{database}.{name}", path=f"{run_dir}/{name}", source="parquet", schema=schema
        )
    return run_dir


def warehouse_schema_reset(spark: SparkSession, base_dir: str, database: str = "warehouse") -> DataFrame:
    """Reset the warehouse, load the three crypto staging tables, report every table.

    The report has one row per table: its name, column count and row count (staging tables
    filled from the feeds, the rest empty and typed).
    """
    root = spark.conf.get("spark.sql.warehouse.dir")
    reset_warehouse(spark, database, root)
    staged = {
        "staging_prices": cp.build_price_files_landing(read_feed(spark, base_dir, "price_bars")),
        "staging_listings": cl.build_coin_listings_landing(read_feed(spark, base_dir, "coin_listings")),
        "staging_posts": sp.build_post_search_landing(
            read_feed(spark, base_dir, "social_posts"), read_feed(spark, base_dir, "search_terms")
        ),
    }
    for name, df in staged.items():
        df.select(*TABLE_SPECS[name].names).write.insertInto(f"{database}.{name}", overwrite=True)
    rows = [
        spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(len(schema.fields)).alias("column_count"), "row_count"
        )
        for name, schema in TABLE_SPECS.items()
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _reset_report_sql() -> str:
    filled = {
        "staging_prices": "(SELECT count(*) FROM price_bars)",
        "staging_listings": f"(SELECT count(*) FROM ({cl.COIN_LISTINGS_LANDING_SQL}))",
        "staging_posts": f"(SELECT count(*) FROM ({sp.POST_SEARCH_LANDING_SQL}))",
    }
    rows = [
        f"SELECT '{name}' AS table_name, CAST({len(schema.fields)} AS INTEGER) AS column_count, "
        f"CAST({filled.get(name, '0')} AS BIGINT) AS row_count"
        for name, schema in TABLE_SPECS.items()
    ]
    return "\nUNION ALL ".join(rows)


WAREHOUSE_SCHEMA_RESET_SQL = _reset_report_sql()
