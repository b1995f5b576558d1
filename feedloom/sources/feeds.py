"""Declared schemas of the landed feeds and a reader for feed tables stored as Parquet.

A feed table is one Parquet dataset per feed under a base folder (``<base>/<name>.parquet``).
Reading with a declared schema keeps jobs independent of schema inference and lets Catalyst
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedloom.session import use_utc

SONG_RECORDS = T.StructType(
    [
        T.StructField("num_songs", T.IntegerType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)

# The activity columns as the client writes them, in file order.
ACTIVITY_FIELDS = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
    ]
)
ACTIVITY_COLUMNS = [f.name for f in ACTIVITY_FIELDS.fields]

ACTIVITY_LOG = T.StructType(
    ACTIVITY_FIELDS.fields
    + [
        T.StructField("src_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# The CSV export: the activity columns without userAgent, all as text, plus the file name.
ACTIVITY_CSV_COLUMNS = [c for c in ACTIVITY_COLUMNS if c != "userAgent"]
ACTIVITY_CSV = T.StructType(
    [T.StructField(c, T.StringType()) for c in ACTIVITY_CSV_COLUMNS]
    + [T.StructField("src_file", T.StringType())]
)

PRICE_BARS = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("idx", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

COIN_ENTRY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("cmc_rank", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("date_added", T.StringType()),
        T.StructField("max_supply", T.StringType()),
        T.StructField("num_market_pairs", T.LongType()),
        T.StructField("total_supply", T.StringType()),
        T.StructField("circulating_supply", T.DoubleType()),
        T.StructField(
            "quote",
            T.StructType(
                [
                    T.StructField(
                        "USD",
                        T.StructType(
                            [
                                T.StructField("price", T.DoubleType()),
                                T.StructField("volume_24h", T.DoubleType()),
                            ]
                        ),
                    )
                ]
            ),
        ),
    ]
)

COIN_LISTINGS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField(
            "status",
            T.StructType(
                [
                    T.StructField("timestamp", T.StringType()),
                    T.StructField("error_code", T.IntegerType()),
                    T.StructField("error_message", T.StringType()),
                    T.StructField("credit_count", T.IntegerType()),
                ]
            ),
        ),
        T.StructField("data", T.ArrayType(COIN_ENTRY)),
    ]
)

POST_USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("statuses_count", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("verified", T.BooleanType()),
    ]
)

SOCIAL_POSTS = T.StructType(
    [
        T.StructField("id_str", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("place", T.StructType([T.StructField("full_name", T.StringType())])),
        T.StructField("user", POST_USER),
        T.StructField("search_term", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

SEARCH_TERMS = T.StructType(
    [T.StructField("term_pos", T.IntegerType()), T.StructField("term", T.StringType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "song_records": SONG_RECORDS,
    "activity_log": ACTIVITY_LOG,
    "activity_csv": ACTIVITY_CSV,
    "price_bars": PRICE_BARS,
    "coin_listings": COIN_LISTINGS,
    "social_posts": SOCIAL_POSTS,
    "search_terms": SEARCH_TERMS,
}


def feed_path(base_dir: str, name: str) -> str:
    """Path of one feed dataset below a base folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


#: Bytes of a file that one task reads. Feeds repeat so much text that rows take many times as much in memory.
SCAN_BYTES = 8 * 2**20
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed feed table with its declared schema.

    The session zone is pinned to UTC first, since every time rule of the models is in UTC. Also sets the session's
    ``spark.sql.files.maxPartitionBytes`` to ``SCAN_BYTES``, so that a task's memory doesn't grow with the feed. For the
    same reason shuffles start with at least as many partitions as the largest feed has tasks; Spark joins small ones.
    """
    use_utc(spark)
    spark.conf.set("spark.sql.files.maxPartitionBytes", SCAN_BYTES)
    feed = spark.read.schema(SCHEMAS[name]).parquet(feed_path(base_dir, name))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    partitions = max(int(spark.conf.get(INITIAL_PARTITIONS, usual)), int(usual), feed.rdd.getNumPartitions())
    spark.conf.set(INITIAL_PARTITIONS, partitions)
    return feed
