"""Load steps that fit any table: stage a run's window, fill a fact, fill a dimension.

A fact grows with every run. A dimension is replaced or grows, as the caller chooses. Rows come from a
DataFrame or from the text of a SQL query.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.streaming.incremental import path_exists

#: The partition column of tables that runs fill, each its own partition.
RUN = "run"


def landed_between(
    feed: DataFrame, after: datetime | None = None, before: datetime | None = None, landed: str = "landed_at"
) -> DataFrame:
    """Rows that landed at ``after`` or later, and before ``before``; an open end takes all."""
    if after is not None:
        feed = feed.where(F.col(landed) >= F.lit(after))
    if before is not None:
        feed = feed.where(F.col(landed) < F.lit(before))
    return feed


def stage(rows: DataFrame, path: str) -> DataFrame:
    """Replace a staging table with the rows of this run, and return the written table."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_fact(spark: SparkSession, rows: DataFrame | str, path: str, truncate: bool = False) -> DataFrame:
    """Append rows to a fact table, or replace it with ``truncate``, and return the whole table."""
    return load_dimension(spark, rows, path, truncate)


def load_dimension(spark: SparkSession, rows: DataFrame | str, path: str, truncate: bool = True) -> DataFrame:
    """Replace a dimension table, or append to it without ``truncate``, and return the whole table.

    ``rows`` must not read a table that they replace.
    """
    rows = spark.sql(rows) if isinstance(rows, str) else rows
    rows.write.mode("overwrite" if truncate else "append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def replace_run(rows: DataFrame, path: str, run: str) -> DataFrame:
    """Make ``rows`` all that ``run`` holds in a table, and return the whole table with its column ``run``.

    The run's partition is replaced as a whole, so repeating a run adds nothing and leaves other runs alone.
    """
    rows.write.mode("overwrite").parquet(f"{path}/{RUN}={run}")
    return other_runs(rows.sparkSession, path, rows.schema)


def other_runs(spark: SparkSession, path: str, schema: T.StructType | str, run: str | None = None) -> DataFrame:
    """Rows that runs have written, except those of ``run``. The table may not exist yet."""
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    schema = T.StructType([*fields, T.StructField(RUN, T.StringType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).parquet(path)
    return table if run is None else table.where(F.col(RUN) != run)
