"""The corpus tables, read as they lie below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.sources.feeds import feed_path


#: Rows, and bytes, that go to Python at once. Texts can be long, and a task's memory must hold a batch several times.
BATCH_ROWS, BATCH_BYTES = "1000", "8000000"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One table. Also sets the size of the session's Arrow batches to ``BATCH_ROWS`` and ``BATCH_BYTES``."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(feed_path(sf_dir, name))
