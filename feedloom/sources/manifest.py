"""Tables whose current files are listed in a manifest, so that a few files can be replaced in one step.

Data files are never changed. A change writes new files for the rows of the files it touches, then commits a new manifest
that lists these and all untouched files. Readers see the old table or the new one. A manifest is a version of a small table
below ``manifest``; files lie below ``data``. One writer at a time is assumed. Old files stay until a clean-up outside this
library removes them: for an erasure to be complete, remove the files that :func:`retired_files` names.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.streaming.incremental import list_versions, read_version, write_version

FILES = T.StructType([T.StructField("file", T.StringType())])


def _write_files(rows: DataFrame, path: str) -> list[str]:
    """Write rows to a new folder and return its files, named below ``data``."""
    folder = uuid.uuid4().hex
    rows.write.parquet(f"{path}/data/{folder}")
    written = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/data/{folder}").inputFiles()
    return [f"{folder}/{name.rsplit('/', 1)[-1]}" for name in written]


def _commit(spark: SparkSession, path: str, files: list[str]) -> None:
    versions = list_versions(spark, f"{path}/manifest")
    rows = spark.createDataFrame([(name,) for name in sorted(files)], FILES).coalesce(1)
    write_version(rows, f"{path}/manifest", versions[-1] + 1 if versions else 0)


def current_files(spark: SparkSession, path: str) -> list[str]:
    """Files of the table as it stands. The list grows by one name per data file, not with the rows."""
    return [row.file for row in read_version(spark, f"{path}/manifest", FILES).collect()]


def retired_files(spark: SparkSession, path: str) -> list[str]:
    """Files that earlier manifests name and the current one doesn't."""
    versions = list_versions(spark, f"{path}/manifest")
    older = [row.file for v in versions for row in read_version(spark, f"{path}/manifest", FILES, below=v).collect()]
    return sorted(set(older) - set(current_files(spark, path)))


def create_table(rows: DataFrame, path: str) -> None:
    """Make ``rows`` the table's content."""
    _commit(rows.sparkSession, path, _write_files(rows, path))


def read_table_files(spark: SparkSession, path: str, schema: T.StructType, files: list[str] | None = None) -> DataFrame:
    """The table as it stands, or only the given files of it."""
    files = current_files(spark, path) if files is None else files
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/data/{name}" for name in files])


def rewrite_files(
    spark: SparkSession, path: str, schema: T.StructType, touched: Callable[[DataFrame], DataFrame], change: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """Replace the files that hold rows picked by ``touched``, with ``change`` applied to all their rows.

    Returns the files replaced. If no row is picked, nothing is written and the table keeps its version.
    """
    table = read_table_files(spark, path, schema)
    if not current_files(spark, path):
        return []
    parts: Column = F.split(F.col("_metadata.file_path"), "/")
    name = F.concat_ws("/", F.slice(parts, F.size(parts) - 1, F.lit(2)))
    old = [row.file for row in touched(table.select("*", name.alias("file"))).select("file").distinct().collect()]
    if old:
        new = _write_files(change(read_table_files(spark, path, schema, old)), path)
        _commit(spark, path, sorted(set(current_files(spark, path)) - set(old)) + new)
    return old
