"""Readers for raw landed files: JSON trees, CSV folders and per-pair price CSVs.

Raw JSON is read with every field as text under its exact name and then typed, because a
typed JSON read turns values it cannot parse (``"39"`` as int, ``1704067200000.0`` as bigint)
into nulls without a trace. CSV is read as text with doubled-quote escaping. Each reader adds
the source file name, which later steps use for ordering and for pair names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.coerce import parse_double, parse_whole
from feedloom.sources.feeds import ACTIVITY_CSV_COLUMNS, ACTIVITY_FIELDS, SONG_RECORDS
from feedloom.session import use_utc


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def _typed(name: str, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return F.col(name)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return parse_whole(name, dtype.simpleString())
    return parse_double(name).cast(dtype)


def read_json_tree(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every ``*.json`` file below ``root`` (any depth), one object per line, typed by ``schema``.

    Fields are read as text and converted with the whole-number and decimal parsers, so a
    number written as ``"39"`` or ``39.0`` still lands in an integer column. ``src_file`` is
    the path of the file each row came from.
    """
    use_utc(spark)
    raw = (
        spark.read.schema(_text_schema(schema))
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .option("primitivesAsString", "true")
        .json(root)
    )
    return raw.select(
        *[_typed(f.name, f.dataType).alias(f.name) for f in schema.fields],
        F.col("_metadata.file_path").alias("src_file"),
    )


def read_song_files(spark: SparkSession, root: str) -> DataFrame:
    """Song metadata files (one JSON object per file, in nested folders)."""
    return read_json_tree(spark, root, SONG_RECORDS)


def read_activity_files(spark: SparkSession, root: str) -> DataFrame:
    """Activity log files (JSON lines) with the client's field names and types."""
    return read_json_tree(spark, root, ACTIVITY_FIELDS)


def read_csv_folder(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A folder of CSV files with a header each, every field as text.

    Quotes inside fields are doubled (``""``); empty fields stay empty text instead of
    becoming null, and text is passed through unchanged (no trimming). ``src_file`` is the
    file name.
    """
    cols = columns or ACTIVITY_CSV_COLUMNS
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "false")
        .csv(path)
    )
    return df.withColumn("src_file", F.col("_metadata.file_name"))


PRICE_FIELDS = ["time", "open", "close", "high", "low", "volume"]


def read_price_files(spark: SparkSession, path: str) -> DataFrame:
    """Per-pair price CSVs, with or without a leading unnamed index column.

    Reading such files together as CSV shifts the values of one layout silently, so lines
    are read as text: each file's header tells whether an index column comes first, and the
    fields are taken by position from there. A file without a header line fails the read,
    since its columns cannot be told apart. Returns src_file, idx (null without an index
    column) and the six bar fields.
    """
    lines = spark.read.text(path).select(
        F.col("value"),
        F.col("_metadata.file_name").alias("src_file"),
        F.col("_metadata.file_path").alias("file_path"),
    )
    fields = F.split(F.col("value"), ",")
    is_header = F.lower(F.trim(fields[0])).isin("time", "") | (
        F.lower(F.trim(fields[0])).startswith("unnamed")
    )
    is_header = is_header & F.exists(fields, lambda x: F.lower(F.trim(x)) == "time")
    first_field = F.when(F.lower(F.trim(fields[0])) == "time", F.lit(0)).otherwise(F.lit(1))
    headers = lines.where(is_header).groupBy("file_path").agg(F.min(first_field).alias("header"))
    data = lines.where(~is_header & (F.trim(F.col("value")) != "")).join(
        headers, "file_path", "left"
    )
    missing = F.raise_error(F.concat(F.lit("price file without a header line: "), F.col("file_path")))
    data = data.withColumn("offset", F.coalesce("header", missing.cast("int")))
    parts = F.split(F.col("value"), ",")

    def field(i: int):
        return F.trim(F.element_at(parts, F.col("offset") + F.lit(i + 1)))

    return data.select(
        "src_file",
        F.when(F.col("offset") == 1, parse_whole(F.element_at(parts, 1), "bigint")).alias("idx"),
        parse_whole(field(0), "bigint").alias("time"),
        *[parse_double(field(i)).alias(name) for i, name in enumerate(PRICE_FIELDS) if i > 0],
    )


def read_json_with_paths(
    spark: SparkSession, root: str, columns: list[tuple[str, str, T.DataType]]
) -> DataFrame:
    """JSON lines staged through an ordered list of (JSON path, column, type).

    Each line is kept as text and every column is extracted with its own path
    (``$.page``, ``$.user.id``, ...), so field names in the files may differ from column
    names, and a value that does not fit its type becomes null instead of failing the load.
    Columns appear in list order.
    """
    use_utc(spark)
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .text(root)
        .where(F.trim(F.col("value")) != "")
    )
    extracted = lines.select(
        *[F.get_json_object("value", path).alias(name) for path, name, _ in columns],
        F.col("_metadata.file_path").alias("src_file"),
    )
    return extracted.select(
        *[_typed(name, dtype).alias(name) for _, name, dtype in columns], "src_file"
    )
