"""Run one query over a folder of feeds and write its result.

    python -m feedloom feedloom.plans.music_analytics:daily_listening_summary /data/feeds /data/out \
        [--format parquet] [--partition-by col ...] [--param name=value ...]

The query is named as ``module:function``; the function takes ``(spark, base_dir, **params)``
and returns a DataFrame. Parameter values are parsed as integers or floats when they look
like numbers and passed as text otherwise.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the named query and write its result."""
    parser = argparse.ArgumentParser(prog="python -m feedloom", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="module:function returning a DataFrame")
    parser.add_argument("base_dir", help="folder holding <feed>.parquet datasets")
    parser.add_argument("out", help="output folder")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--partition-by", nargs="*", default=[])
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.query.partition(":")
    query = getattr(importlib.import_module(module_name), function_name)
    params = dict((p.split("=", 1)[0], _value(p.split("=", 1)[1])) for p in args.param)

    spark = SparkSession.builder.appName(f"feedloom {function_name}").getOrCreate()
    df = query(spark, args.base_dir, **params)
    writer = df.write.mode("overwrite").format(args.format)
    if args.partition_by:
        writer = writer.partitionBy(*args.partition_by)
    writer.save(args.out)


if __name__ == "__main__":
    main()
