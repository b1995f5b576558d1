"""feedloom: turn raw music-activity and crypto-market feeds into analytics tables with Spark.

The library is organised by role:

* ``sources``   -- readers for the landed feeds (Parquet, JSON trees, CSV folders, JDBC).
* ``functions`` -- column expressions: time conversion, type coercion, text helpers, keys.
* ``operators`` -- reusable DataFrame -> DataFrame steps: event dedup, upserts, ordered
  lag with hot-key splitting, dense ids, quality checks, connected components.
* ``plans``     -- the data models and reports built from those steps (music star
  schema, keyed lookup tables, crypto warehouse, analytics and models).
* ``streaming`` -- incremental, restartable Structured Streaming loads.
"""

__version__ = "0.1.0"
