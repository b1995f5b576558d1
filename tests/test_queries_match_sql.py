"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from oracle import assert_same, duckdb_over


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    base = f"{data_root}/{request.param}"
    return base, duckdb_over(base)


def test_lake_fact_matches_sql_and_has_distinct_ids(spark, dataset):
    from feedloom.plans import music_star as ms_

    base, con = dataset
    fact = ms_.star_schema_lake_load(spark, base)
    assert fact.count() == fact.select("songplay_id").distinct().count()
    assert_same(fact.drop("songplay_id"), con, ms_.LAKE_FACT_SQL)
