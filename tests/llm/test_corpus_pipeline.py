from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedloom.llm.tables import read_table

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_every_stage_keeps_what_it_should(spark, data_root, size):
    folder = f"{data_root}/{size}"
    docs = read_table(spark, folder, "documents")
    columns, texts = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    assert docs.select("doc_id").distinct().count() == counts[-1]
    assert docs.where(F.col("text").rlike(r"\w@\w+\.\w")).count() == 0
    unchanged = sum(texts[r.doc_id] == r.text for r in docs.collect())
    assert unchanged > counts[-1] / 2
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == counts[-1] and last.where("not decodes_exactly").count() == 0


def test_run_returns_the_last_stage(spark, sf_small):
    result = corpus_pipeline.run(spark, sf_small)
    assert "ids" in result.columns and result.count() > 100
