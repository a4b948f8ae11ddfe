"""Neighbouring rows by id, for ids that are spread unevenly."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardflow.llm import neighbours


def test_uneven_ids_fill_ranges_evenly(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "RANGE_ROWS", 500)
    ids = [*range(3000), *range(10**9, 10**9 + 3000), 10**15]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    following = {r["doc_id"]: r["next_text"] for r in neighbours.with_next(docs, ["text"]).collect()}
    assert following == {a: str(b) for a, b in zip(ids, ids[1:] + ids[:1])}
    sizes = [r["count"] for r in neighbours.in_ranges(docs).groupBy("range").count().collect()]
    assert max(sizes) <= 1000
    for few in (docs.limit(0), docs.where(F.col("doc_id") == 5)):
        assert neighbours.with_next(few, ["text"]).count() == few.count()
