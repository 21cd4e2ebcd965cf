"""Selecting documents by id."""

from __future__ import annotations

from sellstar.llm import links


def test_ids_are_near_or_not_by_slot(spark, monkeypatch):
    """Every id is near itself, and the ids reach each task as a table of bits."""
    docs = spark.createDataFrame([(i,) for i in [*range(30_000), None]], "doc_id long")
    ids = spark.createDataFrame([(i,) for i in [*range(0, 30_000, 2), None]], "doc_id long")
    sent, broadcast = [], links.F.broadcast
    monkeypatch.setattr(links.F, "broadcast", lambda frame: sent.append(frame) or broadcast(frame))
    close = [row.doc_id for row in links.near(docs, ids, "left_semi").collect()]
    far = [row.doc_id for row in links.near(docs, ids, "left_anti").collect()]
    assert {*range(0, 30_000, 2), None} <= set(close) and len(close) < 16_000
    assert len(close) + len(far) == 30_001 and not set(close) & set(far)
    assert all(frame.count() <= links.SLOTS // 64 for frame in sent)
