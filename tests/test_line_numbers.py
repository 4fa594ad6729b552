"""Numbering lines never moves them: only the few places they are counted from travel."""

from __future__ import annotations

import pytest

from filingspark.plans.monthly import DOCUMENT_ORDER
from filingspark.plans.release import numbered_lines


@pytest.fixture
def nothing_estimated_small(spark):
    """Tables so large that no size estimate allows a broadcast."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "filingspark.broadcastLimitBytes")
    before = [spark.conf.get(name, None) for name in names]
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name, value in zip(names, before):
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _joins(df) -> tuple[bool, bool]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "BroadcastHashJoin" in plan, "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_lines_of_documents_are_numbered_in_place(spark, nothing_estimated_small):
    kinds = {"section": "int", "part": "int", "op_pos": "int"}
    columns = ["dt_data", "portfolio", *DOCUMENT_ORDER]
    texts = ["start\nnext", "middle", "end"]
    rows = [tuple({"dt_data": "20260531", "portfolio": "primary", "section": n, "part": 0, "text": text}.get(c) for c in columns) for n, text in enumerate(texts)]
    lines = numbered_lines(spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns)))
    assert _joins(lines) == (True, False)
    assert sorted((r.line_no, r.line) for r in lines.collect()) == [(1, "start"), (2, "next"), (3, "middle"), (4, "end")]
