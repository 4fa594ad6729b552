"""Wider layout, redelivery and the origin of violations, against plain walks of whole documents."""

from __future__ import annotations

import glob
import os
import xml.etree.ElementTree as ET
from collections import Counter
from decimal import Decimal

import pytest

from filingspark import config as cfg
from filingspark import layout
from filingspark.plans import jobs
from filingspark.plans.monthly import MonthlyRun
from filingspark.plans.redelivery import redeliver
from filingspark.plans.release import numbered_lines
from filingspark.sources import tables
from tests import brute


def _lists(op: ET.Element) -> tuple:
    """Non-blank attributes of all stages and of all losses of an operation."""
    of = lambda tag: tuple(tuple((a, v) for a, v in e.attrib.items() if v.strip(" ")) for e in op.iter(tag))
    return tuple(tuple(filter(None, of(tag))) for tag in ("Estagio", "Perda"))


@pytest.mark.parametrize("name", ["small", "odd"])
def test_wide_documents_keep_every_stage_and_loss(spark, request, name):
    folder = request.getfixturevalue(name)
    source: dict = {}
    for text in brute.documents(folder, "wide_filing_lines").values():
        for record in brute.record_texts(text):
            try:
                for op in ET.fromstring(record).findall("Op"):
                    source.setdefault(op.get("Contrt"), Counter())[_lists(op)] += 1
            except ET.ParseError:
                pass  # quarantined by the run
    documents: dict = {}
    for r in jobs.wide_documents(spark, folder).orderBy("dt_data", "portfolio", "line_no").collect():
        lines = documents.setdefault((r.dt_data, r.portfolio), [])
        lines.append(r.line)
        assert r.line_no == len(lines)
    found: dict = {}
    for lines in documents.values():
        root = ET.fromstring("\n".join(lines).encode())
        assert root.get("TotalCli") == str(len(root.findall("Cli")))
        for op in root.iter("Op"):
            if op.get("Contrt"):
                found.setdefault(op.get("Contrt"), Counter())[_lists(op)] += 1
    assert found and all(not counts - source[contract] for contract, counts in found.items())
    several = [lists for counts in found.values() for lists in counts if len(lists[0]) > 1 and len(lists[1]) > 1]
    assert several


def test_wide_layout_changes_nothing_without_lists(spark, small, tmp_path):
    found = []
    for wide in (False, True):
        run = MonthlyRun(spark, small, str(tmp_path / str(wide)), cfg.RunConfig(wide_layout=wide))
        found.append(sorted(map(tuple, numbered_lines(run.document_rows(run.normalized())).collect())))
    assert found[0] == found[1] and len(found[0]) > 1000


def _exposure(op: ET.Element) -> Decimal:
    measures = brute.raw_measures(op)
    return sum((brute.lenient(measures[b]) for b in layout.BUCKETS), Decimal(0))


@pytest.mark.parametrize("name", ["small", "odd"])
def test_late_records_replace_delivered_ones(spark, request, tmp_path, name):
    folder = request.getfixturevalue(name)
    late_files = {f for f, h in brute.headers(folder).items() if h["DtBase"] == "2026-04"}
    sent = {(o["file_name"], o["cli_seq"], o["op_pos"]): o["_op"] for o in brute.operations(folder) if o["file_name"] in late_files and o["_op"] is not None}
    contract = lambda op: (op.get("Contrt") or "").strip(" ") or None
    again = {contract(op) for op in sent.values()} - {None}
    want: dict = {}

    def add(portfolio, op, late):
        n, total, was = want.get((portfolio, contract(op)), (0, Decimal(0), False))
        want[portfolio, contract(op)] = (n + 1, total + _exposure(op), was or late)

    for o in brute.delivery_ops(folder):
        if contract(o["_op"]) not in again:
            add("runoff" if o["file_name"].startswith("runoff") else "primary", o["_op"], False)
    routes = MonthlyRun(spark, folder, str(tmp_path / "month")).register.work_rows
    for r in routes.select("file_name", "cli_seq", "op_pos", "portfolio").where("op_pos is not null").collect():
        if r.file_name in late_files:
            add(r.portfolio, sent[r.file_name, r.cli_seq, r.op_pos], True)

    run = MonthlyRun(spark, folder, str(tmp_path / "late"), cfg.RunConfig(base_month="2026-04"))
    rows = redeliver(run, tables.read_lines(spark, folder, tables.DELIVERY_LINES), "20260430").collect()
    assert {(r.portfolio, r.contract): (r.operations, r.exposure, r.late) for r in rows} == want
    assert len(rows) == len(want) and any(r.late for r in rows)
    for portfolio in ("primary", "runoff"):
        parts = sorted(glob.glob(os.path.join(run.out.path("final/redelivered"), "dt_data=20260430", f"portfolio={portfolio}", "part-*")))
        root = ET.fromstring("".join(open(p, encoding="utf-8").read() for p in parts).encode())
        assert root.get("DtBase") == "2026-04" and root.get("TotalCli") == str(len(root.findall("Cli")))
        assert Counter(contract(op) for op in root.iter("Op")) == {c: n for (p, c), (n, _, _) in want.items() if p == portfolio}
