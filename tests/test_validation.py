"""Delivery checks against a plain-Python walk of the delivered documents."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest

from filingspark.plans import jobs
from tests import brute


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _ops(folder):
    return brute.delivery_ops(folder)


def test_id_prefix(spark, folder):
    cnpj = {f: h["CNPJ"] for f, h in brute.headers_of(folder, "delivery_lines").items()}
    want = set()
    for o in _ops(folder):
        ipoc = None if o["_op"] is None else o["_op"].get("IPOC")
        c = cnpj.get(o["file_name"])
        if c is not None and ipoc is not None and len(ipoc) >= 8 and ipoc[:8] != c:
            want.add((o["file_name"], o["op_seq"], ipoc[:8]))
    got = {(r.file_name, r.op_seq, r.detail) for r in jobs.check_id_prefix(spark, folder).collect()}
    assert got == want


def test_child_order(spark, folder):
    rank = {"Venc": 1, "Gar": 2, "Inf": 3, "ContInstFinRes4966": 4}
    want = set()
    for o in _ops(folder):
        if o["_op"] is None:
            continue
        top = 0
        for i, child in enumerate(list(o["_op"]), start=1):
            r = rank.get(child.tag)
            if r is not None and r < top:
                want.add((o["file_name"], o["op_seq"], i, child.tag))
            top = max(top, r or 0)
    got = {(r.file_name, r.op_seq, r.child_seq, r.detail) for r in jobs.check_child_order(spark, folder).collect()}
    assert got == want


def test_stage(spark, folder):
    want = set()
    for o in _ops(folder):
        op = o["_op"]
        if op is None:
            continue
        acct = op.find("ContInstFinRes4966")
        if acct is None or acct.get("EstInstFin") is None:
            continue
        if any(s.get("Motivo") is not None and s.get("DtAlocacao") is not None for s in acct.iter("Estagio")):
            continue
        if any((i.get("Tp") or "").startswith("03") for i in op.findall("Inf")):
            continue
        want.add((o["file_name"], o["op_seq"]))
    got = {(r.file_name, r.op_seq) for r in jobs.check_stage(spark, folder).collect()}
    assert got == want


def test_min_exposure(spark, folder):
    blocks = brute.delivery_blocks(folder)
    want = {}
    for (f, seq), ops in blocks.items():
        total = Decimal("0.00")
        has_exit = False
        for op in ops:
            if op is None:
                continue
            for venc in op.findall("Venc"):
                for k, v in venc.attrib.items():
                    if re.fullmatch(r"v\d+", k) and re.fullmatch(r"[0-9.\-]+", v):
                        try:
                            total += Decimal(v)
                        except Exception:
                            pass
            has_exit = has_exit or any((i.get("Tp") or "").startswith("03") for i in op.findall("Inf"))
        if total < 200 and not has_exit:
            want[(f, seq)] = total.quantize(Decimal("0.01"))
    got = {(r.file_name, r.cli_seq): r.total for r in jobs.check_min_exposure(spark, folder).collect()}
    assert got == want


def test_routing_and_exclusion(spark, folder):
    recs = brute.account_records(folder)
    runoff = {r["account"] for r in recs if r["runoff_ind"] == "S"}
    blocked = {r["account"] for r in recs if brute.is_blocked(r)}
    want_r, want_x = set(), set()
    for o in _ops(folder):
        op = o["_op"]
        if op is None:
            continue
        contrt = op.get("Contrt")
        if contrt is not None and runoff:
            acct = contrt.strip(" ")[:19]
            is_runoff_file = o["file_name"].startswith("runoff")
            if (acct in runoff) != is_runoff_file:
                want_r.add((o["file_name"], o["op_seq"], acct))
        if op.get("Mod") == "1904" and contrt is not None and contrt.strip(" ")[:19] in blocked:
            want_x.add((o["file_name"], o["op_seq"]))
    got_r = {(r.file_name, r.op_seq, r.detail) for r in jobs.check_routing(spark, folder).collect()}
    got_x = {(r.file_name, r.op_seq) for r in jobs.check_exclusion(spark, folder).collect()}
    assert got_r == want_r
    assert got_x == want_x


def test_complete_and_examples(spark, folder):
    by_file = {}
    for r in brute.rows(folder, "delivery_lines"):
        if r["line"].strip() != "":
            if r["file_name"] not in by_file or r["line_no"] > by_file[r["file_name"]][0]:
                by_file[r["file_name"]] = (r["line_no"], r["line"])
    want = {f: l.lstrip() for f, (_, l) in by_file.items() if "</Doc3040>" not in l.lstrip()}
    got = {r.file_name: r.detail for r in jobs.check_complete(spark, folder).collect()}
    assert got == want
    ex = jobs.violation_examples(spark, folder).collect()
    per = {}
    for r in ex:
        per.setdefault((r.file_name, r.rule), []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 5 for v in per.values())
    report = jobs.delivery_validation_report(spark, folder).collect()
    assert {r.status for r in report} <= {"PASS", "FAIL", "INFO"}
