"""More jobs against plain-Python versions: collapsed children, ids, exposure,
unparsed amounts, lookup misses, approximations, blocks, dates and headers."""

from __future__ import annotations

import math
import re
from decimal import Decimal

import pytest

from filingspark.plans import jobs
from tests import brute


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _key(o):
    return (o["file_name"], o["cli_seq"], o["op_pos"])


def test_first_inf_gar(spark, folder):
    got = {(r.file_name, r.cli_seq, r.op_pos): r for r in jobs.first_inf_gar(spark, folder).collect()}
    for o in brute.operations(folder):
        op = o["_op"]
        infs = [] if op is None else op.findall("Inf")
        gars = [] if op is None else op.findall("Gar")
        g = got[_key(o)]
        for name, attr in [("Cd_2", "Cd"), ("Tp_2", "Tp"), ("Ident", "Ident"), ("Valor", "Valor"), ("Perc", "Perc"), ("Qtd", "Qtd")]:
            assert getattr(g, name) == brute.first_non_null(infs, attr)
        for name, attr in [("Tp_3", "Tp"), ("Ident_2", "Ident"), ("PercGar", "PercGar"), ("VlrOrig", "VlrOrig"), ("VlrData", "VlrData"), ("DtReav", "DtReav")]:
            assert getattr(g, name) == brute.first_non_null(gars, attr)


def test_padded_ids_and_party(spark, folder):
    got = {(r.file_name, r.cli_seq): r for r in jobs.padded_ids(spark, folder).collect()}
    good = [r for r in brute.records(folder) if not r["malformed"]]
    assert len(got) == len(good)
    for r in good:
        g = got[(r["file_name"], r["cli_seq"])]
        assert g.CPF == (None if r["Cd"] is None else ("0" * 14 + r["Cd"].strip(" "))[-14:])
        assert g.TpCtrlNorm == (None if r["TpCtrl"] is None else ("0" + r["TpCtrl"].strip(" "))[-2:])
    remap = brute.remap(folder)
    party = {(r.file_name, r.cli_seq, r.op_pos): r for r in jobs.party_id(spark, folder).collect()}
    for o in brute.operations(folder):
        op = o["_op"]
        fixed = None if o["Cd"] is None else remap.get(o["Cd"], o["Cd"])
        det = None if op is None else op.get("DetCli")
        want = fixed if (o["Tp"] or "").strip(" ") == "1" else det
        tp2 = None if op is None else brute.first_non_null(op.findall("Inf"), "Tp")
        assert party[_key(o)].Cd_1 == want
        assert party[_key(o)].is_tp_0316 == (tp2 == "0316")


def test_exposure_by_client(spark, folder):
    dates = brute.file_dates(folder)
    acc = {}
    for o in brute.operations(folder):
        if o["Cd"] is None:
            continue
        raw = brute.raw_measures(o["_op"])
        k = (dates[o["file_name"]], o["Cd"])
        e, n = acc.get(k, (Decimal("0.00"), 0))
        acc[k] = (e + sum(brute.lenient(raw[f"v{c}"]) for c in brute.BUCKET_CODES), n + (o["op_pos"] is not None))
    got = {(r.dt_data, r.Cd): r for r in jobs.exposure_by_client(spark, folder).collect()}
    assert got.keys() == acc.keys()
    totals = {}
    for (d, _), (e, _) in acc.items():
        totals[d] = totals.get(d, Decimal("0")) + e
    for k, (e, n) in acc.items():
        assert got[k].exposure == e and got[k].ops == n
        if totals[k[0]] == 0:
            assert got[k].share is None
        else:
            assert math.isclose(got[k].share, float(e) / float(totals[k[0]]), rel_tol=1e-9, abs_tol=1e-12)


def test_unparsed_amounts(spark, folder):
    dates = brute.file_dates(folder)
    want = {}
    for o in brute.operations(folder):
        for m, v in brute.raw_measures(o["_op"]).items():
            if v is not None and v.strip(" ") != "" and brute.read_decimal(v) is None:
                k = (dates[o["file_name"]], m)
                want[k] = want.get(k, 0) + 1
    got = {(r.dt_data, r.measure): r.unparsed for r in jobs.unparsed_amounts(spark, folder).collect()}
    assert got == want


def test_lookup_misses(spark, folder):
    ops = brute.operations(folder)
    accts = {brute.account_key(o["_op"].get("Contrt")) for o in ops if o["_op"] is not None and o["_op"].get("Contrt") is not None}
    ckeys = {brute.contract_key(o["_op"].get("Contrt")) for o in ops if o["_op"] is not None and o["_op"].get("Contrt") is not None}
    cds = {o["Cd"] for o in ops if o["Cd"] is not None}
    want = set()
    want |= {("runoff", a) for a in brute.runoff_accounts(folder) if a not in accts}
    want |= {("blocked", a) for a, _ in brute.blocked_accounts(folder) if a not in accts}
    want |= {("renegotiation", k) for k in brute.renegotiation_lookup(folder) if k not in ckeys}
    rules = brute.rows(folder, "exclusion_rules")
    want |= {("exclusion", r["Cd"]) for r in rules if r["Cd"] is not None and r["Cd"] not in cds}
    got = [(r.lookup, r.key) for r in jobs.lookup_misses(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_approximations(spark, folder):
    surv = brute.surviving(folder)
    dates = brute.file_dates(folder)
    runoff = brute.runoff_accounts(folder)
    exact = {}
    groups = {}
    for o in surv:
        op = o["_op"]
        acct = None if op is None else brute.account_key(op.get("Contrt"))
        flag = runoff.get(acct)
        pf = "runoff" if flag is not None and re.fullmatch(r"\s*[+-]?\d+\s*", flag) and int(flag) == 1 else "primary"
        k = (dates[o["file_name"]], pf)
        exact.setdefault(k, set())
        if o["Cd"] is not None:
            exact[k].add(o["Cd"])
        if op is not None:
            groups.setdefault((dates[o["file_name"]], op.get("Mod")), []).append(float(brute.lenient(op.get("VlrContr"))))
    got = {(r.dt_data, r.portfolio): r.clients_approx for r in jobs.approx_distinct_clients(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)
    q = {(r.dt_data, r.MODALIDADE): r for r in jobs.approx_amount_quantiles(spark, folder).collect()}
    assert q.keys() == groups.keys()
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert q[k].n == n
        for p, v in ((0.5, q[k].q50), (0.9, q[k].q90), (0.99, q[k].q99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_blocks_dates_headers_audit(spark, small):
    blocks = jobs.client_blocks(spark, small).collect()
    facts = jobs.normalized_facts(spark, small).collect()
    assert sum(b.op_count for b in blocks) == len(facts)
    for b in blocks:
        assert list(b.op_positions) == sorted(b.op_positions)
    dates = [r.dt_data for r in jobs.delivery_dates(spark, small).collect()]
    assert dates == sorted({f.dt_data for f in facts})
    heads = {(h.dt_data, h.portfolio): h for h in jobs.delivery_headers(spark, small).collect()}
    counts = {}
    for b in blocks:
        counts[(b.dt_data, b.portfolio)] = counts.get((b.dt_data, b.portfolio), 0) + 1
    for d in dates:
        for pf in ("primary", "runoff"):
            h = heads[(d, pf)]
            assert h.TotalCli == str(counts.get((d, pf), 0))
        assert heads[(d, "primary")].CNPJ == "09516419"
    audit = jobs.renegotiation_audit_file(spark, small).collect()
    assert {r.dt_data for r in audit if r.is_header} == set(dates)
    assert all(r.line == "Cd;CD_2_alterado" for r in audit if r.is_header)
    reneg = [f for f in facts if f.VerificaReneg == "1"]
    assert len([r for r in audit if not r.is_header]) == len(reneg)


def test_renegotiated_inf_and_funnel(spark, small):
    lookup = brute.renegotiation_lookup(small)
    got = {(r.file_name, r.cli_seq, r.op_pos): r for r in jobs.renegotiated_inf(spark, small).collect()}
    surv = brute.surviving(small)
    assert len(got) == len(surv)
    matched = 0
    for o in surv:
        op = o["_op"]
        ck = None if op is None else brute.contract_key(op.get("Contrt"))
        hit = lookup.get(ck) if ck is not None else None
        g = got[_key(o)]
        assert g.IPOC == (None if op is None else op.get("IPOC"))
        if hit:
            matched += 1
            assert (g.Ident, g.Valor, g.Qtd) == ("0299", hit["VAL_RENEG_OPER_CATAO"], "2")
            assert g.Tp_2 == brute.first_non_null(op.findall("Inf"), "Tp")
            assert g.Cd_2 is None or g.Cd_2.startswith("0951641902991")
    funnel = {r.stage: r.rows for r in jobs.rule_funnel(spark, small).collect()}
    recs = brute.records(small)
    ops = brute.operations(small)
    assert funnel["records"] == len(recs)
    assert funnel["malformed"] == sum(r["malformed"] for r in recs)
    assert funnel["operations"] == sum(o["op_pos"] is not None for o in ops)
    assert funnel["blocked_removed"] == len(ops) - len(surv)
    assert funnel["renegotiated"] == matched
    assert funnel["runoff"] + funnel["primary"] == sum(o["op_pos"] is not None for o in surv)
