"""Lookups, rules and totals against plain-Python versions of their definitions."""

from __future__ import annotations

from decimal import Decimal

import pytest

from filingspark.plans import jobs
from tests import brute


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_account_records(spark, folder):
    got = {r.line_id: r for r in jobs.account_records(spark, folder).collect()}
    want = brute.account_records(folder)
    assert len(got) == len(want)
    for w in want:
        g = got[w["line_id"]]
        assert (g.org, g.account, g.status, g.status2, g.days_overdue, g.runoff_ind) == (
            w["org"], w["account"], w["status"], w["status2"], w["days_overdue"], w["runoff_ind"]
        )


def test_runoff_and_blocked_accounts(spark, folder):
    got = {r.account: r.flag for r in jobs.runoff_accounts(spark, folder).collect()}
    assert got == brute.runoff_accounts(folder)
    pairs = [(r.account, r.mod) for r in jobs.blocked_accounts(spark, folder).collect()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == brute.blocked_accounts(folder)


def test_renegotiations(spark, folder):
    got = sorted(tuple(str(x) for x in r) for r in jobs.recent_renegotiations(spark, folder).collect())
    want = sorted(
        tuple(str(w[c]) for c in ["CliCd", "Contrt19", "MES_MOVTO_ACORD", "NUM_OPER_RENEG_PCELD", "VAL_RENEG_OPER_CATAO", "VerificaReneg", "IND_RENEG", "upd_date"])
        for w in brute.recent_renegotiations(folder)
    )
    assert got == want
    lookup = {r.Contrt19: r.asDict() for r in jobs.renegotiation_lookup(spark, folder).collect()}
    want_lookup = brute.renegotiation_lookup(folder)
    assert lookup.keys() == want_lookup.keys()
    for k, w in want_lookup.items():
        assert lookup[k]["NUM_OPER_RENEG_PCELD"] == w["NUM_OPER_RENEG_PCELD"]
        assert lookup[k]["CliCd"] == w["CliCd"] and lookup[k]["upd_date"] == w["upd_date"]


def test_dump_dates_and_health(spark, folder):
    got = sorted((r.NUM_OPER or "", r.upd_raw or "", str(r.upd_date), str(r.procm_date)) for r in jobs.dump_dates(spark, folder).collect())
    raw = brute.rows(folder, "reneg_dump")
    want = sorted(
        (
            r["NUM_OPER"] or "",
            (r["HOR_ATULZ"] if r["HOR_ATULZ"] is not None else r["dat_atulz"]) or "",
            str(brute.parse_date(r["HOR_ATULZ"] if r["HOR_ATULZ"] is not None else r["dat_atulz"])),
            str(brute.parse_date(r["DAT_PROCM"])),
        )
        for r in raw
    )
    assert got == want
    h = jobs.reneg_dump_health(spark, folder).first()
    assert h.raw_rows == len(raw)
    assert h.valid_rows == len(brute.recent_renegotiations(folder))
    assert h.warn == (h.valid_rows == 0)


def test_remap_join_and_closure(spark, folder):
    m = brute.remap(folder)
    for r in jobs.id_remap_join(spark, folder).collect():
        assert r.CdTratadoFinal == (None if r.Cd is None else m.get(r.Cd, r.Cd))
    got = {r.source: (r.final_id, r.hops, r.cyclic) for r in jobs.remap_closure(spark, folder).collect()}
    assert got == brute.remap_closure(folder)


def test_blocked_exclusion_and_survivors(spark, folder):
    removed = {(r.file_name, r.cli_seq, r.op_pos) for r in jobs.blocked_exclusion(spark, folder).collect()}
    survivors = {(o["file_name"], o["cli_seq"], o["op_pos"]) for o in brute.surviving(folder)}
    everything = {(o["file_name"], o["cli_seq"], o["op_pos"]) for o in brute.operations(folder)}
    assert removed == everything - survivors
    routed = jobs.route_split(spark, folder).collect()
    assert len(routed) == len(brute.surviving(folder))


def test_modality_totals(spark, folder):
    got = jobs.modality_totals(spark, folder).collect()
    want = brute.modality_totals(folder)
    assert len(got) == len(want)
    keys = [(r.dt_data, r.dataset, r.MODALIDADE) for r in got]
    assert keys == sorted(keys, key=lambda k: tuple((x is not None, x) for x in k))
    for r in got:
        w = want[(r.dt_data, r.dataset, r.MODALIDADE)]
        for m in brute.MEASURES:
            assert getattr(r, m) == w[m], (r.dt_data, r.dataset, r.MODALIDADE, m)
    # FIS equals RUNON plus RUNOFF
    by = {(r.dt_data, r.dataset, r.MODALIDADE): r for r in got}
    for (d, ds, mod), r in by.items():
        if ds == "FIS":
            parts = [by.get((d, x, mod)) for x in ("RUNON", "RUNOFF")]
            assert r.VlrContr == sum((p.VlrContr for p in parts if p is not None), Decimal("0.00"))


def test_rule_columns(spark, small):
    ops = {(o["file_name"], o["cli_seq"], o["op_pos"]): o for o in brute.operations(small)}
    feats = {(r.file_name, r.cli_seq, r.op_pos): r.CaracEspecialFinal for r in jobs.special_feature(spark, small).collect()}
    for k, o in ops.items():
        op = o["_op"]
        raw = brute.raw_measures(op)
        car = None if op is None else op.get("CaracEspecial")
        tp2 = None if op is None else brute.first_non_null(op.findall("Inf"), "Tp")
        if raw["v330"] is not None and raw["v330"].strip(" ") != "":
            want = "19;11"
        elif car == "19" and tp2 is not None and tp2.startswith("03"):
            want = None
        else:
            want = car
        assert feats[k] == want
    measures = {(r.file_name, r.cli_seq, r.op_pos): r for r in jobs.operation_measures(spark, small).collect()}
    for k, o in ops.items():
        raw = brute.raw_measures(o["_op"])
        for m in brute.MEASURES:
            assert getattr(measures[k], m) == brute.lenient(raw[m]), (k, m)


def test_renegotiated_rewrites(spark, small):
    lookup = brute.renegotiation_lookup(small)
    ipoc = {(r.file_name, r.cli_seq, r.op_pos): r.IPOC for r in jobs.renegotiated_ipoc(spark, small).collect()}
    inf = {(r.file_name, r.cli_seq, r.op_pos): r for r in jobs.writeoff_rewrite(spark, small).collect()}
    matched = 0
    for o in brute.surviving(small):
        k = (o["file_name"], o["cli_seq"], o["op_pos"])
        op = o["_op"]
        ck = None if op is None else brute.contract_key(op.get("Contrt"))
        hit = lookup.get(ck) if ck is not None else None
        src_ipoc = None if op is None else op.get("IPOC")
        if hit:
            matched += 1
            party = o["Cd"] if (o["Tp"] or "").strip(" ") == "1" else (None if op.get("DetCli") is None else op.get("DetCli")[:8])
            contract = ("0" * 15 + hit["NUM_OPER_RENEG_PCELD"].strip(" "))[-15:]
            want = None if party is None else "0951641902991" + party.strip(" ") + contract
            assert ipoc[k] == want
        else:
            assert ipoc[k] == src_ipoc
        infs = [] if op is None else op.findall("Inf")
        tp2 = brute.first_non_null(infs, "Tp")
        qtd = brute.first_non_null(infs, "Qtd")
        if not hit and tp2 is not None and tp2.strip(" ") == "0316" and qtd is not None and qtd.strip(" ") == "2":
            assert (inf[k].Tp_2, inf[k].Qtd, inf[k].Cd_2, inf[k].Valor) == ("0301", None, None, None)
        else:
            assert (inf[k].Tp_2, inf[k].Qtd) == (tp2, qtd)
    count = jobs.reneg_match_count(spark, small).first()
    assert count.matched_ops == matched


def test_exclusion_flags(spark, folder):
    rules = brute.rows(folder, "exclusion_rules")
    wild = {r["Cd"] for r in rules if r["Cd"] is not None and r["Contrt19"] is None and r["Contrt"] is None}
    exact = {
        (r["Cd"], brute.contract_key(r["Contrt19"] if r["Contrt19"] is not None else r["Contrt"]))
        for r in rules
        if r["Cd"] is not None and (r["Contrt19"] is not None or r["Contrt"] is not None)
    }
    ops = {(o["file_name"], o["cli_seq"], o["op_pos"]): o for o in brute.operations(folder)}
    got = {(r.file_name, r.cli_seq, r.op_pos): r.cpf_deletar_contrato for r in jobs.exclusion_flags(spark, folder).collect()}
    assert len(got) == len(ops)
    for k, o in ops.items():
        ck = None if o["_op"] is None else brute.contract_key(o["_op"].get("Contrt"))
        want = 1 if (o["Cd"] in wild or (o["Cd"], ck) in exact) else 0
        assert got[k] == want
