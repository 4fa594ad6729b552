"""Changes between deliveries, on made-up operations and against a plain walk of whole documents."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import duckdb
from filingspark.plans import jobs
from filingspark.plans.lineage import new_work_dir
from filingspark.plans.monthly import MonthlyRun

OPERATION = '<Op IPOC="{}A1" Contrt=" {} " Mod="0204" CEP="{}"><Venc v110="{}"/><Inf Tp="0101"/></Op>'


def _fields(root: ET.Element, portfolio: str, into: dict) -> None:
    for op in root.iter("Op"):
        contract = (op.get("Contrt") or "").strip(" ")
        if contract:
            fields = into.setdefault(contract, {})
            fields.setdefault("portfolio", set()).add(portfolio)
            for element in op.iter():
                for name, value in element.attrib.items():
                    field = f"{element.tag}.{name}"
                    if value.strip(" ") and field != "Op.CEP":
                        fields.setdefault(field, set()).add(value[8:] if field == "Op.IPOC" else value)


def test_changes_of_a_month(spark, small):
    before: dict = {}
    after: dict = {}
    lines = duckdb.sql(f"SELECT file_name, string_agg(line, '\n' ORDER BY line_no) FROM '{small}/interim_delivery_lines.parquet' GROUP BY 1").fetchall()
    for name, text in lines:
        text = text if "</Doc3040>" in text else text + "</Doc3040>"
        _fields(ET.fromstring(text.encode()), "runoff" if name.startswith("runoff") else "primary", before)
    run = MonthlyRun(spark, small, new_work_dir(spark, "changes"))
    rows = run.document_rows(run.normalized()).where("dt_data = '20260531' and part = 1").select("portfolio", "text").collect()
    for portfolio, text in rows:
        _fields(ET.fromstring(f"<U>{text}</U>"), portfolio, after)
    want = {(c, None, "added" if c in after else "removed", (), ()) for c in before.keys() ^ after.keys()}
    for contract in before.keys() & after.keys():
        old, new = before[contract], after[contract]
        want |= {(contract, f, "changed", tuple(sorted(old.get(f, ()))), tuple(sorted(new.get(f, ())))) for f in old.keys() | new.keys() if old.get(f) != new.get(f)}
    found = jobs.delivery_changes(spark, small).collect()
    assert len(found) == len(want) and {(r[0], r[1], r[2], tuple(r[3] or ()), tuple(r[4] or ())) for r in found} == want
