"""Comparison with earlier deliveries, lists of stages and losses, and quarantined text."""

from __future__ import annotations

from xml.etree import ElementTree
from filingspark.operators.validate import Deliveries
from filingspark.plans import jobs
from filingspark.plans.monthly import MonthlyRun
from filingspark.sources.xml_lines import XmlLinesDocument
from tests import brute


def test_every_stage_and_loss_of_the_wider_layout(spark, small):
    want = {}
    for name, text in brute.documents(small, "wide_filing_lines").items():
        for seq, record in enumerate(brute.record_texts(text), start=1):
            try:
                operations = ElementTree.fromstring(record).findall("Op")
            except ElementTree.ParseError:
                continue
            for pos, op in enumerate(operations):
                stages = [(s.get("Motivo"), s.get("DtAlocacao")) for s in op.findall("ContInstFinRes4966/Estagio")]
                want[name, seq, pos] = stages, [dict(loss.attrib) for loss in op.findall("ContInstFinRes4966/Perda")]
    rows = jobs.repeated_children(spark, small).where("file_name like 'wide%'").collect()
    got = {(r.file_name, r.cli_seq, r.op_pos): ([tuple(s) for s in r.stages], r.losses) for r in rows}
    assert got == want
    assert max(len(stages) for stages, _ in want.values()) > 1 and max(len(losses) for _, losses in want.values()) > 1


def test_run_meets_interim_deliveries_of_its_month(spark, small):
    texts = brute.documents(small, "interim_delivery_lines") | brute.documents(small, "delivery_lines")
    delivered = sum(len(brute.record_texts(text)) for name, text in texts.items() if "20260531" in name)
    row = jobs.reconcile_runs(spark, small).where("check = 'blocks' and dt_data = '20260531'").first()
    assert int(row.right) == delivered and int(row.left) > 0


def test_quarantined_pieces_give_the_record_text(spark, small, tmp_path):
    pieces = MonthlyRun(spark, small, str(tmp_path)).quarantine().orderBy("file_name", "cli_seq", "unit_seq").collect()
    got: dict = {}
    for r in pieces:
        got[r.file_name, r.cli_seq] = got.get((r.file_name, r.cli_seq), "") + r.text
    assert got and got == {(r["file_name"], r["cli_seq"]): r["_raw"] for r in brute.records(small) if r["malformed"]}


def test_headers_alone_equal_those_of_the_unit_table(spark, small):
    lines = spark.read.parquet(f"{small}/filing_lines.parquet")
    alone, whole = XmlLinesDocument(lines), XmlLinesDocument(lines)
    assert whole.units.count() > 0
    assert sorted(alone.headers.collect()) == sorted(whole.headers.collect())
