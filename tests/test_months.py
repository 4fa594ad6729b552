"""Several months under one output folder, and records with comments."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from filingspark.config import RunConfig
from filingspark.plans.monthly import MonthlyRun
from filingspark.sinks import writers
from filingspark.sources.xml_lines import XmlLinesDocument


def _contents(root: str, date: str) -> dict[str, bytes]:
    found = {}
    for path in glob.glob(os.path.join(root, "**", f"dt_data={date}", "**", "part-*"), recursive=True):
        with open(path, "rb") as f:
            found[path] = f.read()
    return found


def test_next_month_leaves_earlier_deliveries_alone(spark, small, tmp_path):
    root, june = str(tmp_path / "out"), str(tmp_path / "june")
    for path in glob.glob(os.path.join(small, "*.parquet")):
        table = spark.read.parquet(path)
        if os.path.basename(path) == "filing_lines.parquet":  # the same filings a month later, without run-off accounts
            later = lambda c: F.replace(F.replace(F.replace(c, F.lit("20260531"), F.lit("20260630")), F.lit("2026-05"), F.lit("2026-06")), F.lit("2026-04"), F.lit("2026-06"))
            table = table.withColumns({"file_name": later(F.col("file_name")), "line": later(F.col("line"))})
        if os.path.basename(path) in ("filing_lines.parquet", "account_lines.parquet", "reneg_dump.parquet", "id_remap.parquet", "exclusion_rules.parquet", "runoff_list.parquet", "blocked_list.parquet"):
            table.write.parquet(os.path.join(june, os.path.basename(path)))
    first = MonthlyRun(spark, small, root)
    first.run_all()
    before = {date: _contents(root, date) for date in first.dates}
    assert all(before.values())
    second = MonthlyRun(spark, june, root)
    second.run_all()
    assert not set(second.dates) & set(first.dates)
    assert {date: _contents(root, date) for date in first.dates} == before
    assert {r[0] for r in second.normalized().select("dt_data").distinct().collect()} <= set(second.dates)
    for date in first.dates:  # one audit file per date
        assert len(glob.glob(os.path.join(first.out.audit, f"dt_data={date}", "part-*"))) == 1


def test_rerun_without_run_off_rows_leaves_no_old_totals(spark, small, tmp_path):
    run = MonthlyRun(spark, small, str(tmp_path / "out"))
    normalized = run.normalized()
    run.totals(normalized)
    run.totals(normalized.where("portfolio = 'primary'"))
    sums = spark.read.option("header", True).parquet(run.out.totals).groupBy("dt_data", "dataset").agg(F.sum("VlrContr").alias("s")).collect()
    assert {r["dataset"] for r in sums} == {"FIS", "RUNON"}


def test_a_stopped_write_leaves_the_old_dates(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, "20260430", "a"), (2, "20260531", "a"), (3, "20260531", "b")], "n int, dt_data string, part string")
    writers.replace_dates(rows, path, ["20260430", "20260531"], ["part"])
    content = lambda: sorted(map(tuple, spark.read.schema(rows.schema).parquet(path).select("n", "dt_data", "part").collect()))
    before = content()
    broken = rows.withColumn("n", F.when(F.col("n") == 3, F.raise_error(F.lit("stopped")).cast("int")).otherwise(F.col("n") + 10))
    with pytest.raises(Exception, match="stopped"):
        writers.replace_dates(broken, path, ["20260531"], ["part"])
    assert content() == before
    writers.replace_dates(rows.where("n = 2").withColumn("n", F.lit(5)), path, ["20260531"], ["part"])
    assert content() == [(1, "20260430", "a"), (5, "20260531", "a")]
    writers.replace_dates(rows.limit(0), path, ["20260531"], ["part"])
    assert content() == [(1, "20260430", "a")]


def test_resume_reads_its_own_facts_only(spark, small, tmp_path):
    root = str(tmp_path / "out")
    late = RunConfig(as_of=dt.date(2027, 6, 15))  # no renegotiation is recent then
    matched = lambda run: run.normalized().where("VerificaReneg = '1'").count()
    first = matched(MonthlyRun(spark, small, root))
    assert first and matched(MonthlyRun(spark, small, root, late)) == 0
    again = MonthlyRun(spark, small, root, resume=True)
    assert not again._finished("normalized") and matched(again) == first
    assert MonthlyRun(spark, small, root, resume=True)._finished("normalized")
    assert not MonthlyRun(spark, small, root, late, resume=True)._finished("normalized")


@pytest.mark.parametrize("block", [1, 2, 100])
def test_comments_do_not_break_records(spark, block):
    # Made-up filing: a comment behind a record, and one that looks like an operation.
    text = ["<Doc3040>", '<Cli Cd="1"><Op IPOC="a"/><!-- <Op IPOC="old"/> --></Cli><!-- end -->', '<Cli Cd="2">', '<!-- <Cli Cd="x"> -->', '<Op IPOC="b"></Op>', "</Cli> <!-- b -->", "</Doc3040>"]
    lines = spark.createDataFrame([("f.xml", n, line) for n, line in enumerate(text, 1)], "file_name string, line_no long, line string")
    records = XmlLinesDocument(lines, lines_per_block=block).records.orderBy("cli_seq").collect()
    assert [(r["Cd"], r["op_count"], r["malformed"]) for r in records] == [("1", 1, False), ("2", 1, False)]


def test_finished_stages_are_read_without_the_filings(spark, small, tmp_path):
    first = MonthlyRun(spark, small, str(tmp_path / "out"))
    rows, bad = first.normalized(), first.quarantine()
    again = MonthlyRun(spark, small, str(tmp_path / "out"), resume=True)
    assert (again.normalized().schema, again.quarantine().schema) == (rows.schema, bad.schema)
    assert again.normalized().count() == rows.count()
    assert "units" not in vars(again.register.doc)
