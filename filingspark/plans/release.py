"""Release of a month's filings: each is checked before it leaves.

The rendered documents are written once as numbered lines.  The delivery checks
read them as they would read delivered files; documents without a failed rule go
to the released folder, the others to the held one, and the findings with
examples and sample accounts are kept beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingspark.operators import validate
from filingspark.operators.joins import broadcast_if_small
from filingspark.plans.lineage import new_work_dir
from filingspark.plans.monthly import DOCUMENT_ORDER, MonthlyRun
from filingspark.sinks import writers

DOCUMENT = ["dt_data", "portfolio"]


def numbered_lines(rows: DataFrame) -> DataFrame:
    """Document rows as a lines table, with the lines of each document numbered from 1.

    The sorted lines are written once.  A document's lines lie in a run of consecutive
    tasks, so their numbers follow from its line count in each task.
    """
    spark = rows.sparkSession
    order = [F.col(c).asc_nulls_first() for c in [*DOCUMENT, *DOCUMENT_ORDER]]
    lines = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(*DOCUMENT, F.explode(F.split("text", "\n", -1)).alias("line"))
    path = new_work_dir(spark, "document_lines")
    placed = lines.withColumn("place", F.monotonically_increasing_id())
    placed.write.parquet(path)
    # The upper bits of a place are the number of the task that wrote the line.
    placed = spark.read.schema(placed.schema).parquet(path).withColumn("task", F.shiftright("place", 33))
    runs = placed.groupBy(*DOCUMENT, "task").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = F.sum("lines").over(Window.partitionBy(*DOCUMENT).orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(*DOCUMENT, "task", (F.coalesce(earlier, F.lit(0)) + 1 - F.col("first")).alias("shift"))
    name = F.concat_ws("_", "portfolio", "dt_data").alias("file_name")
    # One row per document and task: small, though its size is estimated from all lines.
    return placed.join(F.broadcast(runs), [*DOCUMENT, "task"]).select(*DOCUMENT, name, (F.col("place") + F.col("shift")).alias("line_no"), "line")


def deliver(run: MonthlyRun, lines: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes documents given as numbered lines below ``folder`` (by default the run's documents); returns the lines."""
    documents = lines.select(*DOCUMENT, "line_no", "line")
    dates = [r["dt_data"] for r in documents.select("dt_data").distinct().collect()]  # a handful
    writers.replace_documents(documents, folder or run.out.documents, dates, ["portfolio"], ["line_no"], text="line")
    return documents


def release(run: MonthlyRun) -> DataFrame:
    """Writes, checks and releases the documents of ``run``.

    Returns one row per document and rule: the number of ``violations``, the ``status`` and
    whether the document was ``released``, that is, none of its rules failed.
    """
    lines = numbered_lines(run.document_rows(run.normalized()))
    report = validate.validation_report(validate.Deliveries(lines), run.register.account_records)
    failed = F.max(F.col("status") == "FAIL").over(Window.partitionBy("file_name"))
    documents = lines.select("file_name", *DOCUMENT).distinct()
    findings = report.withColumn("released", ~failed).join(broadcast_if_small(documents), "file_name")
    path = run.out.path("final/findings")
    writers.replace_dates(findings, path, run.dates)
    findings = run.spark.read.schema(findings.schema).parquet(path).where(F.col("dt_data").isin(run.dates))
    verdicts = findings.select(*DOCUMENT, "released").distinct()
    judged = lines.join(broadcast_if_small(verdicts), DOCUMENT)
    for released, folder in ((True, "final/released"), (False, "final/held")):
        documents = judged.where(F.col("released") == released).select(*DOCUMENT, "line_no", "line")
        writers.replace_documents(documents, run.out.path(folder), run.dates, ["portfolio"], ["line_no"], text="line")
    return findings.select(*DOCUMENT, "rule", "violations", "status", "released")
