"""Redelivery of an earlier month after late records arrived for it.

The new filings hold the operations delivered before, without those that a late filing
sends again, and all late ones.  A contract decides what is sent again, whatever the
portfolio, so an operation that has moved is not doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark import layout
from filingspark.operators import exposure, filing, render
from filingspark.operators.joins import join_unique, lookup_join
from filingspark.plans.lineage import new_work_dir
from filingspark.plans.monthly import MonthlyRun, document_rows
from filingspark.plans.release import deliver, numbered_lines
from filingspark.sources.xml_lines import XmlLinesDocument

_OPERATION = [*render.BLOCK_KEYS[1:], "op_pos", "text", "contract", "exposure"]


def _contract() -> Column:
    return F.nullif(F.trim("Contrt"), F.lit("")).alias("contract")


def _portfolio() -> Column:
    return F.when(F.startswith("file_name", F.lit("runoff")), F.lit("runoff")).otherwise(F.lit("primary")).alias("portfolio")


def delivered_operations(doc: XmlLinesDocument) -> DataFrame:
    """Operations of delivered documents with their client, contract, exposure and text.

    Documents that were cut off count too; an operation that is itself incomplete doesn't.
    """
    tag = doc.units.where("kind = 'R'").select("file_name", "cli_seq", "rec.attrs")
    ops = join_unique(doc.child_units.where("ok"), tag, ["file_name", "cli_seq"], "left")
    raw = ops.select(
        _portfolio(),
        *[F.col(f"attrs._{a}").alias(a) for a in layout.CLIENT_ATTRS],
        F.right(F.concat(F.lit("0"), F.trim("attrs._TpCtrl")), F.lit(2)).alias("TpCtrlNorm"),
        F.col("op_seq").cast("int").alias("op_pos"),
        F.concat(F.lit(" "), F.rtrim(F.regexp_replace("text", rf"\s*(</{doc.record_tag}>[\s\S]*)?$", ""))).alias("text"),
        F.col("op._Contrt").alias("Contrt"),
        *filing.raw_measure_columns(),
    )
    return raw.select("*", _contract(), exposure.exposure(prefix="").alias("exposure")).select(*_OPERATION)


def redeliver(late: MonthlyRun, delivered: DataFrame, date: str) -> DataFrame:
    """Writes one complete filing per portfolio for ``date`` under ``final/redelivered``.

    ``late`` runs the late filings alone; ``delivered`` are the lines of the documents
    delivered before.  Returns, per portfolio and contract, the ``operations`` of the new
    filings, their ``exposure`` and whether any of them is ``late``.
    """
    spark, before = late.spark, XmlLinesDocument(delivered)
    normalized = late.normalized().where("op_pos is not null")
    new = render.with_operation_xml(late.ready(normalized), "text").select("*", _contract(), exposure.exposure().alias("exposure"))
    # A contract counts as sent again even if the run removes its operation.
    again = late.register.doc.operations.select(F.col("op._Contrt").alias("Contrt")).select(_contract()).where("contract is not null").distinct()
    kept = lookup_join(delivered_operations(before), again, "contract", "left_anti")
    merged = kept.withColumn("late", F.lit(False)).unionByName(new.select(*_OPERATION, F.lit(True).alias("late")))
    merged = merged.select(F.lit(date).alias("dt_data"), "*")
    path = new_work_dir(spark, "redelivered_operations")
    merged.write.parquet(path)
    merged = spark.read.schema(merged.schema).parquet(path)

    # Headers as delivered before; those of the late filings for a portfolio that had none.
    attributes = F.struct(*[a for a in layout.ROOT_ATTRS if a != "TotalCli"]).alias("header")
    known = before.headers.select(_portfolio(), F.col("file_name").alias("place"), attributes)
    known = known.unionByName(late.headers(normalized).select("portfolio", F.lit("~").alias("place"), attributes))
    clients = merged.select(*render.BLOCK_KEYS).distinct().groupBy("portfolio").agg(F.count("*").alias("clients"))
    headers = known.groupBy("portfolio").agg(F.min_by("header", "place").alias("header")).join(clients, "portfolio", "left")
    total = F.coalesce("clients", F.lit(0)).cast("string").alias("TotalCli")
    headers = headers.select(F.lit(date).alias("dt_data"), "portfolio", "header.*", total)
    deliver(late, numbered_lines(document_rows(render.client_fragments(merged), headers)), late.out.path("final/redelivered"))
    return merged.groupBy("portfolio", "contract").agg(
        F.count("*").alias("operations"), F.sum("exposure").cast(exposure.TOTAL).alias("exposure"), F.max("late").alias("late")
    )
