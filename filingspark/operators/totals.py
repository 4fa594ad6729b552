"""Totals over operations: per-portfolio modality totals, exposure per client,
approximate distinct clients and amount quantiles, counts per rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark import layout
from filingspark.operators.joins import broadcast_if_small

DATASETS = {"runoff": "RUNOFF", "primary": "RUNON"}
TOTAL_TYPE = "decimal(28,2)"


def modality_totals(rows: DataFrame) -> DataFrame:
    """Exact sums of the 33 measures per (dt_data, dataset, MODALIDADE).

    ``rows`` has ``dt_data``, ``portfolio``, ``Mod`` and the measures.  One
    partial/final hash aggregate by (date, portfolio, raw modality) does the
    fact-sized work; the all-portfolio ``FIS`` rows are then summed from that
    small result, so FIS equals RUNON plus RUNOFF by construction.
    """
    per_portfolio = rows.groupBy("dt_data", "portfolio", F.col("Mod").alias("MODALIDADE")).agg(
        *[F.sum(m).cast(TOTAL_TYPE).alias(m) for m in layout.MEASURES]
    )
    labelled = per_portfolio.select(
        "dt_data",
        F.coalesce(
            *[F.when(F.col("portfolio") == k, F.lit(v)) for k, v in DATASETS.items()]
        ).alias("dataset"),
        "MODALIDADE",
        *layout.MEASURES,
    )
    fis = per_portfolio.groupBy("dt_data", "MODALIDADE").agg(
        *[F.sum(m).cast(TOTAL_TYPE).alias(m) for m in layout.MEASURES]
    ).select("dt_data", F.lit("FIS").alias("dataset"), "MODALIDADE", *layout.MEASURES)
    return labelled.unionByName(fis).orderBy(
        F.col("dt_data").asc_nulls_first(), F.col("dataset").asc_nulls_first(), F.col("MODALIDADE").asc_nulls_first()
    )


def exposure_by_client(rows: DataFrame) -> DataFrame:
    """Per (dt_data, Cd): exact sum of the 31 buckets, operation count and the
    share of the date's total (date totals are a tiny broadcast side)."""
    exposure = sum((F.col(b) for b in layout.BUCKETS[1:]), F.col(layout.BUCKETS[0]))
    per_client = (
        rows.where(F.col("Cd").isNotNull())
        .groupBy("dt_data", "Cd")
        .agg(
            F.sum(exposure).cast(TOTAL_TYPE).alias("exposure"),
            F.count(F.col("op_pos")).alias("ops"),
        )
    )
    per_date = per_client.groupBy("dt_data").agg(F.sum("exposure").alias("date_total"))
    return per_client.join(broadcast_if_small(per_date), "dt_data").select(
        "dt_data",
        "Cd",
        "exposure",
        F.col("ops").cast("long"),
        F.when(F.col("date_total") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("exposure").cast("double") / F.col("date_total").cast("double"))
        .alias("share"),
    )


def approx_distinct_clients(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct Cd per (dt_data, portfolio)."""
    return rows.groupBy("dt_data", "portfolio").agg(
        F.approx_count_distinct("Cd", rsd).cast("double").alias("clients_approx")
    )


def approx_amount_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of ``amount`` per (dt_data, MODALIDADE).

    ``percentile_approx`` keeps a mergeable sketch per group (rank error
    1/accuracy), so a hot modality aggregates partially like any other.
    """
    agg = rows.groupBy("dt_data", F.col("Mod").alias("MODALIDADE")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "dt_data",
        "MODALIDADE",
        F.col("n").cast("long"),
        F.col("q")[0].alias("q50"),
        F.col("q")[1].alias("q90"),
        F.col("q")[2].alias("q99"),
    )
