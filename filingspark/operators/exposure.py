"""Exposure compared between months and between portfolios.

Exposure is the exact sum of the 31 maturity buckets.  Both jobs are one
aggregate over the operations, so a client or a missing contract number that
holds a large share of all rows is summed per task before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark import config, layout
from filingspark.functions.text import lenient_decimal
from filingspark.operators import filing

TOTAL = "decimal(28,2)"


def exposure(prefix: str = "raw_") -> Column:
    """Exact sum of the buckets, each read from its raw text (unreadable ones count as zero)."""
    texts = F.array(*[F.col(f"{prefix}{bucket}") for bucket in layout.BUCKETS])
    return F.aggregate(texts, F.lit(0).cast(TOTAL), lambda total, text: (total + lenient_decimal(text)).cast(TOTAL))


def delivered_exposure(operations: DataFrame) -> DataFrame:
    """Contract, exposure and whether an exit was reported (``exited``) for each
    delivered operation, from its parsed element ``op``."""
    raw = operations.select(
        F.col("op._Contrt").alias("Contrt"),
        F.exists("op.Inf", lambda inf: F.startswith(inf["_Tp"], F.lit(config.EXIT_TYPE_PREFIX))).alias("exited"),
        *filing.raw_measure_columns(),
    )
    return raw.select("Contrt", exposure(prefix="").alias("exposure"), F.coalesce("exited", F.lit(False)).alias("exited"))


def rollforward(opening: DataFrame, closing: DataFrame) -> DataFrame:
    """What became of each contract between two months.

    ``opening`` has Contrt, exposure and exited, ``closing`` Contrt and the raw buckets.
    A contract in both is ``kept``, one in the later month alone ``new``, and one in the
    earlier month alone ``exited`` if any of its operations reported an exit, else
    ``missing``.  Operations without a contract number form one row.
    """
    zero = F.lit(0).cast(TOTAL)
    before = opening.select("Contrt", F.col("exposure").alias("opening"), zero.alias("closing"), F.lit(True).alias("was"), F.lit(False).alias("is"), "exited")
    after = closing.select("Contrt", zero.alias("opening"), exposure().alias("closing"), F.lit(False).alias("was"), F.lit(True).alias("is"), F.lit(False).alias("exited"))
    contract = F.nullif(F.trim("Contrt"), F.lit("")).alias("contract")
    totals = before.unionByName(after).groupBy(contract).agg(
        F.sum("opening").cast(TOTAL).alias("opening"),
        F.sum("closing").cast(TOTAL).alias("closing"),
        *[F.max(flag).alias(flag) for flag in ("was", "is", "exited")],
    )
    movement = F.when(F.col("was") & F.col("is"), "kept").when(F.col("is"), "new").when(F.col("exited"), "exited").otherwise("missing")
    return totals.select("contract", movement.alias("movement"), "opening", "closing")


def low_by_split(operations: DataFrame, threshold: str = config.MIN_EXPOSURE) -> DataFrame:
    """Clients with ``threshold`` or more in total who fall under it in a portfolio only
    because their operations lie in both.

    ``operations`` has dt_data, Cd, portfolio, Tp_2 and the raw buckets.  A portfolio where
    the client reports an exit is not counted as low.
    """
    least = F.lit(threshold).cast(TOTAL)
    rows = operations.where(F.col("Cd").isNotNull()).select(
        "dt_data", "Cd", "portfolio", exposure().alias("exposure"), F.coalesce(F.startswith("Tp_2", F.lit(config.EXIT_TYPE_PREFIX)), F.lit(False)).alias("exited")
    )
    portfolios = (config.PORTFOLIO_PRIMARY, config.PORTFOLIO_RUNOFF)
    per_client = rows.groupBy("dt_data", "Cd").agg(
        *[F.sum(F.when(F.col("portfolio") == p, F.col("exposure"))).cast(TOTAL).alias(f"{p}_total") for p in portfolios],
        *[F.max(F.when(F.col("portfolio") == p, F.col("exited"))).alias(f"{p}_exited") for p in portfolios],
    )
    primary, runoff = [(F.col(f"{p}_total") < least) & ~F.col(f"{p}_exited") for p in portfolios]
    low_in = F.when(primary & runoff, "both").when(primary, config.PORTFOLIO_PRIMARY).when(runoff, config.PORTFOLIO_RUNOFF)
    # A total is NULL, and the sum with it, where the client has no operation.
    enough = F.col("primary_total") + F.col("runoff_total") >= least
    return per_client.where(enough).select("dt_data", "Cd", "primary_total", "runoff_total", low_in.alias("low_in")).where("low_in is not null")
