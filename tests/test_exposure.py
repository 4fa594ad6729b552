"""Exposure between months and between portfolios, on small made-up rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from filingspark import layout
from filingspark.operators import exposure


def _with_buckets(df, **amounts):
    return df.select("*", *[F.col(amounts[b]).alias(f"raw_{b}") if b in amounts else F.lit(None).cast("string").alias(f"raw_{b}") for b in layout.BUCKETS])


def test_contracts_are_kept_new_exited_or_missing(spark):
    opening = spark.createDataFrame(
        [(" a ", "10.00", False), ("a", "5.50", True), ("b", "7.00", True), ("b", "1.00", False), ("c", "2.00", False), (None, "1.00", False), ("  ", "2.00", False)],
        "Contrt string, amount string, exited boolean",
    ).select("Contrt", F.col("amount").cast("decimal(28,2)").alias("exposure"), "exited")
    closing = _with_buckets(spark.createDataFrame([("a", "1,25", "2"), ("d", "N/D", "3.00")], "Contrt string, x string, y string"), v20="x", v330="y")
    found = {r["contract"]: (r["movement"], r["opening"], r["closing"]) for r in exposure.rollforward(opening, closing).collect()}
    amount = Decimal
    assert found == {
        "a": ("kept", amount("15.50"), amount("3.25")),
        "b": ("exited", amount("8.00"), amount("0.00")),
        "c": ("missing", amount("2.00"), amount("0.00")),
        "d": ("new", amount("0.00"), amount("3.00")),
        None: ("missing", amount("3.00"), amount("0.00")),
    }


def test_clients_low_only_by_the_split(spark):
    rows = [
        ("one side low", "primary", None, "150"), ("one side low", "runoff", None, "200"),
        ("both low", "primary", None, "100"), ("both low", "runoff", None, "60"), ("both low", "runoff", None, "40"),
        ("low together", "primary", None, "100"), ("low together", "runoff", None, "99.99"),
        ("exit", "primary", "0301", "1"), ("exit", "runoff", None, "500"),
        ("one portfolio", "primary", None, "300"), (None, "primary", None, "100"), (None, "runoff", None, "100"),
    ]
    table = spark.createDataFrame([("20260531", *r) for r in rows], "dt_data string, Cd string, portfolio string, Tp_2 string, x string")
    found = exposure.low_by_split(_with_buckets(table, v40="x")).collect()
    assert {(r["Cd"], r["low_in"]) for r in found} == {("one side low", "primary"), ("both low", "both")}
