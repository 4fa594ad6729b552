"""Lookup joins: hot keys split off, same result as a plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from filingspark.operators.joins import join_unique


def test_hot_keys_are_split_and_results_unchanged(spark):
    # made-up facts: key 'hot' holds most rows, one NULL key, one key with no lookup row
    facts = spark.createDataFrame(
        [("hot", i) for i in range(500)] + [("a", 1), ("b", 2), (None, 3), ("zz", 4)], "k string, v int"
    )
    lookup = spark.createDataFrame([("hot", "H"), ("a", "A"), ("b", "B")], "k string, name string")
    spark.conf.set("filingspark.broadcastLimitBytes", "0")
    spark.conf.set("filingspark.hotKeyRows", "100")
    try:
        got = sorted((str(r.k), r.v, str(r.name)) for r in join_unique(facts, lookup, "k", "left").collect())
        plan = join_unique(facts, lookup, "k", "left")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("filingspark.broadcastLimitBytes")
        spark.conf.unset("filingspark.hotKeyRows")
    want = sorted((str(r.k), r.v, str(r.name)) for r in facts.join(lookup, "k", "left").collect())
    assert got == want
    assert "Broadcast" in plan


def test_compressed_lookup_is_not_broadcast_by_its_file_size(spark, tmp_path):
    path = str(tmp_path / "lookup")
    spark.range(40_000).select(F.col("id").alias("k"), F.lit("same").alias("name")).coalesce(1).write.parquet(path)
    lookup, facts = spark.read.parquet(path), spark.range(10).select(F.col("id").alias("k"))
    spark.conf.set("filingspark.broadcastLimitBytes", str(1 << 20))
    try:
        joined = join_unique(facts, lookup, "k", "left")
        assert "LeftAnti" in joined._jdf.queryExecution().optimizedPlan().toString()
        assert joined.where("name = 'same'").count() == 10
    finally:
        spark.conf.unset("filingspark.broadcastLimitBytes")
