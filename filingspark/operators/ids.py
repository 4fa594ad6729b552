"""Client id corrections, exclusion flags, padded ids and the party id."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark.functions.text import contract_key, pad_keep_right
from filingspark.operators.joins import lookup_join
from filingspark.plans.lineage import cut_lineage


def remap_mappings(id_remap: DataFrame) -> DataFrame:
    """One mapping per source id: its smallest target.

    Source is Cd and target CdTratado (each resolved from its aliases, such
    as an older export's cpf_origem and cpf_destino); rows missing either are
    ignored.
    """
    pairs = id_remap.select(
        F.col("Cd").alias("source"),
        F.col("CdTratado").alias("target"),
    ).where(F.col("source").isNotNull() & F.col("target").isNotNull())
    return pairs.groupBy("source").agg(F.min("target").alias("target"))


def id_remap_join(ops: DataFrame, mappings: DataFrame) -> DataFrame:
    """Attach ``CdTratadoFinal`` (one hop; never multiplies rows)."""
    joined = lookup_join(ops, mappings.withColumnRenamed("source", "Cd"), "Cd")
    return joined.withColumn(
        "CdTratadoFinal",
        F.when(F.col("Cd").isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(F.col("target"), F.col("Cd"))),
    ).drop("target")


def remap_closure(mappings: DataFrame) -> DataFrame:
    """Follow correction chains to their final id, detecting cycles.

    Pointer jumping over the mapping graph (each id has at most one target):
    each round joins the table with itself and doubles the distance covered,
    so a chain of length L resolves in about log2(L) rounds.  An id whose walk
    has not reached a terminal id after 2^k >= number of ids steps is on, or
    leads into, a cycle; its final id is the smallest id on that cycle, found
    by the same doubling with a running minimum.  Lineage is cut every round.
    """
    spark = mappings.sparkSession
    m = mappings.select("source", "target")
    nodes = m.select(F.col("source").alias("x")).union(m.select(F.col("target").alias("x"))).distinct()
    n_nodes = nodes.count()
    rounds = max(1, math.ceil(math.log2(n_nodes + 1)) + 1)
    # state: jump target j = f^(2^k)(x) (terminals point to themselves), distance d
    # (steps until a terminal, or 2^k), mn = smallest id among the 2^k ids from x.
    state = (
        nodes.join(m.withColumnRenamed("source", "x"), "x", "left")
        .select(
            "x",
            F.coalesce(F.col("target"), F.col("x")).alias("j"),
            F.when(F.col("target").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("d"),
            F.col("x").alias("mn"),
            F.col("target").isNull().alias("terminal"),
        )
    )
    state = cut_lineage(state)
    for _ in range(rounds):
        nxt = state.select(
            F.col("x").alias("j"),
            F.col("j").alias("j2"),
            F.col("d").alias("d2"),
            F.col("mn").alias("mn2"),
        )
        state = cut_lineage(
            state.join(nxt, "j", "left").select(
                "x",
                F.col("j2").alias("j"),
                (F.col("d") + F.col("d2")).alias("d"),
                F.least("mn", "mn2").alias("mn"),
                "terminal",
            )
        )
        open_rows = state.join(
            state.select(F.col("x").alias("j"), F.col("terminal").alias("j_terminal")), "j"
        ).where(~F.col("j_terminal") & (F.col("d") < n_nodes))
        if open_rows.limit(1).count() == 0:
            break
    jt = state.select(F.col("x").alias("j"), F.col("terminal").alias("j_terminal"), F.col("mn").alias("cycle_min"))
    res = state.where(~F.col("terminal")).join(jt, "j")
    return res.select(
        F.col("x").alias("source"),
        F.when(F.col("j_terminal"), F.col("j")).otherwise(F.col("cycle_min")).alias("final_id"),
        F.when(F.col("j_terminal"), F.col("d")).cast("int").alias("hops"),
        (~F.col("j_terminal")).alias("cyclic"),
    )


def _rule_keys(rules: DataFrame) -> DataFrame:
    """Distinct (client, contract key) of the exclusion rules; a NULL contract means all of them."""
    return rules.where(F.col("Cd").isNotNull()).select("Cd", contract_key(F.col("Contrt19")).alias("_ck")).distinct()


def client_exclusions(clients: DataFrame, rules: DataFrame) -> DataFrame:
    """``clients`` with ``all_contracts`` = 1 where a rule names the client with no contract."""
    whole = _rule_keys(rules).where(F.col("_ck").isNull()).select("Cd", F.lit(1).alias("all_contracts"))
    return lookup_join(clients, whole, "Cd")


def contract_exclusions(ops: DataFrame, rules: DataFrame) -> DataFrame:
    """``cpf_deletar_contrato`` = 1 where ``all_contracts`` is set or a rule names the
    client with the operation's contract key."""
    single = _rule_keys(rules).where(F.col("_ck").isNotNull()).withColumn("one_contract", F.lit(1))
    flagged = lookup_join(ops.withColumn("_ck", contract_key(F.col("Contrt"))), single, ["Cd", "_ck"])
    flag = F.coalesce("all_contracts", "one_contract", F.lit(0))
    return flagged.withColumn("cpf_deletar_contrato", flag).drop("all_contracts", "one_contract", "_ck")


def exclusion_flags(ops: DataFrame, rules: DataFrame) -> DataFrame:
    """Both kinds of exclusion rule on operations; never filters and never
    multiplies rows (rules are reduced to distinct keys)."""
    return contract_exclusions(client_exclusions(ops, rules), rules)


def padded_ids(records: DataFrame) -> DataFrame:
    """Client id padded to 14 (keeping the right end) and control type to 2."""
    return records.where(~F.col("malformed")).select(
        "file_name",
        "cli_seq",
        pad_keep_right(F.col("Cd"), 14).alias("CPF"),
        F.right(F.concat(F.lit("0"), F.trim(F.col("TpCtrl"))), F.lit(2)).alias("TpCtrlNorm"),
    )


def party_id_columns():
    """``Cd_1`` (corrected id for persons, DetCli otherwise) and ``is_tp_0316``."""
    return [
        F.when(F.trim(F.col("Tp")) == "1", F.col("CdTratadoFinal")).otherwise(F.col("DetCli")).alias("Cd_1"),
        F.coalesce(F.col("Tp_2") == "0316", F.lit(False)).alias("is_tp_0316"),
    ]


# DuckDB statement stating the chain resolution over id_remap.
REMAP_CLOSURE_SQL = """
WITH RECURSIVE m AS (
  SELECT source, min(target) AS target FROM (
    SELECT coalesce(Cd, cpf_origem) AS source, coalesce(CdTratado, cpf_destino) AS target FROM id_remap
  ) WHERE source IS NOT NULL AND target IS NOT NULL GROUP BY source
),
walk(source, cur, hops, path, cyc) AS (
  SELECT source, target, 1, [source], target = source FROM m
  UNION ALL
  SELECT w.source, m.target, w.hops + 1, list_append(w.path, w.cur), list_contains(list_append(w.path, w.cur), m.target)
  FROM walk w JOIN m ON m.source = w.cur
  WHERE NOT w.cyc
)
SELECT source,
       CASE WHEN cyc THEN list_min(list_slice(list_append(path, cur), list_position(list_append(path, cur), cur), len(path) + 1))
            ELSE cur END AS final_id,
       CAST(CASE WHEN cyc THEN NULL ELSE hops END AS INTEGER) AS hops,
       cyc AS cyclic
FROM walk
WHERE cyc OR cur NOT IN (SELECT source FROM m)
"""
