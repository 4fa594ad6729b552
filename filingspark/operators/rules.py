"""Row rules of the credit register: conditional rewrites and routing.

Every rule is a set of column expressions evaluated against the *input*
values of the row (one ``select``), so the order of assignments inside a
rule never matters; the order between rules is fixed by the pipeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark import config
from filingspark.functions.text import is_blank
from filingspark.operators.joins import lookup_join


def rewrite(df: DataFrame, when: Column, assignments: dict[str, Column]) -> DataFrame:
    """Where ``when`` holds, set each column to its expression; all read old values."""
    cols = []
    for name in df.columns:
        if name in assignments:
            cols.append(F.when(when, assignments[name]).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def special_feature(caracteristica: Column, tp_2: Column, raw_v330: Column) -> Column:
    """``CaracEspecialFinal``: '19;11' when a write-off bucket is reported (even
    zero); else NULL for code 19 on an exited operation; else as written."""
    return (
        F.when(~is_blank(raw_v330), F.lit(config.SPECIAL_FEATURE_WRITEOFF))
        .when(
            (caracteristica == config.SPECIAL_FEATURE_EXIT_CODE) & F.startswith(tp_2, F.lit(config.EXIT_TYPE_PREFIX)),
            F.lit(None).cast("string"),
        )
        .otherwise(caracteristica)
    )


def writeoff_condition() -> Column:
    """Not renegotiated, exit type 0316 and quantity 2 (both trimmed)."""
    return (
        ~F.coalesce(F.col("VerificaReneg") == "1", F.lit(False))
        & (F.trim(F.col("Tp_2")) == config.WRITEOFF_TYPE)
        & (F.trim(F.col("Qtd")) == config.WRITEOFF_QTD)
    )


def writeoff_rewrite(df: DataFrame) -> DataFrame:
    """Clear Inf Cd, Ident, Valor and Qtd and set exit type 0301 on written-off
    operations that were not renegotiated; Perc stays."""
    null = F.lit(None).cast("string")
    return rewrite(
        df,
        writeoff_condition(),
        {"Cd_2": null, "Ident": null, "Valor": null, "Qtd": null, "Tp_2": F.lit(config.WRITEOFF_NEW_TYPE)},
    )


def rebuilt_ipoc(prefix: str = config.RENEG_ID_PREFIX) -> Column:
    """Prefix + trimmed party (Cd for persons, first 8 of DetCli otherwise) +
    new contract as its last 15 characters after zero padding."""
    party = F.when(F.trim(F.col("Tp")) == "1", F.col("Cd")).otherwise(F.substring(F.col("DetCli"), 1, 8))
    contract = F.right(F.concat(F.lit("0" * 15), F.trim(F.col("NUM_OPER_RENEG_PCELD"))), F.lit(15))
    return F.concat(F.lit(prefix), F.trim(party), contract)


def renegotiated_ipoc(df: DataFrame, prefix: str = config.RENEG_ID_PREFIX) -> DataFrame:
    """Rebuild IPOC of renegotiated operations; others keep theirs."""
    return rewrite(df, F.coalesce(F.col("VerificaReneg") == "1", F.lit(False)), {"IPOC": rebuilt_ipoc(prefix)})


def renegotiated_inf(df: DataFrame, prefix: str = config.RENEG_ID_PREFIX, suppress: bool = False) -> DataFrame:
    """Corrected rule: keep IPOC and move the rebuilt id into the Inf record."""
    cd = F.lit(None).cast("string") if suppress else rebuilt_ipoc(prefix)
    return rewrite(
        df,
        F.coalesce(F.col("VerificaReneg") == "1", F.lit(False)),
        {
            "Cd_2": cd,
            "Ident": F.lit("0299"),
            "Valor": F.col("VAL_RENEG_OPER_CATAO"),
            "Qtd": F.lit(config.WRITEOFF_QTD),
        },
    )


def route_split(df: DataFrame, runoff: DataFrame) -> DataFrame:
    """``FiltroTabela`` 1 (run-off) when the account key is a run-off account
    whose flag reads as the integer 1, else 0; ``portfolio`` names it."""
    flags = runoff.select(
        F.col("account").alias("NUM_CTA_CATAO"),
        (F.col("flag").try_cast("int") == 1).alias("_runoff"),
    )
    routed = lookup_join(df, flags, "NUM_CTA_CATAO")
    filtro = F.when(F.coalesce(F.col("_runoff"), F.lit(False)), F.lit(1)).otherwise(F.lit(0))
    return routed.withColumn("FiltroTabela", filtro).withColumn(
        "portfolio",
        F.when(F.col("FiltroTabela") == 1, F.lit(config.PORTFOLIO_RUNOFF)).otherwise(F.lit(config.PORTFOLIO_PRIMARY)),
    ).drop("_runoff")


def primary_rebrand_columns(cnpj8: str = config.DEFAULT_CNPJ8) -> list[Column]:
    """IPOC with the configured institution prefix (NULL when blank) and the fixed CEP."""
    ipoc = F.col("IPOC")
    return [
        F.when(is_blank(ipoc), F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit(cnpj8), F.expr("substring(IPOC, 9)")))
        .alias("IPOC"),
        F.lit(config.PRIMARY_CEP).alias("CEP"),
    ]
