"""Renegotiation dump: date parsing, the recent-renegotiation filter, the
one-row-per-contract lookup and the dump's health counts."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark import config
from filingspark.functions.text import contract_key, multi_format_date

log = logging.getLogger(__name__)

LOOKUP_COLUMNS = [
    "CliCd",
    "Contrt19",
    "MES_MOVTO_ACORD",
    "NUM_OPER_RENEG_PCELD",
    "VAL_RENEG_OPER_CATAO",
    "VerificaReneg",
    "IND_RENEG",
    "upd_date",
]


def dump_dates(dump: DataFrame) -> DataFrame:
    """Update and processing dates of each dump row, parsed from several formats."""
    upd_raw = F.col("HOR_ATULZ")
    return dump.select(
        "NUM_OPER",
        upd_raw.alias("upd_raw"),
        multi_format_date(upd_raw).alias("upd_date"),
        "DAT_PROCM",
        multi_format_date(F.col("DAT_PROCM")).alias("procm_date"),
    )


def _recent_predicate(as_of: _dt.date):
    upd = multi_format_date(F.col("HOR_ATULZ"))
    return (
        (F.trim(F.col("IND_RENEG")).try_cast("double") > F.lit(float(config.RENEG_MIN_INDICATOR)))
        & (F.trim(F.col("NUM_ORGNZ")).try_cast("double") == F.lit(float(config.RENEG_ORG)))
        & (upd > F.date_sub(F.lit(as_of), config.RENEG_WINDOW_DAYS))
    )


def recent_renegotiations(dump: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Recent renegotiations of the card organisation with the lookup fields.

    Kept: indicator above 1, organisation 212 (read as numbers) and an update
    date later than ``as_of`` minus 65 days.  Duplicates are kept.
    """
    upd = multi_format_date(F.col("HOR_ATULZ"))
    procm = multi_format_date(F.col("DAT_PROCM"))
    amount = F.trim(F.col("VAL_TOT_RENEG")).try_cast("decimal(18,2)")
    return dump.where(_recent_predicate(as_of)).select(
        F.col("IND_DOCTO").alias("CliCd"),
        contract_key(F.col("NUM_OPER")).alias("Contrt19"),
        F.date_format(procm, "MM").alias("MES_MOVTO_ACORD"),
        F.lpad(F.trim(F.col("NUM_CONTR")), 15, "0").alias("NUM_OPER_RENEG_PCELD"),
        F.coalesce(amount, F.lit(0).cast("decimal(18,2)")).cast("string").alias("VAL_RENEG_OPER_CATAO"),
        F.lit("1").alias("VerificaReneg"),
        F.col("IND_RENEG"),
        upd.alias("upd_date"),
    )


def renegotiation_lookup(recent: DataFrame) -> DataFrame:
    """One renegotiation per contract key.

    The kept row has the latest update date, then the greatest new contract,
    then the greatest CliCd, amount, month and indicator (NULL lowest).  It is
    a ``max`` over an ordered struct, so it aggregates partially before the
    shuffle and a contract key with very many rows cannot overload one task.
    """
    order = F.struct(
        "upd_date",
        "NUM_OPER_RENEG_PCELD",
        "CliCd",
        "VAL_RENEG_OPER_CATAO",
        "MES_MOVTO_ACORD",
        "IND_RENEG",
        "VerificaReneg",
    )
    best = recent.where(F.col("Contrt19").isNotNull()).groupBy("Contrt19").agg(F.max(order).alias("b"))
    return best.select(
        "Contrt19",
        F.col("b.CliCd").alias("CliCd"),
        F.col("b.MES_MOVTO_ACORD").alias("MES_MOVTO_ACORD"),
        F.col("b.NUM_OPER_RENEG_PCELD").alias("NUM_OPER_RENEG_PCELD"),
        F.col("b.VAL_RENEG_OPER_CATAO").alias("VAL_RENEG_OPER_CATAO"),
        F.col("b.VerificaReneg").alias("VerificaReneg"),
        F.col("b.IND_RENEG").alias("IND_RENEG"),
        F.col("b.upd_date").alias("upd_date"),
    )


def reneg_dump_health(dump: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Raw, valid and unparsed-date counts of the dump in one aggregate pass."""
    upd = multi_format_date(F.col("HOR_ATULZ"))
    return dump.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.coalesce(_recent_predicate(as_of), F.lit(False))).alias("valid_rows"),
        F.count_if(upd.isNull()).alias("unparsed_dates"),
    ).select(
        F.col("raw_rows").cast("long"),
        F.col("valid_rows").cast("long"),
        F.col("unparsed_dates").cast("long"),
        (F.col("valid_rows") == 0).alias("warn"),
    )


def warn_if_empty(health_row) -> None:
    """Log a warning when no dump row passed the filter (no operation will match)."""
    if health_row is not None and health_row["warn"]:
        log.warning(
            "renegotiation dump: 0 valid rows out of %s (unparsed dates: %s); no operation will be renegotiated",
            health_row["raw_rows"],
            health_row["unparsed_dates"],
        )


# DuckDB statements stating the same results over reneg_dump (as_of 2026-06-15).
def _duck_date(col: str) -> str:
    t = f"trim({col})"
    named = r"^(\d{2})-([A-Za-z]{3})-(\d{2}|\d{4})$"
    months = "['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC']"
    year = f"regexp_extract({t}, '{named}', 3)"
    year4 = f"(CASE WHEN length({year}) = 2 THEN '20' || {year} ELSE {year} END)"
    month = f"list_position({months}, upper(regexp_extract({t}, '{named}', 2)))"
    return f"""(CASE
      WHEN {col} IS NULL THEN NULL
      WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{1,2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?)?$')
        THEN CAST(try_strptime(substring({t}, 1, 10), '%Y-%m-%d') AS DATE)
      WHEN regexp_matches({t}, '^\\d{{2}}/\\d{{2}}/\\d{{4}}$') THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE)
      WHEN regexp_matches({t}, '{named}') AND {month} > 0
        THEN CAST(try_strptime({year4} || '-' || lpad(CAST({month} AS VARCHAR), 2, '0') || '-' || regexp_extract({t}, '{named}', 1), '%Y-%m-%d') AS DATE)
      WHEN regexp_matches(substring({t}, 1, 10), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN CAST(try_strptime(substring({t}, 1, 10), '%Y-%m-%d') AS DATE)
      WHEN regexp_matches(substring({t}, 1, 10), '^\\d{{2}}/\\d{{2}}/\\d{{4}}$') THEN CAST(try_strptime(substring({t}, 1, 10), '%d/%m/%Y') AS DATE)
    END)"""


DUMP_DATES_SQL = f"""
SELECT NUM_OPER, coalesce(HOR_ATULZ, dat_atulz) AS upd_raw, {_duck_date("coalesce(HOR_ATULZ, dat_atulz)")} AS upd_date,
       DAT_PROCM, {_duck_date("DAT_PROCM")} AS procm_date
FROM reneg_dump
"""

_RECENT_WHERE = (
    "TRY_CAST(trim(IND_RENEG) AS DOUBLE) > 1 AND TRY_CAST(trim(NUM_ORGNZ) AS DOUBLE) = 212 "
    f"AND {_duck_date('coalesce(HOR_ATULZ, dat_atulz)')} > DATE '2026-06-15' - INTERVAL 65 DAY"
)

RECENT_RENEGOTIATIONS_SQL = f"""
SELECT IND_DOCTO AS CliCd,
       substring(trim(NUM_OPER), 1, 19) AS Contrt19,
       strftime({_duck_date("DAT_PROCM")}, '%m') AS MES_MOVTO_ACORD,
       lpad(trim(NUM_CONTR), 15, '0') AS NUM_OPER_RENEG_PCELD,
       CAST(coalesce(TRY_CAST(trim(VAL_TOT_RENEG) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS VARCHAR) AS VAL_RENEG_OPER_CATAO,
       '1' AS VerificaReneg,
       IND_RENEG,
       {_duck_date("coalesce(HOR_ATULZ, dat_atulz)")} AS upd_date
FROM reneg_dump
WHERE {_RECENT_WHERE}
"""

RENEGOTIATION_LOOKUP_SQL = f"""
SELECT Contrt19, CliCd, MES_MOVTO_ACORD, NUM_OPER_RENEG_PCELD, VAL_RENEG_OPER_CATAO, VerificaReneg, IND_RENEG, upd_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY Contrt19
    ORDER BY upd_date DESC NULLS LAST, NUM_OPER_RENEG_PCELD DESC NULLS LAST, CliCd DESC NULLS LAST,
             VAL_RENEG_OPER_CATAO DESC NULLS LAST, MES_MOVTO_ACORD DESC NULLS LAST, IND_RENEG DESC NULLS LAST) AS rn
  FROM ({RECENT_RENEGOTIATIONS_SQL}) WHERE Contrt19 IS NOT NULL
) WHERE rn = 1
"""

RENEG_DUMP_HEALTH_SQL = f"""
SELECT count(*) AS raw_rows,
       count(*) FILTER (WHERE coalesce({_RECENT_WHERE}, false)) AS valid_rows,
       count(*) FILTER (WHERE {_duck_date("coalesce(HOR_ATULZ, dat_atulz)")} IS NULL) AS unparsed_dates,
       count(*) FILTER (WHERE coalesce({_RECENT_WHERE}, false)) = 0 AS warn
FROM reneg_dump
"""
