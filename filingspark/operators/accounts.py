"""Account file and account lookups: parsing, run-off list, blocked pairs, profile.

The fixed-width account file arrives as text lines; fields are sliced with
``substring`` (1-based positions of :data:`filingspark.config.ACCOUNT_LAYOUT`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingspark import config
from filingspark.functions.text import account_key, first_int


def _field(name: str) -> Column:
    start, length = config.ACCOUNT_LAYOUT[name]
    return F.substring(F.col("line"), start, length)


def _skipped(line: Column | None = None) -> Column:
    line = F.col("line") if line is None else line
    return (F.length(line) < config.ACCOUNT_MIN_LENGTH) | _field("org").isin(config.ACCOUNT_CONTROL_ORGS)


def account_records(account_lines: DataFrame) -> DataFrame:
    """Parse account lines, dropping short, header/trailer and blank-account lines."""
    parsed = account_lines.select(
        "line_id",
        "file_name",
        "line_no",
        _field("org").alias("org"),
        _field("account").alias("raw_account"),
        account_key(_field("account")).alias("account"),
        F.upper(F.trim(_field("status"))).alias("status"),
        F.upper(F.trim(_field("status2"))).alias("status2"),
        first_int(_field("days_overdue")).alias("days_overdue"),
        F.upper(F.trim(_field("runoff_ind"))).alias("runoff_ind"),
        _skipped().alias("skipped"),
    )
    return parsed.where(~F.col("skipped") & (F.col("account") != "")).drop("skipped")


def is_blocked_record() -> Column:
    """Account-record predicate: a blocking status or too many days overdue."""
    return (
        F.col("status").isin(config.BLOCKED_STATUSES)
        | F.col("status2").isin(config.BLOCKED_STATUSES)
        | (F.col("days_overdue") > config.MAX_DAYS_OVERDUE)
    )


def runoff_accounts(records: DataFrame, runoff_list: DataFrame) -> DataFrame:
    """One row per run-off account with its flag.

    Account-file accounts flagged ``S`` get flag ``1``; list accounts (CONTA,
    resolved from its aliases) are trimmed and zero-padded to 19 (so
    short keys of the two sources stay distinct) with FLAG defaulting to ``1``.
    Per account the flag is ``1`` if any source says so, else the smallest.
    """
    from_file = records.where(F.col("runoff_ind") == "S").select("account", F.lit("1").alias("flag"))
    from_list = runoff_list.select(
        F.lpad(F.trim(F.col("CONTA")), 19, "0").alias("account"),
        F.coalesce(F.col("FLAG"), F.lit("1")).alias("flag"),
    )
    both = from_file.unionByName(from_list).where(F.col("account").isNotNull() & (F.col("account") != ""))
    return both.groupBy("account").agg(
        F.coalesce(F.max(F.when(F.col("flag") == "1", F.lit("1"))), F.min("flag")).alias("flag")
    )


def file_blocked_pairs(records: DataFrame) -> DataFrame:
    """(account, card modality) for account records with a blocking status or too many days overdue."""
    return records.where(is_blocked_record()).select("account", F.lit(config.CARD_MODALITY).alias("mod"))


def listed_blocked_pairs(blocked_list: DataFrame) -> DataFrame:
    """(account, mod) pairs of the blocked list file; modality defaults to card credit."""
    return blocked_list.select(
        account_key(F.col("NUM_CTA_CATAO")).alias("account"),
        F.trim(F.coalesce(F.col("MOD"), F.lit(config.CARD_MODALITY))).alias("mod"),
    ).where(F.col("account").isNotNull() & (F.col("account") != ""))


def blocked_accounts(records: DataFrame, blocked_list: DataFrame) -> DataFrame:
    """Distinct blocked (account, mod) pairs from the account file and the list file."""
    return file_blocked_pairs(records).unionByName(listed_blocked_pairs(blocked_list)).distinct()


def account_profile(account_lines: DataFrame, sample_size: int = 3) -> DataFrame:
    """Per account file: lines read and skipped, distinct run-off and blocked
    accounts, and the raw account field of its first kept lines."""
    lines = account_lines.select("file_name", "line_no", "line")
    counts = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(_skipped()).alias("lines_skipped"),
    )
    recs = account_records(account_lines)
    distincts = recs.groupBy("file_name").agg(
        F.count_distinct(F.when(F.col("runoff_ind") == "S", F.col("account"))).alias("runoff_accounts"),
        F.count_distinct(F.when(is_blocked_record(), F.col("account"))).alias("blocked_accounts"),
    )
    first = Window.partitionBy("file_name").orderBy("line_no", "line_id")
    # Top-k per file: keep k rows per task before the shuffle, then rank.
    samples = (
        recs.select("file_name", "line_no", "line_id", "raw_account")
        .withColumn("rk", F.row_number().over(first))
        .where(F.col("rk") <= sample_size)
        .groupBy("file_name")
        .agg(F.array_sort(F.collect_list(F.struct("rk", "raw_account"))).alias("s"))
        .select("file_name", F.transform("s", lambda x: x["raw_account"]).alias("samples"))
    )
    return (
        counts.join(distincts, "file_name", "left")
        .join(samples, "file_name", "left")
        .select(
            "file_name",
            "lines_read",
            "lines_skipped",
            F.coalesce("runoff_accounts", F.lit(0)).cast("long").alias("runoff_accounts"),
            F.coalesce("blocked_accounts", F.lit(0)).cast("long").alias("blocked_accounts"),
            F.coalesce("samples", F.array().cast("array<string>")).alias("samples"),
        )
    )


# DuckDB statements stating the same results over the input tables (used as
# a cross-check of the jobs above).
ACCOUNT_RECORDS_SQL = r"""
SELECT line_id, org, account, status, status2, days_overdue, runoff_ind
FROM (
  SELECT line_id, line,
         substring(line, 1, 3) AS org,
         substring(regexp_replace(trim(substring(line, 7, 19)), '[\x00\t\n\r]', '', 'g'), 1, 19) AS account,
         upper(trim(substring(line, 83, 1))) AS status,
         upper(trim(substring(line, 84, 1))) AS status2,
         coalesce(TRY_CAST(nullif(regexp_extract(trim(substring(line, 171, 5)), '-?[0-9]+', 0), '') AS INTEGER), 0) AS days_overdue,
         upper(trim(substring(line, 592, 1))) AS runoff_ind
  FROM account_lines
)
WHERE length(line) >= 175 AND org NOT IN ('000', '999') AND account <> ''
"""

_BLOCKED_RECORD_SQL = (
    "(status IN ('B','H','I','J','L','M','Q','S','U','Y','X') "
    "OR status2 IN ('B','H','I','J','L','M','Q','S','U','Y','X') OR days_overdue > 5)"
)

RUNOFF_ACCOUNTS_SQL = f"""
WITH rec AS ({ACCOUNT_RECORDS_SQL}),
src AS (
  SELECT account, '1' AS flag FROM rec WHERE runoff_ind = 'S'
  UNION ALL
  SELECT lpad(trim(coalesce(CONTA, NUM_CTA_CATAO)), 19, '0') AS account, coalesce(FLAG, '1') AS flag FROM runoff_list
)
SELECT account, coalesce(max(CASE WHEN flag = '1' THEN '1' END), min(flag)) AS flag
FROM src WHERE account IS NOT NULL AND account <> ''
GROUP BY account
"""

BLOCKED_ACCOUNTS_SQL = f"""
WITH rec AS ({ACCOUNT_RECORDS_SQL})
SELECT DISTINCT account, mod FROM (
  SELECT account, '1904' AS mod FROM rec WHERE {_BLOCKED_RECORD_SQL}
  UNION ALL
  SELECT substring(regexp_replace(trim(NUM_CTA_CATAO), '[\\x00\\t\\n\\r]', '', 'g'), 1, 19) AS account,
         trim(coalesce(MOD, MOD_INT, '1904')) AS mod
  FROM blocked_list
) WHERE account IS NOT NULL AND account <> ''
"""

ACCOUNT_PROFILE_SQL = f"""
WITH lines AS (SELECT file_name, count(*) AS lines_read,
                      count(*) FILTER (WHERE length(line) < 175 OR substring(line, 1, 3) IN ('000', '999')) AS lines_skipped
               FROM account_lines GROUP BY file_name),
rec AS (
  SELECT a.file_name, a.line_no, a.line_id, substring(a.line, 7, 19) AS raw_account, r.*
  FROM account_lines a JOIN ({ACCOUNT_RECORDS_SQL}) r USING (line_id)
),
per AS (
  SELECT file_name,
         count(DISTINCT CASE WHEN runoff_ind = 'S' THEN account END) AS runoff_accounts,
         count(DISTINCT CASE WHEN {_BLOCKED_RECORD_SQL} THEN account END) AS blocked_accounts,
         list_slice(list(raw_account ORDER BY line_no, line_id), 1, 3) AS samples
  FROM rec GROUP BY file_name
)
SELECT l.file_name, l.lines_read, l.lines_skipped,
       coalesce(p.runoff_accounts, 0) AS runoff_accounts, coalesce(p.blocked_accounts, 0) AS blocked_accounts,
       coalesce(p.samples, []) AS samples
FROM lines l LEFT JOIN per p USING (file_name)
"""
