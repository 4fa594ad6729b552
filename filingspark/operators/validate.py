"""Checks of delivered filings, run as Spark jobs over the documents' lines.

Each check returns violation rows keyed by file and position.  Documents are
read with the same unit reader as the filings, so nothing depends on one
element per line and no document is gathered into one task.  A file whose
name starts with ``runoff`` is a run-off delivery, any other a primary one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingspark import config, layout
from filingspark.operators.accounts import is_blocked_record
from filingspark.operators.joins import broadcast_if_small, join_unique, lookup_join
from filingspark.plans.lineage import cut_lineage
from filingspark.sources.markup import without_sections
from filingspark.sources.xml_lines import XmlLinesDocument

RULES = {
    "S81": "fail",
    "B01": "fail",
    "C83": "info",
    "I13": "info",
    "RUNOFF": "fail",
    "CTA_DIA": "fail",
    "COMPLETE": "fail",
}
EXAMPLES = 5

# Any tag: closing slash, name, attributes (quote aware), self-closing slash.
_TAG = r"<(/?)([^\s<>/!?=\"']+)((?:\s+[^\s=/>]+\s*=\s*(?:\"[^\"]*\"|'[^']*'))*)\s*(/?)>"
_VENC_TAG = r"<Venc((?:\s+[^\s=/>]+\s*=\s*(?:\"[^\"]*\"|'[^']*'))*)\s*/?>"
_BUCKET_ATTR = r"\sv\d+\s*=\s*([\"'])(.*?)\1"


@dataclass(frozen=True)
class Operations:
    """Operations that the checks read like those of delivered documents: ``operations`` and
    ``headers`` have the columns of ``Deliveries``.  ``op_seq`` may be any key."""

    operations: DataFrame
    headers: DataFrame


class Deliveries:
    """Operations, blocks and headers of delivered documents."""

    def __init__(self, lines: DataFrame, lines_per_block: int | None = None):
        self.lines = lines
        self.doc = XmlLinesDocument(
            lines,
            child_schema=layout.operation_struct(repeated_stage=True),
            lines_per_block=lines_per_block,
        )

    @cached_property
    def clients(self) -> DataFrame:
        """Client start tags (Cd when the tag itself is readable)."""
        return self.doc.units.where(F.col("kind") == "R").select(
            "file_name", "cli_seq", F.when(F.col("rec.tag_ok"), F.col("rec.attrs._Cd")).alias("Cd")
        )

    @cached_property
    def operations(self) -> DataFrame:
        """One row per Op element: file, op_seq, cli_seq, Cd, parsed op, raw text."""
        ops = self.doc.child_units.select(
            "file_name", "cli_seq", F.col("op_seq").cast("long").alias("op_seq"), "op", without_sections(F.col("text")).alias("text")
        )
        return join_unique(ops, self.clients, ["file_name", "cli_seq"], "left").withColumn(
            "runoff_file", F.startswith(F.col("file_name"), F.lit("runoff"))
        )

    @cached_property
    def headers(self) -> DataFrame:
        return self.doc.headers


def _account(contrt: Column) -> Column:
    return F.substring(F.trim(contrt), 1, 19)


def check_id_prefix(d: Deliveries | Operations) -> DataFrame:
    """S81: an IPOC of 8+ characters must start with the header CNPJ."""
    cnpj = d.headers.select("file_name", "CNPJ").where(F.col("CNPJ").isNotNull())
    ops = d.operations.select("file_name", "op_seq", "Cd", F.col("op._Contrt").alias("Contrt"), F.col("op._IPOC").alias("IPOC"))
    joined = ops.join(broadcast_if_small(cnpj), "file_name")
    return joined.where(
        F.col("IPOC").isNotNull() & (F.length("IPOC") >= 8) & (F.substring("IPOC", 1, 8) != F.col("CNPJ"))
    ).select("file_name", "op_seq", "Cd", "Contrt", F.substring("IPOC", 1, 8).alias("detail"))


def _direct_children(text: Column) -> Column:
    """Names of the direct children of the unit's first element, in order."""
    closing = F.regexp_extract_all(text, F.lit(_TAG), 1)
    names = F.regexp_extract_all(text, F.lit(_TAG), 2)
    selfclose = F.regexp_extract_all(text, F.lit(_TAG), 4)
    tokens = F.arrays_zip(closing.alias("c"), names.alias("n"), selfclose.alias("s"))
    start = F.struct(F.lit(0).alias("depth"), F.array().cast("array<string>").alias("kids"))

    def step(acc, t):
        opening = t["c"] != "/"
        kids = F.when(opening & (acc["depth"] == 1), F.concat(acc["kids"], F.array(t["n"]))).otherwise(acc["kids"])
        depth = F.when(~opening, acc["depth"] - 1).when(t["s"] == "/", acc["depth"]).otherwise(acc["depth"] + 1)
        return F.struct(depth.alias("depth"), kids.alias("kids"))

    return F.aggregate(tokens, start, step)["kids"]


def check_child_order(d: Deliveries | Operations) -> DataFrame:
    """B01: ranked children (Venc 1, Gar 2, Inf 3, accounting block 4) must not
    fall below the highest rank seen before them in the operation; children
    of other names are skipped but still counted in ``child_seq``."""
    ranks = F.create_map(*[x for name, r in layout.CHILD_RANK.items() for x in (F.lit(name), F.lit(r))])
    start = F.struct(
        F.lit(0).alias("top"),
        F.lit(0).alias("i"),
        F.array().cast("array<struct<child_seq:int,name:string>>").alias("bad"),
    )

    def step(acc, name):
        rank = F.element_at(ranks, name)
        i = acc["i"] + 1
        bad = F.when(rank < acc["top"], F.concat(acc["bad"], F.array(F.struct(i.alias("child_seq"), name.alias("name"))))).otherwise(
            acc["bad"]
        )
        return F.struct(F.greatest(acc["top"], F.coalesce(rank, F.lit(0))).alias("top"), i.alias("i"), bad.alias("bad"))

    found = d.operations.select(
        "file_name",
        "op_seq",
        "Cd",
        F.col("op._Contrt").alias("Contrt"),
        F.aggregate(_direct_children(F.col("text")), start, step)["bad"].alias("bad"),
    )
    return found.select("file_name", "op_seq", "Cd", "Contrt", F.explode("bad").alias("b")).select(
        "file_name", "op_seq", F.col("b.child_seq").alias("child_seq"), "Cd", "Contrt", F.col("b.name").alias("detail")
    )


def check_stage(d: Deliveries | Operations) -> DataFrame:
    """C83 (informative): accounting block with EstInstFin but no complete
    Estagio, and no exit-type Inf."""
    op = F.col("op")
    acct = op["ContInstFinRes4966"]
    complete_stage = F.exists(
        F.coalesce(acct["Estagio"], F.array()), lambda s: s["_Motivo"].isNotNull() & s["_DtAlocacao"].isNotNull()
    )
    exit_inf = F.exists(F.coalesce(op["Inf"], F.array()), lambda x: F.startswith(x["_Tp"], F.lit(config.EXIT_TYPE_PREFIX)))
    return d.operations.where(
        acct["_EstInstFin"].isNotNull() & ~complete_stage & ~F.coalesce(exit_inf, F.lit(False))
    ).select("file_name", "op_seq", "Cd", op["_Contrt"].alias("Contrt"), F.lit("").alias("detail"))


def _venc_total(text: Column) -> Column:
    """Sum of readable v<digits> amounts over every Venc tag of an Op's text."""
    tags = F.regexp_extract_all(text, F.lit(_VENC_TAG), 0)
    values = F.flatten(F.transform(tags, lambda t: F.regexp_extract_all(t, F.lit(_BUCKET_ATTR), 2)))
    readable = F.filter(values, lambda v: v.rlike(r"^[0-9.\-]+$") & v.try_cast("decimal(28,2)").isNotNull())
    return F.aggregate(readable, F.lit(0).cast("decimal(28,2)"), lambda acc, v: (acc + v.cast("decimal(28,2)")).cast("decimal(28,2)"))


def check_min_exposure(d: Deliveries, threshold: str = config.MIN_EXPOSURE) -> DataFrame:
    """I13 (informative): client blocks without an exit whose bucket total is under the threshold.

    Per-operation totals are summed per block with a partial aggregate, so a
    very large block is spread over tasks.
    """
    exit_inf = F.exists(F.coalesce(F.col("op.Inf"), F.array()), lambda x: F.startswith(x["_Tp"], F.lit(config.EXIT_TYPE_PREFIX)))
    per_op = d.operations.select(
        "file_name", "cli_seq", _venc_total(F.col("text")).alias("t"), F.coalesce(exit_inf, F.lit(False)).alias("exit")
    )
    per_block = per_op.groupBy("file_name", "cli_seq").agg(
        F.sum("t").alias("total"), F.max(F.col("exit").cast("int")).alias("has_exit")
    )
    blocks = d.clients.join(per_block, ["file_name", "cli_seq"], "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("decimal(28,2)")
    return blocks.where((total < F.lit(threshold).cast("decimal(28,2)")) & (F.coalesce(F.col("has_exit"), F.lit(0)) == 0)).select(
        "file_name", F.col("cli_seq").cast("long"), "Cd", total.alias("total")
    )


def check_routing(d: Deliveries | Operations, runoff_accounts: DataFrame) -> DataFrame:
    """Run-off accounts must appear only in run-off files and others only in primary files.
    Without any run-off account there is nothing to compare with, and no violation."""
    ops = d.operations.select(
        "file_name", "op_seq", "Cd", F.col("op._Contrt").alias("Contrt"), "runoff_file"
    ).where(F.col("Contrt").isNotNull() & F.lit(not runoff_accounts.isEmpty())).withColumn("acct", _account(F.col("Contrt")))
    accounts = runoff_accounts.select(F.col("account").alias("acct")).distinct().withColumn("in_set", F.lit(True))
    joined = lookup_join(ops, accounts, "acct", "left")
    in_set = F.coalesce(F.col("in_set"), F.lit(False))
    return joined.where((~F.col("runoff_file") & in_set) | (F.col("runoff_file") & ~in_set)).select(
        "file_name", "op_seq", "Cd", "Contrt", F.col("acct").alias("detail")
    )


def check_exclusion(d: Deliveries | Operations, blocked_accounts: DataFrame) -> DataFrame:
    """No card-modality operation on a blocked account may survive."""
    ops = d.operations.select(
        "file_name", "op_seq", "Cd", F.col("op._Contrt").alias("Contrt"), F.col("op._Mod").alias("Mod")
    ).where(F.col("Mod") == config.CARD_MODALITY).withColumn("acct", _account(F.col("Contrt")))
    blocked = blocked_accounts.select(F.col("account").alias("acct")).distinct()
    return lookup_join(ops, blocked, "acct", "left_semi").select("file_name", "op_seq", "Cd", "Contrt", F.col("acct").alias("detail"))


def check_complete(lines: DataFrame, root_tag: str = layout.ROOT_TAG) -> DataFrame:
    """Files whose last non-blank line lacks the closing root tag."""
    last = (
        lines.where(~F.col("line").rlike(r"^\s*$"))
        .groupBy("file_name")
        .agg(F.max_by("line", "line_no").alias("last"))
        .select("file_name", F.regexp_replace("last", r"^\s+", "").alias("detail"))
    )
    return last.where(~F.col("detail").contains(f"</{root_tag}>"))


def runoff_set(account_records: DataFrame) -> DataFrame:
    return account_records.where(F.col("runoff_ind") == "S").select("account").distinct()


def blocked_set(account_records: DataFrame) -> DataFrame:
    return account_records.where(is_blocked_record()).select("account").distinct()


def violations(d: Deliveries, account_records: DataFrame) -> DataFrame:
    """All rule violations as (file_name, rule, pos1, pos2, Cd, detail)."""
    def norm(df: DataFrame, rule: str, pos1: str, pos2: str | None, detail: Column) -> DataFrame:
        return df.select(
            "file_name",
            F.lit(rule).alias("rule"),
            F.col(pos1).cast("long").alias("pos1"),
            (F.col(pos2).cast("long") if pos2 else F.lit(0).cast("long")).alias("pos2"),
            "Cd",
            detail.alias("detail"),
        )

    parts = [
        norm(check_id_prefix(d), "S81", "op_seq", None, F.col("detail")),
        norm(check_child_order(d), "B01", "op_seq", "child_seq", F.col("detail")),
        norm(check_stage(d), "C83", "op_seq", None, F.col("detail")),
        norm(check_min_exposure(d), "I13", "cli_seq", None, F.col("total").cast("string")),
        norm(check_routing(d, runoff_set(account_records)), "RUNOFF", "op_seq", None, F.col("detail")),
        norm(check_exclusion(d, blocked_set(account_records)), "CTA_DIA", "op_seq", None, F.col("detail")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_examples(violation_rows: DataFrame, k: int = EXAMPLES) -> DataFrame:
    """First ``k`` violations per (file, rule) by position (top-k per group;
    Spark keeps k rows per task before the shuffle)."""
    w = Window.partitionBy("file_name", "rule").orderBy("pos1", "pos2", "detail")
    return (
        violation_rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("file_name", "rule", F.col("rank").cast("int"), "Cd", "detail")
    )


def sample_accounts(d: Deliveries, k: int = 3) -> DataFrame:
    """Account keys of the first ``k`` operations with a contract, per file."""
    first = Window.partitionBy("file_name").orderBy("op_seq")
    named = d.operations.select("file_name", "op_seq", _account(F.col("op._Contrt")).alias("account")).where("account is not null")
    few = named.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    ordered = F.array_sort(F.collect_list(F.struct("rank", "account")))
    return few.groupBy("file_name").agg(F.transform(ordered, lambda a: a["account"]).alias("sample_accounts"))


def validation_report(d: Deliveries, account_records: DataFrame) -> DataFrame:
    """Per delivered file and rule: violation count, status, up to five
    examples and sample accounts of the file."""
    v = violations(d, account_records)
    complete = check_complete(d.lines).select(
        "file_name", F.lit("COMPLETE").alias("rule"), F.lit(0).cast("long").alias("pos1"),
        F.lit(0).cast("long").alias("pos2"), F.lit(None).cast("string").alias("Cd"), "detail",
    )
    v = cut_lineage(v.unionByName(complete))  # counted and sampled below, found once
    counts = v.groupBy("file_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
    examples = (
        first_examples(v)
        .groupBy("file_name", "rule")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "Cd", "detail"))).alias("examples"))
    )
    files = d.lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    ops = d.operations.groupBy("file_name").agg(F.count(F.lit(1)).alias("operations"))
    clients = d.clients.groupBy("file_name").agg(F.count(F.lit(1)).alias("clients"))
    files = files.join(ops, "file_name", "left").join(clients, "file_name", "left").join(sample_accounts(d), "file_name", "left")
    grid = files.select(
        "file_name", "lines", "clients", "operations", "sample_accounts",
        F.explode(F.array(*[F.lit(r) for r in RULES])).alias("rule"),
    )
    info = F.create_map(*[x for r, kind in RULES.items() for x in (F.lit(r), F.lit(kind))])
    joined = grid.join(counts, ["file_name", "rule"], "left").join(examples, ["file_name", "rule"], "left")
    n = F.coalesce(F.col("violations"), F.lit(0)).cast("long")
    # Without accounts to compare with, a rule has checked nothing.
    needs = {"RUNOFF": runoff_set(account_records), "CTA_DIA": blocked_set(account_records)}
    skipped = [rule for rule, named in needs.items() if named.isEmpty()]
    status = F.when(F.element_at(info, F.col("rule")) == "info", F.lit("INFO")).when(F.col("rule").isin(skipped), F.lit("SKIPPED")).when(n == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))
    return joined.select(
        "file_name",
        F.when(F.startswith(F.col("file_name"), F.lit("runoff")), F.lit("runoff")).otherwise(F.lit("primary")).alias("kind"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("clients", F.lit(0)).cast("long").alias("clients"),
        F.coalesce("operations", F.lit(0)).cast("long").alias("operations"),
        "rule",
        n.alias("violations"),
        status.alias("status"),
        F.coalesce(F.col("examples"), F.array().cast("array<struct<rank:int,Cd:string,detail:string>>")).alias("examples"),
        F.coalesce("sample_accounts", F.array().cast("array<string>")).alias("sample_accounts"),
    )


# DuckDB statement stating the completeness check over delivery_lines.
CHECK_COMPLETE_SQL = r"""
SELECT file_name, detail FROM (
  SELECT file_name, regexp_replace(arg_max(line, line_no), '^\s+', '') AS detail
  FROM delivery_lines
  WHERE NOT regexp_matches(line, '^\s*$')
  GROUP BY file_name
) WHERE NOT contains(detail, '</Doc3040>')
"""
