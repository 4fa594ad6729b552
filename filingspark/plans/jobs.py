"""Runnable jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the run's input tables.  Jobs that write results put them
under a fresh folder below the session's ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark import config as cfg
from filingspark import layout
from filingspark.operators import accounts, changes, exposure, filing, ids, renegotiation, rules, totals
from filingspark.functions.text import lenient_decimal
from filingspark.operators.joins import keys_absent, lookup_join
from filingspark.plans.credit_register import FACT_COLUMNS, OP_KEY, CreditRegister
from filingspark.sources import tables
from filingspark.sources.lookups import read_lookup
from filingspark.sources.xml_lines import XmlLinesDocument


def _run(spark: SparkSession, folder: str, as_of: _dt.date = cfg.DEFAULT_AS_OF, **kw) -> CreditRegister:
    return CreditRegister(spark, folder, cfg.RunConfig(as_of=as_of, **kw))


# -- filing reader -------------------------------------------------------------

def filing_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per client record of the filings, with op_count and malformed."""
    return filing.filing_records(_run(spark, folder).doc)


def filing_operations(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per credit operation (one NULL row per childless record)."""
    return filing.filing_operations(_run(spark, folder).doc)


def filing_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Root element attributes, one row per filing file."""
    return filing.filing_headers(_run(spark, folder).doc)


def file_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting-date partition key of each filing file."""
    return _run(spark, folder).dates


def malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Client records that are not well-formed, with their raw text."""
    return filing.malformed_records(_run(spark, folder).doc)


def first_inf_gar(spark: SparkSession, folder: str) -> DataFrame:
    """Each operation's Inf and Gar lists collapsed field by field."""
    return filing.first_inf_gar(_run(spark, folder).doc.operations)


def operation_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The 33 money measures of every operation as decimal(18,2)."""
    return filing.operation_measures(_run(spark, folder).doc.operations)


def account_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Contract key and account key of each operation."""
    return _run(spark, folder).base.select(*OP_KEY, "Contrt19", "NUM_CTA_CATAO")


def padded_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Client id padded to 14 and control type to 2 per well-formed record."""
    return ids.padded_ids(_run(spark, folder).doc.records)


def unparsed_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank money values that read as zero, per date and measure."""
    run = _run(spark, folder)
    return filing.unparsed_amounts(filing.with_file_dates(run.doc.operations, run.dates))


# -- accounts and lookups -------------------------------------------------------

def account_records(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the fixed-width account file."""
    return _run(spark, folder).account_records.select(
        "line_id", "org", "account", "status", "status2", "days_overdue", "runoff_ind"
    )


def runoff_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Run-off accounts from the account file and the run-off list."""
    return _run(spark, folder).runoff_accounts


def blocked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Blocked (account, modality) pairs."""
    return _run(spark, folder).blocked_accounts


def account_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per account file: lines read, skipped, distinct run-off and blocked accounts, samples."""
    return accounts.account_profile(tables.read_lines(spark, folder, tables.ACCOUNT_LINES))


def dump_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed update and processing dates of the renegotiation dump."""
    return renegotiation.dump_dates(read_lookup(spark, folder, tables.RENEG_DUMP))


def recent_renegotiations(spark: SparkSession, folder: str) -> DataFrame:
    """Recent renegotiations of the card organisation with lookup fields."""
    return _run(spark, folder).recent_renegotiations


def renegotiation_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One renegotiation per contract key."""
    return _run(spark, folder).renegotiation_lookup


def reneg_dump_health(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, valid and unparsed-date counts of the renegotiation dump; logs a
    warning when no row is valid (no operation could be renegotiated)."""
    health = _run(spark, folder).health()
    renegotiation.warn_if_empty(health.first())
    return health


def id_remap_join(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected client id of every operation (one hop, never multiplying rows)."""
    run = _run(spark, folder)
    return ids.id_remap_join(run.base.select(*OP_KEY, "Cd"), run.remap_mappings).select(*OP_KEY, "Cd", "CdTratadoFinal")


def remap_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Final id of every corrected id, following chains and detecting cycles."""
    return ids.remap_closure(_run(spark, folder).remap_mappings)


def exclusion_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Exclusion flag of every operation (rules never filter)."""
    run = _run(spark, folder)
    return ids.exclusion_flags(
        run.base.select(*OP_KEY, "Cd", "Contrt"), read_lookup(spark, folder, tables.EXCLUSION_RULES)
    ).select(*OP_KEY, "cpf_deletar_contrato")


def party_id(spark: SparkSession, folder: str) -> DataFrame:
    """Party id and the 0316 marker of every operation."""
    run = _run(spark, folder)
    df = ids.id_remap_join(run.base.select(*OP_KEY, "Cd", "Tp", "DetCli", "Tp_2"), run.remap_mappings)
    return df.select(*OP_KEY, *ids.party_id_columns())


def special_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised special-feature code of every operation."""
    base = _run(spark, folder).base
    return base.select(
        *OP_KEY, rules.special_feature(F.col("CaracEspecial"), F.col("Tp_2"), F.col("raw_v330")).alias("CaracEspecialFinal")
    )


def blocked_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Operations removed because their (account, modality) is blocked."""
    return _run(spark, folder).removed


def renegotiation_match(spark: SparkSession, folder: str) -> DataFrame:
    """Renegotiation attached to every surviving operation by contract key."""
    run = _run(spark, folder)
    lookup = run.renegotiation_lookup.select("Contrt19", "VerificaReneg", "NUM_OPER_RENEG_PCELD", "VAL_RENEG_OPER_CATAO", "MES_MOVTO_ACORD")
    surv = run.surviving(run.base.select(*OP_KEY, "Contrt19", "NUM_CTA_CATAO", "Mod"))
    return lookup_join(surv, lookup, "Contrt19").select(
        *OP_KEY, "Contrt19", "VerificaReneg", "NUM_OPER_RENEG_PCELD", "VAL_RENEG_OPER_CATAO", "MES_MOVTO_ACORD"
    )


def reneg_match_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of surviving operations that matched a renegotiation."""
    matched = renegotiation_match(spark, folder).select(
        F.when(F.col("VerificaReneg") == "1", 1).otherwise(0).alias("m"), F.lit(0).alias("k")
    )
    lookup_rows = _run(spark, folder).renegotiation_lookup.select(F.lit(0).alias("m"), F.lit(1).alias("k"))
    counts = matched.unionByName(lookup_rows).agg(
        F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("matched_ops"),
        F.coalesce(F.sum("k"), F.lit(0)).alias("lookup_rows"),
    )
    return counts.select("matched_ops", ((F.col("matched_ops") == 0) & (F.col("lookup_rows") > 0)).alias("warn"))


def writeoff_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Inf fields after the write-off rewrite, per surviving operation."""
    return _run(spark, folder).rewritten.select(*OP_KEY, "Cd_2", "Tp_2", "Ident", "Valor", "Perc", "Qtd")


def renegotiated_ipoc(spark: SparkSession, folder: str) -> DataFrame:
    """Operation id after rebuilding renegotiated ids, per surviving operation."""
    return _run(spark, folder).rewritten.select(*OP_KEY, "IPOC")


def renegotiated_inf(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected renegotiation layout: rebuilt id in the Inf record, IPOC kept."""
    run = _run(spark, folder, renegotiated_inf=True)
    return run.rewritten.select(*OP_KEY, "IPOC", "Cd_2", "Tp_2", "Ident", "Valor", "Qtd")


def route_split(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio of every surviving operation."""
    return _run(spark, folder).rewritten.select(*OP_KEY, "FiltroTabela", "portfolio")


def primary_rebrand(spark: SparkSession, folder: str) -> DataFrame:
    """Primary operations stamped with the institution prefix and fixed CEP."""
    run = _run(spark, folder)
    prim = run.rewritten.where(F.col("portfolio") == cfg.PORTFOLIO_PRIMARY)
    return prim.select(*OP_KEY, *rules.primary_rebrand_columns(run.config.cnpj8_clean))


# -- totals ---------------------------------------------------------------------

def _routed_measures(run: CreditRegister) -> DataFrame:
    """Surviving rows with date, portfolio, Mod and the measures only: the
    id, exclusion and renegotiation joins are pruned away."""
    base = run.base.select(
        *OP_KEY, "dt_data", "Cd", "Mod", "NUM_CTA_CATAO", *[f"raw_{m}" for m in layout.MEASURES]
    )
    routed = rules.route_split(run.surviving(base), run.runoff_accounts)
    return routed.withColumns({m: lenient_decimal(F.col(f"raw_{m}")) for m in layout.MEASURES})


def modality_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Exact totals per date and modality for run-off, primary and both."""
    return totals.modality_totals(_routed_measures(_run(spark, folder)))


def exposure_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Reported exposure per client and date, with its share of the date."""
    run = _run(spark, folder)
    base = run.base.select("dt_data", "Cd", "op_pos", *[f"raw_{b}" for b in layout.BUCKETS])
    rows = base.select("dt_data", "Cd", "op_pos", *[lenient_decimal(F.col(f"raw_{b}")).alias(b) for b in layout.BUCKETS])
    return totals.exposure_by_client(rows)


def approx_distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct clients per date and portfolio."""
    return totals.approx_distinct_clients(_routed_measures(_run(spark, folder)))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated contract-amount quantiles per date and modality."""
    run = _run(spark, folder)
    base = run.surviving(run.base.select("dt_data", "Mod", "op_pos", "NUM_CTA_CATAO", "raw_VlrContr"))
    rows = base.where(F.col("op_pos").isNotNull()).select(
        "dt_data", "Mod", lenient_decimal(F.col("raw_VlrContr")).cast("double").alias("amount")
    )
    return totals.approx_amount_quantiles(rows)


def lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup keys that match no operation of the filing."""
    run = _run(spark, folder)
    ops = run.base.select("Cd", "Contrt19", "NUM_CTA_CATAO")
    parts = [
        ("runoff", run.runoff_accounts.select(F.col("account").alias("NUM_CTA_CATAO")), "NUM_CTA_CATAO"),
        ("blocked", run.blocked_accounts.select(F.col("account").alias("NUM_CTA_CATAO")).distinct(), "NUM_CTA_CATAO"),
        ("renegotiation", run.renegotiation_lookup.select("Contrt19"), "Contrt19"),
        (
            "exclusion",
            read_lookup(spark, folder, tables.EXCLUSION_RULES).select("Cd").where(F.col("Cd").isNotNull()).distinct(),
            "Cd",
        ),
    ]
    out = None
    for name, keys, col in parts:
        missing = keys_absent(keys.where(F.col(col).isNotNull()), ops.where(F.col(col).isNotNull()), col).select(
            F.lit(name).alias("lookup"), F.col(col).alias("key")
        )
        out = missing if out is None else out.unionByName(missing)
    return out


def _stage_counts(df: DataFrame, counts: dict) -> DataFrame:
    """One aggregate pass over ``df`` giving (stage, rows) for each named predicate."""
    wide = df.agg(*[F.count_if(pred).cast("long").alias(name) for name, pred in counts.items()])
    return wide.unpivot([], list(counts), "stage", "rows")


def rule_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each rule of the run: read, malformed, matched, removed, routed."""
    run = _run(spark, folder)
    parts = [
        _stage_counts(run.doc.records, {"records": F.lit(True), "malformed": F.col("malformed")}),
        _stage_counts(
            run.with_ids,
            {
                "operations": F.col("op_pos").isNotNull(),
                "remapped": F.coalesce(F.col("CdTratadoFinal") != F.col("Cd"), F.lit(False)),
                "exclusion_flagged": F.col("cpf_deletar_contrato") == 1,
            },
        ),
        _stage_counts(run.removed, {"blocked_removed": F.lit(True)}),
        _stage_counts(
            run.matched,
            {"renegotiated": F.col("VerificaReneg") == "1", "writeoff_rewritten": rules.writeoff_condition()},
        ),
        _stage_counts(
            run.rewritten.select("portfolio", "op_pos"),
            {
                "runoff": (F.col("portfolio") == cfg.PORTFOLIO_RUNOFF) & F.col("op_pos").isNotNull(),
                "primary": (F.col("portfolio") == cfg.PORTFOLIO_PRIMARY) & F.col("op_pos").isNotNull(),
            },
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- monthly run outputs ------------------------------------------------------------

def _monthly(spark: SparkSession, folder: str, name: str, resume: bool = False, out_root: str | None = None):
    from filingspark.plans.lineage import new_work_dir
    from filingspark.plans.monthly import MonthlyRun

    return MonthlyRun(spark, folder, out_root or new_work_dir(spark, name), resume=resume)


def normalized_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Entry point one: write the fact table partitioned by date (with the
    renegotiation audit and the quarantined records) and read it back."""
    run = _monthly(spark, folder, "normalized_facts")
    normalized = run.normalized()
    run.quarantine()
    run.write_audit(normalized)
    return normalized.select(*FACT_COLUMNS)


def portfolio_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-portfolio tables by date; returns rows per (table, date)."""
    run = _monthly(spark, folder, "portfolio_tables")
    paths = run.portfolio_tables(run.normalized())
    out = None
    for name, path in paths.items():
        t = spark.read.parquet(path).groupBy("dt_data").count().select(
            F.lit(name).alias("table"), F.col("dt_data").cast("string"), F.col("count").alias("rows")
        )
        out = t if out is None else out.unionByName(t)
    return out


def renegotiation_audit_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write the audit text per delivery date; returns its lines."""
    run = _monthly(spark, folder, "renegotiation_audit_file")
    return run.write_audit(run.register.work_rows)


def _ready(spark: SparkSession, folder: str) -> DataFrame:
    from filingspark.plans.monthly import MonthlyRun

    run = MonthlyRun(spark, folder, out_root="")
    return run.ready(run.register.work_rows)


def client_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Routed operations regrouped into client blocks with ordered positions."""
    from filingspark.operators import render

    return render.client_blocks(_run(spark, folder).for_routing().routed)


def client_open_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Start tag of every client block."""
    from filingspark.operators import render

    blocks = render.client_blocks(_run(spark, folder).for_routing().routed).select(*render.BLOCK_KEYS)
    return render.client_open_tags(blocks)


def render_operation(spark: SparkSession, folder: str) -> DataFrame:
    """Every routed operation rendered as its indented Op element."""
    from filingspark.operators import render

    return render.render_operations(_ready(spark, folder))


def render_client_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Client fragments as ordered rows (start tag, operations, end tag)."""
    from filingspark.operators import render

    return render.fragment_rows(_ready(spark, folder))


def delivery_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting dates that get deliveries."""
    from filingspark.plans import monthly

    run = _run(spark, folder).for_routing()
    return monthly.delivery_dates(run.routed, run.dates)


def delivery_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header of each delivery document per date and portfolio."""
    from filingspark.plans.monthly import MonthlyRun

    run = MonthlyRun(spark, folder, out_root="")
    return run.headers(run.register.work_rows)


def portfolio_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Entry point two: write one ordered document per date and portfolio;
    returns the manifest of part files in concatenation order."""
    run = _monthly(spark, folder, "portfolio_documents")
    return run.write_documents(run.normalized())


def credit_register_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole monthly run; returns the modality totals it wrote."""
    run = _monthly(spark, folder, "credit_register_run")
    outputs = run.run_all()
    return spark.read.schema(outputs["totals"].schema).parquet(run.out.totals).select(*outputs["totals"].columns)


# -- delivery checks -----------------------------------------------------------------

def _deliveries(spark: SparkSession, folder: str):
    from filingspark.operators import validate

    return validate.Deliveries(tables.read_lines(spark, folder, tables.DELIVERY_LINES))


def check_id_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """S81 violations of delivered filings."""
    from filingspark.operators import validate

    return validate.check_id_prefix(_deliveries(spark, folder))


def check_child_order(spark: SparkSession, folder: str) -> DataFrame:
    """B01 violations of delivered filings."""
    from filingspark.operators import validate

    return validate.check_child_order(_deliveries(spark, folder))


def check_stage(spark: SparkSession, folder: str) -> DataFrame:
    """C83 findings of delivered filings."""
    from filingspark.operators import validate

    return validate.check_stage(_deliveries(spark, folder))


def check_min_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """I13 findings of delivered filings."""
    from filingspark.operators import validate

    return validate.check_min_exposure(_deliveries(spark, folder))


def check_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Misrouted accounts in delivered filings."""
    from filingspark.operators import validate

    recs = _run(spark, folder).account_records
    return validate.check_routing(_deliveries(spark, folder), validate.runoff_set(recs))


def check_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Card operations on blocked accounts in delivered filings."""
    from filingspark.operators import validate

    recs = _run(spark, folder).account_records
    return validate.check_exclusion(_deliveries(spark, folder), validate.blocked_set(recs))


def check_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered filings that lack the closing root tag."""
    from filingspark.operators import validate

    return validate.check_complete(tables.read_lines(spark, folder, tables.DELIVERY_LINES))


def violation_examples(spark: SparkSession, folder: str) -> DataFrame:
    """First five violations per delivered file and rule."""
    from filingspark.operators import validate

    recs = _run(spark, folder).account_records
    return validate.first_examples(validate.violations(_deliveries(spark, folder), recs))


def delivery_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Entry point three: per delivered file and rule a count, status and examples."""
    from filingspark.operators import validate

    recs = _run(spark, folder).account_records
    return validate.validation_report(_deliveries(spark, folder), recs)


# -- structure beyond the schema ---------------------------------------------------------

def _structure(spark: SparkSession, folder: str) -> XmlLinesDocument:
    """The filings for jobs that look at the text of well-formed records, not at parsed values."""
    return XmlLinesDocument(tables.read_lines(spark, folder, tables.FILING_LINES), child_schema=layout.outline(layout.operation_struct()))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown elements and attributes found in well-formed filing records."""
    from filingspark.operators import structure

    return structure.schema_drift(_structure(spark, folder))


def repeated_children(spark: SparkSession, folder: str) -> DataFrame:
    """Every Estagio and loss element of each operation, read and rendered as lists."""
    from filingspark.operators import structure

    lines = tables.read_lines(spark, folder, tables.FILING_LINES, tables.WIDE_FILING_LINES)
    return structure.repeated_children(XmlLinesDocument(lines))


def xsd_check(spark: SparkSession, folder: str, xsd_path: str | None = None) -> DataFrame:
    """Filing units that break an XSD (by default one generated from the layout)."""
    from filingspark.operators import structure
    from filingspark.plans.lineage import new_work_dir

    doc = _structure(spark, folder)
    if xsd_path is None:
        xsd_path = structure.write_xsd(
            spark, new_work_dir(spark, "xsd_check") + "/layout.xsd", structure.layout_xsd(doc.record_tag)
        )
    return structure.xsd_check(doc, xsd_path)


# -- reruns and reconciliation ---------------------------------------------------------------

def _table_digest(spark: SparkSession, path: str, name: str, keys: list[str]) -> DataFrame:
    """Rows and an order-independent content hash per partition key value."""
    df = spark.read.option("basePath", path).parquet(path)
    cols = [c for c in df.columns if c not in keys]
    return df.groupBy(*[F.col(k).cast("string").alias(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).cast("string").alias("digest"),
    ).select(F.lit(name).alias("output"), F.concat_ws("/", *keys).alias("partition"), "rows", "digest")


def _leftovers(spark: SparkSession, root: str) -> int:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        s = it.next().getPath().toString()
        if "/_temporary" in s or "/.spark-staging" in s:
            n += 1
    return n


def rerun_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a run after entry point one, restart it with ``resume`` and compare
    every output, per partition, with one uninterrupted run.

    Returns one row per (output, partition) with both runs' row counts and
    content digests, ``same`` when they agree, and the number of leftover
    temporary files under the restarted run (always 0 with Spark's commit
    protocol).
    """
    from filingspark.plans.lineage import new_work_dir
    from filingspark.plans.monthly import MonthlyRun

    stopped_root = new_work_dir(spark, "rerun_after_stop")
    first = MonthlyRun(spark, folder, stopped_root)
    first.normalized()
    first.quarantine()
    resumed = MonthlyRun(spark, folder, stopped_root, resume=True)
    resumed.run_all()
    clean_root = new_work_dir(spark, "rerun_after_stop_clean")
    MonthlyRun(spark, folder, clean_root).run_all()

    def digests(root: str) -> DataFrame:
        o = MonthlyRun(spark, folder, root).out
        parts = [
            _table_digest(spark, o.normalized, "normalized", ["dt_data"]),
            _table_digest(spark, o.totals, "totals", ["dt_data", "dataset"]),
            _table_digest(spark, o.path("work/data_set"), "data_set", ["dt_data"]),
            _table_digest(spark, o.path("xml_ready"), "xml_ready", ["dt_data", "portfolio"]),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    a = digests(stopped_root).withColumnsRenamed({"rows": "rows_restarted", "digest": "digest_restarted"})
    b = digests(clean_root).withColumnsRenamed({"rows": "rows_uninterrupted", "digest": "digest_uninterrupted"})
    leftover = _leftovers(spark, stopped_root)
    return a.join(b, ["output", "partition"], "full").select(
        "output",
        "partition",
        "rows_restarted",
        "rows_uninterrupted",
        (
            F.coalesce(F.col("digest_restarted") == F.col("digest_uninterrupted"), F.lit(False))
            & F.coalesce(F.col("rows_restarted") == F.col("rows_uninterrupted"), F.lit(False))
        ).alias("same"),
        F.lit(leftover).cast("long").alias("leftover_files"),
    )


def date_partition_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Two monthly runs into one table: the second covers only the current
    month's files, replaces that month's partition and leaves the late files'
    dates untouched.  Returns the final table: rows per date and the run that
    wrote each date."""
    from filingspark.plans.lineage import new_work_dir
    from filingspark.sinks.writers import write_partitioned

    run = _run(spark, folder)
    path = new_work_dir(spark, "date_partition_overwrite")
    records = filing.with_file_dates(run.doc.records, run.dates)
    first = records.select("dt_data", "file_name", "cli_seq", F.lit(1).alias("run"))
    write_partitioned(first, path, ["dt_data"])
    dated_files = run.dates.where(F.col("file_name").rlike(r"\d{8}")).select("file_name")
    second = records.join(dated_files, "file_name", "left_semi").select(
        "dt_data", "file_name", "cli_seq", F.lit(2).alias("run")
    )
    write_partitioned(second, path, ["dt_data"])
    table = spark.read.schema("file_name string, cli_seq int, run int, dt_data string").parquet(path)
    return table.groupBy("dt_data").agg(
        F.count(F.lit(1)).alias("records"), F.min("run").alias("written_by_run"), F.max("run").alias("max_run")
    ).select("dt_data", "records", "written_by_run")


def reconcile_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Compare this run's rendered output with earlier deliveries, both
    portfolios combined: modality totals, client block counts and operation
    fragments per date."""
    from filingspark.operators import reconcile

    return reconcile.run_against_deliveries(spark, folder)


def summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per date, the modality totals in the report's three sections
    (TOTAL FIS, TOTAL RUNON, TOTAL RUNOFF), in report order."""
    from filingspark.plans.monthly import SUMMARY_SECTIONS

    result = modality_totals(spark, folder)
    order = F.create_map(*[x for i, k in enumerate(SUMMARY_SECTIONS) for x in (F.lit(k), F.lit(i))])
    section = F.coalesce(*[F.when(F.col("dataset") == k, F.lit(v)) for k, v in SUMMARY_SECTIONS.items()])
    return result.select(
        "dt_data", section.alias("section"), F.element_at(order, F.col("dataset")).alias("_o"), "MODALIDADE", *layout.MEASURES
    ).orderBy(F.col("dt_data").asc_nulls_first(), "_o", F.col("MODALIDADE").asc_nulls_first()).drop("_o")


def run_from_files(spark: SparkSession, folder: str, filings: str | None = None) -> DataFrame:
    """The whole monthly run from a folder of delivered files: XML filings, text account
    files and lookups as CSV, JSON lines or Parquet.  Returns what each written
    document holds.  ``filings`` names other filings than those of the folder."""
    from filingspark.plans.lineage import new_work_dir
    from filingspark.sources.files import land_inputs

    run = _monthly(spark, land_inputs(spark, folder, new_work_dir(spark, "inputs"), filings), "run_from_files")
    run.run_all()
    return run.delivered()


def release_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Checks the month's documents before they leave: those without a failed rule are
    released, the others held back with their findings."""
    from filingspark.plans.release import release

    return release(_monthly(spark, folder, "release_gate"))


def _last_month(config: cfg.RunConfig) -> str:
    """The last day of the month before the run's ``as_of`` date."""
    return (config.as_of.replace(day=1) - _dt.timedelta(days=1)).strftime("%Y%m%d")


def month_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Last month's delivered contracts against this month's: kept, new, exited or missing.
    This month is the one that ended last before the run's ``as_of`` date."""
    run = _run(spark, folder)
    rows = run.base.where((F.col("dt_data") == _last_month(run.config)) & F.col("op_pos").isNotNull())
    closing = run.surviving(rows.select("Contrt", "NUM_CTA_CATAO", "Mod", *[f"raw_{b}" for b in layout.BUCKETS]))
    return exposure.rollforward(exposure.delivered_exposure(_deliveries(spark, folder).doc.child_units), closing)


def low_exposure_split(spark: SparkSession, folder: str) -> DataFrame:
    """Clients under the regulator's minimum in a filing only because their operations
    are split over both portfolios."""
    rows = _run(spark, folder).rewritten.where(F.col("op_pos").isNotNull())
    return exposure.low_by_split(rows.select("dt_data", "Cd", "portfolio", "Tp_2", *[f"raw_{b}" for b in layout.BUCKETS]))


def delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What changed since the month's filings were delivered before: contracts added or removed,
    and each changed attribute with both values."""
    from filingspark.operators import render
    from filingspark.plans.monthly import MonthlyRun

    run = MonthlyRun(spark, folder, out_root="")
    month = run.register.work_rows.where((F.col("dt_data") == _last_month(run.config)) & F.col("op_pos").isNotNull())
    now = render.render_operations(run.ready(month)).select("portfolio", F.col("op_xml").alias("text"))
    before = changes.delivered_operations(tables.read_lines(spark, folder, tables.INTERIM_DELIVERY_LINES))
    return changes.delivery_changes(before, now)


def wide_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The month's documents from filings in the wider layout, with every stage and loss of
    each operation; returns the numbered lines of each document."""
    from filingspark.plans.lineage import new_work_dir
    from filingspark.plans.monthly import MonthlyRun
    from filingspark.plans.release import deliver, numbered_lines

    config = cfg.RunConfig(filings=tables.WIDE_FILING_LINES, wide_layout=True)
    run = MonthlyRun(spark, folder, new_work_dir(spark, "wide_documents"), config)
    return deliver(run, numbered_lines(run.document_rows(run.normalized())))


def late_redelivery(spark: SparkSession, folder: str) -> DataFrame:
    """Delivers the month before last again, with the records that arrived late for it;
    returns operations and exposure per portfolio and contract of the new filings."""
    from filingspark.plans.lineage import new_work_dir
    from filingspark.plans.monthly import MonthlyRun
    from filingspark.plans.redelivery import redeliver

    last = _dt.datetime.strptime(_last_month(cfg.RunConfig()), "%Y%m%d")
    month = last.replace(day=1) - _dt.timedelta(days=1)
    late = MonthlyRun(spark, folder, new_work_dir(spark, "late_redelivery"), cfg.RunConfig(base_month=f"{month:%Y-%m}"))
    return redeliver(late, tables.read_lines(spark, folder, tables.DELIVERY_LINES), f"{month:%Y%m%d}")


def violation_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Each operation that breaks a rule in the month's documents, traced to its source record."""
    from filingspark.plans.origins import violation_origins as traced

    return traced(_monthly(spark, folder, "violation_origins"))
