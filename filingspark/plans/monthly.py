"""The monthly run end to end: facts, portfolio tables, audit, totals, documents.

Entry point one parses the filing once and writes the fact table (with the
columns deliveries need) partitioned by date; everything after it reads that
checkpoint back, so the XML is parsed exactly once per run.  Entry point two
renders the documents from the checkpoint.  Every output is a date-partitioned
write with dynamic partition overwrite: a rerun replaces the dates it
produces and leaves other dates alone, and Spark's commit protocol leaves no
partial files behind a failed or stopped job.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark import config as cfg
from filingspark import layout
from filingspark.operators import render, renegotiation, rules, totals
from filingspark.operators.joins import broadcast_if_small
from filingspark.plans.credit_register import FACT_COLUMNS, CreditRegister
from filingspark.plans.lineage import work_table
from filingspark.sinks import writers
from filingspark.sources.lookups import path_exists

AUDIT_HEADER = "Cd;CD_2_alterado"
SUMMARY_SECTIONS = {"FIS": "TOTAL FIS", "RUNON": "TOTAL RUNON", "RUNOFF": "TOTAL RUNOFF"}


@dataclass
class Outputs:
    """Locations of one run's outputs under ``root``."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def normalized(self) -> str:
        return self.path("work/normalized")

    @property
    def quarantine(self) -> str:
        return self.path("work/quarantine")

    @property
    def totals(self) -> str:
        return self.path("aggregates/soma_modalidade")

    @property
    def summary(self) -> str:
        return self.path("final/summary")

    @property
    def audit(self) -> str:
        return self.path("final/audit")

    @property
    def documents(self) -> str:
        return self.path("final/documents")


class MonthlyRun:
    """Runs the register over ``folder`` into ``out_root``.

    Several months can share ``out_root``: a run reads and replaces only its own
    reporting dates.  With ``resume`` a stage is read instead of recomputed where its data
    come from the same input files and parameters, so a stopped run restarts where it
    stopped.  What the data of a date come from is noted beside them, date by date.
    """

    def __init__(self, spark: SparkSession, folder: str, out_root: str, config: cfg.RunConfig | None = None, resume: bool = False):
        self.spark = spark
        self.folder = folder
        self.register = CreditRegister(spark, folder, config)
        self.config = self.register.config
        self.out = Outputs(out_root)
        self.resume = resume

    @cached_property
    def dates(self) -> list[str]:
        """The reporting dates of the run's files (a handful)."""
        found = self.register.dates.select("dt_data").where("dt_data is not null").distinct().collect()
        return sorted(str(r["dt_data"]) for r in found)

    @cached_property
    def _origin(self) -> str:
        """Fingerprint of the run's parameters and of its input files: their names, sizes and times."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        files, found = folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).listFiles(folder, True), []
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
        return hashlib.sha256(repr((self.config, sorted(found))).encode()).hexdigest()

    def _note(self, stage: str, origin: str) -> None:
        notes = self.spark.createDataFrame([(origin, date) for date in self.dates], "origin string, dt_data string")
        writers.write_partitioned(notes.coalesce(1), self.out.path(f"work/stages/{stage}"), ["dt_data"], "text")

    def _finished(self, stage: str) -> bool:
        path = self.out.path(f"work/stages/{stage}")
        if not self.resume or not path_exists(self.spark, path):
            return False
        notes = self.spark.read.schema("origin string, dt_data string").text(path).where(F.col("dt_data").isin(self.dates))
        return sorted(map(tuple, notes.collect())) == sorted((self._origin, date) for date in self.dates)

    def _write_stage(self, stage: str, rows: DataFrame, path: str) -> None:
        """Replaces the run's dates; while that goes on, their data count as nobody's."""
        self._note(stage, "being written")
        writers.replace_dates(rows, path, self.dates)
        self._note(stage, self._origin)

    # -- entry point one ----------------------------------------------------
    def normalized(self) -> DataFrame:
        """Write (once) and read back the checkpointed fact table."""
        finished, path = self._finished("normalized"), self.out.normalized
        work = (self.register.without_rows() if finished else self.register).work_rows
        if not finished:
            self._write_stage("normalized", work, path)
            renegotiation.warn_if_empty(self.register.health().first())
        stored = self.spark.read.schema(work.schema).parquet(path).select(*work.columns)
        return stored.where(F.col("dt_data").isin(self.dates))

    def facts(self) -> DataFrame:
        return self.normalized().select(*FACT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Malformed records written beside the facts, one row per piece of their text."""
        finished, path = self._finished("quarantine"), self.out.quarantine
        register = self.register.without_rows() if finished else self.register
        bad = register.doc.malformed_units.join(register.dates.select("file_name", "dt_data"), "file_name")
        if not finished:
            self._write_stage("quarantine", bad, path)
        return self.spark.read.schema(bad.schema).parquet(path).where(F.col("dt_data").isin(self.dates))

    # -- branches from the checkpoint -----------------------------------------
    def ready(self, normalized: DataFrame) -> DataFrame:
        """Rows ready to render: primary rows stamped with prefix and CEP."""
        prim = F.col("portfolio") == cfg.PORTFOLIO_PRIMARY
        ipoc, cep = rules.primary_rebrand_columns(self.config.cnpj8_clean)
        return normalized.withColumns(
            {
                "IPOC": F.when(prim, ipoc).otherwise(F.col("IPOC")),
                "CEP": F.when(prim, cep).otherwise(F.col("CEP")),
            }
        )

    def portfolio_tables(self, normalized: DataFrame) -> dict[str, str]:
        """Data set, primary, run-off and ready-to-render tables by date."""
        facts = normalized.select(*FACT_COLUMNS, "portfolio")
        ready = self.ready(normalized)
        paths = {
            "data_set": self.out.path("work/data_set"),
            "primary": self.out.path("work/primary"),
            "base_run_off": self.out.path("work/base_run_off"),
            "xml_ready": self.out.path("xml_ready"),
        }
        writers.replace_dates(facts.drop("portfolio"), paths["data_set"], self.dates)
        writers.replace_dates(
            facts.where(F.col("portfolio") == cfg.PORTFOLIO_PRIMARY).drop("portfolio"), paths["primary"], self.dates
        )
        writers.replace_dates(
            facts.where(F.col("portfolio") == cfg.PORTFOLIO_RUNOFF).drop("portfolio"), paths["base_run_off"], self.dates
        )
        writers.replace_dates(ready, paths["xml_ready"], self.dates, ["portfolio"])
        return paths

    def delivery_dates(self, normalized: DataFrame) -> DataFrame:
        return delivery_dates(normalized, self.register.dates)

    def audit_lines(self, normalized: DataFrame) -> DataFrame:
        """Audit rows from the checkpoint: Cd and the Inf code as read, per renegotiated row."""
        renegotiated = normalized.where(F.col("VerificaReneg") == "1").select(
            "dt_data", "Cd", F.col("src_Cd_2").alias("Cd_2")
        )
        return audit_lines(renegotiated, self.delivery_dates(normalized))

    def write_audit(self, normalized: DataFrame) -> DataFrame:
        lines = self.audit_lines(normalized).withColumn("_h", F.when(F.col("is_header"), 0).otherwise(1))
        writers.write_documents(lines, self.out.audit, ["dt_data"], ["_h", "line"], text="line", one_file=True)
        return lines.drop("_h")

    def totals(self, normalized: DataFrame) -> DataFrame:
        rows = normalized.select("dt_data", "portfolio", "Mod", *layout.MEASURES)
        result = totals.modality_totals(rows)
        writers.replace_dates(result, self.out.totals, self.dates, ["dataset"])
        summary = result.select(
            F.coalesce(*[F.when(F.col("dataset") == k, F.lit(v)) for k, v in SUMMARY_SECTIONS.items()]).alias("section"),
            *result.columns,
        )
        as_read = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}  # labels may begin with a space
        writers.replace_dates(summary, self.out.summary, self.dates, ["section"], fmt="csv", header="true", **as_read)
        return result

    # -- entry point two ------------------------------------------------------
    def headers(self, normalized: DataFrame) -> DataFrame:
        ready = self.ready(normalized)
        return delivery_headers(
            self.register.doc.headers,
            self.register.dates,
            self.delivery_dates(normalized),
            render.client_blocks(ready),
            self.config,
        )

    def document_rows(self, normalized: DataFrame) -> DataFrame:
        """Header, client block rows and footer of every (date, portfolio) document."""
        ready = self.ready(normalized)
        return document_rows(render.fragment_rows(ready), self.headers(normalized))

    def write_documents(self, normalized: DataFrame) -> DataFrame:
        rows = self.document_rows(normalized)
        writers.write_documents(rows, self.out.documents, ["dt_data", "portfolio"], DOCUMENT_ORDER)
        return writers.document_manifest(self.spark, self.out.documents)

    def delivered(self) -> DataFrame:
        """What the written documents hold: per date and portfolio their clients,
        operations, bytes and an order-independent digest of their lines."""
        lines = self.spark.read.schema("value string, dt_data string, portfolio string").text(self.out.documents)
        elements = lambda tag: F.sum(F.regexp_count("value", F.lit(rf"<{tag}[\s/>]"))).alias(tag)
        parts = lines.where(F.col("dt_data").isin(self.dates)).groupBy("dt_data", "portfolio", "_metadata.file_path").agg(
            elements(layout.RECORD_TAG),
            elements(layout.OPERATION_TAG),
            F.max("_metadata.file_size").alias("bytes"),
            F.sum(F.xxhash64("value").cast("decimal(38,0)")).alias("digest"),
        )
        return parts.groupBy("dt_data", "portfolio").agg(
            F.sum(layout.RECORD_TAG).alias("clients"),
            F.sum(layout.OPERATION_TAG).alias("operations"),
            F.sum("bytes").alias("bytes"),
            F.sum("digest").cast("decimal(38,0)").alias("digest"),
        )

    def run_all(self, documents: bool = True) -> dict[str, DataFrame]:
        """Entry points one and two: every output of the run.  Without ``documents`` the
        run stops after the tables, before any filing is rendered."""
        normalized = self.normalized()
        self.quarantine()
        self.portfolio_tables(normalized)
        audit = self.write_audit(normalized)
        result = self.totals(normalized)
        written = {"facts": normalized.select(*FACT_COLUMNS), "totals": result, "audit": audit}
        return written | {"documents": self.write_documents(normalized)} if documents else written


DOCUMENT_ORDER = ["section", *render.BLOCK_KEYS[2:], "part", "op_pos", "text"]


def delivery_dates(normalized: DataFrame, dates: DataFrame) -> DataFrame:
    """Dates with rows in either portfolio; all file dates when there are none."""
    with_rows = normalized.select("dt_data").distinct()
    fallback = dates.select("dt_data").distinct()
    has_rows = with_rows.select(F.lit(1).alias("_k")).limit(1)
    chosen = with_rows.unionByName(fallback.join(has_rows, how="left_anti"))
    return chosen.distinct().orderBy("dt_data")


def audit_lines(audit: DataFrame, dates: DataFrame) -> DataFrame:
    """Audit text per delivery date: a header row, then ``Cd;Cd_2`` per renegotiated operation."""
    headers = dates.select("dt_data", F.lit(True).alias("is_header"), F.lit(AUDIT_HEADER).alias("line"))
    body = audit.join(broadcast_if_small(dates.select("dt_data")), "dt_data", "left_semi").select(
        "dt_data",
        F.lit(False).alias("is_header"),
        F.concat(F.coalesce(F.col("Cd"), F.lit("")), F.lit(";"), F.coalesce(F.col("Cd_2"), F.lit(""))).alias("line"),
    )
    return headers.unionByName(body)


def delivery_headers(
    headers: DataFrame, file_dates: DataFrame, dates: DataFrame, blocks: DataFrame, config: cfg.RunConfig
) -> DataFrame:
    """Header attributes per (date, portfolio): those of the first file of the
    date, TotalCli from the block count, primary overrides applied."""
    first_file = file_dates.groupBy("dt_data").agg(F.min("file_name").alias("file_name"))
    src = first_file.join(headers, "file_name", "left").drop("file_name")
    counts = blocks.groupBy("dt_data", "portfolio").agg(F.count(F.lit(1)).alias("n"))
    grid = dates.select(
        "dt_data", F.explode(F.array(F.lit(cfg.PORTFOLIO_PRIMARY), F.lit(cfg.PORTFOLIO_RUNOFF))).alias("portfolio")
    )
    base = grid.join(src, "dt_data", "left").join(counts, ["dt_data", "portfolio"], "left")
    prim = F.col("portfolio") == cfg.PORTFOLIO_PRIMARY

    def override(col: str, value: str):
        if value:
            return F.when(prim, F.lit(value)).otherwise(F.col(col))
        return F.col(col)

    return base.select(
        "dt_data",
        "portfolio",
        "DtBase",
        F.when(prim, F.lit(config.cnpj8_clean)).otherwise(F.col("CNPJ")).alias("CNPJ"),
        "Remessa",
        "Parte",
        "TpArq",
        F.coalesce(F.col("n"), F.lit(0)).cast("string").alias("TotalCli"),
        override("NomeResp", config.nome).alias("NomeResp"),
        override("EmailResp", config.email).alias("EmailResp"),
        override("TelResp", config.tel).alias("TelResp"),
        "MetodApPE",
        "MetodDifTJE",
    )


def document_rows(fragments: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows of every document with its sort keys: declaration and root tag
    (section 0), client block rows (section 1), root end tag (section 2).

    They are written once: putting them in order reads them twice, first to find where each
    task's range begins, and would render every operation both times.
    """
    keys = render.BLOCK_KEYS[2:]
    null_keys = [F.lit(None).cast("string").alias(k) for k in keys]
    head = headers.select(
        "dt_data",
        "portfolio",
        F.lit(0).alias("section"),
        *null_keys,
        F.lit(0).alias("part"),
        F.lit(None).cast("int").alias("op_pos"),
        F.concat(F.lit(render.XML_DECLARATION + "\n"), render.root_open_tag()).alias("text"),
    )
    foot = headers.select(
        "dt_data",
        "portfolio",
        F.lit(2).alias("section"),
        *null_keys,
        F.lit(0).alias("part"),
        F.lit(None).cast("int").alias("op_pos"),
        F.lit(f"</{layout.ROOT_TAG}>").alias("text"),
    )
    body = fragments.select("dt_data", "portfolio", F.lit(1).alias("section"), *keys, "part", "op_pos", "text")
    return work_table(head.unionByName(body).unionByName(foot), "document_rows")
