"""The credit-register profile: inputs, lookups, rule chain and fact table.

:class:`CreditRegister` wires the operators into the monthly run.  Every
attribute is a lazy DataFrame; building one runs nothing.  The rule order is
that of the register:

  collapse children and read raw measures -> remap ids, party id -> special
  feature -> exclusion flags -> remove blocked accounts (the only filter) ->
  attach renegotiation -> write-off rewrite -> rebuild renegotiated ids ->
  pad ids -> route to portfolio -> read measures -> fact table -> stamp
  primary operations.

Facts are never shuffled for the lookups: each lookup is reduced to one row
per key and broadcast when its estimated size allows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingspark import config as cfg
from filingspark import layout
from filingspark.functions.text import account_key, contract_key, lenient_decimal, pad_keep_right
from filingspark.operators import accounts, filing, ids, renegotiation, rules
from filingspark.operators.joins import broadcast_if_small, lookup_join
from filingspark.sources import tables
from filingspark.sources.lookups import read_lookup
from filingspark.sources.xml_lines import XmlLinesDocument

OP_KEY = filing.OP_KEY

FACT_COLUMNS = [
    "file_name", "cli_seq", "op_pos", "dt_data", "Cd", "Tp", "Contrt", "Mod", "Cd_1", "CPF",
    "Contrt19", "NUM_CTA_CATAO", "cpf_deletar_contrato", "VerificaReneg", "NUM_OPER_RENEG_PCELD",
    "VAL_RENEG_OPER_CATAO", "MES_MOVTO_ACORD", "Cd_2", "Tp_2", "IPOC", "CaracEspecialFinal",
    "FiltroTabela",
] + layout.MEASURES

# Columns kept beside the facts so deliveries render from the checkpoint alone.
WORK_EXTRA = (
    ["portfolio", "Autorzc", "PorteCli", "IniRelactCli", "FatAnual", "ClassCli", "TpCtrl", "TpCtrlNorm", "CongEcon"]
    + [a for a in layout.OPERATION_ATTRS if a not in ("IPOC", "Contrt", "Mod", "CaracEspecial")]
    + ["Ident", "Valor", "Perc", "Qtd", "Tp_3", "Ident_2", "PercGar", "VlrOrig", "VlrData", "DtReav"]
    + ["ClasAtFin", "EstInstFin", "VlrContBr4966", "TJE", "CartProvMin", "RendMes"]
    + [f"raw_{m}" for m in layout.MEASURES]
    + ["src_Cd_2"]
)

# What decides whether an operation stays and which portfolio it goes to.
ROUTING_ATTRS = ["Contrt", "Mod"]

STAGE_COLUMNS = ["EstagioMotivo", "EstagioDtAlocacao"]
WIDE_STAGE_COLUMNS = ["stages", "losses"]

RENEG_FIELDS = ["VerificaReneg", "NUM_OPER_RENEG_PCELD", "VAL_RENEG_OPER_CATAO", "MES_MOVTO_ACORD"]
INF_OUT = ["Cd_2", "Tp_2", "Ident", "Valor", "Perc", "Qtd"]


def _padded_control() -> Column:
    return F.right(F.concat(F.lit("0"), F.trim(F.col("TpCtrl"))), F.lit(2))


class CreditRegister:
    """One monthly run over the tables of ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, config: cfg.RunConfig | None = None):
        self.spark = spark
        self.folder = folder
        self.config = config or cfg.RunConfig()

    # -- inputs -------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """An optional lookup of the run folder, columns resolved by alias."""
        return read_lookup(self.spark, self.folder, name)

    @cached_property
    def doc(self) -> XmlLinesDocument:
        return self._document(self._operation_schema)

    def _document(self, operation_schema: StructType) -> XmlLinesDocument:
        lines = tables.read_lines(self.spark, self.folder, self.config.filings)
        if self.config.base_month:
            of_month = XmlLinesDocument(lines).headers.where(F.col("DtBase") == self.config.base_month)
            lines = lines.join(broadcast_if_small(of_month.select("file_name")), "file_name", "left_semi")
        return XmlLinesDocument(lines, child_schema=operation_schema, lines_per_block=self.config.lines_per_block)

    @property
    def _operation_schema(self) -> StructType:
        return layout.operation_struct(self.config.wide_layout, layout.LOSS_ATTRS)

    @cached_property
    def dates(self) -> DataFrame:
        return filing.file_dates(self.doc)

    @cached_property
    def account_records(self) -> DataFrame:
        return accounts.account_records(tables.read_lines(self.spark, self.folder, tables.ACCOUNT_LINES))

    @cached_property
    def runoff_accounts(self) -> DataFrame:
        return accounts.runoff_accounts(self.account_records, self.table(tables.RUNOFF_LIST))

    @cached_property
    def blocked_accounts(self) -> DataFrame:
        return accounts.blocked_accounts(self.account_records, self.table(tables.BLOCKED_LIST))

    @cached_property
    def recent_renegotiations(self) -> DataFrame:
        return renegotiation.recent_renegotiations(self.table(tables.RENEG_DUMP), self.config.as_of)

    @cached_property
    def renegotiation_lookup(self) -> DataFrame:
        return renegotiation.renegotiation_lookup(self.recent_renegotiations)

    @cached_property
    def remap_mappings(self) -> DataFrame:
        return ids.remap_mappings(self.table(tables.ID_REMAP))

    # -- operation rows -----------------------------------------------------
    @cached_property
    def base(self) -> DataFrame:
        """Every operation row (childless records included) with keys, the
        collapsed children, raw measures and the date."""
        return self._rows(self.doc.operations)

    def _rows(self, operations: DataFrame, *carried: str) -> DataFrame:
        ops = operations.select(
            *OP_KEY,
            *carried,
            *layout.CLIENT_ATTRS,
            *[F.col(f"op._{a}").alias(a) for a in layout.OPERATION_ATTRS],
            *filing.first_inf_gar_columns(),
            *[c.alias(f"raw_{n}") for c, n in zip(filing.raw_measure_columns(), layout.MEASURES)],
            *[F.col(f"op.ContInstFinRes4966._{a}").alias(a) for a in ("ClasAtFin", "EstInstFin", "TJE", "CartProvMin", "RendMes")],
            F.col("op.ContInstFinRes4966._VlrContBr").alias("VlrContBr4966"),
            *self._stage_columns(),
        )
        ops = ops.withColumns(
            {
                "Contrt19": contract_key(F.col("Contrt")),
                "NUM_CTA_CATAO": account_key(F.col("Contrt")),
            }
        )
        return filing.with_file_dates(ops, self.dates)

    def _stage_columns(self) -> list[Column]:
        """The operation's stage allocation; in the wider layout all stages and losses, in document order."""
        accounting = F.col("op.ContInstFinRes4966")
        if not self.config.wide_layout:
            return [accounting["Estagio"][f"_{a}"].alias(f"Estagio{a}") for a in layout.STAGE_ATTRS]
        lists = {"stages": ("Estagio", layout.STAGE_ATTRS), "losses": (layout.LOSS_TAG, layout.LOSS_ATTRS)}
        named = lambda attrs: f"array<struct<{', '.join(f'{a}: string' for a in attrs)}>>"
        return [accounting[tag].cast(named(attrs)).alias(name) for name, (tag, attrs) in lists.items()]

    @cached_property
    def with_ids(self) -> DataFrame:
        """Base rows with the corrected id, party id, special feature and exclusion flag.
        What the client's id alone decides is looked up on the client records."""
        exclusions = self.table(tables.EXCLUSION_RULES)
        clients = ids.client_exclusions(ids.id_remap_join(self.doc.records, self.remap_mappings), exclusions)
        df = self._rows(self.doc.with_record_columns(clients), "CdTratadoFinal", "all_contracts")
        df = df.select("*", *ids.party_id_columns())
        df = df.withColumn(
            "CaracEspecialFinal", rules.special_feature(F.col("CaracEspecial"), F.col("Tp_2"), F.col("raw_v330"))
        )
        return ids.contract_exclusions(df, exclusions)

    def _blocked_pairs(self) -> DataFrame:
        return self.blocked_accounts.select(
            F.col("account").alias("NUM_CTA_CATAO"), F.col("mod").alias("_mod_trim")
        )

    @cached_property
    def removed(self) -> DataFrame:
        """Operations on blocked (account, modality) pairs."""
        rows = self.base.withColumn("_mod_trim", F.trim(F.col("Mod")))
        gone = lookup_join(rows, self._blocked_pairs(), ["NUM_CTA_CATAO", "_mod_trim"], "left_semi")
        return gone.select(*OP_KEY, F.col("NUM_CTA_CATAO").alias("account"), "Mod")

    def surviving(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` not on a blocked pair (NULL keys always survive)."""
        rows = df.withColumn("_mod_trim", F.trim(F.col("Mod")))
        return lookup_join(rows, self._blocked_pairs(), ["NUM_CTA_CATAO", "_mod_trim"], "left_anti").drop("_mod_trim")

    @cached_property
    def matched(self) -> DataFrame:
        """Surviving rows with their renegotiation (by contract key alone)."""
        lookup = self.renegotiation_lookup.select("Contrt19", *RENEG_FIELDS)
        return lookup_join(self.surviving(self.with_ids), lookup, "Contrt19")

    @cached_property
    def rewritten(self) -> DataFrame:
        """Write-off rewrite, rebuilt ids, padded ids, route and measures."""
        df = self.matched.withColumns({f"src_{c}": F.col(c) for c in INF_OUT + ["IPOC"]})
        df = rules.writeoff_rewrite(df)
        if self.config.renegotiated_inf:
            df = rules.renegotiated_inf(df, suppress=self.config.suppress_inf_cd)
        else:
            df = rules.renegotiated_ipoc(df)
        df = df.withColumns(
            {
                "CPF": pad_keep_right(F.col("Cd"), 14),
                "TpCtrlNorm": _padded_control(),
            }
        )
        df = rules.route_split(df, self.runoff_accounts)
        return df.withColumns({m: lenient_decimal(F.col(f"raw_{m}")) for m in layout.MEASURES})

    @cached_property
    def facts(self) -> DataFrame:
        """The normalized fact table (not yet written)."""
        return self.rewritten.select(*FACT_COLUMNS)

    @cached_property
    def work_rows(self) -> DataFrame:
        """Fact rows plus everything the documents need (the checkpointed table)."""
        stages = WIDE_STAGE_COLUMNS if self.config.wide_layout else STAGE_COLUMNS
        extra = [c for c in WORK_EXTRA + stages if c not in FACT_COLUMNS]
        return self.rewritten.select(*FACT_COLUMNS, *extra)

    @cached_property
    def routed(self) -> DataFrame:
        """The rows of the fact table with their date, portfolio and client, but nothing of the operation."""
        contract = [F.col(f"op._{a}").alias(a) for a in ROUTING_ATTRS]
        rows = self.doc.operations.select(*OP_KEY, *layout.CLIENT_ATTRS, *contract).withColumn("NUM_CTA_CATAO", account_key(F.col("Contrt")))
        routed = rules.route_split(self.surviving(filing.with_file_dates(rows, self.dates)), self.runoff_accounts)
        return routed.select(*OP_KEY, "dt_data", "portfolio", *layout.CLIENT_ATTRS, _padded_control().alias("TpCtrlNorm"))

    def for_routing(self) -> CreditRegister:
        """The same register, for ``routed`` alone: of an operation only what decides on it is read."""
        light = CreditRegister(self.spark, self.folder, self.config)
        light.doc = self._document(layout.outline(self._operation_schema, *ROUTING_ATTRS))
        return light

    def without_rows(self) -> CreditRegister:
        """The same register over no filings: it tells the columns of each table without reading them."""
        empty = CreditRegister(self.spark, self.folder, self.config)
        none = tables.read_lines(self.spark, self.folder, self.config.filings).where(F.lit(False))
        empty.doc = XmlLinesDocument(none, child_schema=self._operation_schema, lines_per_block=1, materialize=False)
        return empty

    @cached_property
    def audit(self) -> DataFrame:
        """(dt_data, Cd, Cd_2) of every renegotiated surviving operation, duplicates kept."""
        return self.matched.where(F.col("VerificaReneg") == "1").select("dt_data", "Cd", "Cd_2")

    def health(self) -> DataFrame:
        return renegotiation.reneg_dump_health(self.table(tables.RENEG_DUMP), self.config.as_of)
