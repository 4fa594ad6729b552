"""Filing-level views: records, operations, headers, file dates, quarantine,
nested-child collapsing and the 33 money measures.

All functions take an :class:`~filingspark.sources.xml_lines.XmlLinesDocument`
or DataFrames derived from it and return DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark import layout
from filingspark.functions.text import lenient_decimal, lenient_decimal_or_null, is_blank
from filingspark.operators.joins import broadcast_if_small
from filingspark.sources.xml_lines import XmlLinesDocument

OP_KEY = ["file_name", "cli_seq", "op_pos"]


def filing_records(doc: XmlLinesDocument) -> DataFrame:
    """One row per client record, with ``op_count`` and the ``malformed`` flag."""
    return doc.records.select("file_name", "cli_seq", *layout.CLIENT_ATTRS, "op_count", "malformed")


def filing_headers(doc: XmlLinesDocument) -> DataFrame:
    """One row per file with the root element's eleven attributes."""
    return doc.headers


def file_dates(doc: XmlLinesDocument) -> DataFrame:
    """Reporting-date partition key per file.

    The first run of eight digits in the file name; else the root's DtBase as
    written; else ``UNKNOWN``.
    """
    from_name = F.nullif(F.regexp_extract(F.col("file_name"), r"(\d{8})", 1), F.lit(""))
    return doc.headers.select(
        "file_name",
        F.coalesce(from_name, F.nullif(F.col("DtBase"), F.lit("")), F.lit("UNKNOWN")).alias("dt_data"),
    )


def malformed_records(doc: XmlLinesDocument) -> DataFrame:
    """Records that are not well-formed, with their exact raw text."""
    return doc.malformed


def flat_operations(doc: XmlLinesDocument) -> DataFrame:
    """One row per operation (or per childless record) with client attributes
    and the parsed operation struct ``op``."""
    return doc.operations


def filing_operations(doc: XmlLinesDocument) -> DataFrame:
    """Flat view of operations with the main client and operation attributes."""
    return doc.operations.select(
        *OP_KEY,
        "Cd",
        "Tp",
        "TpCtrl",
        *[F.col(f"op._{a}").alias(a) for a in ["IPOC", "Contrt", "Mod", "VlrContr", "DiaAtraso", "DetCli", "CaracEspecial"]],
    )


def with_file_dates(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Attach ``dt_data`` by file (the file table is one row per input file)."""
    return df.join(broadcast_if_small(dates), "file_name", "left")


# -- nested children ---------------------------------------------------------

def _first_non_null(array_col: Column, field: str) -> Column:
    return F.get(F.filter(array_col, lambda x: x[field].isNotNull()), 0)[field]


INF_FIELDS = {"Cd_2": "_Cd", "Tp_2": "_Tp", "Ident": "_Ident", "Valor": "_Valor", "Perc": "_Perc", "Qtd": "_Qtd"}
GAR_FIELDS = {
    "Tp_3": "_Tp",
    "Ident_2": "_Ident",
    "PercGar": "_PercGar",
    "VlrOrig": "_VlrOrig",
    "VlrData": "_VlrData",
    "DtReav": "_DtReav",
}


def first_inf_gar_columns(op: str = "op") -> list[Column]:
    """Each Inf and Gar field as its first non-NULL value in document order."""
    inf = F.col(f"{op}.Inf")
    gar = F.col(f"{op}.Gar")
    return [_first_non_null(inf, f).alias(name) for name, f in INF_FIELDS.items()] + [
        _first_non_null(gar, f).alias(name) for name, f in GAR_FIELDS.items()
    ]


def raw_measure_columns(op: str = "op") -> list[Column]:
    """The 33 raw money texts: VlrContr; VlrContBr of the operation, else of its
    accounting block; each bucket from Venc, else the Valor of the first Inf
    whose trimmed Cd is the bucket code (even a NULL Valor)."""
    cols = [
        F.col(f"{op}._VlrContr").alias("VlrContr"),
        F.coalesce(F.col(f"{op}._VlrContBr"), F.col(f"{op}.ContInstFinRes4966._VlrContBr")).alias("VlrContBr"),
    ]
    inf = F.col(f"{op}.Inf")
    # trimmed codes of the Inf list, computed once; a bucket takes the Valor
    # at the first position whose code matches
    codes = F.transform(inf, lambda x: F.trim(x["_Cd"]))
    for code in layout.BUCKET_CODES:
        pos = F.array_position(codes, F.lit(code)).cast("int")
        from_inf = F.when(pos > 0, F.try_element_at(inf, pos)["_Valor"])
        cols.append(F.coalesce(F.col(f"{op}.Venc._v{code}"), from_inf).alias(f"v{code}"))
    return cols


def measure_columns(raw_prefix: str = "") -> list[Column]:
    """Lenient decimal(18,2) reading of the 33 raw measures (zero when unreadable)."""
    return [lenient_decimal(F.col(f"{raw_prefix}{m}")).alias(m) for m in layout.MEASURES]


def first_inf_gar(ops: DataFrame) -> DataFrame:
    """One row per operation with the collapsed Inf and Gar fields."""
    return ops.select(*OP_KEY, *first_inf_gar_columns())


def operation_measures(ops: DataFrame) -> DataFrame:
    """One row per operation with its 33 money measures as exact decimals."""
    raw = ops.select(*OP_KEY, *raw_measure_columns())
    return raw.select(*OP_KEY, *measure_columns())


def unparsed_amounts(ops_with_dates: DataFrame) -> DataFrame:
    """Per (date, measure) count of non-blank raw values that do not read as a decimal.

    Counted with one aggregate pass (33 conditional counts per date), then
    unpivoted; the facts are never exploded.
    """
    raw = ops_with_dates.select("dt_data", *raw_measure_columns())
    counts = raw.groupBy("dt_data").agg(
        *[
            F.count_if(~is_blank(F.col(m)) & lenient_decimal_or_null(F.col(m)).isNull()).alias(m)
            for m in layout.MEASURES
        ]
    )
    stacked = counts.unpivot("dt_data", layout.MEASURES, "measure", "unparsed")
    return stacked.where(F.col("unparsed") > 0).select("dt_data", "measure", F.col("unparsed").cast("long"))
