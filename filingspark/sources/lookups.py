"""Lookup inputs: format by name, optional presence, column aliases.

Lookup files come from several exports: Parquet, JSON lines or headed CSV,
with column names that changed over time.  ``lookup_scan`` picks the reader
from the path, ``optional_lookup`` turns a missing input into an empty table
(any other read error still fails), and ``resolve_columns`` maps the aliases
of each column to one canonical string column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Canonical column -> accepted aliases, in order of preference, per lookup.
RUNOFF_ALIASES = {
    "CONTA": ["CONTA", "NUM_CTA_CATAO", "num_cta_catao", "conta"],
    "FLAG": ["FLAG", "flag"],
    "NUM_ORGNZ": ["NUM_ORGNZ", "num_orgnz"],
}
BLOCKED_ALIASES = {
    "NUM_CTA_CATAO": ["NUM_CTA_CATAO", "num_cta_catao", "CONTA", "conta"],
    "MOD": ["MOD", "mod", "MOD_INT"],
}
RENEG_ALIASES = {
    "IND_DOCTO": ["IND_DOCTO", "ind_docto"],
    "NUM_OPER": ["NUM_OPER", "num_oper"],
    "DAT_PROCM": ["DAT_PROCM", "dat_procm"],
    "NUM_CONTR": ["NUM_CONTR", "num_contr"],
    "VAL_TOT_RENEG": ["VAL_TOT_RENEG", "val_tot_reneg"],
    "IND_RENEG": ["IND_RENEG", "ind_reneg"],
    "NUM_ORGNZ": ["NUM_ORGNZ", "num_orgnz"],
    "HOR_ATULZ": ["HOR_ATULZ", "hor_atulz", "DAT_ATULZ", "dat_atulz"],
}
REMAP_ALIASES = {
    "Cd": ["Cd", "cd", "cpf_origem"],
    "CdTratado": ["CdTratado", "cd_tratado", "cpf_destino"],
}
EXCLUSION_ALIASES = {
    "Cd": ["Cd", "cd", "cpf"],
    "Contrt19": ["Contrt19", "contrt19", "Contrt"],
}


def _format_of(path: str) -> str:
    p = path.lower().rstrip("/")
    if p.endswith(".parquet") or "parquet" in p.rsplit("/", 1)[-1]:
        return "parquet"
    if p.endswith(".json") or p.endswith(".jsonl") or "json" in p.rsplit("/", 1)[-1]:
        return "json"
    return "csv"


def lookup_scan(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a lookup as Parquet, JSON lines or headed, quoted CSV (the default),
    chosen by ``fmt`` or by the path's suffix or folder name; every column as text."""
    kind = fmt or _format_of(path)
    if kind == "parquet":
        df = spark.read.parquet(path)
    elif kind == "json":
        df = spark.read.option("primitivesAsString", "true").option("mode", "FAILFAST").json(path)
    else:
        # Only an unquoted empty field is NULL; the null mark itself is a character that no text holds.
        df = spark.read.options(header="true", quote='"', escape='"', nullValue="\0", mode="FAILFAST").csv(path)
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (a file, folder or glob) names at least one entry."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def find_lookup(spark: SparkSession, folder: str, name: str) -> str | None:
    """Path of the lookup ``name`` in ``folder``, whichever format it has."""
    paths = (os.path.join(folder, name + suffix) for suffix in (".parquet", ".json", ".jsonl", ".csv"))
    return next((path for path in paths if path_exists(spark, path)), None)


def optional_lookup(spark: SparkSession, path: str, columns: list[str], fmt: str | None = None) -> DataFrame:
    """A lookup that may be absent: a missing path gives an empty table with
    ``columns`` as text, so joins still resolve; other read errors fail."""
    if not path_exists(spark, path):
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        return spark.createDataFrame([], schema)
    return lookup_scan(spark, path, fmt)


def resolve_columns(df: DataFrame, aliases: dict[str, list[str]], keep_others: bool = False) -> DataFrame:
    """Canonical text columns: each the first non-NULL of its aliases that
    exist in ``df`` (NULL when none exists)."""
    present = set(df.columns)
    cols = []
    for name, candidates in aliases.items():
        found = [F.col(f"`{c}`").cast("string") for c in candidates if c in present]
        value = F.coalesce(*found) if len(found) > 1 else (found[0] if found else F.lit(None).cast("string"))
        cols.append(value.alias(name))
    if keep_others:
        cols += [F.col(f"`{c}`") for c in df.columns if c not in aliases]
    return df.select(*cols)


LOOKUP_ALIASES = {
    "runoff_list": RUNOFF_ALIASES,
    "blocked_list": BLOCKED_ALIASES,
    "reneg_dump": RENEG_ALIASES,
    "id_remap": REMAP_ALIASES,
    "exclusion_rules": EXCLUSION_ALIASES,
}


def read_lookup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An optional lookup of the run folder with its columns resolved by alias."""
    aliases = LOOKUP_ALIASES[name]
    raw = optional_lookup(spark, find_lookup(spark, folder, name) or os.path.join(folder, name), list(aliases))
    return resolve_columns(raw, aliases)
