"""Reading the run's input tables from a folder of Parquet tables.

A run folder holds one Parquet table per input: the filing documents as text
lines, the fixed-width account file as lines, the renegotiation dump and the
small lookup files.  Only the columns a query touches are read, so Catalyst
prunes the scan to them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from filingspark.sources.lookups import path_exists

FILING_LINES = "filing_lines"
ACCOUNT_LINES = "account_lines"
DELIVERY_LINES = "delivery_lines"
INTERIM_DELIVERY_LINES = "interim_delivery_lines"
WIDE_FILING_LINES = "wide_filing_lines"
RENEG_DUMP = "reneg_dump"
ID_REMAP = "id_remap"
EXCLUSION_RULES = "exclusion_rules"
RUNOFF_LIST = "runoff_list"
BLOCKED_LIST = "blocked_list"

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; a missing table is an error."""
    return spark.read.parquet(table_path(folder, name))


def read_lines(spark: SparkSession, folder: str, name: str, *optional: str) -> DataFrame:
    """Read a text-lines table (file_name, line_no, line, line_id) with a fixed schema,
    together with those of the ``optional`` ones that the folder has."""
    more = [path for path in (table_path(folder, o) for o in optional) if path_exists(spark, path)]
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(folder, name), *more)
