"""Column expressions and work tables that the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark.plans.lineage import new_work_dir

# A word is a longest run without space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^ \t-\r]+"


def whole_text(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order."""
    return F.regexp_extract_all(whole_text(text), F.lit(WORD), F.lit(0))


def once(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed a single time, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new work table in the shared folder and read back.

    Later steps then neither repeat its work nor depend on the executors that
    did it, and plans see its true size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
