"""Sinks: checkpointed fact table, date-partitioned tables, ordered text documents.

Every write goes through Spark's commit protocol, so a failed or stopped job
leaves no partial output under the target; a rerun overwrites exactly the
partitions it produces (dynamic partition overwrite) and never appends.
"""

from __future__ import annotations

import logging
import os

from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def write_partitioned(df: DataFrame, path: str, keys: list[str], fmt: str = "parquet", **options) -> None:
    """Overwrite only the partitions of ``keys`` present in ``df``; other
    partitions of ``path`` stay as they are."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)


def _leaves(spark: SparkSession, path: str, key: str, values: list[str]) -> dict[str, frozenset[str]]:
    """Part files of each innermost folder below the partitions ``values`` of ``path``."""
    jvm, found = spark._jvm, {}
    for value in values:
        folder = jvm.org.apache.hadoop.fs.Path(path, jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString(key, value))
        fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        files = fs.listFiles(folder, True) if fs.exists(folder) else None
        while files and files.hasNext():
            part = files.next().getPath()
            if part.getName().startswith("part-"):
                found.setdefault(part.getParent().toString(), set()).add(part.getName())
    return {leaf: frozenset(parts) for leaf, parts in found.items()}


def replace_partitions(df: DataFrame, path: str, key: str, values: list[str], keys: list[str] | None = None, fmt: str = "parquet", **options) -> None:
    """Write the rows whose ``key`` is among ``values`` in place of all that ``path`` held for them.

    Spark stages the new rows and swaps partitions once all are written, so a run that
    is stopped while writing leaves the old ones readable.  Then partitions that
    the run did not produce again are emptied; other values of ``key`` stay as they are.
    """
    spark, keys = df.sparkSession, keys or []
    old = _leaves(spark, path, key, values)
    write_partitioned(df.where(F.col(key).isin(values)), path, [key, *keys], fmt, **options)
    none = spark.createDataFrame([], df.drop(key, *keys).schema)
    for leaf, parts in _leaves(spark, path, key, values).items():
        if parts == old.get(leaf):
            none.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**options).format(fmt).save(leaf)


def replace_dates(df: DataFrame, path: str, dates: list[str], keys: list[str] | None = None, fmt: str = "parquet", **options) -> None:
    """``replace_partitions`` for reporting dates."""
    replace_partitions(df, path, "dt_data", dates, keys, fmt, **options)


def checkpoint_table(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Write ``df`` partitioned by ``keys`` and read it back with the same schema.

    Reading with the written schema keeps partition values as text, so a key
    such as ``01062026`` keeps its leading zero.
    """
    schema = df.schema
    write_partitioned(df, path, keys)
    return df.sparkSession.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_documents(
    rows: DataFrame,
    path: str,
    doc_keys: list[str],
    order: list[str],
    text: str = "text",
    partitions: int | None = None,
    one_file: bool = False,
    whole_path: bool = False,
) -> None:
    """Write ordered text documents, one folder per value of ``doc_keys``.

    Rows are range-partitioned on (document keys, order) and sorted inside
    each partition, so every task writes a contiguous slice of one or more
    documents.  Then ``join_parts`` makes each document one file where the file system
    can; elsewhere its part files in name order are the document.  No document passes
    through a single task or the driver.  ``order`` columns must give a total order inside a document.
    With ``one_file`` a document is one file, written by one task: for lists
    that are small beside the data.  With ``whole_path`` all documents that ``path``
    held are replaced, not only those written again.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*doc_keys, *order]
    ranges = [F.col(c).asc_nulls_first() for c in sort_cols]
    dealt = rows.repartition(n, *doc_keys) if one_file else rows.repartitionByRange(n, *ranges)
    ordered = dealt.sortWithinPartitions(
        *[F.col(c).asc_nulls_first() for c in sort_cols]
    )
    (
        ordered.select(*doc_keys, text)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole_path else "dynamic")
        .partitionBy(*doc_keys)
        .text(path)
    )
    join_parts(spark, path)


def replace_documents(rows: DataFrame, path: str, dates: list[str], keys: list[str], order: list[str], text: str = "text") -> None:
    """``write_documents`` in place of all documents that ``path`` held for ``dates``."""
    for date in dates:
        write_documents(rows.where(F.col("dt_data") == date), os.path.join(path, f"dt_data={date}"), keys, order, text, whole_path=True)


def document_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Part files of every document under ``path`` in concatenation order:
    (document folder, part number, file path, bytes)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    rows = []
    if fs.exists(hpath):
        it = fs.listFiles(hpath, True)
        while it.hasNext():
            st = it.next()
            p = st.getPath()
            name = p.getName()
            if name.startswith("part-"):
                rows.append((p.getParent().toString(), name, p.toString(), int(st.getLen())))
    rows.sort()
    out = []
    last = None
    n = 0
    for folder, _name, full, size in rows:
        n = n + 1 if folder == last else 0
        last = folder
        out.append((folder, n, full, size))
    schema = T.StructType(
        [
            T.StructField("document", T.StringType()),
            T.StructField("part", T.IntegerType()),
            T.StructField("file", T.StringType()),
            T.StructField("bytes", T.LongType()),
        ]
    )
    return spark.createDataFrame(out, schema)


def join_parts(spark: SparkSession, path: str) -> bool:
    """Make each document under ``path`` a single file, by the file system's own concatenation.

    That moves no data: the first part takes over the blocks of the others.  Where the
    file system cannot do it, the parts stay as they are, in order, and the result is False.
    """
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    files, documents = fs.listFiles(root, True), {}
    while files.hasNext():
        part = files.next().getPath()
        if part.getName().startswith("part-"):
            documents.setdefault(part.getParent().toString(), []).append(part)
    for folder, parts in documents.items():
        first, *others = sorted(parts, key=lambda p: (int(p.getName().split("-")[1]), p.getName()))
        if others:
            rest = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(others))
            for n, part in enumerate(others):
                rest[n] = part
            try:
                fs.concat(first, rest)
            except (Py4JJavaError, UnsupportedOperationException) as error:
                log.info("%s stays in %d parts: %s", folder, len(parts), error)
                return False
    return True
