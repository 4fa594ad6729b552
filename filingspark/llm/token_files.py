"""Token ids as Parquet files from which ranges of documents can be read.

Files hold the documents in ascending order of their id, one list of token ids
per row.  Ids are dictionary-encoded (a vocabulary fits one dictionary page),
numbers are delta-encoded, row groups have a set size, and the page index lets
readers skip pages.  Counts and positions lie in columns of their own, so
questions about them read no tokens.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from filingspark.llm.text import whole_text
from filingspark.llm.tokens import word_tokens

COLUMNS = "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, tokens array<int>"

# Writer settings: version 2 pages (delta encoding of numbers), a dictionary for the ids alone.
WRITER = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, row_group_bytes: int = 32 << 20, page_rows: int = 2000) -> None:
    """Encodes the texts of ``docs`` (doc_id, text), closes each with ``end_id`` and
    writes them to ``path`` in ascending order of doc_id.

    A null id comes first, a null or empty text is just its end id, and rows with
    the same id are ordered by their text.  Other columns are not written.
    """

    def encoded(batches):
        tokens, part, start = word_tokens(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [np.append(tokens.encode(t.as_py()), np.uint32(end_id)) for t in batch["text"]]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int64)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(len(ids), part), pa.int32()), pa.array(start + ends[:-1]), pa.array(np.diff(ends)), lists],
                names=[field.split()[0] for field in COLUMNS.split(", ")],
            )
            start += int(ends[-1])

    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), whole_text(F.col("text")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    settings = WRITER | {"parquet.block.size": row_group_bytes, "parquet.page.row.count.limit": page_rows}
    ordered.mapInArrow(encoded, COLUMNS).write.options(**settings).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``tokens``.  Columns that are not used are not read."""
    files = spark.read.schema(COLUMNS).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # a row per file
    before = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    start = (F.col("before") + F.col("start_in_part")).alias("start")
    return files.join(F.broadcast(before), "part").select("doc_id", start, "n_tokens", "tokens")


def id_checksums(documents: DataFrame) -> DataFrame:
    """``documents`` with ``ids_crc32``, the CRC-32 of their token ids as little-endian
    unsigned 32-bit integers, in place of the ids."""
    @arrow_udf("bigint")
    def checksum(tokens: pa.Array) -> pa.Array:
        raw = memoryview(tokens.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
        ends = 4 * tokens.offsets.to_numpy().astype(np.int64)
        return pa.array([zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    return documents.withColumn("ids_crc32", checksum("tokens")).drop("tokens")
