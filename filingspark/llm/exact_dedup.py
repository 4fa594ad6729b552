"""Exact duplicates by a Bloom filter of repeated texts.

Most texts occur once, so grouping all of them by their content moves data for
nothing.  The first pass counts, for two slots per text hash, whether a slot is
hit more than once, and packs the answers into a bit filter of bounded size.
The second pass looks every row up: a text with a slot of its own occurs once
and passes straight through, and only the others are shuffled and compared by
their SHA-256.  A filter too small for the data lets more rows through to the
comparison; it never changes the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from filingspark.llm.text import stored, whole_text
from filingspark.operators.joins import lookup_join

# The filter has 8 to 16 slots per row, and at most this many bits (64 MB).
MOST_BITS = 1 << 29


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space."""
    return F.regexp_replace(whole_text(text), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def text_hash(sha256: Column) -> Column:
    return F.xxhash64(sha256)


def _slots(hash_: Column, bits: int) -> list[Column]:
    return [h.bitwiseAND(F.lit(bits - 1)) for h in (hash_, F.shiftrightunsigned(hash_, 32))]


class RepeatFilter:
    """Tells which hashes may occur more than once among those it was made from."""

    def __init__(self, hashes: DataFrame, most_bits: int = MOST_BITS):
        """``hashes`` has one column of 64-bit hashes and is read twice."""
        (name,) = hashes.columns
        rows = hashes.count()
        self.bits = min(max(1 << (8 * rows).bit_length(), 1 << 15), most_bits)
        hit = hashes.select(F.explode(F.array(*_slots(F.col(name), self.bits))).alias("slot"))
        again = hit.groupBy("slot").count().where("count > 1").select((F.col("slot") + 1).alias("slot"))  # bitmaps count from 1
        packed = again.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap"))
        bitmap = np.zeros(self.bits // 8, dtype=np.uint8)
        for row in packed.toLocalIterator():  # together at most bits / 8 bytes
            first = 4096 * (row["bucket"] - 1)
            bitmap[first : first + 4096] = np.frombuffer(row["bitmap"], dtype=np.uint8)[: len(bitmap) - first]
        self.bitmap = hashes.sparkSession.sparkContext.broadcast(bitmap)

    def may_repeat(self, hash_: Column) -> Column:
        bits, bitmap = self.bits, self.bitmap

        @arrow_udf("boolean")
        def looked_up(hashes: pa.Array) -> pa.Array:
            h = hashes.to_numpy(zero_copy_only=False).view(np.uint64)
            both = np.ones(len(h), dtype=bool)
            for slot in (h & np.uint64(bits - 1), (h >> np.uint64(32)) & np.uint64(bits - 1)):
                both &= (bitmap.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            return pa.array(both)

        return looked_up(hash_)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) the group of equal texts it is in.

    Columns: doc_id, ``keep_id`` (smallest id of the group), ``group_size``, ``kept``
    (whether it is that row) and ``text_sha256`` of the normalised text.  A null
    text equals the empty one.  Rows that repeat an id count separately but stand
    for one document, so they share ``kept``; a null id counts as larger than any other.
    """
    keys = stored(docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256")), "text_hashes")
    repeats = RepeatFilter(keys.select(text_hash(F.col("text_sha256")).alias("hash")))
    marked = stored(keys.withColumn("repeats", repeats.may_repeat(text_hash(F.col("text_sha256")))), "marked_hashes")
    again = marked.where("repeats").drop("repeats")
    groups = stored(again.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "text_groups")
    single = marked.where("not repeats").select("doc_id", "text_sha256", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    found = single.unionByName(lookup_join(again, groups, "text_sha256", "inner"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the smallest doc_id.

    All columns stay as they are.  Of several rows with that same id, one stays.
    """
    row = docs.select(F.struct("*").alias("row"))
    hashed = row.withColumn("sha", F.unhex(F.sha2(normalised(F.col("row.text")), 256)))
    repeats = RepeatFilter(stored(hashed.select(text_hash(F.col("sha")).alias("hash")), "text_hashes"))
    marked = hashed.withColumn("repeats", repeats.may_repeat(text_hash(F.col("sha"))))
    id_order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"))
    first = marked.where("repeats").groupBy("sha").agg(F.min_by("row", id_order).alias("row"))
    return marked.where("not repeats").select("row").unionByName(first.select("row")).select("row.*")
