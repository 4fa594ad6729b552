"""Near duplicates by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit among the hashes of the
text's shingles, so similar texts differ in few bits.  Fingerprints within
``max_bits`` differing bits are linked, and linked ones form components.

To find links without comparing all pairs, fingerprints are cut into blocks.  Two
that differ in at most d bits agree in all but d of the blocks, so they meet in
a bucket of equal blocks, where the distance is verified.  A bucket of many
similar fingerprints would again give all its pairs.  There each fingerprint
names the points one bit away instead: two within two bits have such a point in
common, and a point has at most 65 fingerprints.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from filingspark.llm.components import connected_components
from filingspark.llm.text import stored, whole_text
from filingspark.operators.joins import broadcast_if_small, lookup_join

HASH_SEED = 42
BLOCKS = 5
# Buckets with more fingerprints than this are linked by common points.
CROWDED = 50


def fingerprint_of(text: str, shingle: int = 3) -> int:
    """The fingerprint of one text; a text without words has fingerprint zero."""
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    grams = zip(*(words[n:] for n in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(HASH_SEED)), dtype="<u8")
    total = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 255 * 256):
        part = hashes[start : start + 255 * 256]
        part = np.concatenate([part, np.zeros(-len(part) % 255, dtype="<u8")])
        # One byte per bit; eight of them are added at a time, 255 rows without overflow.
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 255, 8)
        total += bits.sum(axis=1).view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Fingerprints of texts as signed 64-bit integers."""

    @arrow_udf("bigint")
    def computed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(t.as_py(), shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return computed(whole_text(text))


def _block_masks(max_bits: int, blocks: int) -> list[int]:
    """Masks of the blocks in which two fingerprints can agree; the last holds what remains of 64 bits."""
    edges = [64 * n // blocks for n in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [reduce(int.__or__, some) for some in combinations(block, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(fingerprints: DataFrame, max_bits: int = 2, blocks: int = BLOCKS, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) between fingerprints with which the components are those of all
    pairs within ``max_bits`` (at most 2) differing bits.  ``fingerprints`` has the
    column fp without repeated values and is read more than once."""
    if not 0 <= max_bits <= 2:
        raise ValueError("common points need a distance of at most 2 bits")
    keys = F.array(*[F.struct(F.lit(n).alias("n"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for n, m in enumerate(_block_masks(max_bits, blocks))])
    held = fingerprints.select("fp", F.explode(keys).alias("k")).select("fp", "k.n", "k.key")
    sizes = stored(held.groupBy("n", "key").count().where("count > 1"), "buckets")
    shared = stored(held.join(broadcast_if_small(sizes), ["n", "key"]), "bucketed")
    few = shared.where(F.col("count") <= crowded)
    other = few.select("n", "key", F.col("fp").alias("b"))
    close = (F.col("fp") < F.col("b")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("b"))) <= max_bits)
    pairs = few.join(other, (few["n"] == other["n"]) & (few["key"] == other["key"]) & close).select(F.col("fp").alias("a"), "b")
    return pairs.unionByName(_links_by_points(shared.where(F.col("count") > crowded).select("fp").distinct(), max_bits)).distinct()


def _links_by_points(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints that name the same point, one bit or less away."""
    if max_bits == 0:
        return fingerprints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).where("false")
    flips = [1 << n for n in range(63)] + [-(1 << 63)]
    points = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(f)) for f in flips])
    named = fingerprints.select("fp", F.explode(points).alias("point"))
    met = named.groupBy("point").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
    # All that name a point are within two bits of each other, but only within one bit of the point.
    hub = F.array_min("fps") if max_bits == 2 else F.col("point")
    return met.where(F.array_contains("fps", hub)).select(hub.alias("a"), F.explode("fps").alias("b")).where("a <> b")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) its ``fingerprint`` (signed 64-bit) and
    ``component_id``, the smallest doc_id it is linked to directly or through others.

    Null and empty texts have fingerprint zero and link like any other.  Rows with a
    null id take part; a component of such rows alone has a null component_id.
    """
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")), "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    roots = connected_components(near_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = stored(lookup_join(distinct, roots, "fp").select("fp", "first", F.coalesce("root", "fp").alias("root")), "rooted")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = stored(rooted.join(smallest, "root").select("fp", "component_id"), "members")
    return lookup_join(marked, members, "fp", "inner").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each component: that with the smallest doc_id.

    All columns stay as they are.  Rows with the same id are one document, which stays if
    any of its texts is the one that stands for a component, so no text is lost; rows with
    a null id are kept, as nothing tells them apart.
    """
    stands = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stands")
    dropped = near_duplicates(docs, shingle, max_bits).where("doc_id is not null").groupBy("doc_id").agg(stands).where("not stands").select("doc_id")
    return docs.join(broadcast_if_small(stored(dropped, "near_duplicates")), "doc_id", "left_anti").select(*docs.columns)
