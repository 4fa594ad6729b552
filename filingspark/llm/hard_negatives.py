"""Hard negatives for contrastive training, by a secondary sort.

For an anchor, a positive is one of its best-scoring rows of the same label.  A hard
negative has another label and a score a little under the positive's: close enough to
teach something, far enough not to be a mislabelled positive.

All rows are scored against blocks of anchors, and each task names the pairs that can
matter.  A pair is packed into one key of anchor, falling score and id.  The keys are
partitioned by anchor and sorted by the shuffle, so an iterator that reads them in order
opens a window at each positive and passes negatives on as they come.  It remembers
the open windows alone, never the rows of an anchor.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingspark.llm.text import stored
from filingspark.llm.vectors import is_finite, matrix

# Anchors scored in one pass over the rows; their vectors are broadcast.
ANCHORS_AT_ONCE = 4096
# Scores that a task holds at a time.
SCORES_AT_ONCE = 1 << 22
# Scores and places in a batch share 64 bits up to this score; larger ones are sorted as Python numbers.
LARGEST_PACKED = 1 << 40

RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
_KEY = np.dtype([("anchor", ">u4"), ("score", ">u8"), ("negative", "u1"), ("id", ">u8")])
_UNPACKED = struct.Struct(">IQBQ").unpack
_SIGN = 1 << 63


def _keys(anchors: np.ndarray, scores: np.ndarray, negative: bool, ids: np.ndarray) -> pa.Array:
    """Keys whose bytes sort by anchor, falling score, positives first, and id."""
    keys = np.empty(len(ids), dtype=_KEY)
    keys["anchor"], keys["negative"] = anchors, negative
    keys["score"] = (~scores.astype(np.int64)).view(np.uint64) ^ np.uint64(_SIGN)
    keys["id"] = ids.astype(np.int64).view(np.uint64) ^ np.uint64(_SIGN)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(_KEY.itemsize), len(keys), [None, pa.py_buffer(keys.tobytes())]).cast(pa.binary())


def _percent(scores: np.ndarray, share: int) -> np.ndarray:
    """``share`` percent of the scores, rounded down, without leaving 64 bits."""
    return scores // 100 * share + scores % 100 * share // 100


def _parts(batch: pa.RecordBatch, anchors: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and scores (a row for each anchor) of a batch in parts, each ordered by id."""
    ids = batch["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    labels, vectors = batch["label"].to_numpy(), matrix(batch["vector"], anchors["vectors"].shape[1])
    for part in np.array_split(order, len(order) * len(anchors["ids"]) // SCORES_AT_ONCE + 1) if len(order) else ():
        a, b = anchors["vectors"], vectors[part]
        if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] >= LARGEST_PACKED:
            to_int = np.vectorize(int, otypes=[object])
            yield ids[part], labels[part], to_int(a) @ to_int(b).T
        else:
            yield ids[part], labels[part], (a @ b.T).astype(np.int64)  # whole numbers, exact in doubles


def _ranked(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Numbers that order each anchor's rows by score and, among equal ones, falling id."""
    return scores * len(ids) + np.arange(len(ids))[::-1]


def _best_positives(rows: DataFrame, anchors: Broadcast, positives: int) -> DataFrame:
    """The first ``positives`` rows of each anchor's own label: anchor (its number), score, id."""

    def of_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = anchors.value
        for batch in batches:
            for ids, labels, scores in _parts(batch, known):
                order = _ranked(scores, ids)
                lowest = order.min() - 1
                order[(known["labels"][:, None] != labels) | (known["ids"][:, None] == ids)] = lowest
                few = min(positives, len(ids))
                at = np.argpartition(order, len(ids) - few, axis=1)[:, len(ids) - few :]
                anchor, column = np.nonzero(np.take_along_axis(order, at, axis=1) > lowest)
                row = at[anchor, column]
                yield pa.record_batch([pa.array(anchor), pa.array(scores[anchor, row].astype(np.int64)), pa.array(ids[row])], names=["anchor", "score", "id"])

    found = rows.mapInArrow(of_task, "anchor bigint, score bigint, id bigint")
    first = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)


def _near_negatives(rows: DataFrame, anchors: Broadcast, windows: Broadcast, negatives: int) -> DataFrame:
    """Keys of all rows that can be among the first ``negatives`` of a window: those of each batch."""

    def of_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (owner, low, high) = anchors.value, windows.value
        for batch in batches:
            for ids, labels, scores in _parts(batch, known):
                order = _ranked(scores, ids)
                out = (known["labels"][:, None] == labels) | (known["ids"][:, None] == ids)
                order[out] = order.min() - 1
                by_order = np.argsort(order, axis=1)
                order = np.take_along_axis(order, by_order, axis=1)
                # The window's rows end before the first one above it and begin some places earlier.
                end = np.array([np.searchsorted(order[a], (int(h) + 1) * len(ids)) for a, h in zip(owner, high)], dtype=np.int64)
                place = end[:, None] - 1 - np.arange(negatives)
                row = by_order[owner[:, None], np.maximum(place, 0)]
                inside = (place >= 0) & (scores[owner[:, None], row] >= low[:, None]) & ~out[owner[:, None], row]
                pairs = np.unique(np.stack([np.broadcast_to(owner[:, None], row.shape)[inside], row[inside]]), axis=1)
                yield pa.record_batch([_keys(pairs[0], scores[pairs[0], pairs[1]], True, ids[pairs[1]])], names=["key"])

    return rows.mapInArrow(of_task, "key binary")


def _in_windows(keys: Iterable[tuple[bytes, None]], ids: Broadcast, negatives: int, low: int, high: int) -> Iterator[tuple]:
    """Reads sorted keys, opens a window at each positive and emits its negatives."""
    anchor, opened = None, []
    for key, _ in keys:
        at, score, negative, other = _UNPACKED(key)
        score, other = ~(score - _SIGN), other - _SIGN
        if at != anchor:
            anchor, opened = at, []
        if not negative:
            opened.append([other, score, 0])
            continue
        opened = [w for w in opened if w[2] < negatives and 100 * score >= low * w[1]]
        for window in opened:
            if 100 * score <= high * window[1]:
                window[2] += 1
                yield int(ids.value["ids"][at]), window[0], window[2], other, window[1], score


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its first ``positives`` rows of the same label, the first
    ``negatives`` rows of another label that score ``low`` to ``high`` percent of the positive.

    ``rows`` has vec_id, label and ``vector``, an array of doubles that are whole numbers, and is
    read several times.  Scores are inner products; higher ones come first, ties by smaller id.
    Rows with a null id or label, or a vector that is null or not finite, take no part.  Shorter
    vectors count as ending in zeros.  Rows that repeat an id are rows of their own, but
    neither positives nor negatives of an anchor of that id.  No anchors give no rows.

    Returns anchor_id, positive_id, ``rank`` (from 1), negative_id and both scores.
    """
    spark = rows.sparkSession
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector")))
    usable = stored(usable.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<double>"), is_anchor.alias("anchor")), "scored_vectors")
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    compared, found = usable.drop("anchor"), []
    for block in batched(usable.where("anchor").toLocalIterator(), ANCHORS_AT_ONCE):
        vectors = np.zeros((len(block), width))
        for n, row in enumerate(block):
            vectors[n, : len(row["vector"])] = row["vector"]
        anchors = spark.sparkContext.broadcast({"ids": np.array([r["vec_id"] for r in block]), "labels": np.array([r["label"] for r in block]), "vectors": vectors})
        best = stored(_best_positives(compared, anchors, positives), "positives")
        table = best.select("anchor", "score").toArrow()  # at most ``positives`` rows for each anchor of the block
        owner, score = (table[c].to_numpy().astype(np.int64) for c in ("anchor", "score"))
        windows = spark.sparkContext.broadcast((owner, -_percent(-score, low), _percent(score, high)))
        opening = best.mapInArrow(lambda batches: (pa.record_batch([_keys(b["anchor"].to_numpy(), b["score"].to_numpy(), False, b["id"].to_numpy())], names=["key"]) for b in batches), "key binary")
        keys = opening.unionByName(_near_negatives(compared, anchors, windows, negatives)).rdd.map(lambda row: (bytes(row[0]), None))
        in_order = keys.repartitionAndSortWithinPartitions(n_partitions, lambda key: int.from_bytes(key[:4]))
        mined = in_order.mapPartitions(lambda some, ids=anchors: _in_windows(some, ids, negatives, low, high))
        found.append(stored(spark.createDataFrame(mined, RESULT, verifySchema=False), "hard_negatives"))
        anchors.destroy()
        windows.destroy()
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], RESULT)
