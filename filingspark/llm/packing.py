"""Packing documents into token sequences of one length, with little padding.

Documents are encoded once and cut into pieces of at most a window.  Only the
histogram of piece lengths, at most one number per length, decides the layout:
non-negative least squares finds how often each short combination of lengths
that fills a window exactly should be repeated, the repeats are rounded to
what the histogram holds, and the pieces left over are laid end to end and cut
at window ends.  Most documents therefore stay whole, and only the very last
sequence can need padding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingspark.llm.text import stored, whole_text
from filingspark.llm.tokens import byte_tokens
from filingspark.operators.joins import broadcast_if_small

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, part int, nth bigint"
PACKED = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint"


def combinations(window: int, most: int = 4) -> list[np.ndarray]:
    """Combinations of up to ``most`` lengths that add up to the window: the
    window itself, all pairs, and several equal lengths with one that fills up."""
    found = [np.array([window])] + [np.array([a, window - a]) for a in range(1, window // 2 + 1)]
    for equal in range(2, most):
        found += [np.array([a] * equal + [window - equal * a]) for a in range(1, (window - 1) // equal + 1)]
    return found


def solve_repeats(combos: list[np.ndarray], histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeats of the combinations whose lengths come closest to the
    histogram in least squares, by accelerated projected gradient steps."""
    column = np.repeat(np.arange(len(combos)), [len(c) for c in combos])
    row = np.concatenate(combos)
    scale = max(histogram.max(), 1)
    goal = histogram / scale
    fill = lambda x: np.bincount(row, x[column], len(goal))
    back = lambda y: np.bincount(column, y[row], len(combos))
    direction = np.ones(len(combos))
    for _ in range(20):  # power iteration: the largest curvature bounds the step
        direction = back(fill(direction))
        direction /= np.linalg.norm(direction)
    step = 0.95 / np.linalg.norm(back(fill(direction)))
    x = y = np.zeros(len(combos))
    pace = 1.0
    for _ in range(steps):
        new = np.maximum(0, y - step * back(fill(y) - goal))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        x, y, pace = new, new + (pace - 1) / faster * (new - x), faster
    return x * scale


@dataclass
class Layout:
    """Where the n-th piece of each length goes.

    Slots are sorted by length and first piece.  Piece ``first + k`` of a slot
    goes to sequence ``sequence + k`` at ``offset``; in slots of left-over pieces
    it starts ``k * length`` tokens behind ``offset`` in a run of windows that
    begins with ``sequence``.
    """

    window: int
    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    left_over: np.ndarray

    def place(self, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset at which pieces start; one may reach over the end of its window."""
        slot = np.empty(len(length), dtype=np.int64)
        for value in np.unique(length):
            low, high = np.searchsorted(self.length, [value, value + 1])
            here = length == value
            slot[here] = low - 1 + np.searchsorted(self.first[low:high], nth[here], "right")
        k = nth - self.first[slot]
        behind = self.offset[slot] + k * length
        left = self.left_over[slot]
        return self.sequence[slot] + np.where(left, behind // self.window, k), np.where(left, behind % self.window, self.offset[slot])


def plan_layout(histogram: np.ndarray, window: int) -> Layout:
    """Layout of pieces of which ``histogram[n]`` have length n."""
    left = histogram.astype(np.int64).copy()
    used = np.zeros(window + 1, dtype=np.int64)
    slots, sequence = [], 0
    combos = [c for c in combinations(window) if (histogram[c] > 0).all()]
    wanted = solve_repeats(combos, histogram) if combos else np.zeros(0)
    for at in np.argsort(-wanted, kind="stable"):
        lengths, times = np.unique(combos[at], return_counts=True)
        repeats = int(min(np.rint(wanted[at]), (left[lengths] // times).min()))
        if repeats:
            offset = 0
            for length in combos[at]:
                slots.append((length, used[length], sequence, offset, False))
                used[length] += repeats
                offset += length
            left[lengths] -= times * repeats
            sequence += repeats
    behind = 0
    for length in np.flatnonzero(left)[::-1]:  # longest first, end to end
        slots.append((length, used[length], sequence, behind, True))
        behind += int(length * left[length])
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 5).T
    return Layout(window, *table[:4], table[4].astype(bool))


def token_pieces(docs: DataFrame, tokenizer_file: str, window: int, end_id: int) -> DataFrame:
    """Documents as token pieces of at most ``window`` ids, each document closed by ``end_id``.
    ``nth`` numbers the pieces of one length within their task (``part``)."""

    def cut(batches):
        tokens, part = byte_tokens(tokenizer_file), TaskContext.get().partitionId()
        seen = np.zeros(window + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(tokens.encode(text.as_py()), end_id).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((doc_id, start, len(piece), len(ids), piece.tobytes(), part, seen[len(piece)]))
                    seen[len(piece)] += 1
            names = [field.split()[0] for field in PIECES.split(", ")]
            kinds = [pa.int64()] * 4 + [pa.binary(), pa.int32(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), whole_text(F.col("text")).alias("text")).mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer_file: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Packs the texts of ``docs`` (doc_id, text) into sequences of ``window`` tokens.

    One row per piece: its document, ``start`` and ``length`` in the document's
    ids, ``doc_tokens``, the ``ids`` (little-endian unsigned 32-bit integers), and
    its ``sequence_id`` and ``offset`` there.  The pieces of a sequence follow each
    other without gaps.  A null or empty text is just its end id; rows that repeat
    a document are packed as often as they occur; no rows give no sequence.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, window, end_id), "token_pieces")
    counts = pieces.groupBy("part", "length").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(counts.select("part", "length", "count", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")), "piece_counts")
    histogram = np.zeros(window + 1, dtype=np.int64)
    for row in before.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most a row per length
        histogram[row["length"]] = row["n"]
    layout = plan_layout(histogram, window)

    def placed(batches):
        for batch in batches:
            length, nth = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "nth"))
            sequence, offset = layout.place(length, nth)
            # A piece that reaches over the end of its window goes on in the next one.
            here = np.minimum(length, window - offset)
            cut = np.flatnonzero(here < length)
            rows = np.concatenate([np.arange(len(length)), cut])
            skip = np.concatenate([np.zeros(len(length), dtype=np.int64), here[cut]])
            size = np.concatenate([here, (length - here)[cut]])
            ids = batch["ids"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(rows)),
                    pa.array(batch["start"].to_numpy(zero_copy_only=False)[rows] + skip),
                    pa.array(size),
                    batch["doc_tokens"].take(pa.array(rows)),
                    pa.array([ids[r][4 * a : 4 * (a + n)] for r, a, n in zip(rows, skip, size)], pa.binary()),
                    pa.array(np.concatenate([sequence, sequence[cut] + 1])),
                    pa.array(np.concatenate([offset, np.zeros(len(cut), dtype=np.int64)])),
                ],
                names=[field.split()[0] for field in PACKED.split(", ")],
            )

    ranked = pieces.join(broadcast_if_small(before.select("part", "length", "before")), ["part", "length"])
    return ranked.select("doc_id", "start", "length", "doc_tokens", "ids", (F.col("nth") + F.col("before")).alias("nth")).mapInArrow(placed, PACKED)
