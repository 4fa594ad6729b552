"""Mixing sources to target weights.

Every source gets a share of the mix by its weight, but at most so many epochs
of itself.  What a small source cannot take is shared among the others by
weight, until none is above its limit: the water-filling problem, solved here
in closed form by window functions over one row per source.

A source whose target is 1.3 times its size is repeated once as a whole, and
documents in a seeded order fill the remaining 0.3.  Word counts take the last of
them in part, so they meet the target to the word; the mixed documents themselves
stay whole.  The plan is one small row per
source with the place in that order where the last repetition ends.  Documents
only compare their own place with it, so a source of any size needs neither a
sort nor a shuffle of its texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingspark.llm.text import stored, words
from filingspark.operators.joins import broadcast_if_small

WEIGHTS = (5, 2, 1)
SLICE_BITS = 12


def seeded_place(doc_id: Column, seed: int) -> Column:
    """A document's place in the seeded order of its source."""
    return F.xxhash64(F.lit(seed), doc_id)


def _slice(place: Column) -> Column:
    return F.shiftright(place, 64 - SLICE_BITS)


def fill_targets(sources: DataFrame, share: float, most_epochs: float) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: shares of ``share`` times all
    sizes by weight, none above ``most_epochs`` times its source's size."""
    # In the order in which a rising level reaches the limits, all sources before one are at theirs.
    rising = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before, onward = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    limits = sources.withColumn("limit", F.col("source_size") * F.lit(float(most_epochs)))
    left = F.lit(share) * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = limits.withColumn("level", left / F.sum("weight").over(onward))
    settled = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    # Levels only fall after the first one that stays below its limit.
    level = F.max(settled).over(Window.partitionBy())
    return levels.select(*sources.columns, F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


def _where_rest_ends(parts: DataFrame, rests: DataFrame, order: str) -> DataFrame:
    """Per source the part (source, ``order``, size), by that order, in which its ``rest``
    is used up, with what is left of the rest there."""
    earlier = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    running = parts.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    met = running.alias("p").join(broadcast_if_small(rests).alias("r"), F.expr("p.source <=> r.source"))
    ends = met.where("before < rest and rest <= before + size")
    return ends.select("p.source", order, "size", (F.col("rest") - F.col("before")).alias("rest"))


def mixing_plan(sized: DataFrame, share: float = 1.5, most_epochs: float = 2.0, weights: tuple = WEIGHTS) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``whole`` repetitions, and the place
    in the seeded order up to which documents are taken once more (``last_place``),
    with the ``last_part`` of the document there and whether it is the first one with
    words (``last_is_first``).

    ``sized`` has source, place and size and is read twice.  Weights go to the sources
    in code point order, null last, and start over.
    """
    slices = stored(sized.groupBy("source", _slice(F.col("place")).alias("slice")).agg(F.sum("size").alias("size")), "source_slices")
    sizes = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(number, F.lit(len(weights))) + 1)
    targets = fill_targets(sizes.withColumn("weight", weight), share, most_epochs)
    whole = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    rest = F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("bigint")
    plan = stored(targets.withColumn("whole", whole).select("source", "source_size", "target", "whole", rest.alias("rest")), "source_targets")
    # First the slice of the order in which a rest ends, then the place within it.
    ending = stored(_where_rest_ends(slices, plan, "slice"), "last_slices")
    near = sized.alias("d").join(broadcast_if_small(ending).alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (_slice(F.col("place")) == F.col("slice")))
    places = near.groupBy("d.source", "place").agg(F.sum("d.size").alias("size"))
    last = _where_rest_ends(places, ending.select("source", "rest"), "place")
    last = last.select("source", F.col("place").alias("last_place"), (F.col("rest") / F.col("size")).alias("last_part"), F.col("rest").alias("last_rest"))
    found = plan.alias("s").join(last.alias("l"), F.expr("s.source <=> l.source"), "left")
    first = (F.col("last_rest") == F.col("s.rest")).alias("last_is_first")
    return stored(found.select("s.source", "source_size", "target", "whole", "last_place", "last_part", first), "mixing_plan")


def _once_more(size: Column) -> Column:
    """Words that a document adds beyond its source's whole repetitions."""
    place, last = F.col("place"), F.col("last_place")
    return F.when(place < last, size).when(place == last, F.round(F.col("last_part") * size).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select("doc_id", "source", seeded_place(F.col("doc_id"), seed).alias("place"), F.size(words(F.col("text"))).cast("bigint").alias("size"))


def mix(docs: DataFrame, share: float = 1.5, most_epochs: float = 2.0, weights: tuple = WEIGHTS, seed: int = 1) -> DataFrame:
    """For each row of ``docs`` (doc_id, source, text) its ``size`` in words, its source's
    ``source_size`` and ``target``, and ``taken``: the words the mix takes, repeats counted.

    Null texts have no words; null is a source of its own.  Rows with the same id share
    a place in the order, so they are taken or left together.  The same input and
    seed give the same mix.
    """
    sized = stored(_sized(docs, seed), "sized_documents")
    plan = mixing_plan(sized.select("source", "place", "size"), share, most_epochs, weights)
    planned = sized.alias("d").join(broadcast_if_small(plan).alias("p"), F.expr("d.source <=> p.source"))
    taken = F.col("whole") * F.col("size") + _once_more(F.col("size"))
    return planned.select("doc_id", "d.source", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, share: float = 1.5, most_epochs: float = 2.0, weights: tuple = WEIGHTS, seed: int = 1) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they are taken, with their columns.

    Texts are never cut.  The one document per source at which the target is reached is
    taken whole or not at all, whichever is nearer to the target, but always if the
    source had no text in the mix without it.
    """
    plan = mixing_plan(stored(_sized(docs, seed), "sized_documents").select("source", "place", "size"), share, most_epochs, weights)
    rows = docs.select(F.struct("*").alias("row"), seeded_place(F.col("doc_id"), seed).alias("place"))
    planned = rows.join(broadcast_if_small(plan).alias("p"), F.expr("row.source <=> p.source"))
    last = (F.col("place") == F.col("last_place")) & ((F.col("last_part") >= 0.5) | F.col("last_is_first") & (F.col("whole") == 0))
    copies = F.col("whole").cast("int") + F.when((F.col("place") < F.col("last_place")) | last, 1).otherwise(0)
    repeated = planned.where(copies > 0).select("row", F.explode(F.sequence(F.lit(1), copies)))
    return repeated.select(*[F.col("row")[c].alias(c) for c in docs.columns])
