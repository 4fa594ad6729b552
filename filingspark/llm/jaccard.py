"""Documents that share most of their word shingles, found by prefixes of token combinations.

A text is the set of its shingles, here called tokens.  Tokens are put in one order for
all texts, the rarest first.  Two sets that are alike enough have their first common
tokens within short prefixes of both, so only prefixes are compared.  A rare token in
common is reason enough to verify a pair.  A frequent one isn't, as passages that many
texts share would pair them all.  Frequent tokens are dealt into classes instead, and
the prefixes are extended by one token a class: then two alike sets that share no rare
token share two tokens of one class, and pairs of tokens are looked up.

Before that, sets are left out that no other set can be alike: those with too many tokens
of their own.  Verified links are merged into components as they are found, so groups of
near copies cost a few comparisons a text, not one for each pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from filingspark.llm.components import connected_components
from filingspark.llm.text import stored, whole_text
from filingspark.operators.joins import lookup_join

HASH_SEED = 42
# Sets with a token, up to which it counts as rare.
RARE = 8
# Frequent tokens of a prefix that a class should get.
PER_CLASS = 4
# Rounds in which every bucket is compared with one of its sets, before all that remain unlinked are compared.
HUB_ROUNDS = 1
# Bits of a set's parities (a power of two).
PARITIES = 2048


def _mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers stirred so that each bit depends on all."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _WordHashes(dict):
    """Hashes of words, remembered up to a number of short ones."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word, HASH_SEED)
        if len(word) <= 32 and len(self) < 500_000:
            self[word] = value
        return value


_WORDS = _WordHashes()


def shingle_set(text: str, shingle: int) -> np.ndarray:
    """Ordered 64-bit hashes of the distinct shingles; of all words together if there are fewer."""
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return np.empty(0, dtype=np.int64)
    shingle = min(shingle, len(words))
    hashes = np.fromiter(map(_WORDS.__getitem__, words), dtype=np.uint64, count=len(words))
    tokens = np.full(len(words) - shingle + 1, shingle, dtype=np.uint64)
    for n in range(shingle):
        tokens = _mixed(tokens + hashes[n : len(hashes) - shingle + 1 + n])
    return np.unique(tokens.view(np.int64))


def _least_common(size, percent: int):
    """Tokens that a set of this size shares at least with any set alike enough (number or column)."""
    up = size * percent + 99
    return F.floor(up / 100) if isinstance(size, Column) else up // 100


def _signatures(size: int, tokens: np.ndarray, counts: np.ndarray, percent: int, least: int) -> np.ndarray:
    """What a set is looked up by: its rare prefix tokens, and pairs of frequent ones of one class.

    ``tokens`` are those that other sets have too, in the common order.  The number of
    classes follows the size of the smaller set of a pair, rounded down to a power of two, so a
    set may need those of two sizes.  ``least`` tokens at least are common to it and an alike set.
    """
    found = []
    own = size - len(tokens)
    for power in {size.bit_length(), _least_common(size, percent).bit_length()}:
        smallest = 1 << power - 1
        classes = max(1, smallest * (100 - percent) // 100 // PER_CLASS)
        if _least_common(smallest, percent) <= classes:
            classes = 0  # such sets may have a single token in common
        prefix = size - least + 1 + classes - own
        few, often = tokens[: max(prefix, 0)], (counts[: max(prefix, 0)] > RARE) & (classes > 0)
        found.append(few[~often])
        many = few[often]
        dealt = many.view(np.uint64) % np.uint64(max(classes, 1))
        salt = np.uint64(power)
        for c in np.unique(dealt):
            pairs = np.array(list(combinations(np.sort(many[dealt == c].view(np.uint64)), 2)), dtype=np.uint64).reshape(-1, 2)
            found.append(_mixed(_mixed(pairs[:, 0] + salt) + pairs[:, 1]).view(np.int64))
    return np.unique(np.concatenate(found))


def _candidates_only(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` (id, n, tokens) without those that can't be alike any other.

    Of two alike sets, the first common tokens by value lie in a prefix of each.  So a set of
    which too many prefix tokens occur in no other prefix has no partner.
    """
    needed = lambda least: F.floor(least / 5) + 1
    least = _least_common(F.col("n"), percent)
    prefix = sets.select("id", F.explode(F.slice("tokens", F.lit(1), (F.col("n") - least + needed(least)).cast("int"))).alias("token"))
    owners = prefix.groupBy("token").agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last")
    own = stored(owners.groupBy("id").agg(F.count("*").alias("own")), "own_tokens")
    # A partner's prefix may be the shorter one, as the partner may be smaller.
    shared = F.col("n") - least + needed(least) - F.col("own")
    left = sets.select("id", "n").distinct().join(own, "id", "left").withColumn("own", F.coalesce("own", F.lit(0)))
    left = stored(left.where(shared >= needed(_least_common(least, percent))).select("id"), "sets_with_shared_tokens")
    return lookup_join(sets, left, "id", "left_semi")


def _looked_up(sets: DataFrame, percent: int) -> DataFrame:
    """Signatures that several sets have: ``signature``, id, n, ``k``, the set's tokens that others have
    too, and ``early``, whether the signature can find sets that are not smaller."""
    each = sets.select("id", "n", F.explode("tokens").alias("token"))
    counts = stored(each.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1"), "shared_tokens")
    ordered = F.array_sort(F.collect_list(F.struct("sets", "token")))
    prefixes = each.join(counts, "token").groupBy("id", "n").agg(ordered.alias("t"))

    @arrow_udf("array<struct<signature: bigint, early: boolean>>")
    def signatures(sizes: pa.Array, tokens: pa.Array, counts: pa.Array) -> pa.Array:
        found, early, ends = [], [], [0]
        for n, t, c in zip(sizes.to_pylist(), tokens, counts):
            set_ = n, t.values.to_numpy(), c.values.to_numpy(), percent
            found.append(_signatures(*set_, _least_common(n, percent)))
            # With sets that are not smaller, it has more tokens in common, so a shorter prefix will do.
            early.append(np.isin(found[-1], _signatures(*set_, -(-2 * percent * n // (100 + percent)))))
            ends.append(ends[-1] + len(found[-1]))
        columns = [pa.array(np.concatenate(some)) for some in (found, early)] if found else [pa.array([], pa.int64()), pa.array([], pa.bool_())]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, names=["signature", "early"]))

    found = prefixes.select("id", "n", F.size("t").cast("bigint").alias("k"), F.explode(signatures("n", F.col("t.token"), F.col("t.sets"))).alias("s"))
    found = stored(found.select("id", "n", "k", "s.*"), "signatures")
    shared = stored(found.groupBy("signature").count().where("count > 1").select("signature"), "shared_signatures")
    return stored(found.join(shared, "signature"), "looked_up")


def _parities(sets: DataFrame) -> DataFrame:
    """For each of the ``sets`` as ``node`` its ``bits``: tokens are dealt to bits, and each token flips its bit.

    Two sets differ in at least as many tokens as their bits do, so most pairs that aren't alike are
    told apart without their tokens.  For very large sets the bound is weak, never wrong.
    """

    @arrow_udf("array<bigint>")
    def bits(tokens: pa.Array) -> pa.Array:
        counts = (np.bincount(t.values.to_numpy() & PARITIES - 1, minlength=PARITIES) for t in tokens)
        return pa.array([np.packbits(c & 1).view(np.int64) for c in counts], pa.list_(pa.int64()))

    return sets.select(F.col("id").alias("node"), bits("tokens").alias("bits"))


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose sets are alike enough."""
    tokens = lambda name: sets.select(F.col("id").alias(name), F.col("tokens").alias(f"tokens_{name}"))
    both = pairs.join(tokens("a"), "a").join(tokens("b"), "b")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return both.where(100 * common >= percent * (F.size("tokens_a") + F.size("tokens_b") - common)).select("a", "b")


def _linked(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (``node``, ``root``) of the sets that are alike, among those with a signature in common."""
    spark, links = members.sparkSession, None
    roots = spark.createDataFrame([], "node bigint, root bigint")

    def can_be_alike(n: str, k: str, other_n: str, other_k: str) -> Column:
        """At most the tokens that either has in common with any set can be common to both."""
        most = F.least(k, other_k)
        return 100 * most >= percent * (F.col(n) + F.col(other_n) - most)

    def differ_little() -> Column:
        """The sets' parities leave it open whether they are alike."""
        flipped = F.zip_with("bits", "other_bits", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
        both = F.col("n") + F.col("other_n")
        return (100 + percent) * (both - F.aggregate(flipped, F.lit(0), lambda total, more: total + more)) >= 2 * percent * both

    for turn in range(HUB_ROUNDS + 1):
        rooted = lookup_join(members.withColumnRenamed("id", "node"), roots, "node").withColumn("root", F.coalesce("root", "node"))
        # First the set with the fewest tokens of its own: most likely the text that the others were made from.
        place = F.xxhash64("node", F.lit(turn)) if turn else F.col("n") - F.col("k")
        several = rooted.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min(F.struct(place.alias("place"), "node", "n", "k", "root")).alias("hub"))
        several = stored(several.where("low < high").select("signature", "hub.*"), "open_signatures")
        if several.isEmpty():
            break
        if turn < HUB_ROUNDS:
            other = several.select("signature", F.col("node").alias("hub"), F.col("n").alias("hub_n"), F.col("k").alias("hub_k"), F.col("root").alias("hub_root"))
            met = rooted.join(other, "signature").where((F.col("root") != F.col("hub_root")) & can_be_alike("n", "k", "hub_n", "hub_k"))
            pairs = met.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
        else:
            left = stored(rooted.join(several.select("signature"), "signature", "left_semi"), "not_linked_yet")
            bits = stored(_parities(lookup_join(sets, left.select(F.col("node").alias("id")).distinct(), "id", "left_semi")), "parities")
            left = lookup_join(left, bits, "node")
            other = left.select("signature", F.col("bits").alias("other_bits"), F.col("early").alias("other_early"), F.col("node").alias("b"), F.col("n").alias("other_n"), F.col("k").alias("other_k"), F.col("root").alias("other_root"))
            apart = (F.col("root") < F.col("other_root")) & can_be_alike("n", "k", "other_n", "other_k")
            in_reach = (F.col("early") | (F.col("n") > F.col("other_n"))) & (F.col("other_early") | (F.col("other_n") > F.col("n")))
            pairs = left.join(other, "signature").where(apart & in_reach & differ_little()).select(F.col("node").alias("a"), "b")
        new = _alike(stored(pairs.distinct(), "pairs"), sets, percent)
        links = stored(new if links is None else links.unionByName(new), "alike")  # of all rounds
        roots = connected_components(links)
    return roots


def alike_documents(docs: DataFrame, shingle: int = 4, percent: int = 85) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) its component of texts that share most shingles.

    Two texts are linked when 100 times their common shingles are at least ``percent`` (over 50) times all
    their shingles.  Returns doc_id, ``n_shingles`` (distinct ones) and ``component_id``, the smallest
    doc_id reachable by links.  A text without words, or null, has no shingle and is linked with
    nothing, not even its like.  Equal sets are one set from the start.  Rows with a null id take
    part; a component of such rows alone has a null component_id.
    """

    @arrow_udf("array<bigint>")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), shingle) for t in texts], pa.list_(pa.int64()))

    marked = docs.select("doc_id", tokens(whole_text(F.col("text"))).alias("tokens"))
    marked = stored(marked.select("doc_id", "tokens", F.size("tokens").cast("bigint").alias("n"), F.xxhash64("tokens").alias("id")), "shingle_sets")
    some = _candidates_only(marked.where("n > 0").select("id", "n", "tokens"), percent)
    sets = stored(some.groupBy("id", "n").agg(F.first("tokens").alias("tokens")), "distinct_sets")
    roots = _linked(_looked_up(sets, percent), sets, percent)
    rows = marked.where("n > 0").select("doc_id", "n", "id")
    rooted = lookup_join(rows.withColumnRenamed("id", "node"), roots, "node").select("doc_id", "n", F.coalesce("root", "node").alias("root"))
    rooted = stored(rooted, "rooted")
    first = stored(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("rows")).where("rows > 1").drop("rows"), "first_documents")
    found = lookup_join(rooted, first, "root").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    alone = marked.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return found.unionByName(alone)
