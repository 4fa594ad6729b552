"""Secrets in texts, with credentials of several parts linked.

Some patterns tell a secret by themselves: an assignment to a password or token,
a cloud access key, a long hexadecimal string.  Others are weak: a user name, a
random-looking string or the address of a service means little alone, but
together they open an account.  Weak candidates are reported only when a
complementary part lies within the same stretch of text: an identifier near a
secret, a secret near an identifier or endpoint, an endpoint near a secret.

The parts are found as rows of (document, kind, start, end) and linked by an
interval join: starts are put into cells as wide as the scope, so a part only
meets those of its own and the neighbouring cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingspark.llm.text import stored, whole_text
from filingspark.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class Kind:
    """A pattern, the group whose length counts, and what the part is good for."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    role: str | None = None
    weak: bool = False


KINDS = (
    Kind("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, "secret"),
    Kind("access", r"AKIA[A-Z0-9]{14,}", role="identifier"),
    Kind("hex", r"[0-9a-f]{16,}"),
    Kind("account", r"""(?i:\b(?:user(?:name)?|login|account|client_?id)["']?\x20?[:=]\x20?["']?)([A-Za-z0-9_.@-]+)""", 1, 3, "identifier", True),
    Kind("random", r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{32})(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}={0,2}", role="secret", weak=True),
    Kind("endpoint", r"""(?:https|http|jdbc|postgresql|postgres|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+""", role="endpoint", weak=True),
)
COMPLEMENTS = {"identifier": ("secret",), "secret": ("identifier", "endpoint"), "endpoint": ("secret",)}

# Parts of one credential lie within this many characters of each other.
SCOPE = 300


def _lengths(text: Column, kind: Kind) -> Column:
    """Lengths around each match: of the text before it since the last one, of the
    match, and of the group that counts.  Null if the pattern does not occur."""
    pattern = F.lit(kind.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, kind.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("length"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(kind.group)), F.length).alias("value"),
    )
    return F.when(text.rlike(kind.pattern), found)


def candidates(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> tuple[DataFrame, DataFrame]:
    """The documents with a ``row`` number each, and all parts found in them:
    row, kind (its place in ``kinds``), start and end in characters."""
    text = F.col("text")
    scanned = docs.select("doc_id", whole_text(text).alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", *[_lengths(text, kind).alias(f"k{n}") for n, kind in enumerate(kinds)]
    )
    scanned = stored(scanned, "secret_candidates")
    by_kind = F.array(*[F.struct(F.lit(n).alias("kind"), F.col(f"k{n}").alias("found")) for n in range(len(kinds))])
    held = scanned.select("row", F.explode(F.filter(by_kind, lambda k: k["found"].isNotNull())).alias("k"))
    matches = held.select("row", "k.kind", F.posexplode("k.found").alias("n", "m")).where("m.length is not null")
    so_far = Window.partitionBy("row", "kind").orderBy("n")
    end = F.sum(F.col("m.gap") + F.col("m.length")).over(so_far).alias("end")
    placed = matches.select("row", "kind", end, F.col("m.length").alias("length"), F.col("m.value").alias("value"))
    least = F.element_at(F.array(*[F.lit(kind.least) for kind in kinds]), F.col("kind") + 1)
    parts = placed.where(F.col("value") >= least).select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    return scanned.select("row", "doc_id"), stored(parts, "secret_parts")


def linked_weak_parts(parts: DataFrame, kinds: tuple[Kind, ...] = KINDS, scope: int = SCOPE) -> DataFrame:
    """The weak ``parts`` with a complementary part within ``scope`` characters and no
    stronger part on the same characters."""
    at = {kind.name: n for n, kind in enumerate(kinds)}
    pairs = [(at[a.name], at[b.name]) for a in kinds for b in kinds if a.weak and b.role in COMPLEMENTS.get(a.role, ())]
    complementary = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    weak_kinds = [n for n, kind in enumerate(kinds) if kind.weak]
    cell = lambda place: F.floor(place / scope)
    weak = parts.where(F.col("kind").isin(weak_kinds)).select("*", F.explode(F.sequence(cell(F.col("start") - scope), cell(F.col("end") + scope))).alias("cell"))
    other = parts.select("row", F.col("kind").alias("k"), F.col("start").alias("s"), F.col("end").alias("e"), F.explode(F.sequence(cell(F.col("start")), cell(F.col("end") - 1))).alias("cell"))
    near = (F.col("s") < F.col("end") + scope) & (F.col("e") > F.col("start") - scope)
    met = weak.join(other, ["row", "cell"]).where(near)
    overlaps = (F.col("s") < F.col("end")) & (F.col("e") > F.col("start"))
    completes = F.array_contains(complementary, F.struct(F.col("kind").alias("a"), F.col("k").alias("b"))) & ~overlaps
    judged = met.groupBy("row", "kind", "start", "end").agg(F.max(completes).alias("complete"), F.max(overlaps & ~F.col("k").isin(weak_kinds)).alias("covered"))
    return judged.where("complete and not covered").select("row", "kind", "start", "end")


def find_secrets(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, scope: int = SCOPE) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) its ``spans``: an array of kind, start and
    end (in characters, end exclusive) by start, then in the order of ``kinds``.

    Matches of one kind are leftmost and do not overlap; those with too short a value
    are dropped afterwards.  Null and empty texts have no spans.
    """
    rows, parts = candidates(docs, kinds)
    strong = parts.where(~F.col("kind").isin([n for n, kind in enumerate(kinds) if kind.weak]))
    spans = strong.unionByName(linked_weak_parts(parts, kinds, scope))
    ordered = F.array_sort(F.collect_list(F.struct("start", "kind", "end")))
    names = F.array(*[F.lit(kind.name) for kind in kinds])
    named = F.transform(ordered, lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    found = stored(spans.groupBy("row").agg(named.alias("spans")), "secret_spans")
    empty = F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")
    return rows.join(broadcast_if_small(found), "row", "left").select("doc_id", F.coalesce("spans", empty).alias("spans"))
