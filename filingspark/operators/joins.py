"""Join helpers that keep fact-sized data from being shuffled or multiplied.

Lookups are reduced to one row per key before they meet the facts, so a
lookup join never fans out.  A lookup is broadcast only when Catalyst's size
estimate for it is under a limit; beyond it the join stays a shuffle join,
where adaptive execution may still broadcast it at runtime or split a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (estimated bytes) that is broadcast by hint; the session
# setting filingspark.broadcastLimitBytes overrides it.
BROADCAST_LIMIT = 64 * 1024 * 1024
_LIMIT_SETTING = "filingspark.broadcastLimitBytes"


def broadcast_limit(spark) -> int:
    return int(spark.conf.get(_LIMIT_SETTING, str(BROADCAST_LIMIT)))


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (an upper bound without column statistics)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Hint a broadcast when the estimated size of ``df`` is at most ``limit`` bytes."""
    size = estimated_bytes_or_none(df)
    if size is None:
        return df
    return F.broadcast(df) if size <= (broadcast_limit(df.sparkSession) if limit is None else limit) else df


def rows_bytes(df: DataFrame) -> int:
    """Bytes that the rows of ``df`` take in memory, from their number and Catalyst's size of one row.

    The files of a stored table are compressed: by their size alone, a table many
    times larger than the limit would be broadcast, all of it through the driver.
    """
    return df.count() * df._jdf.schema().defaultSize()


# Rows per key above which a key counts as hot; at most (rows / HOT_KEY_ROWS)
# keys can be hot, which bounds the broadcast hot-key list.
HOT_KEY_ROWS = 1_000_000
_HOT_SETTING = "filingspark.hotKeyRows"


def hot_key_rows(spark) -> int:
    return int(spark.conf.get(_HOT_SETTING, str(HOT_KEY_ROWS)))


def join_unique(facts: DataFrame, lookup: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``facts`` to ``lookup`` (at most one row per key) without letting
    a hot key, or a flood of NULL keys, overload one task.  ``facts`` is read
    more than once, and the rows of ``lookup`` are counted, so both should be
    stored tables (a scan), not long plans.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.  Rows with a
    NULL key can match nothing, so they bypass the join.  A lookup small
    enough is broadcast.  Otherwise the keys of ``facts`` with more than
    ``filingspark.hotKeyRows`` rows (a bounded list: at most rows / threshold
    keys, counted by a partial aggregate) are split off: their fact rows join
    a broadcast of just their lookup rows where they lie, and all other rows
    take the ordinary shuffle join.
    """
    cols = [on] if isinstance(on, str) else list(on)
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    keyed = facts.where(present)
    if rows_bytes(lookup) <= broadcast_limit(facts.sparkSession):
        joined = keyed.join(F.broadcast(lookup), cols, how)
    else:
        threshold = hot_key_rows(facts.sparkSession)
        hot = keyed.select(*cols).groupBy(*cols).count().where(F.col("count") > threshold).select(*cols)
        hot_b = F.broadcast(hot)
        hot_lookup = F.broadcast(lookup.join(hot_b, cols, "left_semi"))
        hot_rows = keyed.join(hot_b, cols, "left_semi").join(hot_lookup, cols, how)
        cold_rows = keyed.join(hot_b, cols, "left_anti").join(lookup, cols, how)
        joined = hot_rows.unionByName(cold_rows)
    if how in ("inner", "left_semi"):
        return joined
    unkeyed = facts.where(~present | present.isNull())
    if how == "left":
        extra = [f for f in lookup.schema.fields if f.name not in cols]
        unkeyed = unkeyed.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
        return joined.unionByName(unkeyed.select(*joined.columns))
    return joined.unionByName(unkeyed)


def estimated_bytes_or_none(df: DataFrame) -> int | None:
    try:
        return estimated_bytes(df)
    except Exception:  # estimate unavailable (e.g. remote session)
        return None


def lookup_join(facts: DataFrame, lookup: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``facts`` (any plan) to a lookup with at most one row per key.

    The lookup is broadcast when its estimated size is under the limit;
    otherwise this is a plain shuffle join, and adaptive execution splits a
    skewed partition (a hot key, or many NULL keys) at run time from the
    shuffle statistics, without computing ``facts`` twice.  Use
    :func:`join_unique` instead when ``facts`` is a stored table, where
    reading it twice is cheap.
    """
    cols = [on] if isinstance(on, str) else list(on)
    return facts.join(broadcast_if_small(lookup), cols, how)


def keys_present(keys: DataFrame, facts_keys: DataFrame, on) -> DataFrame:
    """Rows of ``keys`` (small) whose key occurs in ``facts_keys`` (large).

    The large side is reduced to its distinct keys first (a partial
    aggregate, so a hot key is one row per task) and then matched.
    """
    cols = [on] if isinstance(on, str) else list(on)
    matched = facts_keys.select(*cols).distinct().join(broadcast_if_small(keys.select(*cols).distinct()), cols, "left_semi")
    return keys.join(matched, cols, "left_semi")


def keys_absent(keys: DataFrame, facts_keys: DataFrame, on) -> DataFrame:
    """Rows of ``keys`` (small) whose key never occurs in ``facts_keys`` (large)."""
    cols = [on] if isinstance(on, str) else list(on)
    matched = facts_keys.select(*cols).distinct().join(broadcast_if_small(keys.select(*cols).distinct()), cols, "left_semi")
    return keys.join(matched, cols, "left_anti")
