"""Rule-based text quality as one Spark projection.

A table of thresholds on length, symbol, stop-word and line ratios is compiled
into column expressions, so texts are judged while they are read: no user
functions, no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark.llm.text import WORD, once, whole_text, words

SYMBOLS = "[#*$%&|<>]"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for on with as are this by be at or from was an not "
    "le la les de des du et un une est en que qui dans pour sur par au avec pas "
    "der die das und ist nicht ein eine zu den mit von im für auf sich dem "
    "el los las y una por con para del se su al como más no"
).split()

# Words repeated in this many per cent of a text's words, or fewer words than this, always reject it.
LEAST_WORDS = 50
MOST_REPEATED = 50


@dataclass(frozen=True)
class Rule:
    """A text passes if the ratio is within the bounds (both included)."""

    ratio: str
    least: float = float("-inf")
    most: float = float("inf")


# Thresholds; each ratio is a column of text_statistics.
RULES = (
    Rule("mean_word_chars", 2, 15),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_ratio", least=0.05),
    Rule("shouted_ratio", most=0.3),
    Rule("duplicate_line_ratio", most=0.5),
)


def _matches(text: Column, pattern: str) -> Column:
    return F.size(F.regexp_extract_all(whole_text(text), F.lit(pattern), F.lit(0))).cast("bigint")


def _repeated_words(found: Column) -> Column:
    """Words inside three-word windows that occur more than once in the text."""

    def covered(windows: Column) -> Column:
        # Equal windows stand side by side when sorted; the places of those are sorted again.
        ordered = F.array_sort(F.transform(windows, lambda h, n: F.struct(h.alias("hash"), n.alias("at"))))
        same = lambda w, other: F.coalesce(other["hash"] == w["hash"], F.lit(False))
        repeated = once(ordered, lambda s: F.filter(s, lambda w, n: same(w, F.get(s, n - 1)) | same(w, F.get(s, n + 1))))
        places = F.array_sort(F.transform(repeated, lambda w: w["at"]))
        # A window covers three words, or as many as there are up to the next one.
        lengths = once(places, lambda p: F.transform(p, lambda at, n: F.least(F.lit(3), F.get(p, n + 1) - at).cast("bigint")))
        return F.aggregate(lengths, F.lit(0).cast("bigint"), lambda total, n: total + n)

    def windows(w: Column) -> Column:
        starts = F.when(F.size(w) > 2, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda n: F.xxhash64(F.get(w, n), F.get(w, n + 1), F.get(w, n + 2)))

    all_differ = lambda hashes: F.size(F.array_distinct(hashes)) == F.size(hashes)
    return once(once(found, windows), lambda hashes: F.when(all_differ(hashes), F.lit(0).cast("bigint")).otherwise(covered(hashes)))


def text_statistics(text: Column) -> Column:
    """A struct of the counts of a text and of the ratios that rules refer to.

    Counts: n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal
    an earlier line) and n_repeat_words.  A null text has no words; ratios of a text
    without words are null.
    """

    def counts(found: Column) -> Column:
        lines = F.filter(F.split(whole_text(text), "\n", -1), lambda line: line.rlike(WORD))
        stop_words = F.filter(found, lambda w: w.isin(STOP_WORDS))
        return F.struct(
            F.size(found).cast("bigint").alias("n_words"),
            F.length(F.array_join(found, "")).cast("bigint").alias("word_chars"),
            _matches(text, SYMBOLS).alias("n_symbols"),
            _matches(text, "!").alias("n_shouts"),
            once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            F.size(lines).cast("bigint").alias("n_lines"),
            _repeated_words(found).alias("n_repeat_words"),
            F.size(stop_words).alias("n_stop_words"),
        )

    def with_ratios(c: Column) -> Column:
        n = F.nullif(c["n_words"], F.lit(0))
        ratios = {
            "mean_word_chars": c["word_chars"] / n,
            "symbols_per_word": c["n_symbols"] / n,
            "stop_word_ratio": c["n_stop_words"] / n,
            "shouted_ratio": c["n_shouts"] / n,
            "duplicate_line_ratio": c["n_dup_lines"] / F.nullif(c["n_lines"], F.lit(0)),
        }
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(*[c[name].alias(name) for name in names], *[ratio.alias(name) for name, ratio in ratios.items()])

    return once(once(words(text), counts), with_ratios)


def base_failed(stats: Column) -> Column:
    """Too short, or mostly the same words again."""
    return (stats["n_words"] < LEAST_WORDS) | (100 * stats["n_repeat_words"] > MOST_REPEATED * stats["n_words"])


def passes(stats: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a text keeps to all thresholds; a ratio that is null keeps to its own."""
    within = [F.coalesce(stats[r.ratio].between(r.least, r.most), F.lit(True)) for r in rules]
    return ~base_failed(stats) & reduce(Column.__and__, within, F.lit(True))


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, the counts and ratios of each text, ``base_failed`` and the verdict ``kept``."""
    stats = docs.select("doc_id", text_statistics(F.col("text")).alias("stats"))
    return stats.select("doc_id", "stats.*", base_failed(F.col("stats")).alias("base_failed"), passes(F.col("stats"), rules).alias("kept"))


def only_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes, with their columns as they are."""
    return docs.where(passes(text_statistics(F.col("text")), rules))
