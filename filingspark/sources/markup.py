"""Comments and CDATA sections of documents stored as text lines.

What stands in them is no markup, even if it looks like a tag.  A section may go on over many
lines, so what a line means depends on all lines before it.  Each line, and each block of lines, maps
the state at its start (text, comment or CDATA) to the one at its end.  These maps are
composed block by block, so no document is read in order by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark.operators.joins import broadcast_if_small

# Stands for "<" inside comments and CDATA while documents are cut into units.  XML allows this character nowhere.
HIDDEN = "\uffff"
_ENDS = {"comment": "-->", "cdata": "]]>"}
_STARTS = {"comment": "<!--", "cdata": "<![CDATA["}
_SECTION = r"<!--[\s\S]*?(?:-->|\z)|<!\[CDATA\[[\s\S]*?(?:\]\]>|\z)"
_MARK = r"<!--|-->|<!\[CDATA\[|\]\]>"


def without_sections(text: Column) -> Column:
    """A text without its comments and CDATA sections: what remains of "<" begins a tag."""
    return F.when(F.contains(text, F.lit("<!")), F.regexp_replace(text, _SECTION, "")).otherwise(text)


def shown(text: Column) -> Column:
    """The text as it was before ``hide_sections``."""
    return F.when(F.contains(text, F.lit(HIDDEN)), F.translate(text, HIDDEN, "<")).otherwise(text)


def _end_in_text(text: Column) -> Column:
    """The state at the end of a text that starts outside of all sections."""
    last = F.coalesce(F.try_element_at(F.regexp_extract_all(text, F.lit(_SECTION), F.lit(0)), F.lit(-1)), F.lit(""))
    state = F.lit("text")
    for name, start in _STARTS.items():
        closed = F.endswith(last, F.lit(_ENDS[name])) & (F.length(last) >= len(start) + 3)
        state = F.when(F.startswith(last, F.lit(start)) & ~closed, F.lit(name)).otherwise(state)
    return state


def _after(text: Column, end: str) -> Column:
    """What follows the first ``end``."""
    return text.substr(F.locate(end, text) + len(end), F.length(text))


def _end_state(line: Column) -> Column:
    """For each state at the start of a line the one at its end."""
    inside = [F.when(F.contains(line, F.lit(end)), _end_in_text(_after(line, end))).otherwise(F.lit(name)).alias(name) for name, end in _ENDS.items()]
    return F.struct(_end_in_text(line).alias("text"), *inside)


def _next(state: Column, ends: Column) -> Column:
    return F.when(state == "text", ends["text"]).when(state == "comment", ends["comment"]).otherwise(ends["cdata"])


def _line_states(lines: DataFrame, block: int) -> DataFrame:
    """``lines`` with ``state``, in which each of them starts."""
    at = F.floor(F.col("line_no") / F.lit(block)).alias("block")
    marked = F.when(F.col("line").rlike(_MARK), F.struct("line_no", _end_state(F.col("line")).alias("ends")))
    blocks = lines.groupBy("file_name", at).agg(F.array_sort(F.collect_list(marked)).alias("marks"))
    through = lambda name: F.aggregate("marks", F.lit(name), lambda s, m: _next(s, m["ends"])).alias(name)
    maps = F.array_sort(F.collect_list(F.struct("block", F.struct(*map(through, ("text", *_ENDS))).alias("ends"))))
    # One entry a block: the states at the start of all blocks of a file.
    begun = F.struct(F.lit("text").alias("now"), F.array().cast("array<struct<block:bigint,start:string>>").alias("all"))
    step = lambda acc, b: F.struct(_next(acc["now"], b["ends"]).alias("now"), F.concat(acc["all"], F.array(F.struct(b["block"].alias("block"), acc["now"].alias("start")))).alias("all"))
    starts = blocks.groupBy("file_name").agg(maps.alias("maps")).select("file_name", F.inline(F.aggregate("maps", begun, step)["all"]))
    # Inside a block only the lines after which the state is another one.
    first = F.struct(F.col("start").alias("now"), F.array().cast("array<struct<line_no:bigint,state:string>>").alias("turns"))

    def turn(acc, mark):
        state = _next(acc["now"], mark["ends"])
        more = F.concat(acc["turns"], F.array(F.struct(mark["line_no"].alias("line_no"), state.alias("state"))))
        return F.struct(state.alias("now"), F.when(state == acc["now"], acc["turns"]).otherwise(more).alias("turns"))

    turns = blocks.join(starts, ["file_name", "block"]).select("file_name", "block", "start", F.aggregate("marks", first, turn)["turns"].alias("turns"))
    turns = turns.where((F.col("start") != "text") | (F.size("turns") > 0))
    before = F.try_element_at(F.filter("turns", lambda t: t["line_no"] < F.col("line_no")), F.lit(-1))["state"]
    found = lines.withColumn("block", at).join(broadcast_if_small(turns), ["file_name", "block"], "left")
    return found.select(*lines.columns, F.coalesce(before, "start", F.lit("text")).alias("state"))


def hide_sections(lines: DataFrame, block: int) -> DataFrame:
    """``lines`` (file_name, line_no, line) with each "<" inside a comment or CDATA section hidden.

    Only documents with sections over several lines need the states of their lines.
    """
    hidden = lambda text: F.translate(text, "<", HIDDEN)
    parts = F.regexp_extract_all("line", F.lit(rf"(?:{_SECTION})|(?:(?!<!--|<!\[CDATA\[)[\s\S])+?(?=<!--|<!\[CDATA\[|\z)"), F.lit(0))
    is_section = lambda part: F.startswith(part, F.lit("<!--")) | F.startswith(part, F.lit("<![CDATA["))
    in_line = lambda: F.when(F.contains("line", F.lit("<!")), F.array_join(F.transform(parts, lambda p: F.when(is_section(p), hidden(p)).otherwise(p)), "")).otherwise(F.col("line"))
    others = [c for c in lines.columns if c != "line"]
    if lines.where(F.contains("line", F.lit("<!")) & (_end_in_text(F.col("line")) != "text")).isEmpty():
        return lines.select(*others, in_line().alias("line"))
    ended = F.coalesce(*[F.when((F.col("state") == name) & F.contains("line", F.lit(end)), F.locate(end, F.col("line")) + 2) for name, end in _ENDS.items()], F.when(F.col("state") == "text", F.lit(0)), F.length("line"))
    cut = _line_states(lines, block).withColumn("ended", ended).withColumns({"head": F.col("line").substr(F.lit(1), F.col("ended")), "line": F.col("line").substr(F.col("ended") + 1, F.length("line"))})
    return cut.select(*others, F.concat(hidden(F.col("head")), in_line()).alias("line"))
