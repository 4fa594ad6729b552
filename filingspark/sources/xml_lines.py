"""Parallel reader for huge nested XML documents stored as text lines.

A document is the rows of a lines table sharing a ``file_name``, joined in
``line_no`` order by newlines.  One document can be tens of gigabytes and a
single client record can hold a large share of all lines, so the reader never
gathers a document, or even a whole record, into one row or one task.

Instead it cuts the text into *units*: a unit starts at each record start tag
(``<Cli``) or child start tag (``<Op``) and runs up to the next one.  A unit is
one operation element, or one record's start tag, so units are small however
large the record.  Numbering units, records and operations is a prefix count
in document order, computed as a blocked scan:

1. lines are grouped into fixed blocks of consecutive line numbers; one
   shuffle brings each block together as one text of bounded size;
2. per-block totals (one row per block) give each block's offsets;
3. every block is split at unit starts, and a window in the same partitions
   (no second shuffle) counts the record starts inside the block;
4. the few units that cross a block edge are stitched by a small shuffle.

Units are then parsed with ``from_xml`` one by one; a record is well formed
when its start tag and every one of its operation units parse and its end tag
is where it belongs.  Per-record facts are combined with partial aggregates,
so a hot record never lands in one task.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingspark import layout
from filingspark.operators.joins import broadcast_if_small, join_unique
from filingspark.plans.lineage import checkpoint_root_or_none, new_work_dir
from filingspark.sources.markup import hide_sections, shown, without_sections

CORRUPT = "_corrupt_record"
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreSurroundingSpaces": "false",
}
# Lower bound of the scan block (lines) and the upper bound.
_MIN_BLOCK = 4096
_MAX_BLOCK = 1 << 20
# Most lines whose text is joined in one row.
_TEXT_BLOCK = 1 << 15
# Stands before each unit start until the text is cut there.  XML allows this character nowhere.
_CUT = "\ufffe"


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def parse_xml(text: Column, schema: T.StructType) -> Column:
    """``from_xml`` in permissive mode that keeps surrounding spaces.

    The result struct carries ``_corrupt_record``; it is set when the text is
    not well-formed XML.
    """
    return F.from_xml(text, _with_corrupt(schema), _XML_OPTIONS)


def start_tag_pattern(tag: str) -> str:
    """Regex of a complete start tag of ``tag`` with quoted attributes."""
    return (
        rf"<{tag}(?:\s+[^\s=<>/]+\s*=\s*(?:\"[^\"]*\"|'[^']*'))*\s*/?>"
    )




def choose_block_size(lines: DataFrame) -> int:
    """Lines per scan block: about four blocks per available core, within bounds."""
    spark = lines.sparkSession
    total = lines.select("line_no").count()
    target = max(1, spark.sparkContext.defaultParallelism * 4)
    return int(min(max(total // target + 1, _MIN_BLOCK), _MAX_BLOCK))


def _starts(*tags: str) -> str:
    """Regex of where a start tag of one of ``tags`` begins."""
    return rf"<(?:{'|'.join(tags)})(?:[\s/>]|$)"


def block_offsets(lines: DataFrame, block: int, record_tag: str, child_tag: str) -> DataFrame:
    """Record and child starts before each block of every file (one row per block).

    A light pass: starts are counted only in lines that hold the tag's name, and combined by
    a partial aggregate; the per-file running sum runs over the tiny block table.
    """
    count = lambda tag: F.when(F.contains("line", F.lit(f"<{tag}")), F.regexp_count("line", F.lit(_starts(tag)))).otherwise(0)
    counts = lines.select(
        "file_name",
        F.floor(F.col("line_no") / F.lit(block)).alias("block"),
        count(record_tag).alias("nr"),
        count(child_tag).alias("nc"),
    )
    totals = counts.groupBy("file_name", "block").agg(F.sum("nr").alias("n_cli"), F.sum("nc").alias("n_op"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        "file_name",
        "block",
        (F.col("n_cli") + F.col("n_op")).alias("n_units"),
        F.coalesce(F.sum("n_cli").over(before), F.lit(0)).alias("off_cli"),
        F.coalesce(F.sum("n_op").over(before), F.lit(0)).alias("off_op"),
    )


def _cut_blocks(lines: DataFrame, record_tag: str, child_tag: str, lines_per_block: int | None) -> DataFrame:
    """The units of each block of lines, numbered as in ``split_units``.

    At a block's edges they are only pieces: with ``edge``, a row is the tail of the unit open at
    the block's start (at least the line break) or the last unit of the block.
    """
    block = lines_per_block or choose_block_size(lines)
    lines = hide_sections(lines.select("file_name", "line_no", "line"), block)
    block = min(block, _TEXT_BLOCK)
    start = rf"(?={_starts(record_tag, child_tag)})"
    # Few lines hold a start, so starts are looked for line by line and the long text is cut at a single character.
    holds_start = F.contains("line", F.lit(f"<{record_tag}")) | F.contains("line", F.lit(f"<{child_tag}"))
    marked = F.when(holds_start, F.regexp_replace("line", start, _CUT)).otherwise(F.col("line"))
    in_order = F.sort_array(F.collect_list(F.struct("line_no", marked.alias("line"))))
    texts = lines.groupBy("file_name", F.floor(F.col("line_no") / F.lit(block)).alias("block")).agg(
        F.concat(F.lit("\n"), F.array_join(in_order["line"], "\n")).alias("text")
    )
    placed = texts.join(block_offsets(lines, block, record_tag, child_tag), ["file_name", "block"])
    pieces = placed.select(
        "file_name", "block", "n_units", "off_cli", "off_op", F.posexplode(F.split("text", _CUT + start, -1)).alias("nth", "text")
    )
    kind = F.when(F.col("nth") > 0, F.when(F.startswith(F.col("text"), F.lit(f"<{record_tag}")), F.lit("R")).otherwise(F.lit("C")))
    running = Window.partitionBy("file_name", "block").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = pieces.withColumn("kind", kind).withColumn("local_cli", F.count_if(F.col("kind") == "R").over(running))
    return counted.select(
        "file_name",
        "block",
        (F.col("off_cli") + F.col("off_op") + F.col("nth")).alias("unit_seq"),
        "kind",
        (F.col("off_cli") + F.col("local_cli")).alias("cli_seq"),
        (F.col("off_op") + F.col("nth") - F.col("local_cli")).alias("op_seq"),
        shown(F.col("text")).alias("text"),
        ((F.col("nth") == 0) | (F.col("nth") == F.col("n_units"))).alias("edge"),
    )


def _stitched(pieces: DataFrame) -> DataFrame:
    """Whole units from their pieces at the edges of blocks."""
    return pieces.groupBy("file_name", "unit_seq").agg(
        F.max("kind").alias("kind"),
        F.max("cli_seq").alias("cli_seq"),
        F.max("op_seq").alias("op_seq"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "text"))), lambda s: s["text"]), "").alias("text"),
    )


def split_units(
    lines: DataFrame,
    record_tag: str = layout.RECORD_TAG,
    child_tag: str = layout.OPERATION_TAG,
    lines_per_block: int | None = None,
) -> DataFrame:
    """Cut documents into units numbered in document order.

    Returns one row per unit: ``file_name``, ``unit_seq`` (0 is the text
    before the first start, i.e. the prolog and root start tag), ``kind``
    ('R' record start, 'C' child start, NULL for the prolog), ``cli_seq``
    (records started so far, 1-based for a record unit), ``op_seq`` (child
    starts so far in the file) and ``text`` (the unit's exact text; a line
    break precedes every line after the first).
    """
    cut = _cut_blocks(lines, record_tag, child_tag, lines_per_block)
    return cut.where(~F.col("edge")).drop("block", "edge").unionByName(_stitched(cut.where("edge")))


def _cut_root_end(text: Column, root_tag: str) -> Column:
    return F.substring_index(text, f"</{root_tag}>", 1)


def _left_open(tags: Column) -> Column:
    """Elements that a text without comments begins, less those that it ends."""
    starts = r"""<[^\s<>/!?](?:"[^"]*"|'[^']*'|[^<>"']++)*(?<!/)>"""
    return F.regexp_count(tags, F.lit(starts)) - F.regexp_count(tags, F.lit("</"))


def _total_before(units: DataFrame, value: Column, name: str) -> DataFrame:
    """``units`` with ``name``, the sum of ``value`` over the earlier units of the same record.

    Summed block by block, as a record may hold a large share of all units.
    """
    keys = ["file_name", "cli_seq", "block"]
    units = units.withColumn("block", F.floor(F.col("unit_seq") / F.lit(_MAX_BLOCK))).withColumn("value", value)
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    blocks = units.groupBy(*keys).agg(F.sum("value").alias("total"))
    blocks = blocks.select(*keys, F.sum("total").over(earlier(*keys[:2]).orderBy("block")).alias("total"))
    inside = F.sum("value").over(earlier(*keys).orderBy("unit_seq"))
    found = units.withColumn("inside", inside).join(blocks, keys)
    return found.withColumn(name, F.coalesce("total", F.lit(0)) + F.coalesce("inside", F.lit(0))).drop("block", "value", "total", "inside")


class XmlLinesDocument:
    """Views over documents stored as lines: headers, records, operations.

    ``lines`` needs columns ``file_name``, ``line_no`` and ``line``.  The first
    view used cuts and parses every unit once and writes the result under the
    session's checkpoint folder (``materialize``); all views read that table.
    """

    def __init__(
        self,
        lines: DataFrame,
        root_tag: str = layout.ROOT_TAG,
        record_tag: str = layout.RECORD_TAG,
        child_tag: str = layout.OPERATION_TAG,
        root_schema: T.StructType | None = None,
        record_schema: T.StructType | None = None,
        child_schema: T.StructType | None = None,
        lines_per_block: int | None = None,
        materialize: bool = True,
    ):
        self.lines = lines.select("file_name", "line_no", "line")
        self.materialize = materialize
        self._work_paths: list[str] = []
        self.root_tag = root_tag
        self.record_tag = record_tag
        self.child_tag = child_tag
        self.root_schema = root_schema or layout.root_schema()
        self.record_schema = record_schema or layout.client_schema()
        self.child_schema = child_schema or layout.operation_struct()
        self.lines_per_block = lines_per_block

    @cached_property
    def raw_units(self) -> DataFrame:
        """Units as cut from the lines (lazy, not parsed)."""
        return split_units(self.lines, self.record_tag, self.child_tag, self.lines_per_block)

    @cached_property
    def units(self) -> DataFrame:
        """Every unit parsed once, written to the work folder and read back.

        Columns: file_name, unit_seq, kind, cli_seq, op_seq, text, ``head``
        (root attributes, prolog unit only), ``rec`` (record start tag),
        ``child`` (parsed child element) and ``depth`` (elements left open).  Later views read this table with
        only the columns they need, so the text is cut and parsed once.
        """
        cut = _cut_blocks(self.lines, self.record_tag, self.child_tag, self.lines_per_block)
        cut = self._stored(self._parsed(cut, "block", "edge"), "units")
        # The blocks are cut once: what crosses their edges is put together from the stored pieces.
        crossing = self._stored(self._parsed(_stitched(cut.where("edge"))), "crossing_units")
        return self._with_whole_elements(cut.where(~F.col("edge")).drop("block", "edge").unionByName(crossing))

    def _parsed(self, units: DataFrame, *carried: str) -> DataFrame:
        body = _cut_root_end(F.col("text"), self.root_tag)
        tags = without_sections(body)
        closes = tags.rlike(rf"</{self.record_tag}>\s*$")
        inner = F.regexp_replace(tags, rf"</{self.record_tag}>\s*$", "")
        wrapped = T.StructType([T.StructField(self.child_tag, self.child_schema)])
        is_r = F.col("kind") == "R"
        is_c = (F.col("kind") == "C") & (F.col("cli_seq") > 0)
        # A start tag alone is no whole element, so only text with an end is parsed as one.
        ended = F.contains(body, F.lit("/>")) | F.contains(body, F.lit("</"))
        first = units.select(
            "file_name",
            "unit_seq",
            "kind",
            F.col("cli_seq").cast("int").alias("cli_seq"),
            "op_seq",
            "text",
            *carried,
            (is_r & ended).alias("ended"),
            F.when(F.col("unit_seq") == 0, self._root_tag(F.col("text"))).alias("h"),
            F.when(is_r & ended, parse_xml(body, self.record_schema)).alias("p1"),
            F.when(is_r, parse_xml(F.concat(body, F.lit(f"</{self.record_tag}>")), self.record_schema)).alias("p2"),
            F.when(is_c, parse_xml(F.concat(F.lit("<U>"), inner, F.lit("</U>")), wrapped)).alias("p"),
            F.when(is_c, closes).alias("closes"),
        )
        root_names = [f.name for f in self.root_schema.fields]
        head_ok = F.col(f"h.{CORRUPT}").isNull()
        complete = F.col("ended") & F.col(f"p1.{CORRUPT}").isNull()
        tag_ok = complete | F.col(f"p2.{CORRUPT}").isNull()
        child_ok = F.col(f"p.{CORRUPT}").isNull()
        # Text that parses tells its depth; tags are counted only where it doesn't.
        depth = (
            F.when(is_r & complete, 0)
            .when(is_r & tag_ok, 1)
            .when(is_c & child_ok, -F.col("closes").cast("int"))
            .when(is_r | is_c, _left_open(tags))
        )
        return first.select(
            "file_name",
            "unit_seq",
            "kind",
            "cli_seq",
            "op_seq",
            "text",
            F.when(
                F.col("unit_seq") == 0,
                F.struct(*[F.when(head_ok, F.col(f"h.{n}")).alias(n) for n in root_names]),
            ).alias("head"),
            F.when(
                is_r,
                F.struct(
                    complete.alias("complete"),
                    tag_ok.alias("tag_ok"),
                    F.when(complete, F.col("p1")).otherwise(F.col("p2")).alias("attrs"),
                ),
            ).alias("rec"),
            F.when(
                is_c,
                F.struct(
                    F.col("closes").alias("closes"),
                    child_ok.alias("ok"),
                    F.col(f"p.{self.child_tag}").alias("op"),
                ),
            ).alias("child"),
            depth.alias("depth"),
            *carried,
        )

    def _with_whole_elements(self, units: DataFrame) -> DataFrame:
        """``units`` in which elements unknown to the layout are whole, with any operations inside.

        Such an operation belongs to the unknown element, not to the record, and cutting there
        leaves units that do not parse.  So only records with such units are looked at: what
        begins inside an open element is joined to the unit where that element begins, which is
        parsed again.  An unknown element thus has to fit one row.
        """
        keys = ["file_name", "cli_seq"]
        failed = units.where(~F.coalesce("rec.tag_ok", "child.ok", F.lit(True))).select(*keys).distinct()
        failed = self._stored(failed, "failed_records")
        if failed.isEmpty():
            return units
        places = units.join(broadcast_if_small(failed), keys, "left_semi").select(*keys, "unit_seq", "op_seq", "depth")
        # Records that end all they begin; the others are malformed for good.
        closed = places.groupBy(*keys).agg(F.sum("depth").alias("open"), F.min("op_seq").alias("op_base")).where("open = 0").drop("open")
        placed = _total_before(places.join(broadcast_if_small(closed), keys), F.col("depth"), "around")
        own = (F.col("around") <= 1).cast("int")
        placed = self._stored(_total_before(placed, own, "nth").withColumn("nth", F.col("nth") + own), "placed_units")
        mended = self._stored(placed.where("around > 1").select(*keys).distinct(), "records_with_unknown_elements")
        if mended.isEmpty():
            return units
        pieces = units.select(*keys, "unit_seq", "kind", "text").join(placed.join(broadcast_if_small(mended), keys, "left_semi"), [*keys, "unit_seq"])
        whole = pieces.groupBy(*keys, "nth", (F.col("op_base") + F.col("nth") - 1).alias("op_seq")).agg(
            F.min("unit_seq").alias("unit_seq"),
            F.min_by("kind", "unit_seq").alias("kind"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("unit_seq", "text"))), lambda s: s["text"]), "").alias("text"),
        )
        whole = self._stored(self._parsed(whole), "whole_units")
        return units.join(broadcast_if_small(mended), keys, "left_anti").unionByName(whole)

    # -- headers -----------------------------------------------------------
    def _root_tag(self, prolog: Column) -> Column:
        """The root start tag in the text before the first record, parsed as an empty element."""
        tag = F.regexp_extract(prolog, f"({start_tag_pattern(self.root_tag)})", 1)
        closed = (
            F.when(tag == "", F.lit(None).cast("string"))
            .when(F.endswith(tag, F.lit("/>")), tag)
            .otherwise(F.concat(tag.substr(F.lit(1), F.length(tag) - 1), F.lit("/>")))
        )
        return parse_xml(closed, self.root_schema)

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file: the root element's attributes (NULL when unreadable).

        They come from the unit table when a view of the documents has built it;
        otherwise only the lines up to each file's first record are cut and parsed.
        """
        names = [f.name[1:] for f in self.root_schema.fields]
        if "units" in vars(self):
            return self.units.where(F.col("unit_seq") == 0).select("file_name", *[F.col(f"head._{n}").alias(n) for n in names])
        starts = F.col("line").rlike(rf"<(?:{self.record_tag}|{self.child_tag})(?:[\s/>]|$)")
        visible = hide_sections(self.lines, self.lines_per_block or _MIN_BLOCK)
        first = self._stored(visible.groupBy("file_name").agg(F.min(F.when(starts, F.col("line_no"))).alias("first")), "first_records")
        top = self.lines.join(broadcast_if_small(first), "file_name").where(F.coalesce(F.col("line_no") <= F.col("first"), F.lit(True)))
        prologs = split_units(top, self.record_tag, self.child_tag, _MAX_BLOCK).where(F.col("unit_seq") == 0)
        parsed = prologs.select("file_name", self._root_tag(F.col("text")).alias("h"))
        return parsed.select("file_name", *[F.when(F.col(f"h.{CORRUPT}").isNull(), F.col(f"h._{n}")).alias(n) for n in names])

    # -- records -----------------------------------------------------------
    @cached_property
    def _record_units(self) -> DataFrame:
        return self.units.where(F.col("kind") == "R").select(
            "file_name",
            "cli_seq",
            F.col("op_seq").alias("op_base"),
            F.col("rec.complete").alias("complete"),
            F.col("rec.tag_ok").alias("tag_ok"),
            F.col("rec.attrs").alias("attrs"),
        )

    @cached_property
    def child_units(self) -> DataFrame:
        """One row per child unit: ``file_name, cli_seq, op_seq, ok, closes, op`` (parsed) and ``text``."""
        return self.units.where((F.col("kind") == "C") & (F.col("cli_seq") > 0)).select(
            "file_name",
            "cli_seq",
            "op_seq",
            "text",
            F.col("child.closes").alias("closes"),
            F.col("child.ok").alias("ok"),
            F.col("child.op").alias("op"),
        )

    @cached_property
    def records(self) -> DataFrame:
        """One row per record: its attributes, ``op_count``, ``malformed`` and ``op_base``.

        Per-record child facts are partial aggregates, so the shuffle carries
        one small row per record and task, not the children.
        """
        stats = self.child_units.groupBy("file_name", "cli_seq").agg(
            F.count(F.lit(1)).alias("n_children"),
            F.min(F.col("ok").cast("int")).alias("all_ok"),
            F.sum(F.col("closes").cast("int")).alias("n_closes"),
            F.max_by(F.col("closes").cast("int"), F.col("op_seq")).alias("last_closes"),
        )
        rec = self._record_units.join(stats, ["file_name", "cli_seq"], "left")
        n = F.coalesce(F.col("n_children"), F.lit(0))
        well_formed = F.col("tag_ok") & F.when(
            n == 0, F.col("complete")
        ).otherwise(
            ~F.col("complete")
            & (F.col("all_ok") == 1)
            & (F.col("n_closes") == 1)
            & (F.col("last_closes") == 1)
        )
        attr_names = [f.name[1:] for f in self.record_schema.fields]
        out = rec.select(
            "file_name",
            "cli_seq",
            *[F.when(well_formed, F.col(f"attrs._{a}")).alias(a) for a in attr_names],
            F.when(well_formed, n).otherwise(F.lit(0)).cast("int").alias("op_count"),
            (~well_formed).alias("malformed"),
            "op_base",
        )
        return self._stored(out, "records")

    def release(self) -> None:
        """Delete the work tables this reader wrote (only those); views read
        from them must not be used afterwards."""
        spark = self.lines.sparkSession
        jvm = spark._jvm
        for path in self._work_paths:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)
        self._work_paths.clear()

    def with_record_columns(self, records: DataFrame) -> DataFrame:
        """``operations`` with the columns that ``records``, the records table, has gained.

        What depends on the record alone is then looked up once per record, not
        once per operation of a record that may hold a tenth of them.
        """
        return self._operations(self._stored(records, "extended_records"))

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a fresh work folder and read it back (exact size
        statistics for later joins, and no recomputation), when materializing."""
        if not self.materialize or checkpoint_root_or_none(self.lines.sparkSession) is None:
            return df
        path = new_work_dir(self.lines.sparkSession, name)
        self._work_paths.append(path)
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.lines.sparkSession.read.schema(df.schema).parquet(path)

    @cached_property
    def operations(self) -> DataFrame:
        """One row per child of a well-formed record, plus one row with NULL
        ``op_pos`` and ``op`` for a well-formed record without children.

        Columns: ``file_name, cli_seq, op_pos``, the record attributes and
        ``op`` (the parsed child struct).  The join to records is on the record
        key and the record side is one row per key; a record with very many
        children is split off and joined to a broadcast of its own row (see
        ``join_unique``), so it never lands in one task.
        """
        return self._operations(self.records)

    def _operations(self, records: DataFrame) -> DataFrame:
        attr_names = [c for c in records.columns if c not in ("file_name", "cli_seq", "op_base", "op_count", "malformed")]
        good = records.where(~F.col("malformed")).drop("malformed")
        with_children = join_unique(
            self.child_units.select("file_name", "cli_seq", "op_seq", "op"),
            good.where(F.col("op_count") > 0).drop("op_count"),
            ["file_name", "cli_seq"],
            "inner",
        ).select(
            "file_name",
            "cli_seq",
            (F.col("op_seq") - F.col("op_base") - 1).cast("int").alias("op_pos"),
            *attr_names,
            "op",
        )
        childless = good.where(F.col("op_count") == 0).select(
            "file_name",
            "cli_seq",
            F.lit(None).cast("int").alias("op_pos"),
            *attr_names,
            F.lit(None).cast(self.child_schema).alias("op"),
        )
        return with_children.unionByName(childless)

    @cached_property
    def malformed_units(self) -> DataFrame:
        """The exact text of malformed records in pieces: one row per unit, in order of
        ``unit_seq``, so that a huge record never has to fit one row."""
        bad = self.records.where(F.col("malformed")).select("file_name", "cli_seq")
        units = self.units.where(F.col("cli_seq") > 0).select(
            "file_name", F.col("cli_seq").cast("int").alias("cli_seq"), "unit_seq", _cut_root_end(F.col("text"), self.root_tag).alias("text")
        )
        return units.join(bad, ["file_name", "cli_seq"], "left_semi")

    @cached_property
    def malformed(self) -> DataFrame:
        """One row per malformed record with its exact raw text."""
        pieces = F.array_sort(F.collect_list(F.struct("unit_seq", "text")))
        return self.malformed_units.groupBy("file_name", "cli_seq").agg(
            F.array_join(F.transform(pieces, lambda s: s["text"]), "").alias("raw")
        )
