"""Structure of the filing beyond the fixed schema: unknown tags and
attributes, repeated children kept as lists, and validation against an XSD.

All work is per unit (one operation element or one record start tag), so a
record of any size is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingspark import layout
from filingspark.functions.text import attribute, decoded, encoded
from filingspark.operators.joins import join_unique
from filingspark.sources.markup import without_sections
from filingspark.sources.xml_lines import CORRUPT, XmlLinesDocument, parse_xml, start_tag_pattern

_TAG = r"<(/?)([^\s<>/!?=\"']+)((?:\s+[^\s=/>]+\s*=\s*(?:\"[^\"]*\"|'[^']*'))*)\s*(/?)>"
_ATTR_NAME = r"([^\s=]+)\s*=\s*(?:\"[^\"]*\"|'[^']*')"
_ATTR_PAIR = r"([^\s=]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)')"


def _known_maps() -> tuple[Column, Column]:
    elements = F.array(*[F.lit(e) for e in layout.KNOWN_ELEMENTS])
    attrs = F.create_map(
        *[x for e, a in layout.KNOWN_ELEMENTS.items() for x in (F.lit(e), F.array(*[F.lit(n) for n in a]))]
    )
    return elements, attrs


def unit_findings(text: Column, outer: Column) -> Column:
    """Unknown elements and attributes in one unit's text.

    ``outer`` is the parent of the unit's first element.  Returns an array of
    structs (kind, name, parent).
    """
    closing = F.regexp_extract_all(text, F.lit(_TAG), 1)
    names = F.regexp_extract_all(text, F.lit(_TAG), 2)
    attrs = F.regexp_extract_all(text, F.lit(_TAG), 3)
    selfclose = F.regexp_extract_all(text, F.lit(_TAG), 4)
    tokens = F.arrays_zip(closing.alias("c"), names.alias("n"), attrs.alias("a"), selfclose.alias("s"))
    known_elements, known_attrs = _known_maps()
    finding = "array<struct<kind:string,name:string,parent:string>>"
    start = F.struct(F.array(outer).alias("stack"), F.array().cast(finding).alias("found"))

    def step(acc, t):
        stack = acc["stack"]
        parent = F.element_at(stack, -1)
        opening = t["c"] != "/"
        is_known = F.array_contains(known_elements, t["n"])
        unknown_attrs = F.filter(
            F.regexp_extract_all(t["a"], F.lit(_ATTR_NAME), 1),
            lambda a: ~F.array_contains(F.coalesce(F.element_at(known_attrs, t["n"]), F.array().cast("array<string>")), a),
        )
        new = F.when(
            opening & ~is_known,
            F.array(F.struct(F.lit("element").alias("kind"), t["n"].alias("name"), parent.alias("parent"))),
        ).when(
            opening,
            F.transform(unknown_attrs, lambda a: F.struct(F.lit("attribute").alias("kind"), a.alias("name"), t["n"].alias("parent"))),
        ).otherwise(F.array().cast(finding))
        new_stack = (
            F.when(~opening, F.when(F.size(stack) > 1, F.slice(stack, 1, F.size(stack) - 1)).otherwise(stack))
            .when(t["s"] == "/", stack)
            .otherwise(F.concat(stack, F.array(t["n"])))
        )
        return F.struct(new_stack.alias("stack"), F.concat(acc["found"], new).alias("found"))

    return F.aggregate(tokens, start, step)["found"]


def _well_formed_units(doc: XmlLinesDocument) -> DataFrame:
    """Units of well-formed records.  The malformed ones are few, so leaving them out moves no text."""
    units = doc.units.where(F.col("kind").isNotNull() & (F.col("cli_seq") > 0))
    malformed = doc.records.where("malformed").select("file_name", "cli_seq")
    return join_unique(units.select("file_name", "cli_seq", "op_seq", "kind", "text"), malformed, ["file_name", "cli_seq"], "left_anti")


def schema_drift(doc: XmlLinesDocument) -> DataFrame:
    """Counts of unknown elements and attributes in well-formed records."""
    body = F.substring_index(without_sections(F.col("text")), f"</{doc.root_tag}>", 1)
    outer = F.when(F.col("kind") == "R", F.lit(doc.root_tag)).otherwise(F.lit(doc.record_tag))
    found = _well_formed_units(doc).select("file_name", F.explode(unit_findings(body, outer)).alias("f"))
    return found.groupBy("file_name", F.col("f.kind").alias("kind"), F.col("f.name").alias("name"), F.col("f.parent").alias("parent")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def repeated_children(doc: XmlLinesDocument, loss_attrs: list[str] | None = None) -> DataFrame:
    """Every Estagio and loss element of each operation, as lists, with the
    accounting block rendered with all of them, stages first."""
    wrapped = T.StructType([T.StructField(doc.child_tag, layout.operation_struct(repeated_stage=True, loss_attrs=loss_attrs))])
    body = F.regexp_replace(F.substring_index(F.col("text"), f"</{doc.root_tag}>", 1), rf"</{doc.record_tag}>\s*$", "")
    parsed = parse_xml(F.concat(F.lit("<U>"), body, F.lit("</U>")), wrapped)
    ops = join_unique(
        doc.child_units.select("file_name", "cli_seq", "op_seq", without_sections(F.col("text")).alias("text")),
        doc.records.where(~F.col("malformed")).select("file_name", "cli_seq", "op_base"),
        ["file_name", "cli_seq"],
        "inner",
    )
    # The accounting block: its start tag alone when that closes itself, else all up to its end tag.
    block = r"""(?s)<ContInstFinRes4966\b(?:"[^"]*"|'[^']*'|[^>"'])*?(?:/>|>.*?</ContInstFinRes4966>)"""
    loss_tags = F.regexp_extract_all(F.regexp_extract(F.col("text"), block, 0), F.lit(start_tag_pattern(layout.LOSS_TAG)), 0)
    out = ops.select(
        "file_name",
        "cli_seq",
        (F.col("op_seq") - F.col("op_base") - 1).cast("int").alias("op_pos"),
        parsed[doc.child_tag]["ContInstFinRes4966"].alias("acct"),
        F.transform(
            loss_tags,
            lambda t: F.map_from_arrays(
                F.regexp_extract_all(t, F.lit(_ATTR_PAIR), 1),
                F.zip_with(  # the value stands in one of two groups, by its quotes
                    F.regexp_extract_all(t, F.lit(_ATTR_PAIR), 2), F.regexp_extract_all(t, F.lit(_ATTR_PAIR), 3), lambda a, b: decoded(F.concat(a, b))
                ),
            ),
        ).alias("losses"),
    )
    stage_xml = F.array_join(
        F.transform(
            F.coalesce(F.col("acct.Estagio"), F.array()),
            lambda s: F.concat_ws("", F.lit("\n   <Estagio"), attribute("Motivo", s["_Motivo"]), attribute("DtAlocacao", s["_DtAlocacao"]), F.lit("/>")),
        ),
        "",
    )
    loss_xml = F.array_join(
        F.transform(
            F.col("losses"),
            lambda m: F.concat(
                F.lit(f"\n   <{layout.LOSS_TAG}"),
                F.array_join(
                    F.transform(
                        F.map_entries(m), lambda e: F.concat(F.lit(" "), e["key"], F.lit('="'), encoded(e["value"]), F.lit('"'))
                    ),
                    "",
                ),
                F.lit("/>"),
            ),
        ),
        "",
    )
    children = F.concat(stage_xml, loss_xml)
    acct_attrs = F.concat_ws("", *[attribute(a, F.col(f"acct._{a}")) for a in layout.ACCOUNTING_ATTRS])
    rendered = F.when(
        F.col("acct").isNotNull(),
        F.concat(
            F.lit("  <ContInstFinRes4966"),
            acct_attrs,
            F.lit(">"),
            children,
            F.when(F.length(children) > 0, F.lit("\n  ")).otherwise(F.lit("")),
            F.lit("</ContInstFinRes4966>"),
        ),
    )
    return out.select(
        "file_name",
        "cli_seq",
        "op_pos",
        F.transform(
            F.coalesce(F.col("acct.Estagio"), F.array()),
            lambda s: F.struct(s["_Motivo"].alias("Motivo"), s["_DtAlocacao"].alias("DtAlocacao")),
        ).alias("stages"),
        "losses",
        rendered.alias("accounting_xml"),
    )


def layout_xsd(root: str) -> str:
    """An XSD for one unit wrapped in ``root``: only operations, in the
    layout's child order and cardinality, with the layout's attributes."""

    def attrs(names):
        return "".join(f'<xs:attribute name="{n}" type="xs:string"/>' for n in names)

    stage = f'<xs:element name="Estagio" minOccurs="0"><xs:complexType>{attrs(layout.STAGE_ATTRS)}</xs:complexType></xs:element>'
    acct = (
        '<xs:element name="ContInstFinRes4966" minOccurs="0"><xs:complexType><xs:sequence>'
        f"{stage}</xs:sequence>{attrs(layout.ACCOUNTING_ATTRS)}</xs:complexType></xs:element>"
    )
    op = (
        '<xs:element name="Op" minOccurs="0" maxOccurs="unbounded"><xs:complexType><xs:sequence>'
        f'<xs:element name="Venc" minOccurs="0"><xs:complexType>{attrs(["v"] + layout.BUCKETS)}</xs:complexType></xs:element>'
        f'<xs:element name="Gar" minOccurs="0" maxOccurs="unbounded"><xs:complexType>{attrs(layout.COLLATERAL_ATTRS)}</xs:complexType></xs:element>'
        f'<xs:element name="Inf" minOccurs="0" maxOccurs="unbounded"><xs:complexType>{attrs(layout.INFO_ATTRS)}</xs:complexType></xs:element>'
        f"{acct}</xs:sequence>{attrs(layout.OPERATION_ATTRS + layout.OPERATION_READ_ONLY_ATTRS)}</xs:complexType></xs:element>"
    )
    return (
        '<?xml version="1.0" encoding="UTF-8"?>'
        '<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema">'
        f'<xs:element name="{root}"><xs:complexType><xs:sequence>{op}</xs:sequence>'
        f"{attrs(layout.CLIENT_ATTRS)}</xs:complexType></xs:element></xs:schema>"
    )


def write_xsd(spark: SparkSession, path: str, content: str) -> str:
    """Write ``content`` as a single file at ``path`` (a shared folder) via Hadoop."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    out.write(bytearray(content.encode("utf-8")))
    out.close()
    return p.toString()


def xsd_check(doc: XmlLinesDocument, xsd_path: str) -> DataFrame:
    """Units of well-formed records that break the XSD at ``xsd_path``.

    A record start tag is checked alone; an operation unit is checked inside
    a bare ``<Cli>`` wrapper, which also catches unknown siblings.
    """
    body = F.substring_index(without_sections(F.col("text")), f"</{doc.root_tag}>", 1)
    inner = F.regexp_replace(body, rf"</{doc.record_tag}>\s*$", "")
    tag = F.regexp_extract(body, r"^(<Cli(?:\s+[^\s=/>]+\s*=\s*(?:\"[^\"]*\"|'[^']*'))*\s*)/?>", 1)
    candidate = F.when(F.col("kind") == "R", F.concat(tag, F.lit("/>"))).otherwise(
        F.concat(F.lit(f"<{doc.record_tag}>"), inner, F.lit(f"</{doc.record_tag}>"))
    )
    schema = T.StructType([T.StructField("_Cd", T.StringType()), T.StructField(CORRUPT, T.StringType())])
    checked = F.from_xml(
        candidate,
        schema,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "rowValidationXSDPath": xsd_path},
    )
    units = _well_formed_units(doc).select("file_name", "cli_seq", "op_seq", "kind", checked[CORRUPT].alias("invalid"))
    # Only what breaks the XSD meets the records, for its position there.
    found = units.where(F.col("invalid").isNotNull()).join(doc.records.select("file_name", "cli_seq", "op_base"), ["file_name", "cli_seq"])
    return found.select(
        "file_name",
        "cli_seq",
        F.when(F.col("kind") == "C", (F.col("op_seq") - F.col("op_base") - 1).cast("int")).alias("op_pos"),
        F.when(F.col("kind") == "R", F.lit("record")).otherwise(F.lit("operation")).alias("unit"),
        "invalid",
    )
