"""The line-based XML reader against a straightforward whole-document parse."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from filingspark import layout
from filingspark.operators import structure, validate
from filingspark.plans import jobs
from filingspark.plans.lineage import new_work_dir
from filingspark.sources.xml_lines import XmlLinesDocument
from filingspark.sources import tables, xml_lines
from tests import brute


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_records_match_whole_document_parse(spark, folder):
    got = {(r.file_name, r.cli_seq): r for r in jobs.filing_records(spark, folder).collect()}
    want = brute.records(folder)
    assert len(got) == len(want)
    for w in want:
        g = got[(w["file_name"], w["cli_seq"])]
        assert g.malformed == w["malformed"]
        assert g.op_count == w["op_count"]
        for a in brute.CLIENT:
            assert getattr(g, a) == w[a], (w["file_name"], w["cli_seq"], a)


def test_operations_match_whole_document_parse(spark, folder):
    got = {(r.file_name, r.cli_seq, r.op_pos): r for r in jobs.filing_operations(spark, folder).collect()}
    want = brute.operations(folder)
    assert len(got) == len(want)
    for w in want:
        g = got[(w["file_name"], w["cli_seq"], w["op_pos"])]
        op = w["_op"]
        for a in ["IPOC", "Contrt", "Mod", "VlrContr", "DiaAtraso", "DetCli", "CaracEspecial"]:
            assert getattr(g, a) == (None if op is None else op.get(a)), a
        assert g.Cd == w["Cd"] and g.TpCtrl == w["TpCtrl"]


def test_headers_and_dates(spark, folder):
    got = {r.file_name: r.asDict() for r in jobs.filing_headers(spark, folder).collect()}
    want = brute.headers(folder)
    assert got.keys() == want.keys()
    for f, h in want.items():
        for k, v in h.items():
            assert got[f][k] == v
    dates = {r.file_name: r.dt_data for r in jobs.file_dates(spark, folder).collect()}
    assert dates == brute.file_dates(folder)


def test_malformed_raw_text(spark, folder):
    got = {(r.file_name, r.cli_seq): r.raw for r in jobs.malformed_records(spark, folder).collect()}
    want = {(r["file_name"], r["cli_seq"]): r["_raw"] for r in brute.records(folder) if r["malformed"]}
    assert got == want
    assert len(want) >= 1


@pytest.mark.parametrize("block", [5, 37, 4096])
def test_results_do_not_depend_on_block_size(spark, small, block):
    lines = tables.read_lines(spark, small, tables.FILING_LINES)
    doc = XmlLinesDocument(lines, lines_per_block=block)
    got = sorted(
        (r.file_name, r.cli_seq, -1 if r.op_pos is None else r.op_pos, r.op and r.op._IPOC)
        for r in doc.operations.select("file_name", "cli_seq", "op_pos", "op").collect()
    )
    want = sorted(
        (w["file_name"], w["cli_seq"], -1 if w["op_pos"] is None else w["op_pos"], None if w["_op"] is None else w["_op"].get("IPOC"))
        for w in brute.operations(small)
    )
    assert got == want


def test_hand_made_document_edge_cases(spark):
    # made-up lines for the test: a tag split over lines, a self-closing record,
    # a childless record, a broken quote, an unknown element and entities
    text = [
        '<?xml version="1.0"?>',
        '<Doc3040 DtBase="2026-05" CNPJ="1&amp;2">',
        ' <Cli Cd="1" Tp="1"',
        '  Autorzc="S"><Op IPOC="A" Contrt=" X1"><Obs t="1"/></Op>',
        '  <Op IPOC="B"/></Cli><Cli Cd="2"/>',
        ' <Cli Cd="3" Tp="1 CongEcon="x">',
        '  <Op IPOC="C"/>',
        ' </Cli>',
        ' <Cli Cd=" 4 " CongEcon="a &lt;b&gt; &quot;c&quot; d&apos;e"></Cli>',
        '</Doc3040>',
    ]
    lines = spark.createDataFrame(
        [(i, "doc_20260531.xml", i, t) for i, t in enumerate(text, start=1)], "line_id long, file_name string, line_no long, line string"
    )
    for block in (1, 2, 3, 100):
        doc = XmlLinesDocument(lines, lines_per_block=block)
        recs = {r.cli_seq: r for r in doc.records.collect()}
        assert [recs[i].malformed for i in (1, 2, 3, 4)] == [False, False, True, False]
        assert recs[1].Autorzc == "S" and recs[1].op_count == 2
        assert recs[2].op_count == 0 and recs[4].Cd == " 4 " and recs[4].CongEcon == "a <b> \"c\" d'e"
        ops = sorted((r.cli_seq, r.op_pos, r.op and r.op._IPOC, r.op and r.op._Contrt) for r in doc.operations.collect())
        assert ops == [(1, 0, "A", " X1"), (1, 1, "B", None), (2, None, None, None), (4, None, None, None)]
        bad = doc.malformed.collect()
        assert [(b.cli_seq, b.raw) for b in bad] == [(3, '<Cli Cd="3" Tp="1 CongEcon="x">\n  <Op IPOC="C"/>\n </Cli>\n ')]
        assert doc.headers.first().CNPJ == "1&2"


def test_comments_and_cdata_hold_no_records(spark):
    # Made-up document: sections of several lines that hold what looks like records and operations.
    text = [
        '<Doc3040 DtBase="2026-05"><!-- before <Cli Cd="0">',
        ' <Cli Cd="00"/> -->',
        ' <Cli Cd="1"><Op IPOC="A"/><!-- <Op IPOC="old">',
        '  <Op IPOC="older"/>',
        '  ]]> </Op></Cli> --><Op IPOC="B"><!-- x --></Op></Cli><!-- <Cli Cd="gone">',
        '',
        '  <Op IPOC="gone"/></Cli>',
        ' --> <!-- again --> <Cli Cd="2">',
        '  <Op IPOC="C"><Obs><![CDATA[ <Op IPOC="text"> --> <!--',
        '   <Cli ]]></Obs></Op>',
        ' </Cli><!-- end -->',
        ' <Cli Cd="3"><Op IPOC="D"/></Cli><!-- <Cli Cd="4"/> --><Cli Cd="5"/>',
        '</Doc3040>',
    ]
    lines = spark.createDataFrame([("doc_20260531.xml", i, t) for i, t in enumerate(text, start=1)], "file_name string, line_no long, line string")
    for block in (1, 2, 5, 100):
        doc = XmlLinesDocument(lines, lines_per_block=block)
        recs = [(r.cli_seq, r.Cd, r.op_count, r.malformed) for r in doc.records.orderBy("cli_seq").collect()]
        assert recs == [(1, "1", 2, False), (2, "2", 1, False), (3, "3", 1, False), (4, "5", 0, False)]
        assert sorted(r.op._IPOC for r in doc.operations.collect() if r.op) == ["A", "B", "C", "D"]
        whole = "".join(r.text for r in doc.raw_units.orderBy("unit_seq").collect())
        assert whole == "\n" + "\n".join(text)


@pytest.mark.parametrize("scan, block", [(1, 2), (1 << 20, 100)])
def test_unknown_elements_keep_their_operations(spark, monkeypatch, scan, block):
    # Made-up document: elements that the layout does not know, with what looks like the record's operations.
    monkeypatch.setattr(xml_lines, "_MAX_BLOCK", scan)
    text = [
        '<Doc3040 DtBase="2026-05">',
        ' <Cli Cd="1"><Old note="a > b/>"><Op IPOC="x"/>',
        '   <Op IPOC="x"><Venc v110="1"/></Op></Old>',
        '  <Op IPOC="A"/><Older><Old><Op IPOC="x"/></Old><Op IPOC="x"/></Older><Op IPOC="B"><Old><Op IPOC="x"/></Old></Op>',
        '  <Op IPOC="C"/></Cli>',
        ' <Cli Cd="2"><Old><Op IPOC="x"/></Old></Cli>',
        ' <Cli Cd="3"><Old><Op IPOC="x"/><Op IPOC="y"/></Cli>',
        ' <Cli Cd="4"><Old><Op IPOC="x"/></Odd></Cli>',
        ' <Cli Cd="5"><Op IPOC="D"/><Old><Op IPOC="x"/></Old></Cli>',
        '</Doc3040>',
    ]
    lines = spark.createDataFrame([("doc_20260531.xml", i, t) for i, t in enumerate(text, start=1)], "file_name string, line_no long, line string")
    doc = XmlLinesDocument(lines, lines_per_block=block)
    recs = [(r.cli_seq, r.Cd, r.op_count, r.malformed) for r in doc.records.orderBy("cli_seq").collect()]
    assert recs == [(1, "1", 3, False), (2, "2", 0, False), (3, None, 0, True), (4, None, 0, True), (5, "5", 1, False)]
    ops = sorted((r.cli_seq, r.op_pos, r.op._IPOC) for r in doc.operations.collect() if r.op)
    assert ops == [(1, 0, "A"), (1, 1, "B"), (1, 2, "C"), (5, 0, "D")]
    assert {r.cli_seq: r.raw.strip() for r in doc.malformed.collect()} == {3: text[6].strip(), 4: text[7].strip()}


def test_comments_change_no_check(spark):
    # Made-up delivery; the second has comments that name elements, amounts and attributes.
    op = '<Op IPOC="12345678A" Contrt="1"><Venc v110="300.00"/>{}<ContInstFinRes4966 EstInstFin="1"><Estagio Motivo="1" DtAlocacao="2026-05-01"/></ContInstFinRes4966></Op>'
    noise = '<!-- <Inf Tp="0301"/><Venc v110="-250.00"/><Foo bar="1"/> -->'
    found = []
    for part in ("", noise):
        text = ["<Doc3040>", f'<Cli Cd="1">{part}', op.format(part), f"</Cli>{part}", "</Doc3040>"]
        lines = spark.createDataFrame([("primary.xml", i, t) for i, t in enumerate(text, start=1)], "file_name string, line_no long, line string")
        delivered, doc = validate.Deliveries(lines), XmlLinesDocument(lines)
        results = [validate.check_child_order(delivered), validate.check_min_exposure(delivered), structure.schema_drift(doc), structure.repeated_children(doc)]
        results.append(structure.xsd_check(doc, structure.write_xsd(spark, new_work_dir(spark, "xsd") + "/layout.xsd", structure.layout_xsd("Cli"))))
        found.append([[tuple(map(str, r)) for r in df.collect()] for df in results])
    assert found[0] == found[1]
    assert found[0][:3] == [[], [], []] and found[0][4] == [] and "Motivo='1'" in found[0][3][0][3]


def test_hot_record_path_gives_same_operations(spark, small):
    spark.conf.set("filingspark.broadcastLimitBytes", "0")
    spark.conf.set("filingspark.hotKeyRows", "20")
    try:
        lines = tables.read_lines(spark, small, tables.FILING_LINES)
        doc = XmlLinesDocument(lines)
        ops = doc.operations
        plan = ops._jdf.queryExecution().executedPlan().toString()
        got = sorted(
            (r.file_name, r.cli_seq, -1 if r.op_pos is None else r.op_pos, r.Cd or "")
            for r in ops.select("file_name", "cli_seq", "op_pos", "Cd").collect()
        )
    finally:
        spark.conf.unset("filingspark.broadcastLimitBytes")
        spark.conf.unset("filingspark.hotKeyRows")
    want = sorted(
        (w["file_name"], w["cli_seq"], -1 if w["op_pos"] is None else w["op_pos"], w["Cd"] or "") for w in brute.operations(small)
    )
    assert got == want
    assert "BroadcastHashJoin" in plan


def test_lines_are_cut_once(spark, monkeypatch):
    plans, store = {}, XmlLinesDocument._stored

    def noted(self, df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return store(self, df, name)

    monkeypatch.setattr(XmlLinesDocument, "_stored", noted)
    text = ["<Doc3040>", '<Cli Cd="1">', '<Op Mod="0203"/></Cli>', '<Cli Cd="2"/>', "</Doc3040>"]
    lines = spark.createDataFrame([("a.xml", n, line) for n, line in enumerate(text, 1)], "file_name string, line_no long, line string")
    assert XmlLinesDocument(lines, lines_per_block=2).units.count() == 4
    assert plans["units"].count("Generate ") == 1


def _document(spark, *lines: str) -> XmlLinesDocument:
    rows = [("filing", n, line) for n, line in enumerate(["<Doc3040>", *lines, "</Doc3040>"], 1)]
    return XmlLinesDocument(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"), child_schema=layout.outline(layout.operation_struct()))


def test_units_are_cut_only_at_start_tags(spark):
    # Made-up text: it holds the character that marks cuts, and tags that begin in the middle of a line.
    lines = ['<Cli Cd="1"><Op IPOC="a"/>\ufffe<Op', ' IPOC="\ufffe"/><Opx/>\ufffe</Cli><Cli', 'Cd="2"/>']
    units = _document(spark, *lines).raw_units.orderBy("unit_seq").collect()
    assert "".join(u.text for u in units) == "\n" + "\n".join(["<Doc3040>", *lines, "</Doc3040>"])
    assert [(u.kind, u.cli_seq, u.op_seq) for u in units] == [(None, 0, 0), ("R", 1, 0), ("C", 1, 1), ("C", 1, 2), ("R", 2, 2)]


def test_outline_of_the_layout_tells_what_is_well_formed(spark):
    texts = [
        '<Op IPOC="a" Mod="1"><Venc v110="1" v120="2"/></Op>', "<Op>x<Venc>y</Venc></Op>", "<Op><Venc><Gar/></Venc></Op>", "<Op><Gar>x</Gar><Gar/></Op>",
        '<Op><Venc v110="1" v110="2"/></Op>', '<Op><Inf Cd="&x;"/></Op>', '<Op Mod="1<2"/>', "<Op><New><Deep a='1'/></New></Op>", "<Op><Inf></Op>",
        "<Op><ContInstFinRes4966>z<Estagio>z</Estagio></ContInstFinRes4966></Op>", '<Op><Venc v120="&x;"/></Op>', "<Op><New></Op>",
    ]
    units = spark.createDataFrame([(f"<U>{t}</U>",) for t in texts], "text string")
    kinds = [layout.operation_struct(), layout.outline(layout.operation_struct())]
    broken = [xml_lines.parse_xml(units.text, T.StructType([T.StructField("Op", k)]))[xml_lines.CORRUPT].isNotNull() for k in kinds]
    whole, outlined = zip(*[tuple(r) for r in units.select(*broken).collect()])
    assert whole == outlined and set(whole) == {True, False}


@pytest.mark.parametrize("check", ["schema_drift", "xsd_check"])
def test_text_of_records_is_not_shuffled_to_leave_out_malformed_ones(spark, check):
    doc = _document(spark, *['<Cli Cd="1" New="1"><Op IPOC="a" New="2"/></Cli>'] * 5)
    settings = {"filingspark.broadcastLimitBytes": "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        if check == "schema_drift":
            result = structure.schema_drift(doc)
            assert "SortMergeJoin" not in result._jdf.queryExecution().executedPlan().toString()
            assert sorted((r.parent, r.occurrences) for r in result.collect()) == [("Cli", 5), ("Op", 5)]
        else:
            path = new_work_dir(spark, "xsd_check") + "/layout.xsd"
            result = structure.xsd_check(doc, structure.write_xsd(spark, path, structure.layout_xsd(doc.record_tag)))
            # One join, of what was found, and none before it.
            assert result._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") == 1
            assert sorted((r.cli_seq, r.op_pos is None) for r in result.collect()) == [(n, part) for n in range(1, 6) for part in (False, True)]
    finally:
        for name in settings:
            spark.conf.unset(name)
