"""Rendering: exact fragments, escaping, document assembly and read-back."""

from __future__ import annotations

import glob
import os
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F
from filingspark.plans.monthly import MonthlyRun, document_rows
from filingspark.sources.xml_lines import XmlLinesDocument


# Made-up client with one operation that has every child, and one with a collateral alone.
FULL = """<Cli Cd="31415926535" Tp="1" PorteCli="4" TpCtrl="02">
 <Op IPOC="P1" Contrt="K 7" Mod="0401" CEP="01001000" VlrContr="7,5" CaracEspecial="19;11">
  <Venc v20="1.00" v330="2.5"/>
  <Gar Tp="0101" PercGar="80"/>
  <Inf Cd="9" Tp="1001" Qtd="3"/>
  <ContInstFinRes4966 TJE="0.4">
   <Estagio Motivo="7"/>
  </ContInstFinRes4966>
 </Op>
 <Op IPOC="P2">
  <Gar Ident="G&amp;H"/>
  <ContInstFinRes4966 RendMes="0"></ContInstFinRes4966>
 </Op>
</Cli>"""


def test_documents_read_back(spark, small, tmp_root):
    run = MonthlyRun(spark, small, os.path.join(tmp_root, "docs"))
    normalized = run.normalized()
    run.write_documents(normalized)
    ready = run.ready(normalized)
    headers = {(r.dt_data, r.portfolio): r for r in run.headers(normalized).collect()}
    lines = []
    for folder in sorted(glob.glob(os.path.join(run.out.documents, "dt_data=*", "portfolio=*"))):
        text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(folder, "part-*"))))
        root = ET.fromstring(text.encode("utf-8"))
        dt = folder.split("dt_data=")[1].split(os.sep)[0]
        pf = folder.split("portfolio=")[1]
        assert root.get("TotalCli") == headers[(dt, pf)].TotalCli == str(len(root.findall("Cli")))
        for i, line in enumerate(text.split("\n")):
            lines.append((len(lines), f"{dt}_{pf}.xml", i + 1, line))
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string")
    back = XmlLinesDocument(df).operations.where(F.col("op._IPOC").isNotNull())
    got = sorted((r.op._IPOC, r.op._Contrt or "", r.op._Mod or "") for r in back.collect())
    want = sorted(
        (r.IPOC, r.Contrt or "", r.Mod or "")
        for r in ready.where(F.col("IPOC").isNotNull() & (F.trim("IPOC") != "")).collect()
    )
    assert got == want
    assert len(got) > 0
