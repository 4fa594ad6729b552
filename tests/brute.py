"""Plain-Python versions of the jobs, written straight from their definitions.

They read the same Parquet tables with DuckDB, hold everything in memory and
parse documents with the standard library's XML parser, so they are only
fit for the small sample folders.  Tests compare the Spark jobs with them.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from functools import lru_cache

import duckdb

BUCKET_CODES = [
    "20", "40", "60", "80", "110", "120", "130", "140", "150", "160", "165",
    "170", "175", "180", "190", "199", "205", "210", "220", "230", "240",
    "245", "250", "255", "260", "270", "280", "290", "310", "320", "330",
]
MEASURES = ["VlrContr", "VlrContBr"] + [f"v{c}" for c in BUCKET_CODES]
BLOCKED = set("BHIJLMQSUYX")


def rows(folder: str, table: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"select * from read_parquet('{folder}/{table}.parquet')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


@lru_cache(maxsize=None)
def documents(folder: str, table: str = "filing_lines") -> dict[str, str]:
    by_file: dict[str, list] = {}
    for r in rows(folder, table):
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    return {f: "\n".join(l for _, l in sorted(v)) for f, v in by_file.items()}


def record_texts(text: str) -> list[str]:
    end = text.find("</Doc3040>")
    body = text if end < 0 else text[:end]
    starts = [m.start() for m in re.finditer(r"<Cli(?=[\s/>]|$)", body)]
    return [body[s : starts[i + 1] if i + 1 < len(starts) else len(body)] for i, s in enumerate(starts)]


CLIENT = ["Cd", "Tp", "Autorzc", "PorteCli", "IniRelactCli", "FatAnual", "ClassCli", "TpCtrl", "CongEcon"]


@lru_cache(maxsize=None)
def records(folder: str) -> list[dict]:
    out = []
    for f, text in documents(folder).items():
        for i, rec in enumerate(record_texts(text), start=1):
            try:
                e = ET.fromstring(rec)
                ops = e.findall("Op")
                out.append({"file_name": f, "cli_seq": i, **{a: e.get(a) for a in CLIENT}, "op_count": len(ops),
                            "malformed": False, "_el": e, "_raw": rec})
            except ET.ParseError:
                out.append({"file_name": f, "cli_seq": i, **{a: None for a in CLIENT}, "op_count": 0,
                            "malformed": True, "_el": None, "_raw": rec})
    return out


@lru_cache(maxsize=None)
def operations(folder: str) -> list[dict]:
    """One row per Op of a well-formed record (or one NULL row), with the element."""
    out = []
    for r in records(folder):
        if r["malformed"]:
            continue
        ops = r["_el"].findall("Op")
        base = {"file_name": r["file_name"], "cli_seq": r["cli_seq"], **{a: r[a] for a in CLIENT}}
        if not ops:
            out.append({**base, "op_pos": None, "_op": None})
        for i, op in enumerate(ops):
            out.append({**base, "op_pos": i, "_op": op})
    return out


def headers(folder: str) -> dict[str, dict]:
    names = ["DtBase", "CNPJ", "Remessa", "Parte", "TpArq", "TotalCli", "NomeResp", "EmailResp", "TelResp", "MetodApPE", "MetodDifTJE"]
    out = {}
    for f, text in documents(folder).items():
        m = re.search(r"<Doc3040((?:\s+[^\s=<>/]+\s*=\s*(?:\"[^\"]*\"|'[^']*'))*)\s*/?>", text)
        vals = {n: None for n in names}
        if m:
            try:
                e = ET.fromstring("<Doc3040" + m.group(1) + "/>")
                vals = {n: e.get(n) for n in names}
            except ET.ParseError:
                pass
        out[f] = vals
    return out


def file_dates(folder: str) -> dict[str, str]:
    h = headers(folder)
    out = {}
    for f in documents(folder):
        m = re.search(r"\d{8}", f)
        out[f] = m.group(0) if m else (h[f]["DtBase"] or "UNKNOWN")
    return out


def first_non_null(elems, attr):
    for e in elems:
        v = e.get(attr)
        if v is not None:
            return v
    return None


def raw_measures(op) -> dict:
    if op is None:
        return {m: None for m in MEASURES}
    venc = op.findall("Venc")
    venc = venc[-1] if venc else None
    infs = op.findall("Inf")
    acct = op.find("ContInstFinRes4966")
    out = {"VlrContr": op.get("VlrContr"), "VlrContBr": op.get("VlrContBr")}
    if out["VlrContBr"] is None and acct is not None:
        out["VlrContBr"] = acct.get("VlrContBr")
    for c in BUCKET_CODES:
        v = venc.get(f"v{c}") if venc is not None else None
        if v is None:
            for inf in infs:
                cd = inf.get("Cd")
                if cd is not None and cd.strip(" ") == c:
                    v = inf.get("Valor")
                    break
        out[f"v{c}"] = v
    return out


def read_decimal(text) -> Decimal | None:
    if text is None:
        return None
    t = text.strip(" ").replace(",", ".")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    try:
        d = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(d) >= Decimal(10) ** 16:
        return None
    return d


def lenient(text) -> Decimal:
    d = read_decimal(text)
    return d if d is not None else Decimal("0.00")


def account_key(contrt):
    if contrt is None:
        return None
    return contrt.strip(" ").translate({0: None, 9: None, 10: None, 13: None})[:19]


def contract_key(contrt):
    return None if contrt is None else contrt.strip(" ")[:19]


def first_int(text: str) -> int:
    m = re.search(r"-?\d+", text.strip(" "))
    return int(m.group(0)) if m else 0


def account_records(folder: str) -> list[dict]:
    out = []
    for r in rows(folder, "account_lines"):
        line = r["line"]
        org = line[0:3]
        if len(line) < 175 or org in ("000", "999"):
            continue
        acct = account_key(line[6:25])
        if acct == "":
            continue
        out.append({
            "line_id": r["line_id"], "file_name": r["file_name"], "line_no": r["line_no"], "org": org, "account": acct,
            "raw": line[6:25], "status": line[82:83].strip(" ").upper(), "status2": line[83:84].strip(" ").upper(),
            "days_overdue": first_int(line[170:175]), "runoff_ind": line[591:592].strip(" ").upper(),
        })
    return out


def runoff_accounts(folder: str) -> dict[str, str]:
    flags: dict[str, list] = {}
    for r in account_records(folder):
        if r["runoff_ind"] == "S":
            flags.setdefault(r["account"], []).append("1")
    for r in rows(folder, "runoff_list"):
        a = r["CONTA"] if r["CONTA"] is not None else r["NUM_CTA_CATAO"]
        if a is None:
            continue
        a = a.strip(" ")
        a = ("0" * 19 + a)[-19:] if len(a) < 19 else a[:19]
        if a == "":
            continue
        flags.setdefault(a, []).append(r["FLAG"] if r["FLAG"] is not None else "1")
    return {a: ("1" if "1" in v else min(v)) for a, v in flags.items()}


def is_blocked(r) -> bool:
    return r["status"] in BLOCKED or r["status2"] in BLOCKED or r["days_overdue"] > 5


def blocked_accounts(folder: str) -> set[tuple[str, str]]:
    out = {(r["account"], "1904") for r in account_records(folder) if is_blocked(r)}
    for r in rows(folder, "blocked_list"):
        a = account_key(r["NUM_CTA_CATAO"])
        if not a:
            continue
        m = r["MOD"] if r["MOD"] is not None else (r["MOD_INT"] if r["MOD_INT"] is not None else "1904")
        out.add((a, m.strip(" ")))
    return out


MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def parse_date(text):
    if text is None:
        return None
    t = text.strip(" ")

    def iso(s):
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
            try:
                return dt.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
            except ValueError:
                return None
        return None

    def dmy(s):
        if re.fullmatch(r"\d{2}/\d{2}/\d{4}", s):
            try:
                return dt.date(int(s[6:10]), int(s[3:5]), int(s[0:2]))
            except ValueError:
                return None
        return None

    if re.fullmatch(r"\d{4}-\d{2}-\d{2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?", t):
        return iso(t[:10])
    if re.fullmatch(r"\d{2}/\d{2}/\d{4}", t):
        return dmy(t)
    m = re.fullmatch(r"(\d{2})-([A-Za-z]{3})-(\d{2}|\d{4})", t)
    if m and m.group(2).upper() in MONTHS:
        y = int(m.group(3)) + (2000 if len(m.group(3)) == 2 else 0)
        try:
            return dt.date(y, MONTHS.index(m.group(2).upper()) + 1, int(m.group(1)))
        except ValueError:
            return None
    head = t[:10]
    return iso(head) or dmy(head)


def as_number(text):
    if text is None:
        return None
    try:
        return float(text.strip(" "))
    except ValueError:
        return None


def recent_renegotiations(folder: str, as_of=dt.date(2026, 6, 15)) -> list[dict]:
    out = []
    for r in rows(folder, "reneg_dump"):
        upd = parse_date(r["HOR_ATULZ"] if r["HOR_ATULZ"] is not None else r["dat_atulz"])
        ind, org = as_number(r["IND_RENEG"]), as_number(r["NUM_ORGNZ"])
        if ind is None or ind <= 1 or org != 212 or upd is None or upd <= as_of - dt.timedelta(days=65):
            continue
        procm = parse_date(r["DAT_PROCM"])
        amount = None
        if r["VAL_TOT_RENEG"] is not None:
            t = r["VAL_TOT_RENEG"].strip(" ")
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", t):
                amount = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        contr = None if r["NUM_CONTR"] is None else r["NUM_CONTR"].strip(" ")
        out.append({
            "CliCd": r["IND_DOCTO"],
            "Contrt19": contract_key(r["NUM_OPER"]),
            "MES_MOVTO_ACORD": None if procm is None else f"{procm.month:02d}",
            "NUM_OPER_RENEG_PCELD": None if contr is None else (("0" * 15 + contr)[-15:] if len(contr) < 15 else contr[:15]),
            "VAL_RENEG_OPER_CATAO": str(amount if amount is not None else Decimal("0.00")),
            "VerificaReneg": "1",
            "IND_RENEG": r["IND_RENEG"],
            "upd_date": upd,
        })
    return out


def renegotiation_lookup(folder: str) -> dict[str, dict]:
    def key(r):
        return tuple((0, "") if r[c] is None else (1, r[c]) for c in ["upd_date", "NUM_OPER_RENEG_PCELD", "CliCd", "VAL_RENEG_OPER_CATAO", "MES_MOVTO_ACORD", "IND_RENEG"])

    best: dict[str, dict] = {}
    for r in recent_renegotiations(folder):
        k = r["Contrt19"]
        if k is None:
            continue
        if k not in best or key(r) > key(best[k]):
            best[k] = r
    return best


def remap(folder: str) -> dict[str, str]:
    m: dict[str, str] = {}
    for r in rows(folder, "id_remap"):
        s = r["Cd"] if r["Cd"] is not None else r["cpf_origem"]
        t = r["CdTratado"] if r["CdTratado"] is not None else r["cpf_destino"]
        if s is None or t is None:
            continue
        if s not in m or t < m[s]:
            m[s] = t
    return m


def remap_closure(folder: str) -> dict[str, tuple]:
    m = remap(folder)
    out = {}
    for s in m:
        seen = [s]
        cur = s
        while cur in m:
            cur = m[cur]
            if cur in seen:
                cyc = seen[seen.index(cur):]
                out[s] = (min(cyc), None, True)
                break
            seen.append(cur)
        else:
            out[s] = (cur, len(seen) - 1 + 0, False)
    return {s: (v[0], v[1], v[2]) for s, v in out.items()}


def surviving(folder: str) -> list[dict]:
    blocked = blocked_accounts(folder)
    out = []
    for o in operations(folder):
        op = o["_op"]
        contrt = None if op is None else op.get("Contrt")
        mod = None if op is None else op.get("Mod")
        if op is not None and contrt is not None and mod is not None and (account_key(contrt), mod.strip(" ")) in blocked:
            continue
        out.append(o)
    return out


def modality_totals(folder: str) -> dict[tuple, dict]:
    runoff = runoff_accounts(folder)
    dates = file_dates(folder)
    acc: dict[tuple, dict] = {}
    for o in surviving(folder):
        op = o["_op"]
        mod = None if op is None else op.get("Mod")
        acct = None if op is None else account_key(op.get("Contrt"))
        flag = runoff.get(acct) if acct is not None else None
        is_runoff = flag is not None and re.fullmatch(r"\s*[+-]?\d+\s*", flag) is not None and int(flag) == 1
        raw = raw_measures(op)
        vals = {m: lenient(raw[m]) for m in MEASURES}
        for ds in ("RUNOFF" if is_runoff else "RUNON", "FIS"):
            k = (dates[o["file_name"]], ds, mod)
            cur = acc.setdefault(k, {m: Decimal("0.00") for m in MEASURES})
            for m in MEASURES:
                cur[m] += vals[m]
    return acc


def delivery_ops(folder: str) -> list[dict]:
    """Op elements of delivered documents with op_seq, Cd and raw text, via a line walk."""
    out = []
    for f, text in documents(folder, "delivery_lines").items():
        end = text.find("</Doc3040>")
        body = text if end < 0 else text[:end]
        cd = None
        seq = 0
        starts = [(m.start(), m.group(1)) for m in re.finditer(r"<(Cli|Op)(?=[\s/>]|$)", body)]
        for i, (s, kind) in enumerate(starts):
            unit = body[s : starts[i + 1][0] if i + 1 < len(starts) else len(body)]
            if kind == "Cli":
                m = re.match(r"<Cli(?:\s+[^\s=/>]+\s*=\s*(?:\"[^\"]*\"|'[^']*'))*\s*/?>", unit)
                cd = None
                if m:
                    try:
                        cd = ET.fromstring(m.group(0) if m.group(0).endswith("/>") else m.group(0)[:-1] + "/>").get("Cd")
                    except ET.ParseError:
                        cd = None
                continue
            seq += 1
            inner = re.sub(r"</Cli>\s*$", "", unit)
            try:
                e = ET.fromstring("<U>" + inner + "</U>").find("Op")
            except ET.ParseError:
                e = None
            out.append({"file_name": f, "op_seq": seq, "Cd": cd, "_op": e, "_text": unit})
    return out


def headers_of(folder: str, table: str) -> dict[str, dict]:
    out = {}
    for f, text in documents(folder, table).items():
        m = re.search(r"<Doc3040((?:\s+[^\s=<>/]+\s*=\s*(?:\"[^\"]*\"|'[^']*'))*)\s*/?>", text)
        cnpj = None
        if m:
            try:
                cnpj = ET.fromstring("<Doc3040" + m.group(1) + "/>").get("CNPJ")
            except ET.ParseError:
                pass
        out[f] = {"CNPJ": cnpj}
    return out


def delivery_blocks(folder: str) -> dict[tuple, list]:
    """Client blocks of delivered documents: (file, cli_seq) -> parsed Op elements."""
    out: dict[tuple, list] = {}
    for f, text in documents(folder, "delivery_lines").items():
        end = text.find("</Doc3040>")
        body = text if end < 0 else text[:end]
        starts = [(m.start(), m.group(1)) for m in re.finditer(r"<(Cli|Op)(?=[\s/>]|$)", body)]
        seq = 0
        for i, (s, kind) in enumerate(starts):
            unit = body[s : starts[i + 1][0] if i + 1 < len(starts) else len(body)]
            if kind == "Cli":
                seq += 1
                out[(f, seq)] = []
                continue
            inner = re.sub(r"</Cli>\s*$", "", unit)
            try:
                e = ET.fromstring("<U>" + inner + "</U>").find("Op")
            except ET.ParseError:
                e = None
            if seq:
                out[(f, seq)].append(e)
    return out
