"""Jobs whose result SQL can state, compared with the DuckDB statements kept beside them."""

from __future__ import annotations

import duckdb
import pytest

from filingspark.operators import accounts, ids, renegotiation, validate
from filingspark.plans import jobs

TABLES = ["account_lines", "delivery_lines", "reneg_dump", "id_remap", "runoff_list", "blocked_list", "filing_lines", "exclusion_rules"]

CASES = [
    ("account_records", accounts.ACCOUNT_RECORDS_SQL),
    ("runoff_accounts", accounts.RUNOFF_ACCOUNTS_SQL),
    ("blocked_accounts", accounts.BLOCKED_ACCOUNTS_SQL),
    ("account_profile", accounts.ACCOUNT_PROFILE_SQL),
    ("check_complete", validate.CHECK_COMPLETE_SQL),
    ("dump_dates", renegotiation.DUMP_DATES_SQL),
    ("recent_renegotiations", renegotiation.RECENT_RENEGOTIATIONS_SQL),
    ("renegotiation_lookup", renegotiation.RENEGOTIATION_LOOKUP_SQL),
    ("reneg_dump_health", renegotiation.RENEG_DUMP_HEALTH_SQL),
    ("remap_closure", ids.REMAP_CLOSURE_SQL),
]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return None if v is None else str(v)


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_statement(spark, folder, name, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == cols
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    assert got == want
