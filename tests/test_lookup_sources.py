"""Lookup sources: reader by suffix, absent lookups, column aliases."""

from __future__ import annotations

import os
import shutil

import pytest

from filingspark.plans import jobs
from filingspark.sources.lookups import REMAP_ALIASES, lookup_scan, optional_lookup, resolve_columns


def test_formats_and_aliases(spark, tmp_path):
    # made-up id corrections written in an older export's column names
    csv = tmp_path / "id_remap.csv"
    csv.write_text('cpf_origem,cpf_destino\n"001","002"\n"003",\n')
    df = resolve_columns(lookup_scan(spark, str(csv)), REMAP_ALIASES)
    assert df.columns == ["Cd", "CdTratado"]
    assert sorted((r.Cd, r.CdTratado) for r in df.collect()) == [("001", "002"), ("003", None)]
    js = tmp_path / "rules.jsonl"
    js.write_text('{"cd": "9", "contrt19": "X"}\n{"cd": "8"}\n')
    df = resolve_columns(lookup_scan(spark, str(js)), {"Cd": ["Cd", "cd"], "Contrt19": ["Contrt19", "contrt19"]})
    assert sorted((r.Cd, r.Contrt19 or "") for r in df.collect()) == [("8", ""), ("9", "X")]


def test_absent_lookup_is_empty_but_bad_one_fails(spark, tmp_path):
    empty = optional_lookup(spark, str(tmp_path / "missing.parquet"), ["A", "B"])
    assert empty.columns == ["A", "B"] and empty.count() == 0
    bad = tmp_path / "broken.parquet"
    bad.write_text("not parquet")
    with pytest.raises(Exception):
        optional_lookup(spark, str(bad), ["A"]).collect()


def test_run_without_optional_lookups(spark, small, tmp_path):
    folder = tmp_path / "run"
    folder.mkdir()
    for name in ("filing_lines", "account_lines", "reneg_dump", "runoff_list", "blocked_list"):
        shutil.copytree(os.path.join(small, f"{name}.parquet"), folder / f"{name}.parquet") if os.path.isdir(
            os.path.join(small, f"{name}.parquet")
        ) else shutil.copy(os.path.join(small, f"{name}.parquet"), folder / f"{name}.parquet")
    remapped = jobs.id_remap_join(spark, str(folder)).collect()
    assert all(r.CdTratadoFinal == r.Cd for r in remapped)
    flags = jobs.exclusion_flags(spark, str(folder)).collect()
    assert {r.cpf_deletar_contrato for r in flags} == {0}
    assert len(flags) == len(remapped)
