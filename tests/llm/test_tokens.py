"""Token ids, prefix counts, token files and packing against the tokenizer library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from filingspark.llm import packing, token_counts, token_files, tokens
from tests.llm import plain

# Made-up text: everything on which tokenizers differ, in random order.
ALPHABET = list("aaabcdeiosstthn'\"!?.,-_=*#0123456789éèßüñΣσİı  　\x1c\x85\x1c​日本😀👍🏽\n\t  ABCRE<|>") + ["<|endoftext|>", "'re", "'ll", "\0"]


def odd_texts(n: int) -> list[str]:
    dice = random.Random(5)
    return ["", " ", "<|endoftext|>"] + ["".join(dice.choice(ALPHABET) * dice.choice([1, 1, 1, 2, 5]) for _ in range(dice.randint(1, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def byte_file() -> str:
    return tokens.tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def word_file() -> str:
    return tokens.tokenizer_path("word_bpe_49k.json")


def test_ids_equal_the_library(byte_file, word_file):
    for ours, path in ((tokens.byte_tokens(byte_file), byte_file), (tokens.word_tokens(word_file), word_file)):
        library = Tokenizer.from_file(path)
        for text in [*odd_texts(3000), " " * 1_200_000 + "a", "ab" * 50_000]:
            assert ours.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text[:50]


def test_every_prefix_has_its_exact_count(byte_file):
    library, counter = Tokenizer.from_file(byte_file), token_counts.prefix_counter(byte_file)
    for text in odd_texts(600):
        counts = counter.changes(text).cumsum().tolist()
        assert counts == [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(1, len(text) + 1)], text


def test_budget_questions(byte_file):
    text = "They're well-known words, aren't they?"
    changes = token_counts.prefix_counter(byte_file).changes(text).tobytes()
    library = Tokenizer.from_file(byte_file)
    length = lambda n: len(library.encode(text[:n], add_special_tokens=False).ids)
    assert token_counts.tokens_at(changes, 12) == length(12)
    for budget in (0, 1, 5, 100):
        assert token_counts.longest_prefix(changes, budget) == max(n for n in range(len(text) + 1) if length(n) <= budget)


def test_counts_keep_other_columns(spark, byte_file):
    docs = spark.createDataFrame([(1, "one two", 7), (2, None, 8), (2, "", 9)], "doc_id long, text string, n_tokens int")
    rows = token_counts.prefix_token_counts(docs, byte_file).collect()
    assert [(r["doc_id"], r["n_tokens"]) for r in rows] == [(1, 2), (2, 0), (2, 0)]
    assert token_counts.prefix_token_counts(docs.limit(0), byte_file).count() == 0


def test_token_files_round_trip(spark, word_file, tmp_path):
    rows = [(3, "Three words here"), (None, "no id"), (1, None), (2, ""), (2, "again 2"), *[(n, t) for n, t in enumerate(odd_texts(200), 10)]]
    path = str(tmp_path / "files")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, word_file)
    found = token_files.id_checksums(token_files.read_token_files(spark, path)).orderBy("start").collect()
    library, start, want = Tokenizer.from_file(word_file), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode())):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), plain.checksum(ids)))
        start += len(ids)
    assert [tuple(r) for r in found] == want


def test_token_files_hold_a_dictionary_and_page_index(spark, word_file, tmp_path):
    import pyarrow.parquet as pq

    path = str(tmp_path / "files")
    token_files.write_token_files(spark.createDataFrame([(n, "some words again") for n in range(500)], "doc_id long, text string"), path, word_file)
    part = next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet"))
    group = pq.ParquetFile(part).metadata.row_group(0)
    columns = {group.column(n).path_in_schema: group.column(n) for n in range(group.num_columns)}
    assert any("DICTIONARY" in e for e in columns["tokens.list.element"].encodings)
    assert "DELTA_BINARY_PACKED" in columns["start_in_part"].encodings
    assert columns["doc_id"].has_column_index and columns["doc_id"].has_offset_index


@pytest.mark.parametrize("window", [8, 64, 1024])
def test_packing_keeps_every_id_once(spark, byte_file, window):
    words = "a few words that repeat and repeat until the text is long enough to be cut".split()
    dice = random.Random(window)
    rows = [(n, " ".join(dice.choices(words, k=dice.choice([0, 1, 3, 30, 90, 900])))) for n in range(150)] + [(150, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.pack(docs, byte_file, window, end_id=0).collect()
    library = Tokenizer.from_file(byte_file)
    for doc_id, text in rows:
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        ids = [i for p in own for i in np.frombuffer(p["ids"], "<u4").tolist()]
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
    sequences: dict = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) <= window
    assert len(sequences) == -(-sum(sequences.values()) // window)  # padding in the last one alone


def test_layout_repeats_fitting_combinations():
    histogram = np.zeros(101, dtype=np.int64)
    histogram[[60, 40, 25, 100]] = [500, 500, 400, 7]
    layout = packing.plan_layout(histogram, 100)
    assert not layout.left_over.any()
    assert layout.sequence.max() < 500 + 100 + 7


def test_packing_nothing(spark, byte_file):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), byte_file).count() == 0
