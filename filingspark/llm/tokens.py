"""Token ids of whole texts, as the ``tokenizers`` library gives them.

The library spends most of its time on bookkeeping per token.  The classes
here read the same tokenizer file and run its merges through ``tiktoken``,
about six times faster; what tiktoken cannot take goes through the library
itself.  The tests compare both on odd strings.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from array import array

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Split pattern of byte-level BPE files, and that of the lower-case files with word ends.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"""

# Words kept per process with their ids; beyond that the memory starts afresh.
MEMO_WORDS = 400_000
# Longer words are encoded each time: text without spaces would fill the memory.
MEMO_LENGTH = 64


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _symbol_bytes() -> dict[str, int]:
    """Byte-level files write each byte as one visible character; this maps them back."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


def _ranks(model: dict, special: set[str], ending: str) -> dict[bytes, int]:
    """Token bytes by id.  Ids follow the order of the merges, so they serve as
    merge ranks.  A token at a word's end carries a zero byte there."""
    symbols, ranks = _symbol_bytes(), {}
    for token, rank in model["vocab"].items():
        if token not in special:
            last = bool(ending) and token.endswith(ending)
            body = token[: -len(ending)] if last else token
            ranks[bytes(map(symbols.__getitem__, body)) + b"\0" * last] = rank
    return ranks


class ByteTokens:
    """A byte-level BPE file (white space belongs to the tokens)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.ranks = _ranks(content["model"], set(self.special), "")
        self.library = Tokenizer.from_file(path)
        self.merges = tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_PATTERN, mergeable_ranks=self.ranks, special_tokens=self.special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.merges.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # white space too long for tiktoken's pattern engine
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


class WordTokens(dict):
    """A lower-case BPE file whose tokens end with words (white space is dropped).

    Words are independent of each other, so each is encoded once and remembered:
    the object maps the bytes of a word to those of its ids.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        special = {t["content"] for t in content["added_tokens"]}
        ranks = _ranks(content["model"], special, content["model"]["end_of_word_suffix"])
        self.library = Tokenizer.from_file(path)
        self.merges = tiktoken.Encoding(os.path.basename(path), pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = regex.compile(WORD_PATTERN).findall
        self.ascii_pieces = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+").findall
        self.rare = re.compile(b"|".join(map(re.escape, [b"\0", *map(str.encode, sorted(special))]))).search

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        if self.rare(word):
            ids = self.library.encode(word.decode(), add_special_tokens=False).ids
        else:
            ids, merge = [], self.merges._encode_single_piece
            for piece in self.ascii_pieces(word.lower()) if word.isascii() else self._unicode_pieces(word.decode()):
                ids += merge(piece + b"\0")
        found = array("I", ids).tobytes()
        if len(word) <= MEMO_LENGTH:
            self[word] = found
        return found

    def _unicode_pieces(self, word: str) -> list[bytes]:
        word = unicodedata.normalize("NFC", word)
        # Each character by itself: a capital sigma has another small form at a word's end.
        word = word.lower() if "Σ" not in word else "".join(map(str.lower, word))
        return [piece.encode() for piece in self.pieces(word)]

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, text.encode().split())), dtype="<u4")


@functools.cache
def byte_tokens(path: str) -> ByteTokens:
    """The tokenizer of a file, read once per process."""
    return ByteTokens(path)


@functools.cache
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)
