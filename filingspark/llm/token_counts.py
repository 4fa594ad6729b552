"""Token counts at every prefix of a text.

Encoding a text again for every length limit or budget is wasteful.  Here each
text is gone through once, and its number of tokens is kept for every prefix.
Questions such as "how many tokens are the first 500 characters?" or "how many
characters fit a budget of 1,024 tokens?" are then array lookups.

The counts come from dynamic programming over bytes: the encoding of a prefix
ends with exactly one token that fits the last token of the shorter prefix
before it, so its count is that prefix's count plus one.
"""

from __future__ import annotations

import functools
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from filingspark.llm.text import whole_text
from filingspark.llm.tokens import BYTE_PATTERN, MEMO_LENGTH, MEMO_WORDS, ByteTokens

# A stretch is white space and the characters up to the next white space.  No
# token reaches over its start, whatever the text before it is.
STRETCH = r"\s*\S+|\s+"
# Up to so many bytes, encoding each prefix of a piece is quicker than looking for its last token.
SHORT_PIECE = 32


class PrefixCounts(dict):
    """Token counts of all prefixes of texts under one byte-level tokenizer file.

    The object remembers stretches: it maps each to its changes of the count.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokens = ByteTokens(path)
        self.longest = max(map(len, self.tokens.ranks))
        self.sizes = {rank: len(token) for token, rank in self.tokens.ranks.items()}
        self.stretches = regex.compile(STRETCH).findall
        self.pieces = regex.compile(BYTE_PATTERN).findall
        self.space = regex.compile(r"\s").match
        self.fits: dict[tuple[bytes, bytes], bool] = {}

    def _fit(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens stay apart when they stand side by side."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > 4 * MEMO_WORDS:
                self.fits.clear()
            ranks = self.tokens.ranks
            known = self.tokens.merges._encode_single_piece(left + right) == [ranks[left], ranks[right]]
            self.fits[left, right] = known
        return known

    def _piece(self, piece: bytes) -> list[int]:
        """Counts of all byte prefixes of a piece that the pattern leaves whole."""
        ranks, last, counts = self.tokens.ranks, [b""], [0]
        if len(piece) <= SHORT_PIECE:
            encode = self.tokens.merges._encode_single_piece
            for end in range(1, len(piece) + 1):
                counts.append(counts[end - self.sizes[encode(piece[:end])[-1]]] + 1)
            return counts[1:]
        for end in range(1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = piece[start:end]
                if token in ranks and (not start or self._fit(last[start], token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return counts[1:]

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        counts: list[int] = []
        before = 0
        for n, piece in enumerate(self.pieces(stretch)):
            raw = piece.encode()
            at = self._piece(raw)
            if len(raw) == len(piece):
                own = [before + n_tokens for n_tokens in at]
            else:  # counts at the last byte of each character
                own = [before + at[k] for k in range(len(raw)) if k + 1 == len(raw) or raw[k + 1] & 0xC0 != 0x80]
            if len(piece) == 3 and piece[0] == "'" and piece in ("'re", "'ve", "'ll"):
                own[1] = before + 2  # "'r" alone is an apostrophe and a letter
            if n and self.space(piece):  # until the next character comes, it belongs to the white space before it
                own[0] = self._piece(stretch[: len(counts) + 1].encode())[-1]
            counts += own
            before += at[-1]
        found = array("h", map(int.__sub__, counts, [0, *counts])).tobytes()
        if len(stretch) <= MEMO_LENGTH:
            self[stretch] = found
        return found

    def changes(self, text: str) -> np.ndarray:
        """For each character, by how much it changes the count of tokens."""
        out, last = [], ""
        for part in self._parts(text):
            if part in self.tokens.special:
                # The text so far and a growing part of the special token, then the token as a whole.
                base = len(self.tokens.encode(last))
                grown = [len(self.tokens.encode(last + part[:k])) - base for k in range(1, len(part))] + [1]
                out.append(np.diff(np.array(grown), prepend=0).astype("<i2").tobytes())
                last = ""
            elif part:
                found = self.stretches(part)
                out.append(b"".join(map(self.__getitem__, found)))
                last = found[-1]
        return np.frombuffer(b"".join(out), dtype="<i2")

    def _parts(self, text: str) -> list[str]:
        special = self.tokens.special
        if not any(s in text for s in special):
            return [text]
        return regex.split("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")", text)


@functools.cache
def prefix_counter(path: str) -> PrefixCounts:
    return PrefixCounts(path)


def tokens_at(changes: bytes, n_chars: int) -> int:
    """Tokens of the first ``n_chars`` characters."""
    return int(np.frombuffer(changes, dtype="<i2")[:n_chars].sum(dtype=np.int64))


def longest_prefix(changes: bytes, budget: int) -> int:
    """Characters of the longest prefix of at most ``budget`` tokens."""
    counts = np.frombuffer(changes, dtype="<i2").cumsum(dtype=np.int64)
    fitting = np.flatnonzero(counts <= budget)
    return int(fitting[-1]) + 1 if len(fitting) else 0


def prefix_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``prefix_changes`` (binary: for each character, as a little-endian
    16-bit integer, the change of the token count there) and ``n_tokens`` (their sum).

    Null and empty texts have no prefix and no token.  Strings of special tokens
    inside a text count as that one token, as the tokenizer library treats them.
    Columns of ``docs`` with these two names are replaced.
    """

    @arrow_udf("struct<prefix_changes: binary, n_tokens: bigint>")
    def counted(texts: pa.Array) -> pa.Array:
        counter = prefix_counter(tokenizer_file)
        changes = [counter.changes(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([c.tobytes() for c in changes], pa.binary()), pa.array([int(c.sum(dtype=np.int64)) for c in changes], pa.int64())],
            names=["prefix_changes", "n_tokens"],
        )

    found = docs.select("*", counted(whole_text(F.col(text))).alias("_counted"))
    return found.withColumns({"prefix_changes": F.col("_counted.prefix_changes"), "n_tokens": F.col("_counted.n_tokens")}).drop("_counted")
