"""Plain-Python versions of the operators, for a handful of rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def quality(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    count, repeated = Counter(windows), set()
    for n, window in enumerate(windows):
        if count[window] > 1:
            repeated |= {n, n + 1, n + 2}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def same_texts(rows: list[tuple]) -> set[tuple]:
    """doc_id, keep_id, group_size, kept, text_sha256 of (doc_id, text) rows."""
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(norm(text), []).append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[norm(text)]
        keep = min((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256(norm(text).encode()).hexdigest()))
    return Counter(out)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    grams = [" ".join(words[n : n + shingle]) for n in range(len(words) - shingle + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: dict, linked) -> dict:
    """For each id of ``values`` the smallest id reachable over linked values."""
    root = {i: i for i in values}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    by_value: dict = {}
    for i, value in values.items():
        by_value.setdefault(value, []).append(i)
    firsts = [(v, min(ids)) for v, ids in by_value.items()]
    for ids in by_value.values():
        for i in ids:
            root[i] = min(ids)
    for n, (v, i) in enumerate(firsts):
        for w, j in firsts[:n]:
            if linked(v, w):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in values}


BASE = (
    ("assign", re.compile(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
)


def base_secrets(text: str | None) -> list[tuple]:
    """(start, kind number, end) of the secrets that need no other part."""
    return sorted((m.start(), n, m.end()) for n, (_, p, group, least) in enumerate(BASE) for m in p.finditer(text or "") if len(m[group]) >= least)


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def targets(sizes: dict, share: float = 1.5, most: float = 2.0, weights: tuple = (5, 2, 1)) -> dict:
    """Targets by clamping and sharing the excess until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(order)}
    target, free, left = {}, set(sizes), share * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: most * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        free -= over
    return target
