"""Word hashes for batches of texts, computed with numpy over their UTF-8 bytes.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return. Hashing works on whole arrays of bytes, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[list(b" \t\n\x0b\x0c\r")] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: One random 64-bit value per byte; the fixed seed makes hashes equal on every machine.
_CODE = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def byte_codes(fold_case: bool, ignored: np.ndarray = SPACE) -> np.ndarray:
    """The value each byte adds to a hash: 0 for ignored bytes; A-Z count as a-z on request."""
    codes = _CODE[_LOWER] if fold_case else _CODE.copy()
    codes[ignored] = 0
    return codes


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    out = np.full(max(n, 1), _BASE)
    out[0] = 1
    return np.multiply.accumulate(out)


def joined_bytes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each followed by a line feed, and where each text begins (and the end)."""
    parts = [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]
    begins = np.zeros(len(parts) + 1, dtype=np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=begins[1:])
    return np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8), begins


def hash_words(texts: Sequence[str | None], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the texts, and the index of each text's first word (and the end)."""
    data, begins = joined_bytes(texts)
    starts = word_starts(data)
    bounds = np.searchsorted(starts, begins)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), bounds
    return hash_runs(data, starts, codes), bounds


def word_starts(data: np.ndarray, between: np.ndarray = SPACE) -> np.ndarray:
    inside = ~between[data]
    inside[1:] &= between[data[:-1]]
    return np.flatnonzero(inside)


def hash_runs(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash the bytes from each start to the next; bytes whose code is 0 take no place."""
    data = data[starts[0] :]
    starts = starts - starts[0]
    counted = np.cumsum(codes[data] != 0)
    before = np.repeat(counted[starts] - (codes[data[starts]] != 0), np.diff(starts, append=len(data)))
    places = np.maximum(counted - before - 1, 0)
    return mix(np.add.reduceat(codes[data] * powers(int(places.max()) + 1)[places], starts))


def slices(texts: Sequence[str | None], size: int = 1_000_000) -> Iterator[slice]:
    """Cut a list of texts into runs of about ``size`` characters; a longer text stands alone."""
    begin = total = 0
    for i, text in enumerate(texts):
        n = len(text) if isinstance(text, str) else 0
        if total and total + n > size:
            yield slice(begin, i)
            begin, total = i, 0
        total += n
    if begin < len(texts):
        yield slice(begin, len(texts))


def hash_all(texts: Sequence[str | None], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``hash_words``, in slices, so that byte-sized work arrays stay small."""
    hashes, bounds, total = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)], 0
    for part in slices(texts):
        h, b = hash_words(texts[part], codes)
        hashes.append(h)
        bounds.append(b[1:] + total)
        total += len(h)
    return np.concatenate(hashes), np.concatenate(bounds)


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words within one text, and the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    out = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(powers(size + 1)[1:]):
        out += hashes[k : k + n] * factor
    ends = np.repeat(bounds[1:], np.diff(bounds))[:n]
    at = np.flatnonzero(np.arange(n) + size <= ends)
    return mix(out[at]), at


def is_in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values stand in a sorted table."""
    if not len(table):
        return np.zeros(len(values), dtype=bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


class Distinct(NamedTuple):
    """The distinct words of some texts, so that costly work is done once for each."""

    data: np.ndarray  #: bytes of the distinct words, end to end
    starts: np.ndarray  #: where each distinct word begins in ``data``
    sizes: np.ndarray  #: bytes of each distinct word
    which: np.ndarray  #: for every word of the texts in turn, its distinct word
    bounds: np.ndarray  #: index of each text's first word (and the end)


def distinct_words(texts: Sequence[str | None], fold_case: bool, between: np.ndarray = SPACE) -> Distinct:
    data, begins = joined_bytes(texts)
    if fold_case:
        data = _LOWER[data].astype(np.uint8)
    starts = word_starts(data, between)
    bounds = np.searchsorted(starts, begins)
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return Distinct(np.zeros(0, dtype=np.uint8), none, none, none, bounds)
    sizes = np.add.reduceat((~between[data]).astype(np.int64), starts)
    _, first, which = np.unique(hash_runs(data, starts, byte_codes(False, between)), return_index=True, return_inverse=True)
    starts, sizes = starts[first], sizes[first]
    places = np.cumsum(sizes) - sizes
    picked = np.repeat(starts - places, sizes) + np.arange(int(sizes.sum()))
    return Distinct(data[picked], places, sizes, which, bounds)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values of each text's words."""
    total = np.concatenate([np.zeros(1, dtype=values.dtype), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def text_list(column: Iterable) -> list[str | None]:
    return [t if isinstance(t, str) else None for t in column]
