"""Vectorised word hashing shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are handled in slices of a quarter megabyte, so the arrays below stay small
whatever the size of an Arrow batch; a single longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 250_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_KINDS = np.ones(256, dtype=np.uint8)
_WORD_KINDS[[9, 10, 11, 12, 13, 32]] = 0
#: Lower-cases A to Z in UTF-8 bytes and leaves all else.
LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))
_LETTER = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1024), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run ``values[start:end]``, from one prefix sum over all values."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values))[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(values) + 1)[starts])


def slices(texts: list[bytes | None], limit: int = SLICE_BYTES, rows: int | None = None) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes together, of ``rows`` texts at most."""
    begin = size = 0
    for i, text in enumerate(texts):
        n = len(text or b"") + 1
        if size and size + n > limit or i - begin == rows:
            yield begin, i
            begin, size = i, 0
        size += n
    if begin < len(texts):
        yield begin, len(texts)


def hash_runs(texts: list[bytes | None], kinds: np.ndarray, longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of one kind of byte in order, and where each text's runs begin.

    ``kinds`` gives the kind of each byte value; kind 0 separates and belongs to no run. The second
    array has one entry more than there are texts: text ``i`` owns the runs from ``offsets[i]`` to
    ``offsets[i + 1]``. A NULL text has none. With ``longest``, only that many first bytes of a run
    count.
    """
    buf = np.frombuffer(b"\n" + b"\n".join([t or b"" for t in texts]) + b"\n", dtype=np.uint8)
    kind = kinds[buf]
    edge = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    starts, ends = edge[:-1], edge[1:]
    filled = kind[starts] > 0
    starts, ends = starts[filled], ends[filled]
    if longest:
        ends = np.minimum(ends, starts + longest)
    lengths = np.fromiter((len(t or b"") + 1 for t in texts), dtype=np.int64, count=len(texts))
    begins = np.concatenate(([0], np.cumsum(lengths)))
    return run_hashes(_LETTER[buf], starts, ends), np.searchsorted(starts, begins)


def hash_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """:func:`hash_runs` of words."""
    return hash_runs(texts, _WORD_KINDS)


def texts_of(batch: pa.RecordBatch | pa.Table, name: str = "text") -> list[bytes | None]:
    """The UTF-8 bytes of a text column."""
    return batch.column(name).cast(pa.large_binary()).to_pylist()
