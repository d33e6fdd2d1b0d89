"""Words of whole texts as arrays: found, hashed and combined for many texts at once.

Texts arrive as Arrow string columns. They are handled as raw UTF-8 bytes in blocks of a quarter megabyte,
so memory stays bounded whatever the batch, and only a single text longer than a block makes a larger one.
A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
SPACES = b" \t\n\v\f\r"

_U = np.uint64
_BASE = 0x5851F42D4C957F2D
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240501)).integers(1, 2**63, 256, dtype=np.int64).astype(_U)
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(n + n // 4 + 1, base, dtype=_U)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@dataclass
class Words:
    """Words of consecutive texts. ``first[i]:first[i + 1]`` are the words of text i of the block."""

    data: np.ndarray  # the texts' bytes
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray
    _sums: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal bytes give equal hashes wherever they stand."""
        _, down = _power_tables(len(self.data) + 1)
        return mix((self._sums[end] - self._sums[start]) * down[start] + (end - start).astype(_U))

    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.start, self.end)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, rows, bytes, offsets) blocks; a null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield row, stop - row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def hash_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums from which ``Words`` hashes any span of the bytes."""
    codes = _BYTE_CODES
    if lower:
        codes = codes.copy()
        codes[65:91] = codes[97:123]
    sums = np.zeros(len(data) + 1, dtype=_U)
    sums[1:] = codes[data]
    sums[1:] *= _power_tables(len(data) + 1)[0][: len(data)]
    np.cumsum(sums[1:], out=sums[1:])
    return sums


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find the words of one block. ``lower`` reads A to Z as a to z, in hashes only."""
    n = len(data)
    solid = np.zeros(n + 2, dtype=bool)
    solid[1:-1] = ~_IS_SPACE[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    opens = solid[1:] & (~solid[:-1] | edge)
    closes = solid[:-1] & (~solid[1:] | edge)
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(data, start, end, np.searchsorted(start, offsets), hash_sums(data, lower))


def text_words(texts: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Yield (first row, rows, words) for every block of a string column."""
    for row, rows, data, offsets in blocks(texts, block_bytes):
        yield row, rows, split_words(data, offsets, lower)


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive values; item i covers values i to i + length - 1."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=_U)
    out = np.zeros(n, dtype=_U)
    for k in range(length):
        out = (out ^ values[k : k + n]) * _U(0x9E3779B97F4A7C15)
        out ^= out >> _U(29)
    return mix(out)


def as_long(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as signed numbers, which Spark's long columns hold."""
    return values.view(np.int64)


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow list column whose i-th list takes the next ``counts[i]`` values."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
