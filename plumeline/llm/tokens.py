"""Token ids of whole texts under a byte-level BPE vocabulary.

White space after another character always begins a new token, and so do marks after letters or digits. A text is cut
there into units that encode alone. Each distinct unit of a block is encoded once and remembered, which spares most of
the work.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from plumeline.llm.words import Words, blocks, hash_sums

#: First row of a block, its ids, where each text's ids start (and the end), and whether each text decodes to itself.
Encoded = tuple[int, np.ndarray, np.ndarray, np.ndarray]
Opens = Callable[[np.ndarray, np.ndarray], np.ndarray]
Encode = Callable[[list[str]], list[tuple[bytes, bool]]]

REMEMBERED_UNITS = 250_000
#: Larger blocks encode fewer rare units again, but need more memory, which a worker keeps.
BLOCK_BYTES = 1 << 19


@lru_cache
def _loaded(vocabulary_file: str) -> tuple[Tokenizer, dict]:
    """The tokenizer and what it has encoded so far."""
    tokenizer = Tokenizer.from_file(vocabulary_file)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return tokenizer, {}


def _ascii(kind: Callable[[str], bool]) -> np.ndarray:
    """Which bytes are ASCII characters of a kind."""
    return np.array([b < 128 and kind(chr(b)) for b in range(256)])


WHITE, ALNUM = _ascii(lambda c: c in " \t\n\v\f\r"), _ascii(str.isalnum)
MARKS = _ascii(lambda c: "!" <= c <= "~" and not c.isalnum())


def _units(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where units start: each text, white space after a byte that surely ends none, marks after letters or digits,
    and what follows a single line feed."""
    before, lead = np.r_[np.uint8(32), data[:-1]], np.r_[np.uint8(32), np.uint8(32), data[:-2]][: len(data)]
    solid = (before > 32) & (before < 127) | (before >= 128) & (lead >= 0xC3) & (lead < 0xE0)
    opens = WHITE[data] & solid | MARKS[data] & ALNUM[before]
    opens |= np.r_[False, opens[:-1]][: len(data)] & (before == 10) & (ALNUM | MARKS)[data]
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(opens)


def ids_by_unit(
    texts: pa.Array, opens: Opens, encode: Encode, known: dict, spaced: bool = False, remembered: int = REMEMBERED_UNITS, block_bytes: int = BLOCK_BYTES
) -> Iterator[Encoded]:
    """Encode a string column unit by unit, each distinct unit once.

    ``opens`` finds where units start, ``encode`` returns for new units their ids (as bytes) and whether these
    decode to the unit, and ``known`` keeps results between calls, ``remembered`` at most. With ``spaced``, the encoder puts a space before
    what it is given, so units within a text come without theirs.
    """
    for row, rows, data, offsets in blocks(texts, block_bytes):
        start = opens(data, offsets)
        units = Words(data, start, np.r_[start[1:], len(data)][: len(start)], np.searchsorted(start, offsets), hash_sums(data))
        keys, inner = units.hashes(), np.zeros(len(start), dtype=np.uint64)
        if spaced:
            inner += np.uint64(1)
            inner[units.first[:-1][units.counts > 0]] = 0
            keys = keys ^ inner
        keys, at, which = np.unique(keys, return_index=True, return_inverse=True)
        raw, keys = data.tobytes(), keys.tolist()
        codes = list(map(known.get, keys))
        new = [i for i, code in enumerate(codes) if code is None]
        spans = zip((units.start[at] + inner[at].astype(np.int64))[new].tolist(), units.end[at][new].tolist())
        for i, code in zip(new, encode([raw[a:b].decode() for a, b in spans])):
            codes[i] = code
            if len(known) < remembered and len(code[0]) < 256:
                known[keys[i]] = code
        encoded, exact = zip(*codes) if codes else ((), ())
        flat = np.frombuffer(b"".join(encoded), dtype=np.uint32)
        size = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // 4
        begin, n = (np.cumsum(size) - size)[which], size[which]
        ends = np.cumsum(n)
        ids = flat[np.repeat(begin - (ends - n), n) + np.arange(ends[-1] if len(n) else 0)]
        lossy = np.r_[0, np.cumsum(~np.array(exact, dtype=bool)[which])]
        yield row, ids, np.r_[0, ends][units.first], np.diff(lossy[units.first]) == 0


def token_ids(texts: pa.Array, vocabulary_file: str) -> Iterator[Encoded]:
    """Ids of a string column under a byte-level BPE vocabulary of the tokenizers library."""
    tokenizer, known = _loaded(vocabulary_file)

    def encode(new: list[str]) -> list[tuple[bytes, bool]]:
        return [(array("I", tokenizer.encode(u, add_special_tokens=False).ids).tobytes(), True) for u in new]

    return ids_by_unit(texts, _units, encode, known)
