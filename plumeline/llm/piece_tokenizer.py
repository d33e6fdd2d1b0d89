"""SentencePiece models run by the tokenizers library.

The model file is a protobuf message. Its pieces, scores and normaliser are read from the wire format and rebuilt as a
``tokenizers`` pipeline: character map, white-space rules, the marker for spaces, a unigram or BPE model with byte
fallback, and the matching decoder. Where words encode alone, new ones are encoded together as one text.
"""

from __future__ import annotations

import codecs
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from plumeline.llm.tokens import ids_by_unit

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
#: Units encoded at once and remembered, and bytes of text in a block. The library's tokenizer is large itself, and several
#: Python workers run beside each other on a machine.
ENCODED_AT_ONCE, REMEMBERED, BLOCK_BYTES = 1000, 60_000, 1 << 18


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[at] & 127) << shift
        at, shift = at + 1, shift + 7
        if data[at - 1] < 128:
            return value, at


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protobuf message; fixed-size and length-prefixed values come as bytes."""
    at = 0
    while at < len(data):
        key, at = _varint(data, at)
        kind = key & 7
        if kind == 0:
            value, at = _varint(data, at)
        else:
            size, at = _varint(data, at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """All ways to join two pieces into a third, best result first."""
    ids = {p: i for i, (p, _, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED)}
    found = [(-pieces[i][1], i, k, p) for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids]
    return [(p[:k], p[k:]) for _, _, k, p in sorted(found)]


def build_tokenizer(model: bytes) -> Tokenizer:
    """Rebuild a SentencePiece model from the bytes of its file."""
    pieces, trainer, normal = [], {}, {}
    for number, value in message_fields(model):
        if number == 1:
            piece = dict(message_fields(value))
            pieces.append((piece.get(1, b"").decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(message_fields(value))
        elif number == 3:
            normal = dict(message_fields(value))
    unknown = next(i for i, p in enumerate(pieces) if p[2] == UNKNOWN)
    fallback = bool(trainer.get(35, 0))
    steps = [normalizers.Precompiled(normal[2])] if normal.get(2) else []
    if normal.get(4, 1):
        steps += [normalizers.Replace(Regex(" +"), " "), normalizers.Strip()]
    if normal.get(3, 1):
        steps.append(normalizers.Prepend(" "))
    steps.append(normalizers.Replace(" ", MARK))
    if trainer.get(3, UNIGRAM) == UNIGRAM:
        tokenizer = Tokenizer(models.Unigram([p[:2] for p in pieces], unknown, fallback))
    else:
        vocabulary = {p: i for i, (p, _, _) in enumerate(pieces)}
        tokenizer = Tokenizer(models.BPE(vocabulary, _merges(pieces), unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback))
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(MARK in p.lstrip(MARK) for p, _, _ in pieces):  # no piece crosses a word start: words encode alone
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*|[^{MARK}]+"), "isolated")
    rebuilt = [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence(rebuilt + [decoders.Strip(" ", 1, 0)] * bool(normal.get(3, 1)))
    return tokenizer


def disagreements(tokenizer: Tokenizer, model: bytes, texts: list[str]) -> list[str]:
    """The texts that the sentencepiece library encodes or decodes otherwise."""
    import sentencepiece

    other = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return [t for t, own, his in zip(texts, ids, other.encode(texts)) if own != his or tokenizer.decode(own) != other.decode(his)]


def opening_ids(tokenizer: Tokenizer) -> np.ndarray:
    """For each id, whether its piece starts with the marker for spaces."""
    opens = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    opens[[i for piece, i in tokenizer.get_vocab().items() if piece.startswith(MARK)]] = True
    return opens


def encoded_words(tokenizer: Tokenizer, opens: np.ndarray, words: list[str]) -> list[bytes]:
    """The ids of words that encode alone, each as if it were a text.

    Most of the time of a short text goes into its call, so words are encoded as one text. Its ids are cut where pieces
    start with the marker, which every word has once, at its start. Words with spaces or markers of their own go one by one.
    """
    plain = [i for i, w in enumerate(words) if w and " " not in w and MARK not in w]
    out: list[bytes | None] = [None] * len(words)
    for a in range(0, len(plain), ENCODED_AT_ONCE):
        some = plain[a : a + ENCODED_AT_ONCE]
        ids = np.array(tokenizer.encode_batch_fast([" ".join([words[i] for i in some])], add_special_tokens=False)[0].ids, dtype="<u4")
        cuts = np.flatnonzero(opens[ids])
        if len(cuts) == len(some):  # else the model has no piece for the marker alone
            raw, ends = ids.tobytes(), [*(4 * cuts).tolist(), 4 * len(ids)]
            for i, start, end in zip(some, ends, ends[1:]):
                out[i] = raw[start:end]
    return [np.array(tokenizer.encode(w, add_special_tokens=False).ids, dtype="<u4").tobytes() if ids is None else ids for w, ids in zip(words, out)]


@lru_cache
def _loaded(name: str) -> tuple[Tokenizer, np.ndarray | None, dict]:
    """The tokenizer, its opening ids if its words encode alone, and what it has encoded so far."""
    with open(SparkFiles.get(name), "rb") as f:
        model = f.read()
    normal = next((dict(message_fields(v)) for number, v in message_fields(model) if number == 3), {})
    tokenizer = build_tokenizer(model)
    words_alone = tokenizer.pre_tokenizer is not None and not normal.get(2) and not normal.get(4, 1) and normal.get(3, 1)
    return tokenizer, opening_ids(tokenizer) if words_alone else None, {}


def _whole_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return offsets[:-1][np.diff(offsets) > 0]


def _spaced_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts, and runs of spaces within them; 0x81 can end a literal marker, which joins the run after it."""
    before = np.r_[np.uint8(32), data[:-1]]
    opens = (data == 32) & (before != 32) & (before != 0x81)
    opens[offsets[1:][np.diff(offsets) > 0] - 1] = False  # a last lone space is no word
    opens[_whole_texts(data, offsets)] = True
    return np.flatnonzero(opens)


def encoded(text: Column, model_name: str) -> Column:
    """The ids of whole texts under a model file given to ``SparkContext.addFile``. Null counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        tokenizer, opens, known = _loaded(model_name)
        words_alone = opens is not None

        def encode(new: list[str]) -> list[tuple[bytes, bool]]:
            if words_alone:
                return [(ids, True) for ids in encoded_words(tokenizer, opens, new)]
            some = (new[a : a + ENCODED_AT_ONCE] for a in range(0, len(new), ENCODED_AT_ONCE))
            return [(np.array(e.ids, dtype="<u4").tobytes(), True) for units in some for e in tokenizer.encode_batch_fast(units, add_special_tokens=False)]

        ids, n = bytearray(), [np.zeros(1, dtype=np.int64)]
        for _, found, first, _ in ids_by_unit(texts, _spaced_words if words_alone else _whole_texts, encode, known, words_alone, REMEMBERED, BLOCK_BYTES):
            ids += found.tobytes()
            n.append(np.diff(first))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(n)), pa.int32()), pa.array(np.frombuffer(ids, dtype=np.int32)))

    # Spark repeats a deterministic function for every use of its result; this one runs once.
    return F.arrow_udf(run, "array<int>").asNondeterministic()(text)


@lru_cache
def _piece_bytes(name: str) -> tuple[list[bytes], frozenset[int]]:
    """What each id stands for in a text, and the ids that lose a space at its start, which encoding put there."""
    with open(SparkFiles.get(name), "rb") as f:
        fields = list(message_fields(f.read()))
    trainer, normal = (next((dict(message_fields(v)) for number, v in fields if number == k), {}) for k in (2, 3))
    out, marked = [], set()
    for piece in (dict(message_fields(v)) for number, v in fields if number == 1):
        raw, kind = piece.get(1, b""), piece.get(3, NORMAL)
        if normal.get(3, 1) and kind not in (CONTROL, UNKNOWN, BYTE) and raw.startswith(MARK.encode()):
            marked.add(len(out))
        special = {CONTROL: b"", UNKNOWN: trainer.get(44, " \u2047 ".encode())}
        out.append(bytes([int(raw[3:5], 16)]) if kind == BYTE else special.get(kind, raw.replace(MARK.encode(), b" ")))
    return out, frozenset(marked)


def _each_list(lists: pa.Array) -> Iterator[np.ndarray]:
    """The numbers of each list; null gives none."""
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    flat = lists.flatten()
    if flat.null_count:
        raise ValueError("A list of ids holds null.")
    flat = flat.to_numpy()
    return (flat[a:b] for a, b in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist()))


def decoded(ids: Column, model_name: str) -> Column:
    """The texts of id lists under a model file given to ``SparkContext.addFile``.

    Control ids leave no text, and bytes that form no character give U+FFFD each. A null list counts as empty; ids
    that the model does not have raise an error.
    """

    def run(lists: pa.Array) -> pa.Array:
        codecs.register_error("each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))
        pieces, marked = _piece_bytes(model_name)
        out = []
        for own in _each_list(lists):
            if len(own) and own.min() < 0:
                raise IndexError("Ids start from 0.")
            own = own.tolist()
            raw = b"".join([pieces[i] for i in own])
            first = next((i for i in own if pieces[i]), None)
            out.append(raw[first in marked :].decode(errors="each_byte"))
        return pa.array(out, pa.string())

    return F.arrow_udf(run, "string")(ids)


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of id lists, each id as a little-endian unsigned 32-bit number."""
    return F.arrow_udf(lambda lists: pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in _each_list(lists)], pa.int64()), "long")(ids)
