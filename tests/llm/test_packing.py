"""Ids by units of text against ids of whole texts, and packed sequences against the ids they must hold."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from plumeline.llm.packing import pack_documents, plan_packing
from plumeline.llm.tokens import token_ids

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY = os.path.join(FOLDER, "byte_bpe_50k.json")
TEXTS = [  # made up: white space of many kinds next to letters, digits and signs
    None, "", " ", "  a", "it's  two\n\n lines ", "café   x  y", "　 a　 b   c", "naïve déjà vu 12 345!",
    "你好 世界", "tab\t here \r\n", "\u0085 next \u0085", "word " * 3000, "x" * 5000, "a  b   c    d", "\U0001f600 ok \U0001f600", "a <|endoftext|> b",
    "One.\nTwo,\n\nthree\n four\n'll don't a'b x-1 --y\n.z 9% é.\nü!", "end\n", "\nstart", "a\n\tb\r\nc",
]


def expected_ids():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_ids_equal_those_of_whole_texts():
    got = [ids[a:b].tolist() for _, ids, first, _ in token_ids(pa.array(TEXTS), VOCABULARY) for a, b in zip(first[:-1], first[1:])]
    assert got == expected_ids()


def test_every_id_is_packed_once(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = pack_documents(df, VOCABULARY, with_ids=True).collect()
    ids, docs, sequences = expected_ids(), defaultdict(list), defaultdict(list)
    for r in got:
        docs[r.id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) and len(r.ids) == r.length
    for i, want in enumerate(ids):
        pieces = sorted(docs[i], key=lambda r: r.start)[:: 2 if i == 3 else 1]
        assert sum((r.ids for r in pieces), []) == [*want, 0] and pieces[0].doc_tokens == len(want) + 1
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert pack_documents(df.limit(0), VOCABULARY).count() == 0


def test_plan_uses_every_length_and_wastes_little():
    rng = np.random.default_rng(1)
    for n in (10, 1000, 100_000):
        counts = np.bincount(np.clip(rng.gamma(1.2, 350, n), 1, 1024).astype(int), minlength=1025)
        groups = plan_packing(counts).groups
        used = sum(np.bincount(g, minlength=1025) * k for g, k in groups)
        assert (used == counts).all() and all(sum(g) <= 1024 for g, _ in groups)
        total = sum(k for _, k in groups) * 1024
        assert n < 1000 or (counts * np.arange(1025)).sum() / total > 0.97
