"""Licence notices in texts: names that stand word for word, and notices that stand with small changes.

Notices are found by an exact set-similarity join between blocks of a text and given notices, where a block must hold
at least a set share of a notice's words. The words of all notices are ordered by how often the whole corpus uses them,
rarest first, and three filters leave little to compare:

* **prefix**: a block that holds enough of a notice's words holds one of its few rarest ones;
* **length**: it holds as many notice words as are needed;
* **position**: from the first shared word on, enough words are left on both sides.

Blocks overlap by half and are twice as long as the longest notice, so every passage of a notice's length lies in one
whole. The notices are a parameter and short, so every task has them; texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plumeline.llm.shared import chosen
from plumeline.llm.words import Words, blocks, split_words

#: Names of licences, and their labels.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Sentences by which texts state their licence, by label.
NOTICES = {
    "agpl": ["under the terms of the gnu affero general public license as published by the free software foundation"],
    "apache": [
        "licensed under the apache license version 2 0 you may not use this file except in compliance with the license",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "released under the bsd license",
    ],
    "cc-by": ["this work is licensed under a creative commons attribution 4 0 international license"],
    "cc-by-nc": ["licensed under cc by nc 4 0", "licensed under a creative commons attribution noncommercial 4 0 international license"],
    "cc-by-sa": ["licensed under cc by sa 4 0", "licensed under a creative commons attribution sharealike 4 0 international license"],
    "gpl": [
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
        "licensed under the gnu general public license version 3",
    ],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["under the terms of the gnu lesser general public license as published by the free software foundation"],
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "released under the mit license",
    ],
    "mpl": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
}

#: Bytes of words: letters, digits and all of other scripts.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def notice_words(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """(first row, rows, words) of a string column; words are runs of letters and digits, A to Z read as a to z."""
    for row, rows, data, offsets in blocks(texts):
        yield row, rows, split_words(np.where(_IN_WORD[data], data, np.uint8(32)), offsets, lower=True)


@dataclass
class Vocabulary:
    """The numbered words of names and notices."""

    words: list[str]
    _keys: np.ndarray = field(init=False)
    _number: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        hashes = next(notice_words(pa.array([" ".join(self.words)])))[2].hashes()
        self._number = np.argsort(hashes)
        self._keys = hashes[self._number]

    def numbers(self, words: Words) -> np.ndarray:
        """Each word's number, -1 for words outside the vocabulary."""
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(self._keys, hashes), len(self._keys) - 1)
        return np.where(self._keys[at] == hashes, self._number[at], -1)


@dataclass
class NoticeIndex:
    """Notices as ranks of their words, rarest first, and inverted lists of the prefixes that a block must meet."""

    labels: list[str]
    notices: list[np.ndarray]
    needed: list[int]
    lists: dict[int, list[tuple[int, int]]]

    @staticmethod
    def of(notices: list[tuple[str, np.ndarray]], percent: int) -> NoticeIndex:
        needed = [-(-percent * len(ranks) // 100) for _, ranks in notices]
        lists: dict[int, list[tuple[int, int]]] = {}
        for k, (_, ranks) in enumerate(notices):
            for i, rank in enumerate(ranks[: len(ranks) - needed[k] + 1].tolist()):
                lists.setdefault(rank, []).append((k, i))
        return NoticeIndex([label for label, _ in notices], [ranks for _, ranks in notices], needed, lists)

    def held_by(self, block: np.ndarray) -> Iterator[tuple[str, float]]:
        """Labels of the notices that a block (sorted distinct ranks) holds enough of, and the share it holds."""
        met = set()
        for j, rank in enumerate(block.tolist()):
            for k, i in self.lists.get(rank, ()):
                notice, needed = self.notices[k], self.needed[k]
                if k in met or len(block) < needed:
                    continue
                met.add(k)  # the first word both have
                if min(len(notice) - i, len(block) - j) >= needed:
                    shared = len(np.intersect1d(notice, block, assume_unique=True))
                    if shared >= needed:
                        yield self.labels[k], shared / len(notice)


def _frequencies(vocabulary: Vocabulary) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(vocabulary.words) + 1, dtype=np.int64)
        for batch in batches:
            for _, _, words in notice_words(batch["text"]):
                n += np.bincount(vocabulary.numbers(words) + 1, minlength=len(n))
        yield pa.record_batch({"word": pa.array(np.arange(len(n) - 1)), "n": pa.array(n[1:])})

    return run


def _scan(vocabulary: Vocabulary, names: list[tuple[str, list[int]]], rank: np.ndarray, index: NoticeIndex, step: int) -> Callable:
    """Find names and notices in every text. Blocks start every ``step`` words and are twice as long."""
    rare = np.isin(rank, list(index.lists))

    def found_names(number: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, str, int]]:
        for label, phrase in names:
            n = len(number) - len(phrase) + 1
            at = np.flatnonzero(np.logical_and.reduce([number[i : i + n] == w for i, w in enumerate(phrase)])) if n > 0 else []
            for a, text in zip(at, np.searchsorted(first, at, side="right") - 1):
                if a + len(phrase) <= first[text + 1]:
                    yield int(text), label, int(a - first[text])

    def found_notices(number: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, str, int, float]]:
        at = np.flatnonzero(number >= 0)
        text = np.searchsorted(first, at, side="right") - 1
        number, block = number[at], (at - first[text]) // step
        # Blocks get one number over all texts. From the second block on, each word also lies in the one before.
        opens, later = np.r_[0, np.cumsum(np.diff(first) // step + 1)], block > 0
        block += opens[text]
        number, block = np.r_[number, number[later]], np.r_[block, block[later] - 1]
        wanted = np.isin(block, block[rare[number]])
        pairs = np.unique(block[wanted] * len(rank) + rank[number[wanted]])
        block, ranks = np.divmod(pairs, len(rank))
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]]) if len(block) else np.zeros(0, int)
        for a, ranks_of in zip(starts, np.split(ranks, starts[1:])):
            text = int(np.searchsorted(opens, block[a], side="right")) - 1
            for label, share in index.held_by(ranks_of):
                yield text, label, int(block[a] - opens[text]) * step, share

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, named, noticed = [], [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]
            for row, _, words in notice_words(batch["text"]):
                number = vocabulary.numbers(words)
                n_words += words.counts.tolist()
                for text, label, word in found_names(number, words.first):
                    named[row + text].append({"label": label, "word": word})
                for text, label, word, share in found_notices(number, words.first):
                    noticed[row + text].append({"label": label, "word": word, "share": share})
            if n_words:
                yield pa.record_batch({
                    "id": batch["id"], "n_words": pa.array(n_words, pa.int64()),
                    "names": pa.array(named, pa.list_(pa.struct({"label": pa.string(), "word": pa.int64()}))),
                    "notices": pa.array(noticed, pa.list_(pa.struct({"label": pa.string(), "word": pa.int64(), "share": pa.float64()}))),
                })

    return run


def license_notices(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", names: dict[str, str] = NAMES, notices: dict[str, list[str]] = NOTICES, percent: int = 90
) -> DataFrame:
    """Find licence names and licence notices in every whole text.

    Words are runs of letters and digits (all characters beyond ASCII count as letters), A to Z read as a to z. Returns
    one row per input row: ``id``, ``n_words``, ``names`` (label and place, in words from 0, of every place where a
    name's words stand one after the other) and ``notices`` (label, first word of the block and share of the notice's
    distinct words in it, for every block that holds ``percent`` of a notice). Overlapping blocks can report one notice twice.

    Null and empty texts have no words and no finds. Repeated rows and rows without an id give one row each. An empty
    table gives no rows. Other columns are not read.
    """
    given = [(label, text.split()) for label, texts in notices.items() for text in texts]
    vocabulary = Vocabulary(sorted({w for _, words in given for w in words} | {w for name in names for w in name.split()}))
    number = {w: i for i, w in enumerate(vocabulary.words)}
    rows = chosen(docs, id=id_col, text=text_col)
    seen = rows.select("text").mapInArrow(_frequencies(vocabulary), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    often = dict(seen.collect())
    rank = np.empty(len(number), dtype=np.int64)
    rank[sorted(range(len(number)), key=lambda w: (often.get(w, 0), w))] = np.arange(len(number))
    index = NoticeIndex.of([(label, np.unique(rank[[number[w] for w in words]])) for label, words in given], percent)
    phrases = [(label, [number[w] for w in name.split()]) for name, label in names.items()]
    step = max((len(words) for _, words in given), default=1)
    return rows.mapInArrow(
        _scan(vocabulary, phrases, rank, index, step),
        f"id {dict(rows.dtypes)['id']}, n_words long, names array<struct<label: string, word: long>>, notices array<struct<label: string, word: long, share: double>>",
    )
