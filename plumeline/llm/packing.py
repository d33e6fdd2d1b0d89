"""Pack tokenised documents into fixed windows with little padding, from the histogram of their lengths.

Documents longer than a window are cut into full windows and a rest. How often each length occurs is a table of at
most one row per length, whatever the corpus. From it the plan is made: all combinations of up to three lengths
that fill a window exactly are enumerated, non-negative least squares finds how often to repeat each, the counts are
rounded, and what is left is packed greedily. Every piece then looks up its place by its rank among equal lengths.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window, functions as F

from plumeline.llm.shared import chosen, written
from plumeline.llm.tokens import token_ids

#: Pieces of one length that one task ranks.
RANKED_TOGETHER = 50_000


def _combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All one, two or three of the lengths, in ascending order, that sum to the window; 0 stands for none."""
    there = np.zeros(window + 1, dtype=bool)
    there[lengths] = True
    a, b = np.meshgrid(np.r_[0, lengths], np.r_[0, lengths], indexing="ij")
    c = window - a - b
    ok = (a <= b) & (b <= c) & there[np.maximum(c, 0)]
    return np.stack([a[ok], b[ok], c[ok]], axis=1)


def _repeats(combos: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: repeat counts whose pieces match the histogram (accelerated projected gradient)."""
    window = len(counts) - 1
    target = counts.astype(float)
    target[0] = 0

    def used(x: np.ndarray) -> np.ndarray:
        out = sum(np.bincount(combos[:, k], weights=x, minlength=window + 1) for k in range(3))
        out[0] = 0
        return out

    def back(r: np.ndarray) -> np.ndarray:
        return r[combos].sum(axis=1)

    v = np.ones(len(combos))
    for _ in range(20):  # the largest eigenvalue bounds the step
        v = back(used(v))
        bound = np.linalg.norm(v)
        v /= bound
    x = y = np.zeros(len(combos))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, y - back(used(y) - target) / (1.05 * bound))
        grown = (1 + np.sqrt(1 + 4 * t * t)) / 2
        x, y, t = new, new + (t - 1) / grown * (new - x), grown
    return x


@dataclass
class Plan:
    """Sequences of equal make-up: the lengths of their pieces, how many there are, and the first one's number."""

    groups: list[tuple[tuple[int, ...], int]]

    def places(self, window: int) -> dict[str, np.ndarray]:
        """Ranks of each length in order: from which rank on, the sequence and the offset."""
        rows, sequence, taken = [], 0, np.zeros(window + 1, dtype=np.int64)
        for lengths, n in self.groups:
            offset = 0
            for length in lengths:
                rows.append((length, taken[length], sequence, offset))
                taken[length] += n
                offset += length
            sequence += n
        table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
        return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def plan_packing(counts: np.ndarray) -> Plan:
    """Plan windows for a histogram: ``counts[n]`` pieces have length n, and the window is the last length."""
    window, left, groups = len(counts) - 1, counts.astype(np.int64).copy(), []

    def take(lengths: tuple[int, ...], n: int) -> None:
        need = np.bincount(lengths, minlength=window + 1)
        n = int(min([n, *(left[list(set(lengths))] // need[list(set(lengths))])]))
        if n > 0:
            left[:] -= need * n
            groups.append((lengths, n))

    combos = _combinations(np.flatnonzero(left), window)
    if len(combos):
        wanted = _repeats(combos, left)
        for j in np.argsort(-wanted, kind="stable"):
            if wanted[j] < 0.5:
                break
            take(tuple(int(x) for x in combos[j][::-1] if x), int(np.rint(wanted[j])))
    while left.any():
        lengths, free = [], window
        rest = left.copy()
        while free and rest[1 : free + 1].any():
            have = np.flatnonzero(rest[: free + 1])
            pairs = have[(rest[free - have] > (have * 2 == free)) & (have < free)] if lengths else have[:0]
            best = int(have[-1]) if rest[free] or not len(pairs) else int(pairs[-1])
            lengths.append(best)
            rest[best] -= 1
            free -= best
        take(tuple(lengths), int(left.max()))
    return Plan(groups)


def pack(pieces: DataFrame, length_col: str, order_cols: list[str], window: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``window`` tokens; ``pieces`` must be stored, not derived.

    Pieces of one length are interchangeable; ``order_cols`` fix which one goes where, so a repeated task repeats
    its choice. Ranks are counted within shares of each length, so a very common length is spread over tasks.
    """
    length = F.col(length_col)
    shares = pieces.count() // RANKED_TOGETHER + 1
    sharded = pieces.withColumn("_share", F.pmod(F.xxhash64(*order_cols), F.lit(shares)))
    sizes = written(sharded.groupBy(length.alias("_length"), "_share").agg(F.count("*").alias("_n")), "length-counts")
    counts = np.zeros(window + 1, dtype=np.int64)
    for n, k in sizes.groupBy("_length").agg(F.sum("_n")).collect():  # at most one row per length
        counts[n] = k
    places = plan_packing(counts).places(window)
    key = places["length"] << 44 | places["rank"]

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        n, r = lengths.to_numpy(), ranks.to_numpy()
        at = np.searchsorted(key, n << 44 | r, side="right") - 1
        found = [places["sequence"][at] + r - places["rank"][at], places["offset"][at]]
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    before = Window.partitionBy("_length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_length", "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = sharded.withColumn("_rank", F.row_number().over(Window.partitionBy(length, "_share").orderBy(*order_cols)) - 1)
    joined = ranked.withColumn("_length", length).join(starts, ["_length", "_share"])
    placed = joined.withColumn("_place", F.arrow_udf(place, "sequence_id long, offset long")(length.cast("long"), F.col("_before") + F.col("_rank")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(
    docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text", window: int = 1024, with_ids: bool = False
) -> DataFrame:
    """Tokenise whole documents, end each with id 0, and pack them into sequences of at most ``window`` tokens.

    One row per piece: id, start (its document's ids before it), length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers), doc_tokens, sequence_id and offset; ``with_ids`` adds the ids themselves. Pieces
    stand in a sequence without gaps. Null and empty texts are the one id 0; repeated rows are packed each.
    """
    rows = chosen(docs, id=id_col, text=text_col)
    docs.sparkSession.sparkContext.addFile(vocabulary_file)
    name = os.path.basename(vocabulary_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids, first, _ in token_ids(batch["text"], SparkFiles.get(name)):
                of, start, length, crc, total, own = [], [], [], [], [], []
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    doc = np.append(ids[a:b], np.uint32(0)).astype("<u4")
                    for at in range(0, len(doc), window):
                        piece = doc[at : at + window]
                        of.append(row + i)
                        start.append(at)
                        length.append(len(piece))
                        crc.append(zlib.crc32(piece.tobytes()))
                        total.append(len(doc))
                        if with_ids:
                            own.append(piece.view(np.int32))
                out = {"id": batch["id"].take(pa.array(of, pa.int64()))}
                out |= {k: pa.array(v, pa.int64()) for k, v in (("start", start), ("length", length), ("ids_crc32", crc), ("doc_tokens", total))}
                if with_ids:
                    out["ids"] = pa.array(own, pa.list_(pa.int32()))
                yield pa.record_batch(out)

    schema = f"id {dict(rows.dtypes)['id']}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return pack(written(rows.mapInArrow(cut, schema), "pieces"), "length", ["id", "start", "ids_crc32"], window)
