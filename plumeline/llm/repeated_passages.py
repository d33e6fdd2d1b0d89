"""Remove passages that an earlier document already has, wherever they stand.

A window is a fixed number of consecutive words. The windows of a text that share a minimiser (the smallest hash
among their short word groups) lie side by side, so they travel to the minimiser's bucket as one packed string
instead of one string each. Equal windows have equal minimisers and meet in one bucket, where sorting finds the
smallest document id of each.

Most text repeats nowhere. So minimisers are counted first, without any text, and only strings of minimisers seen
in two documents or more are packed. Equal strings count once before they travel, and a minimiser with very many
strings is split by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from plumeline.llm.shared import fresh, written
from plumeline.llm.words import Words, as_long, mix, run_hashes, text_words

_U = np.uint64
#: Words in the groups that minimisers are chosen from.
GROUP_WORDS = 8
#: The most windows that one packed string holds.
MOST_WINDOWS = 64
#: Strings of one minimiser beyond which it is split by window.
SPLIT_ABOVE = 20_000
#: Strings that one task sorts at a time.
TASK_STRINGS = 40_000
NO_ID = 2**63 - 1


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, by doubling."""
    size = 1
    while size * 2 <= width:
        x, size = np.minimum(x[:-size], x[size:]), size * 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size :]) if width > size else x


def _packed_runs(w: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: (text, first word within the text, windows, minimiser)."""
    h, group = w.hashes(), min(GROUP_WORDS, window)
    none = np.zeros(0, dtype=np.int64)
    if len(h) < window:
        return none, none, none, none.astype(_U)
    least = _sliding_min(run_hashes(h, group), window - group + 1)
    text = np.repeat(np.arange(len(w.counts)), w.counts)
    at = np.flatnonzero(text[: len(least)] == text[window - 1 :])
    least, text = least[at], text[at]
    new = np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])] if len(at) else np.zeros(0, dtype=bool)
    opens = np.flatnonzero(new)
    since = np.arange(len(at)) - np.repeat(opens, np.diff(np.r_[opens, len(at)]))
    opens = np.flatnonzero(since % MOST_WINDOWS == 0)
    return text[opens], at[opens] - w.first[text[opens]], np.diff(np.r_[opens, len(at)]), least[opens]


def _minimisers(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, rows, w in text_words(batch["text"]):
                text, start, windows, least = _packed_runs(w, window)
                at = pa.array(text + row)
                yield pa.record_batch({
                    "row": batch["row"].take(at), "id": batch["id"].take(at), "bucket": pa.array(as_long(least)),
                    "start": pa.array(start.astype(np.int32)), "windows": pa.array(windows.astype(np.int32)),
                })

    return run


def _one_spaced(w: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The block's words with one space after each, and where each word starts and ends there."""
    size = w.end - w.start
    start = np.r_[0, np.cumsum(size + 1)].astype(np.int64)
    out = np.full(start[-1], 32, dtype=np.uint8)
    solid = np.zeros(len(w.data) + 1, dtype=np.int8)
    solid[w.start] += 1
    np.subtract.at(solid, w.end, 1)
    keep = np.ones(start[-1], dtype=bool)
    keep[start[1:] - 1] = False
    out[keep] = w.data[np.cumsum(solid[:-1], dtype=np.int8).astype(bool)]
    return out.tobytes(), start[:-1], start[:-1] + size


def _pack(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch["runs"]
            bounds = runs.offsets.to_numpy()
            fields = runs.values
            starts, windows, buckets, split = (fields.field(c).to_numpy(zero_copy_only=False) for c in ("start", "windows", "bucket", "split"))
            for row, rows, w in text_words(batch["text"]):
                text, first, last = _one_spaced(w)
                lo, hi = bounds[row], bounds[row + rows]
                owner = np.repeat(np.arange(rows), np.diff(bounds[row : row + rows + 1]))
                start, n, bucket = starts[lo:hi], windows[lo:hi], buckets[lo:hi].view(_U)
                parts = np.where(split[lo:hi], n, 1)
                which = np.repeat(np.arange(hi - lo), parts)
                inner = np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)
                owner, start, bucket, cut = owner[which], start[which] + inner, bucket[which], split[lo:hi][which]
                n = np.where(cut, 1, n[which])
                a = w.first[owner] + start
                b = a + n + window - 2
                if cut.any():  # single windows are dealt by what they hold
                    bucket = np.where(cut, mix(bucket ^ run_hashes(w.hashes(), window)[np.where(cut, a, 0)]), bucket)
                yield pa.record_batch({
                    "row": batch["row"].take(pa.array(owner + row)), "id": batch["id"].take(pa.array(owner + row)),
                    "start": pa.array(start.astype(np.int32)), "bucket": pa.array(as_long(bucket)),
                    "words": pa.array([text[i:j] for i, j in zip(first[a].tolist(), last[b].tolist())], pa.binary()),
                })

    return run


def _first_owners(window: int) -> Callable:
    """For each packed string of some buckets, the smallest document id of each of its windows."""

    def run(group: pa.Table) -> pa.Table:
        bucket, owner = group["bucket"].to_numpy().view(_U), group["id"].to_numpy()
        found = []
        for row, rows, w in text_words(group["words"].combine_chunks().cast(pa.string())):
            windows = run_hashes(w.hashes(), window)
            n = w.counts - window + 1
            at = np.repeat(w.first[:-1] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            found.append((mix(windows[at] ^ np.repeat(bucket[row : row + rows], n)), n))
        content, n = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
        order = np.argsort(content, kind="stable")
        ranked = content[order]
        opens = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
        least = np.minimum.reduceat(np.repeat(owner, n)[order], opens)
        first = np.empty(len(content), dtype=np.int64)
        first[order] = np.repeat(least, np.diff(np.r_[opens, len(content)]))
        offsets = pa.array(np.r_[0, np.cumsum(n)].astype(np.int32))
        return pa.table({"string": group["string"], "bucket": group["bucket"], "owners": pa.ListArray.from_arrays(offsets, pa.array(first))})

    return run


def _cut(window: int) -> Callable:
    def run(texts: pa.Array, ids: pa.Array, runs: pa.Array) -> pa.Array:
        ids, runs = ids.to_numpy(zero_copy_only=False), runs.to_pylist()
        out, n_words, n_removed = texts.to_pylist(), [], []
        for row, rows, w in text_words(texts):
            n_words += w.counts.tolist()
            for i in range(rows):
                found, a, b = runs[row + i], int(w.first[i]), int(w.first[i + 1])
                if not found:
                    n_removed.append(0)
                    continue
                edges = np.zeros(b - a + 1, dtype=np.int64)
                for r in found:
                    at = r["start"] + np.flatnonzero(np.array(r["owners"]) < ids[row + i])
                    np.add.at(edges, at, 1)
                    np.subtract.at(edges, at + window, 1)
                gone = np.cumsum(edges[:-1]) > 0
                n_removed.append(int(gone.sum()))
                turns = np.flatnonzero(np.diff(np.r_[True, gone, True])).reshape(-1, 2)
                opens = np.r_[w.start[a:b], w.end[b - 1]]  # a kept run of words keeps the white space after it
                out[row + i] = b"".join(w.data[opens[lo] : opens[hi]].tobytes() for lo, hi in turns).decode().rstrip(" \t\n\v\f\r")
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], ["text", "n_words", "n_removed"]
        )

    return run


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    Windows are judged on the input, not on what is left. Returns the input's rows and columns, with the text
    cut, and the columns ``n_words`` and ``n_removed`` (under those names with a leading underscore where the
    input has them). Texts that lose nothing stay as they are; others lose white space at their ends too.

    Texts shorter than a window, empty and null texts lose nothing. Rows that share an id never cut each other.
    Rows without an id count as last: they lose what any document with an id has, and cut nothing.
    """
    row, cut, runs = fresh("row_key", docs), fresh("cut", docs), fresh("runs", docs)
    text, number = F.col(f"`{text_col}`"), F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID))
    key = F.xxhash64(number, text)
    plain = docs.select(key.alias("row"), number.alias("id"), text.alias("text"))

    found = written(plain.mapInArrow(_minimisers(window), "row long, id long, bucket long, start int, windows int"), "minimisers")
    shared = found.groupBy("bucket").agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.count("*").alias("n")).where("lo != hi")
    wanted = found.join(shared.select("bucket", (F.col("n") > SPLIT_ABOVE).alias("split")), "bucket")
    by_row = wanted.groupBy("row").agg(F.collect_set(F.struct("start", "windows", "bucket", "split")).alias("runs"))
    strings = plain.join(by_row, "row").mapInArrow(_pack(window), "row long, id long, start int, bucket long, words binary")
    strings = written(strings.withColumn("string", F.xxhash64("words")), "packed-strings")

    once = strings.groupBy("bucket", "string", "words").agg(F.min("id").alias("id"))
    tasks = strings.count() // TASK_STRINGS + 1
    owners = (
        once.groupBy(F.pmod(F.xxhash64("bucket"), F.lit(tasks)).alias("task"))
        .applyInArrow(_first_owners(window), "string long, bucket long, owners array<long>")
    )
    repeated = strings.select("row", "id", "start", "bucket", "string").join(owners, ["bucket", "string"]).where(F.array_min("owners") < F.col("id"))
    marks = repeated.groupBy(F.col("row").alias(row)).agg(F.collect_list(F.struct("start", "owners")).alias(runs))

    cutter = F.arrow_udf(_cut(window), "text string, n_words long, n_removed long")
    done = docs.withColumn(row, key).join(marks, row, "left").withColumn(cut, cutter(text, number, F.col(runs)))

    def column(c: str) -> Column:
        return F.col(f"{cut}.text").alias(c) if c == text_col else F.col(f"`{c}`")

    return done.select(*map(column, docs.columns), *(F.col(f"{cut}.{c}").alias(fresh(c, docs)) for c in ("n_words", "n_removed")))
