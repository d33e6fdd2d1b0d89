"""Vectors as short codes: each of a few equal parts is named by its nearest entry of that part's codebook.

Components are whole numbers, and few different ones occur in any dimension. Vectors are therefore stored in blocks
that hold, per dimension, a dictionary of the values found and each vector's place in it. In every round a block
tabulates the squared differences of its dictionary to all codebook entries once. The distance of a part is then a sum
of table rows gathered by dictionary code, without any multiplication per vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plumeline.llm.int_vectors import digest, int_lists, matrix, vector_rows, whole_numbers
from plumeline.llm.shared import chosen, written

BLOCK_VECTORS = 8192
_CHUNK = 512

#: Parts, entries, positions within the part.
Codebooks = np.ndarray


def _blocks(dims: int, scale: int) -> Callable:
    """Pack vectors into blocks: ids, labels, the dictionaries one after the other, their sizes, and the codes by dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, vectors = whole_numbers(batch["vector"], dims, scale)
            ids, labels = batch["id"].filter(usable), batch["label"].filter(usable)
            for a in range(0, len(vectors), BLOCK_VECTORS):
                v = vectors[a : a + BLOCK_VECTORS]
                values, codes = zip(*(np.unique(column, return_inverse=True) for column in v.T))
                whole = pa.array([0, len(v)], pa.int32())
                yield pa.record_batch({
                    "ids": pa.ListArray.from_arrays(whole, ids[a : a + len(v)]), "labels": pa.ListArray.from_arrays(whole, labels[a : a + len(v)]),
                    "values": int_lists(np.concatenate(values)[None]), "sizes": int_lists(np.array([[len(x) for x in values]])),
                    "codes": pa.array([np.concatenate(codes).astype(np.uint16).tobytes()]),
                })

    return run


def nearest_entries(values: list[np.ndarray], codes: np.ndarray, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """Per part (row) and vector (column), the nearest entry and its squared distance; ties go to the lower entry.

    ``values`` holds each dimension's dictionary, ``codes`` each dimension's codes (dimensions by vectors).
    """
    parts, _, width = books.shape
    most = 2 * max(np.abs(books).max(), *(np.abs(x).max() for x in values))
    number = np.int32 if width * int(most) ** 2 < 2**31 else np.int64
    entry = np.empty((parts, codes.shape[1]), dtype=np.int64)
    distance = np.empty_like(entry)
    for p, book in enumerate(books):
        tables = [((values[p * width + d][:, None] - book[:, d]) ** 2).astype(number) for d in range(width)]
        for a in range(0, codes.shape[1], _CHUNK):
            near = codes[p * width : (p + 1) * width, a : a + _CHUNK]
            total = tables[0][near[0]]
            for table, code in zip(tables[1:], near[1:]):
                total += table[code]
            best = total.argmin(axis=1)
            entry[p, a : a + _CHUNK], distance[p, a : a + _CHUNK] = best, total[np.arange(len(best)), best]
    return entry, distance


def _opened(batch: pa.RecordBatch, i: int) -> tuple[list[np.ndarray], np.ndarray]:
    """A block's dictionaries and codes."""
    values, sizes = (batch[c][i].values.to_numpy().astype(np.int64) for c in ("values", "sizes"))
    codes = np.frombuffer(batch["codes"][i].as_py(), dtype=np.uint16).reshape(len(sizes), -1)
    return np.split(values, np.cumsum(sizes)[:-1]), codes


def _part_sums(books: Codebooks) -> Callable:
    """Per task, count and componentwise sum of the parts assigned to each entry."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(parts * entries, dtype=np.int64), np.zeros((parts * entries, width), dtype=np.int64)
        for batch in batches:
            for i in range(len(batch)):
                values, codes = _opened(batch, i)
                for p, entry in enumerate(nearest_entries(values, codes, books)[0]):
                    cells = slice(p * entries, (p + 1) * entries)
                    count[cells] += np.bincount(entry, minlength=entries)
                    for d in range(width):  # a block's sums are exact in doubles
                        there = values[p * width + d][codes[p * width + d]]
                        sums[cells, d] += np.bincount(entry, weights=there, minlength=entries).astype(np.int64)
        used = np.flatnonzero(count)
        offsets = pa.array(np.arange(len(used) + 1) * width, pa.int32())
        yield pa.record_batch({"cell": pa.array(used), "n": pa.array(count[used]), "sums": pa.ListArray.from_arrays(offsets, pa.array(sums[used].ravel()))})

    return run


def _coded(books: Codebooks) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                entry, distance = nearest_entries(*_opened(batch, i), books)
                yield pa.record_batch({
                    "id": batch["ids"][i].values, "label": batch["labels"][i].values,
                    "code": pa.array([bytes(c) for c in entry.T.astype(np.uint8)], pa.binary()), "error": pa.array(distance.sum(axis=0)),
                })

    return run


def compressed(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 4, entries: int = 256, rounds: int = 4, dims: int = 64, scale: int = 1024,
) -> tuple[DataFrame, Codebooks]:
    """Code every vector by ``parts`` bytes, and return the codes with the codebooks that give them meaning.

    Components x count as floor(scale * x), and so do means. Codebooks start as the parts of the vectors with the
    smallest ids. In each round, parts go to their nearest entry and entries become the mean of their parts; an
    entry without parts stays. The codes have columns id, label, code (binary, one byte a part), error (squared distance between the
    vector and what its code stands for) and label_error (error summed over rows with that label, nulls together).

    Vectors that are null, of another length than ``dims``, or hold a component that is null, not finite or 2**26 or more
    after scaling are left out. Repeated rows count each; those without an id come last as first entries. An empty table
    gives no codes and codebooks without entries. Other columns are not read.
    """
    if dims % parts or entries > 256:
        raise ValueError("dims must be a multiple of parts, and a part's code must fit a byte")
    rows = chosen(df, id=id_col, vector=vector_col, label=label_col)
    types, width = dict(rows.dtypes), dims // parts
    schema = f"ids array<{types['id']}>, labels array<{types['label']}>, values array<int>, sizes array<int>, codes binary"
    blocks = written(rows.mapInArrow(_blocks(dims, scale), schema), "vector-blocks")
    first = vector_rows(df, id_col, vector_col, dims, scale).orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).toArrow()
    books = matrix(first["vector"], dims).reshape(-1, parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if len(first) else 0):
        sums = blocks.select("values", "sizes", "codes").mapInArrow(_part_sums(books), "cell long, n long, sums array<long>")
        totals = sums.groupBy("cell").agg(F.sum("n"), *(F.sum(F.col("sums")[d]).alias(f"d{d}") for d in range(width)))
        for cell, n, *total in totals.collect():
            books[divmod(cell, books.shape[1])] = np.array(total) // n
    codes = blocks.select("ids", "labels", "values", "sizes", "codes").mapInArrow(
        _coded(books), f"id {types['id']}, label {types['label']}, code binary, error long"
    )
    codes = written(codes, "vector-codes")
    per_label = written(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(per_label, codes["label"].eqNullSafe(per_label["_label"])).drop("_label"), books


def codebooks_digest(books: Codebooks) -> str:
    """SHA-256 of all entries' components by part, entry and position, joined by commas."""
    return digest(books.ravel().tolist())
