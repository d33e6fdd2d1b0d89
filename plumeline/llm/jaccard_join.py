"""Similar documents by word shingles: an exact set-similarity join with a light and a heavy side.

Two sets that reach the Jaccard threshold differ in few shingles, which bounds where their differences can lie.

* **Light sets** (few shingles) enumerate every subset of the sizes that a link needs; linked sets share one.
* **Heavy sets** are cut by shingle hash into more blocks than a linked pair has differences, so several blocks
  are equal in both. Blocks are posted to inverted lists, and the lists are scanned for partners. As linked sets share
  several lists, each set leaves the longest ones out, which hold frequent shingles and hardly tell sets apart.

The boundary is the largest size at which enumerating subsets still costs no more than posting blocks.

Sets that meet in a list form candidate clusters. Clusters are first refined by a parity bitmap (each differing
shingle flips one bit, so too many unequal bits rule a link out), then compared shingle by shingle. No link is
missed, no pair is written out: every comparison reports only which local component a set belongs to. Equal sets
count once, and a cluster too large for one task is compared in pairs of slices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from plumeline.llm.components import components
from plumeline.llm.shared import chosen, small_or_shuffled, written
from plumeline.llm.words import as_long, list_array, mix, run_hashes, text_words

_U = np.uint64
BITMAP_BITS = 2048
SLICE_SHINGLES = 1_000_000
SLICE_SETS = 8_000
#: Posts that leave a task together.
POSTS_TOGETHER = 200_000


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold as a fraction, and the sizes and differences it allows."""

    percent: int

    def differences(self, n: int, m: int) -> int:
        """The most shingles in which linked sets of n and m shingles can differ."""
        return (100 - self.percent) * (n + m) // (100 + self.percent)

    def largest_partner(self, n: int) -> int:
        return 100 * n // self.percent

    def subset_sizes(self, n: int) -> range:
        """Sizes of the intersections that a set of n shingles can have with a partner."""
        return range(-(-self.percent * n // 100), n + 1)

    def linked(self, inter: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
        return 100 * inter >= self.percent * (n + m - inter)


#: Blocks beyond the differences, and one more for every so many of them: as many blocks, less those that a set leaves
#: empty, are equal in linked sets.
SPARE_BLOCKS, BLOCKS_PER_SPARE = 4, 4
_CLASS_GROWTH = 1.4


@lru_cache
def _size_classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower bounds of the size classes, the blocks that sets of each class are cut into, and how many linked sets share."""
    t, low = Threshold(percent), [1]
    while low[-1] < 2**40:
        low.append(max(low[-1] + 1, int(low[-1] * _CLASS_GROWTH)))
    differences = np.array([t.differences(hi - 1, t.largest_partner(hi - 1)) for hi in low[1:]])
    shared = SPARE_BLOCKS + differences // BLOCKS_PER_SPARE
    return np.array(low[:-1]), differences + shared, shared


@lru_cache
def light_limit(percent: int) -> int:
    """The largest set whose subsets are no more than the blocks it would post and later compare."""
    t, (low, blocks, _), n = Threshold(percent), _size_classes(percent), 0
    while n < 64:
        size = n + 1
        subsets = sum(comb(size, k) for k in t.subset_sizes(size))
        if subsets > 4 * blocks[np.searchsorted(low, size, side="right") - 1]:
            break
        n = size
    return n


def _subset_keys(s: np.ndarray, sizes: range) -> np.ndarray:
    """Keys of all subsets of the given sizes: the sum of the set less the sum of what is left out."""
    whole, left_out, keys = s.sum(), [(np.zeros(1, _U), np.full(1, -1))], []
    for dropped in range(len(s) - sizes.start + 1):
        sums, last = left_out[-1]
        keys.append(mix(whole - sums + _U(len(s) - dropped)))
        grown = [(sums[last < i] + s[i], i) for i in range(len(s))]
        left_out.append((np.concatenate([g for g, _ in grown]), np.concatenate([np.full(len(g), i) for g, i in grown])))
    return np.concatenate(keys)


def _block_keys(s: np.ndarray, size_class: int, percent: int) -> tuple[int, np.ndarray]:
    """Keys of a sorted set's blocks in one size class, and how many of them a linked set has at least."""
    _, n_blocks, shared = (int(x[size_class]) for x in _size_classes(percent))
    block = ((s >> _U(32)) * _U(n_blocks) >> _U(32)).astype(np.int64)
    start = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
    keys = mix(np.add.reduceat(s, start) + mix(block[start].astype(_U) + _U(size_class << 40)))
    empty = n_blocks - len(start)
    if empty < shared:
        return shared - empty, keys
    # Empty blocks may be all that a set shares, so they are posted as well; only sets like this one do so.
    blank = np.setdiff1d(np.arange(n_blocks), block[start]).astype(_U)
    return 1, np.r_[keys, mix(blank + _U((size_class << 40) + (1 << 39)))]


def signature(s: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """The lists a sorted set of shingle hashes is posted to, in groups with the number of lists that a partner shares.

    Linked sets have a group in common, and share as many of its lists as both ask for.
    """
    t, n, low = Threshold(percent), len(s), _size_classes(percent)[0]
    limit, groups = light_limit(percent), []
    if n <= limit:
        groups.append((1, np.unique(_subset_keys(s, t.subset_sizes(n)))))
    if t.largest_partner(n) > limit:
        c = int(np.searchsorted(low, n, side="right")) - 1
        groups.append(_block_keys(s, c, percent))
        if c and t.largest_partner(int(low[c]) - 1) >= n:
            groups.append(_block_keys(s, c - 1, percent))
    return groups


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text; the whole sequence where words are fewer."""
    for row, rows, w in text_words(texts, lower=True):
        h = w.hashes()
        runs = run_hashes(h, words)
        for i in range(rows):
            a, b = int(w.first[i]), int(w.first[i + 1])
            if b - a >= words:
                yield row + i, np.unique(runs[a : b - words + 1])
            else:
                yield row + i, run_hashes(h[a:b], b - a) + _U(b - a) if b > a else h[:0]


def set_node(s: np.ndarray) -> int:
    """A set's number: equal sets have the same."""
    return int(as_long(mix(s.sum(keepdims=True) + _U(len(s))))[0])


def _bitmap(s: np.ndarray) -> bytes:
    return np.packbits((np.bincount((s & _U(BITMAP_BITS - 1)).astype(np.int64), minlength=BITMAP_BITS) & 1).astype(bool)).tobytes()


def _sets(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_node(s), _bitmap(s) if len(s) else b"") for _, s in shingle_sets(batch["text"], words)]
            if found:
                n, node, bits = zip(*found)
                yield pa.record_batch({
                    "id": batch["id"], "row": batch["row"], "n": pa.array(n, pa.int64()), "node": pa.array(node, pa.int64()), "bits": pa.array(bits, pa.binary()),
                })

    return run


def _posts(words: int, percent: int) -> Callable:
    """The lists that sets are posted to; equal sets of a batch are posted once.

    Posts outweigh their texts, so they leave in parts and a task never holds those of a whole batch.
    """

    def posted(groups: list[tuple[int, int, int, np.ndarray]]) -> pa.RecordBatch:
        part, need, node, keys = zip(*groups)
        lists = list_array(as_long(np.concatenate(keys)), np.array([len(k) for k in keys], dtype=np.int64))
        return pa.record_batch({"part": pa.array(part, pa.int32()), "need": pa.array(need, pa.int32()), "node": pa.array(node, pa.int64()), "keys": lists})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, groups, held = set(), [], 0
            for _, s in shingle_sets(batch["text"], words):
                if not len(s) or (node := set_node(s)) in seen:
                    continue
                seen.add(node)
                for part, (need, keys) in enumerate(signature(s, percent)):
                    groups.append((part, need, node, keys))
                    held += len(keys)
                if held >= POSTS_TOGETHER:
                    yield posted(groups)
                    groups, held = [], 0
            if groups:
                yield posted(groups)

    return run


def _locally_connected(m: int, partners: Callable[[int], np.ndarray]) -> np.ndarray:
    """Roots of m sets under the links that ``partners`` finds from each set to later ones."""
    root = np.arange(m)
    for i in range(m):
        js = partners(i)
        if len(js):
            old = np.unique(np.r_[root[js], root[i]])
            if len(old) > 1:
                root[np.isin(root, old)] = old[0]
    return root


def _slices(rows: DataFrame, members: DataFrame, most_shingles: int, most_sets: int) -> DataFrame:
    """Give each member of a cluster its comparisons: (cluster, i, j) for every pair of the cluster's slices.

    A cluster within the limits is one slice, compared with itself. Comparisons are long for their few bytes, so
    they are dealt to a fixed number of tasks.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = members.groupBy("cluster").agg(
        F.greatest(F.ceil(F.sum("n") / most_shingles), F.ceil(F.count("*") / most_sets)).cast("int").alias("slices")
    )
    mine = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")
    return (
        rows.join(size, "cluster").withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumns({"i": F.least("mine", "other"), "j": F.greatest("mine", "other")}).drop("other", "slices")
        .repartition(tasks, "cluster", "i", "j")
    )


def _rarest(lists: DataFrame) -> DataFrame:
    """Drop the longest lists of every set, one fewer than a linked set shares.

    All sets order lists alike, so linked sets keep one in common. Sets that only have frequent shingles in common
    mostly don't, and sets on too few lists are on none at all.
    """
    length = lists.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    own = Window.partitionBy("node", "part")
    ranked = lists.join(length, "key").withColumns({"rank": F.row_number().over(own.orderBy("length", "key")), "all": F.count("*").over(own)})
    return ranked.where("rank <= all - need + 1").select("node", "key")


def _refine(percent: int) -> Callable:
    t = Threshold(percent)

    def run(group: pa.Table) -> pa.Table:
        n, node, mine = (group[c].to_numpy() for c in ("n", "node", "mine"))
        once = np.unique(node, return_index=True)[1]  # repeated rows repeat a set
        order = once[np.argsort(n[once], kind="stable")]
        n, node, mine = n[order], node[order], mine[order]
        bits = np.frombuffer(b"".join(group["bits"].to_pylist()), dtype=_U).reshape(-1, BITMAP_BITS // 64)[order]
        stop = np.searchsorted(n, 100 * n // t.percent, side="right")
        split = group["i"][0] != group["j"][0]

        def partners(i: int) -> np.ndarray:
            unequal = np.bitwise_count(bits[i + 1 : stop[i]] ^ bits[i]).sum(axis=1, dtype=np.int64)
            near = unequal * (100 + t.percent) <= (100 - t.percent) * (n[i] + n[i + 1 : stop[i]])
            return i + 1 + np.flatnonzero(near & (mine[i + 1 : stop[i]] != mine[i]) if split else near)

        root = _locally_connected(len(n), partners)
        return pa.table({"a": node, "b": node[root]})

    return run


def _compare(words: int, percent: int) -> Callable:
    t = Threshold(percent)

    def run(group: pa.Table) -> pa.Table:
        node, mine, copies = (group[c].to_numpy() for c in ("node", "mine", "copies"))
        sets = [s for _, s in shingle_sets(group["text"], words)]
        own = np.unique(node, return_index=True)[1]  # repeated rows bring the same text again
        node, mine, copies, sets = node[own], mine[own], copies[own], [sets[i] for i in own]
        n = np.array([len(s) for s in sets])
        split = group["i"][0] != group["j"][0]
        owner = np.repeat(np.arange(len(n)), n)
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        values, posting = values[order], owner[order]
        opens = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        shingle = np.empty(len(values), dtype=np.int64)
        shingle[order] = np.repeat(np.arange(len(opens)), np.diff(np.r_[opens, len(values)]))
        closes = np.r_[opens[1:], len(values)]
        first = np.r_[0, np.cumsum(n)]
        links = np.zeros(len(n), dtype=np.int64)

        def partners(i: int) -> np.ndarray:
            lists = shingle[first[i] : first[i + 1]]
            lo, size = opens[lists], closes[lists] - opens[lists]
            at = np.repeat(lo - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
            shared = np.bincount(posting[at], minlength=len(n))
            ok = t.linked(shared, n[i], n)
            ok[: i + 1] = False
            js = np.flatnonzero(ok & (mine != mine[i]) if split else ok)
            links[i] += copies[js].sum()
            links[js] += copies[i]
            return js

        root = _locally_connected(len(n), partners)
        return pa.table({"a": node, "b": node[root], "links": links})

    return run


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets reach a Jaccard similarity of ``percent`` / 100.

    A set holds the distinct runs of ``words`` words, A to Z read as a to z; a text with fewer words is one
    shingle. Returns one row per input row: ``id``, ``n_shingles``, ``component_id`` (the smallest id it
    reaches by links, itself included) and ``n_links``, the other documents it links to directly.

    Null and empty texts, and texts of white space, have no shingles and link with nothing. Repeated rows give
    repeated rows. Rows without an id can take part, but never name a component. Other columns are not read.
    """
    if percent * _CLASS_GROWTH < 100:
        raise ValueError("size classes only meet their neighbours: percent must be 72 or more")
    rows = chosen(docs, id=id_col, text=text_col).withColumn("row", F.xxhash64("id", "text"))
    sets = written(rows.mapInArrow(_sets(words), f"id {dict(rows.dtypes)['id']}, row long, n long, node long, bits binary"), "shingle-sets")
    classes = sets.where("n > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.min("row").alias("row"), F.max("n").alias("n"), F.count("*").alias("copies")
    )

    # The posts outweigh the texts' other traces many times, so they are never stored and move once. Nearly all lists have
    # one set and end here; a list has each document once at most, so even the longest is a small share of all posts.
    posted = rows.select("text").mapInArrow(_posts(words, percent), "part int, need int, node long, keys array<long>")
    posted = posted.select("part", "need", "node", F.explode("keys").alias("key"))
    own = Window.partitionBy("key")
    shared = posted.withColumns({"least": F.min("node").over(own), "most": F.max("node").over(own)}).where("least < most")
    lists = written(shared.select("part", "need", "node", "key").distinct(), "lists")
    lists = written(_rarest(lists), "rare-lists")
    met = lists.join(lists.groupBy("key").agg(F.min("node").alias("first")), "key").where("node != first").select(
        F.col("node").alias("a"), F.col("first").alias("b")
    )
    clusters = written(components(met), "clusters")

    members = clusters.withColumnRenamed("root", "cluster").join(classes, "node")
    thin = members.join(sets.select("node", "row", "bits"), ["node", "row"]).select("cluster", "node", "n", "bits")
    thin = _slices(thin, members, 2**62, SLICE_SETS)
    near = thin.groupBy("cluster", "i", "j").applyInArrow(_refine(percent), "a long, b long")
    clusters = written(components(near.where("a != b")), "clusters")

    members = clusters.withColumnRenamed("root", "cluster").join(classes, "node")
    members = written(members.select("row", "node", "cluster", "n", "copies"), "members")
    full = _slices(rows.select("row", "text").join(small_or_shuffled(members), "row"), members, SLICE_SHINGLES, SLICE_SETS)
    compared = full.groupBy("cluster", "i", "j").applyInArrow(_compare(words, percent), "a long, b long, links long")
    compared = written(compared, "compared")
    joined = components(compared.select("a", "b"))
    links = compared.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))

    named = classes.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("id").alias("component_id"))
    per_set = named.join(names, "root").join(links, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return sets.join(per_set, "node", "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        F.when(F.col("n") > 0, F.col("n_links")).otherwise(0).alias("n_links"),
    )
