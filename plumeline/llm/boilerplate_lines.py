"""Remove lines that many sites share: licence notes, menus and notices repeated across the web.

Each line hash gathers the distinct sites it stands on in a HyperLogLog sketch; sketches merge by aggregation, so
a line on every page stays as small as any other. Lines whose estimate is near the threshold get an exact count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from plumeline.llm.shared import fresh, written

#: Sketch size (log2 of its registers) and the relative error that leaves no doubt: four standard errors.
SKETCH_BITS = 10
SURE_ERROR = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _line_key(line: Column) -> Column:
    """Lines are equal if they are after trimming; a blank line has no key."""
    line = F.btrim(line, F.lit(" \t\r\v\f"))
    return F.when(line != "", F.xxhash64(line))


def shared_lines(docs: DataFrame, id_col: str, text_col: str, site_col: str, min_sites: int) -> DataFrame:
    """Lines that stand on ``min_sites`` distinct sites or more: columns line (its hash), first_id."""
    lines = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{site_col}`").cast("string").alias("site"),
        F.explode(F.array_distinct(F.transform(F.split(F.col(f"`{text_col}`"), "\n"), _line_key))).alias("line"),
    ).where("line is not null")
    spread = lines.groupBy("line").agg(
        F.count("*").alias("n"), F.min("id").alias("first_id"),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
    )
    likely = written(spread.where(f"n >= {min_sites} and sites >= {min_sites * (1 - SURE_ERROR)}"), "line-spread")
    sure = F.col("sites") > min_sites * (1 + SURE_ERROR)
    near = lines.join(likely.where(~sure).select("line"), "line", "left_semi").select("line", "site").distinct()
    exact = near.groupBy("line").agg(F.count("site").alias("exact")).where(F.col("exact") >= min_sites)
    return likely.where(sure).select("line", "first_id").union(likely.join(exact, "line").select("line", "first_id"))


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", min_sites: int = 10
) -> DataFrame:
    """Remove lines found on ``min_sites`` distinct sites or more, but from the document with the smallest id.

    So no line vanishes from the corpus, and one copy of a text that many sites carry stays whole. Returns the
    input's rows and columns, with the text cut, and ``n_lines`` and ``n_removed`` (with a leading underscore
    where the input has them).

    Null texts stay null, blank lines stay. A document without a site adds no site to its lines. Documents
    without an id lose every shared line. Rows that share the smallest id all keep the line.
    """
    row, bad = fresh("row_key", docs), fresh("shared", docs)
    text, number = F.col(f"`{text_col}`"), F.col(f"`{id_col}`")
    key = F.xxhash64(number, text)
    shared = written(shared_lines(docs, id_col, text_col, site_col, min_sites), "shared-lines")
    lines = docs.select(key.alias(row), number.alias("id"), F.explode(F.array_distinct(F.transform(F.split(text, "\n"), _line_key))).alias("line"))
    marks = (
        lines.where("line is not null").join(shared, "line").where("id is null or id > first_id")
        .groupBy(row).agg(F.collect_set("line").alias(bad))
    )
    joined = docs.withColumn(row, key).join(marks, row, "left")
    split = F.split(text, "\n")
    kept = F.filter(split, lambda line: ~F.coalesce(F.array_contains(F.col(bad), _line_key(line)), F.lit(False)))
    cut = F.when(F.col(bad).isNull(), text).otherwise(F.array_join(kept, "\n"))
    n_lines = F.coalesce(F.size(split), F.lit(0))
    n_removed = F.when(F.col(bad).isNull(), 0).otherwise(n_lines - F.size(kept))
    return joined.select(
        *(cut.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns),
        F.when(text.isNull(), 0).otherwise(n_lines).alias(fresh("n_lines", docs)), n_removed.alias(fresh("n_removed", docs)),
    )
