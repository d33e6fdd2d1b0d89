"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ends_of_chains(lower: DataFrame) -> DataFrame:
    """Follow ``a`` to ``b`` and on, as far as it goes; the steps double each time."""
    while True:
        onward = lower.select(F.col("a").alias("b"), F.col("b").alias("onward"))
        found = lower.join(onward, "b", "left").checkpoint()
        lower = found.select("a", F.coalesce("onward", "b").alias("b"))
        if found.where("onward is not null").isEmpty():
            return lower


def linked_groups(ids: DataFrame, links: DataFrame) -> DataFrame:
    """Give each ``id`` the smallest one that ``links`` (``a``, ``b``, in either direction) lead to: ``id``, ``group``.

    Each round joins every group to its smallest neighbour and then keeps only links between different groups, so the
    links shrink quickly and long chains take few rounds. Needs a checkpoint folder.
    """
    groups = ids.select("id", F.col("id").alias("group"))
    pairs = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct().checkpoint()
    while not pairs.isEmpty():
        joined = _ends_of_chains(pairs.where("b < a").groupBy("a").agg(F.min("b").alias("b")))
        into = lambda c: joined.select(F.col("a").alias(c), F.col("b").alias(f"{c}_into"))
        groups = groups.join(into("group"), "group", "left").select("id", F.coalesce("group_into", "group").alias("group")).checkpoint()
        pairs = pairs.join(into("a"), "a", "left").join(into("b"), "b", "left").select(
            F.coalesce("a_into", "a").alias("a"), F.coalesce("b_into", "b").alias("b")).where("a != b").distinct().checkpoint()
    return groups
