"""Prepare a text corpus for training: reject toxic documents, remove boilerplate lines, near duplicates and repeated
passages, then pack what is left into sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from plumeline.llm.boilerplate_lines import drop_shared_lines
from plumeline.llm.jaccard_join import similar_documents
from plumeline.llm.jobs import fitted_toxicity
from plumeline.llm.packing import pack_documents
from plumeline.llm.repeated_passages import cut_repeated_passages
from plumeline.llm.shared import fresh
from plumeline.llm.toxicity import language_threshold, toxicity_score
from plumeline.session import run_folder


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns, ``n_chars`` brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score below their language's threshold."""
    model = fitted_toxicity(spark, folder)
    return docs.where(toxicity_score(F.col("text"), model) < language_threshold(F.col("lang"), model))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that ten or more sources share; every document stays."""
    return _with_length(drop_shared_lines(docs), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, with the smallest id, of every group linked by five-word shingles at a similarity of 0.8.

    ``docs`` must be read from Parquet: rows are told apart by their place in the files. So ids can be null or repeated,
    exactly one of repeated rows stays, and documents without words all stay.
    """
    place, number = fresh("_file", docs), fresh("_row", docs)
    placed = docs.withColumns({place: F.col("_metadata.file_name"), number: F.col("_metadata.row_index")})
    key = fresh("_key", placed)
    groups = similar_documents(placed.withColumn(key, F.struct(F.col("doc_id").alias("id"), place, number)), id_col=key, words=5, percent=80)
    dropped = groups.where("not id <=> component_id").select(f"id.{place}", f"id.{number}")
    return placed.join(dropped, [place, number], "left_anti").select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; every document stays."""
    return _with_length(cut_repeated_passages(docs), docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of sequences of 1024 tokens, with their ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again by the next."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES):
        path = f"{out}/{k}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
