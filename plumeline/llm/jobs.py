"""Jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from plumeline.llm.boilerplate_lines import drop_shared_lines
from plumeline.llm.exact_copies import exact_copies
from plumeline.llm.jaccard_join import similar_documents
from plumeline.llm.license_notices import license_notices
from plumeline.llm.main_text import extracted_text
from plumeline.llm.packing import pack_documents
from plumeline.llm.piece_tokenizer import decoded, encoded, ids_crc32
from plumeline.llm.pivot_search import nearest_vectors
from plumeline.llm.repeated_passages import cut_repeated_passages
from plumeline.llm.sphere_clusters import clustered
from plumeline.llm.toxicity import TextClassifier, fit_classifier, toxicity_score
from plumeline.llm.url_filter import judge_urls, word_counts
from plumeline.llm.vector_codes import codebooks_digest, compressed

#: Verdicts for hosts (with subdomains) and paths; the longest rule that fits a URL decides.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Labelled documents that the toxicity classifier is trained on, at most.
TRAINING_TEXTS = 6000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _one_spaced(text: Column) -> Column:
    """The text's words joined by one space."""
    return F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " "))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return drop_shared_lines(_table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of documents that nine tenths of its 3-word shingles link it to."""
    found = similar_documents(_table(spark, folder, "documents"), words=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "n_links")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with a digest of what is left after removing passages of 50 words that earlier ones have."""
    cut = cut_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(_one_spaced(F.col("text")), 256).alias("kept_sha256"))


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fitted_toxicity(spark: SparkSession, folder: str) -> TextClassifier:
    """Train on labelled documents outside the quarter that is held out (crc32 of the id, modulo 4, is 2)."""
    labels = _table(spark, folder, "labels").where("crc32(cast(doc_id as string)) % 4 != 2 and toxic in (0, 1)")
    drawn = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(TRAINING_TEXTS)
    return fit_classifier(_table(spark, folder, "documents").select("doc_id", "text", "lang").join(drawn, "doc_id"), label_col="toxic")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, from its whole text."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scored = _table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), fitted_toxicity(spark, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    pages = _table(spark, folder, "pages")
    judged = judge_urls(pages.select("page_id", "url"), word_counts(F.col("html"), pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    texts = _table(spark, folder, "pages").select("page_id", "url", extracted_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length and digest in SentencePiece ids, and whether they decode to the text."""
    model = "piece_bpe_32k.model"
    spark.sparkContext.addFile(_tokenizer_file(model))
    docs = _table(spark, folder, "documents").select("doc_id", "text", encoded(F.col("text"), model).alias("ids"))
    same = decoded(F.col("ids"), model) == F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_ids"), ids_crc32(F.col("ids")).alias("ids_crc32"), same.alias("round_trip"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all with an equal text."""
    return exact_copies(spark, f"{folder}/documents.parquet").withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of sequences of 1024 tokens."""
    packed = pack_documents(_table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.json"))
    return packed.withColumnRenamed("id", "doc_id")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four bytes, with the error of its code and of all codes under its label."""
    codes, books = compressed(_table(spark, folder, "embeddings"))
    return codes.select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence labels: those of names that stand in it, and those of notices that it states."""
    found = license_notices(_table(spark, folder, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    places, shares = F.col("names.word"), F.array_max("notices.share")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("names").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), joined(F.col("names.label")).alias("base_labels"),
        joined(F.concat("names.label", "notices.label")).alias("labels"), F.when(F.size("names") > 0, 1.0).otherwise(F.coalesce(shares, F.lit(0.0))).alias("score"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster among eight, with the cluster's spread and a digest of its centroid."""
    return clustered(_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")
