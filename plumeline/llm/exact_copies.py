"""Find exact copies as documents stream in, with one small state row per distinct text.

A Structured Streaming aggregation keys its state by the digest of the text without white space. The state lives on
disk (RocksDB) and never expires. It holds the digest, the id of the document that stays and where its text is (file
and row), not the text. Wherever a digest was hit, full bytes are compared with the text found there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from plumeline.llm.shared import written
from plumeline.session import run_folder

WHITE_SPACE = " \t\n\v\f\r"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Without this each of many small stores reserves megabytes of disk for its logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _squeezed(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _rows(source: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(f"`{text_col}`")
    return source.select(
        F.col(f"`{id_col}`").alias("id"), _squeezed(text).alias("squeezed"), F.coalesce(F.length(text), F.lit(0)).alias("n_chars"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
    ).withColumn("digest", F.sha2("squeezed", 256))


def distinct_texts(
    spark: SparkSession, path: str, id_col: str = "doc_id", text_col: str = "text", state_folder: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a Parquet table's files into the keyed state and return it, one row per distinct text.

    Columns: digest, keep (n_chars, id, file and row of the document that stays), n. With a ``state_folder`` from
    an earlier call, only files that came since are read. A stopped stream resumes there without loss.
    """
    schema = spark.read.parquet(path).schema
    # A pattern that matches the path alone lets the stream take a single file as well as a folder.
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{path[:-1]}[{path[-1]}]")
    best = F.min(F.struct((-F.col("n_chars")).alias("order"), F.isnull("id").alias("unnamed"), "id", "file", "row"))
    state = _rows(stream, id_col, text_col).groupBy("digest").agg(best.alias("keep"), F.count("*").alias("n"))
    folder, before = state_folder or run_folder(spark, "copies-state"), {k: spark.conf.get(k, None) for k in _STATE_SETTINGS}
    for k, v in _STATE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        query = state.writeStream.format("noop").outputMode("update").trigger(availableNow=True).option("checkpointLocation", folder)
        query.start().awaitTermination()
        held = spark.read.format("statestore").load(folder)
        return written(held.select("key.digest", F.col("value.min").alias("keep"), F.col("value.count").alias("n")), "distinct-texts")
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def exact_copies(spark: SparkSession, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say for every row of a Parquet table which document of its equal texts stays.

    Texts are equal when identical without spaces, tabs and line breaks; null counts as empty. The longest original
    text stays, then the smallest id; rows without an id come last. Returns id, keep_id, group_size, kept and
    text_sha256 for every row, repeated ones too. A row whose digest equals another's while its bytes differ stays
    on its own.
    """
    state = distinct_texts(spark, path, id_col, text_col)
    rows = _rows(spark.read.parquet(path), id_col, text_col)
    hits = state.where("n > 1").select("digest", "keep.file", "keep.row")
    held = rows.select("file", "row", F.col("squeezed").alias("held")).join(hits, ["file", "row"]).select("digest", "held")
    known = state.select("digest", "keep", "n").join(held, "digest", "left")
    same = F.col("held").isNull() | (F.col("held") == F.col("squeezed"))
    return rows.join(known, "digest").select(
        rows["id"], F.when(same, F.col("keep.id")).otherwise(rows["id"]).alias("keep_id"), F.when(same, F.col("n")).otherwise(1).alias("group_size"),
        (~same | ((F.col("keep.file") == rows["file"]) & (F.col("keep.row") == rows["row"]))).alias("kept"), F.col("digest").alias("text_sha256"),
    )
