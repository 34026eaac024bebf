"""Exact copies, found by a stream over content digests with lasting keyed state.

The stream keeps one state row per distinct text in RocksDB, which lives on the
executors' disks and is saved to the shared folder; nothing expires. A state row
holds the digest, the id of the document to keep, where its content is stored, and
how many documents had it. Only digests and ids flow through the stream, never
texts. Whenever a digest was met again, the full texts behind it are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keyed import materialize
from .tables import run_folder

# State on disk; many small stores need no files allocated ahead, and only changes are saved per batch.
_STATE = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.allowFAllocate": "false", "rocksdb.changelogCheckpointing.enabled": "true"}


def sha256_text(text_col: str) -> Column:
    """Lower-case hex SHA-256 of a text in UTF-8; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)


def follow_digests(spark: SparkSession, arrivals: str, index: str, per_store: int = 1_000_000) -> DataFrame:
    """Stream the files under ``arrivals`` into the keyed state under ``index``.

    Returns (digest, keep_id, located, group_size), the latest state of each digest.
    Files that an earlier call has read are not read again, so calling it once
    more after new files arrived continues the same state. Its number of stores is set by
    the first call, for about ``per_store`` documents each, and never changes.
    """
    own = spark.newSession()
    stores = max(spark.sparkContext.defaultParallelism, spark.read.parquet(arrivals).count() // per_store)
    own.conf.set("spark.sql.shuffle.partitions", stores)
    for name, value in _STATE.items():
        own.conf.set(f"spark.sql.streaming.stateStore.{name}", value)
    schema = spark.read.parquet(arrivals).schema

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{index}/changes/batch={batch}")

    query = (own.readStream.schema(schema).parquet(arrivals)
             .groupBy("digest").agg(F.max(F.struct("id", "located")).alias("last"),
                                    F.count(F.lit(1)).alias("group_size"))
             .writeStream.outputMode("update").option("checkpointLocation", f"{index}/progress")
             .trigger(availableNow=True).foreachBatch(store).start())
    query.awaitTermination()
    newest = F.max(F.struct("group_size", "last")).alias("s")
    return (spark.read.parquet(f"{index}/changes").groupBy("digest").agg(newest)
            .select("digest", F.col("s.last.id").alias("keep_id"),
                    F.col("s.last.located").alias("located"), F.col("s.group_size").alias("group_size")))


def _split_by_text(docs: DataFrame, copies: DataFrame) -> DataFrame | None:
    """Groups by full text for digests that stand for more than one text; None if there are none.

    ``docs`` has digest, id and text. Equal texts of a task become one before they are
    shuffled, so a text with very many copies is compared as often as there are tasks.
    """
    if copies.where("group_size > 1").isEmpty():
        return None
    texts = docs.select("digest", "text").distinct().groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
    mixed = materialize(texts.where("n > 1").select("digest"))
    if mixed.isEmpty():
        return None
    return materialize(docs.join(mixed, "digest", "left_semi").groupBy("digest", "text").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest: Column | None = None) -> DataFrame:
    """(id, digest, keep_id, group_size, kept) per row: of equal texts the largest id stays.

    Null texts count as empty. Rows repeated with the same id and text are one
    document each time they occur: all of them are marked kept or none, and
    ``group_size`` counts them all; null ids come before every other id.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "exact-copies")
    marked = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                         (sha256_text(text_col) if digest is None else digest).alias("digest"),
                         F.input_file_name().alias("located"))
    marked.drop("text").write.parquet(f"{folder}/arrivals")
    arrived = spark.read.parquet(f"{folder}/arrivals").select("id", "digest")
    copies = materialize(follow_digests(spark, f"{folder}/arrivals", f"{folder}/index"))
    found = arrived.join(copies.select("digest", "keep_id", "group_size"), "digest")
    by_text = _split_by_text(marked.select("digest", "id", "text"), copies)
    if by_text is not None:
        apart = marked.select("id", "digest", "text").join(by_text, ["digest", "text"]).select(found.columns)
        found = found.join(by_text.select("digest").distinct(), "digest", "left_anti").unionByName(apart)
    return found.select("id", "digest", "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))
