"""From raw documents to packed training sequences, in stages that each write a table.

Documents of low quality go first, then exact copies and near copies; the rest is
mixed to target weights per source and packed into sequences. Every stage reads
what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.exact_copies import exact_copies, sha256_text
from starloom.llm.jobs import GOOD_FROM, pack_tokens, word_tokenizer
from starloom.llm.mixing import mix_sources
from starloom.llm.quality import fit_quality, with_quality
from starloom.llm.simhash import near_duplicates
from starloom.llm.tables import fold_of, read_table, run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the bound; labels of one fold in five are not used."""
    labels = read_table(spark, sf_dir, "labels").where(fold_of("doc_id", 5) != 0)
    model = fit_quality(docs, labels)
    return with_quality(docs, model, name="quality_score").where(F.col("quality_score") >= GOOD_FROM).select(COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, that with the largest id; repeated rows become one."""
    kept = exact_copies(docs).where("kept").select(F.col("id").alias("kept_id"), "digest")
    marked = docs.select(*COLUMNS, sha256_text("text").alias("text_digest"))
    return (marked.join(kept, marked["doc_id"].eqNullSafe(kept["kept_id"]) &
                        (marked["text_digest"] == kept["digest"]), "left_semi")
            .dropDuplicates(["doc_id", "text_digest"]).select(COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of close fingerprints, that with the smallest id; null ids come last."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                   F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text_hash"))
    keyed = docs.withColumn("key", key)
    kept = near_duplicates(keyed, id_col="key").where(F.col("id") == F.col("component")).select("id")
    return keyed.join(kept, keyed["key"] == kept["id"], "left_semi").select(COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, kept or left out so that sources reach their target weights."""
    taken = mix_sources(docs).where("copies > 0").groupBy("id").agg(F.max("copies").cast("int").alias("copies"))
    return (docs.join(taken, docs["doc_id"].eqNullSafe(taken["id"]))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the mixed documents with their places in sequences of at most 4096 tokens."""
    return pack_tokens(docs, word_tokenizer())


STAGES = [("quality classifier", keep_good), ("exact dedup", drop_exact_copies),
          ("SimHash near-dedup", drop_near_copies), ("mixing sources to target weights", mix_by_source),
          ("best-fit packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
