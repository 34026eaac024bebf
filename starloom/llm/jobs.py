"""Named corpus jobs, each taking (spark, folder of input tables) and returning a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .exact_copies import exact_copies
from .filter_audit import audit_filters
from .mixing import mix_sources
from .neighbours import link_vectors
from .packing import cut_pieces, pack_pieces
from .piece_encoding import decode_ids, encode_texts
from .quality import fit_quality, with_quality
from .secrets import BASE_KINDS, secret_spans
from .simhash import near_duplicates
from .tables import fold_of, read_table, run_folder
from .toxicity import fit_toxicity, with_toxicity
from .url_filter import Rule, judge_urls
from .vector_codes import encode_vectors
from .warc import read_packages, write_packages

URL_RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
             Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))
TOXIC_FROM, GOOD_FROM = 0.7, 0.3


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix takes from each document, sources weighing 5, 2, 1 in turn."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by SimHash fingerprints at most two bits apart."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; one fold in three is held out of the learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(fold_of("doc_id", 3) != 1))
    return with_toxicity(docs, model).select(
        "doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings: links at a cosine of 0.9 or more, and their components."""
    return link_vectors(read_table(spark, folder, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the three base kinds and the places of all kinds."""
    found = secret_spans(read_table(spark, folder, "documents"))
    text = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        F.col("id").alias("doc_id"), *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(text(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def pack_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of tokenized documents, each with its place in a sequence and a checksum of its ids."""
    pieces = cut_pieces(docs, tokenizer).select("id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(pieces).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_tokens(read_table(spark, folder, "documents"), word_tokenizer())


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page, by rule or else by the trees."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES).select(
        F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "score")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among documents; of equal texts the largest doc_id stays."""
    return exact_copies(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold in five is held out of the learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_quality(docs, labels.where(fold_of("doc_id", 5) != 0))
    return with_quality(docs, model).select(
        "doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC records in ZIP packages, then read back from them."""
    packages = write_packages(read_table(spark, folder, "pages"), run_folder(spark, "archives"))
    return read_packages(packages, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings compressed to eight codebook entries each, with what that loses."""
    coded, books = encode_vectors(read_table(spark, folder, "embeddings"))
    digits = F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0"))
    return coded.select(F.col("id").alias("vec_id"), F.array_join(digits, "").alias("code"), "error", "label_error",
                        F.lit(books.sha256).alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five corpus filters remove from each source, at every step of every order of them."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text they decode to, as counts and digests."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(read_table(spark, folder, "documents"), model)
    decoded = decode_ids(encoded.select("id", "ids", F.col("ids").alias("text")), model, "text")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    numbers = F.replace(F.btrim(F.col("ids").cast("string"), F.lit("[]")), F.lit(", "), F.lit(","))
    return decoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                          digest(numbers).alias("ids_sha256"),
                          digest(F.col("text")).alias("decoded_sha256"))


# DuckDB SQL stating what ``filter_interactions`` returns.
FILTER_INTERACTIONS_SQL = """
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t FROM documents),
words AS (
    SELECT *, regexp_extract_all(t, '[^\\x20\\x09-\\x0D]+') AS w, min(doc_id) OVER (PARTITION BY t) AS first_id FROM texts),
failed AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS bad,
           CASE WHEN len(w) < 200 THEN 'A' ELSE '' END
           || CASE WHEN 100 * len(list_distinct(w)) < 50 * len(w) THEN 'B' ELSE '' END
           || CASE WHEN 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 2 * length(t) THEN 'C' ELSE '' END
           || CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' ELSE '' END
           || CASE WHEN doc_id > first_id THEN 'E' ELSE '' END AS f
    FROM words LEFT JOIN labels USING (doc_id)),
counts AS (
    SELECT part, string_split(f, '') AS f, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (bad) AS bad
    FROM failed GROUP BY part, failed.f),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l),
orders AS (
    SELECT a.l || b.l || c.l || d.l || e.l AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5),
steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step:step] AS own,
           CASE WHEN step = 1 THEN [] ELSE string_split(filter_order[1:step - 1], '') END AS before
    FROM orders, range(1, 6) r(step)),
placed AS (
    SELECT part, filter_order, step, own, n, good, bad, f,
           list_contains(f, own) AS fails, list_has_any(f, before) AS gone
    FROM counts, steps),
audited AS (
    SELECT part, filter_order, step, own,
           coalesce(sum(n) FILTER (NOT fails AND NOT gone), 0) AS kept,
           coalesce(sum(n) FILTER (fails AND NOT gone), 0) AS removed,
           coalesce(sum(n) FILTER (fails AND gone), 0) AS redundant,
           coalesce(sum(n) FILTER (f = [own]), 0) AS unique_fails,
           coalesce(sum(good) FILTER (fails AND NOT gone), 0) AS good_lost,
           coalesce(sum(bad) FILTER (fails AND NOT gone), 0) AS toxic_lost
    FROM placed GROUP BY ALL)
SELECT part, filter_order, step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
       unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley
FROM audited
"""

# DuckDB SQL stating what ``document_copies`` returns.
DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
