"""SimHash near-duplicates, found through one-wildcard variants of fingerprint segments.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits are cut into so
few segments that some segment differs in at most one bit. Every fingerprint is
therefore filed under each of its segments with each single bit left out; linked
fingerprints share at least one such key, and an exact comparison follows.

Only distinct fingerprints are compared, so copies never multiply pairs. Keys that
very many fingerprints share are split again by segments of the bits not yet
compared, which is exact as well: no bucket is capped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.keyed import materialize
from .components import connected_components
from .words import word_runs

ALL_BITS = (1 << 64) - 1
# For each byte value, its eight bits from the lowest.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_PLACES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle: int, seed: int) -> int:
    """SimHash of the word shingles of a text as a signed 64-bit number.

    A-Z are lower-cased; a text of fewer words than a shingle counts as one
    shingle; a text without words (null too) has fingerprint zero.
    """
    ones, total, carried = np.zeros(64, np.int64), 0, []
    digest = xxhash.xxh64_intdigest
    for run in word_runs((text or "").encode("utf-8", "surrogatepass").lower()):
        words = carried + run
        carried = words[-(shingle - 1):] if shingle > 1 else []
        if len(words) < shingle:
            carried = words
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[:-shingle])).tolist()
        hashes = np.array([digest(joined[a:b], seed) for a, b in
                           zip(starts, (ends[shingle - 1:] - 1).tolist())], np.uint64)
        seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACES).ravel(), minlength=2048)
        ones += np.einsum("pv,vb->pb", seen.reshape(8, 256), _BITS).ravel()
        total += len(hashes)
    if not total and carried:
        total, value = 1, digest(b" ".join(carried), seed)
        ones = (np.uint64(value) >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(np.int64)
    bits = np.packbits(2 * ones > total, bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint_column(text_col: str, shingle: int = 3, seed: int = 42) -> Column:
    """``fingerprint`` of a text column, computed in Arrow batches."""
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle, seed) for t in texts], dtype="int64")
    return F.pandas_udf(run, "long")(text_col)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _segments(bits: int, count: int) -> list[int]:
    """Cut the set bits of a mask into ``count`` masks of near-equal size."""
    places = [i for i in range(64) if bits >> i & 1]
    return [sum(1 << i for i in places[k * len(places) // count:(k + 1) * len(places) // count])
            for k in range(count)]


def close_pairs(prints: DataFrame, max_bits: int = 2, crowded: int = 512,
                left: int = ALL_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints at most ``max_bits`` bits apart.

    ``prints`` has a column ``print`` of distinct values and a column ``key`` that
    both ends of a pair must share. ``left`` masks the bits not compared yet. Keys
    with more than ``crowded`` fingerprints are split by segments of the rest.

    Spark takes the many filed variants for as small as the fingerprints they come
    from, so joins name the sort-merge method: none of this is broadcast.
    """
    segments = _segments(left, max_bits // 2 + 1)
    variants = F.array(*[F.struct(F.lit(n).alias("segment"), F.lit(_signed(s & ~(1 << i))).alias("mask"))
                         for n, s in enumerate(segments) for i in range(64) if s >> i & 1])
    filed = prints.select("print", "key", F.explode(variants).alias("v")).select(
        "print", F.col("v.segment").alias("segment"),
        F.xxhash64("key", "v.mask", F.col("print").bitwiseAND(F.col("v.mask"))).alias("key"))
    sizes = filed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = materialize(filed.join(sizes.hint("merge"), "key"))
    final = bin(left).count("1") <= 16
    few = shared if final else shared.where(F.col("size") <= crowded)
    pairs = (few.select("key", F.col("print").alias("a"))
             .join(few.select("key", F.col("print").alias("b")).hint("merge"), "key")
             .where((F.col("a") < F.col("b")) &
                    (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
             .select("a", "b"))
    if not final:
        many = shared.where(F.col("size") > crowded)
        for n in [r[0] for r in many.select("segment").distinct().collect()]:
            pairs = pairs.union(close_pairs(many.where(F.col("segment") == n).select("print", "key"),
                                            max_bits, crowded, left & ~segments[n]))
    return pairs.distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2, seed: int = 42) -> DataFrame:
    """(id, print, component) per row: documents linked by close fingerprints.

    The component is the smallest id reachable over links, the row's own included.
    Null and empty texts share fingerprint zero and are linked like any other;
    repeated rows stay repeated; a null id gets the smallest id of its group.
    """
    printed = materialize(docs.select(F.col(id_col).alias("id"),
                                      fingerprint_column(text_col, shingle, seed).alias("print")))
    classes = materialize(printed.groupBy("print").agg(F.min("id").alias("least")))
    pairs = close_pairs(classes.select("print", F.lit(0).alias("key")), max_bits)
    reached = connected_components(pairs)
    grouped = classes.join(reached.hint("merge"), classes["print"] == reached["node"], "left").select(
        "print", "least", F.coalesce("component", "print").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("least").alias("component"))
    named = grouped.select("print", "group").join(smallest.hint("merge"), "group")
    return printed.join(named.hint("merge"), "print").select("id", "print", "component")
