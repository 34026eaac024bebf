"""Keyed operators: first-row-wins, dense surrogate keys and keyed merges.

These replace what a database gives a loader for free: ``SERIAL`` keys,
``INSERT ... ON CONFLICT DO NOTHING`` and ``... DO UPDATE``.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpointing

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint that computes ``df`` once.

    A checkpoint writes its input in a second job; persisting first lets that job
    read the computed partitions instead of recomputing them. The checkpoint cuts
    lineage, so lost executors never trigger recomputation from the sources.
    """
    ensure_checkpointing(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def keep_first(df: DataFrame, key: Sequence[str], order_col: str,
               attrs: Sequence[str], first_col: str = "first_row_id") -> DataFrame:
    """One row per ``key``: the attributes of the row with the lowest ``order_col``.

    The lowest ``order_col`` is found per key and attributes first. That combines in hash
    maps before the shuffle, so rows are not sorted and a key holding a large share of
    them never lands whole in one task; only the few variants of a key are compared whole.
    """
    variants = df.groupBy(*dict.fromkeys([*key, *attrs])).agg(F.min(order_col).alias("_o"))
    first = F.min(F.struct("_o", *[F.col(a) for a in attrs]))
    return (variants.groupBy(*key).agg(first.alias("_first"))
            .select(*key, F.col("_first._o").alias(first_col),
                    *[F.col(f"_first.{a}").alias(a) for a in attrs]))


def rows_before(counts: DataFrame) -> DataFrame:
    """(_part, _offset): rows in earlier partitions, from rows ``_n`` per ``_part``; small enough to broadcast."""
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))


def number_sorted(ranged: DataFrame, key_name: str, start: int = 0) -> DataFrame:
    """Number the rows of a materialized, range-partitioned, sorted frame 1..n (+start).

    ``ranged`` must come straight from a checkpoint whose partitions are ordered
    ranges sorted within; each row gets ``start`` + (rows in earlier partitions) +
    (its position in its partition) + 1. Only one count per partition is moved,
    through a broadcast whose size is bounded by the partition count.
    """
    counts = (ranged.select(F.spark_partition_id().alias("_part"))
              .groupBy("_part").agg(F.count(F.lit(1)).alias("_n")))
    numbered = (ranged.withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS).cast("int")))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (numbered.join(rows_before(counts), "_part")
            .withColumn(key_name, (F.lit(start) + F.col("_offset") + local + 1).cast("bigint"))
            .drop("_mid", "_part", "_offset"))


def dense_keys(df: DataFrame, order_cols: Sequence[str], key_name: str, start: int = 0) -> DataFrame:
    """Add ``key_name`` numbering rows start+1..start+n in ascending ``order_cols``.

    Distributed equivalent of a global ``row_number()``: range-partition by the
    order, sort within partitions, checkpoint (so partitioning is fixed), then
    offset each partition by the counts of the partitions before it.
    """
    ranged = materialize(df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols))
    return number_sorted(ranged, key_name, start)


def same(a: Column, b: Column) -> Column:
    """Null-safe equality."""
    return a.eqNullSafe(b)


def merge_keyed(stored: DataFrame, batch: DataFrame, natural_key: Sequence[str],
                attrs: Sequence[str], key_name: str | None, order_col: str,
                overwrite: bool = True, top: int | None = None) -> DataFrame:
    """Merge a batch into a stored keyed table; return rows with an ``_outcome``.

    ``batch`` has one row per natural key with ``attrs`` and ``order_col`` (the
    ordinal that numbers new keys). Every key is labelled 'untouched' (stored
    only), 'inserted' (batch only), 'unchanged' or 'updated' (both; updated when
    some attribute differs). With ``overwrite`` the batch attributes replace
    stored ones (type 1); otherwise stored rows are kept. Stored surrogate keys
    never change; new keys continue from the stored maximum in ascending
    ``order_col``. Where ``stored`` is only the part of a table that the batch can
    change, ``top`` gives the maximum of the whole table.
    """
    nk = list(natural_key)
    key_cols = [key_name] if key_name else []
    s = stored.select(*key_cols, *nk, *[F.col(a).alias(f"_old_{a}") for a in attrs],
                      F.lit(True).alias("_in_stored"))
    b = batch.select(*nk, *[F.col(a).alias(f"_new_{a}") for a in attrs],
                     F.col(order_col).alias("_order"), F.lit(True).alias("_in_batch"))
    joined = s.join(b, nk, "full_outer")
    differs = reduce(lambda x, y: x | y,
                     [~same(F.col(f"_old_{a}"), F.col(f"_new_{a}")) for a in attrs], F.lit(False))
    outcome = (F.when(F.col("_in_batch").isNull(), F.lit("untouched"))
               .when(F.col("_in_stored").isNull(), F.lit("inserted"))
               .when(differs if overwrite else F.lit(False), F.lit("updated"))
               .otherwise(F.lit("unchanged")))
    take_new = F.col("_in_stored").isNull() | (F.col("_in_batch").isNotNull() & F.lit(overwrite))
    merged = materialize(joined.select(
        *key_cols, *nk,
        *[F.when(take_new, F.col(f"_new_{a}")).otherwise(F.col(f"_old_{a}")).alias(a) for a in attrs],
        "_order", outcome.alias("_outcome")))
    kept = merged.where(F.col("_outcome") != "inserted").drop("_order")
    inserted = merged.where(F.col("_outcome") == "inserted")
    if not key_name or inserted.isEmpty():
        return kept.unionByName(inserted.drop("_order"))
    if top is None:
        top = merged.agg(F.max(key_name)).first()[0] or 0
    new = dense_keys(inserted.drop(key_name), ["_order"], key_name, start=int(top)).drop("_order")
    return kept.unionByName(new)
