"""Reading input tables, the folder for a run's own files, and bounded samples."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keyed import materialize
from ..session import work_dir

_BUCKETS = 1 << 30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for this run's files, under the shared work folder."""
    return f"{work_dir(spark)}/starloom/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def fold_of(id_col: str, folds: int) -> Column:
    """CRC-32 of the id as text, modulo ``folds``; a null id falls into fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, id_col: str, limit: int, seed: int = 7) -> DataFrame:
    """About ``limit`` rows at most, chosen by a seeded hash of their id.

    The choice depends on ids alone, so any partitioning gives the same rows.
    """
    share = min(1.0, limit / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(_BUCKETS)) < int(share * _BUCKETS))


def without_repeats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` of rows that have one row each, for joining labels without multiplying rows."""
    return rows.where(F.col(keys[0]).isNotNull()).dropDuplicates(keys)


def join_totals(rows: DataFrame, keys: list[str], *totals: Column, heavy: int = 1000) -> DataFrame:
    """``rows`` with aggregates of all rows that share their keys; null keys go together.

    Keys that hold more than one row in ``heavy`` are fewer than ``heavy``, so their
    totals are broadcast and their rows stay where they are. Only rows of other keys
    are shuffled, and none of these fills a task. ``rows`` should be materialized.
    """
    names = [f"_key{n}" for n in range(len(keys))]
    found = materialize(rows.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)]).agg(
        F.count(F.lit(1)).alias("_rows"), *totals))
    every = found.agg(F.sum("_rows")).first()[0] or 0
    is_heavy = F.col("_rows") * heavy > every
    same = lambda side: reduce(Column.__and__, [rows[k].eqNullSafe(side[n]) for k, n in zip(keys, names)])
    many, few = F.broadcast(found.where(is_heavy)), found.where(~is_heavy)
    hot = rows.join(many, same(many))
    rest = rows.join(many, same(many), "left_anti").join(few, same(few))
    return hot.unionByName(rest).drop("_rows", *names)
