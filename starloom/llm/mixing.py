"""Mixing sources to target weights by fitting each source's word budget exactly.

Every source gets a target number of words. Whole passes over the source fill most
of it; the rest is a subset-sum problem over document sizes, solved on counts of
documents by exact size. Each size first gives its even share of documents, then
bounded-knapsack dynamic programming fills what remains. Which documents of a size
are taken depends on a seeded hash only.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.keyed import dense_keys, materialize
from .words import WORD_PATTERN

MOST_PASSES = 3
_SLICES = 1024


def fill_budget(sizes: Sequence[int], counts: Sequence[int], budget: int, reach: int = 1 << 16) -> list[int]:
    """How many documents of each size to take so that their sizes sum to ``budget``.

    Gives each size its even share, fills large gaps from the largest size down and
    the last ``reach`` words by dynamic programming over reachable sums. The result
    never exceeds the budget and misses it by as little as the documents allow
    within that reach.
    """
    whole = sum(s * c for s, c in zip(sizes, counts))
    if budget >= whole:
        return list(counts)
    take = [c * budget // whole for c in counts]
    left = budget - sum(s * t for s, t in zip(sizes, take))
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    for i in order:
        more = min(counts[i] - take[i], max(0, left - reach // 2) // max(1, sizes[i]))
        take[i] += more
        left -= more * sizes[i]
    left_over = left
    # Reachable sums as the bits of one integer; counts are split into powers of two.
    steps, sums, mask = [], 1, (1 << (left_over + 1)) - 1
    for i in reversed(order):
        free, part = counts[i] - take[i], 1
        while free > 0 and 0 < sizes[i] * min(part, free) <= left_over and not sums >> left_over & 1:
            part = min(part, free)
            steps.append((i, part, sums))
            sums |= sums << (sizes[i] * part) & mask
            free, part = free - part, 2 * part
    at = sums.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            take[i] += part
            at -= sizes[i] * part
    return take


def source_targets(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``target`` to (source, source_size): shares of all words by repeating weights.

    Sources are ordered by code point, null last. No target exceeds
    ``MOST_PASSES`` times its source; what it would exceed is shared out again by
    weight. Only sums reach the driver, whatever the number of sources.
    """
    ranked = dense_keys(sources.withColumn("last", F.col("source").isNull()), ["last", "source"], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    known = materialize(ranked.select("source", "source_size", weight.alias("weight"),
                                      (F.col("source_size") * F.lit(float(MOST_PASSES))).alias("most")))
    total, level, before = known.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1.0
    while level > before:
        full = F.col("most") <= F.col("weight") * F.lit(level)
        held, free = known.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)),
                               F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        before, level = level, max(level, (total - held) / free) if free else level
    return known.select("source", "source_size",
                        F.least(F.col("most"), F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", seed: int = 42) -> DataFrame:
    """(id, source, size, source_size, target, copies) per row: how often the mix takes it.

    The size is the number of words; null and empty texts have size 0 and are taken
    with every whole pass. Null sources form one source. Repeated rows count as
    documents of their own. ``copies`` lies between 0 and ``MOST_PASSES``.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"))
        .withColumn("order", F.xxhash64(F.lit(seed), "id"))
        .withColumn("slice", F.pmod("order", F.lit(_SLICES))))
    counts = materialize(sized.groupBy("source", "size", "slice").agg(F.count(F.lit(1)).alias("n")))
    by_size = materialize(counts.groupBy("source", "size").agg(F.sum("n").alias("n")))
    targets = materialize(source_targets(by_size.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size")), weights))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")
        whole, goal = int(group["source_size"].iloc[0]), round(group["target"].iloc[0])
        passes = min(MOST_PASSES, goal // whole) if whole else 1
        rest = goal - passes * whole if passes < MOST_PASSES else 0
        extra = fill_budget(group["size"].tolist(), group["n"].tolist(), rest) if rest > 0 else 0
        return group.assign(passes=passes, extra=extra).drop(columns="n")

    # One row per distinct size of a source reaches a task, however many documents it has.
    wanted = (by_size.join(targets, by_size["source"].eqNullSafe(targets["source"]))
              .select(by_size["source"], "size", "n", "source_size", "target").groupBy("source").applyInPandas(
                  fill, "source string, size long, source_size long, target double, passes long, extra long"))
    earlier = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    same = lambda a, b, *cols: [a[c].eqNullSafe(b[c]) for c in cols]
    shares = slices.join(wanted, same(slices, wanted, "source", "size")).select(
        slices["source"], slices["size"], "slice", "source_size", "target", "passes",
        (F.col("extra") - F.col("before")).alias("open"))
    within = Window.partitionBy(sized["source"], sized["size"], sized["slice"]).orderBy("order", "id")
    return (sized.join(shares, same(sized, shares, "source", "size", "slice"))
            .select("id", sized["source"], sized["size"], "source_size", "target",
                    (F.col("passes") + (F.row_number().over(within) <= F.col("open")).cast("long"))
                    .alias("copies")))
