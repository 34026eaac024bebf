"""Order lines of one order, customer, product, place or date, found without reading the whole fact.

A copy of the fact is stored along a space-filling curve over order date, customer,
product and place: lines that are close in all four share a file, so each file spans
a small part of every key's range, and Parquet's statistics rule out most files for
any one of them. Ship dates follow order dates. The lines of an order share date,
customer and place; a Bloom filter of order ids rules out the other files.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import key_to_date
from ..sources.warehouse import Warehouse
from .star import open_star

CLUSTERED = "clustered_order_lines"
CURVE_KEYS = ("order_date_key", "customer_key", "product_key", "geography_key")
INDEXED = ("order_date_key", "ship_date_key", "customer_key", "product_key", "geography_key", "order_id")


def curve_place(rows: DataFrame, keys: Iterable[str], bits: int = 5) -> Column:
    """Place of a row on a Z-order curve over ``keys``.

    Each key's values are cut into ``2**bits`` ranges that hold about equally many rows,
    and the bits of the range numbers are interleaved, the highest first.
    """
    keys = list(keys)
    cuts = rows.agg(*[F.percentile_approx(k, [n / 2 ** bits for n in range(1, 2 ** bits)]).alias(k) for k in keys]).first()
    place = F.lit(0).cast("long")
    for number, key in enumerate(keys):
        bounds = F.array(*[F.lit(cut) for cut in cuts[key] or []])
        span = F.size(F.filter(bounds, lambda cut: cut < F.col(key)))
        for bit in range(bits):
            one = F.shiftright(span, bit).bitwiseAND(1).cast("long")
            place = place + F.shiftleft(one, bit * len(keys) + len(keys) - 1 - number)
    return place


def cluster_lines(fact: DataFrame, lines_per_file: int) -> DataFrame:
    """The fact in files of about ``lines_per_file`` lines along the curve; equal places are told apart by row id."""
    files = fact.count() // lines_per_file + 1
    placed = fact.withColumn("_place", curve_place(fact, CURVE_KEYS))
    return placed.repartitionByRange(files, "_place", "source_row_id").sortWithinPartitions(
        "_place", "source_row_id").drop("_place")


def clustered_lines(wh: Warehouse, lines_per_file: int = 1_000_000) -> DataFrame:
    """The clustered copy of the current fact, which is written when the star has changed."""
    versions = wh.manifest()
    stored = versions.get(CLUSTERED)
    if stored is None or {**wh.manifest(stored), CLUSTERED: stored} != versions:
        stored = wh.next_load_id()
        wh.write(cluster_lines(open_star(wh).fact_order_lines, lines_per_file), CLUSTERED, stored, options={
            "parquet.bloom.filter.enabled#order_id": "true",
            "parquet.bloom.filter.expected.ndv#order_id": str(lines_per_file)})
        wh.commit(stored, versions | {CLUSTERED: stored}, CLUSTERED)
    return wh.read(CLUSTERED, stored)


def first_line_lookups(lines: DataFrame) -> list[tuple[str, object]]:
    """The indexed columns with the values of the line that has the lowest row id."""
    lowest = lines.agg(F.min("source_row_id")).first()[0]
    line = lines.where(F.col("source_row_id") == lowest).select(*INDEXED).first()
    return list(line.asDict().items()) if line else []


def look_up_lines(wh: Warehouse, lookups: Iterable[tuple[str, object]] | None = None) -> DataFrame:
    """Lines whose column equals a value exactly, one row per lookup and line.

    ``lookups`` are pairs of a fact column and a value, by default those of the first
    line. Repeated lookups count once; values that no line has, null included, give no
    row, and neither do values that the column's type cannot hold.
    """
    lines, star = clustered_lines(wh), open_star(wh)
    wanted: dict[str, list[Column]] = {INDEXED[0]: []}
    for column, value in first_line_lookups(lines) if lookups is None else lookups:
        text = F.lit(None if value is None else str(value))
        wanted.setdefault(column, []).append(text.try_cast(lines.schema[column].dataType))

    def matches(column: str) -> DataFrame:
        return lines.where(F.col(column).isin(wanted[column])).select(
            F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"), "source_row_id", "order_id",
            key_to_date(F.col("order_date_key")).alias("order_date"), "customer_key", "product_key", "geography_key", "sales")

    found = reduce(DataFrame.union, map(matches, wanted))
    return (found.join(star.dim_customer, "customer_key").join(star.dim_product, "product_key")
            .join(star.dim_geography, "geography_key")
            .select("column_name", "value", "source_row_id", "order_id", "order_date", "customer_id", "product_name",
                    "city", "sales"))
