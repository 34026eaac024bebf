"""The whole warehouse from its raw inputs in one run, published at once or not at all."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse
from ..tables import ALL_TABLES, PRODUCT_NOTES
from .checks import constraint_violations
from .enrich import DEFAULT_AS_OF
from .notes_load import FILE_QUARANTINE, NOTE_QUARANTINE, load_product_notes
from .star import QUARANTINE, load_star, load_star_incremental, open_star


class ConstraintError(ValueError):
    """The tables of a build break a rule that the warehouse guarantees."""


def check_constraints(wh: Warehouse) -> None:
    """Raise an error that names every table and rule with violations."""
    broken = constraint_violations(open_star(wh), wh.table(PRODUCT_NOTES.name)).where("violations > 0").collect()
    if broken:
        raise ConstraintError("; ".join(f"{r.table_name}, {r.rule}: {r.violations} rows" for r in broken))


def build_warehouse(spark: SparkSession, order_lines: DataFrame, updates: DataFrame, feed_files: DataFrame,
                    root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Load both extracts and the product notes, check the result and publish all tables together.

    Returns the rows of each stored table, and how many lines, files and notes were set
    aside. All loads are staged: until the last step, readers see what was there before,
    also if a load or check fails. Building again from the same inputs gives the same rows and keys.
    """
    wh = Warehouse(spark, root).staged()
    load_star(spark, order_lines, wh)
    first = wh.current_load()
    load_star_incremental(spark, updates, wh)
    second = wh.current_load()
    load_product_notes(spark, feed_files, wh.table("dim_product"), wh, as_of)
    check_constraints(wh)
    invalid = lambda load: wh.read(QUARANTINE, load).select("row_id").distinct()
    items = {t.name: wh.table(t.name) for t in ALL_TABLES} | {
        "rejected_lines": invalid(first), "rejected_updates": invalid(second),
        "rejected_files": wh.table(FILE_QUARANTINE), "rejected_notes": wh.table(NOTE_QUARANTINE)}
    wh.publish("order_lines, order_line_updates, note_feed_files")
    return reduce(DataFrame.unionByName, [
        rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(item).alias("item"), "rows")
        for item, rows in items.items()])
