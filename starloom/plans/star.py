"""Star-schema loads: order lines to five dimensions and one fact table.

``load_star`` loads an extract into an empty warehouse; ``load_star_incremental``
loads a later, overlapping extract onto the current star. Both

* quarantine lines the typed star cannot hold (``sources.extract``),
* keep the first line per natural key (lowest ``row_id``),
* number surrogate keys densely in order of first appearance, and
* check every fact lookup before the fact table is published.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import calendar_columns, date_key, days_between, year_of_key
from ..operators.keyed import dense_keys, keep_first, merge_keyed
from ..session import partitions_for
from ..sources.extract import assess_extract, numbered_lines, rejected_row_ids, rejected_values, valid_lines
from ..sources.warehouse import Warehouse, input_fingerprint, open_warehouse
from ..tables import (DIM_CUSTOMER, DIM_DATE, DIM_GEOGRAPHY, DIM_PRODUCT, DIM_SHIP_MODE,
                      DIMENSIONS, FACT_LOOKUPS, FACT_ORDER_LINES, STAR_TABLES, TableSpec, conform)

QUARANTINE = "quarantine_order_lines"
LOAD_REPORT = "load_report"
# A load's own lines with their keys, and those of an update's that change the fact.
STAGED_LINES, CHANGED_LINES = "staged_order_lines", "changed_order_lines"
OUTCOMES = ("inserted", "updated", "unchanged", "untouched")

# Bloom filters on the fact's lookup columns, so key lookups skip row groups.
FACT_WRITE_OPTIONS = {
    "parquet.bloom.filter.enabled#customer_key": "true",
    "parquet.bloom.filter.enabled#product_key": "true",
    "parquet.bloom.filter.enabled#geography_key": "true",
    "parquet.bloom.filter.enabled#order_id": "true",
}


def in_parallel(fn, items: list, workers: int = 4) -> list:
    """Run independent Spark jobs from several threads so small jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=min(workers, max(1, len(items)))) as pool:
        return list(pool.map(fn, items))


class LookupMissError(ValueError):
    """A fact line whose customer, product, place or ship mode has no dimension row."""


@dataclass
class Star:
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_geography: DataFrame
    dim_ship_mode: DataFrame
    fact_order_lines: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def open_star(warehouse: Warehouse, load_id: str | None = None) -> Star:
    """The star as of a committed load; the fact keeps its ``order_year`` partition column."""
    return Star(**{t.name: warehouse.table(t.name, load_id) for t in STAR_TABLES})


# -- building blocks --------------------------------------------------------

def calendar_from_lines(lines: DataFrame) -> DataFrame:
    """Calendar rows for every order or ship date of the lines (a sparse calendar)."""
    dates = (lines.select(F.explode(F.array("order_date", "ship_date")).alias("d"))
             .where(F.col("d").isNotNull()).distinct())
    return conform(dates.select(*calendar_columns(F.col("d"))), DIM_DATE)


def dimension_firsts(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per natural key with the attributes of its lowest-row_id line."""
    return keep_first(lines, list(spec.natural_key), "row_id", spec.attributes)


def build_dimension(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """A keyed dimension from scratch: keys 1..n in order of first appearance."""
    if spec is DIM_DATE:
        return calendar_from_lines(lines)
    firsts = dimension_firsts(lines, spec)
    return conform(dense_keys(firsts, ["first_row_id"], spec.surrogate_key), spec)


def fact_columns(lines: DataFrame) -> DataFrame:
    """Fact measures and date keys of typed lines, still holding the natural keys."""
    extra = ["order_line_key"] if "order_line_key" in lines.columns else []
    return lines.select(
        *extra, F.col("row_id").alias("source_row_id"), "order_id",
        date_key(F.col("order_date")).alias("order_date_key"),
        date_key(F.col("ship_date")).alias("ship_date_key"),
        "customer_id", "product_id", "product_name", "postal_code", "city", "ship_mode",
        "sales", "quantity", "discount", "profit",
        days_between(F.col("ship_date"), F.col("order_date")).alias("days_to_ship"))


def resolve_keys(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Look up the four dimension keys by natural key (left joins; misses stay null).

    Spark broadcasts a dimension when its statistics are under the broadcast
    threshold and otherwise shuffles; adaptive execution splits skewed keys.
    Customers, which grow most with the lines, come last: names of products and
    places are keys by then and are not shuffled.
    """
    out = facts
    for key, (spec, natural) in reversed(FACT_LOOKUPS.items()):
        out = out.join(dims[spec.name].select(key, *natural), list(natural), "left")
    return out


def lookup_misses(fact: DataFrame) -> DataFrame:
    """Count fact rows per lookup column whose key is null."""
    return fact.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in FACT_LOOKUPS])


def _check_lookups(fact: DataFrame) -> None:
    row = lookup_misses(fact).first()
    bad = {k: row[k] for k in FACT_LOOKUPS if row[k]}
    if bad:
        detail = ", ".join(f"{k}: {n} lines" for k, n in bad.items())
        raise LookupMissError(f"dimension lookups missed ({detail})")


def compact(dim: DataFrame) -> DataFrame:
    """Let adaptive execution size a dimension's files (one file when it is small)."""
    return dim.hint("rebalance")


def with_order_year(fact: DataFrame) -> DataFrame:
    return fact.withColumn("order_year", year_of_key(F.col("order_date_key")))


def write_fact(wh: Warehouse, fact: DataFrame, version: str, fingerprint: str = "") -> None:
    """Write the fact partitioned by order year, clustered by date and sorted for lookups.

    Range partitioning on (order_date_key, source_row_id) spreads every year over
    many tasks, each writing a few files; sorting within files by date and keys
    keeps row-group statistics tight. Keys are resolved once, into a staged table, and
    checked before the fact is written.
    """
    wh.write(with_order_year(conform(fact, FACT_ORDER_LINES)), STAGED_LINES, version)
    resolved = wh.read(STAGED_LINES, version)
    _check_lookups(resolved)
    wh.write(_laid_out(resolved), FACT_ORDER_LINES.name, version, fingerprint,
             partition_by=["order_year"], options=FACT_WRITE_OPTIONS)


def _laid_out(fact: DataFrame) -> DataFrame:
    return (fact.repartitionByRange("order_date_key", "source_row_id")
            .sortWithinPartitions("order_year", "order_date_key", "customer_key", "product_key"))


def replace_fact_lines(wh: Warehouse, base: str, version: str, gone: DataFrame, lines: DataFrame,
                       small: int = 32 << 20) -> None:
    """Write a fact version in which ``lines`` stand in for the stored lines of the ids in ``gone``.

    Only files that lose a line are rewritten; all others belong to the new version as
    they are. Files of less than ``small`` bytes in years that gain lines are merged with
    them, so updates do not leave more and more small files. ``gone`` and ``lines`` should be
    stored as files: Spark then knows their size and decides by it whether to broadcast them.
    """
    name, before = FACT_ORDER_LINES.name, wh.manifest(base)[FACT_ORDER_LINES.name]
    stored, lines = wh.read(name, before, file_col="_file"), with_order_year(conform(lines, FACT_ORDER_LINES))
    losing = {r[0] for r in stored.join(gone, "source_row_id", "left_semi").select("_file").distinct().collect()}
    gaining = {f"order_year={r[0]}" for r in lines.select("order_year").distinct().collect()}
    rewritten, kept = set(), {}
    for file, size in wh.files(name, before).items():
        load, attempt, folder, part = file.split("/")
        if file in losing or size < small and folder in gaining:
            rewritten.add(file)
        else:
            kept.setdefault(f"{load}/{attempt}", []).append(f"{folder}/{part}")
    staying = (stored.where(F.col("_file").isin(*rewritten)).drop("_file")
               .join(gone, "source_row_id", "left_anti"))
    wh.write(_laid_out(staying.unionByName(lines)), name, version, partition_by=["order_year"],
             options=FACT_WRITE_OPTIONS, kept=kept)


def _counts(wh: Warehouse, versions: dict[str, str]) -> DataFrame:
    """Rows per table; a table without rows counts 0."""
    return reduce(DataFrame.unionByName, [
        wh.read(t, v).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t, v in versions.items() if t != QUARANTINE])


# -- full load --------------------------------------------------------------

def load_star(spark: SparkSession, raw_lines: DataFrame, root: str | Warehouse, load_id: str | None = None,
              fingerprint: str | None = None, tables: tuple[str, ...] | None = None) -> DataFrame:
    """Load an order extract into the warehouse at ``root``; return rows per table.

    Invalid lines go to the quarantine table. Dimensions are written first, then
    the fact, whose lookups are checked before it is written; the manifest
    that makes the new star current is written last. Re-running with the same
    ``load_id`` and input redoes only tables not yet published and yields the same
    keys. ``root`` may be a warehouse that is open already. ``tables`` limits the run to some tables (the rest are left for later).
    """
    with partitions_for(spark, raw_lines.count()):
        return _load(spark, raw_lines, open_warehouse(spark, root), load_id, fingerprint, tables)


def _load(spark: SparkSession, raw_lines: DataFrame, wh: Warehouse, load_id: str | None, fingerprint: str | None,
          tables: tuple[str, ...] | None) -> DataFrame:
    load_id = load_id or wh.next_load_id()
    if fingerprint is None:
        fingerprint = input_fingerprint(raw_lines)
    wanted = set(tables) if tables else {t.name for t in STAR_TABLES} | {QUARANTINE}
    assessed = None

    def lines() -> DataFrame:
        nonlocal assessed
        if assessed is None:
            assessed = assess_extract(raw_lines)
        return assessed

    if QUARANTINE in wanted and not wh.is_published(QUARANTINE, load_id, fingerprint):
        wh.write(rejected_values(lines()), QUARANTINE, load_id, fingerprint)
    todo = [s for s in DIMENSIONS if s.name in wanted and not wh.is_published(s.name, load_id, fingerprint)]
    if todo:
        valid = valid_lines(lines())
        in_parallel(lambda spec: wh.write(compact(build_dimension(valid, spec)), spec.name, load_id, fingerprint),
                    todo)
    if FACT_ORDER_LINES.name in wanted and not wh.is_published(FACT_ORDER_LINES.name, load_id, fingerprint):
        missing = [s.name for s in DIMENSIONS if not wh.is_published(s.name, load_id, fingerprint)]
        if missing:
            raise RuntimeError(f"dimensions must be published before the fact: {missing}")
        dims = {s.name: wh.read(s.name, load_id) for s in DIMENSIONS}
        fact = resolve_keys(fact_columns(numbered_lines(lines(), "order_line_key")), dims)
        write_fact(wh, fact, load_id, fingerprint)
    names = [t.name for t in STAR_TABLES] + [QUARANTINE]
    if all(wh.is_published(n, load_id, fingerprint) for n in names):
        versions = {n: load_id for n in names}
        wh.commit(load_id, versions, "order_lines")
        return _counts(wh, versions)
    return _counts(wh, {n: load_id for n in names if wh.is_published(n, load_id)})


# -- incremental load -------------------------------------------------------

def _outcome_counts(table: str, merged: DataFrame) -> DataFrame:
    return merged.groupBy(F.lit(table).alias("table_name"), F.col("_outcome").alias("outcome")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def load_star_incremental(spark: SparkSession, raw_updates: DataFrame, root: str | Warehouse,
                          load_id: str | None = None) -> DataFrame:
    """Load a later extract onto the current star; return the load report.

    New dates are added; customers, products and places present in the update
    take the attributes of their lowest-row_id update line (no history); ship
    modes are kept; re-sent fact lines overwrite their stored row wherever its
    order year was, new lines are added and absent ones stay. Stored surrogate
    keys never change and new keys continue from the stored maximum. Every table
    gets a new version, so nothing the load reads is overwritten; the new fact
    version shares all files in which no line changed.
    """
    wh = open_warehouse(spark, root)
    base = wh.current_load()
    if base is None:
        raise RuntimeError("no star to load onto: run load_star first")
    stored = open_star(wh, base)
    with partitions_for(spark, max(raw_updates.count(), stored.fact_order_lines.count())):
        return _load_updates(spark, raw_updates, wh, base, stored, load_id or wh.next_load_id())


def _load_updates(spark: SparkSession, raw_updates: DataFrame, wh: Warehouse, base: str, stored: Star,
                  load_id: str) -> DataFrame:
    assessed = assess_extract(raw_updates)
    lines = valid_lines(assessed)
    wh.write(rejected_values(assessed), QUARANTINE, load_id)

    def merge_dimension(spec: TableSpec) -> DataFrame:
        if spec is DIM_DATE:
            batch = calendar_from_lines(lines).withColumn("_ord", F.col("date_key"))
            merged = merge_keyed(stored.dim_date, batch, ["date_key"],
                                 [c for c in spec.columns if c != "date_key"], None, "_ord",
                                 overwrite=False)
        else:
            batch = dimension_firsts(lines, spec)
            merged = merge_keyed(stored[spec.name], batch, list(spec.natural_key), spec.attributes,
                                 spec.surrogate_key, "first_row_id",
                                 overwrite=spec is not DIM_SHIP_MODE)
        wh.write(compact(conform(merged, spec)), spec.name, load_id)
        return _outcome_counts(spec.name, merged)

    reports = in_parallel(merge_dimension, list(DIMENSIONS))
    new_dims = {spec.name: wh.read(spec.name, load_id) for spec in DIMENSIONS}
    attrs = [c for c in FACT_ORDER_LINES.columns if c not in ("order_line_key", "source_row_id")]
    wh.write(resolve_keys(fact_columns(lines), new_dims).select("source_row_id", *attrs), STAGED_LINES, load_id)
    staged = wh.read(STAGED_LINES, load_id)
    _check_lookups(staged)
    rows, top = stored.fact_order_lines.agg(F.count(F.lit(1)), F.max("order_line_key")).first()
    sent_again = conform(stored.fact_order_lines, FACT_ORDER_LINES).join(
        staged.select("source_row_id"), "source_row_id", "left_semi")
    merged = merge_keyed(sent_again, staged, ["source_row_id"], attrs, "order_line_key", "source_row_id", top=top or 0)
    wh.write(merged.where("_outcome in ('inserted', 'updated')").drop("_outcome"), CHANGED_LINES, load_id)
    changed = wh.read(CHANGED_LINES, load_id)
    replace_fact_lines(wh, base, load_id, changed.select("source_row_id"), changed)
    reports.append(_outcome_counts(FACT_ORDER_LINES.name, merged))
    untouched = rows - merged.where("_outcome != 'inserted'").count()
    reports.append(spark.createDataFrame([(FACT_ORDER_LINES.name, "untouched", untouched)],
                                         "table_name string, outcome string, rows bigint"))

    rejected = rejected_row_ids(assessed).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("order_line_updates").alias("table_name"), F.lit("rejected").alias("outcome"), "rows")
    counts = reports[0]
    for r in reports[1:]:
        counts = counts.unionByName(r)
    grid = spark.createDataFrame([(t.name, o) for t in STAR_TABLES for o in OUTCOMES],
                                 "table_name string, outcome string")
    full = (grid.join(counts, ["table_name", "outcome"], "left")
            .select("table_name", "outcome", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
    report = full.unionByName(rejected.select("table_name", "outcome", F.col("rows").cast("bigint")))
    wh.write(compact(report), LOAD_REPORT, load_id)
    versions = {n: load_id for n in [t.name for t in STAR_TABLES] + [QUARANTINE]}
    wh.commit(load_id, wh.manifest(base) | versions, "order_line_updates")
    return wh.read(LOAD_REPORT, load_id)
