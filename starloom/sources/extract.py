"""Order-line extract: reading, validation and typing.

The extract arrives as text (a Parquet table of strings or a Latin-1 CSV file).
``assess_extract`` makes one pass that

* collapses exact copies of a line (same ``row_id``, same everything),
* flags a ``row_id`` whose copies differ as a conflict,
* checks every value against the type the star stores, and
* parses dates and numbers.

The result is range-partitioned and sorted by ``row_id`` and staged as Parquet, so
the valid lines, the quarantine and the fact numbering all reuse one shuffle and read
only the columns they need.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_mdy
from ..operators.keyed import rows_before
from ..session import work_dir
from ..tables import (CSV_HEADERS, EXTRACT_COLUMNS, EXTRACT_TEXT_COLUMNS, FRACTION,
                      MONEY, TYPED_LINE_COLUMNS)

DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_TEXT = r"^-?[0-9]+\z"
DATE_COLUMNS = ("order_date", "ship_date")
MONEY_COLUMNS = ("sales", "profit")
# Columns that staged lines hold parsed, each with the name of its parsed values.
PARSED = {c: f"_parsed_{c}" for c in (*DATE_COLUMNS, *MONEY_COLUMNS, "discount", "quantity")}

# Exports of the home market may leave the country out.
DEFAULT_COUNTRY = "United States"
REJECT_SCHEMA = "row_id bigint, column_name string, reason string, value string"


def read_extract_table(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract stored as a Parquet table of text columns, by column name."""
    return align_export(spark.read.parquet(path))


def align_export(export: DataFrame, default_country: str = DEFAULT_COUNTRY) -> DataFrame:
    """An export's columns by name in the extract's order, whatever their order and number.

    Unknown columns are left out. Without a country column every line gets the
    default; any other absent column fails.
    """
    missing = [c for c in EXTRACT_COLUMNS if c not in export.columns and c != "country"]
    if missing:
        raise ValueError(f"extract is missing columns: {missing}")
    if "country" not in export.columns:
        export = export.withColumn("country", F.lit(default_country))
    return export.select([F.col(c).cast("bigint" if c == "row_id" else "string").alias(c) for c in EXTRACT_COLUMNS])


def read_extract_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a Latin-1 CSV export with a header row; every column is addressed by name.

    All fields are read as text exactly as exported (postal codes keep leading
    zeros, surrounding spaces stay) and typed later by ``assess_extract``. ``multiline`` allows line breaks inside quoted
    fields at the cost of splittability.
    """
    df = (spark.read.option("header", True).option("encoding", "ISO-8859-1")
          .option("escape", '"').option("mode", "FAILFAST")
          .option("multiLine", multiline).option("inferSchema", False)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return align_export(df.select([F.col(f"`{h}`").alias(c) for h, c in CSV_HEADERS.items() if h in df.columns]))


def _problem(column: str, reason: Column | None) -> Column:
    return F.when(reason.isNotNull(), F.struct(
        F.lit(column).alias("column_name"), reason.alias("reason"),
        F.col(column).alias("value")))


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def value_problem(column: str) -> Column:
    """First reason why the text value of ``column`` cannot be stored, or null."""
    c = F.col(column)
    reason = F.when(_missing(c), F.lit("missing"))
    if column in DATE_COLUMNS:
        reason = reason.when(parse_mdy(c).isNull(), F.lit("bad_date"))
    elif column in MONEY_COLUMNS or column == "discount":
        target = MONEY if column in MONEY_COLUMNS else FRACTION
        reason = (reason.when(~c.rlike(DECIMAL_TEXT), F.lit("bad_number"))
                  .when(c.try_cast(target).isNull(), F.lit("out_of_range")))
    elif column == "quantity":
        reason = (reason.when(~c.rlike(INTEGER_TEXT), F.lit("bad_number"))
                  .when(c.try_cast(T.ShortType()).isNull(), F.lit("out_of_range")))
    return _problem(column, reason)


def parsed_value(column: str) -> Column:
    """The text value of a date or number column as the star stores it; null where it cannot.

    Decimals round half away from zero to four places.
    """
    c = F.col(column)
    if column in DATE_COLUMNS:
        return parse_mdy(c)
    if column == "quantity":
        return F.when(c.rlike(INTEGER_TEXT), c.try_cast(T.ShortType()))
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(MONEY if column in MONEY_COLUMNS else FRACTION))


def typed_columns() -> list[Column]:
    """Values of a usable staged line in their types."""
    return [F.col(PARSED.get(c, c)).alias(c) for c in TYPED_LINE_COLUMNS]


def collapse_copies(raw: DataFrame) -> DataFrame:
    """Lines in ranges of ``row_id`` with ``_rows``, how many were delivered with it, and ``_conflict``.

    Of copies that agree in every column one is left; copies that differ are a conflict and all stay.
    Only lines that share their ``row_id`` are compared whole; all others are just sorted by it.
    """
    in_order = Window.partitionBy("row_id").orderBy("row_id")
    per_id = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = (raw.select(*EXTRACT_COLUMNS).repartitionByRange("row_id")
               .withColumns({"_rows": F.count(F.lit(1)).over(per_id), "_nth": F.row_number().over(in_order)})
               .withColumn("_text", F.when(F.col("_rows") > 1, F.struct(*EXTRACT_TEXT_COLUMNS))))
    differ = F.coalesce(F.min("_text").over(per_id) != F.max("_text").over(per_id), F.lit(False))
    return (counted.withColumn("_conflict", differ)
            .where(F.col("_conflict") | (F.col("_nth") == 1)).drop("_text", "_nth"))


def assess_extract(raw: DataFrame) -> DataFrame:
    """One row per ``row_id``, or all delivered rows where its copies differ, with ``_conflict`` and ``_valid``.

    ``_conflict`` marks a ``row_id`` whose copies differ in their text, ``_rows`` counts the
    delivered rows with it; ``_valid`` is true when every value fits. ``_usable`` marks the lines that the star can hold.
    Reasons are found afterwards, by ``rejected_values``, for the few lines that need them.

    The result is staged once as Parquet under the work folder, so every consumer reads only its columns, and usable
    lines apart from others. Dates and numbers are parsed here, once for all consumers; usable lines keep the parsed
    values only, others their text as well. Range ``_part`` of the row ids has one file of usable lines, in their
    order; ``numbered_lines`` builds on that.
    """
    spark = raw.sparkSession
    fits = [F.col(PARSED[c]).isNotNull() if c in PARSED else ~_missing(F.col(c)) for c in EXTRACT_TEXT_COLUMNS]
    assessed = (collapse_copies(raw)
                .withColumns({name: parsed_value(c) for c, name in PARSED.items()})
                .withColumn("_valid", reduce(lambda a, b: a & b, fits))
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_usable", ~F.col("_conflict") & F.col("_valid"))
                .withColumns({c: F.when(~F.col("_usable"), F.col(c)) for c in PARSED})
                .sortWithinPartitions("_usable", "row_id"))
    path = f"{work_dir(spark)}/starloom/{spark.sparkContext.applicationId}/staged-lines-{uuid.uuid4().hex}"
    assessed.write.partitionBy("_usable").option("maxRecordsPerFile", 0).parquet(path)
    return spark.read.schema(assessed.schema).parquet(path)


def valid_lines(assessed: DataFrame) -> DataFrame:
    """Typed lines that the star can hold: one per row_id, no conflict, no bad value."""
    return assessed.where("_usable").select(*typed_columns())


def numbered_lines(assessed: DataFrame, key_name: str) -> DataFrame:
    """``valid_lines`` with ``key_name`` numbering them 1..n by row_id, from their places in the staged files."""
    usable = assessed.where("_usable")
    place = F.col("_metadata.row_index").alias("_place")
    before = rows_before(usable.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")))
    return (usable.select(*typed_columns(), "_part", place).join(before, "_part")
            .withColumn(key_name, F.col("_offset") + F.col("_place") + 1).drop("_part", "_place", "_offset"))


def rejected_values(assessed: DataFrame) -> DataFrame:
    """One row per failing (row_id, column): reason and raw text.

    Columns whose copies differ get reason 'conflict' with a null value; other
    columns of a conflicting row_id are checked like any line.
    """
    problems = F.explode(F.array(*[value_problem(c) for c in EXTRACT_TEXT_COLUMNS])).alias("p")
    assessed = assessed.where("not _usable")
    single = (assessed.where(~F.col("_conflict") & ~F.col("_valid"))
              .select("row_id", problems).where(F.col("p").isNotNull())
              .select("row_id", "p.column_name", "p.reason", "p.value"))
    multi = assessed.where("_conflict")
    variants = multi.groupBy("row_id").agg(*[
        (F.size(F.collect_set(c)) + F.max(F.col(c).isNull().cast("int"))).alias(c)
        for c in EXTRACT_TEXT_COLUMNS])
    differing = (variants.select("row_id", F.explode(F.array(*[
        F.when(F.col(c) > 1, F.lit(c)) for c in EXTRACT_TEXT_COLUMNS])).alias("column_name"))
        .where(F.col("column_name").isNotNull()))
    conflicts = differing.select("row_id", "column_name", F.lit("conflict").alias("reason"),
                                 F.lit(None).cast("string").alias("value"))
    agreed = (multi.select("row_id", problems).where(F.col("p").isNotNull())
              .select("row_id", "p.column_name", "p.reason", "p.value")
              .join(differing, ["row_id", "column_name"], "left_anti")
              .dropDuplicates(["row_id", "column_name"]))
    return single.unionByName(conflicts).unionByName(agreed)


def rejected_row_ids(assessed: DataFrame) -> DataFrame:
    """Distinct row_ids with any invalid line."""
    return assessed.where("not _usable").select("row_id").distinct()


def duplicate_source_rows(assessed: DataFrame) -> DataFrame:
    """Row ids delivered more than once: how many rows, and whether all copies agree."""
    return (assessed.where(F.col("_rows") > 1).groupBy("row_id")
            .agg(F.max("_rows").cast("bigint").alias("copies"),
                 (~F.bool_or("_conflict")).alias("identical")))


def null_counts(raw: DataFrame) -> DataFrame:
    """Nulls and empty strings per column of the raw extract, in one pass."""
    aggs = []
    for c in EXTRACT_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        empty = F.lit(0) if c == "row_id" else F.count_if(F.col(c) == "")
        aggs.append(empty.cast("bigint").alias(f"e_{c}"))
    wide = raw.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_count"),
                 F.col(f"e_{c}").alias("empty_count")) for c in EXTRACT_COLUMNS])).alias("r")
    ).select("r.*")
