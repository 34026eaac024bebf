"""What a later extract changed: fact rows, customers and monthly totals, before and after."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_of_key, year_of_key
from ..functions.measures import money_sum, orders_count
from ..tables import FACT_ORDER_LINES

COMPARED = sorted(c for c in FACT_ORDER_LINES.columns if c not in ("order_line_key", "source_row_id"))


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Fact rows the later load inserted or changed, with the changed columns by name."""
    b = before.select("source_row_id", *[F.col(c).alias(f"_b_{c}") for c in COMPARED],
                      F.lit(True).alias("_was"))
    a = after.select("source_row_id", *COMPARED)
    j = a.join(b, "source_row_id", "left")
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_b_{c}")), F.lit(c))
                                 for c in COMPARED]), lambda x: x.isNotNull())
    out = j.select("source_row_id",
                   F.when(F.col("_was").isNull(), F.lit("inserted")).otherwise(F.lit("updated")).alias("change"),
                   F.when(F.col("_was").isNull(), F.array().cast("array<string>")).otherwise(changed)
                   .alias("changed_columns"),
                   year_of_key(F.col("_b_order_date_key")).alias("order_year_before"),
                   year_of_key(F.col("order_date_key")).alias("order_year_after"))
    return out.where((F.col("change") == "inserted") | (F.size("changed_columns") > 0))


def segment_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Stored customers whose segment or name changed."""
    b = before.select("customer_id", "customer_key", F.col("segment").alias("old_segment"),
                      F.col("customer_name").alias("old_name"))
    a = after.select("customer_id", F.col("segment").alias("new_segment"),
                     F.col("customer_name").alias("new_name"))
    j = b.join(a, "customer_id")
    return (j.where(~F.col("old_segment").eqNullSafe(F.col("new_segment"))
                    | ~F.col("old_name").eqNullSafe(F.col("new_name")))
            .select("customer_key", "customer_id", "old_segment", "new_segment", "old_name", "new_name"))


def _monthly(fact: DataFrame, tag: str) -> DataFrame:
    return fact.groupBy(year_of_key(F.col("order_date_key")).alias("year"),
                        month_of_key(F.col("order_date_key")).alias("month_num")).agg(
        money_sum("sales").alias(f"sales_{tag}"), money_sum("profit").alias(f"profit_{tag}"),
        orders_count().alias(f"orders_{tag}"))


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months whose sales, profit or order count changed, with before and after values."""
    j = _monthly(before, "before").join(_monthly(after, "after"), ["year", "month_num"], "full_outer")
    j = j.select("year", "month_num", "sales_before", "sales_after", "profit_before", "profit_after",
                 F.coalesce("orders_before", F.lit(0)).alias("orders_before"),
                 F.coalesce("orders_after", F.lit(0)).alias("orders_after"))
    differs = reduce(lambda x, y: x | y, [~F.col(f"{m}_before").eqNullSafe(F.col(f"{m}_after"))
                                          for m in ("sales", "profit", "orders")])
    change = (F.coalesce("sales_after", F.lit(0)) - F.coalesce("sales_before", F.lit(0))).cast("decimal(38,4)")
    return j.where(differs).withColumn("sales_change", change).orderBy("year", "month_num")
