"""Products bought together: pair counts over orders.

Products in too few orders go first, as no pair of theirs can reach the threshold.
The rest is joined with itself on the order, so only pairs are formed, never larger
sets, and counts combine before they are shuffled. Adaptive execution splits orders
that hold very many products over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_affinity(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    bought = lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    frequent = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    kept = bought.join(frequent, "product_id")
    a = kept.select("order_id", F.col("product_id").alias("product_a"), F.col("n").alias("orders_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"), F.col("n").alias("orders_b"))
    return (a.join(b, "order_id").where("product_a < product_b")
            .groupBy("product_a", "product_b", "orders_a", "orders_b").agg(F.count(F.lit(1)).alias("orders_together"))
            .where(F.col("orders_together") >= min_orders)
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b")
            .orderBy(F.desc("orders_together"), "product_a", "product_b"))
