"""Business reports over the stored star.

Each function takes a ``Star`` (and parameters) and returns a DataFrame. Money
sums are exact ``decimal(38,4)``; percentages are rounded half away from zero.
Years and months come from the yyyymmdd date keys, so only reports that need a
calendar attribute (weekend) join ``dim_date``. Reports grouped by customer
aggregate the fact per customer key first, so the customer join moves one row
per customer rather than one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import key_to_date, month_of_key, quarter_of_key, year_of_key
from ..functions.measures import money_sum, orders_count, pct_of, ratio2, units_sum
from ..tables import SUM_MONEY
from .star import Star

def _order_year():
    return year_of_key(F.col("order_date_key"))


def _with_dim(star: Star, dim: str, key: str, *cols: str) -> DataFrame:
    return star.fact_order_lines.join(star[dim].select(key, *cols), key)


def total_revenue(star: Star) -> DataFrame:
    return star.fact_order_lines.agg(money_sum("sales").alias("total_revenue"))


def order_count(star: Star) -> DataFrame:
    return star.fact_order_lines.agg(orders_count().alias("total_orders"))


def discount_by_category(star: Star) -> DataFrame:
    per_key = star.fact_order_lines.groupBy("product_key").agg(
        F.sum("discount").alias("d"), F.count(F.lit(1)).alias("n"))
    per_cat = (per_key.join(star.dim_product.select("product_key", "category"), "product_key")
               .groupBy("category").agg(F.sum("d").alias("d"), F.sum("n").alias("n")))
    return (per_cat.select("category", ratio2(F.col("d"), F.col("n"), 100).alias("avg_discount_pct"))
            .orderBy(F.desc("avg_discount_pct"), "category"))


def sales_by_region(star: Star) -> DataFrame:
    per_key = star.fact_order_lines.groupBy("geography_key").agg(
        F.sum("sales").alias("s"), F.sum("profit").alias("p"))
    per_region = (per_key.join(star.dim_geography.select("geography_key", "region"), "geography_key")
                  .groupBy("region").agg(money_sum("s").alias("total_sales"),
                                         money_sum("p").alias("total_profit")))
    return (per_region.withColumn("profit_margin_pct", pct_of(F.col("total_profit"), F.col("total_sales")))
            .orderBy(F.desc("total_sales"), "region"))


def sales_by_year(star: Star) -> DataFrame:
    return (star.fact_order_lines.groupBy(_order_year().alias("year"))
            .agg(money_sum("sales").alias("total_sales"), orders_count().alias("orders"))
            .orderBy("year"))


def top_products(star: Star, k: int = 5) -> DataFrame:
    per_key = star.fact_order_lines.groupBy("product_key").agg(
        F.sum("sales").alias("s"), F.sum(F.col("quantity").cast("bigint")).alias("u"),
        F.sum("profit").alias("p"))
    groups = (per_key.join(star.dim_product, "product_key")
              .groupBy("product_name", "category", "sub_category")
              .agg(money_sum("s").alias("total_sales"), F.sum("u").alias("total_units"),
                   money_sum("p").alias("total_profit")))
    return groups.orderBy(F.desc("total_sales"), "product_name", "category", "sub_category").limit(k)


def loss_making_subcategories(star: Star) -> DataFrame:
    groups = (_with_dim(star, "dim_product", "product_key", "category", "sub_category")
              .groupBy("category", "sub_category")
              .agg(money_sum("profit").alias("total_profit"), money_sum("sales").alias("total_sales"),
                   orders_count().alias("orders")))
    return groups.where(F.col("total_profit") < 0).orderBy("total_profit", "category", "sub_category")


def _basis(fact: DataFrame, label: str, key: str, year: int) -> DataFrame:
    lo, hi = year * 10000 + 101, year * 10000 + 1231
    rows = fact.where(F.col(key).between(lo, hi))
    if key == "order_date_key" and "order_year" in fact.columns:
        rows = rows.where(F.col("order_year") == year)  # lets the scan prune partitions
    return rows.agg(F.lit(label).alias("basis"), orders_count().alias("orders"),
                    units_sum().alias("units"), money_sum("sales").alias("total_sales"),
                    money_sum("profit").alias("total_profit"))


def placed_vs_shipped(star: Star, year: int = 2016) -> DataFrame:
    fact = star.fact_order_lines
    return _basis(fact, f"Placed in {year}", "order_date_key", year).unionByName(
        _basis(fact, f"Shipped in {year}", "ship_date_key", year))


def placed_vs_shipped_by_year(star: Star) -> DataFrame:
    fact = star.fact_order_lines
    placed = fact.groupBy(_order_year().alias("year")).agg(
        orders_count().alias("placed_orders"), money_sum("sales").alias("placed_sales"))
    shipped = fact.groupBy(year_of_key(F.col("ship_date_key")).alias("year")).agg(
        orders_count().alias("shipped_orders"), money_sum("sales").alias("shipped_sales"))
    return (placed.join(shipped, "year", "full_outer")
            .select("year", F.coalesce("placed_orders", F.lit(0)).alias("placed_orders"), "placed_sales",
                    F.coalesce("shipped_orders", F.lit(0)).alias("shipped_orders"), "shipped_sales")
            .orderBy("year"))


def _customer_orders(star: Star, *extra: str) -> DataFrame:
    """Fact rolled up to (customer_key, order_id): the grain customer reports need."""
    return star.fact_order_lines.groupBy("customer_key", "order_id").agg(
        F.sum("sales").alias("s"), F.sum("profit").alias("p"),
        F.count(F.lit(1)).alias("n"), *[F.min(c).alias(c) for c in extra])


def sales_by_segment(star: Star) -> DataFrame:
    per_order = _customer_orders(star).join(star.dim_customer.select("customer_key", "segment"),
                                            "customer_key")
    return (per_order.groupBy("segment")
            .agg(money_sum("s").alias("total_sales"), money_sum("p").alias("total_profit"),
                 orders_count().alias("orders"), F.count_distinct("customer_key").alias("customers"))
            .orderBy(F.desc("total_sales"), "segment"))


def order_value_by_segment(star: Star) -> DataFrame:
    per_order = _customer_orders(star).join(star.dim_customer.select("customer_key", "segment"),
                                            "customer_key")
    seg = per_order.groupBy("segment").agg(orders_count().alias("orders"),
                                           money_sum("s").alias("total_sales"),
                                           F.sum("n").alias("lines"))
    return (seg.select("segment", "orders", "total_sales",
                       ratio2(F.col("total_sales"), F.col("orders")).alias("avg_order_value"),
                       ratio2(F.col("lines"), F.col("orders")).alias("lines_per_order"))
            .orderBy("segment"))


def shipping_days_by_mode(star: Star) -> DataFrame:
    per_key = star.fact_order_lines.groupBy("ship_mode_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("days_to_ship").cast("bigint")).alias("d"),
        F.min("days_to_ship").alias("min_days"), F.max("days_to_ship").alias("max_days"),
        F.count_if(F.col("days_to_ship") < 0).alias("negative_lines"))
    return (star.dim_ship_mode.join(per_key, "ship_mode_key", "left")
            .select("ship_mode", F.coalesce("lines", F.lit(0)).alias("lines"),
                    (F.col("d") / F.col("lines")).cast("double").alias("avg_days_to_ship"),
                    "min_days", "max_days",
                    F.coalesce("negative_lines", F.lit(0)).alias("negative_lines"))
            .orderBy("ship_mode"))


def ship_date_outliers(star: Star, max_days: int = 30) -> DataFrame:
    d = F.col("days_to_ship")
    return (star.fact_order_lines.where((d < 0) | (d > max_days))
            .select("source_row_id", "order_id", "order_date_key", "ship_date_key", "days_to_ship",
                    F.when(d < 0, F.lit("before_order")).otherwise(F.lit("late")).alias("kind"))
            .orderBy("source_row_id"))


def monthly_sales_by_category(star: Star) -> DataFrame:
    return (_with_dim(star, "dim_product", "product_key", "category")
            .groupBy(_order_year().alias("year"), month_of_key(F.col("order_date_key")).alias("month_num"),
                     "category")
            .agg(money_sum("sales").alias("total_sales"), money_sum("profit").alias("total_profit"),
                 orders_count().alias("orders"))
            .orderBy("year", "month_num", "category"))


def sales_by_state(star: Star) -> DataFrame:
    return (_with_dim(star, "dim_geography", "geography_key", "region", "state")
            .groupBy("region", "state")
            .agg(money_sum("sales").alias("total_sales"), money_sum("profit").alias("total_profit"),
                 orders_count().alias("orders"), F.count_distinct("customer_key").alias("customers"))
            .orderBy(F.desc("total_sales"), "region", "state"))


def sales_by_ship_mode(star: Star) -> DataFrame:
    return (_with_dim(star, "dim_ship_mode", "ship_mode_key", "ship_mode")
            .groupBy("ship_mode", _order_year().alias("year"))
            .agg(orders_count().alias("orders"), units_sum().alias("units"),
                 money_sum("sales").alias("total_sales"), money_sum("profit").alias("total_profit"))
            .orderBy("ship_mode", "year"))


def top_customers(star: Star, k: int = 10) -> DataFrame:
    """The k customers with the highest sales; ties broken by customer_id.

    Only customers at or above the k-th highest total are joined to the customer
    dimension, so the final sort sees k rows plus ties, not every customer.
    """
    per_customer = star.fact_order_lines.groupBy("customer_key").agg(
        money_sum("sales").alias("total_sales"), money_sum("profit").alias("total_profit"),
        orders_count().alias("orders"))
    cut = per_customer.orderBy(F.desc("total_sales")).limit(k).agg(F.min("total_sales")).first()[0]
    leaders = per_customer.where(F.col("total_sales") >= F.lit(cut)) if cut is not None else per_customer
    return (leaders.join(star.dim_customer, "customer_key")
            .select("customer_id", "customer_name", "segment", "total_sales", "total_profit", "orders")
            .orderBy(F.desc("total_sales"), "customer_id").limit(k))


def customer_recency_frequency(star: Star, as_of=None) -> DataFrame:
    fact = star.fact_order_lines
    per_customer = fact.groupBy("customer_key").agg(
        F.min("order_date_key").alias("first_key"), F.max("order_date_key").alias("last_key"),
        orders_count().alias("orders"), money_sum("sales").alias("total_sales"))
    if as_of is None:
        as_of = fact.agg(F.date_add(key_to_date(F.max("order_date_key")), 1)).first()[0]
    return (per_customer.join(star.dim_customer.select("customer_key", "customer_id"), "customer_key")
            .withColumn("_as_of", F.lit(as_of).cast("date"))
            .select("customer_id", key_to_date(F.col("first_key")).alias("first_order_date"),
                    key_to_date(F.col("last_key")).alias("last_order_date"),
                    F.datediff(F.col("_as_of"), key_to_date(F.col("last_key"))).alias("recency_days"),
                    "orders", "total_sales"))


def _region_year_sales(star: Star) -> DataFrame:
    per_key = star.fact_order_lines.groupBy("geography_key", _order_year().alias("year")).agg(
        F.sum("sales").alias("s"))
    return (per_key.join(star.dim_geography.select("geography_key", "region"), "geography_key")
            .groupBy("region", "year").agg(money_sum("s").alias("total_sales")))


def yoy_growth_by_region(star: Star) -> DataFrame:
    cur = _region_year_sales(star)
    prior = cur.select("region", (F.col("year") + 1).cast("smallint").alias("year"),
                       F.col("total_sales").alias("prior_sales"))
    return (cur.join(prior, ["region", "year"], "left")
            .withColumn("growth_pct", pct_of(F.col("total_sales") - F.col("prior_sales"), F.col("prior_sales")))
            .select("region", "year", "total_sales", "prior_sales", "growth_pct")
            .orderBy("region", "year"))


def cumulative_sales_by_month(star: Star) -> DataFrame:
    monthly = star.fact_order_lines.groupBy(
        _order_year().alias("year"), month_of_key(F.col("order_date_key")).alias("month_num")).agg(
        money_sum("sales").alias("month_sales"))
    ytd = Window.partitionBy("year").orderBy("month_num").rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.withColumn("year_to_date_sales", F.sum("month_sales").over(ytd).cast(SUM_MONEY))
            .orderBy("year", "month_num"))


def weekend_vs_weekday_sales(star: Star) -> DataFrame:
    cal = star.dim_date.select(F.col("date_key").alias("order_date_key"), "year", "is_weekend")
    return (star.fact_order_lines.join(cal, "order_date_key")
            .groupBy("year", "is_weekend")
            .agg(F.count(F.lit(1)).alias("lines"), orders_count().alias("orders"),
                 money_sum("sales").alias("total_sales"))
            .orderBy("year", "is_weekend"))


def quarterly_sales_by_region(star: Star) -> DataFrame:
    per_key = star.fact_order_lines.groupBy(
        "geography_key", _order_year().alias("year"), quarter_of_key(F.col("order_date_key")).alias("quarter")
    ).agg(F.sum("sales").alias("s"), F.sum("profit").alias("p"))
    joined = per_key.join(star.dim_geography.select("geography_key", "region"), "geography_key")
    return (joined.rollup("region", "year", "quarter")
            .agg(money_sum("s").alias("total_sales"), money_sum("p").alias("total_profit"))
            .orderBy(F.asc_nulls_last("region"), F.asc_nulls_last("year"), F.asc_nulls_last("quarter")))


def discount_level_profit(star: Star) -> DataFrame:
    per = star.fact_order_lines.groupBy("discount").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"))
    return (per.select((F.col("discount") * 100).cast("decimal(7,4)").alias("discount_pct"), "lines",
                       "total_sales", "total_profit",
                       pct_of(F.col("total_profit"), F.col("total_sales")).alias("margin_pct"))
            .orderBy("discount_pct"))


def order_totals(star: Star) -> DataFrame:
    return star.fact_order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), units_sum().alias("units"),
        money_sum("sales").alias("total_sales"), money_sum("profit").alias("total_profit"),
        key_to_date(F.min("order_date_key")).alias("first_order_date"),
        key_to_date(F.max("ship_date_key")).alias("last_ship_date"),
        F.count_distinct("customer_key").alias("customers"))


def order_size_distribution(star: Star) -> DataFrame:
    sizes = star.fact_order_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines_per_order"))
    return (sizes.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))
            .orderBy("lines_per_order"))


def cohort_activity(star: Star) -> DataFrame:
    per_year = star.fact_order_lines.groupBy("customer_key", _order_year().alias("order_year")).agg(
        F.sum("sales").alias("s"))
    cohorts = per_year.groupBy("customer_key").agg(F.min("order_year").alias("cohort_year"))
    sizes = cohorts.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (per_year.join(cohorts, "customer_key")
            .groupBy("cohort_year", "order_year")
            .agg(F.count(F.lit(1)).alias("active_customers"), money_sum("s").alias("total_sales"))
            .join(sizes, "cohort_year")
            .select("cohort_year", "order_year", "active_customers", "cohort_size", "total_sales")
            .orderBy("cohort_year", "order_year"))


def category_share_by_region(star: Star) -> DataFrame:
    per_key = star.fact_order_lines.groupBy("geography_key", "product_key").agg(F.sum("sales").alias("s"))
    joined = (per_key.join(star.dim_geography.select("geography_key", "region"), "geography_key")
              .join(star.dim_product.select("product_key", "category"), "product_key"))
    cells = joined.groupBy("region", "category").agg(money_sum("s").alias("total_sales"))
    region_total = F.sum("total_sales").over(Window.partitionBy("region"))
    return (cells.withColumn("share_pct", pct_of(F.col("total_sales"), region_total))
            .orderBy("region", F.desc("share_pct"), "category"))


def reconcile_totals(star: Star) -> DataFrame:
    """Sum each breakdown's group totals and compare with the grand total, exactly."""
    fact = star.fact_order_lines
    breakdowns = {
        "region": _with_dim(star, "dim_geography", "geography_key", "region").groupBy("region"),
        "year": fact.groupBy(_order_year().alias("year")),
        "category": _with_dim(star, "dim_product", "product_key", "category").groupBy("category"),
        "segment": fact.groupBy("customer_key").agg(F.sum("sales").alias("sales"))
                       .join(star.dim_customer.select("customer_key", "segment"), "customer_key").groupBy("segment"),
    }
    parts = None
    for name, grouped in breakdowns.items():
        total = (grouped.agg(F.sum("sales").alias("g"))
                 .agg(F.sum("g").cast(SUM_MONEY).alias("breakdown_total"))
                 .select(F.lit(name).alias("breakdown"), "breakdown_total"))
        parts = total if parts is None else parts.unionByName(total)
    grand = fact.agg(money_sum("sales")).first()[0]
    return (parts.withColumn("grand_total", F.lit(grand).cast(SUM_MONEY))
            .select("breakdown", "breakdown_total", "grand_total",
                    (F.col("breakdown_total") - F.col("grand_total")).cast(SUM_MONEY).alias("difference")))
