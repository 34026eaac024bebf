"""Estimates and models checked against exact answers, brute force or held-out accuracy."""

import math
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from starloom import jobs


def test_approx_distinct_within_five_percent(spark, small):
    exact = {r.year: r.orders for r in jobs.sales_by_year(spark, small).collect()}
    for r in jobs.approx_orders_by_year(spark, small).collect():
        assert abs(r.orders_estimate - exact[r.year]) <= 0.05 * exact[r.year]
    s = jobs.star(spark, small)
    exact = {r.region: r.n for r in s.fact_order_lines.join(s.dim_geography, "geography_key")
             .groupBy("region").agg(F.count_distinct("customer_key").alias("n")).collect()}
    for r in jobs.approx_customers_by_region(spark, small).collect():
        assert abs(r.customers_estimate - exact[r.region]) <= 0.05 * exact[r.region]


def test_quantiles_within_rank_error(spark, small):
    s = jobs.star(spark, small)
    days = {}
    for r in s.fact_order_lines.join(s.dim_ship_mode, "ship_mode_key").select("ship_mode", "days_to_ship").collect():
        days.setdefault(r.ship_mode, []).append(r.days_to_ship)
    for r in jobs.approx_days_to_ship_quantiles(spark, small).collect():
        xs = days[r.ship_mode]
        n = len(xs)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            assert sum(x < v for x in xs) <= q * n + 0.01 * n
            assert sum(x <= v for x in xs) >= q * n - 0.01 * n


def test_heavy_hitters_bounds(spark, small):
    lines = jobs.read_order_extract(spark, small).select("product_id").collect()
    counts = Counter(r.product_id for r in lines)
    n = len(lines)
    got = {r.product_id: r.lines_estimate for r in jobs.approx_top_products(spark, small).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - counts[pid]) <= 0.05 * counts[pid]


def test_sampled_revenue_within_bound(spark, small):
    fact = jobs.star(spark, small).fact_order_lines
    n, total, sq = fact.agg(F.count("*"), F.sum("sales"), F.sum(F.col("sales") * F.col("sales"))).first()
    f = 0.01
    r = jobs.sampled_revenue_estimate(spark, small).first()
    assert abs(r.sampled_lines - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert abs(r.revenue_estimate - float(total)) <= 4 * math.sqrt((1 - f) / f * float(sq))


def test_product_affinity_equals_brute_force(spark, small):
    baskets = {}
    for r in jobs.read_order_extract(spark, small).select("order_id", "product_id").collect():
        baskets.setdefault(r.order_id, set()).add(r.product_id)
    single, pairs = Counter(), Counter()
    for items in baskets.values():
        single.update(items)
        pairs.update(combinations(sorted(items), 2))
    expected = {(a, b, c, single[a], single[b]) for (a, b), c in pairs.items() if c >= 3}
    got = {tuple(r) for r in jobs.product_affinity(spark, small).collect()}
    assert got == expected
