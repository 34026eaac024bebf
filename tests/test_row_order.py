"""Reports come in the order in which a reader wants them; a minus marks columns that fall."""

import pytest

from starloom import jobs


@pytest.mark.parametrize("name, order", [
    ("sales_by_region", ["-total_sales", "region"]),
    ("sales_by_year", ["year"]),
    ("loss_making_subcategories", ["total_profit", "category", "sub_category"]),
    ("discount_by_category", ["-avg_discount_pct", "category"]),
    ("category_share_by_region", ["region", "-share_pct", "category"]),
    ("cohort_activity", ["cohort_year", "order_year"]),
    ("cumulative_sales_by_month", ["year", "month_num"]),
    ("discount_level_profit", ["discount_pct"]),
    ("monthly_sales_by_category", ["year", "month_num", "category"]),
    ("order_size_distribution", ["lines_per_order"]),
    ("order_value_by_segment", ["segment"]),
    ("sales_by_segment", ["-total_sales", "segment"]),
    ("sales_by_ship_mode", ["ship_mode", "year"]),
    ("sales_by_state", ["-total_sales", "region", "state"]),
    ("ship_date_outliers", ["source_row_id"]),
    ("shipping_days_by_mode", ["ship_mode"]),
    ("weekend_vs_weekday_sales", ["year", "is_weekend"]),
    ("yoy_growth_by_region", ["region", "year"]),
])
def test_reports_are_sorted(spark, small, name, order):
    rows = getattr(jobs, name)(spark, small).collect()
    expected = rows
    for column in reversed(order):
        expected = sorted(expected, key=lambda r: r[column.lstrip("-")], reverse=column.startswith("-"))
    assert len(rows) > 1 and rows == expected
