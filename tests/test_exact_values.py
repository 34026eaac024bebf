"""Values worked out by hand, at the places where rounding, parsing or sampling could slip."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions.measures import pct_of, ratio2
from starloom.plans.affinity import product_affinity
from starloom.sources.extract import DECIMAL_TEXT, INTEGER_TEXT


@pytest.mark.parametrize("part, whole, percent", [
    ("12.3450", "100", 12.35), ("-12.3450", "100", -12.35), ("12.3449", "100", 12.34),
    ("1234499.6", "10000000", 12.34), ("1", "3", 33.33), ("2", "-3", -66.67), ("0", "5", 0.0), ("1", "0", None)])
def test_percentages_are_rounded_once(spark, part, whole, percent):
    row = spark.createDataFrame([(Decimal(part), Decimal(whole))], "p decimal(38,4), w decimal(38,4)")
    assert row.select(pct_of(F.col("p"), F.col("w"))).first()[0] == percent


def test_ratios_of_counts(spark):
    assert spark.range(1).select(ratio2(F.lit(1), F.lit(8)), ratio2(F.lit(5), F.lit(2))).first()[:] == (0.13, 2.5)


def test_numbers_end_where_their_text_ends(spark):
    texts = spark.createDataFrame([("5",), ("5\n",), ("-5.25",), ("5.",), ("",)], "t string")
    assert [r[0] for r in texts.where(F.col("t").rlike(DECIMAL_TEXT)).collect()] == ["5", "-5.25"]
    assert [r[0] for r in texts.where(F.col("t").rlike(INTEGER_TEXT)).collect()] == ["5"]


def test_large_equal_orders_give_pairs_only(spark):
    rows = [(f"o{o}", f"p{p:02}") for o in range(3) for p in range(60)] + [("o0", "rare"), ("o9", None), (None, "p01")]
    pairs = product_affinity(spark.createDataFrame(rows, "order_id string, product_id string")).collect()
    assert len(pairs) == 60 * 59 // 2
    assert tuple(pairs[0]) == ("p00", "p01", 3, 3, 3)
