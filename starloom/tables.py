"""Typed declarations of the stored star tables.

Each table has an explicit schema (columns carry a description in their
metadata), a surrogate key, a natural key and the foreign keys it holds. Parquet
enforces none of these; ``plans.checks`` verifies them as Spark jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _f(name: str, dtype: T.DataType, comment: str = "") -> T.StructField:
    return T.StructField(name, dtype, True, metadata={"comment": comment} if comment else {})


MONEY = T.DecimalType(12, 4)
FRACTION = T.DecimalType(5, 4)
SUM_MONEY = T.DecimalType(38, 4)

# Columns of the flat order-line extract, in export order.
EXTRACT_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name", "sales", "quantity",
    "discount", "profit",
]
EXTRACT_TEXT_COLUMNS = EXTRACT_COLUMNS[1:]

# Header names of the extract when it arrives as CSV text, mapped to our column names.
CSV_HEADERS = {
    "Row ID": "row_id", "Order ID": "order_id", "Order Date": "order_date",
    "Ship Date": "ship_date", "Ship Mode": "ship_mode", "Customer ID": "customer_id",
    "Customer Name": "customer_name", "Segment": "segment", "Country": "country",
    "City": "city", "State": "state", "Postal Code": "postal_code", "Region": "region",
    "Product ID": "product_id", "Category": "category", "Sub-Category": "sub_category",
    "Product Name": "product_name", "Sales": "sales", "Quantity": "quantity",
    "Discount": "discount", "Profit": "profit",
}

RAW_EXTRACT_SCHEMA = T.StructType(
    [_f("row_id", T.LongType(), "line number of the export")]
    + [_f(c, T.StringType()) for c in EXTRACT_TEXT_COLUMNS])

TYPED_LINE_SCHEMA = T.StructType([
    _f("row_id", T.LongType()), _f("order_id", T.StringType()),
    _f("order_date", T.DateType()), _f("ship_date", T.DateType()),
    _f("ship_mode", T.StringType()), _f("customer_id", T.StringType()),
    _f("customer_name", T.StringType()), _f("segment", T.StringType()),
    _f("country", T.StringType()), _f("city", T.StringType()),
    _f("state", T.StringType()), _f("postal_code", T.StringType()),
    _f("region", T.StringType()), _f("product_id", T.StringType()),
    _f("category", T.StringType()), _f("sub_category", T.StringType()),
    _f("product_name", T.StringType()), _f("sales", MONEY),
    _f("quantity", T.ShortType()), _f("discount", FRACTION), _f("profit", MONEY),
])
TYPED_LINE_COLUMNS = [f.name for f in TYPED_LINE_SCHEMA.fields]


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    surrogate_key: str | None
    natural_key: tuple[str, ...]
    foreign_keys: dict[str, str] = field(default_factory=dict)  # column -> parent table
    description: str = ""

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def attributes(self) -> list[str]:
        skip = set(self.natural_key) | {self.surrogate_key}
        return [c for c in self.columns if c not in skip]

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([], self.schema)


DIM_DATE = TableSpec(
    "dim_date",
    T.StructType([
        _f("date_key", T.IntegerType(), "yyyymmdd"),
        _f("full_date", T.DateType()),
        _f("day_of_week", T.ShortType(), "ISO weekday, Monday 1 to Sunday 7"),
        _f("day_name", T.StringType()),
        _f("day_of_month", T.ShortType()),
        _f("day_of_year", T.ShortType()),
        _f("week_of_year", T.ShortType(), "ISO week"),
        _f("month_num", T.ShortType()),
        _f("month_name", T.StringType()),
        _f("quarter", T.ShortType()),
        _f("year", T.ShortType(), "calendar year, not the ISO year"),
        _f("is_weekend", T.BooleanType()),
    ]),
    None, ("full_date",),
    description="Sparse calendar: only dates seen as an order or ship date.")

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    T.StructType([
        _f("customer_key", T.LongType()), _f("customer_id", T.StringType()),
        _f("customer_name", T.StringType()), _f("segment", T.StringType()),
    ]),
    "customer_key", ("customer_id",), description="One row per customer id; type 1 overwrite.")

DIM_PRODUCT = TableSpec(
    "dim_product",
    T.StructType([
        _f("product_key", T.LongType()), _f("product_id", T.StringType()),
        _f("product_name", T.StringType()), _f("category", T.StringType()),
        _f("sub_category", T.StringType()),
    ]),
    "product_key", ("product_id", "product_name"),
    description="Keyed by id and name together: one id can carry several names.")

DIM_GEOGRAPHY = TableSpec(
    "dim_geography",
    T.StructType([
        _f("geography_key", T.LongType()), _f("postal_code", T.StringType()),
        _f("city", T.StringType()), _f("state", T.StringType()),
        _f("region", T.StringType()), _f("country", T.StringType()),
    ]),
    "geography_key", ("postal_code", "city"),
    description="Keyed by postal code and city: one code can name several cities.")

DIM_SHIP_MODE = TableSpec(
    "dim_ship_mode",
    T.StructType([_f("ship_mode_key", T.LongType()), _f("ship_mode", T.StringType())]),
    "ship_mode_key", ("ship_mode",), description="One row per distinct ship mode text.")

FACT_ORDER_LINES = TableSpec(
    "fact_order_lines",
    T.StructType([
        _f("order_line_key", T.LongType()), _f("source_row_id", T.LongType()),
        _f("order_id", T.StringType(), "degenerate dimension"),
        _f("order_date_key", T.IntegerType()), _f("ship_date_key", T.IntegerType()),
        _f("customer_key", T.LongType()), _f("product_key", T.LongType()),
        _f("geography_key", T.LongType()), _f("ship_mode_key", T.LongType()),
        _f("sales", MONEY), _f("quantity", T.ShortType()),
        _f("discount", FRACTION, "a fraction, 0 to 0.8"), _f("profit", MONEY),
        _f("days_to_ship", T.ShortType(), "negative if shipped before ordered"),
    ]),
    "order_line_key", ("source_row_id",),
    {"order_date_key": "dim_date", "ship_date_key": "dim_date",
     "customer_key": "dim_customer", "product_key": "dim_product",
     "geography_key": "dim_geography", "ship_mode_key": "dim_ship_mode"},
    description="One row per source line.")

PRODUCT_NOTES = TableSpec(
    "dim_product_recommendations",
    T.StructType([
        _f("recommendation_key", T.LongType()), _f("product_key", T.LongType()),
        _f("recommendation_date", T.DateType(), "load date of the note"),
        _f("recommendation_text", T.StringType()),
        _f("recommendation_type", T.StringType(), "description, use_case or market_segment"),
        _f("source_url", T.StringType()),
    ]),
    "recommendation_key", ("product_key", "recommendation_type", "source_url"),
    {"product_key": "dim_product"}, description="Product notes from the enrichment feed.")

DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, DIM_GEOGRAPHY, DIM_SHIP_MODE)
STAR_TABLES = DIMENSIONS + (FACT_ORDER_LINES,)
ALL_TABLES = STAR_TABLES + (PRODUCT_NOTES,)
SPECS = {t.name: t for t in ALL_TABLES}

# Key of each fact foreign key in its dimension, and the natural key that resolves it.
FACT_LOOKUPS = {
    "customer_key": (DIM_CUSTOMER, ("customer_id",)),
    "product_key": (DIM_PRODUCT, ("product_id", "product_name")),
    "geography_key": (DIM_GEOGRAPHY, ("postal_code", "city")),
    "ship_mode_key": (DIM_SHIP_MODE, ("ship_mode",)),
}


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project and cast ``df`` to the spec's column order and types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name, metadata=f.metadata)
                      for f in spec.schema.fields])
