"""Named jobs, each taking (spark, folder of input tables) and returning a DataFrame.

The folder holds ``order_lines``, ``order_line_updates`` and ``note_feed_files``
as Parquet. Jobs that report on the star load it once per session into a
warehouse under the shared work folder (``spark.checkpoint.dir``) and read the
stored tables from there, as a reporting team would after the nightly load.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession

from .plans import reports
from .plans.star import Star, load_star, load_star_incremental, open_star
from .session import partitions_for, work_dir
from .sources.extract import read_extract_table
from .sources.warehouse import Warehouse

_lock = threading.Lock()
_loaded: set[str] = set()


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def input_state(spark: SparkSession, folder: str) -> str:
    """Time and size of the input tables, which change when a table is replaced."""
    path_of, conf, found = spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration(), []
    for name in ("order_lines", "order_line_updates", "note_feed_files"):
        path = path_of(table_path(folder, name))
        store = path.getFileSystem(conf)
        if store.exists(path):
            status = store.getFileStatus(path)
            found.append(f"{name}:{status.getModificationTime()}:{status.getLen()}")
    return ",".join(found)


def warehouse_root(spark: SparkSession, folder: str, purpose: str) -> str:
    """A warehouse folder for one state of an input folder and purpose, private to this application."""
    tag = hashlib.sha1(f"{folder.rstrip('/')} {input_state(spark, folder)}".encode("utf-8")).hexdigest()[:12]
    app = spark.sparkContext.applicationId
    return f"{work_dir(spark)}/starloom/{app}/{purpose}-{tag}"


def star_root(spark: SparkSession, folder: str, with_updates: bool = False, purpose: str = "") -> str:
    """Load the star from ``folder`` (once per session and purpose) and return its warehouse root."""
    purpose = purpose or ("star-updated" if with_updates else "star")
    root = warehouse_root(spark, folder, purpose)
    with _lock:
        if root in _loaded:
            return root
        wh = Warehouse(spark, root)
        if wh.current_load() is None:
            load_star(spark, read_extract_table(spark, table_path(folder, "order_lines")), root,
                      load_id="L000001")
        if with_updates and wh.current_load() == "L000001":
            load_star_incremental(spark, read_extract_table(
                spark, table_path(folder, "order_line_updates")), root, load_id="L000002")
        _loaded.add(root)
        return root


def star(spark: SparkSession, folder: str, with_updates: bool = False) -> Star:
    return open_star(Warehouse(spark, star_root(spark, folder, with_updates)))


def _report(fn, **params):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(star(spark, folder), **params)
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


total_revenue = _report(reports.total_revenue)
order_count = _report(reports.order_count)
discount_by_category = _report(reports.discount_by_category)
sales_by_region = _report(reports.sales_by_region)
sales_by_year = _report(reports.sales_by_year)
top_products = _report(reports.top_products)
loss_making_subcategories = _report(reports.loss_making_subcategories)
placed_vs_shipped = _report(reports.placed_vs_shipped)
placed_vs_shipped_by_year = _report(reports.placed_vs_shipped_by_year)
sales_by_segment = _report(reports.sales_by_segment)
order_value_by_segment = _report(reports.order_value_by_segment)
shipping_days_by_mode = _report(reports.shipping_days_by_mode)
ship_date_outliers = _report(reports.ship_date_outliers)
monthly_sales_by_category = _report(reports.monthly_sales_by_category)
sales_by_state = _report(reports.sales_by_state)
sales_by_ship_mode = _report(reports.sales_by_ship_mode)
top_customers = _report(reports.top_customers)
customer_recency_frequency = _report(reports.customer_recency_frequency)
yoy_growth_by_region = _report(reports.yoy_growth_by_region)
cumulative_sales_by_month = _report(reports.cumulative_sales_by_month)
weekend_vs_weekday_sales = _report(reports.weekend_vs_weekday_sales)
quarterly_sales_by_region = _report(reports.quarterly_sales_by_region)
discount_level_profit = _report(reports.discount_level_profit)
order_totals = _report(reports.order_totals)
order_size_distribution = _report(reports.order_size_distribution)
cohort_activity = _report(reports.cohort_activity)
category_share_by_region = _report(reports.category_share_by_region)
reconcile_totals = _report(reports.reconcile_totals)


def _table(name: str, with_updates: bool = False):
    from .tables import SPECS, conform

    def run(spark: SparkSession, folder: str) -> DataFrame:
        return conform(star(spark, folder, with_updates)[name], SPECS[name])
    run.__name__ = name
    run.__doc__ = f"The stored {name} table after the full load of the extract."
    return run


dim_date = _table("dim_date")
dim_customer = _table("dim_customer")
dim_product = _table("dim_product")
dim_geography = _table("dim_geography")
dim_ship_mode = _table("dim_ship_mode")
fact_order_lines = _table("fact_order_lines")


# -- extract audits -----------------------------------------------------------

_assessed: dict[tuple[str, str, str], DataFrame] = {}


def assessed_extract(spark: SparkSession, folder: str, name: str = "order_lines") -> DataFrame:
    """The validated extract (checkpointed once per session)."""
    from .sources.extract import assess_extract
    key = (spark.sparkContext.applicationId, f"{folder} {input_state(spark, folder)}", name)
    with _lock:
        if key not in _assessed:
            lines = read_extract_table(spark, table_path(folder, name))
            with partitions_for(spark, lines.count()):
                _assessed[key] = assess_extract(lines)
        return _assessed[key]


def read_order_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines, one per valid row id."""
    from .sources.extract import valid_lines
    return valid_lines(assessed_extract(spark, folder))


def validate_order_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine findings: one row per failing (row_id, column) with the reason."""
    from .sources.extract import rejected_values
    return rejected_values(assessed_extract(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls and empty strings per column of the raw extract."""
    from .sources.extract import null_counts as counts
    return counts(read_extract_table(spark, table_path(folder, "order_lines")))


def duplicate_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row ids delivered more than once and whether the copies agree."""
    from .sources.extract import duplicate_source_rows as dups
    return dups(assessed_extract(spark, folder))


def ambiguous_natural_keys(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.checks import ambiguous_natural_keys as find
    return find(read_order_extract(spark, folder))


def attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.checks import attribute_conflicts as find
    return find(read_order_extract(spark, folder))


def unresolved_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Update lines whose customer, product, place or ship mode the stored star lacks."""
    from .plans.checks import unresolved_lookups as count
    from .sources.extract import valid_lines
    return count(star(spark, folder), valid_lines(assessed_extract(spark, folder, "order_line_updates")))


# -- loads and their outcomes -------------------------------------------------

def load_star_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row count per table of the full load."""
    from .plans.star import _counts
    from .tables import STAR_TABLES
    wh = Warehouse(spark, star_root(spark, folder))
    return _counts(wh, {t.name: "L000001" for t in STAR_TABLES})


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys inserted, updated, unchanged or untouched per table by the second load."""
    from .plans.star import LOAD_REPORT
    wh = Warehouse(spark, star_root(spark, folder, with_updates=True))
    return wh.read(LOAD_REPORT, "L000002")


insert_missing_dates = _table("dim_date", with_updates=True)
upsert_customers = _table("dim_customer", with_updates=True)
upsert_products = _table("dim_product", with_updates=True)
upsert_geography = _table("dim_geography", with_updates=True)
incremental_fact = _table("fact_order_lines", with_updates=True)


def _before_after(spark: SparkSession, folder: str) -> tuple[Star, Star]:
    wh = Warehouse(spark, star_root(spark, folder, with_updates=True))
    return open_star(wh, "L000001"), open_star(wh, "L000002")


def fact_changes_between_extracts(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.changes import fact_changes
    before, after = _before_after(spark, folder)
    return fact_changes(before.fact_order_lines, after.fact_order_lines)


def segment_changes_between_extracts(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.changes import segment_changes
    before, after = _before_after(spark, folder)
    return segment_changes(before.dim_customer, after.dim_customer)


def restated_months(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.changes import restated_months as restated
    before, after = _before_after(spark, folder)
    return restated(before.fact_order_lines, after.fact_order_lines)


def rollback_star(spark: SparkSession, folder: str, load_no: int = 1) -> DataFrame:
    """The star after going back from the second load to load ``load_no``, with its dimension rows."""
    from .plans.history import roll_back
    from .streaming.orders import star_lines
    wh = Warehouse(spark, star_root(spark, folder, with_updates=True, purpose="star-rolled-back"))
    roll_back(wh, load_no)
    return star_lines(open_star(wh)).select(
        "source_row_id", "order_line_key", "order_id", "order_date", "ship_date", "customer_key", "customer_id",
        "segment", "product_key", "product_id", "product_name", "sub_category", "geography_key", "postal_code",
        "city", "region", "ship_mode_key", "ship_mode", "sales", "quantity")


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Table versions and row counts after both extracts and the note feed were loaded."""
    from .plans.history import load_history as history
    from .plans.notes_load import load_product_notes as load_notes
    wh = Warehouse(spark, star_root(spark, folder, with_updates=True, purpose="all-loads"))
    with _lock:
        if wh.current_load() == "L000002":
            load_notes(spark, _feed(spark, folder), wh.table("dim_product"), wh.root)
    return history(wh)


def expire_loads(spark: SparkSession, folder: str, keep: int = 2) -> DataFrame:
    """The loads that are left, with their tables, after all but the ``keep`` newest of three expired."""
    from .plans.history import expire_loads as expire
    from .plans.history import load_history as history
    from .plans.notes_load import load_product_notes as load_notes
    wh = Warehouse(spark, star_root(spark, folder, with_updates=True, purpose=f"newest-{keep}-loads"))
    with _lock:
        if wh.current_load() == "L000002":
            load_notes(spark, _feed(spark, folder), wh.table("dim_product"), wh.root)
        expire(wh, keep)
    return history(wh).select("load_no", "table_name", "rows")


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rows stored and set aside by one build from both extracts and the note feed."""
    from .plans.build import build_warehouse as build
    lines, updates = (read_extract_table(spark, table_path(folder, t)) for t in ("order_lines", "order_line_updates"))
    return build(spark, lines, updates, _feed(spark, folder), warehouse_root(spark, folder, "built"))


def refresh_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The stored monthly sales summary after the later extract was loaded and the summary refreshed."""
    from .plans.summary import refresh_sales_summary as refresh
    wh = Warehouse(spark, star_root(spark, folder, purpose="summarized"))
    with _lock:
        if wh.current_load() == "L000001":
            refresh(wh)
            load_star_incremental(spark, read_extract_table(spark, table_path(folder, "order_line_updates")), wh)
        return refresh(wh)


def distinct_order_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and customers for every mix of year, month, region, category and segment."""
    from .plans.order_cube import distinct_order_cube as cube
    with _lock:
        wh = Warehouse(spark, warehouse_root(spark, folder, "order-cube"))
        if wh.current_load() is None:
            load_star(spark, read_extract_table(spark, table_path(folder, "order_lines")), wh)
        return cube(wh)


def look_up_order_lines(spark: SparkSession, folder: str, lookups: list[tuple[str, object]] | None = None) -> DataFrame:
    """Order lines that have a value in a column, such as a customer or an order, from few files of the fact."""
    from .plans.lookups import look_up_lines
    return look_up_lines(Warehouse(spark, star_root(spark, folder, purpose="lookups")), lookups)


def answer_sql_questions(spark: SparkSession, folder: str, questions: dict[str, str] | None = None) -> DataFrame:
    """Answers to business questions written in SQL over the stored star, one row per cell."""
    from .plans.questions import answer_questions
    return answer_questions(Warehouse(spark, star_root(spark, folder)), questions)


# -- enrichment ---------------------------------------------------------------

def _feed(spark: SparkSession, folder: str) -> DataFrame:
    from .sources.feed import read_feed_table
    return read_feed_table(spark, table_path(folder, "note_feed_files"))


def read_note_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One row per note of every readable feed file, raw values, in feed order."""
    from .sources.feed import feed_notes
    return feed_notes(_feed(spark, folder)).orderBy("file_name", "entry_pos", "note_pos")


def feed_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files that are not one JSON array, with the reason."""
    from .sources.feed import rejected_files
    return rejected_files(_feed(spark, folder))


def notes_root(spark: SparkSession, folder: str) -> str:
    """Run the enrichment load once per session; return its warehouse root."""
    from .plans.enrich import DEFAULT_AS_OF
    from .plans.notes_load import load_product_notes
    root = warehouse_root(spark, folder, "notes")
    with _lock:
        if root in _loaded:
            return root
    dim_product = star(spark, folder).dim_product
    wh = Warehouse(spark, root)
    if wh.current_load() is None:
        load_product_notes(spark, _feed(spark, folder), dim_product, root, DEFAULT_AS_OF, load_id="L000001")
    with _lock:
        _loaded.add(root)
    return root


def _notes_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return Warehouse(spark, notes_root(spark, folder)).table(name)


def load_product_notes(spark: SparkSession, folder: str) -> DataFrame:
    """The product notes table after the enrichment load (as of 2024-01-01)."""
    return _notes_table(spark, folder, "dim_product_recommendations")


def product_note_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed note the enrichment load skipped, with the reason."""
    return _notes_table(spark, folder, "quarantine_notes")


def feed_entry_resolution(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.enrich import entry_resolution
    from .sources.feed import feed_entries
    return entry_resolution(feed_entries(_feed(spark, folder)), star(spark, folder).dim_product)


def suggest_note_products(spark: SparkSession, folder: str, max_edits: int = 2) -> DataFrame:
    """The product with the closest name for every feed name that matches no product."""
    from .plans.name_matches import suggest_products
    return suggest_products(feed_entry_resolution(spark, folder), star(spark, folder).dim_product, max_edits)


def notes_by_type(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.enrich import notes_by_type as count
    return count(load_product_notes(spark, folder))


def noted_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.enrich import noted_product_sales as sales
    s = star(spark, folder)
    return sales(load_product_notes(spark, folder), s.dim_product, s.fact_order_lines)


def enrichment_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Products that lack notes of some type, best sellers first."""
    from .plans.enrich import enrichment_worklist as worklist
    s = star(spark, folder)
    return worklist(load_product_notes(spark, folder), s.dim_product, s.fact_order_lines)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per table and rule over the loaded star and notes; all zero when sound."""
    from .plans.checks import constraint_violations as check
    return check(star(spark, folder), load_product_notes(spark, folder))


# -- estimates, affinity and models -------------------------------------------

def _star_job(fn_name: str, module: str, **params):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        import importlib
        fn = getattr(importlib.import_module(f".plans.{module}", __package__), fn_name)
        return fn(star(spark, folder), **params)
    run.__name__ = fn_name
    return run


approx_orders_by_year = _star_job("approx_orders_by_year", "estimates")
approx_customers_by_region = _star_job("approx_customers_by_region", "estimates")
approx_days_to_ship_quantiles = _star_job("approx_days_to_ship_quantiles", "estimates")
sampled_revenue_estimate = _star_job("sampled_revenue_estimate", "estimates")
forecast_monthly_sales = _star_job("forecast_monthly_sales", "models")
predict_loss_lines = _star_job("predict_loss_lines", "models")
customer_segmentation = _star_job("customer_segmentation", "models")


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids on at least 1% of valid lines, with their line counts."""
    from .plans.estimates import approx_top_products as top
    return top(read_order_extract(spark, folder))


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of product ids ordered together in at least three orders."""
    from .plans.affinity import product_affinity as pairs
    return pairs(read_order_extract(spark, folder))


def write_star_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact as laid out: partitioned by order year, clustered by date and keys."""
    from pyspark.sql import functions as F
    from .tables import FACT_ORDER_LINES
    fact = star(spark, folder).fact_order_lines
    return fact.select(F.col("order_year").cast("smallint").alias("order_year"), *FACT_ORDER_LINES.columns)


# -- streams ------------------------------------------------------------------

def _stream_path(folder: str, name: str) -> tuple[str, str]:
    """A file-stream path (glob) and base path for one stored table file."""
    base = folder.rstrip("/")
    return f"{base}/{name}.parque[t]", base


def _run_stream(spark: SparkSession, folder: str, purpose: str, start) -> Warehouse:
    root = warehouse_root(spark, folder, purpose)
    with _lock:
        done = root in _loaded
    if not done:
        query = start(root, f"{root}/_checkpoint")
        query.awaitTermination()
        with _lock:
            _loaded.add(root)
    return Warehouse(spark, root)


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, lines and orders per order date, kept current as extract lines stream in."""
    from .streaming.orders import read_stream, run_daily_revenue
    path, base = _stream_path(folder, "order_lines")
    wh = _run_stream(spark, folder, "stream-daily", lambda root, ck: run_daily_revenue(
        spark, read_stream(spark, path, base), root, ck))
    return wh.table("daily_revenue")


def stream_order_lines_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """The star kept current from streamed extract lines, shown by natural keys."""
    from .streaming.orders import open_stream_star, read_stream, run_star_stream, star_lines
    path, base = _stream_path(folder, "order_lines")
    wh = _run_stream(spark, folder, "stream-star", lambda root, ck: run_star_stream(
        spark, read_stream(spark, path, base), root, ck))
    return star_lines(open_stream_star(spark, wh.root)).select(
        "source_row_id", "order_id", "order_date", "ship_date", "customer_id", "product_id", "product_name",
        "postal_code", "city", "ship_mode", "sales", "quantity", "discount", "profit", "days_to_ship")


def stream_updates_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The later extract streamed onto the stored star, shown by natural keys."""
    from .streaming.orders import open_stream_star, read_stream, run_star_stream, star_lines
    path, base_path = _stream_path(folder, "order_line_updates")
    base = star(spark, folder)
    wh = _run_stream(spark, folder, "stream-updates", lambda root, ck: run_star_stream(
        spark, read_stream(spark, path, base_path), root, ck, base=base))
    return star_lines(open_stream_star(spark, wh.root)).select(
        "source_row_id", "order_id", "order_date", "ship_date", "customer_id", "segment", "product_id",
        "product_name", "sub_category", "ship_mode", "quantity", "sales")


def stream_note_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The notes table kept equal to the batch enrichment load as feed files stream in."""
    from .streaming.feed import read_feed_stream, run_note_stream
    path, base = _stream_path(folder, "note_feed_files")
    dim_product = star(spark, folder).dim_product
    wh = _run_stream(spark, folder, "stream-notes", lambda root, ck: run_note_stream(
        spark, read_feed_stream(spark, path, base), dim_product, root, ck))
    return wh.table("dim_product_recommendations").select(
        "product_key", "recommendation_type", "source_url", "recommendation_text", "recommendation_date")
