"""starloom: a retail star-schema warehouse built on Spark DataFrames.

Flat order-line extracts become a star schema (calendar, customer, product,
geography and ship-mode dimensions around one fact table) with stable dense
surrogate keys. Later extracts are upserted onto the stored star, a nested JSON
note feed enriches products, integrity checks replace database constraints,
and business reports read the stored tables.

Layout:
    functions/  column expressions (dates, text, measures)
    operators/  reusable DataFrame operators (first-row-wins, dense keys, upserts, sketches)
    sources/    extract and feed readers, the versioned warehouse store
    plans/      load jobs, checks and reports, each DataFrame in, DataFrame out
    streaming/  Structured Streaming versions of the loads
    jobs        one entry per named job, taking (spark, folder of input tables)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
