"""Closest names by edit distance, found through an index of deletion variants.

If two names are at most k edits apart, the halves of one stand against two parts of
the other, and one of these pairs is at most k // 2 edits apart. Such a pair becomes
equal when up to k // 2 characters are left out of either side. Names are therefore filed
under all these variants of their halves and joined by equality; candidates are then
compared whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_unicode


def comparable(name: Column) -> Column:
    """A name without surrounding white space, in lower case."""
    return F.lower(strip_unicode(name))


def with_deletions(texts: Column, edits: int) -> Column:
    """An array of texts, and of each all that is left when up to ``edits`` characters are taken out."""
    shorter = lambda t: F.when(F.length(t) > 0, F.transform(
        F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(t.substr(F.lit(1), i - 1), t.substr(i + 1, F.length(t)))
    )).otherwise(F.array(t))
    for _ in range(edits):
        texts = F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, shorter))))
    return texts


def _filed(names: DataFrame, heads: Column, tails: Column, edits: int) -> DataFrame:
    """(name, key) for every deletion variant of the given first and last parts of a name."""
    keyed = lambda side, parts: F.transform(with_deletions(parts, edits), lambda v: F.xxhash64(F.lit(side), v))
    return names.select("name", F.explode(F.array_distinct(F.concat(keyed(0, heads), keyed(1, tails)))).alias("key"))


def closest_names(names: DataFrame, known: DataFrame, max_edits: int = 2) -> DataFrame:
    """(name, known_name, edits): the known names with the fewest edits, if at most ``max_edits``.

    Both inputs have one column ``name`` of distinct, comparable names. Ties give a row each.
    """
    half, length = max_edits // 2, F.length("name")
    middle = F.floor(length / 2).cast("int")
    own = _filed(known, F.array(F.col("name").substr(F.lit(1), middle)),
                 F.array(F.col("name").substr(middle + 1, length)), half)
    # A known name is up to max_edits longer or shorter; its middle may stand half an edit distance off.
    clip = lambda n: F.least(F.greatest(n, F.lit(0)), length).cast("int")
    around = F.sequence(clip(F.floor((length - max_edits) / 2) - half), clip(F.ceil((length + max_edits) / 2) + half))
    asked = _filed(names, F.transform(around, lambda n: F.col("name").substr(F.lit(1), n)),
                   F.transform(around, lambda n: F.col("name").substr(length - n + 1, n)), half)
    pairs = asked.join(own.withColumnRenamed("name", "known_name"), "key").select("name", "known_name").distinct()
    near = pairs.withColumn("edits", F.levenshtein("name", "known_name", max_edits)).where("edits >= 0")
    least = near.groupBy("name").agg(F.min("edits").alias("edits"))
    return near.join(least, ["name", "edits"]).select("name", "known_name", "edits")


def suggest_products(resolution: DataFrame, dim_product: DataFrame, max_edits: int = 2) -> DataFrame:
    """The product with the closest name for every name in the feed that matches none.

    ``resolution`` is what ``enrich.entry_resolution`` returns. White space around names and
    their case do not count; of equally close products, the one with the highest key is taken.
    """
    wanted = resolution.where((F.col("resolved_by") == "none") & F.col("given_name").isNotNull()).groupBy(
        "given_name").agg(F.count(F.lit(1)).alias("entries"), F.sum(F.col("notes").cast("bigint")).alias("notes"))
    wanted = wanted.withColumn("name", comparable(F.col("given_name")))
    products = dim_product.groupBy(comparable(F.col("product_name")).alias("known_name")).agg(
        F.max("product_key").alias("product_key"))
    found = (closest_names(wanted.select("name").distinct(), products.select(F.col("known_name").alias("name")), max_edits)
             .join(products, "known_name").groupBy("name")
             .agg(F.max("product_key").alias("product_key"), F.min("edits").cast("int").alias("edits"))
             .join(dim_product.select("product_key", "product_name"), "product_key"))
    return wanted.join(found, "name", "left").select(
        "given_name", "entries", "notes", "product_key", "product_name", "edits")
