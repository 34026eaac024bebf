"""How corpus filters interact: what each one removes at every place in every order.

A document's failures are one bit mask, and what happens to it in any order of the
filters follows from that mask alone. Documents are therefore counted per part and
mask, and all orders are worked out on these few counts.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.keyed import materialize
from .byte_scan import count_column

SYMBOLS = "#$%&*|"


def text_filters(counts: str = "counts", least_words: int = 200, distinct_share: int = 50,
                 capital_share: int = 2) -> dict[str, Column]:
    """Failure conditions on the counts of a text; shares are percentages.

    A: too few words; B: too few of them distinct; C: too many capitals; D: holds a
    symbol of markup or code.
    """
    of = lambda name: F.col(f"{counts}.{name}")
    return {"A": of("words") < least_words, "B": 100 * of("distinct") < distinct_share * of("words"),
            "C": 100 * of("capitals") > capital_share * of("points"), "D": of("symbols") > 0}


def marked_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     part_col: str = "source") -> DataFrame:
    """(id, part, digest, mask) per row, where bit n of ``mask`` is set if the n-th text filter fails.

    ``id`` is a struct in which null ids come after all others. Null texts and parts
    count as empty.
    """
    rows = docs.select(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("value")).alias("id"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = rows.select("id", "part", F.sha2("text", 256).alias("digest"),
                          count_column("text", SYMBOLS).alias("counts"))
    bits = [F.when(fails, 1 << n).otherwise(0) for n, fails in enumerate(text_filters().values())]
    return materialize(counted.select("id", "part", "digest", reduce(Column.__add__, bits).alias("mask")))


def with_repeats(marked: DataFrame, bit: int) -> DataFrame:
    """Set ``bit`` in the mask of rows whose text some smaller id has as well.

    The smallest id of every digest is joined back on id and digest, so a text with
    very many copies is never gathered in one task.
    """
    firsts = marked.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    return marked.join(firsts, ["id", "digest"], "left").select(
        "id", "part", (F.col("mask") + F.when(F.col("first"), 0).otherwise(bit)).alias("mask"))


def count_masks(masked: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(part, mask, n, good, toxic): documents per combination, and how many are labelled good or toxic.

    A document with several labels is good or toxic if one of them says so.
    """
    known = labels.where(F.col(id_col).isNotNull()).groupBy(
        F.struct(F.lit(False).alias("unnamed"), F.col(id_col).alias("value")).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return masked.join(known, "id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def audit_orders(counts: DataFrame, letters: str) -> DataFrame:
    """One row per part, order of the filters and step, from counts per failure mask.

    ``letters`` names the filters by the bits of the masks. Steps say how many documents are
    left (kept), go (removed), would fail but are gone already (redundant), and fail this
    filter alone (unique_fails); of those that go, how many are labelled good or toxic;
    and how many the filter removes in all orders together (shapley).
    """
    spark, size = counts.sparkSession, len(letters)
    steps = spark.createDataFrame(
        [("".join(order), at + 1, sum(1 << letters.index(f) for f in order[:at]), letters.index(letter))
         for order in permutations(letters) for at, letter in enumerate(order)],
        "filter_order string, step int, before int, filter int")
    # A filter with a set of others before it is one situation, however these are ordered.
    number = F.explode(F.sequence(F.lit(0), F.lit((size << size) - 1)))
    placed = counts.withColumn("number", number).withColumn("filter", (F.col("number") % size).cast("int")).withColumn(
        "before", F.floor(F.col("number") / size).cast("int"))
    own = F.expr("shiftleft(1, filter)")
    fails, gone = F.col("mask").bitwiseAND(own) != 0, F.col("mask").bitwiseAND(F.col("before")) != 0
    total = lambda value, where: F.coalesce(F.sum(F.when(where, F.col(value))), F.lit(0))
    share = F.when(fails, F.col("n") * F.floor(F.lit(factorial(size)) / F.greatest(F.bit_count("mask"), F.lit(1))))
    situations = placed.where(F.col("before").bitwiseAND(own) == 0).groupBy("part", "before", "filter").agg(
        total("n", ~fails & ~gone).alias("kept"), total("n", fails & ~gone).alias("removed"),
        total("n", fails & gone).alias("redundant"), total("n", F.col("mask") == own).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"), total("toxic", fails & ~gone).alias("toxic_lost"),
        F.coalesce(F.sum(share), F.lit(0)).cast("long").alias("shapley"))
    return situations.join(F.broadcast(steps), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """``audit_orders`` of the four text filters (A to D) and of repeated texts (E), per part.

    Null texts are empty, null parts the empty string, and null ids come last. Rows with
    equal id and text repeat no smaller id. An empty table gives no rows; other columns
    are ignored.
    """
    masked = with_repeats(marked_documents(docs, id_col, text_col, part_col), 1 << 4)
    return audit_orders(count_masks(masked, labels, id_col), "ABCDE")
