from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.keyed import dense_keys, keep_first, merge_keyed


def test_dense_keys_match_row_number_under_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("ord"))
    expected = {r.ord: r.k for r in df.select("ord", F.row_number().over(Window.orderBy("ord")).alias("k")).collect()}
    for parts in (1, 3, 13):
        got = {r.ord: r.k for r in dense_keys(df.repartition(parts), ["ord"], "k", start=0).collect()}
        assert got == expected
    shifted = dense_keys(df, ["ord"], "k", start=100)
    assert shifted.agg(F.min("k"), F.max("k")).first() == (101, 5100)


def test_keep_first_takes_lowest_ordinal(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", 2, "z")], "k string, o long, v string")
    got = {r.k: (r.first_row_id, r.v) for r in keep_first(df, ["k"], "o", ["v"]).collect()}
    assert got == {"a": (1, "y"), "b": (2, "z")}


def test_keep_first_combines_rows_in_hash_maps_without_sorting_them(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y")], "k string, o long, v string")
    plan = keep_first(df, ["k"], "o", ["v"])._jdf.queryExecution().sparkPlan().toString()
    rows_first_reach = plan.strip().splitlines()[-2]
    assert "HashAggregate(keys=[k" in rows_first_reach and "partial_min(o" in rows_first_reach


def test_keep_first_compares_attributes_where_ordinals_tie_or_are_null(spark):
    df = spark.createDataFrame([("a", 1, "y"), ("a", 1, "x"), ("b", None, "w"), ("b", 2, "z"), ("c", None, None),
                                (None, 5, "n")], "k string, o long, v string")
    got = {r.k: (r.first_row_id, r.v) for r in keep_first(df, ["k"], "o", ["v"]).collect()}
    least = df.groupBy("k").agg(F.min(F.struct("o", "v")).alias("m")).select("k", "m.*").collect()
    assert got == {r.k: (r.o, r.v) for r in least}


def test_merge_keeps_keys_and_labels_outcomes(spark):
    stored = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "z")], "key long, nk string, v string")
    batch = spark.createDataFrame([("b", "y", 10), ("c", "changed", 11), ("e", "n2", 13), ("d", "n1", 12)],
                                  "nk string, v string, o long")
    got = {r.nk: (r.key, r.v, r._outcome) for r in merge_keyed(stored, batch, ["nk"], ["v"], "key", "o").collect()}
    assert got == {"a": (1, "x", "untouched"), "b": (2, "y", "unchanged"), "c": (3, "changed", "updated"),
                   "d": (4, "n1", "inserted"), "e": (5, "n2", "inserted")}
    kept = {r.nk: r.v for r in merge_keyed(stored, batch, ["nk"], ["v"], "key", "o", overwrite=False).collect()}
    assert kept["c"] == "z"


def test_merge_of_many_rows_numbers_new_keys_in_order(spark):
    stored = spark.createDataFrame([(i, f"k{i}", f"v{i}") for i in range(1, 50)], "key long, nk string, v string")
    batch = spark.createDataFrame([(f"k{i}", f"w{i % 3}", 100 - i) for i in range(40, 70)],
                                  "nk string, v string, o long")
    expected = ([(i, f"k{i}", f"v{i}", "untouched") for i in range(1, 40)]
                + [(i, f"k{i}", f"w{i % 3}", "updated") for i in range(40, 50)]
                + [(50 + n, f"k{i}", f"w{i % 3}", "inserted") for n, i in enumerate(range(69, 49, -1))])
    assert sorted(map(tuple, merge_keyed(stored, batch, ["nk"], ["v"], "key", "o").collect())) == sorted(expected)
    # Part of a table: new keys still follow the highest of the whole.
    part = merge_keyed(stored.where("key >= 40"), batch, ["nk"], ["v"], "key", "o", top=500)
    assert part.where("_outcome = 'inserted'").select("key").toPandas()["key"].agg(["min", "max"]).tolist() == [501, 520]
