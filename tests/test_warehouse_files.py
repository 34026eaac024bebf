from pyspark.sql import functions as F

from starloom.sources.warehouse import Warehouse


def test_rows_name_their_files_without_a_pattern_match_each(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write(spark.range(6).withColumn("year", F.col("id") % 3), "t", "L000001", partition_by=["year"])
    named = wh.read("t", "L000001", file_col="_file")
    assert {r[0] for r in named.select("_file").distinct().collect()} == set(wh.files("t", "L000001"))
    assert "regexp" not in named._jdf.queryExecution().executedPlan().toString()
