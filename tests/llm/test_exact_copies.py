import duckdb
from pyspark.sql import functions as F

from starloom.llm.exact_copies import exact_copies, follow_digests
from starloom.llm.jobs import DOCUMENT_COPIES_SQL, document_copies


def expected(rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(text or "", []).append(key)
    return sorted((k, max(groups[t or ""]), len(groups[t or ""]), k == max(groups[t or ""])) for k, t in rows)


def found(copies):
    return sorted((r["id"], r["keep_id"], r["group_size"], r["kept"]) for r in copies.collect())


ROWS = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, ""), (6, "a "), (7, "é"), (8, "e\u0301"), (9, "x" * 200_000),
        (10, "x" * 200_000), (11, "b"), (11, "b")]


def test_the_largest_id_of_equal_texts_stays(documents):
    assert found(exact_copies(documents(*ROWS))) == expected(ROWS)


def test_texts_that_share_a_digest_are_told_apart(documents):
    same_length = F.length(F.coalesce("text", F.lit(""))).cast("string")
    assert found(exact_copies(documents(*ROWS), digest=same_length)) == expected(ROWS)


def test_state_continues_when_new_files_arrive(spark, scratch):
    def arrive(*ids):
        spark.createDataFrame([(i, "d", "") for i in ids], "id long, digest string, located string").coalesce(
            1).write.mode("append").parquet(f"{scratch}/in")
        return [tuple(r) for r in follow_digests(spark, f"{scratch}/in", f"{scratch}/index").collect()]
    assert arrive(3, 1) == [("d", 3, "", 2)]
    assert arrive(2) == [("d", 3, "", 3)]
    assert arrive(7) == [("d", 7, "", 4)]


def test_the_named_job_returns_what_its_sql_states(spark, small):
    duckdb.sql(f"CREATE OR REPLACE TEMP VIEW documents AS SELECT * FROM '{small}/documents.parquet'")
    stated = duckdb.sql(DOCUMENT_COPIES_SQL).fetchall()
    got = document_copies(spark, small).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(stated)
