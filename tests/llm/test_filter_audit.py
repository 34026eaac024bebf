import random
import re

import duckdb
import numpy as np
import pandas as pd

from starloom.llm import jobs
from starloom.llm.byte_scan import COUNTS, byte_classes, scan_texts
from starloom.llm.filter_audit import SYMBOLS, audit_filters

from ..compare import normalize, spark_rows


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [len(words), len(set(words)), len(re.findall("[A-Z]", text or "")),
            len(re.findall(r"[#$%&*|]", text or "")), len(text or "")]


def test_counts_equal_plain_ones_in_blocks_of_any_size():
    rng = random.Random(3)
    parts = ["a", "B", " ", "\n", "\x1c", "é", "日本", "#", "same", "x" * 70, "x" * 70 + "y", " 😀 ", " ", "\t\v"]
    texts = [None, "", " ", "one"] + ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200)]
    texts += [" ".join(f"w{n % 700}" for n in range(3000)), "z" * 5000]
    expected = [plain_counts(t) for t in texts]
    for step in (1, 50, 1000, 1 << 20):
        assert scan_texts(pd.Series(texts, dtype=object), byte_classes(SYMBOLS), step).tolist() == expected
    assert scan_texts(pd.Series([], dtype=object), byte_classes(SYMBOLS)).shape == (0, len(COUNTS))


def test_equal_hashes_keep_different_words_apart(monkeypatch):
    from starloom.llm.byte_scan import WordTable
    monkeypatch.setattr(WordTable, "_hashes", lambda self, starts, lengths, owners: np.zeros(len(starts), np.uint64))
    text = "a b c a b aa " + "q" * 80 + " " + "q" * 80 + " " + "q" * 79 + "r"
    assert scan_texts(pd.Series([text, "a a"]), byte_classes(SYMBOLS))[:, 1].tolist() == [6, 1]


def duckdb_audit(documents, labels):
    con = duckdb.connect()
    con.register("documents", documents)
    con.register("labels", labels)
    return con.sql(jobs.FILTER_INTERACTIONS_SQL)


def test_audit_equals_its_sql_on_odd_rows(spark):
    long = " ".join(f"word{n}" for n in range(250))
    texts = [None, "", long, long, long + " #", "Ab " * 300, "SHOUT & " * 250, long.upper(), "", long + " same", long]
    docs = pd.DataFrame({"doc_id": range(len(texts)), "text": texts,
                         "source": [None, "", "a", "b", "a", "a", "b", "b", "a", "b", "a"]})
    marks = [(0, 1, 0), (2, 1, 0), (3, 0, 1), (4, 1, 1), (6, None, 1)]
    labels = pd.DataFrame(marks, columns=["doc_id", "quality", "toxic"])
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr(
        "*", "1 as id", "2 as mask", "'p' as part", "3 as n")
    found = audit_filters(frame, spark.createDataFrame(marks, "doc_id long, quality int, toxic int"))
    columns, rows = spark_rows(found)
    expected = duckdb_audit(docs, labels)
    assert columns == expected.columns and normalize(rows) == normalize(expected.fetchall())
    assert len(rows) == 3 * 600


def test_job_equals_its_sql(spark, small):
    expected = duckdb_audit(pd.read_parquet(f"{small}/documents.parquet"), pd.read_parquet(f"{small}/labels.parquet"))
    assert normalize(spark_rows(jobs.filter_interactions(spark, small))[1]) == normalize(expected.fetchall())


def test_null_ids_and_repeated_rows(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "x", "s"), (1, "x", "s"), (None, "x", "s"), (None, "y", "s"), (None, "y", "s")],
                                 "doc_id long, text string, source string")
    first = {r["step"]: r for r in audit_filters(docs, labels).where("filter_order = 'EABCD'").collect()}
    assert (first[1]["removed"], first[1]["kept"]) == (1, 4)  # only the null id whose text has a smaller id repeats it
    assert (first[2]["removed"], first[2]["good_lost"], first[2]["toxic_lost"]) == (4, 2, 2)
    assert audit_filters(docs.limit(0), labels).collect() == []
