import hashlib

import numpy as np
import pytest

from starloom.llm import jobs
from starloom.llm.vector_codes import choose_pivots, distances, encode_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(vectors, parts=8, size=16, rounds=6):
    """Codes, errors and codebooks by trying every entry; ``vectors`` are sorted by id."""
    cut = np.floor(np.array(vectors, np.float32).astype(float) * 4096).astype(int).reshape(len(vectors), parts, -1)
    books = cut[:size].transpose(1, 0, 2).copy()

    def assign():
        away = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        return away.argmin(axis=2), away.min(axis=2)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for e in range(books.shape[1]):
                own = cut[codes[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(axis=0) // len(own)
    return *assign(), books


def test_codes_equal_those_of_trying_every_entry(spark):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(300, 16)), 2).astype(np.float32)
    vectors[50:90] = vectors[3]  # copies tie everywhere
    rows = [(i, v.tolist(), i % 3 if i % 5 else None) for i, v in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [], None), (-3, [None] * 16, 1), (-4, [float("nan")] * 16, 1), (-5, [float("inf")] * 16, 1)]
    coded, books = encode_vectors(spark.createDataFrame(rows + odd[:1] + odd[2:], SCHEMA).repartition(5))
    codes, error, entries = plain_codes(vectors)
    found = {r["id"]: r for r in coded.collect()}
    assert set(found) == set(range(300))
    assert np.array_equal(books.entries, entries)
    totals = {}
    for i, _, label in rows:
        assert found[i]["codes"] == codes[i].tolist() and found[i]["error"] == error[i].sum()
        totals[label] = totals.get(label, 0) + int(error[i].sum())
    assert all(found[i]["label_error"] == totals[label] for i, _, label in rows)


def test_bounds_skip_entries_but_never_the_nearest():
    rng = np.random.default_rng(1)
    entries, part = rng.integers(-900, 900, (16, 8)), rng.integers(-900, 900, (2000, 8))
    part[:1000] = entries[rng.integers(0, 16, 1000)] + rng.integers(-9, 9, (1000, 8))
    entries[7] = entries[2]
    pivots = choose_pivots(entries, 4)
    at, best, tried = nearest(part, distances(part, pivots), entries, pivots)
    away = ((part[:, None] - entries[None]) ** 2).sum(axis=2)
    assert np.array_equal(at, away.argmin(axis=1)) and np.array_equal(best, away.min(axis=1))
    assert tried < away.size / 2


def test_few_empty_and_repeated_vectors(spark):
    rows = [(1, [0.5], 1), (1, [0.5], 1), (None, [0.25] * 9, 1), (2, [], None)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as id", "1 as codes", "2 as error")
    coded, books = encode_vectors(frame)
    assert books.entries.shape == (8, 4, 2)
    assert sorted((r["id"] or 0, r["error"], r["label_error"]) for r in coded.collect()) == [(0, 0, 0), (1, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert encode_vectors(frame.limit(0))[0].collect() == []
    with pytest.raises(Exception, match="no exact squared distances"):
        encode_vectors(spark.createDataFrame([(1, [1e30], 1)], SCHEMA))


def test_job_reports_codes_as_hex_digits(spark, small):
    rows = jobs.embedding_codes(spark, small).collect()
    assert rows and all(len(r["code"]) == 16 and int(r["code"], 16) >= 0 for r in rows)
    source = spark.read.parquet(f"{small}/embeddings.parquet").where("embedding is not null").orderBy("vec_id").toPandas()
    codes, error, entries = plain_codes(np.stack(source["embedding"]))
    found = {r["vec_id"]: r for r in rows}
    digest = hashlib.sha256(",".join(map(str, entries.ravel())).encode()).hexdigest()
    for key, code, lost in zip(source["vec_id"], codes, error):
        assert found[key]["code"] == "".join(f"{c:02x}" for c in code) and found[key]["error"] == lost.sum()
        assert found[key]["codebooks_sha256"] == digest
