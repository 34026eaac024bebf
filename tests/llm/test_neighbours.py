import numpy as np
import pytest

from starloom.llm.neighbours import complete_lists, link_vectors, recall_of


def brute_links(rows, threshold):
    """Links of each row, compared with all others."""
    width = max(len(v) for _, v in rows if v)
    usable = [v is not None and any(v) and all(x is not None and np.isfinite(x) for x in v) for _, v in rows]
    unit = np.array([[*v, *[0] * (width - len(v))] if ok else [0] * width for (_, v), ok in zip(rows, usable)], float)
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-300)
    linked = (unit @ unit.T >= threshold) & np.outer(usable, usable)
    np.fill_diagonal(linked, False)
    reach = list(range(len(rows)))
    for _ in rows:
        reach = [min([reach[i], *(reach[j] for j in np.flatnonzero(linked[i]))], key=lambda k: rows[k][0])
                 for i in range(len(rows))]
    return sorted((rows[i][0], int(linked[i].sum()), rows[reach[i]][0]) for i in range(len(rows)))


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    rows = [rng.standard_normal(16) for _ in range(500)]
    for spread, copies in ((0.02, 60), (0.1, 40), (0.09, 3), (0.01, 2)):
        centre = rng.standard_normal(16)
        rows += [centre + spread * rng.standard_normal(16) for _ in range(copies)]
    rows = [[float(np.float32(x)) for x in r] for r in rows]
    rows += [rows[0], rows[0], None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    table = [(i * 7 % 1009, r) for i, r in enumerate(rows)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in link_vectors(frame, block=16, recall=1.0).collect())
    assert got == brute_links(table, 0.9)


def test_tables_without_directions(spark):
    schema = "vec_id long, embedding array<float>"
    assert link_vectors(spark.createDataFrame([], schema)).collect() == []
    rows = link_vectors(spark.createDataFrame([(1, None), (2, [0.0])], schema)).collect()
    assert sorted(map(tuple, rows)) == [(1, 0, 1), (2, 0, 2)]


def test_tight_groups_are_linked_to_each_other(spark):
    """Lists are full of the own group's members, so no list names the other group."""
    rng = np.random.default_rng(4)
    one, other = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
    centres = one, 0.93 * one + np.sqrt(1 - 0.93 ** 2) * other
    rows = [c + 0.012 * rng.standard_normal(32) for c in centres for _ in range(30)]
    rows += [rng.standard_normal(32) for _ in range(100)]
    table = [(i, [float(np.float32(x)) for x in r]) for i, r in enumerate(rows)]
    expected = brute_links(table, 0.9)
    assert expected[0][1] > 30 and expected[59][2] == 0
    for block in (7, 1024):
        got = link_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>"), block=block)
        assert sorted(map(tuple, got.collect())) == expected


def vectors_in_pairs(spark, alone, pairs, group):
    """Distinct vectors: single ones, isolated pairs at a cosine near 0.92, then one tight group."""
    rng = np.random.default_rng(6)
    unit = lambda n: (x := rng.standard_normal((n, 64))) / np.linalg.norm(x, axis=1, keepdims=True)
    first = unit(pairs)
    second = 0.92 * first + np.sqrt(1 - 0.92 ** 2) * unit(pairs)
    rows = [*unit(alone), *np.stack([first, second], 1).reshape(-1, 64), *(unit(1) + 0.01 * unit(group))]
    table = [(i, [float(x) for x in r], 1) for i, r in enumerate(rows)]
    return spark.createDataFrame(table, "id long, vector array<double>, copies long")


def test_a_large_group_does_not_hide_missed_pairs(spark):
    vectors = vectors_in_pairs(spark, 300, 10, 100)
    listed = [(i, 320 + (i - 320 + k) % 100, 0.99) for i in range(320, 420) for k in range(1, 11)]
    lists = spark.createDataFrame(listed, "id long, other long, cosine double")
    assert recall_of(vectors, lists, 0.9, size=10, sample=5, seed=1, most=1000) == (0.0, True)


def test_new_planes_find_what_earlier_ones_missed(spark):
    vectors = vectors_in_pairs(spark, 400, 150, 0)
    lists = complete_lists(vectors, 0.9, size=2, rounds=30, recall=1.0, audited=1000, seed=11, run=4)
    assert lists.where("cosine >= 0.9").count() >= 300
    with pytest.raises(RuntimeError):
        complete_lists(vectors, 0.9, size=2, rounds=1, recall=1.0, audited=1000, seed=11, run=2)
