import random

import numpy as np
import pandas as pd
import xxhash

from corpus_pipeline import drop_near_copies
from starloom.llm import components, simhash
from starloom.llm.components import connected_components
from starloom.llm.simhash import close_pairs, fingerprint, near_duplicates
from starloom.llm.words import word_runs
from starloom.operators.keyed import materialize


def plain_fingerprint(text):
    """The definition, word by word and bit by bit."""
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\f\r":
        low = low.replace(space, " ")
    words = [w for w in low.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_definition():
    texts = [None, "", " \n", "One", "one TWO", "Ä b c d", "a b c a b c a b c", "é x y z\x0bq", "w " * 5000]
    for text in texts:
        assert fingerprint(text, 3, 42) % 2**64 == plain_fingerprint(text)


def test_long_texts_are_read_in_pieces_without_cutting_words():
    data = b"ab cde  f\ngh" * 50
    assert [w for run in word_runs(data, 7) for w in run] == data.split()


def brute_pairs(prints, bits):
    return {(a, b) for a in prints for b in prints if a < b and bin((a ^ b) % 2**64).count("1") <= bits}


def test_close_pairs_equal_brute_force_also_in_crowded_buckets(spark):
    random.seed(5)
    centre = random.getrandbits(63)
    prints = {random.getrandbits(64) - 2**63 for _ in range(150)}
    prints |= {centre ^ sum(1 << b for b in random.sample(range(63), k)) for k in (0, 1, 2, 3) for _ in range(60)}
    table = spark.createDataFrame([(p, 0) for p in prints], "print long, key int")
    for crowded in (512, 4):
        got = {tuple(r) for r in close_pairs(table, 2, crowded).collect()}
        assert got == brute_pairs(prints, 2)


def noted_plans(monkeypatch, module):
    """Plans of all tables that a module stores from now on."""
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)
    monkeypatch.setattr(module, "materialize", noted)
    return plans


def test_comparing_fingerprints_broadcasts_no_table(spark, documents, monkeypatch, scratch):
    documents(*[(n, f"a b c d e f {n % 3}") for n in range(9)]).write.parquet(f"{scratch}/documents")
    plans = noted_plans(monkeypatch, simhash)
    linked = near_duplicates(spark.read.parquet(f"{scratch}/documents"))
    plans.append(linked._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_documents_are_linked_to_the_smallest_id(documents):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(9, text), (4, text), (4, text), (7, text.upper()), (3, None), (5, ""), (6, "quite another text here")]
    got = {(r["id"], r["component"]) for r in near_duplicates(documents(*rows)).collect()}
    assert got == {(9, 4), (4, 4), (7, 4), (3, 3), (5, 3), (6, 6)}
    assert near_duplicates(documents()).collect() == []


def test_documents_without_an_id_hold_their_group_together(spark, documents):
    words = [f"w{i}" for i in range(300)]
    prints = {}
    for n in range(300):
        text = " ".join([*words[:n], "other", *words[n + 1:]])
        prints.setdefault(fingerprint(text, 3, 42), text)
    apart = lambda a, b: bin((a ^ b) % 2**64).count("1")
    a, b, c = next((a, b, c) for b in prints for a in prints for c in prints
                   if 0 < apart(a, b) <= 2 and 0 < apart(b, c) <= 2 and apart(a, c) > 2)
    docs = documents((5, prints[a]), (None, prints[b]), (8, prints[c]), (None, "quite another text here"))
    got = {(r["id"], r["component"]) for r in near_duplicates(docs.limit(3)).collect()}
    assert got == {(5, 5), (None, 5), (8, 5)}
    kept = {(r["doc_id"], r["text"]) for r in drop_near_copies(spark, docs, "").collect()}
    assert kept == {(5, prints[a]), (None, "quite another text here")}


def test_components_of_random_graphs(spark):
    rng = np.random.default_rng(3)
    links = pd.DataFrame(rng.integers(0, 300, (220, 2)), columns=["x", "y"])
    links = pd.concat([links, pd.DataFrame({"x": range(500, 560), "y": range(501, 561)})])
    parent = {n: n for n in links.to_numpy().ravel().tolist()}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for x, y in links.to_numpy().tolist():
        a, b = sorted((root(x), root(y)))
        parent[b] = a
    alone = {x for x, y in links.to_numpy().tolist() if x == y} - {
        n for x, y in links.to_numpy().tolist() if x != y for n in (x, y)}
    got = sorted(map(tuple, connected_components(spark.createDataFrame(links)).collect()))
    assert got == sorted((n, root(n)) for n in parent if n not in alone)


def test_the_component_search_broadcasts_no_links(spark, monkeypatch, scratch):
    spark.range(40).selectExpr("id AS x", "id + 1 AS y").write.parquet(f"{scratch}/links")
    plans = noted_plans(monkeypatch, components)
    got = connected_components(spark.read.parquet(f"{scratch}/links")).collect()
    assert sorted(map(tuple, got)) == [(n, 0) for n in range(41)]
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)
