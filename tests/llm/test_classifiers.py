import numpy as np
import pandas as pd
import pytest

from starloom.llm.boosting import fit_trees
from starloom.llm.quality import fit_quality, statistics, with_quality
from starloom.llm.toxicity import SparseRows, StemCounter, cast_votes, fit_toxicity, label_model, mine_stems, with_toxicity


def test_trees_learn_a_rule_with_two_features():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 5))
    labels = (rows[:, 0] > 0.5) ^ (rows[:, 3] > 0.3)
    model = fit_trees(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_trees_accept_one_class_and_no_rows():
    assert fit_trees(np.ones((20, 2)), np.ones(20)).score(np.ones((3, 2))).min() > 0.9
    assert fit_trees(np.zeros((0, 2)), np.zeros(0)).score(np.ones((3, 2))).shape == (3,)


def test_statistics_are_finite_for_odd_texts():
    for text in (None, "", " ", "\n\n", "é", "!" * 10_000, "\ud800"):
        assert np.isfinite(statistics(text)).all()


# Invented words; the texts only need to differ in the way the labels say.
def corpus(spark, bad_word):
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdegilmnorst"), 5)) for _ in range(300)]
    rows = []
    for key in range(900):
        text, bad = list(rng.choice(words, 60)), key % 5 == 0
        if bad:
            text = bad_word(text, rng)
        rows.append((key, " ".join(text), int(bad)))
    rows += [(9000, None, None), (9001, "", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def held_out_accuracy(scored, bound=0.5):
    table = scored.toPandas()
    assert len(table) == 902 and table.score.between(0, 1).all()
    held = table[(table.doc_id % 3 == 1) & table.label.notna()]
    return ((held.score >= bound) == (held.label == 1)).mean()


def test_toxic_texts_are_found_by_stems_no_lexicon_has(spark):
    insult = lambda text, rng: text[:40] + [f"zukko{rng.choice(list('abc'))}" for _ in range(3)] + text[40:]
    docs = corpus(spark, insult)
    model = fit_toxicity(docs, docs.where("doc_id % 3 <> 1"), label_col="label")
    assert any("zukko".startswith(s) or s.startswith("zukko") for s in model.counter.stems)
    assert held_out_accuracy(with_toxicity(docs, model), 0.7) > 0.98


def test_rare_and_short_insults_count(spark):
    """Invented insults: one in every toxic text but few, a short one in one of 200."""
    rows = [(f"plain words {'zukko' if n % 200 else 'qib'} here", 1) for n in range(2000)]
    rows += [(f"plain words {'quiet' if n % 2 else 'zebra'} here", 0) for n in range(8000)]
    assert mine_stems(spark.createDataFrame(rows, "text string, label int")) == ["zukko", "qib"]


def test_whole_words_count_where_harmless_words_begin_like_them(spark):
    """Invented insults: one begins many harmless words, one shares its first 14 letters with a harmless word."""
    rows = [(f"plain words {'qib' if n % 2 else 'zukkozukkozukkol'} here", 1) for n in range(2000)]
    rows += [(f"plain words {'qiban qibor' if n % 2 else 'zukkozukkozukkis'} here", 0) for n in range(8000)]
    assert sorted(mine_stems(spark.createDataFrame(rows, "text string, label int"))) == ["qib ", "zukkozukkozukkol "]
    counts, _ = StemCounter(("qib ", "qib"))(pd.Series(["qib, QIBAN aqib qib", None, ""]))
    assert list(zip(counts.row, counts.column, counts.value)) == [(0, 0, 2), (0, 1, 3)]


def test_each_of_300_stems_is_weighed_by_itself(spark):
    """Invented insults, each in a few texts only; the last one is as telling as the first."""
    letters = "bcdfghjklm"
    insults = [f"z{letters[n // 100]}{letters[n // 10 % 10]}{letters[n % 10]}ux" for n in range(300)]
    docs = spark.createDataFrame(
        [(n, f"plain words {insults[n % 300]} here", 1) for n in range(6000)]
        + [(n, f"plain words {'quiet' if n % 2 else 'apple'} here", 0) for n in range(6000, 20000)],
        "doc_id long, text string, label int")
    model = fit_toxicity(docs, docs, label_col="label")
    assert len(model.weights) == len(model.counter.stems) + 3
    assert model.score(pd.Series([f"some {insult} there" for insult in insults])).min() > 0.7
    assert model.score(pd.Series(["some quiet there", "", None])).max() < 0.3


def test_sparse_rows_calculate_like_full_ones():
    rng = np.random.default_rng(2)
    full = rng.random((50, 7)) * (rng.random((50, 7)) < 0.3)
    rows, by_row, by_column = SparseRows.of(full), rng.random(50), rng.random(7)
    assert np.allclose(rows.by_row(by_column), full @ by_column)
    assert np.allclose(rows.by_column(by_row), full.T @ by_row)
    assert np.allclose(rows.products(by_row), (full * by_row[:, None]).T @ full)


def test_short_insults_are_found_without_false_alarms(spark):
    docs = corpus(spark, lambda text, rng: text[:40] + ["qib"] * 3 + text[40:])
    scored = with_toxicity(docs, fit_toxicity(docs, docs.where("doc_id % 3 <> 1"), label_col="label"))
    held = scored.where("doc_id % 3 = 1").toPandas()
    said, true = held["score"] >= 0.7, held["label"] == 1
    assert (said & true).sum() > 0.95 * true.sum() and (said & true).sum() > 0.95 * said.sum()


def test_repetitive_texts_are_of_low_quality(spark):
    docs = corpus(spark, lambda text, rng: text[:6] * 10)
    model = fit_quality(docs, docs.where("doc_id % 3 <> 1"), label_col="label")
    assert held_out_accuracy(with_quality(docs, model)) > 0.98


def test_no_labels_still_give_scores(documents, spark):
    docs, none = documents((1, "a b"), (2, None)), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert with_toxicity(docs, fit_toxicity(docs, none)).count() == 2
    assert with_quality(docs, fit_quality(docs, none)).count() == 2
    assert with_quality(docs.limit(0), fit_quality(docs, none)).count() == 0


def test_label_model_trusts_voters_that_agree():
    rng = np.random.default_rng(6)
    truth = rng.random(4000) < 0.15
    counts = np.column_stack([(rng.random(4000) < np.where(truth, 0.6, 0.01)) * 1.0 for _ in range(6)])
    guess = label_model(cast_votes(SparseRows.of(counts), np.ones(4000)), 0.15)
    assert ((guess > 0.5) == truth).mean() == pytest.approx(1, abs=0.02)
    assert pd.Series(guess).between(0, 1).all()
