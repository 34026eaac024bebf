"""Toxicity scores by weak supervision.

Many weak voters look at a text: lexicon voters fire on words that begin with a
known insult or with a stem that marks toxic documents of the corpus, pattern
voters fire on how such words occur. A generative label model estimates how often
each voter is right and which voters repeat each other, and turns their votes into
a probability per document. A linear classifier learns from these probabilities and
then scores every document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import bounded_sample, without_repeats

# Common English insults; stems of the corpus's own languages are mined beside them.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting",
           "clown", "imbecile", "dumb", "fool", "jerk", "retard", "bastard", "bitch", "asshole", "fuck", "shit")
STEM_LENGTHS = range(1, 13)


def mine_stems(texts: DataFrame, chance: float = 1e-6, lift: float = 20.0) -> list[str]:
    """Word beginnings and whole words that mark toxic texts, the most frequent first.

    ``texts`` has ``text`` and a 0/1 ``label``. A stem must occur ``lift`` times as
    often per toxic text as per other text, and so often that a stem spread evenly over
    all texts would look like this with a probability below ``chance``. That depends on
    counts, not on the share of toxic texts a stem is in. Of stems that extend each
    other, the longest that keeps nine tenths of the occurrences stays. Whole words, which
    end with a space here, stand only where no beginning of theirs is a stem.
    """
    toxic, clean = texts.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not toxic or not clean:
        return []
    # Chernoff's bound on the binomial tail, as a logarithm; the second term is 0 where no other text has the stem.
    bad, other, even = F.col("bad"), F.col("n") - F.col("bad"), toxic / (toxic + clean)
    surprise = bad * F.log(bad / (F.col("n") * even)) + F.when(other > 0, other * F.log(
        other / (F.col("n") * (1 - even)))).otherwise(0.0)
    words = (texts.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("w"))
             .groupBy("w").agg(F.sum("label").alias("bad"), F.count(F.lit(1)).alias("n")))
    stems = words.select("bad", "n", F.explode(F.array_distinct(F.transform(
        F.array(*[F.lit(k) for k in STEM_LENGTHS]), lambda k: F.substring("w", F.lit(1), k)))).alias("stem"))
    counted = (stems.union(words.select("bad", "n", F.concat("w", F.lit(" ")))).where("trim(stem) <> ''").groupBy("stem")
               .agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
               .where((bad > 0) & (bad / toxic > lift * (other + 1) / (clean + 1)))
               .where(surprise > -math.log(chance)))
    found = {r["stem"]: r["bad"] for r in counted.select("stem", "bad").collect()}
    beginnings = lambda stem: [stem[:k] for k in range(1, len(stem))]
    replaced = {b for stem in found if stem[-1] != " " for b in beginnings(stem) if found[stem] >= 0.9 * found.get(b, math.inf)}
    chosen: dict[str, None] = {}
    for stem in sorted(found.keys() - replaced, key=lambda s: (-found[s], s)):
        if not any(b in chosen for b in beginnings(stem)):
            chosen[stem] = None
    return list(chosen)


@dataclass(frozen=True)
class SparseRows:
    """A matrix of few values other than zero: the place of each, sorted by row, and the value."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, dense: np.ndarray) -> SparseRows:
        row, column = np.nonzero(dense)
        return cls(row, column, dense[row, column].astype(float), dense.shape)

    def beside(self, dense: np.ndarray) -> SparseRows:
        """The same rows with more columns at the end."""
        more = SparseRows.of(dense)
        row = np.concatenate([self.row, more.row])
        order = np.argsort(row, kind="stable")
        return SparseRows(row[order], np.concatenate([self.column, more.column + self.shape[1]])[order],
                          np.concatenate([self.value, more.value])[order],
                          (self.shape[0], self.shape[1] + more.shape[1]))

    def by_row(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weighted columns of every row."""
        return np.bincount(self.row, self.value * weights[self.column], minlength=self.shape[0])

    def by_column(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weighted rows of every column."""
        return np.bincount(self.column, self.value * weights[self.row], minlength=self.shape[1])

    def products(self, weights: np.ndarray) -> np.ndarray:
        """Weighted sum over rows of the products of any two columns; few rows at a time are written out."""
        found, step = np.zeros((self.shape[1], self.shape[1])), max(1, 4_000_000 // max(1, self.shape[1]))
        for at in range(0, self.shape[0], step):
            some = slice(*np.searchsorted(self.row, [at, at + step]))
            part = np.zeros((min(step, self.shape[0] - at), self.shape[1]))
            part[self.row[some] - at, self.column[some]] = self.value[some]
            found += (part * weights[at:at + step, None]).T @ part
        return found


@dataclass(frozen=True)
class StemCounter:
    """Counts, per text, the words that begin with each stem, or that equal it if it ends with a space."""

    stems: tuple[str, ...]

    def __call__(self, texts: pd.Series) -> tuple[SparseRows, np.ndarray]:
        """One column per stem, and the texts' numbers of characters in thousands."""
        finder, places = ahocorasick.Automaton(), {}
        for n, stem in enumerate(self.stems):
            places.setdefault(stem.rstrip(" "), [None, None])[stem.endswith(" ")] = n
        for letters, (begins, equals) in places.items():
            finder.add_word(letters, (len(letters), begins, equals))
        finder.make_automaton()
        counts: dict[tuple[int, int], int] = {}
        sizes = np.zeros(len(texts))
        for row, text in enumerate(texts):
            low = (text or "").lower()
            sizes[row] = len(low) / 1000
            for end, (size, begins, equals) in finder.iter(low) if places else ():
                if end >= size and low[end - size].isalpha():
                    continue
                if begins is not None:
                    counts[row, begins] = counts.get((row, begins), 0) + 1
                if equals is not None and not low[end + 1:end + 2].isalpha():
                    counts[row, equals] = counts.get((row, equals), 0) + 1
        found = np.array([(*place, times) for place, times in sorted(counts.items())], int).reshape(-1, 3)
        return SparseRows(found[:, 0], found[:, 1], found[:, 2].astype(float), (len(texts), len(self.stems))), sizes


def cast_votes(counts: SparseRows, sizes: np.ndarray) -> SparseRows:
    """Votes for toxic (1) or none (0): a lexicon voter per stem, then four pattern voters."""
    total = counts.by_row(np.ones(counts.shape[1]))
    fired = replace(counts, value=np.ones(len(counts.value)))
    patterns = [total >= 2, total >= 4, fired.by_row(np.ones(counts.shape[1])) >= 2, total > 2 * np.maximum(sizes, 0.5)]
    return fired.beside(np.column_stack(patterns).astype(float))


def label_model(votes: SparseRows, share: float, rounds: int = 50) -> np.ndarray:
    """Probability of toxic per row of votes, from agreement among voters alone.

    Expectation maximisation estimates, for every voter, how often it fires on toxic
    and on other texts, given the ``share`` of toxic texts. Correlations that remain
    once the label is known measure how far voters repeat each other; each voter
    then counts only for the part that is its own.
    """
    together = votes.products(np.ones(votes.shape[0]))
    p = np.where(votes.by_row(np.ones(votes.shape[1])) > 0, 0.9, share / 10)
    own = np.ones(votes.shape[1])
    for step in range(rounds):
        on_toxic, on_clean = votes.by_column(p), votes.by_column(1 - p)
        hit = np.clip((on_toxic + 0.5) / (p.sum() + 1), 1e-4, 1 - 1e-4)
        false = np.clip((on_clean + 0.05) / ((1 - p).sum() + 1), 1e-5, 1 - 1e-4)
        if step % 10 == 9:
            # Products of what remains of two voters' votes once the expected ones, p*hit + (1-p)*false, are taken off.
            mixed = np.outer(on_toxic, hit) + np.outer(on_clean, false)
            expected = (p @ p * np.outer(hit, hit) + (1 - p) @ (1 - p) * np.outer(false, false)
                        + p @ (1 - p) * (np.outer(hit, false) + np.outer(false, hit)))
            spread = (together - mixed - mixed.T + expected) / max(1, len(p))
            scale = np.sqrt(np.diag(spread).clip(0)) + 1e-9
            own = 1 / np.clip(spread / np.outer(scale, scale), 0, 1).sum(axis=1).clip(1)
        silent = np.log((1 - hit) / (1 - false))
        logit = np.log(share / (1 - share)) + silent @ own + votes.by_row((np.log(hit / false) - silent) * own)
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return p


def classifier_inputs(counts: SparseRows, sizes: np.ndarray) -> SparseRows:
    total = counts.by_row(np.ones(counts.shape[1]))
    return replace(counts, value=np.log1p(counts.value)).beside(np.column_stack(
        [np.log1p(total), total / (sizes + 0.5), np.ones(len(sizes))]))


def fit_linear(rows: SparseRows, targets: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression on targets between 0 and 1, by Newton steps."""
    weights = np.zeros(rows.shape[1])
    penalty = ridge * np.eye(rows.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(rows.by_row(weights), -30, 30)))
        change = np.linalg.solve(rows.products(p * (1 - p)) + penalty, rows.by_column(targets - p) - ridge * weights)
        weights += change
        if np.abs(change).max() < 1e-9:
            break
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    counter: StemCounter
    weights: np.ndarray

    def score(self, texts: pd.Series) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(classifier_inputs(*self.counter(texts)).by_row(self.weights), -30, 30)))


def fit_toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", fit_rows: int = 40_000) -> ToxicityModel:
    """Learn stems, voters and classifier from about ``fit_rows`` labelled rows at most.

    Labels choose the stems, give the share of toxic texts and set the classifier's
    level; what the classifier learns from are the label model's probabilities.
    Null labels and repeated ids are left out.
    """
    known = without_repeats(labelled.where(F.col(label_col).isNotNull()).select(id_col, label_col), [id_col])
    sample = F.broadcast(bounded_sample(known, id_col, fit_rows))
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(sample, id_col).select(
        "text", F.col(label_col).cast("int").alias("label"))
    counter = StemCounter(tuple(dict.fromkeys([*INSULTS, *mine_stems(texts)])))

    def count(batches):
        for batch in batches:
            found, sizes = counter(batch["text"])
            cuts = np.searchsorted(found.row, np.arange(1, len(batch)))
            yield pd.DataFrame({"label": batch["label"].astype(float), "size": sizes,
                                "stems": np.split(found.column, cuts), "times": np.split(found.value, cuts)})

    # Rows come in no fixed order; sorting makes the fit the same on every run.
    found = texts.mapInPandas(count, "label double, size double, stems array<int>, times array<double>").orderBy(
        "label", "size", "stems", "times").toPandas()
    labels, sizes = found["label"].to_numpy(float), found["size"].to_numpy(float)
    flat = lambda lists, kind: np.concatenate([np.zeros(0, kind), *lists]).astype(kind)
    counts = SparseRows(np.repeat(np.arange(len(found)), found["stems"].map(len).to_numpy(int)),
                        flat(found["stems"], int), flat(found["times"], float), (len(found), len(counter.stems)))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    inputs = classifier_inputs(counts, sizes)
    weights = fit_linear(inputs, label_model(cast_votes(counts, sizes), share))
    level = SparseRows.of(np.column_stack([inputs.by_row(weights), np.ones(len(labels))]))
    slope, shift = fit_linear(level, labels, ridge=0.01) if len(labels) else (1.0, 0.0)
    weights = weights * slope
    weights[-1] += shift
    return ToxicityModel(counter, weights)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add the model's probability that a text is toxic; null counts as empty."""
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))
    return docs.withColumn(name, F.pandas_udf(score, "double")(text_col))
