"""Quality scores from document statistics by boosted trees.

Statistics come from one pass over a text's bytes and words: character classes,
word lengths, and how much of the text repeats. The trees learn from a bounded
sample of labelled documents and travel to the tasks that score all documents.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import Trees, fit_trees
from .tables import bounded_sample, without_repeats
from .words import word_runs

_SYMBOLS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a text; all are zero for null and empty texts."""
    data = (text or "").encode("utf-8", "surrogatepass")
    bytes_seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    seen, lengths, marked, follows, last = Counter(), [], 0, 0, None
    for words in word_runs(data):
        seen.update(words)
        lengths.append(np.fromiter(map(len, words), np.int64, len(words)))
        follows += sum(a == b for a, b in zip([last, *words], words))
        marked += sum(not w[-1:].isalnum() and w[-1] < 128 for w in words)
        last = words[-1] if words else last
    length = np.concatenate(lengths) if lengths else np.zeros(0)
    size, words, lines = max(1, len(data)), max(1, len(length)), text.split("\n") if text else [""]
    letters = max(1, int(bytes_seen[65:91].sum() + bytes_seen[97:123].sum()))
    often = [n for _, n in seen.most_common(3)] + [0, 0, 0]
    symbols = bytes_seen[list(_SYMBOLS)]
    return [
        np.log1p(len(data)), np.log1p(len(length)),
        length.mean() if len(length) else 0.0, length.std() if len(length) else 0.0,
        len(seen) / words, sum(n == 1 for n in seen.values()) / words,
        often[0] / words, sum(often[:3]) / words, follows / words, marked / words,
        bytes_seen[65:91].sum() / letters, bytes_seen[48:58].sum() / size, bytes_seen[128:].sum() / size,
        symbols.sum() / size, symbols.max() / size, bytes_seen[32] / size, bytes_seen[10] / size,
        (symbols.sum() - bytes_seen[[44, 46]].sum()) / words, bytes_seen[124] / words, bytes_seen[33] / words,
        len(set(lines)) / len(lines), np.log1p(max(map(len, lines))),
    ]


def statistics_matrix(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t) for t in texts], float).reshape(len(texts), -1)


def fit_quality(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", fit_rows: int = 20_000) -> Trees:
    """Learn from ``labelled`` (id, label) rows, about ``fit_rows`` of them at most.

    That bound makes the sample small enough to send to every task and to fit in
    memory. Null labels and repeated ids are left out.
    """
    known = without_repeats(labelled.where(F.col(label_col).isNotNull()).select(id_col, label_col), [id_col])
    sample = F.broadcast(bounded_sample(known, id_col, fit_rows))

    def run(batches):
        for batch in batches:
            rows = statistics_matrix(batch["text"])
            yield pd.DataFrame({"label": batch["label"].astype(float), "rows": list(rows)})

    texts = docs.select(id_col, F.col(text_col).alias("text")).join(sample, id_col).select(
        "text", F.col(label_col).cast("double").alias("label"))
    found = texts.mapInPandas(run, "label double, rows array<double>").toPandas()
    rows = np.array(found["rows"].tolist(), float).reshape(len(found), len(statistics("")))
    # Rows come in no fixed order; sorting makes sums, and so the trees, the same on every run.
    order = np.lexsort(np.column_stack([rows, found["label"]]).T)
    return fit_trees(rows[order], found["label"].to_numpy(float)[order])


def with_quality(docs: DataFrame, model: Trees, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add the model's probability that a text is of good quality; null counts as empty."""
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(statistics_matrix(texts)))
    return docs.withColumn(name, F.pandas_udf(score, "double")(text_col))
