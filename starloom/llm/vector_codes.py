"""Product codes of vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by rounds of exact integer k-means over all vectors. To find a
part's nearest entry, its distances to a few fixed pivots are computed once and stored
with it. In every round the entries' distances to the same pivots give a lower bound on
each distance between part and entry. Entries are tried by ascending bound, in exact
integer arithmetic, until the bound exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.keyed import materialize
from .tables import join_totals

# Beyond this size of a component, a squared distance might not fit 64 bits.
LARGEST = 1 << 26


@dataclass(frozen=True)
class Grid:
    """How vectors become integers and parts."""

    width: int
    parts: int = 8
    scale: int = 4096

    @property
    def length(self) -> int:
        return -(-self.width // self.parts)

    def cut(self, vectors: pd.Series) -> np.ndarray:
        """Floors of the scaled components, as (vector, part, place); shorter vectors are filled up with zeros."""
        whole = np.zeros((len(vectors), self.parts * self.length))
        for row, vector in zip(whole, vectors):
            row[:len(vector)] = vector
        whole = np.floor(whole * self.scale)
        if np.abs(whole).max(initial=0) > LARGEST:
            raise OverflowError(f"components beyond {LARGEST / self.scale:g} have no exact squared distances")
        return whole.astype(np.int64).reshape(len(vectors), self.parts, self.length)

    def unpack(self, packed: pd.Series) -> np.ndarray:
        return np.frombuffer(b"".join(packed), "<i4").reshape(len(packed), self.parts, self.length).astype(np.int64)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between the rows of two integer tables."""
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2).astype(float))


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Entries that lie far apart: each next one has the largest sum of distances to those before it."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        away = distances(entries, entries[chosen]).sum(axis=1)
        away[chosen] = -1
        chosen.append(int(away.argmax()))
    return entries[chosen]


def nearest(part: np.ndarray, reach: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, ...]:
    """Number and squared distance of the nearest entry per row, and how many entries were tried in all.

    ``reach`` holds the rows' distances to the pivots. Ties go to the lower number.
    """
    apart = distances(pivots, entries)
    gap, sums = reach[:, :, None] - apart[None], reach[:, :, None] + apart[None]
    # The slack is far above the rounding error of the distances, so no bound is too high.
    bound = np.maximum(np.abs(gap) - 1e-9 * sums, 0).max(axis=1) ** 2
    order = np.argsort(bound, axis=1, kind="stable")
    best, at = np.full(len(part), np.iinfo(np.int64).max), np.zeros(len(part), np.int64)
    rows, tried = np.arange(len(part)), 0
    for turn in range(len(entries)):
        entry = order[rows, turn]
        still = bound[rows, entry] <= best[rows]
        rows, entry = rows[still], entry[still]
        if not len(rows):
            break
        tried += len(rows)
        found = ((part[rows] - entries[entry]) ** 2).sum(axis=1)
        better = (found < best[rows]) | (found == best[rows]) & (entry < at[rows])
        best[rows[better]], at[rows[better]] = found[better], entry[better]
    return at, best, tried


def usable_vector(vector_col: str) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    return F.col(vector_col).isNotNull() & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


@dataclass(frozen=True)
class Codebooks:
    """Entries (part, entry, place) and the fixed pivots of every part."""

    grid: Grid
    entries: np.ndarray
    pivots: np.ndarray

    @property
    def sha256(self) -> str:
        """Digest of all entries' integers by part, entry and place, comma-joined."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def assign(self, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cut vectors, and the entry and squared distance of each part of each row."""
        cut = self.grid.unpack(rows["packed"])
        reach = np.frombuffer(b"".join(rows["reach"]), float).reshape(len(rows), self.grid.parts, -1)
        found = [nearest(cut[:, p], reach[:, p], self.entries[p], self.pivots[p]) for p in range(self.grid.parts)]
        return cut, np.column_stack([f[0] for f in found]), np.column_stack([f[1] for f in found])


def _refined(books: Codebooks, rows: DataFrame) -> Codebooks:
    """Every entry replaced by the floored mean of its parts; entries without parts stay.

    Tasks add up their own parts, so only sums as large as the codebooks are shuffled.
    """
    shape = books.entries.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            cut, codes, _ = books.assign(batch)
            for p in range(shape[0]):
                counts[p] += np.bincount(codes[:, p], minlength=shape[1])
                for entry in range(shape[1]):
                    sums[p, entry] += cut[codes[:, p] == entry, p].sum(axis=0)
        part, entry = np.nonzero(counts)
        yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "sums": list(sums[part, entry])})

    added = rows.mapInPandas(add_up, "part int, entry int, n long, sums array<long>")
    totals = added.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[
        F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(shape[2])]).collect()
    entries = books.entries.copy()
    for part, entry, n, *sums in totals:
        entries[part, entry] = [s // n for s in sums]
    return Codebooks(books.grid, entries, books.pivots)


def encode_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   parts: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096,
                   pivots: int = 4) -> tuple[DataFrame, Codebooks]:
    """(id, label, codes, error, label_error) per usable vector, and the codebooks.

    ``codes`` numbers the nearest entry of each part, ``error`` adds up their squared
    distances and ``label_error`` the errors of all rows with the same label, nulls
    together. Codebooks start from the vectors with the ``size`` smallest ids, or fewer
    where there are fewer; null ids come last. Vectors that are null or hold null or
    non-finite numbers are left out; shorter ones count as filled up with zeros. Repeated
    rows count each. An empty table gives an empty result.
    """
    kept = rows.where(usable_vector(vector_col)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    grid = Grid(kept.agg(F.max(F.size("vector"))).first()[0] or 0, parts, scale)
    firsts = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(size).toPandas()
    entries = grid.cut(firsts["vector"]).transpose(1, 0, 2).copy()
    if not len(firsts):
        return rows.sparkSession.createDataFrame(
            [], f"id {kept.schema['id'].dataType.simpleString()}, label {kept.schema['label'].dataType.simpleString()}, "
                "codes array<int>, error long, label_error long"), Codebooks(grid, entries, entries)
    books = Codebooks(grid, entries, np.stack([choose_pivots(part, pivots) for part in entries]))

    def measure(vectors: pd.Series) -> pd.DataFrame:
        cut = grid.cut(vectors)
        reach = np.stack([distances(cut[:, p], books.pivots[p]) for p in range(parts)], axis=1)
        return pd.DataFrame({"packed": [v.astype("<i4").tobytes() for v in cut], "reach": [r.tobytes() for r in reach]})

    measured = materialize(kept.select(
        "id", "label", F.pandas_udf(measure, "packed binary, reach binary")("vector").alias("m")).select(
        "id", "label", "m.packed", "m.reach"))
    for _ in range(rounds):
        books = _refined(books, measured.select("packed", "reach"))

    def encode(packed: pd.Series, reach: pd.Series) -> pd.DataFrame:
        _, codes, error = books.assign(pd.DataFrame({"packed": packed, "reach": reach}))
        return pd.DataFrame({"codes": list(codes.astype(np.int32)), "error": error.sum(axis=1)})

    coded = materialize(measured.select(
        "id", "label", F.pandas_udf(encode, "codes array<int>, error long")("packed", "reach").alias("c")).select(
        "id", "label", "c.codes", "c.error"))
    return join_totals(coded, ["label"], F.sum("error").alias("label_error")), books
