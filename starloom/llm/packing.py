"""Packing tokenized documents into sequences by vector best fit.

Documents are tokenized, ended with a separator and cut into pieces no longer than
a sequence. A sequence has three capacities: tokens, documents and attention cost
(the sum of squared piece lengths). Each piece, longest first, goes to the open
sequence that fits it under all three and suits it best, either by the weighted dot
product of demand and what is left, or by the smallest weighted norm of what would
be left. Pieces are dealt evenly to groups of bounded size that are packed in
parallel; only lengths are shuffled, not tokens.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..operators.keyed import materialize

# A word that ends with a letter and ASCII punctuation other than an apostrophe.
_ENDING = re.compile(rb"([^\x01]*[a-z])([!-&(-/:-@\[-`{-~]+)")
PIECES = "id long, piece int, start long, length long, ids binary"


class WordCache:
    """Token ids of a text, looked up word by word.

    Spaces and line ends always end a token, so a text's ids are its words' ids in
    order, and words met before are not tokenized again. A-Z are lower-cased first,
    as the tokenizer would. Texts with the name of a special token, which stands for that
    token, are tokenized whole. Once ``room`` words are held, further ones are forgotten
    after use; the frequent words are then long known.
    """

    def __init__(self, path: str, room: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.room, self.known = room, {}
        self.gap = self._ids("\x01")[0]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: list[bytes]) -> None:
        """Tokenize new words in one call, set apart by a control character of their own.

        Punctuation after a letter is always a token of its own, so a word that ends
        with some is put together from what stands before it and the punctuation.
        """
        ends = {w: m for w in words if (m := _ENDING.fullmatch(w))}
        parts = {part for m in ends.values() for part in m.groups()} | set(words) - ends.keys()
        parts = [w for w in parts if w not in self.known]
        plain = [w for w in parts if b"\x01" not in w]
        ids = self._ids(b" \x01 ".join(plain).decode())
        cuts = [-1, *np.flatnonzero(ids == self.gap).tolist(), len(ids)]
        data = ids.tobytes()
        self.known.update(zip(plain, (data[4 * a + 4:4 * b] for a, b in zip(cuts, cuts[1:]))))
        self.known.update((w, self._ids(w.decode()).tobytes()) for w in parts if b"\x01" in w)
        self.known.update((w, self.known[m[1]] + self.known[m[2]]) for w, m in ends.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; texts given together are learned together."""
        low = [text.encode().lower() for text in texts]
        whole = {n for n, text in enumerate(low) if any(name in text for name in self.special)}
        split = [[] if n in whole else text.replace(b"\n", b" ").split(b" ") for n, text in enumerate(low)]
        new = [w for w in set().union(*split) if w not in self.known]
        if new:
            self.learn(new)
        ids = [self._ids(texts[n]).tobytes() if n in whole else b"".join(map(self.known.__getitem__, words))
               for n, words in enumerate(split)]
        if len(self.known) > self.room:
            for word in new:
                del self.known[word]
        return ids


_caches: dict[str, WordCache] = {}


def _cache(path: str) -> WordCache:
    """One cache per tokenizer file and Python worker, kept between tasks."""
    if path not in _caches:
        _caches[path] = WordCache(path)
    return _caches[path]


def cut_pieces(docs: DataFrame, tokenizer: str, longest: int = 4096, separator: int = 1,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids) per piece of each document's tokens.

    ``ids`` holds little-endian unsigned 32-bit token ids. The separator ends every
    document, so null and empty texts give one piece of one token.
    """
    end = np.array([separator], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _cache(tokenizer).encode
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows, part = [], batch.iloc[at:at + 500]
                for key, ids in zip(part.iloc[:, 0], encode([t or "" for t in part.iloc[:, 1]])):
                    data = ids + end
                    rows += [(key, n, n * longest, len(cut) // 4, cut) for n, cut in enumerate(
                        data[i:i + 4 * longest] for i in range(0, len(data), 4 * longest))]
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"]).astype(
                    {"id": "Int64"})

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInPandas(run, PIECES)


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds, and how much each of the three counts when choosing one."""

    tokens: int = 4096
    documents: int = 4096
    cost: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    by_norm: bool = True
    limits: np.ndarray = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        object.__setattr__(self, "limits", np.array([self.tokens, self.documents, self.cost], float))


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packing the longest pieces first.

    A piece that fits no open sequence opens a new one; a piece too large for an
    empty sequence has one to itself. Sequences that not even the shortest piece
    fits are closed.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room = np.empty((max(1, len(lengths)), 3))
    weights = np.array(capacity.weights)
    opened, floor = 0, int(lengths.min()) if len(lengths) else 0
    live = np.empty(0, np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        size = float(lengths[i])
        need = np.array([size, 1.0, size * size])
        left = room[live]
        fits = np.flatnonzero((left >= need).all(axis=1))
        if len(fits):
            after, part = (left[fits] - need) / capacity.limits, need / capacity.limits
            score = -(weights * after * after).sum(axis=1) if capacity.by_norm else (
                (left[fits] / capacity.limits) @ (weights * part))
            at = fits[np.argmax(score)]
            chosen = live[at]
        else:
            chosen, at = opened, len(live)
            room[chosen] = capacity.limits
            live, opened = np.append(live, chosen), opened + 1
        sequence[i], offset[i] = chosen, capacity.tokens - room[chosen, 0]
        room[chosen] -= need
        if room[chosen, 0] < floor or room[chosen, 1] < 1 or room[chosen, 2] < floor * floor:
            live = np.delete(live, at)
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity(), group: int = 4096,
                full: float = 0.99) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to (id, piece, length, ...) rows.

    Pieces are dealt to groups of about ``group`` by a hash, so every group sees
    the same mix of lengths. Every group leaves some sequences part-filled; the pieces of
    all that hold less than the share ``full`` of their tokens are packed together once more.
    Repeated rows are packed each on their own.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def packed(some: DataFrame, groups: int, first: int) -> DataFrame:
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            lengths = rows["length"].to_numpy(np.int64)
            sequence, offset = best_fit(lengths, capacity)
            filled = np.bincount(sequence, lengths)[sequence] / capacity.tokens
            return rows.assign(sequence_id=rows["lot"].to_numpy(np.int64) * (1 << 32) + sequence,
                               offset=offset, filled=filled).drop(columns="lot")

        # Equal rows differ in the row's number, which spreads them over the groups.
        lot = F.pmod(F.xxhash64("id", "piece", F.monotonically_increasing_id()), F.lit(groups)) + first
        return some.withColumn("lot", lot).groupBy("lot").applyInPandas(
            run, f"{schema}, sequence_id long, offset long, filled double")

    pieces = materialize(pieces)
    groups = max(1, math.ceil(pieces.count() / group))
    once = packed(pieces, groups, 0)
    if groups > 1:
        once = materialize(once)
        loose = once.where(F.col("filled") < full).select(pieces.columns)
        once = once.where(F.col("filled") >= full).union(
            packed(loose, max(1, math.ceil(loose.count() / group)), groups))
    return once.drop("filled")


def join_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) from packed pieces that carry ``ids``: the sequences to train on."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
