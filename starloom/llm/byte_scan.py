"""Word and character counts of texts by a table-driven byte transducer.

The transducer reads UTF-8 bytes once. A table gives every byte its class; the class
and the state (between words or inside one) decide the next state and what is put
out: a word's start, a word's end, a capital, a symbol or a new code point. Word
spans go into a hash table whose hits are verified byte by byte, so the number of
distinct words is exact whatever the hashes are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE, CAPITAL, SYMBOL, POINT = 1, 2, 4, 8
COUNTS = ("words", "distinct", "capitals", "symbols", "points")
_NEWLINE, _GAP = b"\n", re.compile(rb"[\x20\x09-\x0D]")
# Words up to this length are hashed and compared eight bytes at a time, longer ones each on their own.
_SHORT = 64
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def byte_classes(symbols: str) -> np.ndarray:
    """Class bits of each byte value: ASCII white space, A-Z, the given ASCII symbols, first byte of a code point."""
    table = np.zeros(256, np.uint8)
    table[[0x20, *range(0x09, 0x0E)]] |= SPACE
    table[ord("A"):ord("Z") + 1] |= CAPITAL
    table[list(symbols.encode("ascii"))] |= SYMBOL
    table[:0x80] |= POINT
    table[0xC0:] |= POINT
    return table


class WordTable:
    """An open-addressing hash table of word spans in one buffer, filled for all of them at once."""

    def __init__(self, data: bytes):
        self.data = data
        # Eight bytes from any place on; the buffer ends with eight spare ones.
        self.eight = np.ndarray((max(0, len(data) - 7),), "<u8", buffer=data, strides=(1,))

    def _part(self, starts: np.ndarray, lengths: np.ndarray, at: int) -> np.ndarray:
        return self.eight[starts + at] & _LOW_BYTES[np.minimum(lengths - at, 8)]

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray, owners: np.ndarray) -> np.ndarray:
        found = (owners.astype(np.uint64) * _MIX) ^ lengths.astype(np.uint64)
        short = np.where(lengths <= _SHORT, lengths, 0)
        for at in range(0, int(short.max(initial=0)), 8):
            some = np.flatnonzero(short > at)
            mixed = (found[some] ^ self._part(starts[some], lengths[some], at)) * _MIX
            found[some] = mixed ^ (mixed >> np.uint64(32))
        for i in np.flatnonzero(lengths > _SHORT):
            found[i] ^= np.uint64(xxhash.xxh3_64_intdigest(self.data[starts[i]:starts[i] + lengths[i]]))
        return found

    def _equal(self, a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> np.ndarray:
        (starts, lengths, owners), (others, sizes, holders) = a, b
        same = (lengths == sizes) & (owners == holders)
        for at in range(0, int(np.where(same & (lengths <= _SHORT), lengths, 0).max(initial=0)), 8):
            some = np.flatnonzero(same & (lengths > at) & (lengths <= _SHORT))
            same[some] = self._part(starts[some], lengths[some], at) == self._part(others[some], lengths[some], at)
        for i in np.flatnonzero(same & (lengths > _SHORT)):
            n = lengths[i]
            same[i] = self.data[starts[i]:starts[i] + n] == self.data[others[i]:others[i] + n]
        return same

    def first_met(self, starts: np.ndarray, lengths: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Indexes of one span per distinct word of each owner."""
        spans = (starts, lengths, owners)
        size = 1 << int(2 * len(starts) + 1).bit_length()
        held = np.full(size, -1, np.int64)
        slots = (self._hashes(*spans) & np.uint64(size - 1)).astype(np.int64)
        waiting, new = np.arange(len(starts)), []
        while len(waiting):
            places = slots[waiting]
            free = held[places] < 0
            held[places[free]] = waiting[free]
            holders = held[places]
            own = holders == waiting
            new.append(waiting[own])
            others = np.flatnonzero(~own)
            pair = waiting[others], holders[others]
            met = self._equal(*[tuple(s[i] for s in spans) for i in pair])
            waiting = waiting[others[~met]]
            slots[waiting] = (slots[waiting] + 1) & (size - 1)
        return np.concatenate(new) if new else waiting


def _scan(parts: list[bytes], owners: np.ndarray, classes: np.ndarray,
          keep: bool = False) -> tuple[np.ndarray, list[bytes]]:
    """Counts per part and, with ``keep``, the distinct words met; parts of one owner share theirs."""
    data = _NEWLINE.join(parts) + _NEWLINE
    ends = np.cumsum([len(p) + 1 for p in parts])
    begins = np.concatenate(([0], ends[:-1]))
    out = classes[np.frombuffer(data, np.uint8)]
    inside = np.concatenate(([False], (out & SPACE) == 0))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    part_of = np.searchsorted(ends, starts, "right")
    table = WordTable(data + bytes(8))
    new = table.first_met(starts, stops - starts, owners[part_of])
    sums = [np.add.reduceat((out & kind) != 0, begins, dtype=np.int64) for kind in (CAPITAL, SYMBOL, POINT)]
    sums[2] -= 1  # the line end after each part
    counts = np.column_stack([np.bincount(part_of, minlength=len(parts)),
                              np.bincount(part_of[new], minlength=len(parts)), *sums])
    return counts, [data[a:b] for a, b in zip(starts[new], stops[new])] if keep else []


def _scan_long(text: bytes, step: int, classes: np.ndarray) -> np.ndarray:
    """Counts of one long text, read in steps; only its distinct words are carried along."""
    total, carried, at = np.zeros(len(COUNTS), np.int64), b"", 0
    while at < len(text):
        gap = _GAP.search(text, at + max(step, len(carried)))
        end = gap.start() if gap else len(text)
        counts, words = _scan([carried, text[at:end]], np.zeros(2, np.int64), classes, keep=True)
        total += counts[1]
        total[1], carried, at = len(words), _NEWLINE.join(words), end
    return total


def scan_texts(texts: pd.Series, classes: np.ndarray, step: int = 1 << 20) -> np.ndarray:
    """Words, distinct words, capitals, symbols and code points per text; null counts as empty."""
    found, block, size = [], [], 0

    def blocks() -> Iterator[np.ndarray]:
        if block:
            yield _scan(block, np.arange(len(block)), classes)[0]

    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if size + len(data) > step:
            found += blocks()
            block, size = [], 0
        if len(data) > step:
            found.append(_scan_long(data, step, classes)[None])
        else:
            block.append(data)
            size += len(data)
    found += blocks()
    return np.concatenate(found) if found else np.zeros((0, len(COUNTS)), np.int64)


def count_column(text_col: str, symbols: str) -> Column:
    """A struct of ``COUNTS`` for a text column, computed in Arrow batches."""
    classes = byte_classes(symbols)

    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(scan_texts(texts, classes), columns=list(COUNTS))
    return F.pandas_udf(run, ", ".join(f"{c} long" for c in COUNTS))(text_col)
