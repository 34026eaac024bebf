"""Encoding texts into pieces of a merge-type vocabulary, and decoding them.

A text starts as single characters. An agenda holds every pair of neighbouring symbols
whose union is a piece, ordered by the piece's score and then from left to right. The
best pair is merged, its new neighbours join the agenda, and so on until no pair is
left. Characters without a piece become their bytes.

Vocabularies hardly ever have pieces that mix letters with other characters or go on after
a word. No merge crosses such a place then, so texts are encoded word by word and words
met before are looked up. The new words of every batch are compared with the sentencepiece
library, which is authoritative.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # stands for a space within pieces
# Letters or other characters, with the spaces before them; raised figures and fractions are no letters.
_WORD = re.compile(r" *[^\W\d_¹²³¼-¾]+| *(?:[\W\d_¹²³¼-¾](?<! ))+| +")
# A single space between two other characters, where a long text can be cut.
_GAP = re.compile("(?<=[^ ]) (?=[^ ])")
_GUARD = "\x01"

_packed = lambda ids: pack(f"<{len(ids)}i", *ids)

codecs.register_error("each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class PieceVocabulary:
    """Pieces, scores and byte pieces of a merge-type model that leaves texts as they are."""

    def __init__(self, path: str, room: int = 200_000):
        self.library = SentencePieceProcessor(model_file=path)
        size = self.library.vocab_size()
        names = [self.library.id_to_piece(i) for i in range(size)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i)
                   or self.library.is_byte(i) for i in range(size)]
        self.ids = {name: i for i, name in enumerate(names) if not special[i]}
        self.rank = {name: -self.library.get_score(i) for name, i in self.ids.items()}
        self.bytes = {int(name[3:5], 16): i for i, name in enumerate(names) if self.library.is_byte(i)}
        self.by_word = all(len(_WORD.findall(name.replace(SPACE, " "))) == 1 for name in self.ids)
        # What each id stands for in a decoded text; the library spells out what special pieces stand for.
        self.spelled = [(self.library.decode([i]) if special[i] else name.replace(SPACE, " ")).encode()
                        for i, name in enumerate(names)]
        for value, i in self.bytes.items():
            self.spelled[i] = bytes([value])
        self.spaced = frozenset(i for name, i in self.ids.items() if name.startswith(SPACE))
        self.room, self.known, self.older = room, {}, {}
        self.fresh, self.mended = {}, {}

    def merge(self, word: str) -> list[str]:
        """Symbols of a word after all merges, the best-scored pair first and the left one on a tie."""
        symbols, rank = list(word), self.rank
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(rank[pair], i, pair) for i in range(end - 1) if (pair := symbols[i] + symbols[i + 1]) in rank]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            # A pair is out of date once one of its symbols was merged with another.
            if not symbols[left] or right == end or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                if (wider := pair + symbols[following]) in rank:
                    heappush(agenda, (rank[wider], left, wider))
            if (previous := before[left]) >= 0 and (wider := symbols[previous] + pair) in rank:
                heappush(agenda, (rank[wider], previous, wider))
        return [s for s in symbols if s]

    def learn(self, word: str) -> bytes:
        """Ids of a word as little-endian 32-bit numbers; short words are remembered.

        When the room is full, words not met since it last was are forgotten.
        """
        found = self.older.get(word) or self.mended.get(word)
        if found is None:
            ids = []
            for symbol in self.merge(word.replace(" ", SPACE)):
                known = self.ids.get(symbol)
                ids += [known] if known is not None else [self.bytes[b] for b in symbol.encode()]
            self.fresh[word] = ids
            found = _packed(ids)
        if len(word) <= 64:
            if len(self.known) >= self.room:
                self.older, self.known = self.known, {}
            self.known[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text; a space is put before it, as the model was trained."""
        if not text:
            return b""
        spaced = " " + text.replace(SPACE, " ")
        get, learn = self.known.get, self.learn
        words = _WORD.findall(spaced) if self.by_word else [spaced]
        return b"".join([get(w) or learn(w) for w in words])

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for, without the space put before it; bytes that form no character become U+FFFD."""
        spelled, ids = self.spelled, ids.tolist()
        text = b"".join([spelled[i] for i in ids]).decode("utf-8", "each_byte")
        first = next((i for i in ids if spelled[i]), None)
        return text[1:] if first in self.spaced else text

    def differing(self) -> dict[str, bytes]:
        """The words learned since the last call for which the library has other ids, with those ids.

        A control character before a word keeps the library from putting a space there.
        """
        fresh, self.fresh = self.fresh, {}
        lead = self.library.encode(_GUARD)
        expected = self.library.encode([_GUARD + word for word in fresh], num_threads=1)
        return {word: _packed(found[len(lead):]) for (word, own), found in zip(fresh.items(), expected)
                if found != lead + own}

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """``encode`` of each text, after the library confirmed or mended every new word."""
        found = [self.encode(t) for t in texts]
        if mended := self.differing():
            self.mended |= mended
            self.known, self.older = {}, {}
            found = [self.encode(t) for t in texts]
        return found


@cache
def vocabulary(path: str) -> PieceVocabulary:
    """One vocabulary per model file and Python worker, kept between tasks."""
    return PieceVocabulary(path)


def spans(text: str, size: int = 1 << 18) -> Iterator[str]:
    """A text in parts of about ``size`` characters that are encoded apart, cut at single spaces which are left out."""
    at = 0
    while len(text) - at > size and (gap := _GAP.search(text, at + size)):
        yield text[at:gap.start()]
        at = gap.end()
    yield text[at:]


def _map_column(rows: DataFrame, name: str, kind: str, run: Callable[[pa.Array], pa.Array], slice_rows: int = 256) -> DataFrame:
    """Replace column ``name`` by what ``run`` makes of it, a few rows at a time."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(name)
            for start in range(0, batch.num_rows, slice_rows):
                part = batch.slice(start, slice_rows)
                yield part.set_column(at, name, run(part.column(at)))

    schema = ", ".join(f"`{f.name}` {kind if f.name == name else f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(convert, schema)


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) per row: the piece ids of its whole text, without begin and end marks.

    ``model`` is the path of a sentencepiece model of merge type that does not change
    texts before encoding. Null and empty texts have no ids; repeated rows stay.
    """
    def run(texts: pa.Array) -> pa.Array:
        known, found, waiting, size = vocabulary(model), [], [], 0
        owners: list[int] = []

        def flush() -> None:
            nonlocal waiting, size
            found.extend(known.encode_all(waiting))
            waiting, size = [], 0

        for n, text in enumerate(texts.to_pylist()):
            for part in spans(text or ""):
                waiting.append(part)
                owners.append(n)
                size += len(part)
                if size > 1 << 20:
                    flush()
        flush()
        counts = np.bincount(owners, [len(f) // 4 for f in found], minlength=len(texts)).astype(np.int32)
        return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32),
                                        np.frombuffer(b"".join(found), "<i4"))

    return _map_column(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("ids")), "ids", "array<int>", run)


def decode_ids(rows: DataFrame, model: str, ids_col: str = "ids") -> DataFrame:
    """Replace a column of piece ids by the texts they stand for; null and empty ones give an empty text."""
    def run(lists: pa.Array) -> pa.Array:
        known = vocabulary(model)
        flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lists.value_lengths().fill_null(0))
        return pa.array([known.decode(part) for part in np.split(flat, ends[:-1])], pa.string())

    return _map_column(rows, ids_col, "string", run)
