"""Secrets in texts: keyword search first, anchored patterns at hits, then checksums.

One Aho-Corasick pass finds every place where a keyword stands; a pattern is tried
only there. Tokens that carry a checksum count only when it is right. Runs of
hexadecimal digits have no keyword and are searched directly.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HEX = re.compile(rb"[0-9a-f]{24,}")


def checksum_holds(token: bytes) -> bool:
    """Whether the last six characters are the CRC-32 in base 62 of those after the prefix."""
    body, given = token[token.index(b"_") + 1:-6], token[-6:]
    value, digits = zlib.crc32(body), b""
    while value:
        value, digit = divmod(value, 62)
        digits = _BASE62[digit:digit + 1] + digits
    return digits.rjust(6, b"0") == given


# Kind, keywords in lower case, pattern from the keyword on, and what a match must satisfy.
RULES = (
    ("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"), re.compile(
        rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I),
     lambda m: len(m[2]) >= 6),
    ("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(rb"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
     lambda m: checksum_holds(m[0])),
    ("npm", ("npm_",), re.compile(rb"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: checksum_holds(m[0])),
)
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]


def keyword_finder() -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for rule, (_, keywords, _, _) in enumerate(RULES):
        for word in keywords:
            finder.add_word(word, (rule, len(word)))
    finder.make_automaton()
    return finder


def find_spans(text: str | None, finder: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) in characters, by start, then in the order of ``KINDS``.

    Matches of one kind never overlap: the leftmost counts, and the search goes on
    behind it even where it fails its rule.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    spans = [(m.start(), m.end(), "hex") for m in _HEX.finditer(data)]
    done = [0] * len(RULES)
    # One character per byte, so that places agree with those in the bytes.
    for end, (rule, size) in finder.iter(data.lower().decode("latin-1")):
        start = end + 1 - size
        if start >= done[rule]:
            kind, _, pattern, holds = RULES[rule]
            if match := pattern.match(data, start):
                done[rule] = match.end()
                if holds(match):
                    spans.append((start, match.end(), kind))
    if spans and not text.isascii():
        places, seen, at = {}, 0, 0
        for place in sorted({p for s in spans for p in s[:2]}):
            seen += len(data[at:place].decode("utf-8", "surrogatepass"))
            places[place], at = seen, place
        spans = [(places[a], places[b], kind) for a, b, kind in spans]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) per row; spans is an array of (start, end, kind), empty where nothing is found.

    Places count code points, the end excluded. Null and empty texts have no spans.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = keyword_finder()
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "spans": [
                [{"start": a, "end": b, "kind": k} for a, b, k in find_spans(t, finder)]
                for t in batch["text"]]})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, f"id {kind}, spans array<struct<start:long,end:long,kind:string>>")
