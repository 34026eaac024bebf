"""Words of a text, read in bounded pieces so that very long texts need little memory."""

from __future__ import annotations

import re
from collections.abc import Iterator

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
# The words of the SQL functions: runs of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_runs(data: bytes, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """Words of UTF-8 bytes in lists of about ``size`` bytes each; no word is cut."""
    start = 0
    while start < len(data):
        end = start + size
        if end < len(data):
            space = _SPACE.search(data, end)
            end = space.start() if space else len(data)
        yield data[start:end].split()
        start = end
