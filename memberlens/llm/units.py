"""Cuts texts into units that subword tokenizers handle one by one.

A unit begins with the space before a word.  No token of the supported vocabularies starts in one unit
and ends in the next, so the tokens of a text are those of its units in turn, and a worker needs to
tokenize each distinct unit only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

PART_BYTES = 1 << 20
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_REST = [b for b in range(256) if b not in _PRINTABLE]
#: The letter that stands for each byte in byte-level vocabularies: printable ones for themselves, the rest from 256 on.
BYTE_LETTERS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(_REST)}
_BLANK_BEFORE_SPACE = re.compile(r"\s ")
_BORDER = re.compile(r"(?<=\S)(?= )")
_LAST_BORDER = re.compile(rb".*[!-~](?= )", re.DOTALL)
_NEXT_BORDER = re.compile(rb"[!-~](?= )")


def units(text: str) -> list[str]:
    """``text`` cut before each space that follows anything but white space."""
    if _BLANK_BEFORE_SPACE.search(text):
        return _BORDER.split(text)
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)]


def parts(text: bytes, size: int = PART_BYTES) -> Iterator[bytes]:
    """A UTF-8 text in consecutive parts of at most ``size`` bytes that begin where units do.

    Only a part without such a place is longer.
    """
    at = 0
    while len(text) - at > size:
        border = _LAST_BORDER.match(text, at, at + size + 1) or _NEXT_BORDER.search(text, at + size)
        if border is None:
            break
        yield text[at : border.end()]
        at = border.end()
    if at < len(text) or not text:
        yield text[at:]
