"""Hashed words and word shingles of whole texts, in NumPy.

A word is a run of letters and digits; case is ignored. Texts are read in pieces, so memory
stays bounded however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

PIECE_CHARS = 1 << 19
BASE = 0x9E3779B97F4A7C15
LAST_LETTER = 0x323B0  # no letter or digit is assigned beyond this code point
U64 = np.uint64


@cache
def folding(digits: bool) -> np.ndarray:
    """Lower-case code point by code point; 0 for what is no letter (or digit)."""
    table = np.zeros(LAST_LETTER + 1, np.uint32)
    for code in range(LAST_LETTER):
        char = chr(code)
        if char.isalpha() or digits and char.isalnum():
            table[code] = ord(char.lower()[0])
    return table


def folded(piece: str, digits: bool = True) -> np.ndarray:
    codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
    return folding(digits)[np.minimum(codes, LAST_LETTER)]


@cache
def _powers(size: int = PIECE_CHARS) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` modulo 2**64 and their inverses."""
    up = np.full(size + 1, BASE, U64)
    down = np.full(size + 1, pow(BASE, -1, 1 << 64), U64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> U64(32))) * U64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return values ^ (values >> U64(32))


def pieces(text: str) -> Iterator[tuple[int, str]]:
    """Offsets and pieces of a text, cut after a space; only a run without any space over
    the whole length of a piece is cut elsewhere."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        cut = text.rfind(" ", start, start + PIECE_CHARS) + 1
        end = cut if cut > start else start + PIECE_CHARS
        yield start, text[start:end]
        start = end
    yield start, text[start:]


def word_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (in code points) of every word of a text; null has none."""
    hashes, starts, ends = [], [], []
    up, down = _powers()
    for offset, piece in pieces(text or ""):
        codes = folded(piece)
        edges = np.flatnonzero(np.diff(codes > 0, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        total = np.zeros(len(codes) + 1, U64)
        np.cumsum(codes * up[: len(codes)], out=total[1:])
        hashes.append(mixed((total[last] - total[first]) * down[first]))
        starts.append(first + offset)
        ends.append(last + offset)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def shingles(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Distinct hashes of all runs of ``width`` words, rising; a shorter text is one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, U64)
    for k in range(width):
        runs = runs * U64(BASE) + words[k: len(words) - width + 1 + k]
    return np.unique(mixed(runs))
