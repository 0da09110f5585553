"""Fingerprints of texts that change only where the text does: locally consistent parsing.

Deterministic coin tossing cuts a sequence into phrases by looking at nothing but neighbouring
symbols. Each phrase gets a name, the names are cut into phrases again, and so on. Equal passages
thus get equal names at every level, up to a few at their ends, wherever they stand in a text.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from storefloor.llm.words import U64, _powers, mixed

PIECE_CHARS = 1 << 16
LEVEL = 3  # its phrases have about 25 characters
PLACES = 120
FACTORS = mixed(np.arange(1, PLACES + 1, dtype=U64)) | U64(1)
LOWEST = np.array([0] + [(k & -k).bit_length() - 1 for k in range(1, 256)], np.uint8)


def _tossed(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A label below 8 for every name, unlike that of the name before it.

    A label says at which bit a symbol differs from the one before, and how; labels are labelled
    again twice. The first symbol of a text is told by its lowest bit.
    """
    differ = names.copy()
    differ[1:] ^= names[:-1]
    differ[first] = 1
    bit = np.bitwise_count((differ & -differ) - names.dtype.type(1))  # the lowest one that is set
    labels = 2 * bit + (names >> bit & names.dtype.type(1)).astype(np.uint8)
    for _ in range(2):
        differ = labels.copy()
        differ[1:] ^= labels[:-1]
        differ[first] = 1
        bit = LOWEST[differ]
        labels = 2 * bit + (labels >> bit & 1)
    return labels


def phrases(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut sequences of names into phrases and name these; ``first`` marks where a text begins.

    A run of one name becomes a single symbol. A phrase begins with a text and at every label
    larger than both its neighbours.
    """
    new = first.copy()
    new[1:] |= names[1:] != names[:-1]
    if not new.all():
        heads = np.flatnonzero(new)
        length = np.diff(heads, append=len(names))
        names, first = names[heads], first[heads]
        runs = length > 1
        names[runs] = mixed(names[runs] + length[runs].astype(U64)).astype(names.dtype)
    labels = _tossed(names, first).astype(np.int8)
    starts = first.copy()
    starts[1:-1] |= (labels[1:-1] > labels[:-2]) & ((labels[1:-1] > labels[2:]) | first[2:])
    heads = np.flatnonzero(starts)
    up, down = _powers()
    total = np.zeros(len(names) + 1, U64)
    np.cumsum(names * up[: len(names)], out=total[1:])
    ends = np.append(heads[1:], len(names))
    return mixed((total[ends] - total[heads]) * down[heads]), first[heads]


def _pieces(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in groups of bounded length, with their places; longer ones in several pieces, each
    in a group of its own but for the last."""
    places, held, size = [], [], 0
    for place, text in enumerate(texts):
        for start in range(0, len(text), PIECE_CHARS):
            piece = text[start: start + PIECE_CHARS]
            if size + len(piece) > PIECE_CHARS:
                yield places, held
                places, held, size = [], [], 0
            places.append(place)
            held.append(piece)
            size += len(piece)
    if held:
        yield places, held


def sketches(texts: list[str]) -> np.ndarray:
    """The smallest phrase name of each text under each of ``PLACES`` hash functions."""
    least = np.full((PLACES, len(texts)), np.iinfo(U64).max, U64)
    for places, held in _pieces(texts):
        names = np.frombuffer("".join(held).encode("utf-32-le", "surrogatepass"), np.uint32)
        first = np.zeros(len(names), bool)
        first[np.cumsum([0, *map(len, held[:-1])])] = True
        for _ in range(LEVEL):
            names, first = phrases(names, first)
        begin = np.flatnonzero(first)
        found = [np.minimum.reduceat(names * factor, begin) for factor in FACTORS]
        least[:, places] = np.minimum(least[:, places], found)
    return least


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of a text, 160 characters; empty for a null or empty text.

    Equal texts have equal fingerprints. Texts of over 65,536 characters are parsed in pieces of
    that length.
    """
    texts = texts.fillna("").tolist()
    marks = mixed(sketches(texts)).astype(np.uint8).T
    return pd.Series([b64encode(m.tobytes()).decode() if t else "" for m, t in zip(marks, texts)],
                     dtype=object)


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """About the share of phrases that two fingerprinted texts have in common, 0 to 1.

    Two empty fingerprints are alike, an empty and another one are not; null counts as empty.
    """
    one, other = one.fillna(""), other.fillna("")
    found = (one == other).astype(float)
    both = (one != "") & (other != "")
    a, b = (np.frombuffer(b64decode("".join(s[both])), np.uint8).reshape(-1, PLACES) for s in (one, other))
    chance = 1 / 256  # that two unlike marks agree
    found[both] = np.maximum(((a == b).mean(axis=1) - chance) / (1 - chance), 0)
    return found
