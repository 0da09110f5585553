"""Group words that differ by one letter, and name the common spelling of each.

Two words differ by a single edit exactly if their common prefix and common suffix together reach
the longer length minus one. One of the two then covers half of the longer word, so only words
with an equal half are compared: as padded matrices of code points, tile by tile.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefloor.llm.groups import pair_cells, staged

LETTERS = "A-Za-zÀ-ÿ"
WORD = re.compile(f"[{LETTERS}]+")
NO_LETTER = re.compile(f"[^{LETTERS}]")
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PIECE_CHARS = 1 << 20
WORDS_KEPT = 150_000
BLOCK_ROWS = 16_384
TILE = 256


def _parts(text: str) -> Iterator[str]:
    """Pieces of a text, cut where no word is."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        gap = NO_LETTER.search(text, start + PIECE_CHARS)
        end = gap.end() if gap else len(text)
        yield text[start:end]
        start = end
    yield text[start:]


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word stands in all texts: ``word, n``. Only the letters A to Z are
    lowered; a null text has no words."""
    def table(seen: Counter) -> pd.DataFrame:
        # Plain objects: Arrow may cut text columns of pandas' own type into several chunks.
        return pd.DataFrame({"word": pd.Series(list(seen), dtype=object), "n": list(seen.values())})

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for frame in frames:
            for text in frame["text"]:
                for part in _parts(text or ""):
                    seen.update(WORD.findall(part))
                if len(seen) > WORDS_KEPT:
                    yield table(seen)
                    seen.clear()
        yield table(seen)

    return (docs.select("text").mapInPandas(count, "word string, n long")
                .groupBy(F.translate("word", CAPITALS, SMALL).alias("word")).agg(F.sum("n").alias("n")))


def _matrix(words: list[str]) -> np.ndarray:
    """Code points of words, one column each, padded with zeros below."""
    return np.array(words).view(np.uint32).reshape(len(words), -1).T.copy()


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of every column of ``a`` and every column of ``b``."""
    length = np.zeros((a.shape[1], b.shape[1]), np.int32)
    same = np.ones(length.shape, bool)
    for one, other in zip(a, b):
        same &= one[:, None] == other[None, :]
        if not same.any():
            break
        length += same
    return length


def single_edits(words: list[str], cell: np.ndarray, part: np.ndarray, cross: np.ndarray,
                 head: np.ndarray, longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words of one cell that are one edit apart, the longer of ``longer`` letters.

    Rows are sorted by ``cell``. Pairs that share a first half are found by their ``head``
    cells only; a ``cross`` cell holds two parts of a group and yields pairs between them.
    """
    size = np.array([len(w) for w in words])
    tiles = [slice(k, k + TILE) for k in range(0, len(words), TILE)]
    front = [_matrix(words[t]) for t in tiles]
    back = [_matrix([w[::-1] for w in words[t]]) for t in tiles]
    ones, others = [np.zeros(0, int)], [np.zeros(0, int)]
    for i, a in enumerate(tiles):
        for j in range(i, len(tiles)):
            b = tiles[j]
            if cell[b][0] > cell[a][-1]:
                break
            prefix = _agreement(front[i], front[j])
            near = prefix + _agreement(back[i], back[j]) >= longer - 1
            near &= cell[a][:, None] == cell[b]
            near &= np.maximum(size[a][:, None], size[b]) == longer
            near &= head[a][:, None] | (prefix < (longer + 1) // 2)
            near &= ~cross[a][:, None] | (part[a][:, None] != part[b])
            one, other = np.nonzero(np.triu(near, 1) if i == j else near)
            ones.append(one + a.start)
            others.append(other + b.start)
    return np.concatenate(ones), np.concatenate(others)


def _compare(block: pd.DataFrame) -> pd.DataFrame:
    """For each word with near words in a block: their number and the most frequent of them."""
    found = []
    for longer, rows in block.sort_values("cell").groupby("longer"):
        words, n = rows["word"].tolist(), rows["n"].to_numpy()
        a, b = single_edits(words, *(rows[c].to_numpy() for c in ("cell", "part", "cross", "head")),
                            longer)
        a, b = np.append(a, b), np.append(b, a)
        order = np.array(sorted(range(len(words)), key=lambda k: (-n[k], words[k])))
        best = np.full(len(words), len(words))
        np.minimum.at(best, a, np.argsort(order)[b])
        near = np.bincount(a, minlength=len(words))
        for k in np.flatnonzero(near):
            top = order[best[k]]
            found.append((words[k], near[k], n[top], words[top]))
    return pd.DataFrame(found, columns=["word", "near", "top_n", "top"], dtype=object)


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``word`` (with ``n``) that has near words: ``n_near``, their
    number, and ``top_n, top``, the most frequent one (ties: the first by code points)."""
    length = F.length("word")
    halves = (words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longer"))
                   .withColumn("head", F.explode(F.array(F.lit(True), F.lit(False))))
                   .withColumn("half", F.when(F.col("head"), F.expr(
                       "left(word, (longer + 1) div 2)")).otherwise(F.expr("right(word, longer div 2)")))
                   .withColumn("ends", F.xxhash64("longer", "head", "half")).drop("half"))
    blocks = words.count() * 4 // BLOCK_ROWS + 1
    cells = (pair_cells(halves, "ends", "word", block=4096)
             .withColumn("cross", F.col("low") < F.col("high"))
             .withColumn("cell", F.xxhash64("ends", "low", "high"))
             .withColumn("block", F.pmod("cell", F.lit(blocks)))
             .select("block", "cell", "part", "cross", "head", "longer", "word", "n"))
    return (cells.repartition(min(blocks, 20_000), "block").groupBy("block")
                 .applyInPandas(_compare, "word string, near long, top_n long, top string")
                 .groupBy("word").agg(F.sum("near").alias("n_near"), F.min(
                     F.struct((-F.col("top_n")).alias("less"), "top")).alias("best"))
                 .select("word", "n_near", (-F.col("best.less")).alias("top_n"), "best.top"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until a word without one: ``word, root``.

    Each round doubles the steps taken, so few rounds are needed. Forms must not go in circles.
    """
    steps = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = steps.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        moved = staged(steps.join(ahead, F.col("root") == F.col("_word"), "left").select(
            "word", F.coalesce("_root", "root").alias("root"), F.isnotnull("_root").alias("moved")), "forms")
        steps = moved.select("word", "root")
        if not moved.filter("moved").limit(1).count():
            return steps


def spelling_variants(docs: DataFrame, letters: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """Words of all ``text`` with their likely correct form.

    Words have at least ``letters`` letters and ``least`` occurrences ``n``. ``n_near`` counts the
    words that differ by one inserted, deleted or replaced letter. ``form`` is the most frequent
    of them (ties: the first by code points) if it is at least ``ratio`` times as frequent, with
    its count ``form_n``; else both are null. ``root`` is the last word reached by following
    forms, the word itself if it has none. Null and empty texts have no words; repeated rows
    count each time; other columns are ignored.
    """
    words = staged(count_words(docs).filter((F.length("word") >= letters) & (F.col("n") >= least)), "words")
    near = near_words(words).withColumnRenamed("word", "_word")
    known = staged(words.join(near, F.col("word") == F.col("_word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(F.col("top_n") >= ratio * F.col("n"), F.struct("top", "top_n")).alias("form")), "near")
    roots = last_forms(known.filter("form is not null").select("word", F.col("form.top").alias("form")))
    return known.join(roots, "word", "left").select(
        "word", F.col("form.top").alias("form"), F.coalesce("root", "word").alias("root"),
        "n", "n_near", F.col("form.top_n").alias("form_n"))
