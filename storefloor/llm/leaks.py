"""Find passages of benchmark items in documents, also with some words replaced.

Hashes of spaced words of both tables are joined; every alignment of a text with an item that
this gives is then checked word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefloor.llm.groups import staged
from storefloor.llm.words import BASE, U64, mixed, word_hashes
from storefloor.sources.tables import table_path

# Positions of a run of words that must agree (1) or may differ (0).
MASKS = ("11101001111", "110110010111", "1101001100111", "11110111")
SHORTEST_MASK = len(MASKS[-1])
# Bits of the filter that tells which seeds some item may have: 16 MB, whatever the benchmark.
FILTER_BITS = 27
FOUND = "array<struct<item_id: long, start: long, end: long, words: int, matched: int>>"


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """One hash for each start of the mask, of the words at its ones."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, U64)
    total = np.full(n, len(mask), U64)
    for k, bit in enumerate(mask):
        if bit == "1":
            total = total * U64(BASE) + words[k: k + n]
    return mixed(total)


def _masks(words: int) -> tuple[str, ...]:
    """The masks for an item: one of all its words if it is too short for the usual ones."""
    return MASKS if words >= SHORTEST_MASK else ("1" * words,) if words else ()


def item_seeds(items: DataFrame) -> DataFrame:
    """``item, seed, place, width`` of every seed of the benchmark ``items`` (``item, text``)."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for item, text in zip(frame["item"], frame["text"]):
                words = word_hashes(text)[0]
                for mask in _masks(len(words)):
                    found = seeds(words, mask).view(np.int64)
                    yield pd.DataFrame({"item": item, "seed": found, "place": np.arange(len(found)),
                                        "width": len(mask)})

    return items.select("item", "text").mapInPandas(cut, "item long, seed long, place int, width int")


def seed_filter(known: DataFrame) -> np.ndarray:
    """A bit for each value of the first ``FILTER_BITS`` bits of a seed: whether one has it."""
    bit = F.shiftrightunsigned("seed", 64 - FILTER_BITS) + 1  # bitmap buckets count from one
    filled = known.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in filled.toLocalIterator():
        part = np.frombuffer(row.bits, np.uint8)
        bits[(row.bucket - 1) * len(part): row.bucket * len(part)] = part
    return bits


def text_seeds(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``key, seed, place`` of the seeds of ``texts`` (``key, text``) that pass the filter of
    the ``known`` ones."""
    widths = {row.width for row in known.select("width").distinct().collect()}
    masks = [m for m in MASKS if len(m) in widths]
    masks += ["1" * width for width in sorted(widths) if width < SHORTEST_MASK]
    bits = texts.sparkSession.sparkContext.broadcast(seed_filter(known))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys, places, found = [], [], []
            for key, text in zip(frame["key"], frame["text"]):
                words = word_hashes(text)[0]
                for mask in masks:
                    own = seeds(words, mask)
                    bit = own >> U64(64 - FILTER_BITS)
                    at = np.flatnonzero(bits.value[bit >> U64(3)] >> (bit & U64(7)).astype(np.uint8) & 1)
                    keys.append(np.full(len(at), key))
                    places.append(at)
                    found.append(own[at].view(np.int64))
            if keys:
                yield pd.DataFrame({"key": np.concatenate(keys), "seed": np.concatenate(found),
                                    "place": np.concatenate(places)})

    return texts.mapInPandas(cut, "key long, seed long, place int")


def overlap(words: np.ndarray, own: np.ndarray, shift: int, min_words: int,
            similarity: float) -> tuple[int, int, int] | None:
    """Start, end and words in place of the best stretch of a text's ``words`` that agrees with
    an item's ``own`` words laid ``shift`` words into it, if it is long and alike enough."""
    low, high = max(0, -shift), min(len(own), len(words) - shift)
    same = own[low:high] == words[low + shift: high + shift]
    # Each word in place scores 1 - s and each other one -s, so that a stretch has the share
    # s in place if the sum does not fall from its start to its end. The earliest such start
    # gives each end its most words in place.
    sums = np.concatenate([[0], np.cumsum(same - similarity)])
    begins = np.searchsorted(-np.minimum.accumulate(sums), -sums - 1e-9)
    placed = np.concatenate([[0], np.cumsum(same)])
    end = int(np.argmax(placed - placed[begins]))
    start = int(begins[end])
    matched = int(placed[end] - placed[start])
    if matched < min(min_words, math.ceil(similarity * len(own))):
        return None
    inside = start + np.flatnonzero(same[start:end])
    return low + shift + int(inside[0]), low + shift + int(inside[-1]) + 1, matched


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 13,
               similarity: float = 0.8) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items (``item_id, text``) that each ``text`` holds a
    passage of.

    A passage counts with ``min_words`` words in their places (in short items the share
    ``similarity``) and at least the share ``similarity`` of its words in place. Items of under
    eight words count only whole. Each element has the item, the passage's start and end in the
    text, its words and those in place; of several passages of one item, that with most words in
    place.

    Null and empty texts hold nothing, and null or wordless items are nowhere; repeated items
    count once, repeated documents each. A column ``leaks`` of ``docs`` is replaced.
    """
    items = (benchmark.select("item_id", "text").filter("text is not null").distinct()
                      .withColumn("item", F.xxhash64("item_id", "text")))
    known = staged(item_seeds(items), "seeds")
    hits = text_seeds(docs.select(F.xxhash64("text").alias("key"), "text"), known)
    aligned = (hits.join(known.withColumnRenamed("place", "_place"), "seed")
                   .select("key", "item", (F.col("place") - F.col("_place")).alias("shift")).distinct())
    # Only the items found travel to the texts, once for each text and not for each copy of it.
    tried = (aligned.join(items, "item").groupBy("key")
                    .agg(F.collect_list(F.struct("item_id", "shift", F.col("text").alias("item")))
                          .alias("_tried")).withColumnRenamed("key", "_key"))

    @F.pandas_udf(FOUND)
    def check(texts: pd.Series, tried: pd.Series) -> pd.Series:
        found = []
        for text, hits in zip(texts, tried):
            best: dict = {}
            if hits is not None:
                words, starts, ends = word_hashes(text)
                for hit in sorted(hits, key=lambda h: h["shift"]):
                    match = overlap(words, word_hashes(hit["item"])[0], hit["shift"], min_words, similarity)
                    name = hit["item_id"], hit["item"]
                    if match and match[2] > best.get(name, (0, 0, 0))[2]:
                        best[name] = match
            found.append([{"item_id": item, "start": int(starts[a]), "end": int(ends[b - 1]),
                           "words": b - a, "matched": n} for (item, _), (a, b, n) in best.items()])
        return pd.Series(found, dtype=object)

    kept = [name for name in docs.columns if name != "leaks"]
    asked = F.when(F.col("_key").isNotNull(), F.col("text"))  # other texts need not go to Python
    return (docs.join(tried, F.xxhash64(docs["text"]) == tried["_key"], "left")
                .select(*kept, check(asked, "_tried").alias("leaks")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item."""
    found = find_leaks(docs.withColumn("_row", F.struct(*docs.columns)).select("_row", "text"), benchmark)
    return found.filter(F.size("leaks") == 0).select("_row.*")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and how well it agrees."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    return find_leaks(docs, benchmark).select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", "leak.*")
