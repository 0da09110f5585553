"""Remove long passages that stand more than once in a corpus.

Every window of ``length`` bytes has an anchor, the smallest hash of the short strings in it, so
equal windows have equal anchors wherever they stand. Texts are cut into pieces of neighbouring
windows with one anchor. Pieces that share an anchor meet in one block, whose Burrows-Wheeler
transform shows which windows stand there more than once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefloor.llm.groups import pair_cells, staged
from storefloor.llm.words import U64, _powers, mixed
from storefloor.sources.tables import table_path

STARTS_AT_ONCE = 1 << 18
BLOCK_BYTES = 1 << 18
CUT = ("array<struct<anchor: long, piece: long, start: long, windows: long, folds: boolean, "
       "left: long, right: long>>")


def cut(text: bytes, length: int) -> list[tuple[int, int, int, int, bool, int, int]]:
    """Anchor, hash, first byte and number of windows of each piece of a text, whether its anchor
    stands in it twice, so that it may repeat itself, and the hashes of its anchor together with the
    bytes on the left and on the right.

    A window has half of its other bytes or more on one side of its anchor, so equal windows agree
    in one of the two. They are 0 where the piece has too few bytes on that side.
    """
    short = length // 4
    up, down = _powers()
    found = []
    for offset in range(0, len(text) - length + 1, STARTS_AT_ONCE):
        part = np.frombuffer(text, np.uint8, min(STARTS_AT_ONCE + length - 1, len(text) - offset),
                             offset)
        total = np.zeros(len(part) + 1, U64)
        np.cumsum((part + U64(1)) * up[: len(part)], out=total[1:])
        least = grams = mixed((total[short:] - total[:-short]) * down[: len(part) - short + 1])
        wide, size = length - short + 1, 1
        while 2 * size <= wide:  # minimum over twice as many neighbours each time
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if wide > size:
            least = np.minimum(least[: size - wide], least[wide - size:])
        first = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
        windows = np.diff(np.append(first, len(least)))
        last = first + windows + length - 1
        at = [np.flatnonzero(grams[a: b - short + 1] == anchor)
              for a, b, anchor in zip(first.tolist(), last.tolist(), least[first])]
        folds = [len(places) > 1 for places in at]
        place, side = first + np.array([places[0] for places in at]), (length - short) // 2
        ends = []
        for a, b in ((place - side, place + short), (place, place + short + side)):
            inside = (a >= first) & (b <= last)
            a, b = np.where(inside, a, 0), np.where(inside, b, 0)
            ends.append((mixed((total[b] - total[a]) * down[a] + U64(len(ends))) * inside).astype(np.int64))
        piece = mixed((total[last] - total[first]) * down[first] + windows.astype(U64))
        found += zip(least[first].astype(np.int64).tolist(), piece.astype(np.int64).tolist(),
                     (first + offset).tolist(), windows.tolist(), folds, *(e.tolist() for e in ends))
    return found


def repeated_starts(texts: list[bytes], length: int) -> np.ndarray:
    """Which places of the joined texts, one byte apart, begin a string of ``length`` bytes that
    begins at another place too.

    Backward extension on the Burrows-Wheeler transform finds the common prefix of neighbours in
    suffix order by rising value: where two neighbours differ after ``n`` bytes, so do, after
    ``n + 1``, the suffixes one byte longer. It stops at ``length``; the neighbours without a
    value by then share at least so much.
    """
    codes = np.concatenate([np.append(np.frombuffer(t, np.uint8) + np.int64(1), 0) for t in texts])
    size = len(codes)
    rank, known = codes, 1
    while known <= length:  # order by as many neighbouring ranks as fit in one number
        if known <= max(1, length // 8):
            early, shared = rank, known
        bits = max(1, int(rank.max()).bit_length())
        key = rank.astype(np.int64)
        for k in range(1, 63 // bits):
            key = key << bits | np.roll(rank, -k * known)
        _, rank = np.unique(key, return_inverse=True)
        known *= 63 // bits
    order = np.argsort(rank, kind="stable")
    # ``place[back[i]]`` is ``i``, and ``back[i]`` the place of its suffix with one more byte in front.
    place = np.argsort(codes[order - 1].astype(np.uint16), kind="stable")
    back = np.empty(size, np.int64)
    back[place] = np.arange(size)
    place = np.append(place, size)
    # Ranks by the first bytes tell most neighbours apart; extension goes on from there.
    alike, next_ = early[order], np.roll(early, -1)[order]
    alike, next_ = alike[1:] == alike[:-1], next_[1:] == next_[:-1]
    open_ = np.concatenate([[False], alike & next_, [False]])
    front = np.flatnonzero(alike & ~next_) + 1
    for _ in range(length - shared - 1):
        if not len(front):
            break
        edges = np.flatnonzero(~open_)
        low = edges[np.searchsorted(edges, front) - 1]
        widths = front - low
        member = np.arange(widths.sum()) + np.repeat(low - np.cumsum(widths) + widths, widths)
        # Behind the last suffix of a group with some byte in front, those with this byte differ.
        reached = back[member] + 1
        front = reached[open_[reached] & (place[reached] >= np.repeat(front, widths))]
        open_[front] = False
    same = np.flatnonzero(open_[:size])
    repeated = np.zeros(size, bool)
    repeated[order[same]] = repeated[order[same - 1]] = True
    return repeated


def _runs(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False)).tolist()
    return [{"low": a, "high": b} for a, b in zip(edges[::2], edges[1::2])]


def search_blocks(held: DataFrame) -> DataFrame:
    """Deal pieces (``anchor, piece, bytes``) to blocks in which all with one anchor meet.

    Small groups share blocks of about ``BLOCK_BYTES``. Of a group of over 256 pieces, each pair
    of its parts is a block by itself, in which the pieces of one part meet too.
    """
    blocks = (held.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) // BLOCK_BYTES + 1
    shared = F.pmod(F.xxhash64("anchor"), F.lit(blocks))
    return (pair_cells(held, "anchor", "piece", block=256)
            .filter((F.col("parts") == 1) | (F.col("low") < F.col("high")))
            .withColumn("block", F.when(F.col("parts") == 1, shared)
                        .otherwise(F.xxhash64("anchor", "low", "high")))
            .select("block", "anchor", "piece", "bytes")
            # Blocks are dealt by number: their cost is time, which Spark cannot see in their size.
            .repartition(min(blocks, 20_000), "block"))


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Bytes of each different ``text`` that a string of ``length`` bytes covers which stands
    elsewhere too: ``key`` (a hash of the text) and ``runs`` of repeated window starts.

    Texts without repeated passages are left out.
    """
    @F.pandas_udf(CUT)
    def pieces_of(texts: pd.Series) -> pd.Series:
        names = ("anchor", "piece", "start", "windows", "folds", "left", "right")
        return pd.Series([[dict(zip(names, p)) for p in cut((t or "").encode(), length)] for t in texts])

    keyed = docs.select(F.xxhash64("text").alias("key"), "text")
    long = keyed.filter(F.octet_length("text") >= length)
    copies = long.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    cuts = staged(long.select("key", pieces_of("text").alias("pieces")), "pieces")
    pieces = staged(cuts.dropDuplicates(["key"]).join(copies, "key")
                    .select("key", "copies", F.inline("pieces")), "pieces")
    kinds = pieces.groupBy("anchor", "piece").agg(
        F.sum("copies").alias("n"), F.max("folds").alias("folds"), F.max("left").alias("left"),
        F.max("right").alias("right"), F.min(F.struct("key", "start", "windows")).alias("at"))
    shared = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("all"),
                                         F.max("folds").alias("any_folds"))
    kinds = staged(kinds.join(shared, "anchor").filter("all > 1 or folds").select(
        "anchor", "piece", "n", "kinds", "any_folds", "left", "right", "at.*"), "kinds")

    # Only pieces that agree with another one beside their anchor can share a window with it.
    ends = kinds.filter("kinds > 1 and not any_folds").select(
        "anchor", "piece", F.explode(F.array("left", "right")).alias("end")).filter("end != 0")
    agreeing = ends.join(ends.groupBy("end").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "end")
    asked = agreeing.select("anchor", "piece").union(
        kinds.filter("any_folds").select("anchor", "piece")).distinct()
    unlike = kinds.join(asked, ["anchor", "piece"])
    held = (keyed.join(unlike.hint("merge"), "key").select(
        "anchor", "piece", F.substring(F.encode("text", "UTF-8"), F.col("start").cast("int") + 1,
                                       (F.col("windows") + length - 1).cast("int")).alias("bytes"))
        .dropDuplicates(["anchor", "piece"]))
    held = staged(held, "contents")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        repeated = repeated_starts(group["bytes"].tolist(), length)
        first = np.cumsum([0, *(len(b) + 1 for b in group["bytes"])])
        runs = [_runs(repeated[a: a + len(b) - length + 1]) for a, b in zip(first, group["bytes"])]
        return pd.DataFrame({"anchor": group["anchor"], "piece": group["piece"], "runs": runs})

    found = (search_blocks(held).groupBy("block")
             .applyInPandas(search, "anchor long, piece long, runs array<struct<low: long, high: long>>")
             .select("anchor", "piece", F.inline("runs")))
    # Copies of a piece repeat all of its windows.
    whole = kinds.filter("n > 1").select("anchor", "piece", F.lit(0).cast("long").alias("low"),
                                         F.col("windows").alias("high"))
    marks = staged(found.union(whole), "marks")
    return (pieces.join(marks.hint("merge"), ["anchor", "piece"])
                  .groupBy("key").agg(F.collect_set(F.struct(
                      (F.col("start") + F.col("low")).alias("low"),
                      (F.col("start") + F.col("high")).alias("high"))).alias("runs")))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with what is left of each ``text`` without its repeated passages.

    Adds ``n_bytes`` (of the text as UTF-8), ``n_removed``, ``n_spans`` (removed runs) and
    ``kept`` (the remaining bytes joined, which may cut a character). Each byte goes that a
    string of ``length`` bytes covers which starts elsewhere too, in any text; strings are
    judged on the input, so all copies go. Null texts count as empty. Columns of these names are
    replaced.
    """
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def strip(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, starts in zip(texts, runs):
            data = (text or "").encode()
            change = np.zeros(len(data) + 1, np.int64)
            for run in starts if starts is not None else ():
                change[run["low"]] += 1
                change[run["high"] + length - 1] -= 1
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append((len(data), len(data) - len(kept), len(_runs(gone)), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    found = repeated_passages(docs, length).withColumnRenamed("key", "_key")
    return (docs.drop("n_bytes", "n_removed", "n_spans", "kept")
                .withColumn("_text_key", F.xxhash64("text"))
                .join(found.hint("merge"), F.col("_text_key") == F.col("_key"), "left")
                .withColumn("_left", strip("text", "runs"))
                .select("*", "_left.*").drop("_text_key", "_key", "runs", "_left"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that stand elsewhere."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
