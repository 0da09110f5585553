"""Mine phrases whose words stand together more often than by chance.

Every run of up to four words gets a Rabin-Karp fingerprint from prefix polynomials over a whole
batch of texts. Spark adds up equal fingerprints and keeps two documents for each, from which the
frequent phrases are read at the end; two texts under one fingerprint are thus noticed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefloor.llm.groups import staged
from storefloor.llm.words import BASE, U64, _powers, mixed
from storefloor.sources.tables import table_path

WORD, GAP, BREAK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = GAP
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PIECE_BYTES = 1 << 19
BATCH_WORDS = 1 << 18
LONGEST = 4
PAGE = 1 << 16  # counters in one page of the filter
LARGEST_FILTER = 1 << 28  # counters; 32 MB as bits
SEEDS = range(1, 9)
HASH, PIECE, TEXT, START, END = range(5)  # rows of a matrix of words


def _cuts(data: bytes) -> Iterator[tuple[int, int]]:
    """Ranges of about ``PIECE_BYTES`` of a text that never cut a word."""
    start = 0
    while len(data) - start > PIECE_BYTES:
        end = start + PIECE_BYTES
        while end < len(data) and KINDS[data[end]] == WORD:
            end += 1
        yield start, end
        start = end
    yield start, len(data)


def _portions(texts: list[bytes]) -> Iterator[list[tuple[int, int, int]]]:
    """Texts and parts of long texts (``place, start, end``) in groups of about ``PIECE_BYTES``."""
    held, size = [], 0
    for place, data in enumerate(texts):
        for start, end in _cuts(data):
            if held and size + end - start > PIECE_BYTES:
                yield held
                held, size = [], 0
            held.append((place, start, end))
            size += end - start + 1
    yield held


def read_words(texts: list[bytes]) -> Iterator[np.ndarray]:
    """All words of UTF-8 texts as matrices of bounded width, a column each: hash, number of the
    piece and of the text it stands in, first byte and end there.

    Capitals A to Z are lowered. White space parts words; punctuation and line ends part pieces.
    """
    piece = 0
    for held in _portions(texts):
        data = np.frombuffer(b"\n".join(texts[k][a:b] for k, a, b in held), np.uint8)
        place, start, end = np.array(held, np.int64).reshape(-1, 3).T
        kinds = KINDS[data]
        edges = np.flatnonzero(np.diff(kinds == WORD, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        up, down = _powers(1 << max(len(data), PIECE_BYTES).bit_length())
        total = np.zeros(len(data) + 1, U64)
        np.cumsum((LOWER[data] + U64(1)) * up[: len(data)], out=total[1:])
        begin = np.cumsum(end - start + 1) - (end - start + 1)
        part = np.searchsorted(begin, first, "right") - 1
        shift = (start - begin)[part]
        breaks = np.cumsum(kinds == BREAK)
        piece += len(start) > 0 and start[0] == 0  # else this goes on with the text before
        yield np.stack([mixed((total[last] - total[first]) * down[first]).view(np.int64),
                        piece + breaks[first], place[part], first + shift, last + shift])
        piece += int(breaks[-1]) if len(breaks) else 0


def batches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, int]]:
    """Words as from :func:`read_words` in larger matrices, and how many of them begin runs there;
    the last ones come again in the next matrix."""
    held, count = [], 0
    for words in read_words(texts):
        held.append(words)
        count += words.shape[1]
        if count >= BATCH_WORDS:
            joined = np.concatenate(held, axis=1)
            ready = count - LONGEST + 1
            yield joined, ready
            held, count = [joined[:, ready:]], LONGEST - 1
    yield np.concatenate(held, axis=1), count


def runs(words: np.ndarray, ready: int, codes: np.ndarray, seed: int, size: int,
         filters: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length the places where runs of words begin, and their fingerprints.

    ``codes`` tell the languages of the texts apart. ``filters`` hold one bit for each of ``size``
    counters by length; runs without their bit are left out, with all longer runs around them.
    """
    hashes, pieces = words[HASH].view(U64), words[PIECE]
    code = codes[words[TEXT]]
    up, down = _powers(1 << (len(hashes) | BATCH_WORDS).bit_length())
    total = np.zeros(len(hashes) + 1, U64)
    np.cumsum((hashes ^ U64(seed)) * up[: len(hashes)], out=total[1:])
    alive = np.ones(len(hashes), bool)
    for n in range(1, min(LONGEST, len(hashes)) + 1):
        if n == 2:
            alive = pieces[1:] == pieces[:-1]
        elif n > 2:
            alive = alive[:-1] & alive[1:]
        at = np.flatnonzero(alive)
        prints = mixed((total[at + n] - total[at]) * down[at] + code[at] + U64(n))
        if n in filters:
            place = prints & U64(size - 1)
            passed = filters[n][place >> U64(3)] >> (place & U64(7)).astype(np.uint8) & 1 > 0
            alive[at[~passed]] = False
            at, prints = at[passed], prints[passed]
        begun = at < ready
        yield n, at[begun], prints[begun]


def _encoded(frame: pd.DataFrame) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    return ([(t or "").encode() for t in frame["text"]], frame["code"].to_numpy().view(U64),
            frame["key"].to_numpy())


def frequent_bits(docs: DataFrame, length: int, least: int, seed: int, size: int,
                  filters: dict[int, np.ndarray]) -> np.ndarray:
    """One bit for each of ``size`` counters that runs of ``length`` words raise to ``least``.

    Runs share counters by their fingerprint, so all frequent ones have their bit, and few others
    as long as there are more counters than frequent runs. The result is of fixed size.
    """
    least = min(least, 65_535)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, codes, _ = _encoded(frame)
            for words, ready in batches(texts):
                for n, _, prints in runs(words, ready, codes, seed, size, filters):
                    if n == length:
                        place, times = np.unique(prints & U64(size - 1), return_counts=True)
                        page, first = np.unique(place // PAGE, return_index=True)
                        low, times = place.astype(np.uint16), np.minimum(times, 65_535).astype(np.uint16)
                        yield pd.DataFrame({
                            "page": page.astype(np.int64),
                            "places": [p.tobytes() for p in np.split(low, first)[1:]],
                            "times": [t.tobytes() for t in np.split(times, first)[1:]]})

    def add(page: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros(PAGE, np.int64)
        for places, times in zip(page["places"], page["times"]):
            sums[np.frombuffer(places, np.uint16)] += np.frombuffer(times, np.uint16)
        bits = np.packbits(sums >= least, bitorder="little").tobytes()
        return pd.DataFrame({"page": page["page"][:1], "bits": [bits]})

    pages = (docs.mapInPandas(count, "page long, places binary, times binary")
                 .groupBy("page").applyInPandas(add, "page long, bits binary").toPandas())
    bits = np.zeros((size // PAGE, PAGE // 8), np.uint8)
    for page, found in zip(pages["page"], pages["bits"]):
        bits[page] = np.frombuffer(found, np.uint8)
    return bits.ravel()


def _phrase_texts(docs: DataFrame, counted: DataFrame, seed: int) -> DataFrame:
    """Read the words of counted fingerprints from the documents kept for them:
    ``print, lang, phrase, unlike``; ``unlike`` tells that two documents disagree."""
    wanted = (counted.select("print", F.explode(F.array_distinct(F.array("one", "other"))).alias("key"))
                     .groupBy("key").agg(F.collect_list("print").alias("prints")))

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, codes, keys = _encoded(frame)
            langs = frame["lang"].to_numpy()
            asked = np.unique(np.concatenate([mixed(np.asarray(p, np.int64).view(U64) ^ U64(k & (2**64 - 1)))
                                              for p, k in zip(frame["prints"], keys.tolist())]))
            found = []
            for words, ready in batches(texts):
                for n, at, prints in runs(words, ready, codes, seed, PAGE, {}):
                    text = words[TEXT, at]
                    pair, first = np.unique(mixed(prints ^ keys.view(U64)[text]), return_index=True)
                    for k in first[np.isin(pair, asked)].tolist():
                        span = words[START:, at[k]: at[k] + n].T.tolist()
                        data = b" ".join(texts[text[k]][a:b] for a, b in span).lower()
                        found.append((prints[k].astype(np.int64), langs[text[k]], data.decode()))
            yield pd.DataFrame(found, columns=["print", "lang", "phrase"], dtype=object)

    held = docs.dropDuplicates(["key"]).join(wanted.hint("merge"), "key")
    return (held.mapInPandas(find, "print long, lang string, phrase string").groupBy("print").agg(
        F.first("lang").alias("lang"), F.min("phrase").alias("phrase"), F.max("phrase").alias("last"))
        .select("print", "lang", "phrase", (F.col("phrase") != F.col("last")).alias("unlike")))


def count_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to four words with at least ``least`` occurrences in texts of one ``lang``:
    ``lang, phrase, words, f``; and the number ``n`` of all words of each ``lang``.

    Runs overlap and never cross punctuation or line ends. A null language counts as ``und``.
    """
    keyed = (docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
                 .withColumns({"code": F.xxhash64("lang"), "key": F.xxhash64("lang", "text")}))
    total = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    size = min(max(1 << (total // 32).bit_length(), PAGE), LARGEST_FILTER)
    for seed in SEEDS:
        filters = {}
        for length in (2, 3):
            filters[length] = frequent_bits(keyed, length, least, seed, size, filters)
        shared = docs.sparkSession.sparkContext.broadcast(filters)

        def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                texts, codes, keys = _encoded(frame)
                for words, ready in batches(texts):
                    text, first, times = np.unique(words[TEXT, :ready], return_index=True, return_counts=True)
                    yield pd.DataFrame({"words": 0, "print": codes[text].view(np.int64), "f": times,
                                        "key": keys[text]})
                    for n, at, prints in runs(words, ready, codes, seed, size, shared.value):
                        prints, first, times = np.unique(prints, return_index=True, return_counts=True)
                        yield pd.DataFrame({"words": n, "print": prints.view(np.int64), "f": times,
                                            "key": keys[words[TEXT, at[first]]]})

        counted = staged(keyed.mapInPandas(count, "words int, print long, f long, key long")
                         .groupBy("words", "print").agg(F.sum("f").alias("f"), F.min("key").alias("one"),
                                                        F.max("key").alias("other"))
                         .filter((F.col("f") >= least) | (F.col("words") == 0)), "prints")
        texts = staged(_phrase_texts(keyed, counted.filter("words > 0"), seed), "phrases")
        if not texts.filter("unlike").limit(1).count():
            break  # else two phrases share a fingerprint: count anew with others
    else:
        raise RuntimeError("phrases share fingerprints under every seed")
    langs = keyed.select("lang", "code").distinct()
    sizes = counted.filter("words = 0").join(langs, F.col("print") == F.col("code")).select(
        "lang", F.col("f").alias("n"))
    return counted.filter("words > 0").join(texts, "print").select("lang", "phrase", "words", "f"), sizes


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose words belong together.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); null texts are empty and other columns are
    ignored. Phrases have at least ``least`` occurrences ``a``. Cut in two, with ``l`` and ``r``
    occurrences of the parts, a phrase scores ``2000000 * a / (l + r)``, rounded down; the cut with
    the lowest score counts (ties: the first). A phrase goes if a longer one around it has at
    least 80% of its occurrences. Equal scores are ordered by ``a``, then by the phrase.
    """
    counts, sizes = count_phrases(docs, least)
    counts = staged(counts.withColumn("split", F.split("phrase", " ")), "counts")
    long = counts.filter("words > 1")
    part = counts.select("lang", F.col("phrase").alias("part"), F.col("f").alias("part_f"))

    def piece(start: str, length: str):
        return F.expr(f"array_join(slice(split, {start}, {length}), ' ')")

    cuts = (long.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
                .withColumns({"head": piece("1", "k"), "tail": piece("k + 1", "words - k")}))
    cuts = (cuts.join(part.select("lang", F.col("part").alias("head"), F.col("part_f").alias("l")), ["lang", "head"])
                .join(part.select("lang", F.col("part").alias("tail"), F.col("part_f").alias("r")), ["lang", "tail"]))
    exact = "cast({} as decimal(20, 0))".format
    scored = cuts.withColumn("score", F.expr(
        f"{exact(2000000)} * {exact('f')} div ({exact('l')} + {exact('r')})"))
    best = scored.groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.first("f").alias("a"))
    inside = (long.filter("words > 2")
                  .withColumn("length", F.explode(F.expr("sequence(2, words - 1)")))
                  .withColumn("start", F.explode(F.expr("sequence(1, words - length + 1)")))
                  .select("lang", piece("start", "length").alias("phrase"), F.col("f").alias("outer"))
                  .groupBy("lang", "phrase").agg(F.max("outer").alias("outer")))
    kept = (best.join(inside, ["lang", "phrase"], "left")
                .filter(f"outer is null or {exact(100)} * {exact('outer')} < {exact(80)} * {exact('a')}"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
                .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
                .join(sizes, "lang")
                .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of each language of all documents."""
    return collocations(spark.read.parquet(table_path(root, "documents")))
