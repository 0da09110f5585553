"""Store documents as token ids in small compressed blocks that share one dictionary.

A token store is a folder with two Parquet tables:

* ``dictionary``: one row, the Zstandard dictionary (``data``) and its SHA-256 (``digest``);
* ``shards``: one row for about 4 MB of neighbouring documents. ``payload`` joins the
  documents' blocks, each compressed by itself, and ``offsets`` says where each begins, so one
  short document can be read without its neighbours. ``digest`` names the dictionary,
  ``width`` the bytes per id, ``slice`` and ``start`` the shard's place in the id stream.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from storefloor.session import work_dir
from storefloor.sources.tables import table_path

SHARD_BYTES = 4 << 20
SHARDS = ("slice int, shard int, start long, n_tokens long, digest string, width int, "
          "doc_ids array<bigint>, offsets array<bigint>, lengths array<bigint>, payload binary")
# A word of Latin letters ends before a character that is surely no letter.
WORD = r" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+(?=[\x00-@\[-`{-\x7f]|\Z)"
# White space as byte-level tokenizers see it: the separators 1C to 1F do not count.
PIECE = re.compile(WORD + r"| ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")


def byte_letters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class _Pieces(dict):
    """The ids of every piece asked for, encoded when it is first met."""

    def __init__(self, tokenizer: Tokenizer, width: int):
        super().__init__()
        self.tokenizer, self.model, self.code = tokenizer, tokenizer.model, "H" if width == 2 else "I"
        self.letters, self.is_word = byte_letters(), re.compile(WORD).fullmatch
        split = tokenizer.pre_tokenizer
        self.plain = (tokenizer.normalizer is None and isinstance(split, ByteLevel)
                      and split.use_regex and not split.add_prefix_space)

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def __missing__(self, piece: str) -> bytes:
        bare = piece.lstrip(" ")
        if self.plain and (bare.isascii() and bare.isalpha() or self.is_word(piece)):
            # There is nothing to split, and the model alone is faster.
            shown = (piece.replace(" ", self.letters[32]) if piece.isascii() else
                     piece.encode().decode("latin-1").translate(self.letters))
            found = self.model.tokenize(shown)
            ids = struct.pack(f"<{len(found)}{self.code}", *[token.id for token in found])
        else:
            ids = self.whole(piece)
        self[piece] = ids
        return ids


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each different word only once.

    Such a tokenizer never joins characters across the pieces that ``PIECE`` finds, so the ids
    of a text are those of its pieces in order. Texts that hold one of the tokenizer's added tokens
    are encoded whole. ``keep`` bounds the number of pieces remembered from one call to the next;
    beyond it, those learned first stay, among which are the common ones.
    """

    def __init__(self, tokenizer_file: str, end_id: int = 0, keep: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.end = end_id.to_bytes(self.width, "little")
        self.keep = keep
        self.known = _Pieces(tokenizer, self.width)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text and the end id, little-endian; null counts as empty."""
        for piece in list(islice(self.known, self.keep // 2, None)) if len(self.known) > self.keep else ():
            del self.known[piece]
        return [(self.known.whole(text) if any(t in text for t in self.added)
                 else b"".join(map(self.known.__getitem__, PIECE.findall(text)))) + self.end
                for text in (text or "" for text in texts)]


@cache
def shared_encoder(tokenizer_file: str, end_id: int = 0) -> WordEncoder:
    """One encoder for all tasks that run in this process, with the words it has seen."""
    return WordEncoder(tokenizer_file, end_id)


def _batches(texts: list[str | None], chars: int = 1 << 17) -> Iterator[slice]:
    """Slices of neighbouring texts with about ``chars`` characters each."""
    first = size = 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= chars:
            yield slice(first, k + 1)
            first, size = k + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def train_dictionary(docs: DataFrame, tokenizer_file: str, documents: int = 2000,
                     longest: int = 8000, size: int = 64 << 10) -> bytes:
    """A Zstandard dictionary for id arrays.

    It learns from those of about ``documents`` texts, picked by a hash, that have at most
    ``longest`` characters. Where these are too few to learn from, the dictionary is empty.
    """
    rate = documents / max(docs.count(), documents)  # a count of rows need not read the texts
    sample = docs.select("text").filter(F.length("text").between(1, longest)).filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < rate * 1_000_003)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"ids": encoder.encode(batch["text"].to_pylist())})

    arrays = sorted(bytes(row.ids) for row in sample.mapInArrow(encode, "ids binary").collect())
    if len(arrays) < 50 or sum(map(len, arrays)) < 8 * size:
        return b""
    return zstandard.train_dictionary(size, arrays).as_bytes()


def _zstd_dictionary(data: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(data)} if data else {}


def dictionary_row(spark: SparkSession, digest: str, data: bytes) -> DataFrame:
    """The dictionary as a table of one row, made of literals: local rows would start more
    Python workers on every executor, which stay there."""
    return spark.range(1, numPartitions=1).select(F.lit(digest).alias("digest"),
                                                  F.lit(data).alias("data"))


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Write all documents to a new token store at ``path``, in rising order of ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``tokenizer_file`` is a
    byte-level tokenizer that every executor finds under this path. Rows without ``doc_id``
    come first, rows that share one all stay, and a null text is a document of the end id only.
    """
    spark = docs.sparkSession
    data = train_dictionary(docs, tokenizer_file)
    digest = hashlib.sha256(data).hexdigest()
    dictionary_row(spark, digest, data).write.parquet(f"{path}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file, end_id)
        zstd = zstandard.ZstdCompressor(level=3, **_zstd_dictionary(data))
        place = {"slice": TaskContext.get().partitionId(), "digest": digest,
                 "width": encoder.width}
        shard = start = 0
        ids, blocks, lengths = [], [], []

        def packed() -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, blocks)])
            row = place | {"shard": shard, "start": start, "n_tokens": sum(lengths),
                           "doc_ids": ids, "offsets": ends.tolist(), "lengths": lengths,
                           "payload": b"".join(blocks)}
            return pa.RecordBatch.from_pylist([row], SCHEMA)

        for batch in batches:
            doc_ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for part in _batches(texts):
                arrays = encoder.encode(texts[part])
                ids += doc_ids[part]
                blocks += map(zstd.compress, arrays)
                lengths += [len(a) // encoder.width for a in arrays]
                if sum(map(len, blocks)) >= SHARD_BYTES:
                    yield packed()
                    shard, start = shard + 1, start + sum(lengths)
                    ids, blocks, lengths = [], [], []
        if ids:
            yield packed()

    order = ["doc_id", "_tie"]  # a hash: range bounds are sampled, and texts can be long
    (docs.select("doc_id", "text", F.xxhash64("text").alias("_tie"))
         .repartitionByRange(*order).sortWithinPartitions(*order)
         .select("doc_id", "text").mapInArrow(pack, SHARDS).write.parquet(f"{path}/shards"))


SCHEMA = pa.schema({
    "slice": pa.int32(), "shard": pa.int32(), "start": pa.int64(), "n_tokens": pa.int64(),
    "digest": pa.string(), "width": pa.int32(), "doc_ids": pa.list_(pa.int64()),
    "offsets": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "payload": pa.binary()})


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents of a token store: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before, ``ids`` holds little-endian unsigned
    32-bit integers. With ``doc_ids`` only these documents' blocks are decompressed.
    """
    digest, data = spark.read.parquet(f"{path}/dictionary").first()
    shards = spark.read.schema(SHARDS).parquet(f"{path}/shards")
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task of the writer: small enough to broadcast, whatever the data.
    slices = shards.groupBy("slice").agg(F.sum("n_tokens").alias("_n")).select(
        "slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    if doc_ids is not None:
        shards = shards.filter(F.arrays_overlap("doc_ids", F.array(*map(F.lit, doc_ids))))
    wanted = None if doc_ids is None else frozenset(doc_ids)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = zstandard.ZstdDecompressor(**_zstd_dictionary(data))
        for batch in batches:
            for row in range(batch.num_rows):
                shard = batch.slice(row, 1).to_pylist()[0]
                if shard["digest"] != digest:
                    raise ValueError(f"shard needs dictionary {shard['digest']}, not {digest}")
                start, out = shard["start"], []
                for k, doc_id in enumerate(shard["doc_ids"]):
                    if wanted is None or doc_id in wanted:
                        block = zstd.decompress(shard["payload"][slice(*shard["offsets"][k:k + 2])])
                        ids = np.frombuffer(block, f"<u{shard['width']}").astype("<u4")
                        out.append((shard["slice"], doc_id, start, len(ids), ids.tobytes()))
                    start += shard["lengths"][k]
                    if out and (k % 500 == 499 or k + 1 == len(shard["doc_ids"])):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*out), DOCUMENTS.types)],
                            schema=DOCUMENTS)
                        out = []

    documents = shards.mapInArrow(
        unpack, "slice int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    return documents.join(F.broadcast(slices), "slice").select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids")


DOCUMENTS = pa.schema({"slice": pa.int32(), "doc_id": pa.int64(), "start": pa.int64(),
                       "n_tokens": pa.int64(), "ids": pa.binary()})


def token_index(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write documents to a new token store in the shared folder and index what it holds:
    ``doc_id, start, n_tokens, ids_crc32``."""
    path = work_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_file)
    return read_tokens(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document in a token store of all documents."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return token_index(docs, tokenizer_path())
