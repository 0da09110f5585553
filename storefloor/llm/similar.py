"""Find documents with similar wording: a chosen-path join of word-shingle sets.

Texts become sets of five-word shingles. A sketch of minimum hashes stands for a set while
candidates are searched; sets that may be alike are compared in full.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefloor.llm.groups import (connected_components, local_roots, only_cell_pairs, pair_cells,
                                   shared_cells, staged)
from storefloor.llm.words import BASE, U64, mixed, shingles, word_hashes
from storefloor.sources.tables import table_path

POSITIONS = 64
DEPTH = 3
FACTORS = mixed(np.arange(1, POSITIONS + 1, dtype=U64)) | U64(1)
SLACK = 0.17  # over three standard deviations of a sketch's estimate


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The minimum of a set under each of ``POSITIONS`` hash functions, 32 bits each."""
    least = np.full(POSITIONS, 1 << 32, U64)
    for k in range(0, len(hashes), 4096):
        values = mixed(hashes[k: k + 4096, None] * FACTORS) >> U64(32)
        least = np.minimum(least, values.min(axis=0))
    return least.astype(np.uint32)


def runs_for(recall: float, similarity: float) -> int:
    """Independent runs after which two sets of this similarity share a leaf with this chance.

    A branch that two sets share has on average one shared branch below it, Poisson
    distributed; it dies out before the last level with the chance ``lost``.
    """
    lost = 0.0
    for _ in range(DEPTH):
        lost = math.exp(lost - 1)
    return math.ceil(math.log(1 - recall) / math.log(lost))


def chosen_paths(minima: np.ndarray, runs: int, similarity: float) -> np.ndarray:
    """The leaves that a set reaches in ``runs`` trees.

    At each node a set follows the few positions that the node samples, into the branch of its
    own minimum there. Alike sets agree on most minima and so keep meeting.
    """
    paths = mixed(np.arange(1, runs + 1, dtype=U64))
    limit = U64(int(2 ** 64 / (similarity * POSITIONS)))
    for _ in range(DEPTH):
        node, position = np.nonzero(mixed(paths[:, None] ^ FACTORS) < limit)
        paths = mixed(paths[node] * U64(BASE) + FACTORS[position] + minima[position])
    return np.unique(paths)


def _forest(nodes: np.ndarray, linked: np.ndarray) -> np.ndarray:
    return nodes[local_roots(linked)]


def _candidates(similarity: float):
    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        """Links within buckets by the share of equal minima, as one star for each group."""
        minima, nodes = np.stack(cell["sketch"]), cell["node"].to_numpy()
        minima = minima.T.copy()
        same = np.zeros((len(nodes), len(nodes)), np.uint8)
        for row in minima:
            same += row[:, None] == row[None, :]
        linked = only_cell_pairs(same >= (similarity - SLACK) * POSITIONS, cell["part"].to_numpy(),
                                 cell["path"].to_numpy())
        roots = _forest(nodes, linked)
        return pd.DataFrame({"a": nodes, "b": roots})[nodes != roots]

    return compare


def _exact(similarity: float):
    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        """Links by the Jaccard similarity of whole sets: their number and one star each."""
        sets = [shingles(word_hashes(text)[0]) for text in cell["text"]]
        nodes, sizes = cell["node"].to_numpy(), np.array([len(s) for s in sets])
        _, column, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(sets)), sizes), held_by > 1
        # Shingles of one set only are common to no pair.
        inside = shared[column]
        row, column = row[inside], (np.cumsum(shared) - 1)[column[inside]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        width = 1024
        for first in range(0, int(shared.sum()), width):
            part = slice(*np.searchsorted(column, [first, first + width]))
            held = np.zeros((len(sets), width), np.float32)
            held[row[part], column[part] - first] = 1
            common += held @ held.T
        # A few rows at a time: whole matrices of 64-bit numbers would take most of the memory.
        strips = [slice(k, k + 128) for k in range(0, len(sets), 128)]
        linked = np.concatenate([
            common[s] >= similarity * (sizes[s, None] + sizes - common[s]) - 1e-3 for s in strips])
        linked = only_cell_pairs(linked, cell["part"].to_numpy())
        copies = cell["copies"].to_numpy()
        return pd.DataFrame({"node": nodes, "root": _forest(nodes, linked),
                             "links": np.concatenate([linked[s] @ copies for s in strips])})

    return compare


def _signatures(docs: DataFrame, runs: int, similarity: float) -> DataFrame:
    @F.pandas_udf("node long, sketch array<long>, paths array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(word_hashes(text)[0])
            if len(found):
                minima = sketch(found)
                node = mixed(np.array([len(found)], U64) + mixed(found).sum(keepdims=True))
                rows.append((node.astype(np.int64)[0], minima.astype(np.int64),
                             chosen_paths(minima, runs, similarity).astype(np.int64)))
            else:
                rows.append((None, None, None))
        return pd.DataFrame(rows, columns=["node", "sketch", "paths"]).astype({"node": "Int64"})

    return (docs.select("doc_id", F.xxhash64("text").alias("key"), sign("text").alias("s"))
                .select("doc_id", "key", F.coalesce("s.node", "key").alias("node"),
                        "s.sketch", "s.paths"))


def similar_documents(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``similarity``.

    ``docs`` has ``doc_id`` and ``text``. One row comes back for each row: ``doc_id, key``
    (a hash of the text), ``class_id`` (the smallest ``doc_id`` of all documents reached
    through links) and ``n_links`` (the number of other documents linked directly, copies
    included).

    Documents with equal shingle sets count as one set until the end. The sets descend random
    trees whose branches are shared minima; those that meet in a leaf are compared by their
    sketches, in as many trees as ``recall`` asks for. Every group found in this way is then
    compared in full, all with all, in cells of bounded size.

    A text of under five words is one shingle. Texts without words, null included, are linked
    with equal texts only. Rows that share a ``doc_id`` are separate documents.
    """
    runs = runs_for(recall, similarity)
    signed = staged(_signatures(docs, runs, similarity), "signatures")
    sets = staged(signed.groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("key").alias("key")), "sets")
    unique = signed.select("node", "sketch", "paths").dropDuplicates(["node"])
    leaves = unique.select("node", F.explode("paths").alias("path")).repartition("path")
    # Sets that meet in many leaves are compared in one of them.
    shared = (leaves.groupBy("path").agg(F.count(F.lit(1)).alias("n"),
                                         F.sum(F.shiftright(F.xxhash64("node"), 20)).alias("who"))
                    .filter("n > 1"))
    chosen = shared.groupBy("n", "who").agg(F.min("path").alias("path")).select("path", "n")
    buckets = leaves.join(chosen, "path").join(unique.select("node", "sketch"), "node")
    candidates = (shared_cells(staged(buckets, "buckets"), "path", "node", "n")
                  .groupBy("cell", "low", "high")
                  .applyInPandas(_candidates(similarity), "a long, b long"))
    groups = connected_components(candidates)
    members = staged(groups.join(sets, "node"), "members")
    # The members grow with the corpus: never plan on broadcasting them.
    texts = (docs.select("text", F.xxhash64("text").alias("key")).join(members.hint("merge"), "key")
                 .dropDuplicates(["key", "node"]))
    compared = staged(pair_cells(texts, "component", "node").groupBy("component", "low", "high")
                      .applyInPandas(_exact(similarity), "node long, root long, links long"),
                      "compared")
    classes = connected_components(compared.filter("node != root").select(
        F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    named = (sets.join(classes, "node", "left").join(links, "node", "left")
                 .select("node", F.coalesce("component", "node").alias("class"),
                         (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    rows = staged(signed.select("doc_id", "key", "node").join(named, "node"), "classes")
    first = rows.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return rows.join(first, "class").select("doc_id", "key", "class_id", "n_links", "class")


def keep_one_of_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of every class of similar ones: the one with the smallest
    ``doc_id`` (null last); repeated rows are reduced to one as well."""
    found = similar_documents(docs, similarity)
    best = found.groupBy("class").agg(F.min_by(
        F.struct("doc_id", "key"), F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("best"))
    chosen = best.select(F.col("best.doc_id").alias("_id"), F.col("best.key").alias("_key"))
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    return (keyed.join(chosen, (F.col("_text_key") == F.col("_key"))
                       & F.col("doc_id").eqNullSafe(F.col("_id")))
                 .dropDuplicates(["_text_key", "doc_id"]).drop("_text_key", "_key", "_id"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of similar documents that each document belongs to, and its links."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return similar_documents(docs).select("doc_id", "class_id", "n_links")
