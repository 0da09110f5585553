"""Find near-duplicate embeddings by refining a neighbour graph (NN-descent)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefloor.functions.ranking import top_k_per_group
from storefloor.llm.groups import (connected_components, local_roots, only_cell_pairs, pair_cells,
                                   staged)
from storefloor.sources.tables import table_path

MET = "node long, other long, cosine double, joined boolean"
PIVOTS_AT_ONCE = 256
COMPARED_WHOLE = 1024


def _usable(vector: str) -> Column:
    """Neither null nor zero, and no component null or not finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _nearest(node: np.ndarray, other: np.ndarray, cosine: np.ndarray, k: int, wide: int,
             threshold: float) -> pd.DataFrame:
    """The ``k`` best distinct neighbours of each node among these pairs, and up to ``wide``
    while they are links."""
    edges = pd.DataFrame({"node": node, "other": other, "cosine": cosine}).drop_duplicates(
        ["node", "other"]).sort_values("cosine", ascending=False, kind="stable")
    place = edges.groupby("node").cumcount()
    return edges[(place < k) | (place < wide) & (edges["cosine"] >= threshold)]


def _best(edges: DataFrame, k: int, wide: int, threshold: float) -> DataFrame:
    """The same choice as :func:`_nearest` for a whole graph."""
    ranked = top_k_per_group(edges, ["node"], wide, [F.desc("cosine"), F.asc("other")])
    return ranked.filter((F.col("rank") <= k) | (F.col("cosine") >= threshold)).drop("rank")


def _joined(ids: np.ndarray, cosine: np.ndarray, threshold: float) -> np.ndarray:
    """Pairs that join what the links among these vectors connect, one for each vector at most."""
    linked = cosine >= threshold
    np.fill_diagonal(linked, False)
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return np.empty((0, 2), np.int64)
    roots = some[local_roots(linked[np.ix_(some, some)])]
    return np.column_stack([ids[some], ids[roots]])[some != roots]


def _met(node: np.ndarray, other: np.ndarray, cosine: np.ndarray, joined: np.ndarray) -> pd.DataFrame:
    """Neighbours and, after them, the pairs that join groups."""
    return pd.DataFrame({
        "node": np.concatenate([node, joined[:, 0]]), "other": np.concatenate([other, joined[:, 1]]),
        "cosine": np.concatenate([cosine, np.zeros(len(joined))]),
        "joined": np.repeat([False, True], [len(node), len(joined)])})


def _large_spaces(nodes: DataFrame) -> DataFrame:
    """``space`` and ``size`` of the spaces too large to be one cell."""
    return nodes.groupBy("space").agg(F.count(F.lit(1)).alias("size")).filter(
        F.col("size") > COMPARED_WHOLE)


def first_graph(nodes: DataFrame, k: int, threshold: float, tables: int = 4) -> DataFrame:
    """Neighbours among vectors that lie on the same side of random planes, and the pairs
    (``joined``) that hold together what links connect.

    Every table cuts a space into cells of about 64 vectors; crowded cells are dealt on. Spaces
    of up to ``COMPARED_WHOLE`` vectors are one cell.
    """
    @F.pandas_udf("array<long>")
    def cells(vectors: pd.Series, sizes: pd.Series) -> pd.Series:
        codes, planes = [], {}
        for vector, size in zip(vectors, sizes):
            if not size > COMPARED_WHOLE:
                codes.append(np.zeros(1, np.int64))
                continue
            bits = round(math.log2(size / 64))
            shape = len(vector), tables * bits
            if shape not in planes:
                planes[shape] = np.random.default_rng(len(vector)).normal(size=shape)
            side = (vector @ planes[shape] > 0).reshape(tables, bits)
            codes.append(side @ (1 << np.arange(bits)) * tables + np.arange(tables))
        return pd.Series(codes)

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        units, ids = _units(cell["vector"]), cell["node"].to_numpy()
        cosine = units @ units.T
        joined = _joined(ids, cosine, threshold)
        np.fill_diagonal(cosine, -2)
        best = np.argpartition(-cosine, min(k, len(ids) - 1), axis=1)[:, :k]
        row = np.repeat(np.arange(len(ids)), best.shape[1])
        found = cosine[row, best.ravel()]
        real = found > -2
        return _met(ids[row][real], ids[best.ravel()][real], found[real], joined)

    dealt = nodes.join(F.broadcast(_large_spaces(nodes)), "space", "left").withColumn(
        "cell", F.explode(cells("vector", "size"))).withColumn(
        "cell", F.xxhash64("space", "cell")).drop("size")
    return (pair_cells(staged(dealt, "cells"), "cell", "node").groupBy("cell", "low", "high")
            .applyInPandas(compare, MET))


def _entry_bars(edges: DataFrame, k: int, threshold: float) -> DataFrame:
    """The cosine (``bar``) below which a pair cannot enter a node's list any more: links always
    can, and other pairs only while they are no worse than ``k`` neighbours already there."""
    full = F.size(F.collect_set("other")) >= k
    return edges.groupBy("node").agg(
        F.when(full, F.least(F.min("cosine"), F.lit(threshold))).alias("bar"))


def refine(edges: DataFrame, nodes: DataFrame, k: int, wide: int, threshold: float) -> DataFrame:
    """One round of NN-descent: neighbours of a common neighbour are compared.

    Returns the pairs met, like :func:`first_graph`, without those that cannot change the lists
    in ``edges``. Lists full of links have up to ``wide`` entries instead of ``k``.
    """
    back = edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "cosine")
    around = _best(edges.union(back).distinct(), 2 * k, 2 * wide, threshold)
    known = nodes.join(_entry_bars(edges, k, threshold), "node", "left").withColumn(
        "bar", F.coalesce("bar", F.lit(-2.0)))
    members = (around.select(F.col("node").alias("pivot"), F.col("other").alias("node"))
                     .join(known, "node"))
    batches = max(1, nodes.count() // max(1, PIVOTS_AT_ONCE * k * k // (wide * wide)))

    def join_neighbours(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("pivot", kind="stable")
        ids, pivots = batch["node"].to_numpy(), batch["pivot"].to_numpy()
        units, bars = _units(batch["vector"]), batch["bar"].to_numpy()[:, None]
        ends = [0, *(np.flatnonzero(pivots[1:] != pivots[:-1]) + 1), len(ids)]
        pairs, joined = [], []
        for first, last in zip(ends, ends[1:]):
            cosine = units[first:last] @ units[first:last].T
            joined.append(_joined(ids[first:last], cosine, threshold))
            np.fill_diagonal(cosine, -3)
            a, b = np.nonzero(cosine >= bars[first:last])
            pairs.append((ids[first + a], ids[first + b], cosine[a, b]))
        near = _nearest(*map(np.concatenate, zip(*pairs)), k, wide, threshold)
        return _met(near["node"], near["other"], near["cosine"], np.unique(np.concatenate(joined), axis=0))

    return (members.withColumn("batch", F.pmod(F.xxhash64("pivot"), F.lit(batches))).groupBy("batch")
                   .applyInPandas(join_neighbours, MET))


def audit(nodes: DataFrame, groups: DataFrame, threshold: float, sample: int = 256,
          most: int = 4096, enough: int = 300) -> float:
    """Share of the true links of sampled vectors whose ends are in one group, in the class of
    spaces of like size where it is lowest.

    Each class has a sample of its own, compared with all of its vectors by brute force. It
    grows from ``sample`` vectors to ``most`` until it has ``enough`` links. Spaces that are one
    cell have been compared in full and are left out.
    """
    large = _large_spaces(nodes).withColumn("level", F.floor(F.log2("size")))
    sizes = dict(large.groupBy("level").agg(F.sum("size")).collect())
    held = nodes.join(F.broadcast(large), "space")
    lowest = 1.0
    while sizes:
        links = _sampled_links(held, groups, threshold, {k: sample / n for k, n in sizes.items()})
        for level, size in list(sizes.items()):
            found, total = links.get(level, (0, 0))
            if total >= enough or sample >= min(size, most):
                lowest = min(lowest, found / total if total else 1.0)
                del sizes[level]
        sample *= 4
    return lowest


def _sampled_links(held: DataFrame, groups: DataFrame, threshold: float,
                   rates: dict[int, float]) -> dict[int, tuple[int, int]]:
    """True links of a sample inside groups, and all of them, for each ``level`` in ``rates``."""
    held = held.filter(F.col("level").isin(list(rates)))
    rate = F.coalesce(*(F.when(F.col("level") == k, F.lit(x)) for k, x in rates.items()))
    picked = held.filter(F.pmod(F.xxhash64(F.lit("audit"), "node"), F.lit(1_000_003))
                         < rate * 1_000_003).select("node", "space", "vector").toPandas()
    spaces = {space: (part["node"].to_numpy(), _units(part["vector"]))
              for space, part in picked.groupby("space")}

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for space, part in frame.groupby("space"):
                if space in spaces:
                    ids, units = spaces[space]
                    other = part["node"].to_numpy()
                    a, b = np.nonzero(units @ _units(part["vector"]).T >= threshold)
                    real = ids[a] != other[b]
                    yield pd.DataFrame({"a": ids[a][real], "b": other[b][real]})

    group = F.coalesce("component", "node")
    mine = held.join(groups, "node", "left").select("node", "level", group.alias("group"))
    true = held.select("node", "space", "vector").mapInPandas(search, "a long, b long")
    rows = (true.join(mine.select(F.col("node").alias("a"), "level", F.col("group").alias("ga")), "a")
                .join(mine.select(F.col("node").alias("b"), F.col("group").alias("gb")), "b")
                .groupBy("level").agg(F.count_if(F.col("ga") == F.col("gb")), F.count(F.lit(1))).collect())
    return {level: (found, total) for level, found, total in rows}


def _links_within(threshold: float):
    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        units, ids = _units(cell["vector"]), cell["node"].to_numpy()
        linked = only_cell_pairs(units @ units.T >= threshold, cell["part"].to_numpy())
        return pd.DataFrame({"node": ids, "root": ids[local_roots(linked)],
                             "links": linked @ cell["copies"].to_numpy()})

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, k: int = 8,
                           recall: float = 0.99, rounds: int = 8) -> DataFrame:
    """Links between embeddings of one label with a cosine of at least ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. One row comes back for each:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    ``vec_id`` reachable through links) and ``kept`` (whether that is the vector itself).

    Equal vectors count as one node until the end. A graph of ``k`` neighbours is refined until
    an audit finds ``recall`` of a sample's true links inside the groups that all links met so
    far join. Lists full of links would hide further ones, so they are doubled until no group
    grows. In the end all pairs of a group are compared, in cells of bounded size; where
    ``rounds`` rounds were not enough, all pairs of a label.

    Vectors without label, null or zero ones and those with null or non-finite components have
    no links. Vectors of different lengths are not compared.
    """
    rows = vectors.select("vec_id", "embedding", (_usable("embedding") & F.col("label").isNotNull())
                          .alias("usable"), F.xxhash64("label", F.size("embedding")).alias("space"))
    rows = rows.withColumn("node", F.when(F.col("usable"), F.xxhash64("space", "embedding")))
    nodes = staged(rows.filter("usable").groupBy("node").agg(
        F.first("space").alias("space"), F.first("embedding").alias("vector"),
        F.count(F.lit(1)).alias("copies")), "nodes")
    plain = nodes.select("node", "space", "vector")
    near = threshold - 1e-9
    met = staged(first_graph(plain, k, near), "met")
    edges = staged(_best(met.filter("not joined").drop("joined").distinct(), k, k, near), "graph")
    joined, wide, merged = met.filter("joined"), k, -1
    for _ in range(rounds):
        met = staged(refine(edges, plain, k, wide, near), "met")
        joined = joined.union(met.filter("joined"))
        groups = connected_components(joined.select(F.col("node").alias("a"), F.col("other").alias("b")))
        before, merged = merged, groups.filter("node != component").count()
        seen = edges.union(met.filter("not joined").drop("joined")).groupBy("node", "other").agg(
            F.max("cosine").alias("cosine"))
        edges = staged(_best(seen, k, 2 * wide, near), "graph")
        full = edges.filter(F.col("cosine") >= near).groupBy("node").count().filter(F.col("count") >= wide)
        if (merged == before or full.isEmpty()) and audit(plain, groups, threshold) >= recall:
            break
        wide *= 2
    else:
        groups = plain.select("node", F.col("space").alias("component"))
    compared = staged(pair_cells(staged(groups.join(nodes, "node"), "members"), "component", "node")
                      .groupBy("component", "low", "high")
                      .applyInPandas(_links_within(threshold), "node long, root long, links long"),
                      "compared")
    final = connected_components(compared.filter("node != root").select(
        F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    named = (nodes.select("node", "copies").join(final, "node", "left").join(links, "node", "left")
                  .select("node", F.coalesce("component", "node").alias("group"),
                          (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    members = rows.select("vec_id", "node").join(named, "node", "left")
    first = members.filter("group is not null").groupBy("group").agg(
        F.min("vec_id").alias("component_id"))
    return members.join(first, "group", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(table_path(root, "embeddings")))
