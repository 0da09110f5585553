"""Connected groups of linked items, and comparisons inside groups of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefloor.session import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder once and read back, so that later steps neither
    repeat its work nor lose it with an executor."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest ``component`` id that each ``node`` reaches through ``links`` (``a, b``).

    Every round takes the smallest label next to a node and then that label's own label, so
    the number of rounds grows with the logarithm of the longest path. Only nodes with links
    are returned.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("component"))
    while True:
        labels = staged(labels.select("node", "component"), "labels")
        near = (both.join(labels, both["b"] == labels["node"])
                    .groupBy("a").agg(F.min("component").alias("near")))
        hooked = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("above"))
        moved = staged(hooked.join(roots, F.col("new") == F.col("root")).select(
            "node", "old", F.least("new", "above").alias("component")), "labels")
        labels = moved
        if not moved.filter("old != component").limit(1).count():
            return moved.select("node", "component")


def pair_cells(members: DataFrame, group: str, item: str, block: int = 1024) -> DataFrame:
    """Deal the members of every group to cells in which all pairs of the group meet.

    A group of more than ``block`` members is cut into blocks by a hash of ``item``, and each
    pair of blocks is a cell (``group, low, high``). A row's own block is ``part``, one of
    ``parts``. Cells never hold much more than two blocks, however large a group is; a pair of one block
    belongs to the cell with ``low = high``.
    """
    parts = members.groupBy(group).agg(
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    return (members.join(parts, group)
            .withColumn("part", F.pmod(F.xxhash64(F.lit("part"), item), F.col("parts")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"low": F.least("part", "_other"), "high": F.greatest("part", "_other")})
            .drop("_other"))


def shared_cells(members: DataFrame, group: str, item: str, size: str, small: int = 64,
                 rows: int = 128) -> DataFrame:
    """:func:`pair_cells` with a ``cell`` that small groups share, to be grouped by ``cell, low, high``.

    ``size`` holds the number of a group's members. Groups of up to ``small`` are dealt to cells of
    about ``rows`` rows, since comparing a few items costs far less than starting a comparison.
    ``members`` is counted for that, so it should be stored; :func:`only_cell_pairs` keeps its
    groups apart.
    """
    count = max(1, members.count() // rows)
    cell = F.when(F.col(size) <= small, F.pmod(F.xxhash64(group), F.lit(count))).otherwise(F.col(group))
    return pair_cells(members, group, item).withColumn("cell", cell).drop(size)


def only_cell_pairs(linked: np.ndarray, part: np.ndarray, group: np.ndarray | None = None) -> np.ndarray:
    """Clear the links that belong to another cell: those within one of two blocks, and of
    items with themselves. In a cell that groups share, those between groups go too."""
    np.fill_diagonal(linked, False)
    if group is not None and group.min() != group.max():
        linked &= group[:, None] == group[None, :]
    if part.min() != part.max():
        linked &= part[:, None] != part[None, :]
    return linked


def local_roots(linked: np.ndarray) -> np.ndarray:
    """Position of the first item that each item reaches through a matrix of links."""
    roots = np.full(len(linked), -1)
    for first in range(len(linked)):
        if roots[first] < 0:
            front = np.array([first])
            while len(front):
                roots[front] = first
                front = np.flatnonzero(linked[front].any(axis=0) & (roots < 0))
    return roots
