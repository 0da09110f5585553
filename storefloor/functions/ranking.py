"""Top-k helpers that never sort a whole table into one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefloor.session import work_dir


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge of at most
    ``k`` rows per partition; only those survivors are numbered.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group; Spark plans a group limit before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .filter(F.col(rank_col) <= k))


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join on ``cols`` where nulls match nulls; the right side's keys are renamed
    first so a right side derived from the left one is never ambiguous."""
    renamed = right.select(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(cols)],
                           *[c for c in right.columns if c not in cols])
    cond = [F.col(c).eqNullSafe(F.col(f"_r{i}")) for i, c in enumerate(cols)]
    return left.join(renamed, cond, "inner").drop(*[f"_r{i}" for i in range(len(cols))])


def staged_slices(df: DataFrame, sort_cols: list[str]) -> DataFrame:
    """``df`` sorted by ``sort_cols`` over all its partitions, with each row's ``_slice``
    (partition number, in sort order) and ``_pos`` (rising within the slice).

    The rows are written to the shared folder once and read back. Whatever is derived from
    the result therefore sees the same slices, although every run of a range partitioning
    samples its bounds anew and may merge partitions differently.
    """
    path = work_dir(df.sparkSession, "slices")
    (df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
       .withColumn("_pos", F.monotonically_increasing_id())
       # The partition id sits in the upper 31 bits of the position.
       .withColumn("_slice", F.shiftright("_pos", 33))
       .write.parquet(path))
    return df.sparkSession.read.parquet(path)


def number_rows(df: DataFrame, order: list[str], keys: list[str] | None = None,
                name: str = "n") -> DataFrame:
    """Number rows 1, 2, ... within each ``keys`` group by ``order`` (which must be unique
    within a group), without gathering a group into one task.

    The rows are range-partitioned on ``keys + order`` so even a group holding a third of the
    table is spread over many tasks as contiguous slices. Each row's place inside its slice
    comes from its position in the sorted partition; a small aggregate gives every slice the
    count of rows of the same group in earlier slices.
    """
    keys = list(keys or [])
    rows = staged_slices(df, [*keys, *order])
    slices = rows.groupBy(*keys, "_slice").agg(F.min("_pos").alias("_first"),
                                               F.count(F.lit(1)).alias("_rows"))
    offsets = slices.select(*keys, "_slice", "_first",
                            _earlier("_rows", keys).alias("_before"))
    numbered = _null_safe_join(rows, offsets, [*keys, "_slice"])
    return (numbered.withColumn(name, F.col("_before") + F.col("_pos") - F.col("_first") + 1)
                    .drop("_pos", "_slice", "_first", "_before"))


def running_total(df: DataFrame, value: str, order: list[str], keys: list[str] | None = None,
                  name: str = "total") -> DataFrame:
    """Add the sum of ``value`` over a row and all rows before it in its ``keys`` group.

    Works as :func:`number_rows` does: sums within slices of the sorted table, plus the sum
    of the group's earlier slices, so no group has to fit into one task.
    """
    keys = list(keys or [])
    rows = staged_slices(df, [*keys, *order])
    slices = rows.groupBy(*keys, "_slice").agg(F.sum(value).alias("_sum"))
    offsets = slices.select(*keys, "_slice", _earlier("_sum", keys).alias("_before"))
    within = Window.partitionBy("_slice", *keys).orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, 0)
    summed = rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return (_null_safe_join(summed, offsets, [*keys, "_slice"])
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_pos", "_slice", "_within", "_before"))


def overlapping_parts(df: DataFrame, keys: list[str], order: list[str], rows: int, overlap: int) -> DataFrame:
    """Cut every ``keys`` group, in ``order``, into parts of ``rows`` rows, so that rules which look
    back at most ``overlap`` rows can work on parts instead of groups of any length.

    Adds ``part``, and ``lead``: true for the copies of a part's last ``overlap`` rows that stand
    before the next part, which need them but give no result there.
    """
    place = F.col("_n") - 1
    own = F.struct((place / rows).cast("long").alias("part"), F.lit(False).alias("lead"))
    ahead = F.struct(((place / rows).cast("long") + 1).alias("part"), F.lit(True).alias("lead"))
    return (number_rows(df, order, keys, "_n")
            .withColumn("_part", F.explode(F.when(place % rows >= rows - overlap, F.array(own, ahead))
                                           .otherwise(F.array(own))))
            .select(*df.columns, "_part.*"))


def _earlier(value: str, keys: list[str]) -> Column:
    """The sum of ``value`` over the group's earlier slices (one row per slice and group)."""
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(earlier), F.lit(0))
