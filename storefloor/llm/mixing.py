"""Mix the sources of a corpus to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefloor.functions.ranking import number_rows, running_total
from storefloor.llm.groups import staged
from storefloor.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   max_repeats: int = 3) -> DataFrame:
    """Words that each source should give: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``. The sources, by code point and null last, take the
    ``weights`` in turn and share the sum of all sizes. No target exceeds ``max_repeats``
    times its source; what is left over is shared again by weight.
    """
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                   .withColumn("_last", F.col("source").isNull()))
    turn = F.element_at(F.array(*map(F.lit, weights)),
                        ((F.col("n") - 1) % len(weights) + 1).cast("int"))
    sources = staged(number_rows(totals, ["_last", "source"]).select(
        "source", "source_size", turn.alias("weight"),
        (F.col("source_size") * max_repeats).alias("cap")), "sources")
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # each pass closes at least one more source
        closed = F.col("cap") <= F.col("weight") * level
        n, given, weight = sources.agg(
            F.count_if(closed), F.sum(F.when(closed, F.col("cap"))),
            F.sum(F.when(~closed, F.col("weight")))).first()
        if n == full or not weight:
            break
        full, level = n, (budget - (given or 0)) / weight
    return sources.select("source", "source_size",
                          F.least(F.col("cap").cast("double"), F.col("weight") * F.lit(level))
                          .alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                seed: int = 17) -> DataFrame:
    """Choose how often each document is read so that sources come to their target weights.

    Adds ``size`` (words), ``source_size``, ``target`` and ``repeats`` (0 to ``max_repeats``)
    to ``docs``, which needs ``doc_id``, ``text`` and ``source``; columns of these names are
    replaced.

    Each source's documents are shuffled by a seeded hash and read up to ``max_repeats``
    times over. A document's virtual finish time is the number of its source's words up to
    its end, divided by the source's target. All readings are sorted by finish time over the
    whole corpus and taken until the total budget, the number of words in the corpus, is
    reached; readings that finish at the same time are taken or left together.

    A null text has size 0, a null source is a source of its own, repeated rows are taken
    alike, and an empty table gives an empty one. The result is the same on every run.
    """
    rows = docs.withColumns({
        "size": word_count(), "_key": F.xxhash64(F.lit(seed), "doc_id", "text")})
    keys = staged(rows.groupBy("source", "_key").agg(F.sum("size").alias("size")), "sizes")
    sources = staged(source_targets(keys, weights, max_repeats), "targets")
    read = running_total(keys, "size", ["_key"], ["source"], "read")
    same = F.col("source").eqNullSafe(F.col("_source"))
    named = sources.withColumnRenamed("source", "_source")
    readings = (read.join(named, same)
                .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
                .select("source", "_key", "turn", "size",
                        F.try_divide(F.col("turn") * F.col("source_size") + F.col("read"),
                                     F.col("target")).alias("finish"))
                .filter("finish is not null"))
    queue = staged(running_total(readings, "size", ["finish", "_key", "turn"]), "queue")
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    end = queue.filter(F.col("total") > budget).agg(F.min("finish")).first()[0]
    taken = queue if end is None else queue.filter(F.col("finish") < end)
    # In hash order a source's readings are taken from the first on, so one bound per
    # source and turn tells which documents they are: texts need no shuffle.
    bounds = taken.groupBy("source").agg(*[
        F.max(F.when(F.col("turn") == k, F.col("_key"))).alias(f"_bound{k}")
        for k in range(max_repeats)])
    plan = staged(named.join(bounds, same, "left").drop("source"), "mix")
    repeats = sum((F.coalesce((F.col("_key") <= F.col(f"_bound{k}")).cast("int"), F.lit(0))
                   for k in range(max_repeats)), F.lit(0))
    return (rows.drop("source_size", "target", "repeats").join(plan, same)
            .withColumn("repeats", repeats)
            .drop("_key", "_source", *[f"_bound{k}" for k in range(max_repeats)]))


def mixture_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of all documents takes, repeats counted."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("repeats")).alias("taken"))
