"""Prepare a training corpus from ``documents``: each stage works on what the last one kept.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written to the
shared folder and read again for the next one. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefloor.llm import language, leaks, mixing, similar, tokens
from storefloor.llm.groups import staged
from storefloor.sources.tables import table_path


def _long_texts(spark: SparkSession) -> None:
    """Send few rows at a time to Python workers, which keep the memory of their largest batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; documents without one go."""
    _long_texts(spark)
    found = language.detect_languages(docs, language.fit_languages(docs))
    return (found.filter(F.col("lang_pred") != language.UNKNOWN)
                 .withColumn("lang", F.col("lang_pred")).select(docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents with similar wording."""
    _long_texts(spark)
    return similar.keep_one_of_each(docs)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    _long_texts(spark)
    return leaks.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come to their target weights."""
    mixed = mixing.mix_sources(docs)
    return (mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("repeats"))))
                 .select(docs.columns))


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token ids and return the index of its documents."""
    _long_texts(spark)
    return tokens.token_index(docs, tokens.tokenizer_path())


STAGES = [
    ("language", known_language),
    ("similar wording", one_of_each_group),
    ("benchmark passages", no_benchmark_passages),
    ("source mix", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a table folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return docs
