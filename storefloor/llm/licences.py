"""Find licence notices in texts with a trained classifier, and confirm them by template."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefloor.llm.groups import staged
from storefloor.sources.tables import table_path

UNKNOWN = "unknown"
# Texts with these words may hold a notice, so they don't show what other paragraphs look like.
NAMED = r"(?i)licen[sc]|copyright|rights\s+reserved|permission\s+is|permitted"
# Usual wording of the notices of each licence family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "You may not use this file except in compliance with the License.",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "mit": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
            "Use of this source code is governed by an MIT-style license."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License",
            "You should have received a copy of the GNU General Public License along with this "
            "program."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                 "International License."],
    "cc-by": ["Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International "
              "License."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are "
            "permitted", "Use of this source code is governed by a BSD-style license.",
            "Neither the name of the copyright holder nor the names of its contributors may be "
            "used to endorse or promote products"],
    "reserved": ["All rights reserved.", "Copyright by the author, all rights reserved."],
}


def word_grams(text: Column) -> Column:
    """Words and word pairs of a text."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?=\s|$)"), "")

    def grams(words: Column) -> Column:
        after = F.slice(words, 2, F.size(words))
        pairs = F.zip_with(words, after, lambda a, b: F.concat(a, F.lit(" "), b))  # null at the end
        return F.concat(words, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))

    # As the one element of a list, the words are split once and not at each use.
    return F.transform(F.array(words), grams)[0]


def paragraphs(text: str = "text") -> Column:
    """The lines of a text, cut after sentences; a line that ends inside a sentence goes on in the
    next one, up to a blank line."""
    joined = F.regexp_replace(text, r"(?<=\p{L}-)\n[^\S\n]*(?=\p{L})", "")  # cut at a hyphen
    whole = F.regexp_replace(joined, r"(?<![.!?:;\s])[^\S\n]*\n[^\S\n]*(?=\S)", " ")
    return F.split(F.regexp_replace(whole, r"([.!?])[^\S\n]+(?=\p{Lu})", "$1\n"), "\n")


def train_classifier(docs: DataFrame, others: int = 5000) -> tuple[PipelineModel, float]:
    """Fit a logistic regression on word pairs, and the chance from which it is believed.

    The families are learned from their notices, whole and with every seventh word left out in
    turn. The class ``unknown`` is learned from the paragraphs of about ``others / 10``
    documents that name no licence; half of these are held out, and the least chance to believe
    is set above all but one in a thousand of them.
    """
    notices = _notices(docs.sparkSession)
    words = F.split("text", " ")
    thinned = notices.select("family", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("gap"),
                             words.alias("words")).select(
        "family", F.array_join(F.filter("words", lambda w, k: k % 8 != F.col("gap")), " ").alias("text"))
    texts = docs.select("text").filter("text is not null")
    rate = others / 10 / max(texts.count(), others / 10)
    plain = staged(texts.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < rate * 1_000_003)
                   .filter(~F.col("text").rlike(NAMED))
                   .select(F.explode(paragraphs()).alias("text"))
                   .select(F.lit(UNKNOWN).alias("family"), "text"), "paragraphs")
    held = F.pmod(F.xxhash64(F.lit("held"), "text"), F.lit(2)) == 0
    rows = staged(notices.union(thinned).union(plain.filter(~held)).select(
        "family", word_grams(F.col("text")).alias("grams")).coalesce(4), "grams")
    model = Pipeline(stages=[
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 14, binary=True),
        LogisticRegression(regParam=1e-3, maxIter=25)]).fit(rows)
    wrong = _classified(plain.filter(held).withColumn("grams", word_grams(F.col("text"))), model)
    highest = wrong.filter(F.col("family") != UNKNOWN).agg(
        F.percentile_approx("chance", 0.999, 10_000)).first()[0]
    return model, max(0.5, highest or 0.0)


def _classified(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """``family`` and ``chance`` by the most likely class of ``grams``."""
    indexer, hashing, regression = model.stages
    only_chances = regression.copy({regression.rawPredictionCol: "", regression.predictionCol: ""})
    scored = only_chances.transform(hashing.transform(rows.drop("family")))
    # Filters are not pushed below an explode, so each paragraph is scored once and not again
    # for every condition on the result.
    scored = scored.withColumn("_chances", F.explode_outer(F.array(vector_to_array("probability"))))
    chance = F.array_max("_chances")
    return scored.withColumns({
        "chance": chance,
        "family": F.element_at(F.array(*map(F.lit, indexer.labels)),
                               F.array_position("_chances", chance).cast("int")),
    }).drop("features", "probability", "_chances")


def licence_notices(docs: DataFrame, agreement: float = 0.5) -> DataFrame:
    """Licence notices in ``docs`` (``doc_id, text``): ``doc_id, paragraph, family, chance,
    agreement, notice``.

    Every paragraph of every text is classified, however long. A family is believed from the
    chance that :func:`train_classifier` calibrates, and confirmed if the paragraph holds at least
    the share ``agreement`` of the words and word pairs of one of the family's notices. Null and
    empty texts have no notices; repeated rows each have their own.
    """
    model, least = train_classifier(docs)
    # Without "outer", Spark would split every text a second time to drop empty lists.
    rows = (docs.filter("text is not null")
                .select("doc_id", F.posexplode_outer(paragraphs()).alias("paragraph", "notice")))
    likely = _classified(rows.withColumn("grams", word_grams(F.col("notice"))), model).filter(
        (F.col("family") != UNKNOWN) & (F.col("chance") >= least))
    share = F.transform("templates", lambda grams: F.size(F.array_intersect("grams", grams))
                        / F.size(grams))
    return (likely.join(F.broadcast(_templates(docs.sparkSession)), "family")
                  .withColumn("agreement", F.array_max(share))
                  .filter(F.col("agreement") >= agreement)
                  .select("doc_id", "paragraph", "family", "chance", "agreement", "notice"))


def _templates(spark: SparkSession) -> DataFrame:
    """The words and word pairs of every notice, a row for each family."""
    return (_notices(spark).select("family", F.array_distinct(word_grams(F.col("text"))).alias("grams"))
            .groupBy("family").agg(F.collect_list("grams").alias("templates")))


def _notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(k, text) for k, texts in NOTICES.items() for text in texts],
                                 "family string, text string").coalesce(1)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """All licence notices in all documents."""
    return licence_notices(spark.read.parquet(table_path(root, "documents")))
