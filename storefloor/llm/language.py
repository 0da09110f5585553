"""Infer which languages a text is written in, and in what proportions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefloor.llm.words import folded, pieces
from storefloor.sources.tables import table_path

BINS = 1 << 15
UNKNOWN = "und"
RESULT = ("lang_pred string, score double, "
          "languages array<struct<lang: string, share: double>>")


def gram_counts(text: str | None) -> np.ndarray:
    """Hashed counts of a text's letter trigrams; a space stands for all between words."""
    counts = np.zeros(BINS, np.int64)
    for _, piece in pieces(text or ""):
        letters = folded(piece, digits=False)
        kept = letters > 0
        kept[1:] |= kept[:-1]  # the first of the characters after a word
        codes = np.concatenate([[0], letters[kept], [0]]).astype(np.uint32)
        if len(codes) > 2:
            grams = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77)
                     + codes[2:] * np.uint32(0xC2B2AE3D))
            counts += np.bincount((grams ^ (grams >> np.uint32(15))) % BINS, minlength=BINS)
    return counts


@dataclass
class LanguageModel:
    """Trigram probabilities of each language, and the inference of a text's mixture."""

    languages: list[str]
    chances: np.ndarray  # BINS x languages
    penalty: float = 12.0
    rounds: int = 12

    def shares(self, counts: np.ndarray) -> dict[str, float]:
        """Language proportions of a text with these trigram counts, the largest first.

        Expectation-maximisation over all languages ranks them. Then languages join the set
        in that order, each with a new fit, for as long as the log-likelihood grows by more
        than ``penalty`` times the logarithm of the number of trigrams.
        """
        grams = np.flatnonzero(counts)
        weights, chances = counts[grams].astype(float), self.chances[grams]
        total = weights.sum()
        cost = self.penalty * np.log(total + 1)
        first, _ = self._fit(weights, chances)
        order = np.argsort(-first, kind="stable")
        best, fit = order[:1], np.ones(1)
        likelihood = weights @ np.log(chances[:, order[0]])
        for size in range(2, len(order) + 1):
            share, grown = self._fit(weights, chances[:, order[:size]])
            if grown - likelihood <= cost:
                break
            best, fit, likelihood = order[:size], share, grown
        ranked = np.argsort(-fit, kind="stable")
        return {self.languages[best[k]]: float(fit[k]) for k in ranked}

    def _fit(self, weights: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, float]:
        share = np.full(chances.shape[1], 1 / chances.shape[1])
        for _ in range(self.rounds):
            share = share * ((weights / (chances @ share)) @ chances) / weights.sum()
        return share, float(weights @ np.log(chances @ share))


def fit_languages(labelled: DataFrame, sample_per_language: int = 2000,
                  smoothing: float = 0.5) -> LanguageModel:
    """Learn trigram probabilities from ``text`` and ``lang``; null languages are left out.

    About ``sample_per_language`` texts of each language are read, or all where there are
    fewer. Which ones depends only on a hash of the text.
    """
    labelled = labelled.select("text", "lang").filter("lang is not null and text is not null")
    known = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(known)
    if not languages:
        return LanguageModel([], np.ones((BINS, 0)))
    rate = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(sample_per_language / n))
                        for lang, n in known.items()])
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < rate * 1_000_003)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"]):
                sums[lang] = sums.get(lang, 0) + gram_counts(text)
        for lang, counts in sums.items():
            grams = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts[grams]})

    sums = (sample.mapInPandas(count, "lang string, gram int, n long")
                  .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((BINS, len(languages)), smoothing)
    table[sums["gram"], [languages.index(lang) for lang in sums["lang"]]] += sums["n"]
    return LanguageModel(languages, table / table.sum(axis=0))


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` to a table with a ``text`` column.

    ``lang_pred`` is the language with the largest share of the text and ``score`` that share;
    ``languages`` lists all that take part. A null text, a text without letters and any text
    under a model without languages get ``und``, score 0 and an empty list. Columns of these
    names are replaced; other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def infer(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            counts = gram_counts(text)
            shares = shared.value.shares(counts) if shared.value.languages and counts.any() else {}
            lang = next(iter(shares), UNKNOWN)
            rows.append((lang, min(shares.get(lang, 0.0), 1.0),
                         [{"lang": k, "share": v} for k, v in shares.items()]))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "languages"])

    return (docs.drop("lang_pred", "score", "languages")
                .withColumn("_found", infer("text")).select("*", "_found.*").drop("_found"))


def held_out() -> F.Column:
    """A quarter of all documents, by a checksum of their id, that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2,
                      F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out of learning."""
    docs = spark.read.parquet(table_path(root, "documents"))
    model = fit_languages(docs.filter(~held_out()))
    return detect_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
