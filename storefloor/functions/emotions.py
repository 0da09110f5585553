"""Emotion score expressions: raw labels, groups, dominant labels and normalised shares.

A mirror camera scores each sampled frame on seven raw labels (0-100). The store reads them
as three groups - frustration, surprise and happiness - plus neutral.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw labels in the recogniser's order; ties for the dominant label go to the earlier one.
RAW_LABELS = ["angry", "disgust", "fear", "happy", "sad", "surprise", "neutral"]
# Raw labels summed into each group score.
GROUP_MEMBERS = {
    "frustration": ["angry", "sad", "fear", "disgust"],
    "surprise": ["surprise"],
    "happiness": ["happy"],
}
GROUPS = list(GROUP_MEMBERS)
# Raw label -> group, neutral kept as its own group.
RAW_TO_GROUP = {"angry": "frustration", "sad": "frustration", "fear": "frustration",
                "disgust": "frustration", "surprise": "surprise", "happy": "happiness",
                "neutral": "neutral"}


def raw_score(scores: Column, label: str) -> Column:
    """A raw label's score, 0 when the key is missing."""
    return F.coalesce(F.try_element_at(scores, F.lit(label)), F.lit(0.0))


def group_score(scores: Column, group: str) -> Column:
    members = [raw_score(scores, label) for label in GROUP_MEMBERS[group]]
    total = members[0]
    for m in members[1:]:
        total = total + m
    return total


def _present(scores: Column) -> Column:
    """(negated score, position, label) of every raw label present in ``scores``."""
    ranked = F.array(*[F.struct((-F.try_element_at(scores, F.lit(label))).alias("neg"),
                                F.lit(i).alias("pos"), F.lit(label).alias("label"))
                       for i, label in enumerate(RAW_LABELS)])
    return F.filter(ranked, lambda s: s["neg"].isNotNull())


def dominant_label(scores: Column) -> Column:
    """The raw label with the highest present score; ties to the earlier label."""
    return F.array_min(_present(scores))["label"]


def ranked_labels(scores: Column) -> Column:
    """Present raw labels from the highest score down; ties keep the recogniser's order."""
    return F.array_sort(_present(scores))["label"]


def label_group(label: Column) -> Column:
    """Group of a raw label; anything unknown (or null) reads ``unknown``."""
    lookup = F.create_map(*[x for k, v in RAW_TO_GROUP.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, label), F.lit("unknown"))


def json_number(text: Column, key: str) -> Column:
    """The number under ``key`` of a JSON object held as text, else 0.

    Unparsable text, arrays, scalars, a missing key or a non-numeric value all give 0. The
    text is parsed strictly (Spark's variant parser), so a truncated object reads as 0.
    """
    v = F.try_parse_json(text)
    field = F.variant_get(v, f"$.{key}", "variant")
    kind = F.schema_of_variant(field)
    numeric = kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    return F.when(is_object & numeric, F.try_variant_get(v, f"$.{key}", "double")).otherwise(
        F.lit(0.0))


def clip(col: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(col, F.lit(lo)), F.lit(hi))
