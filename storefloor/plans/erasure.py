"""Erase customers from every stored table; their sales stay, without a name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefloor.operators.faces import clean_token, resolve_tokens

# Tables whose rows go with the customer, and the column that names the customer.
REMOVED = {"customer_master": "customer_id", "bag_positions": "customer_id", "emotion_samples": "customer_id",
           "emotion_events": "customer_id", "cart_requests": "customer_id", "offers": "customer_id",
           "face_vectors": "identity", "face_sightings": "identity"}
# Tables whose rows stay under another name.
RENAMED = ("purchases", "purchase_lines", "till_sales")
NOBODY = "Unknown"


def _sightings_of(sightings: DataFrame, customers: DataFrame, listed: Column) -> DataFrame:
    """Mark sightings whose token is a listed id or resolves to a listed customer."""
    tokens = sightings.select(clean_token(F.col("identity")).alias("token")).filter("token is not null").distinct()
    theirs = resolve_tokens(tokens, customers).filter(listed).select("token", F.lit(True).alias("_theirs"))
    return (sightings.withColumn("token", clean_token(F.col("identity"))).join(theirs, "token", "left")
                     .withColumn("_hit", F.coalesce("_theirs", F.lit(False))).drop("token", "_theirs"))


def erase(tables: dict[str, DataFrame], customer_ids: list[str]) -> tuple[dict[str, DataFrame], DataFrame]:
    """All ``tables`` without the listed customers, and a report with one row for each.

    Ids are compared exactly. Face sightings go if their token names a listed customer by id or by
    name, judged by the customer table as it was. The report counts every row, repeated ones too.
    """
    written, reports = {}, []
    for name, df in tables.items():
        column = REMOVED.get(name, "customer_id")
        hit = F.coalesce(F.trim(column).isin(customer_ids) if name == "face_sightings"
                         else F.col(column).isin(customer_ids), F.lit(False))
        if name == "face_sightings":
            marked = _sightings_of(df, tables["customer_master"], F.col("customer_id").isin(customer_ids))
            marked = marked.withColumn("_hit", F.col("_hit") | hit)
        else:
            marked = df.withColumn("_hit", hit)
        hits, none = F.count_if("_hit"), F.lit(0).cast("long")
        goes = name not in RENAMED
        reports.append(marked.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_before"),
            (hits if goes else none).alias("rows_removed"), (none if goes else hits).alias("rows_changed"),
            (F.count(F.lit(1)) - (hits if goes else none)).alias("rows_after")))
        written[name] = (marked.filter("not _hit") if goes else marked.withColumn(
            column, F.when(F.col("_hit"), F.lit(NOBODY)).otherwise(F.col(column)))).select(df.columns)
    return written, reduce(DataFrame.union, reports)
