"""Constraint audit: the declared keys, uniqueness, not-null and reference rules, counted.

Storage does not enforce the declared constraints, so this job measures how far the tables
are from them. Every rule is one aggregation or anti-join over one table; all rules run as
one plan and come back as one row each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicated_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose non-null ``col`` value occurs more than once (every copy counts)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                      .cast("bigint").alias("violations"))


def null_rows(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).alias("violations"))


def orphan_rows(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-null ``col`` value is absent from ``parent_col``."""
    keys = parent.select(F.col(parent_col).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    orphans = (child.select(col).filter(F.col(col).isNotNull())
                    .join(keys, F.col(col) == F.col("_k"), "left_anti"))
    return orphans.agg(F.count(F.lit(1)).alias("violations"))


def constraint_audit(t: dict[str, DataFrame]) -> DataFrame:
    """One row per rule (``table.rule column``) with its violation count."""
    offers = t["offers"]
    recs = offers.filter(F.col("offer_kind") == "recommendation")
    promos = offers.filter(F.col("offer_kind") == "promotion")
    rules = [
        ("customer_master.pk customer_id", duplicated_rows(t["customer_master"], "customer_id")),
        ("customer_master.unique email", duplicated_rows(t["customer_master"], "email")),
        ("customer_master.notnull name", null_rows(t["customer_master"], "name")),
        ("products.pk product_id", duplicated_rows(t["products"], "product_id")),
        ("stock_items.pk item_id", duplicated_rows(t["stock_items"], "item_id")),
        ("stock_items.unique rfid_tag", duplicated_rows(t["stock_items"], "rfid_tag")),
        ("stock_items.fk product_id",
         orphan_rows(t["stock_items"], "product_id", t["products"], "product_id")),
        ("purchases.pk purchase_id", duplicated_rows(t["purchases"], "purchase_id")),
        ("purchase_lines.fk purchase_id",
         orphan_rows(t["purchase_lines"], "purchase_id", t["purchases"], "purchase_id")),
        ("purchase_lines.fk item_id",
         orphan_rows(t["purchase_lines"], "item_id", t["stock_items"], "item_id")),
        ("purchase_lines.fk customer_id",
         orphan_rows(t["purchase_lines"], "customer_id", t["customer_master"], "customer_id")),
        ("purchase_lines.fk recommendation_id",
         orphan_rows(t["purchase_lines"], "recommendation_id", recs, "offer_id")),
        ("purchase_lines.fk promotion_id",
         orphan_rows(t["purchase_lines"], "promotion_id", promos, "offer_id")),
        ("emotion_events.fk customer_id",
         orphan_rows(t["emotion_events"], "customer_id", t["customer_master"], "customer_id")),
    ]
    parts = [df.select(F.lit(name).alias("rule"), F.col("violations").cast("bigint"))
             for name, df in rules]
    return reduce(DataFrame.unionByName, parts)


def _dup_sql(table: str, col: str) -> str:
    return (f"SELECT CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM "
            f"(SELECT count(*) AS n FROM {table} WHERE {col} IS NOT NULL GROUP BY {col})")


def _fk_sql(child: str, col: str, parent: str, pcol: str, where: str = "TRUE") -> str:
    return (f"SELECT count(*) FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN "
            f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL AND {where})")


CONSTRAINT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, CAST(({q}) AS BIGINT) AS violations" for name, q in [
        ("customer_master.pk customer_id", _dup_sql("customer_master", "customer_id")),
        ("customer_master.unique email", _dup_sql("customer_master", "email")),
        ("customer_master.notnull name", "SELECT count(*) FROM customer_master WHERE name IS NULL"),
        ("products.pk product_id", _dup_sql("products", "product_id")),
        ("stock_items.pk item_id", _dup_sql("stock_items", "item_id")),
        ("stock_items.unique rfid_tag", _dup_sql("stock_items", "rfid_tag")),
        ("stock_items.fk product_id", _fk_sql("stock_items", "product_id", "products", "product_id")),
        ("purchases.pk purchase_id", _dup_sql("purchases", "purchase_id")),
        ("purchase_lines.fk purchase_id",
         _fk_sql("purchase_lines", "purchase_id", "purchases", "purchase_id")),
        ("purchase_lines.fk item_id", _fk_sql("purchase_lines", "item_id", "stock_items", "item_id")),
        ("purchase_lines.fk customer_id",
         _fk_sql("purchase_lines", "customer_id", "customer_master", "customer_id")),
        ("purchase_lines.fk recommendation_id",
         _fk_sql("purchase_lines", "recommendation_id", "offers", "offer_id",
                 "offer_kind = 'recommendation'")),
        ("purchase_lines.fk promotion_id",
         _fk_sql("purchase_lines", "promotion_id", "offers", "offer_id", "offer_kind = 'promotion'")),
        ("emotion_events.fk customer_id",
         _fk_sql("emotion_events", "customer_id", "customer_master", "customer_id")),
    ])
