"""Customer purchase features, preferences and the reports over them.

All per-customer figures come out of one aggregation over the sales fact: Spark computes
them partially in every task and merges the partial rows after a single shuffle on
``customer_id``, so a very busy customer costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefloor.functions.cleaning import CATEGORIES, FABRICS, SIZES, vocabulary_column
from storefloor.functions.ids import format_id, id_number
from storefloor.functions.labels import email_from_name
from storefloor.functions.ranking import number_rows, top_k
from storefloor.operators.sales import SALES_FACT_SQL

NUMERIC_FEATURES = ["total_purchases", "total_items", "total_spent", "avg_price",
                    "avg_discount", "total_tries"]


def count_columns(categories=CATEGORIES, fabrics=FABRICS, sizes=SIZES) -> list[tuple[str, str, str]]:
    """(column, source attribute, value) for every per-value count feature."""
    out = [(f"cat_{vocabulary_column(v)}", "category", v) for v in categories]
    out += [(f"fab_{vocabulary_column(v)}", "fabric", v) for v in fabrics]
    out += [(f"size_{vocabulary_column(v)}", "size", v) for v in sizes]
    return out


FEATURE_COLUMNS = NUMERIC_FEATURES + [c for c, _, _ in count_columns()]


def _feature_aggs(vocab: list[tuple[str, str, str]]) -> list:
    counts = [F.count_if(F.col(attr) == F.lit(value)).alias(name) for name, attr, value in vocab]
    return [F.count_distinct("purchase_id").alias("total_purchases"),
            F.count(F.lit(1)).alias("total_items"),
            F.sum("unit_price").alias("total_spent"),
            F.avg("unit_price").alias("avg_price"),
            F.coalesce(F.avg(F.when(F.col("discount") != 0, F.col("discount"))),
                       F.lit(0.0)).alias("avg_discount"),
            F.coalesce(F.sum("times_tried"), F.lit(0)).cast("bigint").alias("total_tries"),
            *counts]


def _preference_aggs() -> list:
    return [F.mode("category", True).alias("category_preference"),
            F.mode("fabric", True).alias("fabric_preference"),
            F.mode("size", True).alias("size_preference")]


def customer_features(fact: DataFrame, vocabulary: list[tuple[str, str, str]] | None = None
                      ) -> DataFrame:
    """One row per line customer: orders, units, spend, mean price, mean non-zero discount,
    try-ons, and units per category, fabric and size value."""
    return fact.groupBy("customer_id").agg(*_feature_aggs(vocabulary or count_columns()))


def customer_summary(fact: DataFrame, vocabulary: list[tuple[str, str, str]] | None = None
                     ) -> DataFrame:
    """Features and preferences of every customer in a single aggregation."""
    return fact.groupBy("customer_id").agg(*_feature_aggs(vocabulary or count_columns()),
                                           *_preference_aggs())


def _count_sql(vocab) -> str:
    return ",\n       ".join(f"count(*) FILTER (WHERE {attr} = '{value}') AS {name}"
                              for name, attr, value in vocab)


CUSTOMER_FEATURES_SQL = f"""
SELECT customer_id, count(DISTINCT purchase_id) AS total_purchases, count(*) AS total_items,
       sum(unit_price) AS total_spent, avg(unit_price) AS avg_price,
       coalesce(avg(CASE WHEN discount <> 0 THEN discount END), 0.0) AS avg_discount,
       CAST(coalesce(sum(times_tried), 0) AS BIGINT) AS total_tries,
       {_count_sql(count_columns())}
FROM ({SALES_FACT_SQL}) f
GROUP BY customer_id
"""


def customer_preferences(fact: DataFrame) -> DataFrame:
    """Most bought category, fabric and size per customer; ties to the smallest value."""
    return fact.groupBy("customer_id").agg(*_preference_aggs())


def _mode_sql(col: str) -> str:
    return f"""(SELECT customer_id, {col} AS v FROM
      (SELECT customer_id, {col}, count(*) AS n FROM f WHERE {col} IS NOT NULL GROUP BY 1, 2)
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, {col}) = 1)"""


CUSTOMER_PREFERENCES_SQL = f"""
WITH f AS ({SALES_FACT_SQL}),
     c AS (SELECT DISTINCT customer_id FROM f)
SELECT c.customer_id, pc.v AS category_preference, pf.v AS fabric_preference,
       ps.v AS size_preference
FROM c
LEFT JOIN {_mode_sql('category')} pc ON pc.customer_id = c.customer_id
LEFT JOIN {_mode_sql('fabric')} pf ON pf.customer_id = c.customer_id
LEFT JOIN {_mode_sql('size')} ps ON ps.customer_id = c.customer_id
"""


def profile_kpis(features: DataFrame) -> DataFrame:
    """Buying customers, mean spend, mean orders and mean discount in percent."""
    return features.agg(F.count(F.lit(1)).alias("customers"),
                        F.avg("total_spent").alias("mean_spent"),
                        F.avg("total_purchases").alias("mean_purchases"),
                        (F.avg("avg_discount") * 100).alias("mean_discount_pct"))


PROFILE_KPIS_SQL = f"""
SELECT count(*) AS customers, avg(total_spent) AS mean_spent,
       avg(total_purchases) AS mean_purchases, avg(avg_discount) * 100 AS mean_discount_pct
FROM ({CUSTOMER_FEATURES_SQL}) cf
"""


def preference_distribution(preferences: DataFrame) -> DataFrame:
    """Customers per preferred category and per preferred fabric."""
    pairs = F.array(F.struct(F.lit("category").alias("kind"),
                             F.col("category_preference").alias("value")),
                    F.struct(F.lit("fabric").alias("kind"),
                             F.col("fabric_preference").alias("value")))
    return (preferences.select(F.inline(pairs)).filter(F.col("value").isNotNull())
                       .groupBy("kind", "value").agg(F.count(F.lit(1)).alias("customers")))


PREFERENCE_DISTRIBUTION_SQL = f"""
WITH p AS ({CUSTOMER_PREFERENCES_SQL})
SELECT 'category' AS kind, category_preference AS value, count(*) AS customers FROM p
 WHERE category_preference IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'fabric', fabric_preference, count(*) FROM p
 WHERE fabric_preference IS NOT NULL GROUP BY 2
"""


def top_spenders(features: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(features, k, [F.desc("total_spent"), F.asc("customer_id")])
    return ranked.select("rank", "customer_id", "total_purchases", "total_spent")


TOP_SPENDERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_purchases, total_spent
FROM ({CUSTOMER_FEATURES_SQL}) cf ORDER BY rank LIMIT 10
"""


# --- the customer table -----------------------------------------------------------------------

CUSTOMER_COLUMNS = ["customer_id", "name", "email", "gender"]


def customer_id_range(customer_master: DataFrame, lo: str = "CUST-00001",
                      hi: str = "CUST-00040") -> DataFrame:
    """Customers with ``lo <= customer_id <= hi`` in binary string order, repeats once."""
    return (customer_master.filter(F.col("customer_id").between(lo, hi))
                           .select(*CUSTOMER_COLUMNS).dropDuplicates(["customer_id"]))


CUSTOMER_ID_RANGE_SQL = """
SELECT DISTINCT customer_id, name, email, gender FROM customer_master
WHERE customer_id BETWEEN 'CUST-00001' AND 'CUST-00040'
"""


def customers_before(customer_master: DataFrame, cutoff: str = "CUST-00041") -> DataFrame:
    """Customer rows with ids sorting before ``cutoff``, kept exactly as they are."""
    return customer_master.filter(F.col("customer_id") < F.lit(cutoff)).select(*CUSTOMER_COLUMNS)


PURGE_CUSTOMERS_AFTER_SQL = """
SELECT customer_id, name, email, gender FROM customer_master WHERE customer_id < 'CUST-00041'
"""


def register_customers(existing: DataFrame, batch: DataFrame, order: list[str]) -> DataFrame:
    """New customers with ids following the largest existing ``CUST-<n>``.

    ``batch`` holds name, email and gender plus the ``order`` columns giving registration
    order; the i-th registration gets ``CUST-`` and ``max + i`` padded to five digits.
    """
    start = existing.select(F.coalesce(F.max(id_number("customer_id", "CUST")), F.lit(0))).scalar()
    numbered = number_rows(batch, order=order, name="_i")
    return numbered.select(format_id("CUST", start + F.col("_i"), 5).alias("customer_id"),
                           "name", "email", "gender")


def missing_emails(customers: DataFrame) -> DataFrame:
    """A proposed address for every customer without one, and whether it is still free: nobody
    has it stored, and it is proposed only once."""
    people = customers.select("customer_id", "name", "email").dropDuplicates(["customer_id"])
    proposed = people.filter("email is null").select(
        "customer_id", email_from_name(F.trim("name")).alias("email"))
    stored = people.filter("email is not null").select(F.lower(F.trim("email")).alias("email"))
    uses = (proposed.select("email").unionAll(stored).groupBy("email")
                    .agg(F.count(F.lit(1)).alias("uses")))
    return proposed.join(uses, "email").select(
        "customer_id", "email", (F.col("uses") == 1).alias("free"))


MISSING_EMAILS_SQL = """
WITH people AS (SELECT DISTINCT customer_id, name, email FROM customer_master),
proposed AS (SELECT customer_id, replace(lower(trim(name)), ' ', '.') || '@mail.example' AS email
             FROM people WHERE email IS NULL)
SELECT customer_id, email,
       count(*) OVER (PARTITION BY email) = 1 AND email NOT IN (
         SELECT lower(trim(email)) FROM people WHERE email IS NOT NULL) AS free
FROM proposed
"""
