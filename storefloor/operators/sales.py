"""The sales fact and the sales reports built on it.

The fact is every sold unit (one purchase line per unit; repeated lines written twice by a
retrying client count once) with its garment, catalogue product and order header. Reports
are lazy DataFrames over it, so each one reads only the columns it needs.

Plan shape: lines are hash-partitioned on ``item_id`` once; the de-duplication and the join
to the stock table both reuse that partitioning. The catalogue grows with the store, and its
compressed files say little of its size in memory, so it is never broadcast; adaptive execution
splits the lines of a best seller. The order headers are de-duplicated and joined on
``purchase_id`` in one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefloor.functions.cleaning import clean_size, discount_fraction
from storefloor.functions.ranking import top_k

PRODUCT_ATTRIBUTES = ["name", "category", "gender", "fabric", "season", "base_price",
                      "current_price", "cost", "popularity"]
FACT_COLUMNS = ["purchase_id", "item_id", "customer_id", "recommendation_id", "promotion_id",
                "unit_price", "discount", "product_id", "size", "times_tried",
                *PRODUCT_ATTRIBUTES, "timestamp"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Purchase lines with exact repeats removed and discounts as fractions.

    The shuffle for the de-duplication is keyed on ``item_id`` so the join to the stock
    table that follows needs no second exchange of the largest table.
    """
    return (lines.repartition("item_id").dropDuplicates()
                 .withColumn("discount", discount_fraction("discount", "unit_price")))


def sales_fact(lines: DataFrame, items: DataFrame, products: DataFrame,
               purchases: DataFrame | None = None) -> DataFrame:
    """Every distinct purchase line with item, product and (optionally) header attributes.

    Left joins throughout, so no line is ever dropped; the header's own customer is not
    used (a line keeps the customer it was written with).
    """
    item_cols = items.select("item_id", "product_id", clean_size("size").alias("size"),
                             "times_tried")
    product_cols = products.select("product_id", *PRODUCT_ATTRIBUTES)
    fact = (distinct_lines(lines)
            .join(item_cols, "item_id", "left")
            .join(product_cols.hint("merge"), "product_id", "left"))
    if purchases is None:
        return fact.select(*[c for c in FACT_COLUMNS if c != "timestamp"])
    headers = purchases.select("purchase_id", "timestamp").dropDuplicates(["purchase_id"])
    return fact.join(headers, "purchase_id", "left").select(*FACT_COLUMNS)


SALES_FACT_SQL = """
SELECT l.purchase_id, l.item_id, l.customer_id, l.recommendation_id, l.promotion_id,
       l.unit_price,
       CASE WHEN l.discount > 1 THEN l.discount / (l.unit_price + l.discount)
            ELSE l.discount END AS discount,
       i.product_id, upper(trim(i.size)) AS size, i.times_tried,
       p.name, p.category, p.gender, p.fabric, p.season, p.base_price, p.current_price,
       p.cost, p.popularity, h."timestamp"
FROM (SELECT DISTINCT * FROM purchase_lines) l
LEFT JOIN stock_items i ON l.item_id = i.item_id
LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN (SELECT DISTINCT purchase_id, "timestamp" FROM purchases) h
       ON l.purchase_id = h.purchase_id
"""


def units_per_product(fact: DataFrame) -> DataFrame:
    return (fact.filter(F.col("product_id").isNotNull() & F.col("name").isNotNull())
                .groupBy("product_id", "name").agg(F.count(F.lit(1)).alias("units")))


def best_sellers(fact: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` products with the most units sold, ties by product id."""
    ranked = top_k(units_per_product(fact), k, [F.desc("units"), F.asc("product_id")])
    return ranked.select("rank", "product_id", "name", "units")


def worst_sellers(fact: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` products with the fewest units among those sold at least once."""
    ranked = top_k(units_per_product(fact), k, [F.asc("units"), F.asc("product_id")])
    return ranked.select("rank", "product_id", "name", "units")


_RANKED_SELLERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY units {dir}, product_id) AS INTEGER) AS rank,
       product_id, name, units
FROM (SELECT product_id, name, count(*) AS units FROM ({fact}) f
      WHERE product_id IS NOT NULL AND name IS NOT NULL GROUP BY product_id, name) u
ORDER BY rank LIMIT 6
"""
BEST_SELLERS_SQL = _RANKED_SELLERS_SQL.format(dir="DESC", fact=SALES_FACT_SQL)
WORST_SELLERS_SQL = _RANKED_SELLERS_SQL.format(dir="ASC", fact=SALES_FACT_SQL)


def sales_kpis(fact: DataFrame) -> DataFrame:
    """Units, revenue at the catalogue's current price, and its mean over priced lines."""
    return fact.agg(F.count(F.lit(1)).alias("units"),
                    F.sum("current_price").alias("revenue"),
                    F.avg("current_price").alias("mean_price"))


SALES_KPIS_SQL = f"""
SELECT count(*) AS units, sum(current_price) AS revenue, avg(current_price) AS mean_price
FROM ({SALES_FACT_SQL}) f
"""


def units_by_dimension(fact: DataFrame, dimensions=("category", "fabric", "gender")) -> DataFrame:
    """Units per value of each product attribute, in one aggregation over the fact."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                      for d in dimensions])
    return (fact.select(F.inline(pairs))
                .filter(F.col("value").isNotNull())
                .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("units")))


UNITS_BY_DIMENSION_SQL = f"""
WITH f AS ({SALES_FACT_SQL})
SELECT 'category' AS dimension, category AS value, count(*) AS units FROM f
 WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'fabric', fabric, count(*) FROM f WHERE fabric IS NOT NULL GROUP BY fabric
UNION ALL
SELECT 'gender', gender, count(*) FROM f WHERE gender IS NOT NULL GROUP BY gender
"""


def daily_demand(fact: DataFrame) -> DataFrame:
    """Units sold per day and product with mean prices: the demand model's training rows.

    Days without a sale have no row. Attributes are constant per product, so ``max`` just
    carries them through the aggregation.
    """
    return (fact.filter(F.col("timestamp").isNotNull() & F.col("product_id").isNotNull())
                .groupBy(F.to_date("timestamp").alias("date"), "product_id")
                .agg(F.count(F.lit(1)).alias("units_sold"),
                     F.avg("current_price").alias("mean_current_price"),
                     F.avg("unit_price").alias("mean_unit_price"),
                     F.avg("cost").alias("cost"),
                     F.avg("popularity").alias("popularity"),
                     F.avg("base_price").alias("base_price"),
                     *[F.max(c).alias(c) for c in ("name", "category", "gender", "fabric",
                                                   "season")]))


DAILY_DEMAND_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS date, product_id, count(*) AS units_sold,
       avg(current_price) AS mean_current_price, avg(unit_price) AS mean_unit_price,
       avg(cost) AS cost, avg(popularity) AS popularity, avg(base_price) AS base_price,
       max(name) AS name, max(category) AS category, max(gender) AS gender,
       max(fabric) AS fabric, max(season) AS season
FROM ({SALES_FACT_SQL}) f
WHERE "timestamp" IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1, 2
"""


def order_reconciliation(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order's stored total beside the sum of its lines, and whether they agree.

    Amounts agree when they differ by less than half a cent. Orders that have only a header or
    only lines are listed too.
    """
    headers = purchases.select("purchase_id", "total_amount").dropDuplicates(["purchase_id"])
    sums = lines.dropDuplicates().groupBy("purchase_id").agg(
        F.sum("unit_price").alias("line_total"), F.count(F.lit(1)).alias("lines"))
    outcome = (F.when(F.col("total_amount").isNull(), "no header")
                .when(F.col("lines").isNull(), "no lines")
                .when(F.abs(F.col("total_amount") - F.col("line_total")) < 0.005, "agrees")
                .otherwise("differs"))
    return headers.join(sums, "purchase_id", "full").select(
        "purchase_id", "total_amount", "line_total",
        F.coalesce("lines", F.lit(0)).alias("lines"), outcome.alias("outcome"))


ORDER_RECONCILIATION_SQL = """
SELECT coalesce(h.purchase_id, l.purchase_id) AS purchase_id, h.total_amount, l.line_total,
       coalesce(l.lines, 0) AS lines,
       CASE WHEN h.purchase_id IS NULL THEN 'no header' WHEN l.purchase_id IS NULL THEN 'no lines'
            WHEN abs(h.total_amount - l.line_total) < 0.005 THEN 'agrees' ELSE 'differs' END AS outcome
FROM (SELECT DISTINCT purchase_id, total_amount FROM purchases) h
FULL JOIN (SELECT purchase_id, sum(unit_price) AS line_total, count(*) AS lines
           FROM (SELECT DISTINCT * FROM purchase_lines) GROUP BY purchase_id) l
  ON h.purchase_id = l.purchase_id
"""
