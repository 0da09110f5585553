"""Batch checkout: cart add requests become sold lines, order headers and updated stock.

Each request of a cart gets the next free item of its product and size (or nothing when
stock has run out), the offer that led to it and its price. The purchase id is a hash of
the cart id, so the same carts always give the same ids; appends skip rows already present
and the stock update is a new version of the stock table, so a rerun after a failure
writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefloor.operators.inventory import STOCK_ALLOCATION_SQL, add_requests, allocate_stock
from storefloor.operators.offers import ATTRIBUTED_REQUESTS_SQL, attribute_offers
from storefloor.session import work_dir
from storefloor.sources import warehouse

LINE_COLUMNS = ["cart_id", "line_no", "purchase_id", "item_id", "customer_id", "unit_price",
                "discount", "discount_amount", "recommendation_id", "promotion_id"]


def purchase_id(cart_id) -> F.Column:
    """A stable purchase id for a cart: the SHA-256 of its id."""
    return F.sha2(F.col(cart_id) if isinstance(cart_id, str) else cart_id, 256)


def checkout_lines(cart_requests: DataFrame, items: DataFrame, products: DataFrame,
                   offers: DataFrame) -> DataFrame:
    """One sold line per request that got an item."""
    requests = add_requests(cart_requests)
    allocated = (allocate_stock(requests, items).filter("allocated")
                 .select("cart_id", "line_no", "item_id"))
    attributed = attribute_offers(requests, offers)
    lines = (attributed.drop("item_id").join(allocated, ["cart_id", "line_no"])
                       .join(products.select("product_id", "current_price"), "product_id", "left"))
    discount = F.when(F.col("promotion_id").isNotNull(),
                      F.col("promotion_discount")).otherwise(F.lit(0.0))
    unit = F.col("current_price") * (1 - discount)
    return lines.select("cart_id", "line_no", purchase_id("cart_id").alias("purchase_id"),
                        "item_id", "customer_id", unit.alias("unit_price"),
                        discount.alias("discount"),
                        (F.col("current_price") - unit).alias("discount_amount"),
                        "recommendation_id", "promotion_id", "session_id", "ts")


_DISCOUNT_SQL = "CASE WHEN a.promotion_id IS NOT NULL THEN a.promotion_discount ELSE 0.0 END"

CHECKOUT_LINES_SQL = f"""
SELECT a.cart_id, a.line_no, sha256(a.cart_id) AS purchase_id, al.item_id, a.customer_id,
       p.current_price * (1 - {_DISCOUNT_SQL}) AS unit_price,
       {_DISCOUNT_SQL} AS discount,
       p.current_price - p.current_price * (1 - {_DISCOUNT_SQL}) AS discount_amount,
       a.recommendation_id, a.promotion_id
FROM ({ATTRIBUTED_REQUESTS_SQL}) a
JOIN (SELECT * FROM ({STOCK_ALLOCATION_SQL}) x WHERE allocated) al
  ON a.cart_id = al.cart_id AND a.line_no = al.line_no
LEFT JOIN products p ON a.product_id = p.product_id
"""


def headers(lines: DataFrame) -> DataFrame:
    """Order headers: one per cart, dated to the day, with the basket total."""
    return (lines.groupBy("purchase_id")
                 .agg(F.min("customer_id").alias("customer_id"),
                      F.min("session_id").alias("session_id"),
                      F.sum("unit_price").alias("total_amount"),
                      F.date_trunc("day", F.min("ts")).alias("timestamp")))


def _append_new(spark: SparkSession, df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows of ``df`` whose keys are not in the table at ``path`` yet."""
    old = spark.read.parquet(path) if warehouse.path_exists(spark, path) else None
    new = df if old is None else df.join(old.select(*keys).distinct(), keys, "left_anti")
    new.write.mode("append").parquet(path)


def batch_checkout(spark: SparkSession, cart_requests: DataFrame, items: DataFrame,
                   products: DataFrame, offers: DataFrame, target: str) -> DataFrame:
    """Run the checkout into the tables under ``target`` and return the sold lines.

    ``target/purchase_lines`` and ``target/purchases`` receive only rows not already there;
    ``target/stock_items`` gets a new version with the sold items marked.
    """
    base = target.rstrip("/")
    lines = checkout_lines(cart_requests, items, products, offers)
    staged = work_dir(spark, "checkout-lines")
    lines.write.mode("errorifexists").parquet(staged)
    lines = spark.read.parquet(staged)
    _append_new(spark, headers(lines), f"{base}/purchases", ["purchase_id"])
    _append_new(spark, lines.drop("session_id", "ts", "cart_id", "line_no"),
                f"{base}/purchase_lines", ["purchase_id", "item_id"])
    sold = lines.select("item_id").distinct().withColumn("_sold", F.lit(True))
    stock = (items.join(sold, "item_id", "left")
                  .withColumn("status", F.when(F.col("_sold"), F.lit("Sold")).otherwise(F.col("status")))
                  .drop("_sold"))
    warehouse.write_version(spark, stock, f"{base}/stock_items")
    return lines.select(*LINE_COLUMNS)
