"""Add deliveries to stored tables: all of a delivery or nothing, and never twice.

A delivery is written to every table it concerns under the name of its attempt; one line in a
ledger then makes the attempt count. Readers see only attempts in the ledger. A run that stops
halfway leaves rows that nobody reads, and can simply be repeated.

Under a target folder lie ``ledger`` and one folder for each table with the added rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefloor.functions.cleaning import clean_size
from storefloor.sources.tables import DEFAULTS, SCHEMAS, conform
from storefloor.sources.warehouse import path_exists

PRICE = r"^[0-9]+(\.[0-9]+)?\z"
SOLD_AT = r"^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\d\.\d{6})?\z"


def added(spark: SparkSession, target: str, table: str) -> DataFrame | None:
    """Rows that complete deliveries added to ``table``; ``None`` before the first one."""
    if not path_exists(spark, f"{target}/ledger"):
        return None
    ledger = spark.read.parquet(f"{target}/ledger").select("attempt")
    return spark.read.parquet(f"{target}/{table}").join(ledger, "attempt", "left_semi").drop("attempt")


def standing(spark: SparkSession, stored: DataFrame, target: str, table: str) -> DataFrame:
    """The ``stored`` table with what complete deliveries have added to it."""
    rows = added(spark, target, table)
    return stored if rows is None else stored.unionByName(rows, allowMissingColumns=True)


def commit(spark: SparkSession, target: str, rows: dict[str, DataFrame]) -> None:
    """Add ``rows`` to their tables in one step."""
    attempt = uuid.uuid4().hex
    for table, df in rows.items():
        df.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{target}/{table}")
    # A single file of one line: it is there or not.
    (spark.range(1).select(F.lit(attempt).alias("attempt"), F.current_timestamp().alias("at"))
          .coalesce(1).write.mode("append").parquet(f"{target}/ledger"))


def _number(text: str) -> F.Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PRICE), trimmed.try_cast("double"))


def read_till_sales(raw: DataFrame) -> DataFrame:
    """Till sales with their numbers and times read, each distinct row once; ``raw`` keeps the text.

    What cannot be read becomes null, but a discount that is left out gets the stored default.
    """
    time = F.trim("sold_at")
    read = raw.select(
        "purchase_id", "item_id", "customer_id", "session_id", _number("unit_price").alias("unit_price"),
        F.when(F.isnull("discount"), F.lit(DEFAULTS["purchase_lines"]["discount"]))
         .otherwise(_number("discount")).alias("discount"),
        F.when(time.rlike(SOLD_AT), time.try_cast("timestamp")).alias("sold_at"),
        F.struct("unit_price", "discount", "sold_at").alias("raw"))
    keys = [c for c in read.columns if c != "raw"]
    return read.groupBy(*keys).agg(F.min("raw").alias("raw"))


def judge_till_sales(raw: DataFrame, purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Till sales as read, with their ``outcome``.

    ``rejected``: customer, session, price, discount or time is missing or unreadable; ``known``:
    the stored orders or lines have the purchase already; else ``appended``.
    """
    stored = (purchases.select("purchase_id").union(lines.select("purchase_id")).distinct()
              .withColumn("known", F.lit(True)))
    complete = F.lit(True)
    for column in ("customer_id", "session_id", "unit_price", "discount", "sold_at"):
        complete &= F.isnotnull(column)
    return read_till_sales(raw).join(stored, "purchase_id", "left").withColumn(
        "outcome", F.when(~complete, "rejected").when(F.col("known"), "known").otherwise("appended")
    ).drop("known")


def order_headers(sales: DataFrame) -> DataFrame:
    """One order for each purchase of ``sales``, with the sum of its prices; where rows differ, the
    earliest names customer, session and time."""
    first = F.min(F.struct("sold_at", "customer_id", "session_id")).alias("first")
    return conform(sales.groupBy("purchase_id").agg(first, F.sum("unit_price").alias("total_amount")).select(
        "purchase_id", "first.customer_id", "first.session_id", "total_amount",
        F.col("first.sold_at").alias("timestamp")), "purchases")


def add_till_sales(spark: SparkSession, judged: DataFrame, target: str) -> None:
    """Commit orders, lines and, as ``rejected_sales`` with their raw text, unusable rows."""
    new = judged.filter("outcome = 'appended'")
    commit(spark, target, {
        "purchases": order_headers(new), "purchase_lines": conform(new, "purchase_lines"),
        "rejected_sales": judged.filter("outcome = 'rejected'").select(
            "purchase_id", "item_id", "customer_id", "session_id", "raw.*")})


def judge_new_stock(listed: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """A supplier's list in the form of stock rows, one for each item, with their ``outcome``.

    Columns that the list leaves out get the stock table's defaults. ``rejected``: the size is
    missing or the product unknown; ``known``: the item is in stock already; else ``added``.
    """
    rows = conform(listed.dropDuplicates(["item_id"]).withColumn("size", clean_size("size")), "stock_items")
    sold = products.select("product_id").distinct().withColumn("listed", F.lit(True))
    held = items.select("item_id").distinct().withColumn("held", F.lit(True))
    return (rows.join(sold, "product_id", "left").join(held, "item_id", "left")
                .withColumn("outcome", F.when(F.isnull("size") | F.isnull("listed"), "rejected")
                            .when(F.col("held"), "known").otherwise("added"))
                .select(*SCHEMAS["stock_items"].names, "outcome"))


def add_new_stock(spark: SparkSession, judged: DataFrame, target: str) -> None:
    """Commit new items, and unusable rows as ``rejected_stock``."""
    commit(spark, target, {
        "stock_items": judged.filter("outcome = 'added'").drop("outcome"),
        "rejected_stock": judged.filter("outcome = 'rejected'").drop("outcome")})


TILL_IMPORT_SQL = """
WITH t AS (
  SELECT purchase_id, item_id, customer_id, session_id, trim(unit_price, ' ') AS p,
         trim(coalesce(discount, '0'), ' ') AS d, trim(sold_at, ' ') AS s FROM till_sales),
r AS (
  SELECT DISTINCT purchase_id, item_id, customer_id, session_id,
         CASE WHEN regexp_full_match(p, '[0-9]+(\\.[0-9]+)?') THEN CAST(p AS DOUBLE) END AS unit_price,
         CASE WHEN regexp_full_match(d, '[0-9]+(\\.[0-9]+)?') THEN CAST(d AS DOUBLE) END AS discount,
         coalesce(try_strptime(s, '%Y-%m-%d'), try_strptime(s, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(s, '%Y-%m-%dT%H:%M:%S.%f')) AS sold_at FROM t)
SELECT *, CASE
    WHEN customer_id IS NULL OR session_id IS NULL OR unit_price IS NULL OR discount IS NULL
         OR sold_at IS NULL THEN 'rejected'
    WHEN purchase_id IN (SELECT purchase_id FROM purchases WHERE purchase_id IS NOT NULL)
         OR purchase_id IN (SELECT purchase_id FROM purchase_lines WHERE purchase_id IS NOT NULL)
    THEN 'known' ELSE 'appended' END AS outcome
FROM r
"""

STOCK_IMPORT_SQL = """
SELECT item_id, product_id, rfid_tag, upper(trim(size)) AS size, NULL AS current_location,
       0 AS times_tried, 'Available' AS status, CASE
    WHEN size IS NULL OR product_id NOT IN (SELECT product_id FROM products) THEN 'rejected'
    WHEN item_id IN (SELECT item_id FROM stock_items) THEN 'known' ELSE 'added' END AS outcome
FROM (SELECT DISTINCT * FROM new_stock) n
"""
