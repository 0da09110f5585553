"""When products and sizes were out of stock, and what was asked for meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefloor.functions.cleaning import clean_size, is_available


def on_hand_changes(items: DataFrame, receipts: DataFrame, lines: DataFrame, purchases: DataFrame,
                    start: str, end: str) -> DataFrame:
    """Days on which the number of items on hand of a ``product_id`` and ``size`` changes, with the
    ``change``, counted at the end of the day; the first one falls on ``start`` at the earliest.

    An item is on hand from a restock to the next sale. Before its first event it is on hand if
    that is a sale; without events if it is available now. On one day, restocks come first.
    """
    orders = purchases.select("purchase_id", F.to_date("timestamp").alias("date")).dropDuplicates(["purchase_id"])
    sales = lines.select("purchase_id", "item_id").join(orders, "purchase_id").select(
        "item_id", "date", F.lit(True).alias("sold"))
    events = sales.union(receipts.select("item_id", F.to_date("received_at"), F.lit(False)))
    # A day's last event counts; only the first day also needs its first one.
    days = events.groupBy("item_id", "date").agg(F.max("sold").alias("sold"), F.min("sold").alias("only_sold"))
    order = Window.partitionBy("item_id").orderBy("date")
    before = F.lag("sold").over(order)
    steps = days.select("item_id", F.greatest("date", F.lit(start).cast("date")).alias("date"),
                        (~F.col("sold")).cast("int").alias("now"),
                        F.when(before.isNull(), F.col("only_sold")).otherwise(~before).cast("int").alias("then"),
                        before.isNull().alias("first"))
    moves = steps.select("item_id", "date", (F.col("now") - F.col("then")).alias("change"))
    held = steps.filter("first AND then = 1").select(
        "item_id", F.lit(start).cast("date"), F.lit(1)).union(
        items.filter(is_available("status")).join(days, "item_id", "left_anti").select(
            "item_id", F.lit(start).cast("date"), F.lit(1)))
    named = items.select("item_id", "product_id", clean_size("size").alias("size"))
    return (moves.union(held).filter(F.col("date") <= end).join(named, "item_id")
                 .groupBy("product_id", "size", "date").agg(F.sum("change").alias("change"))
                 .filter("change != 0"))


def stockouts(items: DataFrame, receipts: DataFrame, lines: DataFrame, purchases: DataFrame,
              requests: DataFrame, start: str = "2025-01-01", end: str = "2025-12-31") -> DataFrame:
    """Days without stock of each product and size from ``first_day``, its first day on hand, on.

    ``days_out`` counts the days that end with no item on hand, ``longest_out`` those of the longest
    unbroken run, ``missed_requests`` the different cart requests to add it on such days.
    """
    key = Window.partitionBy("product_id", "size").orderBy("date")
    changes = on_hand_changes(items, receipts, lines, purchases, start, end)
    spans = changes.select(
        "product_id", "size", "date", F.sum("change").over(key).alias("held"),
        F.coalesce(F.lead("date").over(key), F.date_add(F.lit(end).cast("date"), 1)).alias("until"))
    out = F.when(F.col("held") == 0, F.datediff("until", "date")).otherwise(0)
    found = spans.groupBy("product_id", "size").agg(
        F.min(F.when(F.col("held") > 0, F.col("date"))).alias("first_day"),
        F.sum(out).alias("days_out"), F.max(out).cast("long").alias("longest_out"))
    empty = spans.filter("held = 0").select("product_id", "size", F.explode(
        F.sequence("date", F.date_sub("until", 1))).alias("date"))
    missed = (requests.filter("action = 'add'").distinct()
              .select("product_id", clean_size("size").alias("size"), F.to_date("ts").alias("date"))
              .groupBy("product_id", "size", "date").agg(F.count(F.lit(1)).alias("n"))
              .join(empty, ["product_id", "size", "date"])
              .groupBy("product_id", "size").agg(F.sum("n").alias("missed_requests")))
    return found.join(missed, ["product_id", "size"], "left").withColumn(
        "missed_requests", F.coalesce("missed_requests", F.lit(0).cast("long")))


STOCKOUTS_SQL = """
WITH h AS (SELECT DISTINCT purchase_id, CAST("timestamp" AS DATE) AS d FROM purchases),
e AS (SELECT item_id, CAST(received_at AS DATE) AS d, 0 AS sold FROM stock_receipts
      UNION SELECT l.item_id, h.d, 1 FROM purchase_lines l JOIN h USING (purchase_id)),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
i AS (SELECT item_id, product_id, upper(trim(size)) AS size, lower(trim(status)) = 'available' AS free,
             (SELECT arg_min(sold, (d, sold)) FROM e WHERE e.item_id = s.item_id) AS opening FROM stock_items s),
c AS (SELECT item_id, d, max(sold) AS sold, lead(d) OVER (PARTITION BY item_id ORDER BY d) AS until
      FROM e GROUP BY 1, 2),
f AS (SELECT item_id, min(d) AS d FROM e GROUP BY 1),
held AS (
  SELECT DISTINCT product_id, size, day FROM i JOIN c USING (item_id)
  JOIN days ON day >= d AND day < coalesce(until, DATE '2026-01-01') WHERE sold = 0
  UNION SELECT DISTINCT product_id, size, day FROM i JOIN f USING (item_id) JOIN days ON day < d WHERE opening = 1
  UNION SELECT DISTINCT product_id, size, day FROM i, days WHERE opening IS NULL AND free),
p AS (SELECT product_id, size, min(day) AS first_day FROM held GROUP BY 1, 2),
o AS (SELECT p.product_id, p.size, day,
             day - CAST(row_number() OVER (PARTITION BY p.product_id, p.size ORDER BY day) AS INTEGER) AS run
      FROM p JOIN days ON day > first_day
      WHERE NOT EXISTS (SELECT 1 FROM held x WHERE x.product_id = p.product_id AND x.size = p.size AND x.day = days.day)),
r AS (SELECT product_id, size, run, count(*) AS n FROM o GROUP BY ALL),
m AS (SELECT o.product_id, o.size, count(*) AS n FROM (SELECT DISTINCT * FROM cart_requests WHERE action = 'add') q
      JOIN o ON o.product_id = q.product_id AND o.size = upper(trim(q.size)) AND o.day = CAST(q.ts AS DATE) GROUP BY 1, 2)
SELECT p.product_id, p.size, p.first_day, coalesce(sum(r.n), 0) AS days_out, coalesce(max(r.n), 0) AS longest_out,
       coalesce(any_value(m.n), 0) AS missed_requests
FROM p LEFT JOIN r USING (product_id, size) LEFT JOIN m USING (product_id, size) GROUP BY 1, 2, 3
"""
