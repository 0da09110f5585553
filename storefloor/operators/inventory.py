"""Stock on hand: availability, eligibility, allocation, status updates and restocking.

Every garment carries an RFID tag and a status. Status and size are normalised before any
comparison because several clients write them. Updates (sold items, try-ons, new items)
produce a whole new stock table, so readers of the old one are never disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefloor.functions.cleaning import SIZES, clean_size, clean_status, is_available
from storefloor.functions.ids import format_id, id_number
from storefloor.functions.ranking import number_rows, top_k_per_group


def available_items(items: DataFrame, product_id: str | None = None,
                    size: str | None = None) -> DataFrame:
    """Items whose status reads ``available``; optionally one product and size."""
    out = items.filter(is_available("status")).select(
        "item_id", "product_id", clean_size("size").alias("size"))
    if product_id is not None:
        out = out.filter(F.col("product_id") == F.lit(product_id))
    if size is not None:
        out = out.filter(F.col("size") == clean_size(F.lit(size)))
    return out


AVAILABLE_ITEMS_SQL = """
SELECT item_id, product_id, upper(trim(size)) AS size FROM stock_items
WHERE lower(trim(status)) = 'available'
"""


def stock_status(items: DataFrame) -> DataFrame:
    """Available, sold and total items per product and size."""
    status = clean_status("status")
    return (items.groupBy("product_id", clean_size("size").alias("size"))
                 .agg(F.count_if(status == "available").alias("available"),
                      F.count_if(status == "sold").alias("sold"),
                      F.count(F.lit(1)).alias("total")))


STOCK_STATUS_SQL = """
SELECT product_id, upper(trim(size)) AS size,
       count(*) FILTER (WHERE lower(trim(status)) = 'available') AS available,
       count(*) FILTER (WHERE lower(trim(status)) = 'sold') AS sold,
       count(*) AS total
FROM stock_items GROUP BY 1, 2
"""

SELLABLE_ATTRIBUTES = ["category", "fabric", "season", "base_price", "current_price",
                       "popularity"]


def sellable_stock(items: DataFrame, products: DataFrame) -> DataFrame:
    """Available items with the product attributes that sales and offers draw on."""
    return (available_items(items)
            .join(products.select("product_id", *SELLABLE_ATTRIBUTES), "product_id", "left")
            .select("item_id", "product_id", "size", *SELLABLE_ATTRIBUTES))


SELLABLE_STOCK_SQL = f"""
SELECT a.item_id, a.product_id, a.size, p.category, p.fabric, p.season, p.base_price,
       p.current_price, p.popularity
FROM ({AVAILABLE_ITEMS_SQL}) a LEFT JOIN products p ON a.product_id = p.product_id
"""


def size_eligible_products(items: DataFrame) -> DataFrame:
    """Every (product, size) ever stocked, any status: the offer eligibility rule."""
    return items.select("product_id", clean_size("size").alias("size")).distinct()


SIZE_ELIGIBLE_PRODUCTS_SQL = """
SELECT DISTINCT product_id, upper(trim(size)) AS size FROM stock_items
"""


def mark_sold(items: DataFrame, lines: DataFrame) -> DataFrame:
    """The stock table with every item named on a purchase line set to ``Sold``."""
    sold = lines.select("item_id").distinct().withColumn("_sold", F.lit(True))
    return (items.join(sold, "item_id", "left")
                 .withColumn("status", F.when(F.col("_sold"), F.lit("Sold"))
                                        .otherwise(F.col("status")))
                 .select(*items.columns))


MARK_SOLD_SQL = """
SELECT i.item_id,
       CASE WHEN i.item_id IN (SELECT item_id FROM purchase_lines WHERE item_id IS NOT NULL)
            THEN 'Sold' ELSE i.status END AS status
FROM stock_items i
"""


def try_ons(cart_requests: DataFrame) -> DataFrame:
    """Mirror try-on requests: action ``try`` with the scanned tag."""
    return cart_requests.filter((F.col("action") == "try") & F.col("item_id").isNotNull())


def add_try_ons(items: DataFrame, cart_requests: DataFrame) -> DataFrame:
    """The stock table with one more try per visit in which the item was tried on."""
    visits = (try_ons(cart_requests).groupBy("item_id")
              .agg(F.count_distinct("session_id").alias("_visits")))
    return (items.join(visits, "item_id", "left")
                 .withColumn("times_tried", (F.coalesce("times_tried", F.lit(0))
                                             + F.coalesce("_visits", F.lit(0))).cast("bigint"))
                 .select(*items.columns))


TRY_ON_COUNTS_SQL = """
SELECT i.item_id, CAST(coalesce(i.times_tried, 0) + coalesce(t.visits, 0) AS BIGINT) AS times_tried
FROM stock_items i LEFT JOIN
  (SELECT item_id, count(DISTINCT session_id) AS visits FROM cart_requests
   WHERE action = 'try' AND item_id IS NOT NULL GROUP BY item_id) t
ON i.item_id = t.item_id
"""


def add_requests(cart_requests: DataFrame) -> DataFrame:
    """Distinct ``add`` requests (client retries wrote some rows twice)."""
    return cart_requests.filter(F.col("action") == "add").dropDuplicates()


def allocate_stock(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Give the n-th request of a product and size the n-th free item of it.

    Requests are ordered by time, cart and line; items by the number in their id. Both
    sides are numbered without gathering a hot product into one task, then matched on
    ``(product_id, size, n)``; a request beyond the stock gets no item.
    """
    req = number_rows(requests.select("cart_id", "line_no", "product_id",
                                      clean_size("size").alias("size"), "ts"),
                      order=["ts", "cart_id", "line_no"], keys=["product_id", "size"])
    free = number_rows(available_items(items).withColumn("_num", id_number("item_id", "ITEM")),
                       order=["_num", "item_id"], keys=["product_id", "size"])
    free = free.select("product_id", "size", "n", "item_id")
    return (req.join(free, ["product_id", "size", "n"], "left")
               .select("cart_id", "line_no", "product_id", "size", "item_id",
                       F.col("item_id").isNotNull().alias("allocated")))


STOCK_ALLOCATION_SQL = """
WITH r AS (
  SELECT cart_id, line_no, product_id, upper(trim(size)) AS size,
         row_number() OVER (PARTITION BY product_id, upper(trim(size))
                            ORDER BY ts, cart_id, line_no) AS n
  FROM (SELECT DISTINCT * FROM cart_requests WHERE action = 'add') q),
i AS (
  SELECT item_id, product_id, upper(trim(size)) AS size,
         row_number() OVER (PARTITION BY product_id, upper(trim(size))
           ORDER BY TRY_CAST(regexp_extract(item_id, '^ITEM-([0-9]+)$', 1) AS BIGINT) NULLS FIRST,
                    item_id) AS n
  FROM stock_items WHERE lower(trim(status)) = 'available')
SELECT r.cart_id, r.line_no, r.product_id, r.size, i.item_id, i.item_id IS NOT NULL AS allocated
FROM r LEFT JOIN i ON r.product_id = i.product_id AND r.size = i.size AND r.n = i.n
"""


def restock(products: DataFrame, items: DataFrame, per_size: int = 5,
            sizes: list[str] = SIZES) -> DataFrame:
    """``per_size`` new available items for every catalogue product and size.

    Ids continue from the largest ``ITEM-<n>`` number, in product id, size and copy order.
    """
    start = items.select(F.coalesce(F.max(id_number("item_id", "ITEM")), F.lit(0))).scalar()
    ranked = number_rows(products.select("product_id").filter(F.col("product_id").isNotNull())
                         .distinct(), order=["product_id"], name="_p")
    size_list = F.array(*[F.struct(F.lit(i).alias("_s"), F.lit(s).alias("size"))
                          for i, s in enumerate(sizes)])
    block = len(sizes) * per_size
    new = (ranked.select("product_id", "_p", F.inline(size_list))
                 .withColumn("_j", F.explode(F.sequence(F.lit(1), F.lit(per_size))))
                 .withColumn("_num", start + (F.col("_p") - 1) * block
                             + F.col("_s") * per_size + F.col("_j")))
    item_id = format_id("ITEM", F.col("_num"), 4)
    return new.select(item_id.alias("item_id"), "product_id",
                      F.concat(item_id, F.lit("-TAG")).alias("rfid_tag"), "size",
                      F.lit(None).cast("string").alias("current_location"),
                      F.lit(0).cast("bigint").alias("times_tried"),
                      F.lit("Available").alias("status"))


RESTOCK_SQL = """
WITH m AS (SELECT coalesce(max(TRY_CAST(regexp_extract(item_id, '^ITEM-([0-9]+)$', 1) AS BIGINT)), 0) AS m
           FROM stock_items),
p AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS pn
      FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL) d),
s AS (SELECT * FROM (VALUES (0, 'S'), (1, 'M'), (2, 'L'), (3, 'XL')) t(si, size)),
j AS (SELECT range + 1 AS j FROM range(5)),
n AS (SELECT p.product_id, s.size, m.m + (p.pn - 1) * 20 + s.si * 5 + j.j AS num
      FROM p, s, j, m)
SELECT 'ITEM-' || lpad(CAST(num AS VARCHAR), CAST(greatest(4, length(CAST(num AS VARCHAR))) AS INTEGER), '0') AS item_id,
       product_id,
       'ITEM-' || lpad(CAST(num AS VARCHAR), CAST(greatest(4, length(CAST(num AS VARCHAR))) AS INTEGER), '0') || '-TAG' AS rfid_tag,
       size, CAST(NULL AS VARCHAR) AS current_location, CAST(0 AS BIGINT) AS times_tried,
       'Available' AS status
FROM n
"""


def weighted_item_sample(items: DataFrame, k: int = 3, seed: int = 0) -> DataFrame:
    """Up to ``k`` available items per product, drawn without replacement with probability
    proportional to ``times_tried + 1``.

    Each item gets the key ``-ln(u) / w`` with ``u`` uniform from a seeded hash of its id;
    the ``k`` smallest keys per product are a weighted draw without replacement
    (Efraimidis and Spirakis, 2006). The per-product limit is applied in every task before
    the shuffle, so a product with millions of items moves only ``k`` rows per task.
    """
    pool = items.filter(is_available("status"))
    weight = F.coalesce("times_tried", F.lit(0)) + 1
    # 53 random bits from the hash, mapped into (0, 1).
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("item_id")), 11)
    u = (bits.cast("double") + 0.5) / float(1 << 53)
    keyed = pool.select("product_id", "item_id", (-F.log(u) / weight).alias("_key"))
    top = top_k_per_group(keyed, ["product_id"], k, [F.asc("_key"), F.asc("item_id")], "_rank")
    return top.select("product_id", "item_id")


def stock_turnover(receipts: DataFrame, items: DataFrame, lines: DataFrame,
                   purchases: DataFrame) -> DataFrame:
    """Days from an item's restock to its sale, per product and size.

    Restocks and sales of an item stand in one sequence of calendar days, a restock before a
    sale of the same day. A restock is sold if a sale comes next, and unsold if another restock
    or nothing does. So one shuffle on the item replaces a join of its restocks and sales.
    """
    headers = purchases.select("purchase_id", F.to_date("timestamp").alias("day")).dropDuplicates(
        ["purchase_id"])
    restocks = receipts.select("item_id", F.to_date("received_at").alias("day")).distinct()
    sales = lines.select("purchase_id", "item_id").join(headers, "purchase_id")
    events = restocks.withColumn("sale", F.lit(False)).unionByName(
        sales.select("item_id", "day", F.lit(True).alias("sale")))
    following = Window.partitionBy("item_id").orderBy("day", "sale")
    days = F.when(F.lead("sale").over(following),
                  F.date_diff(F.lead("day").over(following), F.col("day")))
    shelf = items.select("item_id", "product_id", clean_size("size").alias("size"))
    return (events.withColumn("days", days).filter(~F.col("sale")).join(shelf, "item_id")
                  .groupBy("product_id", "size")
                  .agg(F.count(F.lit(1)).alias("restocked"), F.count("days").alias("sold"),
                       F.avg("days").alias("mean_days"),
                       F.percentile("days", F.lit(0.5)).alias("median_days")))


STOCK_TURNOVER_SQL = """
WITH restocks AS (
  SELECT item_id, day, lead(day) OVER (PARTITION BY item_id ORDER BY day) AS next_day
  FROM (SELECT DISTINCT item_id, CAST(received_at AS DATE) AS day FROM stock_receipts)),
sales AS (
  SELECT DISTINCT l.item_id, CAST(h."timestamp" AS DATE) AS day
  FROM purchase_lines l JOIN purchases h ON l.purchase_id = h.purchase_id),
sold AS (
  SELECT r.item_id, r.day, min(s.day) - r.day AS days
  FROM restocks r LEFT JOIN sales s
    ON s.item_id = r.item_id AND s.day >= r.day AND (r.next_day IS NULL OR s.day < r.next_day)
  GROUP BY r.item_id, r.day)
SELECT i.product_id, upper(trim(i.size)) AS size, count(*) AS restocked, count(days) AS sold,
       avg(days) AS mean_days, median(days) AS median_days
FROM sold JOIN stock_items i ON sold.item_id = i.item_id
GROUP BY i.product_id, upper(trim(i.size))
"""
