"""Catalogue views, published offers and the cart-side rules that use them.

Offers are personalised recommendations and promotions published by the nightly refresh.
The mirror shows a customer's offers with catalogue details; at checkout each cart line is
attributed to the offer that led to it and promoted lines are charged the promotion price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefloor.functions.labels import product_description, product_name
from storefloor.operators.inventory import add_requests


def catalogue_by_gender(products: DataFrame, gender: str | None = None) -> DataFrame:
    """The catalogue for one gender (exact match), or all of it for ``None``."""
    out = products if gender is None else products.filter(F.col("gender") == F.lit(gender))
    return out.select("product_id", "name", "category", "fabric", "season", "current_price")


CATALOGUE_BY_GENDER_SQL = """
SELECT product_id, name, category, fabric, season, current_price FROM products
"""


def customer_offers(offers: DataFrame, products: DataFrame,
                    customers: list[str] | DataFrame = ("CUST-00001",)) -> DataFrame:
    """Published offers of the chosen customers with the product name.

    ``customers`` may be a list of ids or a one-column DataFrame of them; a DataFrame is
    matched with a semi-join, so any number of customers is served in one pass.
    """
    if isinstance(customers, DataFrame):
        mine = offers.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    else:
        mine = offers.filter(F.col("customer_id").isin(list(customers)))
    return (mine.join(products.select("product_id", "name"), "product_id", "left")
                .select("offer_kind", "offer_id", "customer_id", "product_id", "name", "weight",
                        "discount_percentage"))


CUSTOMER_OFFERS_SQL = """
SELECT o.offer_kind, o.offer_id, o.customer_id, o.product_id, p.name, o.weight,
       o.discount_percentage
FROM offers o LEFT JOIN products p ON o.product_id = p.product_id
WHERE o.customer_id IN ('CUST-00001')
"""


def promoted_catalogue(offers: DataFrame, products: DataFrame,
                       price_times_discount: bool = False) -> DataFrame:
    """Promotions of catalogue products with the discounted price ``price * (1 - d)``.

    ``price_times_discount`` reproduces the older screen formula ``price * d`` (which makes
    a 0 discount free) for comparison with historical reports.
    """
    promos = offers.filter(F.col("offer_kind") == "promotion")
    d = F.col("discount_percentage")
    price = F.col("current_price") * (d if price_times_discount else (1 - d))
    return (promos.join(products.select("product_id", "name", "current_price"), "product_id")
                  .select("offer_id", "customer_id", "product_id", "name", "current_price",
                          "discount_percentage", price.alias("discount_price")))


PROMOTED_CATALOGUE_SQL = """
SELECT o.offer_id, o.customer_id, o.product_id, p.name, p.current_price, o.discount_percentage,
       p.current_price * (1 - o.discount_percentage) AS discount_price
FROM offers o JOIN products p ON o.product_id = p.product_id
WHERE o.offer_kind = 'promotion'
"""


def recommended_catalogue(offers: DataFrame, products: DataFrame) -> DataFrame:
    recs = offers.filter(F.col("offer_kind") == "recommendation")
    return (recs.join(products.select("product_id", "name", "category", "current_price"),
                      "product_id")
                .select("offer_id", "customer_id", "product_id", "name", "category",
                        "current_price", "weight"))


RECOMMENDED_CATALOGUE_SQL = """
SELECT o.offer_id, o.customer_id, o.product_id, p.name, p.category, p.current_price, o.weight
FROM offers o JOIN products p ON o.product_id = p.product_id
WHERE o.offer_kind = 'recommendation'
"""


def first_offers(offers: DataFrame) -> DataFrame:
    """Per (customer, product): the smallest recommendation id and the smallest promotion id
    with that promotion's discount, in one aggregation."""
    is_rec = F.col("offer_kind") == "recommendation"
    is_promo = F.col("offer_kind") == "promotion"
    return (offers.groupBy("customer_id", "product_id")
                  .agg(F.min(F.when(is_rec, F.col("offer_id"))).alias("_rec"),
                       F.min(F.when(is_promo, F.struct("offer_id", "discount_percentage")))
                       .alias("_promo")))


def attribute_offers(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Cart lines with the recommendation / promotion that led to them (null if none)."""
    firsts = first_offers(offers)
    return (requests.join(firsts, ["customer_id", "product_id"], "left")
                    .withColumn("recommendation_id",
                                F.when(F.col("is_recom"), F.col("_rec")))
                    .withColumn("promotion_id",
                                F.when(F.col("is_prom"), F.col("_promo.offer_id")))
                    .withColumn("promotion_discount",
                                F.when(F.col("is_prom"), F.col("_promo.discount_percentage")))
                    .drop("_rec", "_promo"))


def offer_attribution(cart_requests: DataFrame, offers: DataFrame) -> DataFrame:
    return (attribute_offers(add_requests(cart_requests), offers)
            .select("cart_id", "line_no", "recommendation_id", "promotion_id"))


_FIRST_OFFERS_SQL = """
SELECT customer_id, product_id,
       min(offer_id) FILTER (WHERE offer_kind = 'recommendation') AS rec,
       min(offer_id) FILTER (WHERE offer_kind = 'promotion') AS promo,
       arg_min(discount_percentage, offer_id) FILTER (WHERE offer_kind = 'promotion') AS promo_d
FROM offers GROUP BY customer_id, product_id
"""

ATTRIBUTED_REQUESTS_SQL = f"""
SELECT r.*, CASE WHEN r.is_recom THEN o.rec END AS recommendation_id,
       CASE WHEN r.is_prom THEN o.promo END AS promotion_id,
       CASE WHEN r.is_prom THEN o.promo_d END AS promotion_discount
FROM (SELECT DISTINCT * FROM cart_requests WHERE action = 'add') r
LEFT JOIN ({_FIRST_OFFERS_SQL}) o ON r.customer_id = o.customer_id AND r.product_id = o.product_id
"""

OFFER_ATTRIBUTION_SQL = f"""
SELECT cart_id, line_no, recommendation_id, promotion_id FROM ({ATTRIBUTED_REQUESTS_SQL}) a
"""


def line_prices(attributed: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue price of each attributed line, at the promotion price when promoted."""
    price = F.col("current_price")
    charged = F.when(F.col("promotion_id").isNotNull(),
                     price * (1 - F.col("promotion_discount"))).otherwise(price)
    return (attributed.join(products.select("product_id", "current_price"), "product_id", "left")
                      .withColumn("line_price", F.coalesce(charged, F.lit(0.0))))


def basket_totals(cart_requests: DataFrame, products: DataFrame, offers: DataFrame) -> DataFrame:
    """Lines and total per cart; products missing from the catalogue cost 0."""
    priced = line_prices(attribute_offers(add_requests(cart_requests), offers), products)
    return (priced.groupBy("cart_id")
                  .agg(F.min("customer_id").alias("customer_id"),
                       F.count(F.lit(1)).alias("lines"),
                       F.sum("line_price").alias("total")))


BASKET_TOTALS_SQL = f"""
SELECT a.cart_id, min(a.customer_id) AS customer_id, count(*) AS lines,
       sum(coalesce(CASE WHEN a.promotion_id IS NOT NULL
                         THEN p.current_price * (1 - a.promotion_discount)
                         ELSE p.current_price END, 0.0)) AS total
FROM ({ATTRIBUTED_REQUESTS_SQL}) a LEFT JOIN products p ON a.product_id = p.product_id
GROUP BY a.cart_id
"""


def offer_conversion(offers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per offer kind: published offers, how many ended on a purchase line (the line names
    the offer's id in the matching column) and the share."""
    used = (lines.select(F.inline(F.array(
                F.struct(F.lit("recommendation").alias("offer_kind"),
                         F.col("recommendation_id").alias("offer_id")),
                F.struct(F.lit("promotion").alias("offer_kind"),
                         F.col("promotion_id").alias("offer_id")))))
                 .filter(F.col("offer_id").isNotNull()).distinct()
                 .withColumn("_used", F.lit(True)))
    published = offers.select("offer_kind", "offer_id").distinct()
    return (published.join(used, ["offer_kind", "offer_id"], "left")
                     .groupBy("offer_kind")
                     .agg(F.count(F.lit(1)).alias("offers"),
                          F.count_if(F.col("_used").isNotNull()).alias("converted"))
                     .withColumn("rate", F.col("converted") / F.col("offers")))


OFFER_CONVERSION_SQL = """
WITH p AS (SELECT DISTINCT offer_kind, offer_id FROM offers),
u AS (SELECT DISTINCT 'recommendation' AS offer_kind, recommendation_id AS offer_id FROM purchase_lines
      WHERE recommendation_id IS NOT NULL
      UNION
      SELECT DISTINCT 'promotion', promotion_id FROM purchase_lines WHERE promotion_id IS NOT NULL)
SELECT p.offer_kind, count(*) AS offers, count(u.offer_id) AS converted,
       count(u.offer_id) / count(*) AS rate
FROM p LEFT JOIN u ON p.offer_kind = u.offer_kind AND p.offer_id = u.offer_id
GROUP BY p.offer_kind
"""


def catalogue_labels(products: DataFrame) -> DataFrame:
    """Display name and description of every product, and whether the stored name differs."""
    name = product_name("gender", "category", "fabric")
    return products.select(
        "product_id", name.alias("name"),
        product_description("category", "fabric", "season").alias("description"),
        (~name.eqNullSafe(F.col("name"))).alias("changed"))


CATALOGUE_LABELS_SQL = """
SELECT product_id, label AS name,
       coalesce(category, 'Garment') || coalesce(' in ' || lower(fabric), '')
       || coalesce(', to wear in ' || lower(season), '') || '.' AS description,
       label IS DISTINCT FROM name AS changed
FROM (SELECT *, concat_ws(' ', CASE gender WHEN 'F' THEN 'Women''s' WHEN 'M' THEN 'Men''s' END,
                          category, fabric) AS label FROM products)
"""
