"""Personalised offers: three promotions and five recommendations per profiled customer.

A customer's candidates are the catalogue products ever stocked in their preferred size. A
candidate scores 1, plus 1.3 for the preferred category, 1.3 for the preferred fabric and
1.6 if it is among their segment's eight best sellers. Scores are min-max normalised over
all of the customer's candidates; ranks 1-3 become promotions and 4-8 recommendations.

Customers x products is far too large to score directly, but a score depends only on the
customer's *signature* (segment, size, category and fabric preference). So offers are
ranked once per signature and joined back to customers:

* Ranking needs only a few products per (size, category, fabric) cell: the segment's
  boosted products, plus the smallest ids of each cell that are not boosted (a cell keeps
  ``top_n * 2`` ids, enough to fill the ranks after removing up to ``top_n`` boosted ones).
* The min and max of the normalisation depend only on which score classes exist among
  all candidates; cell counts minus boosted members tell that exactly.

Scores are kept in integer tenths so ties are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefloor.functions.cleaning import clean_size
from storefloor.functions.ranking import number_rows, top_k_per_group

# Score weights in tenths: base, preferred category, preferred fabric, segment best seller.
BASE, CATEGORY_BOOST, FABRIC_BOOST, TOP_BOOST = 10, 13, 13, 16
PROMOTIONS, RECOMMENDATIONS = 3, 5
SIGNATURE = ["cluster", "size_preference", "category_preference", "fabric_preference"]


def _score(cat_match, fab_match, boosted):
    return (F.lit(BASE) + F.when(cat_match, CATEGORY_BOOST).otherwise(0)
            + F.when(fab_match, FABRIC_BOOST).otherwise(0)
            + F.when(boosted, TOP_BOOST).otherwise(0))


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def signature_offers(profiles: DataFrame, segments: DataFrame, top_products: DataFrame,
                     items: DataFrame, products: DataFrame, top_n: int = 8) -> DataFrame:
    """Ranked offers per customer signature: signature columns, product_id, rank, weight."""
    ranks = PROMOTIONS + RECOMMENDATIONS
    eligible = (items.select("product_id", clean_size("size").alias("size")).distinct()
                     .join(products.select("product_id", "category", "fabric"), "product_id"))
    signatures = profiles.select(*SIGNATURE).distinct()
    top = top_products.select("cluster", F.posexplode("top_products").alias("_pos", "product_id"))

    # Boosted candidates: the segment's best sellers stocked in the preferred size.
    boosted = (signatures.join(top, "cluster")
                         .join(eligible.withColumnRenamed("size", "size_preference"),
                               ["product_id", "size_preference"])
                         .select(*SIGNATURE, "product_id", "category", "fabric",
                                 F.lit(True).alias("boosted")))
    # Unboosted candidates: the smallest ids of every cell, minus the segment's boosted ones,
    # which are ``top_n`` at most.
    firsts = top_k_per_group(eligible, ["size", "category", "fabric"], ranks + top_n,
                             [F.asc("product_id")], "_cell_rank")
    plain = (signatures.join(firsts.withColumnRenamed("size", "size_preference"),
                             "size_preference")
                       .join(top.select("cluster", "product_id"), ["cluster", "product_id"],
                             "left_anti")
                       .select(*SIGNATURE, "product_id", "category", "fabric",
                               F.lit(False).alias("boosted")))
    cat_match = F.col("category") == F.col("category_preference")
    fab_match = F.col("fabric") == F.col("fabric_preference")
    candidates = (boosted.unionByName(plain)
                  .withColumn("score", _score(cat_match, fab_match, F.col("boosted"))))

    # Score range over *all* candidates: boosted scores, plus every cell that still has a
    # product outside the segment's best sellers.
    cells = eligible.groupBy("size", "category", "fabric").agg(F.count(F.lit(1)).alias("_n"))
    boosted_in_cell = (boosted.groupBy(*SIGNATURE, "category", "fabric")
                              .agg(F.count(F.lit(1)).alias("_b")))
    open_cells = (_null_safe(signatures.join(cells.withColumnRenamed("size", "size_preference"),
                                             "size_preference"),
                             boosted_in_cell, [*SIGNATURE, "category", "fabric"], "left")
                  .filter(F.col("_n") > F.coalesce("_b", F.lit(0)))
                  .select(*SIGNATURE, _score(cat_match, fab_match, F.lit(False)).alias("score")))
    scores = boosted.select(*SIGNATURE, _score(cat_match, fab_match, F.lit(True)).alias("score"))
    bounds = (open_cells.unionByName(scores).groupBy(*SIGNATURE)
              .agg(F.min("score").alias("_lo"), F.max("score").alias("_hi")))

    ranked = top_k_per_group(candidates, SIGNATURE, ranks,
                             [F.desc("score"), F.asc("product_id")], "rank")
    span = (F.col("_hi") - F.col("_lo")).cast("double")
    weight = F.when(span > 0, (F.col("score") - F.col("_lo")) / span).otherwise(F.lit(0.0))
    return (_null_safe(ranked, bounds, SIGNATURE)
            .select(*SIGNATURE, "product_id", "rank", weight.alias("weight")))


def ranked_offers(profiles: DataFrame, segments: DataFrame, top_products: DataFrame,
                  items: DataFrame, products: DataFrame) -> DataFrame:
    """The eight offers of every profiled customer: ``customer_id, product_id, rank, weight`` and
    the ``discount`` that an offer of full weight would get."""
    per_signature = signature_offers(profiles, segments, top_products, items, products)
    seg_discount = segments.select("cluster", F.col("average_discount").alias("_seg_disc"))
    return (_null_safe(profiles.select("customer_id", "average_discount", *SIGNATURE),
                       per_signature, SIGNATURE)
            .join(seg_discount, "cluster", "left")
            .select("customer_id", "product_id", "rank", "weight",
                    ((F.col("average_discount") + F.col("_seg_disc")) / 2).alias("discount")))


def numbered_offers(ranked: DataFrame, stage=None) -> DataFrame:
    """Promotions and recommendations from :func:`ranked_offers`, numbered per kind by customer
    and rank.

    ``stage`` (a function from DataFrame to DataFrame, e.g. write-and-read-back in the
    shared folder) materialises the offers before they are numbered, since the
    numbering reads its input twice.
    """
    promo = F.col("rank") <= PROMOTIONS
    offers = ranked.select(
        F.when(promo, F.lit("promotion")).otherwise(F.lit("recommendation")).alias("offer_kind"),
        "customer_id", "product_id", "rank",
        F.when(~promo, F.col("weight")).alias("weight"),
        F.when(promo, F.col("discount") * F.col("weight")).alias("discount_percentage"))
    if stage is not None:
        offers = stage(offers)
    numbered = number_rows(offers, order=["customer_id", "rank"], keys=["offer_kind"],
                           name="offer_id")
    return numbered.select("offer_kind", "offer_id", "customer_id", "product_id", "rank",
                           "weight", "discount_percentage")


def personalised_offers(profiles: DataFrame, segments: DataFrame, top_products: DataFrame,
                        items: DataFrame, products: DataFrame, stage=None) -> DataFrame:
    """Offers for every profiled customer, numbered per kind by customer and rank."""
    return numbered_offers(ranked_offers(profiles, segments, top_products, items, products), stage)


# What a customer's mood makes of their discounts, and the share of the price that a raised
# discount may reach.
MOOD_DISCOUNTS = {"frustration": 1.5, "happiness": 0.75}
MOST_RAISED = 0.5


def offers_in_context(ranked: DataFrame, products: DataFrame, stays: DataFrame, events: DataFrame,
                      recent_days: int = 30) -> DataFrame:
    """:func:`ranked_offers` changed by where customers were in the shop and how they felt.

    ``stays`` holds the time of each visit by display area (``customer_id, session_id, area, micros,
    last``). A product shown where a customer spent the share ``s`` of their last visit has
    ``s`` of what its weight lacks to 1 added, and offers are ranked anew. The customer's latest
    emotion event, unless it is over ``recent_days`` older than that visit, scales their discounts.
    Customers without visits or events keep their offers as they are.
    """
    visit = stays.groupBy("customer_id").agg(F.max(F.struct("last", "session_id")).alias("_visit"))
    visit = visit.select("customer_id", F.col("_visit.session_id").alias("session_id"),
                         F.col("_visit.last").alias("_last"))
    whole = F.sum("micros").over(Window.partitionBy("customer_id"))
    shares = (stays.join(visit, ["customer_id", "session_id"])
                   .select("customer_id", F.col("area").alias("location"),
                           F.try_divide("micros", whole).alias("_share")))
    moods = (events.groupBy("customer_id")
                   .agg(F.max(F.struct("timestamp", "emotion_id", "group_label")).alias("_event"))
                   .join(visit, "customer_id", "left")
                   .filter(F.col("_last").isNull() | (
                       F.col("_event.timestamp") >= F.col("_last") - F.make_dt_interval(F.lit(recent_days))))
                   .select("customer_id", F.lower(F.trim("_event.group_label")).alias("_mood")))
    factors = F.create_map(*[F.lit(x) for pair in MOOD_DISCOUNTS.items() for x in pair])
    scaled = F.col("discount") * F.coalesce(F.try_element_at(factors, F.col("_mood")), F.lit(1.0))
    share = F.coalesce("_share", F.lit(0.0))
    order = Window.partitionBy("customer_id").orderBy(F.desc("weight"), "rank")
    return (ranked.join(products.select("product_id", "location"), "product_id", "left")
                  .join(shares, ["customer_id", "location"], "left")
                  .join(moods, "customer_id", "left")
                  .withColumn("weight", F.col("weight") + (1 - F.col("weight")) * share)
                  .withColumn("discount", F.least(scaled, F.greatest("discount", F.lit(MOST_RAISED))))
                  .withColumn("rank", F.row_number().over(order))
                  .select("customer_id", "product_id", "rank", "weight", "discount"))


PERSONALISED_OFFERS_SQL = """
WITH e AS (SELECT DISTINCT s.product_id, upper(trim(s.size)) AS size, p.category, p.fabric
           FROM stock_items s JOIN products p ON s.product_id = p.product_id),
t AS (SELECT cluster, unnest(top_products) AS product_id FROM segment_top_products),
c AS (SELECT pr.customer_id, pr.cluster, pr.average_discount, e.product_id,
             10 + CASE WHEN e.category = pr.category_preference THEN 13 ELSE 0 END
                + CASE WHEN e.fabric = pr.fabric_preference THEN 13 ELSE 0 END
                + CASE WHEN t.product_id IS NOT NULL THEN 16 ELSE 0 END AS score
      FROM customer_profiles pr JOIN e ON e.size = pr.size_preference
      LEFT JOIN t ON t.cluster = pr.cluster AND t.product_id = e.product_id),
w AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rank,
             CASE WHEN max(score) OVER (PARTITION BY customer_id) > min(score) OVER (PARTITION BY customer_id)
                  THEN (score - min(score) OVER (PARTITION BY customer_id))
                       / CAST(max(score) OVER (PARTITION BY customer_id) - min(score) OVER (PARTITION BY customer_id) AS DOUBLE)
                  ELSE 0.0 END AS weight
      FROM c),
o AS (SELECT CASE WHEN rank <= 3 THEN 'promotion' ELSE 'recommendation' END AS offer_kind,
             w.customer_id, w.product_id, CAST(rank AS INTEGER) AS rank,
             CASE WHEN rank > 3 THEN weight END AS weight,
             CASE WHEN rank <= 3 THEN (w.average_discount + sp.average_discount) / 2 * weight END
               AS discount_percentage
      FROM w LEFT JOIN segment_profiles sp ON sp.cluster = w.cluster WHERE rank <= 8)
SELECT offer_kind, row_number() OVER (PARTITION BY offer_kind ORDER BY customer_id, rank) AS offer_id,
       customer_id, product_id, rank, weight, discount_percentage
FROM o
"""
