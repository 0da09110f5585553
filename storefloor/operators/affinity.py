"""Purchase affinity: how strongly a customer's taste pulls towards each product.

weight = max(0.01, (1 + 1.5 category match + 1.3 fabric match + 1.2 season match)
                   x exp(-price_sensitivity x current_price / max base price)
                   x (1 + markdown x promo_propensity) x popularity)

A weight depends on the customer only through their *taste signature* (category, fabric,
season, price sensitivity, promotion propensity), and a store has few of those, so products
are scored once per signature and customers look their signature up. The catalogue is dealt to
blocks that the signatures meet one by one, so neither side has to fit into memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Preference weights of a category, fabric and season match.
CATEGORY_WEIGHT, FABRIC_WEIGHT, SEASON_WEIGHT = 1.5, 1.3, 1.2
MIN_WEIGHT = 0.01
BLOCKS = 256  # products are dealt to so many blocks
TASTE = ["category", "fabric", "season", "price_sensitivity", "promo_propensity"]


def taste_signatures(tastes: DataFrame) -> DataFrame:
    """Distinct taste signatures with an id and the number of customers holding each."""
    sig = tastes.groupBy(*TASTE).agg(F.count(F.lit(1)).alias("customers"))
    return sig.withColumn("signature_id", F.xxhash64(*TASTE))


def signature_affinity(tastes: DataFrame, products: DataFrame) -> DataFrame:
    """Weight of every product for every taste signature."""
    signatures = taste_signatures(tastes).select(
        *[F.col(c).alias(f"t_{c}") for c in ["signature_id", *TASTE]],
        F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("_block"))
    top_base = products.select(F.max("base_price")).scalar()
    markdown = F.coalesce(F.lit(1.0) - F.try_divide(F.col("current_price"), F.col("base_price")),
                          F.lit(0.0))

    def match(col: str) -> F.Column:
        return F.when(F.col(col) == F.col(f"t_{col}"), F.lit(1.0)).otherwise(F.lit(0.0))

    pref = (1 + CATEGORY_WEIGHT * match("category") + FABRIC_WEIGHT * match("fabric")
            + SEASON_WEIGHT * match("season"))
    price = F.exp(-F.col("t_price_sensitivity") * F.col("current_price") / top_base)
    promo = 1 + markdown * F.col("t_promo_propensity")
    weight = F.greatest(pref * price * promo * F.col("popularity"), F.lit(MIN_WEIGHT))
    return (products.select("product_id", "category", "fabric", "season", "current_price",
                            "base_price", "popularity",
                            F.pmod(F.xxhash64("product_id"), F.lit(BLOCKS)).cast("int").alias("_block"))
                    # Spark sizes a table of copies by its originals and would broadcast it.
                    .join(signatures.hint("merge"), "_block")
                    .select(F.col("t_signature_id").alias("signature_id"), "product_id",
                            weight.alias("weight")))


def customer_signatures(tastes: DataFrame) -> DataFrame:
    """Each customer's taste signature id, to look up their product weights."""
    return tastes.select("customer_id", F.xxhash64(*TASTE).alias("signature_id"))
