"""Products bought together: association rules and recommendations from them.

Frequent sets grow by one product at a time: each basket offers the products that may follow a
frequent set it holds, and the longer sets are counted. All of it is joins and grouped counts, so
no task has to hold the baskets of a product, and the size of a set has no limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefloor.functions.ranking import top_k, top_k_per_group
from storefloor.session import stored


def baskets(lines: DataFrame, items: DataFrame) -> DataFrame:
    """The distinct ``products`` of each purchase; lines of unknown items are ignored."""
    return (_with_products(lines.select("purchase_id", "item_id"), items)
            .groupBy("purchase_id").agg(F.collect_set("product_id").alias("products")))


def _with_products(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Lines of known items with their ``product_id``. The stock grows with the sales, so it is
    shuffled to them and never broadcast."""
    known = items.select("item_id", "product_id").filter("product_id is not null")
    return lines.join(known.hint("merge"), "item_id")


def frequent_sets(bought: DataFrame, least: int = 5) -> tuple[DataFrame, int]:
    """Sets of ``products`` (sorted) that ``baskets`` baskets hold, ``least`` at least; and the
    number of all baskets."""
    # Equal baskets are counted once, with their number.
    kinds = stored(bought.groupBy(F.array_sort("products").alias("products")).agg(F.count(F.lit(1)).alias("n"))
                         .withColumn("basket", F.monotonically_increasing_id()), "baskets")
    total = kinds.agg(F.sum("n")).first()[0] or 0

    def frequent(rows: DataFrame) -> DataFrame:
        return stored(rows.groupBy("products").agg(F.sum("n").alias("baskets"))
                          .filter(F.col("baskets") >= least), "frequent-sets")

    held = kinds.select("basket", "n", F.explode("products").alias("product_id"))
    levels = [frequent(held.select("n", F.array("product_id").alias("products")))]
    single = levels[0].select(F.col("products")[0].alias("product_id"))
    held = stored(held.join(single.hint("merge"), "product_id", "left_semi"), "frequent-products")
    found = held.select("basket", F.array("product_id").alias("products"))
    while True:
        longer = (found.join(held.hint("merge"), "basket")
                       .filter(F.col("product_id") > F.element_at("products", -1))
                       .select("basket", "n", F.concat("products", F.array("product_id")).alias("products")))
        level = frequent(longer)
        if level.isEmpty():
            return reduce(DataFrame.unionByName, levels), total
        levels.append(level)
        found = stored(longer.join(level.select("products").hint("merge"), "products", "left_semi")
                             .select("basket", "products"), "held-sets")


def association_rules(sets: DataFrame, total: int) -> DataFrame:
    """One rule for each frequent set of two or more and each choice of its ``consequent``.

    ``products`` is the sorted antecedent, ``baskets`` counts those with the whole set.
    ``support``, ``confidence`` and ``lift`` have their usual meaning.
    """
    held = sets.select(F.col("products").alias("_set"), F.col("baskets").alias("_n"))
    single = sets.filter(F.size("products") == 1).select(
        F.col("products")[0].alias("consequent"), F.col("baskets").alias("_single"))
    rules = (sets.filter(F.size("products") > 1).withColumn("consequent", F.explode("products"))
                 .withColumn("products", F.array_remove("products", F.col("consequent")))
                 .join(held, F.col("products") == F.col("_set")).join(single, "consequent"))
    confidence = F.col("baskets") / F.col("_n")
    return rules.select("products", "consequent", "baskets", (F.col("baskets") / total).alias("support"),
                        confidence.alias("confidence"),
                        (confidence / (F.col("_single") / total)).alias("lift"))


def basket_recommendations(lines: DataFrame, items: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` products for each customer from the rules whose whole antecedent, but not whose
    consequent, the customer has bought; the highest ``confidence`` first, ties by product."""
    owned = stored(_with_products(lines.select("customer_id", "item_id"), items)
                   .filter("customer_id is not null").select("customer_id", "product_id").distinct(), "owned")
    scored = (leading_rules(antecedents_held(owned, rules.select("products").distinct()), owned, rules, k)
              .groupBy("customer_id", F.col("consequent").alias("product_id"))
              .agg(F.max("confidence").alias("confidence"))
              .join(owned.hint("merge"), ["customer_id", "product_id"], "left_anti"))
    return top_k_per_group(scored, ["customer_id"], k, [F.desc("confidence"), F.asc("product_id")]).select(
        "customer_id", "rank", "product_id", "confidence")


def antecedents_held(owned: DataFrame, antecedents: DataFrame) -> DataFrame:
    """Each customer with every one of the ``antecedents`` whose ``products`` they all have.

    Longer ones are looked up by the product that the fewest customers have. Only customers with
    that product are compared with the others, which are counted by a join.
    """
    alone = antecedents.filter(F.size("products") == 1).withColumn("product_id", F.col("products")[0])
    longer = antecedents.filter(F.size("products") > 1)
    owners = owned.groupBy("product_id").agg(F.count(F.lit(1)).alias("owners"))
    rarest = (longer.select("products", F.explode("products").alias("product_id")).join(owners, "product_id")
                    .groupBy("products").agg(F.min_by("product_id", F.struct("owners", "product_id")).alias("product_id")))
    whole = (owned.join(rarest, "product_id")
                  .select("customer_id", "products", F.explode(F.array_remove("products", F.col("product_id")))
                          .alias("product_id"))
                  .join(owned.hint("merge"), ["customer_id", "product_id"])
                  .groupBy("customer_id", "products").agg(F.count(F.lit(1)).alias("_others"))
                  .filter(F.col("_others") == F.size("products") - 1))
    return owned.join(alone, "product_id").select("customer_id", "products").union(
        whole.select("customer_id", "products"))


def leading_rules(held: DataFrame, owned: DataFrame, rules: DataFrame, k: int) -> DataFrame:
    """The rules that can give a customer one of their ``k`` best products.

    A customer with m products has at most m of an antecedent's consequents, so its first m + k
    rules hold the best k of the others. Places are joined by their power of two: a customer with
    few products never meets the thousands of rules that a popular product has.
    """
    place = F.row_number().over(Window.partitionBy("products").orderBy(F.desc("confidence"), "consequent"))
    placed = rules.withColumn("_place", place).select(
        "products", "consequent", "confidence", "_place", F.floor(F.log2("_place")).cast("int").alias("_power"))
    reach = owned.groupBy("customer_id").agg((F.count(F.lit(1)) + k).alias("_reach"))
    powers = F.sequence(F.lit(0), F.floor(F.log2("_reach")).cast("int"))
    return (held.join(reach, "customer_id").withColumn("_power", F.explode(powers))
                .join(placed, ["products", "_power"]).filter(F.col("_place") <= F.col("_reach"))
                .select("customer_id", "consequent", "confidence"))


def backtest(lines: DataFrame, items: DataFrame, purchases: DataFrame, start: str, least: int = 5,
             k: int = 5) -> DataFrame:
    """Hits of rule-based recommendations and of best sellers among what customers bought later.

    Distinct lines dated before ``start`` by their order make the recommendations, the others test
    them. Judged, for both methods, are customers with a recommendation from rules and a later
    line. One row for each ``method`` and ``rank``: customers with a product ``recommended`` at
    that rank, ``hits`` who bought it later, and ``hit_rate``.
    """
    orders = purchases.select("purchase_id", "timestamp").dropDuplicates(["purchase_id"])
    sold = lines.distinct().join(orders, "purchase_id")
    dated = stored(sold.join(items.select("item_id", F.col("product_id").alias("_product")).hint("merge"), "item_id"),
                   "dated-lines")
    old, new = dated.filter(F.col("timestamp") < start), dated.filter(F.col("timestamp") >= start)
    sets, total = frequent_sets(baskets(old, items), least)
    rules = stored(association_rules(sets, total), "rules")
    rules = stored(basket_recommendations(old, items, rules, k), "recommendations")
    later = new.select("customer_id", F.col("_product").alias("product_id")).distinct()
    judged = stored(rules.select("customer_id").distinct().join(later, "customer_id", "left_semi"), "judged")

    # A customer with m products finds k others among the first m + k best sellers.
    had = old.select("customer_id", F.col("_product").alias("product_id")).distinct().join(
        judged, "customer_id", "left_semi")
    counts = had.groupBy("customer_id").count()
    units = old.groupBy(F.col("_product").alias("product_id")).agg(F.count(F.lit(1)).alias("units"))
    top = top_k(units, (counts.agg(F.max("count")).first()[0] or 0) + k, [F.desc("units"), F.asc("product_id")],
                "place").select("place", "product_id")
    offered = (counts.withColumn("place", F.explode(F.sequence(F.lit(1), F.col("count").cast("int") + k)))
                     .join(top, "place").join(had, ["customer_id", "product_id"], "left_anti"))
    sellers = top_k_per_group(offered, ["customer_id"], k, [F.asc("place")])
    made = (rules.join(judged, "customer_id", "left_semi").select(
                F.lit("rules").alias("method"), "customer_id", "rank", "product_id")
            .union(sellers.select(F.lit("best sellers"), "customer_id", "rank", "product_id")))
    bought = later.withColumn("hit", F.lit(1))
    counted = (made.join(bought, ["customer_id", "product_id"], "left").groupBy("method", "rank").agg(
        F.count(F.lit(1)).alias("recommended"), F.count("hit").alias("hits")))
    ranks = lines.sparkSession.range(1, k + 1).select(
        F.explode(F.array(F.lit("rules"), F.lit("best sellers"))).alias("method"), F.col("id").cast("int").alias("rank"))
    none = F.lit(0).cast("long")
    return ranks.join(counted, ["method", "rank"], "left").select(
        "method", "rank", F.coalesce("recommended", none).alias("recommended"),
        F.coalesce("hits", none).alias("hits"), F.try_divide("hits", "recommended").alias("hit_rate"))
