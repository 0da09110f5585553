"""Customer segmentation: standardised purchase features, k-means, profiles and updates.

The fitted state is small (k centroids of 17 features, a scaler and the vocabulary of the
count features) and is stored as three Parquet tables, so it can be inspected, reused and
updated without refitting:

* ``scaler``     - feature, mean, std (population deviation; 1 for a constant feature)
* ``vocabulary`` - feature, attribute, value (the count features and what they count)
* ``centroids``  - cluster, feature, centroid, members (standardised units)

Fitting uses MLlib's k-means (k-means|| initialisation) from several seeds, keeps the lowest
cost, then runs Lloyd steps until every customer sits in the cluster of the nearest
member-mean centroid. Clusters are renumbered by centroid spend so labels are stable.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefloor.operators.customers import (NUMERIC_FEATURES, count_columns,
                                            customer_features, customer_summary)
from storefloor.sources.warehouse import path_exists

K = 4
SEED = 42
# Customers per task of a fit. Its hundreds of passes send a report from every task to the driver,
# so small slices cost more than they save.
CUSTOMERS_PER_TASK = 100_000


class Segmentation:
    """Fitted segmentation state, held as small driver-side lists (k x features)."""

    def __init__(self, features: list[str], means: list[float], stds: list[float],
                 vocabulary: list[tuple[str, str, str]], centroids: list[list[float]],
                 members: list[int]):
        self.features = features
        self.means = means
        self.stds = stds
        self.vocabulary = vocabulary
        self.centroids = centroids
        self.members = members

    # --- column expressions -----------------------------------------------------------------
    def standardised(self, df: DataFrame) -> DataFrame:
        cols = [((F.col(f).cast("double") - m) / s).alias(f)
                for f, m, s in zip(self.features, self.means, self.stds)]
        return df.select("customer_id", F.array(*cols).alias("z"))

    def assign(self, z: DataFrame, centroids: list[list[float]] | None = None) -> DataFrame:
        """Add ``cluster``: the nearest centroid by Euclidean distance, lowest on ties."""
        return z.withColumn("cluster", nearest(F.col("z"), centroids or self.centroids))

    # --- persistence ------------------------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        p = path.rstrip("/")
        spark.createDataFrame(list(zip(self.features, self.means, self.stds)),
                              "feature string, mean double, std double") \
             .write.mode("errorifexists").parquet(f"{p}/scaler")
        spark.createDataFrame(self.vocabulary, "feature string, attribute string, value string") \
             .write.mode("errorifexists").parquet(f"{p}/vocabulary")
        rows = [(c, f, float(v), int(self.members[c]))
                for c, centre in enumerate(self.centroids) for f, v in zip(self.features, centre)]
        spark.createDataFrame(rows, "cluster bigint, feature string, centroid double, members bigint") \
             .write.mode("errorifexists").parquet(f"{p}/centroids")

    @staticmethod
    def load(spark: SparkSession, path: str) -> Segmentation | None:
        p = path.rstrip("/")
        if not path_exists(spark, f"{p}/centroids"):  # written last
            return None
        scaler, vocab, cents = (spark.read.parquet(f"{p}/{t}").collect()
                                for t in ("scaler", "vocabulary", "centroids"))
        features = [r.feature for r in scaler]
        order = {f: i for i, f in enumerate(features)}
        k = max(r.cluster for r in cents) + 1
        centroids = [[0.0] * len(features) for _ in range(k)]
        members = [0] * k
        for r in cents:
            centroids[r.cluster][order[r.feature]] = r.centroid
            members[r.cluster] = r.members
        return Segmentation(features, [r.mean for r in scaler], [r.std for r in scaler],
                            [(r.feature, r.attribute, r.value) for r in vocab], centroids, members)

    def centroid_table(self, spark: SparkSession) -> DataFrame:
        rows = [(c, f, float(v), int(self.members[c]))
                for c, centre in enumerate(self.centroids) for f, v in zip(self.features, centre)]
        return spark.createDataFrame(
            rows, "cluster bigint, feature string, centroid double, members bigint")


def nearest(z, centroids: list[list[float]]):
    """Index of the nearest of ``centroids`` (lowest index on ties) for an array column.

    Written as plain indexed arithmetic so whole-stage code generation compiles it (array
    lambdas would be interpreted element by element).
    """
    dists = []
    for i, c in enumerate(centroids):
        sq = None
        for j, v in enumerate(c):
            d = z[j] - F.lit(float(v))
            sq = d * d if sq is None else sq + d * d
        dists.append(F.struct(sq.alias("d"), F.lit(i).cast("bigint").alias("i")))
    return F.least(*dists)["i"] if len(dists) > 1 else dists[0]["i"]


def scaler_stats(features: DataFrame, names: list[str]) -> tuple[list[float], list[float]]:
    """Means and population deviations (1 where a feature is constant), in one pass."""
    aggs = []
    for f in names:
        aggs += [F.avg(F.col(f).cast("double")), F.stddev_pop(F.col(f).cast("double"))]
    row = features.agg(*aggs).first()
    means = [float(row[2 * i] or 0.0) for i in range(len(names))]
    stds = [float(row[2 * i + 1] or 0.0) for i in range(len(names))]
    return means, [s if s > 0 else 1.0 for s in stds]


def _member_means(assigned: DataFrame, k: int, width: int) -> tuple[list[list[float]], list[int]]:
    sums = (assigned.groupBy("cluster")
                    .agg(F.count(F.lit(1)).alias("n"),
                         *[F.sum(F.col("z")[i]).alias(f"s{i}") for i in range(width)])
                    .collect())
    centres: list[list[float] | None] = [None] * k
    counts = [0] * k
    for r in sums:
        counts[r.cluster] = r.n
        centres[r.cluster] = [r[f"s{i}"] / r.n for i in range(width)]
    return centres, counts


def fit_segments(spark: SparkSession, features: DataFrame, k: int = K, seed: int = SEED,
                 runs: int = 5, max_lloyd: int = 50) -> Segmentation:
    """Fit k-means on standardised features."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    names = NUMERIC_FEATURES + [c for c, _, _ in count_columns()]
    means, stds = scaler_stats(features, names)
    seg = Segmentation(names, means, stds, count_columns(), [], [])
    whole = seg.standardised(features).persist()
    z = whole.coalesce(max(1, math.ceil(whole.count() / CUSTOMERS_PER_TASK)))
    vectors = z.select(array_to_vector("z").alias("features"))
    best = None
    for r in range(runs):
        model = KMeans(k=k, seed=seed + r, maxIter=100, tol=1e-9,
                       featuresCol="features").fit(vectors)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, [list(map(float, c)) for c in model.clusterCenters()])
    centres = best[1]
    width = len(names)
    # Lloyd steps until no customer changes cluster; centroids are then the means of their members.
    for _ in range(max_lloyd):
        new, counts = _member_means(seg.assign(z, centres), len(centres), width)
        new = [n if n is not None else c for n, c in zip(new, centres)]
        moved = z.filter(nearest(F.col("z"), centres) != nearest(F.col("z"), new)).limit(1).count()
        centres = new
        if not moved:
            break
    # Stable labels: clusters ordered by their (standardised) spend.
    spend = names.index("total_spent")
    order = sorted(range(len(centres)), key=lambda i: (centres[i][spend], centres[i]))
    seg.centroids = [centres[i] for i in order]
    seg.members = [counts[i] for i in order]
    whole.unpersist()
    return seg


def fit_or_load(spark: SparkSession, fact: DataFrame, model_path: str, k: int = K) -> Segmentation:
    """The saved segmentation at ``model_path``, or a new fit saved there."""
    seg = Segmentation.load(spark, model_path)
    if seg is None:
        seg = fit_segments(spark, customer_features(fact), k)
        seg.save(spark, model_path)
    return seg


def cluster_column(seg: Segmentation) -> F.Column:
    """The nearest saved centroid of a row holding the raw feature columns."""
    z = F.array(*[((F.col(f).cast("double") - m) / s)
                  for f, m, s in zip(seg.features, seg.means, seg.stds)])
    return nearest(z, seg.centroids)


def assignments(seg: Segmentation, features: DataFrame) -> DataFrame:
    return features.select("customer_id", cluster_column(seg).alias("cluster"))


def update_segments(seg: Segmentation, batch_features: DataFrame) -> Segmentation:
    """Fold a batch of customers into the saved centroids with the scaler frozen.

    Each batch customer joins its nearest saved centroid; a cluster with n members, centroid
    c and m new members summing to S moves to (n c + S) / (n + m).
    """
    width = len(seg.features)
    assigned = seg.assign(seg.standardised(batch_features))
    sums = (assigned.groupBy("cluster")
                    .agg(F.count(F.lit(1)).alias("m"),
                         *[F.sum(F.col("z")[i]).alias(f"s{i}") for i in range(width)])
                    .collect())
    centroids = [list(c) for c in seg.centroids]
    members = list(seg.members)
    for r in sums:
        n, c = members[r.cluster], centroids[r.cluster]
        centroids[r.cluster] = [(n * c[i] + r[f"s{i}"]) / (n + r.m) for i in range(width)]
        members[r.cluster] = n + r.m
    return Segmentation(seg.features, seg.means, seg.stds, seg.vocabulary, centroids, members)


def segment_profiles(spark: SparkSession, seg: Segmentation, features: DataFrame,
                     profiles: DataFrame | None = None) -> DataFrame:
    """Per cluster: unscaled purchases, spend and discount, the preferred category, fabric
    and size (largest unscaled count, ties alphabetical) and the customers assigned
    (counted from ``profiles`` when given, else by assigning ``features``)."""
    idx = {f: i for i, f in enumerate(seg.features)}
    rows = []
    for c, centre in enumerate(seg.centroids):
        raw = [v * s + m for v, s, m in zip(centre, seg.stds, seg.means)]

        def pref(attr: str) -> str | None:
            options = [(raw[idx[name]], value) for name, a, value in seg.vocabulary if a == attr]
            if not options:
                return None
            top = max(v for v, _ in options)
            return min(value for v, value in options if v == top)

        rows.append((c, raw[idx["total_purchases"]], raw[idx["total_spent"]],
                     raw[idx["avg_discount"]], pref("category"), pref("fabric"), pref("size")))
    centres = spark.createDataFrame(
        rows, "cluster bigint, total_purchases double, total_spent double, "
              "average_discount double, category_preference string, fabric_preference string, "
              "size_preference string")
    assigned = profiles if profiles is not None else assignments(seg, features)
    counts = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"))
    return (centres.join(counts, "cluster", "left")
                   .withColumn("customers", F.coalesce("customers", F.lit(0)).cast("bigint")))


def customer_profiles(seg: Segmentation, fact: DataFrame) -> DataFrame:
    """Every buying customer's segment, purchases, spend, discount and preferences, from one
    aggregation over the fact (the segment is a column, not a join)."""
    return customer_summary(fact).select(
        "customer_id", "total_purchases", "total_spent",
        F.col("avg_discount").alias("average_discount"),
        "category_preference", "fabric_preference", "size_preference",
        cluster_column(seg).alias("cluster"))


def segment_overview(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"))


def segment_top_products(fact: DataFrame, profiles: DataFrame, top_n: int = 8) -> DataFrame:
    """The ``top_n`` best-selling products of each segment as an ordered list."""
    units = (fact.filter(F.col("product_id").isNotNull())
                 .join(profiles.select("customer_id", "cluster"), "customer_id")
                 .groupBy("cluster", "product_id").agg(F.count(F.lit(1)).alias("units")))
    rank = F.row_number().over(Window.partitionBy("cluster")
                               .orderBy(F.desc("units"), F.asc("product_id")))
    top = units.withColumn("_r", rank).filter(F.col("_r") <= top_n)
    return (top.groupBy("cluster")
               .agg(F.array_sort(F.collect_list(F.struct("_r", "product_id"))).alias("_l"))
               .select("cluster", F.transform("_l", lambda s: s["product_id"]).alias("top_products")))


def segment_sales_mix(fact: DataFrame, profiles: DataFrame) -> DataFrame:
    """Units and catalogue revenue per segment, month and category, and the category's share of
    the segment's units in that month.

    Lines are added up per customer before they meet the profiles, so a busy customer costs no
    more than others. Lines without an order header or a category are left out.
    """
    bought = (fact.filter("timestamp is not null and category is not null")
                  .groupBy("customer_id", F.trunc("timestamp", "month").alias("month"), "category")
                  .agg(F.count(F.lit(1)).alias("units"), F.sum("current_price").alias("revenue")))
    mix = (bought.join(profiles.select("customer_id", F.col("cluster").cast("long")), "customer_id")
                 .groupBy("cluster", "month", "category")
                 .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    return mix.withColumn("unit_share", F.col("units") / F.sum("units").over(
        Window.partitionBy("cluster", "month")))
