"""Segmentation, offers, demand and pricing: planted structure, golden cases and exact oracles."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from storefloor import jobs
from storefloor.operators import customers as cust
from storefloor.plans import demand as dem
from storefloor.plans import offers as offplan
from storefloor.plans import segmentation as seg
from tests.oracle import assert_same, duck, rows


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    means, stds = seg.scaler_stats(df, ["a", "b"])
    assert means == [2.0, 5.0] and stds == [1.0, 1.0]
    s = seg.Segmentation(["a", "b"], means, stds, [], [[0.0, 0.0]], [2])
    z = sorted(r.z for r in s.standardised(df.withColumn("customer_id", F.lit("c"))).collect())
    assert z == [[-1.0, 0.0], [1.0, 0.0]]


def test_update_moves_centroid_by_member_weight(spark):
    s = seg.Segmentation(["a"], [0.0], [1.0], [], [[2.0], [100.0]], [3, 5])
    batch = spark.createDataFrame([("new", 6.0)], "customer_id string, a double")
    up = seg.update_segments(s, batch)
    assert up.centroids == [[3.0], [100.0]] and up.members == [4, 5]


def test_planted_segments_are_recovered(spark):
    rnd = random.Random(5)
    centres = [(0, 0), (50, 0), (0, 50), (50, 50)]
    rows_ = []
    for g, (cx, cy) in enumerate(centres):
        for i in range(40):
            rows_.append((f"c{g}-{i}", g, cx + rnd.gauss(0, 1), cy + rnd.gauss(0, 1)))
    df = spark.createDataFrame(rows_, "customer_id string, g int, total_purchases double, "
                                      "total_spent double")
    features = df.select("customer_id", "total_purchases", "total_spent",
                         *[F.lit(0.0).alias(c) for c in cust.FEATURE_COLUMNS
                           if c not in ("total_purchases", "total_spent")])
    model = seg.fit_segments(spark, features)
    got = {r.customer_id: r.cluster for r in seg.assignments(model, features).collect()}
    truth = {r[0]: r[1] for r in rows_}
    pairs = {(truth[c], got[c]) for c in truth}
    assert len(pairs) == 4 and len({p for _, p in pairs}) == 4


def test_fit_is_a_lloyd_fixed_point_and_near_best(spark, small):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    fact = jobs._fact(jobs.Store(spark, small))
    features = cust.customer_features(fact)
    model = seg.fit_segments(spark, features)
    z = model.standardised(features)
    assigned = model.assign(z).collect()
    k = len(model.centroids)
    # Every customer sits in the cluster of the nearest member-mean centroid.
    sums = {c: [0.0] * len(model.features) for c in range(k)}
    counts = {c: 0 for c in range(k)}
    for r in assigned:
        counts[r.cluster] += 1
        sums[r.cluster] = [a + b for a, b in zip(sums[r.cluster], r.z)]
    means = {c: [v / counts[c] for v in sums[c]] for c in range(k) if counts[c]}

    def d2(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    sse = 0.0
    for r in assigned:
        dists = {c: d2(r.z, m) for c, m in means.items()}
        assert dists[r.cluster] <= min(dists.values()) + 1e-9
        sse += dists[r.cluster]
    vectors = z.select(array_to_vector("z").alias("features"))
    best = min(KMeans(k=k, seed=s, maxIter=100).fit(vectors).summary.trainingCost
               for s in range(10))
    assert sse <= 1.1 * best + 1e-9


def test_offers_match_brute_force(spark, small, tmp_path):
    store = jobs.Store(spark, small)
    fact = jobs._fact(store)
    model = seg.fit_segments(spark, cust.customer_features(fact))
    profiles = seg.customer_profiles(model, fact)
    segments = seg.segment_profiles(spark, model, cust.customer_features(fact))
    top = seg.segment_top_products(fact, profiles)
    for name, df in [("customer_profiles", profiles), ("segment_profiles", segments),
                     ("segment_top_products", top)]:
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    import shutil

    for name in ("stock_items", "products"):
        shutil.copy(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    offers = offplan.personalised_offers(profiles, segments, top, store.stock_items,
                                         store.products)
    assert_same(rows(offers), duck(str(tmp_path), offplan.PERSONALISED_OFFERS_SQL))


def test_segment_fit_of_few_customers_takes_one_task_a_pass(spark, small, monkeypatch):
    from pyspark.ml.clustering import KMeans

    fit, slices = KMeans.fit, []
    monkeypatch.setattr(KMeans, "fit", lambda self, rows: slices.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    seg.fit_segments(spark, jobs.customer_features(spark, small), runs=1)
    assert slices == [1]


def test_segment_update_follows_from_saved_state(spark, small, tmp_path):
    path = str(tmp_path / "seg")
    updated = {(r.cluster, r.feature): (r.centroid, r.members)
               for r in jobs.segment_update(spark, small, model_path=path).collect()}
    saved = seg.Segmentation.load(spark, f"{path}/saved")
    fact = jobs._fact(jobs.Store(spark, small), with_headers=True)
    late = fact.filter((F.col("timestamp") >= F.to_timestamp(F.lit("2025-07-01")))
                       | F.col("timestamp").isNull())
    batch = saved.standardised(cust.customer_features(late)).collect()
    cents = [list(c) for c in saved.centroids]
    n = list(saved.members)
    groups = {c: [] for c in range(len(cents))}
    for r in batch:
        d = [sum((a - b) ** 2 for a, b in zip(r.z, c)) for c in cents]
        groups[d.index(min(d))].append(r.z)
    for c, zs in groups.items():
        for i, f in enumerate(saved.features):
            want = (n[c] * cents[c][i] + sum(z[i] for z in zs)) / (n[c] + len(zs))
            got, members = updated[(c, f)]
            assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
            assert members == n[c] + len(zs)


class _PlantedDemand:
    """A stand-in demand model with a known curve: demand = a - price."""

    def __init__(self, a: float):
        self.a = a

    def transform(self, df):
        return df.withColumn("prediction", F.lit(self.a) - F.col("mean_unit_price"))


@pytest.mark.parametrize("a,price,profit", [(136.0, 88.0, 2304.0), (140.0, 88.0, 2496.0)])
def test_price_grid_finds_the_planted_optimum(spark, a, price, profit):
    products = spark.createDataFrame([("P", "n", "c", "F", "Wool", "Winter", 90.0, 90.0, 40.0, 0.5)],
                                     "product_id string, name string, category string, "
                                     "gender string, fabric string, season string, "
                                     "base_price double, current_price double, cost double, "
                                     "popularity double")
    daily = spark.createDataFrame([("P",)], "product_id string")
    best = dem.optimise_prices(_PlantedDemand(a), daily, products).first()
    assert math.isclose(best.best_price, price) and math.isclose(best.expected_profit, profit)


def test_demand_model_beats_the_mean_on_held_out_days(spark, small):
    daily = jobs.daily_demand(spark, small)
    december = F.col("date") >= F.to_date(F.lit("2025-12-01"))
    model = dem.fit_demand(daily.filter(~december))
    held = dem.predict(model, daily.filter(december)).collect()
    mean = daily.filter(~december).agg(F.avg("units_sold")).first()[0]
    mae = sum(abs(r.units_sold - r.predicted_units) for r in held) / len(held)
    baseline = sum(abs(r.units_sold - mean) for r in held) / len(held)
    assert mae < baseline


def test_demand_trees_train_on_one_weighted_row_for_days_alike(spark):
    shirts = [("Shirt", 10.0 + k % 40, 1.0 + k % 3) for k in range(1200)]
    daily = spark.createDataFrame(shirts, "name string, price double, units_sold double").select(
        F.lit(None).cast("date").alias("date"), F.lit("P").alias("product_id"), "name", "units_sold",
        *[F.lit("x").alias(c) for c in ("category", "gender", "fabric", "season")],
        F.col("price").alias("mean_unit_price"), F.lit(4.0).alias("cost"),
        F.lit(0.5).alias("popularity"), F.lit(20.0).alias("base_price"))
    rows = dem._training_rows(daily)
    days = dem.alike_days(dem._features(rows, 64).transform(rows)).collect()
    assert len(days) == 40 and {d.weight for d in days} == {30.0}
    assert all(math.isclose(d.label, 2.0) for d in days)
    few = dem.alike_days(dem._features(rows, 8).transform(rows)).collect()
    assert len(few) <= 8 and sum(d.weight for d in few) == 1200


def test_demand_update_does_not_raise_batch_error(spark, small, tmp_path):
    got = jobs.demand_model_update(spark, small, model_path=str(tmp_path / "m")).collect()
    before = sum(abs(r.units_sold - r.predicted_before) for r in got)
    after = sum(abs(r.units_sold - r.predicted_after) for r in got)
    assert after <= before


def test_offers_follow_the_last_visit_and_mood(spark):
    ranked = spark.createDataFrame(
        [(c, f"p{k}", k, (8 - k) / 8, 0.2) for c in ("a", "b", "c") for k in range(1, 9)],
        "customer_id string, product_id string, rank int, weight double, discount double")
    products = spark.createDataFrame([(f"p{k}", "Till" if k == 8 else "Aisle" if k == 7 else None)
                                      for k in range(1, 9)], "product_id string, location string")
    stays = spark.sql("""SELECT * FROM VALUES
        ('a', 's1', 'Aisle', 90L, timestamp'2025-03-01 10:00:00'),
        ('a', 's2', 'Till', 75L, timestamp'2025-03-09 10:00:00'),
        ('a', 's2', 'Aisle', 25L, timestamp'2025-03-09 10:05:00'),
        ('b', 's3', 'Till', 0L, timestamp'2025-03-09 10:00:00') t(customer_id, session_id, area, micros, last)""")
    events = spark.sql("""SELECT * FROM VALUES
        ('a', 1L, ' Frustration', timestamp'2025-03-08 10:00:00'),
        ('a', 2L, 'happiness', timestamp'2025-03-01 10:00:00'),
        ('b', 3L, 'frustration', timestamp'2025-01-01 10:00:00'),
        ('c', 4L, 'happiness', timestamp'2025-01-01 10:00:00') t(customer_id, emotion_id, group_label, timestamp)""")
    rows = offplan.offers_in_context(ranked, products, stays, events).collect()
    found = {c: [(r.product_id, r.weight) for r in sorted(rows, key=lambda r: r["rank"]) if r.customer_id == c]
             for c in "abc"}
    plain = [(f"p{k}", (8 - k) / 8) for k in range(1, 9)]
    assert found["b"] == found["c"] == plain
    assert found["a"] == [("p1", 0.875), ("p2", 0.75), ("p8", 0.75), ("p3", 0.625), ("p4", 0.5),
                          ("p5", 0.375), ("p7", 0.125 + 0.875 / 4), ("p6", 0.25)]
    assert {(r.customer_id, round(r.discount, 9)) for r in rows} == {("a", 0.3), ("b", 0.2), ("c", 0.15)}


def test_context_offers_are_the_personal_ones_ranked_anew(spark, small):
    personal = {(r.customer_id, r.product_id) for r in jobs.personalised_offers(spark, small).collect()}
    rows = jobs.context_offers(spark, small).collect()
    assert {(r.customer_id, r.product_id) for r in rows} == personal and len(rows) == len(personal)
