"""Golden cases and brute-force checks of the column functions and small operators."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefloor.functions.emotions import json_number
from storefloor.functions.grid import dense_grid, floor_bin
from storefloor.functions.ranking import number_rows, overlapping_parts
from storefloor.operators import customers as cust
from storefloor.operators import emotions as emo
from storefloor.operators import faces, inventory, sales
from storefloor.operators.images import laplacian_variance


def test_floor_bins_are_right_closed(spark):
    values = [0.0, 0.25, 0.5, 0.5001, 1.0, 9.5, 10.0, -1e-9, 10.1, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(floor_bin("v")).collect()]
    assert got == [0, 0, 0, 1, 1, 18, 19, None, None, None]


def test_dense_grid_is_indexed_y_then_x(spark):
    df = spark.createDataFrame([(0, 19, 1)], "x_bin int, y_bin int, points long")
    grid = df.select(dense_grid(F.array(F.struct("x_bin", "y_bin", "points")))).first()[0]
    assert grid[19][0] == 1.0
    assert sum(map(sum, grid)) == 1.0 and len(grid) == 20 and all(len(r) == 20 for r in grid)


def test_json_numbers_read_zero_for_anything_else(spark):
    # Made-up score texts, including broken and non-object JSON.
    texts = ['{"happy": 90, "surprise": 10}', "[1]", "oops", None, "", "null",
             '{"surprise": 10, "happ', '{"surprise": "10"}', '{"surprise": 1.5e1}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(json_number(F.col("t"), "surprise")).collect()]
    assert got == [10.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 15.0]


def test_padded_box_golden(spark):
    row = ("v", 1, dt.datetime(2025, 1, 1), 0, 10, 20, 110, 220, 640, 480, "frontal", 70.0, "x", "c")
    schema = ("visit_id string, frame_no long, ts timestamp, box_no int, x1 int, y1 int, "
              "x2 int, y2 int, frame_width int, frame_height int, pose string, sharpness double, "
              "identity string, camera_id string")
    got = faces.padded_boxes(spark.createDataFrame([row], schema)).first()
    assert (got.x, got.y, got.w, got.h) == (0, 0, 130, 260)


def _fact_rows(spark, rows):
    schema = ("customer_id string, purchase_id string, unit_price double, discount double, "
              "category string, fabric string, size string, times_tried long, product_id string")
    return spark.createDataFrame(rows, schema)


def test_customer_features_golden(spark):
    rows = [("C", "P1", 10.0, 0.0, "Coat", None, "M", 1, "a"),
            ("C", "P1", 20.0, 0.2, "Pants", "Wool", "M", 0, "b"),
            ("C", "P2", 30.0, 0.4, "Pants", "Wool", "L", 2, "c"),
            ("C", "P2", 40.0, 0.0, "Coat", None, None, None, "d")]
    f = cust.customer_features(_fact_rows(spark, rows)).first()
    assert (f.total_purchases, f.total_items, f.total_spent, f.avg_price) == (2, 4, 100.0, 25.0)
    assert math.isclose(f.avg_discount, 0.3) and f.total_tries == 3
    assert (f.cat_coat, f.cat_pants, f.fab_wool, f.size_m, f.size_l) == (2, 2, 2, 2, 1)
    p = cust.customer_preferences(_fact_rows(spark, rows)).first()
    # Coat and Pants tie; the alphabetically first wins. Sizes: M beats L.
    assert (p.category_preference, p.fabric_preference, p.size_preference) == ("Coat", "Wool", "M")


def test_discount_amounts_become_fractions(spark):
    lines = spark.createDataFrame([("P", "I", "C", None, None, 75.0, 25.0)],
                                  "purchase_id string, item_id string, customer_id string, "
                                  "recommendation_id long, promotion_id long, unit_price double, "
                                  "discount double")
    assert sales.distinct_lines(lines).first().discount == 0.25


def test_allocation_never_gives_an_item_twice(spark):
    # Made-up requests: three carts ask for a product with two free items.
    reqs = spark.createDataFrame(
        [(f"cart{i}", 1, "C", "S", "PRD-1", " m", "add", None, False, False,
          dt.datetime(2025, 1, 1, 10, i)) for i in range(3)],
        "cart_id string, line_no int, customer_id string, session_id string, product_id string, "
        "size string, action string, item_id string, is_recom boolean, is_prom boolean, ts timestamp")
    items = spark.createDataFrame(
        [("ITEM-0010", "PRD-1", "M", "Available"), ("ITEM-0002", "PRD-1", "m ", "available "),
         ("ITEM-0003", "PRD-1", "M", "Sold")],
        "item_id string, product_id string, size string, status string")
    got = sorted(tuple(r) for r in inventory.allocate_stock(reqs, items)
                 .select("cart_id", "item_id", "allocated").collect())
    assert got == [("cart0", "ITEM-0002", True), ("cart1", "ITEM-0010", True),
                   ("cart2", None, False)]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_number_rows_matches_a_plain_row_number(spark, partitions):
    # Made-up rows with one hot key holding most of them.
    rows = [("hot" if i % 3 else f"k{i % 5}", i * 7 % 101, i) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, o long, id long").repartition(partitions)
    got = {(r.k, r.id): r.n for r in number_rows(df, ["o", "id"], ["k"]).collect()}
    want = {}
    for k, group in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        for n, r in enumerate(sorted(group, key=lambda r: (r[1], r[2])), 1):
            want[(k, r[2])] = n
    assert got == want


def test_weighted_sample_inclusion_matches_its_probabilities(spark):
    weights = {"ITEM-1": 1, "ITEM-2": 2, "ITEM-3": 3, "ITEM-4": 6}
    items = spark.createDataFrame(
        [(i, "P", w - 1, "Available") for i, w in weights.items()] + [("ITEM-9", "P", 50, "Sold")],
        "item_id string, product_id string, times_tried long, status string")
    # Exact inclusion probabilities of a 3-of-4 draw without replacement.
    exact = {i: 0.0 for i in weights}
    for order in itertools.permutations(weights):
        p, left = 1.0, sum(weights.values())
        for i in order[:3]:
            p *= weights[i] / left
            left -= weights[i]
        for i in order[:3]:
            exact[i] += p
    seeds = 400
    counts = {i: 0 for i in weights}
    for seed in range(seeds):
        drawn = [r.item_id for r in inventory.weighted_item_sample(items, 3, seed).collect()]
        assert len(drawn) == 3 and "ITEM-9" not in drawn
        for i in drawn:
            counts[i] += 1
    for i, p in exact.items():
        se = math.sqrt(p * (1 - p) / seeds)
        assert abs(counts[i] / seeds - p) <= 3 * se + 1e-9


def test_classification_report_golden(spark):
    pairs = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b")], "truth string, predicted string")
    got = {r.label: r for r in emo.classification_report(pairs, ["a", "b", "c"]).collect()}
    assert got["a"].precision == 1.0 and got["a"].recall == 0.5
    assert math.isclose(got["a"].f1, 2 / 3) and math.isclose(got["b"].f1, 2 / 3)
    assert (got["c"].precision, got["c"].recall, got["c"].f1, got["c"].support) == (0.0, 0.0, 0.0, 0)
    assert math.isclose(got["accuracy"].precision, 2 / 3) and got["accuracy"].support == 3
    assert math.isclose(got["macro avg"].f1, 4 / 9)
    outside = spark.createDataFrame([("a", "zzz"), ("a", "a")], "truth string, predicted string")
    labels = {r.label for r in emo.classification_report(outside, ["a", "b"]).collect()}
    assert "micro avg" in labels and "accuracy" not in labels


def test_trailing_mean_golden(spark):
    rows = [("s", 1, dt.datetime(2025, 1, 1, 0, 0, 0), 10.0, 0.0, 0.0),
            ("s", 2, dt.datetime(2025, 1, 1, 0, 0, 1), 20.0, 0.0, 0.0),
            ("s", 3, dt.datetime(2025, 1, 1, 0, 0, 5), 60.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "session_id string, frame_no long, ts timestamp, "
                                     "frustration double, surprise double, happiness double")
    got = {r.frame_no: r.trailing_mean for r in emo.trailing_means(df).collect()
           if r.group_label == "frustration"}
    assert got[3] == 40.0


def test_smoothing_matches_the_recurrence(spark, small):
    scores = emo.group_scores(spark.read.parquet(f"{small}/emotion_samples.parquet"))
    got = {(r.session_id, r.frame_no): r for r in emo.smoothed_scores(scores).collect()}
    rows = sorted(scores.collect(), key=lambda r: (r.session_id, r.ts, r.frame_no))
    for _, group in itertools.groupby(rows, key=lambda r: r.session_id):
        level = None
        for r in group:
            x = (r.frustration, r.surprise, r.happiness)
            level = x if level is None else tuple(0.78 * s + 0.22 * v for s, v in zip(level, x))
            g = got[(r.session_id, r.frame_no)]
            assert np.allclose(level, (g.frustration_smoothed, g.surprise_smoothed,
                                       g.happiness_smoothed))


def test_long_sessions_are_cut_into_overlapping_parts(spark):
    # One session holds most rows; cutting it changes no result.
    start = dt.datetime(2025, 1, 1)
    rows = [("long" if k % 5 else f"short{k % 3}", k, start + dt.timedelta(seconds=k // 3),
             *np.random.default_rng(k).uniform(0, 100, 3).tolist()) for k in range(3000)]
    df = spark.createDataFrame(rows, "session_id string, frame_no long, ts timestamp, "
                                     "frustration double, surprise double, happiness double")
    parts = overlapping_parts(df, ["session_id"], ["ts", "frame_no"], 400, 170)
    sizes = parts.groupBy("session_id", "part").count().collect()
    assert max(r["count"] for r in sizes) == 570 and sum(r.session_id == "long" for r in sizes) >= 6
    for rule in (emo.smoothed_scores, emo.trailing_means):
        whole, cut = (sorted(map(tuple, rule(df, part_rows=n).collect())) for n in (100_000, 400))
        assert [r[:2] for r in whole] == [r[:2] for r in cut]
        assert np.allclose([r[-1] for r in whole], [r[-1] for r in cut], rtol=1e-12)


def test_debounce_golden(spark):
    base = dt.datetime(2025, 1, 1, 12, 0, 0)
    seq = [("A", 0.0), ("A", 0.3), ("A", 0.5), ("A", 0.6), ("Unknown", 0.7), ("B", 0.8), ("B", 1.4)]
    rows = [("v", i + 1, base + dt.timedelta(seconds=t), 0, 0, 0, 10, 10, 640, 480, "frontal",
             70.0, tok, "cam") for i, (tok, t) in enumerate(seq)]
    schema = ("visit_id string, frame_no long, ts timestamp, box_no int, x1 int, y1 int, "
              "x2 int, y2 int, frame_width int, frame_height int, pose string, sharpness double, "
              "identity string, camera_id string")
    sightings = spark.createDataFrame(rows, schema)
    got = sorted((r.token, (r.ts - base).total_seconds())
                 for r in faces.debounced_sightings(sightings).collect())
    assert got == [("A", 0.0), ("A", 0.6), ("B", 0.8), ("B", 1.4)]
    confirmed = faces.confirmations(sightings).collect()
    assert [(r.token, (r.ts - base).total_seconds()) for r in confirmed][0] == ("A", 0.6)


def test_identity_resolution_matches_brute_force(spark):
    # Made-up customers and recogniser tokens, with accents, blanks and short fragments.
    customers = spark.createDataFrame(
        [("CUST-00002", "Zoë Martín"), ("CUST-00001", "Ana Ruiz"), ("CUST-00003", "Anabel Ruiz"),
         ("CUST-00003", "Anabel Ruiz"), ("CUST-00004", "Li")],
        "customer_id string, name string")
    tokens = ["CUST-00004", "ana", "ruiz", "zoë_martín", "an", "i", "nobody", "ANA",
              "l", "abel_r", "cust-00001"]
    got = {r.token: (r.customer_id, r.matched_by) for r in
           faces.resolve_tokens(spark.createDataFrame([(t,) for t in tokens], "token string"),
                                customers).collect()}
    people = [("CUST-00002", "zoë martín"), ("CUST-00001", "ana ruiz"),
              ("CUST-00003", "anabel ruiz"), ("CUST-00004", "li")]
    for t in tokens:
        if t in {c for c, _ in people}:
            assert got[t] == (t, "id")
            continue
        frag = t.lower().replace("_", " ")
        hits = sorted(c for c, n in people if frag in n)
        assert got[t] == ((hits[0], "name") if hits else (None, None)), t


def test_laplacian_variance_matches_brute_force():
    rng = np.random.default_rng(3)
    img = rng.integers(0, 256, size=(7, 9)).astype(float)
    h, w = img.shape

    def at(y, x):
        y = -y if y < 0 else (2 * (h - 1) - y if y >= h else y)
        x = -x if x < 0 else (2 * (w - 1) - x if x >= w else x)
        return img[y, x]

    lap = [at(y - 1, x) + at(y + 1, x) + at(y, x - 1) + at(y, x + 1) - 4 * at(y, x)
           for y in range(h) for x in range(w)]
    mean = sum(lap) / len(lap)
    assert math.isclose(laplacian_variance(img), sum((v - mean) ** 2 for v in lap) / len(lap))


def test_image_sharpness_job(spark):
    from storefloor.operators.images import image_sharpness

    flat = bytes([100]) * 12
    noisy = bytes(np.random.default_rng(1).integers(0, 256, 36).astype(np.uint8))
    df = spark.createDataFrame([("flat", 3, 4, 1, flat), ("rgb", 3, 4, 3, noisy)],
                               "image_id string, height int, width int, channels int, pixels binary")
    got = {r.image_id: r.sharpness for r in image_sharpness(df).collect()}
    assert got["flat"] == 0.0 and got["rgb"] > 0


def test_affinity_matches_its_formula(spark):
    from storefloor.operators.affinity import customer_signatures, signature_affinity

    products = spark.createDataFrame(
        [("P1", "Coat", "Wool", "Winter", 80.0, 100.0, 0.5),
         ("P2", "Pants", "Cotton", "Summer", 20.0, 20.0, 0.2),
         ("P3", None, "Wool", None, 50.0, 50.0, None)],
        "product_id string, category string, fabric string, season string, "
        "current_price double, base_price double, popularity double")
    tastes = spark.createDataFrame([("C1", "Coat", "Wool", "Winter", 2.0, 0.7),
                                    ("C2", "Pants", "Wool", "Summer", 0.5, 0.1)],
                                   "customer_id string, category string, fabric string, "
                                   "season string, price_sensitivity double, promo_propensity double")
    weights = {(r.signature_id, r.product_id): r.weight
               for r in signature_affinity(tastes, products).collect()}
    sig = {r.customer_id: r.signature_id for r in customer_signatures(tastes).collect()}
    got = weights[(sig["C1"], "P1")]
    want = (1 + 1.5 + 1.3 + 1.2) * math.exp(-2.0 * 80 / 100) * (1 + 0.2 * 0.7) * 0.5
    assert math.isclose(got, want)
    assert weights[(sig["C2"], "P3")] is None or weights[(sig["C2"], "P3")] >= 0.01
    assert math.isclose(weights[(sig["C2"], "P2")],
                        max(0.01, (1 + 1.5 + 1.2) * math.exp(-0.5 * 20 / 100) * 0.2))


def test_affinity_broadcasts_no_copies_of_the_catalogue(spark):
    from storefloor.operators.affinity import signature_affinity
    from tests.test_plans import plan

    products = spark.createDataFrame(
        [("P1", "Coat", "Wool", "Winter", 80.0, 100.0, 0.5)],
        "product_id string, category string, fabric string, season string, "
        "current_price double, base_price double, popularity double")
    tastes = spark.createDataFrame([("C1", "Coat", "Wool", "Winter", 2.0, 0.7)],
                                   "customer_id string, category string, fabric string, "
                                   "season string, price_sensitivity double, promo_propensity double")
    text = plan(signature_affinity(tastes, products))
    assert "SortMergeJoin" in text and "Broadcast" not in text


def test_restock_ids_continue_and_pad(spark):
    products = spark.createDataFrame([("PRD-2",), ("PRD-1",), ("PRD-1",)], "product_id string")
    items = spark.createDataFrame([("ITEM-9998",), ("ITEM-x",), ("junk",)], "item_id string")
    rows = inventory.restock(products, items, per_size=2).collect()
    ids = sorted(r.item_id for r in rows)
    assert len(rows) == 16 and ids[0] == "ITEM-10000" and "ITEM-9999" in ids
    first = [r for r in rows if r.item_id == "ITEM-9999"][0]
    assert (first.product_id, first.size, first.rfid_tag) == ("PRD-1", "S", "ITEM-9999-TAG")


def test_register_customers_from_empty_table(spark):
    existing = spark.createDataFrame([], "customer_id string")
    batch = spark.createDataFrame([(2, "B", None, "M"), (1, "A", "a@x", "F")],
                                  "seq int, name string, email string, gender string")
    got = sorted(tuple(r) for r in cust.register_customers(existing, batch, ["seq"]).collect())
    assert got == [("CUST-00001", "A", "a@x", "F"), ("CUST-00002", "B", None, "M")]


def test_schema_types(spark, small):
    from storefloor.sources.tables import read_table

    df = read_table(spark, small, "purchases")
    assert dict(df.dtypes)["timestamp"] == "timestamp"
    assert "pass" not in read_table(spark, small, "customer_master").columns
    assert isinstance(df.schema["total_amount"].dataType, T.DoubleType)


def test_derived_labels_and_timestamps(spark):
    from storefloor.functions.labels import (email_from_name, parse_timestamp,
                                             product_description, product_name)

    df = spark.createDataFrame([("Ana María López", "F", "Coat", "Wool", "All seasons")],
                               "name string, gender string, category string, fabric string, "
                               "season string")
    r = df.select(email_from_name("name").alias("e"),
                  product_name("gender", "category", "fabric").alias("n"),
                  product_description("category", "fabric", "season").alias("d")).first()
    assert r.e == "ana.maría.lópez@mail.example"
    assert r.n == "Women's Coat Wool"
    assert r.d == "Coat in wool, to wear in all seasons."
    texts = ["2025-03-01", "2025-03-01 10:11:12", "2025-03-01T10:11:12.123456", "junk", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_timestamp("t")).collect()]
    assert got[0] == dt.datetime(2025, 3, 1) and got[1] == dt.datetime(2025, 3, 1, 10, 11, 12)
    assert got[2] == dt.datetime(2025, 3, 1, 10, 11, 12, 123456) and got[3:] == [None, None]


def test_heatmap_grid_round_trip(spark, small):
    from storefloor.operators import floor as fl

    positions = spark.read.parquet(f"{small}/bag_positions.parquet")
    maps = fl.heatmaps(positions).filter("NOT is_global")
    back = sorted(tuple(r) for r in fl.grid_cells(maps).collect())
    want = sorted(tuple(r) for r in fl.customer_cells(positions)
                  .select("customer_id", "x_bin", "y_bin", "points").collect())
    assert back == want
    store = fl.heatmaps(positions).filter("is_global").first()
    total = [[0.0] * 20 for _ in range(20)]
    for r in maps.collect():
        for y in range(20):
            for x in range(20):
                total[y][x] += r.heatmap[y][x]
    assert total == store.heatmap


def test_promotion_price_formulas(spark):
    from storefloor.operators.offers import promoted_catalogue

    offers = spark.createDataFrame([("promotion", 1, "C", "P", None, 0.25)],
                                   "offer_kind string, offer_id long, customer_id string, "
                                   "product_id string, weight double, discount_percentage double")
    products = spark.createDataFrame([("P", "n", 100.0)],
                                     "product_id string, name string, current_price double")
    assert promoted_catalogue(offers, products).first().discount_price == 75.0
    assert promoted_catalogue(offers, products, True).first().discount_price == 25.0


def test_journey_can_translate_raw_labels(spark):
    # Made-up stored events in the two score dialects.
    events = spark.createDataFrame(
        [(1, "C", "S", '{"angry": 10, "sad": 5, "happy": 70, "surprise": 15}',
          dt.datetime(2025, 1, 1)),
         (2, "C", "S", '{"frustration": 0.5, "happiness": 0.2, "surprise": 0.1, "neutral": 0.2}',
          dt.datetime(2025, 1, 1))],
        "emotion_id long, customer_id string, session_id string, emotions string, timestamp timestamp")
    plain = {(r.emotion_id, r.emotion): r.value for r in emo.emotional_journey(events).collect()}
    assert plain[(1, "Frustration")] == 0.0 and plain[(1, "Surprise")] == 15.0
    raw = {(r.emotion_id, r.emotion): r.value
           for r in emo.emotional_journey(events, translate_raw=True).collect()}
    assert raw[(1, "Frustration")] == 15.0 and raw[(1, "Happiness")] == 70.0
    assert raw[(2, "Frustration")] == 0.5 and raw[(2, "Neutral")] == 0.2


def test_dominant_and_ranked_labels(spark):
    from storefloor.functions.emotions import dominant_label, ranked_labels

    # Made-up score maps: a tie, a missing key, an empty map.
    df = spark.createDataFrame([({"happy": 40.0, "angry": 40.0, "sad": 20.0},),
                                ({"neutral": 5.0, "fear": 95.0},), ({},)],
                               "scores map<string,double>")
    got = [(r.d, r.r) for r in df.select(dominant_label(F.col("scores")).alias("d"),
                                         ranked_labels(F.col("scores")).alias("r")).collect()]
    assert got == [("angry", ["angry", "happy", "sad"]), ("fear", ["fear", "neutral"]), (None, [])]
