"""Association rules and what follows from them, against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from storefloor import jobs
from storefloor.operators import baskets
from storefloor.sources.tables import Store
from tests.oracle import assert_same, duck, rows
from tests.test_plans import plan


def brute_rules(root: str, where: str = "") -> list[tuple]:
    """Rules by growing frequent sets one product at a time."""
    found = duck(root, f"""SELECT DISTINCT purchase_id, product_id FROM purchase_lines
                           JOIN stock_items USING (item_id) {where}""")
    held = defaultdict(set)
    for purchase, product in found:
        held[purchase].add(product)
    total, counts, sets = len(held), {}, Counter((p,) for _, p in found)
    while sets := {s: n for s, n in sets.items() if n >= 5}:
        counts |= sets
        size = len(next(iter(sets))) + 1
        sets = Counter(c for products in held.values() for c in combinations(sorted(products), size)
                       if all(s in sets for s in combinations(c, size - 1)))
    return [(tuple(p for p in s if p != c), c, n, n / total, n / counts[tuple(p for p in s if p != c)],
             n / counts[tuple(p for p in s if p != c)] / (counts[(c,)] / total))
            for s, n in counts.items() if len(s) > 1 for c in s]


def brute_recommendations(root: str, rules: list[tuple], where: str = "") -> list[tuple]:
    owned = defaultdict(set)
    for customer, product in duck(root, f"""SELECT DISTINCT customer_id, product_id FROM purchase_lines
                                            JOIN stock_items USING (item_id) {where}"""):
        owned[customer].add(product)
    result = []
    for customer, has in owned.items():
        best = defaultdict(float)
        for antecedent, consequent, _, _, confidence, _ in rules:
            if consequent not in has and has.issuperset(antecedent):
                best[consequent] = max(best[consequent], confidence)
        top = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:5]
        result += [(customer, k, product, c) for k, (product, c) in enumerate(top, 1)]
    return result


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_rules_and_recommendations(spark, scale, request, tmp_path):
    root = request.getfixturevalue(scale)
    rules = brute_rules(root)
    assert any(len(r[0]) > 1 for r in rules)
    assert_same(rows(jobs.association_rules(spark, root)), [(",".join(r[0]), *r[1:]) for r in rules])
    target = str(tmp_path / "recommendations")
    got = jobs.basket_recommendations(spark, root, target=target)
    assert_same(rows(got), brute_recommendations(root, rules))


def test_backtest(spark, small):
    start = "'2025-10-01'"
    dated = f"""WHERE purchase_id IN (SELECT purchase_id FROM purchases WHERE "timestamp" < {start})"""
    made = {"rules": brute_recommendations(small, brute_rules(small, dated), dated)}
    lines = duck(small, f"""SELECT l.customer_id, i.product_id, h.t < {start} FROM (SELECT DISTINCT * FROM purchase_lines) l
        JOIN stock_items i USING (item_id)
        JOIN (SELECT purchase_id, min("timestamp") AS t FROM purchases GROUP BY 1) h USING (purchase_id)""")
    later = {(c, p) for c, p, old in lines if not old}
    judged = {r[0] for r in made["rules"]} & {c for c, _ in later}
    had = {(c, p) for c, p, old in lines if old}
    sold = sorted(Counter(p for _, p, old in lines if old).items(), key=lambda x: (-x[1], x[0]))
    made["best sellers"] = [(c, k, p, None) for c in judged for k, p in enumerate(
        [p for p, _ in sold if (c, p) not in had][:5], 1)]
    want = []
    for method, offers in made.items():
        for rank in range(1, 6):
            shown = [(c, p) for c, k, p, _ in offers if k == rank and c in judged]
            hits = len(later & set(shown))
            want.append((method, rank, len(shown), hits, hits / len(shown) if shown else None))
    assert_same(rows(jobs.recommendation_backtest(spark, small)), want)


def test_no_baskets(spark, small):
    store = Store(spark, small)
    sets, total = baskets.frequent_sets(baskets.baskets(store.purchase_lines.limit(0), store.stock_items))
    assert total == 0 and baskets.association_rules(sets, total).count() == 0


def test_frequent_sets_are_counted_from_stored_baskets(spark, small):
    store = Store(spark, small)
    bought = baskets.baskets(store.purchase_lines, store.stock_items)
    assert "Broadcast" not in plan(bought)
    sets, _ = baskets.frequent_sets(bought)
    text = plan(sets)
    assert "frequent-sets" in text and "ExistingRDD" not in text


def test_customers_meet_only_rules_within_their_reach(spark):
    rules = spark.createDataFrame([(["P"], f"C{i:03}", 1 / (1 + i)) for i in range(500)],
                                  "products array<string>, consequent string, confidence double")
    owned = spark.createDataFrame([("one", "P"), ("three", "P"), ("three", "C000"), ("three", "C002")],
                                  "customer_id string, product_id string")
    held = baskets.antecedents_held(owned, rules.select("products").distinct())
    met = Counter(r.customer_id for r in baskets.leading_rules(held, owned, rules, 2).collect())
    assert met == {"one": 3, "three": 5}


def test_backtest_does_not_work_out_its_steps_again(spark, small):
    text = plan(jobs.recommendation_backtest(spark, small))
    assert "recommendations" in text and "purchase_lines.parquet" not in text
