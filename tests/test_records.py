"""Sessions, stockouts and the erasure of customers; the nightly refresh and its tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from storefloor import jobs
from storefloor.operators import stockouts, visits
from storefloor.plans import refresh
from storefloor.sources.tables import Store
from storefloor.sources.warehouse import current_version
from tests.oracle import check, duck


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_sessions_and_stockouts_match_sql(spark, scale, request):
    root = request.getfixturevalue(scale)
    check(jobs.shopping_sessions(spark, root), root, visits.SHOPPING_SESSIONS_SQL)
    check(jobs.stockouts(spark, root), root, stockouts.STOCKOUTS_SQL)


def test_erased_customers_leave_sales_without_a_name(spark, small, tmp_path):
    target = str(tmp_path / "erased")
    report = {r.table_name: r for r in jobs.customer_erasure(spark, small, target=target).collect()}
    assert len(report) == 11
    ids = tuple(jobs.ERASED)
    for name, row in report.items():
        assert row.rows_before == duck(small, f"SELECT count(*) FROM {name}")[0][0]
        assert row.rows_after == row.rows_before - row.rows_removed == current_version(spark, f"{target}/{name}").count()
        column = "identity" if name.startswith("face") else "customer_id"
        named = duck(small, f"SELECT count(*) FROM {name} WHERE trim({column}) IN {ids}")[0][0]
        hits = row.rows_removed + row.rows_changed
        assert hits >= named if name == "face_sightings" else hits == named
        assert current_version(spark, f"{target}/{name}").filter(F.trim(column).isin(*ids)).count() == 0
    resolved = {r.token for r in jobs.identity_resolution(spark, small).filter(F.col("customer_id").isin(*ids)).collect()}
    left = {(r.identity or "").strip() for r in current_version(spark, f"{target}/face_sightings").collect()}
    assert not resolved & left
    again = jobs.customer_erasure(spark, small, target=target).collect()
    assert all(r.rows_removed == r.rows_changed == 0 for r in again)


def test_refresh_writes_every_table(spark, small, tmp_path):
    target = str(tmp_path / "refresh")
    counts = {r.table_name: r.rows for r in refresh.full_refresh(spark, small, target).collect()}
    buyers, products = duck(small, "SELECT (SELECT count(DISTINCT customer_id) FROM purchase_lines), "
                                   "(SELECT count(*) FROM products)")[0]
    assert counts["profiles"] == buyers and counts["products"] == products
    profiles = current_version(spark, f"{target}/profiles")
    overview = {r.cluster: r.customers for r in jobs.segment_overview(spark, small).collect()}
    assert overview == {r.cluster: r["count"] for r in profiles.groupBy("cluster").count().collect()}
    offers = current_version(spark, f"{target}/offers")
    assert offers.count() == counts["offers"] > 0
    assert offers.join(profiles, "customer_id", "left_anti").count() == 0

    best = {r.product_id: r.best_price for r in jobs.price_optimisation(spark, small).collect()}
    old = {r.product_id: r for r in Store(spark, small).products.collect()}
    for row in current_version(spark, f"{target}/products").collect():
        assert math.isclose(row.current_price, best.get(row.product_id, old[row.product_id].current_price))
        assert row.base_price == old[row.product_id].base_price
    assert counts["heatmaps"] == 1 + duck(small, """SELECT count(DISTINCT customer_id) FROM bag_positions
                                                    WHERE x BETWEEN 0 AND 10 AND y BETWEEN 0 AND 10""")[0][0]
