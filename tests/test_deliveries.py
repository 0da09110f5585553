"""Deliveries reach the stored tables whole and once, also after a stop halfway."""

from __future__ import annotations

from collections import Counter

import pytest

from storefloor import jobs
from storefloor.plans import deliveries
from storefloor.sources.tables import SCHEMAS, Store, conform, empty_table
from tests.oracle import check, duck, rows


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_outcomes_match_sql(spark, scale, request):
    root = request.getfixturevalue(scale)
    check(jobs.till_import(spark, root), root, deliveries.TILL_IMPORT_SQL)
    check(jobs.stock_import(spark, root), root, deliveries.STOCK_IMPORT_SQL)


def test_a_stop_between_the_writes_and_a_rerun(spark, small, tmp_path, monkeypatch):
    target = str(tmp_path / "sales")
    headers = deliveries.order_headers

    def stop(new):
        # The lines are written, then the run ends.
        deliveries.conform(new, "purchase_lines").withColumn("attempt", deliveries.F.lit("lost")) \
                  .write.mode("append").parquet(f"{target}/purchase_lines")
        raise KeyboardInterrupt

    monkeypatch.setattr(deliveries, "order_headers", stop)
    with pytest.raises(KeyboardInterrupt):
        jobs.till_import(spark, small, target)
    monkeypatch.setattr(deliveries, "order_headers", headers)
    assert deliveries.added(spark, target, "purchase_lines") is None

    got = Counter(r.outcome for r in jobs.till_import(spark, small, target).collect())
    lines = deliveries.added(spark, target, "purchase_lines")
    assert lines.count() == got["appended"] > 0
    assert deliveries.added(spark, target, "rejected_sales").count() == got["rejected"] > 0
    orders = deliveries.added(spark, target, "purchases")
    assert orders.count() == lines.select("purchase_id").distinct().count()
    assert abs(sum(r.total_amount for r in orders.collect()) - sum(r.unit_price for r in lines.collect())) < 1e-6

    again = Counter(r.outcome for r in jobs.till_import(spark, small, target).collect())
    assert again["appended"] == 0 and sum(again.values()) == sum(got.values())
    assert deliveries.added(spark, target, "purchase_lines").count() == got["appended"]


def test_stock_grows_by_the_added_items_once(spark, small, tmp_path):
    target = str(tmp_path / "stock")
    before = Store(spark, small).stock_items
    new = jobs.stock_import(spark, small, target).filter("outcome = 'added'").count()
    assert jobs.stock_import(spark, small, target).filter("outcome = 'added'").count() == 0
    stock = deliveries.standing(spark, before, target, "stock_items")
    assert stock.count() == before.count() + new
    assert stock.select("item_id").distinct().count() == stock.count()
    assert stock.exceptAll(deliveries.added(spark, target, "stock_items")).exceptAll(before).count() == 0


def test_declared_defaults(spark):
    row = conform(spark.createDataFrame([("ITEM-1", None)], "item_id string, status string"), "stock_items").first()
    assert row.asDict() == {"item_id": "ITEM-1", "product_id": None, "rfid_tag": None, "size": None,
                            "current_location": None, "times_tried": 0, "status": None}
    for name in SCHEMAS:
        assert rows(empty_table(spark, name)) == []


def test_refit_on_the_grown_history(spark, small, tmp_path):
    target = str(tmp_path / "history")
    first, second = (jobs.history_refit(spark, small, target).collect() for _ in range(2))
    added = duck(small, f"SELECT count(*) FROM ({deliveries.TILL_IMPORT_SQL}) t WHERE outcome = 'appended'")[0][0]
    assert sum(r.new_items for r in first) == sum(r.new_items for r in second) == added
    assert {r.cluster for r in first} == {0, 1, 2, 3}

    def totals(found):
        return sorted((r.customer_id, r.total_purchases, round(r.total_spent, 6), r.size_preference) for r in found)

    assert totals(first) == totals(second)
    want = duck(small, f"""SELECT customer_id, count(DISTINCT purchase_id), sum(unit_price), count(*) FROM (
        SELECT purchase_id, customer_id, unit_price FROM (SELECT DISTINCT * FROM purchase_lines) l UNION ALL
        SELECT purchase_id, customer_id, unit_price FROM ({deliveries.TILL_IMPORT_SQL}) t
        WHERE outcome = 'appended') h GROUP BY 1""")
    assert [t[:3] for t in totals(first)] == sorted((c, n, round(s, 6)) for c, n, s, _ in want)
