"""Jobs that add to stored tables, on tables that other jobs have already rewritten."""

from __future__ import annotations

from pyspark.sql import functions as F

from storefloor import jobs
from storefloor.functions.ranking import number_rows
from storefloor.sources.warehouse import current_version


def test_numbers_cover_a_large_table_with_other_columns(spark):
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("k"), F.uuid().alias("other"))
    got = number_rows(rows, ["k"]).agg(
        F.count(F.lit(1)), F.count_distinct("n"), F.min("n"), F.max("n"), F.count_distinct("k")).first()
    assert tuple(got) == (1_000_000, 1_000_000, 1, 1_000_000, 1_000_000)


def test_restock_adds_to_the_marked_stock(spark, small, tmp_path):
    target = str(tmp_path / "stock")
    before = jobs.mark_sold(spark, small, target).count()
    sold = current_version(spark, target).filter("status = 'Sold'").count()
    first, second = (jobs.restock(spark, small, target) for _ in range(2))
    stock = current_version(spark, target)
    assert stock.count() == before + first.count() + second.count()
    assert stock.filter("status = 'Sold'").count() == sold > 0
    assert first.join(second, "item_id").count() == 0


def test_registering_twice_gives_new_ids(spark, small, tmp_path):
    target = str(tmp_path / "customers")
    kept = jobs.purge_customers_after(spark, small, target=target).count()
    # Customers made up for the test.
    batch = spark.createDataFrame([(k, f"Person {k}", None, "F") for k in range(5)],
                                  "seq int, name string, email string, gender string")
    first, second = (jobs.register_customers(spark, small, batch, ["seq"], target) for _ in range(2))
    assert first.columns == ["customer_id", "name", "email", "gender"]
    assert first.count() == second.count() == 5
    assert first.union(second).select("customer_id").distinct().count() == 10
    assert current_version(spark, target).count() == kept + 10


def test_checkout_rerun_adds_nothing(spark, small, tmp_path):
    target = str(tmp_path / "checkout")
    first = sorted(map(str, jobs.batch_checkout(spark, small, target).collect()))
    counts = [spark.read.parquet(f"{target}/{t}").count() for t in ("purchases", "purchase_lines")]
    assert sorted(map(str, jobs.batch_checkout(spark, small, target).collect())) == first
    assert counts == [spark.read.parquet(f"{target}/{t}").count()
                      for t in ("purchases", "purchase_lines")]
    sold = current_version(spark, f"{target}/stock_items").filter("status = 'Sold'")
    assert sold.select("item_id").distinct().count() >= counts[1] == len(first)
