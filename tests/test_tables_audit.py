"""Customer-table jobs, warehouse load, delimited export and the constraint audit."""

from __future__ import annotations

import pytest

from storefloor.sources.warehouse import read_delimited, write_delimited
from storefloor import jobs
from storefloor.operators import audit
from storefloor.operators import customers as cust
from tests.oracle import check, duck, rows

CASES = [
    (jobs.customer_id_range, cust.CUSTOMER_ID_RANGE_SQL),
    (jobs.purge_customers_after, cust.PURGE_CUSTOMERS_AFTER_SQL),
    (jobs.constraint_audit, audit.CONSTRAINT_AUDIT_SQL),
    (jobs.warehouse_load, "SELECT DISTINCT customer_id, name, email, gender FROM customer_master"),
    (jobs.customer_csv_export,
     "SELECT DISTINCT customer_id, name, email, gender FROM customer_master"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    check(job(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_purge_customer_events(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = rows(jobs.purge_customer_events(spark, root))
    total, removed = duck(root, "SELECT count(*), count(*) FILTER (WHERE customer_id = 'CUST-00001') "
                                "FROM emotion_events")[0]
    assert got == [("emotion_events", total, removed, total - removed)]


def test_versions_keep_old_readers(spark, tmp_path):
    from storefloor.sources import warehouse

    root = str(tmp_path / "t")
    warehouse.write_version(spark, spark.range(5).toDF("x"), root)
    old = spark.read.parquet(f"{root}/v=1")
    warehouse.write_version(spark, spark.range(2).toDF("x"), root)
    assert old.count() == 5
    assert warehouse.current_version(spark, root).count() == 2


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    from pyspark.sql import types as T

    from storefloor.sources import warehouse

    # Made-up customers with separators, quotes, line breaks, accents and stray spaces.
    data = [("CUST-1", " Zoë O'Neil ", "a;b@mail.example", "F"),
            ("CUST-2", 'Say "hi"', None, None),
            ("CUST-3", "two\nlines", "x@mail.example", "M")]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in
                           ["customer_id", "name", "email", "gender"]])
    path = str(tmp_path / "c")
    warehouse.write_delimited(spark.createDataFrame(data, schema), path)
    back = sorted(tuple(r) for r in warehouse.read_delimited(spark, path, schema).collect())
    assert back == sorted(data)
    with open(next((tmp_path / "c").glob("*.csv")), encoding="utf-8") as fh:
        assert fh.readline().strip() == "customer_id;name;email;gender"


def test_missing_source_is_skipped(spark, small, tmp_path):
    from storefloor.sources import warehouse

    out = str(tmp_path / "w")
    written = warehouse.load_warehouse(spark, str(tmp_path / "nope.csv"),
                                       f"{small}/products.parquet", out, fmt="parquet")
    assert list(written) == ["products"]
    written = warehouse.load_warehouse(spark, f"{small}/customer_master.parquet",
                                       f"{small}/products.parquet", out, fmt="parquet")
    assert "pass" not in spark.read.parquet(written["customers"]).columns


def test_delimited_files_keep_empty_texts_apart_from_nulls(spark, tmp_path):
    rows = [(1, "", "a"), (2, None, ""), (3, 'x, "y"', None)]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    write_delimited(df, str(tmp_path / "out"))
    assert sorted(map(tuple, read_delimited(spark, str(tmp_path / "out"), df.schema).collect())) == rows


def test_new_versions_are_written_without_sorting(spark, tmp_path, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from storefloor.sources import warehouse

    monkeypatch.delattr(DataFrameWriter, "partitionBy")  # it sorts the rows of every task
    root = str(tmp_path / "t")
    warehouse.write_version(spark, spark.range(5).toDF("x"), root)
    warehouse.save_table(spark, spark.range(2).toDF("x"), root)
    warehouse.save_table(spark, spark.range(7, 8).toDF("x"), root, "append")
    assert sorted(r.x for r in warehouse.current_version(spark, root).collect()) == [0, 1, 7]
