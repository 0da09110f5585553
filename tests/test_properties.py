"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

import pytest

from storefloor import jobs
from tests.oracle import assert_same, rows

JOBS = ["best_sellers", "customer_features", "stock_allocation", "offer_attribution",
        "floor_density_cells", "largest_face_per_frame", "debounced_sightings",
        "emotion_peaks", "identity_resolution", "restock"]


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_for_any_partitioning(spark, odd, name):
    job = getattr(jobs, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(rows(job(spark, odd)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same(results[0], results[1])
