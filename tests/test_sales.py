"""Sales fact and sales reports against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from storefloor import jobs
from storefloor.operators import customers as cust
from storefloor.operators import floor, sales
from storefloor.operators import inventory as inv
from storefloor.operators import offers as off
from tests.oracle import assert_same, check, duck, rows

CASES = [
    (jobs.sales_fact, sales.SALES_FACT_SQL),
    (jobs.best_sellers, sales.BEST_SELLERS_SQL),
    (jobs.worst_sellers, sales.WORST_SELLERS_SQL),
    (jobs.sales_kpis, sales.SALES_KPIS_SQL),
    (jobs.units_by_dimension, sales.UNITS_BY_DIMENSION_SQL),
    (jobs.daily_demand, sales.DAILY_DEMAND_SQL),
    (jobs.customer_features, cust.CUSTOMER_FEATURES_SQL),
    (jobs.customer_preferences, cust.CUSTOMER_PREFERENCES_SQL),
    (jobs.profile_kpis, cust.PROFILE_KPIS_SQL),
    (jobs.preference_distribution, cust.PREFERENCE_DISTRIBUTION_SQL),
    (jobs.top_spenders, cust.TOP_SPENDERS_SQL),
    (jobs.order_reconciliation, sales.ORDER_RECONCILIATION_SQL),
    (jobs.missing_emails, cust.MISSING_EMAILS_SQL),
    (jobs.stock_turnover, inv.STOCK_TURNOVER_SQL),
    (jobs.dwell_by_zone, floor.DWELL_BY_ZONE_SQL),
    (jobs.catalogue_labels, off.CATALOGUE_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    check(job(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_segments_share_all_sales(spark, request, scale):
    """Whatever the fit, the segments together have all lines of a month and category."""
    root = request.getfixturevalue(scale)
    mix = jobs.segment_sales_mix(spark, root).cache()
    assert_same(rows(mix.groupBy("month", "category").agg({"units": "sum", "revenue": "sum"})
                        .select("month", "category", "sum(units)", "sum(revenue)")),
                duck(root, f"""SELECT CAST(date_trunc('month', "timestamp") AS DATE), category,
                               count(*), sum(current_price) FROM ({sales.SALES_FACT_SQL})
                               WHERE "timestamp" IS NOT NULL AND category IS NOT NULL
                               GROUP BY ALL"""))
    shares = mix.groupBy("cluster", "month").agg({"unit_share": "sum"}).collect()
    assert all(abs(row[2] - 1) < 1e-9 for row in shares)
