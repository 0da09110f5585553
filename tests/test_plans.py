"""Physical plans: no row-at-a-time Python, pruned scans, pushed filters, shared exchanges."""

from __future__ import annotations

import contextlib
import io

import pytest

from storefloor import jobs

# Jobs whose core runs in Arrow-batched Python by design (ordered scans, grid scatter,
# image arithmetic, matrix products); every other job must stay in the JVM.
PYTHON_JOBS = {"emotion_smoothing", "debounced_sightings", "confirmed_visits", "emotion_peaks",
               "heatmap_refresh", "nearest_identity"}

RELATIONAL = ["sales_fact", "best_sellers", "worst_sellers", "sales_kpis", "units_by_dimension",
              "daily_demand", "customer_features", "customer_preferences", "top_spenders",
              "available_items", "stock_status", "stock_allocation", "offer_attribution",
              "basket_totals", "latest_alerts", "emotion_kpis", "emotional_journey",
              "group_scores", "trailing_emotion_mean", "emotion_confusion_matrix",
              "floor_density_cells", "customers_with_activity", "approx_daily_visitors",
              "largest_face_per_frame", "identity_resolution", "best_capture_shots",
              "constraint_audit", "emotion_smoothing", "debounced_sightings", "emotion_peaks",
              "confirmed_visits"]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", RELATIONAL)
def test_no_row_at_a_time_python(spark, small, name):
    text = plan(getattr(jobs, name)(spark, small))
    assert "BatchEvalPython" not in text
    if name not in PYTHON_JOBS:
        assert "Python" not in text and "InPandas" not in text


def test_scans_read_only_needed_columns(spark, small):
    text = plan(jobs.best_sellers(spark, small))
    assert "ReadSchema: struct<product_id:string,name:string>" in text
    assert "description" not in text and "url_image" not in text


def test_filters_reach_the_scan(spark, small):
    text = plan(jobs.customer_id_range(spark, small))
    assert "PushedFilters: [IsNotNull(customer_id), GreaterThanOrEqual(customer_id,CUST-00001)" in text


def test_fact_shuffles_lines_once_for_dedup_and_stock_join(spark, small):
    text = plan(jobs.customer_features(spark, small))
    assert text.count("hashpartitioning(item_id") == 1


def test_sales_fact_shuffles_the_catalogue(spark, small):
    assert "hashpartitioning(product_id" in plan(jobs.customer_features(spark, small))
