"""Stock, offer and emotion jobs against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from storefloor import jobs
from storefloor.operators import emotions as emo
from storefloor.operators import inventory as inv
from storefloor.operators import offers as off
from tests.oracle import check

CASES = [
    (jobs.available_items, inv.AVAILABLE_ITEMS_SQL),
    (jobs.stock_status, inv.STOCK_STATUS_SQL),
    (jobs.sellable_stock, inv.SELLABLE_STOCK_SQL),
    (jobs.size_eligible_products, inv.SIZE_ELIGIBLE_PRODUCTS_SQL),
    (jobs.mark_sold, inv.MARK_SOLD_SQL),
    (jobs.try_on_counts, inv.TRY_ON_COUNTS_SQL),
    (jobs.stock_allocation, inv.STOCK_ALLOCATION_SQL),
    (jobs.restock, inv.RESTOCK_SQL),
    (jobs.catalogue_by_gender, off.CATALOGUE_BY_GENDER_SQL),
    (jobs.customer_offers, off.CUSTOMER_OFFERS_SQL),
    (jobs.promoted_catalogue, off.PROMOTED_CATALOGUE_SQL),
    (jobs.recommended_catalogue, off.RECOMMENDED_CATALOGUE_SQL),
    (jobs.offer_attribution, off.OFFER_ATTRIBUTION_SQL),
    (jobs.basket_totals, off.BASKET_TOTALS_SQL),
    (jobs.offer_conversion, off.OFFER_CONVERSION_SQL),
    (jobs.frustration_alerts, emo.FRUSTRATION_ALERTS_SQL),
    (jobs.latest_alerts, emo.LATEST_ALERTS_SQL),
    (jobs.emotion_kpis, emo.EMOTION_KPIS_SQL),
    (jobs.emotion_distribution, emo.EMOTION_DISTRIBUTION_SQL),
    (jobs.recent_events, emo.RECENT_EVENTS_SQL),
    (jobs.session_timeline, emo.SESSION_TIMELINE_SQL),
    (jobs.emotional_journey, emo.EMOTIONAL_JOURNEY_SQL),
    (jobs.group_scores, emo.GROUP_SCORES_SQL),
    (jobs.normalised_emotion_shares, emo.NORMALISED_SHARES_SQL),
    (jobs.trailing_emotion_mean, emo.TRAILING_MEANS_SQL),
    (jobs.emotion_confusion_matrix, emo.CONFUSION_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    check(job(spark, root), root, sql)
