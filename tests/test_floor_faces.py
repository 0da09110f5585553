"""Floor and face jobs against DuckDB SQL, plus error bounds of the approximate ones."""

from __future__ import annotations

import pytest

from storefloor import jobs
from storefloor.operators import faces, floor
from tests.oracle import check, duck, rows

CASES = [
    (jobs.floor_density_cells, floor.FLOOR_DENSITY_CELLS_SQL),
    (jobs.heatmap_refresh, floor.HEATMAPS_SQL),
    (jobs.customers_with_activity, floor.CUSTOMERS_WITH_ACTIVITY_SQL),
    (jobs.largest_face_per_frame, faces.LARGEST_FACE_SQL),
    (jobs.padded_face_boxes, faces.PADDED_BOXES_SQL),
    (jobs.thinned_sightings, faces.THINNED_SIGHTINGS_SQL),
    (jobs.identity_resolution, faces.RESOLVED_TOKENS_SQL),
    (jobs.nearest_identity, faces.NEAREST_IDENTITY_SQL),
    (jobs.best_capture_shots, faces.BEST_CAPTURE_SHOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    check(job(spark, root), root, sql)


def _within(approx: int, exact: int) -> bool:
    if exact >= 1000:
        return abs(approx - exact) <= 0.05 * exact
    return abs(approx - exact) <= max(0.10 * exact, 3)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_approx_daily_visitors(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = dict(rows(jobs.approx_daily_visitors(spark, root)))
    want = dict(duck(root, 'SELECT CAST("timestamp" AS DATE), count(DISTINCT customer_id) '
                           "FROM bag_positions GROUP BY 1"))
    assert got.keys() == want.keys()
    assert all(_within(got[d], want[d]) for d in want)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_approx_product_buyers(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = dict(rows(jobs.approx_product_buyers(spark, root)))
    want = dict(duck(root, "SELECT i.product_id, count(DISTINCT l.customer_id) FROM purchase_lines l "
                           "JOIN stock_items i ON l.item_id = i.item_id "
                           "WHERE i.product_id IS NOT NULL GROUP BY 1"))
    assert got.keys() == want.keys()
    assert all(_within(got[p], want[p]) for p in want)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_nearest_identity_approx(spark, request, scale):
    root = request.getfixturevalue(scale)
    exact = {r[0]: r for r in rows(jobs.nearest_identity(spark, root))}
    approx = {r[0]: r for r in rows(jobs.nearest_identity_approx(spark, root))}
    assert exact.keys() == approx.keys()
    matched = [p for p, r in exact.items() if r[2] != "Unknown"]
    same = sum(approx[p][2] == exact[p][2] for p in matched)
    assert same >= 0.95 * len(matched)
    for p, r in exact.items():
        if r[2] == "Unknown":
            assert approx[p][2] == "Unknown"
        if approx[p][1] is not None:
            assert approx[p][3] <= 0.6 + 1e-9
            assert approx[p][3] >= r[3] - 1e-6
