"""Streams equal their batch rules, whatever the order of arrival and after a restart."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from storefloor import jobs
from storefloor.operators import emotions as emo
from storefloor.operators import faces, floor
from storefloor.sources.tables import Store, read_table
from storefloor.streaming import jobs as live
from storefloor.streaming.detectors import PeakDetector
from tests.oracle import check


def _same(a, b):
    assert sorted(map(str, a.collect())) == sorted(map(str, b.select(a.columns).collect()))


STREAMS = {
    "bag_positions": (live.heatmap_stream, lambda spark, out, store: live.heatmap_cells(spark, out),
                      lambda store: floor.customer_cells(store.bag_positions)),
    "emotion_samples": (live.emotion_peak_stream, lambda spark, out, store: live.peak_events(spark, out),
                        lambda store: emo.scored_peaks(store.emotion_samples)),
    "face_sightings": (live.identity_confirmation_stream,
                       lambda spark, out, store: live.opened_sessions(spark, out, store.customer_master),
                       lambda store: faces.confirmed_visits(store.face_sightings, store.customer_master)),
}


@pytest.mark.parametrize("table", STREAMS)
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_rows_in_any_order_and_a_restart(spark, table, scale, request, tmp_path):
    # Rows are dealt to three files by a hash, so each key has rows in all of them, and one file
    # arrives twice.
    root = request.getfixturevalue(scale)
    stream, read, batch = STREAMS[table]
    rows = read_table(spark, root, table)
    rows = rows.withColumn("_part", F.pmod(F.hash(*[c for c, kind in rows.dtypes if "map" not in kind]), F.lit(3)))
    parts = [rows.filter(F.col("_part") == k).drop("_part").coalesce(1) for k in range(3)]
    src, out, progress = (str(tmp_path / n) for n in ("src", "out", "progress"))
    parts[0].write.mode("append").parquet(src)
    stream(spark, src, out, progress)
    for part in (parts[1], parts[2], parts[1]):
        part.write.mode("append").parquet(src)
    stream(spark, src, out, progress, max_files_per_trigger=2)
    store = Store(spark, root)
    _same(read(spark, out, store), batch(store))


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_daily_figures_in_any_order_and_after_a_restart(spark, scale, request, tmp_path):
    root = request.getfixturevalue(scale)
    sources = {table: str(tmp_path / table) for table in live.FIGURE_TABLES}
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    for part in range(3):  # lines and their purchases mostly arrive in different batches
        for table, folder in sources.items():
            rows = read_table(spark, root, table)
            rows = rows.filter(F.pmod(F.hash(*rows.columns), F.lit(3)) == part).coalesce(1)
            for _ in range(1 + (part == 1 and table in ("purchases", "purchase_lines", "stock_receipts"))):
                rows.write.mode("append").parquet(folder)
        if part != 1:
            live.daily_figures_stream(spark, sources, out, progress, max_files_per_trigger=1)
    check(live.daily_figures(spark, out), root, live.DAILY_FIGURES_SQL)


def test_daily_figures_of_whole_tables(spark, small):
    check(jobs.live_kpis(spark, small), small, live.DAILY_FIGURES_SQL)


def test_daily_figures_store_their_input_without_sorting(spark, small, monkeypatch):
    from pyspark.sql import DataFrameWriter

    monkeypatch.delattr(DataFrameWriter, "partitionBy")  # it sorts the rows of every task
    check(jobs.live_kpis(spark, small), small, live.DAILY_FIGURES_SQL)


def test_a_repeated_batch_changes_nothing(spark, small, tmp_path):
    store, out = Store(spark, small), str(tmp_path / "out")
    revise = live._revise(spark, "emotion_samples", ["customer_id", "session_id"], "ts", out, emo.scored_peaks)
    for _ in range(2):  # the first run stopped before its progress was noted
        revise(store.emotion_samples, 0)
    _same(live.peak_events(spark, out), emo.scored_peaks(store.emotion_samples))


def test_stored_scores_are_those_of_the_sample(spark, small):
    samples = {(r.session_id, r.frame_no): r.scores for r in Store(spark, small).emotion_samples.collect()}
    events = jobs.scored_peak_events(spark, small).collect()
    least = {"frustration": 50, "surprise": 60, "happiness": 60}
    assert events
    for event in events:
        scores = {k: v for k, v in samples[event.session_id, event.frame_no].items() if v is not None}
        assert json.loads(event.emotions) == scores
        assert event[event.group_label] >= least[event.group_label]
        assert event.frustration == pytest.approx(sum(scores.get(k, 0) for k in ("angry", "disgust", "fear", "sad")))


def test_peak_rules_golden():
    fired = {"frustration": [], "surprise": [], "happiness": []}
    for group in fired:
        detector = PeakDetector()
        for t in range(21):
            scores = tuple(80.0 if g == group else 0.0 for g in fired)
            for g, _ in detector.step(t * 1_000_000, scores):
                fired[g].append(t)
    assert fired == {"frustration": [3, 13], "surprise": [2, 7, 12, 17], "happiness": [4, 19]}
