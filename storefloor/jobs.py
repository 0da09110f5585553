"""Runnable jobs over a folder of store tables.

Each job takes ``(spark, root)`` - ``root`` holds ``<table>.parquet`` files - and returns its
result as a lazy DataFrame. Jobs that also write (profiles, offers, repriced catalogue,
stock updates) write under the session's shared checkpoint folder unless given a target; a
replacement is a new version of the table (``sources.warehouse``), so nothing is deleted.

Run one from the command line::

    python -m storefloor.jobs best_sellers /data/store /data/out/best_sellers
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefloor.operators import affinity as aff
from storefloor.operators import audit
from storefloor.operators import baskets as bsk
from storefloor.operators import customers as cust
from storefloor.operators import emotions as emo
from storefloor.operators import faces
from storefloor.operators import floor
from storefloor.operators import inventory as inv
from storefloor.operators import offers as off
from storefloor.operators import sales
from storefloor.operators import stockouts as outs
from storefloor.operators import visits
from storefloor.plans import checkout as chk
from storefloor.plans import deliveries as dlv
from storefloor.plans import demand as dem
from storefloor.plans import erasure
from storefloor.plans import refresh as refresh_plan
from storefloor.plans import offers as offplan
from storefloor.plans import segmentation as seg
from storefloor.session import checkpoint_dir, model_dir, stored, work_dir
from storefloor.sources import warehouse
from storefloor.sources.tables import SCHEMAS, Store, table_path
from storefloor.streaming import jobs as live


def _fact(store: Store, with_headers: bool = False) -> DataFrame:
    return sales.sales_fact(store.purchase_lines, store.stock_items, store.products,
                            store.purchases if with_headers else None)


# --- sales reports -------------------------------------------------------------------------

def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    return _fact(Store(spark, root), with_headers=True)


def best_sellers(spark: SparkSession, root: str) -> DataFrame:
    return sales.best_sellers(_fact(Store(spark, root)))


def worst_sellers(spark: SparkSession, root: str) -> DataFrame:
    return sales.worst_sellers(_fact(Store(spark, root)))


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_kpis(_fact(Store(spark, root)))


def units_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    return sales.units_by_dimension(_fact(Store(spark, root)))


def daily_demand(spark: SparkSession, root: str) -> DataFrame:
    return sales.daily_demand(_fact(Store(spark, root), with_headers=True))


def order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return sales.order_reconciliation(store.purchases, store.purchase_lines)


def stockouts(spark: SparkSession, root: str) -> DataFrame:
    """Days out of stock and missed cart requests of each product and size in 2025."""
    store = Store(spark, root)
    return outs.stockouts(store.stock_items, store.stock_receipts, store.purchase_lines, store.purchases,
                          store.cart_requests)


def shopping_sessions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the table of shopping sessions that the other tables refer to."""
    store = Store(spark, root)
    return _write_table(spark, visits.shopping_sessions(
        store.purchases, store.cart_requests, store.bag_positions, store.emotion_samples,
        store.emotion_events), "sessions", target)


ERASED = ["CUST-00001", "CUST-00013", "CUST-00020"]


def customer_erasure(spark: SparkSession, root: str, customer_ids: list[str] | None = None,
                     target: str | None = None) -> DataFrame:
    """Rewrite all tables without the listed customers and report what changed in each.

    New versions go to folders under ``target``, from which a repeated run starts. The customer
    table is written last: until then, names still lead to the sightings of a listed customer.
    """
    store, target = Store(spark, root), target or work_dir(spark, "erased")
    names = [n for n in [*erasure.REMOVED, *erasure.RENAMED] if n != "customer_master"] + ["customer_master"]
    tables = {n: _standing(spark, getattr(store, n), f"{target}/{n}") for n in names}
    written, report = erasure.erase(tables, customer_ids or ERASED)
    report = _stage(spark, report, "erasure-report")
    for name, df in written.items():
        warehouse.write_version(spark, df, f"{target}/{name}")
    return report


# --- products bought together ----------------------------------------------------------------

def _rules(spark: SparkSession, store: Store) -> DataFrame:
    sets, total = bsk.frequent_sets(bsk.baskets(store.purchase_lines, store.stock_items))
    return bsk.association_rules(sets, total)


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which products are bought together, as rules with their support, confidence and lift."""
    return _rules(spark, Store(spark, root)).select(
        F.array_join("products", ",").alias("antecedent"), "consequent", "baskets", "support",
        "confidence", "lift")


def basket_recommendations(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the stored recommendations from rules: up to five products for each customer."""
    store = Store(spark, root)
    rules = _stage(spark, _rules(spark, store), "rules")
    return _write_table(spark, bsk.basket_recommendations(store.purchase_lines, store.stock_items, rules),
                        "basket-recommendations", target)


def recommendation_backtest(spark: SparkSession, root: str, start: str = "2025-10-01") -> DataFrame:
    """How often customers later bought what rules or best sellers recommended before ``start``."""
    store = Store(spark, root)
    return bsk.backtest(store.purchase_lines, store.stock_items, store.purchases, start)


# --- customer reports ----------------------------------------------------------------------

def customer_features(spark: SparkSession, root: str) -> DataFrame:
    return cust.customer_features(_fact(Store(spark, root)))


def customer_preferences(spark: SparkSession, root: str) -> DataFrame:
    return cust.customer_preferences(_fact(Store(spark, root)))


def profile_kpis(spark: SparkSession, root: str) -> DataFrame:
    return cust.profile_kpis(customer_features(spark, root))


def preference_distribution(spark: SparkSession, root: str) -> DataFrame:
    return cust.preference_distribution(customer_preferences(spark, root))


def top_spenders(spark: SparkSession, root: str) -> DataFrame:
    return cust.top_spenders(customer_features(spark, root))


def missing_emails(spark: SparkSession, root: str) -> DataFrame:
    return cust.missing_emails(Store(spark, root).customer_master)


# --- stock ---------------------------------------------------------------------------------

def available_items(spark: SparkSession, root: str) -> DataFrame:
    return inv.available_items(Store(spark, root).stock_items)


def stock_status(spark: SparkSession, root: str) -> DataFrame:
    return inv.stock_status(Store(spark, root).stock_items)


def sellable_stock(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return inv.sellable_stock(store.stock_items, store.products)


def size_eligible_products(spark: SparkSession, root: str) -> DataFrame:
    return inv.size_eligible_products(Store(spark, root).stock_items)


def _write_table(spark: SparkSession, df: DataFrame, name: str, target: str | None) -> DataFrame:
    """Write ``df`` as the new version of the table at ``target`` (default: a new folder
    under the shared checkpoint folder) and return that version; older versions stay
    readable and nothing is deleted."""
    path = target or work_dir(spark, name)
    warehouse.write_version(spark, df, path)
    return warehouse.current_version(spark, path)


def _standing(spark: SparkSession, stored: DataFrame, target: str | None) -> DataFrame:
    """The table at ``target`` as it stands, or ``stored`` where nothing has been written yet."""
    if target and warehouse.next_version(spark, target) > 1:
        return warehouse.current_version(spark, target)
    return stored


def _add_rows(spark: SparkSession, new: DataFrame, table: DataFrame, name: str,
              target: str | None) -> DataFrame:
    """Add ``new`` rows to the current version of the table at ``target``, which begins as
    ``table``; return the rows as written."""
    path = target or work_dir(spark, name)
    rows = _stage(spark, new, f"{name}-new")
    if warehouse.next_version(spark, path) > 1:
        warehouse.save_table(spark, rows, path, "append")
    else:
        warehouse.write_version(spark, warehouse.append_batch(table, rows), path)
    return rows


def stock_import(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Add a supplier's list of new garments to the stock; unusable rows are set aside."""
    store, target = Store(spark, root), target or work_dir(spark, "new-stock")
    items = dlv.standing(spark, store.stock_items, target, "stock_items")
    judged = _stage(spark, dlv.judge_new_stock(store.new_stock, items, store.products), "judged-stock")
    dlv.add_new_stock(spark, judged, target)
    return judged


def till_import(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Add newly delivered till sales to the stored history; unusable rows are set aside with
    their raw text."""
    return _import_sales(spark, Store(spark, root), target or work_dir(spark, "sales")).drop("raw")


def _import_sales(spark: SparkSession, store: Store, target: str) -> DataFrame:
    judged = _stage(spark, dlv.judge_till_sales(
        store.till_sales, dlv.standing(spark, store.purchases, target, "purchases"),
        dlv.standing(spark, store.purchase_lines, target, "purchase_lines")), "judged-sales")
    dlv.add_till_sales(spark, judged, target)
    return judged


def mark_sold(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the stock table with sold items marked; return (item_id, status) of it."""
    store = Store(spark, root)
    written = _write_table(spark, inv.mark_sold(store.stock_items, store.purchase_lines),
                           "stock_items", target)
    return written.select("item_id", "status")


def try_on_counts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the stock table with try-ons added; return (item_id, times_tried) of it."""
    store = Store(spark, root)
    written = _write_table(spark, inv.add_try_ons(store.stock_items, store.cart_requests),
                           "stock_items", target)
    return written.select("item_id", "times_tried")


def stock_allocation(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return inv.allocate_stock(inv.add_requests(store.cart_requests), store.stock_items)


def restock(spark: SparkSession, root: str, target: str | None = None,
            per_size: int = 5) -> DataFrame:
    """Add new items to the stock table at ``target``; return the new rows."""
    store = Store(spark, root)
    stock = _standing(spark, store.stock_items, target)
    return _add_rows(spark, inv.restock(store.products, stock, per_size), stock, "stock_items",
                     target)


def weighted_item_sample(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    return inv.weighted_item_sample(Store(spark, root).stock_items, 3, seed)


def stock_turnover(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return inv.stock_turnover(store.stock_receipts, store.stock_items, store.purchase_lines,
                              store.purchases)


# --- catalogue and offers --------------------------------------------------------------------

def catalogue_by_gender(spark: SparkSession, root: str, gender: str | None = None) -> DataFrame:
    return off.catalogue_by_gender(Store(spark, root).products, gender)


def customer_offers(spark: SparkSession, root: str,
                    customers=("CUST-00001",)) -> DataFrame:
    store = Store(spark, root)
    return off.customer_offers(store.offers, store.products, customers)


def promoted_catalogue(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return off.promoted_catalogue(store.offers, store.products)


def recommended_catalogue(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return off.recommended_catalogue(store.offers, store.products)


def offer_attribution(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return off.offer_attribution(store.cart_requests, store.offers)


def basket_totals(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return off.basket_totals(store.cart_requests, store.products, store.offers)


def offer_conversion(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return off.offer_conversion(store.offers, store.purchase_lines)


def catalogue_labels(spark: SparkSession, root: str) -> DataFrame:
    return off.catalogue_labels(Store(spark, root).products)


# --- emotions --------------------------------------------------------------------------------

def frustration_alerts(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    return emo.frustration_alerts(Store(spark, root).emotion_events, threshold)


def latest_alerts(spark: SparkSession, root: str) -> DataFrame:
    return emo.latest_alerts(Store(spark, root).emotion_events)


def emotion_kpis(spark: SparkSession, root: str) -> DataFrame:
    return emo.emotion_kpis(Store(spark, root).emotion_events)


def emotion_distribution(spark: SparkSession, root: str) -> DataFrame:
    return emo.emotion_distribution(Store(spark, root).emotion_events)


def recent_events(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return emo.recent_events(Store(spark, root).emotion_events, k)


def session_timeline(spark: SparkSession, root: str, customer_id: str = "CUST-00001",
                     session_id: str | None = None) -> DataFrame:
    return emo.session_timeline(Store(spark, root).emotion_events, customer_id, session_id)


def emotional_journey(spark: SparkSession, root: str) -> DataFrame:
    return emo.emotional_journey(Store(spark, root).emotion_events)


def _streamed(spark: SparkSession, root: str, table: str, stream, out: str) -> str:
    """Run a streaming job over all files that a table has now; return the folder of its results."""
    stream(spark, f"{table_path(root, table)}*", out, work_dir(spark, "stream-progress"))
    return out


def emotion_peak_stream(spark: SparkSession, root: str) -> DataFrame:
    """Emotion peak events, detected while camera samples arrive."""
    return live.peak_events(spark, _streamed(spark, root, "emotion_samples", live.emotion_peak_stream,
                                             work_dir(spark, "peaks"))).drop("emotions")


def scored_peak_events(spark: SparkSession, root: str) -> DataFrame:
    """Newly detected emotion peaks as the session report reads them: from their stored scores."""
    return emo.read_intensities(live.peak_events(spark, _streamed(
        spark, root, "emotion_samples", live.emotion_peak_stream, work_dir(spark, "peaks"))))


def heatmap_stream(spark: SparkSession, root: str) -> DataFrame:
    """Readings per customer and floor cell, counted while bag readings arrive."""
    return live.heatmap_cells(spark, _streamed(spark, root, "bag_positions", live.heatmap_stream,
                                               work_dir(spark, "floor-cells")))


def identity_confirmation_stream(spark: SparkSession, root: str) -> DataFrame:
    """Shopping sessions opened while face sightings arrive."""
    out = _streamed(spark, root, "face_sightings", live.identity_confirmation_stream,
                    work_dir(spark, "confirmations"))
    return _write_table(spark, live.opened_sessions(spark, out, Store(spark, root).customer_master),
                        "opened-sessions", None)


def live_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Sales, customer mood and received stock of each day, kept while all four tables arrive."""
    out = work_dir(spark, "daily-figures")
    live.daily_figures_stream(spark, {t: f"{table_path(root, t)}*" for t in live.FIGURE_TABLES}, out,
                              work_dir(spark, "stream-progress"))
    return live.daily_figures(spark, out)


def emotion_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Emotion peak events detected from stored samples (the batch form of the peak
    stream)."""
    return emo.emotion_peaks(Store(spark, root).emotion_samples)


def group_scores(spark: SparkSession, root: str) -> DataFrame:
    return emo.group_scores(Store(spark, root).emotion_samples)


def normalised_emotion_shares(spark: SparkSession, root: str) -> DataFrame:
    return emo.normalised_shares(group_scores(spark, root))


def trailing_emotion_mean(spark: SparkSession, root: str) -> DataFrame:
    return emo.trailing_means(group_scores(spark, root))


def emotion_smoothing(spark: SparkSession, root: str) -> DataFrame:
    return emo.smoothed_scores(group_scores(spark, root))


def emotion_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return emo.confusion_matrix(emo.labelled_pairs(Store(spark, root).emotion_samples))


def emotion_classification_report(spark: SparkSession, root: str) -> DataFrame:
    return emo.classification_report(emo.labelled_pairs(Store(spark, root).emotion_samples))


# --- floor ---------------------------------------------------------------------------------

def floor_density_cells(spark: SparkSession, root: str) -> DataFrame:
    return floor.floor_density_cells(Store(spark, root).bag_positions)


def heatmap_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append this run's heatmaps, stamped with the run time, to the snapshot table at
    ``target`` and return every customer's latest snapshot from it."""
    maps = floor.heatmaps(Store(spark, root).bag_positions)
    path = target or work_dir(spark, "heatmaps")
    maps.withColumn("snapshot_at", F.current_timestamp()).write.mode("append").parquet(path)
    return floor.latest_snapshots(spark.read.parquet(path))


def customers_with_activity(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return floor.customers_with_activity(store.bag_positions, store.emotion_events)


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    return floor.approx_daily_visitors(Store(spark, root).bag_positions)


def approx_product_buyers(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return floor.approx_product_buyers(store.purchase_lines, store.stock_items)


def customer_floor_cells(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer readings per floor cell from the stored readings (the batch form of
    the live heatmap stream)."""
    return floor.customer_cells(Store(spark, root).bag_positions)


def dwell_by_zone(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return floor.dwell_by_zone(store.bag_positions, store.floor_areas)


# --- faces -------------------------------------------------------------------------------------

def largest_face_per_frame(spark: SparkSession, root: str) -> DataFrame:
    return (faces.largest_face_per_frame(Store(spark, root).face_sightings)
            .select("visit_id", "frame_no", "box_no", "area", "identity"))


def padded_face_boxes(spark: SparkSession, root: str) -> DataFrame:
    return faces.padded_boxes(Store(spark, root).face_sightings)


def thinned_sightings(spark: SparkSession, root: str) -> DataFrame:
    return faces.thinned_sightings(Store(spark, root).face_sightings)


def debounced_sightings(spark: SparkSession, root: str) -> DataFrame:
    return faces.debounced_sightings(Store(spark, root).face_sightings)


def identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    return faces.identity_resolution(store.face_sightings, store.customer_master)


def nearest_identity(spark: SparkSession, root: str) -> DataFrame:
    return faces.nearest_identity(Store(spark, root).face_vectors)


def nearest_identity_approx(spark: SparkSession, root: str) -> DataFrame:
    return faces.nearest_identity_approx(Store(spark, root).face_vectors)


def confirmed_visits(spark: SparkSession, root: str) -> DataFrame:
    """Opened shopping sessions from stored sightings (the batch form of the check-in
    stream)."""
    store = Store(spark, root)
    return faces.confirmed_visits(store.face_sightings, store.customer_master)


def best_capture_shots(spark: SparkSession, root: str) -> DataFrame:
    return faces.best_capture_shots(Store(spark, root).face_sightings)


# --- customer table and warehouse ----------------------------------------------------------

def warehouse_load(spark: SparkSession, root: str, target: str | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Load the customer master and catalogue into typed tables; return the customers."""
    out = target or work_dir(spark, "warehouse")
    written = warehouse.load_warehouse(spark, table_path(root, "customer_master"),
                                       table_path(root, "products"), out, fmt)
    return warehouse.current_version(spark, written.get("customers", f"{out}/customers"))


def customer_csv_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export the customers as a delimited file; return the file read back."""
    customers = warehouse.typed_customers(Store(spark, root).customer_master)
    path = target or work_dir(spark, "customers_csv")
    warehouse.write_delimited(customers, path)
    schema = SCHEMAS["customer_master"]
    fields = [f for f in schema.fields if f.name in warehouse.CUSTOMER_COLUMNS]
    return warehouse.read_delimited(spark, path, T.StructType(fields))


def customer_id_range(spark: SparkSession, root: str, lo: str = "CUST-00001",
                      hi: str = "CUST-00040") -> DataFrame:
    return cust.customer_id_range(Store(spark, root).customer_master, lo, hi)


def purge_customers_after(spark: SparkSession, root: str, cutoff: str = "CUST-00041",
                          target: str | None = None) -> DataFrame:
    """Rewrite the customer table (as a new version) with the rows before ``cutoff``."""
    kept = cust.customers_before(Store(spark, root).customer_master, cutoff)
    path = target or work_dir(spark, "customers")
    warehouse.write_version(spark, kept, path)
    return warehouse.current_version(spark, path)


def purge_customer_events(spark: SparkSession, root: str, customers=("CUST-00001",),
                          target: str | None = None) -> DataFrame:
    """Rewrite the emotion events without the listed customers' rows (as a new version, so
    readers of the old one keep working) and report the row counts."""
    events = Store(spark, root).emotion_events
    listed = F.col("customer_id").isin(list(customers))
    kept = events.filter(~listed | F.col("customer_id").isNull())
    path = target or work_dir(spark, "emotion_events")
    warehouse.write_version(spark, kept, path)
    after = warehouse.current_version(spark, path)
    before = events.agg(F.count(F.lit(1)).alias("rows_before"),
                        F.count_if(listed).alias("rows_removed"))
    rows_after = after.select(F.count(F.lit(1))).scalar()
    return before.select(F.lit("emotion_events").alias("table_name"), "rows_before",
                         "rows_removed", rows_after.alias("rows_after"))


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    store = Store(spark, root)
    names = ["customer_master", "products", "stock_items", "purchases", "purchase_lines",
             "emotion_events", "offers"]
    return audit.constraint_audit({n: getattr(store, n) for n in names})


# --- segments and offers ---------------------------------------------------------------------

def _segments(spark: SparkSession, root: str, model_path: str | None):
    fact = _fact(Store(spark, root))
    model = seg.fit_or_load(spark, fact, model_path or model_dir(spark, "segments", root))
    return model, fact


def _stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back,
    cutting its lineage."""
    return stored(df, name)


def customer_segmentation(spark: SparkSession, root: str,
                          model_path: str | None = None) -> DataFrame:
    """Fit (or reuse) the segmentation and assign every buying customer."""
    model, fact = _segments(spark, root, model_path)
    return seg.assignments(model, cust.customer_features(fact))


def segment_profiles(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    model, fact = _segments(spark, root, model_path)
    return seg.segment_profiles(spark, model, cust.customer_features(fact))


def customer_profiles(spark: SparkSession, root: str, model_path: str | None = None,
                      target: str | None = None) -> DataFrame:
    """Replace the stored profiles table with every buying customer's profile."""
    model, fact = _segments(spark, root, model_path)
    return _write_table(spark, seg.customer_profiles(model, fact), "profiles", target)


def history_refit(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Add newly delivered till sales to the history, fit the segments anew and replace all
    profiles.

    Fit and profiles read one snapshot of the whole history. ``new_items`` counts a customer's
    lines from deliveries. Orders, lines, segments and profiles lie under ``target``.
    """
    store, target = Store(spark, root), target or work_dir(spark, "history")
    _import_sales(spark, store, target)
    added = dlv.added(spark, target, "purchase_lines")
    # Stored lines that are equal are copies; delivered lines were told apart when they were read.
    lines = store.purchase_lines.unionByName(added.withColumn("row", F.monotonically_increasing_id()),
                                             allowMissingColumns=True)
    fact = _stage(spark, sales.sales_fact(lines, store.stock_items, store.products), "history-fact")
    model = seg.fit_segments(spark, cust.customer_features(fact))
    model.save(spark, f"{target}/segments/{uuid.uuid4().hex}")
    new = added.groupBy("customer_id").agg(F.count(F.lit(1)).alias("new_items"))
    profiles = seg.customer_profiles(model, fact).join(new, "customer_id", "left").select(
        "customer_id", "total_purchases", "total_spent", "average_discount", "category_preference",
        "fabric_preference", "size_preference",
        F.coalesce("new_items", F.lit(0).cast("long")).alias("new_items"), "cluster")
    return _write_table(spark, profiles, "profiles", f"{target}/profiles")


def segment_overview(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    model, fact = _segments(spark, root, model_path)
    return seg.segment_overview(seg.customer_profiles(model, fact))


def segment_top_products(spark: SparkSession, root: str,
                         model_path: str | None = None) -> DataFrame:
    model, fact = _segments(spark, root, model_path)
    return seg.segment_top_products(fact, seg.customer_profiles(model, fact))


def segment_sales_mix(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    model, fact = _segments(spark, root, model_path)
    return seg.segment_sales_mix(_fact(Store(spark, root), with_headers=True),
                                 seg.customer_profiles(model, fact))


# Purchases before this date form the saved segmentation; later ones are the update batch.
UPDATE_CUTOFF = "2025-07-01"


def segment_update(spark: SparkSession, root: str, model_path: str | None = None,
                   cutoff: str = UPDATE_CUTOFF) -> DataFrame:
    """Fold the customers of purchases from ``cutoff`` on into the segmentation saved from
    earlier purchases; save and return the updated centroids."""
    path = model_path or model_dir(spark, f"segments-before-{cutoff}", root)
    fact = _fact(Store(spark, root), with_headers=True)
    early = F.col("timestamp") < F.to_timestamp(F.lit(cutoff))
    saved = seg.fit_or_load(spark, fact.filter(early), f"{path}/saved")
    batch = cust.customer_features(fact.filter(~early | F.col("timestamp").isNull()))
    updated = seg.update_segments(saved, batch)
    out = work_dir(spark, "segments-updated")
    updated.save(spark, out)
    return spark.read.parquet(f"{out}/centroids")


def _ranked_offers(spark: SparkSession, root: str, model_path: str | None) -> DataFrame:
    store = Store(spark, root)
    model, fact = _segments(spark, root, model_path)
    # Profiles feed several branches; they are written once to the shared folder (a small
    # table, one row per customer) so the history is not re-joined for each branch.
    profiles = _stage(spark, seg.customer_profiles(model, fact), "profiles")
    segments = seg.segment_profiles(spark, model, cust.customer_features(fact), profiles)
    return offplan.ranked_offers(profiles, segments, seg.segment_top_products(fact, profiles),
                                 store.stock_items, store.products)


def personalised_offers(spark: SparkSession, root: str, model_path: str | None = None,
                        target: str | None = None) -> DataFrame:
    """Replace the stored recommendations and promotions with this run's offers."""
    offers = offplan.numbered_offers(_ranked_offers(spark, root, model_path),
                                     stage=lambda df: _stage(spark, df, "ranked-offers"))
    return _write_table(spark, offers, "offers", target)


def context_offers(spark: SparkSession, root: str, model_path: str | None = None,
                   target: str | None = None) -> DataFrame:
    """Personal offers changed by each customer's last visit to the floor and latest mood."""
    store = Store(spark, root)
    ranked = offplan.offers_in_context(
        _ranked_offers(spark, root, model_path), store.products,
        floor.stays(store.bag_positions, store.floor_areas), store.emotion_events)
    offers = offplan.numbered_offers(ranked, stage=lambda df: _stage(spark, df, "ranked-offers"))
    return _write_table(spark, offers, "context-offers", target)


# --- demand and prices -----------------------------------------------------------------------

def _daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily demand, worked out once for all the steps that read it."""
    return _write_table(spark, daily_demand(spark, root), "daily-demand", None)


def demand_model_fit(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit (or reuse) the demand model and score every product-day."""
    checkpoint_dir(spark)
    daily = _daily(spark, root)
    model = dem.fit_or_load(daily, model_path or model_dir(spark, "demand", root))
    return dem.predict(model, daily)


# Daily rows before this date train the saved model; later rows are the update batch.
DEMAND_UPDATE_CUTOFF = "2025-10-01"


def demand_model_update(spark: SparkSession, root: str, model_path: str | None = None,
                        cutoff: str = DEMAND_UPDATE_CUTOFF) -> DataFrame:
    """Continue boosting the model saved from earlier days on the later days."""
    checkpoint_dir(spark)
    path = model_path or model_dir(spark, f"demand-before-{cutoff}", root)
    daily = _daily(spark, root)
    early = F.col("date") < F.to_date(F.lit(cutoff))
    saved = dem.fit_or_load(daily.filter(early), f"{path}/saved")
    batch = daily.filter(~early)
    updated = dem.update_demand(saved, batch)
    updated.save(work_dir(spark, "demand-updated"))
    return dem.predict_both(updated, batch)


def price_optimisation(spark: SparkSession, root: str, model_path: str | None = None,
                       target: str | None = None) -> DataFrame:
    """Choose each product's most profitable grid price and write the repriced catalogue."""
    checkpoint_dir(spark)
    store = Store(spark, root)
    daily = _daily(spark, root)
    model = dem.fit_or_load(daily, model_path or model_dir(spark, "demand", root))
    prices = _write_table(spark, dem.optimise_prices(model, daily, store.products), "prices", None)
    _write_table(spark, dem.reprice(store.products, prices), "products", target)
    return prices


# --- checkout and refresh --------------------------------------------------------------------

def batch_checkout(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Check out every cart into the order tables under ``target``; return the sold lines."""
    store = Store(spark, root)
    return chk.batch_checkout(spark, store.cart_requests, store.stock_items, store.products,
                              store.offers, target or work_dir(spark, "checkout"))


def full_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return refresh_plan.full_refresh(spark, root, target)


def register_customers(spark: SparkSession, root: str, batch: DataFrame, order: list[str],
                       target: str | None = None) -> DataFrame:
    """Give a batch of registrations the next customer ids and add them to the customer table
    at ``target``; return the new rows."""
    stored = Store(spark, root).customer_master.select(*cust.CUSTOMER_COLUMNS)
    customers = _standing(spark, stored, target)
    return _add_rows(spark, cust.register_customers(customers, batch, order), customers,
                     "customers", target)


def markdown_prices(spark: SparkSession, root: str, markdowns: DataFrame,
                    target: str | None = None) -> DataFrame:
    """Write the catalogue with current prices set from ``markdowns`` (product_id, discount)."""
    repriced = dem.markdown_prices(Store(spark, root).products, markdowns)
    return _write_table(spark, repriced, "products", target)


def purchase_affinity(spark: SparkSession, root: str, tastes: DataFrame) -> DataFrame:
    """Product weights per taste signature for the customers in ``tastes``."""
    return aff.signature_affinity(tastes, Store(spark, root).products)


def main(argv: list[str]) -> None:
    from storefloor.session import build_session

    name, root, out = argv[0], argv[1], argv[2]
    spark = build_session(f"storefloor-{name}")
    globals()[name](spark, root).write.mode("errorifexists").parquet(out)


if __name__ == "__main__":
    main(sys.argv[1:])
