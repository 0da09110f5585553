"""Nightly refresh: profiles, offers, prices and heatmaps from the stored history.

The sales fact is built once and written to the shared folder, so the segment fit, the
profiles, the offers and the demand model all read the same materialised rows instead of
re-joining the history (and a lost executor does not send the work back to the raw scans).
Profiles, offers and the repriced catalogue become new versions of their tables (readers
switch to them, nothing is deleted); heatmap snapshots are appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefloor.operators import customers as cust
from storefloor.operators import floor, sales
from storefloor.plans import demand as dem
from storefloor.plans import offers as offplan
from storefloor.plans import segmentation as seg
from storefloor.session import checkpoint_dir, model_dir, work_dir
from storefloor.sources.tables import Store
from storefloor.sources.warehouse import current_version, write_version


def full_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the refresh into ``target`` (default: a new shared folder); one row per table
    written, with its row count."""
    checkpoint_dir(spark)
    out = (target or work_dir(spark, "refresh")).rstrip("/")
    store = Store(spark, root)
    fact_path = work_dir(spark, "sales-fact")
    sales.sales_fact(store.purchase_lines, store.stock_items, store.products,
                     store.purchases).write.mode("errorifexists").parquet(fact_path)
    fact = spark.read.parquet(fact_path)

    model = seg.fit_or_load(spark, fact, model_dir(spark, "segments", root))
    features = cust.customer_features(fact)
    write_version(spark, seg.customer_profiles(model, fact), f"{out}/profiles")
    profiles = current_version(spark, f"{out}/profiles")
    segments = seg.segment_profiles(spark, model, features, profiles)
    top = seg.segment_top_products(fact, profiles)

    def stage(ranked: DataFrame) -> DataFrame:
        path = work_dir(spark, "ranked-offers")
        ranked.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    offers = offplan.personalised_offers(profiles, segments, top, store.stock_items,
                                         store.products, stage=stage)
    write_version(spark, offers, f"{out}/offers")

    daily_path = work_dir(spark, "daily-demand")
    sales.daily_demand(fact).write.mode("errorifexists").parquet(daily_path)
    daily = spark.read.parquet(daily_path)
    demand_model = dem.fit_or_load(daily, model_dir(spark, "demand", root))
    prices = dem.optimise_prices(demand_model, daily, store.products)
    write_version(spark, dem.reprice(store.products, prices), f"{out}/products")

    (floor.heatmaps(store.bag_positions).withColumn("snapshot_at", F.current_timestamp())
          .write.mode("append").parquet(f"{out}/heatmaps"))

    tables = {t: current_version(spark, f"{out}/{t}") for t in ("profiles", "offers", "products")}
    tables["heatmaps"] = spark.read.parquet(f"{out}/heatmaps")
    counts = [df.select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows"))
              for t, df in tables.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
