"""Foot traffic from smart-bag readings: density cells, heatmaps and visitor reach.

Readings are counted per cell first (a partial aggregation in every task, so a customer
with a tenth of all readings costs no more than others), and grids are only made dense at
the very end, from at most 400 cells per customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefloor.functions.grid import dense_grid, floor_bin

# Customer id under which the whole-store grid is stored.
STORE_ID = "CUST-00000"
# Sketch size for approximate distinct counts: 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14


def binned_readings(positions: DataFrame) -> DataFrame:
    """Distinct readings on the floor with their cell."""
    return (positions.dropDuplicates()
                     .select("customer_id", "session_id", "timestamp",
                             floor_bin("x").alias("x_bin"), floor_bin("y").alias("y_bin"))
                     .filter(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull()))


def floor_density_cells(positions: DataFrame) -> DataFrame:
    """Store-wide readings per non-empty cell."""
    return (binned_readings(positions).groupBy("x_bin", "y_bin")
                                      .agg(F.count(F.lit(1)).alias("points")))


def _bin_sql(c: str) -> str:
    return f"CAST(greatest(ceil({c} / 0.5) - 1, 0) AS INTEGER)"


BINNED_READINGS_SQL = f"""
SELECT customer_id, {_bin_sql('x')} AS x_bin, {_bin_sql('y')} AS y_bin
FROM (SELECT DISTINCT * FROM bag_positions) d
WHERE x BETWEEN 0 AND 10 AND y BETWEEN 0 AND 10
"""

FLOOR_DENSITY_CELLS_SQL = f"""
SELECT x_bin, y_bin, count(*) AS points FROM ({BINNED_READINGS_SQL}) b GROUP BY 1, 2
"""


def customer_cells(positions: DataFrame) -> DataFrame:
    """Readings per customer and cell."""
    return (binned_readings(positions).groupBy("customer_id", "x_bin", "y_bin")
                                      .agg(F.count(F.lit(1)).alias("points")))


def heatmaps(positions: DataFrame, store_id: str = STORE_ID) -> DataFrame:
    """One dense 20 x 20 grid per customer plus the whole-store grid (``is_global``)."""
    per_customer = customer_cells(positions).withColumn("is_global", F.lit(False))
    store = (per_customer.groupBy("x_bin", "y_bin").agg(F.sum("points").alias("points"))
                         .select(F.lit(store_id).alias("customer_id"), "x_bin", "y_bin",
                                 "points", F.lit(True).alias("is_global")))
    cells = per_customer.unionByName(store)
    return (cells.groupBy("customer_id", "is_global")
                 .agg(F.collect_list(F.struct("x_bin", "y_bin", "points")).alias("_cells"),
                      F.sum("points").cast("bigint").alias("points"))
                 .select("customer_id", "is_global", dense_grid(F.col("_cells")).alias("heatmap"),
                         "points"))


HEATMAPS_SQL = f"""
WITH b AS ({BINNED_READINGS_SQL}),
c AS (SELECT customer_id, false AS is_global, x_bin, y_bin, count(*) AS n FROM b GROUP BY 1, 2, 3, 4
      UNION ALL
      SELECT 'CUST-00000', true, x_bin, y_bin, count(*) FROM b GROUP BY 3, 4),
m AS (SELECT customer_id, is_global, map_from_entries(list(struct_pack(k := y_bin * 20 + x_bin, v := n))) AS mp,
             sum(n) AS points FROM c GROUP BY 1, 2)
SELECT customer_id, is_global,
       list_transform(range(20), lambda y: list_transform(range(20),
           lambda x: CAST(coalesce(mp[y * 20 + x], 0) AS DOUBLE))) AS heatmap,
       CAST(points AS BIGINT) AS points
FROM m
"""


def latest_snapshots(snapshots: DataFrame, earliest: bool = False) -> DataFrame:
    """Each customer's newest stored heatmap (by ``snapshot_at``), or the oldest one."""
    pick = F.min_by if earliest else F.max_by
    return (snapshots.groupBy("customer_id")
                     .agg(pick(F.struct("is_global", "heatmap", "points"), "snapshot_at")
                          .alias("_s"))
                     .select("customer_id", "_s.is_global", "_s.heatmap", "_s.points"))


def grid_cells(heatmaps: DataFrame) -> DataFrame:
    """Back from dense grids to one row per non-empty cell: customer_id, x_bin, y_bin,
    points."""
    rows = heatmaps.select("customer_id", F.posexplode("heatmap").alias("y_bin", "_row"))
    cells = rows.select("customer_id", "y_bin", F.posexplode("_row").alias("x_bin", "points"))
    return (cells.filter(F.col("points") != 0)
                 .select("customer_id", "x_bin", "y_bin", F.col("points").cast("bigint")))


def heatmap_json(heatmap: F.Column) -> F.Column:
    """A grid as JSON text (``[[...], ...]``), the stored snapshot format."""
    return F.to_json(heatmap)


def customers_with_activity(positions: DataFrame, events: DataFrame) -> DataFrame:
    """Customers seen on the floor or at the mirror, with distinct visits in each source."""
    seen = (positions.select("customer_id", "session_id", F.lit("floor").alias("_src"))
            .unionByName(events.select("customer_id", "session_id",
                                       F.lit("mirror").alias("_src")))
            .filter(F.col("customer_id") != "Unknown")
            .distinct())
    return (seen.groupBy("customer_id")
                .agg(F.count_if((F.col("_src") == "floor") & F.col("session_id").isNotNull())
                     .alias("floor_sessions"),
                     F.count_if((F.col("_src") == "mirror") & F.col("session_id").isNotNull())
                     .alias("emotion_sessions")))


CUSTOMERS_WITH_ACTIVITY_SQL = """
WITH ids AS (SELECT customer_id FROM bag_positions UNION SELECT customer_id FROM emotion_events)
SELECT i.customer_id,
       (SELECT count(DISTINCT session_id) FROM bag_positions b WHERE b.customer_id = i.customer_id) AS floor_sessions,
       (SELECT count(DISTINCT session_id) FROM emotion_events e WHERE e.customer_id = i.customer_id) AS emotion_sessions
FROM ids i WHERE i.customer_id <> 'Unknown'
"""


def approx_daily_visitors(positions: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct customers on the floor per calendar day (HLL sketches)."""
    return (positions.groupBy(F.to_date("timestamp").alias("date"))
                     .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k))
                          .alias("visitors")))


def buyer_sketches(lines: DataFrame, items: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """A mergeable distinct-buyer sketch per product, for reach over any span of history."""
    sold = lines.select("item_id", "customer_id").join(
        items.select("item_id", "product_id"), "item_id", "left")
    return (sold.filter(F.col("product_id").isNotNull()).groupBy("product_id")
                .agg(F.hll_sketch_agg("customer_id", lg_k).alias("buyers_sketch")))


def approx_product_buyers(lines: DataFrame, items: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    return buyer_sketches(lines, items, lg_k).select(
        "product_id", F.hll_sketch_estimate("buyers_sketch").alias("buyers"))


def area_readings(positions: DataFrame, areas: DataFrame) -> DataFrame:
    """Bag readings that lie in a display area, with the area and how long they last (``micros``).

    A reading lasts until the next one of its visit and counts for the area where it lies; the
    last one lasts no time. An area holds its upper edges but not its lower ones, except at the
    edge of the floor.
    """
    visit = Window.partitionBy("session_id").orderBy("timestamp", "x", "y")
    lasting = F.lead(F.unix_micros("timestamp")).over(visit) - F.unix_micros("timestamp")
    readings = (positions.filter("session_id is not null").dropDuplicates()
                .select("session_id", "customer_id", "timestamp", "x", "y",
                        F.coalesce(lasting, F.lit(0)).alias("micros")))

    def within(axis: str) -> Column:
        low, high = F.col(f"{axis}_min"), F.col(f"{axis}_max")
        return ((F.col(axis) > low) | ((F.col(axis) == 0) & (low == 0))) & (F.col(axis) <= high)

    return readings.join(areas.dropDuplicates(["area"]), within("x") & within("y"))


def stays(positions: DataFrame, areas: DataFrame) -> DataFrame:
    """Time that each visit spent in each display area, and when it was last there."""
    return area_readings(positions, areas).groupBy("customer_id", "session_id", "area").agg(
        F.sum("micros").alias("micros"), F.max("timestamp").alias("last"))


def dwell_by_zone(positions: DataFrame, areas: DataFrame) -> DataFrame:
    """Seconds that customers spend in each display area, with its visits and customers.
    Areas without readings are listed with zeros."""
    spent = (area_readings(positions, areas).groupBy("area")
             .agg(F.sum("micros").alias("micros"), F.count_distinct("session_id").alias("visits"),
                  F.count_distinct("customer_id").alias("customers")))
    return areas.select("area").distinct().join(spent, "area", "left").select(
        "area", (F.coalesce("micros", F.lit(0)) / 1e6).alias("seconds"),
        F.coalesce("visits", F.lit(0)).alias("visits"),
        F.coalesce("customers", F.lit(0)).alias("customers"))


DWELL_BY_ZONE_SQL = """
WITH readings AS (
  SELECT session_id, customer_id, x, y,
         coalesce(epoch_us(lead("timestamp") OVER (PARTITION BY session_id
                                                   ORDER BY "timestamp", x, y))
                  - epoch_us("timestamp"), 0) AS micros
  FROM (SELECT DISTINCT * FROM bag_positions WHERE session_id IS NOT NULL))
SELECT a.area, coalesce(sum(r.micros), 0) / 1e6 AS seconds,
       count(DISTINCT r.session_id) AS visits, count(DISTINCT r.customer_id) AS customers
FROM (SELECT DISTINCT * FROM floor_areas) a LEFT JOIN readings r
  ON (r.x > a.x_min OR (r.x = 0 AND a.x_min = 0)) AND r.x <= a.x_max
 AND (r.y > a.y_min OR (r.y = 0 AND a.y_min = 0)) AND r.y <= a.y_max
GROUP BY a.area
"""
