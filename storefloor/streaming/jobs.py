"""Structured Streaming jobs: live floor heatmaps, emotion peaks, mirror check-ins, daily figures.

Rows may arrive in any order and however late. Each micro-batch is added to a stored input,
partitioned by day, and whatever it touches - a session, a visit, a customer's day - is worked out
anew from all its rows with the batch rule. Results are never changed: those of a later batch
stand in for those of an earlier one. Each job writes three folders under ``out``:

* ``input``: the rows as they arrived;
* ``touched``: which keys each batch had rows of, and on which days;
* ``results``: what was found for these keys, with the number of the batch.

Progress is kept in the checkpoint folder. A batch that is repeated after a stop stores its rows
again; all rules count equal rows once, so it gives the same results. Nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefloor.operators import emotions, faces, floor
from storefloor.sources.tables import SCHEMAS, stream_table

DAY = "day"


def _revise(spark: SparkSession, table: str, keys: list[str], time: str, out: str,
            rule: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """What is done with a micro-batch: store it, then apply ``rule`` to all rows of its keys."""
    schema = T.StructType([*SCHEMAS[table], T.StructField(DAY, T.DateType())])

    def revise(batch: DataFrame, number: int) -> None:
        dated = batch.withColumn(DAY, F.to_date(time))
        dated.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(f"{out}/input")
        (dated.select(*{*keys, DAY}).distinct().withColumn("batch", F.lit(number))
              .write.mode("append").parquet(f"{out}/touched"))
        touched = spark.read.parquet(f"{out}/touched")
        now = touched.filter(F.col("batch") == number).select(*keys).distinct()
        # Days, unlike keys, are few: they choose the folders that are read.
        days = [r[0] for r in touched.join(now, keys, "left_semi").select(DAY).distinct().collect()]
        stored = spark.read.schema(schema).parquet(f"{out}/input").filter(F.col(DAY).isin(days))
        found = rule(stored.join(now, keys, "left_semi").select(*SCHEMAS[table].names))
        found.withColumn("batch", F.lit(number)).write.mode("append").parquet(f"{out}/results")

    return revise


def _follow(spark: SparkSession, source: str, table: str, keys: list[str], time: str, out: str,
            checkpoint: str, rule: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None,
            available_now: bool):
    rows = stream_table(spark, source, table, max_files_per_trigger)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _revise(spark, table, keys, time, out, rule))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _latest(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The results that stand: those of the last batch that touched their key."""
    last = spark.read.parquet(f"{out}/touched").groupBy(*keys).agg(F.max("batch").alias("batch"))
    return spark.read.parquet(f"{out}/results").join(last, [*keys, "batch"], "left_semi").drop("batch").distinct()


# --- live heatmaps ----------------------------------------------------------------------------

def heatmap_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep per-customer floor-cell counts up to date from arriving bag readings.

    Counts are kept by day, so a late reading costs no more than its customer's day.
    """
    def cells(readings: DataFrame) -> DataFrame:
        return (floor.binned_readings(readings)
                .groupBy("customer_id", F.to_date("timestamp").alias(DAY), "x_bin", "y_bin")
                .agg(F.count(F.lit(1)).alias("points")))

    return _follow(spark, source, "bag_positions", ["customer_id", DAY], "timestamp", out, checkpoint,
                   cells, max_files_per_trigger, available_now)


def heatmap_cells(spark: SparkSession, out: str) -> DataFrame:
    """Current readings per customer and floor cell."""
    return (_latest(spark, out, ["customer_id", DAY]).groupBy("customer_id", "x_bin", "y_bin")
            .agg(F.sum("points").alias("points")))


# --- emotion peaks ----------------------------------------------------------------------------

def emotion_peak_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Detect emotion peaks per customer session from arriving camera scores, and store each with
    the scores of the sample that set it off."""
    return _follow(spark, source, "emotion_samples", ["customer_id", "session_id"], "ts", out, checkpoint,
                   emotions.scored_peaks, max_files_per_trigger, available_now)


def peak_events(spark: SparkSession, out: str) -> DataFrame:
    """The peak events that stand, with their scores as JSON in ``emotions``."""
    return _latest(spark, out, ["customer_id", "session_id"])


# --- mirror check-ins -------------------------------------------------------------------------

def identity_confirmation_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Confirm who is at the mirror from arriving face sightings.

    Stores every confirmation of a visit; :func:`opened_sessions` resolves their tokens.
    """
    return _follow(spark, source, "face_sightings", ["visit_id"], "ts", out, checkpoint,
                   faces.confirmations, max_files_per_trigger, available_now)


def opened_sessions(spark: SparkSession, out: str, customers: DataFrame) -> DataFrame:
    """One opened session per confirmed visit: its first confirmation whose token resolves
    to a customer."""
    return faces.first_resolved(_latest(spark, out, ["visit_id"]), customers)


# --- daily figures ----------------------------------------------------------------------------

FIGURES = ["orders", "sales", "units", "happy", "frustrated", "received"]
FIGURE_TABLES = ["purchases", "purchase_lines", "emotion_events", "stock_receipts"]


def _noted(table: str, rows: DataFrame) -> DataFrame:
    """Rows of one of the four tables in one form: what they are about, their day, label and amount."""
    topic, key, time, label, amount = {
        "purchases": ("sale", "purchase_id", "timestamp", F.lit("order"), F.col("total_amount")),
        "purchase_lines": ("sale", "purchase_id", None, F.lit("line"), F.lit(None)),
        "emotion_events": ("mood", "emotion_id", "timestamp", F.lower(F.trim("group_label")), F.lit(None)),
        "stock_receipts": ("receipt", "item_id", "received_at", F.lit("receipt"), F.lit(None)),
    }[table]
    return rows.select(F.lit(topic).alias("topic"), F.col(key).cast("string").alias("key"),
                       F.to_date(time or F.lit(None).cast("timestamp")).alias("date"),
                       label.alias("label"), amount.cast("double").alias("amount"),
                       F.to_json(F.struct(*SCHEMAS[table].names)).alias("row"))


def _figures(noted: DataFrame) -> DataFrame:
    """Figures of each purchase, emotion event and received item by day, from distinct rows."""
    # Whole rows tell copies from others; their digests do so in a fraction of the memory.
    rows = noted.select("topic", "key", "date", "label", "amount", F.unhex(F.sha2("row", 256)).alias("row")).distinct()
    sales = (rows.filter("topic = 'sale'").groupBy("topic", "key")
                 .agg(F.min("date").alias("date"), F.max("amount").alias("sales"),
                      F.count_if(F.col("label") == "line").alias("units"))
                 .filter("date IS NOT NULL").withColumn("orders", F.lit(1)))
    others = rows.filter("topic != 'sale'").groupBy("topic", "key", "date").agg(
        F.count_if(F.col("label") == "happiness").alias("happy"),
        F.count_if(F.col("label") == "frustration").alias("frustrated"),
        F.count_if(F.col("label") == "receipt").alias("received"))
    return sales.unionByName(others, allowMissingColumns=True)


def daily_figures_stream(spark: SparkSession, sources: dict[str, str], out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the figures of each day up to date from four streams at once: purchases, their lines,
    emotion events and stock receipts (``sources``: table name to folder).

    A line may come before or after its purchase. The input is stored by batch; when a batch has
    rows of a purchase, only the batches that had others of it are read again. Read the figures
    with :func:`daily_figures` at any time.
    """
    keys = ["topic", "key"]

    def revise(batch: DataFrame, number: int) -> None:
        # The batch's folder is named here: finding it from a column would sort all rows first.
        batch.write.mode("append").parquet(f"{out}/input/batch={number}")
        stored = spark.read.parquet(f"{out}/input")
        now = stored.filter(F.col("batch") == number).select(*keys).distinct()
        earlier = [r[0] for r in stored.select(*keys, "batch").join(now, keys, "left_semi")
                                       .select("batch").distinct().collect()]
        touched = stored.filter(F.col("batch").isin(earlier)).join(now, keys, "left_semi")
        (_figures(touched).withColumn("batch", F.lit(number))
                          .write.mode("append").parquet(f"{out}/results"))

    arriving = [_noted(table, stream_table(spark, sources[table], table, max_files_per_trigger))
                for table in FIGURE_TABLES]
    writer = (reduce(DataFrame.unionByName, arriving).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(revise))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def daily_figures(spark: SparkSession, out: str) -> DataFrame:
    """The figures so far: a row for each date with a purchase, emotion event or stock receipt."""
    # A later batch with rows of the same purchase, or of the same item's receipts, has counted
    # all of them again.
    standing = (spark.read.parquet(f"{out}/results").groupBy("topic", "key", "date", "batch")
                .agg(*[F.max(name).alias(name) for name in FIGURES]))
    newest = F.max("batch").over(Window.partitionBy("topic", "key"))
    standing = standing.withColumn("_newest", newest).filter(F.col("batch") == F.col("_newest"))
    return standing.groupBy("date").agg(*[
        F.coalesce(F.sum(name), F.lit(0)).cast("double" if name == "sales" else "long").alias(name)
        for name in FIGURES])


DAILY_FIGURES_SQL = """
WITH p AS (SELECT purchase_id, CAST(min(timestamp) AS DATE) AS date, max(total_amount) AS sales
           FROM purchases GROUP BY 1),
l AS (SELECT purchase_id, count(*) AS units FROM (SELECT DISTINCT * FROM purchase_lines) x GROUP BY 1),
f AS (SELECT date, 1 AS orders, sales, coalesce(units, 0) AS units, 0 AS happy, 0 AS frustrated, 0 AS received
      FROM p LEFT JOIN l ON p.purchase_id = l.purchase_id
      UNION ALL
      SELECT CAST(timestamp AS DATE), 0, 0, 0, CAST(lower(trim(group_label)) = 'happiness' AS INTEGER),
             CAST(lower(trim(group_label)) = 'frustration' AS INTEGER), 0 FROM emotion_events
      UNION ALL
      SELECT CAST(received_at AS DATE), 0, 0, 0, 0, 0, 1 FROM (SELECT DISTINCT * FROM stock_receipts) x)
SELECT date, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(sales) AS DOUBLE) AS sales,
       CAST(sum(units) AS BIGINT) AS units, CAST(sum(happy) AS BIGINT) AS happy,
       CAST(sum(frustrated) AS BIGINT) AS frustrated, CAST(sum(received) AS BIGINT) AS received
FROM f GROUP BY 1
"""
