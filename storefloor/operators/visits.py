"""Shopping sessions, put together from every table that refers to one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_SESSION = ("NoSession", "Unknown")
NOBODY = "Unknown"


def shopping_sessions(purchases: DataFrame, requests: DataFrame, positions: DataFrame,
                      samples: DataFrame, events: DataFrame) -> DataFrame:
    """One row for each session that any table names, with its customer, times and purchases.

    ``customer_id`` is on most rows of the session (ties: the first in binary order); ``Unknown``
    stands only where no row names anybody else. A purchase at exactly midnight has only a date, so
    its time counts only if the session has nothing else. Repeated rows count once.

    Rows are added up for each session and customer first, so a long session is reduced in every
    task before it is shuffled.
    """
    def signals(table: DataFrame, time: str, exact=None) -> DataFrame:
        exact = F.lit(True) if exact is None else exact
        return table.filter(F.col("session_id").isNotNull() & ~F.col("session_id").isin(*NO_SESSION)).select(
            "session_id", "customer_id", F.col(time).alias("time"), exact.alias("exact"))

    orders = purchases.distinct()
    rows = (signals(orders, "timestamp", F.date_trunc("day", "timestamp") != F.col("timestamp"))
            .union(signals(requests.distinct(), "ts")).union(signals(positions.distinct(), "timestamp"))
            .union(signals(samples.dropDuplicates(["session_id", "frame_no"]), "ts"))
            .union(signals(events.distinct(), "timestamp")))
    timed = F.when(F.col("exact"), F.col("time"))
    named = rows.groupBy("session_id", "customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min(timed).alias("first"), F.max(timed).alias("last"),
        F.min("time").alias("first_day"), F.max("time").alias("last_day"))
    rank = F.struct(F.coalesce(F.col("customer_id") == NOBODY, F.lit(True)), -F.col("rows"), F.col("customer_id"))
    sessions = named.groupBy("session_id").agg(
        F.min_by("customer_id", rank).alias("customer_id"),
        F.coalesce(F.min("first"), F.min("first_day")).alias("started_at"),
        F.coalesce(F.max("last"), F.max("last_day")).alias("ended_at"))
    bought = orders.groupBy("session_id").agg(F.count_distinct("purchase_id").alias("purchases"))
    return sessions.join(bought, "session_id", "left").withColumn(
        "purchases", F.coalesce("purchases", F.lit(0).cast("long")))


SHOPPING_SESSIONS_SQL = """
WITH r AS (
  SELECT session_id, customer_id, "timestamp" AS t, "timestamp" = date_trunc('day', "timestamp") AS day_only
  FROM (SELECT DISTINCT * FROM purchases)
  UNION ALL SELECT session_id, customer_id, ts, false FROM (SELECT DISTINCT * FROM cart_requests)
  UNION ALL SELECT session_id, customer_id, "timestamp", false FROM (SELECT DISTINCT * FROM bag_positions)
  UNION ALL SELECT session_id, customer_id, ts, false FROM (SELECT DISTINCT * FROM emotion_samples)
  UNION ALL SELECT session_id, customer_id, "timestamp", false FROM (SELECT DISTINCT * FROM emotion_events)),
s AS (SELECT * FROM r WHERE session_id NOT IN ('NoSession', 'Unknown')),
c AS (SELECT session_id, customer_id FROM s GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY session_id
                                 ORDER BY customer_id = 'Unknown', count(*) DESC, customer_id) = 1),
t AS (SELECT session_id, coalesce(min(t) FILTER (WHERE NOT day_only), min(t)) AS started_at,
             coalesce(max(t) FILTER (WHERE NOT day_only), max(t)) AS ended_at FROM s GROUP BY 1)
SELECT c.session_id, c.customer_id, t.started_at, t.ended_at,
       (SELECT count(DISTINCT purchase_id) FROM purchases p WHERE p.session_id = c.session_id) AS purchases
FROM c JOIN t USING (session_id)
"""
