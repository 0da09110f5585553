"""Declared schemas of the store tables and their Parquet scans.

Tables live as ``<root>/<name>.parquet``. Every scan uses the declared schema, so a job sees
the same types whatever wrote the files; timestamps are zone-less wall-clock times read
under the session zone (UTC). Catalyst prunes the columns a job does not use and pushes its
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, I, B, TS = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                     T.BooleanType(), T.TimestampType())


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "customer_master": _schema(("customer_id", S), ("name", S), ("email", S), ("pass", S),
                               ("gender", S)),
    "products": _schema(("product_id", S), ("name", S), ("category", S), ("gender", S),
                        ("fabric", S), ("season", S), ("base_price", D), ("current_price", D),
                        ("cost", D), ("popularity", D), ("description", S), ("location", S),
                        ("url_image", S)),
    "stock_items": _schema(("item_id", S), ("product_id", S), ("rfid_tag", S), ("size", S),
                           ("current_location", S), ("times_tried", L), ("status", S)),
    "purchases": _schema(("purchase_id", S), ("customer_id", S), ("session_id", S),
                         ("total_amount", D), ("timestamp", TS)),
    "purchase_lines": _schema(("purchase_id", S), ("item_id", S), ("customer_id", S),
                              ("recommendation_id", L), ("promotion_id", L), ("unit_price", D),
                              ("discount", D)),
    "bag_positions": _schema(("bag_id", S), ("customer_id", S), ("session_id", S), ("x", D),
                             ("y", D), ("timestamp", TS)),
    "emotion_samples": _schema(("camera_id", S), ("customer_id", S), ("session_id", S),
                               ("frame_no", L), ("ts", TS),
                               ("scores", T.MapType(S, D, True)), ("true_label", S)),
    "emotion_events": _schema(("emotion_id", L), ("customer_id", S), ("session_id", S),
                              ("dominant_label", S), ("group_label", S), ("emotions", S),
                              ("avg_window", D), ("timestamp", TS)),
    "face_sightings": _schema(("camera_id", S), ("visit_id", S), ("frame_no", L), ("ts", TS),
                              ("box_no", I), ("x1", I), ("y1", I), ("x2", I), ("y2", I),
                              ("frame_width", I), ("frame_height", I), ("pose", S),
                              ("sharpness", D), ("identity", S)),
    "face_vectors": _schema(("vector_id", L), ("role", S), ("identity", S),
                            ("embedding", T.ArrayType(T.FloatType(), True))),
    "cart_requests": _schema(("cart_id", S), ("line_no", I), ("customer_id", S),
                             ("session_id", S), ("product_id", S), ("size", S), ("action", S),
                             ("item_id", S), ("is_recom", B), ("is_prom", B), ("ts", TS)),
    "offers": _schema(("offer_kind", S), ("offer_id", L), ("customer_id", S), ("product_id", S),
                      ("weight", D), ("discount_percentage", D), ("created_at", TS)),
    "stock_receipts": _schema(("item_id", S), ("received_at", TS)),
    "floor_areas": _schema(("area", S), ("x_min", D), ("x_max", D), ("y_min", D), ("y_max", D)),
    # Deliveries as they come: raw text, and columns that the stored tables fill themselves.
    "till_sales": _schema(("purchase_id", S), ("item_id", S), ("customer_id", S), ("session_id", S),
                          ("unit_price", S), ("discount", S), ("sold_at", S)),
    "new_stock": _schema(("item_id", S), ("product_id", S), ("rfid_tag", S), ("size", S)),
}

# What a stored table takes for a column that a new row leaves out; null where nothing is declared.
DEFAULTS: dict[str, dict] = {
    "products": {"popularity": 0.0},
    "stock_items": {"times_tried": 0, "status": "Available"},
    "purchase_lines": {"discount": 0.0},
}

# The plaintext password column of the customer master; no job may carry it further.
SECRET_COLUMNS = {"customer_master": ("pass",)}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one store table with its declared schema, dropping secret columns."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    secret = SECRET_COLUMNS.get(name)
    return df.drop(*secret) if secret else df


def conform(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` in the form of the stored table ``name``: its columns in order, with their types.

    A column that ``rows`` lacks gets the table's default. Nulls that are there stay null.
    """
    defaults = DEFAULTS.get(name, {})
    return rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
        for f in SCHEMAS[name] if f.name not in SECRET_COLUMNS.get(name, ())])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A table without rows that has the declared columns."""
    return conform(spark.createDataFrame([], SCHEMAS[name]), name)


def stream_table(spark: SparkSession, source: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a store table as a stream of the Parquet files in ``source``, a folder or a pattern.

    Files that arrive later are picked up as later micro-batches, oldest first.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(source)
    secret = SECRET_COLUMNS.get(name)
    return df.drop(*secret) if secret else df


class Store:
    """Lazy accessor for the tables under one folder: ``Store(spark, root).purchase_lines``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
