"""Spark session settings and the shared working folder.

The settings favour large inputs: adaptive execution re-plans joins and coalesces shuffle
partitions at run time, skewed join partitions are split, and broadcasts happen only when
Spark has measured a side below the threshold.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast only sides Spark has sized below 32 MB (statistics or a finished shuffle stage).
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "storefloor", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    ``master`` is left to the launcher when ``None`` (cluster submit); tests pass ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. When it is unset and Spark runs in local
    mode, a local folder is created and recorded in the session; on a cluster an unset value
    is an error, because a machine-local folder would not survive a lost executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="storefloor-")
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back, so that
    whatever is derived from it does not work it out again."""
    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def model_dir(spark: SparkSession, kind: str, source: str) -> str:
    """The shared folder where the model of ``kind`` trained on ``source`` is kept.

    The name is stable for a given source folder, so later jobs (and later runs) reuse the
    saved model instead of fitting it again.
    """
    work_dir(spark, "probe")
    base = spark.conf.get("spark.checkpoint.dir")
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/models/{kind}-{digest}"


def checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder (idempotent)."""
    if spark.sparkContext.getCheckpointDir():
        return
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        work_dir(spark, "checkpoint")
        base = spark.conf.get("spark.checkpoint.dir")
    spark.sparkContext.setCheckpointDir(base)
