"""Loading, exporting and rewriting the store's tables.

* Raw customer and product files are read with declared schemas (never inferred), the
  plaintext password column is dropped at the door, and typed tables replace the old ones.
* Delimited exports use the store's dialect: ``;`` separators, a header, UTF-8, quotes only
  where a field needs them, and spaces kept exactly. An empty text is written in quotes and a
  null without, so both come back as they were.
* Rewrites never touch the files a reader may have open: each rewrite is a new version
  folder ``v=<n>`` under the table root, and readers take the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from storefloor.sources.tables import SCHEMAS, SECRET_COLUMNS

# The store's delimited-file dialect.
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CUSTOMER_COLUMNS = ["customer_id", "name", "email", "gender"]


def read_source(spark: SparkSession, path: str, table: str, fmt: str = "csv") -> DataFrame | None:
    """Read a raw source file of ``table`` with its declared schema; ``None`` if missing."""
    reader = spark.read.schema(SCHEMAS[table])
    try:
        df = (reader.options(**CSV_OPTIONS).csv(path) if fmt == "csv" else reader.parquet(path))
        df.schema  # resolve the path now so a missing file is reported here
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    secret = SECRET_COLUMNS.get(table)
    return df.drop(*secret) if secret else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there are files at ``path``; a storage fault is raised, not taken for absence."""
    try:
        spark.read.text(path).schema
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        raise
    return True


def typed_customers(customer_master: DataFrame) -> DataFrame:
    """One row per customer id (repeated rows are copies), without the password."""
    cols = [c for c in CUSTOMER_COLUMNS if c in customer_master.columns]
    return customer_master.select(*cols).dropDuplicates(["customer_id"])


def load_warehouse(spark: SparkSession, customer_source: str, product_source: str,
                   target_root: str, fmt: str = "csv") -> dict[str, str]:
    """Load customers and products into typed tables under ``target_root``.

    Each load is a new version of its table (see ``write_version``), so it replaces the
    previous one for readers without deleting it. A missing source is skipped and its
    previous table stays current. Returns the table folders written.
    """
    written = {}
    customers = read_source(spark, customer_source, "customer_master", fmt)
    if customers is not None:
        path = f"{target_root.rstrip('/')}/customers"
        write_version(spark, typed_customers(customers), path)
        written["customers"] = path
    products = read_source(spark, product_source, "products", fmt)
    if products is not None:
        path = f"{target_root.rstrip('/')}/products"
        write_version(spark, products, path)
        written["products"] = path
    return written


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` in the store's delimited dialect (one file per partition) to a new
    folder; an existing folder is never overwritten."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files of :func:`write_delimited`; empty texts, which are quoted, stay apart from
    nulls, which are not, because no text is read as null."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", "\u0000")
                 .csv(path))


# --- versioned rewrites -----------------------------------------------------------------------

VERSION = "v"


def current_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of a versioned table (the version column removed)."""
    versions = spark.read.parquet(root)
    newest = versions.select(F.max(VERSION)).scalar()
    return versions.filter(F.col(VERSION) == newest).drop(VERSION)


def next_version(spark: SparkSession, root: str) -> int:
    if not path_exists(spark, root):
        return 1
    return (spark.read.parquet(root).select(F.max(VERSION)).first()[0] or 0) + 1


def write_version(spark: SparkSession, df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table at ``root``; older versions stay
    readable until they are retired."""
    version = next_version(spark, root)
    _write_into(df, root, version)
    return version


def _write_into(df: DataFrame, root: str, version: int) -> None:
    """Add rows to one version. Its folder is named here: a write that finds the folders from a
    column sorts every task's rows first, in memory that grows with the table."""
    df.write.mode("append").parquet(f"{root.rstrip('/')}/{VERSION}={version}")


def append_batch(table: DataFrame, batch: DataFrame) -> DataFrame:
    """A table with a new batch of rows, aligned by column name; missing columns are null
    and repeated rows are kept."""
    return table.unionByName(batch, allowMissingColumns=True)


def save_table(spark: SparkSession, df: DataFrame, root: str, if_exists: str = "replace") -> None:
    """Write ``df`` as the versioned table at ``root``.

    ``replace`` makes it a new version; ``append`` adds its rows to the current version;
    ``fail`` refuses when the table exists. Nothing is ever deleted.
    """
    current = next_version(spark, root) - 1
    if if_exists == "fail" and current > 0:
        raise FileExistsError(root)
    if if_exists == "append" and current > 0:
        _write_into(df, root, current)
        return
    write_version(spark, df, root)
