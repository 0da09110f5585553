"""Demand model and price optimisation.

The demand model is a boosted regression of daily units sold per product on the product's
attributes and prices (MLlib gradient-boosted trees in one ``PipelineModel`` that also prepares
the features, so their order can never drift). Trees only see which range a number falls in, so
the ranges are cut first and days alike in all features become one weighted row with their mean:
for squared errors this gives the same trees from fewer rows. An update continues boosting on a
newer batch: further trees are fitted to the saved model's residuals and added to its output.

Prices are chosen from a ten-point grid per product: the whole grid (ten rows per product)
is scored in one pass and the most profitable point kept with a grouped ``max_by``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefloor.sources.warehouse import path_exists

CATEGORICAL = ["name", "category", "gender", "fabric", "season"]
NUMERIC = ["mean_unit_price", "cost", "popularity", "base_price"]
TARGET = "units_sold"
ROUNDS, RATE, DEPTH = 200, 0.1, 5
UPDATE_ROUNDS, UPDATE_RATE = 100, 0.05
# Price grid: this many evenly spaced points from LOW to HIGH times the base price.
GRID_POINTS, GRID_LOW, GRID_HIGH = 10, 0.8, 1.2


def _training_rows(daily: DataFrame) -> DataFrame:
    cols = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in CATEGORICAL]
    nums = [F.col(c).cast("double").alias(c) for c in NUMERIC]
    return daily.select("date", "product_id", F.col(TARGET).cast("double").alias("label"),
                        *cols, *nums)


INDEXED = [f"{c}_ix" for c in CATEGORICAL]
FILLED = [f"{c}_filled" for c in NUMERIC]
RANGES = [f"{c}_range" for c in NUMERIC]


def _borders(rows: DataFrame, column: str, ranges: int) -> list[float]:
    """Where a numeric column is cut: halfway between its values if there are at most ``ranges``
    of them, else where each range holds about as many rows."""
    present = rows.select(column).filter(~F.isnan(column))
    values = sorted(r[0] for r in present.distinct().limit(ranges + 1).collect())
    if len(values) <= ranges:
        inner = [(low + high) / 2 for low, high in zip(values, values[1:])]
    else:
        inner = rows.approxQuantile(column, [k / ranges for k in range(1, ranges)], 0.001)
    return [-math.inf, *sorted({b for b in inner if math.isfinite(b)} or {0.0}), math.inf]


def _features(rows: DataFrame, ranges: int):
    """Numbers for the categories and, for each numeric column, which range it falls in."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import Bucketizer, Imputer, StringIndexer, VectorAssembler

    # Missing costs or popularity take the training median.
    filled = Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=INDEXED, handleInvalid="keep"),
        Imputer(inputCols=NUMERIC, outputCols=FILLED, strategy="median")]).fit(rows)
    known = filled.transform(rows)
    cuts = Bucketizer(splitsArray=[_borders(known, c, ranges) for c in FILLED], inputCols=FILLED,
                      outputCols=RANGES, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*INDEXED, *RANGES], outputCol="features",
                                handleInvalid="keep")
    return PipelineModel([*filled.stages, cuts, assembler])


def alike_days(prepared: DataFrame, label: str = "label") -> DataFrame:
    """One row for all days alike in every feature: mean ``label`` and their number, ``weight``."""
    return prepared.groupBy(*INDEXED, *RANGES).agg(
        F.first("features").alias("features"), F.avg(label).alias("label"),
        F.count(F.lit(1)).cast("double").alias("weight"))


def _max_bins(rows: DataFrame) -> int:
    widest = rows.agg(*[F.count_distinct(c) for c in CATEGORICAL]).first()
    return max(32, max(widest) + 2)


# Training rows per task: boosting runs several small Spark jobs per round, so tasks over
# small slices cost more in scheduling than they save in parallel work.
ROWS_PER_TASK = 100_000


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` kept for as long as one fit needs them."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _boost(rows: DataFrame, label: str, rounds: int, rate: float, depth: int = DEPTH,
           seed: int = 42):
    """A pipeline of features and boosted trees fitted to ``label``."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.regression import GBTRegressor

    with _cached(rows) as rows:
        bins = _max_bins(rows)
        features = _features(rows, bins)
        prepared = features.transform(rows)
        with _cached(alike_days(prepared, label).select("features", "label", "weight")) as days:
            count = days.count()
            if count < bins:  # trees need a row for each category
                days = prepared.select("features", F.col(label).alias("label"),
                                       F.lit(1.0).alias("weight"))
            tasks = min(rows.sparkSession.sparkContext.defaultParallelism,
                        math.ceil(count / ROWS_PER_TASK))
            trees = GBTRegressor(weightCol="weight", maxIter=rounds, stepSize=rate,
                                 maxDepth=depth, maxBins=bins, seed=seed)
            return PipelineModel([*features.stages, trees.fit(days.repartition(max(1, tasks)))])


def fit_demand(daily: DataFrame, rounds: int = ROUNDS, rate: float = RATE):
    """Fit the demand pipeline on ``daily_demand`` rows."""
    return _boost(_training_rows(daily), "label", rounds, rate)


def fit_or_load(daily: DataFrame, path: str, rounds: int = ROUNDS):
    """The saved demand model at ``path``, or a new fit saved there (reused as is)."""
    from pyspark.ml import PipelineModel

    if path_exists(daily.sparkSession, f"{path}/metadata"):
        return PipelineModel.load(path)
    model = fit_demand(daily, rounds)
    model.write().save(path)
    return model


def predict(model, daily: DataFrame, column: str = "predicted_units") -> DataFrame:
    scored = model.transform(_training_rows(daily))
    return scored.select("date", "product_id", F.col("label").cast("bigint").alias(TARGET),
                         F.col("prediction").alias(column))


class BoostedUpdate:
    """A saved demand model plus trees fitted to its residuals on a newer batch."""

    def __init__(self, base, residual):
        self.base = base
        self.residual = residual

    def transform(self, rows: DataFrame) -> DataFrame:
        before = self.base.transform(rows).withColumnRenamed("prediction", "_before")
        keep = [c for c in before.columns
                if c not in (*INDEXED, *FILLED, *RANGES, "features")]
        after = self.residual.transform(before.select(*keep))
        return after.withColumn("prediction", F.col("_before") + F.col("prediction"))

    def save(self, path: str) -> None:
        self.base.write().save(f"{path.rstrip('/')}/base")
        self.residual.write().save(f"{path.rstrip('/')}/residual")


def predict_both(updated: BoostedUpdate, batch: DataFrame) -> DataFrame:
    """Units predicted for each row of ``batch`` before and after an update."""
    scored = updated.transform(_training_rows(batch))
    return scored.select("date", "product_id", F.col("label").cast("bigint").alias(TARGET),
                         F.col("_before").alias("predicted_before"),
                         F.col("prediction").alias("predicted_after"))


def update_demand(model, batch: DataFrame, rounds: int = UPDATE_ROUNDS,
                  rate: float = UPDATE_RATE) -> BoostedUpdate:
    """Continue boosting ``model`` on ``batch`` with ``rounds`` more trees at ``rate``."""
    rows = _training_rows(batch)
    base = model.transform(rows).select(*rows.columns, F.col("prediction").alias("_before"))
    missed = base.withColumn("residual", F.col("label") - F.col("_before")).drop("_before")
    return BoostedUpdate(model, _boost(missed, "residual", rounds, rate))


def price_grid(products: DataFrame, points: int = GRID_POINTS, low: float = GRID_LOW,
               high: float = GRID_HIGH) -> DataFrame:
    """``points`` evenly spaced prices from ``low`` to ``high`` times the base price."""
    step = (high - low) / (points - 1)
    return products.withColumn("_step", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))) \
                   .withColumn("price", F.col("base_price") * (F.lit(low) + F.col("_step") * step))


def optimise_prices(model, daily: DataFrame, products: DataFrame) -> DataFrame:
    """Per product with sales history: the grid price maximising predicted profit."""
    sold = daily.select("product_id").distinct()
    catalogue = products.join(sold, "product_id", "left_semi")
    grid = price_grid(catalogue.select("product_id", *CATEGORICAL, "cost", "popularity",
                                       "base_price", F.col("current_price").alias("old_price")))
    rows = grid.select("product_id", "old_price", "_step", "price",
                       *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CATEGORICAL],
                       F.col("price").alias("mean_unit_price"),
                       *[F.col(c).cast("double") for c in ("cost", "popularity", "base_price")])
    scored = model.transform(rows).withColumn(
        "profit", F.col("prediction") * (F.col("price") - F.col("cost")))
    best = F.max_by(F.struct("price", "profit"), F.struct("profit", -F.col("_step")))
    return (scored.groupBy("product_id", "old_price").agg(best.alias("_b"))
                  .select("product_id", "old_price", F.col("_b.price").alias("best_price"),
                          F.col("_b.profit").alias("expected_profit")))


def reprice(products: DataFrame, prices: DataFrame) -> DataFrame:
    """The catalogue with ``current_price`` set to the chosen price where there is one."""
    chosen = prices.select("product_id", F.col("best_price").alias("_new"))
    return (products.join(chosen, "product_id", "left")
                    .withColumn("current_price", F.coalesce("_new", "current_price"))
                    .select(*products.columns))


def markdown_prices(products: DataFrame, markdowns: DataFrame) -> DataFrame:
    """``current_price = base_price * (1 - discount)`` from a per-product markdown list;
    products without a markdown go back to their base price."""
    d = markdowns.groupBy("product_id").agg(F.max("discount").alias("_d"))
    return (products.join(d, "product_id", "left")
                    .withColumn("current_price",
                                F.col("base_price") * (1 - F.coalesce("_d", F.lit(0.0))))
                    .select(*products.columns))
