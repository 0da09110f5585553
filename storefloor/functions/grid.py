"""The shop floor grid: a 10 m x 10 m floor read in 20 x 20 half-metre cells.

Bins are right-closed: a reading exactly on a grid line belongs to the cell below it, and
0 belongs to the first cell. Readings off the floor have no cell.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Floor size in metres and cells per side.
FLOOR_METRES = 10.0
CELLS = 20


def floor_bin(v: Column | str, lo: float = 0.0, hi: float = FLOOR_METRES,
              cells: int = CELLS) -> Column:
    """Cell index 0..cells-1 of a coordinate, or null off the floor."""
    c = F.col(v) if isinstance(v, str) else v
    step = (hi - lo) / cells
    idx = F.greatest(F.ceil((c - F.lit(lo)) / F.lit(step)) - 1, F.lit(0)).cast("int")
    return F.when(c.between(lo, hi), idx)


def _densify(size: int):
    @F.pandas_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
    def densify(keys: pd.Series, values: pd.Series) -> pd.Series:
        out = []
        for k, v in zip(keys, values):
            grid = np.zeros(size * size)
            grid[np.asarray(k, dtype=np.int64)] = np.asarray(v, dtype=np.float64)
            out.append(grid.reshape(size, size).tolist())
        return pd.Series(out)
    return densify


def dense_grid(cells: Column, size: int = CELLS) -> Column:
    """A ``size`` x ``size`` list of lists indexed ``[y][x]`` from an array of
    ``struct(x_bin, y_bin, points)`` cells; empty cells are 0.

    Counting stays in Spark; only the final scatter of at most ``size * size`` cells into a
    dense grid runs in an Arrow-batched pandas UDF, which is linear in the grid size
    (element-wise array lambdas would be interpreted row by row).
    """
    keys = F.transform(cells, lambda c: c["y_bin"] * size + c["x_bin"])
    values = F.transform(cells, lambda c: c["points"].cast("double"))
    return _densify(size)(keys, values)
