"""Face image quality: sharpness as the variance of the Laplacian of the grey image.

Images arrive as rows of raw pixels (``height``, ``width``, ``channels`` and row-major
``pixels`` bytes, RGB when there are three channels). The arithmetic runs in NumPy over
Arrow batches inside Spark tasks; each row is one image, so memory is one batch of images.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Luma weights of red, green and blue (ITU-R BT.601), as used for grey conversion.
GREY_WEIGHTS = (0.299, 0.587, 0.114)

SHARPNESS_SCHEMA = T.StructType([T.StructField("image_id", T.StringType()),
                                 T.StructField("sharpness", T.DoubleType())])


def grey(pixels: bytes, height: int, width: int, channels: int) -> np.ndarray:
    img = np.frombuffer(pixels, dtype=np.uint8).reshape(height, width, channels).astype(np.float64)
    if channels == 1:
        return img[:, :, 0]
    r, g, b = (img[:, :, i] for i in range(3))
    return np.rint(GREY_WEIGHTS[0] * r + GREY_WEIGHTS[1] * g + GREY_WEIGHTS[2] * b)


def laplacian_variance(gray: np.ndarray) -> float:
    """Population variance of the 4-neighbour Laplacian, borders mirrored without repeating
    the edge pixel."""
    if gray.size == 0:
        return 0.0
    mode = "reflect" if min(gray.shape) > 1 else "edge"
    p = np.pad(gray, 1, mode=mode)
    lap = p[:-2, 1:-1] + p[2:, 1:-1] + p[1:-1, :-2] + p[1:-1, 2:] - 4.0 * p[1:-1, 1:-1]
    return float(lap.var())


def _sharpness(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        values = [laplacian_variance(grey(p, h, w, c)) for p, h, w, c in
                  zip(pdf["pixels"], pdf["height"], pdf["width"], pdf["channels"])]
        yield pd.DataFrame({"image_id": pdf["image_id"].astype(str), "sharpness": values})


def image_sharpness(images: DataFrame) -> DataFrame:
    """Sharpness of every image row (``image_id``, ``height``, ``width``, ``channels``,
    ``pixels``)."""
    return images.select("image_id", "height", "width", "channels", "pixels").mapInPandas(
        _sharpness, SHARPNESS_SCHEMA)
