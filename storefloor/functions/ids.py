"""The store's id formats: a prefix, a dash and a number padded to a minimum width.

``CUST-00001``, ``PRD-00001``, ``ITEM-0001``, ``BAG-00001``. The padding is a minimum, so
``ITEM-12345`` is a valid item id; numbers are parsed back only from ids of exactly that form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum digit counts of each id kind.
ID_WIDTHS = {"CUST": 5, "PRD": 5, "ITEM": 4, "BAG": 5}


def id_number(col: Column | str, prefix: str) -> Column:
    """The number in ``<prefix>-<digits>``, or null for any other text (or an overflow)."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, f"^{prefix}-([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def format_id(prefix: str, number: Column, width: int | None = None) -> Column:
    """``<prefix>-`` plus ``number`` zero-padded to at least ``width`` digits."""
    w = width or ID_WIDTHS.get(prefix, 1)
    return F.format_string(f"{prefix}-%0{w}d", number.cast("bigint"))
