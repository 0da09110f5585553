"""Column expressions that repair the store's dirty values.

Sizes are keyed by hand at the till and statuses by several clients, so both are compared
after trimming and case folding; checkout clients of one era wrote a money amount instead
of a discount fraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sizes in the order shelves and reports list them.
SIZES = ["S", "M", "L", "XL"]
# Product attribute vocabularies of the catalogue.
CATEGORIES = ["T-Shirt", "Sweater", "Pants", "Coat"]
FABRICS = ["Cotton", "Wool", "Polyester"]
SEASONS = ["Winter", "Summer", "All seasons"]


def clean_size(col: Column | str) -> Column:
    """Trim and upper-case a size: `` s`` -> ``S``, ``xl`` -> ``XL``."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def clean_status(col: Column | str) -> Column:
    """Trim and lower-case an item status: ``Available`` / ``sold `` -> ``available`` / ``sold``."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def is_available(status: Column | str = "status") -> Column:
    return clean_status(status) == F.lit("available")


def clean_label(col: Column | str) -> Column:
    """Trim and lower-case a free-text label (emotion groups)."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def discount_fraction(discount: Column | str = "discount",
                      unit_price: Column | str = "unit_price") -> Column:
    """A line discount as a fraction of the list price.

    Values above 1 are money amounts taken off ``unit_price`` (the price paid), so the
    fraction is ``amount / (unit_price + amount)``.
    """
    d = F.col(discount) if isinstance(discount, str) else discount
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return F.when(d > 1, F.try_divide(d, p + d)).otherwise(d)


def vocabulary_column(value: str) -> str:
    """Column-name slug of a vocabulary value: ``T-Shirt`` -> ``t_shirt``."""
    out = "".join(ch.lower() if ch.isalnum() else "_" for ch in value)
    return out.strip("_")
