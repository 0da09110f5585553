"""Derived text labels and timestamp parsing.

* An email address from a customer name: lower-cased, spaces turned into dots, at a domain.
* A product name from its gender, category and fabric: ``Women's Coat Wool``.
* A product description from category, fabric and season:
  ``Coat in wool, to wear in winter.``
  Unknown parts are left out of both.
* Timestamps written as a date only, to the second, or ISO with microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp text forms the store's clients have written, tried in this order.
TIMESTAMP_FORMATS = ["yyyy-MM-dd HH:mm:ss.SSSSSS", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                     "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def email_from_name(name: Column | str, domain: str = "mail.example") -> Column:
    return F.concat(F.replace(F.lower(_c(name)), F.lit(" "), F.lit(".")), F.lit(f"@{domain}"))


def product_name(gender: Column | str, category: Column | str, fabric: Column | str) -> Column:
    who = F.when(_c(gender) == "F", F.lit("Women's")).when(_c(gender) == "M", F.lit("Men's"))
    return F.concat_ws(" ", who, _c(category), _c(fabric))


def product_description(category: Column | str, fabric: Column | str,
                        season: Column | str) -> Column:
    return F.concat(F.coalesce(_c(category), F.lit("Garment")),
                    F.coalesce(F.concat(F.lit(" in "), F.lower(_c(fabric))), F.lit("")),
                    F.coalesce(F.concat(F.lit(", to wear in "), F.lower(_c(season))), F.lit("")),
                    F.lit("."))


def parse_timestamp(text: Column | str) -> Column:
    """The first of ``TIMESTAMP_FORMATS`` that parses the text, else null."""
    return F.coalesce(*[F.try_to_timestamp(_c(text), F.lit(f)) for f in TIMESTAMP_FORMATS])
