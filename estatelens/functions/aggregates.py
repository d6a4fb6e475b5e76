"""Aggregate expressions shared by the price-per-square-metre reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.functions.parsing import PRICE_UNIT_YUAN


def unit_price_of_sums(
    price: str = "price", area_m2: str = "area_m2", ok: str = "area_ok"
) -> Column:
    """Yuan per m² of a group, as a ratio of sums.

    Rows whose area is malformed (``ok`` false) enter neither sum; a null area
    has already been turned into 0 m² and its price still counts.  Both sums are
    exact decimals; the ratio is a double and is null when the area sum is 0 or
    nothing was summed.  Both are ordinary ``sum`` aggregates, so Spark combines
    them map-side before any shuffle.
    """
    sum_price = F.sum(F.when(F.col(ok), F.col(price)))
    sum_area = F.sum(F.when(F.col(ok), F.col(area_m2)))
    return F.when(
        sum_area != 0,
        sum_price.cast("double") * F.lit(float(PRICE_UNIT_YUAN)) / sum_area.cast("double"),
    )
