"""Dated versions of listings: what every listing looked like on any past day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.parsing import parse_area, strip_space
from estatelens.operators.trends import ORDER

TRACKED_TEXTS = ["title", "estateName", "houseType", "floor"]
TRACKED = [*TRACKED_TEXTS, "area_m2", "price"]


def _changes(rows: DataFrame, *keys: str) -> DataFrame:
    """The first row of each key and those at which a tracked value changes, null values filled from earlier rows."""
    order = Window.partitionBy(*keys).orderBy(*ORDER)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = rows.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in TRACKED})
    state = F.struct(*TRACKED)
    return (
        filled.withColumns({"first": F.row_number().over(order) == 1, "same": state.eqNullSafe(F.lag(state).over(order))})
        .where("first or not same")
        .drop("first", "same")
    )


def listing_versions(listings: DataFrame) -> DataFrame:
    """One row per listing and version, valid from its first crawl to that of the next version.

    A value that a crawl did not read (null, empty or malformed) is that of the
    crawl before it.  Crawls are reduced to changes per listing and week first,
    and what is left of all weeks per listing: few rows are shuffled twice, and
    a listing crawled very often is spread over its weeks.
    """
    texts = [F.nullif(strip_space(c), F.lit("")).alias(c) for c in TRACKED_TEXTS]
    area = F.when(F.col("area").isNotNull(), parse_area("area"))
    rows = listings.where(F.col("link").isNotNull()).select(
        "link", *ORDER, F.date_trunc("week", "time").alias("week"), *texts, area.alias("area_m2"), "price"
    )
    starts = _changes(_changes(rows, "link", "week"), "link")
    history = Window.partitionBy("link").orderBy(*ORDER)
    return starts.select(
        "link",
        F.row_number().over(history).alias("version"),
        F.col("time").alias("valid_from"),
        F.lead("time").over(history).alias("valid_to"),
        *TRACKED,
    )
