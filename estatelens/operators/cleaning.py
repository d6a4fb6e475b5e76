"""Typing and projection of raw crawl observations.

``house_detail`` stores every field as text and holds redelivered copies of
the same document (same ``_id``, same content).  These operators type the
fields with the strict parsers of :mod:`estatelens.functions.parsing` and
either keep the rows that type cleanly or report why the others did not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions import parsing as P

PASS_THROUGH = ["title", "link", "estateExtId", "estateName", "city", "houseType", "area", "floor"]
LISTING_COLUMNS = [
    "_id",
    "title",
    "link",
    "estateExtId",
    "estateName",
    "time",
    "price",
    "city",
    "houseType",
    "area",
    "floor",
]
REJECT_REASONS = ["missing_price", "bad_price", "missing_time", "bad_time"]


def distinct_documents(raw: DataFrame) -> DataFrame:
    """One row per ``_id``: redelivered copies are identical, so any one serves."""
    return raw.dropDuplicates(["_id"])


def with_typed_fields(raw: DataFrame) -> DataFrame:
    """Add ``time`` and ``price`` parsed from ``gmtCreated`` and the price text.

    The raw ``price`` column is kept as ``price_text``.
    """
    return raw.withColumnRenamed("price", "price_text").select(
        "*",
        P.parse_crawl_time("gmtCreated").alias("time"),
        P.parse_price("price_text").alias("price"),
    )


def reject_reason() -> F.Column:
    """First reason a row cannot be typed, in a fixed order; null when it can.

    The price is examined before the time, and a null value is *missing* while
    any other unparsable value, empty text included, is *bad*.
    """
    return (
        F.when(F.col("price_text").isNull(), F.lit("missing_price"))
        .when(F.col("price").isNull(), F.lit("bad_price"))
        .when(F.col("gmtCreated").isNull(), F.lit("missing_time"))
        .when(F.col("time").isNull(), F.lit("bad_time"))
    )


def typed_listings(raw: DataFrame) -> DataFrame:
    """Rows whose price and crawl time both parse, without removing copies."""
    return (
        with_typed_fields(raw)
        .where(F.col("time").isNotNull() & F.col("price").isNotNull())
        .select(*LISTING_COLUMNS)
    )


def normalize_listings(raw: DataFrame) -> DataFrame:
    """Typed observations: one row per ``_id`` whose price and time both parse."""
    return distinct_documents(typed_listings(raw))


def with_reject_reasons(raw: DataFrame) -> DataFrame:
    """Typed fields plus ``reason``: why a row cannot be typed, null when it can."""
    return with_typed_fields(raw).withColumn("reason", reject_reason())


def rejected_documents(typed: DataFrame) -> DataFrame:
    """The rejects among rows of :func:`with_reject_reasons`, one per ``_id``."""
    value = (
        F.when(F.col("reason") == "bad_price", F.col("price_text"))
        .when(F.col("reason") == "bad_time", F.col("gmtCreated"))
    )
    return distinct_documents(
        typed.where(F.col("reason").isNotNull()).select("_id", "title", "reason", value.alias("value"))
    )


def listing_rejects(raw: DataFrame) -> DataFrame:
    """Every ``_id`` that cannot be typed, with the first reason and the raw value.

    Together with :func:`normalize_listings` it splits the distinct ids exactly.
    """
    return rejected_documents(with_reject_reasons(raw))


def normalize_crawl_times(raw: DataFrame) -> DataFrame:
    """Crawl times stored as text or as native dates, as one timestamp column."""
    return distinct_documents(
        raw.select(
            "_id",
            "gmtCreated",
            P.parse_crawl_time("gmtCreated").alias("time"),
            P.crawl_time_form("gmtCreated").alias("form"),
        )
    )


def with_area(df: DataFrame, area: str = "area") -> DataFrame:
    """Add ``area_m2`` (null area as 0, malformed as null) and ``area_ok``."""
    return df.withColumn("area_m2", P.parse_area(area)).withColumn("area_ok", P.area_ok(area))


def normalize_areas(raw: DataFrame) -> DataFrame:
    """Area text such as ``89.5平`` as square metres, malformed text flagged."""
    return with_area(distinct_documents(raw.select("_id", "area")))


def normalize_estates(estates: DataFrame) -> DataFrame:
    """The estate directory's standard fields, with the page link named ``link``."""
    return estates.select("name", "district", "address", "estateExtId", F.col("houseLink").alias("link"))


def export_listings(listings: DataFrame) -> DataFrame:
    """Typed listings in the stored document layout, time and price as text.

    ``estateId`` is the estate's object id in the document store, which the
    crawler never fills, so it is always null.
    """
    return listings.select(
        "title",
        "link",
        F.lit(None).cast("string").alias("estateId"),
        "estateExtId",
        "estateName",
        P.format_crawl_time("time").alias("gmtCreated"),
        P.price_as_text("price").alias("price"),
        "city",
        "houseType",
        "area",
        "floor",
    )


def price_observations(raw: DataFrame) -> DataFrame:
    """Every stored observation as a price point of its listing, price kept as text."""
    return distinct_documents(
        raw.select("_id", "link", "title", P.parse_crawl_time("gmtCreated").alias("time"), "price")
    )
