"""Declared schemas of the stored collections.

Every read uses one of these, never an inferred schema: a missing field then
reads as null and a typed downstream step decides what it means.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

HOUSE_DETAIL_COLUMNS = [
    "_id",
    "title",
    "link",
    "estateExtId",
    "estateName",
    "gmtCreated",
    "price",
    "city",
    "houseType",
    "area",
    "floor",
]
HOUSE_DETAIL = T.StructType([T.StructField(c, _S) for c in HOUSE_DETAIL_COLUMNS])

ESTATE_DETAIL = T.StructType(
    [T.StructField(c, _S) for c in ["name", "district", "address", "estateExtId", "houseLink"]]
)

TREND_POINT = T.StructType([T.StructField("date", _S), T.StructField("price", T.DoubleType())])
ESTATE_TREND = T.StructType(
    [
        T.StructField("_id", _S),
        T.StructField("estateName", _S),
        T.StructField("estateExtId", _S),
        T.StructField("trends", T.ArrayType(TREND_POINT)),
    ]
)

DETAIL_EXPORT = T.StructType(
    [
        T.StructField("fileName", _S),
        T.StructField("lineNo", T.LongType()),
        T.StructField("receivedAt", T.TimestampType()),
        T.StructField("value", _S),
    ]
)

# Current listings as stored: the observation fields with time and price as
# text, plus an estate object id that the crawler never fills.
CURRENT_COLUMNS = [
    "title",
    "link",
    "estateId",
    "estateExtId",
    "estateName",
    "gmtCreated",
    "price",
    "city",
    "houseType",
    "area",
    "floor",
]
CURRENT_LISTINGS = T.StructType([T.StructField(c, _S) for c in CURRENT_COLUMNS])

LISTING_TREND_POINT = T.StructType(
    [T.StructField("date", T.TimestampType()), T.StructField("price", _S)]
)
LISTING_TRENDS = T.StructType(
    [
        T.StructField("title", _S),
        T.StructField("houseLink", _S),
        T.StructField("trendSize", T.IntegerType()),
        T.StructField("trend", T.ArrayType(LISTING_TREND_POINT)),
    ]
)

# What readers of the listing trends are pointed to: the published run days.
PUBLISHED_DAYS = T.StructType([T.StructField("run_date", _S), T.StructField("path", _S)])

# Weekly attention that listing pages drew.
LISTING_INTEREST = T.StructType(
    [
        T.StructField("link", _S),
        T.StructField("weekStart", T.DateType()),
        *[T.StructField(c, T.LongType()) for c in ["views", "saves", "viewings"]],
    ]
)

# Homes advertised on a partner's site.
PARTNER_LISTINGS = T.StructType(
    [T.StructField(c, _S) for c in ["link", "title", "estateName", "city", "houseType", "area", "floor", "price"]]
)
