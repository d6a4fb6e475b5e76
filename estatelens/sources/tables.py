"""Readers for the crawler's collections, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens import schemas
from estatelens.sources.storage import join_path, read_table


def table_location(folder: str, name: str) -> str:
    """Location of a collection exported as ``<folder>/<name>.parquet``."""
    return join_path(folder, f"{name}.parquet")


def read_house_detail(spark: SparkSession, location: str, fmt: str = "parquet", **options) -> DataFrame:
    """Crawl observations, every field as text."""
    return read_table(spark, location, schemas.HOUSE_DETAIL, fmt, **options)


def read_estate_detail(spark: SparkSession, location: str, fmt: str = "parquet", **options) -> DataFrame:
    """The estate directory."""
    return read_table(spark, location, schemas.ESTATE_DETAIL, fmt, **options)


def read_estate_trend(spark: SparkSession, location: str, fmt: str = "parquet", **options) -> DataFrame:
    """The stored estate price history, one document per estate."""
    return read_table(spark, location, schemas.ESTATE_TREND, fmt, **options)


def read_detail_export(spark: SparkSession, location: str, fmt: str = "parquet", **options) -> DataFrame:
    """Landed JSON-lines crawl increment, one row per text line."""
    return read_table(spark, location, schemas.DETAIL_EXPORT, fmt, **options)


def read_listing_interest(spark: SparkSession, location: str, fmt: str = "parquet", **options) -> DataFrame:
    """Weekly page views, saves and viewings of each listing."""
    return read_table(spark, location, schemas.LISTING_INTEREST, fmt, **options)


def read_partner_listings(spark: SparkSession, location: str, fmt: str = "parquet", **options) -> DataFrame:
    """Homes as a partner's site advertises them."""
    return read_table(spark, location, schemas.PARTNER_LISTINGS, fmt, **options)
