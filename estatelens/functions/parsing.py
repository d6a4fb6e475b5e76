"""Column expressions that type the crawler's text fields.

Every function here returns a Spark ``Column`` built only from built-in
expressions, so it runs inside whole-stage code generation and never leaves
the JVM.  Parsing is strict and total: a value either parses exactly or
becomes null, and the ``*_form`` / ``*_ok`` companions say which case applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Crawl time stored as text: exactly this layout, read in the session time zone.
CRAWL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CRAWL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Crawl time stored as a native date: {"$date": "<ISO-8601 instant with zone>"}.
NATIVE_DATE_PATH = "$['$date']"
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"
# A plain decimal number, optionally signed.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# Area units that may trail the number: square metres written as 平米 or 平.
AREA_UNIT_PATTERN = "(平米|平)$"
# Unicode white space, which includes the full-width space U+3000.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"

PRICE_TYPE = "decimal(18,4)"
AREA_TYPE = "decimal(18,4)"
# Listing prices are in units of 10,000 yuan; unit prices are in yuan per m².
PRICE_UNIT_YUAN = 10000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, ASCII and full-width alike."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def parse_text_time(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp; anything else is null."""
    c = _col(c)
    return F.when(
        c.rlike(CRAWL_TIME_PATTERN), F.try_to_timestamp(c, F.lit(CRAWL_TIME_FORMAT))
    )


def native_date_text(c: str | Column) -> Column:
    """The instant text inside ``{"$date": ...}``, or null for any other value."""
    c = _col(c)
    return F.when(c.startswith("{"), F.get_json_object(c, NATIVE_DATE_PATH))


def parse_native_time(c: str | Column) -> Column:
    """``{"$date": "<ISO instant>"}`` as a timestamp; anything else is null."""
    inner = native_date_text(c)
    return F.when(inner.rlike(ISO_INSTANT_PATTERN), inner.try_cast("timestamp"))


def parse_crawl_time(c: str | Column = "gmtCreated") -> Column:
    """Crawl time stored either as text or as a native date, as one timestamp."""
    return F.coalesce(parse_text_time(c), parse_native_time(c))


def crawl_time_form(c: str | Column = "gmtCreated") -> Column:
    """Which storage form the crawl time had: text, native, missing or bad."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(parse_text_time(c).isNotNull(), F.lit("text"))
        .when(parse_native_time(c).isNotNull(), F.lit("native"))
        .otherwise(F.lit("bad"))
    )


def parse_decimal(c: str | Column, dtype: str = PRICE_TYPE) -> Column:
    """Trimmed text read as a decimal number; units, words and empty text give null."""
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(dtype))


def parse_price(c: str | Column = "price") -> Column:
    """Asking price in units of 10,000 yuan, as ``decimal(18,4)``."""
    return parse_decimal(c, PRICE_TYPE)


def area_number(c: str | Column = "area") -> Column:
    """Area text without its unit, parsed; null when absent or malformed."""
    t = F.regexp_replace(strip_space(c), AREA_UNIT_PATTERN, "")
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(AREA_TYPE))


def parse_area(c: str | Column = "area") -> Column:
    """Floor area in m²: a null area counts as 0, malformed text is null."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(0).cast(AREA_TYPE)).otherwise(area_number(c))


def area_ok(c: str | Column = "area") -> Column:
    """True when the area is null or parses; false when it is malformed."""
    c = _col(c)
    return c.isNull() | area_number(c).isNotNull()


def price_as_text(c: str | Column = "price") -> Column:
    """A decimal price rendered the way the stored documents hold it: 500 -> '500.0'."""
    return _col(c).cast("double").cast("string")


def stored_price(c: str | Column = "price") -> Column:
    """The price behind :func:`price_as_text`, whose large and small values carry an exponent."""
    return _col(c).try_cast("double").try_cast(PRICE_TYPE)


def format_crawl_time(c: str | Column = "time") -> Column:
    """A timestamp rendered as ``yyyy-MM-dd HH:mm:ss`` in the session time zone."""
    return F.date_format(_col(c), CRAWL_TIME_FORMAT)


def insertion_time(c: str | Column = "_id") -> Column:
    """Insertion instant of a document: its id's first 8 hex digits are epoch seconds."""
    return F.timestamp_seconds(insertion_seconds(c))


def insertion_seconds(c: str | Column = "_id") -> Column:
    """Seconds since 1970-01-01 UTC at which a document was inserted (first 8 hex digits)."""
    return F.conv(F.substring(_col(c), 1, 8), 16, 10).try_cast("bigint")


def insertion_day_utc(c: str | Column = "_id") -> Column:
    """UTC calendar day of a document's insertion, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(insertion_seconds(c) / 86400).cast("int"))


def as_timestamp(value: str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` literal read in the session time zone."""
    return F.to_timestamp(F.lit(value), CRAWL_TIME_FORMAT)
