"""Listing price histories and their change points.

A listing's observations are ordered by crawl time (unparsable times first),
then ``_id``.  The change rule needs the previous priced observation of the
same listing.  Observations are therefore shuffled once, by listing; copies,
previous values and the final summary all use that order.  Windows are read
in a stream and spill to disk, so a listing crawled far more often than others
makes a longer task, not a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from estatelens.functions import parsing as P

ORDER = ["time", "_id"]


def crawl_day(time: str = "time") -> Column:
    """The calendar day of a crawl (null for no time)."""
    return F.to_date(F.col(time))


def _ordered(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def in_order(key: str | list[str] = "link") -> WindowSpec:
    """A listing's observations in the order of its history."""
    return Window.partitionBy(*_keys(key)).orderBy(*_ordered(*ORDER))


def without_copies(df: DataFrame, key: str | list[str] = "link") -> DataFrame:
    """Drop redelivered copies (same ``_id``) of a listing's observations.

    Copies share time and ``_id``, so they sit next to each other in the
    listing's order; comparing with the previous row removes them without a
    separate shuffle on ``_id``.
    """
    return df.withColumn("_dup", F.lag("_id").over(in_order(key)) == F.col("_id")).where(
        F.col("_dup").isNull() | ~F.col("_dup")
    ).drop("_dup")


def previous_non_null(rows: DataFrame, value: str, out: str, key: str | list[str] = "link") -> DataFrame:
    """Remove copies and add ``out``: the last non-null ``value`` of an earlier row of the key."""
    earlier = in_order(key).rowsBetween(Window.unboundedPreceding, -1)
    return without_copies(rows, key).withColumn(out, F.last(value, ignorenulls=True).over(earlier))


def price_points(raw: DataFrame) -> DataFrame:
    """Observations as listing price points (copies not removed)."""
    return raw.select(
        "_id",
        "link",
        "title",
        "estateName",
        P.parse_crawl_time("gmtCreated").alias("time"),
        F.col("price").alias("price_text"),
        P.parse_price("price").alias("price"),
    )


def filter_priced(points: DataFrame) -> DataFrame:
    """Price points whose price parsed; inside the change rule this is a flag, not a filter."""
    return points.where(F.col("price").isNotNull())


def flag_price_changes(points: DataFrame, key: str | list[str] = "link") -> DataFrame:
    """Remove copies and add ``prev_price`` and ``keep`` to price points.

    A priced row is kept when it is the listing's first priced row, when its
    price differs numerically from the previous priced row, or when that
    previous price is 0 (so repeated zeros are all kept).  Unpriced rows are
    skipped without resetting the previous price.
    """
    df = previous_non_null(points, "price", "prev_price", key)
    keep = F.col("price").isNotNull() & (
        F.col("prev_price").isNull() | (F.col("prev_price") == 0) | (F.col("price") != F.col("prev_price"))
    )
    return df.withColumn("keep", keep)


def kept_change_points(raw: DataFrame) -> DataFrame:
    """Kept change points with every column of the observation they come from."""
    return flag_price_changes(price_points(raw)).where("keep")


def price_change_points(raw: DataFrame) -> DataFrame:
    """Long form of the listing trends: one row per kept change point."""
    return kept_change_points(raw).select("link", "_id", "time", "price_text", "price", "prev_price")


def summarize_price_changes(flagged: DataFrame, key: str | list[str] = "link") -> DataFrame:
    """One row per listing: earliest title and the kept points in order.

    Every row enters the aggregate, so a listing without a priced row still
    gets a row with ``trendSize`` 0 and an empty trend.
    """
    point = F.when(F.col("keep"), F.struct("time", "_id", "price_text"))
    extra = [k for k in _keys(key) if k != "link"]
    return (
        flagged.groupBy(*_keys(key))
        .agg(
            F.min_by("title", F.struct(*[F.col(c) for c in ORDER])).alias("title"),
            F.sort_array(F.collect_list(point)).alias("_pts"),
        )
        .select(
            *extra,
            "title",
            F.col("link").alias("houseLink"),
            F.size("_pts").cast("int").alias("trendSize"),
            F.transform("_pts", lambda p: F.struct(p["time"].alias("date"), p["price_text"].alias("price"))).alias(
                "trend"
            ),
        )
    )


def listing_price_trends(raw: DataFrame) -> DataFrame:
    """Each listing's observation history reduced to its price changes."""
    return summarize_price_changes(flag_price_changes(price_points(raw)))


def full_price_history(raw: DataFrame) -> DataFrame:
    """Every observation of a listing as one ordered series, without compression.

    The result holds a listing's whole history in one array by definition.
    """
    entry = F.struct("time", "_id", F.col("price_text").alias("price"), "title")
    return (
        without_copies(price_points(raw))
        .groupBy("link")
        .agg(F.sort_array(F.collect_list(entry)).alias("_p"))
        .select(
            "link",
            F.col("_p")[0]["title"].alias("title"),
            F.size("_p").cast("int").alias("n"),
            F.transform("_p", lambda x: F.struct(x["time"].alias("time"), x["_id"].alias("_id"), x["price"].alias("price"))).alias("points"),
        )
    )


def title_changes(raw: DataFrame) -> DataFrame:
    """Each listing's headline history: titles that differ from the previous one."""
    pts = price_points(raw)
    flagged = previous_non_null(pts, "title", "prev_title")
    kept = flagged.where(
        F.col("title").isNotNull() & (F.col("prev_title").isNull() | (F.col("title") != F.col("prev_title")))
    )
    return (
        kept.groupBy("link")
        .agg(F.sort_array(F.collect_list(F.struct("time", "_id", "title"))).alias("_t"))
        .where(F.size("_t") >= 2)
        .select(
            "link",
            (F.size("_t") - 1).cast("int").alias("changes"),
            F.transform("_t", lambda x: x["title"]).alias("titles"),
        )
    )
