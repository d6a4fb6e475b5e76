"""Current listings: the newest valid observation of each recently crawled listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import parsing as P
from estatelens.operators.cleaning import export_listings, typed_listings

DEFAULT_AS_OF = "2024-06-01 00:00:00"
RECENT_HOURS = 72


def filter_titled(listings: DataFrame) -> DataFrame:
    """Drop observations without a title; an empty title still passes."""
    return listings.where(F.col("title").isNotNull())


def recent_window(as_of: str, hours: int = RECENT_HOURS, time: str = "time") -> F.Column:
    """``as_of - hours < time < as_of + hours``: strict on both sides.

    Written as two comparisons against constants so that a stored timestamp
    column would be pushed down to the scan.
    """
    t0 = P.as_timestamp(as_of)
    span = F.make_dt_interval(hours=F.lit(hours))
    return (F.col(time) > t0 - span) & (F.col(time) < t0 + span)


def filter_recent(listings: DataFrame, as_of: str = DEFAULT_AS_OF, hours: int = RECENT_HOURS) -> DataFrame:
    """Observations crawled within ``hours`` of ``as_of``, future ones included."""
    return listings.where(recent_window(as_of, hours))


def newest_first(key: str = "link", time: str = "time", tie: str = "_id") -> Window:
    return Window.partitionBy(key).orderBy(F.col(time).desc(), F.col(tie).asc())


def latest_per_listing(listings: DataFrame, key: str = "link") -> DataFrame:
    """Each listing's row with the greatest time; the lowest ``_id`` wins a tie.

    A null link is one group.  ``row_number() == 1`` lets Spark insert a
    per-partition group limit before the shuffle, so a listing crawled very
    often ships one row per map task rather than all of its crawls.
    """
    rn = F.row_number().over(newest_first(key))
    return listings.withColumn("_rn", rn).where(F.col("_rn") == 1).drop("_rn")


def recent_titled(raw: DataFrame, as_of: str = DEFAULT_AS_OF, hours: int = RECENT_HOURS) -> DataFrame:
    """Typed, titled observations inside the recency window (copies not removed)."""
    return filter_recent(filter_titled(typed_listings(raw)), as_of, hours)


def current_rows(raw: DataFrame, as_of: str = DEFAULT_AS_OF, hours: int = RECENT_HOURS) -> DataFrame:
    """Typed current listings: filters first, then the newest row per link.

    Because filtering comes before picking, an older valid row wins over a
    newer invalid or untitled one.  Redelivered copies share ``_id`` and
    content, so picking one row per link also removes them.
    """
    return latest_per_listing(recent_titled(raw, as_of, hours))


def current_listings(raw: DataFrame, as_of: str = DEFAULT_AS_OF, hours: int = RECENT_HOURS) -> DataFrame:
    """Current listings in the stored document layout."""
    return export_listings(current_rows(raw, as_of, hours))


def count_recent(raw: DataFrame, as_of: str = DEFAULT_AS_OF, hours: int = RECENT_HOURS) -> DataFrame:
    """Number of distinct valid, titled recent observations, before one per link is kept."""
    return count_documents(recent_titled(raw, as_of, hours))


def count_documents(listings: DataFrame) -> DataFrame:
    """Number of distinct observations."""
    return listings.agg(F.count_distinct("_id").alias("n"))


def latest_observation_per_listing(listings: DataFrame) -> DataFrame:
    """Each listing's newest typed observation over the whole history."""
    return latest_per_listing(listings)


def typed_current(current: DataFrame) -> DataFrame:
    """Re-type a stored current-listings table (time and price held as text)."""
    return current.select(
        "title",
        "link",
        "estateExtId",
        "estateName",
        P.parse_crawl_time("gmtCreated").alias("time"),
        P.stored_price("price").alias("price"),
        "city",
        "houseType",
        "area",
        "floor",
    )


def current_relative_to_estate(raw: DataFrame, hours: int = RECENT_HOURS) -> DataFrame:
    """Current listings where recency is measured from each estate's latest crawl.

    For each estate name, ``last`` is the newest valid titled crawl; rows with
    ``last - hours < time <= last`` stay, then the newest row per link wins.
    The per-estate maximum is a partial aggregate with one row per estate; the
    join back lets adaptive execution broadcast it when its measured size is
    small, and never sends one estate's rows to a single task.
    """
    rows = filter_titled(typed_listings(raw))
    last = rows.groupBy("estateName").agg(F.max("time").alias("_last"))
    span = F.make_dt_interval(hours=F.lit(hours))
    kept = (
        rows.join(last.withColumnRenamed("estateName", "_estate"),
                  rows["estateName"].eqNullSafe(F.col("_estate")))
        .where((F.col("time") > F.col("_last") - span) & (F.col("time") <= F.col("_last")))
        .drop("_estate", "_last")
    )
    return export_listings(latest_per_listing(kept))
