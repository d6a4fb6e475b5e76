"""Time on the market: spans of continuous crawling, arrivals, departures, price cuts.

A listing is *on the market* while it keeps being crawled: a gap of more than
72 hours between two valid crawls ends one on-market span and starts the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.quantiles import exact_lower_quantiles
from estatelens.session import cut_lineage
from estatelens.functions.parsing import PRICE_UNIT_YUAN, as_timestamp
from estatelens.operators.cleaning import with_area
from estatelens.operators.estates import valid_points_by_day
from estatelens.operators.trends import ORDER, crawl_day

GAP_HOURS = 72
SECONDS_PER_HOUR = 3600.0


def oldest_crawl() -> F.Column:
    """Orders rows oldest first, the lowest ``_id`` winning a tie."""
    return F.struct(F.unix_micros("time").alias("t"), F.col("_id").alias("i"))


def newest_crawl() -> F.Column:
    """Orders rows newest first, the lowest ``_id`` winning a tie."""
    return F.struct((-F.unix_micros("time")).alias("t"), F.col("_id").alias("i"))


def _hours_between(later: str, earlier: str) -> F.Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(SECONDS_PER_HOUR * 1e6)


def listing_market_spans(listings: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Split each listing's valid crawls into spans separated by gaps over ``gap_hours``.

    A gap longer than a day cannot fall inside one calendar day, so only the
    first crawl of a day can start a span.  The work is therefore done on a
    per-(listing, day) summary: partial aggregates reduce every day's crawls
    to one row, a window over a listing's days finds the span starts and
    numbers them, and a second aggregate folds days into spans.  No step ever
    holds one listing's crawls in a single task.
    """
    if gap_hours < 24:
        raise ValueError("gaps shorter than a day need a finer slice than the crawl day")
    days = (
        listings.where(F.col("link").isNotNull())
        .groupBy("link", crawl_day().alias("_day"))
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count_distinct("_id").alias("crawls"),
            F.min_by("price", oldest_crawl()).alias("start_price"),
            F.min_by("price", newest_crawl()).alias("end_price"),
        )
    )
    w = Window.partitionBy("link").orderBy("_day")
    gap = F.make_dt_interval(hours=F.lit(gap_hours))
    starts = F.lag("end_time").over(w).isNull() | (F.col("start_time") > F.lag("end_time").over(w) + gap)
    numbered = days.withColumn("_start", starts.cast("int")).withColumn(
        "span_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return numbered.groupBy("link", "span_no").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("crawls").alias("crawls"),
        F.min_by("start_price", F.col("_day")).alias("start_price"),
        F.max_by("end_price", F.col("_day")).alias("end_price"),
    )


def relisted_listings(spans: DataFrame) -> DataFrame:
    """Listings with two or more spans, and the longest gap between spans in hours.

    The window runs over spans, a handful of rows per listing.
    """
    w = Window.partitionBy("link").orderBy("span_no")
    gaps = spans.withColumn("_prev_end", F.lag("end_time").over(w)).withColumn(
        "_gap", _hours_between("start_time", "_prev_end")
    )
    return (
        gaps.groupBy("link")
        .agg(F.count(F.lit(1)).cast("int").alias("spans"), F.max("_gap").alias("longest_gap_hours"))
        .where(F.col("spans") >= 2)
    )


def listing_lifetimes(listings: DataFrame) -> DataFrame:
    """Per listing: first and last valid crawl, and the row values at both ends."""
    return (
        listings.where(F.col("link").isNotNull())
        .groupBy("link")
        .agg(
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
            F.min_by(F.struct("price", "estateName", "city"), oldest_crawl()).alias("_first"),
            F.min_by(F.struct("price", "estateName", "city"), newest_crawl()).alias("_last"),
        )
    )


def new_listings(listings: DataFrame, as_of: str, hours: int = GAP_HOURS) -> DataFrame:
    """Listings whose first valid crawl lies within ``hours`` of ``as_of``."""
    t0 = as_timestamp(as_of)
    span = F.make_dt_interval(hours=F.lit(hours))
    return (
        listing_lifetimes(listings)
        .where((F.col("first_seen") > t0 - span) & (F.col("first_seen") < t0 + span))
        .select("link", F.col("_first.estateName").alias("estateName"), "first_seen", F.col("_first.price").alias("first_price"))
    )


def delisted_listings(listings: DataFrame, as_of: str, hours: int = GAP_HOURS) -> DataFrame:
    """Listings whose newest valid crawl is ``hours`` or more before ``as_of``."""
    t0 = as_timestamp(as_of)
    return (
        listing_lifetimes(listings)
        .where(F.col("last_seen") <= t0 - F.make_dt_interval(hours=F.lit(hours)))
        .select("link", F.col("_last.estateName").alias("estateName"), "last_seen", F.col("_last.price").alias("last_price"))
    )


def days_on_market_by_estate(listings: DataFrame) -> DataFrame:
    """Per estate: listings and the mean, lower median and maximum days on the market.

    A listing belongs to the estate of its newest row.  The median is an
    exact distributed order statistic, so a large estate is never sorted in
    one task.
    """
    per_link = cut_lineage(
        listing_lifetimes(listings).select(
            F.col("_last.estateName").alias("estateName"),
            (_hours_between("last_seen", "first_seen") / F.lit(24.0)).alias("days"),
        )
    )
    stats = per_link.groupBy("estateName").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("days").alias("mean_days"), F.max("days").alias("max_days")
    )
    med = exact_lower_quantiles(per_link, ["estateName"], "days", {"median_days": 0.5}).select(
        F.col("estateName").alias("_e"), "median_days"
    )
    return stats.join(med, stats["estateName"].eqNullSafe(med["_e"]), "left").select(
        "estateName", "listings", "mean_days", "median_days", "max_days"
    )


def active_inventory_daily(
    spans: DataFrame, listings: DataFrame, first_day: str = "2024-03-01", last_day: str = "2024-05-31"
) -> DataFrame:
    """Listings on the market per city and calendar day.

    Each span is expanded to the calendar days it covers (at most the length
    of the reporting period), clipped to the period; a listing's city is that
    of its newest valid row.  Spans of a listing are more than a day apart, so
    none of its days comes up twice and counting rows counts listings.
    """
    city = listing_lifetimes(listings).select(F.col("link").alias("_l"), F.col("_last.city").alias("city"))
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    start, end = F.greatest(F.to_date("start_time"), lo), F.least(F.to_date("end_time"), hi)
    # Spans outside of the period have no day in it (a reversed sequence would run backwards).
    located = spans.join(city, spans["link"] == city["_l"])
    return (
        located.select("city", F.explode(F.when(start <= end, F.sequence(start, end))).alias("day"))
        .groupBy("city", "day")
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def first_asking_prices(raw_points: DataFrame) -> DataFrame:
    """Each listing's first priced observation (the first point of its price trend)."""
    return (
        raw_points.where(F.col("price").isNotNull())
        .groupBy("link")
        .agg(F.min_by("price", F.struct(*[F.col(c) for c in ORDER])).alias("first_price"))
    )


def price_cut_listings(current: DataFrame, first_prices: DataFrame) -> DataFrame:
    """Current listings priced below their first asking price."""
    f = first_prices.withColumnRenamed("link", "_l")
    return (
        current.where(F.col("link").isNotNull())
        .join(f, F.col("link") == F.col("_l"))
        .where(F.col("price") < F.col("first_price"))
        .select(
            "link",
            "estateName",
            "first_price",
            F.col("price").alias("current_price"),
            ((F.col("first_price") - F.col("price")).cast("double") / F.col("first_price").cast("double") * F.lit(100.0)).alias(
                "cut_pct"
            ),
            "city",
        )
    )


def largest_price_cuts(cuts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` deepest percentage cuts per city (a per-partition top-k before the shuffle)."""
    rank = F.row_number().over(Window.partitionBy("city").orderBy(F.col("cut_pct").desc(), F.col("link").asc()))
    return cuts.withColumn("rank", rank).where(F.col("rank") <= k).select("city", "rank", "link", "cut_pct")


def price_change_counts_by_estate(change_points: DataFrame) -> DataFrame:
    """Price cuts and raises per estate and month, from the listing change points."""
    pts = change_points.where(F.col("time").isNotNull() & F.col("prev_price").isNotNull())
    return (
        pts.groupBy("estateName", F.trunc("time", "month").alias("month"))
        .agg(
            F.count(F.when(F.col("price") < F.col("prev_price"), F.lit(1))).alias("cuts"),
            F.count(F.when(F.col("price") > F.col("prev_price"), F.lit(1))).alias("raises"),
        )
        .where((F.col("cuts") + F.col("raises")) > 0)
    )


def time_on_market_curve(listings: DataFrame, as_of: str, hours: int = GAP_HOURS) -> DataFrame:
    """Share of each city's listings still on the market after so many days (Kaplan-Meier).

    Listings crawled within ``hours`` of ``as_of`` have not left: they count
    as at risk up to the days they have been seen and then drop out.  The
    windows run over one row per city and day.
    """
    left = F.col("last_seen") <= as_timestamp(as_of) - F.make_dt_interval(hours=F.lit(hours))
    days = F.floor(_hours_between("last_seen", "first_seen") / 24.0).cast("int")
    per_day = (
        listing_lifetimes(listings)
        .groupBy("_last.city", days.alias("day"))
        .agg(F.count(F.lit(1)).alias("seen"), F.count_if(left).alias("departed"))
    )
    longest_first = Window.partitionBy("city").orderBy(F.col("day").desc())
    stayed = 1 - F.col("departed") / F.col("at_risk")
    return (
        per_day.withColumn("at_risk", F.sum("seen").over(longest_first))
        .where(F.col("departed") > 0)
        .withColumn("still_listed", F.product(stayed).over(Window.partitionBy("city").orderBy("day")))
        .select("city", "day", "at_risk", "departed", "still_listed")
    )


def estate_price_levels(history: DataFrame) -> DataFrame:
    """``(estateName, levels)``: each name's valid stored points, one per date, oldest first.

    Where documents of one name hold the same date, the lowest ``_id`` wins.
    A name's array grows with the days of history, not with its listings.
    """
    points = history.where(F.col("estateName").isNotNull()).select(
        "estateName", "_id", F.inline(valid_points_by_day(F.col("trends")))
    )
    return (
        points.groupBy("estateName", "date")
        .agg(F.min_by("price", "_id").alias("price"))
        .groupBy("estateName")
        .agg(F.sort_array(F.collect_list(F.struct("date", "price"))).alias("levels"))
    )


def first_price_vs_estate_history(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Each listing's first price per m² against its estate's stored level of that day.

    The level is the estate's latest stored point on or before the day; later
    points never count.  Listings without one keep their row.
    """
    first = (
        listings.where(F.col("link").isNotNull())
        .groupBy("link")
        .agg(F.min_by(F.struct("estateName", "time", "price", "area"), oldest_crawl()).alias("r"))
        .select("link", "r.*")
    )
    day = F.date_format("time", "yyyy-MM-dd")
    known = F.filter("levels", lambda p: p["date"] <= day)
    unit_price = F.when(
        F.col("area_m2") != 0,
        F.col("price").cast("double") * F.lit(float(PRICE_UNIT_YUAN)) / F.col("area_m2").cast("double"),
    )
    return (
        with_area(first)
        .join(estate_price_levels(history), "estateName", "left")
        .withColumn("level_point", F.try_element_at(known, F.lit(-1)))
        .select(
            "link",
            "estateName",
            F.col("time").alias("first_seen"),
            unit_price.alias("unit_price"),
            F.col("level_point.date").cast("date").alias("level_date"),
            F.col("level_point.price").alias("level"),
        )
        .withColumn("premium_pct", (F.try_divide("unit_price", "level") - 1) * 100)
    )
