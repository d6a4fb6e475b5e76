"""Price-per-square-metre reports over current listings and observations.

Ratios are always ratios of sums (see
:func:`~estatelens.functions.aggregates.unit_price_of_sums`).  Exact medians
and quartiles are distributed order statistics
(:mod:`estatelens.functions.quantiles`) that never gather a group in one
task.  Approximate statistics use Spark's mergeable sketches
(``percentile_approx``, ``approx_count_distinct``), which combine map-side
and hold a fixed amount of state per group.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.aggregates import unit_price_of_sums
from estatelens.functions.quantiles import exact_lower_quantiles
from estatelens.functions.parsing import PRICE_UNIT_YUAN, as_timestamp
from estatelens.operators.cleaning import with_area
from estatelens.operators.estates import newest_listing_order
from estatelens.operators.market import newest_crawl
from estatelens.session import cut_lineage

# Headline tokens are separated by runs of ASCII white space or the full-width space.
TOKEN_SPLIT = r"[\s\u3000]+"


def listing_unit_price() -> F.Column:
    """Yuan per m² of one listing; only meaningful where ``area_m2 > 0``."""
    return F.col("price").cast("double") * F.lit(float(PRICE_UNIT_YUAN)) / F.col("area_m2").cast("double")


def city_unit_price(current: DataFrame) -> DataFrame:
    """Listings and yuan per m² of each city's current listings."""
    return with_area(current).groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"), unit_price_of_sums().alias("price")
    )


def unit_price_by_house_type(current: DataFrame) -> DataFrame:
    """Listings and yuan per m² per city and house type."""
    return with_area(current).groupBy("city", "houseType").agg(
        F.count(F.lit(1)).alias("listings"), unit_price_of_sums().alias("price")
    )


def house_type_mix(current: DataFrame) -> DataFrame:
    """Share of each house type among an estate's current listings.

    The window runs over the already aggregated (estate, type) rows, a table
    bounded by estates times house types.
    """
    counts = current.groupBy("estateName", "houseType").agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy("estateName"))
    return counts.withColumn("share", F.col("listings").cast("double") / total)


def estate_price_ranking_by_city(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most expensive estates per city by current yuan per m².

    An estate's city is that of its newest current listing.  ``row_number() <= k``
    lets Spark keep only ``k`` rows per city in each map task before the shuffle.
    """
    per_estate = (
        with_area(current)
        .groupBy("estateName")
        .agg(F.min_by("city", newest_listing_order()).alias("city"), unit_price_of_sums().alias("price"))
        .where(F.col("price").isNotNull())
    )
    rank = F.row_number().over(Window.partitionBy("city").orderBy(F.col("price").desc(), F.col("estateName").asc()))
    return per_estate.withColumn("rank", rank).where(F.col("rank") <= k).select("city", "rank", "estateName", "price")


def unit_price_quantiles_by_city(current: DataFrame) -> DataFrame:
    """Exact quartiles and extremes of per-listing yuan per m² in each city.

    Computed with :func:`~estatelens.functions.quantiles.exact_lower_quantiles`,
    so a city holding most listings is split by value range, never sorted in
    one task.
    """
    u = with_area(current).where(F.col("area_m2") > 0).withColumn("u", listing_unit_price())
    qs = {"min_u": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max_u": 1.0}
    return exact_lower_quantiles(u, ["city"], "u", qs).select("city", "n", *qs)


def approx_unit_price_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of yuan per m² per city and month.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    about ``1 / accuracy``) and merges sketches across map tasks.
    """
    u = with_area(listings).where(F.col("area_m2") > 0).withColumn("u", listing_unit_price())
    q = F.percentile_approx("u", [0.1, 0.5, 0.9], accuracy)
    return (
        u.groupBy("city", F.trunc("time", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("city", "month", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def approx_distinct_listings(crawls: DataFrame, log_buckets: int = 13) -> DataFrame:
    """Exact crawls and approximate distinct listings per estate and crawl day.

    ``crawls`` holds one row per distinct observation with a parsed ``time``.
    The distinct count is a HyperLogLog sketch with two to the ``log_buckets``
    buckets (an error of about 1% at 13), which stays small for small groups.
    """
    return (
        crawls.where(F.col("link").isNotNull() & F.col("time").isNotNull())
        .groupBy("estateName", F.to_date("time").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_estimate(F.hll_sketch_agg("link", log_buckets)).alias("listings"))
    )


def most_crawled_listings(observations: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` listings with the most distinct crawls.

    ``observations`` holds one row per distinct ``_id``.  The top ``k`` is an
    ordered limit, which Spark evaluates as a per-partition top-k and a merge
    of those, never a global sort.
    """
    counts = (
        observations.where(F.col("link").isNotNull())
        .groupBy("link")
        .agg(F.count(F.lit(1)).alias("crawls"), F.max_by("estateName", "_id").alias("estateName"))
    )
    top = counts.orderBy(F.col("crawls").desc(), F.col("link").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("crawls").desc(), F.col("link").asc()))
    return top.withColumn("rank", rank).select("rank", "link", "crawls", "estateName")


def price_outliers(current: DataFrame, min_listings: int = 5, threshold: float = 3.0) -> DataFrame:
    """Current listings far from their estate's median yuan per m².

    Per estate with at least ``min_listings`` priced listings: ``m`` is the
    lower median of the listings' unit prices and ``mad`` the lower median of
    the absolute deviations from ``m``; a listing is an outlier when
    ``|u - m| > threshold * mad``.  Both medians are exact distributed order
    statistics; the per-estate results are one row per estate, joined back.
    """
    u = cut_lineage(
        with_area(current).where(F.col("area_m2") > 0).select("link", "estateName", listing_unit_price().alias("u"))
    )
    med = (
        exact_lower_quantiles(u, ["estateName"], "u", {"median_u": 0.5})
        .where(F.col("n") >= min_listings)
        .select(F.col("estateName").alias("_e"), "median_u")
    )
    dev = cut_lineage(
        u.join(med, u["estateName"].eqNullSafe(med["_e"])).withColumn("_dev", F.abs(F.col("u") - F.col("median_u")))
    )
    mad = exact_lower_quantiles(dev, ["estateName"], "_dev", {"mad": 0.5}).select(F.col("estateName").alias("_m"), "mad")
    return (
        dev.join(mad, dev["estateName"].eqNullSafe(mad["_m"]))
        .where((F.col("mad") > 0) & (F.col("_dev") > F.lit(threshold) * F.col("mad")))
        .select("link", "estateName", "u", "median_u", ((F.col("u") - F.col("median_u")) / F.col("mad")).alias("score"))
    )


def rolling_estate_unit_price(
    listings: DataFrame, first_day: str = "2024-03-01", last_day: str = "2024-05-31", days: int = 7
) -> DataFrame:
    """Yuan per m² per estate over a trailing window of ``days`` crawl days.

    For day ``d`` each listing contributes its newest row of the estate with a
    crawl day in ``[d - days + 1, d]``.  Crawls are first reduced to the
    newest row per (estate, listing, crawl day), a partial aggregate that
    collapses a listing crawled many times a day before any shuffle.  That
    row is the listing's contribution to every window day from its crawl day
    until the listing's next crawl day (at most ``days`` of them), so each
    day row fans out to a bounded set of window days and the ratio of sums
    follows per (estate, day).
    """
    rows = with_area(listings.where(F.col("link").isNotNull())).withColumn("crawl_day", F.to_date("time"))
    newest = F.min_by(
        F.struct("price", "area_m2", "area_ok"), F.struct((-F.unix_micros("time")).alias("t"), F.col("_id").alias("i"))
    )
    nxt = F.lead("crawl_day").over(Window.partitionBy("estateName", "link").orderBy("crawl_day"))
    per_day = rows.groupBy("estateName", "link", "crawl_day").agg(newest.alias("r")).withColumn("_next", nxt)
    last = F.date_add("crawl_day", days - 1)
    until = F.least(last, F.coalesce(F.date_sub("_next", 1), last))
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    start, end = F.greatest("crawl_day", lo), F.least(until, hi)
    # A sequence whose end comes first would run backwards: no day of the period applies then.
    window_days = F.when(start <= end, F.sequence(start, end))
    fan = per_day.select("estateName", "link", "r.*", F.explode(window_days).alias("day"))
    return fan.groupBy("estateName", "day").agg(F.count(F.lit(1)).alias("listings"), unit_price_of_sums().alias("price"))


def title_tokens(title: F.Column) -> F.Column:
    """Distinct lower-cased headline tokens split on ASCII or full-width spaces."""
    return F.array_distinct(F.filter(F.split(F.lower(title), TOKEN_SPLIT), lambda t: t != ""))


def title_token_unit_price(current: DataFrame, min_listings: int = 20) -> DataFrame:
    """Yuan per m² of listings whose headline carries a token, against the city level."""
    rows = with_area(current.where(F.col("title").isNotNull()))
    per_token = (
        rows.select("*", F.explode(title_tokens(F.col("title"))).alias("token"))
        .groupBy("city", "token")
        .agg(F.count(F.lit(1)).alias("listings"), unit_price_of_sums().alias("price"))
        .where(F.col("listings") >= min_listings)
    )
    city = rows.groupBy("city").agg(unit_price_of_sums().alias("_city_price")).withColumnRenamed("city", "_c")
    return (
        per_token.join(city, per_token["city"].eqNullSafe(city["_c"]), "left")
        .select(
            "city",
            "token",
            "listings",
            "price",
            F.try_subtract(F.try_divide("price", "_city_price"), F.lit(1.0)).alias("premium"),
        )
    )


def estate_unit_price_by_district(current: DataFrame, estates: DataFrame) -> DataFrame:
    """Yuan per m² per city and district, districts taken from the estate directory.

    The directory is reduced to one district per estate id (the lowest
    non-null one) before the join; adaptive execution broadcasts it when its
    measured size allows.
    """
    district = estates.groupBy("estateExtId").agg(F.min("district").alias("district")).withColumnRenamed(
        "estateExtId", "_ext"
    )
    joined = current.join(district, current["estateExtId"] == district["_ext"], "left")
    return with_area(joined).groupBy("city", "district").agg(
        F.count(F.lit(1)).alias("listings"), unit_price_of_sums().alias("price")
    )


CUBE = ["city", "district", "houseType", "month"]


def market_cube(listings: DataFrame, estates: DataFrame) -> DataFrame:
    """Homes and yuan per m² by city, district, house type and month, with every subtotal.

    A home counts once a month, by its latest crawl.  ``level`` names the columns
    that a row is a total for, so a missing city differs from all cities.
    Where months are summed up a home still counts once, in the first month that
    has it under the same values, while each month's price and area enter the
    sums.  Nothing is then counted by link, so the groups stay as few as the
    report's rows.
    """
    district = estates.groupBy(F.col("estateExtId").alias("_ext")).agg(F.min("district").alias("district"))
    newest = F.min_by(F.struct("city", "estateExtId", "houseType", "price", "area"), newest_crawl())
    homes = (
        listings.where(F.col("link").isNotNull())
        .groupBy("link", F.to_date(F.date_trunc("month", "time")).alias("month"))
        .agg(newest.alias("r"))
        .select("link", "month", "r.*")
    )
    rows = with_area(homes.join(district, F.col("estateExtId") == F.col("_ext"), "left"))
    months_before = Window.partitionBy("link").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.collect_list(F.struct(*CUBE)).over(months_before))

    def total(columns: tuple[str, ...]) -> Column:
        def alike(other: Column) -> Column:
            return reduce(Column.__and__, [other[c].eqNullSafe(F.col(c)) for c in columns], F.lit(True))

        values = [(F.col(c) if c in columns else F.lit(None).cast("date" if c == "month" else "string")).alias(c) for c in CUBE]
        return F.struct(F.lit(",".join(columns)).alias("level"), *values, (~F.exists("before", alike)).alias("first"))

    levels = F.array(*[total(columns) for n in range(len(CUBE) + 1) for columns in combinations(CUBE, n)])
    return (
        rows.select("price", "area_m2", "area_ok", F.inline(levels))
        .groupBy("level", *CUBE)
        .agg(F.count_if("first").alias("listings"), unit_price_of_sums().alias("price"))
    )


def estate_crawl_freshness(listings: DataFrame, as_of: str, hours: int = 72) -> DataFrame:
    """How long ago each estate was last crawled, and its recently seen listings."""
    as_of_ts = as_timestamp(as_of)
    recent = (F.col("time") > as_of_ts - F.make_dt_interval(hours=F.lit(hours))) & (F.col("time") < as_of_ts)
    return listings.groupBy("estateName").agg(
        F.max("time").alias("last_crawl"),
        F.count_distinct(F.when(recent, F.col("link"))).alias("listings"),
    ).withColumn(
        "hours_since", (F.unix_micros(as_of_ts) - F.unix_micros("last_crawl")).cast("double") / F.lit(3.6e9)
    ).select("estateName", "last_crawl", "hours_since", "listings")
