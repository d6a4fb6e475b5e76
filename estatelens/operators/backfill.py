"""Replaying past daily runs in one pass instead of one job per day.

A daily run at ``d 00:00:00`` sees the observations inserted before that
instant (an id's first 8 hex digits are its insertion second).  Estate points
copy each observation to the few run days that can use it.  Listing trends are
computed once for all run days: each change point carries the days on which it
is one, as an observation that arrives late may add or remove changes after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import parsing as P
from estatelens.functions.aggregates import unit_price_of_sums
from estatelens.operators.cleaning import typed_listings, with_area
from estatelens.operators.estates import estate_snapshot_label
from estatelens.operators.snapshots import RECENT_HOURS
from estatelens.operators.trends import ORDER, in_order, price_points, without_copies


def first_visible_run(_id: str = "_id") -> F.Column:
    """The first run day whose run time (midnight) is after the document's insertion."""
    return F.date_add(F.to_date(P.insertion_time(_id)), 1)


def current_run_days(first_run: str, last_run: str, hours: int = RECENT_HOURS) -> F.Column:
    """Run days whose current listings a typed observation can belong to.

    A run at midnight ``d`` uses crawls with ``d - hours < time < d + hours``
    inserted before ``d``; that is at most ``2 * hours / 24`` days per row, a
    fixed fan-out whatever the size of the data.
    """
    span = F.make_dt_interval(hours=F.lit(hours))
    lo = F.greatest(
        F.date_add(F.to_date(F.col("time") - span), 1), first_visible_run(), F.lit(first_run).cast("date")
    )
    hi = F.least(
        F.to_date(F.col("time") + span - F.make_dt_interval(secs=F.lit(0.000001))), F.lit(last_run).cast("date")
    )
    return F.when(lo <= hi, F.sequence(lo, hi))


def daily_estate_points(raw: DataFrame, first_run: str, last_run: str, hours: int = RECENT_HOURS) -> DataFrame:
    """The estate points every daily run from ``first_run`` to ``last_run`` would compute.

    One row per (run, estate name), with the columns of the estate unit price.
    """
    rows = typed_listings(raw).where(F.col("title").isNotNull())
    fan = rows.withColumn("run", F.explode(current_run_days(first_run, last_run, hours)))
    newest = F.min_by(
        F.struct(*[F.col(c) for c in ["_id", "link", "estateExtId", "estateName", "time", "price", "area"]]),
        F.struct((-F.unix_micros("time")).alias("t"), F.col("_id").alias("i")),
    )
    current = fan.groupBy("run", "link").agg(newest.alias("r")).select("run", "r.*")
    return (
        with_area(current)
        .groupBy("run", "estateName")
        .agg(estate_snapshot_label().alias("_n"), unit_price_of_sums().alias("price"))
        .select("run", "estateName", "_n.estateExtId", "_n.date", "price")
    )


def listings_with_late_rows(points: DataFrame) -> DataFrame:
    """Links with an observation that became visible after one that follows it in time order.

    ``points`` carry ``visible``, the run day that first sees them.  Each listing
    is reduced to its first and last observation per such day before the days
    are compared, so a listing with very many observations is no task's burden.
    """
    place = F.struct(*ORDER)
    days = points.groupBy("link", "visible").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    earlier = Window.partitionBy("link").orderBy("visible").rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn("before", F.max("last").over(earlier)).where("first < before").select("link").distinct()


def dated_listing_histories(raw: DataFrame, first_run: str, last_run: str) -> DataFrame:
    """One row per listing with its price changes and titles of all runs from ``first_run`` to ``last_run``.

    An entry of ``changes`` or ``titles`` holds for runs from ``since`` until
    before ``until`` (null: all later ones).  An observation is compared with
    the last priced one before it that the run sees.  That is always the last
    *settled* one, which no later crawl preceded in arrival, or one of the few
    between the two that arrived late; only these are looked through per run.
    """
    first = F.lit(first_run).cast("date")
    points = (
        price_points(raw)
        .withColumn("visible", first_visible_run())
        .where(F.col("visible") <= F.lit(last_run).cast("date"))
        .withColumn("visible", F.greatest("visible", first))
    )
    earlier = in_order().rowsBetween(Window.unboundedPreceding, -1)
    later = (
        Window.partitionBy("link")
        .orderBy(*[F.col(c).desc_nulls_last() for c in ORDER])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    priced = F.col("price").isNotNull()
    overtaken = F.coalesce(F.min(F.when(priced, F.col("visible"))).over(later) < F.col("visible"), F.lit(False))
    rows = (
        without_copies(points)
        .withColumn("settled", priced & ~overtaken)
        .withColumn("stretch", F.count(F.when(F.col("settled"), 1)).over(earlier))
        .withColumn("settled_price", F.last(F.when(F.col("settled"), F.col("price")), ignorenulls=True).over(earlier))
        .withColumn("titled_until", F.min("visible").over(earlier))
    )
    late = F.when(priced & ~F.col("settled"), F.struct("visible", "price"))
    stretch = in_order(["link", "stretch"]).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("late", F.collect_list(late).over(stretch))

    def change_on(day: Column) -> Column:
        seen = F.filter("late", lambda x: x["visible"] <= day)
        before = F.coalesce(F.get(seen, F.size(seen) - 1)["price"], F.col("settled_price"))
        return priced & (before.isNull() | (before == 0) | (before != F.col("price")))

    arrivals = F.filter(F.transform("late", lambda x: x["visible"]), lambda d: d > F.col("visible"))
    turns = F.array_sort(F.array_distinct(F.concat(F.array("visible"), arrivals)))
    states = rows.withColumn("turns", turns).withColumn(
        "changes",
        F.filter(
            F.transform(
                "turns",
                lambda day, i: F.when(
                    change_on(day),
                    F.struct("time", "_id", "price_text", day.alias("since"), F.get("turns", i + 1).alias("until")),
                ),
            ),
            lambda c: c.isNotNull(),
        ),
    )
    title = F.when(
        F.col("titled_until").isNull() | (F.col("visible") < F.col("titled_until")),
        F.struct(F.col("visible").alias("since"), F.col("titled_until").alias("until"), "title"),
    )
    return states.groupBy("link").agg(
        F.collect_list(title).alias("titles"),
        F.sort_array(F.flatten(F.collect_list(F.when(F.size("changes") > 0, F.col("changes"))))).alias("changes"),
    )


def snapshots_of_days(histories: DataFrame, run_days: list[str]) -> DataFrame:
    """The listing trends of each run day in ``run_days``, cut from dated histories that cover them."""
    days = F.array(*[F.lit(d).cast("date") for d in sorted(run_days)])

    def holds(entry: Column) -> Column:
        return (entry["since"] <= F.col("run_date")) & (entry["until"].isNull() | (F.col("run_date") < entry["until"]))

    return (
        histories.withColumn("run_date", F.explode(days))
        .withColumn("title", F.get(F.filter("titles", holds), F.lit(0)))
        .where(F.col("title").isNotNull())
        .withColumn("changes", F.filter("changes", holds))
        .select(
            "run_date",
            "title.title",
            F.col("link").alias("houseLink"),
            F.size("changes").cast("int").alias("trendSize"),
            F.transform("changes", lambda c: F.struct(c["time"].alias("date"), c["price_text"].alias("price"))).alias(
                "trend"
            ),
        )
    )


def listing_trend_snapshots(raw: DataFrame, run_days: list[str]) -> DataFrame:
    """Listing trends as each run day in ``run_days`` would have computed them."""
    return snapshots_of_days(dated_listing_histories(raw, min(run_days), max(run_days)), run_days)
