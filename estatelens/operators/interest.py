"""Page interest of listings: what drew it, and what it says about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ["views", "saves", "viewings"]


def interest_by_version(versions: DataFrame, interest: DataFrame) -> DataFrame:
    """Divide each week's interest in a listing among the versions that were valid in it.

    A version's share of a week is the time it was valid in that week over the
    time that any was.  A week without a valid version goes whole to version
    null of its link, null counts are 0, and rows that repeat a week count once.
    Versions are cut into weeks first, so the interval join is one on link and
    week and a listing with many versions is spread over its weeks.
    """
    last_week = interest.agg(F.max("weekStart")).first()[0]
    monday = F.to_date(F.date_trunc("week", "valid_from"))
    last = F.coalesce(F.to_date(F.date_trunc("week", F.col("valid_to"))), F.lit(last_week).cast("date"))
    week_end = F.date_add("week", 7).cast("timestamp")
    valid = F.unix_micros(F.least("valid_to", week_end)) - F.unix_micros(F.greatest("valid_from", F.col("week").cast("timestamp")))
    slices = (
        versions.where(monday <= last)
        .select("link", "version", "valid_from", "valid_to", "price", F.explode(F.sequence(monday, last, F.expr("interval 7 days"))).alias("week"))
        .withColumn("valid", valid)
        .where("valid > 0")
        .withColumn("share", F.col("valid") / F.sum("valid").over(Window.partitionBy("link", "week")))
        .drop("valid_to", "valid")
    )
    # Dealt out for the join at once, repeated rows meet without a shuffle of their own.
    weeks = interest.repartition("link", "weekStart").distinct().withColumnRenamed("weekStart", "week")
    share = F.coalesce("share", F.lit(1.0))
    return (
        weeks.join(slices, ["link", "week"], "left")
        .groupBy("link", "version", "valid_from", "price")
        .agg(*[F.sum(F.coalesce(c, F.lit(0)) * share).alias(c) for c in COUNTS])
    )


def recent_interest(interest: DataFrame, weeks: int = 4) -> DataFrame:
    """What was known of a listing's interest on each Monday: mean weekly counts of the ``weeks`` before it.

    Weeks that are missing or null are left out of the mean.
    """
    later = F.explode(F.sequence(F.lit(1), F.lit(weeks)))
    return (
        interest.distinct()
        .withColumn("later", later)
        .groupBy("link", F.date_add("weekStart", F.col("later") * 7).alias("monday"))
        .agg(*[F.avg(c).alias(c) for c in COUNTS])
    )


def interest_around_cuts(cuts: DataFrame, interest: DataFrame) -> DataFrame:
    """Each price cut with the views and saves of the week before its own week and of the week after.

    Counts are null where the week's row is missing or holds null; rows that
    repeat a week count once, and cuts without a link or time are left out.
    Every week of interest is handed to the weeks on both sides of it, so one
    join brings both.
    """
    sides = {"before": 7, "after": -7}
    days = F.explode(F.array(*[F.lit(d) for d in sides.values()]))
    around = interest.select(F.col("link").alias("_l"), "weekStart", "views", "saves", days.alias("days"))
    counts = [F.max(F.when(F.col("days") == d, F.col(c))).alias(f"{c}_{side}") for c in ("views", "saves") for side, d in sides.items()]
    around = around.groupBy("_l", F.date_add("weekStart", F.col("days")).alias("_week")).agg(*counts)
    week = F.to_date(F.date_trunc("week", F.col("time")))
    known = cuts.where(F.col("link").isNotNull() & F.col("time").isNotNull())
    return known.join(around, (F.col("link") == F.col("_l")) & (week == F.col("_week")), "left").select(
        "link", "time", "new_price", "drop_pct", "views_before", "views_after", "saves_before", "saves_after"
    )
