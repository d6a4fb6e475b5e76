"""Estimators learned from the observations, fitted and applied with Spark aggregates.

The price model is a shrunken hierarchical unit-price estimator: yuan per m²
is estimated per (estate, house type), per estate and per city as ratios of
sums over the training listings, each level shrunk towards its parent in
proportion to how many listings support it, and a listing's predicted price
is its area times the most specific estimate.  Fitting is a handful of
partial aggregates; applying it is a join against tables with one row per
estate, type or city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.parsing import PRICE_UNIT_YUAN
from estatelens.functions.parsing import as_timestamp
from estatelens.operators.cleaning import with_area
from estatelens.operators.estates import valid_points_by_day
from estatelens.operators.interest import recent_interest
from estatelens.operators.market import listing_lifetimes
from estatelens.operators.snapshots import RECENT_HOURS
from estatelens.operators.weekly import week_of
from estatelens.session import cut_lineage

# Pseudo-count of listings that pulls a sparse group's estimate towards its parent.
SHRINKAGE = 0.5


def _overall(rows: DataFrame) -> float:
    r = rows.agg(F.sum("price_yuan").alias("p"), F.sum("area_m2").alias("a")).first()
    return float(r["p"] / r["a"]) if r["a"] else 0.0


def _level(train: DataFrame, keys: list[str], name: str) -> DataFrame:
    return train.groupBy(*keys).agg(
        F.sum("price_yuan").alias(f"{name}_p"), F.sum("area_m2").alias(f"{name}_a"), F.count(F.lit(1)).alias(f"{name}_n")
    )


def fit_price_model(train: DataFrame) -> dict:
    """Per-level sums of price and area over training listings (area and price > 0).

    The overall yuan per m² is one number and is kept as such; the other
    levels are tables with one row per city, estate or (estate, house type).
    """
    rows = with_area(train).where((F.col("area_m2") > 0) & (F.col("price") > 0)).select(
        "city",
        "estateName",
        "houseType",
        (F.col("price").cast("double") * F.lit(float(PRICE_UNIT_YUAN))).alias("price_yuan"),
        F.col("area_m2").cast("double").alias("area_m2"),
    )
    # One row per training listing, read by four aggregates below.
    rows = cut_lineage(rows)
    return {
        "all": _overall(rows),
        "city": _level(rows, ["city"], "city"),
        "estate": _level(rows, ["city", "estateName"], "estate"),
        "type": _level(rows, ["city", "estateName", "houseType"], "type"),
    }


def _shrunk(p: str, a: str, n: str, parent: F.Column) -> F.Column:
    """Ratio of sums shrunk towards ``parent``: (p + k * parent * a / n) / (a + k * a / n)."""
    mean_area = F.col(a) / F.col(n)
    k_area = F.lit(SHRINKAGE) * mean_area
    return F.when(
        F.col(n) > 0, (F.col(p) + parent * k_area) / (F.col(a) + k_area)
    ).otherwise(parent)


def predict_prices(model: dict, listings: DataFrame) -> DataFrame:
    """Add ``predicted`` (in units of 10,000 yuan) to listings with ``area_m2``."""

    def eq(df: DataFrame, keys: list[str], prefix: str):
        cond = None
        for k in keys:
            t = F.col(k).eqNullSafe(df[prefix + k])
            cond = t if cond is None else cond & t
        return cond

    city = model["city"].select(*[F.col(c).alias("c_" + c) if c == "city" else F.col(c) for c in model["city"].columns])
    estate = model["estate"].select(
        *[F.col(c).alias("e_" + c) if c in ("city", "estateName") else F.col(c) for c in model["estate"].columns]
    )
    typ = model["type"].select(
        *[F.col(c).alias("t_" + c) if c in ("city", "estateName", "houseType") else F.col(c) for c in model["type"].columns]
    )
    df = (
        listings.join(city, eq(city, ["city"], "c_"), "left")
        .join(estate, eq(estate, ["city", "estateName"], "e_"), "left")
        .join(typ, eq(typ, ["city", "estateName", "houseType"], "t_"), "left")
    )
    base = F.lit(model["all"])
    u_city = _shrunk("city_p", "city_a", "city_n", base)
    u_estate = _shrunk("estate_p", "estate_a", "estate_n", u_city)
    u_type = _shrunk("type_p", "type_a", "type_n", u_estate)
    predicted = F.col("area_m2").cast("double") * u_type / F.lit(float(PRICE_UNIT_YUAN))
    return df.withColumn("predicted", predicted).drop(*[c for c in df.columns if c not in listings.columns])


def shrunk_ratios(examples: DataFrame, rows: DataFrame, levels: list[list[str]], prior: float) -> DataFrame:
    """Add ``estimate`` to ``rows``: sum of ``part`` over sum of ``whole`` among examples of the same group.

    ``levels`` name the columns of ever finer groups.  Each group's ratio is
    shrunk towards that of the next coarser one, which counts as much as
    ``prior`` of ``whole``.  One example more or less therefore never moves an
    estimate by a jump, and a group without examples takes the coarser ratio.
    """
    total = examples.agg(F.sum("part").alias("part"), F.sum("whole").alias("whole")).first()
    estimate = F.lit(float(total["part"]) / float(total["whole"]) if total["whole"] else 0.0)
    columns = rows.columns
    for i, keys in enumerate(levels):
        sums = examples.groupBy(*[F.col(k).alias(f"_{i}_{k}") for k in keys]).agg(
            F.sum("part").cast("double").alias(f"_{i}_part"), F.sum("whole").cast("double").alias(f"_{i}_whole")
        )
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_{i}_{k}"))
        rows = rows.join(sums, same, "left")
        estimate = (F.coalesce(f"_{i}_part", F.lit(0.0)) + prior * estimate) / (F.coalesce(f"_{i}_whole", F.lit(0.0)) + prior)
    return rows.select(*columns, estimate.alias("estimate"))


# ---------------------------------------------------------------- estate forecast

#: Steps between points that a slope must have behind it to count for half.
SLOPE_PRIOR = 2.0


def estate_price_forecast(history: DataFrame, weeks: int = 4) -> DataFrame:
    """Forecast each estate's yuan per m² for the ``weeks`` weeks after its last point.

    Each document's valid points (priced, real ``yyyy-MM-dd`` days, the first
    stored point per day) get a least-squares line of price against day
    number.  The forecast lies between the last price and that line, nearer to
    the line the more points it has: a single point stays at its price.  One
    row per (document, week ahead).
    """
    pts = history.select("_id", "estateName", F.explode(valid_points_by_day(F.col("trends"))).alias("p")).select(
        "_id", "estateName", F.col("p.date").alias("date"), F.col("p.price").alias("price")
    )
    pts = pts.withColumn("x", F.datediff(F.to_date("date"), F.lit("1970-01-01").cast("date")).cast("double"))
    fit = pts.groupBy("_id", "estateName").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("price", "x").alias("slope"),
        F.regr_intercept("price", "x").alias("intercept"),
        F.max_by("price", "x").alias("last_price"),
        F.max("x").alias("last_x"),
    )
    ahead = fit.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    x = F.col("last_x") + F.col("week") * F.lit(7.0)
    line = F.coalesce(F.col("intercept") + F.col("slope") * x, F.col("last_price"))
    trust = (F.col("points") - 1) / (F.col("points") - 1 + F.lit(SLOPE_PRIOR))
    return ahead.select(
        "_id",
        "estateName",
        F.col("week").cast("int").alias("week"),
        F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), x.cast("int")), "yyyy-MM-dd").alias("date"),
        (F.col("last_price") + trust * (line - F.col("last_price"))).alias("forecast"),
        F.col("last_price"),
        F.col("points"),
    )


# ---------------------------------------------------------------- time to delisting

#: Departures that a coarser group's estimate counts for.
DEPARTURE_PRIOR = 10.0


def _viewing_level() -> F.Column:
    """Mean weekly viewings in steps that double every other one; null where unknown."""
    return F.round(2 * F.log2(1 + F.col("viewings"))).cast("int")


def time_to_delist(listings: DataFrame, interest: DataFrame, current: DataFrame, as_of: str) -> DataFrame:
    """Expected remaining days on the market for each current listing.

    Homes that are viewed often go soon.  Every Monday of every listing's past
    is an example: how often it was being viewed, and how long it then stayed.
    Listings that are still on the market count too, with the time they have
    stayed so far and no departure, so that slow sellers are not left out.  The
    estimate is days stayed per departure among listings viewed as often, in
    the same city, and in the same estate, each shrunk towards the one before.
    Nothing after ``as_of`` is used.
    """
    t0 = as_timestamp(as_of)
    lives = listing_lifetimes(listings.where(F.col("time") < t0)).select(
        "link", "first_seen", "last_seen", "_last.estateName", "_last.city"
    )
    known = recent_interest(interest.where(F.date_add("weekStart", 7) <= F.to_date(t0))).withColumn("viewed", _viewing_level())
    gone = F.col("last_seen") <= t0 - F.make_dt_interval(hours=F.lit(RECENT_HOURS))
    monday = F.col("monday").cast("timestamp")
    stayed = (F.unix_micros(F.when(gone, F.col("last_seen")).otherwise(t0)) - F.unix_micros(monday)) / F.lit(86400e6)
    examples = cut_lineage(
        known.join(lives, "link")
        .where((monday >= F.col("first_seen")) & (stayed > 0))
        .select("viewed", "estateName", "city", stayed.alias("part"), gone.cast("int").alias("whole"))
    )
    now = known.where(F.col("monday") == F.to_date(F.date_trunc("week", t0))).select(F.col("link").alias("_k"), "viewed")
    born = lives.select(F.col("link").alias("_l"), "first_seen")
    rows = (
        current.select("link", "estateName", "city", "time")
        .join(born, F.col("link") == F.col("_l"), "left")
        .join(now, F.col("link") == F.col("_k"), "left")
        .select(
            "link",
            "estateName",
            "city",
            ((F.unix_micros(t0) - F.unix_micros(F.coalesce("first_seen", "time"))) / F.lit(86400e6)).alias("days_on_market"),
            "viewed",
        )
    )
    levels = [["viewed"], ["viewed", "city"], ["viewed", "city", "estateName"]]
    return shrunk_ratios(examples, rows, levels, DEPARTURE_PRIOR).select(
        "link",
        "estateName",
        "city",
        "days_on_market",
        (F.col("days_on_market") + F.col("estimate")).alias("expected_total_days"),
        F.col("estimate").alias("expected_remaining_days"),
    )


# ---------------------------------------------------------------- price cut classifier

AGE_EDGES = [1, 2, 3, 5, 7, 10, 14, 21, 30, 45, 60]
#: Listing-days that a coarser group's cut rate counts for.
PRIOR_PSEUDO_COUNT = 20.0


def _age_bucket(days: F.Column) -> F.Column:
    b = F.lit(len(AGE_EDGES))
    for i, edge in reversed(list(enumerate(AGE_EDGES))):
        b = F.when(days < edge, F.lit(i)).otherwise(b)
    return b


def _cut_days(change_points: DataFrame) -> DataFrame:
    cuts = change_points.where(F.col("time").isNotNull() & (F.col("price") < F.col("prev_price")))
    return cuts.groupBy("link", F.to_date("time").alias("day")).agg(F.count(F.lit(1)).alias("cuts"))


def _save_level() -> F.Column:
    """Visitors in a hundred who save the page, in steps of two; null where unknown."""
    return F.floor(F.try_divide(F.col("saves") * 50, F.col("views"))).cast("int")


def price_cut_classifier(
    listings: DataFrame, change_points: DataFrame, interest: DataFrame, current: DataFrame, as_of: str, horizon_days: int = 14
) -> DataFrame:
    """Chance that each current listing's asking price is cut within ``horizon_days``.

    Training examples are (listing, crawl day) pairs whose label window ends
    before ``as_of``; the label says whether a price cut followed within the
    horizon.  Features are how many of its visitors saved the page in the
    weeks before, the listing's age, whether it was cut before, and its estate.
    The score is the cut rate of examples alike in ever more of these, each
    shrunk towards the coarser one.
    """
    t0 = as_timestamp(as_of)
    days = listings.where(F.col("link").isNotNull() & (F.col("time") < t0)).groupBy("link", F.to_date("time").alias("day")).agg(
        F.max_by("estateName", "time").alias("estateName")
    )
    cuts = _cut_days(change_points.where(F.col("time") < t0))
    per_day = days.join(cuts.withColumnRenamed("link", "_l").withColumnRenamed("day", "_d"),
                        (F.col("link") == F.col("_l")) & (F.col("day") == F.col("_d")), "full_outer").select(
        F.coalesce("link", "_l").alias("link"),
        F.coalesce("day", "_d").alias("day"),
        "estateName",
        F.coalesce("cuts", F.lit(0)).alias("cuts"),
        F.col("day").isNotNull().alias("crawled"),
    )
    n = F.datediff("day", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("link").orderBy(n)
    feats = per_day.select(
        "*",
        F.sum("cuts").over(w.rangeBetween(1, horizon_days)).alias("_future"),
        F.sum("cuts").over(w.rangeBetween(Window.unboundedPreceding, 0)).alias("_prior"),
        F.min("day").over(w.rangeBetween(Window.unboundedPreceding, 0)).alias("_first"),
    )
    saved = recent_interest(interest).select(F.col("link").alias("_s"), "monday", _save_level().alias("saved"))
    feats = cut_lineage(
        feats.where("crawled").join(saved, (F.col("link") == F.col("_s")) & (week_of("day") == F.col("monday")), "left").drop("_s", "monday")
    )
    last_labelled = F.date_sub(F.to_date(t0), horizon_days + 1)
    train = cut_lineage(
        feats.where(F.col("day") <= last_labelled).select(
            "estateName",
            "saved",
            _age_bucket(F.datediff("day", "_first")).alias("age"),
            (F.col("_prior") > 0).alias("cut_before"),
            (F.coalesce("_future", F.lit(0)) > 0).cast("int").alias("part"),
            F.lit(1).alias("whole"),
        )
    )
    history = feats.groupBy(F.col("link").alias("_h")).agg(F.min("day").alias("first_day"), F.sum("cuts").alias("prior_cuts"))
    now = saved.where(F.col("monday") == F.to_date(F.date_trunc("week", t0))).select("_s", "saved")
    rows = (
        current.select("link", "estateName")
        .join(history, F.col("link") == F.col("_h"), "left")
        .join(now, F.col("link") == F.col("_s"), "left")
        .select(
            "link",
            "estateName",
            "saved",
            F.datediff(F.to_date(t0), "first_day").alias("days_on_market"),
            F.coalesce("prior_cuts", F.lit(0)).alias("prior_cuts"),
        )
        .withColumn("age", _age_bucket(F.col("days_on_market")))
        .withColumn("cut_before", F.col("prior_cuts") > 0)
    )
    levels = [["saved"], ["saved", "age"], ["saved", "age", "cut_before"], ["saved", "age", "cut_before", "estateName"]]
    scored = shrunk_ratios(train, rows, levels, PRIOR_PSEUDO_COUNT)
    return scored.select("link", "estateName", "days_on_market", "prior_cuts", F.col("estimate").alias("score"))
