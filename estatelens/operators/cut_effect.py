"""Whether price cuts draw buyers: cut homes against similar homes that kept their price."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.operators.cleaning import with_area
from estatelens.operators.weekly import latest_of_week, weeks_with_cuts
from estatelens.session import cut_lineage

#: Similar homes differ by at most this share of the cut home's price and area.
TOLERANCE = 0.1


def save_rate_changes(interest: DataFrame) -> DataFrame:
    """``(link, week, change)``: save rate of the week after ``week`` minus that of the week before it.

    The rate is saves by views.  Weeks without both rates are left out, and
    rows that repeat a week count once.
    """
    rate = F.col("saves") / F.when(F.col("views") != 0, F.col("views"))
    sides = interest.select("link", "weekStart", rate.alias("rate"), F.explode(F.array(F.lit(7), F.lit(-7))).alias("days"))
    before, after = (F.max(F.when(F.col("days") == d, F.col("rate"))) for d in (7, -7))
    changes = sides.groupBy("link", F.date_add("weekStart", F.col("days")).alias("week")).agg((after - before).alias("change"))
    return changes.where(F.col("change").isNotNull())


def homes_by_week(listings: DataFrame, change_points: DataFrame, interest: DataFrame) -> DataFrame:
    """Homes whose save rate can be compared around a week, as they were advertised the week before.

    ``cut`` is true for a home cut in that week, false for one cut only in the
    week before or after, and null for one that kept its price in all three.
    """
    advertised = latest_of_week(listings, ["city", "houseType", "price", "area"]).withColumn("week", F.date_add("week", 7))
    near = F.explode(F.array(*[F.lit(d) for d in (-7, 0, 7)]))
    cuts = (
        weeks_with_cuts(change_points)
        .select("link", "week", near.alias("days"))
        .groupBy("link", F.date_add("week", F.col("days")).alias("week"))
        .agg(F.max(F.col("days") == 0).alias("cut"))
    )
    homes = save_rate_changes(interest).join(advertised, ["link", "week"]).join(cuts, ["link", "week"], "left")
    return with_area(homes).select("link", "week", "change", "cut", "city", "houseType", "price", "area_m2")


def price_cut_effect(listings: DataFrame, change_points: DataFrame, interest: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Change in the save rate of every cut home, and how much of it similar uncut homes did not share.

    Similar homes are of the same city and house type, with price and area
    within ``tolerance`` of the cut home's.  Prices and areas are put into bands
    as wide as the tolerance, so a home meets only those of its own and the
    neighbouring bands, and a large city is spread over many of them.  Uncut
    homes of equal price and area are added up before they are compared.
    """
    width = -1.01 * math.log(1 - tolerance)  # a little wider, so that rounding can't hide a neighbour

    def band(c: str) -> Column:
        return F.floor(F.ln(F.when(F.col(c) > 0, F.col(c)).cast("double")) / width)

    def bands_around(c: str) -> Column:
        return F.explode_outer(F.sequence(band(c) - 1, band(c) + 1))

    def similar(c: str) -> Column:
        return F.abs(F.col(f"other_{c}") - F.col(c)) <= F.col(c) * F.lit(Decimal(str(tolerance)))

    homes = cut_lineage(homes_by_week(listings, change_points, interest))
    group = ["week", "city", "houseType", "price_band", "area_band"]
    uncut = (
        homes.where(F.col("cut").isNull() & (F.col("price") > 0) & (F.col("area_m2") > 0))
        .groupBy("week", "city", "houseType", F.col("price").alias("other_price"), F.col("area_m2").alias("other_area_m2"))
        .agg(F.count("*").alias("n"), F.sum("change").alias("total"))
        .withColumns({"price_band": band("other_price"), "area_band": band("other_area_m2")})
    )
    cut = homes.where("cut").withColumn("price_band", bands_around("price")).withColumn("area_band", bands_around("area_m2"))
    u = uncut.select(*[F.col(c).alias(f"u_{c}") for c in group], "other_price", "other_area_m2", "n", "total")
    same = [F.col(c) == F.col(f"u_{c}") for c in group]
    pairs = cut.join(u, [*same, similar("price"), similar("area_m2")], "left")
    return (
        pairs.groupBy("link", "week", "change")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("matches"), (F.sum("total") / F.sum("n")).alias("mean"))
        .select("link", "week", "change", "matches", (F.col("change") - F.col("mean")).alias("effect"))
    )
