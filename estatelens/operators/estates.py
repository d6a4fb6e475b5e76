"""Estate price per square metre and the stored, dated estate price history.

The history holds one document per estate with its points embedded as
``array<struct<date, price>>``.  Everything here works on those arrays with
Spark's higher-order functions (``exists``, ``filter``, ``transform``), so a
document is processed in place and never exploded and regrouped unless the
long form itself is the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.functions.aggregates import unit_price_of_sums
from estatelens.functions.parsing import strip_space
from estatelens.operators.cleaning import with_area

DAY_FORMAT = "yyyy-MM-dd"
DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
POINT_COLUMNS = ["estateName", "estateExtId", "date", "price"]


def newest_listing_order() -> Column:
    """Orders listings newest first, the lowest link winning a tie."""
    return F.struct((-F.unix_micros("time")).alias("t"), F.col("link").alias("l"))


def estate_snapshot_label() -> Column:
    """Aggregate giving an estate's id and point date from its newest current listing.

    The date is that listing's crawl day, not the run day; the lowest link
    wins a tie on crawl time.
    """
    return F.min_by(
        F.struct("estateExtId", F.date_format("time", DAY_FORMAT).alias("date")),
        newest_listing_order(),
    )


def estate_unit_price(current: DataFrame, key: str = "estateName") -> DataFrame:
    """Each estate's yuan per m² over its current listings, as a ratio of sums.

    ``current`` holds typed current listings (``time``, ``price`` and the raw
    ``area`` text).  The estate id and the point's date come from the estate's
    newest listing: the date is that listing's crawl day, not the run day.
    All aggregates combine map-side, so a very large estate is reduced before
    the shuffle.
    """
    return (
        with_area(current)
        .groupBy(key)
        .agg(estate_snapshot_label().alias("_newest"), unit_price_of_sums().alias("price"))
        .select(key, "_newest.estateExtId", "_newest.date", "price")
    )


def estate_daily_summary(current: DataFrame) -> DataFrame:
    """Estate points with the number of homes behind them and a price rounded to 1 yuan."""
    return (
        with_area(current)
        .groupBy("estateName")
        .agg(
            estate_snapshot_label().alias("_newest"),
            unit_price_of_sums().alias("price"),
            F.count(F.lit(1)).alias("homes"),
            F.count(F.when(F.col("area_ok"), F.lit(1))).alias("area_homes"),
        )
        .select(
            "estateName",
            "_newest.estateExtId",
            "_newest.date",
            "price",
            F.round("price", 0).cast("bigint").alias("price_yuan"),
            "homes",
            "area_homes",
        )
    )


# ---------------------------------------------------------------- long form


def unnest_estate_trends(history: DataFrame) -> DataFrame:
    """One row per stored point with its 0-based position, in stored order.

    A document whose ``trends`` is null or empty gives one row with null
    position, date and price, so no estate disappears.
    """
    return history.select(
        "_id", "estateName", "estateExtId", F.posexplode_outer("trends").alias("pos", "point")
    ).select("_id", "estateName", "estateExtId", "pos", "point.date", "point.price")


def nest_estate_trends(points: DataFrame) -> DataFrame:
    """One document per ``_id`` with its points ordered by position.

    Rows with a null position stand for a document without points and
    contribute only the document itself, so a null array comes back empty.
    """
    entry = F.when(
        F.col("pos").isNotNull(),
        F.struct("pos", F.struct("date", "price").alias("p")),
    )
    return (
        points.groupBy("_id")
        .agg(
            F.first("estateName", ignorenulls=True).alias("estateName"),
            F.first("estateExtId", ignorenulls=True).alias("estateExtId"),
            F.sort_array(F.collect_list(entry)).alias("_pts"),
        )
        .select(
            "_id",
            "estateName",
            "estateExtId",
            F.transform("_pts", lambda e: e["p"]).cast(schemas.ESTATE_TREND["trends"].dataType).alias("trends"),
        )
    )


# ---------------------------------------------------------------- merging


def _holds_date(trends: Column, date: Column) -> Column:
    return F.exists(F.coalesce(trends, F.array()), lambda p: p["date"] == date)


def new_trend_points(points: DataFrame, history: DataFrame) -> DataFrame:
    """Points whose estate holds no stored point for that date in any document.

    A left anti join on the estate name (null-safe) whose extra condition
    searches the stored array, so the history is never exploded.
    """
    h = history.select(F.col("estateName").alias("_h_name"), F.col("trends").alias("_h_trends"))
    cond = points["estateName"].eqNullSafe(h["_h_name"]) & _holds_date(h["_h_trends"], points["date"])
    return points.join(h, cond, "left_anti").select(*POINT_COLUMNS)


def align_estate_history(history: DataFrame, points: DataFrame) -> DataFrame:
    """Pair each estate's new point with the stored document that takes it.

    A full outer join on the estate name (exact text, null-safe), so estates
    with only a document or only a point pass through.  Where a name has
    several documents only the lowest ``_id`` is paired; the others come
    through unpaired.  History columns are prefixed ``h_``, point columns
    ``p_``; ``h_trends`` is never null.
    """
    first_doc = F.row_number().over(Window.partitionBy("estateName").orderBy(F.col("_id").asc_nulls_last()))
    h = history.select(
        F.col("_id").alias("h_id"),
        F.col("estateName").alias("h_name"),
        F.col("estateExtId").alias("h_ext"),
        F.coalesce("trends", F.array().cast(schemas.ESTATE_TREND["trends"].dataType)).alias("h_trends"),
        (first_doc == 1).alias("h_target"),
    )
    p = points.select(
        F.col("estateName").alias("p_name"),
        F.col("estateExtId").alias("p_ext"),
        F.struct(F.col("date"), F.col("price").cast("double").alias("price")).alias("p_point"),
    )
    return h.join(p, h["h_name"].eqNullSafe(p["p_name"]) & h["h_target"], "full_outer")


def merge_estate_trends(history: DataFrame, points: DataFrame) -> DataFrame:
    """Append each estate's new point to its stored history, first write winning.

    * Names match exactly and null-safely.  Where a name has several
      documents, the one with the lowest ``_id`` takes the point and the
      others pass through unchanged.
    * The point goes at the end of the series unless that document already
      holds the date (the stored point wins, even with a null price); late
      points are appended, not sorted in.
    * A null ``trends`` counts as, and is written as, an empty array.
    * An estate without a document gets a new one with a null ``_id``.

    Merging the same points again changes nothing, and merging into an empty
    history returns exactly the points, so the first run needs no special case.
    """
    joined = align_estate_history(history, points)
    has_doc = F.col("h_target").isNotNull()
    has_point = F.col("p_point").isNotNull()
    appended = F.when(
        has_point & ~F.exists("h_trends", lambda q: q["date"] == F.col("p_point")["date"]),
        F.array_append(F.col("h_trends"), F.col("p_point")),
    ).otherwise(F.col("h_trends"))
    return joined.select(
        F.when(has_doc, F.col("h_id")).alias("_id"),
        F.when(has_doc, F.col("h_name")).otherwise(F.col("p_name")).alias("estateName"),
        F.when(has_doc, F.col("h_ext")).otherwise(F.col("p_ext")).alias("estateExtId"),
        F.when(has_doc, appended).otherwise(F.array("p_point")).alias("trends"),
    )


# ---------------------------------------------------------------- auditing


def _valid_day(d: Column) -> Column:
    return d.rlike(DAY_PATTERN) & F.try_to_timestamp(d, F.lit(DAY_FORMAT)).isNotNull()


def shared_name_count(history: DataFrame) -> int:
    """Number of estate names that several history documents use."""
    return history.groupBy("estateName").count().where("count > 1").count()


def trend_history_audit(history: DataFrame) -> DataFrame:
    """Every (document, problem) pair that breaks the history's rules.

    Point problems carry the number of offending points in ``detail``;
    ``shared_name`` carries the number of documents using the name.
    """
    t = F.col("trends")
    n_null_price = F.size(F.filter(t, lambda p: p["price"].isNull()))
    n_null_date = F.size(F.filter(t, lambda p: p["date"].isNull()))
    n_bad_date = F.size(F.filter(t, lambda p: p["date"].isNotNull() & ~_valid_day(p["date"])))
    n_repeated = F.size(
        F.filter(
            t,
            lambda p: p["date"].isNotNull()
            & (F.size(F.filter(t, lambda q: q["date"] == p["date"])) > 1),
        )
    )
    n_out_of_order = F.size(
        F.filter(t, lambda p, i: (i > 0) & (p["date"] < t[i - 1]["date"]))
    )
    sharing = F.count(F.lit(1)).over(Window.partitionBy("estateName"))

    def problem(name: str, applies: Column, detail: Column | None = None) -> Column:
        d = detail if detail is not None else F.lit(None)
        return F.when(applies, F.struct(F.lit(name).alias("problem"), d.cast("int").alias("detail")))

    problems = F.array(
        problem("null_trends", t.isNull()),
        problem("empty_trends", t.isNotNull() & (F.size(t) == 0)),
        problem("null_price", n_null_price > 0, n_null_price),
        problem("null_date", n_null_date > 0, n_null_date),
        problem("bad_date", n_bad_date > 0, n_bad_date),
        problem("repeated_date", n_repeated > 0, n_repeated),
        problem("out_of_order", n_out_of_order > 0, n_out_of_order),
        problem("shared_name", F.col("_sharing") > 1, F.col("_sharing")),
        problem("missing_ext_id", F.col("estateExtId").isNull()),
    )
    return (
        history.withColumn("_sharing", sharing)
        .select("_id", "estateName", F.explode(F.filter(problems, lambda x: x.isNotNull())).alias("x"))
        .select("_id", "estateName", "x.problem", "x.detail")
    )


def valid_points_by_day(trends: Column) -> Column:
    """Priced points with a valid day, first stored point per day, sorted by day."""
    indexed = F.transform(
        F.coalesce(trends, F.array().cast(schemas.ESTATE_TREND["trends"].dataType)),
        lambda p, i: F.struct(p["date"].alias("date"), i.alias("pos"), p["price"].alias("price")),
    )
    valid = F.filter(indexed, lambda x: x["price"].isNotNull() & _valid_day(x["date"]))
    first_per_day = F.filter(
        valid, lambda x: ~F.exists(valid, lambda y: (y["date"] == x["date"]) & (y["pos"] < x["pos"]))
    )
    return F.sort_array(first_per_day)


def estate_trend_changes(history: DataFrame) -> DataFrame:
    """Each estate's latest stored price against the one before it."""
    s = valid_points_by_day(F.col("trends"))
    return (
        history.select("_id", "estateName", s.alias("_s"))
        .where(F.size("_s") >= 2)
        .select(
            "_id",
            "estateName",
            F.try_element_at("_s", F.lit(-1))["date"].alias("last_date"),
            F.try_element_at("_s", F.lit(-1))["price"].alias("last_price"),
            F.try_element_at("_s", F.lit(-2))["date"].alias("prev_date"),
            F.try_element_at("_s", F.lit(-2))["price"].alias("prev_price"),
        )
        .withColumn(
            "change_pct",
            F.try_divide(F.col("last_price") - F.col("prev_price"), F.col("prev_price")) * F.lit(100.0),
        )
    )


def estate_trend_top_movers(changes: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` estates by latest change, rising and falling.

    ``row_number() <= k`` lets Spark cut each map partition to ``k`` rows per
    direction before the shuffle, so the ranking task sees at most
    ``k * partitions`` rows whatever the number of estates.
    """
    up = changes.where(F.col("change_pct") > 0).withColumn("direction", F.lit("up")).withColumn(
        "_key", -F.col("change_pct")
    )
    down = changes.where(F.col("change_pct") < 0).withColumn("direction", F.lit("down")).withColumn(
        "_key", F.col("change_pct")
    )
    rank = F.row_number().over(Window.partitionBy("direction").orderBy("_key", "_id"))
    return (
        up.unionByName(down)
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("direction", "rank", "_id", "estateName", "change_pct")
    )


def _as_points(arr: Column) -> Column:
    return F.transform(arr, lambda x: F.struct(x["date"].alias("date"), x["price"].alias("price")))


def merged_sequences(history: DataFrame, points: DataFrame) -> DataFrame:
    """Stored estate histories with the points that a sequence of runs adds to them.

    ``points`` holds (estateName, estateExtId, date, price) plus an orderable
    ``run`` column, at most one point per estate and run.  Per date the
    earliest run wins unless the document already holds the date, and an estate
    without a document gets one new document whose estate id comes from its
    first point.  ``added`` keeps the run of each point, so the history after
    any run is the beginning of the last one's (:func:`history_after`); ``since``
    is a new document's first run.  Each estate's sequence holds one point per
    run, so it is bounded by the number of runs.
    """
    point = F.struct("run", "date", F.col("price").cast("double").alias("price"), "estateExtId")
    seq = points.groupBy("estateName").agg(F.sort_array(F.collect_list(point)).alias("_seq"))
    first_per_date = F.filter(
        "_seq", lambda x, i: ~F.exists(F.slice("_seq", 1, i), lambda y: y["date"] == x["date"])
    )
    seq = seq.select(F.col("estateName").alias("p_name"), first_per_date.alias("p_seq"))
    first_doc = F.row_number().over(Window.partitionBy("estateName").orderBy(F.col("_id").asc_nulls_last()))
    no_points = F.array().cast(schemas.ESTATE_TREND["trends"].dataType)
    h = history.select(
        F.col("_id").alias("h_id"),
        F.col("estateName").alias("h_name"),
        F.col("estateExtId").alias("h_ext"),
        F.coalesce("trends", no_points).alias("h_trends"),
        (first_doc == 1).alias("h_target"),
    )
    joined = h.join(seq, h["h_name"].eqNullSafe(seq["p_name"]) & h["h_target"], "full_outer")
    has_doc = F.col("h_target").isNotNull()
    fresh = F.filter("p_seq", lambda x: ~F.exists(F.coalesce("h_trends", no_points), lambda p: p["date"] == x["date"]))
    return joined.select(
        F.col("h_id").alias("_id"),
        F.when(has_doc, F.col("h_name")).otherwise(F.col("p_name")).alias("estateName"),
        F.when(has_doc, F.col("h_ext")).otherwise(F.col("p_seq")[0]["estateExtId"]).alias("estateExtId"),
        F.coalesce("h_trends", no_points).alias("trends"),
        fresh.alias("added"),
        F.when(~F.coalesce(has_doc, F.lit(False)), F.col("p_seq")[0]["run"]).alias("since"),
    )


def history_after(merged: DataFrame, run: str) -> DataFrame:
    """The histories of :func:`merged_sequences` as they are after the run in column ``run``."""
    known = merged.where(F.col("since").isNull() | (F.col("since") <= F.col(run)))
    return _with_added_points(known.withColumn("added", F.filter("added", lambda x: x["run"] <= F.col(run))), run)


def merge_point_sequences(history: DataFrame, points: DataFrame) -> DataFrame:
    """Merge a sequence of daily points per estate, as if :func:`merge_estate_trends` were applied run after run."""
    return _with_added_points(merged_sequences(history, points))


def _with_added_points(merged: DataFrame, *columns: str) -> DataFrame:
    trends = F.when(F.col("added").isNull(), F.col("trends")).otherwise(F.concat("trends", _as_points(F.col("added"))))
    return merged.select(*columns, "_id", "estateName", "estateExtId", trends.alias("trends"))


def estate_history_coverage(current: DataFrame, history: DataFrame, run_day: str) -> DataFrame:
    """How far each estate's stored history lags behind the run day.

    One row per estate name with current listings: its number of current
    listings, the newest valid stored date (null when the estate has no
    document or no valid point), the number of documents for the name and
    ``days_behind`` = run day minus that date.  Estates without any stored
    point are the ones a refresh would create; large lags show estates the
    refresh keeps missing.
    """
    listed = current.groupBy("estateName").agg(F.count(F.lit(1)).alias("listings"))
    newest = F.array_max(F.transform(valid_points_by_day(F.col("trends")), lambda p: p["date"]))
    docs = history.groupBy("estateName").agg(
        F.max(newest).alias("last_date"), F.count(F.lit(1)).alias("documents")
    ).withColumnRenamed("estateName", "_h")
    joined = listed.join(docs, listed["estateName"].eqNullSafe(docs["_h"]), "left")
    return joined.select(
        "estateName",
        "listings",
        "last_date",
        F.coalesce("documents", F.lit(0)).alias("documents"),
        F.datediff(F.lit(run_day).cast("date"), F.to_date("last_date")).alias("days_behind"),
    )


# ---------------------------------------------------------------- history by estate id


def identified_points(history: DataFrame, directory: DataFrame) -> DataFrame:
    """Every stored point with the estate id of its document, and why it can't be kept.

    A document without an id gets the only one that the directory has for its
    name, surrounding white space aside.  ``reason`` is null for the points that
    make up the estate's series: priced, on a real day, and the first stored of
    their day by document and position.  A document without points has one row
    with a null ``pos``.
    """
    ids = directory.groupBy(strip_space("name").alias("_name")).agg(
        F.count_distinct("estateExtId").alias("_ids"), F.min("estateExtId").alias("_only")
    )
    known = history.join(ids.where("_ids = 1"), strip_space("estateName") == F.col("_name"), "left")
    points = known.select(
        "_id", "estateName", F.coalesce("estateExtId", "_only").alias("estateExtId"), F.posexplode_outer("trends").alias("pos", "point")
    ).select("_id", "estateName", "estateExtId", "pos", "point.*")
    # Documents without an id stand for themselves.
    own = F.when(F.col("estateExtId").isNull(), F.col("_id"))
    reason = (
        F.when(F.col("pos").isNull(), F.lit(None))
        .when(F.col("price").isNull(), F.lit("null_price"))
        .when(F.col("date").isNull() | ~_valid_day(F.col("date")), F.lit("bad_date"))
    )
    points = points.withColumn("own", own).withColumn("reason", reason)
    same_day = Window.partitionBy("estateExtId", "own", "date", F.col("reason").isNull()).orderBy("_id", "pos")
    repeated = F.col("pos").isNotNull() & F.col("reason").isNull() & (F.row_number().over(same_day) > 1)
    return points.withColumn("reason", F.when(repeated, F.lit("repeated_date")).otherwise(F.col("reason")))


def history_by_estate_id(points: DataFrame) -> DataFrame:
    """One history document per estate id from :func:`identified_points`, its days in ascending order.

    The document with the lowest ``_id`` gives its id and name to the estate.
    """
    kept = F.when(F.col("pos").isNotNull() & F.col("reason").isNull(), F.struct("date", "price"))
    return (
        points.groupBy("estateExtId", "own")
        .agg(F.min(F.struct("_id", "estateName")).alias("first"), F.sort_array(F.collect_list(kept)).alias("trends"))
        .select("first._id", "first.estateName", "estateExtId", F.col("trends").cast(schemas.ESTATE_TREND["trends"].dataType).alias("trends"))
    )


def names_of_several_estates(history: DataFrame, directory: DataFrame) -> DataFrame:
    """Estate names, without surrounding white space, that several estate ids go by."""
    named = history.select(strip_space("estateName").alias("estateName"), "estateExtId").union(
        directory.select(strip_space("name"), "estateExtId")
    )
    return named.groupBy("estateName").agg(F.sort_array(F.collect_set("estateExtId")).alias("estateExtIds")).where(F.size("estateExtIds") > 1)
