"""Crawl-quality reports: duplicates, orphans, name collisions, coverage, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import parsing as P
from estatelens.operators.analytics import title_tokens
from estatelens.operators.cleaning import distinct_documents
from estatelens.operators.market import newest_crawl

# Two crawls are the same when these fields are all equal (nulls equal too).
CRAWL_IDENTITY = ["link", "gmtCreated", "price", "title", "area", "estateName"]

# What links to one home have in common.
HOME = ["city", "estate", "houseType", "floor", "area_m2"]


def duplicate_crawls(raw: DataFrame) -> DataFrame:
    """Groups of two or more document ids that store the same crawl.

    Grouping treats nulls as equal, which is the required comparison; the
    count and the lowest id are partial aggregates.
    """
    return (
        distinct_documents(raw.select("_id", *CRAWL_IDENTITY))
        .groupBy(*CRAWL_IDENTITY)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("_id").alias("keep_id"))
        .where(F.col("copies") >= 2)
        .select("link", "gmtCreated", "copies", "keep_id")
    )


def dedupe_observations(raw: DataFrame) -> DataFrame:
    """Observations with redelivered copies and duplicate crawls removed.

    Each crawl keeps the row with the lowest ``_id``; all eleven columns come
    from that row.  ``min`` over a struct led by ``_id`` is a partial
    aggregate, so copies collapse map-side before the shuffle.
    """
    others = [c for c in raw.columns if c not in CRAWL_IDENTITY and c != "_id"]
    kept = raw.groupBy(*CRAWL_IDENTITY).agg(F.min(F.struct("_id", *others)).alias("_k"))
    return kept.select("_k._id", *CRAWL_IDENTITY, *[F.col("_k")[c].alias(c) for c in others]).select(*raw.columns)


def dedupe_counts(raw: DataFrame, cleaned: DataFrame) -> dict[str, int]:
    """How many rows each de-duplication rule removed, for the job's report.

    ``cleaned`` is the written result, so its count comes from the stored
    table rather than from running the de-duplication again.
    """
    totals = raw.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_id").alias("ids")).first()
    kept = cleaned.count()
    return {
        "redelivered_copies": totals["rows"] - totals["ids"],
        "duplicate_crawls": totals["ids"] - kept,
        "output_rows": kept,
    }


def orphan_listings(current: DataFrame, estates: DataFrame) -> DataFrame:
    """Current listings whose estate id is missing from the estate directory.

    A left anti join on the id; a null id never matches, so it is always an orphan.
    """
    ids = estates.select(F.col("estateExtId").alias("_ext")).distinct()
    return current.join(ids, current["estateExtId"] == ids["_ext"], "left_anti").select(
        "link", "estateExtId", "estateName"
    )


def estate_name_collisions(raw: DataFrame) -> DataFrame:
    """Estate names used by two or more distinct estate ids."""
    return (
        raw.where(F.col("estateName").isNotNull() & F.col("estateExtId").isNotNull())
        .groupBy("estateName")
        .agg(
            F.count_distinct("estateExtId").alias("estates"),
            F.count_distinct("city").alias("cities"),
            F.sort_array(F.collect_set("estateExtId")).alias("ext_ids"),
        )
        .where(F.col("estates") >= 2)
    )


def crawl_coverage_daily(raw: DataFrame) -> DataFrame:
    """Per city and crawl day: observations, listings covered and how many failed typing."""
    docs = distinct_documents(raw.select("_id", "city", "link", "gmtCreated", "price")).select(
        "city",
        "link",
        P.parse_crawl_time("gmtCreated").alias("time"),
        P.parse_price("price").isNotNull().alias("valid"),
    )
    return (
        docs.where(F.col("time").isNotNull())
        .groupBy("city", F.to_date("time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("link").alias("listings"),
            F.count(F.when(F.col("valid"), F.lit(1))).alias("valid"),
        )
        .withColumn("reject_rate", (F.col("rows") - F.col("valid")).cast("double") / F.col("rows"))
    )


def reject_summary_daily(rejects: DataFrame) -> DataFrame:
    """Rejected observations per insertion day (UTC) and reason."""
    return rejects.groupBy(P.insertion_day_utc("_id").alias("day"), "reason").agg(F.count(F.lit(1)).alias("n"))


def duplicate_homes_across_links(listings: DataFrame) -> DataFrame:
    """Listing links that advertise the same home, one row per link with the smallest link as ``home``.

    Each link counts with the newest value that its crawls read of every field.
    Links may share a home when city, estate (without surrounding spaces), house
    type, floor and area (to 0.01 m²) are known and equal.  Flats of one building
    often agree in all of these, so the headline decides: links are sorted by
    their headlines' words, and a new home begins where fewer than half of the
    words are shared with the headline before.  No pairs are formed and no
    group is collected.  A link without a headline goes with the first home.
    """
    area = F.when(P.parse_area("area") > 0, P.parse_area("area").cast("decimal(18,2)"))
    fields = listings.where(F.col("link").isNotNull()).select(
        "link", "time", "_id", "title", "price", "city", "houseType", "floor", P.strip_space("estateName").alias("estate"), area.alias("area_m2")
    )
    read = [c for c in fields.columns if c not in ("link", "time", "_id")]
    latest = fields.groupBy("link").agg(*[F.min_by(c, F.when(F.col(c).isNotNull(), newest_crawl())).alias(c) for c in read])
    words = F.array_sort(title_tokens(F.col("title")))
    homes = latest.dropna(subset=HOME).withColumn("words", F.when(F.size(words) > 0, words))
    sorted_ = Window.partitionBy(*HOME).orderBy("words", "link")
    before = F.last("words", ignorenulls=True).over(sorted_.rowsBetween(Window.unboundedPreceding, -1))
    differs = F.size(F.array_intersect("words", "before")) * 2 < F.size(F.array_union("words", "before"))
    known = F.col("words").isNotNull() & F.col("before").isNotNull()
    same = Window.partitionBy(*HOME, "number")
    return (
        homes.withColumn("before", before)
        .withColumn("number", F.count_if(known & differs).over(sorted_))
        .select(F.min("link").over(same).alias("home"), "link", F.count("*").over(same).alias("links"), *HOME, "title", "price")
        .where("links > 1")
    )
