"""Ready-to-run queries over a folder of exported collections.

Each function takes a session and the folder holding ``house_detail``,
``estate_detail``, ``estate_trend`` and ``detail_export`` (one Parquet export
each) and returns a DataFrame.  Queries that the schedule persists write to a
fresh folder under the session's shared checkpoint folder and return what they
read back, so the written table is what the caller sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.functions import parsing as P
from estatelens.operators import analytics, cleaning, cut_effect, estates, interest, market, matching, models, quality, regimes, snapshots, trends, versions
from estatelens.plans import jobs
from estatelens.session import cut_lineage, work_location
from estatelens.sources.storage import VersionedTable
from estatelens.sources.tables import (
    read_detail_export,
    read_estate_detail,
    read_estate_trend,
    read_house_detail,
    read_listing_interest,
    read_partner_listings,
    table_location,
)

AS_OF = snapshots.DEFAULT_AS_OF
#: Run time after the landed crawl export.
EXPORT_AS_OF = "2024-06-01 06:00:00"


def house_detail(spark: SparkSession, folder: str) -> DataFrame:
    return read_house_detail(spark, table_location(folder, "house_detail"))


def estate_detail(spark: SparkSession, folder: str) -> DataFrame:
    return read_estate_detail(spark, table_location(folder, "estate_detail"))


def estate_trend(spark: SparkSession, folder: str) -> DataFrame:
    return read_estate_trend(spark, table_location(folder, "estate_trend"))


def detail_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_detail_export(spark, table_location(folder, "detail_export"))


def listing_interest(spark: SparkSession, folder: str) -> DataFrame:
    return read_listing_interest(spark, table_location(folder, "listing_interest"))


def current(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Typed current listings at ``as_of``."""
    return snapshots.current_rows(house_detail(spark, folder), as_of)


def seeded_history(spark: SparkSession, folder: str, name: str = "estate_trend") -> str:
    """A new versioned history store whose first version copies the stored history."""
    location = work_location(spark, name)
    VersionedTable(spark, location).write(estate_trend(spark, folder), "seed")
    return location


# ---------------------------------------------------------------- typing


def normalize_listings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_listings(house_detail(spark, folder))


def listing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.listing_rejects(house_detail(spark, folder))


def normalize_crawl_times(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_crawl_times(house_detail(spark, folder))


def normalize_areas(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_areas(house_detail(spark, folder))


def normalize_estates(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_estates(estate_detail(spark, folder))


def export_listings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.export_listings(cleaning.normalize_listings(house_detail(spark, folder)))


def price_observations(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.price_observations(house_detail(spark, folder))


# ---------------------------------------------------------------- current listings


def current_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored current listings for the run time and read them back."""
    result = jobs.run_current_listings(spark, house_detail(spark, folder), work_location(spark, "current"), AS_OF)
    return result.read()


def count_recent(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.count_recent(house_detail(spark, folder), AS_OF)


def latest_observation_per_listing(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.latest_observation_per_listing(cleaning.typed_listings(house_detail(spark, folder)))


def current_listings_estate_relative(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.current_relative_to_estate(house_detail(spark, folder))


# ---------------------------------------------------------------- estates


def estate_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    return estates.estate_unit_price(current(spark, folder))


def estate_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return estates.estate_daily_summary(current(spark, folder))


def unnest_estate_trends(spark: SparkSession, folder: str) -> DataFrame:
    return estates.unnest_estate_trends(estate_trend(spark, folder))


def nest_estate_trends(spark: SparkSession, folder: str) -> DataFrame:
    return estates.nest_estate_trends(estates.unnest_estate_trends(estate_trend(spark, folder)))


def new_trend_points(spark: SparkSession, folder: str) -> DataFrame:
    return estates.new_trend_points(estates.estate_unit_price(current(spark, folder)), estate_trend(spark, folder))


def merge_estate_trends(spark: SparkSession, folder: str) -> DataFrame:
    """The day's points merged into the stored history and into an empty one."""
    points = cut_lineage(estates.estate_unit_price(current(spark, folder)))
    stored = estates.merge_estate_trends(estate_trend(spark, folder), points)
    empty = estates.merge_estate_trends(spark.createDataFrame([], schemas.ESTATE_TREND), points)
    return stored.select(F.lit("stored").alias("history"), "*").unionByName(
        empty.select(F.lit("empty").alias("history"), "*")
    )


def load_trend_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history as a merge reads it: the newest complete version."""
    return VersionedTable(spark, table_location(folder, "estate_trend")).read_latest(schemas.ESTATE_TREND)


def trend_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    return estates.trend_history_audit(estate_trend(spark, folder))


def estate_trend_changes(spark: SparkSession, folder: str) -> DataFrame:
    return estates.estate_trend_changes(estate_trend(spark, folder))


def estate_trend_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    return estates.estate_trend_top_movers(estates.estate_trend_changes(estate_trend(spark, folder)))


def estate_trend_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge today's points into a copy of the stored history as a new version."""
    cur = jobs.run_current_listings(spark, house_detail(spark, folder), work_location(spark, "current"), AS_OF)
    return jobs.run_estate_trend_refresh(spark, cur.read(), seeded_history(spark, folder), AS_OF)


def trend_history_by_estate_id(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate a copy of the stored history from estate names to estate ids."""
    return jobs.run_trend_history_migration(
        spark, seeded_history(spark, folder), estate_detail(spark, folder), work_location(spark, "trend_migration")
    )


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled run: current listings, then the estate history, restartable."""
    return jobs.run_daily_refresh(
        spark, house_detail(spark, folder), work_location(spark, "daily"), seeded_history(spark, folder), AS_OF
    )


# ---------------------------------------------------------------- listing trends


def listing_price_trends(spark: SparkSession, folder: str) -> DataFrame:
    """The run day's listing-trend snapshot, written and read back."""
    return jobs.run_listing_price_trends(spark, house_detail(spark, folder), work_location(spark, "house_result"))


def trend_snapshot_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the run day's listing trends and return what changed since the day before."""
    return jobs.run_trend_snapshot_publish(spark, house_detail(spark, folder), work_location(spark, "published_trends"))


def price_change_points(spark: SparkSession, folder: str) -> DataFrame:
    return trends.price_change_points(house_detail(spark, folder))


def full_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return trends.full_price_history(house_detail(spark, folder))


def title_changes(spark: SparkSession, folder: str) -> DataFrame:
    return trends.title_changes(house_detail(spark, folder))


def listing_versions(spark: SparkSession, folder: str) -> DataFrame:
    return versions.listing_versions(cleaning.typed_listings(house_detail(spark, folder)))


def interest_by_listing_version(spark: SparkSession, folder: str) -> DataFrame:
    return interest.interest_by_version(listing_versions(spark, folder), listing_interest(spark, folder))


def price_cut_effect(spark: SparkSession, folder: str) -> DataFrame:
    raw = house_detail(spark, folder)
    return cut_effect.price_cut_effect(
        cleaning.typed_listings(raw), trends.price_change_points(raw), listing_interest(spark, folder)
    )


# ---------------------------------------------------------------- reports


def market_cube(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.market_cube(cleaning.typed_listings(house_detail(spark, folder)), estate_detail(spark, folder))


def city_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.city_unit_price(current(spark, folder))


def unit_price_by_house_type(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unit_price_by_house_type(current(spark, folder))


def house_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.house_type_mix(current(spark, folder))


def estate_price_ranking_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.estate_price_ranking_by_city(current(spark, folder))


def unit_price_quantiles_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unit_price_quantiles_by_city(current(spark, folder))


def approx_unit_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_unit_price_quantiles(cleaning.normalize_listings(house_detail(spark, folder)))


def approx_distinct_listings(spark: SparkSession, folder: str) -> DataFrame:
    docs = cleaning.distinct_documents(house_detail(spark, folder)).withColumn("time", P.parse_crawl_time())
    return analytics.approx_distinct_listings(docs)


def most_crawled_listings(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.most_crawled_listings(cleaning.distinct_documents(house_detail(spark, folder)))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_outliers(current(spark, folder))


def rolling_estate_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_estate_unit_price(cleaning.typed_listings(house_detail(spark, folder)))


def title_token_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.title_token_unit_price(current(spark, folder))


def estate_unit_price_by_district(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.estate_unit_price_by_district(current(spark, folder), estate_detail(spark, folder))


def estate_crawl_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.estate_crawl_freshness(cleaning.typed_listings(house_detail(spark, folder)), AS_OF)


def duplicate_crawls(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_crawls(house_detail(spark, folder))


def dedupe_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned observations and read them back; the removal counts are logged."""
    raw = house_detail(spark, folder)
    table = VersionedTable(spark, work_location(spark, "house_detail_clean"))
    version = table.write(quality.dedupe_observations(raw), "dedupe")
    cleaned = table.read_version(version, schemas.HOUSE_DETAIL)
    jobs.log.info("dedupe removed %s", quality.dedupe_counts(raw, cleaned))
    return cleaned


def orphan_listings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_listings(current(spark, folder), estate_detail(spark, folder))


def estate_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.estate_name_collisions(house_detail(spark, folder))


def crawl_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    return quality.crawl_coverage_daily(house_detail(spark, folder))


def reject_summary_daily(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reject_summary_daily(cleaning.listing_rejects(house_detail(spark, folder)))


# ---------------------------------------------------------------- market


def listing_market_spans(spark: SparkSession, folder: str) -> DataFrame:
    return market.listing_market_spans(cleaning.typed_listings(house_detail(spark, folder)))


def relisted_listings(spark: SparkSession, folder: str) -> DataFrame:
    return market.relisted_listings(listing_market_spans(spark, folder))


def new_listings(spark: SparkSession, folder: str) -> DataFrame:
    return market.new_listings(cleaning.typed_listings(house_detail(spark, folder)), AS_OF)


def delisted_listings(spark: SparkSession, folder: str) -> DataFrame:
    return market.delisted_listings(cleaning.typed_listings(house_detail(spark, folder)), AS_OF)


def days_on_market_by_estate(spark: SparkSession, folder: str) -> DataFrame:
    return market.days_on_market_by_estate(cleaning.typed_listings(house_detail(spark, folder)))


def active_inventory_daily(spark: SparkSession, folder: str) -> DataFrame:
    listings = cleaning.typed_listings(house_detail(spark, folder))
    return market.active_inventory_daily(market.listing_market_spans(listings), listings)


def price_cut_listings(spark: SparkSession, folder: str) -> DataFrame:
    raw = house_detail(spark, folder)
    cuts = market.price_cut_listings(
        snapshots.current_rows(raw, AS_OF), market.first_asking_prices(trends.price_points(raw))
    )
    return cuts.drop("city")


def largest_price_cuts(spark: SparkSession, folder: str) -> DataFrame:
    raw = house_detail(spark, folder)
    cuts = market.price_cut_listings(
        snapshots.current_rows(raw, AS_OF), market.first_asking_prices(trends.price_points(raw))
    )
    return market.largest_price_cuts(cuts)


def price_change_counts_by_estate(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_change_counts_by_estate(trends.kept_change_points(house_detail(spark, folder)))


def time_on_market_curve(spark: SparkSession, folder: str) -> DataFrame:
    return market.time_on_market_curve(cleaning.typed_listings(house_detail(spark, folder)), AS_OF)


def first_price_vs_estate_history(spark: SparkSession, folder: str) -> DataFrame:
    listings = cleaning.typed_listings(house_detail(spark, folder))
    return market.first_price_vs_estate_history(listings, estate_trend(spark, folder))


def weekly_market_report(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly report, appended to a new stored report and read back."""
    return jobs.run_weekly_report(spark, house_detail(spark, folder), work_location(spark, "weekly_report"))


# ---------------------------------------------------------------- export increments


def ingest_detail_export(spark: SparkSession, folder: str) -> DataFrame:
    """Typed export rows, written with their quarantine, read back."""
    return jobs.run_ingest_detail_export(spark, detail_export(spark, folder), work_location(spark, "ingest"), "export")


def upsert_detail_export(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_upsert_detail_export(
        spark, house_detail(spark, folder), detail_export(spark, folder), work_location(spark, "upsert"), "export"
    )


def listing_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed export and publish a complete record of every home on the market."""
    return jobs.run_listing_profiles(
        spark,
        house_detail(spark, folder),
        detail_export(spark, folder),
        estate_detail(spark, folder),
        listing_interest(spark, folder),
        work_location(spark, "profiles"),
        "export",
        EXPORT_AS_OF,
    )


def listing_trend_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_listing_trend_table_merge(
        spark, house_detail(spark, folder), detail_export(spark, folder), work_location(spark, "trend_table"), "export"
    )


# ---------------------------------------------------------------- backfills


def estate_trend_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_estate_trend_backfill(
        spark, house_detail(spark, folder), estate_trend(spark, folder), work_location(spark, "estate_backfill")
    )


def listing_trend_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_listing_trend_backfill(spark, house_detail(spark, folder), work_location(spark, "listing_backfill"))


# ---------------------------------------------------------------- models and matching


def listing_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Asking price learned on listings' latest rows before May, predicted for current listings."""
    raw = house_detail(spark, folder)
    latest = snapshots.latest_observation_per_listing(cleaning.typed_listings(raw))
    train = latest.where(F.col("time") < P.as_timestamp("2024-05-01 00:00:00"))
    model = models.fit_price_model(train)
    cur = cleaning.with_area(snapshots.current_rows(raw, AS_OF)).where((F.col("area_m2") > 0) & (F.col("price") > 0))
    return models.predict_prices(model, cur).select("link", "price", "predicted")


def estate_for_untagged_listings(spark: SparkSession, folder: str) -> DataFrame:
    return matching.estate_for_untagged_listings(house_detail(spark, folder))


def estate_price_regimes(spark: SparkSession, folder: str) -> DataFrame:
    return regimes.estate_price_regimes(estate_trend(spark, folder))


def estate_name_corrections(spark: SparkSession, folder: str) -> DataFrame:
    partners = read_partner_listings(spark, table_location(folder, "partner_listings"))
    used = house_detail(spark, folder).select("estateName").union(partners.select("estateName"))
    return matching.estate_name_corrections(used, estate_detail(spark, folder))


def estate_price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.estate_price_forecast(estate_trend(spark, folder))


def time_to_delist_model(spark: SparkSession, folder: str) -> DataFrame:
    raw = house_detail(spark, folder)
    return models.time_to_delist(
        cleaning.typed_listings(raw), listing_interest(spark, folder), snapshots.current_rows(raw, AS_OF), AS_OF
    )


def duplicate_homes_across_links(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_homes_across_links(cleaning.typed_listings(house_detail(spark, folder)))


def price_cut_classifier(spark: SparkSession, folder: str) -> DataFrame:
    raw = house_detail(spark, folder)
    return models.price_cut_classifier(
        cleaning.typed_listings(raw),
        trends.kept_change_points(raw),
        listing_interest(spark, folder),
        snapshots.current_rows(raw, AS_OF),
        AS_OF,
    )


def similar_listings(spark: SparkSession, folder: str) -> DataFrame:
    return matching.similar_listings(snapshots.current_rows(house_detail(spark, folder), AS_OF))


def estate_history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Lag of the stored estate history behind the run day, per listed estate."""
    return estates.estate_history_coverage(current(spark, folder), estate_trend(spark, folder), AS_OF[:10])
