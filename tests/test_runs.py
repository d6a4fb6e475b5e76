"""Jobs over several runs, and reports over crawls outside of their period; all rows are made up here."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.operators import analytics, estates, market, snapshots
from estatelens.operators.cleaning import export_listings, typed_listings
from estatelens.plans import jobs
from estatelens.sources.storage import VersionedTable
from estatelens.sources.tables import read_house_detail, table_location


def observations(spark, rows):
    """``(number, link, crawl time, price)`` as stored observations of one estate."""
    values = [
        (f"{n:024x}", f"home {link}", link, "1", "E", time, price, "C", "2室1厅", "50平", "低楼层")
        for n, link, time, price in rows
    ]
    order = ["_id", "title", "link", "estateExtId", "estateName", "gmtCreated", "price", "city", "houseType", "area", "floor"]
    return spark.createDataFrame(values, ", ".join(f"{c} string" for c in order)).select(*schemas.HOUSE_DETAIL.names)


def test_reports_hold_no_days_of_crawls_outside_their_period(spark):
    raw = observations(spark, [(1, "a", "2024-02-20 10:00:00", "100"), (2, "b", "2024-06-01 10:00:00", "100")])
    listings = typed_listings(raw)
    assert analytics.rolling_estate_unit_price(listings).count() == 0
    spans = listings.select("link", F.col("time").alias("start_time"), F.col("time").alias("end_time"))
    assert market.active_inventory_daily(spans, listings).count() == 0


def test_stored_prices_with_exponents_reach_the_estate_price(spark):
    raw = observations(spark, [(1, "a", "2024-05-31 10:00:00", "12000000"), (2, "b", "2024-05-31 10:00:00", "50")])
    typed = estates.estate_unit_price(typed_listings(raw)).collect()
    stored = estates.estate_unit_price(snapshots.typed_current(export_listings(typed_listings(raw)))).collect()
    assert [r["price"] for r in stored] == [r["price"] for r in typed]


def line(n, price, time):
    return (
        '{"_id":{"$oid":"%024x"},"title":"home a","link":"a","estateExtId":"1","estateName":"E",'
        '"gmtCreated":"%s","price":"%s","city":"C","area":"50平"}' % (n, time, price)
    )


def test_listing_trends_keep_the_observations_of_earlier_batches(spark, tmp_path):
    stored = observations(spark, [(1, "a", "2024-05-01 10:00:00", "500")])

    def batch(k, price):
        row = (f"f{k}", 1, dt.datetime(2024, 5, k, 12), line(k, price, f"2024-05-0{k} 10:00:00"))
        return spark.createDataFrame([row], schemas.DETAIL_EXPORT)

    jobs.run_listing_trend_table_merge(spark, stored, batch(2, "480"), str(tmp_path), "one")
    for _ in range(2):
        out = jobs.run_listing_trend_table_merge(spark, stored, batch(3, "470"), str(tmp_path), "two")
        assert [float(p["price"]) for p in out.where("houseLink = 'a'").first()["trend"]] == [500.0, 480.0, 470.0]


def test_extended_estate_backfill_equals_one_run(spark, small_dir, tmp_path):
    raw = read_house_detail(spark, table_location(small_dir, "house_detail"))
    history = spark.createDataFrame([], schemas.ESTATE_TREND)

    def points(location, *ranges):
        for first, last in ranges:
            out = jobs.run_estate_trend_backfill(spark, raw, history, str(tmp_path / location), first, last)
        return sorted((r["estateName"] or "", str(r["trends"])) for r in out.collect())

    whole = points("whole", ("2024-05-20", "2024-05-24"))
    assert whole and points("parts", ("2024-05-20", "2024-05-21"), ("2024-05-20", "2024-05-24")) == whole


def test_refresh_warns_when_documents_share_a_name(spark, tmp_path, caplog):
    twice = spark.createDataFrame([("1", "E", "1", []), ("2", "E", "1", [])], schemas.ESTATE_TREND)
    VersionedTable(spark, str(tmp_path)).write(twice)
    current = export_listings(typed_listings(observations(spark, [(1, "a", "2024-05-31 10:00:00", "100")])))
    with caplog.at_level(logging.WARNING):
        jobs.run_estate_trend_refresh(spark, current, str(tmp_path))
    assert "1 estate names are shared" in caplog.text


def test_weekly_report_appends_new_weeks_only(spark, tmp_path):
    # Monday 2024-03-04 starts the first week, 2024-03-11 the second.
    # Each report sees a crawl of a third home well past the end of its last week.
    first = observations(spark, [(1, "a", "2024-03-05 10:00:00", "100"), (4, "c", "2024-06-10 10:00:00", "50")])
    both = first.union(observations(spark, [(2, "a", "2024-03-12 10:00:00", "90"), (3, "b", "2024-03-06 10:00:00", "70")]))
    location = str(tmp_path / "report")

    def report(raw):
        out = jobs.run_weekly_report(spark, raw, location)
        return sorted((str(r["week"]), r["active"], r["appeared"], r["cuts"]) for r in out.collect())

    week_one = ("2024-03-04", 1, 1, 0)
    assert report(first) == report(first) == [week_one]
    assert report(both) == report(both) == [week_one, ("2024-03-11", 1, 0, 1)]
