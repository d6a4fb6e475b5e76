"""Records of homes on the market, and what price cuts do to page interest; all made-up rows are built here."""

from __future__ import annotations

import datetime as dt

import pytest

from estatelens import schemas
from estatelens.operators.cleaning import typed_listings
from estatelens.operators.cut_effect import price_cut_effect
from estatelens.operators.snapshots import current_rows
from estatelens.operators.trends import price_change_points
from estatelens.plans import jobs, queries as q
from tests.conftest import rows_of_spark
from tests.test_runs import observations


def test_loading_an_export_again_publishes_the_same_profiles(spark, odd_dir, tmp_path):
    lines, rest = q.detail_export(spark, odd_dir), (q.estate_detail(spark, odd_dir), q.listing_interest(spark, odd_dir))
    merged = q.upsert_detail_export(spark, odd_dir)
    location = str(tmp_path)
    once, again = (
        jobs.run_listing_profiles(spark, stored, lines, *rest, location, "export", q.EXPORT_AS_OF)
        for stored in (q.house_detail(spark, odd_dir), merged)
    )
    assert rows_of_spark(once) == rows_of_spark(again)
    listed = current_rows(merged, q.EXPORT_AS_OF).where("link IS NOT NULL").select("link")
    assert rows_of_spark(once.select("link")) == rows_of_spark(listed)


def test_profiles_of_empty_tables(spark, tmp_path):
    tables = [spark.createDataFrame([], s) for s in (schemas.HOUSE_DETAIL, schemas.DETAIL_EXPORT, schemas.ESTATE_DETAIL, schemas.LISTING_INTEREST)]
    assert jobs.run_listing_profiles(spark, *tables, str(tmp_path), "none", q.EXPORT_AS_OF).count() == 0


def test_effect_of_cuts_is_told_from_a_common_trend(spark):
    # Every home's save rate rises by 0.10, that of the cut ones by 0.25 more.
    week = [dt.date(2024, 4, 1) + dt.timedelta(days=7 * i) for i in range(3)]
    prices = {"cut": ("100", "95"), "low end": ("90", "90"), "high end": ("110", "110"), "too dear": ("110.01", "110.01"), "cut later": ("100", "100", "90"), "dear cut": ("500", "400")}
    rows = [(10 * i + k, link, f"{week[k]} 10:00:00", p) for i, (link, ps) in enumerate(prices.items()) for k, p in enumerate(ps)]
    interest = [
        (link, w, 100, saves, None)
        for link in prices
        for w, saves in ((week[0], 10), (week[2], 45 if link in ("cut", "dear cut") else 20))
    ]
    raw = observations(spark, rows)
    found = price_cut_effect(typed_listings(raw), price_change_points(raw), spark.createDataFrame(interest + interest[:1], schemas.LISTING_INTEREST))
    got = {r["link"]: r for r in found.collect()}
    assert set(got) == {"cut", "dear cut"}
    assert (got["cut"]["week"], got["cut"]["matches"]) == (week[1], 2)
    assert got["cut"]["change"] == pytest.approx(0.35) and got["cut"]["effect"] == pytest.approx(0.25)
    assert (got["dear cut"]["matches"], got["dear cut"]["effect"]) == (0, None)
