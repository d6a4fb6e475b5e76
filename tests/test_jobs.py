"""Storage, rerun and backfill behaviour of the jobs, checked against brute force."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.functions import parsing as P
from estatelens.operators import backfill, estates, snapshots, trends
from estatelens.plans import jobs
from estatelens.plans import queries as q
from estatelens.sources.storage import HistoryReadError, VersionedTable, join_path, read_snapshots, write_snapshot
from tests.conftest import rows_of_spark


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="estatelens-job-")


def test_missing_history_reads_empty(spark):
    df = VersionedTable(spark, join_path(_scratch(), "absent")).read_latest(schemas.ESTATE_TREND)
    assert df.count() == 0 and df.columns == ["_id", "estateName", "estateExtId", "trends"]


def test_unreadable_history_fails(spark):
    broken = join_path(_scratch(), "broken")
    os.makedirs(broken)
    # A made-up file that is not Parquet stands in for a damaged export.
    with open(os.path.join(broken, "part-0.parquet"), "w") as fh:
        fh.write("not parquet")
    with pytest.raises(HistoryReadError):
        VersionedTable(spark, broken).read_latest(schemas.ESTATE_TREND).collect()


def test_incomplete_version_is_ignored(spark, small_dir):
    store = join_path(_scratch(), "hist")
    table = VersionedTable(spark, store)
    first = table.write(q.estate_trend(spark, small_dir), "a")
    os.makedirs(os.path.join(store, "version=00000009-b"))
    assert table.latest().name == first.name


def test_snapshot_rerun_replaces_only_its_day(spark, small_dir):
    loc = join_path(_scratch(), "snap")
    df = trends.listing_price_trends(q.house_detail(spark, small_dir))
    write_snapshot(df, loc, "2024-05-31")
    write_snapshot(df, loc, "2024-06-01")
    write_snapshot(df.limit(0), loc, "2024-06-01")
    stored = read_snapshots(spark, loc, schemas.LISTING_TRENDS)
    counts = {r["run_date"].isoformat(): r["count"] for r in stored.groupBy("run_date").count().collect()}
    assert counts == {"2024-05-31": df.count()}


def test_estate_refresh_rerun_changes_nothing(spark, small_dir):
    raw = q.house_detail(spark, small_dir)
    store = join_path(_scratch(), "trend")
    VersionedTable(spark, store).write(q.estate_trend(spark, small_dir), "seed")
    cur = jobs.run_current_listings(spark, raw, join_path(_scratch(), "cur")).read()
    first = rows_of_spark(jobs.run_estate_trend_refresh(spark, cur, store))
    second = rows_of_spark(jobs.run_estate_trend_refresh(spark, cur, store))
    assert first == second


def test_daily_refresh_restarts_after_a_stop(spark, small_dir):
    raw = q.house_detail(spark, small_dir)
    work, store = join_path(_scratch(), "daily"), join_path(_scratch(), "trend")
    VersionedTable(spark, store).write(q.estate_trend(spark, small_dir), "seed")
    # The stop: current listings were replaced, the history version was never written.
    jobs.run_current_listings(spark, raw, work, reuse_completed=True)
    resumed = rows_of_spark(jobs.run_daily_refresh(spark, raw, work, store))
    again = rows_of_spark(jobs.run_daily_refresh(spark, raw, work, store))
    direct_store = join_path(_scratch(), "trend")
    VersionedTable(spark, direct_store).write(q.estate_trend(spark, small_dir), "seed")
    direct = rows_of_spark(jobs.run_daily_refresh(spark, raw, join_path(_scratch(), "daily"), direct_store))
    assert resumed == direct == again


def _visible(raw, day: str):
    return raw.where(P.insertion_time("_id") < P.as_timestamp(f"{day} 00:00:00"))


def test_estate_backfill_equals_daily_replay(spark, small_dir):
    raw = q.house_detail(spark, small_dir)
    days = jobs.run_days("2024-05-20", "2024-05-26")
    replay = q.estate_trend(spark, small_dir)
    for d in days:
        cur = snapshots.current_rows(_visible(raw, d), f"{d} 00:00:00")
        replay = estates.merge_estate_trends(replay, estates.estate_unit_price(cur))
    loc = join_path(_scratch(), "estate_backfill")
    got = jobs.run_estate_trend_backfill(
        spark, raw, q.estate_trend(spark, small_dir), loc, days[0], days[-1], chunk_days=3
    )
    assert rows_of_spark(got) == rows_of_spark(replay)


def test_estate_backfill_merges_once_for_all_days(spark, small_dir, tmp_path, monkeypatch):
    calls, merge = [], estates.merged_sequences
    monkeypatch.setattr(estates, "merged_sequences", lambda *a: calls.append(1) or merge(*a))
    raw, history = q.house_detail(spark, small_dir), q.estate_trend(spark, small_dir)
    jobs.run_estate_trend_backfill(spark, raw, history, str(tmp_path), "2024-05-20", "2024-05-23", chunk_days=2)
    assert len(calls) == 1


def test_listing_backfill_equals_daily_runs(spark, small_dir):
    raw = q.house_detail(spark, small_dir)
    days = ["2024-03-20", "2024-04-15", "2024-06-01"]
    got = backfill.listing_trend_snapshots(raw, days)
    for d in days:
        want = rows_of_spark(trends.listing_price_trends(_visible(raw, d)))
        have = rows_of_spark(got.where(F.col("run_date") == F.lit(d).cast("date")).drop("run_date"))
        assert have == want, d


def test_only_listings_with_late_rows_are_replayed(spark):
    def seen(*rows):
        columns = "link string, time timestamp, _id string, visible int"
        return backfill.listings_with_late_rows(spark.createDataFrame([*rows], columns))

    one, two = dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2)
    in_order = [("a", None, "1", 1), ("a", one, "2", 1), ("a", one, "2", 1), ("a", two, "3", 2)]
    late = [("b", two, "4", 1), ("b", one, "5", 2), (None, one, "7", 1), (None, one, "6", 3)]
    assert {r["link"] for r in seen(*in_order, *late).collect()} == {"b", None}


def test_listing_backfill_reads_the_observations_once(spark, tmp_path, monkeypatch):
    # Made-up crawls of two homes; about half of them are stored up to nine days late.
    rows = []
    for i in range(120):
        crawled = dt.datetime(2024, 5, 1) + dt.timedelta(hours=3 * i)
        stored = crawled + dt.timedelta(days=i * 7 % 10 if i % 2 else 0)
        _id = f"{int(stored.replace(tzinfo=dt.timezone.utc).timestamp()):08x}{i:016x}"
        price = None if i % 11 == 0 else str(100 + i * i % 3)
        rows.append((_id, f"title {i}", "ab"[i % 5 == 0], crawled.isoformat(sep=" "), price))
    columns = "_id string, title string, link string, gmtCreated string, price string"
    raw = spark.createDataFrame(rows, columns).withColumn("estateName", F.lit("e"))
    calls, read = [], backfill.price_points
    monkeypatch.setattr(backfill, "price_points", lambda r: calls.append(1) or read(r))
    got = jobs.run_listing_trend_backfill(spark, raw, str(tmp_path), "2024-05-02", "2024-05-20", chunk_days=5).cache()
    assert len(calls) == 1
    for d in jobs.run_days("2024-05-02", "2024-05-20"):
        have = got.where(F.col("run_date") == F.lit(d).cast("date")).drop("run_date")
        assert rows_of_spark(have) == rows_of_spark(trends.listing_price_trends(_visible(raw, d))), d


def test_listing_backfill_resumes_with_missing_days(spark, small_dir):
    raw = q.house_detail(spark, small_dir)
    loc = join_path(_scratch(), "listing_backfill")
    jobs.run_listing_trend_backfill(spark, raw, loc, "2024-05-28", "2024-05-29")
    full = jobs.run_listing_trend_backfill(spark, raw, loc, "2024-05-28", "2024-06-01")
    days = sorted({r["run_date"].isoformat() for r in full.select("run_date").distinct().collect()})
    assert days == jobs.run_days("2024-05-28", "2024-06-01")
