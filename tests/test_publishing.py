"""Published snapshots, the migrated estate history, and figures that must add up; all rows are made up here."""

from __future__ import annotations

import datetime as dt
import logging

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.operators.cleaning import typed_listings
from estatelens.plans import jobs, queries as q
from estatelens.sources.storage import VersionedTable
from estatelens.sources.tables import read_estate_trend, table_location
from tests.conftest import rows_of_spark
from tests.test_runs import observations


def stored_on(day: str, n: int) -> int:
    """Number of a document inserted at noon of ``day``."""
    seconds = int(dt.datetime.fromisoformat(f"{day}T12:00:00+00:00").timestamp())
    return (seconds << 64) + n


@pytest.fixture
def crawls(spark):
    return observations(
        spark,
        [
            (stored_on("2024-05-29", 1), "a", "2024-05-29 10:00:00", "500"),
            (stored_on("2024-05-30", 2), "b", "2024-05-30 10:00:00", "300"),
            (stored_on("2024-05-31", 3), "a", "2024-05-31 10:00:00", "480"),
            (stored_on("2024-05-31", 4), "c", "2024-05-31 10:00:00", "200"),
            # A late crawl that moves b's only price change to another day.
            (stored_on("2024-05-31", 5), "b", "2024-05-28 10:00:00", "300"),
        ],
    )


def test_readers_follow_complete_snapshots_only(spark, crawls, tmp_path, monkeypatch):
    location = str(tmp_path)
    assert jobs.read_published_trends(spark, location).count() == 0
    jobs.run_trend_snapshot_publish(spark, crawls, location, "2024-05-31")
    before = rows_of_spark(jobs.read_published_trends(spark, location))
    write = VersionedTable.write

    def stop(self, *args, **options):
        if self.location.endswith("published"):
            raise RuntimeError("stopped")
        return write(self, *args, **options)

    with monkeypatch.context() as patched:
        patched.setattr(VersionedTable, "write", stop)
        with pytest.raises(RuntimeError):
            jobs.run_trend_snapshot_publish(spark, crawls, location, "2024-06-01")
    assert rows_of_spark(jobs.read_published_trends(spark, location)) == before
    for _ in range(2):
        changes = jobs.run_trend_snapshot_publish(spark, crawls, location, "2024-06-01")
        assert sorted((r["houseLink"], r["change"], r["trendSize"], r["old_trendSize"]) for r in changes.collect()) == [
            ("a", "changed", 2, 1), ("b", "changed", 1, 1), ("c", "added", 1, None)
        ]
    assert sorted(jobs.published_days(spark, location)) == ["2024-05-31", "2024-06-01"]
    assert jobs.read_published_trends(spark, location).count() == 3
    # An earlier day that is published again doesn't take readers back.
    jobs.run_trend_snapshot_publish(spark, crawls, location, "2024-05-31")
    assert jobs.read_published_trends(spark, location).count() == 3


def test_migrating_a_migrated_history_changes_nothing(spark, odd_dir, tmp_path, caplog):
    history = read_estate_trend(spark, table_location(odd_dir, "estate_trend"))
    # One more estate under a name that the history knows.
    name = history.where("estateExtId IS NOT NULL").first()["estateName"]
    directory = q.estate_detail(spark, odd_dir).union(spark.createDataFrame([(name, None, None, "0", None)], schemas.ESTATE_DETAIL))
    store = VersionedTable(spark, str(tmp_path / "history"))
    store.write(history)
    with caplog.at_level(logging.WARNING):
        once = rows_of_spark(jobs.run_trend_history_migration(spark, store.location, directory, str(tmp_path / "one")))
    shared = VersionedTable(spark, str(tmp_path / "one/shared_names"))
    assert caplog.text.count("is shared by the estates") == shared.read_version(shared.latest()).count() > 0
    assert rows_of_spark(jobs.run_trend_history_migration(spark, store.location, directory, str(tmp_path / "two"))) == once
    dropped = VersionedTable(spark, str(tmp_path / "one/quarantine"))
    stored = history.select(F.sum(F.size(F.coalesce("trends", F.array())))).first()[0]
    assert dropped.read_version(dropped.latest()).count() + sum(len(r[3]) for r in once) == stored


def test_versions_share_all_interest_of_their_listing(spark, odd_dir):
    counts = ["views", "saves", "viewings"]
    shared = q.interest_by_listing_version(spark, odd_dir).groupBy("link").agg(*[F.sum(c).alias(c) for c in counts])
    whole = q.listing_interest(spark, odd_dir).distinct().groupBy("link").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    got, want = ({r["link"]: [r[c] for c in counts] for r in df.collect()} for df in (shared, whole))
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_homes_depart_once_over_repeated_reports(spark, tmp_path):
    rows = [(1, "a", "2024-03-05 10:00:00", "100"), (2, "b", "2024-03-05 10:00:00", "100"), (3, "b", "2024-03-11 10:00:00", "100")]
    later = [(4, "b", "2024-03-14 10:00:00", "100"), (5, "c", "2024-03-22 10:00:00", "100")]
    location = str(tmp_path / "report")
    # The first week has ended, but homes seen in it may still be on the market.
    assert jobs.run_weekly_report(spark, observations(spark, rows), location).count() == 0
    for _ in range(2):
        report = jobs.run_weekly_report(spark, observations(spark, rows + later), location).collect()
        assert sorted((str(r["week"]), r["active"], r["departed"]) for r in report) == [("2024-03-04", 2, 1), ("2024-03-11", 1, 1)]


def direct_index(rows):
    """Week effects of one city by least squares over a column per week, estate and type."""
    weeks, estates, types = (sorted({r[i] for r in rows}) for i in (0, 1, 2))
    x = np.array([[w == r[0] for w in weeks] + [e == r[1] for e in estates] + [t == r[2] for t in types] + [np.log(r[3])] for r in rows], float)
    effects = np.linalg.lstsq(x, np.log([r[4] for r in rows]), rcond=None)[0]
    return {w: 100 * np.exp(effects[i] - effects[0]) for i, w in enumerate(weeks)}
