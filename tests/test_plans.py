"""Physical plans stay in the JVM, prune columns and shuffle no more than needed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatelens.operators import cleaning, snapshots, trends, versions
from estatelens.plans import queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "current_listings_estate_relative",
        "estate_unit_price",
        "price_change_points",
        "full_price_history",
        "listing_market_spans",
        "rolling_estate_unit_price",
        "title_token_unit_price",
        "estate_trend_changes",
        "trend_history_audit",
        "duplicate_crawls",
        "approx_unit_price_quantiles",
    ],
)
def test_no_python_evaluation(spark, small_dir, name):
    plan = _plan(getattr(q, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_current_listings_reads_only_needed_columns_and_shuffles_once(spark, small_dir):
    raw = q.house_detail(spark, small_dir)
    df = snapshots.current_rows(raw).select("link", "price")
    plan = _plan(df)
    assert "ReadSchema: struct<_id:string,title:string,link:string,gmtCreated:string,price:string>" in plan
    assert "PushedFilters: [IsNotNull(title)]" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_top_one_per_listing_limits_before_the_shuffle(spark, small_dir):
    df = snapshots.current_rows(q.house_detail(spark, small_dir))
    df._jdf.queryExecution().executedPlan()
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_trend_summary_does_not_reshuffle_rows(spark, small_dir):
    plan = _plan(trends.listing_price_trends(q.house_detail(spark, small_dir)))
    # Copies, previous prices and the summary share one shuffle by listing.
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange") == 1
    assert "partial_collect_list" in plan


def test_versions_shuffle_crawls_once_and_then_changes(spark, small_dir):
    plan = _plan(q.listing_versions(spark, small_dir))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 2


def test_versions_over_weeks_with_values_that_were_not_read(spark):
    # Crawls made up for the test: (link, id, time, title, price); the fourth and the last come twice.
    crawls = [
        ("a", "1", "2024-05-01 08:00:00", "bright", 5),
        ("a", "2", "2024-05-08 08:00:00", None, 5),
        ("a", "3", "2024-05-09 08:00:00", " ", 6),
        ("a", "4", "2024-05-15 08:00:00", "bright", 6),
        ("a", "4", "2024-05-15 08:00:00", "bright", 6),
        ("a", "5", "2024-05-23 08:00:00", "brighter", 6),
        ("b", "6", "2024-05-01 08:00:00", None, 3),
        ("b", "7", "2024-05-08 08:00:00", "first read", 3),
        (None, "8", "2024-05-08 08:00:00", "no link", 3),
        ("b", "7", "2024-05-08 08:00:00", "first read", 3),
    ]
    rows = spark.createDataFrame(crawls, "link string, _id string, time string, title string, price int")
    rows = rows.withColumns({"time": F.to_timestamp("time"), **{c: F.lit(None).cast("string") for c in ("estateName", "houseType", "floor", "area")}})
    found = versions.listing_versions(rows).orderBy("link", "version").collect()
    assert [(r["link"], r["version"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["title"], r["price"]) for r in found] == [
        ("a", 1, 1, 9, "bright", 5),
        ("a", 2, 9, 23, "bright", 6),
        ("a", 3, 23, None, "brighter", 6),
        ("b", 1, 1, 8, None, 3),
        ("b", 2, 8, None, "first read", 3),
    ]


def test_rejects_and_typed_split_exactly_on_odd_rows(spark, odd_dir):
    raw = q.house_detail(spark, odd_dir)
    typed = cleaning.normalize_listings(raw).select("_id")
    rejected = cleaning.listing_rejects(raw).select("_id")
    assert typed.intersect(rejected).count() == 0
    assert typed.union(rejected).count() == raw.select("_id").distinct().count()


@pytest.mark.parametrize("name", ["active_inventory_daily", "market_cube"])
def test_totals_keep_no_links_per_group(spark, small_dir, name):
    plan = _plan(getattr(q, name)(spark, small_dir))
    # Neither copies of the rows for every level nor a distinct count of links.
    assert "Expand" not in plan
    assert "count(distinct link" not in plan and "partial_count(link" not in plan
