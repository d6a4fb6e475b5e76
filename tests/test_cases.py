"""Hand-written cases for the boundaries, ties, nulls and merge branches.

Every listing, estate and price below is made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.operators import cleaning, estates, snapshots, trends

AS_OF = "2017-08-10 12:00:00"

# Made-up observations: (_id, link, title, estateName, estateExtId, gmtCreated, price, area).
OBSERVATIONS = [
    ("01", "a", "A1", "E1", "101", "2017-08-01 09:00:00", "500", "100平"),
    ("02", "a", "A1", "E1", "101", "2017-08-08 09:00:00", "500", "100平"),
    ("03", "a", "A2", "E1", "101", "2017-08-09 09:00:00", "480", "100平"),
    ("04", "a", "A2", "E1", "101", "2017-08-10 09:00:00", "500", "100平"),
    ("05", "b", "B", "E1", "101", "2017-08-09 10:00:00", "400", "50"),
    ("06", "b", None, "E1", "101", "2017-08-10 10:00:00", "390", "50"),
    ("07", "c", "C", "E2", "102", "2017-08-07 12:00:00", "200", "40平"),
    ("08", "d", "D", "E2", "102", "2017-08-11 12:00:00", "300", "60.0平"),
    ("09", "e", "E", "E2", "102", "2017-08-10 08:00:00", "150", None),
    ("10", "f", "F", "E3", "103", "2017-08-10 08:00:00", "100", None),
    ("11", "g", "G", "E3", "103", "2017-08-10 08:00:00", None, "70平"),
    ("12", "h", "H", "E4", "104", "2017-08-10 07:00:00", "210", "70平"),
    ("13", "h", "H", "E4", "104", "2017-08-10 07:00:00", "280", "70平"),
    ("14", "i", "I", "E5", "105", "2017-07-01 00:00:00", "0", "30平"),
    ("15", "i", "I", "E5", "105", "2017-07-02 00:00:00", "0", "30平"),
    ("16", "j", "J", "E5", "105", None, "120", "30平"),
    ("17", "k", "K", "E5", "105", "2017-08-10 08:00:00", "n/a", "30平"),
    ("18", "l", "L", "E5", "105", "unknown", "130", "30平"),
    ("19", "m", "M", "E6", "106", "2017-08-10 08:00:00", "520.5", "50平米"),
    ("20", "n", "N", "E6", "106", '{"$date":"2017-08-10T08:00:00Z"}', "999", "large"),
    ("21", None, "O", None, None, "2017-08-10 08:00:00", "100", "25平"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (i, t, lk, ext, est, g, p, None, None, a, None) for (i, lk, t, est, ext, g, p, a) in OBSERVATIONS
    ]
    # A redelivered copy of document 04 must change nothing.
    rows.append(rows[3])
    return spark.createDataFrame(rows, schemas.HOUSE_DETAIL)


def test_rejects_report_first_reason(raw):
    got = {(r["_id"], r["reason"]) for r in cleaning.listing_rejects(raw).collect()}
    assert got == {("11", "missing_price"), ("16", "missing_time"), ("17", "bad_price"), ("18", "bad_time")}


def test_typed_and_rejected_split_the_ids(raw):
    typed = {r["_id"] for r in cleaning.normalize_listings(raw).collect()}
    rejected = {r["_id"] for r in cleaning.listing_rejects(raw).collect()}
    assert typed.isdisjoint(rejected)
    assert typed | rejected == {o[0] for o in OBSERVATIONS}


def test_count_recent_counts_distinct_titled_rows(raw):
    assert snapshots.count_recent(raw, AS_OF).first()["n"] == 12


def test_current_listings(raw):
    got = {r["_id"] for r in snapshots.current_rows(raw, AS_OF).collect()}
    assert got == {"04", "05", "08", "09", "10", "12", "19", "20", "21"}


def test_current_listings_document_layout(raw):
    rows = {r["link"]: r for r in snapshots.current_listings(raw, AS_OF).collect()}
    assert rows["a"]["price"] == "500.0" and rows["m"]["price"] == "520.5"
    assert rows["a"]["gmtCreated"] == "2017-08-10 09:00:00"
    assert rows["n"]["gmtCreated"] == "2017-08-10 08:00:00"
    assert all(r["estateId"] is None for r in rows.values())


def test_estate_unit_price_is_a_ratio_of_sums(raw):
    got = {r["estateName"]: (r["date"], r["price"]) for r in estates.estate_unit_price(snapshots.current_rows(raw, AS_OF)).collect()}
    assert got["E1"][1] == pytest.approx(60000.0)
    assert got["E2"] == ("2017-08-11", pytest.approx(75000.0))
    assert got["E3"][1] is None
    assert got["E4"][1] == pytest.approx(30000.0)
    assert got["E6"][1] == pytest.approx(104100.0)
    assert got[None][1] == pytest.approx(40000.0)
    assert "E5" not in got
    assert {d for e, (d, _) in got.items() if e != "E2"} == {"2017-08-10"}


def test_listing_price_trends(raw):
    got = {r["houseLink"]: r for r in trends.listing_price_trends(raw).collect()}
    assert len(got) == 15
    assert [p["price"] for p in got["a"]["trend"]] == ["500", "480", "500"] and got["a"]["title"] == "A1"
    assert [p["price"] for p in got["b"]["trend"]] == ["400", "390"]
    assert [p["price"] for p in got["h"]["trend"]] == ["210", "280"]
    assert [p["price"] for p in got["i"]["trend"]] == ["0", "0"]
    for link in ("g", "k"):
        assert got[link]["trendSize"] == 0 and got[link]["trend"] == []
    for link, price in (("j", "120"), ("l", "130")):
        assert [(p["date"], p["price"]) for p in got[link]["trend"]] == [(None, price)]
    assert all(r["trendSize"] == len(r["trend"]) for r in got.values())


def test_change_points_long_form_matches_trends(raw):
    points = trends.price_change_points(raw).groupBy("link").count().collect()
    sizes = {r["houseLink"]: r["trendSize"] for r in trends.listing_price_trends(raw).collect() if r["trendSize"]}
    assert {r["link"]: r["count"] for r in points} == sizes


def test_area_parsing(spark):
    df = spark.createDataFrame(
        [("1", "89.53平"), ("2", "50平米"), ("3", "60"), ("4", "90㎡"), ("5", "暂无数据"), ("6", ""), ("7", None), ("8", " 70平 ")],
        "_id string, area string",
    )
    got = {r["_id"]: (r["area_m2"], r["area_ok"]) for r in cleaning.with_area(df).collect()}
    assert float(got["1"][0]) == 89.53 and float(got["2"][0]) == 50 and float(got["3"][0]) == 60
    assert got["4"] == (None, False) and got["5"] == (None, False) and got["6"] == (None, False)
    assert float(got["7"][0]) == 0 and got["7"][1] is True
    assert float(got["8"][0]) == 70


def test_crawl_time_forms(spark):
    df = spark.createDataFrame(
        [
            ("1", "2024-05-03 10:00:00"),
            ("2", '{"$date":"2024-05-03T10:00:00.000Z"}'),
            ("3", "2024-5-3 9:05:00"),
            ("4", "2024-05-03 10:00:00.123"),
            ("5", "2024-02-30 10:00:00"),
            ("6", ""),
            ("7", None),
            ("8", "1714730400000"),
        ],
        "_id string, gmtCreated string",
    )
    got = {r["_id"]: r["form"] for r in cleaning.normalize_crawl_times(df).collect()}
    assert got == {"1": "text", "2": "native", "3": "bad", "4": "bad", "5": "bad", "6": "bad", "7": "missing", "8": "bad"}


# ---------------------------------------------------------------- history merge

POINT = "estateName string, estateExtId string, date string, price double"


@pytest.fixture(scope="module")
def history(spark):
    # Made-up stored history covering each merge branch.
    rows = [
        ("h1", "E1", "101", [("2017-08-03", 58000.0)]),
        ("h2", "E2", "102", [("2017-08-11", 70000.0)]),
        ("h3", "E3", "103", None),
        ("h6", "E6", "106", [("2017-08-12", 99000.0)]),
        ("h9", "E9", "109", [("2017-08-03", 20000.0)]),
        ("h0", None, None, [("2017-08-10", 1.0)]),
    ]
    return spark.createDataFrame(rows, schemas.ESTATE_TREND)


@pytest.fixture(scope="module")
def points(spark):
    rows = [
        ("E1", "101", "2017-08-10", 60000.0),
        ("E2", "102", "2017-08-11", 75000.0),
        ("E3", "103", "2017-08-10", None),
        ("E4", "104", "2017-08-10", 30000.0),
        ("E6", "106", "2017-08-10", 104100.0),
        (None, None, "2017-08-10", 40000.0),
    ]
    return spark.createDataFrame(rows, POINT)


def _series(df):
    return {r["estateName"]: (r["_id"], [(p["date"], p["price"]) for p in r["trends"]]) for r in df.collect()}


def test_merge_branches(history, points):
    got = _series(estates.merge_estate_trends(history, points))
    assert got["E1"] == ("h1", [("2017-08-03", 58000.0), ("2017-08-10", 60000.0)])
    assert got["E2"] == ("h2", [("2017-08-11", 70000.0)])
    assert got["E3"] == ("h3", [("2017-08-10", None)])
    assert got["E4"] == (None, [("2017-08-10", 30000.0)])
    assert got["E6"] == ("h6", [("2017-08-12", 99000.0), ("2017-08-10", 104100.0)])
    assert got["E9"] == ("h9", [("2017-08-03", 20000.0)])
    assert got[None] == ("h0", [("2017-08-10", 1.0)])


def test_merge_is_idempotent(history, points):
    once = estates.merge_estate_trends(history, points)
    twice = estates.merge_estate_trends(once, points)
    assert _series(once) == _series(twice)


def test_merge_into_empty_history(spark, points):
    got = _series(estates.merge_estate_trends(spark.createDataFrame([], schemas.ESTATE_TREND), points))
    assert got == {r["estateName"]: (None, [(r["date"], r["price"])]) for r in points.collect()}


def test_lowest_id_document_takes_the_point(spark, points):
    hist = spark.createDataFrame(
        [("b", "E1", "101", [("2017-08-01", 1.0)]), ("a", "E1", "101", [("2017-08-02", 2.0)])], schemas.ESTATE_TREND
    )
    rows = {r["_id"]: [p["date"] for p in r["trends"]] for r in estates.merge_estate_trends(hist, points).collect() if r["estateName"] == "E1"}
    assert rows == {"a": ["2017-08-02", "2017-08-10"], "b": ["2017-08-01"]}


def test_new_points_skip_dates_already_held(history, points):
    got = {r["estateName"] for r in estates.new_trend_points(points, history).collect()}
    assert got == {"E1", "E3", "E4", "E6"}


def test_sequence_merge_equals_merging_run_by_run(spark, history):
    # Made-up points of three consecutive runs.
    runs = [
        ("2017-08-10", [("E1", "101", "2017-08-10", 1.0), ("E7", "107", "2017-08-09", 5.0)]),
        ("2017-08-11", [("E1", "101", "2017-08-10", 2.0), ("E7", "107", "2017-08-11", 6.0)]),
        ("2017-08-12", [("E1", "101", "2017-08-12", 3.0), ("E2", "102", "2017-08-11", 9.0)]),
    ]
    step = history
    for _, pts in runs:
        step = estates.merge_estate_trends(step, spark.createDataFrame(pts, POINT))
    seq = spark.createDataFrame(
        [(run, *p) for run, pts in runs for p in pts], "run string, " + POINT
    ).withColumn("run", F.col("run").cast("date"))
    assert _series(estates.merge_point_sequences(history, seq)) == _series(step)


def test_unnest_then_nest_round_trips(history):
    nested = estates.nest_estate_trends(estates.unnest_estate_trends(history))
    want = {r["_id"]: [tuple(p) for p in (r["trends"] or [])] for r in history.collect()}
    assert {r["_id"]: [tuple(p) for p in r["trends"]] for r in nested.collect()} == want
