"""Approximate and learned results checked against exact computations and held-out data."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from estatelens.operators import analytics, cleaning, market, models, quality, snapshots, trends
from estatelens.plans import queries as q


def test_approx_quantiles_are_values_near_the_exact_rank(spark, odd_dir):
    listings = cleaning.normalize_listings(q.house_detail(spark, odd_dir))
    approx = {(r["city"], r["month"]): r for r in analytics.approx_unit_price_quantiles(listings).collect()}
    u = cleaning.with_area(listings).where(F.col("area_m2") > 0).withColumn("u", analytics.listing_unit_price())
    exact = u.groupBy("city", F.trunc("time", "month").alias("month")).agg(F.sort_array(F.collect_list("u")).alias("s"))
    for r in exact.collect():
        s, n = r["s"], len(r["s"])
        got = approx[(r["city"], r["month"])]
        assert got["n"] == n
        for q_, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            rank = max(1, math.ceil(q_ * n))
            slack = math.ceil(0.01 * n)
            allowed = set(s[max(0, rank - 1 - slack) : rank + slack])
            assert got[name] in allowed, (r["city"], r["month"], name)


def test_approx_distinct_listings_within_tolerance(spark, odd_dir):
    raw = q.house_detail(spark, odd_dir)
    docs = cleaning.distinct_documents(raw).withColumn("time", cleaning.P.parse_crawl_time())
    approx = analytics.approx_distinct_listings(docs)
    exact = (
        docs.where(F.col("link").isNotNull() & F.col("time").isNotNull())
        .groupBy("estateName", F.to_date("time").alias("day"))
        .agg(F.count_distinct("link").alias("exact"), F.count(F.lit(1)).alias("rows_exact"))
    )
    joined = approx.join(exact, ["estateName", "day"]).collect() + approx.where(F.col("estateName").isNull()).join(
        exact.where(F.col("estateName").isNull()).drop("estateName"), ["day"]
    ).collect()
    assert joined
    errors = [abs(r["listings"] - r["exact"]) / r["exact"] for r in joined]
    assert all(r["rows"] == r["rows_exact"] for r in joined)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_price_model_median_error_on_current_listings(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        df = q.listing_price_model(spark, folder)
        ape = F.abs(F.col("predicted") - F.col("price")) / F.col("price")
        errors = sorted(r["e"] for r in df.select(ape.alias("e")).collect())
        assert errors and errors[(len(errors) - 1) // 2] <= 0.15


def test_price_cut_scores_rank_held_out_cuts(spark, odd_dir):
    raw = q.house_detail(spark, odd_dir)
    as_of = "2024-05-10 00:00:00"
    visible = raw.where(cleaning.P.parse_crawl_time() < cleaning.P.as_timestamp(as_of))
    scores = models.price_cut_classifier(
        cleaning.typed_listings(visible),
        trends.kept_change_points(visible),
        q.listing_interest(spark, odd_dir).where("weekStart < '2024-05-01'"),
        snapshots.current_rows(visible, as_of),
        as_of,
    )
    later = trends.kept_change_points(raw).where(
        (F.col("price") < F.col("prev_price"))
        & (F.col("time") >= cleaning.P.as_timestamp(as_of))
        & (F.col("time") < cleaning.P.as_timestamp("2024-05-24 00:00:00"))
    )
    labelled = scores.join(later.select("link").distinct().withColumn("cut", F.lit(1)), "link", "left").fillna(0, ["cut"])
    rows = [(r["score"], r["cut"]) for r in labelled.collect()]
    pos = [s for s, c in rows if c]
    neg = [s for s, c in rows if not c]
    assert pos and neg
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) > 0.65


def test_forecast_trusts_a_line_the_more_points_it_has(spark):
    from estatelens import schemas

    # Made-up estates whose price rises by 70 yuan per week.
    days = [(dt.date(2023, 9, 4) + dt.timedelta(weeks=i)).isoformat() for i in range(40)]
    rows = [(f"{n:02d}", "E", "1", [(d, 10000.0 + 70.0 * i) for i, d in enumerate(days[:n])]) for n in range(1, 41)]
    ahead = models.estate_price_forecast(spark.createDataFrame(rows, schemas.ESTATE_TREND)).where("week = 2").orderBy("_id").collect()
    rises = [r["forecast"] - r["last_price"] for r in ahead]
    assert rises[0] == 0 and rises[-1] > 0.95 * 140
    steps = [b - a for a, b in zip(rises, rises[1:], strict=False)]
    assert all(0 < b < a for a, b in zip(steps, steps[1:], strict=False)) and steps[0] < 50


def test_links_to_one_home_agree_in_place_size_and_headline(spark):
    # Made-up links: a and b advertise one flat, c another one of the same building; nothing tells g and h apart.
    rows = [
        ("a", "sunny E lift", "C", "E", "50平"), ("b", "E  Lift quiet sunny", "C", " E", "50.00"), ("c", "E garden terrace new", "C", "E", "50平"),
        ("d", "sunny E lift", "D", "E", "50平"), ("e", "sunny E lift", "C", "E", "51平"), ("f", "sunny E lift", None, "E", "50平"), ("g", "", "G", "E", "50平"), ("h", "sunny", "G", "E", "50平"),
    ]
    times = ["2024-05-01 10:00:00", "2024-05-02 10:00:00"]
    # The second crawl of b read neither its headline nor its city.
    crawls = [(f"{i:024x}", *r, times[0]) for i, r in enumerate(rows)] + [("f" * 24, "b", None, None, "E", "50平", times[1])]
    raw = spark.createDataFrame(crawls, "_id string, link string, title string, city string, estateName string, area string, gmtCreated string")
    raw = raw.select("*", *[F.lit(v).alias(c) for c, v in {"price": "100", "houseType": "2室", "floor": "low", "estateExtId": "1"}.items()])
    found = quality.duplicate_homes_across_links(cleaning.typed_listings(raw)).collect()
    assert sorted((r["link"], r["home"], r["links"]) for r in found) == [("a", "a", 2), ("b", "a", 2), ("g", "g", 2), ("h", "g", 2)]


def test_links_that_only_differ_in_their_tail_are_one_home(spark, small_dir):
    listings = cleaning.typed_listings(q.house_detail(spark, small_dir))
    tails = {r["link"] for r in listings.where("link LIKE '%?from=list'").select("link").distinct().collect()}
    known = {r["link"] for r in listings.select("link").distinct().collect()}
    homes = {r["link"]: r["home"] for r in quality.duplicate_homes_across_links(listings).collect()}
    pairs = [(t, t.removesuffix("?from=list")) for t in tails if t.removesuffix("?from=list") in known]
    assert pairs and sum(t in homes and homes[t] == homes.get(own) for t, own in pairs) >= 0.8 * len(pairs)


def test_spans_cover_each_listing_exactly_once(spark, small_dir):
    listings = cleaning.typed_listings(q.house_detail(spark, small_dir))
    spans = market.listing_market_spans(listings)
    per_link = spans.groupBy("link").agg(F.sum("crawls").alias("c"))
    want = listings.where(F.col("link").isNotNull()).groupBy("link").agg(F.count_distinct("_id").alias("c"))
    assert sorted(per_link.collect()) == sorted(want.collect())


def test_rolling_price_equals_copying_rows_to_every_window_day(spark, odd_dir):
    from pyspark.sql import Window

    from estatelens.functions.aggregates import unit_price_of_sums

    listings = cleaning.typed_listings(q.house_detail(spark, odd_dir))
    got = analytics.rolling_estate_unit_price(listings)
    rows = cleaning.with_area(listings.where(F.col("link").isNotNull()))
    fan = rows.withColumn("day", F.explode(F.sequence(F.to_date("time"), F.date_add(F.to_date("time"), 6)))).where(
        F.col("day").between("2024-03-01", "2024-05-31")
    )
    rn = F.row_number().over(Window.partitionBy("estateName", "day", "link").orderBy(F.col("time").desc(), "_id"))
    want = (
        fan.withColumn("rn", rn)
        .where("rn = 1")
        .groupBy("estateName", "day")
        .agg(F.count(F.lit(1)).alias("listings"), unit_price_of_sums().alias("price"))
    )
    def key(r):
        return (str(r[0]), str(r[1]), r[2], "" if r[3] is None else f"{r[3]:.6f}")

    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))


def test_similar_listings_against_exact_neighbours(spark, odd_dir):
    from estatelens.operators import matching

    current = snapshots.current_rows(q.house_detail(spark, odd_dir))
    got = matching.similar_listings(current).collect()
    rows = cleaning.with_area(current.where(F.col("link").isNotNull())).select(
        "link", matching.listing_fingerprint(current).alias("t")
    ).collect()
    tokens = {r["link"]: frozenset(r["t"]) for r in rows}

    def sim(a, b):
        return len(a & b) / len(a | b)

    # Every listing is there, and every reported similarity is exact.
    assert {r["link"] for r in got} == set(tokens)
    for r in got:
        assert r["link"] != r["similar_link"]
        assert abs(sim(tokens[r["link"]], tokens[r["similar_link"]]) - r["similarity"]) < 1e-9
    # Copies come first, and most listings find their exact nearest neighbour.
    nearest = {r["link"]: r["similarity"] for r in got if r["rank"] == 1}
    hits = 0
    for link, t in tokens.items():
        best = max(sim(t, other) for name, other in tokens.items() if name != link)
        assert best < 1 or nearest[link] == 1
        hits += abs(nearest[link] - best) < 1e-9
    assert hits / len(tokens) >= 0.9


def test_similar_listings_compares_pairs_in_line_with_listings(spark):
    """Made-up listings of one estate that share most of their words."""
    from estatelens.operators import matching

    def pairs(n):
        rows = [(f"l{i:05d}", ["bright", "estate:E", f"area:{i % 50}", f"view{i}"]) for i in range(n)]
        return matching._neighbours_in_order(spark.createDataFrame(rows, "rep string, tokens array<string>"), 4, 2, 3).count()

    assert 0 < pairs(3000) < 11 * pairs(300)


def test_similar_listings_spreads_more_listings_over_more_tasks(spark, odd_dir, monkeypatch):
    from estatelens.operators import matching

    current = snapshots.current_rows(q.house_detail(spark, odd_dir)).cache()
    compared, ranges = matching._neighbours_in_order, []

    def noted(prints, tables, hashes, reach, tasks):
        ranges.append((prints.count() * tables, tasks))
        return compared(prints, tables, hashes, reach, tasks)

    monkeypatch.setattr(matching, "_neighbours_in_order", noted)
    monkeypatch.setattr(matching, "ORDERED_A_TASK", 500)
    for part in (current.where("hash(link) % 4 = 0"), current):
        matching.similar_listings(part, tables=4)
    assert ranges[0][1] < ranges[1][1]
    assert all(500 * (tasks - 1) < n <= 500 * tasks for n, tasks in ranges)


def days_left_errors(spark, folder, as_of="2024-05-06 00:00:00", until="2024-05-29 00:00:00"):
    """Mean error of the estimated days left on the market, and that of the best single guess; later days don't count."""
    t0, end = dt.datetime.fromisoformat(as_of), dt.datetime.fromisoformat(until)
    typed = cleaning.typed_listings(q.house_detail(spark, folder))
    visible = typed.where(F.col("time") < F.lit(as_of).cast("timestamp"))
    interest = q.listing_interest(spark, folder).where("weekStart < '2024-04-29'")
    current = snapshots.latest_per_listing(visible.where(F.col("time") > F.lit(as_of).cast("timestamp") - F.expr("interval 72 hours")))
    estimates = {r["link"]: r["expected_remaining_days"] for r in models.time_to_delist(visible, interest, current, as_of).collect()}
    last = {r["link"]: r["last"] for r in typed.groupBy("link").agg(F.max("time").alias("last")).collect()}
    horizon = (end - t0).days
    pairs = [(min(e, horizon), min((last[k] - t0).total_seconds() / 86400, horizon)) for k, e in estimates.items() if k is not None]
    actual = sorted(a for _, a in pairs)
    guess = actual[len(actual) // 2]
    return sum(abs(e - a) for e, a in pairs) / len(pairs), sum(abs(guess - a) for _, a in pairs) / len(pairs)


def test_days_left_on_the_market_beat_a_constant_guess(spark, odd_dir):
    error, constant = days_left_errors(spark, odd_dir)
    assert error < 0.9 * constant


def test_one_more_example_moves_an_estimate_little(spark):
    def estimates(n):
        examples = spark.createDataFrame([("a", 1.0, 1)] * n + [("b", 0.0, 1)] * 50, "g string, part double, whole int")
        rows = spark.createDataFrame([("a",), ("new",)], "g string")
        return {r["g"]: r["estimate"] for r in models.shrunk_ratios(examples, rows, [["g"]], 10.0).collect()}

    found = [estimates(n) for n in range(7)]
    assert found[0]["a"] == 0 and all(0 < b["a"] - a["a"] < 0.2 for a, b in zip(found, found[1:], strict=False))
    assert found[6]["new"] == pytest.approx(6 / 56)
