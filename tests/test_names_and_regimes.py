"""Misspelt estate names and steady price periods against exhaustive versions."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from estatelens.operators import matching, regimes
from estatelens.plans import queries as q


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def corrections(used, known):
    known = {k.strip(" 　") for k in known} - {""}
    for name in {(u or "").strip(" 　") for u in used} - known - {""}:
        far = {k: distance(name, k) for k in known}
        least = min(far.values(), default=9)
        near = [k for k, d in far.items() if d == least] if least <= 2 else []
        yield name, least if near else None, len(near), min(near, default=None)


def test_misspelt_names_find_their_directory_entry(spark, odd_dir):
    # Made-up names: short ones, characters outside of the basic plane, repeats and surrounding space.
    used = ["ab", "a", "𠀀花园", "花园", " 海竹广厂　", "海竹竹广场", "abcdefgh", "abXdefYh", "", None, "x", "aaa"]
    known = ["海竹广场", "海竹厂场", "abcd", "𠀁花园", "花园城", "abcdefXh", "b", "aaaaa", "海竹广场 "]
    got = matching.estate_name_corrections(
        spark.createDataFrame([(u,) for u in used], "estateName string"), spark.createDataFrame([(k,) for k in known], "name string")
    )
    assert sorted(map(tuple, got.collect())) == sorted(corrections(used, known))
    partners = q.read_partner_listings(spark, q.table_location(odd_dir, "partner_listings")).select("estateName")
    used = [r[0] for r in q.house_detail(spark, odd_dir).select("estateName").union(partners).distinct().collect()]
    known = [r["name"] for r in q.estate_detail(spark, odd_dir).collect()]
    assert sorted(map(tuple, q.estate_name_corrections(spark, odd_dir).collect())) == sorted(corrections(used, known))


def cheapest_cut(values):
    def cost(starts):
        parts = np.split(values, starts[1:])
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + regimes.PERIOD_COST * len(parts)

    cuts = [[0, *c] for n in range(len(values)) for c in combinations(range(1, len(values)), n)]
    return min(cuts, key=lambda c: (round(cost(c), 10), len(c), c))


def test_periods_are_those_of_an_exhaustive_search():
    draw = np.random.default_rng(3)
    for n in [1, 2, 3, *[9] * 60]:
        steps = np.log(10_000 * (1 + 0.1 * draw.integers(0, 3, n)))
        assert regimes.steady_periods(steps) == cheapest_cut(steps)
        noisy = np.cumsum(draw.normal(0, 0.08, n))
        assert regimes.steady_periods(noisy) == regimes.steady_periods(noisy + 5) == cheapest_cut(noisy)
    assert regimes.steady_periods(np.full(5000, 9.0)) == [0]


def test_regimes_cover_every_point(spark, odd_dir):
    periods = q.estate_price_regimes(spark, odd_dir).toPandas()
    points = {r["_id"]: r["n"] for r in q.estate_trend(spark, odd_dir).selectExpr("_id", "size(array_distinct(filter(trends, p -> p.price > 0 and p.date is not null).date)) as n").collect()}
    assert all(points[_id] >= n for _id, n in periods.groupby("_id")["points"].sum().items())
    first = periods[periods.period == 1]
    assert first.change_pct.isna().all() and periods[periods.period > 1].change_pct.notna().all()
    one = periods[periods._id == periods[periods.period > 1]._id.iloc[0]].sort_values("period")
    assert one.change_pct.iloc[1] == pytest.approx(100 * (one.level.iloc[1] / one.level.iloc[0] - 1))
