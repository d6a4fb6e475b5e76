"""When did an estate's price level shift: its stored history cut into periods of steady price."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.estates import valid_points_by_day

#: What one more period must save in squared differences of the price's logarithm.
PERIOD_COST = 0.01
#: Costs closer than this are equal but for rounding.
_TIE = 1e-12


def steady_periods(values: np.ndarray, period_cost: float = PERIOD_COST) -> list[int]:
    """First positions of the periods that cut ``values`` at the smallest total cost.

    The cost is the squared differences to each period's mean, plus
    ``period_cost`` per period.  Ties go to fewer periods, then to the earlier
    start.  A start that is already worse than the best cut up to here can never
    become part of a better one and is dropped, so a long history with shifts
    costs little more than its length.
    """
    sums = np.concatenate([[0.0], np.cumsum(values - values.mean() if len(values) else values)])
    squares = np.concatenate([[0.0], np.cumsum((values - values.mean()) ** 2 if len(values) else values)])
    costs, cuts = np.zeros(len(values) + 1), [(0, [])]
    starts = np.array([0])
    for end in range(1, len(values) + 1):
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = costs[starts] + np.maximum(spread, 0)
        least = total.min()
        ties = starts[total <= least + _TIE].tolist()
        cuts.append(min((cuts[s][0] + 1, [*cuts[s][1], s]) for s in ties))
        costs[end] = least + period_cost
        starts = np.append(starts[total <= costs[end] + _TIE], end)
    return cuts[-1][1]


def _periods(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for _id, name, dates, prices in frame.itertuples(index=False):
            logs = np.log(np.asarray(prices, float))
            starts, before = steady_periods(logs), None
            for period, (low, high) in enumerate(zip(starts, [*starts[1:], len(logs)], strict=True), 1):
                level = float(np.exp(logs[low:high].mean()))
                change = None if before is None else (level / before - 1) * 100
                rows.append((_id, name, period, dates[low], dates[high - 1], high - low, level, change))
                before = level
        yield pd.DataFrame(rows, columns=["_id", "estateName", "period", "start_date", "end_date", "points", "level", "change_pct"])


def estate_price_regimes(history: DataFrame) -> DataFrame:
    """One row per document and period of steady price, from its valid points with a price above 0."""
    points = F.filter(valid_points_by_day(F.col("trends")), lambda p: p["price"] > 0)
    series = history.select("_id", "estateName", points.alias("p")).where(F.size("p") > 0)
    series = series.select("_id", "estateName", F.col("p.date").alias("dates"), F.col("p.price").alias("prices"))
    found = series.mapInPandas(
        _periods,
        "_id string, estateName string, period int, start_date string, end_date string, points int, level double, change_pct double",
    )
    return found.withColumn("start_date", F.to_date("start_date")).withColumn("end_date", F.to_date("end_date"))
