"""Lasting changes in monthly series: the months in which a level moved."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SHORTEST = 3


def level_runs(volumes: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the runs of the cheapest split of a series begin, 0 included.

    A split costs the squared distances of all values to their run's mean, and for
    each run after the first 2 v ln(n), v being half the mean squared step between
    neighbours. Of equal splits the one with fewer runs is taken, then the one
    whose first differing run begins earlier.
    """
    n = len(volumes)
    price = math.log(n) * float(np.mean(np.diff(volumes) ** 2)) if n > 1 else 0.0
    centred = volumes - volumes.mean()
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred ** 2))
    # best[i]: cost, number of runs and beginnings of the best split of the values from i on
    best: list[tuple[float, int, list[int]] | None] = [None] * n + [(0.0, 0, [])]
    slack = 1e-9 * float(squares[-1])
    for i in range(n - shortest, -1, -1):
        for j in range(i + shortest, n + 1):
            if best[j] is None:
                continue
            spread = squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i)
            cost = max(spread, 0.0) + best[j][0] + (price if j < n else 0.0)
            option = (cost, best[j][1] + 1, [i, *best[j][2]])
            known = best[i]
            if known is None or cost < known[0] - slack or cost <= known[0] + slack and option[1:] < known[1:]:
                best[i] = option
    return best[0][2] if best[0] else [0]


def volume_shifts(monthly: DataFrame, by: str = "branch_code") -> DataFrame:
    """Months in which a branch's closed volume moved to a new level, with both levels.

    Takes the monthly volumes (year, month, closed_volume) of each branch; months
    without a row count as 0. A branch comes as one row per month, so its series is
    small whatever the number of loans.
    """
    place = (F.col("year") * 12 + F.col("month") - 1).cast("bigint").alias("place")
    rows = monthly.select(by, place, F.col("closed_volume").cast("double").alias("volume"))

    def shifts(table: pa.Table) -> pa.Table:
        at = table.column("place").to_numpy()
        series = np.zeros(at.max() - at.min() + 1)
        series[at - at.min()] = table.column("volume").to_numpy()
        edges = [*level_runs(series), len(series)]
        levels = [float(series[a:b].mean()) for a, b in zip(edges, edges[1:])]
        n = len(levels) - 1
        return pa.table({by: pa.array([table.column(by)[0].as_py()] * n, pa.string()), "place": pa.array(edges[1:-1], pa.int64()).cast(pa.int64()),
                         "level_before": pa.array(levels[:-1], pa.float64()), "level": pa.array(levels[1:], pa.float64()),
                         "first": pa.array([int(at.min())] * n, pa.int64())})

    found = rows.groupBy(by).applyInArrow(shifts, f"{by} string, place bigint, level_before double, level double, first bigint")
    month = F.col("first") + F.col("place")
    return found.select(by, F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)).alias("month"), "level_before", "level")
