"""Level changes against all splits of short series, and table comparison by hand."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.plans.compare import compare_tables
from loanlens.plans.shifts import level_runs, volume_shifts


def cheapest(volumes: np.ndarray) -> list[int]:
    n, options = len(volumes), []
    price = 2 * math.log(n) * np.mean(np.diff(volumes) ** 2) / 2
    for k in range(n // 3 + 1):
        for cuts in itertools.combinations(range(3, n - 2), k):
            edges = [0, *cuts, n]
            if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                cost = sum(((volumes[a:b] - volumes[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + k * price
                options.append((round(cost, 6), k, edges[:-1]))
    return min(options)[2] if options else [0]


def test_runs_against_all_splits():
    rnd = np.random.default_rng(1)
    for n in list(range(2, 13)) * 4:
        series = rnd.integers(0, 9, n).astype(float) + 20 * (np.arange(n) >= rnd.integers(0, n))
        assert level_runs(series) == cheapest(series), series
    assert level_runs(np.array([5.0])) == [0] and level_runs(np.zeros(9)) == [0]


def test_planted_shift(spark):
    rows = [("B", 2023 + m // 12, m % 12 + 1, 100.0 + m % 2 if m < 10 else 900.0 + m % 3) for m in range(20)] + [("C", 2024, 5, 1.0)]
    monthly = spark.createDataFrame(rows, "branch_code string, year int, month int, closed_volume double")
    (row,) = volume_shifts(monthly).collect()
    assert (row["branch_code"], str(row["month"]), row["level_before"]) == ("B", "2023-11-01", 100.5) and row["level"] == pytest.approx(901, abs=.2)


def test_differences_by_hand(spark):
    schema = "loan_number string, a string, b double, c string"
    nan = float("nan")
    old = spark.createDataFrame([("1", "x", nan, None), ("2", "x", 1.0, None), ("3", None, 1.0, "x"), ("4", "x", None, "y")], schema)
    new = spark.createDataFrame([("1", "x", nan, None), ("2", "x ", 2.0, None), ("3", "x", 1.0, None), ("5", "x", None, "y")], schema)
    got = {r["loan_number"]: (r["change"], r["changed_columns"]) for r in compare_tables(old, new).collect()}
    assert got == {"2": ("changed", ["a", "b"]), "3": ("changed", ["a", "c"]), "4": ("removed", []), "5": ("added", [])}
    assert sorted(r["change"] for r in compare_tables(new, old).collect()) == ["added", "changed", "changed", "removed"]
    assert compare_tables(old, old).isEmpty()


def test_differences_of_null_and_repeated_keys(spark):
    old = spark.createDataFrame([(None, "x"), ("1", "x"), ("1", "y"), ("2", None), ("3", None)], "loan_number string, a string")
    new = spark.createDataFrame([(None, "x"), ("1", "x"), ("2", None), ("4", None)], "loan_number string, a string")
    got = sorted((r["loan_number"] or "", r["change"], r["changed_columns"]) for r in compare_tables(old, new).collect())
    assert got == [("", "added", []), ("", "removed", []), ("1", "changed", ["a"]), ("3", "removed", []), ("4", "added", [])]
    keys = compare_tables(old.select("loan_number"), new.select("loan_number"))
    assert sorted((r["loan_number"] or "", r["change"]) for r in keys.collect()) == [("", "added"), ("", "removed"), ("3", "removed"), ("4", "added")]


def test_grouped_tables_are_shuffled_once(spark):
    one, two = (spark.range(40).groupBy((F.col("id") % n).alias("loan_number")).agg(F.max("id").alias("a")) for n in (7, 9))
    plan = compare_tables(one, two)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2
