"""Column drift against exact shares, and agent scores against a dense matrix."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from loanlens.jobs import loans as jobs
from loanlens.plans.drift import column_drift, merged_sketches, monthly_sketches
from loanlens.plans.network import agent_links, agent_network


def gap(a: np.ndarray, b: np.ndarray) -> float:
    places = np.concatenate([a, b])
    return np.abs(np.searchsorted(np.sort(a), places, "right") / len(a) - np.searchsorted(np.sort(b), places, "right") / len(b)).max()


def exact_drift(rows: list, columns: list[str], date: str) -> dict:
    found = {}
    for c in columns:
        months: dict = {}
        for r in rows:
            if r[c] is not None and r[c] == r[c]:
                months.setdefault(r[date].replace(day=1), []).append(float(r[c]))
        last = None
        for month in sorted(months):
            values = np.array(months[month])
            found[c, month] = (np.sort(values), None if last is None else gap(values, last))
            last = values
    return found


def compare(got: list, want: dict):
    assert len(got) == len(want)
    for r in got:
        values, drift = want[r["column_name"], r["month"]]
        assert r["filled"] == len(values) and r["median"] in values
        low, high = np.searchsorted(values, r["median"]), np.searchsorted(values, r["median"], "right")
        assert low - 0.01 * len(values) - 1 <= len(values) / 2 <= high + 0.01 * len(values) + 1
        assert r["drift"] == (None if drift is None else pytest.approx(drift, abs=0.02))


def test_drift_of_loans(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = jobs.loans(spark, root)
    columns = [n for n, t in rows.dtypes if t.startswith("decimal") or t in ("double", "bigint")]
    compare(jobs.drift_of_columns(spark, root).collect(), exact_drift(rows.collect(), columns, "started_date"))


def test_drift_of_large_months(spark):
    rnd, days = np.random.default_rng(3), [dt.date(2024, m, 5) for m in (1, 2, 4)]
    rows = [(day, float(v), int(v) // 40, None) for i, day in enumerate(days) for v in rnd.normal(100 + 30 * i, 50, 20000)]
    rows += [(days[0], float("nan"), None, None), (None, 1.0, 1, 1)]
    table = spark.createDataFrame(rows, "day date, a double, `b.c` bigint, none bigint").repartition(7)
    sketches = monthly_sketches(table, "day")
    compare(column_drift(sketches).collect(), exact_drift([dict(zip(("day", "a", "b.c"), r)) for r in rows[:-1]], ["a", "b.c"], "day"))
    year = {r["column_name"]: r for r in column_drift(merged_sketches(sketches)).collect()}
    assert year["a"]["filled"] == 60000 and year["a"]["median"] == pytest.approx(np.median([r[1] for r in rows[:60000]]), abs=2)
    assert column_drift(monthly_sketches(table.limit(0), "day")).isEmpty()


def dense_scores(rows: list[tuple]) -> dict[str, float]:
    names = sorted({n for r in rows if r[2] and r[2] > 0 for n in r[:2] if n is not None})
    w = np.zeros((len(names), len(names)))
    for one, two, volume in rows:
        if volume and volume > 0 and one is not None and two is not None and one != two:
            i, j = names.index(one), names.index(two)
            w[i, j] += volume
            w[j, i] += volume
    totals = w.sum(axis=0)
    flow = np.where(totals > 0, w / np.where(totals > 0, totals, 1), 1 / len(names))
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - 0.85 * flow, np.full(len(names), 0.15 / len(names)))))


def test_scores_against_dense_matrix(spark):
    rnd = np.random.default_rng(5)
    # invented agents: one hub, a chain, pairs, agents alone, named twice or only on loans without volume
    rows = [("hub", f"a{i}", int(v)) for i, v in enumerate(rnd.integers(1, 1000, 60))]
    rows += [(f"a{i}", f"a{j}", int(v)) for i, j, v in rnd.integers(1, 60, (40, 3))]
    rows += [(f"c{i}", f"c{i + 1}", 10 ** (i % 6)) for i in range(12)]
    rows += [("p", "q", 5), ("q", "p", 7), ("alone", None, 3), (None, "alone", 4), ("self", "self", 9), (None, None, 8), ("x", "y", 0), ("x", "y", None)]
    table = spark.createDataFrame(rows, "buyers_agent_name string, sellers_agent_name string, closed_volume bigint")
    got = {r["agent_name"]: r for r in agent_network(table).collect()}
    want = dense_scores(rows)
    assert set(got) == set(want) and sum(r["score"] for r in got.values()) == pytest.approx(1)
    assert all(got[n]["score"] == pytest.approx(s, rel=1e-6) for n, s in want.items())
    assert {n: (got[n]["loans"], int(got[n]["volume"])) for n in ("p", "alone", "self")} == {"p": (2, 12), "alone": (2, 7), "self": (1, 9)}
    assert agent_network(table.limit(0)).isEmpty()


def test_links_are_not_broadcast(spark):
    pairs = spark.createDataFrame([("a", "b", 1), ("b", "c", 2)], "one string, two string, volume bigint")
    plan = agent_links(pairs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
