"""Hand-sized cases for the view operators, worked out from their rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanlens.operators import aggregate as agg
from loanlens.operators import derive, filters, joins, ordering


@pytest.fixture
def view(spark):
    rows = [
        (1, "A", "Noor", Decimal("100"), dt.date(2024, 1, 1)),
        (2, "A", "a.b", Decimal("300"), dt.date(2024, 12, 31)),
        (3, "A", None, Decimal("300"), None),
        (4, "B", "axb", None, dt.date(2023, 12, 31)),
        (5, None, "NOOR", Decimal("0"), None),
    ]
    return spark.createDataFrame(
        rows, "id int, branch string, officer string, amount decimal(18,2), closed date")


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_not_equal_keeps_nulls(view):
    assert ids(filters.filter_rows(view, "branch", "!=", "A")) == [4, 5]


def test_equal_and_not_equal_split_the_view(view):
    eq = ids(filters.filter_rows(view, "branch", "==", "A"))
    ne = ids(filters.filter_rows(view, "branch", "!=", "A"))
    assert sorted(eq + ne) == [1, 2, 3, 4, 5] and not set(eq) & set(ne)


def test_text_literal_compares_as_number(view):
    assert ids(filters.filter_rows(view, "amount", ">", "100")) == [2, 3]


def test_contains_ignores_case_and_nulls(view):
    assert ids(filters.filter_rows(view, "officer", "contains", "no")) == [1, 5]


def test_contains_is_literal(view):
    assert ids(filters.filter_rows(view, "officer", "contains", "a.b")) == [2]


def test_date_range_from_text(view):
    ge = filters.filter_rows(view, "closed", ">=", "2024-01-01")
    assert ids(filters.filter_rows(ge, "closed", "<=", "2024-12-31")) == [1, 2]


def test_null_tests_split_the_view(view):
    a = ids(filters.filter_rows(view, "closed", "is_null"))
    b = ids(filters.filter_rows(view, "closed", "not_null"))
    assert a == [3, 5] and b == [1, 2, 4]


def test_fraction_is_kept_for_integer_column(view):
    assert ids(filters.filter_rows(view, "id", ">=", "2.5")) == [3, 4, 5]


def test_unparsable_literal_is_an_error(view):
    with pytest.raises(ValueError):
        filters.filter_rows(view, "amount", ">", "lots")


def test_unknown_condition_is_an_error(view):
    with pytest.raises(ValueError):
        filters.filter_rows(view, "amount", "~", "1")


@pytest.mark.parametrize("fn,a,b", [
    ("min", 100.0, None), ("max", 300.0, None), ("sum", 700.0, 0.0), ("count", 3, 0),
    ("mean", 233.333333, None), ("median", 300.0, None), ("std", 115.470054, None),
    ("nunique", 2, 0),
])
def test_group_functions(view, fn, a, b):
    out = {r["branch"]: r["amount"] for r in agg.aggregate_group(view, "branch", "amount", fn).collect()}
    assert set(out) == {"A", "B"}
    got_a = None if out["A"] is None else round(float(out["A"]), 6)
    got_b = None if out["B"] is None else round(float(out["B"]), 6)
    assert got_a == a and got_b == b


def test_group_can_keep_null_keys(view):
    out = agg.aggregate_group(view, "branch", "amount", "count", keep_null_keys=True)
    assert out.filter(F.col("branch").isNull()).count() == 1


def test_sum_rejects_text(view):
    with pytest.raises(ValueError):
        agg.aggregate_group(view, "branch", "officer", "sum")


def test_aggregate_all_counts_every_column(view):
    row = agg.aggregate_all(view, "count").collect()[0].asDict()
    assert row == {"id": 5, "branch": 4, "officer": 4, "amount": 4, "closed": 3}


def test_aggregate_all_numeric_skips_text(view):
    assert agg.aggregate_all(view, "sum").columns == ["id", "amount"]


def test_top_n_nulls_last_ties_by_id(view):
    desc = ordering.top_n(view, "amount", False, 5, ["id"]).orderBy("rank")
    asc = ordering.top_n(view, "amount", True, 5, ["id"]).orderBy("rank")
    assert [r["id"] for r in desc.collect()] == [2, 3, 1, 5, 4]
    assert [r["id"] for r in asc.collect()] == [5, 1, 2, 3, 4]


def test_page_and_total(view):
    page = ordering.page_rows(view, ["id"], start=1, n=2).collect()
    assert [r["id"] for r in page] == [2, 3] and {r["total"] for r in page} == {5}


def test_page_size_zero_means_everything(view):
    assert ordering.page_rows(view, ["id"], start=3, n=0).count() == 2


def test_pages_concatenate_to_the_sorted_view(view):
    pages = [r["id"] for s in range(0, 5, 2) for r in ordering.page_rows(view, ["id"], s, 2).collect()]
    assert pages == [1, 2, 3, 4, 5]


def test_top_k_per_group(view):
    out = ordering.top_k_per_group(view, "branch", "amount", 2, tie_breakers=["id"])
    assert sorted((r["branch"], r["rank"], r["id"]) for r in out.collect()) == [
        ("A", 1, 2), ("A", 2, 3), ("B", 1, 4)]


def test_division_by_zero_or_null_is_null(view):
    out = derive.derive_from_columns(view, "id", "amount", "/", "ratio")
    got = {r["id"]: r["ratio"] for r in out.collect()}
    assert got[4] is None and got[5] is None and got[1] == pytest.approx(0.01)


def test_comparison_is_never_null(view):
    out = derive.derive_from_columns(view, "amount", "id", ">", "gt")
    got = {r["id"]: r["gt"] for r in out.collect()}
    assert got == {1: True, 2: True, 3: True, 4: False, 5: False}


def test_not_equal_comparison_with_one_null(view):
    out = derive.derive_from_value(view, "branch", "A", "!=", "other")
    got = {r["id"]: r["other"] for r in out.collect()}
    assert got == {1: False, 2: False, 3: False, 4: True, 5: True}


def test_value_compare_on_dates(view):
    out = derive.derive_from_value(view, "closed", "2024-07-01", ">=", "late")
    assert {r["id"]: r["late"] for r in out.collect()} == {1: False, 2: True, 3: False, 4: False, 5: False}


def test_text_plus_joins_strings(view):
    out = derive.derive_from_columns(view, "branch", "officer", "+", "label")
    assert {r["id"]: r["label"] for r in out.collect()}[1] == "ANoor"


def test_date_minus_date_gives_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 10), dt.date(2024, 1, 1))], "a date, b date")
    assert derive.derive_from_columns(df, "a", "b", "-", "d").collect()[0]["d"] == 9


def test_extract_parts(view):
    out = derive.extract_datepart(view, "closed", "month")
    assert {r["id"]: r["closed_month"] for r in out.collect()} == {1: 1, 2: 12, 3: None, 4: 12, 5: None}


def test_scope_rows(view):
    assert ids(filters.scope_rows(view, "A", column="branch")) == [1, 2, 3]
    assert ids(filters.scope_rows(view, None, column="branch")) == []
    assert ids(filters.scope_rows(view, "A", unrestricted=True, column="branch")) == [1, 2, 3, 4, 5]


def test_scope_by_grants(spark, view):
    grants = spark.createDataFrame([("B",), ("B",)], "branch_code string")
    assert ids(filters.scope_rows_by_grants(view, grants, column="branch")) == [4]


def test_milestone_filter(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, None)], "id int, lock_date date")
    assert ids(filters.filter_milestone(df, "locked")) == [1]
    with pytest.raises(ValueError):
        filters.filter_milestone(df, "funded")


def test_recent_days_window(spark):
    days = [(i, dt.date(2025, 6, 30) - dt.timedelta(days=i)) for i in range(0, 32)]
    df = spark.createDataFrame(days, "id int, d date")
    assert ids(filters.filter_recent_days(df, "d", "2025-06-30", 30)) == list(range(30))


def test_joins_keep_one_key_and_sql_null_rules(spark):
    left = spark.createDataFrame([(1, "x"), (2, None), (3, "z")], "id int, k string")
    right = spark.createDataFrame([("x", 10), (None, 20), ("w", 30)], "key string, v int")
    inner = joins.join_views(left, right, "k", "key", "inner")
    assert sorted((r["id"], r["k"], r["v"]) for r in inner.collect()) == [(1, "x", 10)]
    outer = joins.join_views(left, right, "k", "key", "outer")
    got = sorted((r["id"] or 0, r["k"] or "", r["v"] or 0) for r in outer.collect())
    assert got == [(0, "", 20), (0, "w", 30), (1, "x", 10), (2, "", 0), (3, "z", 0)]
    right_join = joins.join_views(left, right, "k", "key", "right")
    assert right_join.count() == 3
    safe = joins.join_views(left, right, "k", "key", "inner", null_safe=True)
    assert safe.count() == 2


def test_join_suffixes_shared_names(spark):
    a = spark.createDataFrame([(1, "p")], "id int, name string")
    b = spark.createDataFrame([(1, "q")], "id int, name string")
    assert joins.join_views(a, b, "id", "id").columns == ["id", "name", "name_right"]


def test_upsert_replaces_by_key_and_is_idempotent(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    fresh = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    once = joins.upsert_by_key(stored, fresh, "k")
    twice = joins.upsert_by_key(once, fresh, "k")
    expect = [("a", 1), ("b", 20), ("c", 30)]
    assert sorted(map(tuple, once.collect())) == expect == sorted(map(tuple, twice.collect()))


def test_union_by_name_fills_missing(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2, "y")], "x int, y string")
    assert sorted(map(tuple, joins.union_by_name(a, b).collect())) == [(1, None), (2, "y")]


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_median_with_a_hot_group(spark, seed):
    import numpy as np

    rng = np.random.default_rng(seed)
    groups = ["hot"] * 3000 + [f"g{i}" for i in rng.integers(0, 40, 2000)]
    values = rng.integers(0, 500, len(groups)).astype(float)
    rows = [(g, None if rng.random() < 0.05 else float(v)) for g, v in zip(groups, values)]
    rows += [("empty", None), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["v"] for r in agg.exact_median(df, "g", "v").collect()}
    want = {}
    for g, v in rows:
        if g is not None:
            want.setdefault(g, [])
            if v is not None:
                want[g].append(v)
    assert set(got) == set(want)
    for g, vs in want.items():
        assert (got[g] is None) if not vs else got[g] == pytest.approx(float(np.median(vs)))


def test_select_base_and_reshape(view):
    from loanlens.operators.views import rename_columns, select_base, select_columns

    datasets = {"loans": view}
    assert select_base(datasets) is view
    with pytest.raises(ValueError):
        select_base(datasets, "nope")
    named = rename_columns(view, {"amount": "Loan Amount", "branch": "Branch Code"})
    assert named.columns == ["id", "Branch Code", "officer", "Loan Amount", "closed"]
    assert select_columns(named, ["Loan Amount", "id"]).columns == ["Loan Amount", "id"]
    with pytest.raises(ValueError):
        select_columns(view, ["missing"])
