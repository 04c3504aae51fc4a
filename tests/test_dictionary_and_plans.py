"""Data dictionary conformance, and the shape of physical plans."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from loanlens.jobs import leads as L
from loanlens.jobs import loans as J
from loanlens.sources.dictionary import LEADS_DICTIONARY, LOANS_DICTIONARY, conform, describe_view
from loanlens.plans.leads import LEADS_COLUMNS
from loanlens.operators.filters import in_scope, scope_rows
from loanlens.plans.loans import LOANS_COLUMNS, current_extracts, loans_table
from loanlens.sources.schemas import SCHEMAS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dictionaries_cover_the_tables():
    assert [c for c, *_ in LOANS_DICTIONARY] == list(LOANS_COLUMNS)
    assert [c for c, *_ in LEADS_DICTIONARY] == list(LEADS_COLUMNS)


def test_conform_metadata_survives_parquet(spark, data_root, scratch):
    loans = J.loans(spark, os.path.join(data_root, "odd"))
    conform(loans, LOANS_DICTIONARY).write.parquet(f"{scratch}/t")
    back = spark.read.parquet(f"{scratch}/t")
    field = back.schema["loan_amount"]
    assert field.metadata["declared_type"] == "money" and field.dataType.simpleString() == "decimal(18,2)"


def test_describe_marks_derived_columns(spark, data_root):
    rows = J.described_view(spark, os.path.join(data_root, "odd")).collect()
    got = {r["column"]: (r["type"], r["derived"]) for r in rows}
    assert got["loan_amount"] == ("money", False) and got["loan_to_income"] == ("double", True)


def test_filters_reach_the_scan(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    from loanlens.sources.tables import read_table
    from loanlens.operators.filters import filter_rows
    df = filter_rows(read_table(spark, root, "loan_files"), "loan_purpose", "!=", "Purchase")
    plan = plan_of(df.select("loan_number"))
    assert "PushedFilters: [Not(EqualNullSafe(loan_purpose,Purchase))]" in plan


def test_reports_read_only_needed_columns(spark, data_root):
    plan = plan_of(J.group_sum(spark, os.path.join(data_root, "sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    columns = scan.split("FileScan parquet [")[1].split("]")[0].split(",")
    names = sorted(c.split("#")[0] for c in columns)
    assert names == ["branch_code", "extracted_at", "file_started_at", "loan_amount", "loan_number"]


def test_top_k_is_cut_before_the_shuffle(spark, data_root):
    df = J.largest_per_branch(spark, os.path.join(data_root, "sf0.01"))
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)


def test_loans_and_leads_are_shuffled_as_plain_rows(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    for df in (J.loans(spark, root), L.leads(spark, root)):
        plan = plan_of(df)
        assert "Aggregate" not in plan and plan.count("WindowGroupLimit") == 2


def test_current_extracts_of_odd_rows(spark):
    rows = [("1", "old", 1), ("1", "new", 2), ("1", "new", 2), ("1", "undated", None), ("2", "undated", None), (None, "a", 1), (None, "b", 2), ("3", None, 5)]
    files = spark.createDataFrame(rows, "loan_number string, a string, extracted_at int")
    got = {tuple(r) for r in current_extracts(files).collect()}
    assert got == {("1", "new", 2), ("2", None, None), (None, "b", 2), ("3", None, 5)}
    assert current_extracts(files).count() == 4 and current_extracts(files.limit(0)).isEmpty()


def test_scope_applies_before_the_shuffle(spark, data_root):
    plan = plan_of(J.branch_scope(spark, os.path.join(data_root, "sf0.01")))
    assert "= BR007" in plan.split("Exchange")[1]


def test_scope_follows_the_current_extract(spark):
    # made-up extracts: number, branch, start year, extraction day
    made = [("moved away", "A", 2021, 1), ("moved away", "B", 2021, 2), ("moved in", None, 2021, 1), ("moved in", "A", 2021, 2),
            ("moved in", "A", 2021, 2), ("no branch now", "A", 2021, 1), ("no branch now", None, 2021, 2), ("now old", "A", 2021, 1),
            ("now old", "A", 2019, 2), ("case", "a", 2021, 1), (None, "A", 2021, 1)]
    files = spark.createDataFrame([{"loan_number": n, "branch_code": b, "file_started_at": dt.datetime(year, 1, 1), "extracted_at": dt.datetime(2022, 1, day)}
                                   for n, b, year, day in made], SCHEMAS["loan_files"])
    for branch, everyone, want in (("A", False, {"moved in", None}), (None, False, set()), ("A", True, {"moved away", "moved in", "no branch now", "case", None})):
        rows = scope_rows(loans_table(files, where=in_scope(branch, everyone)), branch, everyone).collect()
        assert len(rows) == len(want) and {r["loan_number"] for r in rows} == want
        assert sorted(map(str, rows)) == sorted(map(str, scope_rows(loans_table(files), branch, everyone).collect()))
