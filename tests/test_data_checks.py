"""Column profiles, quarantine reasons, the start-up load, audit gaps and lead rollups on small rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from loanlens.jobs import leads
from loanlens.plans.attribution import lead_attribution
from loanlens.sources.dictionary import column_profile
from loanlens.sources.knowledge import knowledge_entries, quarantine_report


def test_profile_of_a_small_table(spark):
    rows = spark.createDataFrame(
        [("b", 2.0, dt.date(2024, 5, 1), None), ("", float("nan"), None, None), (None, -1.5, dt.date(2023, 1, 2), None)],
        "name string, ratio double, day date, nothing int")
    got = {r["column_name"]: tuple(r)[1:] for r in column_profile(rows, [("name", "str", "A name", [])]).collect()}
    assert got == {
        "name": ("str", "A name", 2, None, None, "", "b"),
        "ratio": ("double", None, 2, -1.5, 2.0, None, None),
        "day": ("date", None, 2, None, None, "2023-01-02", "2024-05-01"),
        "nothing": ("int", None, 0, None, None, None, None)}


def test_profile_covers_both_datasets(spark, data_root):
    rows = leads.profiled_columns(spark, os.path.join(data_root, "odd")).collect()
    assert sorted({r["dataset"] for r in rows}) == ["leads", "loans"]
    kinds = {(r["dataset"], r["column_name"]): r["type"] for r in rows}
    assert len(kinds) == 88 and kinds["leads", "created_date"] == "datetime" and kinds["loans", "loan_amount"] == "float"


BODIES = {  # made-up snapshot bodies; the text says why each can't be loaded
    None: "empty", "": "empty", " \n\t": "empty",
    '{"a": {"definition": "x"}': "not valid", '{"a": {}} more': "not valid", '{"a": {}}] more': "not valid", "{'a': {}}": "not valid",
    "[]": "not a JSON object", "3": "not a JSON object", "null": "not a JSON object", '{"a": 1}': "not a JSON object",
    '{"a": null}': "not a JSON object", "{}": None, ' {"a": {"definition": "x"}} ': None}


def test_quarantine_reasons(spark):
    files = spark.createDataFrame(
        [(i, f"f{i}.json", "definitions", None, None, dt.datetime(2024, 1, 1), body) for i, body in enumerate(BODIES)],
        "file_id long, file_name string, kind string, title string, description string, loaded_at timestamp, body string")
    got = {r["file_id"]: r["reason"] for r in quarantine_report(files).collect()}
    assert set(got) == {i for i, reason in enumerate(BODIES.values()) if reason}
    assert all(reason in got[i] for i, reason in enumerate(BODIES.values()) if reason)
    assert [r["name"] for r in knowledge_entries(files).collect()] == ["a"]


# made-up log lines: i, s and f stand for the three kinds of message, x for another
LOG = {"whole": "if", "with steps": "isf", "two whole": "ifisf", "other lines": "ixf", "no final": "i", "no input": "f",
       "steps last": "ifs", "second cut off": "ifi", "two finals": "iff"}


def test_leads_with_no_one_and_several_loans(spark):
    dates = "started_date date, pre_approval_date date, greenlight_approval_date date, application_date date, lock_date date, closing_date date"
    sums = "front_end_net, back_end_net, loan_level_expenses, loan_level_revenue, commission_expenses, total_profit".split(", ")
    day = dt.date(2024, 1, 1)
    loan = lambda number, account, branch, amount, closed: (
        number, account, branch, Decimal(amount), day, None, None, day, None, closed, *[Decimal(amount) / 100] * len(sums))
    loans = spark.createDataFrame(
        [loan("L1", "a1", "X", 100, day), loan("L2", "a2", "Y", 200, None), loan("L3", "a2", "W", 300, day), loan("L4", "a3", "Z", 50, None)],
        "loan_number string, primary_account_id string, branch_code string, loan_amount decimal(18,2), " + dates
        + "".join(f", {c} decimal(18,2)" for c in sums))
    accounts = spark.createDataFrame([("a1", "one"), ("a2", "many"), ("a3", "many"), ("a4", "none")], "account_id string, attributed_lead_id string")
    people = spark.createDataFrame([("none", "B"), ("one", "B"), ("many", "B")], "lead_id string, branch_code string")
    got = {r["lead_id"]: r for r in lead_attribution(people, accounts, loans).collect()}
    pick = lambda r: (r["branch_code"], r["loans"], r["loan_number"], r["branch_code_loan"], r["loan_amount"], r["application_units"],
                      r["closing_units"], r["closed_volume"], r["total_profit"], r["account_id"])
    assert pick(got["none"]) == ("B", *[None] * 9)
    assert pick(got["one"]) == ("B", 1, "L1", "X", 100, 1, 1, 100, 1, "a1")
    assert pick(got["many"]) == ("B", 3, "L4", "Z", 300, 3, 1, 300, Decimal("5.50"), "a3")
