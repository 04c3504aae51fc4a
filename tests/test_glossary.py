"""Branch glossary rebuild, merge and JSON snapshot."""

from __future__ import annotations

import json
import os

import pytest

from loanlens.plans import glossary


@pytest.fixture
def org(spark):
    # Organisation rows made up for the test.
    divisions = spark.createDataFrame(
        [(1, "BR001", True, 10), (2, "BR002", True, None), (3, "BR003", False, 10),
         (4, "BR004", True, 99), (5, "BR005", None, 10), (6, "BR006", True, 11)],
        "division_id bigint, division_name string, is_active boolean, manager_id bigint")
    offices = spark.createDataFrame(
        [(1, "North, East", 1), (2, "Alpha ", 1), (3, "Alpha ", 1), (4, None, 2), (5, "Zed", 3),
         (6, "beta", 4), (7, "Solo", None), (8, None, 6)],
        "office_id bigint, office_name string, division_id bigint")
    employees = spark.createDataFrame([(10, "Pat Doe", "mgr"), (11, None, "mgr")],
                                      "employee_id bigint, employee_name string, title string")
    return divisions, offices, employees


def test_fresh_entries(org):
    got = {r["name"]: (r["definition"], r["description"], r["aliases"])
           for r in glossary.fresh_branch_entries(*org).collect()}
    assert got == {
        "BR001": ("The North, East branch", "branch code BR001, managed by Pat Doe",
                  ["Alpha ", "Alpha ", "North, East"]),
        "BR002": (None, "branch code BR002", []),
        "BR004": ("The beta branch", "branch code BR004", ["beta"]),
        "BR006": (None, "branch code BR006", []),
    }


def test_merge_and_snapshot(spark, org, scratch):
    stored = spark.createDataFrame(
        [("BR009", "old nine", "d9", ["x"], 0), ("BR001", "old one", "d1", None, 1)],
        "name string, definition string, description string, aliases array<string>, position int")
    fresh = glossary.fresh_branch_entries(*org)
    merged = glossary.merge_glossary(stored, fresh)
    names = sorted(r["name"] for r in merged.collect())
    assert names == ["BR001", "BR002", "BR004", "BR006", "BR009"]
    from pyspark.sql import functions as F
    doc = glossary.snapshot_document(merged, stored, F.lit("Branches"), F.lit("All branches"))
    path = glossary.write_snapshot(doc, f"{scratch}/snap")
    back = glossary.read_snapshot(spark, path).orderBy("position").collect()
    assert [r["name"] for r in back] == ["BR009", "BR001", "BR002", "BR004", "BR006"]
    assert back[1]["definition"] == "The North, East branch" and back[0]["title"] == "Branches"
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-"))
    assert list(json.loads(text)["definitions"]) == ["BR009", "BR001", "BR002", "BR004", "BR006"]
    with pytest.raises(Exception):
        glossary.write_snapshot(doc, path)
