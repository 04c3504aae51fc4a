"""Histories, outcomes over time and the funnel's changes, by hand cases and plain versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import as_bag, duck
from loanlens.jobs import leads as L
from loanlens.jobs import leads_sql
from loanlens.plans import funnel_updates, history, outcomes
from loanlens.plans.attribution import conversion_funnel
from loanlens.plans.loans import PROFIT_COLUMNS, loans_table
from loanlens.sources.tables import read_table


def test_odds_by_hand(spark):
    # made-up loans: days to closing, days to denial, with the watch ending after 10 days
    day = lambda n: None if n is None else dt.date(2024, 1, 1) + dt.timedelta(n)
    rows = [("B", day(0), day(c), day(d)) for c, d in [(2, None), (2, 5), (None, 3), (4, 4), (None, None), (-3, None)]] + [("B", day(7), None, None)]
    loans = spark.createDataFrame(rows, "branch_code string, started_date date, closing_date date, denial_date date")
    got = {r["days"]: list(r)[2:] for r in outcomes.closing_odds(loans, F.lit(day(10))).collect()}
    assert {d: r[:3] for d, r in got.items()} == {0: [7, 1, 0], 2: [6, 2, 0], 3: [4, 0, 1], 4: [2, 1, 0]}
    closed = [1 / 7, 1 / 7 + 6 / 7 * 2 / 6, 3 / 7, 3 / 7 + 6 / 7 * 4 / 6 * 3 / 4 / 2]
    assert [got[d][3] for d in sorted(got)] == pytest.approx(closed)
    assert [got[d][4] for d in sorted(got)] == pytest.approx([0, 0, 1 / 7, 1 / 7])


def test_lookup_equals_the_table_of_that_day(spark, data_root):
    files = read_table(spark, os.path.join(data_root, "odd"), "loan_files")
    kept = history.loan_history(files).persist()
    numbers = files.select("loan_number").distinct()
    for moment in ("2000-01-01 00:00:00", "2024-06-30 12:00:00", "2100-01-01 00:00:00"):
        at = F.lit(moment).cast("timestamp_ntz")
        found = history.loans_as_of(kept, numbers.withColumn("moment", at))
        assert found.count() == numbers.count()
        want = loans_table(files.filter(F.col("extracted_at") <= at))
        assert as_bag(found.filter("valid_from IS NOT NULL").select(*want.columns).collect()) == as_bag(want.collect())


def funnels_by_month(root: str) -> dict:
    """Each branch's loan measures with the extracts up to the end of every month, by the funnel's own statement."""
    con, out = duck(root), {}
    months = [r[0] for r in con.execute("SELECT DISTINCT date_trunc('month', extracted_at)::DATE FROM loan_files ORDER BY 1").fetchall()]
    con.execute("CREATE TABLE all_files AS SELECT * FROM loan_files")
    for month in months:
        con.execute(f"CREATE OR REPLACE VIEW loan_files AS SELECT * FROM all_files WHERE extracted_at < DATE '{month}' + INTERVAL 1 MONTH")
        for branch, _, cost, *measures in con.execute(leads_sql.funnel_sql("branch_code")).fetchall():
            profit = measures[-1] - cost if measures[-1] is not None else 0
            out.setdefault(branch, {})[month] = [m or 0 for m in measures[:-1]] + [profit]
    return out


def test_stored_funnel_follows_each_merge(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    files, accounts, leads = read_table(spark, root, "loan_files"), read_table(spark, root, "borrower_accounts"), L.leads(spark, root)
    kept, seen = funnel_updates.StoredFunnel(spark, scratch, leads, accounts), None
    for low, high in (("2000", "2024"), ("2024", "2025"), ("2025", "2100"), ("2025", "2100")):
        part = files.filter(F.year("extracted_at").between(int(low), int(high) - 1))
        kept.merge(part)
        seen = part if seen is None else seen.unionByName(part)
        whole = conversion_funnel(leads, accounts, loans_table(seen, keep=PROFIT_COLUMNS)).filter("started_units > 0")
        want = whole.withColumn("total_profit", F.col("total_profit") - F.col("lead_cost")).select("branch_code", *funnel_updates.MEASURES)
        assert as_bag(kept.measures().collect()) == as_bag(want.collect())
