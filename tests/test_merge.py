"""Incremental merge of loan extracts: equality, idempotence and resuming."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import as_bag
from loanlens.plans.loans import loans_table
from loanlens.plans.merge import LoanStateTable
from loanlens.sources.tables import read_table



def before_cutoff():
    return F.col("extracted_at") < F.lit("2025-01-01 00:00:00").cast("timestamp")


def test_merge_equals_full_build_and_is_idempotent(spark, data_root, scratch):
    files = read_table(spark, os.path.join(data_root, "odd"), "loan_files")
    table = LoanStateTable(spark, f"{scratch}/state")
    table.merge(files.filter(before_cutoff()))
    increment = files.filter(~before_cutoff())
    table.merge(increment)
    want = as_bag(loans_table(files).collect())
    assert as_bag(table.loans().collect()) == want
    table.merge(increment)
    assert as_bag(table.loans().collect()) == want


def test_merge_resumes_after_a_stop(spark, data_root, scratch):
    files = read_table(spark, os.path.join(data_root, "odd"), "loan_files")
    table = LoanStateTable(spark, f"{scratch}/state")
    table.merge(files.filter(before_cutoff()))
    increment = files.filter(~before_cutoff())
    # A stop after the data was written but before the manifest: a data folder
    # exists that no manifest names.
    increment.limit(5).write.mode("overwrite").parquet(f"{scratch}/state/data/stopped/start_month=202401")
    assert as_bag(table.loans().collect()) == as_bag(
        loans_table(files.filter(before_cutoff())).collect())
    table.merge(increment)
    assert as_bag(table.loans().collect()) == as_bag(loans_table(files).collect())


def test_merge_rewrites_only_the_months_of_its_loans(spark, data_root, scratch):
    files = read_table(spark, os.path.join(data_root, "odd"), "loan_files")
    table = LoanStateTable(spark, f"{scratch}/state")
    table.merge(files)
    one_loan = files.filter(F.col("loan_number") == files.select(F.min("loan_number")).first()[0])
    before = table.manifest()[1]
    table.merge(one_loan)
    after = table.manifest()[1]
    changed = [m for m in after if after[m] != before.get(m)]
    assert len(before) > 1 and len(changed) == 1


def test_loan_moves_to_another_start_month(spark, data_root, scratch):
    files = read_table(spark, os.path.join(data_root, "odd"), "loan_files")
    table = LoanStateTable(spark, f"{scratch}/state")
    table.merge(files)
    number = files.select(F.min("loan_number")).first()[0]
    moved = files.filter(F.col("loan_number") == number).withColumns({
        "extracted_at": F.lit("2031-01-01 00:00:00").cast("timestamp_ntz"),
        "file_started_at": F.lit("2030-12-05 00:00:00").cast("timestamp_ntz")}).distinct().limit(1).persist()
    table.merge(moved)
    assert as_bag(table.loans().collect()) == as_bag(loans_table(files.unionByName(moved)).collect())
    # an older extract, which names the old month, changes nothing
    table.merge(files.filter(F.col("loan_number") == number))
    assert [r["start_month"] for r in table.read_state().filter(F.col("loan_number") == number).collect()] == [203012]
