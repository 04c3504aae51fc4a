"""Search: gram rules, BM25 hand cases, and the jobs against a plain-Python version."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pyarrow as pa
import pytest

import brute_search as B
from loanlens.sources.knowledge import knowledge_categories
from loanlens.sources.tables import read_table


def tiny_corpus(spark):
    docs = spark.createDataFrame(
        [(1, 0, "f", "definitions", "c", "d1", "a"), (1, 1, "f", "definitions", "c", "d2", "a a"),
         (1, 2, "f", "definitions", "c", "d3", "b")],
        "file_id bigint, position int, file_name string, kind string, category string, "
        "name string, text string")
    questions = spark.createDataFrame([(7, "a")], "request_id bigint, text string")
    return docs, questions


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().optimizedPlan().toString()


def test_a_body_is_parsed_once(spark):
    files = spark.createDataFrame([(1, "definitions", "a.json", "t", "d", "{}", 0)],
                                  "file_id bigint, kind string, file_name string, title string, description string, body string, loaded_at bigint")
    assert plan_of(knowledge_categories(files)).count("from_json") == 1


@pytest.fixture(scope="module")
def odd(data_root):
    root = os.path.join(data_root, "odd")
    rows = duckdb.sql(f"SELECT * FROM '{root}/knowledge_files.parquet'").df().to_dict("records")
    cats, ents = B.entries(rows)
    docs = B.documents(cats, ents)
    tfs, weights = B.index(docs)
    msgs = duckdb.sql(f"SELECT request_id, arg_max_null(message, position) FROM "
                      f"'{root}/chat_messages.parquet' GROUP BY 1").fetchall()
    questions = {rid: m for rid, m in msgs if m is not None}
    return dict(root=root, rows=rows, cats=cats, ents=ents, docs=docs, tfs=tfs, weights=weights,
                questions=questions)


def test_knowledge_entries_match(spark, odd):
    from loanlens.jobs import knowledge
    got = {(r["file_name"], r["name"]): r.asDict() for r in knowledge.entries(spark, odd["root"]).collect()}
    want = {(e["file_name"], e["name"]): e for e in odd["ents"]}
    assert got == want


def test_quarantine_lists_bad_current_snapshots(spark, odd):
    from loanlens.sources.knowledge import quarantined_snapshots
    bad = {r["file_name"] for r in quarantined_snapshots(
        read_table(spark, odd["root"], "knowledge_files")).collect()}
    current = B.current_snapshots(odd["rows"])
    assert bad == {f for f, r in current.items() if B.parse_body(r["body"]) is None}
