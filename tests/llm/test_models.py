"""Classifiers on documents that they weren't trained on."""

import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanlens.llm import jobs, mixing, toxicity


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def test_toxic_documents_are_found(spark, folder):
    found = jobs.toxic_documents(spark, folder).join(jobs.table(spark, folder, "labels"), "doc_id").filter("held_out").collect()
    toxic = [r["score"] for r in found if r["toxic"]]
    ordinary = [r["score"] for r in found if not r["toxic"]]
    wins = sum(a > b for a in toxic for b in ordinary) / (len(toxic) * len(ordinary))
    hits = sum((r["score"] >= 0.3) == r["toxic"] for r in found) / len(found)
    assert wins > 0.9 and hits > 0.9, (wins, hits)


def plain_chance(text: str, seen: dict[int, dict[str, int]], both: dict[int, dict[str, int]]) -> float:
    """Kneser-Ney chance of the last character of ``text`` after the others."""
    if not text:
        return 1 / 256
    counts = (both if len(text) <= 2 else seen)[len(text)]
    after = [n for run, n in counts.items() if run[:-1] == text[:-1]]
    below = plain_chance(text[1:], seen, both)
    if not after:
        return below
    return max(counts.get(text, 0) - 0.75, 0) / sum(after) + 0.75 * len(after) / sum(after) * below


def continuations(longest: dict[str, int]) -> dict[int, dict[str, int]]:
    seen = {5: longest}
    for n in range(4, 0, -1):
        seen[n] = {}
        for run in seen[n + 1]:
            seen[n][run[1:]] = seen[n].get(run[1:], 0) + 1
    return seen


def test_ratios_are_those_of_plain_kneser_ney(spark):
    rows = [("what a lovely day, what a day", 0), ("you awful awful thing", 1), ("a", 0), ("", 1), (None, 0), ("awful weather today", 0), ("go away", 1)]
    counts = toxicity.run_counts(spark.createDataFrame(rows, "text string, toxic int")).toArrow()
    levels = toxicity.fit_models(*(counts.column(c).to_numpy() for c in ("run", "toxic", "ordinary")))
    plain: list[dict[str, int]] = [{}, {}]
    for text, kind in rows:
        padded = "\0" * 4 + (text or "").replace(",", " ")
        for i in range(len(padded) - 4):
            plain[kind][padded[i:i + 5]] = plain[kind].get(padded[i:i + 5], 0) + 1
    classes = [continuations(p) for p in plain]
    both = continuations(plain[0] | plain[1])
    text = "an awful lot of xyz days"
    bounds, data = np.array([0, len(text)]), np.frombuffer(text.encode(), dtype=np.uint8)
    got = toxicity.Ratios(levels).of(toxicity.runs_in(bounds, data, 0, len(text))) / toxicity.SCALE
    padded = "\0" * 4 + text
    want = [math.log(plain_chance(padded[i:i + 5], classes[1], both) / plain_chance(padded[i:i + 5], classes[0], both)) for i in range(len(text))]
    assert got == pytest.approx(want, abs=1e-4) and max(want) > 1

    # texts give the same however they are cut into blocks, and whatever lies beside them
    ratios = toxicity.Ratios(levels)
    texts = ["what an awful day", None, "", "aw", "x" * 30 + " awful " + "y" * 50, "day", "a", "you awful thing " * 9, "ö"]
    whole = toxicity.most_toxic_passages(pa.array(texts), ratios)
    assert whole.tolist() == [toxicity.most_toxic_passages(pa.array([t], pa.string()), ratios)[0] for t in texts]
    for block in (1, 3, 7, 16, 50):
        assert toxicity.most_toxic_passages(pa.array(texts), ratios, block).tolist() == whole.tolist()


def test_bad_documents_are_rejected(spark, folder):
    found = jobs.document_quality(spark, folder).join(jobs.table(spark, folder, "labels"), "doc_id").filter("NOT base_failed").collect()
    good = [r["kept"] for r in found if r["quality"] is not None and r[-2] == 1]
    bad = [r["kept"] for r in found if r[-2] == 0]
    assert sum(good) / len(good) > 0.97 and sum(bad) / max(len(bad), 1) < 0.2, (sum(good) / len(good), sum(bad) / max(len(bad), 1))


def test_scores_without_labels_or_texts(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (3, "word"), (None, "word")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(3, None)], "doc_id bigint, toxic int")
    assert all(0 <= r["score"] <= 1 for r in toxicity.score(documents, labels).collect())
    assert toxicity.score(documents.limit(0), labels).count() == 0


def test_sources_meet_their_weights(spark):
    documents = spark.range(20000).select(
        F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"),
        F.when(F.col("id") % 10 < 7, "large").when(F.col("id") % 10 < 9, "small").alias("source"), F.lit(1).alias("rate"))
    mixed = mixing.mix_sources(documents, {"large": 0.25, "small": 0.75})
    n = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == documents.columns and set(n) == {"large", "small"}
    assert abs(n["large"] / 5000 - 1) < 0.06 and abs(n["small"] / 15000 - 1) < 0.06
    smooth = {r["source"]: r["count"] for r in mixing.mix_sources(documents).groupBy("source").count().collect()}
    sizes = {"large": 14000, "small": 4000, None: 2000}
    total = sum(v ** 0.7 for v in sizes.values())
    assert all(abs(smooth[s] / (20000 * v ** 0.7 / total) - 1) < 0.08 for s, v in sizes.items())
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_copies_are_poisson(spark):
    rates = spark.createDataFrame([(0.3,), (4.0,), (900.0,)], "rate double")
    for r in rates.select("rate", mixing.poisson_steps(F.col("rate")).alias("sums")).collect():
        chances = [b - a for a, b in zip([0, *r["sums"]], r["sums"])]
        assert abs(sum(chances) - 1) < 1e-6 and abs(sum(k * c for k, c in enumerate(chances)) - r["rate"]) < 1e-3 * r["rate"] + 1e-6


def test_models_count_every_labelled_text(spark, monkeypatch):
    documents = spark.range(15000).selectExpr("id AS doc_id", "'some plain text' AS text")
    counted, count = [], toxicity.run_counts
    monkeypatch.setattr(toxicity, "run_counts", lambda rows: counted.append(rows.count()) or count(rows))
    toxicity.score(documents, documents.selectExpr("doc_id", "0 AS toxic"))
    assert counted == [documents.filter("pmod(xxhash64(doc_id), 3) != 0").count()]
