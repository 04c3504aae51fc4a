"""Dense vectors: similarity, pooling and encoding against numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.functions.vectors import cosine, dot
from loanlens.plans.embedding import HashingEncoder, encode_texts, pool_hidden, pool_tokens


def test_dot_and_cosine(spark):
    rng = np.random.default_rng(3)
    pairs = [(rng.normal(size=8).tolist(), rng.normal(size=8).tolist()) for _ in range(5)]
    pairs.append(([0.0] * 8, [1.0] * 8))
    df = spark.createDataFrame(pairs, "a array<double>, b array<double>")
    out = df.select(dot(F.col("a"), F.col("b")).alias("d"), cosine(F.col("a"), F.col("b")).alias("c")).collect()
    for (a, b), row in zip(pairs, out):
        a, b = np.array(a), np.array(b)
        assert row["d"] == pytest.approx(float(a @ b))
        if np.linalg.norm(a) == 0:
            assert row["c"] is None
        else:
            assert row["c"] == pytest.approx(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)))


def tokens(spark):
    rng = np.random.default_rng(5)
    rows = []
    for text in range(3):
        for pos in range(4):
            mask = 0 if (text == 2 or pos == 3) else 1
            rows.append((text, pos, mask, rng.normal(size=6).astype("float32").tolist()))
    rows.append((1, 4, 1, None))
    return rows, spark.createDataFrame(rows, "text_id bigint, position int, mask int, embedding array<float>")


def test_pool_tokens(spark):
    rows, df = tokens(spark)
    got = {r["text_id"]: r["vector"] for r in pool_tokens(df).collect()}
    for t in range(3):
        use = [(m, np.array(e, dtype=np.float64)) for tid, _, m, e in rows if tid == t and e is not None]
        want = sum(m * e for m, e in use) / max(sum(m for m, _ in use), 1e-9)
        assert np.allclose(got[t], want)
    assert np.allclose(got[2], 0.0)


def test_pool_hidden(spark):
    rows, df = tokens(spark)
    got = {r["text_id"]: r["values"] for r in pool_hidden(df).collect()}
    for t in range(3):
        use = sorted((p, m, e) for tid, p, m, e in rows if tid == t and e is not None)
        assert np.allclose(got[t], [np.mean(e) if m else 0.0 for _, m, e in use])


def test_encoder_is_deterministic_and_unit_length(spark):
    texts = [("loan closing date",), ("closing the loan",), ("",), (None,)]
    df = spark.createDataFrame(texts, "text string")
    out = [r["vector"] for r in encode_texts(df, "text", HashingEncoder).collect()]
    local = HashingEncoder()([t for (t,) in texts])
    assert np.allclose(np.array(out), local)
    assert np.linalg.norm(out[0]) == pytest.approx(1.0, abs=1e-6) and np.allclose(out[2], 0.0)


def test_encoder_reads_long_texts_in_pieces():
    encode = HashingEncoder(dim=32, max_tokens=3)
    whole, first, rest = encode(["a b c d e", "a b c", "d e"])
    assert np.allclose(whole, 0.6 * first + 0.4 * rest, atol=1e-6)
    long = [" ".join(["word"] * 599 + [last]) for last in ("one", "two")]
    assert not np.allclose(*HashingEncoder()(long))
