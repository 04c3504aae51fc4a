"""Importance resampling against a plain version, on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from loanlens.llm import importance, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text: str | None, order: int) -> list[int]:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i:i + n]) for n in range(1, order + 1) for i in range(len(found) - n + 1)]
    return [zlib.crc32(run.encode()) % importance.BUCKETS for run in runs]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choices("abcDEéß語9", k=rnd.randint(1, 5))) for _ in range(200)]
    prose = lambda n: "".join(rnd.choice(vocabulary) + rnd.choice([" ", " ", ", ", "\n", "-", "\n\n"]) for _ in range(n))
    line = prose(6) + "\n"
    out = [prose(rnd.randint(1, 80)) for _ in range(60)] + [line * 30, None, "", "\n \x00", "one", "A b\r\nc", prose(3000)]
    return {17 * i % 997: text for i, text in enumerate(out)}


@pytest.mark.parametrize("order", [1, 3])
def test_draw_against_plain_version(spark, monkeypatch, texts, order):
    documents = spark.createDataFrame([(t, d, 0, "x") for d, t in texts.items()], "text string, doc_id bigint, n bigint, rank string").repartition(3)
    wanted = [text for doc, text in texts.items() if doc % 5 == 0] + [None]
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    s, t = (Counter(b for text in group for b in plain_features(text, order)) for group in (texts.values(), wanted))
    S, T = s.total() + importance.BUCKETS, t.total() + importance.BUCKETS
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * S / ((s[b] + 1) * T)))
    want = {}
    for doc, text in texts.items():
        found, n = plain_features(text, order), len(plain_features(text, 1))
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        want[doc] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((-row[3], doc) for doc, row in want.items() if row[0] >= 20)
    for place, (_, doc) in enumerate(able[:len(able) * 25 // 100], 1):
        want[doc][4] = place
    got = importance.draw(importance.scores(documents, importance.gains(documents, target, order), order), 25)
    assert {r["doc_id"]: list(r)[1:] for r in got.collect()} == want


def test_long_texts_in_portions(texts):
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"text": [texts[17 * 66 % 997]]})
    for order in (1, 3):
        whole = Counter(plain_features(batch["text"][0].as_py(), order))
        for most in (50, 777, 1 << 20):
            found = Counter()
            for _, part, own, _ in words.portions([batch], importance.SEPARATORS, order - 1, most=most):
                for row, bucket, _ in importance.features(part, own, order, importance.BUCKETS):
                    found.update(bucket.tolist())
            assert found == whole


def test_rows_without_an_id_and_no_rows(spark):
    text = "made-up words " * 20
    rows = spark.createDataFrame([(text, None), (text, 4), (text, 4), (None, 5)], "text string, doc_id bigint")
    gain = importance.gains(rows, rows.limit(0))
    assert len(gain) == importance.BUCKETS and np.isfinite(gain).all()
    got = importance.draw(importance.scores(rows, gain), 100).collect()
    assert sorted((r["doc_id"] or 0, r["rank"] or 0) for r in got) == [(0, 0), (4, 1), (4, 2), (5, 0)]
    assert importance.draw(importance.scores(rows.limit(0), gain), 10).count() == 0
