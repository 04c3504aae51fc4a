"""Byte passages against a plain search over all strings, on made-up texts."""

import random

import numpy as np
import pytest

from loanlens.llm import suffixes


def made_up_texts() -> list[str | None]:
    """Invented texts with shared passages, copies, periodic text and characters of several bytes."""
    rnd = random.Random(8)
    vocabulary = ["".join(rnd.choices("abcdeéß語", k=rnd.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rnd.choices(vocabulary, k=n))
    passages = [prose(n) for n in (5, 9, 12, 40, 300)]
    texts = [prose(rnd.randint(1, 60)) + rnd.choice(passages) + prose(rnd.randint(1, 60)) for _ in range(60)]
    texts += [None, "", "short", "a" * 49, "a" * 50, "a" * 90, "b" + "a" * 70, "ab" * 60, "ab" * 40 + "c", passages[3], passages[3] * 2]
    texts += [prose(2000) + passages[4], texts[0], texts[1], texts[1]]
    return texts


def plain(texts: dict[int, str | None], depth: int) -> dict[int, tuple]:
    first, out = {}, {}
    for doc in sorted(texts):
        body = (texts[doc] or "").encode()
        for i in range(len(body) - depth + 1):
            first.setdefault(body[i:i + depth], doc)
    for doc, text in texts.items():
        body = (text or "").encode()
        gone = np.zeros(len(body) + 1, dtype=bool)
        for i in range(len(body) - depth + 1):
            if first[body[i:i + depth]] < doc:
                gone[i:i + depth] = True
        kept = bytes(b for b, g in zip(body, gone) if not g)
        out[doc] = (len(body), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept)
    return out


@pytest.mark.parametrize(("depth", "group_bytes", "common"), [(50, 8 << 20, 100_000), (50, 3000, 100_000), (50, 3000, 2), (21, 5000, 1)])
def test_copies_against_all_strings(spark, monkeypatch, depth, group_bytes, common):
    texts = {13 * i % 1009: text for i, text in enumerate(made_up_texts())}
    rows = [(text, doc, i) for i, (doc, text) in enumerate(texts.items())]
    documents = spark.createDataFrame(rows, "text string, doc_id bigint, part int").repartition(3)
    got = suffixes.remove_copies(documents, depth, group_bytes, common).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == plain(texts, depth)


def test_long_texts_are_sampled_in_portions(monkeypatch):
    rnd = np.random.default_rng(2)
    data = rnd.integers(97, 100, 5000).astype(np.uint8)
    bounds = np.array([0, 1200, 1200, 1230, 5000])
    first, n, anchor = suffixes.anchored_runs(data, bounds, 50)
    starts = [s for a, b in zip(first.tolist(), n.tolist()) for s in range(a, a + b)]
    assert starts == [s for a, b in zip(bounds.tolist(), bounds[1:].tolist()) for s in range(a, b - 49)]
    assert ((anchor >= first + n - 1) & (anchor + 16 <= first + 50)).all()
    cut = [suffixes.anchored_runs(data[lo:lo + 1049], bounds - lo, 50) for lo in range(0, 4951, 1000)]
    both = lambda f, k, a: {(s, p) for s0, c, p in zip(f.tolist(), k.tolist(), a.tolist()) for s in range(s0, s0 + c)}
    assert set().union(*[{(s + 1000 * i, p + 1000 * i) for s, p in both(*part)} for i, part in enumerate(cut)]) == both(first, n, anchor)


def test_anchors_are_dealt_evenly():
    data = np.random.default_rng(3).integers(97, 123, 200_000).astype(np.uint8)
    _, _, anchor = suffixes.anchored_runs(data, np.array([0, len(data)]), 50)
    shares = np.bincount(suffixes.dealt(suffixes.anchor_codes(data, anchor)) * 16 >> 32, minlength=16)
    assert len(shares) == 16 and shares.max() < 1.2 * shares.mean()


def test_rows_without_an_id_and_repeated_rows(spark):
    text = "made-up text that is longer than fifty bytes, so that a copy of it would go"
    rows = spark.createDataFrame([(text, None), (text, 4), (text, 4), (text, 9), (None, 3)], "text string, doc_id bigint")
    got = sorted((r["doc_id"] or 0, r["n_removed"]) for r in suffixes.remove_copies(rows).collect())
    assert got == [(0, 0), (3, 0), (4, 0), (4, 0), (9, len(text))]
    assert suffixes.remove_copies(rows.limit(0)).count() == 0
