"""Collocations against a plain count of all phrases, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loanlens.llm import phrases


def made_up_texts() -> list[tuple[str | None, str | None]]:
    rnd = random.Random(4)
    vocabulary = ["".join(rnd.choices("abCdeéß語'", k=rnd.randint(1, 3))) for _ in range(40)]
    often = ["New York city", "in spite of", "salt and pepper", "a b", "\xa0x  y\tz"]
    prose = lambda n: "".join((rnd.choice(often) if rnd.random() < .2 else rnd.choice(vocabulary)) + rnd.choice([" ", " ", " ", " ", ", ", "\n", "  ", ".\t"])
                              for _ in range(n))
    texts = [(prose(rnd.randint(1, 90)), rnd.choice(["en", "de", None, "und"])) for _ in range(70)]
    return texts + [(None, "en"), ("", "fr"), (". \n", "fr"), ("one", "it"), ("same " * 40, "en"), (prose(2000), "en")]


def plain(texts, longest: int, least: int) -> dict[tuple, tuple]:
    counts, n = {}, Counter()
    for text, lang in texts:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = {}
    for lang, own in counts.items():
        around = Counter()
        for p, a in own.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i:i + k]] = max(around[p[i:i + k]], a if a >= least else 0)
        for p, a in own.items():
            if len(p) > 1 and a >= least and 2 * around[p] < a:
                score, k = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                out[lang, " ".join(p)] = (a, own[p[:k]], own[p[k:]], n[lang], score)
    return out


@pytest.mark.parametrize(("longest", "least", "group_bytes", "indexed"), [(3, 10, 8 << 20, 2 << 20), (3, 3, 3000, 50), (5, 4, 9000, 2 << 20)])
def test_collocations_against_plain_counts(spark, monkeypatch, longest, least, group_bytes, indexed):
    texts = made_up_texts()
    rows = [(text, i, lang, 1) for i, (text, lang) in enumerate(texts)]
    documents = spark.createDataFrame(rows, "text string, doc_id bigint, lang string, part int").repartition(3)
    want = plain(texts, longest, least)
    assert len(want) > 20
    found = phrases.collocations(documents, longest, least, group_bytes)
    assert {(r["lang"], r["phrase"]): (r["a"], r["l"], r["r"], r["n"], r["score"]) for r in found.collect()} == want
    first = sorted((lang, -row[4], -row[0], phrase.encode()) for (lang, phrase), row in want.items() if lang == "en")[:7]
    got = sorted((r["rank"], r["phrase"].encode()) for r in phrases.best(found, 7).collect() if r["lang"] == "en")
    assert got == [(i, row[3]) for i, row in enumerate(first, 1)]


def test_intervals_hold_every_phrase():
    rnd = np.random.default_rng(5)
    for size in (1, 2, 40, 3000):
        sequence = np.concatenate([[0], rnd.integers(0, 6, size) * 7, [0]])
        index = phrases.PhraseIndex(sequence, 5)
        for length, (ids, n) in enumerate(index.phrases(5), 2):
            runs = Counter(tuple(sequence[i:i + length].tolist()) for i in range(len(sequence) - length + 1))
            assert dict(zip(map(tuple, ids.tolist()), n.tolist())) == {run: a for run, a in runs.items() if 0 not in run}


def test_pieces_go_on_over_portions(monkeypatch):
    text = "one two, three four five six. seven eight\n" * 9
    table = pa.table({"text": [text]})
    whole = np.concatenate([begins for _, _, begins in phrases.spoken(table)])
    for most in (5, 17, 60):
        monkeypatch.setattr(phrases, "portions", lambda batches, separators, most=most: phrases_portions(batches, separators, most=most))
        parts = [begins for _, _, begins in phrases.spoken(table)]
        assert len(parts) > 2 and (np.concatenate(parts) == whole).all()


phrases_portions = phrases.portions


def test_no_rows(spark):
    nothing = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert phrases.collocations(nothing).count() == 0
