"""Text operators against plain versions of themselves, on made-up rows that include odd ones."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm import lines, neardup, packing, quality, substrings, tokenfiles
from loanlens.llm.tokens import share, tokenizer_file

SCHEMA = "text string, doc_id bigint, source string, n_words int, sequence_id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Invented word salad with shared passages, near copies, repeated lines and odd white space."""
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choices("abcdeéß語", k=rnd.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rnd.choices(vocabulary, k=n))
    shared, notice = prose(45), "All rights are reserved by nobody at all."
    base = prose(200).split(" ")
    texts = [prose(rnd.randint(1, 120)) for _ in range(20)]
    texts += [prose(30) + "\n" + shared + " \t" + prose(10) for _ in range(6)] + [shared, shared + " " + shared]
    texts += [notice + "\n" + prose(40) + "\n\nok\nwell\nthen so\n" + prose(5) for _ in range(5)]
    for change in (1, 2, 4, 8, 12, 16, 20, 24, 60):
        near = list(base)
        for i in rnd.sample(range(len(near)), change):
            near[i] = rnd.choice(vocabulary)
        texts.append(" ".join(near).upper() if change == 2 else " ".join(near))
    texts += [None, "", " \n\t ", "one", "ONE", "two words", "two  words", "same " * 100, "x###  y$$$\r\n\x0bz\x1cq\xa0r"]
    texts += ["<|endoftext|> a <|endoftext|>", "line\n" * 30, prose(3000), texts[3], texts[3]]
    texts += ["\n".join([prose(6), prose(6), "Share", "Print"])] * 2
    texts += ["Home page\nAbout us\nContact us\n" + prose(20) for _ in range(3)]
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return {7 * i % 1009: text for i, text in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(text, doc, None if doc % 3 else "s", 1, "x") for doc, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tokens_fill_sequences_without_gaps(spark, documents, texts, nothing):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer, shared = Tokenizer.from_file(path), share(spark, path)
    pieces = packing.token_pieces(documents, shared, capacity=256, with_ids="<u4")
    placed = packing.pack(pieces, capacity=256, group_rows=50).collect()
    whole = {doc: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for doc, text in texts.items()}
    by_sequence, seen = {}, Counter()
    for r in placed:
        ids = whole[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert bytes(r["ids"]) == np.array(ids, "<u4").tobytes() and r["ids_crc32"] == zlib.crc32(r["ids"])
        assert r["length"] == 256 or r["piece"] == 0
        seen[r["doc_id"]] += r["length"]
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert seen == {doc: len(ids) for doc, ids in whole.items()}
    for spans in by_sequence.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256
    together = packing.best_fit_decreasing(np.array([r["length"] for r in placed]), 256)[0].max() + 1
    assert len(by_sequence) <= together + 1
    joined = packing.sequences(packing.pack(pieces, capacity=256)).collect()
    assert sum(len(r["ids"]) for r in joined) == 4 * sum(seen.values())
    assert packing.pack(packing.token_pieces(nothing, shared)).count() == 0


def test_bound_never_exceeds_best_packing():
    rnd = np.random.default_rng(1)
    for _ in range(200):
        lengths = rnd.integers(1, 21, rnd.integers(1, 30))
        bins, offsets = packing.best_fit_decreasing(lengths, 20)
        assert np.bincount(bins, weights=lengths).max() <= 20
        assert -(-lengths.sum() // 20) <= packing.fewest_bins(lengths, 20) <= bins.max() + 1
    assert packing.fewest_bins(np.array([11] * 5), 20) == 5
    assert packing.fewest_bins(np.array([7] * 6), 20) == 3


def test_token_files_round_trip(spark, documents, texts, nothing):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    files = tokenfiles.write_token_files(documents, share(spark, path), end_id=2)
    got = {r["doc_id"]: r for r in tokenfiles.read_token_files(spark, files).collect()}
    start = 0
    for doc in sorted(texts):
        ids = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        assert (got[doc]["start"], bytes(got[doc]["ids"])) == (start, np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert tokenfiles.write_token_files(nothing, share(spark, path), end_id=2).count() == 0


def test_byte_planes_hold_any_id():
    ids = np.random.default_rng(2).integers(0, 1 << 32, 5000, dtype=np.uint64).astype("<u4")
    assert (tokenfiles.from_planes(tokenfiles.to_planes(ids), len(ids)) == ids).all()


def test_repeated_passages_against_all_windows(documents, texts, nothing):
    first, words = {}, {doc: WORD.findall(text or "") for doc, text in texts.items()}
    for doc in sorted(words):
        for i in range(len(words[doc]) - 19):
            first.setdefault(tuple(words[doc][i:i + 20]), (doc, i))
    got = {r["doc_id"]: r for r in substrings.digests(substrings.remove_repeats(documents, group_bytes=9000)).collect()}
    for doc, own in words.items():
        gone = {i + k for i in range(len(own) - 19) if first[tuple(own[i:i + 20])] != (doc, i) for k in range(20)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (got[doc]["n_words"], got[doc]["n_removed"], got[doc]["kept_sha256"]) == (
            len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert substrings.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize(("size", "block_shingles"), [(2, 2_000_000), (5, 2_000_000), (2, 150)])
def test_groups_against_all_pairs(documents, texts, nothing, size, block_shingles):
    sets = {}
    for doc, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = neardup.near_duplicates(documents, shingle=size, block_shingles=block_shingles).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        doc: (len(s), root[doc], root[doc] == doc) for doc, s in sets.items()}
    assert neardup.near_duplicates(nothing).count() == 0


def test_links_keep_every_group_together():
    rnd = np.random.default_rng(3)
    sets = [np.unique(rnd.integers(0, 40, 30).astype(np.uint64)) for _ in range(60)]
    links = neardup.confirmed_links(np.arange(60), sets, 60)
    near = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 60 * len(np.union1d(a, b))
    assert all(near(sets[a], sets[b]) for a, b in links)
    root = list(range(60))
    for a, b in links:
        root = [root[a] if r == root[b] else r for r in root]
    assert all(root[a] == root[b] for a in range(60) for b in range(60) if near(sets[a], sets[b]))


def test_estimates_follow_the_overlap():
    rnd = np.random.default_rng(4)
    for share in (0.3, 0.8):
        hashes = rnd.integers(0, 1 << 63, 1000, dtype=np.uint64)
        one, two = hashes[:int(1000 * (1 + share) / 2)], hashes[-int(1000 * (1 + share) / 2):]
        rows = np.repeat([0, 1], [len(one), len(two)])
        sizes = np.array([len(one), len(two)])
        a, b = neardup.registers(rows, np.concatenate([one, two]), sizes)
        assert abs(neardup.estimate(a[None], b[None], sizes[:1], sizes[1:])[0] - share) < 0.12


def test_near_copies_meet_behind_unlike_sets(spark):
    rnd = np.random.default_rng(6)
    one = rnd.integers(20, 40, neardup.REGISTERS).astype(np.uint8)
    two = one.copy()
    two[::2 * neardup.BAND_ROWS] += 1  # every other band differs
    rows = [(100, 500, one.tobytes()), (101, 500, two.tobytes())]
    for band in range(neardup.BANDS):  # a smaller node in each band, unlike both
        other = rnd.integers(20, 40, neardup.REGISTERS).astype(np.uint8)
        part = slice(band * neardup.BAND_ROWS, (band + 1) * neardup.BAND_ROWS)
        other[part] = one[part]
        rows.append((band, 500, other.tobytes()))
    sets = spark.createDataFrame(rows, "node bigint, n_shingles bigint, sketch binary")
    assert {tuple(r) for r in neardup.families(sets).select("node", "root").collect()} == {(100, 100), (101, 100)}


def compared(monkeypatch) -> list[int]:
    """Counts the pairs that are compared from now on."""
    counts, alike = [], neardup.alike

    def counting(pairs, sets):
        counts.append(pairs.count())
        return alike(pairs, sets)

    monkeypatch.setattr(neardup, "alike", counting)
    return counts


def test_unlike_sets_with_a_common_band_cost_linear_work(spark, monkeypatch):
    counts, rnd = compared(monkeypatch), np.random.default_rng(7)
    for n in (500, 1000):
        sketches = rnd.integers(0, 200, (n, neardup.REGISTERS)).astype(np.uint8)
        sketches[:, :neardup.BAND_ROWS] = 7
        rows = [(i, 500, sketch.tobytes()) for i, sketch in enumerate(sketches)]
        assert neardup.families(spark.createDataFrame(rows, "node bigint, n_shingles bigint, sketch binary")).isEmpty()
    assert sum(counts) <= 2 * 1500


def test_letters_a_third_alike_lose_no_near_copy(spark, monkeypatch):
    counts, rnd, n = compared(monkeypatch), np.random.default_rng(8), 3000
    common = rnd.integers(0, 1 << 63, 100, dtype=np.uint64)  # made-up shingles that all letters share
    letters = [np.concatenate([common, rnd.integers(0, 1 << 63, 100, dtype=np.uint64)]) for _ in range(n)]
    copies = [np.concatenate([letter[:-10], rnd.integers(0, 1 << 63, 10, dtype=np.uint64)]) for letter in letters[:n // 10]]
    sets = letters + copies
    sizes = np.array([len(s) for s in sets])
    sketches = neardup.registers(np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets), sizes)
    rows = [(int(i), int(size), sketch.tobytes()) for i, size, sketch in zip(rnd.permutation(len(sets)), sizes, sketches)]
    names = [r[0] for r in rows]
    root = {r["node"]: r["root"] for r in neardup.families(spark.createDataFrame(rows, "node bigint, n_shingles bigint, sketch binary")).collect()}
    assert all(root.get(names[i], -1) == root.get(names[n + i], -2) for i in range(len(copies)))
    assert sum(counts) < 60 * n


def test_repeated_lines_against_all_runs(documents, texts, nothing):
    own = {doc: lines.worded(text) for doc, text in texts.items()}
    seen, gone = set(), {doc: set() for doc in own}
    for doc in sorted(own):
        for i in range(len(own[doc])):
            for length in range(1, len(own[doc]) - i + 1):
                run = tuple(own[doc][i:i + length])
                if run in seen and sum(len(WORD.findall(line)) for line in run) >= 5:
                    gone[doc] |= set(range(i, i + length))
                seen.add(run)
    want = {doc: "\n".join(line for i, line in enumerate(own[doc]) if i not in gone[doc]) if gone[doc] else text for doc, text in texts.items()}
    out = lines.remove_repeated_lines(documents)
    assert out.columns == documents.columns and {r["doc_id"]: r["text"] for r in out.collect()} == want
    kept = {r["doc_id"] for r in lines.remove_repeated_lines(documents, drop_emptied=True).collect()}
    assert kept == {doc for doc in want if want[doc] or not gone[doc]}
    assert lines.remove_repeated_lines(nothing).count() == 0


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, inked, seen = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)], set()
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeats = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in seen or bool(seen.add(line)) for line in inked), len(repeats))


def test_quality_counts(spark, documents, texts, nothing):
    weights = np.zeros(3 * quality.SLOTS + 1, dtype=np.int64)
    for r in quality.verdicts(documents, weights).collect():
        n, *rest = want = plain_counts(texts[r["doc_id"]])
        assert tuple(r[c] for c in quality.COUNTS) == want
        assert r["base_failed"] == (n < 50 or 100 * rest[-1] > 50 * n) and r["kept"] == (not r["base_failed"])
    assert quality.verdicts(nothing, weights).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert not quality.train(documents, labels).any()


def test_quality_follows_the_share_of_good_labels(spark):
    text = "the same words in every document"
    documents = spark.range(600).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    labels = documents.select("doc_id", (F.col("doc_id") % 5 > 0).cast("int").alias("quality"))
    for most in (80, 4096):
        chance = np.median(quality.judged(pa.array([text] * 9), quality.train(documents, labels, most))["quality"])
        assert abs(chance - 0.8) < 0.03, (most, chance)


def test_rows_without_an_id(spark):
    text = "a b c d e f g h i j k l m n o p q r s t u v\nsome more words on a line"
    rows = spark.createDataFrame([(text, None), (text, None), (text, 4), (text, 4), (text, 9)], "text string, doc_id bigint")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in substrings.remove_repeats(rows).collect()) == [(0, 0), (0, 0), (4, 0), (4, 0), (9, 28)]
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in neardup.near_duplicates(rows).collect()) == [(0, True), (0, True), (4, True), (4, True), (9, False)]
    assert lines.remove_repeated_lines(rows, drop_emptied=True).filter(F.col("text") == text).count() == 4
