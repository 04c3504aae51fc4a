"""Quality filter: fixed rules on words and repetition, then a calibrated n-gram classifier.

The classifier is a logistic regression on hashed word and character n-grams,
trained on labelled documents and calibrated on others of them. Texts are
scored in Arrow batches; weights are whole numbers, so a score doesn't depend
on which texts share a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from loanlens.llm.words import BASE, CODES, SPACE, Words, mix, numbered_columns, slices, span_hashes

SLOTS = 1 << 16
LABELLED_DOCUMENTS = 4096
MIN_WORDS = 50
MIN_QUALITY = 0.5
SCALE = 1 << 20  # weights are stored in units of 1 / SCALE
SYMBOLS = np.zeros(256, dtype=np.int64)
SYMBOLS[list(b"#*$%&|<>")] = 1
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def per_row(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` that the edges bound."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[edges])


def repeated(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash occurs twice or more in its row, and whether it is a later occurrence."""
    keys = mix(hashes ^ mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice | later, later


def text_counts(words: Words) -> dict[str, np.ndarray]:
    """The counts that the fixed rules use, for each text.

    ``word_chars``: code points in words. ``n_symbols``: characters of
    ``#*$%&|<>``. ``n_dup_lines``: lines with a word that equal an earlier line.
    ``n_repeat_words``: words in three-word windows that the text has twice or more.
    """
    data, bounds = words.data, words.bounds
    points = ((data & 0xC0) != 0x80) & ~SPACE[data]
    ends = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([bounds[:-1], ends + 1]))
    starts = starts[starts < len(data)]
    stops = np.minimum(np.append(starts[1:], len(data)), np.append(ends, len(data))[np.searchsorted(ends, starts)])
    worded = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops = starts[worded], stops[worded]
    line_rows = np.searchsorted(bounds, starts, side="right") - 1
    later = repeated(line_rows, span_hashes(CODES[data], starts, stops))[1]
    begin, hashes = words.windows(words.hashes(), 3)
    twice = begin[repeated(words.rows[begin], hashes)[0]]
    marked = np.zeros(len(words.starts), dtype=np.int64)
    for step in range(3):
        marked[twice + step] = 1
    return {"n_words": np.diff(words.first), "word_chars": per_row(points.astype(np.int64), bounds),
            "n_symbols": per_row(SYMBOLS[data], bounds),
            "n_dup_lines": np.bincount(line_rows[later], minlength=len(bounds) - 1),
            "n_repeat_words": per_row(marked, words.first)}


def grams(words: Words) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """Slots and row edges of word n-grams (one and two words) and of character trigrams."""
    hashes = words.hashes(fold_case=True)
    pairs = hashes.copy()
    pairs[1:] += hashes[:-1] * np.uint64(BASE)
    pairs[words.first[:-1][np.diff(words.first) > 0]] ^= np.uint64(1)
    data = words.data.astype(np.uint64)
    chars = data.copy()
    chars[1:] |= data[:-1] << np.uint64(8)
    chars[2:] |= data[:-2] << np.uint64(16)
    for i in (0, 1):  # a text's first characters have no neighbours before them
        at = words.bounds[:-1][np.diff(words.bounds) > i] + i
        chars[at] &= np.uint64((1 << 8 * (i + 1)) - 1)
    slot = np.uint64(64 - SLOTS.bit_length() + 1)
    return tuple(((mix(values + np.uint64(kind)) >> slot).astype(np.int64) + kind * SLOTS, edges)
                 for kind, (values, edges) in enumerate(((hashes, words.first), (pairs, words.first), (chars, words.bounds))))


def gram_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """Linear score of each text: the mean weight of its n-grams of each kind, added up."""
    total = np.full(len(words.bounds) - 1, float(weights[-1]))
    for slots, edges in grams(words):
        total += per_row(weights[slots], edges) / np.maximum(np.diff(edges), 1)
    return total / SCALE


def fit_weights(texts: list[str | None], good: np.ndarray, steps: int = 150) -> np.ndarray:
    """Logistic regression by gradient steps over all texts at once; the last weight is the constant."""
    words = Words(pa.array(texts, pa.string()))
    cells, values = [], []
    size = 3 * SLOTS
    for slots, edges in grams(words):
        n = np.diff(edges)
        cell, count = np.unique(np.repeat(np.arange(len(n)), n) * size + slots, return_counts=True)
        cells.append(cell)
        values.append(count / n[cell // size])
    cell, value = np.concatenate(cells), np.concatenate(values)
    row, slot = cell // size, cell % size
    even = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1))  # both classes weigh the same
    w, m, v = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = np.bincount(row, weights=value * w[slot], minlength=len(good)) + w[-1]
        error = even * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - good)
        gradient = np.append(np.bincount(slot, weights=value * error[row], minlength=size), error.sum()) + 1e-7 * w
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        w -= 0.5 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return np.round(w * SCALE).astype(np.int64)


def fit_line(scores: np.ndarray, positive: np.ndarray, weight: np.ndarray | None = None) -> tuple[float, float]:
    """Slope and constant that turn scores into probabilities, by Newton's method with a slight pull to zero."""
    x = np.stack([scores, np.ones(len(scores))], axis=1)
    weight, line = np.ones(len(scores)) if weight is None else weight, np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        gradient = x.T @ (weight * (p - positive)) + 1e-2 * line
        line -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), gradient)
    return float(line[0]), float(line[1])


def train(documents: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> np.ndarray:
    """Weights from at most ``most`` labelled documents (labels: doc_id, quality 0/1), half of each class if there are.

    The documents with the smallest hashes of their ids are taken. A quarter of
    them calibrates the scores that the others' n-grams give, each class with its
    share of all labels, so that a probability means the same however many labels
    there are. Without labels of
    both classes every text gets a probability of one half.
    """
    marked = labels.select("doc_id", "quality").filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    counted = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}  # two rows at most
    shares = np.array([counted.get(0, 0), counted.get(1, 0)]) / max(sum(counted.values()), 1)
    chosen = None
    for quality in (0, 1):
        part = marked.filter(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    # at most `most` ids, whatever the size of the tables
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        texts = np.array(table.column("text").to_pylist(), dtype=object)
        good = table.column("quality").to_numpy() == 1
        held = np.arange(len(good)) % 4 == 3
        weights = fit_weights(texts[~held].tolist(), good[~held])
        kind = good[held].astype(np.int64)
        weight = len(kind) * (shares / np.maximum(np.bincount(kind, minlength=2), 1))[kind]
        slope, constant = fit_line(gram_scores(Words(pa.array(texts[held].tolist(), pa.string())), weights), good[held], weight)
        weights = np.round(weights * slope).astype(np.int64)
        weights[-1] += round(constant * SCALE)
        return pa.table({"weights": pa.array([weights.tolist()], pa.list_(pa.int64()))})

    fitted = sample.groupBy().applyInArrow(fit, "weights array<bigint>").toArrow()
    return fitted.column("weights")[0].values.to_numpy() if fitted.num_rows else np.zeros(3 * SLOTS + 1, dtype=np.int64)


def judged(texts: pa.Array, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Counts, rule verdict, probability of good quality, and whether to keep each text."""
    words = Words(texts)
    counts = text_counts(words)
    failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
    quality = 1 / (1 + np.exp(-np.clip(gram_scores(words, weights), -30, 30)))
    return counts | {"base_failed": failed, "quality": quality, "kept": ~failed & (quality >= MIN_QUALITY)}


def verdicts(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Judge (doc_id, text): one row per document with its counts, ``base_failed``, ``quality`` and ``kept``.

    A text with fewer than 50 words, null and empty ones included, fails the
    rules, as does one with more than half its words in repeated windows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = judged(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.values())], names=["doc_id", *found])

    return documents.select("doc_id", "text").mapInArrow(
        judge, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, quality double, kept boolean")


def keep_good(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """The rows whose ``text`` is kept, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    names = documents.columns
    at = names.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, f"c{at}"):
            kept = pa.array(judged(batch.column(at), shared.value)["kept"])
            yield pa.RecordBatch.from_arrays(batch.columns, names=names).filter(kept)

    return numbered_columns(documents).mapInArrow(keep, documents.schema)
