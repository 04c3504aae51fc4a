"""Drawing documents that resemble a target, by importance weights over hashed word runs.

Features are runs of words, hashed into buckets. A bucket that is commoner in the
target than in the corpus gains, and a document's weight is the sum over its
features. Random numbers are added before the highest scores are taken, so that
documents are drawn with a chance in proportion to their weights' exponentials.

Separators, line breaks among them, cut texts into segments. Web text repeats many
lines, so the corpus is counted by distinct lines: the features of each are counted
once and multiplied by its occurrences. Runs that go over line breaks are counted
by themselves and added.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from loanlens.llm.storage import numbered
from loanlens.llm.words import Words, portions

BUCKETS = 10_000
SEED = 2024
MIN_WORDS = 20

# Bytes between words: ASCII other than letters and digits.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def features(texts: pa.Array, own: np.ndarray, order: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length of run up to ``order``: row, bucket, and whether a line break lies inside, of every run.

    Only runs that start within the first ``own`` bytes of their row count.
    """
    words = Words(texts, SEPARATORS)
    body, hashes = LOWER[words.data].tobytes(), words.hashes(fold_case=True)
    line = np.cumsum(words.data == 10)[words.starts]
    inside = words.starts - words.bounds[words.rows] < own[words.rows]
    for size in range(1, order + 1):
        first, runs = words.windows(hashes, size)
        first, runs = first[inside[first]], runs[inside[first]]
        _, example, which = np.unique(runs, return_index=True, return_inverse=True)
        codes = []
        for i in first[example].tolist():
            spans = zip(words.starts[i:i + size].tolist(), words.ends[i:i + size].tolist())
            codes.append(zlib.crc32(b" ".join([body[a:b] for a, b in spans])) % buckets)
        yield words.rows[first], np.array(codes, dtype=np.int64)[which], line[first] != line[first + size - 1]


def bucket_counts(documents: DataFrame, order: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch], column: str, crossing: bool) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, dtype=np.int64)
        for batch, texts, own, _ in portions(batches, SEPARATORS, order - 1, column):
            times = None if crossing else batch.column("times").to_numpy()
            for row, bucket, crosses in features(texts, own, order, buckets):
                if crossing:
                    sums += np.bincount(bucket[crosses], minlength=buckets)
                else:
                    np.add.at(sums, bucket, times[row])
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(sums[held], pa.int64())], names=["bucket", "n"])

    lines = documents.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("times"))
    parts = lines.mapInArrow(lambda batches: counted(batches, "line", False), "bucket bigint, n bigint")
    if order > 1:
        parts = parts.unionAll(documents.select("text").mapInArrow(lambda batches: counted(batches, "text", True), "bucket bigint, n bigint"))
    counts = np.zeros(buckets, dtype=np.int64)
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row per bucket at most
        counts[r["bucket"]] = r["n"]
    return counts


def gains(documents: DataFrame, target: DataFrame, order: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """What a feature of each bucket adds to a weight, in thousandths: the log of its share in the target against the corpus."""
    s, t = bucket_counts(documents, order, buckets).tolist(), bucket_counts(target, order, buckets).tolist()
    corpus, wanted = sum(s) + buckets, sum(t) + buckets
    return np.array([math.floor(1000 * math.log((b + 1) * corpus / ((a + 1) * wanted))) for a, b in zip(s, t)])


def scores(documents: DataFrame, gain: np.ndarray, order: int = 1, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of each document (doc_id, text).

    A null text, or one without words, weighs 0. The random part of the score
    depends on the seed and the doc_id alone; without a doc_id there is no score.
    """
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = 0  # sums of a long text's earlier portions
        for batch, texts, own, more in portions(batches, SEPARATORS, order - 1):
            n = len(own)
            sums = np.zeros((3, n), dtype=np.int64)
            for size, (row, bucket, _) in enumerate(features(texts, own, order, len(gain)), 1):
                found = np.bincount(row, minlength=n)
                sums[0] += found if size == 1 else 0
                sums[1] += found
                np.add.at(sums[2], row, gain[bucket])
            held = held + sums
            if not more:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, held)], names=["doc_id", "n_words", "n_features", "weight"])
                held = 0

    weighed_rows = documents.select("doc_id", "text").mapInArrow(weighed, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296.0
    return weighed_rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))


def draw(scored: DataFrame, percent: int, min_words: int = MIN_WORDS) -> DataFrame:
    """``scored`` with ``rank``: the place from 1 on of the highest scores, and null for documents not drawn.

    Of the documents that have ``min_words`` words and a doc_id, ``percent`` in a
    hundred are drawn, rounded down. Equal scores go by the smaller doc_id.
    """
    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    placed = numbered(scored.withColumn("able", able), F.col("able").desc(), F.col("score").desc(), F.col("doc_id").asc())
    most = placed.filter("able").count() * percent // 100
    rank = F.when(F.col("able") & (F.col("number") <= most), F.col("number"))
    return placed.select(*scored.columns, rank.cast("bigint").alias("rank"))
