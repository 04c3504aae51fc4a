"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text.

Both models predict a character from up to four before it, so that they also know
unseen forms of a toxic word. What a class has hardly seen is smoothed by shorter
contexts, in which a character counts by the number of different longer contexts
that it follows. The counts of the shortest contexts are shared by both classes.

A text is as toxic as its most toxic passage: the two log-likelihoods are
compared over every window of a few characters, normalised by its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from loanlens.llm.quality import fit_line
from loanlens.llm.storage import materialize
from loanlens.llm.words import SPACE, text_bytes

LONGEST = 5  # characters in a run: the predicted one and those before it
SHARED = 2  # runs of up to this many characters are counted over both classes
DISCOUNT = 0.75
PASSAGE = 8
SCALE = 1 << 16
BINS = 1000
BLOCK = 1 << 18  # characters at a time, so that a long text needs little more memory than its own

#: A-Z as a-z; white space, punctuation that ends words and the null character as a space
LETTERS = np.arange(256, dtype=np.uint64)
LETTERS[ord("A"):ord("Z") + 1] += 32
LETTERS[SPACE] = 32
LETTERS[list(b"\0.,;:!?\"'()")] = 32


class Level(NamedTuple):
    """What runs of one length say: log-likelihood as toxic less that as ordinary text, in units of 1 / SCALE."""

    length: int
    runs: np.ndarray
    ratios: np.ndarray
    #: for a character that neither class has seen in a context, what that adds to the shorter run's ratio
    contexts: np.ndarray
    backoffs: np.ndarray


def last(runs: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` characters of each run."""
    return runs & np.uint64((1 << 8 * n) - 1)


def runs_in(bounds: np.ndarray, data: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """For each of the characters lo to hi the run that ends with it, as a number whose lowest byte it is.

    Runs don't reach into the text before; what is missing there is 0.
    """
    begin = max(0, lo - LONGEST + 1)
    letters = LETTERS[data[begin:hi]]
    runs = letters[lo - begin:].copy()
    for i in range(1, LONGEST):
        before = letters[max(0, lo - begin - i):max(0, len(letters) - i)]
        runs[len(runs) - len(before):] |= before << np.uint64(8 * i)
    starts = bounds[np.searchsorted(bounds, begin):np.searchsorted(bounds, hi)]
    for i in range(LONGEST - 1):
        at = starts + i - lo
        at = at[(at >= 0) & (at < len(runs))]
        runs[at] = last(runs[at], i + 1)
    return runs


def run_counts(labelled: DataFrame) -> DataFrame:
    """How often each run of the longest kind occurs in toxic and in ordinary texts: (run, toxic, ordinary).

    ``labelled`` has a text and its label ``toxic``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, data = text_bytes(batch.column("text"))
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.uint64)
            for lo in range(0, len(data), BLOCK):
                hi = min(lo + BLOCK, len(data))
                kind = np.repeat(toxic, np.diff(np.clip(bounds, lo, hi)))
                found, n = np.unique(runs_in(bounds, data, lo, hi) << np.uint64(1) | kind, return_counts=True)
                kind = (found & np.uint64(1)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"run": pa.array((found >> np.uint64(1)).astype(np.int64)),
                                                  "toxic": pa.array(n * kind), "ordinary": pa.array(n * (1 - kind))})

    return (labelled.select("text", "toxic").mapInArrow(count, "run bigint, toxic bigint, ordinary bigint")
            .groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def fit_models(run: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> list[Level]:
    """Both classes' Kneser-Ney models as one, longest runs first."""
    order = np.argsort(run)
    runs, counts = run[order].astype(np.uint64), np.stack([ordinary, toxic])[:, order].astype(float)
    seen = {LONGEST: (runs, counts)}
    for n in range(LONGEST - 1, 0, -1):
        shorter, place = np.unique(last(runs, n), return_inverse=True)
        # a character counts once for each longer context that it follows
        kinds = counts > 0 if n > SHARED else np.ones_like(counts)
        runs, counts = shorter, np.stack([np.bincount(place, weights=k, minlength=len(shorter)) for k in kinds])
        seen[n] = runs, counts
    levels, shorter, below = [], np.zeros(1, dtype=np.uint64), np.full((2, 1), 1 / 256)
    for n in range(1, LONGEST + 1):
        runs, counts = seen[n]
        contexts, at = np.unique(runs >> np.uint64(8), return_inverse=True)
        total, kinds = (np.stack([np.bincount(at, weights=c, minlength=len(contexts)) for c in of]) for of in (counts, counts > 0))
        backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
        chance = (np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[:, at]
                  + backoff[:, at] * below[:, np.searchsorted(shorter, last(runs, n - 1))])
        if n > SHARED:
            ratios, backoffs = (np.round(np.log(p[1] / p[0]) * SCALE).astype(np.int32) for p in (chance, backoff))
            levels.insert(0, Level(n, runs, ratios, contexts, backoffs))
        shorter, below = runs, chance
    return levels


class Ratios:
    """Looks up the log-likelihood ratio of the last character of any run."""

    def __init__(self, levels: list[Level]):
        self.levels = [(level, pd.Index(level.runs), pd.Index(level.contexts)) for level in levels]

    def of(self, runs: np.ndarray) -> np.ndarray:
        sums, left = np.zeros(len(runs), dtype=np.int64), np.arange(len(runs))
        for level, known, contexts in self.levels:
            own = last(runs[left], level.length)
            at = known.get_indexer(own)
            sums[left[at >= 0]] += level.ratios[at[at >= 0]]
            left, own = left[at < 0], own[at < 0]
            at = contexts.get_indexer(own >> np.uint64(8))
            sums[left[at >= 0]] += level.backoffs[at[at >= 0]]
        return sums  # shorter runs are as likely in both classes


def most_toxic_passages(texts: pa.Array, ratios: Ratios, block: int = BLOCK) -> np.ndarray:
    """The greatest mean ratio of ``PASSAGE`` consecutive characters of each text; 0 for no text."""
    bounds, data = text_bytes(texts)
    size = np.diff(bounds)
    width = np.minimum(size, PASSAGE)  # a text shorter than a passage is one passage
    best = np.where(size > 0, -np.inf, 0.0)
    for lo in range(0, len(data), block):
        hi = min(lo + block, len(data))
        sums = np.append(0, np.cumsum(ratios.of(runs_in(bounds, data, lo, min(hi + PASSAGE - 1, len(data))))))
        begin, end = np.maximum(bounds[:-1], lo), np.minimum(bounds[1:] - width + 1, hi)
        rows = np.flatnonzero((size > 0) & (end > begin))  # texts of which passages begin in this block
        if not len(rows):
            continue
        n = (end - begin)[rows]
        first = np.cumsum(n) - n
        at = np.arange(n.sum()) + np.repeat(begin[rows] - lo - first, n)
        wide = np.repeat(width[rows], n)
        means = (sums[at + wide] - sums[at]) / (wide * SCALE)
        best[rows] = np.maximum(best[rows], np.maximum.reduceat(means, first))
    return best


def passage_scores(documents: DataFrame, levels: list[Level]) -> DataFrame:
    """(doc_id, ratio): how toxic the most toxic passage of each text is."""
    shared = documents.sparkSession.sparkContext.broadcast(levels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = Ratios(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(most_toxic_passages(batch.column("text"), ratios))],
                                             names=["doc_id", "ratio"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id bigint, ratio double")


def score(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each of (doc_id, text) is toxic: (doc_id, score).

    ``labels`` holds (doc_id, toxic 0/1). Two thirds of its documents are for the
    models, which count all of them. The other third calibrates, so that scores of
    documents outside ``labels`` mean what they say. Null labels and null ids are
    skipped.
    A null or empty text scores as one without any toxic passage. Without labels
    of both classes all scores are near one half.
    """
    marked = labels.select("doc_id", "toxic").filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    # only the counts of different runs reach the driver, whatever the number of texts
    counts = run_counts(documents.select("doc_id", "text").join(marked.filter(~held), "doc_id")).toArrow()
    levels = fit_models(*(counts.column(c).to_numpy() for c in ("run", "toxic", "ordinary")))
    scored = materialize(passage_scores(documents, levels))
    bins = (scored.join(marked.filter(held), "doc_id").groupBy(F.round(F.col("ratio") * BINS / 20).alias("bin"))
            .agg(F.avg("ratio").alias("ratio"), F.avg("toxic").alias("toxic"), F.count("*").alias("n")).toPandas())
    slope, constant = fit_line(bins["ratio"].to_numpy(), bins["toxic"].to_numpy(), bins["n"].to_numpy(dtype=float)) if len(bins) else (0.0, 0.0)
    return scored.select("doc_id", (1 / (1 + F.exp(-(F.col("ratio") * slope + constant)))).alias("score"))
