"""Collocations: phrases whose words occur together more often than their parts suggest.

Documents are dealt into shards. Each shard numbers its words by a vocabulary of
the words frequent enough to be part of a result, and indexes the sequence of
numbers: suffixes ordered through the longest phrase's length, the words before
them (their Burrows-Wheeler transform), and the same of the sequence read
backwards. Intervals of both indexes stand for a phrase; extending it by a word to
the right or left narrows both. All phrases of a length are extended at once. Their
counts are summed across shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from loanlens.llm.importance import LOWER
from loanlens.llm.storage import materialize, numbered
from loanlens.llm.substrings import unpacked
from loanlens.llm.suffixes import blocks
from loanlens.llm.words import Words, mix, portions

LONGEST = 3
LEAST = 10
GROUP_BYTES = 8 << 20
INDEXED_WORDS = 2 << 20

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
SEPARATORS = BREAKS | np.isin(np.arange(256), list(b" \t"))


def spoken(texts: pa.Table) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Words of all texts by portions: (words, their hashes, whether a piece of text begins with each)."""
    goes_on = False  # the last portion's final piece
    for _, part, _, more in portions(texts.to_batches(), SEPARATORS):
        words = Words(part, SEPARATORS)
        breaks = np.append(0, np.cumsum(BREAKS[words.data]))
        at, rows = breaks[words.starts], words.rows
        begins = np.ones(len(at), dtype=bool)
        begins[1:] = (at[1:] != at[:-1]) | (rows[1:] != rows[:-1])
        if len(at):
            begins[0] = not goes_on or at[0] > 0
            goes_on = more and at[-1] == breaks[-1]
        else:
            goes_on = goes_on and more and not breaks[-1]
        yield words, words.hashes(fold_case=True), begins


class PhraseIndex:
    """Both indexes of a sequence of word numbers in which 0 parts pieces; it begins and ends with 0."""

    def __init__(self, sequence: np.ndarray, depth: int):
        self.words, codes = np.unique(sequence, return_inverse=True)
        self.sides = {"left": self.transform(codes, depth), "right": self.transform(codes[::-1], depth)}
        self.first = np.searchsorted(np.sort(codes), np.arange(len(self.words) + 1))

    def transform(self, codes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The word before each suffix, in the order of suffixes, and the place of the suffix that begins with it."""
        name = codes
        for shift in range(1, depth):
            name = name * len(self.words) + np.append(codes[shift:], np.zeros(min(shift, len(codes)), dtype=codes.dtype))
            if shift < depth - 1 and len(self.words) ** (shift + 2) >= 1 << 62:
                name = np.unique(name, return_inverse=True)[1]
        before = codes[np.argsort(name, kind="stable") - 1]
        place = np.empty(len(codes), dtype=np.int64)
        place[np.argsort(before, kind="stable")] = np.arange(len(codes))
        return before, place

    def single(self) -> dict[str, np.ndarray]:
        """All words as phrases: their numbers, counts, and where their intervals begin in both indexes."""
        some = np.arange(1, len(self.words))
        return {"ids": some[:, None], "n": np.diff(self.first)[some], "left": self.first[some], "right": self.first[some]}

    def extended(self, phrases: dict[str, np.ndarray], side: str) -> dict[str, np.ndarray]:
        """All phrases that are one word longer on a side."""
        (before, place), other = self.sides[side], {"left": "right", "right": "left"}[side]
        n = phrases["n"]
        owner = np.repeat(np.arange(len(n)), n)
        start = np.cumsum(n) - n
        rows = np.arange(len(owner)) - start[owner] + phrases[side][owner]
        order = np.argsort(owner * len(self.words) + before[rows], kind="stable")
        owner, rows = owner[order], rows[order]
        word = before[rows]
        edges = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(word, prepend=-1) != 0))
        count = np.diff(np.append(edges, len(owner)))
        edges, count = edges[word[edges] > 0], count[word[edges] > 0]
        owner, word, rows = owner[edges], word[edges][:, None], rows[edges]
        ids = phrases["ids"][owner]
        return {"ids": np.hstack([word, ids] if side == "left" else [ids, word]), "n": count,
                side: place[rows], other: phrases[other][owner] + edges - start[owner]}

    def phrases(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word numbers, counts) of all phrases of two words, of three and so on."""
        found = self.single()
        for length in range(2, longest + 1):
            found = self.extended(found, "left" if length % 2 else "right")
            yield self.words[found["ids"]], found["n"]


def shard_words(texts) -> DataFrame:
    """(part, lang, word, n): how often each word occurs in each part."""
    schema = pa.schema([("part", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])

    def count(table: pa.Table) -> pa.Table:
        out = []
        for lang in table.column("lang").unique().to_pylist():
            hashes, n, strings = [], [], []
            for words, own, _ in spoken(table.filter(pa.compute.equal(table.column("lang"), lang))):
                body = LOWER[words.data].tobytes()
                found, first, times = np.unique(own, return_index=True, return_counts=True)
                hashes.append(found)
                n.append(times)
                strings += [body[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            if not strings:
                continue
            _, first, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            sums = np.bincount(which, weights=np.concatenate(n)).astype(np.int64)
            words = pa.array([strings[i] for i in first.tolist()], pa.binary()).cast(pa.string())
            part = table.column("part")[0].as_py()
            out.append(pa.table([pa.array([part] * len(sums), pa.int64()), pa.array([lang] * len(sums), pa.string()), words, pa.array(sums)], schema=schema))
        return pa.concat_tables(out) if out else schema.empty_table()

    return texts.applyInArrow(count, "part bigint, lang string, word string, n bigint")


def phrase_counts(texts, dictionary: DataFrame, longest: int, least: int, ranges: int) -> DataFrame:
    """(ids, n): phrases of two to ``longest`` words as their numbers, with ``least`` occurrences or more.

    ``dictionary`` (part, lang, word, id) numbers the words of each part. A phrase
    with a word that it leaves out is too rare itself.
    """
    def indexed(table: pa.Table, known: pa.Table) -> pa.Table:
        keys, packs = [], []
        for lang in table.column("lang").unique().to_pylist():
            own = known.filter(pa.compute.equal(known.column("lang"), lang))
            if not own.num_rows:
                continue
            hashes = Words(own.column("word").combine_chunks(), SEPARATORS).hashes(fold_case=True)
            order = np.argsort(hashes)
            hashes, ids = hashes[order], own.column("id").to_numpy()[order]
            sequence = [np.zeros(1, dtype=np.int64)]
            for _, found, begins in spoken(table.filter(pa.compute.equal(table.column("lang"), lang))):
                at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                numbers = np.zeros(len(found) + begins.sum(), dtype=np.int64)
                numbers[np.arange(len(found)) + np.cumsum(begins)] = np.where(hashes[at] == found, ids[at], 0)
                sequence.append(numbers)
            sequence = np.concatenate([*sequence, [0]])
            gaps = np.flatnonzero(sequence == 0)
            cuts = gaps[np.append(np.flatnonzero(np.diff(gaps // INDEXED_WORDS, prepend=-1)), len(gaps) - 1)]
            for lo, hi in zip(cuts.tolist(), cuts[1:].tolist()):
                for phrases, n in PhraseIndex(sequence[lo:hi + 1], longest).phrases(longest):
                    columns = [*phrases.T, *[np.zeros(len(n), dtype=np.int64)] * (longest - phrases.shape[1]), n]
                    code = np.zeros(len(n), dtype=np.uint64)
                    for c in columns[:-1]:
                        code = mix(code * np.uint64(3) + c.astype(np.uint64))
                    k, p = blocks(((code >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64), *columns)
                    keys.append(k)
                    packs += p
        return pa.table({"range": pa.array(np.concatenate(keys or [np.zeros(0, dtype=np.int64)]), pa.int64()), "phrases": pa.array(packs, pa.binary())})

    def summed(table: pa.Table) -> pa.Table:
        *ids, n = unpacked(table.column("phrases").to_pylist(), longest + 1)
        order = np.lexsort(ids[::-1])
        ids, n = np.stack(ids, axis=1)[order], n[order]
        edges = np.flatnonzero((np.diff(ids, axis=0, prepend=-1) != 0).any(axis=1))
        total = np.add.reduceat(n, edges)
        ids, total = ids[edges[total >= least]], total[total >= least]
        lengths = (ids > 0).sum(axis=1)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(ids[ids > 0], pa.int64()))
        return pa.table({"ids": lists, "n": pa.array(total, pa.int64())})

    return (texts.cogroup(dictionary.groupBy("part")).applyInArrow(indexed, "range bigint, phrases binary")
            .groupBy("range").applyInArrow(summed, "ids array<bigint>, n bigint"))


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Phrases of two to ``longest`` words with ``least`` occurrences or more, by language.

    Takes (doc_id, text, lang), returns (lang, phrase, a, l, r, n, score). Words are
    parted by spaces and tabs, in lower case for A to Z, and phrases don't go over
    punctuation or line breaks. A phrase with ``a`` occurrences is cut in two, its
    parts occurring ``l`` and ``r`` times; ``score`` is a million times a * a / (l * r),
    rounded down, for the cut where this is least, the earliest of equals. ``n`` counts
    the language's words. A phrase goes if a longer one around it has half its
    occurrences. A null language is ``und``; null texts have no words; every row counts.
    """
    own = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                           F.xxhash64("doc_id", "text").alias("part"))
    parts = -(-(own.agg(F.sum(F.length("text"))).first()[0] or 1) // group_bytes)
    texts = own.withColumn("part", F.pmod("part", F.lit(parts))).groupBy("part")
    words = materialize(shard_words(texts))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n_words"))
    frequent = words.groupBy("lang", "word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    vocabulary = materialize(numbered(frequent, F.col("n").desc(), F.col("lang").asc(), F.col("word").asc()).withColumnRenamed("number", "id"))
    dictionary = words.select("part", "lang", "word").join(vocabulary.select("lang", "word", "id"), ["lang", "word"])
    phrases = materialize(phrase_counts(texts, dictionary, longest, least, parts))

    counts = phrases.unionByName(vocabulary.select(F.array("id").alias("ids"), "n"))
    size = F.size("ids")
    cuts = phrases.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    part = lambda name, n, ids: counts.select(F.col("ids").alias(name), F.col("n").alias(n))
    cuts = (cuts.withColumns({"head": F.slice("ids", F.lit(1), F.col("k")), "tail": F.slice("ids", F.col("k") + 1, size - F.col("k"))})
            .join(part("head", "l", "ids"), "head").join(part("tail", "r", "ids"), "tail"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.withColumns({"top": F.lit(1_000_000).cast("decimal(7,0)") * (exact("a") * exact("a")).cast("decimal(31,0)"), "base": exact("l") * exact("r")})
    scored = cuts.withColumn("score", F.expr("top div base")).groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = (phrases.filter(size > 2).select("n", "ids", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
             .select("n", "ids", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("at"))
             .groupBy(F.slice("ids", F.col("at"), F.col("length")).alias("ids")).agg(F.max("n").alias("around")))
    kept = scored.join(inner, "ids", "left").filter(F.col("around").isNull() | (2 * F.col("around") < F.col("a")))
    spelled = (kept.select("ids", "a", "cut", F.posexplode("ids").alias("at", "id")).join(vocabulary.select("id", "lang", "word"), "id")
               .groupBy("ids", "a", "cut", "lang").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words")))
    return (spelled.select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
            .join(totals, "lang").select("lang", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score"))


def best(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language with their ``rank``: by score, then occurrences, then spelling."""
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
