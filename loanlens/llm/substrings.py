"""Removal of word passages that occur earlier in the corpus.

Every window of a fixed number of words gets a Rabin-Karp hash. Windows are
counted in Spark by hash range; those that also start earlier, in a document
with a smaller id or further up in the same one, mark their words, and touching
marks merge into maximal intervals that are cut out. Two windows count as equal
when their 64-bit hashes are.

A range of hashes travels as one compressed block per slice of text instead of
a row per window. A slice keeps only its first copy of a window for the count,
since its other copies are known to come later; so a passage that a third of
all documents share adds at most one entry a slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from loanlens.llm.words import Words, slices

WINDOW = 20
SLICE_BYTES = 4 << 20
GROUP_BYTES = 4 << 20


def packed(*columns: np.ndarray) -> bytes:
    """64-bit columns as compressed byte planes; ascending ones are stored as steps."""
    steps = [np.diff(c, prepend=c.dtype.type(0)) for c in columns[:1]] + list(columns[1:])
    planes = np.concatenate([c.astype("<i8").view(np.uint8).reshape(-1, 8).T.reshape(-1) for c in steps])
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(blocks: list[bytes], n_columns: int) -> list[np.ndarray]:
    """The columns of all blocks, each concatenated."""
    unpack, parts = zstandard.ZstdDecompressor(), []
    for block in blocks:
        planes = np.frombuffer(unpack.decompress(block), dtype=np.uint8)
        rows = np.ascontiguousarray(planes.reshape(n_columns, 8, -1).transpose(0, 2, 1)).view("<i8")[:, :, 0]
        parts.append(np.concatenate([np.cumsum(rows[:1], axis=1), rows[1:]]))
    return list(np.concatenate(parts, axis=1)) if parts else [np.zeros(0, dtype=np.int64)] * n_columns


def earlier_copies(documents: DataFrame, window: int, ranges: int, parts: int) -> DataFrame:
    """Windows that also start earlier: (part, late), a block of (doc_id, first word) each.

    ``part`` is the group of documents that :func:`part_of` gives for ``parts``.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            batch = pa.Table.from_batches([batch]).sort_by("doc_id").combine_chunks().to_batches()[0]
            words = Words(batch.column("text"))
            begin, hashes = words.windows(words.hashes(), window)
            if not len(begin):
                continue
            docs = batch.column("doc_id").to_numpy()[words.rows[begin]]
            place = begin - words.first[words.rows[begin]]
            order = np.argsort(hashes, kind="stable")
            again = np.zeros(len(order), dtype=bool)
            again[1:] = hashes[order[1:]] == hashes[order[:-1]]
            same = again.copy()  # a repeated row starts at the same place and isn't earlier
            same[1:] &= (docs[order[1:]] == docs[order[:-1]]) & (place[order[1:]] == place[order[:-1]])
            again &= ~same
            owner = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            out = {"range": [], "fresh": [], "late": []}
            # by range, then by place: neighbours differ little and compress well
            for chosen, name in ((np.sort(order[~again]), "fresh"), (np.sort(order[again]), "late")):
                chosen = chosen[np.argsort(owner[chosen], kind="stable")]
                edges = np.searchsorted(owner[chosen], np.arange(ranges + 1))
                for r in np.flatnonzero(np.diff(edges)).tolist():
                    i = chosen[edges[r]:edges[r + 1]]
                    block = packed(docs[i], place[i], *([hashes[i].view(np.int64)] if name == "fresh" else []))
                    out["range"].append(r)
                    out["fresh"].append(block if name == "fresh" else None)
                    out["late"].append(block if name == "late" else None)
            yield pa.RecordBatch.from_arrays([pa.array(out["range"], pa.int64()), pa.array(out["fresh"], pa.binary()),
                                              pa.array(out["late"], pa.binary())], names=list(out))

    def found(table: pa.Table) -> pa.Table:
        docs, place, hashes = unpacked(table.column("fresh").drop_null().to_pylist(), 3)
        order = np.lexsort((place, docs, hashes))
        docs, place, hashes = docs[order], place[order], hashes[order]
        fresh = np.ones(len(hashes), dtype=bool)
        fresh[1:] = hashes[1:] != hashes[:-1]
        first = np.flatnonzero(fresh)[np.cumsum(fresh) - 1] if len(hashes) else np.zeros(0, dtype=np.int64)
        late = (docs != docs[first]) | (place != place[first])
        known_docs, known_place = unpacked(table.column("late").drop_null().to_pylist(), 2)
        docs, place = np.concatenate([docs[late], known_docs]), np.concatenate([place[late], known_place])
        part = part_of(docs, parts)
        order = np.lexsort((place, docs, part))
        docs, place, part = docs[order], place[order], part[order]
        edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part)).tolist()
        return pa.table({"part": pa.array(part[edges[:-1]], pa.int64()),
                         "late": pa.array([packed(docs[a:b], place[a:b]) for a, b in zip(edges, edges[1:])], pa.binary())})

    return (documents.mapInArrow(hashed, "range bigint, fresh binary, late binary")
            .groupBy("range").applyInArrow(found, "part bigint, late binary"))


def part_of(docs: np.ndarray, parts: int) -> np.ndarray:
    """Group of documents that an id belongs to, the same as in :func:`remove_repeats`."""
    return (docs ^ (docs >> np.int64(17))) % parts


def remove_repeats(documents: DataFrame, window: int = WINDOW, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Cut every word out that lies in a window of ``window`` words which also starts earlier.

    Takes (doc_id, text), returns (doc_id, n_words, n_removed, text), the kept
    words joined by one space. Windows are judged on the input, not on what is
    left. A null text has no words. Rows that repeat a doc_id and its text are
    one document; rows without a doc_id take no part and keep all their words.
    Hash ranges and groups of documents each stand for about ``group_bytes`` of
    text, so that a task's memory doesn't depend on the size of the corpus.
    """
    own = documents.select("doc_id", "text")
    ranges = parts = -(-(own.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // group_bytes)
    late = earlier_copies(own.filter("doc_id IS NOT NULL"), window, ranges, parts)

    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        docs, place = unpacked(marks.column("late").to_pylist(), 2)
        order = np.lexsort((place, docs))
        docs, place = docs[order], place[order]
        out = []
        for batch in slices(texts.to_batches()):
            words = Words(batch.column("text"))
            ids = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
            lo, hi = np.searchsorted(docs, ids), np.searchsorted(docs, ids, side="right")
            named = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            depth = np.zeros(len(words.starts) + 1, dtype=np.int64)
            for row in np.flatnonzero((hi > lo) & named).tolist():
                at = np.unique(place[lo[row]:hi[row]]) + words.first[row]
                depth[at] += 1
                depth[at + window] -= 1
            kept = np.cumsum(depth[:-1]) == 0
            body, starts, ends = words.data.tobytes(), words.starts.tolist(), words.ends.tolist()
            n = np.diff(words.first)
            left = np.concatenate([[0], np.cumsum(kept)])[words.first]
            chosen = np.flatnonzero(kept).tolist()
            texts_left = [b" ".join([body[starts[i]:ends[i]] for i in chosen[a:b]]) for a, b in zip(left.tolist(), left[1:].tolist())]
            out.append(pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(n - np.diff(left), pa.int64()),
                 pa.array(texts_left, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"]))
        names = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])
        return pa.Table.from_batches(out, schema=names)

    key = F.coalesce("doc_id", F.xxhash64("text"))
    part = F.pmod(key.bitwiseXOR(F.shiftright(key, 17)), F.lit(parts))
    return (own.withColumn("part", part).groupBy("part").cogroup(late.groupBy("part"))
            .applyInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, text string"))


def digests(cleaned: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) of :func:`remove_repeats`."""
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
