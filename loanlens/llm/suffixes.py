"""Removal of byte passages that also occur in a document with a smaller id.

Suffixes are ordered by a radix sort, most significant digit first, that stops
at the passage's length: each pass splits groups of suffixes by their next
bytes, and suffixes left alone drop out. The groups that remain are exactly the
repeated windows. A digit is eight bytes of text.

The first pass runs over samples. Every window has an anchor: those of its runs
of sixteen bytes whose code is smallest. Equal windows have equal anchors in the
same place, so a window can repeat only if its anchor occurs in two documents.
Neighbouring windows mostly share their anchor, which leaves about one anchor
for eighteen bytes to be compared across the corpus. Only the text around
anchors that repeat is sent on and sorted to full depth.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, functions as F

from loanlens.llm.storage import materialize
from loanlens.llm.substrings import packed, part_of, unpacked
from loanlens.llm.words import mix, slices, text_bytes

DEPTH = 50
ANCHOR = 16
PLACE_BITS = 24
SLICE_BYTES = 4 << 20
GROUP_BYTES = 8 << 20
SORTED_WINDOWS = 1 << 20
# Occurrences of an anchor beyond which the text around it is dealt out window by window.
COMMON = 20_000
# Bytes of text per anchor that every task knows of; such anchors stay below a million.
MOST_COMMON = 18_000_000


def digits(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as numbers that sort like them."""
    return sliding_window_view(data, 8)[at].view(">u8")[:, 0].astype(np.uint64)


def anchor_codes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """48-bit codes of the sixteen bytes from each place on."""
    return mix(mix(digits(data, at + 8)) ^ digits(data, at)) >> np.uint64(16)


def dealt(codes: np.ndarray) -> np.ndarray:
    """Evenly spread 32-bit numbers for anchors, whose codes are mostly small, as the smallest ones are chosen."""
    return (mix(codes) >> np.uint64(32)).astype(np.int64)


def anchored_runs(data: np.ndarray, bounds: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor: first window, number of windows, place of the anchor.

    Windows that reach over one of the ``bounds`` between texts don't count.
    """
    words = np.ascontiguousarray(sliding_window_view(data, 8)).view(">u8")[:, 0].astype(np.uint64)
    codes = mix(mix(words[8:]) ^ words[:-8])
    least = (codes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(codes), dtype=np.uint64)
    span, width = depth - ANCHOR + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    n = len(least)
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    over = np.zeros(n + 1, dtype=np.int64)
    np.add.at(over, np.clip(inner - depth + 1, 0, n), 1)
    np.add.at(over, np.minimum(inner, n), -1)
    at = np.flatnonzero(np.cumsum(over[:-1]) == 0)
    anchor = (least[at] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    edges = np.append(np.flatnonzero(np.diff(anchor, prepend=-1)), len(anchor))
    return at[edges[:-1]], np.diff(edges), anchor[edges[:-1]]


def blocks(key: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The columns' rows as one compressed block for each key; rows keep their order."""
    order = np.argsort(key, kind="stable")
    key, columns = key[order], [c[order] for c in columns]
    edges = np.append(np.flatnonzero(np.diff(key, prepend=-1)), len(key))
    return key[edges[:-1]], [packed(*[c[a:b] for c in columns]) for a, b in zip(edges.tolist(), edges[1:].tolist())]


def keyed_rows(schema: pa.Schema, **columns: tuple[np.ndarray, list[bytes]]) -> pa.RecordBatch:
    """Rows of a key, the first field, and one filled column each; ``columns`` gives keys and values by name."""
    keys = np.concatenate([k for k, _ in columns.values()])
    arrays, done = [pa.array(keys, pa.int64())], 0
    for field in list(schema)[1:]:
        k, values = columns.get(field.name, ([], []))
        arrays.append(pa.array([None] * done + values + [None] * (len(keys) - done - len(k)), field.type))
        done += len(k)
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def repeated_anchors(documents: DataFrame, depth: int, ranges: int, parts: int, common: int) -> DataFrame:
    """Runs of windows whose anchor occurs in several documents: (part, found), a block of (doc_id, place, run) each.

    ``run`` holds the number of windows and the anchor's place in them. A slice of
    text sends each anchor that several of its documents share only once, as the
    others are known to repeat. Rows with part -1 hold the codes of anchors that
    occur more than ``common`` times.
    """
    sent = pa.schema([("range", pa.int64()), ("fresh", pa.binary()), ("known", pa.binary())])
    found = pa.schema([("part", pa.int64()), ("found", pa.binary())])

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            bounds, data = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            for lo in range(0, len(data) - depth + 1, SLICE_BYTES):
                view = data[lo:lo + SLICE_BYTES + depth - 1]
                first, n, anchor = anchored_runs(view, bounds - lo, depth)
                if not len(first):
                    continue
                codes = anchor_codes(view, anchor)
                row = np.searchsorted(bounds, first + lo, side="right") - 1
                docs, place, run = ids[row], first + lo - bounds[row], (anchor - first) << 8 | n
                order = np.lexsort((docs, codes))
                codes, docs, place, run = codes[order], docs[order], place[order], run[order]
                edges = np.append(np.flatnonzero(np.diff(codes, prepend=~codes[:1])), len(codes))
                several = np.repeat(docs[edges[:-1]] != docs[edges[1:] - 1], np.diff(edges))
                known = several.copy()
                known[edges[:-1]] = False
                run[several & ~known] |= (np.diff(edges) << 16)[several[edges[:-1]]]
                fresh = ~known
                owner = dealt(codes[fresh]) * ranges >> 32
                spread = part_of(docs[known], parts) * ranges // parts
                yield keyed_rows(sent, fresh=blocks(owner, codes[fresh].view(np.int64), docs[fresh], place[fresh], run[fresh]),
                                 known=blocks(spread, docs[known], place[known], run[known]))

    def shared(table: pa.Table) -> pa.Table:
        codes, docs, place, run = unpacked(table.column("fresh").drop_null().to_pylist(), 4)
        order = np.lexsort((docs, codes))
        codes, docs, place, run = codes[order], docs[order], place[order], run[order]
        edges = np.append(np.flatnonzero(np.diff(codes, prepend=-1)), len(codes))
        times = np.cumsum(np.append(0, np.maximum(run >> 16, 1)))[edges]
        held = np.diff(np.cumsum(np.append(0, run >> 16))[edges]) > 0  # by several documents of a slice
        kept = np.repeat(held | (docs[edges[:-1]] != docs[edges[1:] - 1]), np.diff(edges))
        known = unpacked(table.column("known").drop_null().to_pylist(), 3)
        docs, place, run = (np.concatenate([c[kept], k]) for c, k in zip((docs, place, run), known))
        often = codes[edges[:-1][np.diff(times) > common]]
        return pa.Table.from_batches([keyed_rows(found, found=blocks(
            np.concatenate([part_of(docs, parts), np.full(len(often), -1)]) + 1,
            *[np.concatenate([a, b]) for a, b in ((docs, often), (place, often), (run & 0xFFFF, often))]))])

    rows = documents.mapInArrow(sampled, "range bigint, fresh binary, known binary")
    return rows.groupBy("range").applyInArrow(shared, "part bigint, found binary").withColumn("part", F.col("part") - 1)


def later_copies(data: np.ndarray, at: np.ndarray, docs: np.ndarray, group: np.ndarray, depth: int) -> np.ndarray:
    """Which windows also start in a document with a smaller id, among those of the same group.

    A radix sort from the first digit to ``depth``. A group whose next digits are
    all equal is in order already.
    """
    own = np.argsort(group, kind="stable")
    fresh = np.diff(group[own], prepend=-1) != 0
    for step in [*range(0, depth - 8, 8), depth - 8]:
        number = np.cumsum(fresh) - 1
        several = (np.bincount(number) > 1)[number]
        own, fresh = own[several], fresh[several]
        if not len(own):
            break
        number = np.cumsum(fresh) - 1
        digit = digits(data, at[own] + step)
        unlike = np.bincount(number, weights=digit != digit[fresh][number]) > 0
        mixed = np.flatnonzero(unlike[number])
        order = mixed[np.lexsort((digit[mixed], number[mixed]))]
        own[mixed], digit[mixed] = own[order], digit[order]
        fresh[1:] |= digit[1:] != digit[:-1]
    late = np.zeros(len(at), dtype=bool)
    if len(own):
        late[own] = docs[own] > np.minimum.reduceat(docs[own], np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
    return late


def copied_spans(texts, anchors: DataFrame, often: np.ndarray, depth: int, ranges: int, parts: int) -> DataFrame:
    """Spans whose windows all start in a smaller document as well: (part, spans), a block of (doc_id, start, end) each.

    ``texts`` are the documents grouped by part. Of equal stretches within a part
    only those of the smallest document are sent on, as the others are known to
    be copies. Stretches around the anchors ``often`` go window by window, each
    to the place that its own bytes name.
    """
    sent = pa.schema([("range", pa.int64()), ("runs", pa.binary()), ("stretches", pa.binary()), ("spans", pa.binary())])
    out = pa.schema([("part", pa.int64()), ("spans", pa.binary())])

    def stretches(table: pa.Table, found: pa.Table) -> pa.Table:
        docs, place, run = unpacked(found.column("found").to_pylist(), 3)
        bounds, data = text_bytes(table.column("text").combine_chunks())
        ids = table.column("doc_id").fill_null(-1).to_numpy()
        if not len(docs) or not len(ids):
            return sent.empty_table()
        by_id = np.argsort(ids, kind="stable")
        row = by_id[np.minimum(np.searchsorted(ids[by_id], docs), len(ids) - 1)]
        begin, n, shift = bounds[row] + place, run & 255, run >> 8
        inside = np.flatnonzero((ids[row] == docs) & (begin + n + depth - 1 <= bounds[row + 1]))
        order = inside[np.lexsort((place[inside], docs[inside]))]
        docs, place, begin, n, shift = docs[order], place[order], begin[order], n[order], shift[order]
        codes = anchor_codes(data, begin + shift)
        single = np.isin(codes, often)
        times = np.where(single, n, 1)
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        docs, place, begin, shift = (np.repeat(c, times) + s * step for c, s in ((docs, 0), (place, 1), (begin, 1), (shift, -1)))
        n, single = np.repeat(np.where(single, 1, n), times), np.repeat(single, times)
        owner = np.repeat(dealt(codes), times)
        body, seen, late, pieces = data.tobytes(), {}, np.zeros(len(docs), dtype=bool), []
        for i, (lo, hi, doc) in enumerate(zip(begin.tolist(), (begin + n + depth - 1).tolist(), docs.tolist())):
            piece = body[lo:hi]
            late[i] = seen.setdefault(piece, doc) < doc
            pieces.append(b"" if late[i] else piece)
        for i in np.flatnonzero(single & ~late).tolist():
            owner[i] = zlib.crc32(pieces[i])
        fresh = np.flatnonzero(~late)
        owner = owner[fresh] * ranges >> 32
        fresh = fresh[np.argsort(owner, kind="stable")]
        keys, runs = blocks(np.sort(owner), docs[fresh], place[fresh], n[fresh], shift[fresh])
        edges = np.searchsorted(np.sort(owner), keys).tolist() + [len(fresh)]
        press, chosen = zstandard.ZstdCompressor(level=3), fresh.tolist()
        texts_of = [press.compress(b"".join([pieces[i] for i in chosen[a:b]])) for a, b in zip(edges, edges[1:])]
        own_part = int(part_of(docs[:1], parts)[0]) * ranges // parts
        spans = packed(docs[late], place[late], (place + n + depth - 1)[late])
        return pa.table([pa.array([*keys.tolist(), own_part], pa.int64()), pa.array([*runs, None], pa.binary()),
                         pa.array([*texts_of, None], pa.binary()), pa.array([None] * len(runs) + [spans], pa.binary())], schema=sent)

    def sorted_windows(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor()
        docs, place, n, shift = unpacked(table.column("runs").drop_null().to_pylist(), 4)
        data = np.frombuffer(b"".join([unpack.decompress(s) for s in table.column("stretches").drop_null().to_pylist()]), dtype=np.uint8)
        begin = np.cumsum(n + depth - 1) - (n + depth - 1)
        known = unpacked(table.column("spans").drop_null().to_pylist(), 3)
        spans = [known]
        if len(docs):
            codes = anchor_codes(data, begin + shift)
            order = np.argsort(codes, kind="stable")
            docs, place, n, shift, begin = docs[order], place[order], n[order], shift[order], begin[order]
            rank = np.cumsum(np.diff(codes[order], prepend=codes[order[:1]]) != 0)
            # anchors in portions of about SORTED_WINDOWS windows
            upto = np.cumsum(n)
            portion = (upto[np.searchsorted(rank, rank)] - n[np.searchsorted(rank, rank)]) // SORTED_WINDOWS
            edges = np.append(np.flatnonzero(np.diff(portion, prepend=-1)), len(n)).tolist()
            for a, b in zip(edges, edges[1:]):
                run = np.repeat(np.arange(a, b), n[a:b])
                step = np.arange(len(run)) - (upto - n)[run] + (upto - n)[a]
                late = later_copies(data, begin[run] + step, docs[run], rank[run] * 256 + shift[run] - step, depth)
                edge = np.flatnonzero(np.diff(np.where(late, run, -1), prepend=-1, append=-1))
                head = edge[edge < len(run)]
                head = head[late[head]]
                tail = edge[edge > 0] - 1
                tail = tail[late[tail]]
                spans.append([docs[run[head]], (place[run] + step)[head], (place[run] + step)[tail] + depth])
        docs, start, end = (np.concatenate(c) for c in zip(*spans))
        return pa.Table.from_batches([keyed_rows(out, spans=blocks(part_of(docs, parts), docs, start, end))])

    rows = texts.cogroup(anchors.groupBy("part")).applyInArrow(stretches, "range bigint, runs binary, stretches binary, spans binary")
    return rows.groupBy("range").applyInArrow(sorted_windows, "part bigint, spans binary")


def joined_spans(docs: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each document in order, those that overlap or touch made one."""
    order = np.lexsort((start, docs))
    docs, start, end = docs[order], start[order], end[order]
    shift = np.cumsum(np.diff(docs, prepend=docs[:1]) != 0) * (end.max(initial=0) + 2)
    reach = np.maximum.accumulate(end + shift)
    fresh = np.ones(len(docs), dtype=bool)
    fresh[1:] = (start + shift)[1:] > reach[:-1]
    last = np.append(np.flatnonzero(fresh)[1:], len(docs)) - 1
    return docs[fresh], start[fresh], (reach - shift)[last] if len(docs) else end


def remove_copies(documents: DataFrame, depth: int = DEPTH, group_bytes: int = GROUP_BYTES, common: int = COMMON) -> DataFrame:
    """Cut every byte out that lies in a string of ``depth`` bytes which also starts in a document with a smaller id.

    Takes (doc_id, text), returns (doc_id, n_bytes, n_removed, n_spans, kept):
    the spans are the maximal removed runs, and ``kept`` holds the other bytes,
    which may begin or end inside a character. Strings are judged on the input,
    not on what is left, and never cross documents. A null text is empty. Rows
    that repeat a doc_id and its text are one document; rows without a doc_id
    take no part and keep their text. ``depth`` is 16 at least. Groups of
    documents, and ranges of anchors, stand for about ``group_bytes`` of text
    each, so that a task's memory doesn't depend on the size of the corpus.
    """
    own = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = own.agg(F.sum(F.length("text"))).first()[0] or 1
    ranges = parts = -(-size // group_bytes)
    common = max(common, size // MOST_COMMON)
    anchors = materialize(repeated_anchors(own.filter("doc_id IS NOT NULL"), depth, ranges, parts, common))
    often = np.unique(np.concatenate([unpacked([r["found"]], 3)[0] for r in anchors.filter("part < 0").collect()] or [[]])).astype(np.uint64)
    key = F.coalesce("doc_id", F.xxhash64("text"))
    texts = own.withColumn("part", F.pmod(key.bitwiseXOR(F.shiftright(key, 17)), F.lit(parts))).groupBy("part")
    copies = copied_spans(texts, anchors.filter("part >= 0"), often, depth, ranges, parts)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        docs, start, end = joined_spans(*unpacked(found.column("spans").to_pylist(), 3))
        out = []
        for batch in slices(table.to_batches()):
            ids, kept, removed, spans = batch.column("doc_id").to_pylist(), [], [], []
            for doc, text in zip(ids, batch.column("text").to_pylist()):
                a, b = np.searchsorted(docs, [doc, doc + 1]).tolist() if doc is not None else (0, 0)
                cuts = [0, *np.stack([start[a:b], end[a:b]], axis=1).reshape(-1).tolist(), len(text)]
                kept.append(b"".join([text[lo:hi] for lo, hi in zip(cuts[::2], cuts[1::2])]))
                removed.append(len(text) - len(kept[-1]))
                spans.append(b - a)
            n = pa.compute.binary_length(batch.column("text")).cast(pa.int64())
            out.append(pa.RecordBatch.from_arrays([batch.column("doc_id"), n, pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                                                   pa.array(kept, pa.binary())], schema=cleaned))
        return pa.Table.from_batches(out, schema=cleaned)

    cleaned = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    return (texts.cogroup(copies.groupBy("part"))
            .applyInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
