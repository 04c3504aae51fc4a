"""Best-fit packing of documents into token sequences of fixed capacity, with certified bin counts.

Pieces are dealt into groups, and each group is packed best-fit decreasing.
Dual-feasible functions give a lower bound on the sequences that a group needs.
A group that meets its bound is certified and stays as it is, but for its
emptiest sequence. The others exchange the documents of all sequences that
aren't full. What is exchanged is packed again, as long as that saves sequences.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from loanlens.llm.storage import materialize
from loanlens.llm.tokens import TEXT_BYTES, cache_for
from loanlens.llm.words import numbered_columns, slices

CAPACITY = 2048
GROUP_ROWS = 20_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(documents: DataFrame, tokenizer: Broadcast, capacity: int = CAPACITY, end_id: int = 0,
                 with_ids: str | None = None) -> DataFrame:
    """Tokenize (doc_id, text) and cut what is longer than ``capacity`` tokens.

    One row per piece: its number, the ids before it, its length and the crc32
    of its ids as little-endian unsigned 32-bit integers; ``with_ids`` adds the
    ids as integers of a NumPy type, such as ``<u2``. All pieces but the first have ``capacity`` tokens. A null or empty
    text is a piece holding only ``end_id``.
    """
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, end = cache_for(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        for batch in slices(batches, most=TEXT_BYTES):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), cache.encode(batch.column("text"))):
                ids += end
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for k, (lo, hi) in enumerate(zip(edges, edges[1:])):
                    part = ids[4 * lo:4 * hi]
                    row = doc, k, lo, hi - lo, zlib.crc32(part)
                    rows.append((*row, np.frombuffer(part, "<u4").astype(with_ids).tobytes()) if with_ids else row)
            names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * bool(with_ids)]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return documents.select("doc_id", "text").mapInArrow(tokenize, PIECES + ", ids binary" * bool(with_ids))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin that has room."""
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some bin has r tokens left
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fits = rooms >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            b, room, used = used, capacity, used + 1
        bins[i], offsets[i] = b, capacity - room
        if left := room - need:
            by_room[left].append(b)
            rooms |= 1 << left
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins for these items: the best of two families of dual-feasible functions."""
    size = np.arange(capacity + 1)
    count = np.bincount(lengths, minlength=capacity + 1)
    filled, items = np.cumsum(count * size), np.cumsum(count)
    e = np.arange(0, capacity // 2 + 1)
    # items over capacity - e count as whole bins, those under e as nothing
    under = np.where(e > 0, filled[e - 1], 0)
    best = -(-(filled[capacity - e] - under + (items[-1] - items[capacity - e]) * capacity) // capacity).max()
    for k in range(1, 33):
        scaled = (k + 1) * size
        whole = scaled % capacity == 0
        # in units of capacity * k, so that all stays in integers
        value = np.where(whole, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((count * value).sum()) // (capacity * k)))
    return int(best)


def packer(capacity: int, turn: int, names: list[str]) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    """Packs one group; from the second turn on only if that saves sequences."""
    def repack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy().astype(np.int64)
        old = table.column("sequence_id").to_numpy()
        before = len(np.unique(old))
        bins, offsets = best_fit_decreasing(lengths, capacity)
        used = int(bins.max()) + 1
        ids = bins + (((turn << 36) + key[0].as_py()) << 24)
        saved = before - used if turn else 0
        if turn and saved <= 0:
            ids, offsets, used, saved = old, table.column("offset").to_numpy(), before, 0
        place = np.unique(ids, return_inverse=True)[1]
        fill = np.bincount(place, weights=lengths)
        certified = used <= fewest_bins(lengths, capacity)
        again = place == fill.argmin() if certified else np.ones(len(place), dtype=bool)
        again &= fill[place] < capacity
        first = np.arange(len(lengths)) == 0
        out = {"sequence_id": ids, "offset": offsets, "open": again, "saved": np.where(first, saved, 0)}
        for name, values in out.items():
            at = table.schema.get_field_index(name)
            table = (table.append_column(name, pa.array(values)) if at < 0
                     else table.set_column(at, name, pa.array(values)))
        return table.select(names)

    return repack


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS, rounds: int = 6) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset``, in as few sequences as the rounds find.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; all its columns
    are kept, except ones called sequence_id or offset, which are replaced. An
    empty table stays empty. Repeated rows are packed as often as they occur.
    """
    own = pieces.drop("sequence_id", "offset")
    kept = numbered_columns(own).withColumn("length", F.col(f"c{own.columns.index('length')}"))
    schema = kept.select("*", F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"),
                         F.lit(True).alias("open"), F.lit(0).cast("bigint").alias("saved")).schema
    pool = materialize(kept.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")}))
    settled = []
    for turn in range(rounds):
        groups = max(1, math.ceil(pool.count() / group_rows))
        dealt = pool.select("*", F.pmod(F.xxhash64("sequence_id", F.lit(turn)), F.lit(groups)).alias("group"))
        placed = materialize(dealt.groupBy("group").applyInArrow(packer(capacity, turn, schema.names), schema))
        saved = placed.agg(F.sum("saved")).first()[0] or 0
        if groups == 1 or turn and not saved or turn == rounds - 1:
            settled.append(placed)
            break
        settled.append(placed.filter(~F.col("open")))
        pool = placed.filter("open").drop("open", "saved")
        if pool.isEmpty():
            break
    packed = settled[0]
    for part in settled[1:]:
        packed = packed.unionByName(part)
    return packed.drop("length", "open", "saved").toDF(*own.columns, "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: (sequence_id, doc_ids, ids), from pieces that carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts")
    joined = F.aggregate("parts", F.lit(b"").cast("binary"), lambda done, p: F.concat(done, p["ids"]))
    return packed.groupBy("sequence_id").agg(parts).select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), joined.alias("ids"))


def shuffled_sequences(pieces: DataFrame, capacity: int = CAPACITY, seed: int = 0) -> DataFrame:
    """Pack pieces that carry their ``ids`` and return the sequences of :func:`sequences` in random order.

    Packing moves only the pieces' lengths. Sequences are dealt to partitions by a
    hash, and by another one within each, so a document's length says nothing
    about its place.
    """
    stored = materialize(pieces.withColumn("row", F.monotonically_increasing_id()))
    placed = pack(stored.select("row", "doc_id", "length"), capacity).drop("length")
    filled = sequences(stored.select("row", "ids").join(placed, "row"))
    return filled.sortWithinPartitions(F.xxhash64("sequence_id", F.lit(seed)))
