"""Token-id files: blocks of ids split into byte planes, each plane compressed, with a chunk index.

Layout of a file, all integers little-endian:

- 8 bytes ``IDPLANE1``
- the planes of each block, compressed with zstandard, one after another: the
  lowest bytes of all ids in the block, then the second bytes, and so on
- the index: for each block the number of ids (uint32), the file offset of its
  first plane (uint64) and the compressed size of its four planes (4 x uint32)
- for each document: doc_id (int64) and number of ids (int64)
- the number of blocks and of documents (2 x uint64), 8 bytes ``IDPLANE1``

Ids below 65,536 leave two planes of zeros, which take a few bytes a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from loanlens.llm.storage import materialize, new_location, open_folder
from loanlens.llm.tokens import TEXT_BYTES, cache_for
from loanlens.llm.words import slices

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 16
BLOCK = np.dtype([("ids", "<u4"), ("at", "<u8"), ("sizes", "<u4", (4,))])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8")])


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Byte planes of ids, each compressed."""
    pack = zstandard.ZstdCompressor(level=1)
    return [pack.compress(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ids that :func:`to_planes` took apart."""
    unpack = zstandard.ZstdDecompressor()
    return np.stack([np.frombuffer(unpack.decompress(p, max_output_size=n), dtype=np.uint8) for p in planes],
                    axis=1).reshape(-1).view("<u4")


class Writer:
    """Writes one file; holds one block of ids and the index in memory."""

    def __init__(self, out):
        self.out, self.at, self.rest = out, len(MAGIC), b""
        self.blocks, self.documents = [], []
        out.write(MAGIC)

    def add(self, doc_id: int, ids: bytes) -> None:
        self.documents.append((doc_id, len(ids) // 4))
        self.rest += ids
        if len(self.rest) >= 4 * BLOCK_IDS:
            whole = len(self.rest) // (4 * BLOCK_IDS) * 4 * BLOCK_IDS
            for lo in range(0, whole, 4 * BLOCK_IDS):
                self.block(self.rest[lo:lo + 4 * BLOCK_IDS])
            self.rest = self.rest[whole:]

    def block(self, ids: bytes) -> None:
        planes = to_planes(np.frombuffer(ids, dtype="<u4"))
        self.blocks.append((len(ids) // 4, self.at, tuple(map(len, planes))))
        for plane in planes:
            self.out.write(plane)
            self.at += len(plane)

    def close(self) -> None:
        if self.rest:
            self.block(self.rest)
        self.out.write(np.array(self.blocks, dtype=BLOCK).tobytes())
        self.out.write(np.array(self.documents, dtype=DOCUMENT).tobytes())
        self.out.write(np.array([len(self.blocks), len(self.documents)], dtype="<u8").tobytes() + MAGIC)


def read_file(file) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, ids) of each document of an open file, in the order written; holds a document and a block."""
    file.seek(file.size() - 24)
    tail = file.read(24)
    n_blocks, n_documents = np.frombuffer(tail[:16], dtype="<u8").tolist()
    if tail[16:] != MAGIC:
        raise ValueError("not a token-id file, or cut off")
    size = n_blocks * BLOCK.itemsize + n_documents * DOCUMENT.itemsize
    file.seek(file.size() - 24 - size)
    index = file.read(size)
    blocks = iter(np.frombuffer(index[:n_blocks * BLOCK.itemsize], dtype=BLOCK))
    held: list[np.ndarray] = []
    have = 0
    for doc_id, n in np.frombuffer(index[n_blocks * BLOCK.itemsize:], dtype=DOCUMENT).tolist():
        while have < n:
            block = next(blocks)
            file.seek(int(block["at"]))
            held.append(from_planes([file.read(int(s)) for s in block["sizes"]], int(block["ids"])))
            have += len(held[-1])
        ids = held[0] if len(held) == 1 else np.concatenate(held or [np.zeros(0, dtype="<u4")])
        yield doc_id, ids[:n]
        held, have = [ids[n:]], have - n


def write_token_files(documents: DataFrame, tokenizer: Broadcast, end_id: int) -> DataFrame:
    """Tokenize (doc_id, text) into files in the shared folder, in ascending doc_id order.

    Returns the files' list: (path, first_doc_id, n_tokens). Every document ends
    with ``end_id``; a null or empty text is that id alone. Rows without a
    doc_id have no place in the order and are left out; repeated ids stay
    together. A task that runs again writes a new file, and only files of tasks
    that succeeded are listed.
    """
    folder = new_location(documents.sparkSession, "token_ids")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, end = cache_for(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        task, writer, total, first = TaskContext.get(), None, 0, None
        system, base = open_folder(folder)
        path = f"{base}/{task.partitionId():06d}-{task.taskAttemptId()}.ids"
        for batch in slices(batches, most=TEXT_BYTES):
            if writer is None:
                system.create_dir(base, recursive=True)
                out = system.open_output_stream(path)
                writer, first = Writer(out), batch.column("doc_id")[0].as_py()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), cache.encode(batch.column("text"))):
                writer.add(doc_id, ids + end)
                total += len(ids) // 4 + 1
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "first_doc_id": [first], "n_tokens": [total]})

    ordered = (documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return materialize(ordered.mapInArrow(write, "path string, first_doc_id bigint, n_tokens bigint"))


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Documents of listed files: (doc_id, start, ids), start counting the ids of all documents before.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((p.as_py(), s.as_py()) for b in batches for p, s in zip(b.column("path"), b.column("start"))):
            system, name = open_folder(path)
            with system.open_input_file(name) as file:
                rows, size = [], 0
                for doc_id, ids in read_file(file):
                    rows.append((doc_id, start, ids.tobytes()))
                    start, size = start + len(ids), size + len(ids)
                    if size > 1 << 20:
                        yield token_rows(rows)
                        rows, size = [], 0
                if rows:
                    yield token_rows(rows)

    # one row per file, so the running sum over files is small
    before = Window.orderBy("first_doc_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count()), "path").mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def token_rows(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    doc, start, ids = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(ids, pa.binary())],
                                      names=["doc_id", "start", "ids"])


def id_digests(documents: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of documents read from token files."""
    return documents.select("doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
                            F.crc32("ids").alias("ids_crc32"))
