"""Conversion of legacy ARC archives to WARC, with duplicate payloads stored once.

An ARC file begins with a record that names its version and the fields of all
later header lines. Every record is a header line, whose last field declares
the length of the body, and that body. The converter reads both versions and
derives what a WARC record needs and an ARC record lacks: an identifier, an ISO
timestamp, the record type and digests.

WARC files are gzip members, one per record, in the cluster's shared folder.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from loanlens.llm.storage import materialize, new_location, open_folder

#: Number of fields of a header line by version: URL IP-address Archive-date Content-type [Result-code Checksum
#: Location Offset Filename] Archive-length
ARC_FIELDS = {b"1": 5, b"2": 10}
KEY = b"x-record-key"
RECORDS = ("key bigint, url string, ip string, date string, mime string, http binary, payload binary, "
           "payload_digest string, block_digest string")


def sha1(data: bytes) -> str:
    """Bare upper-case base32 SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_records(data: bytes) -> Iterator[tuple[str, str, str, str, bytes]]:
    """(url, ip, date, mime, body) of every record after the version record of an ARC file.

    URLs may hold spaces: fields are counted from the end of the header line.
    """
    at, fields = 0, None
    while at < len(data):
        end = data.find(b"\n", at)
        if end == at:  # between records
            at += 1
            continue
        if end < 0:
            raise ValueError("ARC header line cut off")
        line = data[at:end].split(b" ")
        length = int(line[-1])
        body = data[end + 1:end + 1 + length]
        if len(body) < length:
            raise ValueError(f"ARC record cut off: {len(body)} of {length} bytes")
        at = end + 1 + length
        if fields is None:
            fields = ARC_FIELDS[body.split(b" ", 1)[0]]
            continue
        url, rest = b" ".join(line[:1 - fields]), line[1 - fields:]
        yield url.decode("utf-8", "replace"), rest[0].decode(), rest[1].decode(), rest[2].decode("utf-8", "replace"), body


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its empty line, and payload; a body without a header is all payload."""
    if body.startswith(b"HTTP/") and (end := body.find(b"\r\n\r\n")) >= 0:
        return body[:end + 4], body[end + 4:]
    return b"", body


def header_fields(head: bytes) -> dict[bytes, bytes]:
    """Named fields of a header, names in lower case."""
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:] if b":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_arc(files: DataFrame) -> DataFrame:
    """Records of ARC files (path, content), as Spark's binaryFile source gives them; plain or gzip.

    ``key`` orders and names records: the HTTP field X-Record-Key where there is
    one, else a number derived from path and position.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "url", "ip", "date", "mime", "http", "payload", "payload_digest", "block_digest"]
        kinds = [pa.int64(), *[pa.string()] * 4, pa.binary(), pa.binary(), pa.string(), pa.string()]
        for path, data in ((p.as_py(), c) for b in batches for p, c in zip(b.column("path"), b.column("content"))):
            data = data.as_py() or b""
            data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
            rows, size = [], 0
            for n, (url, ip, date, mime, body) in enumerate(arc_records(data)):
                http, payload = split_http(body)
                key = header_fields(http).get(KEY)
                key = int(key) if key else int.from_bytes(hashlib.sha1(f"{path}:{n}".encode()).digest()[:8], "big") >> 1
                rows.append((key, url, ip, date, mime, http, payload, sha1(payload), sha1(body)))
                size += len(body)
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return files.select("path", "content").mapInArrow(read, RECORDS)


def record_id(key: int) -> str:
    """The identifier of a record, always the same for a key."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, str(key)).urn}>"


def iso_date(stamp: str) -> str:
    """ARC's YYYYMMDDhhmmss, with missing parts as their least value, as an ISO timestamp."""
    s = stamp + "00000101000000"[len(stamp):] if len(stamp) < 14 else stamp
    return f"{s[:4]}-{s[4:6]}-{s[6:8]}T{s[8:10]}:{s[10:12]}:{s[12:14]}Z"


def warc_record(r: dict) -> bytes:
    """One WARC record; a revisit holds only the HTTP header and names the record with the payload."""
    revisit = r["first_key"] is not None and r["first_key"] != r["key"]
    block = r["http"] + (b"" if revisit else r["payload"])
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(r["key"])),
              ("WARC-Date", iso_date(r["date"])), ("WARC-Target-URI", r["url"]), ("WARC-IP-Address", r["ip"]),
              ("WARC-Payload-Digest", "sha1:" + r["payload_digest"]), ("WARC-Block-Digest", "sha1:" + (sha1(block) if revisit else r["block_digest"])),
              ("X-Record-Key", r["key"]), ("X-Payload-Length", r["payload_bytes"])]
    if revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", record_id(r["first_key"])), ("X-Refers-To-Key", r["first_key"])]
    fields += [("Content-Type", "application/http; msgtype=response" if r["http"] else r["mime"]), ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_warc(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``records`` (as from :func:`read_arc`) as WARC files and list these: (path).

    Of records with equal payloads of at least ``least_bytes`` bytes the one
    with the smallest key is a response and the others are revisits of it. A
    file of a task that ran twice is listed once.
    """
    folder = new_location(records.sparkSession, "warc")
    sized = records.withColumn("payload_bytes", F.length("payload").cast("bigint"))
    # digests alone decide which record is first, so payloads move once, by their own key
    digests = materialize(sized.filter(F.col("payload_bytes") >= least_bytes).select("key", "payload_digest"))
    firsts = digests.groupBy("payload_digest").agg(F.min("key").alias("first_key"), F.max("key").alias("last_key")).filter("first_key < last_key")
    revisits = digests.join(firsts, "payload_digest").filter("key > first_key").select("key", "first_key").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, out = TaskContext.get(), None
        system, base = open_folder(folder)
        path = f"{base}/{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        for row in (row for batch in batches for i in range(0, batch.num_rows, 64) for row in batch.slice(i, 64).to_pylist()):
            if out is None:
                system.create_dir(base, recursive=True)
                out = system.open_output_stream(path, compression=None)
            out.write(gzip.compress(warc_record(row), compresslevel=3, mtime=0))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return materialize(sized.join(revisits, "key", "left").mapInArrow(write, "path string"))


def read_warc(files: DataFrame) -> DataFrame:
    """Records of listed WARC files: (key, record_type, url, date, payload, payload_digest, payload_bytes, refers_to).

    ``payload`` is null for revisits; digest and length are those of the full
    payload. A response whose payload doesn't match its digest is an error.
    """
    names = ["key", "record_type", "url", "date", "payload", "payload_digest", "payload_bytes", "refers_to"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.string(), pa.int64(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for b in batches for p in b.column("path")):
            system, name = open_folder(path)
            with system.open_input_stream(name, compression=None) as raw, gzip.open(io.BufferedReader(raw, 1 << 20)) as file:
                rows, size = [], 0
                while head := file.readline():
                    while (line := file.readline()) != b"\r\n":
                        head += line
                    found = header_fields(head)
                    block = file.read(int(found[b"content-length"]))
                    file.read(4)
                    revisit = found[b"warc-type"] == b"revisit"
                    payload = None if revisit else split_http(block)[1]
                    digest = found[b"warc-payload-digest"].removeprefix(b"sha1:").decode()
                    if not revisit and sha1(payload) != digest:
                        raise ValueError(f"{path}: payload of {found[b'warc-record-id']} does not match its digest")
                    refers = found.get(b"x-refers-to-key")
                    rows.append((int(found[KEY]), found[b"warc-type"].decode(), found[b"warc-target-uri"].decode(), found[b"warc-date"].decode(),
                                 payload, digest, int(found[b"x-payload-length"]) if revisit else len(payload), int(refers) if refers else None))
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return files.repartition(max(1, files.count()), "path").mapInArrow(read, "key bigint, record_type string, url string, date string, payload binary, "
                                                      "payload_digest string, payload_bytes bigint, refers_to bigint")


def convert(arc_files: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Convert ARC files (path, content) to WARC files; returns their list (path)."""
    return write_warc(read_arc(arc_files), least_bytes)
