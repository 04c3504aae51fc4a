"""Archive conversion as a round trip, and search against all inner products."""

import gzip
import math
import random

import numpy as np
import pytest

from loanlens.llm import archives, search


def arc_file(version: int, records: list[tuple[int, str, bytes]]) -> bytes:
    """A made-up ARC file of records (key, url, payload)."""
    about = b"%d 0 test\nfields\n" % version
    between = b"" if version == 1 else b" 200 - - 0 test.arc"
    out = b"filedesc://test.arc 0.0.0.0 20250102030405 text/plain%s %d\n%s" % (between, len(about), about)
    for key, url, payload in records:
        body = b"HTTP/1.0 200 OK\r\nX-Record-Key: %d\r\n\r\n%s" % (key, payload)
        out += b"\n%s 1.2.3.4 20250102030405 text/html%s %d\n%s" % (url.encode(), between, len(body), body)
    return out


def test_archives_round_trip(spark):
    payloads = {5: b"twice", 3: b"twice", 9: b"", 2: b"", 4: b"\xff\x00\r\n\r\nbytes\n", 8: "ü".encode() * 10, 7: b"twice"}
    records = [(key, f"http://x.test/a b{key}", payload) for key, payload in payloads.items()]
    files = spark.createDataFrame([("a", arc_file(1, records[:4])), ("b", gzip.compress(arc_file(2, records[4:]))), ("c", None)],
                                  "path string, content binary")
    got = {r["key"]: r for r in archives.read_warc(archives.convert(files)).collect()}
    firsts = {5: 3, 7: 3, 9: 2}
    assert set(got) == set(payloads)
    for key, payload in payloads.items():
        r = got[key]
        assert (r["record_type"], r["refers_to"]) == (("revisit", firsts[key]) if key in firsts else ("response", None))
        assert (r["payload_digest"], r["payload_bytes"], r["url"]) == (archives.sha1(payload), len(payload), f"http://x.test/a b{key}")
        assert r["date"] == "2025-01-02T03:04:05Z" and (key in firsts or bytes(r["payload"]) == payload)
    small = {r["key"]: r["record_type"] for r in archives.read_warc(archives.convert(files, least_bytes=6)).collect()}
    assert set(small.values()) == {"response"}
    assert archives.read_warc(archives.convert(files.limit(0))).count() == 0


def test_cut_off_archive_is_an_error():
    with pytest.raises(ValueError):
        list(archives.arc_records(arc_file(1, [(1, "u", b"payload")])[:-3]))


def test_search_against_all_products(spark):
    rnd = random.Random(6)
    vectors = {i: [rnd.gauss(0, 0.1) + (i % 5) / 10 for _ in range(8)] for i in range(700)}
    vectors[20], vectors[21], vectors[22] = vectors[3], vectors[3], [0.0] * 8
    odd = {1000: None, 1010: [None] + [0.1] * 7, 1020: [math.nan] * 8, 1030: [math.inf] * 8}
    table = spark.createDataFrame([(i, v, "x") for i, v in (vectors | odd).items()], "vec_id bigint, embedding array<float>, score string")
    grid = search.grid_vectors(table)
    found = {}
    for r in search.top_k(grid.filter("vec_id % 10 = 0"), grid, 20).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (-r["score"], r["vec_id"])
    ids = np.array(sorted(vectors))
    whole = np.floor(np.array([np.float32(vectors[i]) for i in ids]).astype(float) * 64).astype(int)
    for i in ids[ids % 10 == 0]:
        scores = sorted((-int(s), int(j)) for s, j in zip(whole @ whole[i], ids) if j != i)[:20]
        assert [found[i][k] for k in range(1, 21)] == scores
    assert len(found) == (ids % 10 == 0).sum()
    assert search.top_k(grid, grid.limit(0), 3).count() == 0
