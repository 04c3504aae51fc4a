"""Near-duplicate documents: SetSketch registers propose, full shingle sets decide.

Each text is a set of word shingles. A register holds the minimum of an
exponential variable over the set, cut off above and rounded to an exponential
scale; sets agree in a register about as often as they overlap. Documents that
share a band of registers are compared jointly by likelihood, which gathers
them into loose families. Links are confirmed within families on the full sets.

At the default similarity of 0.8 a linked pair shares none of the 48 bands with
a probability below one in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from loanlens.llm.quality import repeated
from loanlens.llm.storage import connected, materialize
from loanlens.llm.words import BASE, Words, mix, slices, span_hashes

SHINGLE = 5
SIMILARITY = 80  # per cent of the union
BANDS, BAND_ROWS = 48, 6
REGISTERS = BANDS * BAND_ROWS
RATIO = 1.1  # of neighbouring register values
FAMILY = 0.5  # estimated similarity that puts two documents into one family
CLOSE = 0.8  # estimated similarity from which on near copies of the one are in the family of the other
LEADS = 4  # about as many per group in the second round, and so many times more in each later one
BLOCK_SHINGLES = 2_000_000


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle; a text of fewer words is one shingle."""
    hashes = words.hashes(fold_case=True)
    begin, found = words.windows(hashes, size)
    n = np.diff(words.first)
    short = np.flatnonzero((n > 0) & (n < size))
    rows = np.concatenate([words.rows[begin], short])
    found = np.concatenate([found, span_hashes(hashes, words.first[short], words.first[short + 1])])
    order = np.argsort(rows, kind="stable")
    rows, found = rows[order], found[order]
    new = ~repeated(rows, found)[1]
    return rows[new], found[new]


def registers(rows: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SetSketch registers of each row, one byte each.

    A shingle is a Poisson process of points, each of which falls on a random
    register. The first point on a register is the set's minimum there. Points
    beyond a cut-off that nearly all registers stay under are never drawn.
    """
    minima = np.full(len(sizes) * REGISTERS, np.inf, dtype=np.float32)
    limit = (math.log(REGISTERS) + 4) / np.maximum(sizes, 1)
    at, drawn, count = np.zeros(len(hashes)), 0, 8
    while len(hashes):
        for lo in range(0, len(hashes), max(1, (1 << 21) // count)):
            part = slice(lo, lo + max(1, (1 << 21) // count))
            steps = (np.arange(drawn + 1, drawn + count + 1, dtype=np.uint64) * np.uint64(BASE))[None, :]
            bits = mix(hashes[part, None] + steps)
            points = -np.log(((bits >> np.uint64(20)).astype(np.float64) + 0.5) / (1 << 44)) / REGISTERS
            points[:, 0] += at[part]
            np.cumsum(points, axis=1, out=points)
            at[part] = points[:, -1]
            near = points <= limit[rows[part], None]
            cells = rows[part, None] * REGISTERS + ((bits & np.uint64(0xFFFFF)) * np.uint64(REGISTERS) >> np.uint64(20)).astype(np.int64)
            np.minimum.at(minima, cells[near], points[near].astype(np.float32))
        more = at <= limit[rows]
        rows, hashes, at = rows[more], hashes[more], at[more]
        drawn, count = drawn + count, min(2 * count, 1024)
    with np.errstate(divide="ignore"):
        steps = np.floor(-np.log(minima) / math.log(RATIO)) + 25
    return np.clip(steps, 0, 255).astype(np.uint8).reshape(-1, REGISTERS)


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely similarity of pairs of sets, given their registers and sizes."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share_a, share_b = (n_a / (n_a + n_b))[:, None], (n_b / (n_a + n_b))[:, None]
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(share_a / share_b, share_b / share_a)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (RATIO - 1) / RATIO) / math.log(RATIO)
    more, less = chance(share_a - share_b * j), chance(share_b - share_a * j)
    same = np.maximum(1 - more - less, 1e-9)
    likely = above * np.log(more) + below * np.log(less) + (REGISTERS - above - below) * np.log(same)
    return j[np.arange(len(j)), likely.argmax(axis=1)]


def signatures(documents: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, sketch): size, 128-bit digest and registers of each shingle set."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, hashes = shingle_sets(Words(batch.column("text")), shingle)
            edges = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            sizes = np.diff(edges)
            # sums of mixed hashes don't depend on order
            digest = [np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(k)))])[edges]).view(np.int64)
                      for k in (1, 2)]
            sketch = registers(rows, hashes, sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), *map(pa.array, digest),
                 pa.array([s.tobytes() for s in sketch], pa.binary())], names=["doc_id", "n_shingles", "set_a", "set_b", "sketch"])

    return documents.select("doc_id", "text").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch binary")


def band_keys(sets: DataFrame) -> DataFrame:
    """(band, node, root): a key for each band of the registers of each set (node, root, sketch)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 4096):
                part = batch.slice(lo, 4096)
                if not part.num_rows:
                    continue
                values = np.frombuffer(b"".join(part.column("sketch").to_pylist()), dtype=np.uint8).reshape(-1, BANDS, BAND_ROWS)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
                for i in range(BAND_ROWS):
                    keys = keys * np.uint64(256) + values[:, :, i]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix(keys).view(np.int64).reshape(-1)),
                     *(pa.array(np.repeat(part.column(c).to_numpy(), BANDS)) for c in ("node", "root"))], names=["band", "node", "root"])

    return sets.select("node", "root", "sketch").mapInArrow(cut, "band bigint, node bigint, root bigint")


def alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, close): the pairs (lead, node) that look similar enough for one family, and whether they look like near copies."""
    one = sets.select(F.col("node").alias("lead"), F.col("sketch").alias("sketch_a"), F.col("n_shingles").alias("n_a"))
    two = sets.select("node", F.col("sketch").alias("sketch_b"), F.col("n_shingles").alias("n_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 4096):
                part = batch.slice(lo, 4096)
                if not part.num_rows:
                    continue
                a, b = (np.frombuffer(b"".join(part.column(c).to_pylist()), dtype=np.uint8).reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b"))
                near = estimate(a, b, part.column("n_a").to_numpy(), part.column("n_b").to_numpy())
                yield pa.RecordBatch.from_arrays([part.column("lead"), part.column("node"), pa.array(near >= CLOSE)],
                                                 names=["a", "b", "close"]).filter(pa.array(near >= FAMILY))

    return pairs.join(one, "lead").join(two, "node").mapInArrow(compare, "a bigint, b bigint, close boolean")


def mixed_bands(keys: DataFrame) -> DataFrame:
    """The rows (band, node, root) of bands whose members have several roots."""
    mixed = keys.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("band")
    return keys.join(mixed, "band")


def paired_bands(keys: DataFrame) -> DataFrame:
    """(band, node, root) with a key for every two bands of a node; a node has ``BANDS`` at most."""
    held = keys.groupBy("node", "root").agg(F.sort_array(F.collect_set("band")).alias("bands"))
    pairs = F.expr("flatten(transform(bands, (a, i) -> transform(slice(bands, i + 2, size(bands)), b -> xxhash64(a, b))))")
    return held.select(F.explode(pairs).alias("band"), "node", "root")


def families(sets: DataFrame) -> DataFrame:
    """(node, root) for sets (node, n_shingles, sketch) that look alike, chained.

    First each set meets the smallest node of each of its bands. After that, near
    copies in different families share only bands whose members are in several
    families, and two such bands at least but for one case in a million. So members
    of bands with many families are grouped anew by pairs of such bands, which keeps
    sets apart that have one in common and little else. Mixed groups choose further
    leads, evenly among the families, and more in each round. A member leaves a
    group once it has led it or looks like a near copy of a lead: its own near
    copies in other families have met that lead too, and look similar enough to it
    to join its family.
    """
    keys = band_keys(sets.withColumn("root", F.col("node")))
    # the leads are found before the shuffle, and a join splits a band that many share
    smallest = keys.groupBy("band").agg(F.min("node").alias("lead"), F.max("node").alias("last")).filter("lead < last")
    found = alike(keys.join(smallest, "band").filter("node <> lead").select("lead", "node").distinct(), sets)
    # a node has a lead for each band at most; linking all to the least of them leaves far fewer links
    held = found.groupBy("b").agg(F.min("a").alias("a"), F.array_append(F.collect_set("a"), F.col("b")).alias("others"))
    roots = connected(held.select("a", F.explode("others").alias("b")).filter("a <> b").distinct())
    mixed = materialize(mixed_bands(band_keys(sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))))
    many = mixed.select("band", "root").distinct().groupBy("band").count().filter(F.col("count") > LEADS).select("band")
    left = mixed.join(many, "band", "left_anti").unionByName(paired_bands(mixed.join(many, "band", "left_semi")))
    most = LEADS
    while True:
        left = materialize(mixed_bands(left))
        if left.isEmpty():
            return roots
        sizes = left.groupBy("band", "root").agg(F.count("*").alias("size"), F.min("node").alias("first"))
        chances = sizes.join(sizes.groupBy("band").agg(F.count("*").alias("roots")), "band")
        leading = F.expr("node = first") | (F.pmod(F.xxhash64("node", F.lit(most)), F.col("size") * F.col("roots")) < most)
        members = materialize(left.join(chances, ["band", "root"]).select("band", "node", "root", "first", leading.alias("leading")))
        leads = members.filter("leading").select("band", F.col("node").alias("lead"), F.col("root").alias("lead_root"))
        # within its own family a member meets one lead, which is enough to settle it
        met = materialize(members.join(leads, "band").filter("""
            IF(root = lead_root, lead = first AND lead <> node, lead < node OR NOT leading)""")
            .select("band", "lead", "node", "root", "lead_root"))
        found = materialize(alike(met.select("lead", "node").distinct(), sets))
        pairs = found.withColumnsRenamed({"a": "lead", "b": "node"})
        # families join as a whole, by one link for every two of them
        apart = met.filter("root <> lead_root").join(pairs, ["lead", "node"])
        joined = connected(apart.select(F.col("lead_root").alias("a"), F.col("root").alias("b")).distinct())
        moved = roots.join(joined.select(F.col("node").alias("root"), F.col("root").alias("new")), "root", "left")
        roots = materialize(moved.select("node", F.coalesce("new", "root").alias("root"))
                            .unionByName(joined.join(roots, "node", "left_anti")))
        settled = met.join(pairs.filter("close"), ["lead", "node"]).select("band", "node")
        left = (members.filter("NOT leading").select("band", "node").join(settled, ["band", "node"], "left_anti")
                .join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root")))
        most *= LEADS


def confirmed_links(nodes: np.ndarray, sets: list[np.ndarray], per_cent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which overlap enough, directly or in a chain; at most one fewer than sets.

    Starts from any set, finds all it links to among those not yet reached, and
    goes on from these.
    """
    sizes = np.array([len(s) for s in sets])
    links, waiting = [], np.ones(len(sets), dtype=bool)
    indexed, values, owners = 0, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    queue: list[int] = []
    while True:
        left = int(waiting.sum())
        if not left:
            return links
        if not queue:
            queue.append(int(np.argmax(waiting)))
            waiting[queue[0]] = False
        if left < indexed // 2 or not indexed:  # index anew what is still waiting
            chosen = np.flatnonzero(waiting)
            values = np.concatenate([sets[i] for i in chosen] or [values[:0]])
            owners = np.repeat(chosen, sizes[chosen])
            order = np.argsort(values, kind="stable")
            values, owners, indexed = values[order], owners[order], max(left, 1)
        at = queue.pop()
        lo, hi = np.searchsorted(values, sets[at]), np.searchsorted(values, sets[at], side="right")
        n = hi - lo
        spots = np.repeat(lo - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        common = np.bincount(owners[spots], minlength=len(sets))
        hit = np.flatnonzero(waiting & (common > 0) & (100 * common >= per_cent * (sizes + sizes[at] - common)))
        waiting[hit] = False
        queue += hit.tolist()
        links += [(int(nodes[at]), int(nodes[i])) for i in hit]


def links_in_tasks(documents: DataFrame, dealt: DataFrame, shingle: int, per_cent: int) -> DataFrame:
    """(a, b): confirmed links among the nodes of each task; ``dealt`` (node, root, tasks) lists each node's tasks."""
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, hashes = shingle_sets(Words(batch.column("text")), shingle)
            edges = np.searchsorted(rows, np.arange(batch.num_rows + 1)).tolist()
            held = pa.array([np.sort(hashes[a:b]).tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("root", "tasks", "node")), held],
                                             names=["root", "tasks", "node", "hashes"])

    def link(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("hashes").to_pylist()]
        links = confirmed_links(table.column("node").to_numpy(), sets, per_cent)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    texts = documents.select(F.col("doc_id").alias("node"), "text").join(dealt, "node")
    return (texts.select("root", "tasks", "node", "text")
            .mapInArrow(sets_of, "root bigint, tasks array<bigint>, node bigint, hashes binary")
            .select("root", F.explode("tasks").alias("task"), "node", "hashes")
            .groupBy("root", "task").applyInArrow(link, "a bigint, b bigint"))


def links_in_families(documents: DataFrame, members: DataFrame, shingle: int, per_cent: int, block_shingles: int) -> DataFrame:
    """(a, b): confirmed links that connect the members (node, root, n_shingles) of each family as all its links would.

    A family whose sets don't fit one task is dealt into blocks, and its first
    block is compared with each of the others. That joins most of a family of
    copies, however large it is. Only documents outside the largest group so
    found are then compared with all blocks.
    """
    needed = F.ceil(F.sum("n_shingles") / block_shingles)
    dealt = (members.join(members.groupBy("root").agg(needed.alias("blocks")), "root")
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))))
    first = F.when(F.expr("block = 0 AND blocks > 1"), F.expr("sequence(1L, blocks - 1)")).otherwise(F.array("block"))
    links = materialize(links_in_tasks(documents, dealt.select("node", "root", first.alias("tasks")), shingle, per_cent))
    large = dealt.filter("blocks > 1")
    if large.isEmpty():
        return links
    groups = connected(links).select("node", F.col("root").alias("joined"))
    placed = large.join(groups, "node", "left").withColumn("joined", F.coalesce("joined", "node"))
    largest = (placed.groupBy("root", "joined").count()
               .groupBy("root").agg(F.max(F.struct("count", "joined"))["joined"].alias("largest")))
    outside = materialize(placed.join(largest, "root").filter("joined <> largest").select("node", "root", "n_shingles"))
    probes = outside.groupBy("root").agg(needed.alias("probes"))
    probing = outside.join(probes, "root").select("node", F.pmod(F.xxhash64("node", F.lit(1)), F.col("probes")).alias("probe"))
    # a task for every probe and block; documents outside take part as both
    tasks = F.expr("""array_union(transform(sequence(0L, probes - 1), p -> p * blocks + block),
                      if(probe IS NULL, array(), sequence(probe * blocks, (probe + 1) * blocks - 1)))""")
    again = large.join(probes, "root").join(probing, "node", "left").select("node", "root", tasks.alias("tasks"))
    return links.unionByName(links_in_tasks(documents, again, shingle, per_cent))


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, per_cent: int = SIMILARITY,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group (doc_id, text) by similarity: (doc_id, n_shingles, component_id, kept).

    Texts are compared by their distinct shingles of ``shingle`` words, A-Z taken
    as a-z. Two are linked when they share ``per_cent`` of all their shingles.
    ``component_id`` is the smallest doc_id that links lead to, and ``kept``
    marks the document that has it. A null or empty text is linked with nothing,
    nor is a row without a doc_id, which is kept. A task compares sets of about
    ``2 * block_shingles`` shingles at most; the result doesn't depend on it.
    """
    signed = materialize(signatures(documents, shingle))
    full = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # equal sets are one node, named by the smallest id
    sets = materialize(full.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))
    members = families(sets).join(sets.select("node", "n_shingles"), "node")
    joined = connected(links_in_families(documents, members, shingle, per_cent, block_shingles))
    roots = sets.select("set_a", "set_b", "node").join(joined, "node", "left").select("set_a", "set_b", F.coalesce("root", "node").alias("root"))
    linked = full.select("doc_id", "n_shingles", "set_a", "set_b").join(roots, ["set_a", "set_b"]).select("doc_id", "n_shingles", F.col("root").alias("component_id"))
    alone = signed.filter("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
