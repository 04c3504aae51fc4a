"""Token ids of whole texts, by the ``tokenizers`` library, with a cache of pieces.

Tokenizers first part a text where white space begins, and between letters and
punctuation, and never merge over such a place. So a text may be cut there, and a
piece that occurs again is looked up instead of being merged anew. The ids are
those of one call over the whole text. Pieces are told apart by 64-bit hashes.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from loanlens.llm.words import CODES, SPACE, span_hashes, text_bytes

CACHED_PIECES = 4_000_000
# Text encoded at once, so that a look through the cache serves many words.
TEXT_BYTES = 2 << 20
JOINED = 100

ALPHANUMERIC = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
CLOSING = np.isin(np.arange(256), list(b".,;:!?"))
# The last bytes of white space beyond ASCII, and control characters that some count as white space.
ODD_SPACE = np.array([0x1C, 0x1D, 0x1E, 0x1F, 0xC285, 0xC2A0, 0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer's definition (a few MB, whatever the data) to the executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def odd_space_ends(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends at each place is white space of an odd kind; bytes before the data count as zero."""
    one, two, three = (np.where(at >= k, data[at - k], 0).astype(np.int64) for k in range(3))
    size = np.where(one < 128, 0, np.where(two >= 0xC0, 1, 2))
    return np.isin(one | np.where(size > 0, two << 8, 0) | np.where(size > 1, three << 16, 0), ODD_SPACE)


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places at which texts can be cut without a change to their tokens, the beginning of each text included."""
    n = len(data)
    space = SPACE[data]
    begins = np.zeros(n + 1, dtype=bool)
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1  # where white space begins
    begins[at[~odd_space_ends(data, at - 1)]] = True
    at = np.flatnonzero(CLOSING[data[1:]] & (ALPHANUMERIC[data[:-1]])) + 1
    begins[at] = True
    # a line break by itself is a token of its own
    at = np.flatnonzero((data[1:-1] == 10) & ~space[:-2] & ~space[2:]) + 1
    plain = at[begins[at] & ALPHANUMERIC[data[at + 1]]]
    begins[plain + 1] = True
    begins[bounds] = True
    begins[n] = False
    return np.flatnonzero(begins)


class WordCache:
    """Encodes texts; each distinct piece of text is merged once while it stays in the cache."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.clear()
        #: joints that pieces can be strung together with, and the ids that they give
        self.joints = {mark: self.merge([mark])[0].tolist() for mark in (" |", "\n|\n")}

    def clear(self) -> None:
        self.hashes, self.ids = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype="<u4")
        self.first, self.size = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def merge(self, pieces: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, dtype="<u4") for found in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def merge_all(self, pieces: list[str]) -> list[np.ndarray]:
        """Ids of each piece. Pieces without inner white space go many to a call, told apart by the bars between them."""
        out: list[np.ndarray] = [self.ids[:0]] * len(pieces)
        kinds: dict[str | None, list[int]] = {" |": [], "\n|\n": [], None: []}
        for i, piece in enumerate(pieces):
            bare = piece[1:] if piece[0] == " " else piece
            mark = " |" if piece[0] == " " else "\n|\n"
            kinds[mark if bare and "|" not in bare and bare.split() == [bare] else None].append(i)
        for mark, chosen in kinds.items():
            if mark is None:
                for i, ids in zip(chosen, self.merge([pieces[i] for i in chosen])):
                    out[i] = ids
                continue
            joint = self.joints[mark]
            bar, before = self.bar(joint)
            groups = [chosen[lo:lo + JOINED] for lo in range(0, len(chosen), JOINED)]
            for group, ids in zip(groups, self.merge([mark.join([pieces[i] for i in group]) for group in groups])):
                at = np.flatnonzero(ids == bar)
                lo, hi = np.append(0, at + len(joint) - before), np.append(at - before, len(ids))
                for i, a, b in zip(group, lo.tolist(), hi.tolist()):
                    out[i] = ids[a:b]
        return out

    def bar(self, joint: list[int]) -> tuple[int, int]:
        """The id of a joint's bar, and the number of ids before it."""
        return joint[len(joint) // 2], len(joint) // 2

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for a null text."""
        bounds, data = text_bytes(texts)
        if not len(data):
            return [b""] * len(texts)
        starts = piece_starts(data, bounds)
        ends = np.append(starts[1:], len(data))
        coded = pa.array(span_hashes(CODES[data], starts, ends)).dictionary_encode()
        which, found = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        if len(self.hashes) > CACHED_PIECES:
            self.clear()
        at = np.searchsorted(self.hashes, found)
        new = np.flatnonzero(self.hashes[np.minimum(at, len(self.hashes) - 1)] != found) if len(self.hashes) else np.arange(len(found))
        if len(new):
            example = np.empty(len(found), dtype=np.int64)
            example[which[::-1]] = np.arange(len(which))[::-1]
            body, chosen = data.tobytes(), example[new]
            ids = self.merge_all([body[a:b].decode() for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist())])
            order = np.argsort(found[new])
            size = np.array([len(i) for i in ids], dtype=np.int64)
            first = len(self.ids) + np.cumsum(size) - size
            place = at[new][order]
            self.hashes = np.insert(self.hashes, place, found[new][order])
            self.first, self.size = np.insert(self.first, place, first[order]), np.insert(self.size, place, size[order])
            self.ids = np.concatenate([self.ids, *ids])
            at = np.searchsorted(self.hashes, found)
        size = self.size[at][which]
        upto = np.append(0, np.cumsum(size))
        out = self.ids[np.arange(upto[-1]) + np.repeat(self.first[at][which] - upto[:-1], size)]
        edges = upto[np.searchsorted(starts, bounds)]
        return [out[a:b].tobytes() for a, b in zip(edges.tolist(), edges[1:].tolist())]


_caches: dict[int, WordCache] = {}


def cache_for(definition: Broadcast) -> WordCache:
    """This worker's cache for a shared tokenizer, kept from task to task."""
    text = definition.value
    key = hash(text)
    if key not in _caches:
        _caches.clear()
        _caches[key] = WordCache(text)
    return _caches[key]
