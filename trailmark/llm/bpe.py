"""Byte-level BPE encoding and decoding with a given vocabulary."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.corpus import read_documents

# What a character is: the classes that decide where a piece ends.
OTHER, LETTER, NUMBER, SPACE = range(4)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# What it is where it stands.  Of white space before a word, the last character
# stands apart: a plain space (LEAD) joins what follows, any other is alone.  An
# apostrophe may open a short form of two or three characters ('s, 're), and the
# letters after it may belong to that.
LAST, LEAD, SHORT, LONG, NEAR = range(4, 9)
# What piece is open after a character: none, a run of one class, a leading
# space, or a short form that lacks one or two letters.
NONE, IN_OTHER, IN_LETTERS, IN_NUMBERS, IN_SPACE, AFTER_LEAD, LACKS_ONE, LACKS_TWO = range(8)


def _transitions() -> np.ndarray:
    """For every kind of character, the open piece after it by the one before it."""
    after = np.empty((9, 8), np.uint8)
    for kind, state in ((OTHER, IN_OTHER), (LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (SPACE, IN_SPACE), (LAST, NONE), (LEAD, AFTER_LEAD),
                        (SHORT, LACKS_ONE), (LONG, LACKS_TWO), (NEAR, IN_LETTERS)):
        after[kind] = state
    after[[SHORT, LONG], IN_OTHER] = after[[SHORT, LONG], AFTER_LEAD] = IN_OTHER
    after[NEAR, LACKS_TWO], after[NEAR, LACKS_ONE] = LACKS_ONE, NONE
    return after


def _beginnings() -> np.ndarray:
    """For every kind of character and open piece, whether the character begins a new piece."""
    begins = np.ones((9, 8), bool)
    for kind, states in ((OTHER, (IN_OTHER, AFTER_LEAD)), (SHORT, (IN_OTHER, AFTER_LEAD)), (LONG, (IN_OTHER, AFTER_LEAD)),
                         (LETTER, (IN_LETTERS, AFTER_LEAD)), (NEAR, (IN_LETTERS, AFTER_LEAD, LACKS_ONE, LACKS_TWO)),
                         (NUMBER, (IN_NUMBERS, AFTER_LEAD)), (SPACE, (IN_SPACE,))):
        begins[kind, list(states)] = False
    return begins


# Bytes from which on merging a piece by a queue is faster.
LONG_PIECE = 500

AFTER, BEGINS = _transitions(), _beginnings()
FIXED = (AFTER == AFTER[:, :1]).all(axis=1)


@lru_cache(1)
def character_classes() -> np.ndarray:
    """Class of every code point."""
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(point))[0]
        if kind == "L" or kind == "N":
            classes[point] = LETTER if kind == "L" else NUMBER
    classes[WHITE_SPACE] = SPACE
    return classes


def open_pieces(kinds: np.ndarray) -> np.ndarray:
    """The open piece before each character and after the last.

    Each character maps the piece before it to the one after it.  Such maps
    can be composed in any grouping, so a scan that doubles its reach in each
    round finds them all; a map that no longer depends on what came before is
    finished, as most are from the start.
    """
    maps = np.concatenate([np.zeros((1, 8), np.uint8), AFTER[kinds]])
    waiting, reach = np.flatnonzero(~FIXED[kinds]) + 1, 1
    while len(waiting):
        before = maps[np.maximum(waiting - reach, 0)]
        maps[waiting] = composed = np.take_along_axis(maps[waiting], before, axis=1)
        waiting = waiting[(composed != composed[:, :1]).any(axis=1)]
        reach *= 2
    return maps[:, 0]


def piece_starts(text: str) -> np.ndarray:
    """Where the pieces of a text begin that are encoded separately: short
    forms after an apostrophe, runs of letters, digits or other characters with
    one space before them, and white space."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kinds = character_classes()[points]
    space = kinds == SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:])
    kinds[last] = np.where(points[last] == 0x20, LEAD, LAST)
    for at in np.flatnonzero(points == 0x27).tolist():
        form = text[at + 1:at + 3]
        length = 1 if form[:1] in ("s", "t", "m", "d") else 2 if form in ("re", "ve", "ll") else 0
        if length:
            kinds[at] = SHORT if length == 1 else LONG
            near = kinds[at + 1:at + 3]
            near[near == LETTER] = NEAR
    return np.flatnonzero(BEGINS[kinds, open_pieces(kinds)[:-1]])


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings by rank.

    ``encode`` gives the same ids as repeatedly joining the two neighbours
    whose union has the lowest rank, the leftmost first.
    """

    def __init__(self, ranks: dict[bytes, int], cached_pieces: int = 800_000):
        self.ranks, self.cached_pieces = ranks, cached_pieces
        self._cache: dict[str, bytes] = {}
        self._tokens: list[bytes] = []

    def __getstate__(self):
        return self.__dict__ | {"_cache": {}, "_tokens": []}

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Read lines of a token in base 64 and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))})

    @property
    def tokens(self) -> list[bytes]:
        if not self._tokens:
            self._tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
            for token, rank in self.ranks.items():
                self._tokens[rank] = token
        return self._tokens

    def encode(self, text: str) -> np.ndarray:
        starts = piece_starts(text).tolist()
        pieces = [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]
        if len(self._cache) > self.cached_pieces:
            self._cache.clear()
        cache = self._cache
        for piece in set(pieces).difference(cache):
            cache[piece] = np.array(self._merge(piece.encode()), "<u4").tobytes()
        return np.frombuffer(b"".join(map(cache.__getitem__, pieces)), "<u4")

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token begins in the UTF-8 text, and the text's length."""
        return np.concatenate([[0], np.cumsum([len(self.tokens[i]) for i in ids.tolist()], dtype=np.int64)])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def _merge(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        return self._merge_long(piece) if len(piece) > LONG_PIECE else self._merge_short(piece)

    def _merge_short(self, piece: bytes) -> list[int]:
        """Joins the best neighbours again and again; their ranks are kept in a list."""
        rank, none = self.ranks.get, len(self.ranks) + 1
        cuts = list(range(len(piece) + 1))
        ranks = [rank(piece[i:i + 2], none) for i in range(len(piece) - 1)]
        while ranks and (best := min(ranks)) != none:
            i = ranks.index(best)
            del cuts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank(piece[cuts[i]:cuts[i + 2]], none)
            if i:
                ranks[i - 1] = rank(piece[cuts[i - 1]:cuts[i + 1]], none)
        return [self.ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same with a queue, in n log n steps: neighbours wait in order of
        rank, and an entry is void once either has changed."""
        rank, n = self.ranks.get, len(piece)
        after, before, end = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, stop = heapq.heappop(queue)
            j = after[i] if end[i] else n
            if j >= n or end[j] != stop:
                continue
            end[i], end[j], after[i] = stop, 0, after[j]
            if after[i] < n:
                before[after[i]] = i
                if (r := rank(piece[i:end[after[i]]])) is not None:
                    heapq.heappush(queue, (r, i, end[after[i]]))
            if before[i] >= 0 and (r := rank(piece[before[i]:stop])) is not None:
                heapq.heappush(queue, (r, before[i], stop))
        return [self.ranks[piece[i:end[i]]] for i in range(n) if end[i]]


def encode_documents(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """``doc_id``, ``ids`` and ``offsets`` (of each token in the UTF-8 text, and
    its length) of every row; a null or empty text has no ids."""

    @F.arrow_udf("struct<ids: array<int>, offsets: array<bigint>>")
    def encoded(texts: pa.Array) -> pa.Array:
        found = [bpe.encode(x.as_py() or "") for x in texts]
        return pa.array([{"ids": ids.astype(np.int32), "offsets": bpe.offsets(ids)} for ids in found],
                        pa.struct([("ids", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int64()))]))

    return docs.select("doc_id", encoded("text").alias("e")).select("doc_id", "e.ids", "e.offsets")


def decode_documents(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``ids``."""

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        return pa.array([bpe.decode(np.array(x.as_py() or [], np.int64)).decode() for x in rows], pa.string())

    return encoded.select("doc_id", decoded("ids").alias("text"))


def encoding_digests(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Every text encoded and decoded again: ``doc_id``, ``n_tokens`` and the
    SHA-256 of the ids (32 bits each, low byte first) and of the decoded bytes."""
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "")
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def token_digests_query(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token ids of every document, as digests; the vocabulary's file is by
    default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encoding_digests(read_documents(spark, data_dir), ByteBpe.from_file(path))
