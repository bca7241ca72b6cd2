"""Packing tokenised documents into training windows of near-equal fill.

Pieces are balanced over windows by the differencing method of Karmarkar and Karp: every piece
starts as a partition of its own with one filled window; the two partitions of largest
imbalance are merged, the fullest windows of one with the emptiest of the other, until one is
left. When its largest window exceeds the capacity, the same pieces are dealt over one window
more.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.llm.tokens import ID_BYTES, encode_column, read_tokenizer
from sensorcast.sources.tables import table_path

WINDOW_TOKENS = 4096
END_ID = 2
# Pieces balanced together, and the longest piece: with several pieces in each window the
# windows of a lot come out within a few tokens of each other.
LOT_PIECES = 1024
PIECE_TOKENS = 512
# Tokens that a lot leaves free in each window for the imbalance that remains.
SLACK_TOKENS = 8


def difference(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """The window of each piece after multiway differencing, and the fullest window's size."""
    n = len(sizes)
    left, right, top = np.zeros(2 * n, np.int64), np.zeros(2 * n, np.int64), n
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], nodes[0] = size, i
        heap.append((-size if windows > 1 else 0, i, sums, nodes))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, sums, nodes = heapq.heappop(heap)
        _, _, other, others = heap[0]
        # Sums are in descending order, so the other's reverse has its emptiest windows first.
        sums, others = sums + other[::-1], others[::-1]
        both = np.flatnonzero((nodes >= 0) & (others >= 0))
        merged = np.maximum(nodes, others)
        new = np.arange(top, top + len(both))
        left[new], right[new], merged[both] = nodes[both], others[both], new
        top += len(both)
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        sums -= sums[-1]
        heapq.heapreplace(heap, (-int(sums[0]), tie, sums, merged[order]))
    owner = np.zeros(2 * n, np.int64)
    roots = heap[0][3]
    owner[roots[roots >= 0]] = np.flatnonzero(roots >= 0)
    for node in range(top - 1, n - 1, -1):
        owner[left[node]] = owner[right[node]] = owner[node]
    return owner[:n], int(np.bincount(owner[:n], sizes).max())


def balance(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece, with as few windows as the method fits into ``capacity``."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        owner, largest = difference(sizes, windows)
        if largest <= capacity:
            return owner
        windows += 1


@dataclass
class Piece:
    """A run of one document's ids: ``tokens`` holds them as unsigned 32-bit integers."""
    key: Any
    start: int
    tokens: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.tokens) // ID_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The first ``at`` tokens, and the rest."""
        return (replace(self, tokens=self.tokens[:at * ID_BYTES]),
                replace(self, start=self.start + at, tokens=self.tokens[at * ID_BYTES:]))


FIELDS = [T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
          T.StructField("tokens", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
          T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]


class Packer:
    """Packs the documents of one task, lot by lot."""

    def __init__(self, names: list[str], key_type: pa.DataType, capacity: int):
        self.names, self.key_type, self.capacity = names, key_type, capacity
        self.next_id = TaskContext.get().partitionId() << 40
        self.waiting: list[Piece] = []
        self.whole: list[Piece] = []

    def add(self, piece: Piece) -> None:
        """Take a document: windows that it fills alone at once, the rest in pieces."""
        while piece.length >= self.capacity:
            window, piece = piece.cut(self.capacity)
            self.whole.append(window)
        while piece.length:
            part, piece = piece.cut(PIECE_TOKENS)
            self.waiting.append(part)

    def close(self, last: bool = False) -> pa.RecordBatch:
        """Deal the waiting pieces over windows; unless it is the last lot, what would leave a
        window partly empty waits for the next one."""
        pieces, self.waiting = self.waiting, []
        room = max(1, self.capacity - SLACK_TOKENS)
        spare = sum(p.length for p in pieces) % room
        while spare and not last:
            part = pieces.pop()
            if part.length > spare:
                kept, part = part.cut(part.length - spare)
                pieces.append(kept)
            spare -= part.length
            self.waiting.append(part)
        owner = (balance(np.array([p.length for p in pieces]), self.capacity) if pieces
                 else np.zeros(0, np.int64))
        order = np.argsort(owner, kind="stable")
        windows = np.concatenate([owner[order], np.arange(len(self.whole)) + len(set(owner))])
        windows = np.unique(windows, return_inverse=True)[1] if len(windows) else windows
        rows = [pieces[i] for i in order] + self.whole
        sizes = np.array([p.length for p in rows], np.int64)
        before = np.cumsum(sizes) - sizes
        offsets = before - before[np.searchsorted(windows, windows)]
        batch = pa.RecordBatch.from_arrays(
            [pa.array([p.key for p in rows], self.key_type),
             pa.array([p.start for p in rows], pa.int64()), pa.array(sizes, pa.int64()),
             pa.array([p.tokens for p in rows], pa.binary()),
             pa.array([p.doc_tokens for p in rows], pa.int64()),
             pa.array(windows + self.next_id, pa.int64()), pa.array(offsets, pa.int64())], self.names)
        self.next_id += int(windows.max(initial=-1)) + 1
        self.whole = []
        return batch


def pack(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text",
         capacity: int = WINDOW_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Encode every text, add ``end_id``, and pack the ids into windows of ``capacity`` tokens.

    Returns one row for each piece: ``key``, ``start`` (ids of its document before it),
    ``length``, ``tokens`` (the ids as unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that window. Null and empty texts consist of the end id;
    repeated rows are packed as often as they occur; an empty table gives no rows. Every task
    packs its own input in lots of bounded size, so no rows are shuffled and no key or source
    can gather in one place; only a task's last window can be partly empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = T.StructType([docs.schema[key], *FIELDS])
    names = ["key", *schema.fieldNames()[1:]]
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches):
        packer = None
        for batch in batches:
            packer = packer or Packer(names, batch.schema.types[0], capacity)
            for row, ids in zip(batch.column(0), encode_column(batch.column(1), shared.value),
                                strict=True):
                packer.add(Piece(row.as_py(), 0, ids + end, len(ids) // ID_BYTES + 1))
                if len(packer.waiting) + len(packer.whole) >= LOT_PIECES:
                    yield packer.close()
        if packer:
            yield packer.close(last=True)

    out = T.StructType([T.StructField("key", schema[0].dataType), *FIELDS])
    return docs.select(key, text).mapInArrow(run, out).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into windows of 4096 tokens, with a checksum of each piece."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    pieces = pack(docs, read_tokenizer("word_bpe_49k.json", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
