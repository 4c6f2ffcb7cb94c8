"""Documents packed into training sequences by how many of a length fit side by side.

A document belongs to the class of its reciprocal capacity: class k holds the
lengths of which k, but not k + 1, fit into a sequence. A sequence takes exactly k
documents of class k, so every task fills its own sequences while it reads, without
knowing the lengths elsewhere: nothing is shuffled or counted first. What a
sequence has left over is filled with tokens of documents that are cut anyway, since
they are longer than a sequence, or else of a sequence that is taken apart.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.arrow import texts
from tripcraft.llm.tokens import tokenizer_definition, word_ids

#: Sequences of a task that may wait for tokens to fill them; beyond that one is taken apart for the others.
WAITING = 64

#: A task numbers its sequences from its own multiple of this.
SEQUENCES_PER_TASK = 2**33

COLUMNS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}

#: doc_id, tokens of the whole document, first and end token of the piece, all ids as bytes.
Piece = tuple[int | None, int, int, int, bytes]


def size(pieces: list[Piece]) -> int:
    return sum(end - start for _, _, start, end, _ in pieces)


class HarmonicPacker:
    """One task's sequences. ``filled`` collects the complete ones as lists of pieces."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.classes: dict[int, list[Piece]] = {}
        self.waiting: list[list[Piece]] = []
        self.spare: deque[Piece] = deque()
        self.spare_tokens = 0
        self.filled: list[list[Piece]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        n = len(ids) // 4
        document = (doc_id, n, 0, n, ids)
        if n > self.capacity:
            self._set_aside([document])
        else:
            count = self.capacity // n
            group = self.classes.setdefault(count, [])
            group.append(document)
            if len(group) == count:
                self.waiting.append(self.classes.pop(count))
        self._fill()

    def _set_aside(self, pieces: list[Piece]) -> None:
        self.spare.extend(pieces)
        self.spare_tokens += size(pieces)

    def _take(self, n: int) -> list[Piece]:
        """``n`` spare tokens, in as few pieces as they come."""
        taken = []
        self.spare_tokens -= n
        while n:
            doc_id, tokens, start, end, ids = self.spare.popleft()
            cut = min(end, start + n)
            taken.append((doc_id, tokens, start, cut, ids))
            if cut < end:
                self.spare.appendleft((doc_id, tokens, cut, end, ids))
            n -= cut - start
        return taken

    def _fill(self) -> None:
        while self.waiting and (room := self.capacity - size(self.waiting[-1])) <= self.spare_tokens:
            self.filled.append(self.waiting.pop() + self._take(room))
            if not self.waiting:
                break
        # Beyond what the next sequence can need, spare tokens make sequences of their own.
        while self.spare_tokens >= 2 * self.capacity:
            self.filled.append(self._take(self.capacity))
        if len(self.waiting) > WAITING:
            # The one with the fewest documents: those are the longest, so the fewest cuts follow.
            fewest = min(range(len(self.waiting)), key=lambda k: len(self.waiting[k]))
            self._set_aside(self.waiting.pop(fewest))
            self._fill()

    def finish(self) -> None:
        """Fill the sequences that are left with each other; the last tokens go into sequences of powers of two."""
        left = sorted([*self.waiting, *self.classes.values()], key=size)
        self.waiting, self.classes = [], {}
        while left:
            group = left.pop()
            room = self.capacity - size(group)
            while self.spare_tokens < room and left:
                self._set_aside(left.pop(0))
            if self.spare_tokens < room:
                self._set_aside(group)
            else:
                self.filled.append(group + self._take(room))
        while self.spare_tokens:
            self.filled.append(self._take(min(self.capacity, 1 << (self.spare_tokens.bit_length() - 1))))


def pack_by_class(docs: DataFrame, capacity: int = 4096, end_id: int = 2, tokenizer_path: str | None = None) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of ``capacity`` tokens, a power of two.

    Returns one row per piece: doc_id, start (its document's tokens before it), length,
    checksum of its ids, doc_tokens, sequence_id and offset there. All sequences are
    full but for a few at the end of each task, whose lengths are powers of two, so none needs
    padding. A null or empty text is the end id alone; a text longer than a
    sequence is cut, however long; repeated and null doc_ids are packed one by one; an
    empty table gives no rows. Other columns are ignored.
    """
    if capacity & (capacity - 1):
        raise ValueError(f"capacity {capacity} is no power of two")
    definition = tokenizer_definition(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_ids(definition), HarmonicPacker(capacity)
        sequence = TaskContext.get().partitionId() * SEQUENCES_PER_TASK

        def rows() -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in packer.filled:
                offset = 0
                for doc_id, tokens, first, stop, ids in pieces:
                    out.append((doc_id, first, stop - first, zlib.crc32(memoryview(ids)[4 * first : 4 * stop]), tokens, sequence, offset))
                    offset += stop - first
                sequence += 1
            packer.filled = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), COLUMNS.values(), strict=True)], list(COLUMNS))

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text")), strict=True):
                packer.add(doc_id, encoder.text(text) + end)
            if packer.filled:
                yield rows()
        packer.finish()
        if packer.filled:
            yield rows()

    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(pack, ", ".join(f"{name} bigint" for name in COLUMNS))
