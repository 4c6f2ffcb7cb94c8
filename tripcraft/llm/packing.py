"""Documents packed into training sequences of a fixed length.

What matters for packing is how many pieces of each length there are, and there
are at most as many lengths as a sequence has places. So the packing is worked
out on that histogram, with equal sequences kept as one pattern and a count, and
the pieces then find their places in parallel by their rank among pieces of the
same length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.llm.arrow import texts
from tripcraft.llm.storage import stored
from tripcraft.llm.tokens import tokenizer_definition, word_ids

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"

Pattern = tuple[int, ...]


def fix_dominant_sets(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Take out sets that some best packing contains (Martello and Toth's reduction).

    From the longest piece down, its sequence is fixed when one choice dominates
    all others: nothing fits beside it; or a partner fills the rest exactly; or no
    two pieces fit beside it, so the longest partner is best. ``counts`` keeps
    what is left.
    """
    fixed: list[tuple[Pattern, int]] = []
    for long in sorted(counts, reverse=True):
        while counts.get(long, 0):
            room = capacity - long
            others = sorted(n for n, c in counts.items() if n <= room and c > (n == long))
            if not others:
                fixed.append(((long,), counts.pop(long)))
                break
            smallest_two = others[0] + (others[0] if counts[others[0]] - (others[0] == long) > 1 else (others[1] if len(others) > 1 else capacity))
            partner = others[-1]
            if partner != room and smallest_two <= room:
                break
            times = counts[long] // 2 if partner == long else min(counts[long], counts[partner])
            fixed.append(((long, partner), times))
            for n in (long, partner):
                counts[n] -= times
                if not counts[n]:
                    del counts[n]
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Longest first, each piece goes where it leaves the least room; equal sequences move together."""
    open_: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_ if r >= length), default=capacity)
            pattern, times = open_[room].pop() if open_.get(room) else ((), -(-left // (capacity // length)))
            if room in open_ and not open_[room]:
                del open_[room]
            each = room // length
            full = min(times, left // each)
            rest = min(left - full * each, each) if times > full else 0
            for copies, n in ((each, full), (rest, int(rest > 0)), (0, times - full - int(rest > 0))):
                if n:
                    open_[room - copies * length].append((pattern + (length,) * copies, n))
            left -= full * each + rest
    return [x for patterns in open_.values() for x in patterns if x[0]]


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns of piece lengths, and how many sequences follow each."""
    counts = {n: c for n, c in counts.items() if c}
    fixed = fix_dominant_sets(counts, capacity)
    return fixed + best_fit(counts, capacity)


def places(patterns: list[tuple[Pattern, int]]) -> dict[int, np.ndarray]:
    """Per length, rows of (first rank, first sequence, offset): pieces from that rank on take one sequence each."""
    used: dict[int, int] = defaultdict(int)
    rows: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    sequence = 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows[length].append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return {n: np.array(x, np.int64) for n, x in rows.items()}


def _kinds(docs: DataFrame, labels: tuple[str, ...]) -> str:
    return "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in labels)


def cut_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None, labels: tuple[str, ...] = ()) -> DataFrame:
    """Every document's ids in pieces of at most ``capacity``, with each piece's rank by length in its task and its document's ``labels``."""
    definition = tokenizer_definition(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_ids(definition), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows, document = [], []
            for nth, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), texts(batch.column("text")), strict=True)):
                ids = encoder.text(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    n = len(part) // 4
                    rows.append((doc_id, piece, at // 4, n, zlib.crc32(part), task, seen[n]))
                    document.append(nth)
                    seen[n] += 1
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
                own = [batch.column(c).take(pa.array(document)) for c in labels]
                yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)), *own], [*names, *labels])

    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), *labels)
    return chosen.mapInArrow(cut, PIECES + _kinds(docs, labels))


def pack_documents(docs: DataFrame, capacity: int = 4096, end_id: int = 1, tokenizer_path: str | None = None, labels: tuple[str, ...] = ()) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut. Returns one row per piece with
    its sequence and offset there, and with the document's columns named in ``labels``. A null or empty text is the end id alone;
    repeated doc_ids are packed one by one; an empty table gives no rows.
    """
    pieces = stored(cut_pieces(docs, capacity, end_id, tokenizer_path, labels), "pieces")
    by_task = pieces.groupBy("task", "length").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    # One row per length, so at most ``capacity`` rows.
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    place = places(pack_lengths(histogram, capacity))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.zeros_like(rank), np.zeros_like(rank)
            order = np.argsort(length, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
                if len(own):
                    first, start, at = place[int(length[own[0]])].T
                    k = np.searchsorted(first, rank[own], side="right") - 1
                    sequence[own], offset[own] = start[k] + rank[own] - first[k], at[k]
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset), *(batch.column(c) for c in labels)], ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *labels])

    ranked = pieces.join(bases, ["task", "length"]).withColumn("rank", F.col("base") + F.col("nth")).drop("task", "nth", "base")
    return ranked.mapInArrow(assign, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint" + _kinds(docs, labels))
