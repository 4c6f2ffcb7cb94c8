"""Vectors compressed to one byte a part, with codebooks learnt from all of them.

A vector is rounded down to whole numbers and cut into parts; each part is replaced by
the nearest entry of its codebook. The distinct parts, in lexicographic order,
are the leaves of a trie over their components. The trie is walked depth first: parts
that begin alike share the distances to all entries that their common beginning
adds up to, and only the rest is worked out leaf by leaf.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.llm.storage import remove, stored

PARTS, ENTRIES, ROUNDS = 4, 256, 4

#: Components are counted in units of 1/1024.
SCALE = 1024

#: Larger components count as this one, so that all sums fit 64 bits.
LARGEST = 2**24

#: Branches of the trie with at most so many leaves are finished together.
BRANCH = 64


def usable(vector: str | Column) -> Column:
    """False for vectors that are null or hold a null, NaN or infinite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def whole_parts(vectors: DataFrame, width: int) -> DataFrame:
    """The usable vectors with ``parts``: their components as whole numbers, ``width`` to a part."""
    vector = F.col("embedding").cast("array<double>")
    kept = vectors.select("vec_id", "label", vector.alias("embedding")).where(usable("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    filled = F.concat(whole, F.array_repeat(F.lit(0), F.lit(PARTS * width) - F.size("embedding")))
    return kept.select("vec_id", "label", filled.alias("whole")).select("vec_id", "label", F.array(*(F.slice("whole", k * width + 1, width) for k in range(PARTS))).alias("parts"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry (the first of equals) and its squared distance, both exact."""
    n, width = parts.shape
    reach = int(max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0)))
    # Doubles hold whole numbers below 2**53 exactly, and multiply much faster.
    number = np.float64 if 4 * width * reach * reach < 2**53 else np.int64
    order = np.lexsort(parts.T[::-1]) if width else np.arange(n)
    leaves, entries = parts[order].astype(number), book.astype(number)
    # Squares of each entry's components from every depth on.
    rest = np.zeros((width + 1, len(book)), number)
    rest[:-1] = np.cumsum((entries**2).T[::-1], axis=0)[::-1]
    code, distance = np.zeros(n, np.int64), np.zeros(n, np.int64)

    def finish(low: int, high: int, depth: int, shared: np.ndarray) -> None:
        left = leaves[low:high, depth:]
        total = shared + (left**2).sum(1)[:, None] - 2 * (left @ entries[:, depth:].T) + rest[depth]
        best = total.argmin(1)
        code[order[low:high]] = best
        distance[order[low:high]] = total[np.arange(high - low), best]

    branches = [(0, n, 0, np.zeros(len(book), number))]
    while branches:
        low, high, depth, shared = branches.pop()
        if high - low <= BRANCH or depth == width:
            finish(low, high, depth, shared)
            continue
        column = leaves[low:high, depth]
        bounds = np.concatenate(([0], np.flatnonzero(np.diff(column)) + 1, [high - low]))
        below = shared + (column[bounds[:-1], None] - entries[:, depth]) ** 2
        sizes = np.diff(bounds)
        large = np.flatnonzero(sizes > BRANCH)
        branches += [(low + int(bounds[k]), low + int(bounds[k + 1]), depth + 1, below[k]) for k in large]
        # Small branches between two large ones lie side by side.
        first = 0
        for k in (*large.tolist(), len(sizes)):
            if first < k:
                finish(low + int(bounds[first]), low + int(bounds[k]), depth + 1, np.repeat(below[first:k], sizes[first:k], axis=0))
            first = k + 1
    return code, distance


def learn_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of whole numbers, by part, entry and place, from all usable ``vectors`` (vec_id, label, embedding).

    They start as the parts of the 256 vectors with the smallest vec_ids (fewer
    vectors make fewer entries). Each round moves every entry to the mean, rounded down, of the
    parts that are nearest to it. The driver holds the codebooks alone: 256
    numbers for each component of a vector.
    """
    longest = vectors.select(F.size(F.when(usable(F.col("embedding").cast("array<double>")), F.col("embedding"))).alias("n")).agg(F.max("n")).first()[0]
    width = -(-max(longest or 0, 0) // PARTS)
    parts = whole_parts(vectors, width)
    first = parts.orderBy("vec_id", "parts").limit(ENTRIES).select("parts").collect()
    books = np.array([row["parts"] for row in first], np.int64).reshape(len(first), PARTS, width).transpose(1, 0, 2)
    if not books.size:
        return books
    exploded = parts.select(F.posexplode("parts").alias("part", "values"))
    distinct = stored(exploded.groupBy("part", "values").count().sortWithinPartitions("part", "values"), "vector-parts")
    for _ in range(rounds):
        books = _moved(distinct, books)
    remove(distinct)
    return books


def _moved(distinct: DataFrame, books: np.ndarray) -> np.ndarray:
    width = books.shape[2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, used = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            part, count = (batch.column(c).to_numpy() for c in ("part", "count"))
            values = _matrix(batch.column("values"), width)
            for k in np.unique(part):
                own = part == k
                code, _ = nearest_entries(values[own], books[k])
                np.add.at(total[k], code, values[own] * count[own, None])
                np.add.at(used[k], code, count[own])
        part, entry = np.nonzero(used)
        columns = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(used[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "used", "total"])

    each = distinct.mapInArrow(sums, "part int, entry int, used bigint, total array<bigint>")
    by_place = each.select("part", "entry", "used", F.posexplode("total").alias("place", "total")).groupBy("part", "entry", "place").agg(F.sum("used").alias("used"), F.sum("total").alias("total"))
    rows = by_place.toArrow()
    part, entry, place, used, total = (rows.column(c).to_numpy() for c in ("part", "entry", "place", "used", "total"))
    moved = books.copy()
    moved[part, entry, place] = total // used
    return moved


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Every usable vector's ``code`` (one entry a part, as two hex digits each) and ``error``, its squared distance from it.

    Vectors that are null or hold a null or non-finite component are left out;
    shorter ones than the codebooks' count as filled with zeros. Repeated rows and vec_ids each keep
    their row; an empty table gives no rows.
    """
    width = books.shape[2]
    schema = T.StructType([*(vectors.schema[c] for c in ("vec_id", "label")), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = _matrix(batch.column("parts").flatten(), width).reshape(-1, PARTS, width)
            found = [nearest_entries(whole[:, k], books[k]) for k in range(PARTS)]
            codes = np.stack([code for code, _ in found], 1).astype(np.uint8)
            columns = [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(sum(distance for _, distance in found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return whole_parts(vectors, width).mapInArrow(encode, schema)


def decode_vector(code: str, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([books[k][entry] for k, entry in enumerate(bytes.fromhex(code))]) / SCALE


def codebooks_sha256(books: np.ndarray) -> str:
    """Checksum of all numbers of the codebooks, written out in order."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the error of all vectors with the same label; those without one count together.

    The sums are joined back, so that a label of many vectors stays spread over tasks.
    """
    coded = stored(coded, "vector-codes")
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, coded["label"].eqNullSafe(sums["of_label"])).drop("of_label")
