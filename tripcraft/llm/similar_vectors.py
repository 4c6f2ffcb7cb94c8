"""Near-duplicate vectors, by an epsilon grid order join.

Vectors of length one are close exactly when their cosine is high. They are put
in the order of a grid, with cells as wide as the greatest distance of a link, on
the axes along which they vary most. Stretches of that order become blocks; only
blocks whose boxes come near each other are joined, and a join splits both sides
again and skips the halves that lie apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.components import components
from tripcraft.llm.storage import stored

#: Leading axes of the grid, vectors in a block, and vectors that are compared without splitting again.
AXES, BLOCK, DENSE = 6, 2048, 256


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of doubles; shorter vectors end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def main_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The axes along which all vectors vary most; one small matrix reaches the driver."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = np.hstack([_unit(_matrix(batch.column("embedding"), width)), np.ones((batch.num_rows, 1))])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["place", "value"])

    sums = vectors.select("embedding").mapInArrow(moments, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros((width + 1) ** 2)
    for row in sums.collect():
        total[row["place"]] = row["value"]
    total = total.reshape(width + 1, width + 1) / max(1.0, total[-1])
    _, axes = np.linalg.eigh(total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]))
    return axes[:, ::-1][:, :AXES]


def _join(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, least: float, same: bool, near: np.ndarray, first: int = 0, second: int = 0) -> None:
    """Mark in ``near`` the pairs of rows with a cosine of ``least`` or more; ``same`` joins a block with itself."""
    reach = np.sqrt(2 - 2 * least) + 1e-9
    if np.any(at_a.min(axis=0) > at_b.max(axis=0) + reach) or np.any(at_b.min(axis=0) > at_a.max(axis=0) + reach):
        return
    if max(len(a), len(b)) <= DENSE:
        near[first : first + len(a), second : second + len(b)] = a @ b.T >= least
        return
    i, j = -(-len(a) // 2), -(-len(b) // 2)
    for x, left in ((0, slice(0, i)), (i, slice(i, None))):
        for y, right in ((0, slice(0, j)), (j, slice(j, None))):
            if len(a[left]) and len(b[right]) and not (same and y > x):
                _join(a[left], b[right], at_a[left], at_b[right], least, same and x == y, near, first + x, second + y)


def _groups(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that it reaches."""
    group = np.full(len(near), -1)
    for start in range(len(near)):
        if group[start] < 0:
            edge = np.array([start])
            while len(edge):
                group[edge] = start
                edge = np.flatnonzero(near[edge].any(axis=0) & (group < 0))
    return group


def link_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links and groups of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id.

    Two vectors are linked when they have the same label and a cosine of ``least``
    or more. A vector that is null, zero, or holds a null or non-finite number, and
    one without a label, has no links and is its own group. Equal vectors are
    compared once. A shorter vector counts as followed by zeros. vec_ids must be
    unique.
    """
    usable = F.col("label").isNotNull() & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    alike = vectors.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = stored(alike, "vector-classes")
    width = classes.agg(F.max(F.size("embedding"))).first()[0] or 1
    axes = main_axes(classes, width)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = np.sqrt(2 - 2 * least)
        for batch in batches:
            cells = np.floor(_unit(_matrix(batch.column("embedding"), width)) @ axes / cell).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c) for c in cells.T)], [*batch.schema.names, *(f"c{k}" for k in range(cells.shape[1]))])

    cells = [f"c{k}" for k in range(axes.shape[1])]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in classes.schema)
    order = ["label", *cells, "first_id"]
    placed = stored(classes.mapInArrow(place, f"{kinds}, " + ", ".join(f"{c} int" for c in cells)), "vector-cells")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, block, held = TaskContext.get().partitionId(), 0, []

        def closed(rows: pa.Table) -> pa.RecordBatch:
            unit = _unit(_matrix(rows["embedding"].combine_chunks(), width))
            at = unit @ axes
            row = {"block": (task << 32) + block, "label": rows["label"][0].as_py(), "low": at.min(axis=0).tolist(), "high": at.max(axis=0).tolist(), "ids": rows["first_id"].to_pylist(), "copies": rows["copies"].to_pylist(), "unit": unit.tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([("block", pa.int64()), ("label", rows.schema.field("label").type), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())), ("ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())), ("unit", pa.binary())]))

        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held)
            label = rows["label"].to_numpy()
            edges = np.append(np.flatnonzero(label[1:] != label[:-1]) + 1, len(label))
            start = 0
            for edge in edges.tolist():
                # The last block may go on in the next batch.
                while edge - start > BLOCK or (start < edge < len(label)):
                    yield closed(rows.slice(start, min(BLOCK, edge - start)))
                    start, block = min(edge, start + BLOCK), block + 1
            held = rows.slice(start).to_batches()
        if held:
            yield closed(pa.Table.from_batches(held))

    kind = classes.schema["label"].dataType.simpleString()
    schema = f"block bigint, label {kind}, low array<double>, high array<double>, ids array<bigint>, copies array<bigint>, unit binary"
    blocks = stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).select("label", "embedding", "first_id", "copies").mapInArrow(cut, schema), "vector-blocks")

    reach = float(np.sqrt(2 - 2 * least)) + 1e-9
    boxes = blocks.select("label", "block", "low", "high")
    others = boxes.select("label", F.col("block").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    apart = [(F.col("low")[k] > F.col("other_high")[k] + reach) | (F.col("other_low")[k] > F.col("high")[k] + reach) for k in range(axes.shape[1])]
    pairs = boxes.join(others, "label").where("other <= block")
    for condition in apart:
        pairs = pairs.where(~condition)
    left = blocks.select("block", "ids", "copies", "unit")
    right = blocks.select(F.col("block").alias("other"), F.col("ids").alias("other_ids"), F.col("copies").alias("other_copies"), F.col("unit").alias("other_unit"))
    joined = pairs.select("block", "other").join(left, "block").join(right, "other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k] for c in batch.schema.names}
                a, b = (np.frombuffer(row[c].as_buffer(), np.float64).reshape(-1, width) for c in ("unit", "other_unit"))
                ids, other_ids, copies, other_copies = (row[c].values.to_numpy() for c in ("ids", "other_ids", "copies", "other_copies"))
                same = row["block"].as_py() == row["other"].as_py()
                near = np.zeros((len(a), len(b)), bool)
                _join(a, b, a @ axes, b @ axes, least, same, near)
                if same:
                    near |= near.T
                    np.fill_diagonal(near, True)
                    n = near @ copies - 1
                    whole = near
                else:
                    n = np.concatenate([near @ other_copies, copies @ near])
                    ids = np.concatenate([ids, other_ids])
                    whole = np.zeros((len(ids), len(ids)), bool)
                    whole[: len(a), len(a) :] = near
                    whole |= whole.T
                linked = np.flatnonzero(n > 0)
                # A link to the first vector of its group stands for all links of a vector here.
                first = linked[_groups(whole[np.ix_(linked, linked)])] if len(linked) else linked
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[first]), pa.array(n[linked].astype(np.int64))], ["a", "b", "n"])

    found = stored(joined.mapInArrow(compare, "a bigint, b bigint, n bigint"), "vector-links")
    totals = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n_links"))
    groups = components(found.select("a", "b")).withColumnRenamed("id", "first_id")
    members = vectors.join(classes, ["label", "embedding"], "left").select("vec_id", "first_id")
    return (
        members.join(totals, "first_id", "left")
        .join(groups, "first_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "first_id", "vec_id").alias("component_id"))
    )
