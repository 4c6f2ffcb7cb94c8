"""Near-duplicate texts, by SuperMinHash signatures and confirmed on full shingle sets.

In a SuperMinHash signature each element takes part with a random permutation of
the places, one place a step, so the places' minima depend on each other and vary
less than with independent hashes; once every place is filled below the current
step, later steps cannot change anything and are left out. Bands of the signature
bring similar texts together. Every text of a band's bucket is compared with a
common partner, which joins most of the similar ones. Where a bucket still holds
several groups, the signatures of texts in different groups are laid side by side,
in blocks of bounded size, and only pairs that agree in enough places go on to the
comparison of full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.components import components
from tripcraft.llm.hashing import LOWER, chunks, fingerprints, mix, running_sum, word_bounds
from tripcraft.llm.storage import stored

#: Words of a shingle; places of a signature, and those of a band.
SHINGLE, PLACES, BAND = 5, 128, 4

#: Bytes of text whose shingles are worked on at once; each takes tens of bytes of memory for every byte of text.
CHUNK = 500_000

#: Row groups of stored texts are about this large, so that many tasks can read one file and none holds much of it.
ROW_GROUP = {"parquet.block.size": 8 << 20}

#: Size of a bucket's parts, in shingles, where each text also counts as TEXT of them.
BLOCK, TEXT = 500_000, 1000

#: How much less than the least similarity two signatures may agree: five standard deviations of the estimate.
LEEWAY = 0.19

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOW48 = np.uint64((1 << 48) - 1)


def shingles(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """48-bit fingerprints of each text's distinct shingles in ascending order, and how many come before each text.

    A text of fewer words has them all as its one shingle.
    """
    data = LOWER[data]
    starts, ends, before = word_bounds(_IS_WORD[data], places)
    words = np.append(fingerprints(running_sum(data), starts, ends), np.zeros(SHINGLE, np.uint64))
    n_words = np.diff(before)
    n = np.where(n_words > 0, np.maximum(n_words - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + before[text]
    value = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        # A place behind the text's last word counts as an empty word.
        value = mix(value + np.where(at + k < before[text + 1], words[at + k], np.uint64(k)))
    keyed = np.unique((text.astype(np.uint64) << np.uint64(48)) | (value & _LOW48))
    return keyed & _LOW48, np.searchsorted(keyed >> np.uint64(48), np.arange(len(n) + 1))


def signatures(elements: np.ndarray, before: np.ndarray) -> np.ndarray:
    """SuperMinHash signature of each set, one row each; an empty set has infinite places."""
    n_sets = len(before) - 1
    out = np.full(n_sets * PLACES, np.inf)
    owner = np.repeat(np.arange(n_sets), np.diff(before))
    element = elements
    order = np.zeros((0, PLACES), np.uint8)
    for step in range(PLACES):
        if step:
            # A place above the step can still change; the others' sets are done.
            open_ = (out.reshape(n_sets, PLACES).max(axis=1) > step)[owner]
            if not open_.any():
                break
            owner, element = owner[open_], element[open_]
        if step == 1:
            # The first step's permutations are kept only for sets that go on.
            order = np.tile(np.arange(PLACES, dtype=np.uint8), (len(element), 1))
            swapped = (mix(element ^ np.uint64(0x5EED)) % np.uint64(PLACES)).astype(np.int64)
            order[np.arange(len(element)), swapped] = 0
        elif step > 1 and not open_.all():
            order = order[open_]
        drawn = mix(element + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        if step == 0:
            place = (mix(element ^ np.uint64(0x5EED)) % np.uint64(PLACES)).astype(np.int64)
        else:
            row = np.arange(len(element))
            chosen = step + (mix(drawn) % np.uint64(PLACES - step)).astype(np.int64)
            place = order[row, chosen].astype(np.int64)
            order[row, chosen] = order[:, step]
        np.minimum.at(out, owner * PLACES + place, step + drawn / 2.0**64)
    return out.reshape(n_sets, PLACES)


def _summaries(docs: DataFrame) -> DataFrame:
    """Per text: n_shingles, two sums that name its set, its bands, and a byte for each place of its signature."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, places in chunks(batch, limit=CHUNK):
                elements, before = shingles(data, places)
                signature = signatures(elements, before).view(np.uint64)
                codes = pa.array([row.tobytes() for row in mix(signature).astype(np.uint8)], pa.binary())
                values = signature.reshape(end - first, -1, BAND)
                bands = np.zeros(values.shape[:2], np.uint64) + np.arange(values.shape[1], dtype=np.uint64)
                for k in range(BAND):
                    bands = mix(bands + values[:, :, k])
                n = np.diff(before)
                sums = [np.append(np.uint64(0), np.cumsum(mix(elements + np.uint64(k)))) for k in (1, 2)]
                names = [(s[before[1:]] - s[before[:-1]]).view(np.int64) for s in sums]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, bands.shape[1]), pa.int32()), pa.array(bands.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:end], pa.array(n), pa.array(names[0]), pa.array(names[1]), lists, codes], ["doc_id", "n_shingles", "s1", "s2", "bands", "codes"])

    return docs.mapInArrow(summarise, "doc_id bigint, n_shingles bigint, s1 bigint, s2 bigint, bands array<bigint>, codes binary")


def _sets(docs: DataFrame) -> DataFrame:
    """Per text, its shingles as little-endian 64-bit numbers in ascending order."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, places in chunks(batch, limit=CHUNK):
                elements, before = shingles(data, places)
                own = [elements[a:b].tobytes() for a, b in zip(before[:-1], before[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:end], pa.array(own, pa.binary())], ["doc_id", "elements"])

    return docs.mapInArrow(collect, "doc_id bigint, elements binary")


def _common(x: np.ndarray, y: np.ndarray) -> int:
    """Size of the intersection of two sets."""
    both = np.sort(np.concatenate([x, y]))
    return int(np.count_nonzero(both[1:] == both[:-1]))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have at least ``percent`` of their union in common."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                common = _common(x, y)
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            keep = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(keep) for c in ("a", "b")], ["a", "b"])

    with_b = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("right")), "b")
    with_both = with_b.join(sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("left")), "a")
    return with_both.select("a", "b", "left", "right").mapInArrow(compare, "a bigint, b bigint")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``block``, one block at a time."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        held += [batch] if batch else []
        if held:
            rows = pa.Table.from_batches(held)
            block = rows["block"].to_numpy()
            edges = np.flatnonzero(np.append(True, block[1:] != block[:-1])).tolist()
            for start, end in pairwise(edges):
                yield rows.slice(start, end - start)
            # The last block may go on in the next batch.
            rest = rows.slice(edges[-1])
            held = rest.to_batches()
            if not batch:
                yield rest


def _agreeing(rows: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a block with those behind it, of another group, whose signatures agree about as much as similar texts' do."""
    part, sizes, groups = (rows[c].to_numpy() for c in ("part", "n_shingles", "component_id"))
    codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint8).reshape(-1, PLACES)
    two_parts = (part != part[0]).any()
    for k in range(len(part) - 1):
        n = sizes[k + 1 :]
        likely = (groups[k + 1 :] != groups[k]) & (100 * np.minimum(n, sizes[k]) >= percent * np.maximum(n, sizes[k]))
        if two_parts:
            likely &= part[k + 1 :] != part[k]
        others = np.flatnonzero(likely) + k + 1
        others = others[np.count_nonzero(codes[others] == codes[k], axis=1) >= PLACES * (percent / 100 - LEEWAY)]
        if len(others):
            yield k, others


def _links_between_groups(texts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the groups of each bucket; ``texts`` has the buckets' rows with their groups.

    A bucket is cut into parts of bounded size, and each two parts meet in a block
    of their own. Signatures are compared first; only texts that agree with one of
    another group bring their full sets to the block. A block returns no more links
    than it has groups.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            chosen = np.zeros(len(rows), bool)
            for k, others in _agreeing(rows, percent):
                chosen[k] = chosen[others] = True
            if chosen.any():
                yield from rows.filter(pa.array(chosen)).to_batches()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            ids, group = rows["doc_id"].to_numpy(), rows["component_id"].to_numpy().copy()
            elements = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows["elements"]]
            found = []
            for k, others in _agreeing(rows, percent):
                for other in others.tolist():
                    if group[k] != group[other]:
                        common = _common(elements[k], elements[other])
                        if 100 * common >= percent * (len(elements[k]) + len(elements[other]) - common):
                            found.append((ids[k], ids[other]))
                            group[group == group[other]] = group[k]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])

    parts = F.ceil(F.col("weight") / BLOCK)
    placed = texts.withColumn("part", F.pmod(F.xxhash64("doc_id"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
    blocks = placed.withColumn("block", F.xxhash64("band", "bucket", F.least("part", "other"), F.greatest("part", "other")))
    kinds = "block bigint, part bigint, doc_id bigint, n_shingles bigint, component_id bigint, codes binary"
    dealt = blocks.select("block", "part", "doc_id", "n_shingles", "component_id", "codes").repartition("block").sortWithinPartitions("block")
    chosen = stored(dealt.mapInArrow(choose, kinds), "likely")
    return chosen.join(sets, "doc_id").repartition("block").sortWithinPartitions("block").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of similar texts of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Texts are linked when their sets of five-word shingles have at least
    ``percent`` of their union in common; component_id is the smallest doc_id of
    all texts reached. Null texts and texts without words are linked with nothing.
    doc_ids must be unique and not null.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = stored(_summaries(docs), "signatures")
    # Texts with equal sets are one from here on.
    name = ["n_shingles", "s1", "s2"]
    classes = texts.where("n_shingles > 0").groupBy(*name).agg(F.min("doc_id").alias("first_id"))
    firsts = texts.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    banded = firsts.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    # Only buckets that bring several texts together are kept.
    shared = banded.groupBy("band", "bucket").agg(F.count("*").alias("n"), F.sum(F.col("n_shingles") + TEXT).alias("weight"), F.min(F.struct("doc_id", "n_shingles")).alias("partner")).where("n > 1")
    buckets = stored(banded.join(shared, ["band", "bucket"]), "buckets")

    similar_size = F.least("n_shingles", "partner.n_shingles") * 100 >= F.greatest("n_shingles", "partner.n_shingles") * percent
    candidates = buckets.where(similar_size).where("doc_id <> partner.doc_id")
    pairs = candidates.select(F.col("partner.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    wanted = buckets.select("doc_id").distinct()
    sets = stored(_sets(docs.join(wanted, "doc_id", "left_semi")), "shingle-sets")
    links = stored(_confirmed(pairs, sets, percent), "similar")
    groups = stored(components(links), "groups")

    own = buckets.select("doc_id", "n_shingles", "band", "bucket", "weight").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    own = own.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    several = own.groupBy("band", "bucket").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high")
    apart = own.join(several.select("band", "bucket"), ["band", "bucket"], "left_semi").join(texts.select("doc_id", "codes"), "doc_id")
    found = stored(_links_between_groups(apart, sets, percent), "similar")
    if not found.isEmpty():
        groups = components(links.unionAll(found))

    named = texts.join(classes, name, "left").select("doc_id", "n_shingles", "first_id")
    return named.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "first_id", "doc_id").alias("component_id")
    )


def keep_first_of_group(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one text of each group of near duplicates, that with the smallest doc_id; all columns stay.

    Each row is a text of its own, so doc_ids may be repeated or null; null comes last.
    """
    # Longer than any column of the table, so it is none of them.
    key = "_" + max(docs.columns, key=len)
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), "rows", **ROW_GROUP)
    groups = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"), percent).select(F.col("doc_id").alias(key), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key"))
    firsts = rows.select(key, "doc_id").join(groups, key).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(firsts.select(F.col("first.key").alias(key)), key, "left_semi").select(*docs.columns)
