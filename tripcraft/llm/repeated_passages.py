"""Passages that repeat anywhere in a corpus, found by sorting suffixes.

Only text that can repeat is sorted. Each passage-long stretch of text is named by
the smallest fingerprint among its short pieces, so equal stretches have equal
names; stretches in a row with one name form a segment, and segments whose name
comes once are left out. The others are dealt to buckets by name, and each bucket
sorts its suffixes with a difference cover: triples at two of three places are
sorted and named, names are sorted by recursion, the remaining suffixes are merged
in, and neighbours in that order are compared by their first passage-long stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.arrow import text_bytes
from tripcraft.llm.hashing import chunks, fingerprints, running_sum, windows

#: Bytes of a passage, and of the pieces that name it.
PASSAGE, PIECE = 100, 32

#: Segments end after so many stretches, also within text that repeats itself.
MOST_STRETCHES = 4096

#: A name with more segments than this is split: each of its stretches is dealt by its own fingerprint.
FREQUENT = 2000

#: Each task remembers at most so many segments that it has dealt already.
MOST_REMEMBERED = 2_000_000

#: Bytes of text for each bucket, and characters that are sorted at once (three ranks must fit 63 bits).
BUCKET_BYTES, SORTED_AT_ONCE = 16_000_000, 1_500_000


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start of every suffix of ``text`` (numbers from 1 on, under 2**21) in ascending order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    t = np.concatenate([text, np.zeros(4, text.dtype)]).astype(np.uint64)
    u = np.uint64
    # With one more triple behind the end, the two halves below cannot run into each other.
    first, second = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([first, second])
    triples = (t[sample] << u(42)) | (t[sample + 1] << u(21)) | t[sample + 2]
    order = np.argsort(triples, kind="stable")
    named = triples[order]
    names = np.empty(len(sample), np.int64)
    names[order] = np.cumsum(np.append(True, named[1:] != named[:-1]))
    if names[order[-1]] < len(sample):
        order = suffix_order(names)
    rank = np.zeros(n + 4, np.uint64)
    rank[sample[order]] = np.arange(1, len(sample) + 1, dtype=np.uint64)
    sorted_sample = sample[order]
    sorted_sample = sorted_sample[sorted_sample < n]

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort((t[rest] << u(32)) | rank[rest + 1], kind="stable")]
    ones, twos = sorted_sample[sorted_sample % 3 == 1], sorted_sample[sorted_sample % 3 == 2]
    two = lambda i: (t[i] << u(32)) | rank[i + 1]
    three = lambda i: (t[i] << u(42)) | (t[i + 1] << u(21)) | rank[i + 2]
    place = np.arange(len(rest)) + np.searchsorted(two(ones), two(rest)) + np.searchsorted(three(twos), three(rest))
    out = np.empty(n, np.int64)
    other = np.ones(n, bool)
    other[place] = False
    out[place], out[other] = rest, sorted_sample
    return out


def _least(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest of each stretch's pieces, and whether pieces in it may be equal."""
    least = equal = None
    width, part, twice = 1, pieces, np.zeros(len(pieces), bool)
    at, reach = 0, PASSAGE - PIECE + 1
    # Stretches are put together from parts of 1, 2, 4 and so on pieces, which do not overlap.
    while True:
        if reach & width:
            if least is None:
                least, equal = part, twice
            else:
                n = max(0, len(part) - at)
                least, equal = least[:n], equal[:n] | twice[at:] | (least[:n] == part[at:])
                least = np.minimum(least, part[at:])
            at += width
        if at == reach:
            return least, equal
        twice = twice[:-width] | twice[width:] | (part[:-width] == part[width:])
        part = np.minimum(part[:-width], part[width:])
        width *= 2


def _segments(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each segment: name, text, first stretch, end of its stretches, and whether it may repeat itself."""
    least, equal = _least(windows(running_sum(data), PIECE))
    room = np.zeros(len(least) + 1, bool)
    lengths = np.diff(places)
    for a, n in zip(places[:-1][lengths >= PASSAGE].tolist(), lengths[lengths >= PASSAGE].tolist(), strict=True):
        room[a : a + n - PASSAGE + 1] = True
    at = np.flatnonzero(room)
    name = least[at]
    new = np.ones(len(at), bool)
    new[1:] = (name[1:] != name[:-1]) | (at[1:] != at[:-1] + 1)
    start = np.flatnonzero(new)
    run = np.cumsum(new) - 1
    new |= (np.arange(len(at)) - start[run]) % MOST_STRETCHES == 0 if len(at) else new
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(at))
    first = at[start]
    itself = np.add.reduceat(equal[at].astype(np.int64), start) > 0 if len(at) else new
    # One piece lies in so many stretches at most; a longer segment holds its smallest piece again, even if never twice in one stretch.
    itself |= end - start > PASSAGE - PIECE + 1
    return name[start], np.searchsorted(places, first, side="right") - 1, first, first + (end - start), itself


def _names(docs: DataFrame, buckets: int) -> DataFrame:
    """All segments' names with their doc_ids, packed by bucket."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(-1).to_numpy()
            for first, _, data, places in chunks(batch):
                names, text, _, _, itself = _segments(data, places)
                # A segment that repeats itself counts twice.
                names, text = np.append(names, names[itself]), np.append(text, text[itself])
                bucket = (names % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                filled = np.flatnonzero(np.diff(cuts))
                own = [order[cuts[b] : cuts[b + 1]] for b in filled]
                columns = [pa.array(filled), pa.array([names[o].tobytes() for o in own], pa.binary()), pa.array([ids[first + text[o]].astype(np.int64).tobytes() for o in own], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "names", "ids"])

    return docs.mapInArrow(name, "bucket bigint, names binary, ids binary")


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _repeated(rows: pa.Table) -> pa.Table:
    """Of one bucket: each name that comes more than once, with each doc_id, and whether it is frequent."""
    names, ids = _joined(rows["names"], np.uint64), _joined(rows["ids"], np.int64)
    _, number, count = np.unique(names, return_inverse=True, return_counts=True)
    count = count[number]
    keep = np.flatnonzero(count > 1)
    return pa.table({"doc_id": ids[keep], "name": names[keep].view(np.int64), "frequent": count[keep] > FREQUENT})


_DEALT = "bucket bigint, names binary, ids binary, starts binary, stretches binary, text binary"


def _deal(texts: DataFrame, buckets: int) -> DataFrame:
    """Segments with repeated names, packed by bucket; ``texts`` has doc_id, text, and the names with ``frequent``.

    A task reads its texts by ascending doc_id, so a segment that it has dealt before also starts earlier.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt = np.zeros(0, np.uint64)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            found = batch.column("found")
            for first, end, data, places in chunks(batch):
                names, text, start, stop, _ = _segments(data, places)
                own = found[first:end]
                owner = np.repeat(np.arange(end - first), np.diff(own.offsets.to_numpy()))
                flat = own.flatten()
                wanted, frequent = flat.field("name").to_numpy().view(np.uint64), flat.field("frequent").to_numpy(zero_copy_only=False)
                # A name and its text's number together tell what to keep.
                salt = lambda name, text: name ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                key, asked = salt(names, text), salt(wanted, owner)
                order = np.argsort(asked)
                at = np.searchsorted(asked[order], key).clip(max=len(asked) - 1)
                keep = asked[order][at] == key
                often = keep & frequent[order][at]
                keep &= ~often
                sums = running_sum(data)
                single = np.repeat(start[often], (stop - start)[often])
                single += np.arange(len(single)) - np.repeat(np.cumsum((stop - start)[often]) - (stop - start)[often], (stop - start)[often])
                names = np.concatenate([names[keep], fingerprints(sums, single, single + PASSAGE)])
                text = np.concatenate([text[keep], np.searchsorted(places, single, side="right") - 1])
                start, stop = np.concatenate([start[keep], single]), np.concatenate([stop[keep], single + 1])
                if not len(names):
                    continue

                def packed(text: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[bytes, bytes, bytes]:
                    """doc_ids, starts and numbers of stretches."""
                    return tuple(x.astype(np.int64).tobytes() for x in (ids[first + text], start - places[text], stop - start))

                # Of equal segments in a task's texts, the first stands for all; the others repeat it in full.
                content = fingerprints(sums, start, stop + PASSAGE - 1)
                order = np.lexsort((start - places[text], ids[first + text], content))
                content = content[order]
                again = np.append(False, content[1:] == content[:-1])
                at = np.searchsorted(dealt, content)
                again[at < len(dealt)] |= dealt[at[at < len(dealt)]] == content[at < len(dealt)]
                dealt = np.insert(dealt, at[~again], content[~again]) if len(dealt) < MOST_REMEMBERED else content[~again]
                rows = []
                copies = order[again]
                if len(copies):
                    # Copies need no sorting: runs of them travel without text, in buckets below 0.
                    copies = copies[np.lexsort((start[copies], text[copies]))]
                    new = np.append(True, (start[copies][1:] != stop[copies][:-1]) | (text[copies][1:] != text[copies][:-1]))
                    one, last = copies[new], copies[np.append(np.flatnonzero(new)[1:] - 1, len(copies) - 1)]
                    rows.append((-1 - int(places[-1]) % buckets, b"", *packed(text[one], start[one], stop[last]), b""))
                order = order[~again]
                bucket = (names[order] % np.uint64(buckets)).astype(np.int64)
                order, bucket = order[np.argsort(bucket, kind="stable")], np.sort(bucket)
                cuts = np.append(np.flatnonzero(np.append(bucket[:1] >= 0, bucket[1:] != bucket[:-1])), len(bucket))
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    o = order[a:b]
                    body = b"".join(data[i:j].tobytes() for i, j in zip(start[o].tolist(), (stop[o] + PASSAGE - 1).tolist(), strict=True))
                    rows.append((bucket[a], names[o].tobytes(), *packed(text[o], start[o], stop[o]), body))
                types = [pa.int64(), *[pa.binary()] * 5]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["bucket", "names", "ids", "starts", "stretches", "text"])

    return texts.sortWithinPartitions("doc_id").mapInArrow(deal, _DEALT)


_RUNS = "doc_id bigint, start bigint, end bigint"


def _runs(ids: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Table:
    return pa.table({"doc_id": ids.astype(np.int64), "start": start.astype(np.int64), "end": end.astype(np.int64)})


def _later_stretches(data: np.ndarray, length: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> pa.Table:
    """Runs of stretches that begin earlier too, among some segments end to end in ``data``."""
    begin = np.cumsum(length) - length
    # A mark behind each segment keeps suffixes of different segments apart.
    marked = np.insert(data.astype(np.int64) + 2, begin[1:], 1)
    begin = begin + np.arange(len(begin))
    segment = np.repeat(np.arange(len(length)), length + 1)[: len(marked)]
    inside = np.arange(len(marked)) - begin[segment]
    order = suffix_order(marked)
    order = order[inside[order] + PASSAGE <= length[segment[order]]]
    prefix = windows(running_sum((marked % 256).astype(np.uint8)), PASSAGE)[order]
    new = np.append(True, prefix[1:] != prefix[:-1])
    # Segments in reading order give each stretch its place in the corpus.
    reading = np.empty(len(length), np.int64)
    reading[np.lexsort((starts, ids))] = np.arange(len(length))
    place = (reading[segment[order]] << 32) + inside[order]
    first = np.minimum.reduceat(place, np.flatnonzero(new))[np.cumsum(new) - 1]
    later = np.sort(order[place != first])
    if not len(later):
        return _runs(later, later, later)
    cut = np.append(True, (later[1:] != later[:-1] + 1) | (segment[later[1:]] != segment[later[:-1]]))
    a = later[cut]
    b = later[np.append(np.flatnonzero(cut)[1:] - 1, len(later) - 1)]
    return _runs(ids[segment[a]], starts[segment[a]] + inside[a], starts[segment[a]] + inside[b] + PASSAGE)


def _sort_bucket(rows: pa.Table) -> pa.Table:
    """Runs of repeated stretches in one bucket."""
    names, ids, starts, stretches = (_joined(rows[c], k) for c, k in (("names", np.uint64), ("ids", np.int64), ("starts", np.int64), ("stretches", np.int64)))
    data = _joined(rows["text"], np.uint8)
    length = stretches + PASSAGE - 1
    if not len(data):
        return _runs(ids, starts, starts + length)
    begin = np.cumsum(length) - length
    content = np.empty(len(names), np.uint64)
    for a in range(0, len(names), 10_000):
        b = min(a + 10_000, len(names))
        own = begin[a:b] - begin[a]
        content[a:b] = fingerprints(running_sum(data[begin[a] : begin[b - 1] + length[b - 1]]), own, own + length[a:b])
    order = np.lexsort((starts, ids, content, names))
    again = np.append(False, (content[order][1:] == content[order][:-1]) & (names[order][1:] == names[order][:-1]))
    same = order[again]
    out = [_runs(ids[same], starts[same], starts[same] + length[same])]
    order = order[~again]
    # Whole names at a time, as many as fit.
    edges = np.append(np.flatnonzero(np.append(True, names[order][1:] != names[order][:-1])), len(order))
    total = np.append(0, np.cumsum(length[order] + 1))
    a = 0
    while a < len(edges) - 1:
        b = max(a + 1, int(np.searchsorted(total[edges], total[edges[a]] + SORTED_AT_ONCE, side="right")) - 1)
        own = order[edges[a] : edges[b]]
        text = np.concatenate([data[begin[i] : begin[i] + length[i]] for i in own])
        out.append(_later_stretches(text, length[own], ids[own], starts[own]))
        a = b
    return pa.concat_tables(out)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Byte runs (doc_id, start, end) that begin with, and consist of, passages that also start earlier."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 16 + size // BUCKET_BYTES
    repeated = _names(docs, buckets).groupBy("bucket").applyInArrow(_repeated, "doc_id bigint, name bigint, frequent boolean")
    found = repeated.groupBy("doc_id").agg(F.collect_set(F.struct("name", "frequent")).alias("found"))
    dealt = _deal(docs.join(found, "doc_id").select("doc_id", "text", "found"), buckets)
    return dealt.groupBy("bucket").applyInArrow(_sort_bucket, _RUNS)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text of ``docs`` (doc_id, text) without repeated passages.

    Texts are UTF-8 bytes. A byte is removed when a passage of 100 bytes covers it
    that also starts earlier: in a text with a smaller doc_id, or before in the same
    text. Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    ``kept``, the remaining bytes. A null text is empty. doc_ids must be unique; a
    text without one keeps all its bytes.
    """
    # Dealing passages and cutting texts both join on the same plain rows, so Spark shuffles the texts once; renaming would hide that.
    kinds = {"doc_id": "bigint", "text": "string"}
    docs = docs.select(*(c if docs.schema[c].dataType.simpleString() == kind else F.col(c).cast(kind).alias(c) for c, kind in kinds.items()))
    named = docs.where("doc_id is not null")
    runs = repeated_runs(named).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, places = text_bytes(batch.column("text"))
            removed, spans, kept = [], [], []
            for k, runs in enumerate(batch.column("runs")):
                own = data[places[k] : places[k + 1]]
                if runs.is_valid:
                    start, end = (runs.values.field(c).to_numpy() for c in (0, 1))
                    change = np.zeros(len(own) + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, end, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    removed.append(int(gone.sum()))
                    spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0]))
                    own = own[~gone]
                else:
                    removed.append(0)
                    spans.append(0)
                kept.append(own.tobytes())
            columns = [batch.column("doc_id"), pa.array(np.diff(places)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    with_runs = named.join(runs, "doc_id", "left").select("doc_id", "text", "runs")
    unnamed = docs.where("doc_id is null").withColumn("runs", F.lit(None).cast(with_runs.schema["runs"].dataType))
    return with_runs.unionAll(unnamed).mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
