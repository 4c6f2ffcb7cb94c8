"""Sequences packed by length class hold every id once. All texts are made up for the tests."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from tripcraft.llm.harmonic_packing import HarmonicPacker, pack_by_class
from tripcraft.llm.tokens import WordIds, tokenizer_definition

SCHEMA = "doc_id bigint, text string, length string"


@pytest.mark.parametrize("longest", [1, 20, 64, 70, 900])
def test_all_sequences_are_full_or_a_power_of_two(longest):
    rng = np.random.default_rng(longest)
    documents = [np.full(n, k, "<u4").tobytes() for k, n in enumerate(rng.integers(1, longest + 1, 3000))]
    packer = HarmonicPacker(64)
    for k, ids in enumerate(documents):
        packer.add(k, ids)
    assert len(packer.waiting) <= 65 and packer.spare_tokens < 128
    packer.finish()
    lengths = [sum(end - start for _, _, start, end, _ in pieces) for pieces in packer.filled]
    assert all(n == 64 or n < 64 and n & (n - 1) == 0 for n in lengths)
    assert sum(n < 64 for n in lengths) <= 6
    places = sorted((k, start, end) for pieces in packer.filled for k, _, start, end, _ in pieces)
    for k, ids in enumerate(documents):
        own = [(start, end) for key, start, end in places[: len(ids)] if key == k]
        places = places[len(own) :]
        assert own[0][0] == 0 and own[-1][1] == len(ids) // 4
        assert all(a[1] == b[0] for a, b in zip(own, own[1:]))


def test_pieces_hold_the_texts(spark):
    rng = np.random.default_rng(1)
    texts = [None, "", "one", "one", *(" ".join(rng.choice(["la", "mo", "ri", "tu"], n)) for n in rng.integers(1, 90, 80)), "word " * 700_000]
    ids = [None, *range(1, len(texts) - 1), 1]
    docs = spark.createDataFrame(list(zip(ids, texts, ["clashing"] * len(texts))), SCHEMA).repartition(3)
    pieces = pack_by_class(docs, capacity=128).collect()
    encoder, end = WordIds(tokenizer_definition()), np.array([2], "<u4").tobytes()
    expected = sorted((k or 0, len(encoder.whole(t or "")) // 4 + 1) for k, t in zip(ids, texts))
    assert sorted((p["doc_id"] or 0, p["doc_tokens"]) for p in pieces if p["start"] == 0) == expected
    by_text = {(k, len(encoder.whole(t or "")) // 4 + 1): encoder.whole(t or "") + end for k, t in zip(ids, texts)}
    for p in pieces:
        part = by_text[p["doc_id"], p["doc_tokens"]][4 * p["start"] : 4 * (p["start"] + p["length"])]
        assert p["ids_crc32"] == zlib.crc32(part)
    sequences: dict[int, list[tuple[int, int]]] = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in sequences.values():
        filled = 0
        for offset, length in sorted(places):
            assert offset == filled
            filled += length
        assert filled & (filled - 1) == 0
    assert sum(p["length"] for p in pieces) == sum(n for _, n in expected)


def test_empty_table_and_odd_capacity(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert pack_by_class(empty).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        pack_by_class(empty, capacity=100)
