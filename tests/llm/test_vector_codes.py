"""Vector codes against plain whole-number arithmetic. All vectors are made up for the tests."""

from __future__ import annotations

from math import floor

import numpy as np
import pytest

from tripcraft.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
    return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))


def plain_codes(vectors: dict[int, list[float]]) -> tuple[dict[int, tuple[str, int]], list[list[list[int]]]]:
    whole = {k: [floor(1024 * x) for x in v] for k, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // 4
    parts = [{k: v[p * width : (p + 1) * width] for k, v in whole.items()} for p in range(4)]
    books = [list(own.values())[:256] for own in parts]
    for _ in range(4):
        for own, book in zip(parts, books):
            groups: dict[int, list[list[int]]] = {}
            for part in own.values():
                groups.setdefault(nearest(part, book)[1], []).append(part)
            for k, group in groups.items():
                book[k] = [sum(column) // len(group) for column in zip(*group)]
    found = {k: [nearest(own[k], book) for own, book in zip(parts, books)] for k in whole}
    return {k: ("".join(f"{code:02x}" for _, code in f), sum(d for d, _ in f)) for k, f in found.items()}, books


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)
    # Few values for the first components, so that many parts begin alike; repeated vectors; large ones.
    vectors = np.concatenate([rng.integers(-3, 3, (400, 12)) / 8, rng.normal(0, 0.2, (300, 12)), np.repeat(rng.normal(0, 1, (2, 12)), 40, axis=0), rng.normal(0, 3000, (5, 12))])
    return [(int(k), v.astype(np.float32).tolist(), None if k % 5 == 0 else int(k % 3), "clashing") for k, v in zip(rng.permutation(len(vectors)), vectors)]


def test_codes_equal_plain_arithmetic(spark, rows):
    odd = [(-3, None, 1, ""), (-2, [float("nan")] * 12, 1, ""), (-1, [None] * 12, 1, ""), (-4, [float("-inf")] * 12, None, "")]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    books = vector_codes.learn_codebooks(vectors)
    got = vector_codes.with_label_errors(vector_codes.encode_vectors(vectors, books)).collect()
    codes, plain_books = plain_codes({r[0]: r[1] for r in rows})
    assert books.tolist() == plain_books
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == codes
    sums: dict = {}
    for key, _, label, _ in rows:
        sums[label] = sums.get(label, 0) + codes[key][1]
    assert all(r["label_error"] == sums[r["label"]] for r in got)


def test_the_trie_finds_the_first_nearest_entry():
    rng = np.random.default_rng(2)
    for reach in (3, 500, 2**24):
        parts, book = rng.integers(-reach, reach, (3000, 6)), rng.integers(-reach, reach, (40, 6))
        book[7] = book[3]
        code, distance = vector_codes.nearest_entries(parts, book)
        every = ((parts[:, None] - book) ** 2).sum(2)
        assert np.array_equal(code, every.argmin(1)) and np.array_equal(distance, every.min(1))


def test_few_and_uneven_vectors(spark):
    vectors = spark.createDataFrame([(5, [0.5, 0.25, 1.0], 1, ""), (2, [0.125] * 5, None, ""), (2, [0.125] * 5, None, ""), (9, [], 1, "")], SCHEMA)
    books = vector_codes.learn_codebooks(vectors)
    assert books.shape == (4, 4, 2)
    got = {r["vec_id"]: r for r in vector_codes.encode_vectors(vectors, books).collect()}
    assert vector_codes.decode_vector(got[5]["code"], books).tolist() == [0.5, 0.25, 1.0, 0, 0, 0, 0, 0]
    assert all(r["error"] == 0 for r in got.values())
    none = spark.createDataFrame([(1, None, 1, "")], SCHEMA)
    assert vector_codes.encode_vectors(none, vector_codes.learn_codebooks(none)).count() == 0
