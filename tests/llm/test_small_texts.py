"""Each text operator on small rows with odd cases, against a plain computation. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripcraft.llm import decontamination, languages, licenses, near_duplicates, packing, personal_data, repeated_passages, token_files, toxicity
from tripcraft.llm.storage import new_path
from tripcraft.llm.tokens import WordIds, tokenizer_definition

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, start string"


def made_up_words(rng: np.random.Generator, n: int) -> str:
    parts = ["ka", "lo", "mi", "ten", "ru", "sha", "vi", "do"]
    return " ".join("".join(rng.choice(parts, rng.integers(1, 5))) for _ in range(n))


def small_texts() -> list[str | None]:
    rng = np.random.default_rng(3)
    long = made_up_words(rng, 300)
    other = long.split()
    other[100] = other[200] = "changed"
    line = "the same line again and again \n" * 12
    return [None, "", " \t", "one", "one", "four words stand here", long, long, " ".join(other), f"before {long[300:700]} after", line, "é" * 130, "x" * 5000, made_up_words(rng, 9000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en" if k % 3 else None, "host.example" if k % 2 else None, None, "clashing") for k, t in enumerate(small_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_ids_equal_whole_text_encoding():
    encoder = WordIds(tokenizer_definition())
    odd = ["It's 'step, we'll.", "a.b,c .. ...,", "İstanbul ΣΑΣ. Ärger, ŉ x́y", "a\x1cb\x1d!\x1e! c", "x<|endoftext|>. y", "日本 語。 1,234.5", "হ\u09df, ल\u095c. İ. x", " a b\u0085", "ª º ǅ. ﬁ,"]
    for text in odd:
        assert encoder.text(text) == encoder.whole(text), text


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 21, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1003).astype("<u4")
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-len(ids) // 8) * bits
    assert np.array_equal(token_files.unpack(packed, bits, 0, len(ids)), ids)
    assert np.array_equal(token_files.unpack(packed, bits, 517, 99), ids[517:616])


def test_token_files_hold_every_document(spark, docs, empty):
    path = new_path(spark, "test")
    token_files.write_token_files(docs, path)
    rows = sorted(token_files.read_documents(spark, path).collect())
    encoder, start = WordIds(tokenizer_definition()), 0
    for row, text in zip(rows, small_texts(), strict=True):
        ids = encoder.whole(text or "") + np.array([2], "<u4").tobytes()
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    path = new_path(spark, "test")
    token_files.write_token_files(empty, path)
    assert token_files.read_documents(spark, path).count() == 0


def test_packing_fills_sequences_without_gaps(docs, empty):
    pieces = packing.pack_documents(docs, capacity=64).collect()
    by_sequence: dict[int, list[tuple[int, int]]] = {}
    for p in pieces:
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= -(-sum(p["length"] for p in pieces) // 64) + 1
    assert packing.pack_documents(empty).count() == 0


def test_packing_is_best_on_small_cases():
    def fewest(lengths: list[int], capacity: int) -> int:
        best = [len(lengths)]

        def put(k: int, rooms: list[int]) -> None:
            if len(rooms) >= best[0]:
                return
            if k == len(lengths):
                best[0] = len(rooms)
                return
            for r in {r for r in rooms if r >= lengths[k]}:
                at = rooms.index(r)
                put(k + 1, [*rooms[:at], r - lengths[k], *rooms[at + 1 :]])
            put(k + 1, [*rooms, capacity - lengths[k]])

        put(0, [])
        return best[0]

    rng = np.random.default_rng(5)
    extra = 0
    for _ in range(60):
        lengths = rng.integers(1, 21, 8).tolist()
        patterns = packing.pack_lengths({n: lengths.count(n) for n in lengths}, 20)
        assert sorted(n for p, times in patterns for n in p * times) == sorted(lengths)
        assert all(sum(p) <= 20 for p, _ in patterns)
        extra += sum(times for _, times in patterns) - fewest(sorted(lengths, reverse=True), 20)
    assert extra <= 2


def plain_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, empty):
    sets = [plain_shingles(t) for t in small_texts()]
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert rows == {k: (len(s), group[k]) for k, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(empty).count() == 0
    kept = near_duplicates.keep_first_of_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k, g in enumerate(group) if k == g}


def test_one_row_of_each_group_stays_whatever_its_doc_id(spark):
    rng = np.random.default_rng(12)
    a, b, c = (made_up_words(rng, 60) for _ in range(3))
    rows = [(1, a), (1, a), (2, b), (2, f"{a} more"), (None, b), (None, c), (None, c), (3, None), (3, None)]
    kept = near_duplicates.keep_first_of_group(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, b), (None, c), (3, None), (3, None)], key=str)
    clashing = spark.createDataFrame([(1, a, 501, 7), (2, a, 502, 8)], "doc_id bigint, text string, row_key bigint, _row_key bigint")
    assert list(map(tuple, near_duplicates.keep_first_of_group(clashing).collect())) == [(1, a, 501, 7)]


@pytest.mark.parametrize("part_size", [500_000, 20_000])
def test_groups_of_one_bucket_joined_by_single_links(spark, monkeypatch, part_size):
    """Texts share much of a common text, so they meet in the same buckets, but only neighbours are similar enough."""
    monkeypatch.setattr(near_duplicates, "BLOCK", part_size)
    rng = np.random.default_rng(11)
    common, own = made_up_words(rng, 100), [made_up_words(rng, 12) for _ in range(90)]
    texts = [f"{common} {' '.join(own[k : k + 3])}" for k in range(88) if k % 9]
    sets = [plain_shingles(t) for t in texts]
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert 5 < len(set(group)) < 60
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(40):
        both = rng.integers(0, 2**48, 300, np.uint64)
        sets = [np.unique(both[:225]), np.unique(both[75:])]
        values = near_duplicates.signatures(np.concatenate(sets), np.array([0, len(sets[0]), len(sets[0]) + len(sets[1])]))
        errors.append(np.mean(values[0] == values[1]) - 0.5)
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < np.sqrt(0.25 / near_duplicates.PLACES)


def test_repeated_passages_equal_plain_search(docs, empty):
    seen: set[bytes] = set()
    expected = {}
    for doc_id, text in enumerate(small_texts()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        expected[doc_id] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeated_passages.remove_repeats(docs).collect()} == expected
    assert repeated_passages.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("size", [68, 69, 70])
def test_line_repeated_in_a_single_text(spark, size):
    """With a line of 69 bytes, each passage holds each of its short pieces exactly once."""
    line = made_up_words(np.random.default_rng(4), 40)[:size]
    left = repeated_passages.remove_repeats(spark.createDataFrame([(1, line * 3)], "doc_id bigint, text string"))
    assert [(r["n_removed"], bytes(r["kept"]).decode()) for r in left.collect()] == [(2 * size, line)]


def test_frequent_names_are_split_without_loss(spark, monkeypatch):
    """A short line that many different texts share names many segments, none of which repeats."""
    rng = np.random.default_rng(9)
    line = "this short line of sixty letters or so stands in every text"
    texts = [f"{made_up_words(rng, 40)} {line} {made_up_words(rng, 40)}" for _ in range(2100)]
    texts.append(texts[5][100:400])
    left = repeated_passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r["doc_id"]: r["n_removed"] for r in left.where("n_removed > 0").collect()} == {2100: 300}


def test_suffix_order():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 3, 4, 7, 30, 200):
        for letters in (1, 2, 6):
            text = rng.integers(1, letters + 1, n)
            assert repeated_passages.suffix_order(text).tolist() == sorted(range(n), key=lambda k: text[k:].tolist())


def test_personal_data():
    text = "Mail a.b@c.example, x@y@z.example. Card 4111 1111 1111 1111, not 4111 1111 1111 1112. Call +1 (555) 010-9999 from 10.0.0.255 or 10.0.0.256. IBAN GB82WEST12345698765432."
    spans = {(s.kind, text[s.start : s.end]) for s in personal_data.find_spans(text)}
    assert spans == {("email", "a.b@c.example"), ("email", "y@z.example"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.255"), ("iban", "GB82WEST12345698765432")}
    assert personal_data.redact("to a@b.example.") == "to <EMAIL>."


def test_redaction_keeps_rows_and_columns(docs, empty):
    out = personal_data.redact_documents(docs)
    assert out.schema == docs.schema
    assert sorted(out.collect(), key=str) == sorted(docs.collect(), key=str)
    assert personal_data.redact_documents(empty).count() == 0


def test_licenses(spark, empty):
    texts = [None, "", "Released under the MIT License.", "mit license Apache-License MIT", "Licensed under CC BY-NC 4.0.", "a licence to drive", "the GNU General Public", "License"]
    rows = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["labels"]) for r in rows] == [
        (0, 0, None, None, ""), (0, 0, None, None, ""), (5, 1, 3, 3, "mit"), (5, 2, 0, 2, "apache,mit"), (7, 0, None, None, "cc-by-nc"), (4, 0, None, None, ""), (4, 0, None, None, ""), (1, 0, None, None, ""),
    ]
    assert licenses.find_licenses(empty).count() == 0


def test_changed_notices_are_found(spark):
    """Every notice with a quarter of its words replaced outside its key phrase, or with a word added, in made-up text."""
    rng = random.Random(3)
    rows = []
    for notice in licenses.NOTICES:
        words, key = re.findall(r"[a-z0-9]+", notice.text.lower()), notice.key.split()
        begin = next(k for k in range(len(words)) if words[k : k + len(key)] == key)
        free = [k for k in range(len(words)) if not begin <= k < begin + len(key)]
        for _ in range(5):
            changed = list(words)
            for k in rng.sample(free, min(len(free), len(words) // 4)):
                changed[k] = f"made{rng.randrange(99)}"
            rows.append((notice.label, "some words before " + " ".join(changed) + " and after"))
        rows.append((notice.label, " ".join([*words[:begin], "added", *words[begin:]])))
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id bigint, text string")
    for row in licenses.find_licenses(docs).collect():
        assert rows[row["doc_id"]][0] in row["labels"].split(","), rows[row["doc_id"]]


def test_licence_phrases_equal_a_plain_search(spark):
    rng = random.Random(4)
    parts = ["MIT", "license", "License", "apache", "general", "public", "ü", "the", "x1"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(rng.randrange(60))) for _ in range(200)]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    for row in found.collect():
        words = re.findall(r"[a-z0-9\u0080-\U0010ffff]+", texts[row["doc_id"]].lower())
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        at = [k for k, _ in places]
        expected = (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places})))
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == expected


def test_languages_of_short_and_empty_texts(spark, docs, empty):
    english, german = "the cat and the dog were there with that other thing", "der hund und die katze sind nicht in dem garten gewesen"
    rows = [(k, (english, german)[k % 2], ("en", "de")[k % 2], "a.example") for k in range(40)] + [(90, None, None, None), (91, "", "en", None), (92, german, None, "a.example"), (93, "日本語の文章です", None, None), (94, "1234 5678, 90.12! 3456", None, None), (95, "— … — “…” —", None, "a.example")]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, declared string, host string")
    found = {r["doc_id"]: r["language"] for r in languages.identify_languages(texts).collect()}
    assert [found[k] for k in (0, 1, 90, 91, 92, 94, 95)] == ["en", "de", "unknown", "unknown", "de", "unknown", "unknown"]
    assert found[93] == "other"
    assert languages.keep_known_languages(docs).columns == docs.columns
    assert languages.keep_known_languages(empty).count() == 0


def test_rare_and_undeclared_languages_stay(spark):
    """Made-up texts: many in English, two that declare Italian, none in Dutch that declares it."""
    english, italian, dutch = "the cat and the dog were there", "il gatto e il cane erano nel giardino della nonna", "de kat en de hond waren samen in de tuin van oma"
    rows = [(k, f"{english} {k}", "en-US", "n", None) for k in range(30)] + [(50, italian, "it", "n", None), (51, italian, "IT", "n", None), (52, dutch, None, "n", None), (53, "12 34", None, "n", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, row string")
    assert {r["doc_id"] for r in languages.keep_known_languages(docs).collect()} == {*range(30), 50, 51, 52}
    found = {r["doc_id"]: r["language"] for r in languages.identify_languages(languages.document_texts(docs)).collect()}
    assert found[3] == "en" and found[50] in ("it", "en") and found[53] == "unknown"
    nothing = languages.document_texts(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r["language"] for r in languages.identify_languages(nothing).collect()} == {"other", "unknown"}


def test_languages_of_texts_that_do_not_declare_them(spark, sf01):
    """A third of the texts lose their label, and are judged by what the others teach."""
    docs = languages.document_texts(spark.read.parquet(f"{sf01}/documents.parquet")).withColumn("truth", F.col("declared"))
    hidden = F.col("doc_id") % 3 == 0
    judged = languages.identify_languages(docs.withColumn("declared", F.when(~hidden, F.col("declared"))).withColumn("host", F.lit(None).cast("string")))
    right = judged.where(hidden & F.col("truth").isNotNull() & (F.col("language") != "unknown")).agg(F.avg((F.col("truth") == F.col("language")).cast("double"))).first()[0]
    assert right > 0.95


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_benchmark_leaks_equal_a_plain_search(spark, broadcast):
    """Made-up texts with parts of items, some words replaced; joined both with and without a broadcast."""
    rng = np.random.default_rng(21)
    words = np.array([f"w{k}" for k in range(3000)])
    items = [rng.choice(words, n) for n in (20, 30, 40, 60, 300)]
    texts = []
    for _ in range(60):
        item = items[rng.integers(5)]
        first = rng.integers(0, len(item) - 9)
        part = item[first : first + rng.integers(10, len(item) + 1)].copy()
        changed = rng.random(len(part)) < rng.choice([0, 0.1, 0.5])
        part[changed] = rng.choice(words, changed.sum())
        texts.append(np.concatenate([rng.choice(words, rng.integers(0, 50)), part, rng.choice(words, rng.integers(0, 50))]))
    expected = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            for shift in range(1 - len(item), len(text)):
                same = np.array([0 <= k + shift < len(text) and text[k + shift] == w for k, w in enumerate(item)])
                if same.sum() >= 0.75 * len(item) or max(same[k : k + 25].sum() for k in range(len(item))) >= 19:
                    expected.add((d, i))
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id bigint, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(table, benchmark).collect()} == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_benchmark_items_with_replaced_words(spark, docs, empty):
    rng = np.random.default_rng(2)
    item = made_up_words(rng, 40).split()
    changed = [w if k % 9 else "other" for k, w in enumerate(item)]
    noise = made_up_words(rng, 200)
    texts = [f"{noise} {' '.join(item)}. {noise}", f"{noise} {' '.join(changed)}", noise, " ".join(item[:15]), None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short"), (7, " ".join(item))], "item_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(table, benchmark).collect()} == {(0, 7), (1, 7)}
    assert {r["doc_id"] for r in decontamination.remove_leaks(table, benchmark).collect()} == {2, 3, 4, 5}
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.remove_leaks(docs, benchmark).count() == docs.count()


def test_benchmark_item_with_every_fourth_word_replaced(spark):
    item = made_up_words(np.random.default_rng(8), 40).split()
    text = " ".join("other" if k % 4 == 3 else w for k, w in enumerate(item))
    table, benchmark = spark.createDataFrame([(1, text)], "doc_id bigint, text string"), spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(table, benchmark).collect()] == [(1, 7)]


def test_excerpts_of_long_benchmark_items(spark):
    rng = np.random.default_rng(6)
    short, long = made_up_words(rng, 59).split(), made_up_words(rng, 400).split()
    noise = made_up_words(rng, 100)
    moved = [w for k, word in enumerate(long[100:140]) for w in ([word, "inserted"] if k % 12 == 11 else [word])]
    excerpts = [short[10:50], long[150:350], moved, long[50:65], long[50:65] * 3]
    table = spark.createDataFrame([(k, f"{noise} {' '.join(e)} {noise}") for k, e in enumerate(excerpts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, " ".join(short)), (2, " ".join(long))], "item_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(table, benchmark).collect()} == {(0, 1), (1, 2), (2, 2)}
    assert {r["doc_id"] for r in decontamination.remove_leaks(table, benchmark).collect()} == {3, 4}


def test_toxicity_on_held_out_texts(spark, sf01, docs, empty):
    texts, labels = (spark.read.parquet(f"{os.path.dirname(sf01)}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = toxicity.score_toxicity(texts, labels.where(~held_out)).join(labels.where(held_out), "doc_id").toPandas()
    found, toxic = scores["score"] >= 0.7, scores["toxic"] == 1
    assert found[toxic].mean() > 0.88
    assert found[~toxic].mean() < 0.01
    assert toxicity.score_toxicity(docs, labels.limit(0)).count() == docs.count()
    assert toxicity.score_toxicity(empty, labels).count() == 0


def made_up_sentences() -> tuple[list[str], np.ndarray, np.ndarray]:
    """Sentences made up for the test: every tenth text is toxic, by one insult."""
    rng = np.random.default_rng(5)
    ordinary = ["the", "river", "garden", "house", "there", "other", "thing", "nobody", "wants", "you", "window", "morning", "with", "and"]
    toxic = np.arange(800) % 10 == 0
    insults = ["idiot", "moron", "loser", "scumbag"]
    sentences = [" ".join([*rng.choice(ordinary, 6), *([insults[k // 10 % 4]] if bad else []), *rng.choice(ordinary, 4)]) for k, bad in enumerate(toxic)]
    return sentences, toxic, np.arange(800)


def above_the_line(texts: list[str], weights: np.ndarray) -> list[bool]:
    encoded = [t.encode() for t in texts]
    features = toxicity.text_features(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)]), weights)
    return (features[:, 0] > 0).tolist()


def test_insults_with_inserted_and_missing_letters():
    weights = toxicity.fit_sentences(*made_up_sentences())
    assert all(above_the_line(["the idxiot there", "and mooron", "you losser", "i d i o t", "s.c.u.m.b.a.g"], weights))
    assert not any(above_the_line(["the house there", "nobody wants the garden", "", " ", "!?"], weights))


def test_sentences_without_a_difference_give_no_toxicity_model():
    sentences, toxic, texts = made_up_sentences()
    assert toxicity.fit_sentences(sentences[1:10], toxic[1:10], texts[1:10]) is None
    assert toxicity.fit_sentences(["the same"] * 4, np.array([True, False] * 2), np.arange(4)) is None
    assert toxicity.fit_sentences(["", "?"], np.array([True, False]), np.arange(2)) is None


def test_recognised_languages_reach_the_packed_sequences(spark):
    """Made-up documents: one French text is declared English, and its pieces are French all the same."""
    english, french = "the cat sat on the mat and then it went to the house with the dog ", "le chat est sur la table et puis il va dans la maison avec le chien "
    rows = [(k, (french if k % 2 else english) * (3 + k % 5), "fr" if k % 2 else "en", "a", 1) for k in range(80)] + [(80, french * 20, "en", "b", 1), (81, "123", "en", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    known = corpus_pipeline.drop_unknown_languages(spark, docs, "")
    packed = {r["doc_id"]: r["lang"] for r in corpus_pipeline.pack_sequences(spark, known, "").collect()}
    assert packed == {**{k: "fr" if k % 2 else "en" for k in range(80)}, 80: "fr"}
