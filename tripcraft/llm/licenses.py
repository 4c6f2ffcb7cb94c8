"""Licence notices in texts, found by a positional index of rare licence words.

The index holds, for every notice, the places of its rarest words, rare by document
counts over the whole corpus. Each place of such a word in a text is looked up and
tells where a notice would have to begin; where two of them agree, most of the
notice's words must stand near their places, and its key phrase must stand whole.
So many words of each notice are in the index that no notice with few enough
changed words is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.hashing import LOWER, chunks, fingerprints, running_sum, word_bounds


@dataclass(frozen=True)
class Notice:
    """A licence's label, wording, and the phrase without which it does not count."""

    label: str
    text: str
    key: str


#: Short notices and the paragraphs by which common licences grant their rights.
NOTICES = (
    Notice("mit", "Released under the MIT License", "mit license"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction", "permission is hereby granted free of charge"),
    Notice("apache", "Licensed under the Apache License, Version 2.0", "apache license"),
    Notice("gpl", "This work is licensed under the GNU General Public License, version 3", "general public license"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "general public license"),
    Notice("lgpl", "licensed under the GNU Lesser General Public License", "lesser general public license"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("bsd", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission", "may be used to endorse or promote products derived from this software"),
    Notice("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at", "except in compliance with the license"),
    Notice("agpl", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation", "affero general public license"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee is hereby granted"),
    Notice("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely", "alter it and redistribute it freely"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", "unencumbered software"),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla public license"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    Notice("cc-by", "Licensed under CC BY 4.0", "cc by 4"),
)

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Share of a notice's words that must match, and how far each may stand from its place after words were added or left out.
LEAST_MATCH, DRIFT = 0.75, 3

#: Possible beginnings of a notice that are compared at once.
_BLOCK = 20_000

IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def _words(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of each word, and the number of words before each text."""
    data = LOWER[data]
    starts, ends, before = word_bounds(IS_WORD[data], places)
    return fingerprints(running_sum(data), starts, ends), before


def _split(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return _words(data, np.array([0, len(data)]))[0]


def _licence_words(notices: tuple[Notice, ...], phrases: dict[str, str]) -> np.ndarray:
    """Fingerprints of all words in notices and phrases, sorted; a word's place here is its number."""
    return np.unique(np.concatenate([_split(t) for t in [*(n.text for n in notices), *(n.key for n in notices), *phrases]]))


def _numbers(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Each word's number, or -1 for one in no notice."""
    at = np.searchsorted(known, words)
    at[at == len(known)] = 0
    return np.where(known[at] == words, at, -1)


def _runs(numbers: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase's words stand one after the other."""
    at = np.flatnonzero(numbers == phrase[0])
    for k, number in enumerate(phrase[1:], 1):
        at = at[at + k < len(numbers)]
        at = at[numbers[at + k] == number]
    return at


@dataclass(frozen=True)
class Index:
    """Postings of the notices' rare words: those of word w are from ``first[w]`` to ``first[w + 1]``."""

    first: np.ndarray
    notice: np.ndarray
    place: np.ndarray


def build_index(wordings: list[np.ndarray], texts: dict[int, int], n_words: int) -> Index:
    """Post the rarest words of each wording: two more than may be changed, so that two are always left."""
    postings = []
    for notice, wording in enumerate(wordings):
        rarest = sorted(range(len(wording)), key=lambda k, w=wording: (texts.get(int(w[k]), 0), k))
        postings += [(int(wording[k]), notice, k) for k in rarest[: int(len(wording) * (1 - LEAST_MATCH)) + 2]]
    word, notice, place = np.array(sorted(postings), np.int64).reshape(-1, 3).T
    return Index(np.searchsorted(word, np.arange(n_words + 1)), notice, place)


def _beginnings(numbers: np.ndarray, before: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Notice, text and first word wherever two rare words of a text agree on where a notice begins."""
    at = np.flatnonzero(numbers >= 0)
    first, n = index.first[numbers[at]], index.first[numbers[at] + 1] - index.first[numbers[at]]
    posting = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first, n)
    at = np.repeat(at, n)
    found = np.stack([index.notice[posting], np.searchsorted(before, at, side="right") - 1, at - index.place[posting]])
    found = found[:, np.lexsort(found[::-1])]
    agree = (found[0, 1:] == found[0, :-1]) & (found[1, 1:] == found[1, :-1]) & (found[2, 1:] - found[2, :-1] <= DRIFT)
    notice, text, begin = np.unique(found[:, :-1][:, agree], axis=1)
    return notice, text, begin


def _matches(numbers: np.ndarray, before: np.ndarray, text: np.ndarray, begin: np.ndarray, wording: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Share of the wording that stands near its place after each beginning; 0 where the key phrase is missing."""
    at = begin[:, None] + np.arange(-DRIFT, len(wording) + DRIFT)
    inside = (at >= before[text][:, None]) & (at < before[text + 1][:, None])
    words = np.where(inside, numbers[np.clip(at, 0, len(numbers) - 1)], -1)
    near = np.zeros((len(begin), len(wording)), bool)
    for shift in range(2 * DRIFT + 1):
        near |= words[:, shift : shift + len(wording)] == wording
    places = words.shape[1] - len(key) + 1
    spoken = np.ones((len(begin), places), bool)
    for k, number in enumerate(key):
        spoken &= words[:, k : k + places] == number
    return near.mean(axis=1) * spoken.any(axis=1)


def word_counts(docs: DataFrame, known: np.ndarray) -> dict[int, int]:
    """In how many texts each licence word occurs; one small row per word reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, _, data, places in chunks(batch):
                words, before = _words(data, places)
                number = _numbers(words, known)
                at = np.flatnonzero(number >= 0)
                text = np.searchsorted(before, at, side="right") - 1
                total += np.bincount(np.unique(text * len(known) + number[at]) % len(known), minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], ["word", "texts"])

    counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word bigint, texts bigint")
    return {r["word"]: r["texts"] for r in counts.groupBy("word").agg(F.sum("texts").alias("texts")).collect()}


def find_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, phrases: dict[str, str] | None = None) -> DataFrame:
    """Licences named in each text of ``docs`` (doc_id, text).

    Returns per row doc_id, n_words, n_base (places of the phrases), first_word and
    last_word (their first and last place, else null), base_labels, labels (with
    those of notices) and score, the best match of a notice from 0 to 1, 1 where a
    phrase stands. A null or empty text has no words and score 0; repeated doc_ids
    keep a row each.
    """
    phrases = PHRASES if phrases is None else phrases
    known = _licence_words(notices, phrases)
    texts = word_counts(docs, known)
    wordings = [_numbers(_split(n.text), known) for n in notices]
    keys = [_numbers(_split(n.key), known) for n in notices]
    spoken = {p: _numbers(_split(p), known) for p in phrases}
    index = build_index(wordings, texts, len(known))

    def matches(numbers: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, str, float]]:
        """Text, label and match of every notice found."""
        which, text, begin = _beginnings(numbers, before, index)
        for notice in np.unique(which).tolist():
            of_notice = np.flatnonzero(which == notice)
            for block in np.split(of_notice, range(_BLOCK, len(of_notice), _BLOCK)):
                share = _matches(numbers, before, text[block], begin[block], wordings[notice], keys[notice])
                for k in np.flatnonzero(share >= LEAST_MATCH).tolist():
                    yield int(text[block[k]]), notices[notice].label, float(share[k])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, places in chunks(batch):
                words, before = _words(data, places)
                numbers = _numbers(words, known)
                n = end - first
                base: list[list[int]] = [[] for _ in range(n)]
                base_labels: list[set[str]] = [set() for _ in range(n)]
                labels: list[set[str]] = [set() for _ in range(n)]
                score = np.zeros(n)
                for phrase, label in phrases.items():
                    at = _runs(numbers, spoken[phrase])
                    owner = np.searchsorted(before, at, side="right") - 1
                    inside = at + len(spoken[phrase]) <= before[owner + 1]
                    for word, text in zip(at[inside].tolist(), owner[inside].tolist(), strict=True):
                        base[text].append(word - int(before[text]))
                        base_labels[text].add(label)
                        score[text] = 1.0
                for text, label, share in matches(numbers, before):
                    labels[text].add(label)
                    score[text] = max(score[text], share)
                columns = {
                    "doc_id": batch.column("doc_id")[first:end],
                    "n_words": pa.array(np.diff(before)),
                    "n_base": pa.array([len(b) for b in base], pa.int64()),
                    "first_word": pa.array([min(b, default=None) for b in base], pa.int64()),
                    "last_word": pa.array([max(b, default=None) for b in base], pa.int64()),
                    "base_labels": pa.array([",".join(sorted(b)) for b in base_labels], pa.string()),
                    "labels": pa.array([",".join(sorted(a | b)) for a, b in zip(labels, base_labels, strict=True)], pa.string()),
                    "score": pa.array(score),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(scan, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double")
