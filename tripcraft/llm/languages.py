"""The language of texts, by Bayes' rule over several kinds of evidence.

A text's letter sequences give a likelihood for each language. What the markup
declares adds its own, and the host gives the prior: counts by host lean on those
of its address suffix, and these on the whole corpus, the more so the fewer texts
there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.llm.hashing import LOWER, chunks
from tripcraft.llm.storage import stored

#: Texts of each declared language that the letter statistics are learnt from, about; all if there are fewer.
TRAINING_TEXTS = 1000

#: Texts that must declare a language for its letters to be learnt.
LEAST_TEXTS = 5

#: Letter triples share this many counters.
COUNTERS = 1 << 15

#: A text counts as at most so many independent triples: its triples depend on each other.
MOST_EVIDENCE = 100

#: How often a declared language is right, and how many texts the wider prior weighs as.
DECLARED_RIGHT, PRIOR_TEXTS = 0.9, 10.0

#: For texts without any evidence, and for those in letters that fit no language learnt.
UNKNOWN, OTHER = "unknown", "other"


def _triples(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counter of the three bytes that begin at each place, and whether a letter is among them; digits and punctuation are alike."""
    data = LOWER[data].astype(np.int32)
    data[(data < ord("a")) | ((data > ord("z")) & (data < 128))] = ord(" ")
    letter = data != ord(" ")
    return (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) % COUNTERS, letter[:-2] | letter[1:-1] | letter[2:]


def declared_languages(texts: DataFrame) -> dict[str, int]:
    """Languages that enough texts declare, and how many do; codes have two letters, so they are few."""
    counted = texts.where(F.col("declared").rlike("^[a-z]{2}$")).groupBy("declared").count().where(F.col("count") >= LEAST_TEXTS)
    return {row["declared"]: row["count"] for row in counted.orderBy("declared").collect()}


def learn_letters(texts: DataFrame, declared: dict[str, int], sample: int = TRAINING_TEXTS) -> np.ndarray:
    """Log-probabilities of triples, one row per language, from a sample of the texts that declare it.

    ``declared`` counts those texts by language. A text is in the sample by its content, so the same
    table gives the same statistics however it is stored. The last row is for no language at all: every
    triple alike.
    """
    languages = list(declared)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), COUNTERS), np.int64)
        for batch in batches:
            declared = batch.column("declared").to_pylist()
            for first, _, data, places in chunks(batch):
                triples, lettered = _triples(data) if len(data) > 2 else (np.zeros(0, np.int64), np.zeros(0, bool))
                for k, (a, b) in enumerate(zip(places[:-1], places[1:], strict=True)):
                    if b - a > 2:
                        total[languages.index(declared[first + k])] += np.bincount(triples[a : b - 2][lettered[a : b - 2]], minlength=COUNTERS)
        language, triple = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(triple), pa.array(total[language, triple])], ["language", "triple", "n"])

    share = F.create_map(*(F.lit(x) for language, n in declared.items() for x in (language, int(1_000_000 * min(1, sample / n)))))
    drawn = F.pmod(F.xxhash64(*texts.columns), F.lit(1_000_000)) < share[F.col("declared")]
    chosen = texts.where(F.col("declared").isin(languages) & drawn).select("text", "declared")
    # One row per language and triple.
    counts = chosen.mapInArrow(count, "language bigint, triple bigint, n bigint").groupBy("language", "triple").agg(F.sum("n").alias("n"))
    table = np.full((len(languages) + 1, COUNTERS), 0.1)
    for row in counts.collect():
        table[row["language"], row["triple"]] += row["n"]
    table[-1] = 1.0
    return np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def text_evidence(texts: DataFrame, letters: np.ndarray, languages: Sequence[str]) -> DataFrame:
    """``texts`` without the text, with its log-likelihood under each language (and none) as ``evidence``."""
    others = [c for c in texts.columns if c != "text"]
    schema = T.StructType([*(f for f in texts.schema if f.name != "text"), T.StructField("evidence", T.ArrayType(T.DoubleType()))])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, _, data, places in chunks(batch):
                n = np.zeros(len(places) - 1, np.int64)
                out = np.zeros((len(n), len(languages) + 1), np.float64)
                if len(data) > 2:
                    # Triples without a letter say nothing about the language.
                    triples, lettered = _triples(data)
                    start = places[:-1].clip(0, len(triples))
                    end = np.maximum((places[1:] - 2).clip(0, len(triples)), start)
                    before = np.append(0, np.cumsum(lettered))
                    n = before[end] - before[start]
                    for k, row in enumerate(letters):
                        sums = np.concatenate([[0.0], np.cumsum(np.where(lettered, row[triples], 0.0), dtype=np.float64)])
                        out[:, k] = np.where(n > 0, sums[end] - sums[start], 0.0)
                parts.append(out * np.minimum(1.0, MOST_EVIDENCE / np.maximum(n, 1))[:, None])
            if parts:
                flat = np.concatenate(parts)
                evidence = pa.ListArray.from_arrays(pa.array(np.arange(0, flat.size + 1, flat.shape[1]), pa.int32()), pa.array(flat.reshape(-1)))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), evidence], [*others, "evidence"])

    return texts.mapInArrow(weigh, schema)


def identify_languages(texts: DataFrame, sample: int = TRAINING_TEXTS) -> DataFrame:
    """The language of each text, with the posterior probability as ``confidence``.

    ``texts`` has text, declared (a language or null), host (or null) and any
    columns that name the row, which are returned. The languages are those that the texts
    declare. A text whose letters fit none of them has the language it declares, or is ``other``. A
    text without evidence - null, empty or without letters - is ``unknown``. Rows are
    judged one by one, so repeated rows get the same answer.
    """
    texts = texts.withColumn("declared", F.lower(F.substring("declared", 1, 2))).withColumn("text", F.col("text").cast("string"))
    # Marks such as dashes take several bytes, as letters with accents do.
    texts = texts.withColumn("text", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))
    names = [c for c in texts.columns if c not in ("text", "declared", "host")]
    unlearnt = F.coalesce(F.when(F.col("declared").rlike("^[a-z]{2}$"), F.col("declared")), F.lit(OTHER))
    declared = declared_languages(texts)
    if not declared:
        return texts.select(*names, F.when(F.col("text").isNull(), UNKNOWN).otherwise(unlearnt).alias("language"), F.lit(0.0).alias("confidence"))
    languages = list(declared)
    letters = learn_letters(texts, declared, sample)
    evidence = stored(text_evidence(texts, letters, languages), "language-evidence")

    likeliest = F.array_position(F.col("evidence"), F.array_max("evidence"))
    said_known = F.col("declared").isin(languages)
    judged = evidence.withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1))
    counts = [F.sum((likeliest == k + 1).cast("double")).alias(f"n{k}") for k in range(len(languages))]
    by_host = judged.where("host is not null").groupBy("host", "suffix").agg(*counts)
    by_suffix = by_host.groupBy("suffix").agg(*(F.sum(f"n{k}").alias(f"s{k}") for k in range(len(languages))))
    whole = by_suffix.agg(*(F.coalesce(F.sum(f"s{k}"), F.lit(0.0)).alias(f"w{k}") for k in range(len(languages)))).first()
    everywhere = [(whole[k] + 1) / (sum(whole) + len(languages)) for k in range(len(languages))]

    def smoothed(prefix: str, wider: Sequence[Column]) -> list[Column]:
        total = sum((F.col(f"{prefix}{k}") for k in range(len(languages))), F.lit(0.0))
        return [(F.col(f"{prefix}{k}") + PRIOR_TEXTS * wider[k]) / (total + PRIOR_TEXTS) for k in range(len(languages))]

    suffix_prior = smoothed("s", [F.lit(p) for p in everywhere])
    priors = by_host.join(by_suffix, "suffix").select("host", F.array(*smoothed("n", suffix_prior)).alias("prior"))

    wrong = (1 - DECLARED_RIGHT) / max(1, len(languages) - 1)
    scores = []
    for k, language in enumerate(languages):
        prior = F.coalesce(F.col("prior")[k], F.lit(everywhere[k]))
        said = F.when(F.col("declared") == language, math.log(DECLARED_RIGHT)).when(said_known, math.log(wrong)).otherwise(math.log(1 / len(languages)))
        scores.append(F.col("evidence")[k] + F.log(prior) + said)
    none = F.col("evidence")[len(languages)] + math.log(1e-3)
    best = F.greatest(*scores, none)
    total = sum((F.exp(s - best) for s in (*scores, none)), F.lit(0.0))
    # Only a text without letters has no evidence at all.
    language = F.when(F.array_min("evidence") == 0, UNKNOWN)
    for name, score in zip(languages, scores, strict=True):
        language = language.when(score == best, name)
    return evidence.join(priors, "host", "left").select(*names, language.otherwise(unlearnt).alias("language"), (1 / total).alias("confidence"))


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, text, declared language and host of raw web pages (page_id, url, html)."""
    plain = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>", " "), r"(?s)<[^>]*>", " ")
    declared = F.regexp_extract("html", r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z]+)""", 1)
    return pages.select("page_id", plain.alias("text"), declared.alias("declared"), F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1).alias("host"))


def document_texts(docs: DataFrame, name: str = "doc_id") -> DataFrame:
    """The column that names the row, text, declared language and host of documents (doc_id, text, lang, source)."""
    return docs.select(name, "text", F.col("lang").alias("declared"), F.col("source").alias("host"))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with the recognised language as ``lang``, for later steps to use in place of the declared one.

    Texts that have no language, such as null, empty and letterless ones, are left out; all columns stay.
    """
    # Whole rows travel with their texts, so no join has to find them again.
    judged = identify_languages(document_texts(docs.withColumn("row", F.struct(*docs.columns)), "row"))
    kept = judged.where(F.col("language") != UNKNOWN)
    return kept.select(*((F.col("language") if c == "lang" else F.col("row")[c]).alias(c) for c in docs.columns))
