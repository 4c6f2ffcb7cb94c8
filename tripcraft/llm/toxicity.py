"""Toxic texts, found by a subsequence kernel on phrases.

Two phrases of up to three words are alike as far as their words share letter
triples, also with letters in between, each gap counting less. So an insult with
inserted or dropped characters stays near the plain one. A support vector machine
on a Nystroem map of that kernel learns from labelled sentences: a toxic one gives
its worst phrase as an example, a clean one those that look most toxic. Since the
map is linear in the triples, the whole machine comes down to one weight per
triple. How toxic a text is depends on its phrases above the machine's line and on
its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.hashing import LOWER, chunks, fingerprints, running_sum, word_bounds

#: Labelled texts of each class that the model is fitted on; sentences of each class taken from them, and a sentence's letters.
TRAINING_TEXTS, TRAINING_SENTENCES, SENTENCE = 3000, 150_000, 1000

#: Words of a phrase.
PHRASE = 3

#: Of each class: landmarks of the kernel, and phrases that join a fit.
LANDMARKS, TRAINING_PHRASES = 300, 3000

#: Fits, each with the clean phrases that the one before took for toxic; and the weight of the machine's own size in a fit.
ROUNDS, RIDGE = 5, 1e-4

#: Phrases that are written out as vectors of all triples at once; sentences and words worked on at once in a fit.
_ROWS, _SENTENCES, _WORDS = 200, 2000, 50_000

#: Twice the log-likelihood ratio from which a word belongs to toxic texts; the first fit starts from such words.
LEAST_EVIDENCE = 20.0

#: Letters of a triple lie within this many places; each letter in between counts DECAY.
SPAN, DECAY = 5, 0.6

#: Letters that stand alone, so many in a row, are read as one word.
SPELLED_OUT = 4

#: Words added to a text's length, so that very short texts don't stand out.
FEW_WORDS = 20

TRIPLES = 1 << 15

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# A triple's number is the sum of one code for each place: distinct for a to z, spread at random for the bytes of other letters.
_CODES = np.random.default_rng(3).integers(0, TRIPLES, (3, 256))
_CODES[:, ord("a") : ord("z") + 1] = np.arange(1, 27) * np.array([[1024], [32], [1]])


def _letters_only(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and white space alone, so that marks inside a word vanish; spelled-out words closed up."""
    data = LOWER[data]
    keep = _LETTER[data] | _SPACE[data]
    for _ in range(2):
        before = np.concatenate([[0], np.cumsum(keep)])
        data, places = data[keep], before[places]
        starts, ends, _counts = word_bounds(~_SPACE[data], places)
        alone = np.concatenate([[False], ends - starts == 1, [False]])
        edges = np.flatnonzero(np.diff(alone.astype(np.int8)))
        keep = np.ones(len(data), bool)
        for a, b in edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2), axis=1)[:, 0] >= SPELLED_OUT].tolist():
            inner = ~_SPACE[data[starts[a] : ends[b - 1]]]
            inner[np.isin(np.arange(starts[a], ends[b - 1]), places)] = True
            keep[starts[a] : ends[b - 1]] = inner
        if keep.all():
            break
    return data, places


def _triples(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Triples of words: which word, which triple, how much each counts."""
    lengths = ends - starts
    word = np.repeat(np.arange(len(starts)), lengths)
    place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[word]
    first, middle, last = (codes[data] for codes in _CODES)
    for span in range(2, SPAN):
        inside = np.flatnonzero(place + span < ends[word])
        at, owner = place[inside], word[inside]
        for step in range(1, span):
            yield owner, (first[at] + middle[at + step] + last[at + span]) % TRIPLES, DECAY ** (span - 2)


def _sizes(lengths: np.ndarray) -> np.ndarray:
    """Squared length of words' vectors, by their number of letters."""
    return sum(np.maximum(lengths - span, 0) * (span - 1) * DECAY ** (2 * span - 4) for span in range(2, SPAN))


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = [t.encode() for t in texts]
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])


def phrase_vectors(phrases: list[str]) -> np.ndarray:
    """Each phrase's triples as a dense vector of about length one."""
    data, places = _joined(phrases)
    starts, ends, before = word_bounds(~_SPACE[data], places)
    phrase = np.repeat(np.arange(len(phrases)), np.diff(before))
    out = np.zeros((len(phrases), TRIPLES), np.float32)
    for owner, triple, much in _triples(data, starts, ends):
        np.add.at(out, (phrase[owner], triple), np.float32(much))
    size = np.bincount(phrase, _sizes(ends - starts), minlength=len(phrases))
    out /= np.sqrt(np.maximum(size, 1)).astype(np.float32)[:, None]
    return out


def _word_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each word's weighted sum of triples."""
    total = np.zeros(len(starts))
    for owner, triple, much in _triples(data, starts, ends):
        total += np.bincount(owner, weights[triple] * much, minlength=len(starts))
    return total


def _worst_phrases(total: np.ndarray, size: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the highest value of a phrase that begins with it, and that phrase's number of words.

    Takes the words' sums and sizes, and how many words come before each text.
    """
    left = np.repeat(before[1:], np.diff(before)) - np.arange(len(total))
    value, length = total / np.sqrt(np.maximum(size, 1)), np.ones(len(total), np.int64)
    sums, sizes = total.copy(), size.copy()
    for words in range(2, PHRASE + 1):
        whole = np.flatnonzero(left >= words)
        sums[whole] += total[whole + words - 1]
        sizes[whole] += size[whole + words - 1]
        longer = sums[whole] / np.sqrt(np.maximum(sizes[whole], 1))
        better = longer > value[whole]
        value[whole[better]], length[whole[better]] = longer[better], words
    return value, length


def text_features(data: np.ndarray, places: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each text: how far its phrases lie above the line, each counting up to 1, and its number of words; both as logarithms."""
    data, places = _letters_only(data, places)
    starts, ends, before = word_bounds(~_SPACE[data], places)
    features, words = np.zeros((len(places) - 1, 2)), np.diff(before)
    if len(starts):
        _, one, number = np.unique(fingerprints(running_sum(data), starts, ends), return_index=True, return_inverse=True)
        total = _word_sums(data, starts[one], ends[one], weights)[number]
        value = _worst_phrases(total, _sizes(ends - starts), before)[0] + weights[-1]
        filled = np.flatnonzero(words)
        features[filled, 0] = np.log1p(np.add.reduceat(np.clip(value, 0, 1), before[filled]))
    features[:, 1] = np.log(FEW_WORDS + words)
    return features


def _fit_once(toxic: list[str], clean: list[str], rarity: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Weights of triples: a linear machine with squared hinge loss on the Nystroem map of the kernel."""
    landmarks = phrase_vectors([*rng.permutation(toxic)[:LANDMARKS].tolist(), *clean[:LANDMARKS]])
    landmarks *= rarity
    size, basis = np.linalg.eigh(landmarks @ landmarks.T)
    useful = size > 1e-4
    # Inner products of mapped phrases equal the kernel on the landmarks' span.
    to_map = landmarks.T @ (basis[:, useful] / np.sqrt(size[useful]))
    to_map *= rarity[:, None]
    del landmarks
    mapped = np.concatenate([phrase_vectors(part[i : i + _ROWS]) @ to_map for part in (toxic, clean) for i in range(0, len(part), _ROWS)])
    mapped = np.hstack([mapped, np.ones((len(mapped), 1))])
    label = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    share = np.where(label > 0, 0.5 / len(toxic), 0.5 / len(clean))
    machine = np.zeros(mapped.shape[1])
    for _ in range(20):
        # Newton's step: least squares on the phrases within the margin.
        near = label * (mapped @ machine) < 1
        inner, own = mapped[near], np.sqrt(share[near])
        inner *= own[:, None]
        step = np.linalg.solve(inner.T @ inner + RIDGE * np.eye(len(machine)), inner.T @ (own * label[near]))
        if np.allclose(step, machine, atol=1e-6):
            break
        machine = step
    weights = np.append(to_map @ machine[:-1], machine[-1])
    # One letter three times says nothing about a word, and may come very often.
    weights[np.arange(1, 27) * (1024 + 32 + 1)] = 0
    return weights


def _marked_words(word: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words in more toxic texts than chance explains, and the other words of clean ones, each most frequent first.

    Takes each place's word, text, and whether its sentence is toxic. A text counts once for a word.
    """
    _, once = np.unique((word.astype(np.int64) * (text.max() + 1) + text) * 2 + toxic, return_index=True)
    word, toxic = word[once], toxic[once]
    share = toxic.mean()
    bad, good = np.bincount(word, toxic), np.bincount(word, ~toxic)
    evidence = 2 * sum(n * np.log(np.maximum(n, 1) / (bad + good) / chance) for n, chance in ((bad, share), (good, 1 - share)))
    marked = (evidence > LEAST_EVIDENCE) & (bad > 20 * share * good)
    order = np.argsort(-(bad + good), kind="stable")
    return order[marked[order]], order[((good > 0) & ~marked)[order]]


def _numbered_words(sentences: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words; the number of the word at each place; how many places come before each sentence (plus all)."""
    written, prints, counts = {}, [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for i in range(0, len(sentences), _SENTENCES):
        data, places = _letters_only(*_joined(sentences[i : i + _SENTENCES]))
        starts, ends, before = word_bounds(~_SPACE[data], places)
        found = fingerprints(running_sum(data), starts, ends)
        for word, at in zip(*(part.tolist() for part in np.unique(found, return_index=True)), strict=True):
            if word not in written:
                written[word] = data[starts[at] : ends[at]].tobytes().decode()
        prints.append(found)
        counts.append(np.diff(before))
    distinct, number = np.unique(np.concatenate(prints), return_inverse=True)
    return [written[word] for word in distinct.tolist()], number.astype(np.int32), np.cumsum(np.concatenate(counts))


def fit_sentences(sentences: list[str], toxic: np.ndarray, text: np.ndarray, seed: int = 7) -> np.ndarray | None:
    """Weights of triples (and an offset), learnt from sentences, whether each is from a toxic text, and from which text.

    The first fit starts from words that mark toxic texts. After each fit, the clean
    phrases that look most toxic join the examples; before the last one, so does
    the worst phrase of each toxic sentence, if it lies above the line. Triples
    common among clean phrases count less in the kernel. None if no word tells
    toxic texts from clean ones.
    """
    rng = np.random.default_rng(seed)
    words, number, before = _numbered_words(sentences)
    sentence = np.repeat(np.arange(len(sentences), dtype=np.int32), np.diff(before))
    bad = toxic[sentence]
    if bad.all() or not bad.any():
        return None
    marked, others = ([words[k] for k in part[:TRAINING_PHRASES]] for part in _marked_words(number, np.unique(text, return_inverse=True)[1][sentence], bad))
    if not marked or not others:
        return None
    power = sum((phrase_vectors(others[i : i + _ROWS]) ** 2).sum(axis=0) for i in range(0, len(others), _ROWS)) / len(others)
    rarity = (1 / np.sqrt(1 + power * 1e4)).astype(np.float32)
    weights = _fit_once(marked, others, rarity, rng)
    bounds = [(data, places[:-1], places[1:]) for data, places in (_joined(words[i : i + _WORDS]) for i in range(0, len(words), _WORDS))]
    size = np.concatenate([_sizes(ends - starts) for _, starts, ends in bounds])[number]

    def examples(weights: np.ndarray) -> tuple[list[str], list[str]]:
        """Worst phrases of toxic sentences, as far as they lie above the line, and the clean phrases that look most toxic."""
        total = np.concatenate([_word_sums(*part, weights) for part in bounds])[number]
        value, length = _worst_phrases(total, size, before)
        order = np.argsort(-value, kind="stable")
        worst, clean = order[bad[order]], order[~bad[order]]
        worst = worst[np.unique(sentence[worst], return_index=True)[1]]
        worst = worst[value[worst] + weights[-1] > 0]
        clean = clean[np.sort(np.unique(number[clean], return_index=True)[1])][:TRAINING_PHRASES]
        worst, clean = ([" ".join(words[k] for k in number[at : at + length[at]]) for at in part.tolist()] for part in (worst, clean))
        return [phrase for phrase, _ in Counter(worst).most_common(TRAINING_PHRASES)], clean

    for fit in range(1, ROUNDS):
        worst, clean = examples(weights)
        if fit == ROUNDS - 1:
            marked = list(dict.fromkeys([*marked, *worst]))
        others = list(dict.fromkeys([*clean, *others]))
        weights = _fit_once(marked, others, rarity, rng)
    return weights


def with_features(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """``texts`` with the two ``text_features``, ``above`` and ``size``, in place of the text."""
    others = [c for c in texts.columns if c != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [text_features(data, places, weights) for _, _, data, places in chunks(batch)]
            above, size = np.concatenate([np.zeros((0, 2)), *parts]).T
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(above), pa.array(size)], [*others, "above", "size"])

    return texts.mapInArrow(judge, f"{schema}, above double, size double")


def _logistic(features: np.ndarray, label: np.ndarray) -> list[float]:
    """Weights of the features, and an offset, that turn them into probabilities."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), x.T @ (label - p) - 1e-2 * w)
    return w.tolist()


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_TEXTS) -> DataFrame:
    """The chance that each text of ``docs`` (doc_id, text) is toxic, learnt from ``labels`` (doc_id, toxic).

    The model is fitted on sentences of at most ``sample`` labelled texts of each
    class; which ones depends on their ids alone. Returns doc_id and score. Texts are
    judged whole, however long. Null and empty texts get the score of a short text
    without toxic phrases; repeated doc_ids keep a row each, and further columns are
    ignored. Without labels of both
    classes every score is 0.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = [labels.where(F.col("toxic") == toxic).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for toxic in (0, 1)]
    # Twice ``sample`` rows at most, so the broadcast is bounded.
    chosen = docs.join(F.broadcast(parts[0].unionAll(parts[1])), "doc_id").persist()
    # Copies of a text repeat its sentences; each sentence counts once, as toxic if only toxic texts have it.
    pieces = F.explode(F.regexp_extract_all("text", F.lit(r"[^.!?\n]{1,%d}" % SENTENCE), F.lit(0))).alias("sentence")
    sentences = chosen.select("doc_id", "toxic", pieces).groupBy("sentence").agg(F.min("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")).persist()
    parts = [sentences.where(F.col("toxic") == toxic).orderBy(F.xxhash64("sentence"), "sentence").limit(TRAINING_SENTENCES).toArrow() for toxic in (0, 1)]
    sentences.unpersist()
    rows = pa.concat_tables(parts)
    weights = fit_sentences(rows["sentence"].to_pylist(), rows["toxic"].to_numpy() == 1, rows["doc_id"].to_numpy())
    if weights is None:
        chosen.unpersist()
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    judged = np.array([tuple(r) for r in with_features(chosen.select("text", "toxic"), weights).select("above", "size", "toxic").collect()], float)
    chosen.unpersist()
    above, size, offset = _logistic(judged[:, :2], judged[:, 2])
    return with_features(docs, weights).select("doc_id", (1 / (1 + F.exp(-(F.col("above") * above + F.col("size") * size + offset)))).alias("score"))
