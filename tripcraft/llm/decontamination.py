"""Benchmark passages in training texts, found by spaced seeds.

A seed is a fixed mask over neighbouring words: the hash of the words it looks at,
whatever stands between them. So a passage with replaced words still shares seeds
with the original. Where a seed of a text meets one of a benchmark item, the two
are laid side by side and compared word by word. A text holds an item when it has
enough words of the whole item, or of any stretch of some length: an excerpt of a
long item gives it away too. All steps are DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.storage import stored

#: Words that each mask looks at, counted from its first. The last one fits between words replaced at every fourth place.
MASKS = ((0, 1, 3, 4, 6), (0, 2, 3, 5, 6), (0, 1, 2, 4, 5))
SPAN = 7

#: Share of the words of an item, or of a stretch of it, that a text must hold in place.
LEAST_SHARE = 0.75

#: Words of a stretch, and how far words put in or left out may move its parts against each other.
STRETCH, MOVED = 25, 8

def words(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.col(text).cast("string")), r"[^\p{L}\p{N}]+"), "")


def seeds(table: DataFrame, name: str) -> DataFrame:
    """One row per place and mask of each ``words`` array: the hash ``seed``, its place ``at``, and the row's ``name``."""
    # Rows without room for a mask have no seeds; the condition also keeps sequence() from counting down.
    last = F.when(F.size("words") >= SPAN, F.size("words") - SPAN)
    placed = table.where(last.isNotNull()).select(name, "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    hashes = [F.xxhash64(F.lit(k), *(F.get("words", F.col("at") + place) for place in mask)) for k, mask in enumerate(MASKS)]
    return placed.select(name, "at", F.explode(F.array(*hashes)).alias("seed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Pairs of texts and benchmark items they hold: doc_id, item_id, share of the item's words found in place.

    An item is held when ``least_share`` of its words, or of any 25 words in a row,
    are found; so the share of a long item's excerpt can be small. Only texts that share a seed with an item
    are compared with it: an item of under 20 words can escape all masks when a quarter of them is
    replaced. ``docs`` has
    doc_id and text, ``benchmark`` item_id and text. Null and short texts (under
    seven words) hold no item and are none. Texts with the same doc_id are judged as
    one; a repeated item is reported once.
    """
    items = benchmark.select("item_id", F.col("text").alias("item_text")).distinct()
    # Seeds are joined without their texts. Both tables are stored before they are joined, so Spark knows
    # their true sizes and sends one to all executors only if it is small.
    keys = seeds(items.select("item_id", words("item_text").alias("words")), "item_id").withColumnRenamed("at", "item_at").distinct()
    texts = docs.select("doc_id", words("text").alias("words"))
    hits = seeds(texts, "doc_id").join(stored(keys, "benchmark-seeds"), "seed").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
    places = stored(hits.distinct(), "benchmark-hits")
    # Each text and item is then fetched once for all places where the two are laid side by side. The
    # hits come first: they are few, so that most texts are passed over without moving.
    met = places.groupBy(F.col("doc_id").alias("hit_doc"), F.col("item_id").alias("hit_item")).agg(F.collect_set("shift").alias("shifts"))
    fetched = docs.select("doc_id", "text").join(met, F.col("hit_doc").eqNullSafe(F.col("doc_id"))).join(items, F.col("hit_item").eqNullSafe(F.col("item_id")))
    laid = fetched.select("doc_id", "item_id", words("text").alias("words"), words("item_text").alias("item_words"), "shifts").select("*", F.explode("shifts").alias("shift"))
    shift = F.col("shift")
    there = F.slice("words", F.greatest(shift, F.lit(0)) + 1, F.size("item_words"))
    before = F.greatest(-shift, F.lit(0))
    same = F.array_compact(F.transform(there, lambda word, k: F.when(word == F.get("item_words", k + before), k + before)))
    aligned = laid.select("doc_id", "item_id", "shift", F.size("item_words").alias("n"), same.alias("same"))
    by_shift = aligned.groupBy("doc_id", "item_id", "shift").agg(F.max(F.size("same")).alias("n_same"), F.max("n").alias("n"), F.flatten(F.collect_set("same")).alias("same"))
    # Words put in or left out move the rest of a passage, so shifts add up: all of them for the item, close ones for a stretch.
    # Each shift is in two bands, so that any two close ones share a band; it counts for the item in the first.
    band = F.floor(F.col("shift") / MOVED)
    banded = by_shift.select("doc_id", "item_id", "n", "n_same", "same", F.posexplode(F.array(band, band + 1)).alias("again", "band"))
    found = F.array_sort(F.array_distinct(F.flatten(F.collect_list("same"))))
    by_band = banded.groupBy("doc_id", "item_id", "band").agg(F.sum(F.when(F.col("again") == 0, F.col("n_same")).otherwise(0)).alias("n_same"), F.max("n").alias("n"), found.alias("found"))
    # A stretch has enough words when the last of so many found in a row is near the first.
    enough = math.ceil(least_share * STRETCH)
    near = F.zip_with("found", F.slice("found", enough, F.greatest(F.size("found"), F.lit(1))), lambda first, last: F.coalesce(last - first < STRETCH, F.lit(False)))
    judged = by_band.select("doc_id", "item_id", "n_same", "n", F.exists(near, lambda x: x).alias("stretch"))
    share = F.least(F.lit(1.0), F.sum("n_same") / F.max("n"))
    held = judged.groupBy("doc_id", "item_id").agg(share.alias("share"), F.max("stretch").alias("stretch"))
    return held.where((F.col("share") >= least_share) | F.col("stretch")).select("doc_id", "item_id", "share")


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the texts that hold a benchmark item; all columns stay."""
    leaked = stored(find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaked")).distinct(), "leaks")
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["leaked"]), "left_anti")
