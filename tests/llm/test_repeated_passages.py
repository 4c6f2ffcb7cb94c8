"""How much text the search for repeated passages moves between tasks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tripcraft.llm import repeated_passages


def _moved(spark, copies: int) -> int:
    """Bytes of text that one task deals for so many copies of a made-up text, each longer than what is worked on at once."""
    letters = random.Random(5)
    text = "".join(letters.choices("abcdefgh ", k=1_100_000))
    docs = spark.createDataFrame([(text,)], "text string").crossJoin(spark.range(copies).withColumnRenamed("id", "doc_id")).coalesce(1)
    names = repeated_passages._names(docs, 4).groupBy("bucket").applyInArrow(repeated_passages._repeated, "doc_id bigint, name bigint, frequent boolean")
    found = names.groupBy("doc_id").agg(F.collect_set(F.struct("name", "frequent")).alias("found"))
    texts = docs.join(found, "doc_id").select("doc_id", "text", "found").coalesce(1)
    return repeated_passages._deal(texts, 4).agg(F.sum(F.length("text"))).first()[0]


def test_a_task_moves_repeated_text_once(spark):
    assert _moved(spark, 4) == _moved(spark, 2)


def test_copies_in_different_chunks_are_removed(spark):
    letters = random.Random(6)
    text = "".join(letters.choices("abcdefgh ", k=1_100_000))
    # Made-up texts, dealt in descending order; the first one also repeats its beginning.
    docs = spark.createDataFrame([(4, text), (3, text[500:]), (1, text + text[:300])], "doc_id bigint, text string").coalesce(1)
    rows = {r["doc_id"]: r["n_removed"] for r in repeated_passages.remove_repeats(docs).select("doc_id", "n_removed").collect()}
    assert rows == {1: 300, 3: len(text) - 500, 4: len(text)}
