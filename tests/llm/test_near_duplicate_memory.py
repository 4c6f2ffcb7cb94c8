"""Near-duplicate search takes little memory, in Python and for reading stored texts."""

from __future__ import annotations

import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tripcraft.llm import near_duplicates, storage


def test_signatures_take_bounded_memory():
    # Made-up texts: 4 MB of numbers, no two alike.
    texts = [" ".join(str(k * 1000 + n) for n in range(1000)) for k in range(600)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    summarise = near_duplicates._summaries(SimpleNamespace(mapInArrow=lambda work, kinds: work))
    tracemalloc.start()
    rows = sum(len(part) for part in summarise(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts) and peak < 40_000_000


def test_stored_texts_can_be_read_by_many_tasks(spark):
    # Made-up texts of random digits, 40 MB in one task.
    texts = spark.range(0, 20_000, 1, 1).select("id", F.concat(*(F.sha2(F.concat(F.col("id").cast("string"), F.lit(str(k))), 512) for k in range(16))).alias("text"))
    file = storage.stored(texts, "rows", **near_duplicates.ROW_GROUP).inputFiles()[0]
    assert pq.ParquetFile(file.removeprefix("file://")).num_row_groups > 2
