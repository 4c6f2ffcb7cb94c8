"""Tables between two steps: where they lie, and which of them may be removed."""

from __future__ import annotations

import uuid
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripcraft.llm import storage


def test_only_tables_of_this_run_are_removed(spark):
    own = storage.stored(spark.range(3), "own")
    other = f"{storage.shared_folder(spark)}/tripcraft-llm/elsewhere-{uuid.uuid4().hex}"
    spark.range(4).write.parquet(other)
    for table in (own, spark.read.parquet(other)):
        storage.remove(table)
    assert spark.read.parquet(other).count() == 4
    with pytest.raises(Exception, match="(?i)not.*(exist|found)"):
        spark.read.parquet(own.inputFiles()[0])


def test_a_cluster_without_a_shared_folder_is_an_error():
    # A made-up session of a cluster.
    context = SimpleNamespace(master="spark://cluster.example:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda name, default: default), sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(session)


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    # Made-up texts of 100,000 letters each, 40 MB in all.
    texts = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    assert storage.stored(texts.mapInArrow(sizes, "size bigint"), "sizes").agg(F.max("size")).first()[0] < 10_000_000
