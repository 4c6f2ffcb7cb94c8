"""Recommended Spark settings for the trip pipeline."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the pipeline is tuned for. hugeMethodLimit 8000 keeps a stage whose
# generated method would exceed the JVM's JIT size limit (8000 bytes of
# bytecode) out of whole-stage code generation; such a method would otherwise
# run interpreted. The staging-plus-fact projection is such a stage.
# coalescePartitions.minPartitionSize 128KB lets adaptive execution keep
# several writer tasks when a rebalanced partitioned write is small (one task
# would open hundreds of date files in turn); large writes are unaffected.
# cleanCheckpoints removes the round-by-round checkpoints of iterative jobs
# (zone-flow rank) once they are no longer referenced.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session with other settings for the jobs of a ``with`` block, and with its own ones afterwards."""
    own = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in own.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def build_session(master: str | None = None, app_name: str = "tripcraft", extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (``extra`` overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
