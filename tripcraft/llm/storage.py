"""Tables that an operator stores between two of its steps."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripcraft.session import settings

#: Rows go to Python in batches of about this size, so that long texts take no more memory than short ones.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

#: Names of the folders made in this run, the only ones that are ever removed.
_made: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share, named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder of its own; on a
    cluster, where each machine would have another one, it is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        folder = tempfile.mkdtemp(prefix="tripcraft-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing else uses."""
    folder = f"{name}-{uuid.uuid4().hex}"
    _made.add(folder)
    return f"{shared_folder(spark)}/tripcraft-llm/{folder}"


def stored(df: DataFrame, name: str, **options: object) -> DataFrame:
    """``df`` written as Parquet, with the writer's ``options``, to the shared folder and read back.

    Later steps read the files instead of computing ``df`` again, also after an
    executor is lost.
    """
    path = new_path(df.sparkSession, name)
    with settings(df.sparkSession, BATCH_SETTINGS):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove(df: DataFrame) -> None:
    """Delete the files of a table made by ``stored`` in this run, when no later step reads it."""
    spark = df.sparkSession
    folders = {f.rsplit("/", 1)[0] for f in df.inputFiles()}
    jvm = spark.sparkContext._jvm
    for folder in folders:
        if folder.rsplit("/", 1)[-1] in _made:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
