"""CSV export of the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Text is written as given: the writer would otherwise trim leading and trailing blanks.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_marts_csv(spark: SparkSession, marts: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each mart in full as a CSV folder with a header; one (mart, rows_written, columns) row each.

    Values with commas, quotes or line breaks are quoted, inner quotes doubled;
    null is an empty field. Executors write the files in parallel; reading a
    folder back with the mart's schema gives the mart's rows.
    """
    report = []
    for name, df in marts.items():
        seen = Observation(f"export_{name}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{out_dir.rstrip('/')}/{name}")
        report.append((name, int(seen.get["rows"]), len(df.columns)))
    return spark.createDataFrame(report, "mart string, rows_written long, columns long")


def read_exported_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an exported mart folder back with its schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
