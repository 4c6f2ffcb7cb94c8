"""Readers for trip files and the zone lookup as the publisher delivers them.

Monthly trip files are named ``yellow_tripdata_YYYY-MM.parquet``. The
publisher changes column types between files (an integer column in one month,
a double in the next), so each file is validated and cast to the trip schema
on its own before the months are unioned: a single merged schema would fail
on the type clash, and one imposed schema would hide a missing column as nulls.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.config import REQUIRED_TRIP_COLUMNS, ZONE_NULL_TEXTS
from tripcraft.functions.rounding import round_amount

_LONG_COLUMNS = {"VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID", "payment_type"}
_TIME_COLUMNS = {"tpep_pickup_datetime", "tpep_dropoff_datetime"}


def trip_file_name(year: int, month: int) -> str:
    return f"yellow_tripdata_{year}-{month:02d}.parquet"


def validate_schema(df: DataFrame, expected: Iterable[str] = REQUIRED_TRIP_COLUMNS, label: str = "file") -> None:
    """Raise ``ValueError`` naming the missing columns; extra columns and order are accepted.

    Only the footer schema is consulted, so no row is read.
    """
    found = list(df.columns)
    missing = [c for c in expected if c not in found]
    if missing:
        raise ValueError(f"{label}: missing columns {missing}; found {found}")


def cast_trip_columns(df: DataFrame) -> DataFrame:
    """The twenty trip columns in trip-table order with the trip types.

    Integer codes stored as doubles are rounded before the cast (a cast alone
    would truncate), and NaN, which stands for a missing code there, becomes null.
    Amounts keep their values.
    """
    out = []
    for name in REQUIRED_TRIP_COLUMNS:
        c = F.col(name)
        dtype = dict(df.dtypes)[name]
        if name in _LONG_COLUMNS:
            if dtype in ("double", "float") or dtype.startswith("decimal"):
                c = F.when(~F.isnan(c.cast("double")), round_amount(c.cast("double"), 0))
            out.append(c.cast("long").alias(name))
        elif name in _TIME_COLUMNS:
            out.append(c.cast("timestamp_ntz").alias(name))
        elif name == "store_and_fwd_flag":
            out.append(c.cast("string").alias(name))
        else:
            out.append(c.cast("double").alias(name))
    return df.select(*out)


def read_trip_months(spark: SparkSession, root: str, year: int, months: Iterable[int]) -> tuple[DataFrame, dict[int, str]]:
    """Read the chosen months' files under ``root``, each validated and cast, as one DataFrame.

    Returns the union of the valid months (without rows if there are none) and, per month, why it
    was skipped: no file, or missing columns. Any other read error is raised.
    """
    frames, errors = [], {}
    for month in months:
        path = f"{root.rstrip('/')}/{trip_file_name(year, month)}"
        try:
            df = spark.read.parquet(path)
            validate_schema(df, label=trip_file_name(year, month))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            errors[int(month)] = f"no file {trip_file_name(year, month)}"
            continue
        except ValueError as missing:
            errors[int(month)] = str(missing)
            continue
        frames.append(cast_trip_columns(df).withColumn("source_month", F.lit(f"{year}-{month:02d}")))
    nothing = spark.createDataFrame([], ", ".join(f"{name} string" for name in REQUIRED_TRIP_COLUMNS))
    union = cast_trip_columns(nothing).withColumn("source_month", F.lit(""))
    for frame in frames:
        union = union.unionByName(frame)
    return union, errors


ZONE_CSV_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """The published zone CSV (with a header) as the raw zone table; ``N/A`` and empty text become null.

    Blanks and line breaks inside values are kept as given. A header with other names or an id
    that is no number is an error.
    """
    df = (
        spark.read.schema(ZONE_CSV_SCHEMA)
        .options(header="true", enforceSchema="false", mode="FAILFAST", multiLine="true", escape='"')
        .options(ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(path)
    )
    return df.select(
        "LocationID",
        *[F.when(~F.col(c).isin(*ZONE_NULL_TEXTS), F.col(c)).alias(c) for c in ("Borough", "Zone", "service_zone")],
    )
