"""The chance that a trip paid by card is tipped.

The model is a logistic regression on pickup zone, hour, weekday and trip length. All of these
are categories, so payments that agree in them are one weighted example: the
regression runs on counts per cell, whose number doesn't grow with the payments.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months whose payments the model never learns from, to measure it on.
HELD_OUT_MONTHS = (11, 12)

FEATURES = ("zone", "hour", "weekday", "length")

#: Longest band of trip lengths; each band is about 1.4 times as long as the one before.
LONGEST_BAND = 14


def _features() -> list[Column]:
    miles = F.coalesce(F.greatest("trip_distance", F.lit(0.0)), F.lit(0.0))
    return [
        F.coalesce("pickup_zone_id", F.lit(0)).cast("double").alias("zone"),
        F.coalesce(F.hour("pickup_at"), F.lit(24)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek("pickup_at"), F.lit(0)).cast("double").alias("weekday"),
        F.least(F.floor(F.log2(miles + 1) * 2), F.lit(LONGEST_BAND)).cast("double").alias("length"),
    ]


def _log_odds(model: PipelineModel) -> Column:
    """The fitted regression as an expression: the intercept plus one weight for each feature's category.

    A category that the model has not met weighs nothing. The model itself cannot score rows in every
    session: its training summary holds the session, which Spark cannot send to tasks once rows were observed in it.
    """
    encoder, regression = model.stages[0], model.stages[-1]
    weights = np.split(regression.coefficients.toArray(), np.cumsum(encoder.categorySizes)[:-1])
    terms = [F.coalesce(F.get(F.lit(own), F.col(name).try_cast("int")), F.lit(0.0)) for name, own in zip(FEATURES, weights, strict=True)]
    return reduce(Column.__add__, terms, F.lit(regression.intercept))


def tip_propensity(payments: DataFrame, held_out_months: tuple[int, ...] = HELD_OUT_MONTHS) -> DataFrame:
    """Every payment's chance of a tip: payment_id, held_out, tipped (null if not reported), tip_probability.

    Payments without a reported tip and voided ones (no fare) teach the model nothing, but are
    scored too. A missing zone, time or distance is a category of its own, and so is a zone
    that no payment was learnt from. Without any payment to learn from, all chances are null.
    """
    known = F.col("tip_amount").isNotNull() & (F.col("fare_amount") > 0)
    held_out = F.coalesce(F.month("pickup_at").isin(*held_out_months), F.lit(False))
    tipped = (F.col("tip_amount") > 0).alias("tipped")
    rows = payments.select("payment_id", held_out.alias("held_out"), tipped, known.alias("known"), *_features())
    cells = rows.filter("known and not held_out").groupBy(*FEATURES, "tipped").agg(F.count(F.lit(1)).cast("double").alias("payments")).withColumn("label", F.col("tipped").cast("double"))
    cells = cells.checkpoint()
    result = ["payment_id", "held_out", "tipped"]
    if cells.isEmpty():
        return rows.select(*result, F.lit(None).cast("double").alias("tip_probability"))
    encoded = [f"{name}_category" for name in FEATURES]
    model = Pipeline(
        stages=[
            OneHotEncoder(inputCols=list(FEATURES), outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded, outputCol="features"),
            LogisticRegression(weightCol="payments", regParam=1e-4, maxIter=50),
        ]
    ).fit(cells)
    return rows.select(*result, (1 / (1 + F.exp(-_log_odds(model)))).alias("tip_probability"))
