"""Model preparation and boosted trees: split sizes, train-only fitting, planted signal, save and reload."""

import datetime
import math

import pytest
from pyspark.sql import functions as F
from shelfcast.operators import encoding


def test_standardisation_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,)], "x double")
    stats = encoding.fit_standard_scaler(df, ["x"]).first()
    assert stats["x__mean"] == 4.0 and abs(stats["x__std"] - 3.0822) < 1e-4


class _Recorder:
    """Stands in for the fitted preprocessing and the model: standardises in place, as the real one does, and predicts 1."""

    def __init__(self):
        self.seen = []

    def transform(self, rows, keep=None):
        if keep is None:
            return rows.withColumn("prediction", F.lit(1.0))
        self.seen.append({r["store_id"]: (r["profit"], r["hist"]) for r in rows.collect()})
        return rows.withColumn("profit", F.lit(-9.0)).select(*keep, F.array(F.lit(0.0)).alias("features"))
