"""Fitted linear models under a key, for other sessions to load.

Each save is a folder of its own, and counts once Spark has set its success marker.
So a reader gets the last whole version, also while another one is being written or
after a writer was lost.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import quote

import numpy as np
from pyspark.sql import SparkSession

from cohortlab.operators.models import LinearModel


def _versions(spark: SparkSession, folder: str, key: str) -> list[str]:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{quote(key, safe='').replace('%', '=')}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(status.getPath().getParent().toString() for status in found)


def save_model(spark: SparkSession, folder: str, key: str, model: LinearModel, names: list[str]) -> None:
    """Add a version of the model `key`, with the names of its features."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    (spark.createDataFrame([(float(model.intercept), [float(w) for w in model.coef], names,
                             {k: float(v) for k, v in model.params.items()})],
                           "intercept double, coef array<double>, names array<string>, params map<string, double>")
     .coalesce(1).write.parquet(f"{folder}/{quote(key, safe='').replace('%', '=')}/{version}"))


def load_model(spark: SparkSession, folder: str, key: str) -> tuple[LinearModel, list[str]]:
    """The last saved version of a model and the names of its features. An unknown key is a KeyError."""
    versions = _versions(spark, folder, key)
    if not versions:
        raise KeyError(key)
    row = spark.read.parquet(versions[-1]).first()
    return LinearModel(row["intercept"], np.asarray(row["coef"]), dict(row["params"])), row["names"]
