"""Many linear fits from one pass over the data.

The squared error of a linear model depends on its training rows only through their means and
covariances. :func:`equivalent_rows` therefore replaces any number of rows by two for each
column with the same means and covariances; every fit of a grid then iterates over these.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def symmetric_rows(mean: np.ndarray, std: np.ndarray, correlation: np.ndarray) -> np.ndarray:
    """Rows with the given means, sample deviations and correlations, in pairs around the mean."""
    values, vectors = np.linalg.eigh(np.nan_to_num(correlation))  # constant columns have none
    n = 2 * len(mean)
    steps = (vectors * np.sqrt(np.clip(values, 0, None) * (n - 1) / 2)).T * std
    return np.concatenate([mean + steps, mean - steps])


def equivalent_rows(data: DataFrame, features: str, label: str) -> tuple[DataFrame, float]:
    """(rows, factor): least squares on ``rows`` with penalties times ``factor`` is that on ``data``.

    ``data`` that has hardly more rows than columns is returned as it is.
    """
    rows = data.select(array_to_vector(F.concat(vector_to_array(features), F.array(label))).alias("row"))
    found = rows.select(Summarizer.metrics("count", "mean", "std").summary(F.col("row")).alias("s")).first()["s"]
    n, n_rows = found["count"], 2 * len(found["mean"])
    if n <= n_rows:
        return data.select(features, label), 1.0
    correlation = Correlation.corr(rows, "row").first()[0].toArray()
    same = symmetric_rows(found["mean"].toArray(), found["std"].toArray(), correlation)
    # Losses are averaged over the rows, deviations over one row less.
    factor = (1 - 1 / n_rows) / (1 - 1 / n)
    return data.sparkSession.createDataFrame([(Vectors.dense(r[:-1]), float(r[-1])) for r in same],
                                             [features, label]).coalesce(1), factor
