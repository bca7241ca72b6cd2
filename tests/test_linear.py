"""Linear fits from means and covariances equal those on all rows."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression

from sensorcast.models import linear


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 4)) @ rng.normal(size=(4, 4)) + 3
    x[:, 3] = 7.0
    y = x @ np.array([0.5, -1.0, 0.2, 0.0]) + rng.normal(size=400)
    return spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)], ["features", "label"]).cache()


@pytest.mark.parametrize("penalty, share, budget", [(0.001, 0.0, 50), (0.1, 0.5, 10), (0.1, 1.0, 2)])
def test_equivalent_rows_give_the_same_model(data, penalty, share, budget):
    rows, factor = linear.equivalent_rows(data, "features", "label")
    assert rows.count() == 10
    fit = lambda df, reg: LinearRegression(maxIter=budget, regParam=reg, elasticNetParam=share, solver="l-bfgs").fit(df)
    whole, small = fit(data, penalty), fit(rows, penalty * factor)
    assert np.allclose(whole.coefficients, small.coefficients, rtol=1e-6, atol=1e-9)
    assert small.intercept == pytest.approx(whole.intercept, rel=1e-6)


def test_few_rows_are_kept(data):
    rows, factor = linear.equivalent_rows(data.limit(8), "features", "label")
    assert (rows.count(), factor) == (8, 1.0)
