"""Exact quantiles against NumPy, with whole groups sorted and with brackets."""

import numpy as np
import pytest

from lumenstat.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


@pytest.mark.parametrize("accuracy", [10_000, 100])
def test_equals_numpy_with_ties_and_distinct_values(spark, accuracy):
    rng = np.random.default_rng(5)
    values = {"distinct": rng.normal(size=4001), "ties": rng.integers(0, 7, 3000).astype(float), None: np.array([2.5])}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("distinct", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    found = {r["g"]: r["q"] for r in exact_quantiles(df, "v", PROBS, ["g"], accuracy).collect()}
    assert set(found) == set(values)
    for g, vs in values.items():
        np.testing.assert_allclose(found[g], np.quantile(vs, PROBS), rtol=1e-12)


def test_no_rows_give_no_row(spark):
    assert exact_quantiles(spark.createDataFrame([], "v double"), "v", [0.5]).count() == 0
