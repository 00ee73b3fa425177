"""Rounding to the cent matches NumPy's half-to-even rounding, and cent sums
are exact."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.money import money_sum, round2

FINITE = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False)
# exact ties such as 0.125 and 2.675-like values that are not ties in binary
TIES = st.integers(min_value=-10**7, max_value=10**7).map(lambda k: (2 * k + 1) / 200)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(FINITE, TIES, st.just(-0.001), st.just(0.005), st.just(None)), min_size=1, max_size=60))
def test_round2_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", T.DoubleType())]))
    got = [r.y for r in df.select(round2("x").alias("y")).collect()]
    for v, g in zip(values, got):
        if v is None:
            assert g is None
        else:
            want = float(np.round(v, 2)) + 0.0
            assert g == want and math.copysign(1.0, g) == math.copysign(1.0, want), (v, g, want)


def test_cent_sums_are_exact(spark):
    values = [0.1] * 10 + [0.2] * 5 + [-0.3] * 3 + [None]
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", T.DoubleType())]))
    assert df.select(money_sum("x")).first()[0] == 1.1
    assert df.where(F.lit(False)).select(money_sum("x")).first()[0] == 0.0
