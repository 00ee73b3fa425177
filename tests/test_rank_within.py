"""The skew-safe exact rank agrees with a brute-force rank."""

import random

from pyspark.sql import types as T

from shoplens.operators.rankings import rank_within


def brute_rank(rows, descending):
    out = {}
    for g, k, v in rows:
        if v is None:
            out[(g, k)] = None
            continue
        same = [w for h, _, w in rows if h == g and w is not None]
        better = sum(1 for w in same if (w > v if descending else w < v))
        out[(g, k)] = 1 + better
    return out


def test_rank_within_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    key = 0
    for g, n in [("hot", 600), ("a", 40), ("b", 1), ("c", 25)]:
        for _ in range(n):
            key += 1
            # heavy ties: few distinct values, plus a repeated hot value
            v = rnd.choice([0.0, 0.0, 0.0, rnd.randint(-50, 50) / 4])
            rows.append((g, key, v))
    rows.append(("c", key + 1, None))
    schema = T.StructType([T.StructField("g", T.StringType()), T.StructField("k", T.LongType()),
                           T.StructField("v", T.DoubleType())])
    df = spark.createDataFrame(rows, schema)
    for descending in (False, True):
        got = {(r.g, r.k): r.rank for r in rank_within(df, ["g"], "v", descending, buckets=5).collect()}
        assert got == brute_rank(rows, descending)
