"""Fingerprints, their links and the groups they form."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import simhash_groups as s
from shoplens.llm.components import connected_components


def brute_roots(values, distance):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    a = np.array(values, np.int64).view(np.uint64)
    for i in range(len(a)):
        for j in np.flatnonzero(np.bitwise_count(a ^ a[i]) <= distance):
            x, y = find(values[i]), find(values[int(j)])
            root[max(x, y)] = min(x, y)
    return {v: find(v) for v in values}


@pytest.mark.parametrize("distance,segments,block", [(4, 3, 50_000), (4, 3, 5), (3, 2, 50_000), (5, 4, 50_000)])
def test_links_connect_what_brute_force_connects(spark, distance, segments, block):
    r = random.Random(distance * 10 + segments)
    values = set()
    for _ in range(60):  # dense clusters and chains of fingerprints a few bits apart
        v = r.getrandbits(64)
        for _ in range(r.choice([1, 2, 12])):
            values.add(v)
            for b in r.sample(range(64), r.randint(1, distance + 1)):
                v ^= 1 << b
    values = sorted(int(np.uint64(v).view(np.int64)) for v in values)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {row["node"]: row["root"] for row in connected_components(
        s.fingerprint_links(prints, distance, segments, block)).collect()}
    assert {v: roots.get(v, v) for v in values} == brute_roots(values, distance)


def test_a_common_segment_fills_no_entry(spark):
    """Many fingerprints share one segment: no task gets them all, and lookups that find nothing are dropped."""
    r = random.Random(5)
    values = {(r.getrandbits(42) << 22) | 12345 for _ in range(6000)}
    values |= {v ^ (1 << 3) ^ (1 << 40) for v in r.sample(sorted(values), 20)}
    values = sorted(int(np.uint64(v).view(np.int64)) for v in values)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    sizes = s._dealt_entries(prints, 4, 3, 500).groupBy("entry").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("probe").alias("lookups")).where("n > 500").collect()
    assert sizes and max(row["n"] for row in sizes) < 1500
    assert all(row["lookups"] < row["n"] for row in sizes)
    roots = {row["node"]: row["root"] for row in connected_components(s.fingerprint_links(prints, 4, 3, 500)).collect()}
    assert {v: roots.get(v, v) for v in values} == brute_roots(values, 4)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 500), (None, 1), (601, 600)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 301)}, 601: 600}


def test_groups_of_odd_documents(spark, documents):
    got = s.near_duplicate_groups(documents).collect()
    assert len(got) == 8
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] in (1, 2, 3, 5)} == {1: 1, 2: 2, 3: 2, 5: 5}
    assert all(r["fingerprint"] == 0 for r in got if r["doc_id"] in (2, 3))
    kept = s.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["-7", "1", "2", "5", "6", "None"]
    assert s.near_duplicate_groups(documents.limit(0)).count() == 0
