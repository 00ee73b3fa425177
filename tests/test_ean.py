"""Bar code classes agree with a direct Python implementation."""

import os

from shoplens.plans import queries as q


def kind(value):
    if value is None:
        return "null", None
    t = value.strip(" \t\n\r\f\v")
    padded = value != t or (len(t) == 14 and t.isdigit() and t.startswith("0"))
    if not t or not all(c in "0123456789" for c in t):
        return "not_digits", padded
    if len(t) not in (8, 13, 14):
        return "bad_length", padded
    body = t[:-1][::-1]
    s = sum(int(c) * (3 if i % 2 == 0 else 1) for i, c in enumerate(body))
    return ("ok" if int(t[-1]) == (10 - s % 10) % 10 else "bad_check"), padded


def test_ean_quality(spark, data_root):
    for folder in ("sf0.01", "odd"):
        rows = q.ean_quality(spark, os.path.join(data_root, folder)).collect()
        assert rows
        for r in rows:
            assert (r.kind, r.padded) == kind(r.ean), r.ean
        assert {r.kind for r in rows} >= {"ok", "not_digits"}
