"""Exact per-group order statistics equal sorting each group in Python."""

import math
import random

from capgrid.functions.ranks import exact_quantiles


def test_exact_quantiles_match_sorted_groups(spark):
    rng = random.Random(7)
    rows = []
    # One hot group holding most rows, many repeats of one value, plus small and single-row groups.
    rows += [("hot", float(rng.choice([5, 5, 5, 5, 1, 2, 9, rng.randint(0, 1000)]))) for _ in range(3000)]
    rows += [("small", float(v)) for v in (3, 1, 2)]
    rows += [("one", 42.0), ("nulls", None), ("nulls", 8.0)]
    rows += [("ties", 1.0)] * 500 + [("ties", 2.0)] * 500
    df = spark.createDataFrame(rows, "g string, v double")
    targets = {"p10": 0.1, "median": 0.5, "p99": 0.99, "top": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", targets, accuracy=20).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        vals.sort()
        for name, q in targets.items():
            k = max(1, math.ceil(q * len(vals)))
            assert got[g][name] == vals[k - 1], (g, name)
