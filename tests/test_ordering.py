"""Global and grouped numbering, and running maxima, against plain Python."""

import random

from pyspark.sql import functions as F

from ledgerline.operators.ordering import number_rows, number_within_groups, prior_maximum


def test_grouped_numbering_with_one_hot_group(spark):
    random.seed(7)
    # Made-up rows: group 0 holds most of them, so it spans several partitions.
    rows = [(0, i * 3) for i in range(5000)] + [(g, random.randint(0, 10**6)) for g in range(1, 300) for _ in range(5)]
    rows = list({(g, k): None for g, k in rows})
    df = spark.createDataFrame(rows, "g long, k long")
    got = {(r["g"], r["k"]): r["n"] for r in number_within_groups(df, "g", "k", "n", partitions=8).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        for i, k in enumerate(sorted(k for gg, k in rows if gg == g), start=1):
            want[(g, k)] = i
    assert got == want


def test_global_numbering_and_running_max(spark):
    random.seed(3)
    keys = random.sample(range(10**7), 3000)
    values = {k: random.randint(0, 10**6) for k in keys}
    df = spark.createDataFrame([(k, v) for k, v in values.items()], "k long, v long")
    numbered = {r["k"]: r["n"] for r in number_rows(df, ["k"], "n", partitions=7).collect()}
    assert [numbered[k] for k in sorted(keys)] == list(range(1, len(keys) + 1))
    best = {r["k"]: r["m"] for r in prior_maximum(df, "k", "v", "m", partitions=7).collect()}
    running = None
    for k in sorted(keys):
        assert best[k] == running
        running = values[k] if running is None else max(running, values[k])
    assert df.select(F.max("v")).first()[0] == running
