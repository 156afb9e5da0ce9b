"""Distributed ranking and seeded sampling against brute force."""

import random

from pyspark.sql import functions as F

from riskflow.functions.ordering import global_rank
from riskflow.operators import sampling as S


def test_global_rank_many_buckets_with_hot_value(spark):
    rnd = random.Random(3)
    # A third of the rows share one first-key value; ties are broken by the id.
    rows = [(i, 5 if i % 3 == 0 else rnd.randint(0, 50), rnd.choice([0, 1])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, k long, flag long")
    got = global_rank(df, ["k", "id"], "pos", running={"flags": F.col("flag")}, ranges=15).collect()
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    want_pos = {r[0]: i + 1 for i, r in enumerate(order)}
    run, want_run = 0, {}
    for r in order:
        run += r[2]
        want_run[r[0]] = run
    assert {r["id"]: r["pos"] for r in got} == want_pos
    assert {r["id"]: r["flags"] for r in got} == want_run


def test_global_rank_groups(spark):
    rows = [(i, i % 2, (i * 7919) % 1000) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, g int, k long")
    got = global_rank(df, ["k", "id"], "pos", partition_by=["g"], ranges=20).collect()
    for g in (0, 1):
        sub = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        want = {r[0]: i + 1 for i, r in enumerate(sub)}
        assert {r["id"]: r["pos"] for r in got if r["g"] == g} == want


def test_stratified_split_and_folds(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(503)]
    df = spark.createDataFrame(rows, "stay_id long, label int")
    split = S.stratified_split(df).collect()
    for lab in (0, 1):
        m = sum(1 for r in rows if r[1] == lab)
        test = sum(1 for r in split if r["label"] == lab and r["split"] == "test")
        assert test == int(0.2 * m + 0.5)
    again = {r["stay_id"]: r["split"] for r in S.stratified_split(df.repartition(5)).collect()}
    assert again == {r["stay_id"]: r["split"] for r in split}
    folds = S.stratified_folds(df).collect()
    for lab in (0, 1):
        sizes = [sum(1 for r in folds if r["label"] == lab and r["fold"] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_sample_and_bootstrap(spark):
    df = spark.createDataFrame([(i,) for i in range(300)], "stay_id long")
    s = [r["stay_id"] for r in S.seeded_sample(df, 50).collect()]
    assert len(s) == len(set(s)) == 50
    assert len(S.seeded_sample(df, 1000).collect()) == 300
    b = S.bootstrap_draws(df, reps=3, size=200).collect()
    assert len(b) == 600 and {(r["rep"], r["draw"]) for r in b} == {(a, d) for a in range(3) for d in range(200)}
    assert all(0 <= r["stay_id"] < 300 for r in b)
