"""Ordered scans over range partitions equal a plain sequential scan."""

import random

import pytest

from feedflow.operators import ranking


@pytest.fixture()
def many_partitions(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", old)


def test_predecessor_and_running_count_cross_partitions(many_partitions):
    spark = many_partitions
    rng = random.Random(7)
    # Made-up (group, key, flag) rows; one group holds most rows, one group is null.
    rows = [(rng.choice(["A"] * 8 + ["B", None]), f"k{rng.randrange(10_000):05d}", rng.random() < 0.3)
            for _ in range(300)]
    rows = list({(g, k): (g, k, f) for g, k, f in rows}.values())
    df = spark.createDataFrame(rows, "g STRING, k STRING, f BOOLEAN")
    scanned = ranking.with_predecessor(df, ["g", "k"], ["g", "k"])
    counted = ranking.running_count(scanned, "f", "n").collect()
    ordered = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), r[1]))
    expected, running = {}, 0
    for i, (g, k, f) in enumerate(ordered):
        running += int(f)
        prev = ordered[i - 1] if i else None
        expected[(g, k)] = (prev[0] if prev else None, prev[1] if prev else None, prev is not None, running)
    got = {(r.g, r.k): (r._prev_g, r._prev_k, r._has_prev, r.n) for r in counted}
    assert got == expected


def test_dense_rank_global_cross_partitions(many_partitions):
    spark = many_partitions
    rng = random.Random(3)
    rows = [(i, float(rng.randrange(40))) for i in range(200)]
    df = spark.createDataFrame(rows, "id INT, v DOUBLE")
    got = {r.id: r.rk for r in ranking.dense_rank_global(df, "v", "rk").collect()}
    values = sorted({v for _i, v in rows}, reverse=True)
    assert got == {i: values.index(v) + 1 for i, v in rows}
