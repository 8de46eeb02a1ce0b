"""Operator branches that the shared tables do not reach."""

import contextlib
import io

from feedflow.operators import dedupe
from feedflow.operators.joins import broadcast_if_small


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


# Made-up rows: key 1 delivered three times, key 2 twice, key 3 once; copies are identical.
ROWS = [(1, "a" * 50), (1, "a" * 50), (2, "b"), (3, "c"), (1, "a" * 50), (2, "b")]


def test_drop_copies_wide_without_file_positions(spark):
    df = spark.createDataFrame(ROWS, "k BIGINT, payload STRING")
    got = sorted(map(tuple, dedupe.drop_copies_wide(df, ["k"]).collect()))
    assert got == [(1, "a" * 50), (2, "b"), (3, "c")]


def test_drop_copies_wide_from_files(spark, tmp_path):
    spark.createDataFrame(ROWS, "k BIGINT, payload STRING").repartition(3).write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    out = dedupe.drop_copies_wide(df, ["k"])
    assert sorted(map(tuple, out.collect())) == [(1, "a" * 50), (2, "b"), (3, "c")]
    assert "_metadata" in plan_of(out) or "row_index" in plan_of(out)


def test_drop_copies_wide_with_too_many_repeated_keys(spark):
    df = spark.createDataFrame(ROWS, "k BIGINT, payload STRING")
    got = sorted(map(tuple, dedupe.drop_copies_wide(df, ["k"], max_broadcast=1).collect()))
    assert got == [(1, "a" * 50), (2, "b"), (3, "c")]


def test_drop_copies_wide_without_repeats_returns_input(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "k BIGINT, payload STRING")
    assert dedupe.drop_copies_wide(df, ["k"]) is df


def test_broadcast_only_below_the_limit(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        left = spark.range(100)
        assert "BroadcastHashJoin" in plan_of(left.join(broadcast_if_small(spark.range(5), 10), "id"))
        assert "BroadcastHashJoin" not in plan_of(left.join(broadcast_if_small(spark.range(50), 10), "id"))
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_keep_last_picks_largest_order_per_key(spark):
    df = spark.createDataFrame([(1, 1, "old"), (1, 3, "new"), (1, 2, "mid"), (2, 1, "only")],
                               "k INT, seq INT, v STRING")
    got = sorted(map(tuple, dedupe.keep_last(df, ["k"], ["seq"]).collect()))
    assert got == [(1, 3, "new"), (2, 1, "only")]
