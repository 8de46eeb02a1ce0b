"""Results do not depend on how many partitions the shuffles use."""

import pytest

import compare
from feedflow.plans import approaches, resorts, sales, store


@pytest.mark.parametrize(
    "job",
    [
     approaches.object_rank_by_size, approaches.consecutive_day_streaks, resorts.members_per_group,
     resorts.resort_name_dedupe_fuzzy, sales.totals_by_code, sales.median_price_by_type_and_year,
     store.upsert_change_counts, store.point_in_time_store],
)
def test_same_result_with_one_or_many_partitions(spark, odd, job):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = compare.rows_of_spark(job(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = compare.rows_of_spark(job(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert compare.diff(one, many) == []
