"""Group-membership operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def members_per_group(df: DataFrame, member: str, group: str, count_name: str) -> DataFrame:
    """Distinct (member, group) pairs, each with the number of distinct non-null members
    of its group. Null groups form one group.

    The window ``count(member) over (partition by group)`` would send a whole group to
    one task; instead the counts are aggregated (partially, per task) and joined back
    with a null-safe key. The counts table has one row per group, so adaptive
    execution broadcasts it once its size is measured.
    """
    pairs = df.select(member, group).distinct()
    counts = pairs.groupBy(group).agg(F.count(member).alias(count_name))
    counts = counts.withColumnRenamed(group, "_g")
    out = pairs.join(counts, pairs[group].eqNullSafe(counts["_g"]))
    return out.select(member, group, count_name)
