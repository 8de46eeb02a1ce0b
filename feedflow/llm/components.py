"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.session import shared_dir


def _around_each(links: DataFrame) -> DataFrame:
    """Links from each larger neighbour of a node to the least node in reach of one step."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.filter(F.col("other") > F.col("node")).join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
    )


def _below_each(links: DataFrame) -> DataFrame:
    """Links from a node and its smaller neighbours to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(least, "high").filter(F.col("low") != F.col("least")).select("low", "least")
    return least.union(others).toDF("high", "low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for every node that the two
    columns of ``links`` name; repeated links and links to oneself do no harm.

    Links are bent towards the least node around every node, then below it, until each
    component is a star. That takes few passes even for long chains, and no pass holds
    more than a link's two ends at once, so a node may have any number of links. Every
    pass is written to the shared checkpoint folder.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    links = links.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    before = None
    while True:
        links = _below_each(_around_each(links)).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % (1 << 40))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )
