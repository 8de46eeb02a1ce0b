"""Jobs over the resort list (``resorts``): members per state, their cleaned form,
the largest states and groups of differently written names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflow.operators import ranking
from feedflow.operators.groups import members_per_group as members_per_group_op
from feedflow.sources.tables import RESORTS, read_table

# Accented Latin letters and the base letters they fold to, position by position.
ACCENTED = "ÀÁÂÃÄÅàáâãäåÇçÈÉÊËèéêëÌÍÎÏìíîïÑñÒÓÔÕÖØòóôõöøÙÚÛÜùúûüÝýÿ"
UNACCENTED = "AAAAAAaaaaaaCcEEEEeeeeIIIIiiiiNnOOOOOOooooooUUUUuuuuYyy"


def _resorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RESORTS)


def _sorted(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.col("resort_count_per_state").desc(),
        F.col("resort_name").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
    )


def members_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (resort_name, state) with the number of distinct resorts in its
    state, largest states first. Names compare exactly; null states form one group."""
    out = members_per_group_op(
        _resorts(spark, tables_dir), "resort_name", "state", "resort_count_per_state"
    )
    return _sorted(out)


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space (any Unicode space)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def members_per_group_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """members_per_group after trimming blanks, lower-casing names and upper-casing
    states (accents kept; empty strings become null)."""
    df = _resorts(spark, tables_dir).select(
        _empty_to_null(F.lower(strip_blanks(F.col("resort_name")))).alias("resort_name"),
        _empty_to_null(F.upper(strip_blanks(F.col("state")))).alias("state"),
    )
    return _sorted(members_per_group_op(df, "resort_name", "state", "resort_count_per_state"))


def states_top_k(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` states with the most distinct resort names (ties by state)."""
    df = _resorts(spark, tables_dir).filter(
        F.col("state").isNotNull() & F.col("resort_name").isNotNull()
    )
    per_state = df.groupBy("state").agg(F.count_distinct("resort_name").alias("resorts"))
    out = ranking.top_k(per_state, [F.col("resorts").desc(), F.col("state").asc()], k)
    return out.select(F.col("rank").cast("int"), "state", "resorts")


STATES_TOP_K_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY resorts DESC, state) AS INTEGER) AS rank, state, resorts
  FROM (SELECT state, count(DISTINCT resort_name) AS resorts FROM resorts
        WHERE state IS NOT NULL AND resort_name IS NOT NULL GROUP BY state))
WHERE rank <= 5
"""


def resort_key(name: Column) -> Column:
    """Spelling-insensitive key of a resort name: accents folded, lower case,
    punctuation dropped, runs of blanks collapsed, outer blanks removed."""
    folded = F.lower(F.translate(name, ACCENTED, UNACCENTED))
    letters = F.regexp_replace(folded, r"(?U)[^\w\s]", " ")
    return F.trim(F.regexp_replace(letters, r"(?U)\s+", " "))


ANY_LETTER = "\u0001"


def _strongest_neighbour(keys: DataFrame, candidate: Column) -> DataFrame:
    """``keys`` with ``near``: the most frequent candidate at most one edit away, itself included.

    Two keys are one edit apart exactly if they share a pattern: a key with one letter
    left open, or with an open letter put in. Keys of one pattern differ in that letter
    alone, so there are few of them however many names a state has.
    """
    key, n = F.col("key"), F.length("key")
    at = F.sequence(F.lit(0), n)
    replaced = F.transform(
        at, lambda i: F.concat(F.substr(key, F.lit(1), i - 1), F.lit(ANY_LETTER), F.substr(key, i + 1, n))
    )
    inserted = F.transform(at, lambda i: F.concat(F.substr(key, F.lit(1), i), F.lit(ANY_LETTER), F.substr(key, i + 1, n)))
    spread = keys.withColumn("pattern", F.explode(F.array_distinct(F.concat(replaced, inserted))))
    same = Window.partitionBy("state", "digits", "pattern")
    best = F.max(F.when(candidate, F.struct("rows", "key"))).over(same)
    return spread.withColumn("near", best).groupBy(*keys.columns).agg(F.max("near").alias("near"))


def resort_name_dedupe_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of differently written resort names that denote one resort in a state.

    Names fold to a key (see ``resort_key``: accents, case, punctuation and blanks do
    not matter) and states are trimmed and upper-cased. A key is taken for a typo of
    another that is one edit away, has the same digits and occurs in more rows, unless
    that one is a typo itself; so numbered resorts stay apart and no chain of edits
    forms. The group's canonical name is its most frequent spelling (ties: the
    smallest). One row per distinct spelling: state, resort_name, canonical_name,
    spellings (distinct spellings in the group) and rows (rows with this spelling).
    """
    df = _resorts(spark, tables_dir).filter(F.col("resort_name").isNotNull())
    df = df.select(
        _empty_to_null(F.upper(strip_blanks(F.col("state")))).alias("state"),
        "resort_name",
        resort_key(F.col("resort_name")).alias("key"),
    )
    spellings = df.groupBy("state", "key", "resort_name").agg(F.count(F.lit(1)).alias("rows"))
    keys = spellings.groupBy("state", "key").agg(F.sum("rows").alias("rows"))
    keys = keys.withColumn("digits", F.regexp_replace("key", r"\D", ""))
    stronger = F.col("near.rows") > F.col("rows")
    leading = _strongest_neighbour(keys, F.lit(True)).withColumn("leads", ~stronger).drop("near")
    groups = _strongest_neighbour(leading, F.col("leads")).select(
        F.col("state").alias("_g_state"),
        F.col("key").alias("_g_key"),
        F.when(stronger, F.col("near.key")).otherwise(F.col("key")).alias("group"),
    )
    same = F.col("state").eqNullSafe(F.col("_g_state")) & (F.col("key") == F.col("_g_key"))
    tagged = spellings.join(groups, same).select("state", "key", "resort_name", "rows", "group")
    group = Window.partitionBy("state", "group")
    best = F.min_by(
        F.col("resort_name"), F.struct((-F.col("rows")).alias("n"), F.col("resort_name"))
    ).over(group)
    return tagged.select(
        "state",
        "resort_name",
        best.alias("canonical_name"),
        F.count(F.lit(1)).over(group).alias("spellings"),
        F.col("rows").cast("long").alias("rows"),
    )
