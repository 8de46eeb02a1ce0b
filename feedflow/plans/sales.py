"""Jobs over property sales (``price_paid``) and the street-to-area-code lookup
(``street_codes``).

Sales are skewed: one street name can hold a large share of all rows and has many
codes. The lookup jobs therefore aggregate sales per street before joining, so the
join multiplies one row per street instead of every sale, and only then sum per code.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.operators import ranking
from feedflow.operators.joins import broadcast_if_small
from feedflow.sources.tables import PRICE_PAID, STREET_CODES, read_table

# Property types the code totals cover.
FLAT_AND_TERRACED = ("flat", "terraced")


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRICE_PAID)


def _codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STREET_CODES).filter(F.col("name").isNotNull())


def _lookup_pairs(spark: SparkSession, tables_dir: str, by: list) -> DataFrame:
    """Flat and terraced sales paired with every lookup row of their street, pre-summed
    per (street, *by): columns code, *by, sales, total_price."""
    return _lookup_pairs_from(_sales(spark, tables_dir), _codes(spark, tables_dir), by)


def totals_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total price of flat and terraced sales per area code, largest first.

    Every sale pairs with every lookup row of its street (repeated lookup rows count
    again); streets without a code drop out.
    """
    pairs = _lookup_pairs(spark, tables_dir, [])
    out = pairs.groupBy("code").agg(F.sum("total_price").cast("long").alias("total_price"))
    return out.orderBy(F.col("total_price").desc(), F.col("code").asc())


def totals_by_code_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat and terraced sale pairs and totals per area code and year of transfer."""
    sales = _sales(spark, tables_dir).withColumn("year", F.year("date_of_transfer"))
    pairs = _lookup_pairs_from(sales, _codes(spark, tables_dir), ["year"])
    return pairs.groupBy("code", "year").agg(
        F.sum("sales").cast("long").alias("sales"),
        F.sum("total_price").cast("long").alias("total_price"),
    )


def _lookup_pairs_from(sales: DataFrame, codes: DataFrame, by: list) -> DataFrame:
    sales = sales.filter(F.col("type").isin(*FLAT_AND_TERRACED) & F.col("street").isNotNull())
    per_street = sales.groupBy("street", *by).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").alias("total_price")
    )
    codes = broadcast_if_small(codes.select("name", "code"))
    return per_street.join(codes, per_street["street"] == codes["name"]).select(
        "code", *by, "sales", "total_price"
    )


def unmatched_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale streets that equal no lookup name, with their sales and total price."""
    per_street = (
        _sales(spark, tables_dir)
        .filter(F.col("street").isNotNull())
        .groupBy("street")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("price").cast("long").alias("total_price"))
    )
    names = _codes(spark, tables_dir).select("name").distinct()
    return per_street.join(names, per_street["street"] == names["name"], "left_anti")


UNMATCHED_STREETS_SQL = """
SELECT street, count(*) AS sales, CAST(sum(price) AS BIGINT) AS total_price
FROM price_paid p
WHERE street IS NOT NULL AND NOT EXISTS (SELECT 1 FROM street_codes c WHERE c.name = p.street)
GROUP BY street
"""


def code_lookup_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lookup name: its lookup rows, distinct codes, sales on that street and the
    rows an inner join of the two produces (sales x lookup rows)."""
    lookup = _codes(spark, tables_dir).groupBy("name").agg(
        F.count(F.lit(1)).alias("lookup_rows"), F.count_distinct("code").alias("codes")
    )
    sales = (
        _sales(spark, tables_dir)
        .filter(F.col("street").isNotNull())
        .groupBy("street")
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    out = lookup.join(sales, lookup["name"] == sales["street"], "left").select(
        "name", "lookup_rows", "codes", F.coalesce(F.col("sales"), F.lit(0)).alias("sales")
    )
    return out.withColumn("joined_rows", F.col("sales") * F.col("lookup_rows"))


CODE_LOOKUP_FANOUT_SQL = """
WITH l AS (SELECT name, count(*) AS lookup_rows, count(DISTINCT code) AS codes
           FROM street_codes WHERE name IS NOT NULL GROUP BY name),
s AS (SELECT street, count(*) AS sales FROM price_paid WHERE street IS NOT NULL GROUP BY street)
SELECT l.name, l.lookup_rows, l.codes, coalesce(s.sales, 0) AS sales,
       l.lookup_rows * coalesce(s.sales, 0) AS joined_rows
FROM l LEFT JOIN s ON s.street = l.name
"""


def price_paid_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sale records: a transaction with any deletion is gone; otherwise its
    latest change ('C') wins over the original ('A'), the largest price among several
    (remaining ties: the latest date, then the largest type and street).

    One grouped aggregation with a partial step, so a transaction delivered many
    times is reduced in every task before the shuffle.
    """
    status = F.col("record_status")
    rank = F.when(status == "C", 2).when(status == "A", 1).otherwise(0)
    best = F.max(F.struct(rank.alias("r"), "price", "date_of_transfer", "type", "street"))
    g = _sales(spark, tables_dir).groupBy("transaction_id").agg(
        F.max((status == "D").cast("int")).alias("deleted"), best.alias("b")
    )
    return g.filter("deleted = 0").select(
        "transaction_id", "b.price", "b.date_of_transfer", "b.type", "b.street"
    )


PRICE_PAID_CURRENT_STATE_SQL = """
WITH g AS (SELECT transaction_id, bool_or(record_status = 'D') AS deleted
           FROM price_paid GROUP BY 1),
r AS (SELECT transaction_id, price, date_of_transfer, type, street,
             row_number() OVER (PARTITION BY transaction_id ORDER BY
               CASE record_status WHEN 'C' THEN 2 WHEN 'A' THEN 1 ELSE 0 END DESC,
               price DESC, date_of_transfer DESC, type DESC, street DESC NULLS LAST) AS rn
      FROM price_paid)
SELECT r.transaction_id, r.price, r.date_of_transfer, r.type, r.street
FROM r JOIN g USING (transaction_id) WHERE rn = 1 AND NOT deleted
"""


def median_price_by_type_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower median price (position ceil(n/2) ascending) per type and year.

    Every task counts the prices it meets for each type and year, and only those counts
    are shuffled, so what a group needs grows with its distinct prices, not its sales.
    """
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)")
    return _sales(spark, tables_dir).groupBy("type", F.year("date_of_transfer").alias("year")).agg(
        F.count(F.lit(1)).alias("sales"), median.cast("long").alias("median_price")
    )


MEDIAN_PRICE_BY_TYPE_AND_YEAR_SQL = """
WITH r AS (SELECT type, CAST(year(date_of_transfer) AS INTEGER) AS year, price,
                  row_number() OVER (PARTITION BY type, year(date_of_transfer) ORDER BY price) AS rn,
                  count(*) OVER (PARTITION BY type, year(date_of_transfer)) AS n
           FROM price_paid)
SELECT type, year, n AS sales, price AS median_price FROM r WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)
"""


def street_price_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per town, the ``k`` streets with the largest total sale value (ties by street)."""
    per_street = (
        _sales(spark, tables_dir)
        .filter(F.col("street").isNotNull())
        .groupBy("town", "street")
        .agg(F.sum("price").cast("long").alias("total_price"))
    )
    order = [F.col("total_price").desc(), F.col("street").asc()]
    out = ranking.top_k_per_group(per_street, ["town"], order, k)
    return out.select("town", F.col("rank").cast("int"), "street", "total_price")


STREET_PRICE_TOP_K_SQL = """
SELECT town, rank, street, total_price FROM (
  SELECT town, street, total_price,
         CAST(row_number() OVER (PARTITION BY town ORDER BY total_price DESC, street) AS INTEGER) AS rank
  FROM (SELECT town, street, CAST(sum(price) AS BIGINT) AS total_price
        FROM price_paid WHERE street IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""


def monthly_price_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of transfer and type: sales, total price and mean price."""
    out = _sales(spark, tables_dir).groupBy(
        F.date_format("date_of_transfer", "yyyy-MM").alias("month"), "type"
    ).agg(F.count(F.lit(1)).alias("sales"), F.sum("price").cast("long").alias("total_price"))
    return out.withColumn("mean_price", F.col("total_price") / F.col("sales"))


MONTHLY_PRICE_BY_TYPE_SQL = """
SELECT strftime(date_of_transfer, '%Y-%m') AS month, type, count(*) AS sales,
       CAST(sum(price) AS BIGINT) AS total_price, sum(price) / count(*) AS mean_price
FROM price_paid GROUP BY 1, 2
"""

SALE_COLUMNS = (
    "transaction_id", "price", "date_of_transfer", "postcode", "type", "is_new",
    "duration", "paon", "street", "town", "county", "record_status",
)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale rows delivered two or more times with all twelve columns equal (nulls equal
    nulls): one read and one grouping, in which copies collapse before the shuffle."""
    g = _sales(spark, tables_dir).groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return g.filter("copies >= 2").select("transaction_id", "record_status", "copies")


DUPLICATE_DELIVERIES_SQL = """
SELECT transaction_id, record_status, count(*) AS copies FROM price_paid
GROUP BY ALL HAVING count(*) >= 2
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(SALE_COLUMNS))


def price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per town (rank error at most 1/10,000).

    The quantile summaries are merged from partial summaries, so a town holding a
    large share of the sales never sends its rows to one task.
    """
    q = F.percentile_approx("price", [0.5, 0.9], 10_000)
    out = _sales(spark, tables_dir).groupBy("town").agg(q.alias("q"))
    return out.select("town", F.col("q")[0].alias("median_price"), F.col("q")[1].alias("p90_price"))


def heavy_hitter_streets(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Streets holding at least ``share`` of the sale rows with a street, with their row
    counts. The counts come from a partial aggregation (exact); the threshold is a
    scalar subquery over the same rows."""
    sales = _sales(spark, tables_dir).filter(F.col("street").isNotNull())
    n = sales.agg(F.count(F.lit(1))).scalar()
    counts = sales.groupBy("street").agg(F.count(F.lit(1)).alias("sales"))
    return counts.filter(F.col("sales") >= F.lit(share) * n)


HEAVY_HITTER_STREETS_SQL = """
SELECT street, count(*) AS sales FROM price_paid WHERE street IS NOT NULL GROUP BY street
HAVING count(*) >= 0.01 * (SELECT count(*) FROM price_paid WHERE street IS NOT NULL)
"""

# Regression terms, in output order; 'detached' is the base type.
REGRESSION_TERMS = (
    "intercept", "type_flat", "type_terraced", "type_semi_detached", "type_other", "is_new", "year",
)
FIRST_YEAR = 2015


def _independent(xtx: np.ndarray) -> list[int]:
    """The terms that the rows tell apart: each one adds to the rank of those before it."""
    told: list[int] = []
    for i in range(len(xtx)):
        if np.linalg.matrix_rank(xtx[np.ix_([*told, i], [*told, i])]) > len(told):
            told.append(i)
    return told


def price_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit of ln(price) on property type, new-build flag and year.

    One pass sums the cross products X'X and X'y of the seven features in every task
    (a partial aggregate); the 7x7 normal equations are then solved on the Spark
    driver. The result is the unique unpenalised least-squares solution.
    """
    t = F.col("type")
    x = [
        F.lit(1.0),
        (t == "flat").cast("double"),
        (t == "terraced").cast("double"),
        (t == "semi-detached").cast("double"),
        (t == "other").cast("double"),
        F.col("is_new").cast("double"),
        (F.year("date_of_transfer") - FIRST_YEAR).cast("double"),
    ]
    y = F.log(F.col("price").cast("double"))
    rows = _sales(spark, tables_dir).filter(F.col("price") >= 1)
    k = len(x)
    sums = [F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    sums += [F.sum(x[i] * y).alias(f"xy_{i}") for i in range(k)]
    s = rows.agg(*sums).first()
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = s[f"xx_{i}_{j}"] or 0.0
    xty = np.array([s[f"xy_{i}"] or 0.0 for i in range(k)])
    beta: list[float | None] = [None] * k
    if told := _independent(xtx):
        for i, b in zip(told, np.linalg.solve(xtx[np.ix_(told, told)], xty[told])):
            beta[i] = float(b)
    return spark.createDataFrame(
        list(zip(REGRESSION_TERMS, beta)),
        "term string, coefficient double",
    )


def current_totals_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat and terraced totals per area code over the current sale records (changes
    applied, deletions removed; see ``price_paid_current_state``), largest first.
    ``totals_by_code`` sums every delivered row instead."""
    current = price_paid_current_state(spark, tables_dir)
    pairs = _lookup_pairs_from(current, _codes(spark, tables_dir), [])
    out = pairs.groupBy("code").agg(F.sum("total_price").cast("long").alias("total_price"))
    return out.orderBy(F.col("total_price").desc(), F.col("code").asc())
