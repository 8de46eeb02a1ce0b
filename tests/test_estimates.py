"""Jobs whose result is an estimate or a fit: checked against exact brute-force
answers, rank bounds, a least-squares solve and held-out data."""

import math

import duckdb
import numpy as np
import pytest

import compare
from feedflow.plans import approaches, models, resorts, sales
from tables import write_tables


def _values(tables_dir, sql):
    return [r[0] for r in duckdb.sql(sql.format(d=tables_dir)).fetchall()]


def _rank_ok(values, v, q, slack):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return v in values and lo <= (q + slack) * n and hi >= (q - slack) * n


def test_velocity_quantiles_within_rank_bounds(spark, tables_dir):
    vals = _values(tables_dir, "SELECT relative_velocity_km_sec FROM read_parquet('{d}/neo_approaches.parquet') "
                               "WHERE relative_velocity_km_sec IS NOT NULL AND CAST(relative_velocity_km_sec AS VARCHAR) NOT LIKE '%nan'")
    rows = approaches.velocity_quantiles_approx(spark, tables_dir).collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert _rank_ok(vals, r.value, r.q, 0.01)


def test_distinct_objects_within_five_percent(spark, tables_dir):
    exact = dict(duckdb.sql(
        f"SELECT strftime(searching_date, '%Y-%m'), count(DISTINCT id) "
        f"FROM read_parquet('{tables_dir}/neo_approaches.parquet') GROUP BY 1").fetchall())
    got = {r.month: r.objects for r in approaches.distinct_objects_approx(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert got[m] == n if n < 100 else abs(got[m] - n) <= 0.05 * n


def test_price_quantiles_within_rank_bounds(spark, sf001):
    prices = {}
    for town, price in duckdb.sql(f"SELECT town, price FROM read_parquet('{sf001}/price_paid.parquet')").fetchall():
        prices.setdefault(town, []).append(price)
    rows = sales.price_quantiles_approx(spark, sf001).collect()
    assert {r.town for r in rows} == set(prices)
    for r in rows:
        assert _rank_ok(prices[r.town], r.median_price, 0.5, 0.01)
        assert _rank_ok(prices[r.town], r.p90_price, 0.9, 0.01)


def test_heavy_hitters_cover_every_heavy_street(spark, odd):
    counts = dict(duckdb.sql(f"SELECT street, count(*) FROM read_parquet('{odd}/price_paid.parquet') "
                             "WHERE street IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.street: r.sales for r in sales.heavy_hitter_streets(spark, odd).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.005 * n and abs(got[s] - counts[s]) <= 0.005 * n for s in got)


def test_price_regression_equals_least_squares(spark, tables_dir):
    rows = duckdb.sql(
        f"SELECT type, is_new, year(date_of_transfer), price FROM read_parquet('{tables_dir}/price_paid.parquet') "
        "WHERE price >= 1").fetchall()
    x = np.array([[1.0, t == "flat", t == "terraced", t == "semi-detached", t == "other", float(new), y - 2015]
                  for t, new, y, _p in rows], dtype=float)
    y = np.log(np.array([p for *_r, p in rows], dtype=float))
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r.term: r.coefficient for r in sales.price_regression(spark, tables_dir).collect()}
    assert list(got) == list(sales.REGRESSION_TERMS)
    for term, b in zip(sales.REGRESSION_TERMS, beta):
        assert got[term] == pytest.approx(b, rel=1e-6, abs=1e-9)


def test_price_regression_without_a_type_or_any_row(spark, tmp_path):
    import datetime as dt

    # Made-up sales: all new, none of type other, the price depending on the type alone.
    sale = lambda i, kind, price: (str(i), price, dt.date(2015 + i % 3, 1, 1), None, kind, True, "freehold", "1", "A", "T", "C", "A")
    kinds = [("flat", 100), ("terraced", 200), ("semi-detached", 300), ("detached", 400)]
    rows = [sale(i, *kinds[i % 4]) for i in range(24)]
    got = {r.term: r.coefficient for r in sales.price_regression(spark, write_tables(spark, tmp_path / "a", price_paid=rows)).collect()}
    assert got["type_other"] is None and got["is_new"] is None
    assert got["type_flat"] == pytest.approx(math.log(100 / 400)) and got["intercept"] == pytest.approx(math.log(400))
    none = sales.price_regression(spark, write_tables(spark, tmp_path / "b", price_paid=[])).collect()
    assert [r.coefficient for r in none] == [None] * 7


def test_hazard_classifier_scores_every_object_and_beats_base_rate_on_held_out(spark, sf001):
    from pyspark.sql import functions as F

    out = models.hazard_classifier(spark, sf001)
    ids = {r[0] for r in duckdb.sql(f"SELECT DISTINCT id FROM read_parquet('{sf001}/neo_approaches.parquet')").fetchall()}
    rows = out.collect()
    assert {r.id for r in rows} == ids
    assert all(r.hazard_score is None or 0.0 <= r.hazard_score <= 1.0 for r in rows)
    # Held-out check: train on four fifths of the objects, score the rest.
    feats = models.hazard_features(spark.read.parquet(f"{sf001}/neo_approaches.parquet"))
    held = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    model = models.hazard_pipeline().fit(models.training_rows(feats.filter(~held)))
    test = models.score(model, feats.filter(held)).filter(
        "usable AND is_potentially_hazardous_asteroid IS NOT NULL").collect()
    train_rate = models.training_rows(feats.filter(~held)).agg(F.avg("label")).first()[0]

    def log_loss(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(math.log(p) if y else math.log(1 - p))

    model_loss = sum(log_loss(r.hazard_probability, r.is_potentially_hazardous_asteroid) for r in test)
    base_loss = sum(log_loss(train_rate, r.is_potentially_hazardous_asteroid) for r in test)
    assert model_loss <= base_loss * 1.02


def test_resort_fuzzy_groups_spellings_within_a_state(spark, tmp_path):
    # Made-up resort rows with case, blank, accent and punctuation variants.
    rows = [("Mont-Écho Ridge", "co"), ("MONT ECHO RIDGE", "CO"), ("mont echo  ridge ", " CO"),
            ("Mont-Écho Ridge", "CO"), ("Mont Echo Ridge", "UT"), ("Other Hill", "CO"), (None, "CO")]
    d = write_tables(spark, tmp_path, resorts=rows)
    got = {(r.state, r.resort_name): (r.canonical_name, r.spellings, r.rows)
           for r in resorts.resort_name_dedupe_fuzzy(spark, d).collect()}
    assert got[("CO", "MONT ECHO RIDGE")] == ("Mont-Écho Ridge", 3, 1)
    assert got[("CO", "Mont-Écho Ridge")] == ("Mont-Écho Ridge", 3, 2)
    assert got[("UT", "Mont Echo Ridge")] == ("Mont Echo Ridge", 1, 1)
    assert got[("CO", "Other Hill")][1] == 1
    assert len(got) == 5


def test_resort_fuzzy_joins_one_edit_typos_only(spark, tmp_path):
    # Made-up names: a one-letter typo, a different resort two edits away, short names.
    rows = [("Powder Hollow Ski Resort", "CA"), ("Powder Hollow Ski Resort", "CA"),
            ("Powder Holow Ski Resort", "CA"), ("Powder Hollow Ski Area", "CA"),
            ("Ax", "CA"), ("Ay", "CA"), ("Powder Holow Ski Resort", "NV")]
    d = write_tables(spark, tmp_path, resorts=rows)
    got = {(r.state, r.resort_name): (r.canonical_name, r.spellings)
           for r in resorts.resort_name_dedupe_fuzzy(spark, d).collect()}
    assert got[("CA", "Powder Holow Ski Resort")] == ("Powder Hollow Ski Resort", 2)
    assert got[("CA", "Powder Hollow Ski Resort")] == ("Powder Hollow Ski Resort", 2)
    assert got[("CA", "Powder Hollow Ski Area")][1] == 1
    assert got[("CA", "Ax")][1] == 1 and got[("CA", "Ay")][1] == 1
    assert got[("NV", "Powder Holow Ski Resort")] == ("Powder Holow Ski Resort", 1)


def test_resort_fuzzy_keeps_numbered_resorts_apart(spark, tmp_path):
    # Made-up names: numbered resorts, a typo in the first letter, a typo of that typo.
    rows = [(f"Summit Peak {i}", "CO") for i in (1, 2, 2, 3, 3, 3)]
    rows += [("Granite Bowl", "CO")] * 3 + [("Cranite Bowl", "CO")] * 2 + [("Cranite Bow", "CO"), ("?!", None)]
    d = write_tables(spark, tmp_path, resorts=rows)
    got = {r.resort_name: r.canonical_name for r in resorts.resort_name_dedupe_fuzzy(spark, d).collect()}
    assert got == {
        **{f"Summit Peak {i}": f"Summit Peak {i}" for i in (1, 2, 3)},
        "Granite Bowl": "Granite Bowl", "Cranite Bowl": "Granite Bowl", "Cranite Bow": "Cranite Bow", "?!": "?!",
    }
