"""Edge cases on small feeds and tables made up for the tests."""

import copy
import datetime as dt
import json

import pytest

from feedflow.plans import approaches, resorts, sales
from tables import body, write_tables

T0 = dt.datetime(2024, 1, 4, 8, 0)


def feed_dir(spark, tmp_path, *bodies, statuses=None):
    rows = []
    for i, b in enumerate(bodies):
        status = statuses[i] if statuses else 200
        rows.append((1000 + i, T0 + dt.timedelta(hours=i), "2024-01-01", "2024-01-04", status, b))
    return write_tables(spark, tmp_path, neo_feed=rows)


def test_members_per_group_order_and_nulls(spark, tmp_path):
    rows = [("a", "X"), ("a", "X"), ("b", "X"), (None, "X"), ("c", None)]
    d = write_tables(spark, tmp_path, resorts=rows)
    got = [tuple(r) for r in resorts.members_per_group(spark, d).collect()]
    assert got == [("a", "X", 2), ("b", "X", 2), (None, "X", 2), ("c", None, 1)]


def test_members_per_group_normalized_folds_spelling(spark, tmp_path):
    rows = [("Aspen", "co"), ("ASPEN ", "CO"), (" aspen", " Co "), ("Vail", "CO"), ("", "CO"), ("Éclair", "co")]
    d = write_tables(spark, tmp_path, resorts=rows)
    got = [tuple(r) for r in resorts.members_per_group_normalized(spark, d).collect()]
    assert got == [("aspen", "CO", 3), ("vail", "CO", 3), ("éclair", "CO", 3), (None, "CO", 3)]


def _sale(tid, street, price, type_, status="A"):
    return (tid, price, dt.date(2020, 1, 1), None, type_, False, "freehold", "1", street, "T", "C", status)


def test_totals_by_code_multiplies_and_drops(spark, tmp_path):
    sales_rows = [
        _sale("1", "s1", 100, "flat"), _sale("2", "s1", 50, "terraced"), _sale("3", "s1", 999, "detached"),
        _sale("4", "s2", 70, "flat"), _sale("5", "s3", 5, "flat"), _sale("6", None, 1, "flat"),
    ]
    codes = [("s1", "A"), ("s1", "B"), ("s2", "B"), (None, "C")]
    d = write_tables(spark, tmp_path, price_paid=sales_rows, street_codes=codes)
    assert [tuple(r) for r in sales.totals_by_code(spark, d).collect()] == [("B", 220), ("A", 150)]


def test_price_paid_current_state(spark, tmp_path):
    rows = [
        _sale("t1", "s", 100, "flat"), _sale("t1", "s", 120, "flat", "C"), _sale("t1", "s", 110, "flat", "C"),
        _sale("t2", "s", 100, "flat"), _sale("t2", "s", 100, "flat", "D"),
        _sale("t3", "s", 90, "flat"), _sale("t3", "s", 95, "flat"),
    ]
    d = write_tables(spark, tmp_path, price_paid=rows)
    got = sorted((r.transaction_id, r.price) for r in sales.price_paid_current_state(spark, d).collect())
    assert got == [("t1", 120), ("t3", 95)]


def test_select_names_half_open_ranges(spark, tmp_path):
    d0 = dt.date(2021, 1, 1)
    rows = [
        (1, "lo-date", None, 1.0, 2.0, 3.0, 30e6, d0),
        (2, "hi-date", None, 1.0, 2.0, 3.0, 30e6, dt.date(2021, 7, 1)),
        (3, "lo-dist", None, 1.0, 2.0, 3.0, 25e6, d0),
        (4, "hi-dist", None, 1.0, 2.0, 3.0, 50e6, d0),
        (5, None, None, 1.0, 2.0, 3.0, 49e6, d0),
    ]
    d = write_tables(spark, tmp_path, neo_approaches=rows)
    names = sorted(str(r.name) for r in approaches.select_names(spark, d).collect())
    assert names == ["None", "lo-date", "lo-dist"]
    left = approaches.select_names(spark, d, "2020-01-01", "2021-04-01").count()
    right = approaches.select_names(spark, d, "2021-04-01", "2022-01-01").count()
    whole = approaches.select_names(spark, d, "2020-01-01", "2022-01-01").count()
    assert left + right == whole
