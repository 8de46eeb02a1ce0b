"""The store after stopped creations and merges of rows without a date."""

import datetime as dt

import pytest
from tables import  body
from feedflow.sources import store

DAY = dt.date(2024, 1, 1)


def _rows(spark, *rows):
    return spark.createDataFrame([(i, "x", False, 1.0, 2.0, 3.0, 4.0, d) for i, d in rows], store.STORE_DDL)


def test_merges_keep_rows_without_a_date(spark, tmp_path):
    day, at = dt.date(2024, 1, 1), str(tmp_path / "store")
    store.create_table(spark, at, _rows(spark, (1, day)))
    for i in (10, 11):
        store.upsert_rows(spark, at, _rows(spark, (i, None), (i + 100, day)), str(tmp_path / f"staging{i}"))
    assert sorted(r["id"] for r in store.read_store(spark, at).collect()) == [1, 10, 11, 110, 111]


def test_stopped_creation_is_done_again(spark, tmp_path):
    at = tmp_path / "store"
    (at / "_temporary").mkdir(parents=True)
    seed = _rows(spark, *[(i, dt.date(2024, 1, 1 + i)) for i in range(5)])
    assert store.create_table(spark, str(at), seed).count() == 5
    assert store.create_table(spark, str(at), _rows(spark)).count() == 5


@pytest.mark.parametrize("odd", [(None, DAY), (7, None), (1, DAY)])
def test_seed_without_a_proper_key_is_refused(spark, tmp_path, odd):
    at = str(tmp_path / "store")
    with pytest.raises(ValueError, match="keys are required and unique"):
        store.create_table(spark, at, _rows(spark, (1, DAY), odd))
    assert not (tmp_path / "store").exists()
