"""Totals per area code and resorts per state, against plain Python over the same tables."""

from collections import Counter, defaultdict

from feedflow.plans import resorts, sales
from feedflow.sources.tables import read_table


def _pairs(spark, tables_dir, sold):
    codes = defaultdict(list)
    for r in read_table(spark, tables_dir, "street_codes").collect():
        codes[r["name"]].append(r["code"])
    for r in sold.collect():
        if r["type"] in ("flat", "terraced") and r["street"] is not None:
            for code in codes[r["street"]]:
                yield code, r


def test_totals_by_code(spark, tables_dir):
    totals, yearly = Counter(), Counter()
    for code, r in _pairs(spark, tables_dir, read_table(spark, tables_dir, "price_paid")):
        if r["price"] is not None:
            totals[code] += r["price"]
            yearly[code, r["date_of_transfer"] and r["date_of_transfer"].year] += r["price"]
    got = [tuple(r) for r in sales.totals_by_code(spark, tables_dir).collect() if r["total_price"] is not None]
    assert dict(got) == totals
    assert [t for _, t in got] == sorted(totals.values(), reverse=True)
    by_year = sales.totals_by_code_and_year(spark, tables_dir).collect()
    assert {(r["code"], r["year"]): r["total_price"] for r in by_year if r["total_price"] is not None} == yearly


def test_current_totals_by_code(spark, tables_dir):
    totals = Counter()
    for code, r in _pairs(spark, tables_dir, sales.price_paid_current_state(spark, tables_dir)):
        totals[code] += r["price"] or 0
    got = sales.current_totals_by_code(spark, tables_dir).collect()
    assert {r["code"]: r["total_price"] or 0 for r in got} == totals


def test_members_per_group(spark, tables_dir):
    rows = {tuple(r) for r in read_table(spark, tables_dir, "resorts").select("resort_name", "state").collect()}
    size = Counter(state for name, state in rows if name is not None)  # a missing name is no resort
    got = resorts.members_per_group(spark, tables_dir).collect()
    assert {(r["resort_name"], r["state"]): r["resort_count_per_state"] for r in got} == {x: size[x[1]] for x in rows}
    assert len(got) == len(rows)
