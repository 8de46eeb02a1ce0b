"""Physical plans: filters and columns reach the Parquet scan, no Python UDF runs,
lookups are pre-aggregated and joined by broadcast."""

import contextlib
import io
import re

import pytest

from feedflow.plans import approaches, resorts, sales


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_select_names_pushes_ranges_and_prunes_columns(spark, sf001):
    plan = plan_of(approaches.select_names(spark, sf001))
    pushed = plan.split("PushedFilters:")[1].split("\n")[0]
    assert "searching_date" in pushed and "miss_distance_km" in pushed
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "estimated_diameter" not in schema and "is_potentially_hazardous" not in schema


def test_totals_by_code_sums_per_street_before_joining(spark, sf001):
    plan = plan_of(sales.totals_by_code(spark, sf001))
    tree = plan.split("\n\n")[0]
    join = tree.index("BroadcastHashJoin")
    assert "HashAggregate" in tree[join:], "sales are summed per street below the join"


@pytest.mark.parametrize(
    "job",
    [
     approaches.approach_metrics_by_date, approaches.object_rank_by_size, resorts.members_per_group,
     sales.totals_by_code, sales.median_price_by_type_and_year],
)
def test_no_python_udf(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
