"""Run every plan on sample, edge-case and empty tables, and compare it with its reference SQL if it has any."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from speedspan.plans import catalog
from speedspan.plans.sql import list_sql_plans, statement
from tests.builders import configured
from tests.comparison import assert_matches_sql, get_physical_plan

PLANS = catalog()

# Simulate large inputs: disable auto-broadcast joins and force aggregations to spill.
LARGE_INPUT_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 2,
}
CONFIG_BY_INPUT = {"sample_dir": {}, "awkward_dir": LARGE_INPUT_CONFIG, "empty_dir": {}}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module", params=CONFIG_BY_INPUT)
def runs(request, spark):
    """Run the selected plans concurrently to save time; return the input name, data directory and futures by plan."""
    data_dir = request.getfixturevalue(request.param)
    selected_plans = {
        item.callspec.params["plan"]
        for item in request.session.items
        if "runs" in item.fixturenames
    }

    def run_plan(plan: str):
        result_df = PLANS[plan](spark, data_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    with configured(spark, CONFIG_BY_INPUT[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        futures = {plan: pool.submit(run_plan, plan) for plan in sorted(selected_plans)}
    return request.param, data_dir, futures


@pytest.mark.parametrize("plan", sorted(PLANS))
def test_plan(runs, plan):
    input_name, data_dir, futures = runs
    physical_plan, result = futures[plan].result()

    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in physical_plan
    ]
    if input_name == "awkward_dir":
        assert (
            result.num_rows > 0
        ), "the awkward tables must give every plan something to find"
    if plan in list_sql_plans():
        assert_matches_sql(result, statement(plan), data_dir)
    elif input_name == "empty_dir":
        assert result.num_rows == 0


@pytest.mark.parametrize(
    "plan", ["rolling_speed", "speed_percentiles", "worst_segments_per_section"]
)
def test_plan_that_reuses_readings_scans_them_once(spark, sample_dir, plan):
    result_df = PLANS[plan](spark, sample_dir)
    result_df.collect()
    executed_plan = get_physical_plan(result_df, "simple").partition(
        "== Initial Plan =="
    )[0]
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*nama_segment#", executed_plan)) == 1
    )


def test_every_sql_statement_belongs_to_a_documented_plan():
    assert set(list_sql_plans()) <= set(PLANS)
    assert all(plan.__doc__ for plan in PLANS.values())
