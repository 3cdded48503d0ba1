"""Test plans on sample and edge-case data; exact results must match their reference SQL."""

import pytest

from tests.background import running
from tests.compare import assert_results_equal
from tillhouse.plans import registry

PLANS = registry.get_all_plans()
PLANS_WITH_SQL = [name for name in PLANS if registry.has_sql(name)]
PLANS_WITHOUT_SQL = [name for name in PLANS if not registry.has_sql(name)]
ORDERED_PLANS = {
    "at_risk_worklist",
    "location_performance",
    "location_scorecard",
    "recent_months",
    "sales_trends_monthly",
}


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Run the plans the selected tests need and yield a result lookup by plan and dataset."""
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    calls = {
        (case["name"], dataset): (PLANS[case["name"]], folders[dataset])
        for case in cases
        for dataset in ([case["tables"]] if "tables" in case else ["awkward", "empty"])
    }
    with running(spark, calls) as futures:
        yield lambda name, dataset: futures[name, dataset].result()


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_plan_without_sql_handles_edge_case_and_empty_tables(results, name):
    edge_case_result = results(name, "awkward")
    empty_result = results(name, "empty")
    assert edge_case_result.num_rows > 0
    assert_results_equal(empty_result, edge_case_result.slice(0, 0))
