"""Compare each deterministic plan with its reference SQL on sample, edge-case and empty tables."""

from importlib import import_module

import pytest

from fxtally.plans.catalog import PLANS
from tests.support import LARGE_INPUT_SETTINGS, get_sample_data_dir

SQL_BY_PLAN = {
    name: getattr(import_module(f"{plan.__module__}_sql"), f"{name.upper()}_SQL", None)
    for name, plan in PLANS.items()
}
PLANS_WITH_SQL = [name for name, sql in SQL_BY_PLAN.items() if sql]
CASES = [(dataset, name) for dataset in ("sample", "odd") for name in PLANS_WITH_SQL]
CASES += [("empty", name) for name in PLANS]

# Run the edge-case dataset through the large-input code paths, in a time zone far from UTC.
SETTINGS_BY_DATASET = {
    "odd": LARGE_INPUT_SETTINGS | {"spark.sql.session.timeZone": "Pacific/Chatham"}
}


@pytest.fixture(scope="module")
def folders(odd_dir, empty_dir) -> dict[str, str]:
    return {
        "sample": get_sample_data_dir("sf0.001"),
        "odd": odd_dir,
        "empty": empty_dir,
    }


def test_only_iterative_approximate_and_implementation_defined_plans_lack_reference_sql():
    assert set(PLANS) - set(PLANS_WITH_SQL) == {
        "amount_outliers",
        "approx_amount_quantiles",
        "approx_monthly_users",
        "infer_missing_country",
        "mergeable_user_counts",
        "star_schema_load",
    }
