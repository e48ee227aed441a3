from tidewatch.plans import reference_sql_names
from tidewatch.plans.catalog import PLAN_NAMES, plans


def test_every_plan_resolves():
    assert len(plans()) == len(PLAN_NAMES)


def test_reference_sql_names_are_plans():
    assert set(reference_sql_names()) <= set(PLAN_NAMES)
