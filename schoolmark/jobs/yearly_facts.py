"""Build the yearly fact tables from the feeds stored in a warehouse."""

from functools import partial

from pyspark.sql import DataFrame

from schoolmark.jobs.run import Run
from schoolmark.plans import feeds, yearly_facts
from schoolmark.plans.history import district_history
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources import layouts
from schoolmark.sources.warehouse import Warehouse

YEARLY_SCHOOL = "yearly_school_performance"
YEARLY_DISTRICT = "yearly_district_performance"
YEARLY_SUBGROUP = "yearly_subgroup"
YEARLY_ANOMALY = "yearly_anomaly"


def build_yearly_facts(
    district_ratings: DataFrame, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the four yearly fact tables and return each school's standing per year from the written tables.

    Only rows stored by `load_feeds` are included. `district_ratings` is the district sheet, which provides each
    district's accreditation.
    """
    tables = warehouse.tables
    school_years = feeds.nullify_non_finite_indicators(
        tables.read(layouts.SCHOOL_INDICATORS)
    )
    subgroups = yearly_facts.subgroup_fact(tables.read(layouts.SUBGROUP_SCORES), rules)
    rating_history = district_history(district_ratings, rules.repaired())
    facts = {
        YEARLY_SCHOOL: yearly_facts.school_fact(school_years, subgroups, rules),
        YEARLY_DISTRICT: yearly_facts.district_fact(
            school_years, rating_history, rules
        ),
        YEARLY_SUBGROUP: subgroups,
        YEARLY_ANOMALY: partial(feeds.indicator_changes, school_years, rules),
    }
    Run().write(tables, facts)
    return yearly_facts.school_standing(*map(tables.read, facts))
