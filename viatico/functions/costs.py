"""Daily budgets built from the twelve cost columns."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import col

from viatico.schemas import CATEGORIES, TIERS, cost_column, tier_member


def tier_columns(tier: str) -> list[str]:
    """Return the names of the four cost columns for a budget tier."""
    return [cost_column(tier, category) for category in CATEGORIES]


def daily_total(tier: str) -> Column:
    """Return the total daily cost for a tier, or null if any category is null."""
    return reduce(add, map(col, tier_columns(tier)))


def flat_costs(costs_struct: Column) -> dict[str, Column]:
    """Flatten a nested costs struct into its twelve amounts, keyed by warehouse column name."""
    return {
        cost_column(tier, category): costs_struct[category][tier_member(tier)]
        for category in CATEGORIES
        for tier in TIERS
    }
