"""Tests for the guarantees of sketches, sampling and nearest-neighbour search, checked against exact results."""

import itertools
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import collect_dicts, read_records, run_sql, collect_tuples
from viatico.functions.costs import tier_columns
from viatico.plans.rankings import warehouse_sample
from viatico.queries import analyses, estimates
from viatico.queries.catalog import sql_definitions
from viatico.schemas import PRICE_COLUMN, AGEING_RATE_COLUMN
from viatico.sources.datasets import DataFolder


@pytest.fixture(params=["large", "awkward"])
def folder(request, sample_root, awkward_dir):
    return str(sample_root / "sf0.1") if request.param == "large" else awkward_dir


def get_non_blank_names(records, column="pais") -> list[str]:
    return [name for record in records if (name := (record[column] or "").strip())]


def run_extract_sql(folder, name):
    return collect_dicts(run_sql(folder, sql_definitions()[f"extract_{name}"]))


def test_approx_distinct_countries_is_within_tolerance(spark, folder):
    exact = defaultdict(set)
    for change in read_records(folder, "source_changes"):
        for name, day in itertools.product(
            get_non_blank_names([change]), [change["changed_at"].date(), None]
        ):
            exact[change["fuente"], day].add(name)
    actual = collect_tuples(estimates.approx_distinct_countries(spark, folder))
    assert Counter(row[:2] for row in actual) == Counter(exact.keys())
    for source, day, estimate in actual:
        assert estimate == pytest.approx(len(exact[source, day]), rel=0.03, abs=1)


def test_approx_source_overlap_is_zero_for_empty_sources(spark, empty_dir):
    assert [
        count
        for _, count in collect_tuples(
            estimates.approx_source_overlap(spark, empty_dir)
        )
    ] == [0] * 7


def test_approx_cost_quantiles_are_within_rank_tolerance(spark, folder):
    measure_columns = {
        "low": tier_columns("bajo"),
        "mid": tier_columns("promedio"),
        "price": [PRICE_COLUMN],
        "ageing": [AGEING_RATE_COLUMN],
    }
    exact = defaultdict(list)
    for country, (measure, columns) in itertools.product(
        read_records(folder, "datos_integrados"), measure_columns.items()
    ):
        if (
            None not in (values := [country[name] for name in columns])
            and country["continente"] is not None
        ):
            exact[country["continente"], measure].append(
                list(itertools.accumulate(values))[-1]
            )
    actual = collect_tuples(estimates.approx_cost_quantiles(spark, folder))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, pct) for key in exact for pct in (10, 25, 50, 75, 90)
    )
    for continent, measure, pct, estimate in actual:
        values = sorted(exact[continent, measure])
        tolerance = 0.01 * len(values) + 1
        assert estimate in values
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert min_rank - tolerance <= len(values) * pct / 100 <= max_rank + tolerance


def test_sample_is_stratified_by_continent_and_deterministic_per_seed(spark, folder):
    warehouse_df = DataFolder(spark, folder).warehouse
    countries = collect_tuples(
        warehouse_df.select("pais", "continente", AGEING_RATE_COLUMN, PRICE_COLUMN)
    )
    sampled = set(collect_tuples(estimates.warehouse_sample(spark, folder)))
    continent_sizes = Counter(country[1] for country in countries)
    assert Counter(country[1] for country in sampled) == {
        continent: min(size, 5) for continent, size in continent_sizes.items()
    }
    assert sampled <= set(countries)
    assert sampled == set(collect_tuples(warehouse_sample(warehouse_df.repartition(5))))
    assert sampled != set(collect_tuples(warehouse_sample(warehouse_df, seed=1)))


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_similar_destinations_are_nearest_neighbours(spark, request, data):
    folder = request.getfixturevalue(data)
    countries = read_records(folder, "datos_integrados")
    budgets = {
        row["pais"]: [row[name] for name in tier_columns("promedio")]
        for row in countries
    }
    budgets = {
        name: np.array(budget) for name, budget in budgets.items() if None not in budget
    }
    budget_matrix = np.array(list(budgets.values()))
    actual = collect_tuples(analyses.similar_destinations(spark, folder))
    assert sorted(row[:2] for row in actual) == sorted(
        itertools.product(budgets, [1, 2, 3])
    )
    assert len(
        {(name, neighbour) for name, _, neighbour, _ in actual if name != neighbour}
    ) == len(actual)
    for name, rank, neighbour, distance in actual:
        assert distance == pytest.approx(
            np.linalg.norm(budgets[name] - budgets[neighbour])
        )
        assert distance == pytest.approx(
            np.sort(np.linalg.norm(budget_matrix - budgets[name], axis=1))[rank]
        )
