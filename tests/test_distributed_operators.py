"""Tests for operators that distribute a single group across tasks, compared with brute-force implementations."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.helpers import assert_rows_equal, create_df, collect_tuples
from viatico.operators import ordered, running_means
from viatico.operators.components import connected_components
from viatico.operators.moments import group_moments
from viatico.operators.neighbours import nearest_neighbours
from viatico.operators.periods import build_validity_periods
from viatico.operators.spelling import nearest_within_one_edit, one_edit_edges
from viatico.storage.scratch import ScratchFolder


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def values_by_group(rng):
    return {
        "hot": [
            rng.choice([2.5, rng.uniform(-9, 9), 1e6 + rng.random() * 1e-6])
            for _ in range(900)
        ],
        "zeros": [0.0, -0.0, 0.0, -1.0, 1.0, -0.0],
        "ends": [-math.inf, 3.0, 4.0, math.inf],
        "single": [4.0],
    }


def create_grouped_df(spark, values_by_group):
    records = [
        (group, value)
        for group, values in values_by_group.items()
        for value in [*values, None]
    ]
    return create_df(
        spark, "g string, x double", [*records, ("only nulls", None)]
    ).repartition(5)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def reference_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_cumulative_value_counts(spark, values_by_group):
    expected = [
        (
            group,
            value,
            values.count(value),
            sum(other < value for other in values),
            len(values),
        )
        for group, values in values_by_group.items()
        for value in set(values)
    ]
    counts_df = ordered.cumulative_value_counts(
        create_grouped_df(spark, values_by_group), ["g"], "x"
    )
    assert_rows_equal(counts_df.select("g", "x", "n", "preceding", "total"), expected)


def test_range_buckets_are_balanced_for_skewed_values(spark):
    skewed_value = when(col("id") % 100 == 0, -col("id")).otherwise(
        1e6 + col("id") * 1e-9
    )
    bucket_sizes = [
        size
        for _, size in collect_tuples(
            ordered.with_range_bucket(spark.range(8000), skewed_value)
            .groupBy(ordered.RANGE_BUCKET)
            .count()
        )
    ]
    assert max(bucket_sizes) < 2 * 8000 / 16


def test_exact_quantiles(spark, values_by_group):
    probabilities = {"low": Fraction(1, 4), "high": Fraction(9, 10)}
    expected = [
        (
            group,
            len(values),
            *(
                sorted(values)[math.ceil(p * len(values)) - 1]
                for p in probabilities.values()
            ),
        )
        for group, values in values_by_group.items()
    ]
    assert_rows_equal(
        ordered.exact_quantiles(
            create_grouped_df(spark, values_by_group), ["g"], "x", probabilities
        ),
        expected,
    )


@pytest.mark.parametrize("small", [0, 10, 10_000])
def test_medians_are_independent_of_hot_key_threshold(spark, values_by_group, small):
    expected = [
        (group, "x", len(values), statistics.median(values))
        for group, values in values_by_group.items()
    ]
    assert_rows_equal(
        ordered.medians_per_key(
            create_grouped_df(spark, values_by_group), "g", ["x"], small
        ),
        expected,
    )


def test_validity_periods_are_merged_across_range_buckets(spark, rng):
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    events, expected = [], []
    for key, n_events, change_rate in [
        ("busy", 600, 0.5),
        ("calm", 300, 0.02),
        ("still", 90, 0),
        ("rare", 3, 1),
    ]:
        state, timeline = 1, []
        for second in sorted(rng.sample(range(1000), n_events)):
            state = rng.choice([None, 1, 2]) if rng.random() < change_rate else state
            timeline.append((start + timedelta(seconds=second), state))
        events += [(key, *event, 2) for event in timeline * 2] + [
            (key, time, 9, 1) for time, _ in timeline[::7]
        ]
        state_changes = [
            next(run) for _, run in itertools.groupby(timeline, lambda event: event[1])
        ]
        end_times = [time for time, _ in state_changes[1:]] + [None]
        expected += [
            (key, state, time, end)
            for (time, state), end in zip(state_changes, end_times)
        ]
    events_df = create_df(
        spark, "key string, time timestamp, state int, rank int", events
    ).repartition(5)
    assert_rows_equal(
        build_validity_periods(events_df, "key", "time", "state", "rank"), expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, rng):
    chain_edges = [(node, node + 1) for node in range(400)]
    star_edges = [(1000, node) for node in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(140)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (1, 0), (5000, 5000)]
    nodes_by_component = defaultdict(set)
    with ScratchFolder(spark) as scratch:
        for node, component in collect_tuples(
            connected_components(create_df(spark, "a long, b long", edges), scratch)
        ):
            nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        edges
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_one_edit_edges_yield_same_components_as_brute_force(spark, rng):
    texts = sorted(
        {"".join(rng.choices("abñ😀", k=rng.randrange(8))) for _ in range(150)}
    )
    edges = collect_tuples(
        one_edit_edges(
            create_df(spark, "id long, text string", enumerate(texts)), "id", "text"
        )
    )
    reference_edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(texts)), 2)
        if edit_distance(texts[a], texts[b]) == 1
    ]
    assert reference_components(edges) == reference_components(reference_edges)


def test_one_edit_edge_count_is_linear_in_number_of_variants(spark):
    variants = [f"per{chr(0x4E00 + offset)}" for offset in range(500)]
    assert (
        one_edit_edges(
            create_df(spark, "id long, text string", enumerate(variants)), "id", "text"
        ).count()
        == 499
    )


def test_nearest_within_one_edit(spark, rng):
    def generate_names(count):
        spellings = {
            (rng.choice("xy"), "".join(rng.choices("aAb😀", k=rng.randrange(6))))
            for _ in range(count)
        }
        return [(group, name, name.lower()) for group, name in spellings]

    queries = generate_names(150)
    candidates = generate_names(90)
    expected = []
    for group, name, text in queries:
        distances = [
            (edit_distance(text, other_text), other_name)
            for other_group, other_name, other_text in candidates
            if other_group == group
        ]
        if matches := sorted(candidate for candidate in distances if candidate[0] <= 1):
            expected.append((group, name, matches[0][1], matches[0][0], len(matches)))
    input_dfs = [
        create_df(spark, "g string, name string, text string", records)
        for records in (queries, candidates)
    ]
    assert_rows_equal(
        nearest_within_one_edit(*input_dfs, ["g"], "name", "text"), expected
    )


POINT_SETS = {
    "cloud with outliers": lambda rng: [
        [rng.lognormvariate(2, 2) for _ in range(3)] for _ in range(700)
    ],
    "grid full of ties": lambda rng: [
        [rng.randrange(7) for _ in range(3)] for _ in range(700)
    ],
    "a third in one spot": lambda rng: [
        [rng.random() * (index % 3) for _ in range(3)] for index in range(600)
    ],
    "a line": lambda rng: [[5, index**2, 5] for index in range(300)],
    "all in one spot": lambda rng: [[1, 2, 3]] * 80,
    "fewer than wanted": lambda rng: [[0, 0, 0], [3, 4, 0], [-0.0, 0, 0]],
    "alone": lambda rng: [[1, 1, 1]],
}


@pytest.mark.parametrize("shape", POINT_SETS)
def test_nearest_neighbours_are_exact(spark, rng, shape):
    points = np.array(POINT_SETS[shape](rng), dtype=float)
    names = [f"p{index:04}" for index in range(len(points))]
    expected = []
    for name, point in zip(names, points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1)).tolist()
        nearest = sorted(pair for pair in zip(distances, names) if pair[1] != name)[:3]
        expected += [
            (name, rank, neighbour, distance)
            for rank, (distance, neighbour) in enumerate(nearest, 1)
        ]
    records = [(name, *point) for name, point in zip(names, points.tolist())]
    points_df = create_df(spark, "name string, x double, y double, z double", records)
    assert_rows_equal(
        nearest_neighbours(points_df, "name", ["x", "y", "z"], 3), expected
    )


def test_moments_merge_across_partitions_and_groups(spark):
    values = np.random.default_rng(0).normal(size=(200, 2))
    df = create_df(
        spark,
        "g int, x double, y double",
        [(index % 2, *pair) for index, pair in enumerate(values.tolist())],
    )
    moments = group_moments(df.repartition(4), col("g"), [col("x"), col("y")])
    assert moments[1].mean == pytest.approx(values[1::2].mean(axis=0))
    assert (moments[0] + moments[1]).scatter == pytest.approx(
        200 * np.cov(values.T, bias=True)
    )


def test_running_means_retract_values_of_any_magnitude_exactly(spark):
    def build_terms(values, sign):
        df = create_df(spark, "g string, x double", [("a", value) for value in values])
        return running_means.to_sum_terms(
            df, "g", {"n_rows": lit(1), "x": col("x")}, sign
        )

    retained = [0.1, -0.25, 0.0, 2.0**-40, None]
    retracted = [1.7e308, -1e17, 5e-324, 0.1, float("inf")]
    sums_df = running_means.merge_sum_terms(build_terms(retained + retracted, 1), "g")
    sums_df = running_means.merge_sum_terms(
        sums_df.unionByName(build_terms(retracted, -1)), "g"
    )
    assert_rows_equal(
        sums_df,
        collect_tuples(running_means.merge_sum_terms(build_terms(retained, 1), "g")),
    )
    assert_rows_equal(
        running_means.counts_and_means(sums_df, "g", "n_rows", ["x"]),
        [("a", 5, -0.0375)],
    )
