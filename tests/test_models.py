from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.helpers import (
    assert_rows_equal,
    collect_dicts,
    create_df,
    read_records,
    collect_tuples,
)
from viatico.functions.costs import tier_columns
from viatico.models.continents import CONTINENTS, classify_continent
from viatico.models.features import inverse_log_transform, log_transform
from viatico.models.lodging import LODGING_COLUMN, lodging_regression
from viatico.models.prices import impute_prices
from viatico.models.segments import spend_segments
from viatico.queries import learning
from viatico.schemas import PRICE_COLUMN, AGEING_RATE_COLUMN, WAREHOUSE_SCHEMA
from viatico.sources.datasets import DataFolder
from viatico.storage.store import Store

AMOUNT_COLUMNS = [*tier_columns("promedio"), PRICE_COLUMN]
SCALE_FACTORS = ["sf0.001", "sf0.01", "sf0.1"]


def scatter(clusters) -> float:
    return sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum()
        for cluster in clusters
        if len(cluster)
    )


def assert_valid_segments(
    countries: list[dict], assignments: list[tuple]
) -> np.ndarray:
    amounts = {
        row["pais"]: [row[name] or 0 for name in AMOUNT_COLUMNS] for row in countries
    }
    valid_amounts = {
        name: values for name, values in amounts.items() if min(values) > 0
    }
    names, segments, distances = map(np.array, zip(*assignments))
    assert sorted(names) == sorted(valid_amounts)
    points = np.log([valid_amounts[name] for name in names])
    n_segments = min(4, len(np.unique(points, axis=0)))
    assert set(segments) == set(range(1, n_segments + 1))

    clusters = [points[segments == segment] for segment in range(1, n_segments + 1)]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (np.diff(centroids.sum(axis=1)) >= -1e-9).all()
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), segments - 1], abs=1e-9
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (
        scatter(clusters)
        <= scatter(np.array_split(points[np.argsort(points.sum(axis=1))], 4)) + 1e-9
    )
    return centroids


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_segments_are_compact_and_centroids_are_written(
    spark, sample_root, tmp_path, scale
):
    assignments = collect_tuples(
        learning.spend_segments(spark, sample_root / scale, tmp_path)
    )
    centroids = assert_valid_segments(
        read_records(sample_root / scale, "datos_integrados"), assignments
    )
    written_df = Store(spark, tmp_path).table("segment_means").read()
    assert_rows_equal(
        written_df,
        [
            (*centroid, segment)
            for segment, centroid in enumerate(centroids.tolist(), 1)
        ],
    )


@pytest.mark.parametrize(
    "points",
    [
        [[2, 2, 2, 2, 2]] * 9,
        [[1, 1, 1, 1, 1], [3, 3, 3, 3, 3]],
        [[2, 2, 2, 2, 2]] * 90
        + [[3, 2, 2, 2, 2], [2, 3, 2, 2, 2], [9, 9, 9, 9, 9], [0, 1, 1, 1, 1]],
        [np.roll([1, 2, 4, 8, 16], shift).tolist() for shift in range(5)] * 3,
    ],
    ids=["one point", "two points", "one crowded point", "equal sums"],
)
def test_segmentation_handles_degenerate_inputs(spark, points):
    countries = [
        {"pais": f"p{index}", **dict(zip(AMOUNT_COLUMNS, map(float, point)))}
        for index, point in enumerate(points)
    ]
    assert_valid_segments(
        countries,
        collect_tuples(
            spend_segments(create_df(spark, WAREHOUSE_SCHEMA, countries)).members
        ),
    )


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_price_model_beats_median_baseline(spark, sample_root, tmp_path, scale):
    rows = collect_dicts(learning.impute_prices(spark, sample_root / scale, tmp_path))
    observed, predicted = np.array(
        [
            (row[PRICE_COLUMN], row["predicted_usd"])
            for row in rows
            if not row["imputed"]
        ]
    ).T
    mae = np.abs(observed - predicted).mean()
    assert mae <= 0.8 * np.abs(observed - np.median(observed)).mean()
    assert Store(spark, tmp_path).table("imputed_prices").version().notes[
        "mean_error_usd"
    ] == pytest.approx(mae)


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_continent_classifier_beats_majority_class_baseline(
    spark, sample_root, tmp_path, scale
):
    labelled = collect_dicts(
        learning.classify_continent(spark, sample_root / scale, tmp_path).filter(
            "labelled"
        )
    )
    accuracy = np.mean([row["predicted"] == row["continente"] for row in labelled])
    assert (
        accuracy
        >= max(Counter(row["continente"] for row in labelled).values()) / len(labelled)
        + 0.2
    )
    assert Store(spark, tmp_path).table("predicted_continents").version().notes[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_log_transform_is_monotonic_and_invertible_for_finite_values(spark):
    amounts = [-1e300, -2.0, 0.0, 1e-300, 1e-4, 3.0, 1e12, 1e300]
    df = create_df(spark, "x double", [(amount,) for amount in amounts])
    transformed, restored = zip(
        *collect_tuples(
            df.select(log_transform("x"), inverse_log_transform(log_transform("x")))
        )
    )
    assert list(transformed) == sorted(set(transformed)) and restored == pytest.approx(
        amounts, rel=1e-9, abs=0
    )


def test_every_country_is_scored_despite_missing_or_extreme_features(
    spark, awkward_dir
):
    countries = [
        *read_records(awkward_dir, "datos_integrados"),
        {"pais": "Vacía"},
        {"pais": "Enorme", AGEING_RATE_COLUMN: 1e300},
    ]
    warehouse_df = create_df(spark, WAREHOUSE_SCHEMA, countries)
    prices = collect_dicts(impute_prices(warehouse_df))
    continents = collect_dicts(classify_continent(warehouse_df))
    assert len(prices) == len(continents) == len(countries)
    for row in prices:
        assert np.isfinite(row["predicted_usd"]) and row["imputed"] == (
            row[PRICE_COLUMN] is None
        )
        assert (
            row["filled_usd"]
            == row["predicted_usd" if row["imputed"] else PRICE_COLUMN]
        )
    for row in continents:
        assert row["predicted"] in CONTINENTS and row["labelled"] is (
            row["continente"] in CONTINENTS
        )


@pytest.mark.parametrize(
    "model, label, wrong, prediction",
    [
        (impute_prices, PRICE_COLUMN, 900.0, "predicted_usd"),
        (classify_continent, "continente", "América", "predicted"),
    ],
)
def test_own_label_does_not_leak_into_prediction(
    spark, awkward_dir, model, label, wrong, prediction
):
    warehouse_df = DataFolder(spark, awkward_dir).warehouse
    is_test_country = col("pais") == "Orvenia"
    mislabelled_df = warehouse_df.withColumn(
        label, when(is_test_country, wrong).otherwise(col(label))
    )
    assert (
        model(warehouse_df).filter(is_test_country).first()[prediction]
        == model(mislabelled_df).filter(is_test_country).first()[prediction]
    )


@pytest.mark.parametrize(
    "model", [impute_prices, classify_continent, lambda df: spend_segments(df).members]
)
def test_models_do_not_depend_on_partitioning(spark, awkward_dir, model):
    warehouse_df = DataFolder(spark, awkward_dir).warehouse
    assert sorted(collect_tuples(model(warehouse_df))) == sorted(
        collect_tuples(model(warehouse_df.repartition(7)))
    )


def test_regression_handles_exact_fit_constant_target_and_rank_deficiency(spark):
    generators = {
        "exact": lambda i: (
            i * 0.37,
            i**2 * 0.1,
            3 + 2 * (i * 0.37) - 0.5 * (i**2 * 0.1),
        ),
        "flat": lambda i: (i * 0.37, i**2 * 0.1, 0.1),
        "collinear": lambda i: (i * 0.1, i * 0.3 + 7, float(i**2)),
        "one price": lambda i: (0.1, float(i), float(i**2)),
    }
    countries = [
        {
            "pais": f"{scenario} {i}",
            "continente": scenario,
            **dict(
                zip((PRICE_COLUMN, AGEING_RATE_COLUMN, LODGING_COLUMN), generate(i))
            ),
        }
        for scenario, generate in generators.items()
        for i in range(10)
    ]
    undersized_group = [{**country, "continente": "small"} for country in countries[:9]]
    assert_rows_equal(
        lodging_regression(
            create_df(
                spark, WAREHOUSE_SCHEMA, countries + undersized_group
            ).repartition(3)
        ),
        [
            ("exact", 10, 3.0, 2.0, -0.5, 0.0, 1.0),
            ("flat", 10, 0.1, 0.0, 0.0, 0.0, None),
            ("collinear", 10, *[None] * 5),
            ("one price", 10, *[None] * 5),
        ],
    )
