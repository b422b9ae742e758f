"""Regression tests for the physical plan properties that let the queries scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, rand, spark_partition_id, when

from tests.helpers import get_physical_plan, settings
from viatico.operators.columns import conform_to_schema
from viatico.plans.extracts import Extracts, select_valid, flatten_costs
from viatico.plans.integration import integrate, align_sources, union_sources
from viatico.queries.catalog import all_queries
from viatico.schemas import INTEGRATED_SCHEMA
from viatico.sources.datasets import DataFolder

QUERIES = all_queries()

# Make a few thousand rows behave like a dataset too large to broadcast or process in a single task.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def create_skewed_extracts(spark, *hot_sources: str, every: int = 3) -> Extracts:
    def create_source_df(source: str):
        join_key = when(
            (col("id") % every == 0) & lit(source in hot_sources), 0
        ).otherwise(col("id"))
        value_columns = [
            rand(1).alias(name)
            for name in ("poblacion", "precio_big_mac_usd", "tasa_de_envejecimiento")
        ]
        countries_df = spark.range(30_000, numPartitions=8).select(
            join_key.cast("string").alias("pais"), *value_columns
        )
        return conform_to_schema(countries_df, INTEGRATED_SCHEMA)

    return Extracts(
        create_source_df("ageing").withColumnRenamed("pais", "nombre_pais"),
        create_source_df("costs"),
        create_source_df("prices"),
    )


def test_wide_cost_rows_are_shuffled_once(spark):
    with settings(spark, LARGE_DATA_CONF):
        joined_df = integrate(create_skewed_extracts(spark))
        plan = spark._jvm.PythonSQLUtils.explainString(
            joined_df._jdf.queryExecution(), "formatted"
        )
    exchanges = re.findall(r"\) Exchange\nInput.*", plan)
    assert (
        len(exchanges) == 4
        and sum("poblacion" in exchange for exchange in exchanges) == 1
    )


@pytest.mark.parametrize("hot_sources", [("costs", "prices"), ("prices", "ageing")])
def test_many_to_many_hot_key_is_spread_across_partitions_at_default_thresholds(
    spark, hot_sources
):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = integrate(create_skewed_extracts(spark, *hot_sources, every=20))
        partition_sizes = [
            n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 1500**2 + 28_500
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_hot_key_missing_from_costs_does_not_cause_join_explosion(spark):
    hot_key_df = conform_to_schema(
        spark.range(300_000).select(lit("x").alias("pais")), INTEGRATED_SCHEMA
    )
    costs_df = create_skewed_extracts(spark).costs
    assert (
        integrate(
            Extracts(
                hot_key_df.withColumnRenamed("pais", "nombre_pais"),
                costs_df,
                hot_key_df,
            )
        ).collect()
        == []
    )


def test_align_sources_uses_one_shuffle_with_partial_aggregation(spark):
    plan = get_physical_plan(
        align_sources(union_sources(create_skewed_extracts(spark, "costs")))
    )
    assert plan.count("Exchange") == 1 and "partial_sum" in plan and "Join" not in plan


def test_documents_are_parsed_once_regardless_of_filters(spark, sample_dir):
    df = select_valid(flatten_costs(DataFolder(spark, sample_dir).cost_docs)).filter(
        "pais <> '' AND poblacion > 0"
    )
    assert [
        get_physical_plan(df).count(parser)
        for parser in ("parseJson(concat", "from_json", "read_unusual_json")
    ] == [1] * 3


def test_counting_duplicate_countries_does_not_shuffle_cost_columns(spark, sample_dir):
    plan = get_physical_plan(QUERIES["repeated_countries"](spark, sample_dir))
    assert (
        "HashAggregate" in plan
        and "SortAggregate" not in plan
        and "costo_" not in plan.split("Union")[0]
    )


@pytest.mark.parametrize(
    "analysis", ["price_vs_lodging", "ageing_vs_entertainment", "cheapest_destinations"]
)
@pytest.mark.parametrize("variant", ["", "_report"])
def test_rankings_prune_columns_push_down_filters_and_avoid_global_sort(
    spark, sample_dir, analysis, variant
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(QUERIES[analysis + variant](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "PushedFilters: [IsNotNull" in plan and "costo_alto_comida" not in plan


@pytest.mark.parametrize("name", ["cheapest_per_region", "warehouse_sample"])
def test_top_k_per_group_applies_limit_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_physical_plan(QUERIES[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    ["csv_value_profile", "json_document_scan", "warehouse_as_of", "daily_price_index"],
)
def test_plans_avoid_cross_joins_and_python_udfs_except_json_fallback(
    spark, sample_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir)).replace(
        "ArrowEvalPython [read_unusual_json(CASE WHEN", ""
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
