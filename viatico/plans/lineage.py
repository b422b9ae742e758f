"""Record-level lineage: the outcome of each source record in a refresh."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from viatico.functions.text import strip_key
from viatico.operators.columns import filter_nonempty_key, union_by_name
from viatico.operators.joins import join_same_key
from viatico.plans.extracts import Sources, flatten_costs, flatten_prices
from viatico.plans.integration import COUNT_COLUMNS, joins, joined_row_count, repeats
from viatico.schemas import AGEING_SOURCE, COST_SOURCE, PRICE_SOURCE
from viatico.storage.scratch import materialize


def source_record_lineage(sources: Sources) -> DataFrame:
    """Return each record's ``fuente``, ``record_id``, ``pais``, ``outcome`` and joined row count (``n_joined``).

    The outcome is the first that applies: 'skipped' (dropped during extraction), 'blank_name', 'unmatched' (the name
    is missing from another source), 'blocks_load' (the name is duplicated in any source) or 'integrated'.
    """
    records = materialize(_records_with_country(sources))
    keyed_records = filter_nonempty_key(records, "pais")
    source_col = col("source")
    counts = keyed_records.groupBy("pais").agg(
        *(
            count_if(source_col == source).alias(name)
            for source, name in COUNT_COLUMNS.items()
        )
    )
    same_source_count = coalesce(
        *(
            when(source_col == source, col(name))
            for source, name in COUNT_COLUMNS.items()
        )
    )
    keyed_lineage = join_same_key(keyed_records, counts, "pais").withColumns(
        {
            "outcome": when(~joins(), "unmatched")
            .when(repeats(), "blocks_load")
            .otherwise("integrated"),
            "n_joined": (joined_row_count() / same_source_count).try_cast("bigint"),
        }
    )
    missing_key_lineage = records.filter("pais IS NULL OR pais = ''").withColumns(
        {
            "outcome": when(col("pais").isNull(), "skipped").otherwise("blank_name"),
            "n_joined": lit(0),
        }
    )
    return union_by_name([keyed_lineage, missing_key_lineage]).select(
        "fuente", "record_id", "pais", "outcome", "n_joined"
    )


def _records_with_country(sources: Sources) -> DataFrame:
    def build_columns(
        source: str, origin: Column, id_column: str, country: Column
    ) -> list[Column]:
        values = lit(source), origin, col(id_column).cast("string"), country
        return [
            value.alias(name)
            for name, value in zip(("source", "fuente", "record_id", "pais"), values)
        ]

    collection = col("coleccion")
    country_if_valid = when(col("reason").isNull(), col("pais"))
    return union_by_name(
        [
            flatten_costs(sources.cost_docs).select(
                build_columns(COST_SOURCE, collection, "_id", country_if_valid)
            ),
            flatten_prices(sources.price_docs).select(
                build_columns(PRICE_SOURCE, collection, "_id", country_if_valid)
            ),
            sources.ageing.select(
                build_columns(
                    AGEING_SOURCE,
                    lit(AGEING_SOURCE),
                    "id_pais",
                    strip_key("nombre_pais"),
                )
            ),
        ]
    )
