"""Names and schemas for the sources and the warehouse. Column names are in Spanish to match the data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Spending categories (lodging, food, transport, entertainment) and budget tiers (low, average, high).
CATEGORIES = ("hospedaje", "comida", "transporte", "entretenimiento")
TIERS = ("bajo", "promedio", "alto")

# Document store collections.
COST_COLLECTIONS = ("europa", "africa", "america", "asia")
PRICE_COLLECTION = "big_mac"

# The three warehouse sources, as they appear in the `fuente` column.
COST_SOURCE = "costos"
PRICE_SOURCE = "big_mac"
AGEING_SOURCE = "envejecimiento"

PRICE_COLUMN = "precio_big_mac_usd"
AGEING_RATE_COLUMN = "tasa_de_envejecimiento"
UPDATED_AT_COLUMN = "ultima_actualizacion"


def cost_column(tier: str, category: str) -> str:
    """Return the warehouse column name for the daily cost of a tier and category."""
    return f"costo_{tier}_{category}"


def tier_member(tier: str) -> str:
    """Return the field name for a tier's cost within a nested category."""
    return f"precio_{tier}_usd"


COST_COLUMNS = tuple(
    cost_column(tier, category) for category in CATEGORIES for tier in TIERS
)

# Every warehouse value comes from exactly one source and is never filled in from another.
SOURCE_COLUMNS = {
    COST_SOURCE: ("continente", "region", "capital", "poblacion", *COST_COLUMNS),
    PRICE_SOURCE: (PRICE_COLUMN,),
    AGEING_SOURCE: (AGEING_RATE_COLUMN,),
}

TEXT = StringType()
REAL = DoubleType()
INTEGER = LongType()
FLAG = BooleanType()
INSTANT = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def nested_costs_schema(amount_type: DataType) -> StructType:
    """Build the source schema for costs, nested by category and then by tier."""
    tiers_schema = struct_of(**{tier_member(tier): amount_type for tier in TIERS})
    return struct_of(**dict.fromkeys(CATEGORIES, tiers_schema))


AGING_SCHEMA = struct_of(
    id_pais=INTEGER,
    nombre_pais=TEXT,
    capital=TEXT,
    continente=TEXT,
    region=TEXT,
    poblacion=REAL,
    tasa_de_envejecimiento=REAL,
)

POPULATION_COSTS_SCHEMA = struct_of(
    _id=TEXT,
    continente=TEXT,
    pais=TEXT,
    poblacion=REAL,
    costo_bajo_hospedaje=INTEGER,
    costo_promedio_comida=INTEGER,
    costo_bajo_transporte=INTEGER,
    costo_promedio_entretenimiento=INTEGER,
)

INTEGRATED_SCHEMA = struct_of(
    pais=TEXT,
    continente=TEXT,
    region=TEXT,
    capital=TEXT,
    poblacion=REAL,
    tasa_de_envejecimiento=REAL,
    **dict.fromkeys(COST_COLUMNS, REAL),
    precio_big_mac_usd=REAL,
)
VALUE_COLUMNS = tuple(name for name in INTEGRATED_SCHEMA.names if name != "pais")

WAREHOUSE_SCHEMA = StructType(
    [*INTEGRATED_SCHEMA.fields, StructField(UPDATED_AT_COLUMN, TEXT)]
)

# `pos` is the document's position within the file `file_id`, or within its collection if it was imported.
STORED_DOCUMENTS_SCHEMA = struct_of(
    coleccion=TEXT, _id=TEXT, id_generated=FLAG, file_id=INTEGER, pos=INTEGER, doc=TEXT
)

SOURCE_CHANGES_SCHEMA = struct_of(
    change_id=INTEGER,
    pais=TEXT,
    fuente=TEXT,
    is_delete=FLAG,
    changed_at=INSTANT,
    received_at=INSTANT,
    continente=TEXT,
    region=TEXT,
    capital=TEXT,
    poblacion=REAL,
    costos=nested_costs_schema(REAL),
    precio_big_mac_usd=REAL,
    tasa_de_envejecimiento=REAL,
)

# Schemas of the datasets in a data folder. Each dataset is stored as NAME.parquet.
DATASET_SCHEMAS = {
    "csv_files": struct_of(file_id=INTEGER, tabla=TEXT, file_name=TEXT, file_text=TEXT),
    "json_files": struct_of(
        file_id=INTEGER, coleccion=TEXT, file_name=TEXT, file_text=TEXT
    ),
    "envejecimiento": AGING_SCHEMA,
    "poblacion_costos": POPULATION_COSTS_SCHEMA,
    "cost_docs": struct_of(_id=TEXT, coleccion=TEXT, pos=INTEGER, doc=TEXT),
    "price_docs": struct_of(_id=TEXT, pos=INTEGER, doc=TEXT),
    "datos_integrados": WAREHOUSE_SCHEMA,
    "snapshot_notices": struct_of(
        snapshot_id=INTEGER, taken_at=INSTANT, announced_at=INSTANT
    ),
    "snapshot_records": struct_of(snapshot_id=INTEGER, fuente=TEXT, doc=TEXT),
    "source_changes": SOURCE_CHANGES_SCHEMA,
}
