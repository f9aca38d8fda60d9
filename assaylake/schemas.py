"""Schemas for the laboratory's tables."""

from pyspark.sql import types
from pyspark.sql.types import DataType, StructField, StructType

TEXT = types.StringType()
WHOLE = types.LongType()
NUMBER = types.DoubleType()
FLAG = types.BooleanType()
TIME = types.TimestampNTZType()

# Column metadata key that stores the source name of a renamed column.
DELIVERED_AS = "delivered_as"


def struct_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by a nullable field for each of `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_source_name(field: StructField) -> str:
    return field.metadata.get(DELIVERED_AS, field.name)


CONCENTRATION = "concentration_ug_ml"
NESTED_METRICS = "developability_metrics"

# Composite key of a sample: one tissue from one mouse, for a given molecule and timepoint.
SAMPLE_KEY = ("molecule", "mouse_id", "tissue", "timepoint")

# Run ID for standalone jobs started outside a registered run.
AD_HOC_RUN_ID = 1000

# Cleaning keeps measurements strictly above this value.
CLEANING_THRESHOLD = 5.0

RUN_SCHEMA = struct_of(
    id=WHOLE, de_version=TEXT, git_commit_hash=TEXT, start_date_time=TIME
)

DELIVERED_FILE_SCHEMA = struct_of(
    file_id=WHOLE, file_name=TEXT, delivered_at=TIME, content=TEXT
)

MEASUREMENT_SCHEMA = struct_of(
    molecule=TEXT,
    mouse_id=TEXT,
    date=TEXT,
    tissue=TEXT,
    timepoint=WHOLE,
    protein_id=TEXT,
    payload=TEXT,
    concentration_ug_ml=NUMBER,
)

EXPERIMENT_SCHEMA = struct_of(
    protein_id=TEXT,
    experiment_date=TEXT,
    association_rate=NUMBER,
    disassociation_rate=NUMBER,
    affinity=NUMBER,
    experiment_temp=NUMBER,
    buffer_conditions=TEXT,
    batch=TEXT,
)

PROTEIN_SCHEMA = struct_of(
    protein_id=TEXT,
    sequence=TEXT,
    molecular_weight_da=NUMBER,
    theoretical_pi=NUMBER,
    structure_type=TEXT,
    target=TEXT,
)

METRICS_SCHEMA = struct_of(
    aggregation_score=NUMBER, stability_score=NUMBER, expression_level_mg_l=NUMBER
)

# Source documents spell the expression level unit with a capital L.
DELIVERED_METRICS_SCHEMA = struct_of(
    aggregation_score=NUMBER, stability_score=NUMBER, expression_level_mg_L=NUMBER
)

TABLE_SCHEMAS = {
    "start_info": RUN_SCHEMA,
    "protein_binding": struct_of(
        struct_of(index=WHOLE), EXPERIMENT_SCHEMA, run_id=WHOLE
    ),
    "protein_info": struct_of(PROTEIN_SCHEMA, run_id=WHOLE),
    "protein_developability_metrics": struct_of(
        METRICS_SCHEMA, protein_id=TEXT, run_id=WHOLE
    ),
    "in_vivo_measurements": struct_of(MEASUREMENT_SCHEMA, run_id=WHOLE),
    "in_vivo_delivery": MEASUREMENT_SCHEMA,
    "binding_files": DELIVERED_FILE_SCHEMA,
    "protein_files": DELIVERED_FILE_SCHEMA,
    "protein_updates": struct_of(
        struct_of(update_id=WHOLE, changed_at=TIME),
        PROTEIN_SCHEMA,
        developability_metrics=METRICS_SCHEMA,
    ),
    "mouse_dosing": struct_of(
        dosing_id=WHOLE, mouse_id=TEXT, dose_ug=NUMBER, body_weight_g=NUMBER
    ),
    "assay_limits": struct_of(
        assay_id=WHOLE, protein_id=TEXT, tissue=TEXT, lloq_ug_ml=NUMBER
    ),
}

STAGED_TABLES = (
    "protein_binding",
    "protein_info",
    "protein_developability_metrics",
    "in_vivo_measurements",
)
