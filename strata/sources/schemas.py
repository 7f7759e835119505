"""Declared schemas of the thirteen tables (four raw, four stage, five operational).

Every field is nullable. Codes and ids are strings and are never turned into numbers, so a code
such as ``011`` keeps its leading zero.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L = T.StringType(), T.IntegerType(), T.LongType()
_B, _D, _TS = T.BooleanType(), T.DateType(), T.TimestampType()
PROBABILITY = T.DecimalType(7, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AUDIT = (("active", _B), ("create_date", _TS), ("modify_date", _TS))

# Raw layer: the feeds as delivered.
RAW_DEFINITIONS = _schema(
    ("code", _S), ("descr_short_nl", _S), ("descr_short_en", _S), ("status", _I)
)
RAW_REGISTRY = _schema(
    ("mutation_year", _I),
    ("mutation_week", _I),
    ("company_id", _S),
    ("branch_id", _S),
    ("main_code", _S),
    ("side_code_1", _S),
    ("side_code_2", _S),
    ("delivered_at", _TS),
)
RAW_PREDICTIONS = _schema(
    ("dossier_id", _S), ("sector_code", _S), ("probability", PROBABILITY), ("predictor_id", _I)
)
# The classifier's results with the day they were delivered.
PREDICTION_DELIVERIES = _schema(("delivered_on", _D), *[(f.name, f.dataType) for f in RAW_PREDICTIONS])
RAW_ANNOTATIONS = _schema(("company_id", _S), ("last_modified_date", _L), ("code_list", _S))

# Stage layer: cleaned current state.
STAGE_DEFINITIONS = _schema(
    ("code", _S),
    ("descr_short_nl", _S),
    ("descr_short_en", _S),
    ("status", _I),
    ("modify_date", _D),
)
STAGE_REGISTRY = _schema(
    ("company_id", _S),
    ("branch_id", _S),
    ("code_primary", _S),
    ("code_secondary", _S),
    ("code_tertiary", _S),
    ("modify_date", _D),
)
STAGE_PREDICTIONS = _schema(
    ("company_id", _S),
    ("code", _S),
    ("version", _I),
    ("probability", PROBABILITY),
    ("modify_date", _D),
)
STAGE_ANNOTATIONS = _schema(
    ("company_id", _S),
    ("last_modified_date", _D),
    ("code_primary", _S),
    ("code_secondary", _S),
    ("code_tertiary", _S),
)

# Operational layer: entities and assignments with soft deletes.
LANGUAGES = _schema(("language_id", _I), ("language_name", _S), *AUDIT)
ORGANIZATIONS = _schema(("company_id", _S), *AUDIT)
BRANCHES = _schema(("branch_id", _S), ("company_id", _S), *AUDIT)
DESCRIPTIONS = _schema(("code", _S), ("language_id", _I), ("description", _S), *AUDIT)
ASSIGNMENTS = _schema(
    ("code", _S),
    ("company_id", _S),
    ("branch_id", _S),
    ("source", _S),
    ("level", _S),
    *AUDIT,
)

RAW_TABLES = {
    "raw_definitions": RAW_DEFINITIONS,
    "raw_registry": RAW_REGISTRY,
    "raw_predictions": RAW_PREDICTIONS,
    "raw_annotations": RAW_ANNOTATIONS,
}
STAGE_TABLES = {
    "stage_definitions": STAGE_DEFINITIONS,
    "stage_registry": STAGE_REGISTRY,
    "stage_predictions": STAGE_PREDICTIONS,
    "stage_annotations": STAGE_ANNOTATIONS,
}
ODS_TABLES = {
    "languages": LANGUAGES,
    "organizations": ORGANIZATIONS,
    "branches": BRANCHES,
    "descriptions": DESCRIPTIONS,
    "assignments": ASSIGNMENTS,
}
ALL_TABLES = {**RAW_TABLES, **STAGE_TABLES, **ODS_TABLES}
LAYER_OF = {
    **{t: "raw" for t in RAW_TABLES},
    **{t: "stage" for t in STAGE_TABLES},
    **{t: "ods" for t in ODS_TABLES},
}

# Merge keys of the tables that are maintained across runs.
KEYS = {
    "stage_definitions": ("code",),
    "stage_registry": ("company_id", "branch_id"),
    "stage_predictions": ("company_id", "code"),
    "stage_annotations": ("company_id",),
    "languages": ("language_id",),
    "organizations": ("company_id",),
    "branches": ("company_id", "branch_id"),
    "descriptions": ("code", "language_id"),
    "assignments": ("code", "company_id", "source"),
}

# Assignment sources, in the order the original application ran them.
SOURCES = ("registry", "predicted", "manual")
