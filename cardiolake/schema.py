"""Clinical record fields, risk labels and the service's table schemas."""

from typing import NamedTuple


class Field(NamedTuple):
    """One field of the clinical record."""

    name: str
    kind: str
    source_name: str
    default: int | float | str


# The twelve fields in record order: name, SQL type, CSV header name, default when a file lacks the column.
RECORD_FIELDS = (
    Field("age", "int", "Age", 0),
    Field("sex", "string", "Sex", ""),
    Field("chest_pain_type", "string", "ChestPainType", ""),
    Field("resting_bp", "int", "RestingBP", 0),
    Field("cholesterol", "int", "Cholesterol", 0),
    Field("fasting_bs", "int", "FastingBS", 0),
    Field("resting_ecg", "string", "RestingECG", ""),
    Field("max_hr", "int", "MaxHR", 0),
    Field("exercise_angina", "string", "ExerciseAngina", ""),
    Field("oldpeak", "double", "Oldpeak", 0.0),
    Field("st_slope", "string", "ST_Slope", ""),
    Field("heart_disease", "int", "HeartDisease", -1),
)

OUTCOME = "heart_disease"
FIELD_TYPES = {field.name: field.kind for field in RECORD_FIELDS}
FIELDS = tuple(FIELD_TYPES)
SOURCE_NAMES = tuple(field.source_name for field in RECORD_FIELDS)
FEATURES = tuple(name for name in FIELDS if name != OUTCOME)
CATEGORICAL_FIELDS = tuple(name for name in FIELDS if FIELD_TYPES[name] == "string")
NUMERIC_FIELDS = tuple(name for name in FIELDS if name not in CATEGORICAL_FIELDS)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FIELDS)
MEASURES = ("age", "resting_bp", "cholesterol", "max_hr", "oldpeak")

# The two values of prediction_label.
HIGH_RISK = "riesgo"
LOW_RISK = "sin_riesgo"
RISK_LABELS = (HIGH_RISK, LOW_RISK)

# A document ID packs the offset into the high bits and the partition into the low bits.
# This allows for a million partitions of 8.8 trillion messages each.
PARTITION_BITS = 20

LINE_KEY = ("file_id", "line_no")
STUDY_KEY = ("record_id",)
MESSAGE_KEY = ("topic_partition", "topic_offset")
SCORE_COLUMNS = ("prediction_label", "probability", "scored_at")
DOCUMENT_COLUMNS = ("prediction_id", *FIELDS, *SCORE_COLUMNS)

RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()
)
MESSAGE_SCHEMA = (
    "topic_partition bigint, topic_offset bigint, device_id bigint, "
    "sent_at timestamp_ntz, received_at timestamp_ntz, payload binary"
)
DOCUMENT_SCHEMA = f"prediction_id bigint, {RECORD_SCHEMA}, prediction_label string, probability double, scored_at timestamp_ntz"

TABLE_SCHEMAS = {
    "intake_lines": "file_id bigint, line_no bigint, line_text string",
    "study_records": f"record_id bigint, {RECORD_SCHEMA}",
    "record_messages": MESSAGE_SCHEMA,
    "stored_predictions": DOCUMENT_SCHEMA,
    "report_requests": (
        "request_id bigint, requested_at timestamp_ntz, endpoint string, "
        "risk_arg string, sex_arg string, limit_arg string"
    ),
    "sentiment_texts": "text_id bigint, posted_at timestamp_ntz, body string, sentiment string",
    "stop_words": "word string",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string formatted like those above."""
    return [column.split()[0] for column in schema.split(", ")]
