"""Schema definitions for all input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TIMESTAMP = TimestampType()


def _build_schema(columns: str, **type_overrides: DataType) -> StructType:
    """Build a schema from space-separated column names. Types default to string unless overridden."""
    return StructType(
        [StructField(c, type_overrides.get(c, StringType())) for c in columns.split()]
    )


def _build_feed_schema(columns: str, **type_overrides: DataType) -> StructType:
    """Build a chat export schema ending in ``extracted_at``, the time of the sync that loaded the row."""
    return _build_schema(
        f"{columns} extracted_at", extracted_at=_TIMESTAMP, **type_overrides
    )


FEEDS = {
    "contacts": _build_feed_schema(
        "id uuid details number_id updated_at inserted_at",
        updated_at=_TIMESTAMP,
        inserted_at=_TIMESTAMP,
    ),
    "messages": _build_feed_schema(
        "id to_phone from_phone _vnd text type contacts recipient timestamp interactive"
        " recipient_type"
    ),
    "message_statuses": _build_feed_schema(
        "id status errors row_hash timestamp recipient_id pricing conversation"
    ),
    "flow_results_packages": _build_feed_schema("id type attributes"),
    "flow_results_responses": _build_feed_schema("page_id data links"),
}

# Each feed's deduplication key, which identifies a record across duplicates and versions.
FEED_KEYS = {
    "contacts": "id",
    "messages": "id",
    "message_statuses": "row_hash",
    "flow_results_packages": "id",
    "flow_results_responses": "page_id",
}

LOOKUPS = {
    "cadre_map": _build_schema("cadre_raw cadre"),
    "excluded_contacts": _build_schema("contact_id reason"),
    "mini_module_map": _build_schema(
        "mini_module module_name lesson_order lesson_title module_order",
        lesson_order=IntegerType(),
        module_order=IntegerType(),
    ),
    "title_rules": _build_schema(
        "rule_order rule_kind match_mode title_pattern module_name mini_module",
        rule_order=LongType(),
    ),
    "answer_key": _build_schema("package_id question_key correct_answer"),
    "pretest_map": _build_schema("module_name mini_module"),
}

_MENTEE_SCHEMA = _build_schema(
    "mentee_id facility county start_date end_date",
    start_date=DateType(),
    end_date=DateType(),
)

IN_PERSON = {
    "programme_users": _build_schema(
        "id name phone_number staff created_at mentees",
        staff=BooleanType(),
        created_at=_TIMESTAMP,
        mentees=ArrayType(_MENTEE_SCHEMA),
    ),
    "phone_captures": _build_schema(
        "capture_id user_id meta_id phone_number captured_at source_channel verification_status"
        " change_reason is_shared_device opt_in_status record_source notes received_at",
        capture_id=LongType(),
        captured_at=_TIMESTAMP,
        is_shared_device=BooleanType(),
        opt_in_status=BooleanType(),
        received_at=_TIMESTAMP,
    ),
    "training_records": _build_schema(
        "id mentee_id kind module_name mini_module score held_on",
        score=DecimalType(5, 2),
        held_on=DateType(),
    ),
}

INPUTS = FEEDS | LOOKUPS | IN_PERSON
