"""Parse raw JSON response pages into one row per answer and derive learner enrolment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnull, transform, when

from chalkline.functions.payloads import (
    parse_nested_payload,
    parse_payload,
    payload_text,
)
from chalkline.functions.text import lenient_contact_id, surrogate_key
from chalkline.functions.times import any_time, local_date
from chalkline.models.staging import EXTRACT_VERSION_ORDER
from chalkline.operators.frames import (
    alias_columns,
    join_skew_safe,
    with_column_computed_once,
)
from chalkline.operators.latest import latest_per_key

ANSWER_KEY = ("package_id", "response_row_id")

_PAGE_SCHEMA_TEMPLATE = "struct<id: string, attributes: struct<responses: array<{}>>>"

# Response tuple fields, in positional order. The seventh element (metadata) is unused.
_TUPLE_FIELDS = (
    "response_ts",
    "response_row_id",
    "contact_id",
    "session_id",
    "question_key",
    "answer_value",
)


def _explode_raw_tuples(pages: DataFrame) -> DataFrame:
    """Explode pages into ``package_id`` and ``tuple`` rows. Non-array tuples become null.

    Each page is parsed in a single pass, which fails if any element is not an array. Only those
    pages fall back to element-by-element parsing.
    """
    parsed_page = parse_payload("data", _PAGE_SCHEMA_TEMPLATE.format("array<string>"))
    fallback_page = parse_payload(
        "data", _PAGE_SCHEMA_TEMPLATE.format("string"), reopened=True
    )
    fallback_tuples = transform(
        "retry.attributes.responses", lambda t: parse_nested_payload(t, "array<string>")
    )
    return (
        with_column_computed_once(pages, "page", parsed_page)
        .withColumn("retry", when(isnull("page.attributes.responses"), fallback_page))
        .withColumn("package_id", payload_text("if(retry IS NULL, page.id, retry.id)"))
        .withColumn(
            "tuple", explode(coalesce("page.attributes.responses", fallback_tuples))
        )
    )


def answer_tuples(pages: DataFrame) -> DataFrame:
    """Flatten response pages into typed rows without deduplicating.

    An unparseable page yields no rows. A malformed tuple yields a row with null answer fields and
    does not affect the rest of its page.
    """
    fields = {
        name: payload_text(f"get(tuple, {i})") for i, name in enumerate(_TUPLE_FIELDS)
    }
    typed_columns = {
        "response_ts": any_time(col("response_ts")),
        "contact_id": lenient_contact_id("contact_id"),
    }
    return (
        _explode_raw_tuples(pages)
        .select("page_id", "extracted_at", "package_id", *alias_columns(fields))
        .withColumns(typed_columns)
    )


def select_answer_versions(
    tuples: DataFrame, through: str = "answer_value"
) -> DataFrame:
    """Select ``extracted_at``, ``package_id`` and the tuple fields up to and including ``through``.

    Fields break ties between versions in tuple order, so dropping trailing fields does not change
    the deduplicated values of the rest. Jobs that do not need the answer text avoid shuffling it.
    """
    fields = _TUPLE_FIELDS[: _TUPLE_FIELDS.index(through) + 1]
    return tuples.selectExpr("extracted_at", "package_id", *fields)


def flow_responses(versions: DataFrame) -> DataFrame:
    """Deduplicate answers across repeated, overlapping or corrected pages, keeping the latest extract."""
    return (
        latest_per_key(versions, ANSWER_KEY, EXTRACT_VERSION_ORDER)
        .drop("extracted_at")
        .select(surrogate_key(*ANSWER_KEY).alias("id"), "*")
    )


def drop_excluded_contacts(answers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Drop answers with a null or excluded contact. Contacts without a profile are kept."""
    excluded_ids = profiles.filter("is_excluded").select("contact_id")
    return join_skew_safe(
        answers.filter("contact_id IS NOT NULL"), excluded_ids, "contact_id", how="anti"
    )


def get_first_answer_days(answers: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return each contact's first answer date across all flows as ``enroll_day``.

    Answers with a null ``contact_id`` form their own group.
    """
    first_day = local_date(F.min("response_ts"), time_zone)
    return answers.groupBy("contact_id").agg(first_day.alias("enroll_day"))


def enrollment_fact(answers: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Build one row per contact with at least one answer. The profile's enrolment date is ignored."""
    return get_first_answer_days(
        answers.filter("contact_id IS NOT NULL"), time_zone
    ).select(surrogate_key("contact_id").alias("id"), "*")
