"""Contact models: restricted profiles, the phone directory and the de-identified learner dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    nullif,
    regexp_replace,
    trim,
    when,
)

from chalkline.functions.payloads import payload_fields
from chalkline.functions.text import (
    blank_to_null,
    clean_label,
    phone_digits,
    strict_contact_id,
    surrogate_key,
)
from chalkline.functions.times import any_time, local_month_start
from chalkline.models.staging import CONTACT_VERSION_ORDER
from chalkline.operators.frames import join_skew_safe
from chalkline.operators.latest import latest_per_key

# The registration form's values for a test account, an unlisted county and an unlisted job.
TESTER_CADRE = "SYSTEM TESTER"
UNLISTED_COUNTY = "COUNTY NOT LISTED"
OTHER_CADRE = "Other Cadre not listed"

# Field names for the job category across versions of the form, newest first.
_CADRE_FIELDS = ("provider_cadre", "cadre", "cadre_1")
_PROFILE_FIELDS = (
    "whatsapp_id",
    "whatsapp_profile_name",
    "name",
    *_CADRE_FIELDS,
    "county_name",
    "county",
    "facility",
    "learning_path",
    "completion_status",
    "enrollment_date",
    "opted_in",
    "is_blocked",
)
_REPORTING_COLUMNS = (
    "learner_key",
    "contact_id",
    "cadre",
    "county",
    "facility",
    "learning_path",
    "enrolled_month",
    "is_excluded",
)


def _get_latest_contact_fields(contacts: DataFrame, *fields: str) -> DataFrame:
    """Extract ``fields`` from the latest ``details`` payload for each normalised contact id."""
    versions = contacts.select(
        strict_contact_id("id").alias("contact_id"),
        *CONTACT_VERSION_ORDER,
        "uuid",
        "details",
    ).filter("contact_id IS NOT NULL")
    latest_versions = latest_per_key(versions, ["contact_id"], CONTACT_VERSION_ORDER)
    return latest_versions.select(
        "contact_id", "uuid", payload_fields("details", *fields)
    )


def contact_details(contacts: DataFrame) -> DataFrame:
    """Flatten and clean each contact's profile fields, before any lookup is applied."""
    cleaned = _get_latest_contact_fields(contacts, *_PROFILE_FIELDS).withColumns(
        {
            name: regexp_replace(clean_label(name), "[_-]+", " ")
            for name in _CADRE_FIELDS
        }
        | {name: clean_label(name) for name in ("county_name", "county")}
    )
    listed_county = nullif("county_name", lit(UNLISTED_COUNTY))
    return cleaned.select(
        "contact_id",
        "uuid",
        expr("whatsapp_id AS phone"),
        expr("whatsapp_profile_name AS profile_name"),
        expr("name AS given_name"),
        coalesce(*_CADRE_FIELDS).alias("cadre_raw"),
        coalesce(listed_county, "county").alias("county"),
        trim("facility").alias("facility_raw"),
        "learning_path",
        "completion_status",
        any_time(col("enrollment_date")).alias("enrollment_at"),
        expr("opted_in = 'true' AS opted_in"),
        expr("is_blocked = 'true' AS is_blocked"),
        array_contains(array(*_CADRE_FIELDS), TESTER_CADRE).alias("is_tester"),
    )


def contact_phones(contacts: DataFrame) -> DataFrame:
    """Return each contact's ``phone``, for jobs that do not need the full profile."""
    return _get_latest_contact_fields(contacts, "whatsapp_id").selectExpr(
        "contact_id", "whatsapp_id AS phone"
    )


def with_cadre(details: DataFrame, cadre_map: DataFrame) -> DataFrame:
    """Add ``cadre``, the job category label. Unmapped values get ``OTHER_CADRE``; blanks stay null."""
    label = coalesce(blank_to_null("cadre"), lit(OTHER_CADRE))
    return join_skew_safe(details, cadre_map, "cadre_raw").withColumn(
        "cadre", when(isnotnull("cadre_raw"), label)
    )


def with_exclusion_flag(details: DataFrame, excluded_contacts: DataFrame) -> DataFrame:
    """Add ``is_excluded``, which flags test accounts and contacts on the exclusion list.

    Being blocked or opted out does not exclude a contact.
    """
    exclusions = excluded_contacts.selectExpr(
        "contact_id", "true AS is_excluded"
    ).distinct()
    return details.join(exclusions, "contact_id", "left").withColumn(
        "is_excluded", expr("(is_tester OR is_excluded) IS TRUE")
    )


def contact_profile(
    details: DataFrame, cadre_map: DataFrame, excluded_contacts: DataFrame
) -> DataFrame:
    """Build one cleaned profile per contact. Restricted because it contains PII (phones and names)."""
    return with_cadre(
        with_exclusion_flag(details, excluded_contacts), cadre_map
    ).selectExpr(
        "contact_id",
        "uuid",
        "phone",
        "profile_name",
        "given_name",
        "cadre",
        "county",
        "facility_raw",
        "learning_path",
        "completion_status",
        "enrollment_at",
        "opted_in",
        "is_blocked",
        "is_excluded",
    )


def phone_owners(profiles: DataFrame, *aggregates: Column) -> DataFrame:
    """Map each phone number to its smallest contact id, so that joins on phone do not fan out."""
    return (
        profiles.withColumn("phone_key", phone_digits("phone"))
        .filter("phone_key IS NOT NULL")
        .groupBy("phone_key")
        .agg(
            F.min("contact_id").alias("contact_id"),
            count("*").alias("contact_count"),
            *aggregates,
        )
    )


def phone_directory(profiles: DataFrame) -> DataFrame:
    """Return :func:`phone_owners` with ``is_excluded``, true if any contact on the phone is excluded."""
    return phone_owners(profiles, bool_or("is_excluded").alias("is_excluded"))


def dim_learner(profiles: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Build the de-identified learner dimension for reporting, without phone, name or uuid.

    ``cadre`` and ``is_excluded`` are included only if their lookups have been applied.
    """
    learners = profiles.withColumns(
        {
            "learner_key": surrogate_key("contact_id"),
            "facility": col("facility_raw"),
            "enrolled_month": local_month_start("enrollment_at", time_zone),
        }
    )
    return learners.selectExpr(
        *(name for name in _REPORTING_COLUMNS if name in learners.columns)
    )
