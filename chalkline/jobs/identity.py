"""Identity resolution jobs that link chat contacts to users of the in-person programme."""

from datetime import UTC, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from chalkline.checkpoints import checkpoint_df
from chalkline.identity import (
    facilities,
    journeys,
    lesson_records,
    linkage,
    registry,
    suggestions,
)
from chalkline.plans.programme import Programme
from chalkline.reports.assessments import lesson_scores
from chalkline.settings import DEFAULTS, Settings


def _get_calendar_cutoff(data: Programme) -> datetime:
    next_day = data.calendar.last + timedelta(days=1)
    return datetime.combine(
        next_day, time.min, ZoneInfo(data.settings.time_zone)
    ).astimezone(UTC)


def registry_backfill(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the initial phone links, backfilled from the existing numbers in both systems."""
    data = Programme(spark, input_dir, settings)
    links = registry.registry_backfill(
        data.input("programme_users"), data.plain_profiles
    )
    return data.warehouse.restricted("registry_backfill").replace(links)


def phone_registry(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's phone number history, with validity periods and one active number."""
    return Programme(spark, input_dir, settings).phone_registry


def registry_provenance(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the registry with provenance and return its key and provenance columns."""
    data = Programme(spark, input_dir, settings)
    last_activity = linkage.get_last_activity(
        data.phone_messages, _get_calendar_cutoff(data)
    )
    registry_df = registry.build_registry_with_provenance(
        data.input("programme_users"), data.input("phone_captures"), last_activity
    )
    stored_df = data.warehouse.restricted("registry_provenance").replace(registry_df)
    return stored_df.select(
        "phone_registry_id", *registry.REGISTRY_KEY, *registry.PROVENANCE_COLUMNS
    )


def current_phone(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write a copy of the users table with active phone numbers and report which numbers changed."""
    data = Programme(spark, input_dir, settings)
    current_phones = data.publish("current_phone")
    users = registry.users_with_current_phone(
        data.input("programme_users"), current_phones
    )
    data.warehouse.restricted("programme_users").replace(users)
    return current_phones


def resolve_identity(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each contact to a user by account id, falling back to phone number."""
    return Programme(spark, input_dir, settings).resolve_identity


def registry_flags(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    dormancy_days: int = 90,
) -> DataFrame:
    """Flag shared numbers, dormant numbers and double counting as of the end of the build date."""
    data = Programme(spark, input_dir, settings)
    return linkage.registry_flags(
        data.phone_registry,
        data.resolve_identity,
        data.phone_messages,
        _get_calendar_cutoff(data),
        dormancy_days,
    )


def message_user_attribution(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each message to the user who held its phone number when it was sent."""
    data = Programme(spark, input_dir, settings)
    return linkage.attribute_messages_to_users(data.phone_messages, data.phone_registry)


def identity_clusters(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster users and contacts connected by shared phone numbers to find split and merged identities."""
    data = Programme(spark, input_dir, settings)
    users = data.input("programme_users")
    return linkage.build_identity_clusters(
        users, data.contact_phones, data.phone_registry
    )


def probabilistic_identity_match(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest user matches by name and location for contacts that cannot be linked by phone number."""
    data = Programme(spark, input_dir, settings)
    users = data.input("programme_users")
    return suggestions.suggest_users(data.plain_profiles, users, data.resolve_identity)


def facility_match(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fuzzy match learner-entered facility names to facilities in the in-person system."""
    data = Programme(spark, input_dir, settings)
    return facilities.match_facilities(
        data.learner_places, data.input("programme_users")
    )


def cross_channel_progress(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each user's lessons as completed in chat, in person or both, or as outstanding."""
    data = Programme(spark, input_dir, settings)
    users = data.input("programme_users")
    records = data.input("training_records")
    return journeys.cross_channel_progress(
        users,
        data.resolve_identity,
        data.lesson_completion,
        records,
        data.input("mini_module_map"),
    )


def mentee_lesson_sessions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write completed chat lessons as mentee records, routing unmatched ones to a separate table."""
    data = Programme(spark, input_dir, settings)
    data.share("module_responses")
    scores = lesson_scores(data.module_responses, data.input("answer_key"))
    tables = (
        data.lessons_beside_scores,
        data.resolve_identity,
        data.input("programme_users"),
        scores,
    )
    sessions = checkpoint_df(lesson_records.build_mentee_lesson_sessions(*tables))
    is_loaded = sessions["outcome"] == lesson_records.LOADED
    loaded_sessions = data.warehouse.reporting("mentee_lesson_sessions").replace(
        sessions.filter(is_loaded)
    )
    return loaded_sessions.union(
        data.warehouse.reporting("held_lesson_sessions").replace(
            sessions.filter(~is_loaded)
        )
    )


def channel_journeys(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the starting channel, any channel switch and the training outcome per user and module."""
    data = Programme(spark, input_dir, settings)
    users = data.input("programme_users")
    records = data.input("training_records")
    return journeys.channel_journeys(
        users, data.resolve_identity, data.lesson_completion, records
    )


def facility_engagement(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate engagement in both channels by facility and county, without personal identifiers."""
    data = Programme(spark, input_dir, settings)
    users = data.input("programme_users")
    records = data.input("training_records")
    return journeys.facility_engagement(
        users, data.resolve_identity, data.lesson_completion, records
    )


def chat_number_gaps(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the facilities where mentees' chat numbers need to be collected."""
    data = Programme(spark, input_dir, settings)
    data.share("phone_registry")
    users = data.input("programme_users")
    return facilities.count_chat_number_gaps(
        users, data.phone_registry, data.resolve_identity
    )
