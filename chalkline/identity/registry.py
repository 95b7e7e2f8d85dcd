"""Phone registry: the history of each user's phone numbers, with validity periods.

People change, share and pass on numbers, so a number is a time-bound attribute of a user rather than
an identifier. The registry contains phone numbers, so access to it is restricted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    unix_micros,
    when,
)

from chalkline.errors import RegistryError
from chalkline.functions.text import phone_digits, surrogate_key
from chalkline.models.contacts import phone_owners
from chalkline.operators.changes import find_changed_rows
from chalkline.operators.frames import join_skew_safe, union_all
from chalkline.operators.history import build_validity_periods
from chalkline.operators.latest import latest_per_key

REGISTRY_KEY = ("user_id", "valid_from")
PROVENANCE_COLUMNS = (
    "observations",
    "record_source",
    "notes",
    "created_at",
    "updated_at",
    "last_activity_at",
)

_TIMELINE_COLUMNS = ("user_id", "captured_at", "phone_number")

# Accepted values for the coded columns of a phone capture.
CAPTURE_CODES = {
    "source_channel": ("virtual", "in_person", "both"),
    "verification_status": ("unverified", "verified_whatsapp", "verified_in_person"),
    "change_reason": ("new_number", "new_account", "correction", "device_change"),
}

_UPDATABLE_COLUMNS = (
    "meta_id",
    "source_channel",
    "verification_status",
    "is_shared_device",
    "opt_in_status",
)


def _get_phone_observations(
    users: DataFrame, captures: DataFrame, *, without: Sequence[str] = ()
) -> DataFrame:
    """Return one phone observation per user and timestamp, preferring the latest capture to the registration."""
    registrations = users.selectExpr(
        "id AS user_id",
        "phone_number",
        "created_at AS captured_at",
        "'in_person' AS source_channel",
        "'programme_users' AS record_source",
        "created_at AS received_at",
    )
    observations = (
        union_all([captures, registrations])
        .drop(*without)
        .withColumns({name: phone_digits(name) for name in ("phone_number", "meta_id")})
        .dropna(subset=["user_id", "captured_at", "phone_number"])
    )
    return latest_per_key(observations, ["user_id", "captured_at"], ["capture_id"])


def _registry_id(start: str) -> Column:
    """Build a deterministic surrogate key that is stable across reruns and merges."""
    return when(isnotnull(start), surrogate_key("user_id", unix_micros(start)))


def phone_registry(users: DataFrame, captures: DataFrame) -> DataFrame:
    """Build each known user's phone history (SCD Type 2) without gaps or overlaps; the latest row is active."""
    observations = _get_phone_observations(
        users, captures, without=("record_source", "notes", "received_at")
    )
    periods = build_validity_periods(
        observations,
        *_TIMELINE_COLUMNS,
        first_of=["change_reason"],
        latest_of=_UPDATABLE_COLUMNS,
    )
    return _build_registry_rows(periods, users)


def build_registry_with_provenance(
    users: DataFrame, captures: DataFrame, last_activity: DataFrame
) -> DataFrame:
    """Build the registry with the audit columns in :data:`PROVENANCE_COLUMNS`.

    Each row has the ``record_source`` of its first observation, the latest ``notes``, and the earliest and
    latest ``received_at``. ``last_activity`` provides ``last_activity_at`` for each ``phone_number``.
    """
    received_at = col("received_at")
    periods = build_validity_periods(
        _get_phone_observations(users, captures).withColumns(
            {
                "observations": lit(1),
                "created_at": received_at,
                "updated_at": received_at,
            }
        ),
        *_TIMELINE_COLUMNS,
        first_of=["change_reason", "record_source"],
        latest_of=[*_UPDATABLE_COLUMNS, "notes"],
        folded={"observations": F.sum, "created_at": F.min, "updated_at": F.max},
    )
    return _build_registry_rows(
        join_skew_safe(periods, last_activity, "phone_number"),
        users,
        *PROVENANCE_COLUMNS,
    )


def _build_registry_rows(
    periods: DataFrame, users: DataFrame, *extra_columns: str
) -> DataFrame:
    return join_skew_safe(
        periods, users.selectExpr("id AS user_id"), "user_id", how="semi"
    ).select(
        _registry_id("valid_from").alias("phone_registry_id"),
        "user_id",
        "meta_id",
        "phone_number",
        isnull("valid_to").alias("is_active"),
        "valid_from",
        "valid_to",
        "source_channel",
        "verification_status",
        "change_reason",
        _registry_id("valid_to").alias("superseded_by"),
        "is_shared_device",
        "opt_in_status",
        *extra_columns,
    )


def verify_one_active_number(registry: DataFrame) -> None:
    """Raise :class:`RegistryError` unless every user in the registry has exactly one active row."""
    active_counts = registry.groupBy("user_id").agg(
        count_if("is_active").alias("numbers")
    )
    invalid_user_count = active_counts.filter("numbers != 1").count()
    if invalid_user_count:
        raise RegistryError(
            f"{invalid_user_count} users do not have exactly one active number"
        )


def diff_registries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows opened, removed, closed or revised between two registry snapshots, for auditing."""
    derived_columns = ("phone_registry_id", "superseded_by")
    change_type = (
        when(isnull("old"), "opened")
        .when(isnull("new"), "removed")
        .when(expr("old.is_active AND NOT new.is_active"), "closed")
        .otherwise("revised")
    )
    return (
        find_changed_rows(
            old.drop(*derived_columns), new.drop(*derived_columns), REGISTRY_KEY
        )
        .withColumns({"change": change_type, "shown": coalesce("new", "old")})
        .select(
            *REGISTRY_KEY,
            "change",
            "shown.phone_number",
            "shown.valid_to",
            "shown.is_active",
        )
    )


def current_phone(users: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare each user's recorded number with their active registry number, ignoring formatting."""
    active_numbers = registry.filter("is_active").select("user_id", "phone_number")
    return (
        users.select(
            expr("id AS user_id"), phone_digits("phone_number").alias("previous_number")
        )
        .join(active_numbers, "user_id", "left")
        .withColumn("phone_number", coalesce("phone_number", "previous_number"))
        .withColumn("changed", expr("phone_number IS DISTINCT FROM previous_number"))
    )


def users_with_current_phone(users: DataFrame, current_phones: DataFrame) -> DataFrame:
    """Return the users table with current phone numbers and all other columns unchanged."""
    numbers = current_phones.selectExpr("user_id AS id", "phone_number")
    return users.drop("phone_number").join(numbers, "id", "left").select(*users.columns)


def registry_backfill(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Backfill the initial user-contact links from the existing phone numbers in both systems.

    Returns one row per user with a phone number, plus one per chat number that matches no user.
    """
    user_numbers = users.select(
        expr("id AS user_id"), phone_digits("phone_number").alias("phone_key")
    ).filter("phone_key IS NOT NULL")
    chat_numbers = phone_owners(
        profiles, min_by("opted_in", "contact_id").alias("opted_in")
    )
    all_numbers = (
        user_numbers.groupBy("phone_key")
        .agg(count("*").alias("user_count"))
        .join(chat_numbers, "phone_key", "full")
    )
    channel = (
        when(isnull("user_id"), "virtual")
        .when(isnull("contact_id"), "in_person")
        .otherwise("both")
    )
    return union_all(
        [
            join_skew_safe(user_numbers, all_numbers, "phone_key"),
            all_numbers.filter("user_count IS NULL"),
        ]
    ).select(
        "user_id",
        expr("phone_key AS phone_number"),
        "contact_id",
        expr("if(contact_id IS NULL, NULL, phone_key) AS meta_id"),
        channel.alias("source_channel"),
        expr("greatest(user_count, contact_count) > 1 AS is_shared_device"),
        expr("opted_in AS opt_in_status"),
    )
