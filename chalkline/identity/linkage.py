"""Resolve contacts and messages to users through the phone registry."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnull,
    lit,
    max_by,
    when,
    zeroifnull,
)

from chalkline.checkpoints import checkpoint_df
from chalkline.functions.rates import ratio
from chalkline.functions.text import phone_digits
from chalkline.models.messages import is_outbound
from chalkline.operators.components import connected_components
from chalkline.operators.frames import join_skew_safe, union_all
from chalkline.operators.timeline import join_point_in_time_owners


def _get_user_identifiers(registry: DataFrame) -> DataFrame:
    """Unpivot each user's account ids and phone numbers, including those from closed registry rows."""
    return registry.selectExpr(
        "user_id",
        "stack(2, meta_id, true, phone_number, false) AS (identifier, is_account)",
    ).filter("identifier IS NOT NULL")


def _get_contact_identifiers(profiles: DataFrame) -> DataFrame:
    return profiles.select("contact_id", phone_digits("phone").alias("identifier"))


def resolve_identity(profiles: DataFrame, registry: DataFrame) -> DataFrame:
    """Link each contact to a user by current or historical account id, falling back to phone number.

    Contacts with multiple candidates stay unlinked, since a false match would merge two people.
    """
    identifier_owners = (
        _get_user_identifiers(registry)
        .groupBy("identifier", "user_id")
        .agg(bool_or("is_account").alias("is_account"))
        .groupBy("identifier")
        .agg(
            bool_or("is_account").alias("by_account"),
            expr(
                "if(bool_or(is_account), count_if(is_account), count(*)) AS candidates"
            ),
            max_by("user_id", "is_account").alias("user_id"),
        )
    )
    candidate_count = zeroifnull("candidates")
    match_kind = (
        when(candidate_count == 0, "unmatched")
        .when(candidate_count > 1, "ambiguous")
        .when(col("by_account"), "meta_id")
        .otherwise("phone")
    )
    return join_skew_safe(
        _get_contact_identifiers(profiles), identifier_owners, "identifier"
    ).select(
        "contact_id",
        when(candidate_count == 1, col("user_id")).alias("user_id"),
        match_kind.alias("match_kind"),
        candidate_count.alias("candidate_users"),
    )


def with_linked_contacts(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``linked_contacts``, the number of contacts that resolve to each row's ``user_id``."""
    contact_counts = links.groupBy("user_id").agg(count("*").alias("linked_contacts"))
    return join_skew_safe(df, contact_counts, "user_id").fillna(0, "linked_contacts")


def linkage_coverage(
    users: DataFrame, registry: DataFrame, links: DataFrame
) -> DataFrame:
    """Count contacts by match type and users by linkage status."""
    users_with_number = registry.filter("is_active").select("user_id", "is_active")
    all_users = users.selectExpr("id AS user_id").join(
        users_with_number, "user_id", "left"
    )
    user_outcome = (
        when(isnull("is_active"), "no_number")
        .when(col("linked_contacts") == 0, "unlinked")
        .when(col("linked_contacts") == 1, "linked")
        .otherwise("double_counted")
    )
    return (
        links.selectExpr("'contact' AS population", "match_kind AS outcome")
        .union(with_linked_contacts(all_users, links).select(lit("user"), user_outcome))
        .groupBy("population", "outcome")
        .agg(count("*").alias("people"))
        .withColumn(
            "share",
            ratio("people", F.sum("people").over(Window.partitionBy("population"))),
        )
    )


def _get_inbound_before(messages: DataFrame, cutoff: datetime) -> DataFrame:
    inbound_messages = messages.filter(~is_outbound() & (col("event_ts") < cutoff))
    return inbound_messages.selectExpr("user_key AS phone_number", "event_ts")


def get_last_activity(messages: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the latest inbound message timestamp before the cutoff for each ``phone_number``."""
    return (
        _get_inbound_before(messages, cutoff)
        .groupBy("phone_number")
        .agg(F.max("event_ts").alias("last_activity_at"))
    )


def registry_flags(
    registry: DataFrame,
    links: DataFrame,
    messages: DataFrame,
    cutoff: datetime,
    dormancy_days: int,
) -> DataFrame:
    """Flag shared or dormant active numbers and double-counted users, without exposing phone numbers."""
    active_numbers = registry.filter("is_active").select(
        "user_id", "phone_number", "is_shared_device"
    )
    number_stats = (
        union_all([active_numbers, _get_inbound_before(messages, cutoff)])
        .groupBy("phone_number")
        .agg(
            count("user_id").alias("holders"),
            F.max("event_ts").alias("last_activity_at"),
        )
    )
    is_recent = col("last_activity_at") >= cutoff - timedelta(days=dormancy_days)
    return with_linked_contacts(
        join_skew_safe(active_numbers, number_stats, "phone_number"), links
    ).select(
        "user_id",
        "last_activity_at",
        (~is_recent.eqNullSafe(True)).alias("is_dormant"),
        expr("(is_shared_device OR holders > 1) IS TRUE AS is_shared"),
        "linked_contacts",
        expr("linked_contacts > 1 AS is_double_counted"),
    )


def attribute_messages_to_users(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Attribute each message to its phone number's owner at event time, if there is exactly one."""
    events = messages.selectExpr("message_id", "event_ts", "user_key AS phone_number")
    has_join_keys = expr("(event_ts IS NOT NULL AND phone_number != '') IS TRUE")
    attributed = join_point_in_time_owners(
        events.filter(has_join_keys), registry, "phone_number", "event_ts", "user_id"
    )
    return (
        union_all([attributed, events.filter(~has_join_keys)])
        .drop("phone_number")
        .fillna(0, "holders")
    )


def build_identity_clusters(
    users: DataFrame, profiles: DataFrame, registry: DataFrame
) -> DataFrame:
    """Cluster users and contacts that are transitively connected by shared phone numbers or account ids.

    Members that share an identifier are linked to the one with the smallest id rather than pairwise.
    A contact has only one identifier and cannot bridge clusters, so connected components runs on users only.
    """
    user_identifiers = checkpoint_df(
        _get_user_identifiers(registry).drop("is_account").distinct()
    )
    min_user_ids = user_identifiers.groupBy("identifier").agg(
        F.min("user_id").alias("node")
    )
    components = connected_components(
        join_skew_safe(user_identifiers, min_user_ids, "identifier"), "user_id", "node"
    )

    contacts = join_skew_safe(
        _get_contact_identifiers(profiles), min_user_ids, "identifier"
    )
    members = union_all(
        [
            users.selectExpr(
                "'user:' || id AS member", "true AS is_user", "id AS node"
            ),
            contacts.selectExpr(
                "'contact:' || contact_id AS member",
                "false AS is_user",
                "node",
                "identifier",
            ),
        ]
    )
    cluster_members = join_skew_safe(members, components, "node").selectExpr(
        "member",
        "is_user",
        "coalesce('user:' || coalesce(root, node), 'number:' || identifier, member) AS cluster",
    )
    cluster_stats = cluster_members.groupBy("cluster").agg(
        F.min("member").alias("cluster_id"),
        expr("count_if(is_user) AS cluster_users"),
        expr("count_if(NOT is_user) AS cluster_contacts"),
    )
    return join_skew_safe(cluster_members, cluster_stats, "cluster").drop(
        "is_user", "cluster"
    )
