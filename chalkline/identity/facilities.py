"""Fuzzy name matching and linkage gap reporting for the in-person system's facilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct

from chalkline.checkpoints import checkpoint_df
from chalkline.functions.rates import ratio
from chalkline.functions.text import clean_label, plain_form
from chalkline.identity.journeys import get_mentee_roles
from chalkline.identity.linkage import with_linked_contacts
from chalkline.operators.frames import join_skew_safe
from chalkline.operators.spelling import find_fuzzy_matches


def match_facilities(
    learners: DataFrame, users: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each distinct free-text facility name to the closest known facility in the same county.

    Matches must be within ``max_edits`` edits, ignoring case, whitespace and punctuation. Ties are
    broken by facility name in ascending order.
    """
    entered_names = (
        learners.groupBy("county", "facility")
        .agg(count("*").alias("learners"))
        .withColumn("typed", plain_form("facility"))
        .dropna(subset=["county", "typed"])
    )
    reference_names = (
        get_mentee_roles(users)
        .groupBy(
            clean_label("county").alias("county"), plain_form("facility").alias("known")
        )
        .agg(F.min("facility").alias("matched_facility"))
        .dropna()
    )
    entered_names = checkpoint_df(entered_names)
    reference_names = checkpoint_df(reference_names)
    matches = find_fuzzy_matches(
        entered_names.select("county", "typed"),
        reference_names,
        "typed",
        "known",
        max_edits,
    )
    best_matches = (
        join_skew_safe(matches, reference_names, "county", "known")
        .groupBy("county", "typed")
        .agg(F.min(struct("distance", "matched_facility")).alias("best"))
    )
    return join_skew_safe(entered_names, best_matches, "county", "typed").select(
        "county", "facility", "learners", "best.matched_facility", "best.distance"
    )


def count_chat_number_gaps(
    users: DataFrame, registry: DataFrame, links: DataFrame
) -> DataFrame:
    """Count active mentees with no linked chat contact, by facility and reason.

    The phone number is either missing, unverified, or verified but with no contact that resolves
    uniquely to the mentee. The first two groups need follow-up at the next facility visit.
    """
    active_numbers = registry.filter("is_active").select(
        "user_id", "is_active", "verification_status"
    )
    mentees = (
        get_mentee_roles(users)
        .filter("end_date IS NULL")
        .select("user_id", "county", "facility")
        .distinct()
    )
    is_unlinked = col("linked_contacts") == 0
    has_number = isnotnull("is_active")
    is_verified = col("verification_status").startswith("verified").eqNullSafe(True)
    return (
        with_linked_contacts(mentees.join(active_numbers, "user_id", "left"), links)
        .groupBy("county", "facility")
        .agg(
            count("*").alias("mentee_users"),
            count_if(~has_number).alias("without_number"),
            count_if(is_unlinked & has_number & ~is_verified).alias(
                "unverified_unlinked"
            ),
            count_if(is_unlinked & is_verified).alias("verified_unlinked"),
            ratio(count_if(is_unlinked), count("*")).alias("unlinked_share"),
        )
    )
