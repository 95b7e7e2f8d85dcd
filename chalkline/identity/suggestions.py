"""Probabilistic user matching for contacts that cannot be linked by phone number.

Scoring follows Fellegi-Sunter record linkage, weighting rare names and small locations more heavily than
common ones. Contact-user pairs are never enumerated, though. Users are counted by name key and location,
and each contact is joined to the few counts that apply to it. A name shared by a third of the population
therefore costs no more to process than any other; it just gets a low match weight.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    get,
    lit,
    struct,
    when,
)

from chalkline.checkpoints import checkpoint_df
from chalkline.functions.rates import ratio
from chalkline.functions.text import plain_form
from chalkline.identity.journeys import get_mentee_roles
from chalkline.identity.linkage import with_linked_contacts
from chalkline.identity.names import (
    SAME,
    SHORTENED,
    TYPO,
    generate_name_match_keys,
    tokenize_normalized,
)
from chalkline.operators.frames import join_skew_safe, union_all
from chalkline.operators.spelling import find_fuzzy_matches

ACCEPT_FROM, VERIFY_FROM = 0.9, 0.5

# Probability of each name agreement level given a true match (m-probabilities).
_NAME_AGREEMENT_PROBS = {SAME: 0.80, TYPO: 0.04, SHORTENED: 0.10}
# Frequency of chance name collisions at each agreement level, relative to exact collisions.
_NAME_COLLISION_FACTORS = {SAME: 1.0, TYPO: 10.0, SHORTENED: 5.0}
# Probability that a true match agrees on each location type, or has conflicting locations.
_LOCATION_AGREEMENT_PROBS = {"facility": 0.75, "facility_word": 0.30, "county": 0.30}
_LOCATION_MISMATCH_WEIGHT = 0.08

_LOCATION_KEY = ("place_agreement", "place")
# Placeholder locations: _ANYWHERE applies to every user, _UNKNOWN to users with no recorded location.
_ANYWHERE, _UNKNOWN = "none", "unknown"


def _map_lookup(mapping: dict[str, float], column: str) -> Column:
    return create_map(*(lit(item) for pair in mapping.items() for item in pair))[
        col(column)
    ]


def _get_locations(df: DataFrame, id_column: str) -> DataFrame:
    """Unpivot each person's locations, including the facility's first word, which is often all learners type."""
    locations = df.select(
        id_column,
        col("plain_facility").alias("facility"),
        get(tokenize_normalized("facility"), 0).alias("facility_word"),
        plain_form("county").alias("county"),
    )
    return locations.unpivot(
        id_column, list(_LOCATION_AGREEMENT_PROBS), *_LOCATION_KEY
    ).dropna()


def _with_placeholder_location(df: DataFrame, placeholder: str) -> DataFrame:
    return df.selectExpr("*", f"'{placeholder}' AS place_agreement", "'' AS place")


def _get_user_locations(users: DataFrame, roles: DataFrame) -> DataFrame:
    all_users = users.selectExpr("id AS user_id")
    known_locations = _get_locations(roles, "user_id").distinct()
    users_without_location = all_users.join(known_locations, "user_id", "anti")
    return union_all(
        [
            known_locations,
            _with_placeholder_location(all_users, _ANYWHERE),
            _with_placeholder_location(users_without_location, _UNKNOWN),
        ]
    )


def _get_contact_locations(contacts: DataFrame, roles: DataFrame) -> DataFrame:
    """Return each contact's location keys, fuzzy matching misspelled facilities to the closest known one.

    Matching is limited to the contact's county, or covers all facilities if the county is missing.
    """
    area = coalesce(plain_form("county"), lit("")).alias("area")
    normalized_contacts = contacts.select(
        "*", area, plain_form("facility").alias("typed")
    )
    known_facilities = roles.select(
        explode(array(area, lit(""))).alias("area"),
        col("plain_facility").alias("known"),
    )
    closest_matches = (
        find_fuzzy_matches(
            normalized_contacts.select("area", "typed"),
            known_facilities,
            "typed",
            "known",
            2,
        )
        .groupBy("area", "typed")
        .agg(F.min(struct("distance", "known"))["known"].alias("known"))
    )
    resolved_contacts = join_skew_safe(
        normalized_contacts, closest_matches, "area", "typed"
    ).withColumn("plain_facility", coalesce("known", "typed"))
    placeholder_locations = (
        _with_placeholder_location(contacts.select("contact_id"), placeholder)
        for placeholder in (_ANYWHERE, _UNKNOWN)
    )
    return union_all(
        [_get_locations(resolved_contacts, "contact_id"), *placeholder_locations]
    )


def _filter_shared_name_keys(name_keys: DataFrame) -> DataFrame:
    """Keep name keys shared by contacts and users, pruning most keys before the location joins fan out."""
    shared_keys = (
        name_keys.groupBy("name_key")
        .agg(expr("count(contact_id) > 0 AND count(user_id) > 0 AS is_shared"))
        .filter("is_shared")
    )
    return join_skew_safe(name_keys, shared_keys, "name_key", how="semi")


def _find_candidate_matches(
    name_keys: DataFrame, contacts: DataFrame, users: DataFrame
) -> DataFrame:
    """Join each contact to the count of matching users (``tied_users``) per name key and location."""
    roles = get_mentee_roles(users).withColumn("plain_facility", plain_form("facility"))
    user_locations = _get_user_locations(users, roles)
    location_shares = user_locations.groupBy(*_LOCATION_KEY).agg(
        ratio(count("*"), lit(users.count())).alias("place_share")
    )
    user_counts = (
        name_keys.filter("user_id IS NOT NULL")
        .join(user_locations, "user_id")
        .groupBy("name_key", *_LOCATION_KEY)
        .agg(count("*").alias("tied_users"), F.min("user_id").alias("user_id"))
    )
    contact_keys = name_keys.drop("user_id").join(
        _get_contact_locations(contacts, roles), "contact_id"
    )
    return join_skew_safe(
        contact_keys,
        join_skew_safe(user_counts, location_shares, *_LOCATION_KEY),
        "name_key",
        *_LOCATION_KEY,
        how="inner",
    )


def _estimate_name_collisions(name_keys: DataFrame) -> float:
    """Estimate the expected chance collisions for a name held by exactly one user (smoothed Good-Turing).

    The estimate grows with the population, so a name alone is weaker evidence in a larger programme.
    """
    exact_keys = name_keys.filter(col("name_agreement") == SAME)
    name_frequencies = exact_keys.groupBy("name_key").agg(count("user_id").alias("n"))
    singleton_count, doubleton_count = name_frequencies.selectExpr(
        "count_if(n = 1)", "count_if(n = 2)"
    ).first()
    return (2 * doubleton_count + 1) / (singleton_count + 100)


def _match_odds(match_prior: float, expected_collisions: float) -> Column:
    """Compute the odds that the contact matches a given user in a :func:`_find_candidate_matches` row."""
    observed_collisions = (
        F.max("tied_users").over(Window.partitionBy("contact_id", "name_key")) - 1
    )
    total_collisions = observed_collisions + expected_collisions * _map_lookup(
        _NAME_COLLISION_FACTORS, "name_agreement"
    )
    is_location_mismatch = col("has_place") & (col("place_agreement") == _ANYWHERE)
    location_weight = coalesce(
        _map_lookup(_LOCATION_AGREEMENT_PROBS, "place_agreement") / col("place_share"),
        when(is_location_mismatch, _LOCATION_MISMATCH_WEIGHT).otherwise(1.0),
    )
    name_weight = (
        _map_lookup(_NAME_AGREEMENT_PROBS, "name_agreement") / total_collisions
    )
    return match_prior / (1 - match_prior) * name_weight * location_weight


def _select_best_candidate(scored_candidates: DataFrame) -> DataFrame:
    """Select each contact's best candidate, normalizing its odds over all candidates and the no-match case."""
    evidence = struct(
        "odds", "tied_users", "name_agreement", "place_agreement", "user_id"
    )
    return (
        scored_candidates.groupBy("contact_id", "user_id")
        .agg(F.max(evidence).alias("evidence"))
        .groupBy("contact_id")
        .agg(
            F.max("evidence").alias("best"),
            expr("double(1 + sum(evidence.odds * evidence.tied_users)) AS all_odds"),
        )
        .select(
            "contact_id",
            "best.user_id",
            "best.name_agreement",
            "best.place_agreement",
            "best.tied_users",
            ratio("best.odds", "all_odds", 4).alias("match_probability"),
        )
    )


def suggest_users(
    profiles: DataFrame, users: DataFrame, links: DataFrame, match_prior: float = 0.3
) -> DataFrame:
    """Return the most likely user for each unlinked contact whose name is similar to a user's.

    ``match_prior`` is the prior probability that an unlinked contact is a user. ``tied_users`` counts the
    equally good matches, which split the probability; the lowest id is returned. ``decision`` is ``accept``,
    ``verify`` or ``reject``. A user who already has ``linked_contacts`` would gain another account. A blank
    given name falls back to the chat profile name. The result contains no names or phone numbers.
    """
    contacts = checkpoint_df(
        profiles.join(links.filter("user_id IS NULL"), "contact_id", "semi").selectExpr(
            "contact_id",
            "if(trim(given_name) != '', given_name, profile_name) AS name",
            "facility_raw AS facility",
            "county",
        )
    )
    contact_names = contacts.selectExpr(
        "contact_id", "name", "facility != '' OR county != '' AS has_place"
    )
    user_names = users.selectExpr("id AS user_id", "name")
    name_keys = checkpoint_df(
        union_all(
            [
                generate_name_match_keys(contact_names, "contact", "user"),
                generate_name_match_keys(user_names, "user", "contact"),
            ]
        )
    )
    # Decimal sums are order-independent, so probabilities are deterministic across reruns.
    odds = _match_odds(match_prior, _estimate_name_collisions(name_keys)).cast(
        "decimal(28, 8)"
    )
    best_candidates = _select_best_candidate(
        _find_candidate_matches(
            _filter_shared_name_keys(name_keys), contacts, users
        ).withColumn("odds", odds)
    )

    probability = col("match_probability")
    decision = (
        when(probability >= ACCEPT_FROM, "accept")
        .when(probability * col("tied_users") >= VERIFY_FROM, "verify")
        .otherwise("reject")
    )
    return with_linked_contacts(best_candidates.withColumn("decision", decision), links)
