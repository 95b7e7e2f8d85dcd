"""Test user match suggestions based on name and location. All names are synthetic."""

from pyspark.sql.functions import lit

from chalkline.identity.names import generate_name_match_keys
from chalkline.identity.suggestions import suggest_users
from chalkline.jobs.identity import probabilistic_identity_match
from chalkline.operators.frames import create_run_summary
from chalkline.plans.programme import Programme
from tests.results import collect_by_key, values
from tests.rows import make_contact, make_mentee_role, make_user, write_inputs


def test_precision_and_recall_on_held_out_phone_links(spark, data_dir):
    programme = Programme(spark, str(data_dir / "sf0.1"))
    # Also hold out half of the users, so any match for their contacts is a false positive.
    users_df = programme.input("programme_users").filter("id < '8'")
    ground_truth = collect_by_key(
        programme.resolve_identity.filter("user_id IS NOT NULL"),
        "contact_id",
        "user_id",
    )
    unlinked_df = programme.resolve_identity.withColumn("user_id", lit(None))
    suggestions_df = suggest_users(programme.plain_profiles, users_df, unlinked_df)
    accepted = collect_by_key(
        suggestions_df.filter("decision = 'accept'"), "contact_id", "user_id"
    )

    evaluated_ids = accepted.keys() & ground_truth.keys()
    true_positives = sum(
        accepted[contact_id] == ground_truth[contact_id] for contact_id in evaluated_ids
    )
    assert true_positives / len(evaluated_ids) >= 0.95
    assert (
        true_positives / sum(user_id < "8" for user_id in ground_truth.values()) >= 0.75
    )


def test_match_decisions_reflect_name_and_location_agreement(spark, tmp_path):
    def make_roles(facility, county="North"):
        return [make_mentee_role("m", facility, county)]

    common_name_users = [
        make_user(f"c{i}", name="Common Name", mentees=make_roles(f"Post {i}", "East"))
        for i in range(300)
    ]
    users = [
        make_user("reordered", name="Bélan, Ama", mentees=make_roles("River Clinic")),
        make_user(
            "initial", name="K. Dorum", mentees=make_roles("Hilltop Health Post")
        ),
        make_user(
            "mistyped", name="Selwa Tirano", mentees=make_roles("Lake Dispensary")
        ),
        make_user(
            "middle", name="Ivo Mar Pelun", mentees=make_roles("Lake Dispensary")
        ),
        make_user("twin 1", name="Noa Verin", mentees=make_roles("Ford Clinic")),
        make_user("twin 2", name="Noa Verin", mentees=make_roles("Ford Clinic")),
        make_user(
            "twin 3", name="Noa Verin", mentees=make_roles("Marsh Hospital", "South")
        ),
        make_user("by phone", "15550001", name="Uma Lirel"),
        make_user("placeless", name="Oda Renik"),
        make_user("elsewhere", name="Eli Sorbu", mentees=make_roles("Ford Clinic")),
        make_user("nameless", mentees=[None]),
    ]
    contacts = [
        make_contact("1", name="AMA BELAN", facility="rivr clinic."),
        make_contact("2", name="Kesi Dorum", facility="Hilltop"),
        make_contact("3", name="Selwa Tirnao", facility="Lake Dispensary"),
        make_contact("4", name="Ivo Pelun", county="north"),
        make_contact("5", name="Noa Verin", facility="Ford Clinic"),
        make_contact("6", name="Noa Verin", county="South"),
        make_contact("7", name="Common Name", county="East"),
        make_contact("8", name="Uma Lirel", whatsapp_id="15550001"),
        make_contact("9", name="Sami Tirano", facility="Lake Dispensary"),
        make_contact("10"),
        make_contact("11", name="Oda Renik", county="South"),
        make_contact("12", name="Eli Sorbu", county="South"),
        make_contact("13", name=" ", whatsapp_profile_name="Ama Belan", county="North"),
    ]
    input_dir = write_inputs(
        tmp_path, programme_users=common_name_users + users, contacts=contacts
    )
    columns = ("user_id", "name_agreement", "place_agreement", "tied_users", "decision")
    assert collect_by_key(
        probabilistic_identity_match(spark, input_dir), "contact_id", *columns
    ) == {
        "1": ("reordered", "same", "facility", 1, "accept"),
        "2": ("initial", "shortened", "facility_word", 1, "accept"),
        "3": ("mistyped", "typo", "facility", 1, "accept"),
        "4": ("middle", "shortened", "county", 1, "accept"),
        "5": ("twin 1", "same", "facility", 2, "verify"),
        "6": ("twin 3", "same", "county", 1, "accept"),
        "7": ("c0", "same", "county", 300, "reject"),
        "11": ("placeless", "same", "unknown", 1, "accept"),
        "12": ("elsewhere", "same", "none", 1, "verify"),
        "13": ("reordered", "same", "county", 1, "accept"),
    }


def test_very_long_name_is_compared_without_truncation(spark):
    words = [f"w{index:05d}x" for index in range(5000)]

    def build_match_keys(tokens, *sides):
        return generate_name_match_keys(
            create_run_summary(spark, [(" ".join(tokens),)], "name string").repartition(
                1
            ),
            *sides,
        )

    contact_keys_df = build_match_keys([*words[:-1], "w04999y"], "contact", "user")
    matched_df = contact_keys_df.join(
        build_match_keys(words, "user", "contact"), ["name_agreement", "name_key"]
    )
    assert values(matched_df, "name_agreement") == [("typo",)]
