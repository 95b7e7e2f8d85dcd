"""Synthetic programme data, small enough to calculate the expected results by hand."""

from tests.rows import (
    BASE_EPOCH,
    make_response,
    parse_timestamp,
    make_contact,
    inbound,
    make_message_status,
    outbound,
    make_package,
    make_response_page,
    make_rules,
)

TITLE_RULES = make_rules(
    ("deny", "copy of"),
    ("module", "hygiene", "Hygiene"),
    ("lesson", "post_test", "Hygiene", "hyg_post_test"),
    ("lesson", "soap", "Hygiene", "hyg_soap"),
    ("lesson", "start", "Hygiene", "hyg_getting_started"),
)

PACKAGES = [
    make_package("soap1", "Hygiene: Soap v1", questions=["q1", "q3"]),
    make_package("soap2", "Hygiene: Soap v2", questions=["q9"]),
    make_package("post", "Hygiene Post Test", questions=["t1"]),
    make_package("pre", "Hygiene: Start"),
    make_package("copy", "Copy of Hygiene: Soap"),
]

CURRICULUM = {"title_rules": TITLE_RULES, "flow_results_packages": PACKAGES}

EXAMPLE_INPUTS = CURRICULUM | {
    "cadre_map": [
        {"cadre_raw": "FIELD AIDE", "cadre": "Field Aide"},
        {"cadre_raw": "CLERK", "cadre": "Clerk"},
    ],
    "mini_module_map": [
        {
            "mini_module": "hyg_soap",
            "module_name": "Hygiene",
            "lesson_order": 2,
            "lesson_title": "Using soap",
            "module_order": 3,
        }
    ],
    "contacts": [
        make_contact(
            "1",
            parse_timestamp("06-01"),
            parse_timestamp("08-01"),
            whatsapp_id="15550001",
            cadre="clerk",
        ),
        make_contact(
            "1",
            whatsapp_id="+1 555-0001",
            provider_cadre="field_aide",
            cadre="clerk",
            county_name="County not listed",
            county=" north ",
        ),
        make_contact("2.000", whatsapp_id="15550002", cadre="porter"),
        make_contact(
            "3", whatsapp_id="15550003", provider_cadre="clerk", cadre_1="system-tester"
        ),
        make_contact("4", is_blocked=True),
        make_contact("x9"),
    ],
    "messages": [
        inbound("m1", "15550001", BASE_EPOCH),
        inbound("m1", "15550001", BASE_EPOCH),
        inbound("m2", "15550001", BASE_EPOCH + 3),
        outbound("m3", "15550001", (BASE_EPOCH + 4) * 1000),
        inbound("m4", "15550002", BASE_EPOCH + 10),
        outbound("m5", "15550002", BASE_EPOCH + 3611),
        inbound("m6", "15550003", BASE_EPOCH + 172800),
        outbound("m7", "15550003", BASE_EPOCH + 172800),
        inbound("m8", "15550009", BASE_EPOCH + 172900),
        outbound("m9", "15550001", BASE_EPOCH + 172950),
    ],
    "message_statuses": [
        make_message_status("m3", "sent"),
        make_message_status("m3", "read"),
        make_message_status("m5", "sent"),
        make_message_status("m5", "failed", errors='[{"code": 7101}]'),
        make_message_status("m7", "delivered"),
    ],
    "flow_results_responses": [
        make_response_page(
            "soap1",
            make_response(1, "q1", "07-01"),
            make_response(1, "q2", "07-02"),
            make_response(2, "q1", "07-01"),
        ),
        make_response_page(
            "soap1", make_response(3, "q1", "07-02"), make_response(3, "q2", "07-04")
        ),
        make_response_page("soap2", make_response(2, "q9", "07-03")),
        make_response_page("post", make_response(1, "t1", "07-03")),
        make_response_page("copy", make_response(4, "q1", "07-03")),
    ],
}
