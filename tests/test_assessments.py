"""Tests for assessment scoring and learning gain, using synthetic answers."""

from decimal import Decimal

from chalkline.jobs.reports import clinical_assessment_report
from chalkline.reports import assessments
from tests.example import CURRICULUM
from tests.results import collect_by_key, values
from tests.rows import (
    make_response,
    make_contact,
    make_package,
    make_response_page,
    make_programme,
    make_training_record,
    write_inputs,
)


def _make_attempt_page(package_id, contact_id, day, *answers):
    return make_response_page(
        package_id,
        *(
            make_response(contact_id, f"q{i}", day, value)
            for i, value in enumerate(answers)
        ),
    )


_INPUT_TABLES = CURRICULUM | {
    "contacts": [make_contact("1", county="north"), make_contact("2", county="south")],
    "flow_results_responses": [
        _make_attempt_page("pre", 1, "07-01", "A", "C"),
        _make_attempt_page("pre", 2, "07-01", "C", "C"),
        _make_attempt_page("pre", 3, "07-01", "A", "B"),
        _make_attempt_page("post", 1, "07-09", " a ", "b", "feedback"),
        _make_attempt_page("post", 2, "07-09", "A", None, "feedback"),
        _make_attempt_page("post", 3, "07-09", "A"),
        _make_attempt_page("post", 2, "07-10", "A", "B"),
        _make_attempt_page("post", None, "07-09", "A", "B"),
        _make_attempt_page("soap1", 4, "07-05", "A", "B"),
    ],
    "training_records": [
        *[
            make_training_record(
                "m1", "module_assessment", "Hygiene", None, "07-01", Decimal(90)
            )
            for _ in range(2)
        ],
        make_training_record(
            "m2", "module_assessment", "Hygiene", None, "07-01", Decimal(60)
        ),
        make_training_record("m3", "module_assessment", "Hygiene"),
    ],
}
_ANSWER_KEY = [
    {
        "package_id": package_id,
        "question_key": question,
        "correct_answer": correct_answer,
    }
    for package_id in ("pre", "post")
    for question, correct_answer in (("q0", "a"), ("q1", "B"), ("q1", "D"))
]


def test_gain_compares_first_attempts_of_paired_learners(spark, tmp_path):
    report = clinical_assessment_report(
        spark, write_inputs(tmp_path, answer_key=_ANSWER_KEY, **_INPUT_TABLES)
    )
    assert report.filter("grouped_by = 'module_name'").first().asDict() == {
        "module_name": "Hygiene",
        "cadre": None,
        "county": None,
        "grouped_by": "module_name",
        "key_source": "answer_key",
        "pretest_learners": 3,
        "posttest_learners": 2,
        "unfinished_pretests": 0,
        "unfinished_posttests": 1,
        "paired_learners": 2,
        "improved_learners": 2,
        "avg_pretest_score": 50.0,
        "avg_posttest_score": 75.0,
        "avg_gain": 50.0,
        "gain_std_error": 0.0,
        "normalized_gain": 0.667,
        "in_person_assessments": 2,
        "in_person_avg_score": 75.0,
    }
    counties = report.filter("grouped_by = 'module_name,county'")
    assert collect_by_key(counties, "county", "normalized_gain") == {
        "NORTH": 1.0,
        "SOUTH": 0.5,
        None: None,
    }


def test_falls_back_to_most_common_answer_without_answer_key(spark, tmp_path):
    programme = make_programme(spark, tmp_path, **_INPUT_TABLES)
    records = programme.input("training_records")
    report = assessments.clinical_assessment_report(
        programme.module_responses, programme.learner_segments, records
    )
    counties = report.filter("grouped_by = 'module_name,county'")
    assert set(values(report, "key_source")) == {("consensus",)}
    assert collect_by_key(counties, "county", "avg_pretest_score") == {
        "NORTH": 100,
        "SOUTH": 50,
        None: 50,
    }


def test_scores_first_completed_variant_out_of_all_its_questions(spark, tmp_path):
    answer_key = [
        {"package_id": p, "question_key": f"q{i}", "correct_answer": "A"}
        for p in ("soap1", "post", "retake")
        for i in range(4)
    ]
    input_dir = write_inputs(
        tmp_path,
        title_rules=CURRICULUM["title_rules"],
        flow_results_packages=[
            *CURRICULUM["flow_results_packages"],
            make_package("retake", "Hygiene Post Test 2"),
        ],
        flow_results_responses=[
            _make_attempt_page("soap1", 1, "07-01", *"AABB"),
            _make_attempt_page("post", 1, "07-09", "A"),
            _make_attempt_page("retake", 1, "07-10", *"AAAA"),
        ],
        answer_key=answer_key,
        pretest_map=[{"module_name": "Hygiene", "mini_module": "hyg_soap"}],
    )
    report = clinical_assessment_report(spark, input_dir).filter(
        "grouped_by = 'module_name'"
    )
    assert values(report, "avg_pretest_score", "avg_posttest_score") == [(50.0, 25.0)]
