"""Test license scanning against a SQL reference and brute-force edit distance."""

import random

import pytest

from chalkline.llm.licenses import Notice, scan_licenses
from chalkline.llm.queries import license_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    with_conflicting_columns,
)
from tests.results import assert_matches_sql_definition, values


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(target):
            costs.append(
                min(prev_costs[j] + (a != b), prev_costs[j + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def scan_license_notices(spark, texts, **options):
    return [
        row.notices
        for row in scan_licenses(frame(spark, enumerate(texts)), **options)
        .sort("doc_id")
        .collect()
    ]


def test_base_license_positions_match_sql_definition(spark, sample_dir):
    report = license_report(spark, sample_dir)
    assert_matches_sql_definition(
        report.select(report.columns[:6]), "base_license_places", sample_dir
    )


def test_seeded_search_finds_all_matches_with_min_edit_distance(spark):
    rng = random.Random(1)
    notice = Notice("general public license", "gpl", 2)
    texts = []
    for _ in range(300):
        # Deliberately corrupt the notice with random character edits.
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, 4)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(["", "x", "é", " "])
        texts.append(
            f"{generate_text(rng, rng.randint(0, 2))} {''.join(chars)} {generate_text(rng, rng.randint(0, 2))}"
        )
    for text, matches in zip(
        texts, scan_license_notices(spark, texts, notices=[notice]), strict=True
    ):
        words = text.split()
        ngrams = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(edit_distance(ngram, notice.phrase) for ngram in ngrams)
        assert min((match.edits for match in matches), default=3) == min(
            min_distance, 3
        ), text
        for match in matches:
            span = " ".join(text[match.start : match.end].split())
            assert edit_distance(span, notice.phrase) == match.edits


def test_spans_use_code_point_offsets_and_respect_word_boundaries(spark):
    text = "😀 é: ALL  Rights\nRESERVED. cc-by cc_by; acc by, cc bye"
    (matches,) = scan_license_notices(spark, [text])
    assert [(match.word, text[match.start : match.end]) for match in matches] == [
        (2, "ALL  Rights\nRESERVED"),
        (5, "cc-by"),
        (7, "cc_by"),
    ]


def test_misspelt_notice_adds_label_but_no_base_match(spark, tmp_path):
    frame(
        spark, [(1, "All rihgts reserved"), (2, "CC BY-NC"), (3, None)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    report = license_report(spark, str(tmp_path))
    assert values(report, "doc_id", "n_base", "base_labels", "labels", "score") == [
        (1, 0, "", "reserved", round(17 / 19, 8)),
        (2, 1, "cc-by", "cc-by,cc-by-nc", 1.0),
        (3, 0, "", "", 0.0),
    ]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        frame(spark, [(None, text) for text in EDGE_CASE_TEXTS]), "notices", "word"
    )
    rows = scan_licenses(docs).collect()
    assert [row.n_words for row in rows] == [0, 0, 0, 1, 0, 1, 5, 1, 60_000]
    assert all(row.notices == [] and row.word == "clash" for row in rows)
    assert scan_licenses(docs.limit(0)).isEmpty()
    invalid_utf8_df = spark.sql("SELECT string(x'ff2063632062790a') AS text")
    assert scan_licenses(invalid_utf8_df).first().notices[0].label == "cc-by"


def test_rejects_notice_too_short_for_max_edits(spark):
    with pytest.raises(ValueError, match="too short"):
        scan_licenses(frame(spark, []), [Notice("mit", "mit", 2)])
