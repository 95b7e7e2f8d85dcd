"""Tests for SpotSigs against a reference that builds signature chains word by word."""

import hashlib
import random
import re

import pytest
import regex

from chalkline.llm import spotsigs
from chalkline.llm.queries import fingerprint_likeness
from chalkline.llm.splices import compute_splice_similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    brute_force_components,
    generate_duplicate_clusters,
    frame,
    generate_text,
    with_conflicting_columns,
    word,
)
from tests.results import get_executed_plan, collect_by_key, values


def compute_spot_signatures(
    text: str | None, config: spotsigs.SpotSigsConfig = spotsigs.SpotSigsConfig()
) -> set[tuple]:
    tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    content_tokens = [token for token in tokens if token not in config.anchors]
    anchor, position, anchor_distance, chain_starts = (
        (),
        0,
        0,
        [((), 0)] if tokens else [],
    )
    for token in tokens:
        if token in config.anchors:
            anchor, anchor_distance = (token,), 0
            chain_starts.append((anchor, position))
        else:
            if anchor_distance % config.reach == 0:
                chain_starts.append((anchor, position))
            position = position + 1
            anchor_distance = anchor_distance + 1
    span = config.chain * config.spacing
    return {
        (
            *anchor,
            *content_tokens[start + config.spacing - 1 : start + span : config.spacing],
        )
        for anchor, start in chain_starts
    }


def jaccard_similarity(left: set, right: set) -> float:
    return round(len(left & right) / len(left | right), 8) if left or right else 1.0


def build_spliced_texts(
    texts: dict[int, str | None],
) -> dict[int, tuple[str, str, str]]:
    """Map each document ID to its (original, spliced, next) texts, in cyclic descending ID order."""
    sorted_ids, result = sorted(texts), {}
    for index, doc_id in enumerate(sorted_ids):
        text = texts[doc_id] or ""
        next_text = texts[sorted_ids[index - 1]] or ""
        splice_length = len(text) // 3
        result[doc_id] = (
            text,
            text[: len(text) - splice_length] + next_text[:splice_length],
            next_text,
        )
    return result


@pytest.mark.parametrize(
    "spots",
    [
        spotsigs.SpotSigsConfig(),
        spotsigs.SpotSigsConfig(("the", "of"), chain=2, spacing=2, reach=3),
    ],
)
def test_similarity_matches_brute_force_for_edge_case_texts_and_sparse_ids(
    spark, spots
):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        "the of",
        " | ".join(word(rng) for _ in range(60)),
        *(generate_text(rng, 50) for _ in range(150)),
    ]
    texts = {rng.randint(-(1 << 62), 1 << 62): text for text in texts}
    docs = with_conflicting_columns(
        frame(spark, texts.items()), "range", "place", "signatures", "edited"
    )
    result = compute_splice_similarity(docs, spots=spots).selectExpr(
        "*", "size(signatures) AS size"
    )
    expected = {}
    for doc_id, versions in build_spliced_texts(texts).items():
        sigs, edited_sigs, next_sigs = (
            compute_spot_signatures(text, spots) for text in versions
        )
        expected[doc_id] = (
            versions[1],
            len(sigs),
            jaccard_similarity(sigs, edited_sigs),
            jaccard_similarity(sigs, next_sigs),
        )
    assert (
        collect_by_key(result, "doc_id", "edited", "size", "near_edited", "near_next")
        == expected
    )


def test_sample_documents_are_more_similar_to_their_edits_without_python_udfs(
    spark, sample_dir
):
    result = fingerprint_likeness(spark, sample_dir)
    rows = result.collect()
    texts = build_spliced_texts(read_column_by_id(sample_dir, "documents", "text"))
    assert {row.doc_id: row.edited_sha256 for row in rows} == {
        doc_id: hashlib.sha256(edited.encode()).hexdigest()
        for doc_id, (_, edited, _) in texts.items()
    }
    assert len({(texts[row.doc_id][0], row.fingerprint) for row in rows}) == len(
        {text for text, *_ in texts.values()}
    )
    assert sum(row.near_edited > row.near_next for row in rows) > 0.97 * len(rows)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))


def test_splicing_handles_empty_input_single_row_and_duplicate_ids(spark):
    assert compute_splice_similarity(frame(spark, [])).isEmpty()
    single_row_df = compute_splice_similarity(frame(spark, [(5, "abcdef")]))
    assert values(single_row_df, "edited", "matches_next") == [("abcdab", True)]
    rows = [(2, "aaa"), (2, "bbb"), (1, "ccc"), (None, "ddd")]
    assert values(compute_splice_similarity(frame(spark, rows)), "edited") == [
        ("aab",),
        ("bbc",),
        ("ccd",),
        ("dda",),
    ]


def test_pruned_matching_finds_same_components_as_brute_force(spark):
    texts = dict(
        enumerate([*generate_duplicate_clusters(random.Random(7)), *EDGE_CASE_TEXTS])
    )
    docs = with_conflicting_columns(
        frame(spark, [*texts.items(), (0, texts[0]), (None, texts[1])]),
        "id",
        "tokens",
        "cell",
    )
    actual = collect_by_key(
        spotsigs.find_near_duplicates(docs), "doc_id", "component_id"
    )
    assert actual == brute_force_components(
        {doc_id: compute_spot_signatures(text) for doc_id, text in texts.items()}
    )
    assert spotsigs.find_near_duplicates(docs.limit(0)).isEmpty()
