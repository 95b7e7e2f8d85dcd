"""Test the Jaccard similarity join against brute-force and SQL reference implementations."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from chalkline.llm import jaccard
from chalkline.llm.divide_skip import InvertedLists
from chalkline.llm.frames import split_into_tiles
from chalkline.llm.linking import deduplicate_by_component
from chalkline.llm.queries import duplicate_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    generate_duplicate_clusters,
    frame,
    brute_force_similar_pairs,
    with_conflicting_columns,
)
from tests.results import assert_matches_sql_definition, collect_by_key, values

# The first two have a Jaccard similarity of exactly 0.8; the last two differ only in non-ASCII letter case.
EDGE_TEXTS = [
    "a b c d e f g h",
    "a b c d e f g h i",
    "p q",
    "P\tq\n",
    "p q r",
    "é",
    "É",
]


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap():
    rng = random.Random(8)
    sets = [
        {int(rng.paretovariate(0.4)) % 90 for _ in range(rng.randint(1, 60))}
        for _ in range(120)
    ]
    index = InvertedLists(pa.array([sorted(tokens) for tokens in sets]))
    for query, tokens in enumerate(sets):
        min_overlap, eligible = rng.randint(1, len(tokens)), np.array(
            [rng.random() < 0.8 for _ in sets]
        )
        overlaps = {
            candidate: len(tokens & sets[candidate])
            for candidate in np.flatnonzero(eligible)
        }
        actual = dict(
            zip(*index.divide_skip(query, min_overlap, eligible), strict=True)
        )
        assert actual == {
            candidate: overlap
            for candidate, overlap in overlaps.items()
            if overlap >= min_overlap
        }


def test_components_match_sql_definition_on_sample_data(spark, sample_dir):
    assert_matches_sql_definition(
        duplicate_components(spark, sample_dir), "shingle_components", sample_dir
    )


@pytest.mark.parametrize(
    ("fraction", "width", "tile"),
    [((4, 5), 5, 300), ((1, 2), 3, jaccard.TILE_SHINGLES)],
)
def test_components_match_brute_force(spark, fraction, width, tile):
    texts = dict(
        enumerate(
            [
                *generate_duplicate_clusters(random.Random(9)),
                *EDGE_TEXTS,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    docs = with_conflicting_columns(
        frame(spark, texts.items()), "id", "digest", "size", "component_id"
    )
    actual = jaccard.find_near_duplicates(
        docs, fraction[0] / fraction[1], width, tile_shingles=tile
    )
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    assert collect_by_key(actual, "doc_id", "n_shingles", "component_id") == {
        doc_id: (len(sets[doc_id]), component)
        for doc_id, component in brute_force_components(sets, *fraction).items()
    }


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = [*generate_duplicate_clusters(random.Random(10)), *EDGE_TEXTS]
    pairs, classes = jaccard.find_similar_pairs(
        frame(spark, enumerate(texts)), tile_shingles=2000
    )
    assert collect_by_key(classes, "doc_id", "class_id") == {
        doc_id: texts.index(text) for doc_id, text in enumerate(texts)
    }
    sets = {texts.index(text): shingles(text) for text in texts}
    assert values(pairs) == [
        (a, b, round(len(sets[a] & sets[b]) / len(sets[a] | sets[b]), 8))
        for a, b in brute_force_similar_pairs(sets)
    ]


def test_skewed_cell_splits_into_bounded_tiles_covering_each_pair_once(spark):
    members = spark.range(300).selectExpr("0L AS cell", "id", "1 AS size")
    tiled_df = split_into_tiles(members.filter("id < 100"), members, 25)
    tiles = tiled_df.groupBy("band", "part", "is_seeker").count().collect()
    sizes = {(tile.band, tile.part, tile.is_seeker): tile["count"] for tile in tiles}
    assert max(sizes.values()) < 50
    pair_counts = (
        size * sizes[band, part, False]
        for (band, part, is_probe), size in sizes.items()
        if is_probe
    )
    assert sum(pair_counts) == 100 * 300


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, monkeypatch):
    monkeypatch.setattr("chalkline.llm.frames.BROADCAST_KEYS", -1)
    canonical_text = min(
        "one", "two", key=lambda text: hashlib.sha256(text.encode()).digest()
    )
    docs = frame(
        spark,
        [
            (1, "one"),
            (1, "two"),
            (2, canonical_text),
            (3, "x"),
            (3, "x"),
            (None, "x"),
            (None, "x"),
        ],
    )
    components = jaccard.find_near_duplicates(docs)
    assert collect_by_key(components, "doc_id", "component_id", "n_rows") == {
        1: (1, 2),
        2: (1, 1),
        3: (3, 2),
    }
    assert values(deduplicate_by_component(docs, components)) == [
        (None, "x"),
        (None, "x"),
        (1, canonical_text),
        (3, "x"),
    ]
    assert jaccard.find_near_duplicates(docs.limit(0)).isEmpty()
