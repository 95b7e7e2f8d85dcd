"""Exact Jaccard similarity self-join of documents on word shingles. No step introduces false negatives.

1. Exact duplicates are grouped into one class, identified by its smallest id.
2. Texts with too many shingles that occur in no other text are pruned. This eliminates most of a corpus.
3. The remaining texts are blocked into cells by their rarest shingles, so that similar sets share a cell.
4. Cells are split into tiles of bounded size, and a DivideSkip search in each tile finds the sets that reach
   the required overlap.

Shingles are compared by 64-bit hashes.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode_outer,
    expr,
    shiftright,
    xxhash64,
)

from chalkline.checkpoints import checkpoint_df
from chalkline.llm.batches import (
    to_list_array,
    chain,
    hash_strings,
    index_words,
    sizes_to_offsets,
    iter_text_slices,
)
from chalkline.llm.divide_skip import InvertedLists
from chalkline.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    compute_split_counts,
    with_shuffle_cleanup,
    split_into_tiles,
    limit_arrow_batch_size,
)
from chalkline.llm.linking import (
    exact_threshold,
    get_prefix_tokens,
    max_unshared_tokens,
    exclude_largest_group,
    text_digest,
    with_groups,
)
from chalkline.operators.components import connected_components
from chalkline.operators.frames import join_skew_safe

TILE_SHINGLES = 1 << 18


class _BlockingResult(NamedTuple):
    """Documents with their class ids, the shingle sets of candidate classes, and their cell assignments."""

    documents: DataFrame
    sets: DataFrame
    cells: DataFrame


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    *,
    tile_shingles: int = TILE_SHINGLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``class_id`` and ``n_rows`` for each ``doc_id``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set is its distinct n-grams of
    ``width`` words; a shorter text forms a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``threshold``; null and blank texts never match. ``component_id`` is the smallest
    id in the connected component, and ``class_id`` the smallest id with identical text. Rows with a null id
    are dropped. The ``n_rows`` rows that share an id count as one document, using the text with the smallest
    SHA-256.

    A cell that is too large for one tile is first searched part by part, with its smallest-id set replicated
    to every part. Only the sets left outside the cell's largest group are then compared against all parts.
    """
    min_similarity = exact_threshold(threshold)
    documents, sets, cells = _build_candidate_blocks(
        select_id_and_text(docs, id_column, text_column), min_similarity, width
    )
    cells = checkpoint_df(
        join_skew_safe(
            cells, compute_split_counts(cells, tile_shingles, "parts"), "cell"
        )
    )
    initial_tiles = cells.selectExpr(
        "cell",
        "0 AS band",
        "explode(if(id = cell, sequence(0, parts - 1), array(pmod(xxhash64(id), parts)))) AS part",
        "id",
        "id AS group",
        "true AS is_seeker",
    )
    components = connected_components(
        _find_links_in_tiles(initial_tiles, sets, min_similarity, spanning=True),
        "one",
        "other",
    )
    if not (oversized_cells := cells.filter("parts > 1").drop("parts")).isEmpty():
        members = checkpoint_df(with_groups(oversized_cells, components))
        cross_part_links = _find_links_in_tiles(
            split_into_tiles(exclude_largest_group(members), members, tile_shingles),
            sets,
            min_similarity,
            spanning=True,
        )
        components = connected_components(
            cross_part_links.select("one", "other").union(components), "one", "other"
        )
    return with_groups(documents, components).selectExpr(
        "doc_id", "n_shingles", "group AS component_id", "id AS class_id", "n_rows"
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    *,
    tile_shingles: int = TILE_SHINGLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and the ``class_id`` of each ``doc_id``.

    Each pair has two class ids, with ``one`` less than ``other``, and their ``similarity``. The matching
    rules are those of ``find_near_duplicates``, which is far cheaper when many texts are similar.
    """
    min_similarity = exact_threshold(threshold)
    documents, sets, cells = _build_candidate_blocks(
        select_id_and_text(docs, id_column, text_column), min_similarity, width
    )
    members = cells.withColumn("group", col("id"))
    links = _find_links_in_tiles(
        split_into_tiles(members, members, tile_shingles),
        sets,
        min_similarity,
        spanning=False,
    ).distinct()
    return links, documents.selectExpr("doc_id", "id AS class_id")


def _build_candidate_blocks(
    texts: DataFrame, threshold: Fraction, width: int
) -> _BlockingResult:
    limit_arrow_batch_size(texts)
    texts = texts.filter("doc_id IS NOT NULL").withColumn(
        "digest", text_digest(col("text"))
    )
    documents = checkpoint_df(
        texts.groupBy("doc_id").agg(
            F.min("digest").alias("digest"), F.count("*").alias("n_rows")
        )
    )
    # Shingles reference their text by a 64-bit hash only. If two texts collide on it, neither is pruned.
    texts = texts.withColumn("owner", xxhash64("digest"))
    classes = (
        documents.groupBy("digest")
        .agg(F.min("doc_id").alias("id"), xxhash64("digest").alias("owner"))
        .join(_find_unmatchable_texts(texts, threshold, width), "owner", "left")
        .withColumn(
            "size", expr("if(count(*) OVER (PARTITION BY owner) = 1, size, NULL)")
        )
    )
    classes = checkpoint_df(with_shuffle_cleanup(classes))
    candidates = classes.filter("size IS NULL").selectExpr("id AS doc_id", "owner")
    sets = checkpoint_df(
        texts.join(broadcast_if_small(candidates), ["doc_id", "owner"], "semi")
        .dropDuplicates(["doc_id"])
        .select(
            col("doc_id").alias("id"),
            _shingles(width, Fraction(1))["tokens"].alias("tokens"),
        )
    )
    # Sets that share a prefix token are assigned to one cell, keyed by their smallest id.
    prefixes = checkpoint_df(with_shuffle_cleanup(get_prefix_tokens(sets, threshold)))
    token_cells = prefixes.groupBy("token").agg(
        F.min("id").alias("cell"), F.count("*").alias("holders")
    )
    cells = join_skew_safe(
        prefixes, token_cells.filter("holders > 1"), "token", how="inner"
    ).select("cell", "id", "size")

    class_sizes = classes.join(
        sets.selectExpr("id", "size(tokens) AS counted"), "id", "left"
    )
    documents = join_skew_safe(documents, class_sizes, "digest").selectExpr(
        "doc_id",
        "n_rows",
        "bigint(coalesce(size, counted)) AS n_shingles",
        "if(counted = 0, doc_id, id) AS id",
    )
    return _BlockingResult(documents, sets, checkpoint_df(cells.distinct()))


def _find_unmatchable_texts(
    texts: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return the ``owner`` and set ``size`` of texts with too many unshared shingles to match any other.

    Exceeding the limit within a sample of the hash range is sufficient, so only that sample is shuffled, and
    only 48 bits of each hash. A text that stays within the limit, by chance or through a hash collision,
    remains a candidate.
    """
    sample_fraction = min(
        Fraction(1), max(Fraction(1, 20), Fraction(3, 2) * (1 - threshold))
    )
    return (
        texts.select("owner", _shingles(width, sample_fraction).alias("set"))
        .select("owner", "set.size", explode_outer("set.tokens").alias("token"))
        .groupBy(shiftright("token", 16).alias("token"))
        .agg(
            F.min("owner").alias("owner"),
            F.max("owner").alias("last"),
            F.min("size").alias("size"),
        )
        .filter("token IS NOT NULL AND owner = last")
        .groupBy("owner", "size")
        .count()
        .filter(col("count") > max_unshared_tokens(col("size"), threshold))
        .drop("count")
    )


def _shingles(width: int, sample_fraction: Fraction) -> Column:
    """Return the full ``size`` of a text's shingle set, and its ``tokens`` within the sampled hash range."""
    max_hash = np.uint64(sample_fraction * (1 << 64) // 1 - 1)

    @arrow_udf("struct<size: int, tokens: array<long>>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        sizes, sampled_tokens = [], []
        for text_slice in iter_text_slices(texts):
            for tokens in _hash_shingle_sets(text_slice, width):
                sizes.append(len(tokens))
                sampled_tokens.append(tokens[tokens <= max_hash])
        tokens = to_list_array(
            np.concatenate(sampled_tokens).view(np.int64),
            np.fromiter(map(len, sampled_tokens), np.int64),
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int32()), tokens], ["size", "tokens"]
        )

    return compute_shingles("text")


def _hash_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Hash each text's distinct shingles. Texts with fewer than ``width`` words are zero-padded."""
    words = index_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    n_words = np.bincount(words.row, minlength=len(texts))
    offsets = sizes_to_offsets(n_words + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[np.arange(len(words.row)) + width * words.row] = hash_strings(
        words.spellings
    )[words.spelling]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        hashes = chain(hashes, padded[shift : shift - width])
    counts = np.maximum(n_words - width + 1, n_words > 0)
    sorted_runs = (
        np.sort(hashes[start : start + count])
        for start, count in zip(offsets[:-1], counts, strict=True)
    )
    return [
        np.concatenate([run[:1], run[1:][run[1:] != run[:-1]]]) for run in sorted_runs
    ]


def _find_links_in_tiles(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    """Within each tile, link the query sets (``is_seeker``) to similar sets in other groups.

    With ``spanning``, linked groups are merged immediately and only one link between them is emitted.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_seeker", "descending"), ("id", "ascending")])
        ids = tile["id"].to_numpy()
        groups = tile["group"].to_numpy().copy()
        index = InvertedLists(tile["tokens"].combine_chunks())
        links = []
        for query in range(pc.sum(tile["is_seeker"]).as_py()):
            size_sums = index.sizes + index.sizes[query]
            min_overlap = -(
                -size_sums
                * threshold.numerator
                // (threshold.numerator + threshold.denominator)
            )
            eligible = (groups != groups[query]) & (
                min_overlap <= np.minimum(index.shared, index.shared[query])
            )
            eligible[:query] = False
            if not eligible.any():
                continue
            candidates, overlap = index.divide_skip(
                query, int(min_overlap[eligible].min()), eligible
            )
            match_indices = np.flatnonzero(overlap >= min_overlap[candidates])
            if spanning:
                matched_groups, first_indices = np.unique(
                    groups[candidates[match_indices]], return_index=True
                )
                groups[np.isin(groups, matched_groups)], match_indices = (
                    groups[query],
                    match_indices[first_indices],
                )
            candidates = candidates[match_indices]
            overlap = overlap[match_indices]
            pair_ids = np.minimum(ids[candidates], ids[query]), np.maximum(
                ids[candidates], ids[query]
            )
            links.append((*pair_ids, overlap / (size_sums[candidates] - overlap)))
        columns = zip((ids[:0], ids[:0], np.empty(0)), *links, strict=True)
        return pa.table(
            [np.concatenate(column) for column in columns],
            ["one", "other", "similarity"],
        )

    return (
        join_skew_safe(tiles, sets, "id", how="inner")
        .select("cell", "band", "part", "id", "group", "is_seeker", "tokens")
        .groupBy("cell", "band", "part")
        .applyInArrow(search_tile, "one long, other long, similarity double")
    )
