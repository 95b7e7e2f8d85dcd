"""SpotSigs fingerprints, implemented using only built-in DataFrame functions.

The method is from Theobald, Siddharth and Paepcke, "SpotSigs: Robust and Efficient Near Duplicate Detection
in Large Web Collections" (2008). Stop words indicate natural-language text, so the chains of content words
that follow them capture a document's prose and largely ignore boilerplate such as menus and lists.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    min_by,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from chalkline.checkpoints import checkpoint_df
from chalkline.llm.frames import select_id_and_text, sanitize_text
from chalkline.llm.linking import (
    exact_threshold,
    get_prefix_tokens,
    exclude_largest_group,
    text_digest,
    with_groups,
)
from chalkline.operators.components import connected_components
from chalkline.operators.frames import join_skew_safe

# Articles, prepositions, conjunctions and auxiliaries of English, German, French and Spanish.
STOP_WORDS = tuple(
    """a an and are as be by for from has have in is it of on that the this to was were with
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    au dans de des du en est et la le les par pour que qui sur un une
    con del el es las los para por se una y""".split()
)


@dataclass(frozen=True)
class SpotSigsConfig:
    """Signature settings. A signature hashes an anchor and ``chain`` content words at stride ``spacing``.

    The start of the text is also an anchor. After every ``reach`` words without an anchor, another chain is
    started using the most recent anchor, so that tables and other languages still get a sparse fingerprint.
    """

    anchors: tuple[str, ...] = STOP_WORDS
    chain: int = 3
    spacing: int = 1
    reach: int = 12


def fingerprint(
    docs: DataFrame,
    config: SpotSigsConfig = SpotSigsConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Add ``signatures``, the sorted distinct 64-bit hashes of the text's chains.

    Words are lowercased runs of letters and digits. Null texts and texts without words get an empty array.
    Identical texts get identical signatures, and duplicate rows are preserved.
    """
    return docs.withColumn(
        "signatures", compute_signatures(sanitize_text(text_column), config)
    )


def compute_signatures(
    text: Column, config: SpotSigsConfig = SpotSigsConfig()
) -> Column:
    """Compute the signatures of a text, in time linear in its length."""

    def build_signatures(words: Column) -> Column:
        anchor_positions = array_compact(
            transform(
                words, lambda word, position: when(word.isin(*config.anchors), position)
            )
        )
        chain_inputs = struct(
            concat(array(lit(-1)), anchor_positions, array(F.size(words))).alias(
                "anchors"
            ),
            F.filter(words, lambda word: ~word.isin(*config.anchors)).alias("content"),
        )
        chains = _let(
            chain_inputs,
            lambda x: _build_chains(words, x["anchors"], x["content"], config),
        )
        return when(F.size(words) > 0, sort_array(array_distinct(chains))).otherwise(
            array()
        )

    return _let(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0), build_signatures
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often a loop in ``body`` references it."""
    return get(transform(array(value), body), 0)


def _build_chains(
    words: Column,
    anchor_positions: Column,
    content_words: Column,
    config: SpotSigsConfig,
) -> Column:
    def hash_anchor_chains(anchor_idx: Column) -> Column:
        # Convert a word position to a content word index by subtracting the number of preceding anchors.
        first = anchor_positions[anchor_idx] + 1 - anchor_idx
        last = greatest(first, anchor_positions[anchor_idx + 1] - 1 - anchor_idx)
        offsets = range(
            config.spacing - 1, config.chain * config.spacing, config.spacing
        )
        return transform(
            sequence(first, last, lit(config.reach)),
            lambda start: xxhash64(
                get(words, anchor_positions[anchor_idx]),
                *(get(content_words, start + i) for i in offsets),
            ),
        )

    return flatten(
        transform(sequence(lit(0), F.size(anchor_positions) - 2), hash_anchor_chains)
    )


def signatures_to_hex(signatures: Column | str) -> Column:
    """Encode signatures as a single hex string, with 16 digits per signature."""
    return array_join(
        transform(signatures, lambda signature: lpad(F.hex(signature), 16, "0")), ""
    )


def size_band(size: Column, threshold: float) -> Column:
    """Bucket sets by size, so that pairs that can meet the threshold fall in the same or adjacent bands."""
    return floor(log(greatest(size, lit(1))) / math.log(1.001 / threshold))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1.0 if both are empty."""
    total_size = F.size(left) + F.size(right)
    ratio = _let(
        F.size(array_intersect(left, right)),
        lambda overlap: try_divide(overlap, total_size - overlap),
    )
    return coalesce(ratio, lit(1.0))


def meets_threshold(left: Column, right: Column, threshold: float = 0.8) -> Column:
    """Check whether two sets meet the Jaccard threshold, skipping the intersection if sizes rule it out."""
    sizes = F.size(left), F.size(right)
    passes_size_filter = try_divide(least(*sizes), greatest(*sizes)) >= threshold
    return when(passes_size_filter, jaccard(left, right) >= threshold).otherwise(False)


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    config: SpotSigsConfig = SpotSigsConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each ``doc_id`` a ``component_id``, the smallest id connected to it by matching fingerprints.

    Texts without signatures match nothing. Rows with a null id are dropped. Rows with the same id are
    deduplicated, keeping the text with the smallest SHA-256, and counted in ``n_rows``.

    Identical fingerprints are deduplicated first. Candidate pairs are then generated by blocking on rare
    signatures and size bands. Each fingerprint is compared with the first in its block, and only those left
    outside the block's largest component are compared with the rest.
    """
    documents = checkpoint_df(
        select_id_and_text(docs, id_column, text_column)
        .filter("doc_id IS NOT NULL")
        .select(
            "doc_id",
            text_digest(col("text")).alias("digest"),
            compute_signatures(col("text"), config).alias("tokens"),
        )
        .groupBy("doc_id")
        .agg(min_by("tokens", "digest").alias("tokens"), count("*").alias("n_rows"))
        .withColumn("digest", text_digest(signatures_to_hex("tokens")))
    )
    fingerprints = checkpoint_df(
        documents.filter("size(tokens) > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.first("tokens").alias("tokens"))
    )
    band = size_band(col("size"), threshold)
    block_key = explode(array(xxhash64("token", band), xxhash64("token", band + 1)))
    members = checkpoint_df(
        get_prefix_tokens(fingerprints, exact_threshold(threshold)).select(
            "id", block_key.alias("cell")
        )
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pairs = join_skew_safe(
            pairs.select("id", "other").distinct(),
            fingerprints.select("id", "tokens"),
            "id",
        )
        pairs = join_skew_safe(
            pairs, fingerprints.selectExpr("id AS other", "tokens AS theirs"), "other"
        )
        return pairs.filter(
            meets_threshold(col("tokens"), col("theirs"), threshold)
        ).select("id", "other")

    representatives = members.groupBy("cell").agg(F.min("id").alias("other"))
    components = connected_components(
        verify_pairs(
            join_skew_safe(members, representatives, "cell").filter("id != other")
        ),
        "id",
        "other",
    )
    members = checkpoint_df(with_groups(members, components))
    probes = exclude_largest_group(members).selectExpr(
        "cell", "id AS other", "group AS their_group"
    )
    cross_edges = verify_pairs(
        join_skew_safe(members, probes, "cell", how="inner").filter(
            "group != their_group"
        )
    )
    components = connected_components(cross_edges.union(components), "id", "other")

    joined = join_skew_safe(
        documents.drop("tokens"), fingerprints.select("digest", "id"), "digest"
    )
    clustered = with_groups(
        joined.withColumn("id", coalesce("id", "doc_id")), components
    )
    return clustered.selectExpr("doc_id", "group AS component_id", "n_rows")
