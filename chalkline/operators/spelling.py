"""Fuzzy string matching by edit distance, using a trigram index to avoid a cross join.

Given any k + 1 non-overlapping trigrams of a string, k edits leave at least one intact and shift it by at most
k positions. Each query string therefore probes only the k + 1 such trigrams that are rarest among the reference
strings. This avoids probing on a stem shared by all names, and the work per string is linear in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    md5,
    posexplode,
    sort_array,
    split,
    struct,
    unhex,
    zeroifnull,
)

from chalkline.checkpoints import checkpoint_df
from chalkline.operators.frames import join_skew_safe, with_column_computed_once


def _explode_trigrams(
    texts_df: DataFrame, join_keys: list[str], max_edits: int
) -> DataFrame:
    """Explode strings into trigram hashes (``_gram``) and positions (``_place``), padding so short ones have enough."""
    padded_text = concat(lit("  "), "_text", lit("   " * (max_edits + 1)))
    trigrams_sql = "transform(sequence(0, size(_chars) - 3), i -> xxhash64(_chars[i], _chars[i + 1], _chars[i + 2]))"
    with_length_df = texts_df.select(
        *join_keys, "_id", "_text", length("_text").alias("_length")
    )
    return with_column_computed_once(
        with_length_df, "_chars", split(padded_text, "")
    ).select(
        *join_keys,
        "_id",
        "_length",
        posexplode(expr(trigrams_sql)).alias("_place", "_gram")
    )


def _build_trigram_probes(
    query_df: DataFrame, index_df: DataFrame, join_keys: list[str], max_edits: int
) -> DataFrame:
    """Select each query string's rarest trigrams and expand them to the positions and string lengths to probe."""
    frequencies = index_df.groupBy(*join_keys, "_gram").agg(
        count("*").alias("_holders")
    )
    ranked_trigrams = sort_array(
        collect_list(struct(zeroifnull("_holders").alias("cost"), "_place", "_gram"))
    )
    offset_range = range(-max_edits, max_edits + 1)
    # Edits before a trigram shift its position, while edits anywhere can change the string length.
    offsets = [
        struct(lit(shift).alias("_shift"), lit(length_delta).alias("_growth"))
        for shift in offset_range
        for length_delta in offset_range
        if abs(shift) + abs(length_delta - shift) <= max_edits
    ]
    return (
        join_skew_safe(query_df, frequencies, *join_keys, "_gram")
        .repartition("_id")
        .groupBy(*join_keys, "_id", "_length", col("_place") % 3)
        .agg(F.slice(ranked_trigrams, 1, max_edits + 1).alias("_rarest"))
        .groupBy(*join_keys, "_id", "_length")
        .agg(
            expr(
                "min(struct(aggregate(_rarest.cost, 0L, (a, b) -> a + b), _rarest))._rarest AS _rarest"
            )
        )
        .select("*", inline("_rarest"))
        .select("*", inline(array(*offsets)))
        .selectExpr(
            *join_keys,
            "_id",
            "_gram",
            "_place + _shift AS _place",
            "_length + _growth AS _length"
        )
    )


def _distinct_texts(df: DataFrame, text_col: str, join_keys: list[str]) -> DataFrame:
    texts_df = df.select(*join_keys, col(text_col).alias("_text")).dropna().distinct()
    return checkpoint_df(texts_df.withColumn("_id", unhex(md5("_text"))))


def find_candidate_pairs(
    query_df: DataFrame, ref_df: DataFrame, query_col: str, ref_col: str, max_edits: int
) -> DataFrame:
    """Return distinct candidate string pairs, guaranteed to include every pair within ``max_edits``."""
    join_keys = [name for name in query_df.columns if name in ref_df.columns]
    query_df, ref_df = _distinct_texts(query_df, query_col, join_keys), _distinct_texts(
        ref_df, ref_col, join_keys
    )
    index_df = _explode_trigrams(ref_df, join_keys, max_edits).withColumnRenamed(
        "_id", "_known_id"
    )
    probes = _build_trigram_probes(
        _explode_trigrams(query_df, join_keys, max_edits),
        index_df,
        join_keys,
        max_edits,
    )
    # Force a sort-merge join: size estimates ignore the trigram explode, so neither side is safe to broadcast.
    pairs = join_skew_safe(
        probes,
        index_df.hint("shuffle_merge"),
        *join_keys,
        "_gram",
        "_place",
        "_length",
        how="inner"
    )
    pairs = pairs.select(*join_keys, "_id", "_known_id").distinct()
    pairs = join_skew_safe(
        pairs, query_df.toDF(*join_keys, query_col, "_id"), *join_keys, "_id"
    )
    pairs = join_skew_safe(
        pairs, ref_df.toDF(*join_keys, ref_col, "_known_id"), *join_keys, "_known_id"
    )
    return pairs.drop("_id", "_known_id")


def find_fuzzy_matches(
    query_df: DataFrame, ref_df: DataFrame, query_col: str, ref_col: str, max_edits: int
) -> DataFrame:
    """Return the distinct string pairs within ``max_edits`` of each other, with their Levenshtein ``distance``.

    Columns shared by both DataFrames are join keys: they must be equal and non-null, and are included in
    the output. The result is exact.
    """
    return (
        find_candidate_pairs(query_df, ref_df, query_col, ref_col, max_edits)
        .withColumn("distance", levenshtein(query_col, ref_col, max_edits))
        .filter("distance >= 0")
    )
