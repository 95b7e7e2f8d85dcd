"""Shared helpers for the near-duplicate operators. All are plain DataFrame operations.

They work on *sets*: rows with a unique long ``id`` and an array of distinct ``tokens``. A *cell* is a block
of candidate sets that have to be compared with each other.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
)

from chalkline.checkpoints import checkpoint_df
from chalkline.llm.frames import broadcast_if_small, sanitize_text
from chalkline.operators.frames import join_skew_safe


def exact_threshold(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so float rounding cannot exclude pairs exactly at it."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def max_unshared_tokens(size: Column, threshold: Fraction) -> Column:
    """Return the maximum number of tokens in a set of this size that can be missing from a similar set."""
    unshared_numerator = threshold.denominator - threshold.numerator
    return call_function(
        "div", size.cast("long") * unshared_numerator, lit(threshold.denominator)
    )


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of a text's SHA-256 digest."""
    return unhex(substring(sha2(text, 256), 1, 32))


def get_prefix_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``id``, ``size`` and ``token`` for each token in a set's prefix, for prefix filtering.

    A prefix holds enough of a set's rarest tokens that similar sets must share one. Tokens are ordered by
    document frequency, which keeps boilerplate out of the prefixes; the log frequency is stored in each
    token's top byte. Tokens unique to one set sort first and count towards the prefix length, but are not
    returned.
    """
    postings = sets.select(
        "id", F.size("tokens").alias("size"), explode("tokens").alias("token")
    )
    frequencies = postings.groupBy("token").count().filter("count > 1")
    prefix_length = (
        max_unshared_tokens(col("size"), threshold)
        + 1
        - (col("size") - F.size("shared"))
    )
    ranked_token = expr(
        "shiftleft(least(floor(4 * log2(count)), 127), 56) | shiftrightunsigned(token, 8)"
    )
    return (
        join_skew_safe(postings, frequencies, "token", how="inner")
        .groupBy("id", "size")
        .agg(sort_array(collect_list(ranked_token)).alias("shared"))
        .select(
            "id",
            "size",
            explode(F.slice("shared", 1, greatest(prefix_length, lit(0)))).alias(
                "token"
            ),
        )
    )


def with_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``group`` column with each ``id``'s connected component root, defaulting to the id itself."""
    roots = components.selectExpr("node AS id", "root AS group")
    return join_skew_safe(df, roots, "id").withColumn("group", coalesce("group", "id"))


def exclude_largest_group(members: DataFrame) -> DataFrame:
    """Keep the members outside the largest ``group`` of their ``cell``.

    Every pair in a cell that is not yet connected includes at least one such member. A large cluster of
    near-duplicates has few of them, which avoids an all-pairs comparison.
    """
    group_sizes = members.groupBy("cell", "group").count()
    largest_groups = group_sizes.groupBy("cell").agg(
        F.max(struct("count", "group"))["group"].alias("largest")
    )
    return (
        join_skew_safe(members, largest_groups, "cell")
        .filter("group != largest")
        .drop("largest")
    )


def deduplicate_by_component(
    docs: DataFrame,
    components: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns.

    ``components`` has each ``doc_id``'s ``component_id`` and ``n_rows``. Among rows that share an id, one
    with the text used for matching (the smallest digest) is kept. All rows with a null id are kept.
    """
    duplicates = checkpoint_df(
        components.filter("doc_id != component_id OR n_rows > 1")
    )
    duplicate_ids = duplicates.select(col("doc_id").alias(id_column))
    deduplicated = docs.join(broadcast_if_small(duplicate_ids), id_column, "anti")
    repeated_root_ids = duplicates.filter("doc_id = component_id").select(
        col("doc_id").alias(id_column)
    )
    if not repeated_root_ids.isEmpty():
        canonical_row = min_by(
            struct("*"),
            struct(text_digest(sanitize_text(text_column)), to_json(struct("*"))),
        )
        canonical_docs = (
            docs.join(repeated_root_ids, id_column, "semi")
            .groupBy(id_column)
            .agg(canonical_row.alias("row"))
        )
        deduplicated = deduplicated.union(canonical_docs.select("row.*"))
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))
