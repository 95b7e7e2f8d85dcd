"""Evaluate fingerprints on a corpus by comparing each text with a spliced copy and with the next document."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    expr,
    floor,
    get,
    lead,
    left,
    length,
    lit,
    size,
    when,
)

from chalkline.llm import spotsigs
from chalkline.llm.frames import select_id_and_text

_RANGES_PER_PARTITION = 8


def compute_splice_similarity(
    docs: DataFrame,
    threshold: float = 0.8,
    spots: spotsigs.SpotSigsConfig = spotsigs.SpotSigsConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compare each text's fingerprint with those of its ``edited`` text and of the next document.

    Documents are ordered by descending id, wrapping around from last to first. Editing replaces the last
    third of a text, rounded down, with the same number of leading code points from the next text, or all of
    it if shorter. The result has ``doc_id``, ``n_chars``, ``edited``, ``signatures``, ``edited_signatures``,
    the Jaccard similarities ``near_edited`` and ``near_next``, the signature set's ``size_band``, and
    ``matches_next``, which flags a match with the next document at ``threshold``. Rows with duplicate ids
    are ordered by text; null ids sort last.
    """
    partitioned = _assign_id_ranges(
        select_id_and_text(docs, id_column, text_column)
    ).repartition("range")
    window = Window.partitionBy("range").orderBy("is_guest", desc("place"), "text")
    n_chars = length("text")
    signatures = col("signatures")
    n_replaced = floor(n_chars / 3).cast("int")
    edited = concat(left("text", n_chars - n_replaced), left("next_text", n_replaced))
    return (
        spotsigs.fingerprint(partitioned, spots)
        .withColumns(
            {f"next_{name}": lead(name).over(window) for name in ("text", "signatures")}
        )
        .filter(~col("is_guest"))
        .withColumn("edited", edited)
        .withColumn(
            "edited_signatures", spotsigs.compute_signatures(col("edited"), spots)
        )
        .select(
            "doc_id",
            n_chars.cast("long").alias("n_chars"),
            "edited",
            "signatures",
            "edited_signatures",
            spotsigs.jaccard(signatures, col("edited_signatures")).alias("near_edited"),
            spotsigs.jaccard(signatures, col("next_signatures")).alias("near_next"),
            spotsigs.size_band(size(signatures), threshold).alias("size_band"),
            spotsigs.meets_threshold(
                signatures, col("next_signatures"), threshold
            ).alias("matches_next"),
        )
    )


def _assign_id_ranges(texts: DataFrame) -> DataFrame:
    """Bucket documents into balanced id ranges and replicate each range's max-id rows to the range above.

    Replicas are flagged with ``is_guest``, and the highest range wraps around to the lowest. Every document's
    successor is then available within its own range, so the texts are shuffled only once.
    """
    keyed = texts.withColumn("place", coalesce("doc_id", lit(-(1 << 63))))
    n_ranges = _RANGES_PER_PARTITION * int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    percentiles_sql = ", ".join(f"{i / n_ranges}D" for i in range(1, n_ranges))
    quantiles = expr(
        f"percentile_approx(place, array({percentiles_sql}), {10 * n_ranges})"
    )
    boundaries = sorted(set(keyed.agg(quantiles).first()[0] or []))
    bucketed = keyed.withColumn(
        "range", _count_boundaries_below(col("place"), boundaries)
    )
    max_ids = bucketed.groupBy("range").agg(F.max("place").alias("place"))
    window = Window.orderBy("range")
    replica_targets = max_ids.select(
        "place",
        coalesce(lead("range").over(window), F.min("range").over(window)).alias("host"),
    )
    return (
        bucketed.join(broadcast(replica_targets), "place", "left")
        .selectExpr(
            "doc_id",
            "text",
            "place",
            "stack(2, range, false, host, true) AS (range, is_guest)",
        )
        .filter("range IS NOT NULL")
    )


def _count_boundaries_below(value: Column, boundaries: list[int]) -> Column:
    """Count the boundaries below ``value`` using binary search. ``boundaries`` must be sorted ascending."""
    boundary_array = expr(
        f"array({', '.join(f'{boundary}L' for boundary in boundaries)})"
    ).cast("array<long>")
    steps = array(
        *(lit(1 << power) for power in range(len(boundaries).bit_length(), -1, -1))
    )
    return aggregate(
        steps,
        lit(0),
        lambda count, step: when(
            get(boundary_array, count + step - 1) < value, count + step
        ).otherwise(count),
    )
