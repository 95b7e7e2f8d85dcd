"""Segmentation of contact-level facts by learner dimension attributes."""

from pyspark.sql import DataFrame

SEGMENT_DIMENSIONS = ("cadre", "county", "facility")
SEGMENT_KEY = ("segment_type", "segment_value")


def explode_by_segment(
    facts: DataFrame, learners: DataFrame, *extra_columns: str
) -> DataFrame:
    """Expand each fact into one row per segment type: its contact's cadre, county and facility.

    Contacts without a profile fall in the null segment, so every segment type sums to the same total.
    ``extra_columns`` are additional columns of ``learners`` to include in the output.
    """
    enriched = facts.join(
        learners.selectExpr("contact_id", *SEGMENT_DIMENSIONS, *extra_columns),
        "contact_id",
        "left",
    )
    return enriched.unpivot(
        [*facts.columns, *extra_columns], list(SEGMENT_DIMENSIONS), *SEGMENT_KEY
    )
