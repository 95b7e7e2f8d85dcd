"""Service health metrics by county and facility."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from chalkline.models.messages import DELIVERY_COUNTS, latency_percentile
from chalkline.operators.frames import (
    join_skew_safe,
    grouping_label,
    sum_columns,
    union_all,
)
from chalkline.reports.delivery import with_delivery_rates
from chalkline.reports.latency import EXACT_PERCENTILES, unpack_percentiles

LOCATION_GROUPINGS = (
    (),
    ("county",),
    ("facility",),
    ("month", "county"),
    ("month", "facility"),
)

_DIMENSIONS = ("month", "cadre", "county", "facility")
_COUNT_COLUMNS = ("inbound_msgs", *DELIVERY_COUNTS)


def service_health(
    message_fact: DataFrame,
    timely_sessions: DataFrame,
    learners: DataFrame,
    grouping_sets: Sequence[Sequence[str]] = LOCATION_GROUPINGS,
) -> DataFrame:
    """Return message volume, success and downtime rates, and exact latency percentiles per grouping set.

    Grouping sets may use ``month``, ``cadre``, ``county`` and ``facility``; each sums to the grand total. Messages
    and sessions are unioned and pre-aggregated once, by all dimensions in use and ``latency_seconds``, then rolled up.
    """
    dimensions = [
        name
        for name in _DIMENSIONS
        if any(name in grouping for grouping in grouping_sets)
    ]
    sessions = timely_sessions.selectExpr(
        "contact_id", "day", "latency_seconds", "1L AS sessions"
    )
    pre_aggregated = (
        join_skew_safe(union_all([message_fact, sessions]), learners, "contact_id")
        .withColumn("month", trunc("day", "month"))
        .groupBy(*dimensions, "latency_seconds")
        .agg(*sum_columns(*_COUNT_COLUMNS, "sessions"))
    )
    aggregated = pre_aggregated.groupingSets(
        [list(grouping) for grouping in grouping_sets], *dimensions
    ).agg(
        grouping_label(*dimensions).alias("grouped_by"),
        *sum_columns(*_COUNT_COLUMNS, "sessions"),
        latency_percentile(list(EXACT_PERCENTILES.values())).alias("percentiles"),
    )
    metrics = (
        "success_rate",
        "downtime_rate",
        "sessions",
        *unpack_percentiles(EXACT_PERCENTILES),
    )
    return with_delivery_rates(aggregated).selectExpr(
        "grouped_by", *dimensions, *_COUNT_COLUMNS, *metrics
    )
