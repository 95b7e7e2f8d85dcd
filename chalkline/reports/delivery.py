"""Message delivery reports: rates, errors, outages and billing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    row_number,
    struct,
    timestamp_seconds,
    trunc,
    when,
)

from chalkline.functions.payloads import (
    parse_nested_payload,
    parse_payload,
    payload_text,
)
from chalkline.functions.rates import ratio
from chalkline.functions.text import blank_to_null, is_non_empty
from chalkline.functions.times import SECONDS_PER_HOUR, local_month_start, time_bucket
from chalkline.models.messages import DELIVERY_COUNTS, is_outbound
from chalkline.models.staging import with_event_time
from chalkline.operators.frames import join_skew_safe, grouping_label, sum_columns


def with_delivery_rates(counts: DataFrame) -> DataFrame:
    """Add ``success_rate`` and ``downtime_rate``, computed from summed counts rather than averaged rates."""
    return counts.withColumns(
        {
            "success_rate": ratio("delivered_msgs", "sent_msgs"),
            "downtime_rate": ratio("failed_msgs", "outbound_msgs"),
        }
    )


def delivery_rates(message_fact: DataFrame, learners: DataFrame) -> DataFrame:
    """Return delivery counts and rates for every combination of month, cadre and county."""
    dimensions = ("month", "cadre", "county")
    pre_aggregated = (
        message_fact.join(
            learners.select("contact_id", "cadre", "county"), "contact_id", "left"
        )
        .withColumn("month", trunc("day", "month"))
        .groupBy(*dimensions)
        .agg(*sum_columns(*DELIVERY_COUNTS))
    )
    return with_delivery_rates(
        pre_aggregated.cube(*dimensions)
        .agg(
            grouping_label(*dimensions).alias("grouped_by"),
            *sum_columns(*DELIVERY_COUNTS),
        )
        .selectExpr("grouped_by", *dimensions, *DELIVERY_COUNTS)
    )


def extract_error_codes(statuses: DataFrame) -> DataFrame:
    """Return each message's distinct error codes, with null for a missing or unparseable code."""
    error = explode_outer(
        parse_payload("errors", "array<string>", reopened=True)
    ).alias("error")
    code = when(isnotnull("error.code"), payload_text("error.code"))
    return (
        statuses.filter(is_non_empty("errors"))
        .select(expr("id AS message_id"), error)
        .withColumn("error", parse_nested_payload(col("error"), "struct<code: string>"))
        .select("message_id", code.alias("error_code"))
        .distinct()
    )


def delivery_error_breakdown(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count failed outbound messages by month and error code. A message counts once per distinct code."""
    outbound = messages.filter(is_outbound()).withColumn("month", trunc("day", "month"))
    failure_counts = (
        outbound.join(extract_error_codes(statuses), "message_id")
        .groupBy("month", "error_code")
        .agg(
            count("*").alias("failed_msgs"),
            count_distinct(blank_to_null("user_key")).alias("recipients"),
        )
    )
    return (
        join_skew_safe(failure_counts, outbound.groupBy("month").count(), "month")
        .withColumn("share_of_outbound", ratio("failed_msgs", "count"))
        .drop("count")
    )


def outage_windows(
    deliveries: DataFrame, min_messages: int = 3, min_failure_rate: float = 0.5
) -> DataFrame:
    """Find outages: consecutive UTC hours with a high outbound failure rate.

    An hour qualifies if it has at least ``min_messages`` and a failure rate of at least ``min_failure_rate``.
    """
    sum_exprs = sum_columns("outbound_msgs", "failed_msgs")
    hourly_phone_counts = (
        deliveries.filter(is_outbound() & isnotnull("event_ts"))
        .groupBy(
            time_bucket("event_ts", SECONDS_PER_HOUR).alias("hour"),
            when(col("failed"), blank_to_null("user_key")).alias("failed_phone"),
        )
        .agg(count("*").alias("outbound_msgs"), count_if("failed").alias("failed_msgs"))
    )
    is_outage = (col("outbound_msgs") >= min_messages) & (
        ratio("failed_msgs", "outbound_msgs") >= min_failure_rate
    )
    # The unpartitioned window has one row per outage hour, so it scales with time range, not message volume.
    outage_hours = (
        hourly_phone_counts.groupBy("hour")
        .agg(*sum_exprs)
        .filter(is_outage)
        .select(
            "hour",
            (col("hour") - row_number().over(Window.orderBy("hour"))).alias("run"),
        )
    )
    return (
        join_skew_safe(hourly_phone_counts, outage_hours, "hour", how="inner")
        .groupBy("run")
        .agg(
            timestamp_seconds(F.min("hour") * SECONDS_PER_HOUR).alias("outage_start"),
            timestamp_seconds((F.max("hour") + 1) * SECONDS_PER_HOUR).alias(
                "outage_end"
            ),
            *sum_exprs,
            count_distinct("failed_phone").alias("affected_phones"),
        )
        .drop("run")
    )


def billing_by_category(statuses: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Count priced and billable messages per month and pricing category, matching the invoice breakdown.

    Each message is deduplicated to its earliest priced status event, so monthly sums match the control totals.
    """
    earliest_status = F.min(struct(isnull("event_ts"), "event_ts", "pricing")).alias(
        "first"
    )
    pricing = parse_payload(
        "first.pricing", "struct<category: string, billable: string>"
    )
    return (
        with_event_time(statuses.filter(isnotnull("id") & is_non_empty("pricing")))
        .groupBy("id")
        .agg(earliest_status)
        .select(
            local_month_start("first.event_ts", time_zone).alias("month"),
            pricing.alias("price"),
        )
        .groupBy(
            "month", blank_to_null(payload_text("price.category")).alias("category")
        )
        .agg(
            count("*").alias("priced_msgs"),
            count_if(col("price.billable") == "true").alias("billable_msgs"),
        )
    )
