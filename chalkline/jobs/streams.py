"""Entry point for the streaming tables, which read the raw tables that the ingest job appends to."""

from pyspark.sql import DataFrame

from chalkline.errors import MissingTableError, SettingsError
from chalkline.plans.programme import Programme
from chalkline.streaming import learning, messages
from chalkline.streaming.runner import StreamingTable, read_feed_stream

LIVE_TABLES = (
    "message_events",
    "message_status",
    "daily_delivery",
    "reply_sessions",
    "enrollment",
    "lesson_completion",
)


def start_live_table(
    data: Programme, name: str, trigger_interval: str | None = None
) -> StreamingTable:
    """Start one of :data:`LIVE_TABLES`. Without ``trigger_interval``, process the available data and stop."""
    if data.settings.apply_exclusions:
        raise SettingsError(
            "live tables count everyone; exclusions apply to batch builds only"
        )
    warehouse = data.warehouse
    time_zone = data.settings.time_zone

    def read_feed(table: str) -> DataFrame:
        return read_feed_stream(data.spark, f"{data.input_dir}/{table}.parquet", table)

    match name:
        case "message_events":
            owners = data.phone_owners
            return messages.stream_message_events(
                read_feed("messages"), owners, warehouse, time_zone, trigger_interval
            )
        case "message_status":
            return messages.live_message_status(
                read_feed("message_statuses"), warehouse, trigger_interval
            )
        case "daily_delivery":
            feeds = read_feed("messages"), read_feed("message_statuses")
            return messages.live_daily_delivery(
                *feeds, warehouse, time_zone, trigger_interval
            )
        case "reply_sessions":
            window_seconds = data.settings.reply_window_seconds
            return messages.stream_reply_sessions(
                read_feed("messages"), warehouse, window_seconds, trigger_interval
            )
        case "enrollment":
            pages = read_feed("flow_results_responses")
            return learning.stream_enrollment(
                pages, warehouse, time_zone, trigger_interval
            )
        case "lesson_completion":
            pages = read_feed("flow_results_responses")
            flows = data.package_classification
            return learning.stream_lesson_completion(
                pages, flows, warehouse, time_zone, trigger_interval
            )
    raise MissingTableError(f"there is no live table {name!r}")
