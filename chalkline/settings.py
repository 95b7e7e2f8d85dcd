"""Configuration shared by all jobs."""

from dataclasses import dataclass
from datetime import date

from chalkline.errors import SettingsError

PARTITION_GRAINS = ("day", "week", "month")


@dataclass(frozen=True)
class Settings:
    """Job settings for computing and storing tables.

    Attributes:
        calendar_start: First day of the reporting calendar.
        build_date: Last day of the calendar. If ``None``, uses the date of the latest message sync.
        reply_window_seconds: Maximum latency for a reply to count as timely.
        apply_exclusions: Filter test accounts and excluded contacts out of all metrics.
        time_zone: Time zone used to convert timestamps to dates. The Spark session time zone is ignored.
        warehouse_dir: Directory where tables are stored. If ``None``, uses a new directory under
            ``spark.checkpoint.dir``, which is suitable for trial runs.
        reuse_stored: Read existing warehouse tables instead of recomputing them
            from the raw exports.
        partition_grain: Partition granularity for tables that are updated in place:
            ``day``, or ``week`` or ``month`` if daily partitions would produce small files.
    """

    calendar_start: date = date(2026, 6, 1)
    build_date: date | None = None
    reply_window_seconds: int = 3600
    apply_exclusions: bool = False
    time_zone: str = "UTC"
    warehouse_dir: str | None = None
    reuse_stored: bool = False
    partition_grain: str = "day"

    def __post_init__(self) -> None:
        if self.reply_window_seconds < 0:
            raise SettingsError("reply_window_seconds must not be negative")
        if self.partition_grain not in PARTITION_GRAINS:
            raise SettingsError(
                f"partition_grain must be one of {', '.join(PARTITION_GRAINS)}"
            )
        if self.reuse_stored and self.warehouse_dir is None:
            raise SettingsError("reuse_stored needs a warehouse_dir to read from")


DEFAULTS = Settings()
