"""Catalog of warehouse tables with their access restrictions, dependencies and sort order."""

from dataclasses import dataclass

from chalkline.sources.store import StoredTable
from chalkline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Table:
    """The definition of a warehouse table.

    Attributes:
        name: The table name, which is also its :class:`~chalkline.plans.programme.Programme` attribute.
        parents: The upstream tables that it is built from.
        restricted: Whether it contains personally identifiable information (PII).
        key: The primary key column, which must be non-null and unique.
        order: The sort order on disk. A unique last column lets a high-volume day span several files.
        settings: The settings that affect its contents, besides the exclusion flag and the time zone.
        sums_up: An alternative table to roll it up from, if that table is built in the same run.
    """

    name: str
    parents: tuple[str, ...] = ()
    restricted: bool = False
    key: str = "id"
    order: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()
    sums_up: str | None = None

    def stored_in(self, warehouse: Warehouse) -> StoredTable:
        """Return the table's storage handle in the restricted or reporting area of the warehouse."""
        return (warehouse.restricted if self.restricted else warehouse.reporting)(
            self.name
        )


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


_CALENDAR_SETTINGS = ("calendar_start", "build_date")
_REPLY_WINDOW_SETTINGS = ("reply_window_seconds",)

# Listed in topological order: parents come before their children.
CHAT_TABLES = _index_by_name(
    Table("flow_responses", restricted=True),
    Table("latest_contacts", restricted=True),
    Table("latest_messages", restricted=True),
    Table("latest_statuses", restricted=True, key="row_hash"),
    Table("latest_packages", restricted=True),
    Table("latest_response_pages", restricted=True, key="page_id"),
    Table("contact_profile", ("latest_contacts",), restricted=True, key="contact_id"),
    Table("message_events", ("latest_messages", "contact_profile"), restricted=True),
    Table("message_status", ("latest_statuses",), restricted=True),
    Table("reply_sessions", ("message_events",), restricted=True),
    Table("module_responses", ("flow_responses", "latest_packages"), restricted=True),
    Table("lesson_completion", ("module_responses",)),
    Table(
        "message_daily_fact", ("message_events", "message_status"), order=("day", "id")
    ),
    Table(
        "daily_kpis",
        ("message_events", "message_status", "reply_sessions", "flow_responses"),
        settings=_CALENDAR_SETTINGS + _REPLY_WINDOW_SETTINGS,
        sums_up="message_daily_fact",
    ),
    Table(
        "kpis_daily_mart",
        ("daily_kpis",),
        settings=_CALENDAR_SETTINGS + _REPLY_WINDOW_SETTINGS,
    ),
    Table("module_completion", ("lesson_completion",), settings=_CALENDAR_SETTINGS),
    Table(
        "lesson_completion_curve", ("lesson_completion",), settings=_CALENDAR_SETTINGS
    ),
    Table("contact_module_progress", ("lesson_completion",)),
    Table("module_progression", ("module_responses",)),
    Table("learner_lesson_completion", ("lesson_completion",)),
    Table("enrollment_fact", ("flow_responses",), order=("contact_id",)),
    Table(
        "session_latency",
        ("reply_sessions",),
        order=("day", "id"),
        settings=_REPLY_WINDOW_SETTINGS,
    ),
    Table("dim_date", key="date_day", settings=_CALENDAR_SETTINGS),
    Table("dim_month", key="date_month", settings=_CALENDAR_SETTINGS),
    Table("dim_learner", ("contact_profile",), key="learner_key"),
    Table("dim_module", ("lesson_completion",), key="module_name"),
)

IDENTITY_TABLES = _index_by_name(
    Table("phone_registry", restricted=True, key="phone_registry_id"),
    Table("current_phone", ("phone_registry",), restricted=True, key="user_id"),
    Table("resolve_identity", ("phone_registry",), key="contact_id"),
)

TABLES = CHAT_TABLES | IDENTITY_TABLES

# Input tables required for a full build of the chat tables.
CHAT_INPUTS = (
    "contacts",
    "messages",
    "message_statuses",
    "flow_results_packages",
    "flow_results_responses",
    "cadre_map",
    "excluded_contacts",
    "title_rules",
    "mini_module_map",
)


def get_parent_tables(table_name: str, apply_exclusions: bool) -> tuple[str, ...]:
    """Return a table's parents. ``flow_responses`` depends on ``contact_profile`` only if exclusions are enabled."""
    if table_name == "flow_responses" and apply_exclusions:
        return ("contact_profile",)
    return TABLES[table_name].parents
