"""The programme's table dependency graph, from raw inputs to dashboard tables."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chalkline.checkpoints import checkpoint_df
from chalkline.errors import QualityGateError, MissingTableError, SettingsError
from chalkline.identity import linkage, registry
from chalkline.models import (
    answers,
    calendars,
    contacts,
    curriculum,
    curves,
    kpis,
    lessons,
    messages,
    staging,
)
from chalkline.operators.latest import deduplicate_repeated_keys
from chalkline.operators.series import Calendar
from chalkline.operators.sizing import broadcast_if_small, repartition_if_small
from chalkline.plans.catalog import TABLES
from chalkline.settings import DEFAULTS, Settings
from chalkline.sources.inputs import read_input
from chalkline.sources.schemas import FEED_KEYS
from chalkline.sources.warehouse import Warehouse

_Derive = Callable[["Programme"], DataFrame]


class _Planned:
    """A :class:`Programme` descriptor that returns the stored ``table`` if available, otherwise a lazy plan."""

    def __init__(
        self, derive: _Derive, table: str, to_store: _Derive | None = None
    ) -> None:
        self.derive = derive
        self.to_store = to_store or derive
        self.table = table
        self.__doc__ = derive.__doc__

    def __get__(
        self, programme: "Programme | None", owner: type
    ) -> "DataFrame | _Planned":
        if programme is None:
            return self
        stored_df = programme.stored(self.table)
        return programme.planned(self.derive) if stored_df is None else stored_df


def _table(derive: _Derive) -> _Planned:
    """Declare a DataFrame that is planned on first access, unless a table of the same name is stored."""
    return _Planned(derive, derive.__name__)


def _deduplicated_table(
    feed: str, deduplicate: Callable[[DataFrame], DataFrame]
) -> _Planned:
    """Declare a table of a wide feed's latest records. Writing it shuffles only rows with duplicate keys."""
    return _Planned(
        lambda programme: deduplicate(programme.input(feed)),
        deduplicate.__name__,
        lambda programme: deduplicate_repeated_keys(
            programme.input(feed), FEED_KEYS[feed], deduplicate
        ),
    )


def _table_projection(table: str) -> Callable[[_Derive], _Planned]:
    """Declare a cheaper plan for a subset of a table's columns. The stored table is used instead if available."""
    return lambda derive: _Planned(derive, table)


class Programme:
    """Exposes every table as a lazily planned DataFrame attribute over one input directory.

    Once a table has been published, or found in the warehouse with ``reuse_stored`` enabled, downstream
    tables read the stored version. ``inputs`` overrides tables in the input directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        settings: Settings = DEFAULTS,
        inputs: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.settings = settings
        self.warehouse = Warehouse(
            spark, settings.warehouse_dir, settings.partition_grain
        )
        self._inputs = dict(inputs or {})
        self._plans: dict[_Derive, DataFrame] = {}
        self._stored: dict[str, DataFrame] = {}

    def input(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        if name not in self._inputs:
            self._inputs[name] = read_input(self.spark, self.input_dir, name)
        return self._inputs[name]

    def optional_input(self, name: str) -> DataFrame | None:
        """Read an optional lookup table, or return ``None`` if it is missing."""
        try:
            return self.input(name)
        except MissingTableError:
            return None

    def with_inputs(self, **inputs: DataFrame) -> "Programme":
        """Return a copy of the programme with the given input tables overridden."""
        settings = replace(
            self.settings, warehouse_dir=self.warehouse.root, reuse_stored=False
        )
        return Programme(self.spark, self.input_dir, settings, self._inputs | inputs)

    def planned(self, derive: _Derive) -> DataFrame:
        """Build and memoize a plan so that all consumers share it."""
        if derive not in self._plans:
            self._plans[derive] = derive(self)
        return self._plans[derive]

    def stored(self, name: str) -> DataFrame | None:
        """Return the stored DataFrame that replaces a table's plan, or ``None`` if there is none."""
        if self.settings.reuse_stored and name in TABLES and name not in self._stored:
            self.adopt(name)
        return self._stored.get(name)

    def share(self, name: str) -> None:
        """Checkpoint a DataFrame for reuse by several downstream steps, unless it is already stored."""
        lazy_frame = getattr(Programme, name)
        if self.stored(lazy_frame.table) is None:
            self._plans[lazy_frame.derive] = checkpoint_df(
                self.planned(lazy_frame.derive)
            )

    def adopt(self, name: str) -> bool:
        """Use the warehouse's version of a table for subsequent reads, and return whether one exists.

        Raises if the table was built with different settings or has not passed its quality gate, since its
        rows would otherwise propagate downstream silently.
        """
        table = TABLES[name].stored_in(self.warehouse)
        if table.exists():
            self.require_open_gate(name)
            expected = self.built_with(name)
            if (actual := table.notes().get("built_with", expected)) != expected:
                raise SettingsError(f"{name} was built with {actual}, not {expected}")
            self._stored[name] = table.read()
        return name in self._stored

    def require_open_gate(self, name: str) -> None:
        """Raise if this table was written by a gated build and has not passed its quality gate."""
        if TABLES[name].stored_in(self.warehouse).notes().get("passed_gate") is False:
            raise QualityGateError(
                f"{name} has not passed its data tests; mend its input and build it again"
            )

    def publish(
        self,
        name: str,
        audit: Callable[[DataFrame], None] | None = None,
        *,
        passed_gate: bool | None = None,
    ) -> DataFrame:
        """Compute a table, overwrite its previous version and return the stored DataFrame."""
        table = TABLES[name]
        df = getattr(Programme, name).to_store(self)
        if table.order:
            df = df.orderBy(*table.order)
        metadata = {"built_with": self.built_with(name), "passed_gate": passed_gate}
        self._stored[name] = table.stored_in(self.warehouse).replace(
            df, audit, **metadata
        )
        return self._stored[name]

    def built_with(self, name: str) -> dict[str, str]:
        """Return the settings that a table depends on, which are recorded in its metadata."""
        setting_names = ("apply_exclusions", "time_zone", *TABLES[name].settings)
        return {
            setting: str(getattr(self.settings, setting)) for setting in setting_names
        }

    @cached_property
    def calendar(self) -> Calendar:
        """The reporting date range. Empty if there is no build date and there are no messages."""
        start = self.settings.calendar_start
        end = self.settings.build_date or self.build_day.first().build_date
        return Calendar(start, end or start - timedelta(days=1))

    # Staging

    latest_contacts = _deduplicated_table("contacts", staging.latest_contacts)
    latest_messages = _deduplicated_table("messages", staging.latest_messages)
    latest_statuses = _deduplicated_table("message_statuses", staging.latest_statuses)
    latest_response_pages = _deduplicated_table(
        "flow_results_responses", staging.latest_response_pages
    )

    @_table_projection("latest_statuses")
    def status_steps(self) -> DataFrame:
        """Status updates with their message ID and status."""
        return staging.latest_statuses(self.input("message_statuses"), through="status")

    @_table_projection("latest_statuses")
    def status_errors(self) -> DataFrame:
        """Status updates with their message ID, status and errors."""
        return staging.latest_statuses(self.input("message_statuses"), through="errors")

    @_table_projection("latest_statuses")
    def status_prices(self) -> DataFrame:
        """Status updates with pricing but without conversation details."""
        return staging.latest_statuses(
            self.input("message_statuses"), through="pricing"
        )

    @_table_projection("latest_messages")
    def untimed_messages(self) -> DataFrame:
        """A superset of the latest messages that have no parseable timestamp."""
        return staging.latest_messages(
            staging.find_unparseable_time_messages(self.input("messages"))
        )

    @_table
    def latest_packages(self) -> DataFrame:
        return staging.latest_packages(self.input("flow_results_packages"))

    # Contacts

    @_table_projection("latest_contacts")
    def contact_versions(self) -> DataFrame:
        """Raw contacts. Profiles select the latest version themselves, so no prior deduplication is needed."""
        return self.input("contacts")

    @_table
    def contact_details(self) -> DataFrame:
        return contacts.contact_details(self.contact_versions)

    @_table
    def contact_profile(self) -> DataFrame:
        lookups = self.input("cadre_map"), self.input("excluded_contacts")
        return contacts.contact_profile(self.contact_details, *lookups)

    @_table_projection("contact_profile")
    def contact_phones(self) -> DataFrame:
        """Profiles with their phone only."""
        return contacts.contact_phones(self.contact_versions)

    @_table_projection("contact_profile")
    def plain_profiles(self) -> DataFrame:
        """Profiles without the job category and the exclusion flag."""
        return self.contact_details

    @_table_projection("contact_profile")
    def flagged_profiles(self) -> DataFrame:
        """Profiles without the job category."""
        return contacts.with_exclusion_flag(
            self.contact_details, self.input("excluded_contacts")
        )

    @_table
    def phone_owners(self) -> DataFrame:
        return contacts.phone_owners(self.contact_phones)

    @_table
    def phone_directory(self) -> DataFrame:
        return contacts.phone_directory(self.flagged_profiles)

    @_table
    def dim_learner(self) -> DataFrame:
        return contacts.dim_learner(self.contact_profile, self.settings.time_zone)

    @_table_projection("dim_learner")
    def learner_places(self) -> DataFrame:
        """Learners without the job category and the exclusion flag."""
        return contacts.dim_learner(self.plain_profiles, self.settings.time_zone)

    @_table_projection("dim_learner")
    def learner_segments(self) -> DataFrame:
        """Learners without the exclusion flag."""
        profiles = contacts.with_cadre(self.contact_details, self.input("cadre_map"))
        return contacts.dim_learner(profiles, self.settings.time_zone)

    # Messages

    def attributed(self, df: DataFrame) -> DataFrame:
        """Look up ``contact_id`` by phone and apply any exclusions, unless the column is already present.

        Plans defer this step as long as possible to minimize the number of rows joined.
        """
        if "contact_id" in df.columns:
            return df
        if self.settings.apply_exclusions:
            return messages.attribute_and_drop_excluded(df, self.phone_directory)
        return messages.attributed(df, self.phone_owners)

    @_table
    def typed_messages(self) -> DataFrame:
        latest_df = self.stored("latest_messages")
        if latest_df is None:
            envelopes = staging.deduplicate_envelopes(
                staging.select_message_envelopes(self.input("messages"))
            )
        else:
            envelopes = staging.select_message_envelopes(latest_df)
        typed_df = messages.typed_messages(
            messages.with_user_key(envelopes), self.settings.time_zone
        )
        return self.attributed(typed_df) if self.settings.apply_exclusions else typed_df

    @_table
    def message_events(self) -> DataFrame:
        return messages.message_events(self.attributed(self.typed_messages))

    @_table_projection("message_events")
    def phone_messages(self) -> DataFrame:
        """Message events, possibly without ``contact_id``."""
        return self.typed_messages

    @_table
    def message_status(self) -> DataFrame:
        latest_df = self.stored("latest_statuses")
        if latest_df is None:
            updates = staging.deduplicate_status_updates(
                staging.select_status_updates(self.input("message_statuses"))
            )
        else:
            updates = staging.select_status_updates(latest_df)
        return messages.message_status(updates)

    @_table
    def deliveries(self) -> DataFrame:
        return messages.join_delivery_status(self.phone_messages, self.message_status)

    @_table_projection("reply_sessions")
    def phone_sessions(self) -> DataFrame:
        """Reply sessions, possibly without ``contact_id``."""
        return messages.match_replies(self.phone_messages)

    @_table
    def reply_sessions(self) -> DataFrame:
        return messages.reply_sessions(
            self.attributed(messages.match_replies(self.phone_messages))
        )

    @_table
    def timely_sessions(self) -> DataFrame:
        return messages.filter_within_reply_window(
            self.phone_sessions, self.settings.reply_window_seconds
        )

    @_table
    def session_latency(self) -> DataFrame:
        return messages.session_latency(
            self.reply_sessions, self.settings.reply_window_seconds
        )

    @_table
    def message_daily_fact(self) -> DataFrame:
        group_key = (
            "contact_id" if "contact_id" in self.deliveries.columns else "user_key"
        )
        counts = messages.count_messages(self.deliveries, group_key, "day")
        return messages.message_daily_fact(self.attributed(counts))

    @_table_projection("message_daily_fact")
    def outbound_counts(self) -> DataFrame:
        """Daily outbound delivery counts, which need no contact join."""
        return messages.count_messages(
            self.deliveries.filter(messages.is_outbound()), "day"
        )

    @_table
    def daily_kpis(self) -> DataFrame:
        first_days = answers.get_first_answer_days(
            self.answer_activity, self.settings.time_zone
        )
        return kpis.daily_kpis(
            first_days, self.outbound_counts, self.timely_sessions, self.calendar
        )

    @_table
    def kpis_daily_mart(self) -> DataFrame:
        return kpis.kpis_daily_mart(self.daily_kpis)

    # Answers

    @_table
    def answer_tuples(self) -> DataFrame:
        return answers.answer_tuples(
            repartition_if_small(self.input("flow_results_responses"))
        )

    def _answers_through(self, last_field: str) -> DataFrame:
        responses = answers.flow_responses(
            answers.select_answer_versions(self.answer_tuples, last_field)
        )
        if self.settings.apply_exclusions:
            return answers.drop_excluded_contacts(responses, self.flagged_profiles)
        return responses

    @_table
    def flow_responses(self) -> DataFrame:
        return self._answers_through("answer_value")

    @_table_projection("flow_responses")
    def answer_activity(self) -> DataFrame:
        """The contact, flow and timestamp of each answer."""
        return self._answers_through("contact_id")

    @_table_projection("flow_responses")
    def answered_questions(self) -> DataFrame:
        """Answers without their values."""
        return self._answers_through("question_key")

    @_table
    def enrollment_fact(self) -> DataFrame:
        return answers.enrollment_fact(self.answer_activity, self.settings.time_zone)

    @_table_projection("enrollment_fact")
    def enrollment_beside_lessons(self) -> DataFrame:
        """Enrollment built on the same answer plan as lessons, so a job that needs both parses pages once."""
        return answers.enrollment_fact(self.answered_questions, self.settings.time_zone)

    # Learning

    @_table
    def package_classification(self) -> DataFrame:
        return curriculum.package_classification(
            self.latest_packages, self.input("title_rules")
        )

    @_table
    def package_labels(self) -> DataFrame:
        """The package classification for joining to answers, broadcast if small."""
        return broadcast_if_small(
            self.package_classification, self.input("flow_results_packages")
        )

    @_table
    def module_responses(self) -> DataFrame:
        return curriculum.module_responses(self.flow_responses, self.package_labels)

    @_table_projection("module_responses")
    def module_questions(self) -> DataFrame:
        """Curriculum answers without their values."""
        return curriculum.module_responses(self.answered_questions, self.package_labels)

    @_table
    def lesson_completion(self) -> DataFrame:
        return lessons.lesson_completion(self.module_questions, self.settings.time_zone)

    @_table_projection("lesson_completion")
    def lessons_beside_scores(self) -> DataFrame:
        """Lesson completion built on the same answer plan as grading, so a job that needs both parses pages once."""
        return lessons.lesson_completion(self.module_responses, self.settings.time_zone)

    @_table
    def contact_module_progress(self) -> DataFrame:
        return lessons.contact_module_progress(self.lesson_completion)

    @_table
    def learner_lesson_completion(self) -> DataFrame:
        lesson_map = self.input("mini_module_map")
        return lessons.learner_lesson_completion(self.lesson_completion, lesson_map)

    @_table
    def module_progression(self) -> DataFrame:
        return lessons.module_progression(
            lessons.compute_pooled_progress(self.module_questions)
        )

    @_table
    def module_completion(self) -> DataFrame:
        return curves.module_completion(self.lesson_completion, self.calendar)

    @_table
    def lesson_completion_curve(self) -> DataFrame:
        lesson_map = self.input("mini_module_map")
        return curves.lesson_completion_curve(
            self.lesson_completion, lesson_map, self.calendar
        )

    @_table
    def dim_module(self) -> DataFrame:
        return curriculum.dim_module(
            self.lesson_completion, self.input("mini_module_map")
        )

    # Calendars

    @_table
    def build_day(self) -> DataFrame:
        if self.settings.build_date is None:
            return calendars.get_latest_sync_day(
                self.input("messages"), self.settings.time_zone
            )
        single_row_df = self.spark.range(1, numPartitions=1)
        return single_row_df.select(lit(self.settings.build_date).alias("build_date"))

    @_table
    def dim_date(self) -> DataFrame:
        return calendars.dim_date(self.settings.calendar_start, self.build_day)

    @_table
    def dim_month(self) -> DataFrame:
        return calendars.dim_month(self.settings.calendar_start, self.build_day)

    # Identity

    @_table
    def phone_registry(self) -> DataFrame:
        return registry.phone_registry(
            self.input("programme_users"), self.input("phone_captures")
        )

    @_table
    def current_phone(self) -> DataFrame:
        return registry.current_phone(
            self.input("programme_users"), self.phone_registry
        )

    @_table
    def resolve_identity(self) -> DataFrame:
        return linkage.resolve_identity(self.contact_phones, self.phone_registry)
