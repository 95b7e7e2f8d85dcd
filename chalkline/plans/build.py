"""Warehouse build jobs: full rebuilds, quality-gated builds and downstream refreshes.

Each table is replaced atomically and depends only on the inputs, so an interrupted job can
safely be rerun.
"""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame

from chalkline.concurrency import wrap_thread_target, run_concurrently
from chalkline.errors import QualityGateError
from chalkline.identity.linkage import linkage_coverage
from chalkline.identity.registry import verify_one_active_number
from chalkline.operators.frames import create_run_summary
from chalkline.plans.catalog import CHAT_INPUTS, CHAT_TABLES, get_parent_tables
from chalkline.plans.data_tests import ERROR, WARN, run_checks
from chalkline.plans.programme import Programme

Result = TypeVar("Result")

PASSED = "passed"
WARNED = "warned"
FAILED = "failed"
SKIPPED = "skipped"

BUILD_OUTCOMES = "build_outcomes"
"""The table that records the last quality-gated build. Its ``run_failed`` metadata holds the overall status."""


class _QualityGateResult(NamedTuple):
    outcome: str
    error_failures: int | None


def _run_in_dependency_order(
    programme: Programme,
    table_names: Iterable[str],
    task: Callable[[str, list[Result]], Result],
) -> dict[str, Result]:
    """Run ``task`` for each table as soon as the results of its parents are available."""
    futures: dict[str, Future] = {}

    def run_when_ready(name: str, parents: Sequence[Future]) -> Result:
        if (rollup_source := CHAT_TABLES[name].sums_up) in futures:
            futures[rollup_source].result()
        return task(name, [parent.result() for parent in parents])

    with ThreadPoolExecutor(len(CHAT_TABLES)) as pool:
        for name in table_names:
            parents = get_parent_tables(name, programme.settings.apply_exclusions)
            parent_futures = [
                futures[parent] for parent in parents if parent in futures
            ]
            futures[name] = pool.submit(
                wrap_thread_target(programme.spark, run_when_ready),
                name,
                parent_futures,
            )
    return {name: future.result() for name, future in futures.items()}


def publish_all(
    programme: Programme, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Publish the tables, which must be in topological order, and return the stored DataFrames by name."""
    return _run_in_dependency_order(
        programme, table_names, lambda name, _: programme.publish(name)
    )


def validate_inputs(programme: Programme, input_names: Iterable[str]) -> None:
    """Fail on a missing input table or column before anything is written."""
    run_concurrently(programme.spark, programme.input, input_names)


def build_warehouse(programme: Programme) -> DataFrame:
    """Rebuild every chat table and return a summary of the stored row counts."""
    validate_inputs(programme, CHAT_INPUTS)
    published = publish_all(programme, CHAT_TABLES)
    row_counts = run_concurrently(
        programme.spark, lambda name: published[name].count(), published
    )
    summary_rows = [
        (name, CHAT_TABLES[name].restricted, row_count)
        for name, row_count in row_counts.items()
    ]
    return create_run_summary(
        programme.spark,
        summary_rows,
        "table_name string, restricted boolean, row_count long",
    )


def _publish_and_test(programme: Programme, table_name: str) -> _QualityGateResult:
    """Publish a table with ``passed_gate=False``, then set the flag to true if no check reports an error."""
    programme.publish(table_name, passed_gate=False)
    results = run_checks(programme, [table_name])
    check_outcomes = {result.outcome for result in results}
    outcome = (
        FAILED
        if ERROR in check_outcomes
        else WARNED if WARN in check_outcomes else PASSED
    )
    if outcome != FAILED:
        CHAT_TABLES[table_name].stored_in(programme.warehouse).annotate(
            passed_gate=True
        )
    return _QualityGateResult(
        outcome, sum(r.failures or 0 for r in results if r.severity == ERROR)
    )


def build_with_quality_gates(programme: Programme) -> DataFrame:
    """Build and test tables in dependency order, skipping those downstream of a failure.

    A failed table is still stored so that its failing rows can be inspected, but no later job builds on
    it. A skipped table keeps its previous version. Warnings do not block the build. The outcomes are
    written to :data:`BUILD_OUTCOMES`.
    """

    def build_and_test(
        name: str, parent_results: list[_QualityGateResult]
    ) -> _QualityGateResult:
        if any(parent.outcome in (FAILED, SKIPPED) for parent in parent_results):
            return _QualityGateResult(SKIPPED, None)
        return _publish_and_test(programme, name)

    validate_inputs(programme, CHAT_INPUTS)
    gate_results = _run_in_dependency_order(programme, CHAT_TABLES, build_and_test)
    summary_rows = [(name, *result) for name, result in gate_results.items()]
    report = create_run_summary(
        programme.spark,
        summary_rows,
        "table_name string, outcome string, error_failures long",
    )
    run_failed = any(result.outcome == FAILED for result in gate_results.values())
    return programme.warehouse.reporting(BUILD_OUTCOMES).replace(
        report, run_failed=run_failed
    )


def refresh_with_downstream(
    programme: Programme, table_name: str
) -> dict[str, DataFrame]:
    """Rebuild a table and all its downstream tables from their stored parents.

    Missing parents are built first, and no other table is modified. Nothing is built downstream of a
    table that failed its quality gate, and tables previously built with a quality gate are retested.
    """
    parents = {
        name: get_parent_tables(name, programme.settings.apply_exclusions)
        for name in CHAT_TABLES
    }
    targets = [table_name]
    for name in CHAT_TABLES:
        if set(parents[name]).intersection(targets):
            targets.append(name)
    required_parents = {
        parent for name in targets for parent in parents[name]
    }.difference(targets)
    upstream = set(required_parents)
    for name in reversed(CHAT_TABLES):
        if name in upstream:
            programme.require_open_gate(name)
            upstream.update(parents[name])

    def rebuild(name: str, _: list[DataFrame]) -> DataFrame:
        if (
            CHAT_TABLES[name].stored_in(programme.warehouse).notes().get("passed_gate")
            is None
        ):
            return programme.publish(name)
        if _publish_and_test(programme, name).outcome == FAILED:
            raise QualityGateError(
                f"{name} fails its data tests, so the tables below it were not refreshed"
            )
        return programme.stored(name)

    missing_parents = [
        name
        for name in CHAT_TABLES
        if name in required_parents and not programme.adopt(name)
    ]
    publish_all(programme, missing_parents)
    return _run_in_dependency_order(programme, targets, rebuild)


def build_linkage(programme: Programme) -> DataFrame:
    """Publish the phone registry, identity links and current phone numbers, and return linkage coverage.

    The registry is not published if it violates the constraint of one active number per user.
    """
    validate_inputs(programme, ("programme_users", "phone_captures", "contacts"))
    registry = programme.publish("phone_registry", audit=verify_one_active_number)
    published = run_concurrently(
        programme.spark, programme.publish, ("resolve_identity", "current_phone")
    )
    return linkage_coverage(
        programme.input("programme_users"), registry, published["resolve_identity"]
    )
