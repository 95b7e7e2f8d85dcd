"""Versioned Parquet tables with full or per-partition overwrites and snapshot isolation for readers.

Each write goes to a new directory and is committed by creating a JSON manifest of the table's directories,
so an interrupted job leaves the previous version intact. The listed directories contain exactly the
current rows. Files are never deleted: :meth:`StoredTable.superseded_folders` lists what the storage
retention policy can remove. Each table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, trunc, when
from pyspark.sql.types import BooleanType, StructType

from chalkline.checkpoints import CODEC
from chalkline.errors import MissingTableError
from chalkline.functions.times import local_date
from chalkline.operators.changes import find_changed_rows
from chalkline.operators.frames import join_skew_safe, semi_join_null_safe, union_all
from chalkline.operators.latest import latest_per_key, build_version_struct
from chalkline.operators.sieve import split_by_key_bitmap
from chalkline.operators.sizing import should_compact
from chalkline.sources import files

KEPT = "_kept"
"""Flag column of a change set: true for a row to upsert, false for a row to delete."""

_PERIOD = "stored_period"
_UNDATED = "undated"
_WHOLE = "whole"
# Dates outside this range go to the undated partition, so outliers cannot create millions of directories.
_PLAUSIBLE_DATE_RANGE = (date(2000, 1, 1), date(2099, 12, 31))
# Once the key count reaches this fraction of the row count, partition pruning costs more than a full scan.
_LARGE_FRACTION = 1 / 8


class PartitionLayout(NamedTuple):
    """Partitioning by UTC ``grain`` (day, week or month) of a date or timestamp SQL expression."""

    dated_by: str
    grain: str = "day"

    def period(self, rows: DataFrame) -> Column:
        """Return an expression for each row's partition value."""
        value = expr(self.dated_by)
        day = value if rows.select(value).dtypes[0][1] == "date" else local_date(value)
        period_start = day if self.grain == "day" else trunc(day, self.grain)
        return when(
            day.between(*_PLAUSIBLE_DATE_RANGE), period_start.cast("string")
        ).otherwise(_UNDATED)

    def periods(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``."""
        return {
            partition
            for (partition,) in rows.select(self.period(rows)).distinct().collect()
        }


@dataclass(frozen=True)
class _Version:
    """A table version's manifest: each partition's directory and, for an update, its change log."""

    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    layout: Sequence[str] = ()
    folders: dict[str, str] = field(default_factory=dict)
    batch: str | None = None
    changes: str | None = None
    notes: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """A versioned table at ``path``. Updates require a ``key`` and rewrite the affected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        layout: PartitionLayout | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = tuple(key)
        self.layout = layout
        self._seen = _Version()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().number > 0

    def notes(self) -> dict[str, Any]:
        """Return the metadata committed with the data, such as a sync cursor."""
        return dict(self._current().notes)

    def folders(self) -> list[str]:
        """List the current version's data directories, which any Parquet reader can open."""
        return self._paths(self._required().folders.values())

    def superseded_folders(self) -> list[str]:
        """List the directories left over from earlier versions and uncommitted writes."""
        version = self._current()
        in_use = {*version.folders.values(), version.changes}
        parent_dirs = {
            name.partition("/")[0] for name in version.folders.values() if "/" in name
        }
        write_dirs = files.list_names(self.spark, self.path)
        names = [
            name for name in write_dirs if int(name.partition("-")[0]) <= version.number
        ]
        for parent in sorted(parent_dirs):
            names += [
                f"{parent}/{name}"
                for name in files.list_names(self.spark, f"{self.path}/{parent}")
            ]
        return self._paths(
            name for name in names if name not in in_use and name not in parent_dirs
        )

    def read(self) -> DataFrame:
        """Read a snapshot of the current version, unaffected by later writes."""
        return self._read_periods(self._required().folders)

    def read_days(self, dates_df: DataFrame) -> DataFrame:
        """Read the partitions covering the UTC dates or timestamps in the single-column ``dates_df``."""
        if not self._has_own_layout():
            return self.read()
        return self._read_periods(
            PartitionLayout(dates_df.columns[0], self.layout.grain).periods(dates_df)
        )

    def matching(self, keys: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys`` on all of its columns, reading only partitions with a match.

        If ``keys`` lacks the date column, the partitions are found by scanning only the join keys and date.
        """
        if not self._has_own_layout():
            return semi_join_null_safe(self.read(), keys)
        dated_df = (
            keys
            if self.layout.dated_by in keys.columns
            else semi_join_null_safe(self.read(), keys)
        )
        return semi_join_null_safe(
            self._read_periods(self.layout.periods(dated_df)), keys
        )

    def around(self, keys: DataFrame) -> DataFrame:
        """Read a superset of :meth:`matching` that may include all rows of other keys, to avoid shuffles."""
        if keys.count() < _LARGE_FRACTION * self.read().count():
            return self.matching(keys)
        return split_by_key_bitmap(self.read(), keys).possible

    def last_batch(self) -> str | None:
        """Return the batch ID of the last write, if any."""
        return self._current().batch

    def last_changes(self) -> DataFrame | None:
        """Return the change set of the last write, or None if it was a full overwrite."""
        version = self._required()
        schema = StructType.fromJson(version.schema).add(KEPT, BooleanType())
        return (
            None if version.changes is None else self._scan(schema, [version.changes])
        )

    def replace(
        self,
        rows: DataFrame,
        audit: Callable[[DataFrame], None] | None = None,
        batch: str | None = None,
        **notes: Any,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written data.

        ``audit`` runs on the written data before it is visible to readers, and can raise to abort the commit.
        """
        folders = self._write(rows)
        written_df = self._scan(rows.schema, folders.values())
        if audit is not None:
            audit(written_df)
        self._commit(
            notes, **self._described(rows), folders=folders, batch=batch, changes=None
        )
        return written_df

    def annotate(self, **notes: Any) -> None:
        """Commit metadata without changing the table's data."""
        self._required()
        self._commit(notes)

    def update(
        self,
        changes: DataFrame,
        batch: str | None = None,
        *,
        lists_displaced: bool = False,
        **notes: Any,
    ) -> DataFrame:
        """Upsert or delete rows according to :data:`KEPT`, and return the persisted change set.

        If a key has both, the upsert takes precedence. A row whose date changes needs a delete with its old
        date. If ``batch`` matches the last update, as when a stream replays a batch after a restart, nothing
        is written and that update's changes are returned. Set ``lists_displaced`` only if ``changes`` has a
        delete for every row being replaced, so upserted keys can be left out of the anti join.
        """
        if self._has_applied(batch):
            return self.last_changes()
        changelog_dir = self._new_folder()
        changes = self._set_down(changes, changelog_dir)
        rows = changes.filter(KEPT).drop(KEPT)
        passthrough_df = None
        unaffected = {}
        if self.exists():
            folders = self._current().folders
            affected = (
                self.layout.periods(changes) if self._has_own_layout() else folders
            )
            unaffected = {
                period: folder
                for period, folder in folders.items()
                if period not in affected
            }
            delete_keys = (
                changes.filter(f"NOT {KEPT}") if lists_displaced else changes
            ).select(*self.key)
            existing_df = self._read_periods(affected)
            if self._has_own_layout() and not should_compact(
                existing_df, len(folders) - len(unaffected)
            ):
                existing_df, passthrough_df = split_by_key_bitmap(
                    existing_df, delete_keys
                )
            rows = rows.unionByName(
                join_skew_safe(existing_df, delete_keys, *self.key, how="anti")
            )
        folders = unaffected | self._write(rows, passthrough_df)
        self._commit(
            notes,
            **self._described(rows),
            folders=folders,
            batch=batch,
            changes=changelog_dir,
        )
        return changes

    def revise(
        self, old: DataFrame, new: DataFrame, batch: str | None = None, **notes: Any
    ) -> DataFrame:
        """Apply the diff between the stored rows ``old`` and ``new``, and return it as a change set."""
        return self.update(
            self._as_changes(find_changed_rows(old, new, self.key), new.columns),
            batch,
            **notes,
        )

    def upsert(
        self,
        rows: DataFrame,
        batch: str | None = None,
        *,
        instead_of: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` by key, and delete any keys in ``instead_of`` that have no replacement row."""
        if not self.exists():
            self.replace(rows, batch=batch)
        elif not self._has_applied(batch):
            rows = self.set_aside(rows)
            keys = rows.select(*self.key)
            if instead_of is not None:
                keys = keys.union(instead_of.select(*self.key))
            self.revise(self.matching(keys), rows, batch)

    def set_aside(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in a staging directory that shares the table's permissions and retention."""
        return self._set_down(rows, self._new_folder())

    def _as_changes(self, diff_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Convert each key's ``old`` struct to a delete and its ``new`` struct to an upsert."""
        fields = (
            f"`{name}`" if name in self.key else f"_row.`{name}`" for name in columns
        )
        return (
            diff_df.selectExpr(
                *self.key, "posexplode(array(old, new)) AS (_side, _row)"
            )
            .filter("_row IS NOT NULL")
            .selectExpr(*fields, f"_side = 1 AS {KEPT}")
        )

    def _has_applied(self, batch: str | None) -> bool:
        return batch is not None and batch == self.last_batch()

    def _has_own_layout(self) -> bool:
        """Return whether the stored layout matches ``self.layout``. If not, the next update migrates it."""
        return tuple(self._required().layout) == self.layout

    def _marker(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:010d}.json"

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.path}/{name}" for name in folders]

    def _current(self) -> _Version:
        """Find the latest version by exponential search over the consecutively numbered manifests.

        This avoids listing the directory, where a stream can accumulate a very large number of files.
        """

        def is_missing(offset: int) -> bool:
            return not files.exists(
                self.spark, self._marker(self._seen.number + offset)
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if latest_offset := bisect_left(range(1, upper_bound), True, key=is_missing):
            manifest_json = files.read_text(
                self.spark, self._marker(self._seen.number + latest_offset)
            )
            self._seen = _Version(**json.loads(manifest_json))
        return self._seen

    def _required(self) -> _Version:
        if not self.exists():
            raise MissingTableError(f"no table is stored at {self.path}")
        return self._seen

    def _read_periods(self, periods: Collection[str]) -> DataFrame:
        version = self._required()
        folders = (
            folder for period, folder in version.folders.items() if period in periods
        )
        return self._scan(StructType.fromJson(version.schema), folders)

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*self._paths(folders))

    def _admit(self, rows: DataFrame) -> None:
        """Validate ``rows`` before a write. A no-op by default; subclasses raise to reject the write."""

    def _new_folder(self) -> str:
        return f"{self._current().number + 1:010d}-{uuid.uuid4().hex[:12]}"

    def _set_down(self, rows: DataFrame, folder: str) -> DataFrame:
        """Materialize a batch to Parquet, so Spark knows its size and can broadcast a small set of keys."""
        self._admit(rows)
        rows.write.parquet(f"{self.path}/{folder}", compression=CODEC)
        return self._scan(rows.schema, [folder])

    def _write(
        self, rows: DataFrame, passthrough_df: DataFrame | None = None
    ) -> dict[str, str]:
        """Write ``rows`` to a new directory and return each partition's path relative to the table.

        ``passthrough_df`` is read directly from existing partitions, so it is written without a shuffle.
        """
        self._admit(rows)
        folder = self._new_folder()
        path = f"{self.path}/{folder}"
        if self.layout is None:
            rows.write.parquet(path, compression=CODEC)
            return {_WHOLE: folder}
        # Rebalance so that small partitions get one file and large ones are split across several.
        output_df = rows.withColumn(_PERIOD, self.layout.period(rows)).hint(
            "rebalance", _PERIOD
        )
        output_df.write.partitionBy(_PERIOD).parquet(path, compression=CODEC)
        if passthrough_df is not None:
            passthrough_df = rows.limit(0).unionByName(passthrough_df)
            output_df = passthrough_df.withColumn(
                _PERIOD, self.layout.period(passthrough_df)
            )
            output_df.write.partitionBy(_PERIOD).parquet(
                path, "append", compression=CODEC
            )
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in files.list_names(self.spark, path)
        }

    def _described(self, rows: DataFrame) -> dict[str, Any]:
        return {"schema": rows.schema.jsonValue(), "layout": tuple(self.layout or ())}

    def _commit(self, notes: dict[str, Any], **manifest_fields: Any) -> None:
        previous = self._seen
        version = replace(
            previous,
            number=previous.number + 1,
            notes=previous.notes | notes,
            **manifest_fields,
        )
        files.create_text(
            self.spark, self._marker(version.number), json.dumps(asdict(version))
        )
        self._seen = version


class LatestTable(StoredTable):
    """A stored table that keeps the latest record per key, partitioned by the first ``order_by`` column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order_by: Sequence[str],
        grain: str = "day",
    ) -> None:
        super().__init__(spark, path, key, PartitionLayout(order_by[0], grain))
        self.newest = tuple(order_by)

    def merge(self, rows: DataFrame, batch: str | None = None) -> DataFrame:
        """Merge ``rows``, ignoring duplicate and stale ones, and return the :meth:`improvements` applied."""
        if self._has_applied(batch):
            return self.last_changes()
        return self.update(self.improvements(rows), batch, lists_displaced=True)

    def improvements(self, rows: DataFrame) -> DataFrame:
        """Return the change set that merging ``rows`` would produce.

        Each changed key has its new row with :data:`KEPT` set to true. If the key already exists, the
        replaced row is also included with the flag set to false.
        """
        if not self.exists():
            return latest_per_key(rows, self.key, self.newest).withColumn(
                KEPT, lit(True)
            )
        staged_df = self.set_aside(rows)
        version_struct = build_version_struct(rows.columns, self.key, self.newest)
        existing_df = self.around(staged_df.select(*self.key)).select(
            *self.key, version_struct.alias("old")
        )
        version_pairs = (
            union_all(
                [staged_df.select(*self.key, version_struct.alias("new")), existing_df]
            )
            .groupBy(*self.key)
            .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        )
        return self._as_changes(
            version_pairs.filter("old IS NULL OR new > old"), rows.columns
        )
