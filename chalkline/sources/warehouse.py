"""The output warehouse, which separates restricted tables from reporting tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkline.checkpoints import new_checkpoint_path
from chalkline.errors import PrivacyError
from chalkline.sources.store import LatestTable, PartitionLayout, StoredTable

# PII columns: phone numbers, account IDs, personal names, contact UUIDs and raw payloads.
IDENTIFYING_COLUMNS = frozenset(
    {
        "details",
        "from_phone",
        "given_name",
        "meta_id",
        "name",
        "phone",
        "phone_key",
        "phone_number",
        "previous_number",
        "profile_name",
        "recipient_id",
        "to_phone",
        "user_key",
        "uuid",
    }
)


class _ReportingTable(StoredTable):
    """A stored table that rejects writes containing PII columns."""

    def _admit(self, rows: DataFrame) -> None:
        pii_columns = sorted(IDENTIFYING_COLUMNS.intersection(rows.columns))
        if pii_columns:
            raise PrivacyError(f"{self.path} would expose: {', '.join(pii_columns)}")


class Warehouse:
    """Tables under ``<root>/restricted`` and ``<root>/reporting``, allowing per-directory access control.

    ``root`` defaults to a new directory under ``spark.checkpoint.dir``. A table opened with a date or
    timestamp expression as ``partition_by`` is partitioned at the warehouse's ``grain``.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, grain: str = "day"
    ) -> None:
        self.spark = spark
        self.root = root or new_checkpoint_path(spark, "warehouse")
        self.grain = grain

    def restricted(
        self, name: str, key: Sequence[str] = (), partition_by: str | None = None
    ) -> StoredTable:
        """Open a table that may contain PII."""
        return StoredTable(
            self.spark,
            f"{self.root}/restricted/{name}",
            key,
            self._layout(partition_by),
        )

    def reporting(
        self, name: str, key: Sequence[str] = (), partition_by: str | None = None
    ) -> StoredTable:
        """Open a table for dashboards. Writing a PII column to it raises ``PrivacyError``."""
        return _ReportingTable(
            self.spark, f"{self.root}/reporting/{name}", key, self._layout(partition_by)
        )

    def latest(
        self, name: str, key: Sequence[str], order_by: Sequence[str]
    ) -> LatestTable:
        """Open a restricted table that keeps the latest version of each raw record."""
        return LatestTable(
            self.spark, f"{self.root}/restricted/{name}", key, order_by, self.grain
        )

    def _layout(self, partition_by: str | None) -> PartitionLayout | None:
        return (
            None if partition_by is None else PartitionLayout(partition_by, self.grain)
        )

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint path, which is restricted because state may contain phone numbers."""
        return f"{self.root}/restricted/checkpoints/{name}"
