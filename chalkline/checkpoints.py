"""Intermediate results, kept in the folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from chalkline.sources.files import temporary_folder

CODEC = "zstd"
"""Parquet compression codec. Hashes and ids take about twice the space with Spark's default."""


def _shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="chalkline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_checkpoint_path(spark: SparkSession, purpose: str) -> str:
    """Name an unused folder under ``spark.checkpoint.dir``."""
    return f"{_shared_folder(spark).rstrip('/')}/chalkline-{purpose}-{uuid.uuid4().hex}"


def temp_directory(spark: SparkSession) -> AbstractContextManager[str]:
    """Make a folder under ``spark.checkpoint.dir`` for tables that nothing reads after the ``with`` block."""
    return temporary_folder(spark, _shared_folder(spark))


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    _shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet on shared storage, giving Spark accurate size statistics."""
    path = new_checkpoint_path(rows.sparkSession, purpose)
    rows.write.parquet(path, compression=CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
