"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.files import HadoopFileSystem, OwnFolder

# The default Snappy codec compresses ids, timestamps and hashes poorly. Parquet v2 delta-encodes ascending values.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "6",
    "parquet.writer.version": "v2",
}


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that is removed when the application ends."""
    folder = _create_folder(spark, label)
    folder.remove_at_exit()
    return folder.location


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table with the given Parquet ``options`` and read it back.

    This truncates the lineage and gives downstream plans column pruning and accurate size statistics.
    """
    return _write_and_read_back(
        create_scratch_folder(rows.sparkSession, "rows"), rows, options
    )


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit so long-running streams do not accumulate files."""
    folder = _create_folder(rows.sparkSession, "rows")
    try:
        yield _write_and_read_back(folder.location, rows)
    finally:
        folder.remove()


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, F.expr("count(*) AS rows"))),
        observation.get["rows"],
    )


def _write_and_read_back(
    folder: str, rows: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    rows.write.options(**options or {}).parquet(f"{folder}/data")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/data")


def _create_folder(spark: SparkSession, label: str) -> OwnFolder:
    root = _get_checkpoint_root(spark)
    return HadoopFileSystem(spark, root).new_folder(root, label)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
