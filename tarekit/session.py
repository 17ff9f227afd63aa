"""Session helpers: UTC clock, a shared checkpoint folder, stored intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """All warehouse times are UTC; pin the session zone so conversions between
    instants and wall-clock times are exact."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def write_partitions_unsorted(spark: SparkSession, files: int = 16) -> SparkSession:
    """Let a task keep up to ``files`` partition folders open while it writes.
    Otherwise it sorts all its rows by folder first, which spills whole rows to
    disk once they outgrow memory. Rows of further folders are still sorted."""
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(files))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster ``spark.checkpoint.dir`` (or the context's checkpoint folder)
    must point at shared storage; without it this raises an error, as executors
    don't see one another's local folders. Only a local session without a
    setting, as in tests, gets a fresh local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tarekit-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and continue from
    there, so a lost executor never forces a replay of the whole chain."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str = "stored", codec: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it
    back. Like :func:`cut_lineage`, but later readers still prune columns and
    push filters down. ``codec`` is the session's unless given."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)
