"""Parquet warehouse under one root: ``<root>/<layer>/<table>``.

Plain Parquet has no transactional merge, so two table kinds are used:

* **append tables** (bronze readings and rejects): one Parquet folder that
  only ever receives new files;
* **versioned tables** (silver and gold): each rewrite goes to a new
  ``version-NNNNNN`` folder and becomes visible once its ``_SUCCESS`` marker
  is written; readers take the newest finished version. Appends that only
  insert new keys go into the current version. Nothing is ever deleted, so a
  failed write leaves the previous version intact; pruning old versions is an
  operator's decision.

On a cluster with a transactional table format, ``MERGE INTO`` replaces the
version folders; the merge logic in :mod:`tarekit.operators.incremental`
stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tarekit import config

LAYERS = ("bronze", "silver", "gold")
_VERSION_PREFIX = "version-"

# Bytes a bronze row takes on disk after Parquet encoding, used to size files.
BRONZE_BYTES_PER_ROW_ESTIMATE = 84

# Reading ids are random hex text, which only an entropy coder makes smaller.
CODEC = "zstd"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system -----------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs_path(path)
        return bool(fs.exists(p))

    def _mkdirs(self, path: str) -> None:
        p, fs = self._fs_path(path)
        fs.mkdirs(p)

    def _children(self, path: str) -> list[str]:
        p, fs = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    # -- layout ----------------------------------------------------------
    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def create_layers(self, tables: dict[tuple[str, str], T.StructType] | None = None) -> None:
        """Create the layer folders and, for the given append tables, an empty
        table with the declared schema when absent."""
        for layer in LAYERS:
            self._mkdirs(f"{self.root}/{layer}")
        for (layer, table), schema in (tables or {}).items():
            if not self._exists(self.path(layer, table)):
                self.spark.createDataFrame([], schema).write.mode("append").parquet(self.path(layer, table))

    def create_folder(self, layer: str, table: str, child: str = "") -> None:
        self._mkdirs(f"{self.path(layer, table)}/{child}".rstrip("/"))

    def partition_numbers(self, layer: str, table: str, column: str) -> list[int]:
        """Values of a numeric partition column, from the folder names."""
        prefix = f"{column}="
        return [int(n[len(prefix):]) for n in self._children(self.path(layer, table)) if n.startswith(prefix)]

    # -- append tables -----------------------------------------------------
    def read_append(self, layer: str, table: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(layer, table))

    def append(self, df: DataFrame, layer: str, table: str,
               target_file_bytes: int = config.TARGET_FILE_BYTES, partition_by: tuple[str, ...] = ()) -> None:
        rows_per_file = max(1, target_file_bytes // BRONZE_BYTES_PER_ROW_ESTIMATE)
        writer = df.write.mode("append").option("maxRecordsPerFile", rows_per_file).option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, table))

    # -- versioned tables --------------------------------------------------
    def _versions(self, layer: str, table: str) -> list[str]:
        base = self.path(layer, table)
        names = sorted(n for n in self._children(base) if n.startswith(_VERSION_PREFIX))
        return [n for n in names if self._exists(f"{base}/{n}/_SUCCESS")]

    def has_table(self, layer: str, table: str) -> bool:
        return bool(self._versions(layer, table))

    def current_version_path(self, layer: str, table: str) -> str | None:
        versions = self._versions(layer, table)
        return f"{self.path(layer, table)}/{versions[-1]}" if versions else None

    def read(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.current_version_path(layer, table)
        if path is None:
            raise FileNotFoundError(f"{layer}.{table} has no finished version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def write_version(self, df: DataFrame, layer: str, table: str,
                      partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as the next version and return it read back, so later
        steps start from storage rather than from ``df``'s lineage."""
        base = self.path(layer, table)
        existing = sorted(n for n in self._children(base) if n.startswith(_VERSION_PREFIX))
        seq = int(existing[-1][len(_VERSION_PREFIX):]) + 1 if existing else 1
        path = f"{base}/{_VERSION_PREFIX}{seq:06d}"
        writer = df.write.mode("errorifexists").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def materialize(self, df: DataFrame, layer: str, table: str, kind: str = "table") -> DataFrame:
        """Publish a model: ``view`` registers a temporary view named
        ``<layer>_<table>`` (recomputed on every read); ``table`` writes a
        new version and returns it read back."""
        if kind == "view":
            df.createOrReplaceTempView(f"{layer}_{table}")
            return df
        if kind == "table":
            return self.write_version(df, layer, table)
        raise ValueError(f"unknown kind {kind!r}")

    def upsert_version(self, delta: DataFrame, layer: str, table: str, keys: list[str],
                       partition_by: tuple[str, ...] = (), replaced: DataFrame | None = None) -> DataFrame:
        """Merge ``delta`` (one row per key) into the table by key. Stored rows
        whose key occurs in ``replaced`` (by default ``delta``) go.

        When no key of ``delta`` is stored yet, which is the normal case for
        append-mostly tables such as the fact, the rows are appended to the
        current version and nothing else is rewritten; only a delta that
        replaces stored keys writes a new version. Checking for overlap
        moves just the keys, and the overlap, which is usually small, is all
        that the stored rows are joined with. ``delta`` is read up to three
        times."""
        from tarekit.operators.incremental import merge_by_key
        from tarekit.session import stored as store

        if not self.has_table(layer, table):
            return self.write_version(delta, layer, table, partition_by)
        stored = self.read(layer, table)
        delta = delta.select(*stored.columns)
        gone = (delta if replaced is None else replaced).select(*keys)
        stored_keys = stored.select(*keys)
        cond = None
        for k in keys:
            c = gone[k].eqNullSafe(stored_keys[k])
            cond = c if cond is None else cond & c
        overlap = store(stored_keys.join(gone, cond, "left_semi"), "overlap", CODEC)
        if overlap.isEmpty():
            if not delta.isEmpty():
                self.append_to_version(delta, layer, table, partition_by)
            return self.read(layer, table)
        return self.write_version(merge_by_key(stored, delta, keys, overlap), layer, table, partition_by)

    def append_to_version(self, df: DataFrame, layer: str, table: str,
                          partition_by: tuple[str, ...] = ()) -> None:
        """Insert rows with new keys into the current version."""
        path = self.current_version_path(layer, table)
        writer = df.write.mode("append").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
