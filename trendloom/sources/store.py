"""A folder of named tables, models and logs that the jobs read and write.

Layout under ``root``::

    tables/<name>/v=<version>/...   one folder per replacement of a table
    models/<name>/v=<version>/...   one folder per save of a model
    logs/<name>/...                 append-only logs
    _manifest/...                   append-only list of committed versions

Parquet overwrites are not atomic, so a replacement writes a new version
folder and only then appends one manifest row naming it. Readers take the
newest manifest row per name. A write that fails midway leaves the previous
version readable, and a rerun adds a newer version instead of duplicating
rows. Versions are never removed by the library: the store keeps its history.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Store:
    """Named, versioned tables and models plus append-only logs under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # manifest -----------------------------------------------------------------
    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST).parquet(f"{self.root}/_manifest")
        except AnalysisException:
            return None

    def _latest_path(self, kind: str, name: str) -> str | None:
        manifest = self._manifest()
        if manifest is None:
            return None
        row = (
            manifest.where((F.col("kind") == kind) & (F.col("name") == name))
            .agg(F.max_by("path", "version").alias("path"))
            .first()
        )
        return None if row is None else row["path"]

    def _commit(self, kind: str, name: str, version: str, path: str) -> None:
        stamp = datetime.now(timezone.utc)
        row = self.spark.createDataFrame([(kind, name, version, path, stamp)], MANIFEST)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_manifest")

    def _write_version(
        self, kind: str, name: str, df: DataFrame, partition_by: list[str] | None = None
    ) -> str:
        version = _new_version()
        path = f"{self.root}/{kind}s/{name}/v={version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._commit(kind, name, version, path)
        return path

    # tables -------------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self._latest_path("table", name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Latest version of table ``name``; ``schema`` fixes types and column order."""
        path = self._latest_path("table", name)
        if path is None:
            raise LookupError(f"table {name!r} does not exist in {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.parquet(path)
        return df if schema is None else df.select(*schema.names)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Create or replace table ``name`` with ``df``; returns the version path."""
        return self._write_version("table", name, df, partition_by)

    def ensure(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> bool:
        """Create ``name`` from ``df`` only if absent. Returns True when created."""
        if self.exists(name):
            return False
        self.replace(name, df, partition_by)
        return True

    def write_panel(self, panel: DataFrame, name: str = "preprocessed_terms") -> str:
        """Replace the panel, partitioned by week and sorted by term and region.

        Partitioning by week lets the recent-window operators prune whole
        folders. The rows are hashed by week, and adaptive execution splits
        large weeks over many tasks and joins small ones, without the extra
        pass over the panel that sampling for ranges would take. Sorting
        within each task clusters a term's rows so row-group statistics skip
        the rest when filtering by term.
        """
        laid_out = panel.hint("rebalance", F.col("week")).sortWithinPartitions("week", "term", "dma_name")
        return self.replace(name, laid_out, partition_by=["week"])

    # models -------------------------------------------------------------------
    def model_exists(self, name: str) -> bool:
        return self._latest_path("model", name) is not None

    def save_model(self, name: str, model: DataFrame) -> str:
        """Store or replace model ``name`` (one row per fitted series)."""
        return self._write_version("model", name, model.drop("model_name"))

    def load_model(self, name: str) -> DataFrame:
        path = self._latest_path("model", name)
        if path is None:
            raise LookupError(f"model {name!r} does not exist in {self.root}")
        return self.spark.read.parquet(path).withColumn("model_name", F.lit(name))

    def list_models(self) -> DataFrame:
        """Names of stored models, one row each."""
        manifest = self._manifest()
        if manifest is None:
            return self.spark.createDataFrame([], "model_name string")
        return (
            manifest.where(F.col("kind") == "model")
            .select(F.col("name").alias("model_name"))
            .distinct()
        )

    # logs ---------------------------------------------------------------------
    def _log_path(self, name: str) -> str:
        return self._latest_path("log", name) or f"{self.root}/logs/{name}"

    def rewrite_log(self, name: str, log: DataFrame) -> None:
        """Replace the content of log ``name``; later reads and appends use the new content.

        Not for use while another job appends to the log.
        """
        self._write_version("log", name, log)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to log ``name``, aligned to the log's existing columns.

        Columns of the log that ``rows`` does not list are written as nulls;
        columns the log does not have are refused.
        """
        path = self._log_path(name)
        try:
            existing = self.spark.read.parquet(path).schema
        except AnalysisException:
            existing = None
        if existing is not None:
            extra = set(rows.columns) - set(existing.names)
            if extra:
                raise ValueError(f"log {name!r} has no columns {sorted(extra)}")
            rows = rows.select(
                *[
                    (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in existing.fields
                ]
            )
        rows.write.mode("append").parquet(path)

    def read_log(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self._log_path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
