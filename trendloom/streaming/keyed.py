"""Keyed aggregates kept current from a stream, without streaming state.

The aggregates are ones that can be merged, such as counts and maxima. Each
micro-batch is aggregated per key inside ``foreachBatch`` and written to a
folder named by its batch id, with overwrite, so a batch replayed after a
failure rewrites its folder instead of counting twice; the query's checkpoint
records which batches are committed. Nothing is held in executor memory
between batches, and late rows count whenever they arrive. Reading merges the
folders per key.

So that reads do not grow with the history, the merged table is written as a
snapshot once enough batches have accumulated, and a row in
``<snapshots>/_committed`` marks it complete. Batches are filed under the
snapshot they follow, ``<changes>/after=<snapshot>/batch_id=<id>``, so only
the folders of batches since the newest snapshot are ever listed or read.
Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITTED = T.StructType([T.StructField("upto", T.LongType())])
NO_SNAPSHOT = -1


def _batches(changes: DataFrame) -> set[int]:
    """Ids of the batches in ``changes``, known from their folders without reading rows."""
    return {int(path.split("batch_id=")[1].split("/")[0]) for path in changes.inputFiles()}


@dataclass(frozen=True)
class KeyedTable:
    """Where and how the aggregates of one stream are kept.

    ``aggregates`` summarise raw rows per key; ``merges`` names, for each of
    them, the function that combines two partial results (``F.sum`` for a
    count, ``F.max`` for a maximum). ``schema`` holds the keys and aggregates.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str]
    aggregates: Sequence[Column]
    merges: Mapping[str, Callable[[str], Column]]
    schema: T.StructType

    def _snapshot(self) -> int:
        """The last batch id that the newest committed snapshot covers."""
        try:
            committed = self.spark.read.schema(COMMITTED).parquet(f"{self.root}/snapshots/_committed")
        except AnalysisException:
            return NO_SNAPSHOT
        return committed.agg(F.coalesce(F.max("upto"), F.lit(NO_SNAPSHOT))).first()[0]

    def _changes(self, snapshot: int) -> DataFrame | None:
        """Aggregates of the batches since ``snapshot``, None if there was no batch."""
        try:
            return self.spark.read.parquet(f"{self.root}/changes/after={snapshot}")
        except AnalysisException:
            return None

    def _parts(self, snapshot: int) -> tuple[DataFrame, bool]:
        parts = self.spark.createDataFrame([], self.schema)
        if snapshot != NO_SNAPSHOT:
            parts = self.spark.read.schema(self.schema).parquet(f"{self.root}/snapshots/upto={snapshot}")
        changes = self._changes(snapshot)
        if changes is None and snapshot != NO_SNAPSHOT:
            return parts, True
        if changes is not None and snapshot == NO_SNAPSHOT and len(_batches(changes)) == 1:
            # A batch has one row per key already, so there is nothing to merge.
            return changes.select(*self.schema.names), True
        if changes is not None:
            parts = parts.unionByName(changes.select(*self.schema.names))
        return parts, changes is None

    def _merged(self, snapshot: int) -> DataFrame:
        parts, merged = self._parts(snapshot)
        return parts if merged else self.merge(parts)

    def parts(self) -> tuple[DataFrame, bool]:
        """The newest snapshot and every later batch, and whether they have one row per key already."""
        return self._parts(self._snapshot())

    def merge(self, parts: DataFrame) -> DataFrame:
        """One row per key of ``parts``, which may come from several tables of this kind."""
        return parts.groupBy(*self.keys).agg(*[merge(name).alias(name) for name, merge in self.merges.items()])

    def current(self) -> DataFrame:
        """One row per key: the newest snapshot merged with every later batch."""
        return self._merged(self._snapshot())

    def changes_since(self, batch: int) -> DataFrame | None:
        """What the batches after ``batch`` brought, with their ``batch_id``; None if there were none.

        Covers the batches since the newest snapshot, so it is to be read
        before ``snapshot_if_due``.
        """
        changes = self._changes(self._snapshot())
        changes = None if changes is None else changes.where(F.col("batch_id") > batch)
        return None if changes is None or changes.isEmpty() else changes

    def update(self, stream: DataFrame) -> None:
        """Add everything that ``stream`` has available now, then return.

        Calling it again resumes from the checkpoint with no loss or double
        counting.
        """
        changes = f"{self.root}/changes/after={self._snapshot()}"

        def sink(batch: DataFrame, batch_id: int) -> None:
            summary = batch.groupBy(*self.keys).agg(*self.aggregates)
            summary.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

        writer = stream.writeStream.option("checkpointLocation", f"{self.root}/checkpoint")
        writer.foreachBatch(sink).trigger(availableNow=True).start().awaitTermination()

    def snapshot_if_due(self, every: int) -> int | None:
        """Write a snapshot once ``every`` batches have followed the last one.

        To be called after ``update`` has returned, when all written batches
        are committed. Returns the last batch id covered, None if none was due.
        """
        snapshot = self._snapshot()
        changes = self._changes(snapshot)
        if changes is None:
            return None
        last = max(_batches(changes))  # batch ids are successive
        if last - snapshot < every:
            return None
        self._merged(snapshot).write.mode("overwrite").parquet(f"{self.root}/snapshots/upto={last}")
        done = self.spark.createDataFrame([(last,)], COMMITTED)
        done.write.mode("append").parquet(f"{self.root}/snapshots/_committed")
        return last
