"""Tables derived from the interest stream, rebuilt only where deliveries changed something.

A derived table is computed group by group: the panel by term, growth alerts by
term and region. Each refresh

1. adds the new deliveries to the current interest table,
2. lists the groups that received any,
3. derives the rows of those groups anew from their current interest rows, late
   and restated ones included, and writes them as a new build,
4. commits the build by one row in ``_builds``.

A group's rows are those of the newest committed build that lists the group, so
rows of all other groups are never touched, a group without rows any more leaves
the table, and a refresh that fails changes nothing that readers see. The next
refresh finds the same deliveries again, because a build records up to which
batch of the stream it goes. How deliveries are split into refreshes makes no
difference to the rows.

Deliveries may come by several feeds, such as a first load of old files and the
daily stream; each has its own checkpoint, and the latest delivery of a key wins
whatever feed brought it.

    <root>/feeds/<feed>/...    current interest table of the feed
    <root>/groups/build=<n>    groups that the build derived anew
    <root>/merged/build=<n>    their current interest rows, where several batches or feeds had to be merged
    <root>/rows/build=<n>      their rows
    <root>/_builds             committed builds
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.columns import ratio
from trendloom.functions.joins import join_lookup
from trendloom.operators.trends import growth_category
from trendloom.streaming.interest import current_rows, interest_table

BUILDS = "build long, feed string, upto_batch long"


@dataclass(frozen=True)
class DerivedTable:
    """Where a derived table is kept, its groups, and how rows follow from interest rows.

    ``derive`` gets all current interest rows of some groups and returns rows
    that hold the columns ``groups``; the rows of a group must depend on that
    group alone.
    """

    spark: SparkSession
    root: str
    groups: Sequence[str]
    derive: Callable[[DataFrame], DataFrame]
    snapshot_every: int = 20

    def _builds(self) -> list:
        """Committed builds, oldest first: one small row for each refresh."""
        try:
            return self.spark.read.schema(BUILDS).parquet(f"{self.root}/_builds").orderBy("build").collect()
        except AnalysisException:
            return []

    def _interest(self, feeds: set[str], changed: DataFrame | None, build: int) -> DataFrame:
        """Current interest rows over all feeds, of the groups in ``changed`` or, without it, of all.

        Only rows of these groups are merged, in one shuffle by group, and the
        merged rows are stored, since ``derive`` may read them more than once.
        """
        tables = [interest_table(self.spark, f"{self.root}/feeds/{feed}") for feed in sorted(feeds)]
        parts = [table.parts() for table in tables]
        rows = reduce(DataFrame.unionByName, [part for part, _ in parts])
        if changed is None:
            rows = rows.dropna(subset=list(self.groups))
        else:
            rows = join_lookup(rows, changed, self.groups, "left_semi").select(*rows.columns)
        if len(parts) == 1 and parts[0][1]:
            return current_rows(rows)
        merged = f"{self.root}/merged/build={build}"
        tables[0].merge(rows.repartition(*self.groups)).write.parquet(merged)
        return current_rows(self.spark.read.schema(tables[0].schema).parquet(merged))

    def refresh(self, deliveries: DataFrame, feed: str = "deliveries") -> int | None:
        """Take what the stream ``deliveries`` has available now; the new build's number, None without new rows."""
        table, builds = interest_table(self.spark, f"{self.root}/feeds/{feed}"), self._builds()
        table.update(deliveries)
        changes = table.changes_since(max((b.upto_batch for b in builds if b.feed == feed), default=-1))
        if changes is None:
            return None
        upto, build = changes.agg(F.max("batch_id")).first()[0], time.time_ns()
        changed = f"{self.root}/groups/build={build}"
        changes.select(*self.groups).distinct().write.parquet(changed)
        # The first build derives every group that there is.
        groups = self.spark.read.parquet(changed) if builds else None
        affected = self._interest({feed, *(b.feed for b in builds)}, groups, build)
        self.derive(affected).write.parquet(f"{self.root}/rows/build={build}")
        self.spark.createDataFrame([(build, feed, upto)], BUILDS).coalesce(1).write.mode("append").parquet(f"{self.root}/_builds")
        table.snapshot_if_due(self.snapshot_every)
        return build

    def rows(self) -> DataFrame:
        """The derived table, with the ``build`` that each row comes from."""
        builds = [b.build for b in self._builds()]
        if not builds:
            raise LookupError(f"nothing was derived in {self.root} yet")
        rows = self.spark.read.parquet(f"{self.root}/rows").where(F.col("build").isin(builds))
        if len(builds) == 1:
            return rows
        later = self.spark.read.parquet(f"{self.root}/groups").where(F.col("build").isin(builds[1:]))
        newest = later.groupBy(*self.groups).agg(F.max("build").alias("newest"))
        joined = join_lookup(rows, newest, self.groups, "left")
        return joined.where(F.coalesce("newest", F.lit(builds[0])) == F.col("build")).select(*rows.columns)


def growth_alerts(
    interest: DataFrame, rows: int = 4, min_baseline: float = 10, min_score: float = 20, min_growth: float = 0.2
) -> DataFrame:
    """Rows whose score exceeds the mean of the ``rows`` rows before it, by week, by more than ``min_growth``.

    ``interest`` has one row per (term, region, week), so a window holds no more
    rows than there are weeks. Rows without a score count among those before.
    """
    before = Window.partitionBy("term", "dma_name").orderBy("week").rowsBetween(-rows, -1)
    rated = interest.withColumn("baseline", F.avg("score").over(before))
    rated = rated.withColumn("growth_rate", ratio(F.col("score") - F.col("baseline"), F.col("baseline")))
    kept = rated.where((F.col("baseline") > min_baseline) & (F.col("score") > min_score) & (F.col("growth_rate") > min_growth))
    columns = ["term", "dma_name", "week", "score", "baseline", "growth_rate"]
    return kept.select(*columns, growth_category(F.col("growth_rate")).alias("growth_category"))
