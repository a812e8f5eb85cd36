"""Streaming reports as functions of ``(spark, root)``.

Each call streams ``<root>/term_interest.parquet`` into a new state folder
under the session's shared checkpoint folder and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.prepare import prepare_panel
from trendloom.plans.defaults import LAST_BUILD, SINCE
from trendloom.session import fresh_store_root
from trendloom.sources.schemas import PANEL
from trendloom.sources.tables import table_path
from trendloom.streaming import interest as S
from trendloom.streaming.derived import DerivedTable, growth_alerts


def stream_interest_upsert(spark: SparkSession, root: str) -> DataFrame:
    return S.stream_upsert(spark, table_path(root, "term_interest"), fresh_store_root(spark, "upsert"))


def stream_weekly_health(spark: SparkSession, root: str) -> DataFrame:
    return S.stream_weekly_health(spark, table_path(root, "term_interest"), fresh_store_root(spark, "health"))


def incremental_panel_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The panel of ``LAST_BUILD`` brought up to date with all later deliveries.

    Only terms that received any are rebuilt; ``rebuilt`` marks their rows. The
    panel holds the latest delivery of each term, region and week.
    """
    panel = DerivedTable(spark, fresh_store_root(spark, "panel"), ["term"], lambda rows: prepare_panel(rows, since=SINCE))
    deliveries = S.read_deliveries(spark, table_path(root, "term_interest"))
    late = F.col("loaded_at") > F.lit(LAST_BUILD)
    first = panel.refresh(deliveries.where(~late), "history")
    panel.refresh(deliveries.where(late))
    return panel.rows().select(*PANEL.names, (F.col("build") > F.lit(first or 0)).alias("rebuilt"))


def stream_interest_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Growth alerts over the latest deliveries, kept right as late and restated rows arrive."""
    alerts = DerivedTable(spark, fresh_store_root(spark, "alerts"), ["term", "dma_name"], growth_alerts)
    alerts.refresh(S.read_deliveries(spark, table_path(root, "term_interest")))
    return alerts.rows().drop("build")
