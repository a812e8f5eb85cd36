"""Logged batch jobs: rebuild the panel, train forecasters, rebuild the anomaly table.

Each job is a plain function that runs Spark write actions in order and
appends one log row when each step ends. Every step's action sits in its own
``try``: a lazy plan only fails when its action runs, so the write, not the
plan construction, decides the status. Tables and models are replaced by new
versions in the store, so a rerun after a stop never duplicates rows.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators import anomalies as A
from trendloom.operators import explore as E
from trendloom.operators import forecast as FC
from trendloom.operators import monitoring as M
from trendloom.operators.prepare import prepare_panel, select_terms
from trendloom.sources.schemas import PANEL, PIPELINE_LOG, RETRAIN_LOG, RETRAINING_LOG
from trendloom.sources.store import Store
from trendloom.sources.tables import read_raw

logger = logging.getLogger(__name__)

PANEL_TABLE = "preprocessed_terms"
ANOMALY_TABLE = "anomaly_detection_results"
PIPELINE_LOG_NAME = "pipeline_execution_log"
RETRAIN_LOG_NAME = "model_retraining_log"
PRODUCTION_MODEL = "production_forecast_model"
SIMPLE_MODEL = "simple_forecast_model"
FALLBACK_MODEL = "forecast_model"
FALLBACK_HORIZON = 8
ENTRY_COLUMNS = ["pipeline_name", "step_name", "start_time", "end_time", "status", "message", "seq"]


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass
class RunLog:
    """Appends one entry per finished step of one run to a store's pipeline log."""

    spark: SparkSession
    store: Store
    pipeline: str
    clock: Callable[[], datetime] = utc_now
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    seq: int = 0

    def record(self, step: str, status: str, start: datetime, message: str | None = None) -> None:
        self.seq += 1
        end = max(self.clock(), start)
        row = (self.run_id, self.pipeline, step, start, end, status, message, self.seq)
        self.store.append(PIPELINE_LOG_NAME, self.spark.createDataFrame([row], PIPELINE_LOG))

    def step(self, name: str, action: Callable[[], object]) -> bool:
        """Run ``action`` and log SUCCESS, or FAILED with the error text; True on success."""
        start = self.clock()
        try:
            action()
        except Exception as exc:
            self.record(name, "FAILED", start, f"{type(exc).__name__}: {exc}")
            return False
        self.record(name, "SUCCESS", start)
        return True

    def entries(self) -> DataFrame:
        log = self.store.read_log(PIPELINE_LOG_NAME, PIPELINE_LOG)
        return log.where(F.col("run_id") == self.run_id).orderBy("seq").select(*ENTRY_COLUMNS)


def train_production(panel: DataFrame, horizon: int = 12) -> DataFrame:
    """Automatic-order forecaster, one model per term, for the three most frequent terms."""
    return FC.fit_forecaster(panel, PRODUCTION_MODEL, terms=E.most_frequent_terms(panel, 3), horizon=horizon)


def train_simple(panel: DataFrame, horizon: int = 12) -> DataFrame:
    """Automatic-order forecaster on the single most frequent term as one unkeyed series."""
    rows = select_terms(panel, E.most_frequent_terms(panel, 1)).withColumn("series", F.lit("single"))
    series = FC.prepare_series(rows, ("series",)).drop("series")
    cfg = FC.ModelConfig(model_name=SIMPLE_MODEL, horizon=horizon)
    return FC.fit_models(series, [cfg], id_cols=())


def save_fitted(store: Store, name: str, model: DataFrame, allow_empty: bool = False) -> None:
    """Store a model, unless none of its series could be fitted.

    A failed fit is a row with its error text. If there are only such rows,
    their messages are raised and an earlier model of that name stays. A model
    without any series counts as failed too, unless ``allow_empty``.
    """
    model = model.persist()
    try:
        empty = allow_empty and model.isEmpty()
        if not empty and model.where("status = 'SUCCESS'").isEmpty():
            messages = [m for (m,) in model.select("message").distinct().orderBy("message").limit(5).collect()]
            raise RuntimeError(f"no series of {name} could be fitted: {'; '.join(map(str, messages)) or 'no series'}")
        store.save_model(name, model)
    finally:
        model.unpersist()


def run_complete_pipeline(
    spark: SparkSession,
    raw_path: str,
    store_root: str,
    since: str = "2022-01-01",
    clock: Callable[[], datetime] = utc_now,
    train: Callable[[DataFrame], DataFrame] = train_production,
) -> DataFrame:
    """Scheduled run: panel, production forecaster, anomaly table, each step logged.

    A failed preparation ends the run after its FAILED entry. Training and
    anomaly detection then run and fail independently, and the run always
    closes with ``Pipeline Completed`` / ``COMPLETED``. Returns this run's
    log entries.
    """
    store = Store(spark, store_root)
    log = RunLog(spark, store, "complete_pipeline", clock)
    started = clock()
    log.record("Pipeline Started", "RUNNING", started)

    def prepare():
        store.write_panel(prepare_panel(read_raw(spark, raw_path), since), PANEL_TABLE)

    if not log.step("Data Preparation", prepare):
        return log.entries()
    log.step("Model Training", lambda: save_fitted(store, PRODUCTION_MODEL, train(store.read(PANEL_TABLE, PANEL))))
    log.step(
        "Anomaly Detection", lambda: store.replace(ANOMALY_TABLE, A.anomaly_table(store.read(PANEL_TABLE, PANEL)))
    )
    log.record("Pipeline Completed", "COMPLETED", clock())
    return log.entries()


def run_simplified_pipeline(
    spark: SparkSession,
    raw_path: str,
    store_root: str,
    since: str = "2022-01-01",
    clock: Callable[[], datetime] = utc_now,
    train: Callable[[DataFrame], DataFrame] = train_simple,
) -> DataFrame:
    """Lighter run: panel, then one unkeyed forecaster; every failure is logged and skipped."""
    store = Store(spark, store_root)
    log = RunLog(spark, store, "simplified_pipeline", clock)
    log.step(
        "Data Preparation",
        lambda: store.write_panel(prepare_panel(read_raw(spark, raw_path), since), PANEL_TABLE),
    )
    log.step("Model Training", lambda: save_fitted(store, SIMPLE_MODEL, train(store.read(PANEL_TABLE, PANEL))))
    log.record("Pipeline Complete", "COMPLETED", clock())
    return log.entries()


def retrain(
    spark: SparkSession,
    panel: DataFrame,
    store_root: str,
    clock: Callable[[], datetime] = utc_now,
    train: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Refit the simple forecaster on the three most frequent terms and log the run.

    ``STARTED`` is appended before training; the closing entry with the same
    start time is ``COMPLETED``, or ``FAILED`` with the error text. Earlier log
    entries are never changed; the latest entry of a run is its state.
    """
    store = Store(spark, store_root)
    fit = train or (lambda p: FC.fit_forecaster(p, SIMPLE_MODEL, terms=E.most_frequent_terms(p, 3)))
    run_id = uuid.uuid4().hex
    start = clock()

    def append(end, status, message, seq):
        row = (run_id, "simple_retrain_models", start, end, status, message, seq)
        store.append(RETRAIN_LOG_NAME, spark.createDataFrame([row], RETRAINING_LOG))

    append(None, "STARTED", None, 1)
    try:
        save_fitted(store, SIMPLE_MODEL, fit(panel))
        append(max(clock(), start), "COMPLETED", "Models retrained successfully", 2)
    except Exception as exc:
        append(max(clock(), start), "FAILED", f"{type(exc).__name__}: {exc}", 2)
    log = store.read_log(RETRAIN_LOG_NAME, RETRAINING_LOG)
    return (
        log.where(F.col("run_id") == run_id)
        .orderBy("seq")
        .select("procedure_name", "start_time", "end_time", "status", "message")
    )


def retrain_live(
    store: Store,
    panel: DataFrame,
    clock: Callable[[], datetime] = utc_now,
    train: Callable[[DataFrame], DataFrame] | None = None,
    schema=RETRAIN_LOG,
) -> DataFrame:
    """Retrain the simple forecaster as the next run of the store's log; returns the state of every run.

    Runs are numbered on from the greatest ``run_id``. The run's closing entry
    follows its ``STARTED`` entry in the same log, and earlier entries are never
    changed, so runs that share a start time stay apart. A failed training
    leaves the earlier model in place.
    """
    log = store.read_log(RETRAIN_LOG_NAME, schema)
    run_id, entry_id = (last + 1 for last in log.agg(*[F.coalesce(F.max(c), F.lit(0)) for c in ("run_id", "entry_id")]).first())
    start = clock()

    def append(entry: int, end: datetime | None, status: str, message: str | None) -> None:
        row = (entry, run_id, "simple_retrain_models", start, end, status, message)
        store.append(RETRAIN_LOG_NAME, store.spark.createDataFrame([row], schema))

    append(entry_id, None, "STARTED", None)
    fit = train or (lambda p: FC.fit_forecaster(p, SIMPLE_MODEL, terms=E.most_frequent_terms(p, 3)))
    try:
        save_fitted(store, SIMPLE_MODEL, fit(panel))
        status, message = "COMPLETED", "Simple retraining completed successfully"
    except Exception as exc:
        status, message = "FAILED", f"{type(exc).__name__}: {exc}"
    append(entry_id + 1, max(clock(), start), status, message)
    return M.run_states(store.read_log(RETRAIN_LOG_NAME, schema))


def close_retraining(
    store: Store, procedure: str, end_time: datetime, status: str, message: str | None, schema=RETRAINING_LOG
) -> DataFrame:
    """Close the latest run of ``procedure`` in the log that ``retrain`` writes; returns the log."""
    log = store.read_log(RETRAIN_LOG_NAME, schema)
    store.rewrite_log(RETRAIN_LOG_NAME, M.close_run(log, procedure, end_time, status, message))
    return store.read_log(RETRAIN_LOG_NAME, schema)


def ensure_forecaster(
    spark: SparkSession,
    panel: DataFrame,
    store_root: str,
    name: str = PRODUCTION_MODEL,
    watchlist: DataFrame | None = None,
    train: Callable[[DataFrame], DataFrame] = train_production,
) -> DataFrame:
    """Train the production forecaster only if the store has none; list its terms.

    An empty panel gives an empty model. If training fails, a model of the
    terms in ``watchlist`` with a shorter horizon is stored under a name of its
    own and listed instead, so the next call tries the production model again.
    Without a watchlist the error is raised.
    """
    store = Store(spark, store_root)
    if not store.model_exists(name):
        try:
            save_fitted(store, name, train(panel), allow_empty=True)
        except Exception:
            if watchlist is None:
                raise
            logger.exception("could not train %s; training %s on the watchlist", name, FALLBACK_MODEL)
            name = FALLBACK_MODEL
            save_fitted(store, name, FC.fit_forecaster(panel, name, terms=watchlist, horizon=FALLBACK_HORIZON))
    return store.load_model(name).select("model_name", "term")


def ensure_anomalies(spark: SparkSession, panel: DataFrame, store_root: str) -> DataFrame:
    """Create the anomaly table from the panel only if absent; return its rows."""
    store = Store(spark, store_root)
    store.ensure(ANOMALY_TABLE, A.anomaly_table(panel))
    return store.read(ANOMALY_TABLE)
