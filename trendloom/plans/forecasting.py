"""Standard forecasting reports as functions of ``(spark, root)``.

The drift reports use the pinned random walk with drift, which has a closed
form and runs entirely as native Spark expressions. The automatic-order
reports search ARIMA orders per series in grouped pandas functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators import explore as E
from trendloom.operators import forecast as FC
from trendloom.operators import monitoring as M
from trendloom.operators.backtest import drift_backtest
from trendloom.operators.prepare import select_terms
from trendloom.plans.defaults import AS_OF, DRIFT_MODEL, FORECAST_HORIZON, PRODUCTION_MODEL
from trendloom.plans.queries import panel, watch_terms
from trendloom.session import fresh_store_root, shared_dir
from trendloom.sources.store import Store
from trendloom.sources.tables import files_state, read_table, table_path

AUTO_MODEL = "forecast_model"


# regular series -----------------------------------------------------------------
def regularize_series(spark: SparkSession, root: str) -> DataFrame:
    return FC.regularize(panel(spark, root)).select("term", "timestamp", "score", "interpolated")


def decompose_series(spark: SparkSession, root: str) -> DataFrame:
    return FC.decompose(FC.regularize(panel(spark, root)))


# pinned random walk with drift ----------------------------------------------------
def drift_model(p: DataFrame) -> DataFrame:
    return FC.fit_drift(FC.regularize(p), DRIFT_MODEL, horizon=FORECAST_HORIZON)


def drift_forecast_of(p: DataFrame) -> DataFrame:
    return FC.drift_forecast(drift_model(p))


def forecast_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift_forecast_of(panel(spark, root)).select("term", *FC.FORECAST_COLUMNS)


def drift_fit_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    return FC.diagnostics(drift_model(panel(spark, root)))


def forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    return FC.forecast_summary(drift_forecast_of(panel(spark, root)))


def forecast_range(spark: SparkSession, root: str) -> DataFrame:
    return FC.forecast_range(drift_forecast_of(panel(spark, root)))


def forecast_outlook(spark: SparkSession, root: str) -> DataFrame:
    p = panel(spark, root)
    return FC.forecast_outlook(FC.forecast_range(drift_forecast_of(p)), p)


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    p = panel(spark, root)
    acc = FC.forecast_accuracy(E.latest_actuals(p), drift_forecast_of(p))
    return acc.select(F.lit(DRIFT_MODEL).alias("model_name"), "*")


def holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    p = panel(spark, root)
    return FC.holdout_accuracy(p, FC.regularize(p), DRIFT_MODEL)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Errors and interval coverage of the drift forecast replayed from every past week, by horizon."""
    return drift_backtest(FC.regularize(panel(spark, root)), horizon=FORECAST_HORIZON)


def history_with_forecast(spark: SparkSession, root: str) -> DataFrame:
    p = panel(spark, root)
    terms = E.select_model_terms(p, watch_terms(spark, root))
    rows = select_terms(p, terms)
    return FC.history_with_forecast(rows, drift_forecast_of(rows))


def dashboard_forecasts(spark: SparkSession, root: str) -> DataFrame:
    from trendloom.operators.dashboards import dashboard_forecasts as view

    p = panel(spark, root)
    return view(drift_forecast_of(p), E.most_frequent_terms(p))


# automatic order search -----------------------------------------------------------
def _auto_model(p: DataFrame, name: str = AUTO_MODEL, terms=None) -> DataFrame:
    return FC.fit_forecaster(p, name, terms=terms, horizon=FORECAST_HORIZON)


def _forecasters(spark: SparkSession, root: str) -> tuple[Store, str]:
    """The shared store of forecasters, and the name there of the one learned from the present deliveries."""
    state = files_state(spark, table_path(root, "term_interest"))
    return Store(spark, f"{shared_dir(spark)}/stores/forecasters"), f"{AUTO_MODEL}_{state}"


def stored_forecaster(spark: SparkSession, root: str, retrain: bool = False) -> DataFrame:
    """The stored automatic forecaster of all panel terms.

    It is trained and stored first if there is none yet, if the deliveries have
    changed since, or on ``retrain``.
    """
    store, name = _forecasters(spark, root)
    if retrain or not store.model_exists(name):
        store.save_model(name, _auto_model(panel(spark, root)))
    return store.load_model(name).withColumn("model_name", F.lit(AUTO_MODEL))


def fit_forecaster(spark: SparkSession, root: str) -> DataFrame:
    """Fit the automatic forecaster for every panel term and store it for later reports."""
    return FC.evaluate(stored_forecaster(spark, root, retrain=True))


def fit_single_series(spark: SparkSession, root: str) -> DataFrame:
    """One automatic forecaster on the single most frequent term, with no id column."""
    p = panel(spark, root)
    rows = select_terms(p, E.most_frequent_terms(p, 1)).withColumn("series", F.lit("single"))
    series = FC.prepare_series(rows, id_cols=("series",)).drop("series")
    cfg = FC.ModelConfig(model_name="simple_forecast_model", horizon=FORECAST_HORIZON)
    model = FC.fit_models(series, [cfg], id_cols=())
    return FC.evaluate(model, id_cols=())


def _configs(spark: SparkSession, root: str) -> list[FC.ModelConfig]:
    return FC.configs_from_table(read_table(spark, root, "model_configs"))


def auto_order_search(spark: SparkSession, root: str) -> DataFrame:
    """Every configuration's order search on every panel term, lowest AIC kept."""
    series = FC.prepare_series(panel(spark, root))
    return FC.evaluate(FC.fit_models(series, _configs(spark, root)))


def _grid(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    p = panel(spark, root)
    terms = E.select_model_terms(p, watch_terms(spark, root))
    series = FC.prepare_series(select_terms(p, terms))
    models = FC.fit_models(series, _configs(spark, root))
    return p, models


def _stored_grid(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The panel and the grid's models, stored since several steps read them."""
    p, models = _grid(spark, root)
    store = Store(spark, fresh_store_root(spark, "grid-models"))
    store.replace("models", models)
    return p, store.read("models")


def fit_model_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every configuration fitted for the chosen terms; configurations that succeed."""
    _, models = _grid(spark, root)
    return FC.evaluate(models).where(F.col("status") == "SUCCESS")


def arima_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    _, models = _grid(spark, root)
    return FC.diagnostics(models)


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    _, models = _grid(spark, root)
    return FC.compare_models(FC.diagnostics(models))


def grid_accuracy(spark: SparkSession, root: str) -> DataFrame:
    p, models = _stored_grid(spark, root)
    return FC.forecast_accuracy(E.latest_actuals(p), FC.forecast(models, horizon=1), by_model=True)


def best_model_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Twelve weeks from the configuration with the lowest mean AIC, with its accuracy."""
    p, models = _stored_grid(spark, root)
    best = FC.compare_models(FC.diagnostics(models)).where(F.col("is_best")).select("model_name")
    if best.isEmpty():
        # No configuration fitted any series: fall back to the default forecaster.
        terms = E.select_model_terms(p, watch_terms(spark, root))
        chosen = _auto_model(p, AUTO_MODEL, terms=terms)
    else:
        chosen = models.join(best, "model_name", "left_semi")
    fc = FC.forecast(chosen, horizon=FORECAST_HORIZON)
    acc = FC.forecast_accuracy(E.latest_actuals(p), fc, by_model=True)
    return fc.join(acc, "model_name", "left").select(
        "model_name",
        "term",
        *FC.FORECAST_COLUMNS,
        "mean_absolute_error",
        "root_mean_squared_error",
        "mean_absolute_percentage_error",
    )


def evaluate_models(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation summary of the stored automatic forecaster."""
    return FC.evaluate(stored_forecaster(spark, root))


def forecast_auto(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-week forecasts of the stored automatic forecaster for every term."""
    fc = FC.forecast(stored_forecaster(spark, root), horizon=FORECAST_HORIZON)
    return fc.select("term", *FC.FORECAST_COLUMNS)


def list_models(spark: SparkSession, root: str) -> DataFrame:
    """Names of the forecasters stored after the configuration grid is saved."""
    _, models = _stored_grid(spark, root)
    store = Store(spark, fresh_store_root(spark, "grid"))
    names = [cfg.model_name for cfg in _configs(spark, root)]
    for name in names:
        fitted = models.where((F.col("model_name") == name) & (F.col("status") == "SUCCESS"))
        if not fitted.isEmpty():
            store.save_model(name, fitted)
    return store.list_models()


def model_health(spark: SparkSession, root: str) -> DataFrame:
    """Health metrics plus the production forecaster's mean AIC and its status."""
    p = panel(spark, root)
    model = _auto_model(p, PRODUCTION_MODEL, terms=E.most_frequent_terms(p))
    return M.model_health(p, FC.diagnostics(model), AS_OF)


def _stored_series(spark: SparkSession, p: DataFrame) -> DataFrame:
    """The regular series of panel ``p``, stored since several steps read them."""
    store = Store(spark, fresh_store_root(spark, "regular-series"))
    store.replace("regular_series", FC.regularize(p))
    return store.read("regular_series")


def auto_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out one-week error of the automatic forecaster next to the drift walk."""
    configs = [
        FC.ModelConfig(model_name=AUTO_MODEL, horizon=FORECAST_HORIZON),
        FC.ModelConfig(model_name=f"{AUTO_MODEL}_not_decomposed", horizon=FORECAST_HORIZON, decompose=False),
    ]
    p = panel(spark, root)
    return FC.holdout_comparison(p, configs, DRIFT_MODEL, _stored_series(spark, p)).orderBy("model_name")


def seasonal_strength(spark: SparkSession, root: str) -> DataFrame:
    """How much of each term's detrended variation its yearly seasonal part explains."""
    return FC.seasonal_strength(FC.decompose(FC.regularize(panel(spark, root))))


def forecast_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Calibration of the 95% intervals of every configuration and the drift walk on held-out weeks."""
    series = _stored_series(spark, panel(spark, root))
    return FC.interval_coverage(series, _configs(spark, root), DRIFT_MODEL).orderBy("model_name")
