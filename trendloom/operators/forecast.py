"""Forecasting: weekly series, ARIMA models, forecasts and their accuracy.

Only the order search and coefficient fit run in Python, in a pandas function
over partitions hash-partitioned and sorted by series; everything around it is
native Spark:

* ``regularize`` turns panel rows into one value per series and week with
  grouped aggregates, a generated weekly grid and interpolation windows.
* ``decompose`` splits a regular series into trend, yearly seasonal part and
  remainder with moving-window sums and a per-phase mean.
* ``fit_drift`` fits the random walk with drift in closed form with
  aggregates.
* ``fit_models`` searches ARIMA orders per series and configuration; the
  series are hash-partitioned by id into a fixed number of partitions so
  the CPU-heavy fits spread over every core instead of being coalesced, and
  sorted so that each series' weeks arrive together.
* ``forecast`` evaluates stored models with a per-partition pandas function;
  models hold everything needed, so no history is re-read.

A model is a DataFrame with one row per (model_name, series).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendloom.functions.arima import VARIANCE_FLOOR, Z_95, fit_many, forecast_paths
from trendloom.functions.columns import ladder, ratio, week_timestamp
from trendloom.functions.joins import join_lookup
from trendloom.session import ship_package

PERIOD = 52
# Rows whose series are fitted together: some thousand series, in tens of megabytes.
FIT_ROWS = 1 << 18

MODEL_FIELDS = [
    T.StructField("model_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("non_seasonal_p", T.LongType()),
    T.StructField("non_seasonal_d", T.LongType()),
    T.StructField("non_seasonal_q", T.LongType()),
    T.StructField("has_drift", T.BooleanType()),
    T.StructField("constant", T.DoubleType()),
    T.StructField("ar", T.ArrayType(T.DoubleType())),
    T.StructField("ma", T.ArrayType(T.DoubleType())),
    T.StructField("variance", T.DoubleType()),
    T.StructField("log_likelihood", T.DoubleType()),
    T.StructField("AIC", T.DoubleType()),
    T.StructField("n_obs", T.LongType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("last_timestamp", T.TimestampType()),
    T.StructField("tail_y", T.ArrayType(T.DoubleType())),
    T.StructField("tail_w", T.ArrayType(T.DoubleType())),
    T.StructField("resid_tail", T.ArrayType(T.DoubleType())),
    T.StructField("seasonal", T.ArrayType(T.DoubleType())),
    T.StructField("next_phase", T.IntegerType()),
]

FORECAST_COLUMNS = [
    "forecast_timestamp",
    "forecast_value",
    "confidence_interval_lower_bound",
    "confidence_interval_upper_bound",
]

DIAGNOSTIC_COLUMNS = [
    "non_seasonal_p",
    "non_seasonal_d",
    "non_seasonal_q",
    "has_drift",
    "log_likelihood",
    "AIC",
    "variance",
]


def model_schema(id_cols: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in id_cols] + MODEL_FIELDS)


def _python_model_schema(id_cols: Sequence[str]) -> T.StructType:
    """The model schema as written by Python: the last time as epoch seconds.

    Times cross into Python as plain integers, so no pandas time-zone
    conversion can shift them; Spark turns them back into timestamps.
    """
    fields = [
        T.StructField("last_epoch_seconds", T.LongType()) if f.name == "last_timestamp" else f
        for f in MODEL_FIELDS
    ]
    return T.StructType([T.StructField(c, T.StringType()) for c in id_cols] + fields)


@dataclass(frozen=True)
class ModelConfig:
    """Options of one forecaster configuration."""

    model_name: str
    horizon: int = 12
    auto_arima: bool = True
    decompose: bool = True
    min_order: int | None = None
    max_order: int | None = None
    order: tuple[int, int, int] | None = None
    drift: bool | None = None


def configs_from_table(table: DataFrame) -> list[ModelConfig]:
    """Read a configuration table (one row per configuration) into options.

    Every task that fits series needs all configurations, so they travel with
    the fitting function, a few dozen bytes each.
    """
    out = []
    for row in table.orderBy("model_name").collect():
        out.append(
            ModelConfig(
                model_name=row["model_name"],
                horizon=int(row["horizon"]),
                auto_arima=bool(row["auto_arima"]),
                decompose=bool(row["decompose_time_series"]),
                min_order=row["auto_arima_min_order"],
                max_order=row["auto_arima_max_order"],
            )
        )
    return out


# series preparation -----------------------------------------------------------
def regularize(
    panel: DataFrame,
    id_cols: Sequence[str] = ("term",),
    time_col: str = "week",
    value_col: str = "score",
) -> DataFrame:
    """One value per series and week: repeats and regions averaged, inner gaps interpolated.

    Output ``*id_cols, week, timestamp, score, interpolated``. A series runs
    every 7 days from its first to its last week with a value; a missing week
    gets the linear interpolation between its nearest neighbours with values.

    The weekly means are a partial-then-final aggregate. One ``lead`` window
    per series then gives each week its next observed week, and the weeks in
    between are generated from that row, so no grid is joined back. A window
    partition holds one series' weekly values, bounded by the time span.
    """
    ids = list(id_cols)
    weekly = (
        panel.groupBy(*ids, F.col(time_col).alias("obs_week"))
        .agg(F.avg(value_col).alias("value"))
        .where(F.col("value").isNotNull())
    )
    order = Window.partitionBy(*ids).orderBy("obs_week")
    linked = weekly.select(
        *ids,
        "obs_week",
        "value",
        F.lead("obs_week").over(order).alias("next_week"),
        F.lead("value").over(order).alias("next_value"),
    )
    # Week offsets are integers added with date_add: pure date arithmetic,
    # independent of the session time zone.
    steps = F.greatest(F.floor(F.datediff("next_week", "obs_week") / 7), F.lit(1)).cast("int")
    offsets = F.sequence(F.lit(0), steps - 1)
    span = F.when(F.col("next_week").isNull(), F.array(F.col("obs_week"))).otherwise(
        F.transform(offsets, lambda i: F.date_add(F.col("obs_week"), i * 7))
    )
    expanded = linked.select(*ids, "obs_week", "value", "next_week", "next_value", F.explode(span).alias("week"))
    fraction = ratio(
        F.datediff("week", "obs_week").cast("double"), F.datediff("next_week", "obs_week").cast("double")
    )
    observed = F.col("week") == F.col("obs_week")
    score = F.when(observed, F.col("value")).otherwise(
        F.col("value") + (F.col("next_value") - F.col("value")) * fraction
    )
    return expanded.select(
        *ids,
        "week",
        week_timestamp(F.col("week")).alias("timestamp"),
        score.alias("score"),
        (~observed).alias("interpolated"),
    )


def decompose(series: DataFrame, id_cols: Sequence[str] = ("term",), period: int = PERIOD) -> DataFrame:
    """Additive split of each regular series into trend, seasonal part and remainder.

    The trend is the centred 2x``period`` moving average, null within half a
    period of either end. With at least two full periods the seasonal part is
    the per-phase mean of ``score - trend``, centred so the ``period`` phase
    values average zero; otherwise it is zero. All steps are windows over one
    series, which share the series' hash partitioning: one shuffle in total.
    """
    ids = list(id_cols)
    half = period // 2
    order = Window.partitionBy(*ids).orderBy("timestamp")
    whole = Window.partitionBy(*ids)
    inner = F.sum("score").over(order.rowsBetween(-(half - 1), half - 1))
    edges = F.lag("score", half).over(order) + F.lead("score", half).over(order)
    with_trend = series.select(
        *ids,
        "timestamp",
        "score",
        F.row_number().over(order).alias("pos"),
        F.count(F.lit(1)).over(whole).alias("n"),
        ((inner + F.lit(0.5) * edges) / F.lit(float(period))).alias("trend_raw"),
    )
    inside = (F.col("pos") > half) & (F.col("pos") <= F.col("n") - half)
    with_trend = with_trend.withColumn("trend", F.when(inside, F.col("trend_raw"))).withColumn(
        "phase", (F.col("pos") - 1) % period
    )
    by_phase = Window.partitionBy(*ids, "phase")
    with_phase = with_trend.withColumn(
        "phase_mean", F.avg(F.col("score") - F.col("trend")).over(by_phase)
    ).withColumn("phase_rows", F.count(F.lit(1)).over(by_phase))
    # Each phase's rows share 1 / phase_rows of its mean, so the per-series sum
    # over rows is the sum over phases.
    centre = F.sum(F.col("phase_mean") / F.col("phase_rows")).over(whole) / F.lit(float(period))
    seasonal = F.when(F.col("n") >= 2 * period, F.coalesce(F.col("phase_mean") - centre, F.lit(0.0))).otherwise(
        F.lit(0.0)
    )
    out = with_phase.withColumn("seasonal", seasonal)
    return out.select(
        *ids,
        "timestamp",
        "score",
        "trend",
        "seasonal",
        (F.col("score") - F.col("trend") - F.col("seasonal")).alias("remainder"),
    )


# closed-form random walk with drift -------------------------------------------
def fit_drift(
    series: DataFrame, model_name: str, id_cols: Sequence[str] = ("term",), horizon: int = 12
) -> DataFrame:
    """ARIMA(0,1,0) with drift per series, in closed form with aggregates.

    drift = (y_n - y_1) / (n - 1); variance = population variance of the
    week-to-week differences. Series with fewer than two points give no row.
    """
    ids = list(id_cols)
    order = Window.partitionBy(*ids).orderBy("timestamp")
    diffs = series.withColumn("diff", F.col("score") - F.lag("score").over(order))
    agg = diffs.groupBy(*ids).agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("score", "timestamp").alias("y_first"),
        F.max_by("score", "timestamp").alias("y_last"),
        F.max("timestamp").alias("last_timestamp"),
        F.var_pop("diff").alias("variance"),
    ).where(F.col("n") >= 2)
    m = (F.col("n") - 1).cast("double")
    floored = F.greatest(F.col("variance"), F.lit(VARIANCE_FLOOR))
    loglik = -m / 2.0 * (F.log(F.lit(2.0 * math.pi) * floored) + F.lit(1.0))
    empty = F.array().cast("array<double>")
    return agg.select(
        *ids,
        F.lit(model_name).alias("model_name"),
        F.lit("SUCCESS").alias("status"),
        F.lit(None).cast("string").alias("message"),
        F.lit(0).cast("bigint").alias("non_seasonal_p"),
        F.lit(1).cast("bigint").alias("non_seasonal_d"),
        F.lit(0).cast("bigint").alias("non_seasonal_q"),
        F.lit(True).alias("has_drift"),
        ((F.col("y_last") - F.col("y_first")) / m).alias("constant"),
        empty.alias("ar"),
        empty.alias("ma"),
        F.col("variance"),
        loglik.alias("log_likelihood"),
        (F.lit(-2.0) * loglik + F.lit(4.0)).alias("AIC"),
        F.col("n").cast("bigint").alias("n_obs"),
        F.lit(horizon).cast("int").alias("horizon"),
        "last_timestamp",
        F.array(F.col("y_last")).alias("tail_y"),
        empty.alias("tail_w"),
        empty.alias("resid_tail"),
        F.lit(None).cast("array<double>").alias("seasonal"),
        F.lit(0).alias("next_phase"),
    )


def drift_forecast(model: DataFrame, id_cols: Sequence[str] = ("term",), horizon: int | None = None) -> DataFrame:
    """Closed-form forecasts of random-walk-with-drift models, natively.

    Step h: ``y_n + h * drift`` with bounds ``+- z * sqrt(h * variance)``.
    """
    steps = F.col("horizon") if horizon is None else F.lit(horizon)
    rows = model.where(F.col("status") == "SUCCESS").select(
        *id_cols, "model_name", "constant", "variance", "last_timestamp",
        F.col("tail_y")[0].alias("y_last"),
        F.explode(F.sequence(F.lit(1), steps)).alias("h"),
    )
    value = F.col("y_last") + F.col("h") * F.col("constant")
    half = F.lit(Z_95) * F.sqrt(F.col("h") * F.col("variance"))
    return rows.select(
        *id_cols,
        "model_name",
        "h",
        F.timestamp_seconds(F.unix_seconds("last_timestamp") + F.col("h") * F.lit(7 * 86400)).alias(
            "forecast_timestamp"
        ),
        value.alias("forecast_value"),
        (value - half).alias("confidence_interval_lower_bound"),
        (value + half).alias("confidence_interval_upper_bound"),
    )


# grouped ARIMA fit --------------------------------------------------------------
def _fit_groups(groups: list[pd.DataFrame], ids: list[str], configs: list[ModelConfig], with_seasonal: bool, chosen: str | None):
    """One row per series in ``groups`` and configuration that applies to it."""
    scores = [group["score"].to_numpy(dtype=float) for group in groups]
    # Configurations that search the same (adjusted) series share fitted candidates.
    caches: dict[bool, list[dict]] = {adjusted: [{} for _ in groups] for adjusted in (True, False)}
    rows = []
    for cfg in configs:
        members = [i for i, group in enumerate(groups) if not chosen or group[chosen].iloc[0] == cfg.model_name]
        seasonal = {
            i: groups[i]["seasonal"].to_numpy(dtype=float)
            for i in members
            if cfg.decompose and with_seasonal and len(scores[i]) >= 2 * PERIOD
        }
        if cfg.order is not None or not cfg.auto_arima:
            search = {"order": cfg.order or (0, 1, 0)}
        else:
            low = 0 if cfg.min_order is None else int(cfg.min_order)
            search = {"min_order": low, "max_order": max(low, 2) if cfg.max_order is None else int(cfg.max_order)}
        fits = fit_many(
            [scores[i] - seasonal[i] if i in seasonal else scores[i] for i in members],
            drift=cfg.drift,
            caches=[caches[i in seasonal][i] for i in members],
            **search,
        )
        for i, fit in zip(members, fits):
            last = groups[i].iloc[-1]
            row = {c: last[c] for c in ids}
            row.update(model_name=cfg.model_name, horizon=cfg.horizon, n_obs=len(scores[i]), last_epoch_seconds=int(last["epoch_seconds"]))
            if isinstance(fit, ValueError):
                row.update(status="FAILED", message=f"{type(fit).__name__}: {fit}")
            else:
                row.update(
                    status="SUCCESS",
                    message=None,
                    non_seasonal_p=fit.p,
                    non_seasonal_d=fit.d,
                    non_seasonal_q=fit.q,
                    has_drift=fit.has_drift,
                    constant=fit.constant,
                    ar=fit.ar,
                    ma=fit.ma,
                    variance=fit.variance,
                    log_likelihood=fit.log_likelihood,
                    AIC=fit.aic,
                    tail_y=fit.tail_y,
                    tail_w=fit.tail_w,
                    resid_tail=fit.resid_tail,
                    seasonal=seasonal[i][:PERIOD].tolist() if i in seasonal else None,
                    next_phase=len(scores[i]) % PERIOD,
                )
            rows.append(row)
    return rows


def whole_series(batches: Iterable[pd.DataFrame], keys: list[str], rows: int = FIT_ROWS) -> Iterator[pd.DataFrame]:
    """Join ``batches``, sorted by series, into frames of about ``rows`` rows that split no series."""
    held: list[pd.DataFrame] = []
    for pdf in batches:
        held.append(pdf)
        if sum(map(len, held)) < rows:
            continue
        pdf = pd.concat(held, ignore_index=True)
        last = (pdf[keys] == pdf[keys].iloc[-1]).all(axis=1)
        held = [pdf[last]]
        if not last.all():
            yield pdf[~last]
    if any(map(len, held)):
        yield pd.concat(held, ignore_index=True)


def fit_models(
    series: DataFrame,
    configs: Sequence[ModelConfig],
    id_cols: Sequence[str] = ("term",),
    partitions: int | None = None,
    chosen: str | None = None,
) -> DataFrame:
    """Fit every configuration to every regular series; one model row per pair.

    With ``chosen``, a column of ``series``, only the configuration that it names
    is fitted to a series.

    ``series`` has ``*id_cols, timestamp, score`` and optionally ``seasonal``
    (from ``decompose``). A series that cannot be fitted gets a row with
    status ``FAILED`` and the error text instead of failing the job.
    """
    ids = list(id_cols)
    configs = list(configs)
    with_seasonal = "seasonal" in series.columns
    cols = [*ids, F.unix_seconds("timestamp").alias("epoch_seconds"), "score"]
    cols += ["seasonal"] if with_seasonal else []
    cols += [chosen] if chosen else []
    key_cols = ids if ids else []
    data = series.select(*cols)
    if not key_cols:
        data = data.withColumn("_series", F.lit("all"))
        key_cols = ["_series"]
    spark = series.sparkSession
    ship_package(spark)
    n = partitions or max(spark.sparkContext.defaultParallelism * 4, 8)
    # Hash-partition by series and sort each partition by series and time:
    # a series' rows are then contiguous and in order, and one pandas function per
    # partition fits many series together.
    data = data.repartition(n, *key_cols).sortWithinPartitions(*key_cols, "epoch_seconds")
    schema = _python_model_schema(key_cols)
    names = schema.names

    def frame(rows):
        return pd.DataFrame({name: pd.Series([r.get(name) for r in rows], dtype=object) for name in names})

    def fit_batch(pdf: pd.DataFrame):
        groups = [group for _, group in pdf.groupby(key_cols, sort=False)]
        return _fit_groups(groups, key_cols, configs, with_seasonal, chosen)

    def run(batches):
        for pdf in whole_series(batches, key_cols):
            yield frame(fit_batch(pdf))

    fitted = data.mapInPandas(run, schema)
    models = fitted.select(
        *[
            F.timestamp_seconds("last_epoch_seconds").alias("last_timestamp") if name == "last_timestamp" else name
            for name in model_schema(key_cols).names
        ]
    )
    return models.drop("_series") if not ids else models


def prepare_series(
    panel: DataFrame,
    id_cols: Sequence[str] = ("term",),
    decomposed: bool = True,
) -> DataFrame:
    """Regular series of the panel, with the seasonal part when ``decomposed``."""
    series = regularize(panel, id_cols)
    if not decomposed:
        return series.select(*id_cols, "timestamp", "score")
    return decompose(series, id_cols).select(*id_cols, "timestamp", "score", "seasonal")


def fit_forecaster(
    panel: DataFrame,
    name: str,
    terms=None,
    id_cols: Sequence[str] = ("term",),
    horizon: int = 12,
    auto_arima: bool = True,
    order: tuple[int, int, int] | None = None,
    drift: bool | None = None,
    decompose_series: bool = True,
    min_order: int | None = None,
    max_order: int | None = None,
) -> DataFrame:
    """Fit one forecaster ``name`` with one ARIMA model per series of ``panel``.

    ``terms`` restricts the series (a list or a DataFrame of terms) before any
    work; ``order`` and ``drift`` pin the model instead of searching. The
    pinned random walk with drift without decomposition is fitted in closed
    form natively.
    """
    from trendloom.operators.prepare import select_terms

    rows = select_terms(panel, terms) if terms is not None else panel
    if order == (0, 1, 0) and drift and not decompose_series:
        return fit_drift(regularize(rows, id_cols), name, id_cols, horizon)
    cfg = ModelConfig(
        model_name=name,
        horizon=horizon,
        auto_arima=auto_arima,
        decompose=decompose_series,
        min_order=min_order,
        max_order=max_order,
        order=order,
        drift=drift,
    )
    return fit_models(prepare_series(rows, id_cols, decompose_series), [cfg], id_cols)


# forecasting --------------------------------------------------------------------
def forecast(model: DataFrame, horizon: int | None = None, confidence: float = 0.95) -> DataFrame:
    """Forecast every fitted series of ``model`` for ``horizon`` steps (default: its own).

    Output: the model's id columns, ``model_name``, ``h`` and the forecast
    columns. Each model row carries its coefficients, last values, residuals
    and seasonal indices, so this is a narrow per-partition map.
    """
    ids = [c for c in model.columns if c not in {f.name for f in MODEL_FIELDS}]
    out_schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in ids]
        + [
            T.StructField("model_name", T.StringType()),
            T.StructField("h", T.IntegerType()),
            T.StructField("last_epoch_seconds", T.LongType()),
            T.StructField("forecast_value", T.DoubleType()),
            T.StructField("confidence_interval_lower_bound", T.DoubleType()),
            T.StructField("confidence_interval_upper_bound", T.DoubleType()),
        ]
    )
    fitted = (
        model.where(F.col("status") == "SUCCESS")
        .withColumn("last_epoch_seconds", F.unix_seconds("last_timestamp"))
        .drop("last_timestamp")
    )
    ship_package(model.sparkSession)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            steps = np.full(len(pdf), horizon) if horizon else pdf["horizon"].fillna(12).to_numpy(int)
            names = ("non_seasonal_d", "constant", "ar", "ma", "variance", "tail_y", "tail_w", "resid_tail")
            values, half = forecast_paths(*[pdf[c].to_numpy() for c in names], int(steps.max()), confidence)
            step = np.arange(values.shape[1])
            season = np.zeros((len(pdf), PERIOD))
            for row, indices in zip(season, pdf["seasonal"]):
                if indices is not None and len(indices) == PERIOD:
                    row[:] = indices
            phase = pdf["next_phase"].fillna(0).to_numpy(int)
            values = values + np.take_along_axis(season, (phase[:, None] + step) % PERIOD, axis=1)
            model, at = np.nonzero(step < steps[:, None])
            out = pdf[[*ids, "model_name", "last_epoch_seconds"]].iloc[model].reset_index(drop=True)
            value, width = values[model, at], half[model, at]
            yield out.assign(
                h=at + 1,
                forecast_value=value,
                confidence_interval_lower_bound=value - width,
                confidence_interval_upper_bound=value + width,
            )[out_schema.names]

    # Step dates are computed natively on instants, independent of the session time zone.
    paths = fitted.mapInPandas(run, out_schema)
    return paths.select(
        *ids,
        "model_name",
        "h",
        F.timestamp_seconds(F.col("last_epoch_seconds") + F.col("h") * F.lit(7 * 86400)).alias(
            "forecast_timestamp"
        ),
        "forecast_value",
        "confidence_interval_lower_bound",
        "confidence_interval_upper_bound",
    )


def diagnostics(model: DataFrame, id_cols: Sequence[str] = ("term",)) -> DataFrame:
    """Chosen orders, drift flag, log-likelihood, AIC and variance per fitted series."""
    return model.where(F.col("status") == "SUCCESS").select("model_name", *id_cols, *DIAGNOSTIC_COLUMNS)


def evaluate(model: DataFrame, id_cols: Sequence[str] = ("term",)) -> DataFrame:
    """Evaluation summary of a stored model without new data, with fit status per series."""
    return model.select(
        "model_name", *id_cols, "status", "message", *DIAGNOSTIC_COLUMNS, "n_obs", "horizon"
    )


def compare_models(diag: DataFrame) -> DataFrame:
    """Mean AIC per model ascending (ties by name), with its rank and a best flag."""
    per_model = diag.groupBy("model_name").agg(
        F.avg("AIC").alias("mean_aic"), F.count(F.lit(1)).alias("series")
    )
    ranked = per_model.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("mean_aic").asc_nulls_last(), "model_name"))
    )
    return ranked.withColumn("is_best", F.col("rank") == 1).orderBy("rank")


# scoring -------------------------------------------------------------------------
def errors(actual: str = "actual", predicted: str = "forecast_value") -> list[Column]:
    """MAE, RMSE and MAPE (a fraction; zero actuals left out of it) of matched pairs."""
    diff = F.col(actual) - F.col(predicted)
    return [
        F.avg(F.abs(diff)).alias("mean_absolute_error"),
        F.sqrt(F.avg(diff * diff)).alias("root_mean_squared_error"),
        F.avg(F.when(F.col(actual) != 0, F.abs(diff) / F.col(actual))).alias(
            "mean_absolute_percentage_error"
        ),
    ]


def forecast_accuracy(actuals: DataFrame, fc: DataFrame, by_model: bool = False) -> DataFrame:
    """One-step forecast error against actual scores, joined on term.

    ``actuals`` has ``term, actual_score``; ``fc`` the forecast rows. With
    ``by_model`` one row per model name, else one row for all pairs.
    """
    one_step = fc.where(F.col("h") == 1).select("term", "model_name", "forecast_value")
    known = actuals.where(F.col("actual_score").isNotNull()).select(
        "term", F.col("actual_score").cast("double").alias("actual")
    )
    pairs = known.join(one_step, "term")
    if by_model:
        return pairs.groupBy("model_name").agg(*errors())
    return pairs.agg(*errors())


def holdout_accuracy(panel: DataFrame, series: DataFrame, model_name: str) -> DataFrame:
    """True one-week holdout error of the drift forecast.

    Each term's last regular week is held out; the drift model is fitted on
    the rest and its one-step forecast, which falls on the held-out week, is
    scored against every panel row of that week.
    """
    back = Window.partitionBy("term").orderBy(F.col("timestamp").desc())
    ranked = series.withColumn("from_end", F.row_number().over(back))
    train = ranked.where(F.col("from_end") > 1).drop("from_end")
    model = fit_drift(train, model_name)
    fc = drift_forecast(model, horizon=1).select(
        "term", F.col("forecast_timestamp").alias("timestamp"), "forecast_value"
    )
    actual = panel.where(F.col("score").isNotNull()).select(
        "term", "timestamp", F.col("score").cast("double").alias("actual")
    )
    pairs = join_lookup(actual, fc, ["term", "timestamp"])
    return pairs.agg(*errors()).select(F.lit(model_name).alias("model_name"), "*")


def split_last_week(series: DataFrame, id_cols: Sequence[str] = ("term",)) -> tuple[DataFrame, DataFrame]:
    """Each series without its last regular week, and that held-out week's timestamp and value, ``actual``."""
    back = Window.partitionBy(*id_cols).orderBy(F.col("timestamp").desc())
    ranked = series.withColumn("from_end", F.row_number().over(back))
    train = ranked.where(F.col("from_end") > 1).drop("from_end")
    held = ranked.where(F.col("from_end") == 1).select(*id_cols, "timestamp", F.col("score").alias("actual"))
    return train, held


def holdout_forecasts(
    series: DataFrame, configs: Sequence[ModelConfig], drift_name: str
) -> tuple[DataFrame, DataFrame]:
    """One-step forecasts of each term's held-out last regular week.

    ``series`` is the output of ``regularize`` by term. It is read three times, so
    for a large panel it is best stored first. Returns the held-out weekly values (``term, timestamp, actual``) and the
    forecasts with bounds of every configuration and of the drift walk, all
    fitted on the series without that week.
    """
    train, held = split_last_week(series)
    decomposed = decompose(train).select("term", "timestamp", "score", "seasonal")
    searched = forecast(fit_models(decomposed, configs), horizon=1)
    drift = drift_forecast(fit_drift(train, drift_name), horizon=1)
    cols = [
        "term",
        "model_name",
        F.col("forecast_timestamp").alias("timestamp"),
        "forecast_value",
        "confidence_interval_lower_bound",
        "confidence_interval_upper_bound",
    ]
    return held, searched.select(*cols).unionByName(drift.select(*cols))


def holdout_comparison(
    panel: DataFrame, configs: Sequence[ModelConfig], drift_name: str, series: DataFrame | None = None
) -> DataFrame:
    """One-week holdout error of searched configurations and of the drift walk.

    Every term's last regular week is held out; each configuration (and the
    drift walk) is fitted on the rest. Its one-step forecast is scored against
    every panel row of the held-out week (the three errors and ``pairs``), and
    against the held-out weekly value itself, the quantity the models forecast
    (``weekly_mean_absolute_error``, ``weekly_root_mean_squared_error``).
    ``series`` is ``regularize(panel)``, if it is stored already.

    Both kinds of actual values meet the forecasts in one join, so every model is
    fitted once.
    """
    weekly, fc = holdout_forecasts(regularize(panel) if series is None else series, configs, drift_name)
    rows = panel.where(F.col("score").isNotNull()).select(
        "term", "timestamp", F.col("score").cast("double").alias("actual")
    )
    actual = rows.unionByName(weekly.withColumnRenamed("actual", "weekly_actual"), allowMissingColumns=True)
    diff = F.col("weekly_actual") - F.col("forecast_value")
    scored = actual.join(fc, ["term", "timestamp"]).groupBy("model_name").agg(
        *errors(),
        F.count("actual").alias("pairs"),
        F.avg(F.abs(diff)).alias("weekly_mean_absolute_error"),
        F.sqrt(F.avg(diff * diff)).alias("weekly_root_mean_squared_error"),
    )
    return scored.where(F.col("pairs") > 0)


def interval_coverage(series: DataFrame, configs: Sequence[ModelConfig], drift_name: str) -> DataFrame:
    """Share of held-out weekly values inside each model's one-step interval.

    A calibrated 95% interval covers about 95% of held-out weeks; the mean
    width shows what that coverage costs. ``series`` is as in ``holdout_forecasts``.
    """
    weekly, fc = holdout_forecasts(series, configs, drift_name)
    pairs = weekly.join(fc, ["term", "timestamp"])
    inside = (F.col("actual") >= F.col("confidence_interval_lower_bound")) & (
        F.col("actual") <= F.col("confidence_interval_upper_bound")
    )
    width = F.col("confidence_interval_upper_bound") - F.col("confidence_interval_lower_bound")
    return pairs.groupBy("model_name").agg(
        F.avg(inside.cast("double")).alias("coverage"),
        F.avg(width).alias("mean_interval_width"),
        F.count(F.lit(1)).alias("terms"),
    )


def seasonal_strength(parts: DataFrame, id_cols: Sequence[str] = ("term",)) -> DataFrame:
    """Per series: ``max(0, 1 - var(remainder) / var(seasonal + remainder))``.

    Uses the weeks where the trend, and so the remainder, exists; null with
    fewer than two such weeks or no variation. Zero for series too short to
    have a seasonal part.
    """
    rows = parts.where(F.col("remainder").isNotNull())
    stats = rows.groupBy(*id_cols).agg(
        F.var_pop("remainder").alias("v_rem"),
        F.var_pop(F.col("seasonal") + F.col("remainder")).alias("v_detrended"),
        F.count(F.lit(1)).alias("weeks"),
    )
    strength = F.greatest(F.lit(0.0), F.lit(1.0) - ratio(F.col("v_rem"), F.col("v_detrended")))
    return stats.select(
        *id_cols,
        F.when(F.col("weeks") >= 2, strength).alias("seasonal_strength"),
        "weeks",
    )


def forecast_summary(fc: DataFrame) -> DataFrame:
    """Per term: mean forecast, mean interval width and number of steps."""
    width = F.col("confidence_interval_upper_bound") - F.col("confidence_interval_lower_bound")
    return fc.groupBy("term").agg(
        F.avg("forecast_value").alias("mean_forecast"),
        F.avg(width).alias("mean_interval_width"),
        F.count(F.lit(1)).alias("steps"),
    )


def forecast_range(fc: DataFrame) -> DataFrame:
    """Per term: mean forecast, lowest lower bound and highest upper bound."""
    return fc.groupBy("term").agg(
        F.avg("forecast_value").alias("avg_forecast"),
        F.min("confidence_interval_lower_bound").alias("min_forecast"),
        F.max("confidence_interval_upper_bound").alias("max_forecast"),
    )


# Level and confidence labels of a forecast range.
OUTLOOK_LEVELS = [(70, "very high"), (50, "high"), (30, "moderate")]
OUTLOOK_CONFIDENCE = [(30, "low confidence"), (15, "moderate confidence")]


def forecast_outlook(ranges: DataFrame, panel: DataFrame, recent_rows: int = 10) -> DataFrame:
    """Label each term's forecast by level, confidence and direction.

    The recent mean uses each term's last ``recent_rows`` panel rows (by
    timestamp descending, region, score); the ``row_number`` filter is planned
    as a per-partition group limit before the shuffle.
    """
    order = Window.partitionBy("term").orderBy(
        F.col("timestamp").desc(), F.col("dma_name").asc(), F.col("score").desc_nulls_last()
    )
    last_rows = (
        panel.select("term", "timestamp", "dma_name", "score")
        .withColumn("rn", F.row_number().over(order))
        .where(F.col("rn") <= recent_rows)
    )
    recent = last_rows.groupBy("term").agg(F.avg("score").alias("recent_avg"))
    joined = ranges.join(recent, "term", "left")
    direction = (
        F.when(F.col("avg_forecast") > F.col("recent_avg"), "increasing")
        .when(F.col("avg_forecast") < F.col("recent_avg"), "decreasing")
        .otherwise("stable")
    )
    return joined.select(
        "term",
        "avg_forecast",
        "min_forecast",
        "max_forecast",
        "recent_avg",
        ladder(F.col("avg_forecast"), OUTLOOK_LEVELS, "low").alias("interest_outlook"),
        ladder(F.col("max_forecast") - F.col("min_forecast"), OUTLOOK_CONFIDENCE, "high confidence").alias(
            "confidence"
        ),
        direction.alias("direction"),
    )


def history_with_forecast(history: DataFrame, fc: DataFrame) -> DataFrame:
    """History rows and forecast band on one time axis, tagged by ``kind``."""
    past = history.select(
        "term",
        F.lit("history").alias("kind"),
        "timestamp",
        F.col("score").cast("double").alias("value"),
        F.lit(None).cast("double").alias("lower_bound"),
        F.lit(None).cast("double").alias("upper_bound"),
    )
    future = fc.select(
        "term",
        F.lit("forecast").alias("kind"),
        F.col("forecast_timestamp").alias("timestamp"),
        F.col("forecast_value").alias("value"),
        F.col("confidence_interval_lower_bound").alias("lower_bound"),
        F.col("confidence_interval_upper_bound").alias("upper_bound"),
    )
    return past.unionByName(future)
