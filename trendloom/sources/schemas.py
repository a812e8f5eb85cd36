"""Declared schemas of the input tables and of the tables the jobs write.

Reading with a declared schema keeps types stable whatever the files hold and
lets Spark skip schema inference on large folders.
"""

from pyspark.sql import types as T

TERM_INTEREST = T.StructType(
    [
        T.StructField("dma_name", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("week", T.DateType()),
        T.StructField("rank", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("dma_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PANEL = T.StructType(
    [
        T.StructField("dma_name", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("week", T.DateType()),
        T.StructField("rank", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("avg_score", T.DoubleType()),
        T.StructField("score_stddev", T.DoubleType()),
        T.StructField("interest_level", T.StringType()),
        T.StructField("is_statistical_outlier", T.BooleanType()),
    ]
)

MODEL_CONFIGS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("horizon", T.IntegerType()),
        T.StructField("auto_arima", T.BooleanType()),
        T.StructField("data_frequency", T.StringType()),
        T.StructField("decompose_time_series", T.BooleanType()),
        T.StructField("auto_arima_min_order", T.IntegerType()),
        T.StructField("auto_arima_max_order", T.IntegerType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("dma_name", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("added_on", T.DateType()),
        T.StructField("note", T.StringType()),
    ]
)

STEP_LOG = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("step_name", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)

RETRAIN_LOG = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("procedure_name", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

ANOMALIES = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("week", T.DateType()),
        T.StructField("dma_name", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("avg_score", T.DoubleType()),
        T.StructField("score_stddev", T.DoubleType()),
        T.StructField("z_score", T.DoubleType()),
        T.StructField("severity", T.StringType()),
        T.StructField("anomaly_type", T.StringType()),
    ]
)

METRICS = T.StructType(
    [
        T.StructField("monitoring_date", T.DateType()),
        T.StructField("metric_category", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

WEEKLY_REPORT = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("report_period", T.StringType()),
        T.StructField("total_terms", T.LongType()),
        T.StructField("total_dmas", T.LongType()),
        T.StructField("avg_score", T.DoubleType()),
        T.StructField("generated_insight", T.StringType()),
    ]
)

PIPELINE_LOG = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("step_name", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)

RETRAINING_LOG = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("procedure_name", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)

INPUT_TABLES = {
    "term_interest": TERM_INTEREST,
    "model_configs": MODEL_CONFIGS,
    "watchlist": WATCHLIST,
    "step_log": STEP_LOG,
    "retrain_log": RETRAIN_LOG,
}
