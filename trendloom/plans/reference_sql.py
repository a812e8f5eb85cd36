"""Reference SQL (DuckDB dialect) that states what the standard reports return.

Each constant is a self-contained query over the input tables registered as
views under their own names (``term_interest``, ``watchlist``, ``step_log``,
``retrain_log``). The tests run both the Spark report and its reference SQL
and compare the rows. Correlations use the guarded
``regr_sxy / sqrt(regr_sxx * regr_syy)`` form on both sides, which is null
instead of NaN for constant input.
"""

# The prepared panel since 2022-01-01 and the anomaly table over it.
_PANEL = """
WITH stats AS (
  SELECT term, COUNT(*) AS frequency, AVG(score) AS avg_score, MAX(score) AS max_score,
         STDDEV_SAMP(score) AS score_stddev
  FROM term_interest GROUP BY term
  HAVING COUNT(*) > 52 AND AVG(score) > 10),
panel AS (
  SELECT r.dma_name, r.term, r.week, r.rank, r.score,
         CAST(r.week AS TIMESTAMP) AS timestamp,
         s.avg_score, s.score_stddev,
         CASE WHEN r.score > 80 THEN 'VERY_HIGH' WHEN r.score > 60 THEN 'HIGH'
              WHEN r.score > 40 THEN 'MEDIUM' WHEN r.score > 20 THEN 'LOW' ELSE 'VERY_LOW' END
           AS interest_level,
         COALESCE(ABS(r.score - s.avg_score) > 2 * s.score_stddev, FALSE) AS is_statistical_outlier
  FROM term_interest r JOIN stats s ON r.term = s.term
  WHERE r.week >= DATE '2022-01-01'),
scored AS (
  SELECT term, week, dma_name, score, avg_score, score_stddev,
         (score - avg_score) / NULLIF(score_stddev, 0) AS z_score, is_statistical_outlier
  FROM panel),
anomalies AS (
  SELECT term, week, dma_name, score, avg_score, score_stddev, z_score,
         CASE WHEN ABS(z_score) > 3 THEN 'SEVERE' WHEN ABS(z_score) > 2 THEN 'MODERATE' ELSE 'MILD' END
           AS severity,
         'STATISTICAL' AS anomaly_type
  FROM scored WHERE ABS(z_score) > 2),
pair AS (
  SELECT term, dma_name, AVG(score) AS avg_score, MAX(score) AS max_score, COUNT(*) AS weeks_in_data
  FROM panel GROUP BY term, dma_name),
strong AS (SELECT * FROM pair WHERE avg_score > 30 AND weeks_in_data > 20),
monthly AS (
  SELECT p.term, p.dma_name, YEAR(p.week) AS y, MONTH(p.week) AS m, AVG(p.score) AS mean_score
  FROM panel p JOIN strong s ON p.term = s.term AND p.dma_name = s.dma_name
  GROUP BY 1, 2, 3, 4 HAVING AVG(p.score) IS NOT NULL),
baseline AS (
  SELECT term, dma_name, week, score,
         AVG(score) OVER (PARTITION BY term, dma_name ORDER BY week, score NULLS FIRST
                          ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS prev_avg_score,
         ROW_NUMBER() OVER (PARTITION BY term, dma_name ORDER BY week, score NULLS FIRST) AS position
  FROM panel WHERE week >= DATE '2026-12-31' - INTERVAL 56 DAY),
region AS (SELECT dma_name FROM watchlist WHERE priority = 1 AND dma_name IS NOT NULL),
wt AS (SELECT term, priority FROM watchlist WHERE priority BETWEEN 1 AND 5),
cell AS (
  SELECT p.week, p.dma_name, p.term, MAX(p.score) AS s
  FROM panel p JOIN region r ON p.dma_name = r.dma_name JOIN wt ON p.term = wt.term
  GROUP BY 1, 2, 3),
term_pairs AS (SELECT a.term AS term_a, b.term AS term_b FROM wt a JOIN wt b ON a.term < b.term),
corrs AS (
  SELECT pr.term_a, pr.term_b,
         REGR_SXY(cb.s, ca.s) / NULLIF(SQRT(REGR_SXX(cb.s, ca.s) * REGR_SYY(cb.s, ca.s)), 0)
           AS correlation
  FROM term_pairs pr
  LEFT JOIN cell ca ON ca.term = pr.term_a
  LEFT JOIN cell cb ON cb.term = pr.term_b AND cb.week = ca.week AND cb.dma_name = ca.dma_name
  GROUP BY 1, 2)
"""


def _over_panel(body: str) -> str:
    return _PANEL + body


PREPARE_PANEL_SQL = _over_panel("SELECT * FROM panel")

TERM_STATS_SQL = _over_panel("SELECT term, frequency, avg_score, max_score, score_stddev FROM stats")

TERM_HISTORY_SQL = _over_panel(
    "SELECT term, timestamp, score FROM panel WHERE term IN (SELECT term FROM watchlist)"
)

TOP_SERIES_SQL = _over_panel(
    """SELECT term, dma_name, avg_score AS avg_popularity, weeks_in_data, max_score AS max_popularity
FROM pair ORDER BY avg_score DESC NULLS LAST, term, dma_name LIMIT 50"""
)

REGION_RANKING_SQL = _over_panel(
    """SELECT dma_name, COUNT(DISTINCT term) AS unique_terms, AVG(score) AS avg_popularity
FROM panel GROUP BY dma_name HAVING COUNT(DISTINCT term) > 50
ORDER BY avg_popularity DESC NULLS LAST, dma_name LIMIT 15"""
)

LIST_TERMS_SQL = _over_panel("SELECT DISTINCT term FROM panel ORDER BY term LIMIT 20")

WATCHLIST_COUNTS_SQL = _over_panel(
    "SELECT term, COUNT(*) AS count FROM panel WHERE term IN (SELECT term FROM watchlist) GROUP BY term"
)

MOST_FREQUENT_TERMS_SQL = _over_panel(
    "SELECT term, COUNT(*) AS row_count FROM panel GROUP BY term ORDER BY row_count DESC, term LIMIT 3"
)

SELECT_MODEL_TERMS_SQL = _over_panel(
    """, present AS (SELECT DISTINCT term FROM panel WHERE term IN (SELECT term FROM watchlist))
SELECT term FROM present
UNION ALL
SELECT term FROM (SELECT term, COUNT(*) AS n FROM panel GROUP BY term ORDER BY n DESC, term LIMIT 3)
WHERE NOT EXISTS (SELECT 1 FROM present)"""
)

FORECASTABLE_TERMS_SQL = _over_panel(
    """SELECT term, COUNT(*) AS data_points, AVG(score) AS avg_score, MIN(week) AS first_week,
       MAX(week) AS last_week
FROM panel GROUP BY term HAVING COUNT(*) > 52
ORDER BY avg_score DESC NULLS LAST, term LIMIT 10"""
)

WATCHLIST_REGIONS_SQL = _over_panel(
    """SELECT dma_name, AVG(score) AS avg_score, COUNT(*) AS weeks_in_data
FROM panel WHERE term IN (SELECT term FROM watchlist) GROUP BY dma_name
HAVING AVG(score) > 10 AND COUNT(*) > 5
ORDER BY avg_score DESC NULLS LAST, dma_name LIMIT 10"""
)

LATEST_ACTUALS_SQL = _over_panel(
    """SELECT p.term, p.timestamp, p.score AS actual_score
FROM panel p JOIN (SELECT term, MAX(timestamp) AS ts FROM panel GROUP BY term) l
  ON p.term = l.term AND p.timestamp = l.ts"""
)

SCORE_ANOMALIES_SQL = _over_panel(
    """SELECT term, week, dma_name, score, avg_score, score_stddev, z_score,
       CASE WHEN ABS(z_score) > 3 THEN 'SEVERE' WHEN ABS(z_score) > 2 THEN 'MODERATE' ELSE 'MILD' END
         AS severity
FROM scored"""
)

TOP_ANOMALIES_SQL = _over_panel(
    """SELECT term, week, dma_name, score, avg_score, score_stddev, z_score,
       CASE WHEN ABS(z_score) > 3 THEN 'SEVERE' WHEN ABS(z_score) > 2 THEN 'MODERATE' ELSE 'MILD' END
         AS severity
FROM scored WHERE is_statistical_outlier
ORDER BY ABS(z_score) DESC NULLS LAST, term, week, dma_name LIMIT 20"""
)

BUILD_ANOMALY_TABLE_SQL = _over_panel("SELECT * FROM anomalies")

SEVERITY_COUNTS_SQL = _over_panel(
    "SELECT severity, COUNT(*) AS count FROM anomalies GROUP BY severity ORDER BY count DESC, severity"
)

ROLLING_BASELINE_SQL = _over_panel("SELECT term, dma_name, week, score, prev_avg_score FROM baseline")

TRENDING_TERMS_SQL = _over_panel(
    """, per_pair AS (
  SELECT term, dma_name, MAX(week) AS latest_week, MAX(score) AS latest_score,
         MAX(prev_avg_score) AS previous_avg_score
  FROM baseline GROUP BY term, dma_name),
rated AS (
  SELECT *, (latest_score - previous_avg_score) / NULLIF(previous_avg_score, 0) AS growth_rate
  FROM per_pair)
SELECT term, dma_name, latest_week, latest_score, previous_avg_score, growth_rate,
       CASE WHEN growth_rate > 0.5 THEN 'RAPID_GROWTH' WHEN growth_rate > 0.2 THEN 'MODERATE_GROWTH'
            WHEN growth_rate > 0 THEN 'SLOW_GROWTH' ELSE 'DECLINING' END AS growth_category
FROM rated WHERE previous_avg_score > 10 AND latest_score > 20 AND growth_rate > 0.2
ORDER BY growth_rate DESC"""
)

TRENDING_TERMS_LAST_SQL = _over_panel(
    """, last_row AS (
  SELECT term, dma_name, week AS latest_week, score AS latest_score,
         prev_avg_score AS previous_avg_score
  FROM baseline
  QUALIFY position = MAX(position) OVER (PARTITION BY term, dma_name)),
rated AS (
  SELECT *, (latest_score - previous_avg_score) / NULLIF(previous_avg_score, 0) AS growth_rate
  FROM last_row)
SELECT term, dma_name, latest_week, latest_score, previous_avg_score, growth_rate,
       CASE WHEN growth_rate > 0.5 THEN 'RAPID_GROWTH' WHEN growth_rate > 0.2 THEN 'MODERATE_GROWTH'
            WHEN growth_rate > 0 THEN 'SLOW_GROWTH' ELSE 'DECLINING' END AS growth_category
FROM rated WHERE previous_avg_score > 10 AND latest_score > 20 AND growth_rate > 0.2"""
)

STRONG_SERIES_SQL = _over_panel(
    """SELECT term, dma_name, avg_score, max_score, weeks_in_data FROM strong
ORDER BY avg_score DESC, term, dma_name LIMIT 10"""
)

_ADVICE = """
       CASE WHEN avg_score > 70 THEN 'very high' WHEN avg_score > 50 THEN 'high'
            WHEN avg_score > 30 THEN 'moderate' ELSE 'low' END AS trend,
       CASE WHEN avg_score > 70 THEN 'Consider creating content or products related to this term as it shows strong sustained interest.'
            WHEN avg_score > 50 THEN 'This term has consistent interest; monitor for seasonal patterns.'
            WHEN avg_score > 30 THEN 'This term shows steady interest; consider it for long-term strategies.'
            ELSE 'This term has limited interest; monitor for potential growth.' END AS recommendation"""

SERIES_RECOMMENDATIONS_SQL = _over_panel(
    f"SELECT term, dma_name, avg_score, max_score, {_ADVICE} FROM strong"
)


def _growth_sql(x: str) -> str:
    return f""", corr AS (
  SELECT term, dma_name,
         REGR_SXY(mean_score, {x}) / NULLIF(SQRT(REGR_SXX(mean_score, {x}) * REGR_SYY(mean_score, {x})), 0)
           AS correlation
  FROM monthly GROUP BY term, dma_name)"""


_DIRECTION = """CASE WHEN correlation > 0.3 THEN 'Growing' WHEN correlation < -0.3 THEN 'Declining'
            ELSE 'Stable' END"""

GROWTH_CORRELATION_SQL = _over_panel(
    _growth_sql("CAST(m AS DOUBLE)")
    + f"\nSELECT term, dma_name, correlation, {_DIRECTION} AS trend_direction FROM corr"
)

GROWTH_CORRELATION_ELAPSED_SQL = _over_panel(
    _growth_sql("CAST(12 * y + m AS DOUBLE)")
    + f"\nSELECT term, dma_name, correlation, {_DIRECTION} AS trend_direction FROM corr"
)

STRONG_SERIES_INSIGHTS_SQL = _over_panel(
    _growth_sql("CAST(m AS DOUBLE)")
    + f"""
SELECT s.term, s.dma_name, s.avg_score, s.max_score, s.weeks_in_data, {_ADVICE},
       c.correlation, {_DIRECTION} AS trend_direction
FROM strong s LEFT JOIN corr c ON s.term = c.term AND s.dma_name = c.dma_name"""
)

PIVOT_WATCHLIST_SQL = _over_panel(
    """SELECT p.week, p.dma_name,
       MAX(CASE WHEN wt.priority = 1 THEN p.score END) AS score_p1,
       MAX(CASE WHEN wt.priority = 2 THEN p.score END) AS score_p2,
       MAX(CASE WHEN wt.priority = 3 THEN p.score END) AS score_p3,
       MAX(CASE WHEN wt.priority = 4 THEN p.score END) AS score_p4,
       MAX(CASE WHEN wt.priority = 5 THEN p.score END) AS score_p5
FROM panel p JOIN region r ON p.dma_name = r.dma_name JOIN wt ON p.term = wt.term
GROUP BY 1, 2"""
)

TERM_CORRELATIONS_SQL = _over_panel("SELECT term_a, term_b, correlation FROM corrs")

CORRELATION_MATRIX_SQL = _over_panel(
    """SELECT term_a, term_b, correlation FROM corrs
UNION ALL SELECT term_b, term_a, correlation FROM corrs
UNION ALL SELECT term, term, 1.0 FROM wt"""
)

VIEW_TOP_TERMS_SQL = _over_panel(
    """SELECT term, dma_name, avg_score, weeks_in_data AS week_count FROM pair WHERE avg_score > 20
ORDER BY avg_score DESC"""
)

VIEW_RECENT_TRENDS_SQL = _over_panel(
    """SELECT term, MAX(score) AS recent_score, AVG(score) AS avg_score, COUNT(*) AS data_points
FROM panel WHERE week >= DATE '2026-12-31' - INTERVAL 90 DAY
GROUP BY term HAVING COUNT(*) > 8 ORDER BY recent_score DESC"""
)

DASHBOARD_TOP_TERMS_SQL = _over_panel(
    "SELECT term, dma_name, avg_score, max_score, weeks_in_data FROM pair WHERE avg_score > 20"
)

DASHBOARD_ANOMALIES_SQL = _over_panel(
    """SELECT term, week, dma_name, score, anomaly_type, severity,
       CASE WHEN severity = 'SEVERE' THEN 'Immediate attention needed - consider investigating the cause'
            WHEN severity = 'MODERATE' THEN 'Monitor closely - may indicate emerging trends'
            ELSE 'Note for future reference' END AS recommendation
FROM anomalies WHERE severity IN ('SEVERE', 'MODERATE')"""
)

DASHBOARD_DMA_ANALYSIS_SQL = _over_panel(
    """SELECT dma_name, COUNT(DISTINCT term) AS unique_terms, AVG(score) AS avg_score,
       MAX(score) AS max_score
FROM panel GROUP BY dma_name HAVING COUNT(DISTINCT term) > 5 AND AVG(score) > 15"""
)

DASHBOARD_SUMMARY_SQL = _over_panel(
    """SELECT (SELECT COUNT(DISTINCT term) FROM panel) AS total_terms,
       (SELECT AVG(score) FROM panel) AS overall_avg_score,
       (SELECT COUNT(*) FROM anomalies) AS total_anomalies,
       (SELECT COUNT(*) FROM anomalies WHERE severity = 'SEVERE') AS severe_anomalies,
       (SELECT COUNT(DISTINCT dma_name) FROM panel WHERE score > 20) AS total_dmas,
       DATE '2026-12-31' AS last_updated"""
)

PREVIEW_TOP_TERMS_SQL = _over_panel(
    """SELECT term, dma_name, avg_score, max_score, weeks_in_data FROM pair WHERE avg_score > 20
ORDER BY avg_score DESC, term, dma_name LIMIT 5"""
)

READINESS_METRICS_SQL = _over_panel(
    """, agg AS (
  SELECT COUNT(*) AS n, COUNT(DISTINCT term) AS terms,
         COUNT(*) FILTER (WHERE week >= DATE '2026-12-31' - INTERVAL 30 DAY) AS recent
  FROM panel)
SELECT DATE '2026-12-31' AS monitoring_date, 'DATA_QUALITY' AS metric_category,
       'TOTAL_RECORDS' AS metric_name, CAST(n AS DOUBLE) AS metric_value,
       CASE WHEN n > 1000 THEN 'OPTIMAL' WHEN n > 100 THEN 'ACCEPTABLE' ELSE 'NEEDS_ATTENTION' END AS status
FROM agg
UNION ALL
SELECT DATE '2026-12-31', 'DATA_COVERAGE', 'UNIQUE_TERMS', CAST(terms AS DOUBLE),
       CASE WHEN terms > 50 THEN 'OPTIMAL' WHEN terms > 10 THEN 'ACCEPTABLE' ELSE 'NEEDS_ATTENTION' END
FROM agg
UNION ALL
SELECT DATE '2026-12-31', 'DATA_FRESHNESS', 'LATEST_DATE', CAST(recent AS DOUBLE), 'NORMAL' FROM agg"""
)

REFRESH_MONITORING_DASHBOARD_SQL = _over_panel(
    """, agg AS (
  SELECT COUNT(*) AS n, COUNT(DISTINCT term) AS terms, COUNT(DISTINCT dma_name) AS dmas,
         COUNT(*) FILTER (WHERE score IS NULL) AS missing
  FROM panel)
SELECT DATE '2026-12-31' AS monitoring_date, 'DATA_STATS' AS metric_category,
       'TOTAL_RECORDS' AS metric_name, CAST(n AS DOUBLE) AS metric_value, 'NORMAL' AS status FROM agg
UNION ALL SELECT DATE '2026-12-31', 'TERM_STATS', 'UNIQUE_TERMS', CAST(terms AS DOUBLE), 'NORMAL' FROM agg
UNION ALL SELECT DATE '2026-12-31', 'DMA_STATS', 'UNIQUE_DMAS', CAST(dmas AS DOUBLE), 'NORMAL' FROM agg
UNION ALL
SELECT DATE '2026-12-31', 'DATA_QUALITY', 'MISSING_VALUES', CAST(missing AS DOUBLE),
       CASE WHEN missing > 100 THEN 'CRITICAL' WHEN missing > 10 THEN 'WARNING' ELSE 'NORMAL' END
FROM agg"""
)

GENERATE_WEEKLY_REPORT_SQL = _over_panel(
    """, agg AS (
  SELECT COUNT(DISTINCT term) AS total_terms, COUNT(DISTINCT dma_name) AS total_dmas,
         AVG(score) AS avg_score
  FROM panel WHERE week >= DATE '2026-12-31' - INTERVAL 7 DAY)
SELECT DATE '2026-12-31' AS report_date, 'WEEKLY' AS report_period, total_terms, total_dmas, avg_score,
       'Weekly analysis completed. ' || total_terms || ' terms tracked across ' || total_dmas
       || ' DMAs with average score of '
       || CAST(ROUND(CAST(avg_score AS DECIMAL(38, 10)), 1) AS DECIMAL(38, 1)) || '.' AS generated_insight
FROM agg"""
)

STEP_DURATIONS_SQL = """
SELECT entry_id, run_id, step_name, status, message, start_time,
       CAST(TRUNC((EPOCH_US(end_time) - EPOCH_US(start_time)) / 1000000.0) AS BIGINT) AS duration_seconds
FROM step_log WHERE pipeline_name = 'complete_pipeline' ORDER BY start_time, seq"""

LATEST_STEP_STATUS_SQL = """
SELECT step_name, status, entry_id FROM step_log
QUALIFY ROW_NUMBER() OVER (PARTITION BY step_name ORDER BY start_time DESC, seq DESC, entry_id DESC) = 1"""

RETRAIN_RUN_STATES_SQL = """
SELECT run_id, procedure_name, start_time, end_time, status, message FROM retrain_log
QUALIFY ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY entry_id DESC) = 1"""

CLOSE_RETRAIN_RUN_SQL = """
WITH latest AS (
  SELECT MAX(start_time) AS ls FROM retrain_log WHERE procedure_name = 'simple_retrain_models'),
marked AS (
  SELECT r.*, (r.procedure_name = 'simple_retrain_models' AND r.start_time = l.ls) AS hit
  FROM retrain_log r CROSS JOIN latest l)
SELECT entry_id, run_id, procedure_name, start_time,
       CASE WHEN hit THEN TIMESTAMPTZ '2027-02-01 00:00:00+00' ELSE end_time END AS end_time,
       CASE WHEN hit THEN 'COMPLETED' ELSE status END AS status,
       CASE WHEN hit THEN 'Models retrained successfully' ELSE message END AS message
FROM marked"""

# Regular weekly series per term, the random walk with drift fitted to them
# and its twelve-week forecast with 95% bounds.
_SERIES = """,
weekly AS (
  SELECT term, week, AVG(score) AS v FROM panel GROUP BY term, week HAVING AVG(score) IS NOT NULL),
bounds AS (SELECT term, MIN(week) AS f, MAX(week) AS l FROM weekly GROUP BY term),
grid AS (
  SELECT term, CAST(UNNEST(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE)
           AS week
  FROM bounds),
filled AS (SELECT g.term, g.week, w.v FROM grid g LEFT JOIN weekly w ON g.term = w.term AND g.week = w.week),
near AS (
  SELECT term, week, v,
    LAST_VALUE(CASE WHEN v IS NOT NULL THEN week END IGNORE NULLS)
      OVER (PARTITION BY term ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pw,
    LAST_VALUE(v IGNORE NULLS)
      OVER (PARTITION BY term ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    FIRST_VALUE(CASE WHEN v IS NOT NULL THEN week END IGNORE NULLS)
      OVER (PARTITION BY term ORDER BY week ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nw,
    FIRST_VALUE(v IGNORE NULLS)
      OVER (PARTITION BY term ORDER BY week ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
  FROM filled),
series AS (
  SELECT term, week, CAST(week AS TIMESTAMP) AS timestamp,
         COALESCE(v, pv + (nv - pv) * CAST(week - pw AS DOUBLE) / CAST(nw - pw AS DOUBLE)) AS score,
         v IS NULL AS interpolated
  FROM near),
diffs AS (
  SELECT term, timestamp, score, score - LAG(score) OVER (PARTITION BY term ORDER BY timestamp) AS diff
  FROM series),
drift AS (
  SELECT term, COUNT(*) AS n, ARG_MIN(score, timestamp) AS y1, ARG_MAX(score, timestamp) AS yn,
         MAX(timestamp) AS tn, VAR_POP(diff) AS variance
  FROM diffs GROUP BY term HAVING COUNT(*) >= 2),
fc AS (
  SELECT term, h, tn + h * INTERVAL 7 DAY AS forecast_timestamp,
         yn + h * ((yn - y1) / (n - 1)) AS forecast_value,
         1.959963984540054 * SQRT(h * variance) AS half
  FROM drift CROSS JOIN range(1, 13) AS t(h)),
drift_fc AS (
  SELECT term, h, forecast_timestamp, forecast_value,
         forecast_value - half AS confidence_interval_lower_bound,
         forecast_value + half AS confidence_interval_upper_bound
  FROM fc),
latest AS (
  SELECT p.term, p.timestamp, p.score AS actual_score
  FROM panel p JOIN (SELECT term, MAX(timestamp) AS ts FROM panel GROUP BY term) l
    ON p.term = l.term AND p.timestamp = l.ts),
ranges AS (
  SELECT term, AVG(forecast_value) AS avg_forecast, MIN(confidence_interval_lower_bound) AS min_forecast,
         MAX(confidence_interval_upper_bound) AS max_forecast
  FROM drift_fc GROUP BY term),
top3 AS (SELECT term, COUNT(*) AS n FROM panel GROUP BY term ORDER BY n DESC, term LIMIT 3),
present AS (SELECT DISTINCT term FROM panel WHERE term IN (SELECT term FROM watchlist)),
model_terms AS (
  SELECT term FROM present UNION ALL SELECT term FROM top3 WHERE NOT EXISTS (SELECT 1 FROM present))
"""

_ERRORS = """AVG(ABS(actual - f)) AS mean_absolute_error,
       SQRT(AVG((actual - f) * (actual - f))) AS root_mean_squared_error,
       AVG(CASE WHEN actual <> 0 THEN ABS(actual - f) / actual END) AS mean_absolute_percentage_error"""


def _over_series(body: str) -> str:
    return _PANEL + _SERIES + body


REGULARIZE_SERIES_SQL = _over_series("SELECT term, timestamp, score, interpolated FROM series")

_DECOMPOSED = """, pos AS (
  SELECT term, timestamp, score,
         ROW_NUMBER() OVER (PARTITION BY term ORDER BY timestamp) AS i,
         COUNT(*) OVER (PARTITION BY term) AS n,
         (SUM(score) OVER (PARTITION BY term ORDER BY timestamp ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING)
          + 0.5 * (LAG(score, 26) OVER (PARTITION BY term ORDER BY timestamp)
                   + LEAD(score, 26) OVER (PARTITION BY term ORDER BY timestamp))) / 52.0 AS t_raw
  FROM series),
tr AS (
  SELECT *, CASE WHEN i > 26 AND i <= n - 26 THEN t_raw END AS trend, (i - 1) % 52 AS phase FROM pos),
pm AS (SELECT term, phase, AVG(score - trend) AS m FROM tr GROUP BY term, phase),
pc AS (SELECT term, AVG(m) AS c FROM pm GROUP BY term),
tr2 AS (
  SELECT tr.*, CASE WHEN tr.n >= 104 THEN COALESCE(pm.m - pc.c, 0.0) ELSE 0.0 END AS seasonal
  FROM tr LEFT JOIN pm ON tr.term = pm.term AND tr.phase = pm.phase LEFT JOIN pc ON tr.term = pc.term)
"""

DECOMPOSE_SERIES_SQL = _over_series(
    _DECOMPOSED
    + "SELECT term, timestamp, score, trend, seasonal, score - trend - seasonal AS remainder FROM tr2"
)

SEASONAL_STRENGTH_SQL = _over_series(
    _DECOMPOSED
    + """, parts AS (
  SELECT term, score - trend - seasonal AS remainder, seasonal FROM tr2 WHERE trend IS NOT NULL),
agg AS (
  SELECT term, VAR_POP(remainder) AS v_rem, VAR_POP(seasonal + remainder) AS v_det, COUNT(*) AS weeks
  FROM parts GROUP BY term)
SELECT term, CASE WHEN weeks >= 2 THEN GREATEST(0.0, 1.0 - v_rem / NULLIF(v_det, 0)) END AS seasonal_strength, weeks
FROM agg"""
)

FORECAST_DRIFT_SQL = _over_series(
    """SELECT term, forecast_timestamp, forecast_value, confidence_interval_lower_bound,
       confidence_interval_upper_bound FROM drift_fc"""
)

DRIFT_FIT_DIAGNOSTICS_SQL = _over_series(
    """SELECT 'drift_walk' AS model_name, term, CAST(0 AS BIGINT) AS non_seasonal_p,
       CAST(1 AS BIGINT) AS non_seasonal_d, CAST(0 AS BIGINT) AS non_seasonal_q, TRUE AS has_drift,
       -(n - 1) / 2.0 * (LN(2 * PI() * GREATEST(variance, 1e-10)) + 1) AS log_likelihood,
       (n - 1) * (LN(2 * PI() * GREATEST(variance, 1e-10)) + 1) + 4 AS AIC,
       variance
FROM drift"""
)

FORECAST_SUMMARY_SQL = _over_series(
    """SELECT term, AVG(forecast_value) AS mean_forecast,
       AVG(confidence_interval_upper_bound - confidence_interval_lower_bound) AS mean_interval_width,
       COUNT(*) AS steps
FROM drift_fc GROUP BY term"""
)

FORECAST_RANGE_SQL = _over_series("SELECT * FROM ranges")

FORECAST_OUTLOOK_SQL = _over_series(
    """, last10 AS (
  SELECT term, score FROM panel
  QUALIFY ROW_NUMBER() OVER (PARTITION BY term ORDER BY timestamp DESC, dma_name, score DESC NULLS LAST) <= 10),
recent AS (SELECT term, AVG(score) AS recent_avg FROM last10 GROUP BY term)
SELECT r.term, r.avg_forecast, r.min_forecast, r.max_forecast, c.recent_avg,
       CASE WHEN r.avg_forecast > 70 THEN 'very high' WHEN r.avg_forecast > 50 THEN 'high'
            WHEN r.avg_forecast > 30 THEN 'moderate' ELSE 'low' END AS interest_outlook,
       CASE WHEN r.max_forecast - r.min_forecast > 30 THEN 'low confidence'
            WHEN r.max_forecast - r.min_forecast > 15 THEN 'moderate confidence'
            ELSE 'high confidence' END AS confidence,
       CASE WHEN r.avg_forecast > c.recent_avg THEN 'increasing'
            WHEN r.avg_forecast < c.recent_avg THEN 'decreasing' ELSE 'stable' END AS direction
FROM ranges r LEFT JOIN recent c ON r.term = c.term"""
)

FORECAST_ACCURACY_SQL = _over_series(
    f""", pairs AS (
  SELECT CAST(l.actual_score AS DOUBLE) AS actual, f.forecast_value AS f
  FROM latest l JOIN drift_fc f ON l.term = f.term AND f.h = 1
  WHERE l.actual_score IS NOT NULL)
SELECT 'drift_walk' AS model_name, {_ERRORS} FROM pairs"""
)

HOLDOUT_ACCURACY_SQL = _over_series(
    f""", ranked AS (
  SELECT term, timestamp, score, ROW_NUMBER() OVER (PARTITION BY term ORDER BY timestamp DESC) AS back
  FROM series),
train AS (
  SELECT term, timestamp, score, score - LAG(score) OVER (PARTITION BY term ORDER BY timestamp) AS diff
  FROM ranked WHERE back > 1),
m AS (
  SELECT term, COUNT(*) AS n, ARG_MIN(score, timestamp) AS y1, ARG_MAX(score, timestamp) AS yn,
         MAX(timestamp) AS tn
  FROM train GROUP BY term HAVING COUNT(*) >= 2),
one AS (SELECT term, tn + INTERVAL 7 DAY AS ts, yn + (yn - y1) / (n - 1) AS f FROM m),
pairs AS (
  SELECT CAST(p.score AS DOUBLE) AS actual, o.f
  FROM panel p JOIN one o ON p.term = o.term AND p.timestamp = o.ts WHERE p.score IS NOT NULL)
SELECT 'drift_walk' AS model_name, {_ERRORS} FROM pairs"""
)

HISTORY_WITH_FORECAST_SQL = _over_series(
    """SELECT term, 'history' AS kind, timestamp, CAST(score AS DOUBLE) AS value,
       CAST(NULL AS DOUBLE) AS lower_bound, CAST(NULL AS DOUBLE) AS upper_bound
FROM panel WHERE term IN (SELECT term FROM model_terms)
UNION ALL
SELECT term, 'forecast', forecast_timestamp, forecast_value, confidence_interval_lower_bound,
       confidence_interval_upper_bound
FROM drift_fc WHERE term IN (SELECT term FROM model_terms)"""
)

DASHBOARD_FORECASTS_SQL = _over_series(
    """SELECT term, forecast_timestamp, forecast_value, confidence_interval_lower_bound,
       confidence_interval_upper_bound,
       CASE WHEN forecast_value > 70 THEN 'VERY_HIGH' WHEN forecast_value > 50 THEN 'HIGH'
            WHEN forecast_value > 30 THEN 'MEDIUM' ELSE 'LOW' END AS predicted_interest_level
FROM drift_fc WHERE term IN (SELECT term FROM top3)"""
)

STREAM_INTEREST_UPSERT_SQL = """
SELECT dma_name, term, week, rank, score, dma_id, loaded_at FROM term_interest
QUALIFY ROW_NUMBER() OVER (PARTITION BY term, dma_name, week
                           ORDER BY loaded_at DESC, score DESC NULLS LAST, rank DESC) = 1"""

STREAM_WEEKLY_HEALTH_SQL = """
SELECT week, COUNT(*) AS total_records, COUNT(DISTINCT term) AS unique_terms,
       COUNT(DISTINCT dma_name) AS unique_dmas, COUNT(*) FILTER (WHERE score IS NULL) AS missing_values
FROM term_interest GROUP BY week"""

ENSURE_ANOMALY_TABLE_SQL = BUILD_ANOMALY_TABLE_SQL

ENSURE_PRODUCTION_FORECASTER_SQL = _over_panel(
    """SELECT 'production_forecast_model' AS model_name, term FROM
  (SELECT term, COUNT(*) AS n FROM panel GROUP BY term ORDER BY n DESC, term LIMIT 3)"""
)

PUBLISH_DASHBOARD_VIEWS_SQL = """
SELECT * FROM (VALUES ('dashboard_anomalies'), ('dashboard_dma_analysis'), ('dashboard_forecasts'),
  ('dashboard_summary'), ('dashboard_top_terms'), ('dashboard_trending_terms'), ('view_recent_trends'),
  ('view_top_terms')) AS v(view_name)"""

REGION_SKEW_SQL = _over_panel(
    """, per_region AS (
  SELECT dma_name, COUNT(*) AS rows, COUNT(DISTINCT term) AS terms FROM panel GROUP BY dma_name),
totals AS (SELECT COUNT(*) AS all_rows, COUNT(DISTINCT term) AS all_terms FROM panel)
SELECT dma_name, rows, terms, rows / all_rows AS row_share, terms / all_terms AS term_share
FROM per_region CROSS JOIN totals ORDER BY row_share DESC, dma_name"""
)

RETRAIN_AND_CLOSE_RUN_SQL = f"""
SELECT * FROM ({RETRAIN_RUN_STATES_SQL}) UNION ALL
SELECT COALESCE(MAX(run_id), 0) + 1, 'simple_retrain_models', TIMESTAMP '2027-02-01 00:00:00',
       TIMESTAMP '2027-02-01 00:10:00', 'COMPLETED', 'Simple retraining completed successfully' FROM retrain_log"""

_CURRENT = """current AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY term, dma_name, week
                                 ORDER BY loaded_at DESC, score DESC NULLS LAST, rank DESC) AS place
    FROM term_interest) WHERE place = 1)"""

INCREMENTAL_PANEL_REFRESH_SQL = f"""
WITH {_CURRENT},
stats AS (
  SELECT term, AVG(score) AS avg_score, STDDEV_SAMP(score) AS score_stddev,
         MAX(loaded_at) > TIMESTAMP '2026-12-01' AS rebuilt
  FROM current GROUP BY term HAVING COUNT(*) > 52 AND AVG(score) > 10)
SELECT dma_name, term, week, rank, score, CAST(week AS TIMESTAMP) AS timestamp, avg_score, score_stddev,
       CASE WHEN score > 80 THEN 'VERY_HIGH' WHEN score > 60 THEN 'HIGH' WHEN score > 40 THEN 'MEDIUM'
            WHEN score > 20 THEN 'LOW' ELSE 'VERY_LOW' END AS interest_level,
       COALESCE(ABS(score - avg_score) > 2 * score_stddev, FALSE) AS is_statistical_outlier, rebuilt
FROM current JOIN stats USING (term) WHERE week >= DATE '2022-01-01'"""

STREAM_INTEREST_ALERTS_SQL = f"""
WITH {_CURRENT},
based AS (
  SELECT *, AVG(score) OVER (PARTITION BY term, dma_name ORDER BY week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS baseline
  FROM current)
SELECT term, dma_name, week, score, baseline, (score - baseline) / baseline AS growth_rate,
       CASE WHEN (score - baseline) / baseline > 0.5 THEN 'RAPID_GROWTH' ELSE 'MODERATE_GROWTH' END AS growth_category
FROM based WHERE baseline > 10 AND score > 20 AND (score - baseline) / baseline > 0.2"""

INGEST_DELIVERIES_SQL = """
WITH checked AS (
  SELECT *, NOT COALESCE(
      regexp_matches(term, '[^\\s\\x0B\\x85\\p{Z}]') AND regexp_matches(dma_name, '[^\\s\\x0B\\x85\\p{Z}]')
      AND dayofweek(week) = 0 AND rank BETWEEN 1 AND 25 AND COALESCE(score BETWEEN 0 AND 100, TRUE), FALSE) AS invalid
  FROM term_interest),
placed AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY invalid, term, dma_name, week, rank, score, dma_id, loaded_at) AS copy,
         ROW_NUMBER() OVER (PARTITION BY invalid, term, dma_name, week
                            ORDER BY loaded_at DESC, score DESC NULLS LAST, rank DESC, dma_id DESC) AS place
  FROM checked)
SELECT CAST(loaded_at AS DATE) AS delivery_date, COUNT(*) AS deliveries, COUNT(*) FILTER (invalid) AS invalid,
       COUNT(*) FILTER (NOT invalid AND copy > 1) AS repeated,
       COUNT(*) FILTER (NOT invalid AND copy = 1) - COUNT(*) FILTER (NOT invalid AND place = 1) AS superseded,
       COUNT(*) FILTER (NOT invalid AND place = 1) AS current
FROM placed GROUP BY 1"""

FORECAST_BACKTEST_SQL = _over_series(
    f""", numbered AS (
  SELECT term, score AS y, interpolated, ROW_NUMBER() OVER (PARTITION BY term ORDER BY timestamp) AS i,
         score - LAG(score) OVER (PARTITION BY term ORDER BY timestamp) AS d
  FROM series),
origins AS (
  SELECT *, FIRST_VALUE(y) OVER so_far AS y_1, VAR_POP(d) OVER so_far AS v FROM numbered
  WINDOW so_far AS (PARTITION BY term ORDER BY i ROWS UNBOUNDED PRECEDING)),
targets AS (
  SELECT term, i - h AS i, h, y, interpolated, LAG(y, 52) OVER (PARTITION BY term, h ORDER BY i) AS repeat
  FROM numbered CROSS JOIN range(1, 13) hs(h)),
judged AS (
  SELECT h AS horizon, t.y AS actual, o.y + h * (o.y - o.y_1) / (o.i - 1) AS drift, t.repeat,
         1.959963984540054 * SQRT(h * o.v) + 1e-9 AS margin
  FROM origins o JOIN targets t ON t.term = o.term AND t.i = o.i
  WHERE o.i >= 52 AND NOT o.interpolated AND NOT t.interpolated),
pairs AS (
  SELECT 'drift_walk' AS model_name, horizon, actual, drift AS f,
         CASE WHEN ABS(actual - drift) <= margin THEN 1 ELSE 0 END AS inside FROM judged
  UNION ALL SELECT 'seasonal_repeat', horizon, actual, repeat, NULL FROM judged)
SELECT model_name, horizon, COUNT(*) AS pairs, {_ERRORS}, AVG(inside) AS interval_coverage
FROM pairs GROUP BY 1, 2"""
)

LEADING_TERMS_SQL = _over_series(
    """, changes AS (
  SELECT term, timestamp, score - LAG(score) OVER (PARTITION BY term ORDER BY timestamp) AS c FROM series),
rated AS (
  SELECT a.term, b.term AS leading_term, k AS lead_weeks, COUNT(*) AS weeks,
         REGR_SXY(a.c, b.c) / SQRT(REGR_SXX(a.c, b.c) * REGR_SYY(a.c, b.c)) AS correlation
  FROM changes a CROSS JOIN range(2, 5) ks(k)
  JOIN changes b ON b.timestamp = a.timestamp - k * INTERVAL 7 DAY AND b.term <> a.term
  WHERE a.term IN (SELECT term FROM watchlist) AND a.c IS NOT NULL AND b.c IS NOT NULL
  GROUP BY 1, 2, 3 HAVING COUNT(*) >= 52 AND REGR_SXX(a.c, b.c) > 1e-12 AND REGR_SYY(a.c, b.c) > 1e-12),
best AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY term, leading_term ORDER BY correlation DESC, lead_weeks) AS r FROM rated)
SELECT term, leading_term, lead_weeks, correlation, weeks FROM best WHERE r = 1
QUALIFY ROW_NUMBER() OVER (PARTITION BY term ORDER BY correlation DESC, leading_term) <= 10"""
)

TREND_ALERT_HISTORY_SQL = _over_panel(
    """, weeks AS (SELECT DISTINCT week AS as_of FROM panel),
based AS (
  SELECT as_of, term, dma_name, score, AVG(score) OVER (
           PARTITION BY as_of, term, dma_name ORDER BY week, score NULLS FIRST ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS prev
  FROM weeks JOIN panel ON week BETWEEN as_of - 56 AND as_of),
alerts AS (
  SELECT as_of, term, dma_name, MAX(prev) AS previous FROM based GROUP BY ALL
  HAVING MAX(prev) > 10 AND MAX(score) > 20 AND (MAX(score) - MAX(prev)) / MAX(prev) > 0.2),
later AS (
  SELECT a.as_of, a.previous, AVG(p.score) AS mean_score
  FROM alerts a LEFT JOIN panel p
    ON p.term = a.term AND p.dma_name = a.dma_name AND p.week BETWEEN a.as_of + 7 AND a.as_of + 28
  GROUP BY a.as_of, a.term, a.dma_name, a.previous)
SELECT as_of, COUNT(*) AS alerts, COUNT(mean_score) AS judged, COUNT(*) FILTER (mean_score > previous) AS lasted,
       COUNT(*) FILTER (mean_score > previous) / NULLIF(COUNT(mean_score), 0) AS lasting_share
FROM later GROUP BY as_of"""
)

REGION_SIMILARITY_SQL = _over_panel(
    """, profile AS (
  SELECT dma_name, term, AVG(score) AS m FROM panel GROUP BY 1, 2 HAVING AVG(score) IS NOT NULL),
wide AS (SELECT dma_name, SQRT(SUM(m * m)) AS length FROM profile GROUP BY 1 HAVING COUNT(*) > 5)
SELECT a.dma_name AS dma_a, b.dma_name AS dma_b, COUNT(*) AS common_terms,
       SUM(a.m * b.m) / NULLIF(ANY_VALUE(wa.length) * ANY_VALUE(wb.length), 0) AS similarity
FROM profile a JOIN wide wa ON wa.dma_name = a.dma_name
JOIN profile b ON b.term = a.term AND b.dma_name > a.dma_name JOIN wide wb ON wb.dma_name = b.dma_name
GROUP BY 1, 2"""
)

ANOMALY_EVENTS_SQL = _over_panel(
    """, marked AS (SELECT *, CASE WHEN z_score > 0 THEN 'UP' ELSE 'DOWN' END AS direction FROM anomalies),
gaps AS (
  SELECT term, direction, week, week - LAG(week) OVER (PARTITION BY term, direction ORDER BY week) AS gap
  FROM (SELECT DISTINCT term, direction, week FROM marked)),
runs AS (
  SELECT *, COUNT(*) FILTER (gap IS NULL OR gap > 7) OVER (PARTITION BY term, direction ORDER BY week) AS run FROM gaps),
events AS (
  SELECT term, direction, MIN(week) AS first_week, MAX(week) AS last_week, COUNT(*) AS anomalies,
         COUNT(DISTINCT dma_name) AS regions, ARG_MAX(z_score, ABS(z_score)) AS peak_z_score
  FROM marked JOIN runs USING (term, direction, week) GROUP BY term, direction, run),
active AS (
  SELECT e.term, direction, first_week, COUNT(DISTINCT p.dma_name) AS active_regions
  FROM events e JOIN panel p ON p.term = e.term AND p.score IS NOT NULL AND p.week BETWEEN first_week AND last_week
  GROUP BY ALL)
SELECT term, direction, first_week, last_week, anomalies, regions, active_regions,
       regions / active_regions AS region_share, peak_z_score
FROM events JOIN active USING (term, direction, first_week)"""
)

_REPORT_VERSION = """known_{v} AS (
  SELECT w, term, COUNT(*) AS n, AVG(score) AS mean
  FROM weeks JOIN versions ON week <= w AND {known} GROUP BY ALL HAVING COUNT(*) > 52 AND AVG(score) > 10),
report_{v} AS (
  SELECT w, COUNT(DISTINCT v.term) AS terms, COUNT(DISTINCT dma_name) AS dmas, AVG(score) AS mean
  FROM known_{v} k JOIN versions v ON v.term = k.term AND v.week = w AND {known} GROUP BY w)"""

RESTATED_REPORTS_SQL = f"""
WITH weeks AS (SELECT DISTINCT week AS w FROM term_interest WHERE week >= DATE '2022-01-01'),
versions AS (
  SELECT *, COALESCE(LEAD(loaded_at) OVER (PARTITION BY term, dma_name, week ORDER BY loaded_at, score NULLS FIRST, rank),
                     TIMESTAMP '9999-01-01') AS replaced_at
  FROM term_interest),
{_REPORT_VERSION.format(v="then", known="loaded_at < w + INTERVAL 10 DAY AND replaced_at >= w + INTERVAL 10 DAY")},
{_REPORT_VERSION.format(v="now", known="replaced_at = TIMESTAMP '9999-01-01'")}
SELECT w AS week, COALESCE(t.terms, 0) AS published_terms, COALESCE(n.terms, 0) AS restated_terms,
       COALESCE(t.dmas, 0) AS published_dmas, COALESCE(n.dmas, 0) AS restated_dmas,
       t.mean AS published_avg_score, n.mean AS restated_avg_score
FROM weeks LEFT JOIN report_then t USING (w) LEFT JOIN report_now n USING (w)"""

UNIFY_SPELLINGS_SQL = """
WITH spelling AS (
  SELECT trim(regexp_replace(nfc_normalize(lower(term)), '[\\s\\x0B\\x85\\p{Z}]+', ' ', 'g')) AS unified, term,
         COUNT(*) AS n, COUNT(score) AS scored, SUM(score) AS total
  FROM term_interest GROUP BY ALL)
SELECT unified AS term, COUNT(*) AS spellings, SUM(n) AS frequency, SUM(total) / NULLIF(SUM(scored), 0) AS avg_score,
       COALESCE(SUM(n) > 52 AND SUM(total) / NULLIF(SUM(scored), 0) > 10, FALSE) AS kept,
       COUNT(*) FILTER (n > 52 AND total / NULLIF(scored, 0) > 10) AS kept_before
FROM spelling GROUP BY unified"""

REFERENCE_SQL = {
    "anomaly_events": ANOMALY_EVENTS_SQL,
    "restated_reports": RESTATED_REPORTS_SQL,
    "unify_spellings": UNIFY_SPELLINGS_SQL,
    "retrain_and_close_run": RETRAIN_AND_CLOSE_RUN_SQL,
    "incremental_panel_refresh": INCREMENTAL_PANEL_REFRESH_SQL,
    "stream_interest_alerts": STREAM_INTEREST_ALERTS_SQL,
    "ingest_deliveries": INGEST_DELIVERIES_SQL,
    "forecast_backtest": FORECAST_BACKTEST_SQL,
    "leading_terms": LEADING_TERMS_SQL,
    "trend_alert_history": TREND_ALERT_HISTORY_SQL,
    "region_similarity": REGION_SIMILARITY_SQL,
    "prepare_panel": PREPARE_PANEL_SQL,
    "term_stats": TERM_STATS_SQL,
    "term_history": TERM_HISTORY_SQL,
    "top_series": TOP_SERIES_SQL,
    "region_ranking": REGION_RANKING_SQL,
    "list_terms": LIST_TERMS_SQL,
    "watchlist_counts": WATCHLIST_COUNTS_SQL,
    "most_frequent_terms": MOST_FREQUENT_TERMS_SQL,
    "select_model_terms": SELECT_MODEL_TERMS_SQL,
    "forecastable_terms": FORECASTABLE_TERMS_SQL,
    "watchlist_regions": WATCHLIST_REGIONS_SQL,
    "latest_actuals": LATEST_ACTUALS_SQL,
    "score_anomalies": SCORE_ANOMALIES_SQL,
    "top_anomalies": TOP_ANOMALIES_SQL,
    "build_anomaly_table": BUILD_ANOMALY_TABLE_SQL,
    "severity_counts": SEVERITY_COUNTS_SQL,
    "rolling_baseline": ROLLING_BASELINE_SQL,
    "trending_terms": TRENDING_TERMS_SQL,
    "trending_terms_last": TRENDING_TERMS_LAST_SQL,
    "strong_series": STRONG_SERIES_SQL,
    "series_recommendations": SERIES_RECOMMENDATIONS_SQL,
    "growth_correlation": GROWTH_CORRELATION_SQL,
    "growth_correlation_elapsed": GROWTH_CORRELATION_ELAPSED_SQL,
    "strong_series_insights": STRONG_SERIES_INSIGHTS_SQL,
    "pivot_watchlist": PIVOT_WATCHLIST_SQL,
    "term_correlations": TERM_CORRELATIONS_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "view_top_terms": VIEW_TOP_TERMS_SQL,
    "view_recent_trends": VIEW_RECENT_TRENDS_SQL,
    "dashboard_top_terms": DASHBOARD_TOP_TERMS_SQL,
    "dashboard_anomalies": DASHBOARD_ANOMALIES_SQL,
    "dashboard_dma_analysis": DASHBOARD_DMA_ANALYSIS_SQL,
    "dashboard_summary": DASHBOARD_SUMMARY_SQL,
    "preview_top_terms": PREVIEW_TOP_TERMS_SQL,
    "readiness_metrics": READINESS_METRICS_SQL,
    "refresh_monitoring_dashboard": REFRESH_MONITORING_DASHBOARD_SQL,
    "generate_weekly_report": GENERATE_WEEKLY_REPORT_SQL,
    "step_durations": STEP_DURATIONS_SQL,
    "latest_step_status": LATEST_STEP_STATUS_SQL,
    "retrain_run_states": RETRAIN_RUN_STATES_SQL,
    "close_retrain_run": CLOSE_RETRAIN_RUN_SQL,
    "regularize_series": REGULARIZE_SERIES_SQL,
    "decompose_series": DECOMPOSE_SERIES_SQL,
    "forecast_drift": FORECAST_DRIFT_SQL,
    "drift_fit_diagnostics": DRIFT_FIT_DIAGNOSTICS_SQL,
    "forecast_summary": FORECAST_SUMMARY_SQL,
    "forecast_range": FORECAST_RANGE_SQL,
    "forecast_outlook": FORECAST_OUTLOOK_SQL,
    "forecast_accuracy": FORECAST_ACCURACY_SQL,
    "holdout_accuracy": HOLDOUT_ACCURACY_SQL,
    "history_with_forecast": HISTORY_WITH_FORECAST_SQL,
    "dashboard_forecasts": DASHBOARD_FORECASTS_SQL,
    "seasonal_strength": SEASONAL_STRENGTH_SQL,
    "region_skew": REGION_SKEW_SQL,
    "stream_interest_upsert": STREAM_INTEREST_UPSERT_SQL,
    "stream_weekly_health": STREAM_WEEKLY_HEALTH_SQL,
    "ensure_anomaly_table": ENSURE_ANOMALY_TABLE_SQL,
    "ensure_production_forecaster": ENSURE_PRODUCTION_FORECASTER_SQL,
    "publish_dashboard_views": PUBLISH_DASHBOARD_VIEWS_SQL,
}
