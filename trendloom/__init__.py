"""trendloom: weekly search-interest analytics as Spark DataFrame operators.

The library prepares a long table of weekly interest per term and region,
ranks terms and regions, finds anomalies, growth and correlations, fits and
scores ARIMA forecasts for every series in parallel, publishes dashboard
views and health metrics, and chains these steps into logged batch jobs.

Every operator takes and returns a ``pyspark.sql.DataFrame``; nothing is
collected to the Spark driver except scalar counts used to size a broadcast.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
