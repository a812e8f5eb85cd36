"""Default parameters of the standard reports.

``AS_OF`` replaces the wall clock so reports are repeatable; ``SINCE`` is the
first week the jobs keep in the panel. ``LAST_BUILD`` is when the stored panel
was last built before the incremental refresh.
"""

from datetime import date, datetime, timezone

AS_OF = date(2026, 12, 31)
SINCE = date(2022, 1, 1)
LAST_BUILD = datetime(2026, 12, 1, tzinfo=timezone.utc)
FORECAST_HORIZON = 12
PRODUCTION_MODEL = "production_forecast_model"
SIMPLE_MODEL = "simple_forecast_model"
DRIFT_MODEL = "drift_walk"
