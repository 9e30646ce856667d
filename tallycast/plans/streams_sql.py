"""DuckDB reference queries for the final state of the streaming jobs, computed over the full input tables."""

from tallycast.operators.panel import COUNT_COLUMNS, QUARTER_COUNT_COLUMNS
from tallycast.plans.cleaning_sql import (
    HAS_LOCATION,
    PARSED_DATE,
    build_clean_incidents_sql,
)
from tallycast.plans.features_sql import YEARLY_PANEL
from tallycast.plans.published_sql import CURRENT_FORECASTS
from tallycast.plans.updates_sql import UPDATED_PANEL

CLEAN_FEED = build_clean_incidents_sql("incident_feed")

LOCATION_YEAR_COUNTS = f"SELECT location_name, year, {', '.join(COUNT_COLUMNS + QUARTER_COUNT_COLUMNS)} FROM ({YEARLY_PANEL})"

DAILY_FEED_METRICS = f"""
    SELECT received_date,
           count(*) AS deliveries,
           count(DISTINCT message_id) AS messages,
           count(DISTINCT message_id) FILTER (report_date IS NULL) AS rejected,
           count(DISTINCT message_id) FILTER (year(report_date) < year(received_date)) AS prior_year_reports,
           max(received_date - report_date)::INT AS max_delay_days
    FROM (
        SELECT message_id, received_at::DATE AS received_date, if({HAS_LOCATION}, {PARSED_DATE}, NULL) AS report_date
        FROM incident_feed
    )
    GROUP BY received_date
"""

RUNNING_ERRORS = """
    SELECT model_name, test_year, count(residual) AS pairs, count(*) - count(residual) AS skipped,
           avg(residual) AS mean_residual, avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
           if(pairs > 0, coalesce(avg(200 * abs(residual) / nullif(abs(actual) + abs(predicted), 0)), 0), NULL) AS smape
    FROM (
        SELECT *, if(isfinite(actual) AND isfinite(predicted), actual - predicted, NULL) AS residual
        FROM holdout_scores
    )
    GROUP BY model_name, test_year
"""

OVERRUNS = f"""
    SELECT location_name, year, predicted_count, coalesce(previous_count, 0) AS logged_count, incident_count,
           incident_count - predicted_count AS excess
    FROM ({UPDATED_PANEL})
    JOIN (SELECT *, prediction_year AS year FROM ({CURRENT_FORECASTS})) USING (location_name, year)
    WHERE logged_count <= predicted_count AND excess > 0
"""
