"""DuckDB reference queries for the jobs on published forecasts."""

from tallycast.functions.tiers import TIERS
from tallycast.plans.cleaning_sql import CLEAN_INCIDENTS
from tallycast.plans.evaluation_sql import build_tier_sql

CURRENT_FORECASTS = """
    SELECT location_name, prediction_year, forecast_id, issued_at::DATE AS issued_date, predicted_count
    FROM issued_forecasts
    WHERE location_name IS NOT NULL AND predicted_count >= 0
    QUALIFY row_number() OVER (
        PARTITION BY location_name, prediction_year ORDER BY issued_at DESC, forecast_id DESC
    ) = 1
"""

YEARLY_SUMMARY = f"""
    SELECT prediction_year, count(*) AS location_count, sum(predicted_count)::BIGINT AS total_count,
           min(predicted_count) AS min_count, max(predicted_count) AS max_count,
           round_even(10 * total_count / location_count, 0) / 10 AS mean_count,
           median(predicted_count::DOUBLE) AS median_count,
           round_even(10 * stddev_samp(predicted_count), 0) / 10 AS std_count
    FROM ({CURRENT_FORECASTS})
    GROUP BY prediction_year
"""

TIER_COUNTS = f"""
    WITH tiered AS (SELECT *, {build_tier_sql("predicted_count")} AS tier FROM ({CURRENT_FORECASTS}))
    SELECT prediction_year, tier, tier_order, count(location_name) AS location_count
    FROM (
        SELECT DISTINCT prediction_year, unnest({list(TIERS)}) AS tier, unnest([1, 2, 3, 4, 5]) AS tier_order
        FROM tiered
    )
    LEFT JOIN tiered USING (prediction_year, tier)
    GROUP BY ALL
"""

RANKED_FORECASTS = f"""
    SELECT prediction_year, location_name, predicted_count,
           row_number() OVER (PARTITION BY prediction_year ORDER BY predicted_count DESC, location_name)
               AS forecast_rank
    FROM ({CURRENT_FORECASTS})
"""

FORECAST_FILE_RECORDS = f"""
    WITH ranked AS (SELECT *, 'predictions_' || prediction_year || '.csv' AS file_name FROM ({RANKED_FORECASTS}))
    SELECT file_name, forecast_rank AS record_number, location_name AS location_field,
           predicted_count::VARCHAR AS count_field
    FROM ranked
    UNION ALL
    SELECT file_name, 0, 'Location', 'Predicted_Incidents_' || prediction_year FROM ranked WHERE forecast_rank = 1
"""

PSEUDONYMISED_FORECASTS = f"""
    SELECT prediction_year, sha256('example-salt:' || location_name) AS location_code, predicted_count
    FROM ({CURRENT_FORECASTS})
"""

FORECASTS_VS_ACTUALS = f"""
    WITH planned AS (SELECT location_name, prediction_year AS year, predicted_count FROM ({CURRENT_FORECASTS})),
    happened AS (SELECT location_name, year, count(*) AS n FROM ({CLEAN_INCIDENTS}) GROUP BY ALL)
    SELECT location_name, year, coalesce(n, 0) AS incident_count, predicted_count,
           incident_count - predicted_count AS residual,
           CASE WHEN predicted_count IS NULL THEN 'not_forecast' WHEN n IS NULL THEN 'no_incidents' ELSE 'matched' END
               AS status
    FROM planned FULL JOIN happened USING (location_name, year)
    WHERE year IN (SELECT year FROM planned INTERSECT SELECT year FROM happened)
"""

TIER_CONFUSION = f"""
    WITH tiered AS (
        SELECT location_name, year,
               {build_tier_sql("predicted_count")} AS predicted_tier, {build_tier_sql("incident_count")} AS actual_tier
        FROM ({FORECASTS_VS_ACTUALS})
        WHERE status != 'not_forecast'
    )
    SELECT year, predicted_tier, actual_tier, count(location_name) AS location_count
    FROM (
        SELECT *, unnest({list(TIERS)}) AS actual_tier
        FROM (SELECT DISTINCT year, unnest({list(TIERS)}) AS predicted_tier FROM tiered)
    )
    LEFT JOIN tiered USING (year, predicted_tier, actual_tier)
    GROUP BY ALL
"""

REVISION_ERRORS = f"""
    WITH originals AS (
        SELECT DISTINCT ON (location_name, prediction_year)
               location_name, prediction_year AS year, predicted_count AS original
        FROM issued_forecasts
        WHERE predicted_count >= 0
        ORDER BY issued_at, forecast_id
    )
    SELECT year, count(*) AS location_count,
           count(*) FILTER (predicted_count > original) AS raised,
           count(*) FILTER (predicted_count < original) AS lowered,
           count(*) FILTER (abs(residual) < abs(incident_count - original)) AS improved,
           count(*) FILTER (abs(residual) > abs(incident_count - original)) AS worsened,
           avg(abs(incident_count - original)) AS first_mae,
           avg(abs(residual)) AS current_mae
    FROM ({FORECASTS_VS_ACTUALS}) JOIN originals USING (location_name, year)
    GROUP BY year
"""

INCIDENTS_BY_FORECAST_DECILE = f"""
    WITH banded AS (
        SELECT year, predicted_count AS planned, incident_count AS happened,
               row_number() OVER (PARTITION BY year ORDER BY predicted_count DESC, location_name) - 1 AS ahead,
               count(*) OVER (PARTITION BY year) AS locations
        FROM ({FORECASTS_VS_ACTUALS})
        WHERE status != 'not_forecast'
    )
    SELECT *, sum(incident_count) OVER (PARTITION BY year ORDER BY band)
              / nullif(sum(incident_count) OVER (PARTITION BY year), 0) AS cumulative_share
    FROM (
        SELECT year, (10 * ahead // locations + 1)::INT AS band, count(*) AS location_count,
               sum(planned)::BIGINT AS predicted_count, sum(happened)::BIGINT AS incident_count
        FROM banded
        GROUP BY ALL
    )
"""
