"""DuckDB reference queries for the exact profiling jobs."""

from tallycast.plans.cleaning_sql import CLEAN_INCIDENTS
from tallycast.plans.features_sql import DENSE_PANEL

LOG_PROFILE = f"""
    SELECT count(*) AS incident_count,
           min(g_date) AS first_date,
           max(g_date) AS last_date,
           min(year) AS first_year,
           max(year) AS last_year,
           count(DISTINCT location_name) AS location_count,
           count(DISTINCT year) AS year_count,
           count(DISTINCT (location_name, year)) AS observed_rows,
           count(DISTINCT location_name) * count(DISTINCT year) AS dense_rows
    FROM ({CLEAN_INCIDENTS})
"""

RANKED_LOCATIONS = f"""
    SELECT location_name,
           count(*) AS incident_count,
           row_number() OVER (ORDER BY count(*) DESC, location_name) AS location_rank
    FROM ({CLEAN_INCIDENTS})
    GROUP BY location_name
"""

INCIDENTS_PER_YEAR = (
    f"SELECT year, count(*) AS incident_count FROM ({CLEAN_INCIDENTS}) GROUP BY year"
)

LOCATION_TURNOVER = f"""
    SELECT year,
           CASE WHEN year = opened THEN 'new' WHEN year > last_active THEN 'closed' WHEN is_gap THEN 'paused'
                WHEN previous = 0 THEN 'resumed' ELSE 'continuing' END AS status,
           count(*) AS location_count, sum(n)::BIGINT AS incident_count, sum(previous)::BIGINT AS previous_count
    FROM (
        SELECT year, is_gap, incident_count AS n,
               lag(incident_count, 1, 0) OVER (PARTITION BY location_name ORDER BY year) AS previous,
               min(year) FILTER (NOT is_gap) OVER (PARTITION BY location_name) AS opened,
               max(year) FILTER (NOT is_gap) OVER (PARTITION BY location_name) AS last_active
        FROM ({DENSE_PANEL})
    )
    WHERE year >= opened
    GROUP BY ALL
"""
