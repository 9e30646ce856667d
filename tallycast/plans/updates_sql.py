"""DuckDB reference queries for the tables maintained by the update jobs, expressed as a full rebuild."""

from tallycast.plans.cleaning_sql import CLEAN_INCIDENTS, build_clean_incidents_sql
from tallycast.plans.features_sql import YEARLY_PANEL, build_yearly_panel_sql

MERGED_LOG = f"""
    WITH logged AS ({CLEAN_INCIDENTS})
    SELECT *, 'log' AS origin FROM logged
    UNION ALL
    SELECT *, 'feed' FROM (SELECT * FROM ({build_clean_incidents_sql("incident_feed")}) EXCEPT SELECT * FROM logged)
"""

UPDATED_PANEL = f"""
    SELECT *,
           CASE WHEN previous_count IS NULL THEN 'inserted'
                WHEN incident_count > previous_count THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM ({build_yearly_panel_sql(MERGED_LOG)})
    LEFT JOIN (SELECT location_name, year, incident_count AS previous_count FROM ({YEARLY_PANEL}))
    USING (location_name, year)
"""
