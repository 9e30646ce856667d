"""DuckDB reference queries for the cleaning jobs, run against views named after the input tables."""

from tallycast.functions.text import MISSING_MARKERS
from tallycast.schemas import REPORT_COLUMNS

REPORT_COLUMNS_SQL = ", ".join(REPORT_COLUMNS)

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_FILLED_COLUMNS = (
    "injury_type_name",
    "vehicle_damage_name",
    "vehicle_collision_type_name",
    "g_time",
    "description",
)

PARSED_DATE = """
    CASE WHEN regexp_full_match(g_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') AND g_date NOT LIKE '0000%'
         THEN try_strptime(g_date, '%Y/%m/%d')::DATE END"""
HAS_LOCATION = f"coalesce(location_name, '') NOT IN ({_MISSING_MARKERS_SQL})"
_IS_VALID = f"({PARSED_DATE}) IS NOT NULL AND {HAS_LOCATION}"
_CLEANED_COLUMNS_SQL = f"{PARSED_DATE} AS g_date, " + ", ".join(
    f"CASE WHEN {name} NOT IN ({_MISSING_MARKERS_SQL}) THEN {name} ELSE 'Unknown' END AS {name}"
    for name in _FILLED_COLUMNS
)


def build_clean_incidents_sql(table: str) -> str:
    """Build a query that cleans and deduplicates the report columns of ``table``."""
    return f"""
        SELECT *,
               year(g_date)::INT AS year,
               month(g_date)::INT AS month,
               day(g_date)::INT AS day,
               (isodow(g_date) - 1)::INT AS day_of_week,
               quarter(g_date)::INT AS quarter,
               week(g_date)::INT AS week_of_year,
               (injury_type_name != 'Unknown')::INT AS has_injury,
               (vehicle_damage_name NOT IN ('Unknown', 'No'))::INT AS has_vehicle_damage,
               contains(vehicle_collision_type_name, 'Contact with moving vehicle')::INT AS is_collision
        FROM (SELECT DISTINCT * REPLACE ({_CLEANED_COLUMNS_SQL}) FROM (SELECT {REPORT_COLUMNS_SQL} FROM {table} WHERE {_IS_VALID}))
    """


CLEAN_INCIDENTS = build_clean_incidents_sql("incidents")

CLEANING_ROW_COUNTS = f"""
    SELECT rows_loaded, rows_loaded - usable AS dropped_missing_key, usable - rows_kept AS dropped_duplicate, rows_kept
    FROM (
        SELECT count(*) AS rows_loaded,
               count(*) FILTER ({_IS_VALID}) AS usable,
               (SELECT count(*) FROM ({CLEAN_INCIDENTS})) AS rows_kept
        FROM incidents
    )
"""

REJECTED_REPORTS = f"""
    SELECT {REPORT_COLUMNS_SQL},
           CASE WHEN coalesce(g_date, '') IN ({_MISSING_MARKERS_SQL}) THEN 'missing_date'
                WHEN ({PARSED_DATE}) IS NULL THEN 'invalid_date'
                ELSE 'missing_location' END AS reason
    FROM incidents
    WHERE NOT ({_IS_VALID})
"""

DUPLICATE_REPORTS = f"""
    SELECT {REPORT_COLUMNS_SQL}, count(*) AS copies, count(DISTINCT raw_form) AS raw_forms
    FROM (SELECT * REPLACE ({_CLEANED_COLUMNS_SQL}) FROM (SELECT *, row({REPORT_COLUMNS_SQL}) AS raw_form FROM incidents WHERE {_IS_VALID}))
    GROUP BY {REPORT_COLUMNS_SQL}
    HAVING count(*) > 1
"""

NEAR_DUPLICATE_INCIDENTS = f"""
    SELECT * EXCLUDE g_time, count(*) AS incident_count
    FROM (SELECT {REPORT_COLUMNS_SQL} FROM ({CLEAN_INCIDENTS}))
    GROUP BY ALL
    HAVING count(*) > 1
"""

FLAGGED_CATEGORIES = f"""
    WITH clean AS ({CLEAN_INCIDENTS})
    SELECT column_name, category, flag, count(*) AS incident_count, count(*) / (SELECT count(*) FROM clean) AS share
    FROM (
        SELECT 'injury_type_name' AS column_name, injury_type_name AS category, has_injury AS flag FROM clean
        UNION ALL SELECT 'vehicle_damage_name', vehicle_damage_name, has_vehicle_damage FROM clean
        UNION ALL SELECT 'vehicle_collision_type_name', vehicle_collision_type_name, is_collision FROM clean
    )
    GROUP BY column_name, category, flag
"""

NAME_VARIANTS = rf"""
    SELECT location_name, incident_count,
           first(location_name) OVER busiest_first AS main_name, first(incident_count) OVER busiest_first AS main_count
    FROM (SELECT location_name, count(*) AS incident_count FROM ({CLEAN_INCIDENTS}) GROUP BY location_name)
    WINDOW busiest_first AS (
        PARTITION BY lower(trim(regexp_replace(location_name, '\s+', ' ', 'g')))
        ORDER BY incident_count DESC, location_name
    )
    QUALIFY row_number() OVER busiest_first > 1
"""

YEAR_COVERAGE = f"""
    WITH clean AS ({CLEAN_INCIDENTS})
    SELECT year, count(month) AS incident_count, count(DISTINCT month) AS month_count,
           CASE month_count WHEN 12 THEN 'complete' WHEN 0 THEN 'missing' ELSE 'partial' END AS status
    FROM (SELECT unnest(generate_series(min(year), max(year)))::INT AS year FROM clean) LEFT JOIN clean USING (year)
    GROUP BY year
"""
