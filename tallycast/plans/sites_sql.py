"""DuckDB reference queries for the jobs that prepare ``site_features``, written for its nine feature columns."""

FEATURE_COLUMNS = [
    "fleet_size",
    "vehicle_km",
    "night_share",
    "driver_turnover",
    "vehicle_age",
    "budget_change",
    "rain_days",
    "audit_score",
    "form_version",
]


def _build_finite_columns_sql(*names: str) -> str:
    return ", ".join(
        f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, 0) AS {name}" for name in names
    )


FEATURE_VALUE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature,
           count(*) FILTER (value IS NULL) AS null_count,
           count(*) FILTER (isnan(value)) AS nan_count,
           count(*) FILTER (isinf(value)) AS infinite_count,
           count(*) FILTER (isfinite(value)) AS finite_count,
           min(value) FILTER (isfinite(value)) AS min_value,
           max(value) FILTER (isfinite(value)) AS max_value,
           avg(value) FILTER (isfinite(value)) AS mean_value,
           count(DISTINCT if(isfinite(value), value, 0)) <= 1 AS is_constant
    FROM (SELECT {name}::DOUBLE AS value FROM site_features)
    """ for name in FEATURE_COLUMNS)

FEATURE_SELECTION_ROWS = f"""
    SELECT return_id, location_name, year, incident_count, {_build_finite_columns_sql(*FEATURE_COLUMNS)}
    FROM site_features
    WHERE incident_count IS NOT NULL
    QUALIFY year > min(year) OVER ()
"""

SPLIT_AT_2024 = f"""
    SELECT return_id, location_name, year, if(year = 2024, 'test', 'train') AS split,
           incident_count, ln(1 + incident_count) AS label, {_build_finite_columns_sql(*FEATURE_COLUMNS)}
    FROM site_features
    WHERE incident_count >= 0 AND year <= 2024 AND year > (SELECT min(year) FROM site_features)
"""

LATEST_RETURNS = f"""
    SELECT location_name, (SELECT max(year) + 1 FROM site_features) AS year, return_id, sites.year AS source_year,
           {_build_finite_columns_sql("vehicle_km", "fleet_size")}, 0::DOUBLE AS route_count, {_build_finite_columns_sql("night_share", "driver_turnover")}
    FROM site_features sites
    QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY sites.year DESC, return_id DESC) = 1
"""
