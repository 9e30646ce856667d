"""DuckDB reference queries for the panel and feature jobs."""

from tallycast.operators import catalogue
from tallycast.operators.panel import MEASURE_COLUMNS
from tallycast.plans.cleaning_sql import CLEAN_INCIDENTS


def build_yearly_panel_sql(incidents_query: str) -> str:
    """Build a query that aggregates the clean incidents in ``incidents_query`` by location and year."""
    return f"""
        SELECT location_name, year,
               count(*) AS incident_count,
               sum(has_injury)::BIGINT AS injury_count,
               sum(has_vehicle_damage)::BIGINT AS damage_count,
               sum(is_collision)::BIGINT AS collision_count,
               first(month ORDER BY in_month DESC, month) AS peak_month,
               first(day_of_week ORDER BY on_weekday DESC, day_of_week) AS peak_day,
               count(*) FILTER (quarter = 1) AS q1_count,
               count(*) FILTER (quarter = 2) AS q2_count,
               count(*) FILTER (quarter = 3) AS q3_count,
               count(*) FILTER (quarter = 4) AS q4_count,
               sum(has_injury) / count(*) AS injury_rate,
               sum(has_vehicle_damage) / count(*) AS damage_rate,
               sum(is_collision) / count(*) AS collision_rate
        FROM (
            SELECT *,
                   count(*) OVER (PARTITION BY location_name, year, month) AS in_month,
                   count(*) OVER (PARTITION BY location_name, year, day_of_week) AS on_weekday
            FROM ({incidents_query})
        )
        GROUP BY location_name, year
    """


_LOCATION_YEAR_WINDOW = "WINDOW w AS (PARTITION BY location_name ORDER BY year)"
_LAG_COLUMNS_SQL = ", ".join(
    f"lag({name}, {lag}, 0) OVER w AS {name}_lag{lag}"
    for name, lag in catalogue.lagged_measures()
)

# The next four queries read the observed location-years from a CTE named "observed".
_DENSE_PANEL_QUERY = f"""
    SELECT location_name, year, {", ".join(f"coalesce({name}, 0) AS {name}" for name in MEASURE_COLUMNS)},
           observed.incident_count IS NULL AS is_gap
    FROM (
        SELECT location_name, unnest((SELECT list(DISTINCT year) FROM observed)) AS year
        FROM (SELECT DISTINCT location_name FROM observed)
    )
    LEFT JOIN observed USING (location_name, year)
"""

_HISTORY_STATS_QUERY = """
    SELECT location_name,
           sum(incident_count) / count(*) AS hist_mean_incidents,
           coalesce(stddev_samp(incident_count), 0) AS hist_std_incidents,
           sum(incident_count)::BIGINT AS hist_total_incidents,
           max(incident_count) AS hist_max_incidents,
           min(incident_count) AS hist_min_incidents,
           avg(injury_rate) AS hist_avg_injury_rate,
           avg(damage_rate) AS hist_avg_damage_rate,
           avg(collision_rate) AS hist_avg_collision_rate,
           hist_std_incidents / (hist_mean_incidents + 1) AS cv
    FROM observed
    GROUP BY location_name
"""

_FEATURE_PANEL_QUERY = f"""
    WITH lagged AS (
        SELECT *, {_LAG_COLUMNS_SQL}, row_number() OVER w - 1 AS earlier, incident_count AS n,
               lag(incident_count, 1, 0) OVER w AS l1,
               lag(incident_count, 2, 0) OVER w AS l2,
               lag(incident_count, 3, 0) OVER w AS l3
        FROM ({_DENSE_PANEL_QUERY}) JOIN ({_HISTORY_STATS_QUERY}) USING (location_name)
        {_LOCATION_YEAR_WINDOW}
    ), derived AS (
        SELECT *,
               ln(1 + l1) AS lag1_log, ln(1 + l2) AS lag2_log, ln(1 + l3) AS lag3_log,
               sqrt(l1) AS lag1_sqrt, sqrt(l2) AS lag2_sqrt, sqrt(l3) AS lag3_sqrt,
               pow(l1, 2) AS lag1_squared, pow(l1, 3) AS lag1_cubed,
               (l1 + l2) / greatest(least(earlier, 2), 1) AS incident_rolling_avg_2y,
               (l1 + l2 + l3) / greatest(least(earlier, 3), 1) AS incident_rolling_avg_3y,
               if(earlier > 0, n - l1, 0) AS incident_trend,
               if(earlier > 1, l1 - l2, 0) AS lag_diff_12,
               if(earlier > 2, l2 - l3, 0) AS lag_diff_23,
               incident_trend - lag_diff_12 AS trend_acceleration,
               CASE WHEN l1 > 0 THEN least(n / l1 - 1, 5) WHEN earlier > 0 AND n > 0 THEN 5 ELSE 0 END
                   AS yoy_pct_change,
               incident_trend * ln(1 + l1) AS weighted_trend,
               abs(incident_trend) * l1::DOUBLE AS trend_magnitude,
               incident_trend * l1::DOUBLE AS trend_x_lag1,
               l1 * hist_mean_incidents AS lag1_x_mean,
               l1 / (hist_mean_incidents + 1) AS lag1_to_mean_ratio,
               l1 / (hist_max_incidents + 1) AS lag1_to_max_ratio,
               list_max([q1_count, q2_count, q3_count, q4_count]) AS peak_quarter_count,
               list_var_samp([q1_count, q2_count, q3_count, q4_count]) AS seasonal_variance,
               (q1_count + q2_count) / greatest(n, 1) AS h1_proportion,
               (q3_count + q4_count) / greatest(n, 1) AS h2_proportion,
               q4_count / greatest(n, 1) AS q4_proportion,
               (l1 > 1.5 * hist_mean_incidents)::INT AS high_volume_flag,
               (earlier > 0 AND l1 < 0.5 * hist_mean_incidents)::INT AS low_volume_flag,
               (incident_trend > 0)::INT AS trend_positive_flag,
               (incident_trend < 0)::INT AS trend_negative_flag
        FROM lagged
    )
    SELECT location_name, year, incident_count, {", ".join(catalogue.ALL_FEATURES)} FROM derived
"""

_NEXT_YEAR_QUERY = f"""
    SELECT location_name, year + 1 AS year, {", ".join(catalogue.NEXT_YEAR_FEATURES)}
    FROM (
        SELECT * REPLACE (
            l1 AS incident_count_lag1, l2 AS incident_count_lag2, l3 AS incident_count_lag3,
            injury_count AS injury_count_lag1,
            damage_count AS damage_count_lag1,
            collision_count AS collision_count_lag1,
            ln(1 + l1) AS lag1_log, ln(1 + l2) AS lag2_log,
            sqrt(l1) AS lag1_sqrt, pow(l1, 2) AS lag1_squared, pow(l1, 3) AS lag1_cubed,
            (l1 + l2) / 2 AS incident_rolling_avg_2y, (l1 + l2 + l3) / 3 AS incident_rolling_avg_3y,
            l1 - l2 AS lag_diff_12, l2 - l3 AS lag_diff_23,
            incident_trend * ln(1 + l1) AS weighted_trend,
            abs(incident_trend) * l1::DOUBLE AS trend_magnitude,
            incident_trend * l1::DOUBLE AS trend_x_lag1,
            l1 * hist_mean_incidents AS lag1_x_mean,
            l1 / (hist_mean_incidents + 1) AS lag1_to_mean_ratio,
            l1 / (hist_max_incidents + 1) AS lag1_to_max_ratio,
            (l1 > 1.5 * hist_mean_incidents)::INT AS high_volume_flag,
            (l1 < 0.5 * hist_mean_incidents)::INT AS low_volume_flag
        )
        FROM (SELECT *, incident_count AS l1, incident_count_lag1 AS l2, incident_count_lag2 AS l3 FROM ({_FEATURE_PANEL_QUERY}))
        WHERE year = (SELECT max(year) FROM observed)
    )
"""

YEARLY_PANEL = build_yearly_panel_sql(CLEAN_INCIDENTS)


def _with_observed_cte(query: str, observed_query: str = YEARLY_PANEL) -> str:
    return f"WITH observed AS MATERIALIZED ({observed_query}) SELECT * FROM ({query})"


def _unpivot_features(query: str, features: tuple[str, ...], id_columns: str) -> str:
    values = ", ".join(f"{name}::DOUBLE" for name in features)
    return f"SELECT {id_columns}, unnest({list(features)}) AS feature, unnest([{values}]) AS value FROM ({query})"


DENSE_PANEL = _with_observed_cte(_DENSE_PANEL_QUERY)
HISTORY_STATS = _with_observed_cte(_HISTORY_STATS_QUERY)
FEATURE_PANEL = _with_observed_cte(_FEATURE_PANEL_QUERY)
NEXT_YEAR_ROWS = _with_observed_cte(_NEXT_YEAR_QUERY)

LAGS = f"SELECT location_name, year, {', '.join(catalogue.LAG_FEATURES)} FROM ({FEATURE_PANEL})"
TRENDS = f"SELECT location_name, year, incident_count, {', '.join(catalogue.TREND_FEATURES)} FROM ({FEATURE_PANEL})"
INTERACTIONS = f"SELECT location_name, year, {', '.join(catalogue.INTERACTION_FEATURES)} FROM ({FEATURE_PANEL})"
SEASONALITY = f"SELECT location_name, year, {', '.join(catalogue.SEASONAL_FEATURES)} FROM ({FEATURE_PANEL})"

PRIOR_FEATURES = f"""
    WITH dense AS ({DENSE_PANEL}),
    series AS (
        SELECT location_name, year, incident_count FROM dense
        UNION ALL SELECT location_name, max(year) + 1, NULL FROM dense GROUP BY location_name
    ),
    earlier AS (
        SELECT now.location_name, now.year,
               count(past.year) AS prior_years,
               coalesce(avg(past.incident_count), 0) AS prior_mean,
               coalesce(stddev_samp(past.incident_count), 0) AS prior_std,
               coalesce(max(past.incident_count), 0) AS prior_max,
               coalesce(min(past.incident_count), 0) AS prior_min
        FROM series now
        LEFT JOIN dense past ON past.location_name = now.location_name AND past.year < now.year AND NOT past.is_gap
        GROUP BY now.location_name, now.year
    )
    SELECT location_name, year, incident_count,
           lag(incident_count, 1, 0) OVER w AS incident_count_lag1,
           lag(incident_count, 2, 0) OVER w AS incident_count_lag2,
           lag(incident_count, 3, 0) OVER w AS incident_count_lag3,
           if(row_number() OVER w > 2, incident_count_lag1 - incident_count_lag2, 0) AS prior_trend,
           prior_trend * ln(1 + incident_count_lag1) AS prior_weighted_trend,
           prior_years, prior_mean, prior_std, prior_max, prior_min,
           prior_std / (prior_mean + 1) AS prior_cv
    FROM series JOIN earlier USING (location_name, year)
    {_LOCATION_YEAR_WINDOW}
"""

CUSTOMER_ORDER_TRENDS = """
    WITH counted AS (
        SELECT o_custkey, year(o_orderdate)::INT AS year, count(*) AS orders_placed
        FROM orders
        WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
        GROUP BY ALL
    ), series AS (
        SELECT o_custkey, year, coalesce(orders_placed, 0) AS n,
               lag(coalesce(orders_placed, 0)) OVER (PARTITION BY o_custkey ORDER BY year) AS previous
        FROM (
            SELECT o_custkey, unnest((SELECT list(DISTINCT year) FROM counted)) AS year
            FROM (SELECT DISTINCT o_custkey FROM counted)
        )
        LEFT JOIN counted USING (o_custkey, year)
    )
    SELECT o_custkey, year, n AS event_count,
           coalesce(previous, 0) AS event_count_lag1,
           coalesce(n - previous, 0) AS event_trend,
           CASE WHEN previous > 0 THEN least(n / previous - 1, 5) WHEN previous = 0 AND n > 0 THEN 5 ELSE 0 END
               AS yoy_pct_change
    FROM series
"""

_ROWS_AFTER_FIRST_YEAR = (
    f"SELECT * FROM ({FEATURE_PANEL}) QUALIFY year > min(year) OVER ()"
)
_FEATURE_NAMES = f"SELECT unnest({list(catalogue.ALL_FEATURES)}) AS feature"

TARGET_CORRELATIONS = f"""
    SELECT feature,
           count(value) AS row_count,
           CASE WHEN min(value) < max(value) AND min(incident_count) < max(incident_count)
                THEN corr(value, incident_count) END AS correlation,
           coalesce(abs(correlation) >= 0.99, false) AS flagged
    FROM ({_FEATURE_NAMES})
    LEFT JOIN ({_unpivot_features(_ROWS_AFTER_FIRST_YEAR, catalogue.ALL_FEATURES, "incident_count")}) USING (feature)
    GROUP BY feature
"""

HOLDOUT_DRIFT = f"""
    WITH cells AS (
        SELECT *, year = max(year) OVER () AS held_out
        FROM ({_unpivot_features(_ROWS_AFTER_FIRST_YEAR, catalogue.ALL_FEATURES, "year")})
    ),
    seen AS (
        SELECT feature, avg(value) AS mean, stddev_pop(value) AS spread, min(value) AS low, max(value) AS high
        FROM cells WHERE NOT held_out GROUP BY feature
    )
    SELECT feature, mean AS train_mean, avg(value) AS held_out_mean,
           CASE WHEN low < high THEN (held_out_mean - mean) / spread END AS mean_shift,
           count(*) FILTER (value < low) AS below_range, count(*) FILTER (value > high) AS above_range
    FROM ({_FEATURE_NAMES})
    LEFT JOIN seen USING (feature)
    LEFT JOIN (SELECT * FROM cells WHERE held_out) USING (feature)
    GROUP BY feature, mean, spread, low, high
"""

_LATEST_ROWS = f"SELECT * FROM ({FEATURE_PANEL}) QUALIFY year = max(year) OVER ()"
_PRIOR_YEAR_FORECAST_ROWS = _with_observed_cte(
    _NEXT_YEAR_QUERY, f"SELECT * FROM ({YEARLY_PANEL}) QUALIFY year < max(year) OVER ()"
)

TRAINING_SERVING_SKEW = f"""
    WITH forecast AS ({_unpivot_features(_PRIOR_YEAR_FORECAST_ROWS, catalogue.NEXT_YEAR_FEATURES, "location_name")}),
    pairs AS (
        SELECT feature, coalesce(forecast.value, 0) AS expected, panel.value AS actual,
               abs(expected - actual) > 1e-9 * greatest(1, abs(actual)) AS differs
        FROM ({_unpivot_features(_LATEST_ROWS, catalogue.ALL_FEATURES, "location_name")}) panel
        LEFT JOIN forecast USING (location_name, feature)
        WHERE location_name IN (SELECT location_name FROM forecast)
    )
    SELECT feature,
           feature NOT IN {catalogue.NEXT_YEAR_FEATURES} AS zero_filled,
           count(actual) AS location_count,
           count(*) FILTER (differs) AS differing_count,
           avg(expected) AS forecast_mean,
           avg(actual) AS panel_mean,
           avg(abs(expected - actual) * differs::INT) AS mean_abs_gap
    FROM ({_FEATURE_NAMES}) LEFT JOIN pairs USING (feature)
    GROUP BY feature
"""
