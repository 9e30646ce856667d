"""DuckDB reference queries for the evaluation jobs that have exact results."""

from tallycast.plans.features_sql import DENSE_PANEL

VALID_PAIRS = """
    SELECT *, actual - predicted AS residual FROM holdout_scores WHERE isfinite(actual) AND isfinite(predicted)
"""

_R2 = """
    CASE WHEN count(*) = 1 THEN NULL
         WHEN min(actual) = max(actual) THEN (max(abs(residual)) = 0)::DOUBLE
         ELSE 1 - sum(residual * residual) / (count(*) * var_pop(actual)) END AS r2"""
_ERROR_METRICS = """
    avg(abs(residual)) AS mae,
    median(abs(residual)) AS median_ae,
    sqrt(avg(residual * residual)) AS rmse,
    coalesce(avg(200 * abs(residual) / nullif(abs(actual) + abs(predicted), 0)), 0) AS smape"""


def build_tier_sql(count_column: str) -> str:
    """Build a CASE expression that maps ``count_column`` to its volume tier label."""
    return f"""
        CASE WHEN {count_column} >= 200 THEN '200+ incidents'
             WHEN {count_column} >= 100 THEN '100-199 incidents'
             WHEN {count_column} >= 50 THEN '50-99 incidents'
             WHEN {count_column} >= 20 THEN '20-49 incidents'
             ELSE '<20 incidents' END"""


def build_metrics_sql(pairs_query: str, group_keys: str) -> str:
    """Build a query for the seven metrics per ``group_keys``.

    ``pairs_query`` must return ``actual``, ``predicted`` and ``residual``.
    """
    return f"""
        SELECT {group_keys}, count(*) AS pairs, {_R2}, {_ERROR_METRICS},
               avg(abs(actual - mean_actual)) AS baseline_mae,
               CASE WHEN min(actual) < max(actual) THEN 100 * (1 - mae / baseline_mae) END AS improvement_pct
        FROM (SELECT *, avg(actual) OVER (PARTITION BY {group_keys}) AS mean_actual FROM ({pairs_query}))
        GROUP BY {group_keys}
    """


MODEL_METRICS = build_metrics_sql(VALID_PAIRS, "model_name")

SCATTER_POINTS = f"""
    SELECT score_id, model_name, actual, predicted, residual, axis_max, r2
    FROM ({VALID_PAIRS})
    JOIN (
        SELECT model_name, greatest(max(actual), max(predicted)) AS axis_max, {_R2}
        FROM ({VALID_PAIRS})
        GROUP BY model_name
    ) USING (model_name)
"""

RESIDUAL_BINS = f"""
    WITH ranges AS (
        SELECT model_name, if(min(residual) = max(residual), 0.5, 0) AS margin,
               min(residual) - margin AS lo, max(residual) + margin AS hi
        FROM ({VALID_PAIRS})
        GROUP BY model_name
    ), counted AS (
        SELECT model_name, least(floor(30 * (residual - lo) / (hi - lo)) + 1, 30)::INT AS bin, count(*) AS pairs
        FROM ({VALID_PAIRS}) JOIN ranges USING (model_name)
        GROUP BY ALL
    )
    SELECT model_name, bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_start, lo + bin * (hi - lo) / 30 AS bin_end,
           coalesce(pairs, 0) AS pairs
    FROM (SELECT *, unnest(range(1, 31))::INT AS bin FROM ranges) LEFT JOIN counted USING (model_name, bin)
"""

ERRORS_BY_TIER = f"""
    SELECT model_name, {build_tier_sql("actual")} AS tier, count(*) AS pairs, avg(residual) AS mean_residual, {_ERROR_METRICS}
    FROM ({VALID_PAIRS})
    GROUP BY model_name, tier
"""

WINS_AGAINST_LAST_YEAR = f"""
    WITH kept AS (
        SELECT model_name, location_name, test_year, abs(residual) AS miss
        FROM ({VALID_PAIRS})
        QUALIFY score_id = max(score_id) OVER (PARTITION BY model_name, location_name, test_year)
    )
    SELECT rival.model_name, count(*) AS pairs,
           count(*) FILTER (rival.miss < mark.miss) AS wins,
           count(*) FILTER (rival.miss = mark.miss) AS ties,
           count(*) FILTER (rival.miss > mark.miss) AS losses,
           avg(rival.miss) AS mae, avg(mark.miss) AS benchmark_mae,
           100 * (1 - mae / nullif(benchmark_mae, 0)) AS improvement_pct
    FROM kept rival JOIN kept mark USING (location_name, test_year)
    WHERE rival.model_name != 'last_year' AND mark.model_name = 'last_year'
    GROUP BY rival.model_name
"""

_BASELINE_PAIRS = f"""
    SELECT method, year, actual, round_even(estimate, 0) AS predicted, actual - predicted AS residual
    FROM (
        SELECT year, actual, unnest(['last_year', 'mean_2y', 'mean_3y']) AS method,
               unnest([l1, list_avg([l1, l2]), list_avg([l1, l2, l3])]) AS estimate
        FROM (
            SELECT year, incident_count::DOUBLE AS actual,
                   lag(actual, 1) OVER w AS l1, lag(actual, 2) OVER w AS l2, lag(actual, 3) OVER w AS l3
            FROM ({DENSE_PANEL})
            WINDOW w AS (PARTITION BY location_name ORDER BY year)
        )
        WHERE l1 IS NOT NULL
    )
"""

BASELINE_METRICS = build_metrics_sql(_BASELINE_PAIRS, "method, year")
