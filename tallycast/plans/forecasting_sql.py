"""DuckDB reference queries for the model-free projection jobs."""

from tallycast.operators.projection import SEASONAL_PRIOR_WEIGHT
from tallycast.plans.cleaning_sql import CLEAN_INCIDENTS
from tallycast.plans.features_sql import NEXT_YEAR_ROWS
from tallycast.settings import LEVEL_DRIFT

TWO_YEAR_MEAN_PROJECTION = f"""
    WITH RECURSIVE steps AS (
        SELECT location_name, 0 AS horizon, year - 1 AS year,
               incident_count_lag2 AS previous, incident_count_lag1 AS predicted_count
        FROM ({NEXT_YEAR_ROWS})
        UNION ALL
        SELECT location_name, horizon + 1, year + 1,
               predicted_count, round_even((previous + predicted_count) / 2, 0)::BIGINT
        FROM steps
        WHERE horizon < 5
    )
    SELECT location_name, horizon, year, predicted_count,
           row_number() OVER (PARTITION BY horizon ORDER BY predicted_count DESC, location_name) AS forecast_rank
    FROM steps
    WHERE horizon > 0
"""

MID_YEAR_PROJECTION = f"""
    WITH dated AS (
        SELECT location_name, year, month > 6 AS late, max(year) OVER () AS latest FROM ({CLEAN_INCIDENTS})
    ), common AS (
        SELECT max(year) FILTER (year < latest) AS previous,
               (count(*) FILTER (year < latest AND late)
                + {SEASONAL_PRIOR_WEIGHT} * (184 / dayofyear(make_date(max(latest), 12, 31))))
               / (count(*) FILTER (year < latest) + {SEASONAL_PRIOR_WEIGHT}) AS common_share
        FROM dated
    ), counts AS (
        SELECT location_name, latest,
               count(*) FILTER (year = latest AND NOT late) AS so_far,
               count(*) FILTER (year = latest) AS whole_year,
               count(*) FILTER (year = previous) AS last_year,
               (count(*) FILTER (year < latest AND late) + {SEASONAL_PRIOR_WEIGHT} * any_value(common_share))
               / (count(*) FILTER (year < latest) + {SEASONAL_PRIOR_WEIGHT}) AS to_come,
               if(last_year > 0 AND so_far > 0, 1 / (1 + {LEVEL_DRIFT**2}::DOUBLE * last_year), 0) AS worth
        FROM dated, common
        GROUP BY location_name, latest
        HAVING bool_or(year < latest OR NOT late)
    )
    SELECT location_name, latest AS year, so_far AS count_to_date,
           so_far + floor(to_come * ((so_far + worth * last_year) / (1 - to_come + worth)) + 0.5)::BIGINT
               AS projected_count,
           whole_year AS incident_count
    FROM counts
"""
