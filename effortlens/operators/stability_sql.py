"""Reference SQL (DuckDB dialect) for segment cells and single-grouping stability metrics."""

from effortlens.operators.feature_sql import FEATURE_TABLE_SQL

_CELLS = f"""
WITH features AS ({FEATURE_TABLE_SQL}),
c0 AS (SELECT 'user_type=' || user_type AS segment, wave, wave_order, avg(score) AS mean_score,
              count(*) AS responses
       FROM features WHERE user_type IS NOT NULL GROUP BY user_type, wave, wave_order HAVING count(*) >= 5),
cells AS (SELECT *, CAST(row_number() OVER (PARTITION BY segment ORDER BY wave_order) - 1 AS INTEGER) AS x
          FROM c0 QUALIFY count(*) OVER (PARTITION BY segment) >= 2),
m AS (SELECT segment, CAST(count(*) AS INTEGER) AS n_points, sum(responses) AS n_responses,
        avg(mean_score) AS mean_score, arg_min(mean_score, x) AS first_score, arg_max(mean_score, x) AS last_score,
        sum(mean_score * responses) / sum(responses) AS cumulative_score, stddev_samp(mean_score) AS std,
        regr_slope(mean_score, x) AS slope,
        CASE WHEN regr_syy(mean_score, x) > 0 THEN regr_r2(mean_score, x) END AS r2
      FROM cells GROUP BY segment)
"""

# Kept cells of the user-type segments.
SEGMENT_WAVE_CELLS_SQL = _CELLS + "SELECT segment, wave, wave_order, mean_score, responses, x FROM cells"

# Simple stability score per user-type segment.
STABILITY_BASIC_SQL = _CELLS + """
SELECT segment, n_points, n_responses, std, std / mean_score AS cv, slope, r2,
  coalesce(std / mean_score, 0) + coalesce(abs(slope), 0) + coalesce(1 - r2, 0) AS score
FROM m
"""

# Trend metrics per user-type segment.
SEGMENT_TRENDS_SQL = _CELLS + """
SELECT segment, n_points, n_responses, mean_score, first_score, last_score, last_score - first_score AS change,
  cumulative_score, cumulative_score - first_score AS cumulative_change, std,
  CASE WHEN mean_score <> 0 THEN std / mean_score END AS cv, slope, r2,
  CASE WHEN slope > 1e-12 THEN 'Improving' ELSE 'Declining' END AS direction
FROM m
"""
