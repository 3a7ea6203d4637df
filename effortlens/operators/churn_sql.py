"""Reference SQL (DuckDB dialect) for churn labelling and its summaries."""

from effortlens.operators.feature_sql import CANCELLATION_LOAD_SQL, FEATURE_TABLE_SQL

_BASE = f"""
WITH features AS ({FEATURE_TABLE_SQL}),
churn AS (SELECT site_id, cancelled_at,
                 CAST(row_number() OVER (PARTITION BY site_id ORDER BY cancelled_at) AS INTEGER) AS match_no
          FROM ({CANCELLATION_LOAD_SQL}) WHERE site_id IS NOT NULL),
labelled AS (
  SELECT f.*, CAST(coalesce(c.match_no, 1) AS INTEGER) AS match_no, c.cancelled_at,
    CASE WHEN c.cancelled_at IS NOT NULL THEN
      CAST(floor(date_diff('microsecond', f.responded_at, c.cancelled_at) / 86400000000.0) AS BIGINT) END
      AS days_to_churn,
    coalesce(c.cancelled_at >= f.responded_at, false) AS churned
  FROM features f LEFT JOIN churn c ON c.site_id = f.site_id
)
"""

# Feature rows joined to cancellations, with days to churn and the churn flag.
LABEL_CHURN_SQL = _BASE + "SELECT * FROM labelled"

# How answers matched cancellations.
CHURN_MATCH_AUDIT_SQL = _BASE + """
SELECT * FROM (
  SELECT 'joined' AS measure, count(*) AS rows FROM labelled
  UNION ALL SELECT 'unmatched', count(*) FILTER (WHERE cancelled_at IS NULL) FROM labelled
  UNION ALL SELECT 'matched', count(*) FILTER (WHERE cancelled_at IS NOT NULL) FROM labelled
  UNION ALL SELECT 'future', count(*) FILTER (WHERE days_to_churn > 0) FROM labelled
  UNION ALL SELECT 'past', count(*) FILTER (WHERE days_to_churn <= 0) FROM labelled
  UNION ALL SELECT 'dateless', CAST(0 AS BIGINT)
  UNION ALL SELECT 'churned', count(*) FILTER (WHERE churned) FROM labelled)
"""

# Site and match-state groups with more than one joined row.
DUPLICATE_MATCHES_SQL = _BASE + """
SELECT site_id, cancelled_at IS NOT NULL AS matched, count(*) AS rows, count(DISTINCT response_id) AS responses,
  count(DISTINCT cancelled_at) AS cancellations
FROM labelled GROUP BY site_id, cancelled_at IS NOT NULL HAVING count(*) > 1
"""

# Days to churn among churned rows.
TIME_TO_CHURN_SQL = _BASE + """
SELECT count(*) AS n, avg(days_to_churn) AS mean, stddev_samp(days_to_churn) AS std, min(days_to_churn) AS min,
  quantile_cont(days_to_churn, 0.25) AS q25, quantile_cont(days_to_churn, 0.5) AS median,
  quantile_cont(days_to_churn, 0.75) AS q75, max(days_to_churn) AS max,
  CASE WHEN count(*) >= 2 AND regr_sxx(score, days_to_churn) > 0 AND regr_syy(score, days_to_churn) > 0
       THEN regr_sxy(score, days_to_churn) / sqrt(regr_sxx(score, days_to_churn) * regr_syy(score, days_to_churn))
  END AS correlation
FROM labelled WHERE churned
"""

# Percent of rows cancelled within each horizon.
CHURN_BY_HORIZON_SQL = _BASE + """
SELECT CAST(h AS INTEGER) AS horizon_days, count(*) FILTER (WHERE days_to_churn BETWEEN 0 AND h) AS rows,
  100.0 * count(*) FILTER (WHERE days_to_churn BETWEEN 0 AND h) / count(*) AS percent
FROM labelled, (VALUES (30), (90), (180), (365)) t(h) GROUP BY h
"""

# Churn percent per score band.
CHURN_BY_SCORE_BAND_SQL = _BASE + """
SELECT band, count(*) AS rows, count(*) FILTER (WHERE churned) AS churned,
  100.0 * count(*) FILTER (WHERE churned) / count(*) AS churn_percent
FROM (SELECT CASE WHEN score BETWEEN 1 AND 3 THEN '1-3' WHEN score BETWEEN 4 AND 5 THEN '4-5'
                  WHEN score BETWEEN 6 AND 7 THEN '6-7' END AS band, churned FROM labelled)
WHERE band IS NOT NULL GROUP BY band
"""

# Score summary for churned and retained rows.
SCORE_BY_CHURN_SQL = _BASE + """
SELECT churned, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS share, avg(score) AS mean,
  stddev_samp(score) AS std, min(score) AS min, quantile_cont(score, 0.25) AS q25,
  quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q75, max(score) AS max
FROM labelled GROUP BY churned
"""

# Size, distinct sites and date range of the feature rows and the cancellations.
DATASET_OVERVIEW_SQL = f"""
WITH features AS ({FEATURE_TABLE_SQL}), churn AS ({CANCELLATION_LOAD_SQL})
SELECT 'responses' AS dataset, count(*) AS rows, 22 AS columns, count(DISTINCT site_id) AS distinct_sites,
  min(responded_at) AS first_date, max(responded_at) AS last_date FROM features
UNION ALL
SELECT 'churn', count(*), 2, count(DISTINCT site_id), min(cancelled_at), max(cancelled_at) FROM churn
"""
