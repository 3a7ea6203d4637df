"""Reference SQL (DuckDB dialect) for the correlation tables."""

from effortlens.operators.feature_sql import FEATURE_TABLE_SQL, READ_RESPONSES_SQL

# Pearson r of score with each numeric feature (pairwise deletion), ranked descending.
TARGET_CORRELATIONS_SQL = f"""
WITH features AS ({FEATURE_TABLE_SQL}),
m AS (SELECT score, CAST(seats AS DOUBLE) AS seats, CAST(leads AS DOUBLE) AS leads,
        CAST(logins AS DOUBLE) AS logins, CAST(page_views_30d AS DOUBLE) AS page_views_30d, plan_amount,
        CAST(account_age AS DOUBLE) AS account_age, leads_per_seat, CAST(db_number AS DOUBLE) AS db_number
      FROM features),
long AS (UNPIVOT m ON seats, leads, logins, page_views_30d, plan_amount, account_age, leads_per_seat, db_number
         INTO NAME "column" VALUE v),
c AS (SELECT "column", count(*) AS n, regr_sxy(score, v) AS sxy, regr_sxx(score, v) AS sxx,
             regr_syy(score, v) AS syy FROM long WHERE v IS NOT NULL GROUP BY "column"),
r AS (SELECT "column", sxy / sqrt(sxx * syy) AS correlation, n FROM c WHERE n >= 2 AND sxx > 0 AND syy > 0)
SELECT "column", correlation, n,
  CAST(row_number() OVER (ORDER BY correlation DESC, "column") AS INTEGER) AS rank
FROM r
"""

# Pearson r of score with the two page counts over answers complete in all three.
CONTENT_CORRELATIONS_SQL = f"""
WITH features AS ({FEATURE_TABLE_SQL}),
pages AS (SELECT DISTINCT response_id, community_pages, content_pages FROM ({READ_RESPONSES_SQL})),
r AS (SELECT f.score, p.community_pages, p.content_pages FROM features f JOIN pages p USING (response_id)
      WHERE p.community_pages IS NOT NULL AND p.content_pages IS NOT NULL)
SELECT 'community_pages' AS "column",
  CASE WHEN regr_sxx(score, community_pages) > 0 AND regr_syy(score, community_pages) > 0 THEN
    regr_sxy(score, community_pages) / sqrt(regr_sxx(score, community_pages) * regr_syy(score, community_pages))
  END AS correlation, count(*) AS n FROM r
UNION ALL
SELECT 'content_pages',
  CASE WHEN regr_sxx(score, content_pages) > 0 AND regr_syy(score, content_pages) > 0 THEN
    regr_sxy(score, content_pages) / sqrt(regr_sxx(score, content_pages) * regr_syy(score, content_pages))
  END, count(*) FROM r
"""
