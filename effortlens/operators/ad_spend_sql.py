"""Reference SQL (DuckDB dialect) for the ad-spend joins, binning and advertiser tables."""

from effortlens.operators.feature_sql import AD_SPEND_LOAD_SQL, FEATURE_TABLE_SQL

_BASE = f"""
WITH features AS ({FEATURE_TABLE_SQL}),
ad AS ({AD_SPEND_LOAD_SQL}),
joined AS (
  SELECT f.*, CAST(date_trunc('month', f.responded_at) AS DATE) AS spend_month,
    a.cost, a.clicks, a.impressions, a.ctr, a.cpc, a.conversions, a.cost_per_conversion,
    a.conversion_rate, a.impression_share, a.lost_share, a.site_name IS NOT NULL AS ad_spend_yn
  FROM features f LEFT JOIN ad a
    ON a.site_name = f.site_name AND a.spend_month = CAST(date_trunc('month', f.responded_at) AS DATE)
),
adv AS (SELECT * FROM joined WHERE ad_spend_yn)
"""

# Feature rows with the ad metrics of their site and month.
JOIN_AD_SPEND_SQL = _BASE + "SELECT * FROM joined"

# Feature rows with any ad row for their site and month.
AD_SPEND_COVERAGE_SQL = f"""
WITH features AS ({FEATURE_TABLE_SQL}), ad AS ({AD_SPEND_LOAD_SQL}),
keys AS (SELECT DISTINCT site_name, spend_month FROM ad),
flag AS (SELECT f.response_id, k.site_name IS NOT NULL AS hit FROM features f LEFT JOIN keys k
         ON k.site_name = f.site_name AND k.spend_month = CAST(date_trunc('month', f.responded_at) AS DATE))
SELECT count(*) AS responses, count(*) FILTER (WHERE hit) AS with_ad_spend,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE hit) / count(*) END AS share
FROM flag
"""

# Rows, mean score, cost and cost per conversion per region.
REGIONAL_SUMMARY_SQL = _BASE + """
SELECT region, count(*) AS responses, avg(score) AS mean_score, avg(cost) AS mean_cost,
  avg(cost_per_conversion) AS mean_cost_per_conversion
FROM joined WHERE region IS NOT NULL GROUP BY region
"""

# Cost brackets of advertising rows.
BIN_BRACKETS_SQL = _BASE + """
, br AS (SELECT * FROM (VALUES (1, 0.0, 500.0), (2, 500.0, 1000.0), (3, 1000.0, 2000.0), (4, 2000.0, 3000.0),
                               (5, 3000.0, NULL)) t(bracket, lower, upper))
SELECT CAST(br.bracket AS INTEGER) AS bracket, br.lower, br.upper, count(adv.cost) AS rows
FROM br LEFT JOIN adv ON (adv.cost > br.lower OR (br.bracket = 1 AND adv.cost = 0))
                      AND (br.upper IS NULL OR adv.cost <= br.upper)
GROUP BY br.bracket, br.lower, br.upper
"""

# Cost quintile bins of advertising rows, tied edges merged.
BIN_QUANTILE_SQL = _BASE + """
, r AS (SELECT cost AS v FROM adv WHERE cost IS NOT NULL),
e AS (SELECT list_sort(list_distinct(list_transform(quantile_cont(v, [0, 0.2, 0.4, 0.6, 0.8, 1.0]),
             lambda x: round(x, 9)))) AS edges FROM r),
bins AS (SELECT i AS bin, edges[i] AS lower, edges[i + 1] AS upper FROM e, range(1, CAST(len(edges) AS BIGINT)) t(i)),
b AS (SELECT CAST(1 + len(list_filter(edges[2:len(edges) - 1], lambda x: x < v)) AS INTEGER) AS bin FROM r, e)
SELECT CAST(bins.bin AS INTEGER) AS bin, lower, upper, count(b.bin) AS rows
FROM bins LEFT JOIN b ON b.bin = bins.bin GROUP BY bins.bin, lower, upper
"""

# Pearson r of score with each ad metric among advertising rows, ranked by |r|.
AD_SPEND_STUDY_SQL = _BASE + """
, m AS (SELECT score,
          cost, conversions, ctr, cpc, cost_per_conversion, impression_share,
          CASE WHEN seats > 0 THEN conversions / seats END AS conversions_per_seat,
          CASE WHEN seats > 0 THEN cost / seats END AS spend_per_seat FROM adv),
long AS (UNPIVOT m ON cost, conversions, ctr, cpc, cost_per_conversion, impression_share,
         conversions_per_seat, spend_per_seat INTO NAME metric VALUE v),
c AS (SELECT metric, count(*) AS n, regr_sxy(score, v) AS sxy, regr_sxx(score, v) AS sxx,
             regr_syy(score, v) AS syy FROM long WHERE score IS NOT NULL AND v IS NOT NULL GROUP BY metric),
r AS (SELECT metric, sxy / sqrt(sxx * syy) AS correlation, n FROM c WHERE n >= 2 AND sxx > 0 AND syy > 0)
SELECT metric, correlation, n, CAST(row_number() OVER (ORDER BY abs(correlation) DESC, metric) AS INTEGER) AS rank
FROM r
"""
