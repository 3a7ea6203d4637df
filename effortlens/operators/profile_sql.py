"""Reference SQL (DuckDB dialect) for the profile operators, over the raw tables."""

from effortlens.operators.feature_sql import with_features


def _box(key_select: str, keys: str, source: str = "features", where: str = "TRUE") -> str:
    """Box-plot figures of score per key, as plain SQL."""
    return f"""
    rows_ AS (SELECT {key_select}, score FROM {source} WHERE {where}),
    s AS (SELECT {keys}, count(*) AS n, avg(score) AS mean, quantile_cont(score, 0.25) AS q1,
                 quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q3
          FROM rows_ GROUP BY {keys})
    SELECT {', '.join('s.' + k.strip() for k in keys.split(','))}, s.n, s.mean, s.q1, s.median, s.q3,
      CAST(min(score) FILTER (WHERE score >= s.q1 - 1.5 * (s.q3 - s.q1)) AS DOUBLE) AS lower_whisker,
      CAST(max(score) FILTER (WHERE score <= s.q3 + 1.5 * (s.q3 - s.q1)) AS DOUBLE) AS upper_whisker,
      count(*) FILTER (WHERE score < s.q1 - 1.5 * (s.q3 - s.q1) OR score > s.q3 + 1.5 * (s.q3 - s.q1)) AS outliers
    FROM s JOIN rows_ USING ({keys})
    GROUP BY {', '.join('s.' + k.strip() for k in keys.split(','))}, s.n, s.mean, s.q1, s.median, s.q3
    """


# Mean score, rows and per-score counts per site type.
SEGMENT_SCORECARD_SQL = with_features("""
SELECT 'site_type' AS segment, site_type AS value, avg(score) AS mean_score, count(*) AS responses,
  count(*) FILTER (WHERE score = 1) AS count_1, count(*) FILTER (WHERE score = 2) AS count_2,
  count(*) FILTER (WHERE score = 3) AS count_3, count(*) FILTER (WHERE score = 4) AS count_4,
  count(*) FILTER (WHERE score = 5) AS count_5, count(*) FILTER (WHERE score = 6) AS count_6,
  count(*) FILTER (WHERE score = 7) AS count_7
FROM features WHERE site_type IS NOT NULL GROUP BY site_type
""")

# The same scorecard by respondent role.
USER_TYPE_SCORECARD_SQL = with_features("""
SELECT 'user_type' AS segment, user_type AS value, avg(score) AS mean_score, count(*) AS responses,
  count(*) FILTER (WHERE score = 1) AS count_1, count(*) FILTER (WHERE score = 2) AS count_2,
  count(*) FILTER (WHERE score = 3) AS count_3, count(*) FILTER (WHERE score = 4) AS count_4,
  count(*) FILTER (WHERE score = 5) AS count_5, count(*) FILTER (WHERE score = 6) AS count_6,
  count(*) FILTER (WHERE score = 7) AS count_7
FROM features WHERE user_type IS NOT NULL GROUP BY user_type
""")

# Mean score and rows per database number.
GROUP_SUMMARY_SQL = with_features("""
SELECT db_number, avg(score) AS mean_score, count(*) AS responses
FROM features WHERE db_number IS NOT NULL GROUP BY db_number
""")

# Score summary by wave and by user type.
DESCRIBE_BY_GROUP_SQL = with_features("""
, f AS (SELECT 'wave' AS factor, wave AS value, score FROM features
        UNION ALL SELECT 'user_type', user_type, score FROM features WHERE user_type IS NOT NULL)
SELECT factor, value, count(*) AS n, avg(score) AS mean, stddev_samp(score) AS std, min(score) AS min,
  quantile_cont(score, 0.25) AS q25, quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q75,
  max(score) AS max
FROM f GROUP BY factor, value
""")

# Rows and percent per user type.
CATEGORY_SHARES_SQL = with_features("""
SELECT user_type AS value, count(*) AS count,
  100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM features WHERE user_type IS NOT NULL GROUP BY user_type
""")

# Row percentages of the seven labels per wave.
RESPONSE_CROSSTAB_SQL = with_features("""
, labels AS (SELECT * FROM (VALUES (1, 'Very Difficult'), (2, 'Difficult'), (3, 'Somewhat Difficult'),
             (4, 'Neutral'), (5, 'Somewhat Easy'), (6, 'Easy'), (7, 'Very Easy')) t(label_order, label)),
c AS (SELECT wave AS grp, score AS label_order, count(*) AS cnt FROM features
      WHERE score BETWEEN 1 AND 7 GROUP BY wave, score),
tot AS (SELECT grp, sum(cnt) AS total FROM c GROUP BY grp),
seen AS (SELECT DISTINCT label_order FROM c)
SELECT tot.grp AS "group", labels.label, CAST(labels.label_order AS INTEGER) AS label_order,
  CASE WHEN seen.label_order IS NULL THEN NULL ELSE 100.0 * coalesce(c.cnt, 0) / tot.total END AS percent
FROM tot CROSS JOIN labels
LEFT JOIN c ON c.grp = tot.grp AND c.label_order = labels.label_order
LEFT JOIN seen ON seen.label_order = labels.label_order
""")

# Mean score per rollout cohort and wave.
WAVE_TREND_SQL = with_features("""
SELECT rollout_cohort AS segment, wave, wave_order, avg(score) AS mean_score, count(*) AS responses
FROM features GROUP BY rollout_cohort, wave, wave_order
""")

# Std over mean per wave.
COHORT_VARIATION_SQL = with_features("""
SELECT wave, wave_order, count(*) AS responses, avg(score) AS mean_score, stddev_samp(score) AS std_score,
  CASE WHEN avg(score) <> 0 THEN stddev_samp(score) / avg(score) END AS variation
FROM features GROUP BY wave, wave_order
""")

# Mean score per login quartile range.
SCORE_BY_QUANTILE_SQL = with_features("""
, r AS (SELECT score, CAST(logins AS DOUBLE) AS v FROM features WHERE logins IS NOT NULL),
e AS (SELECT list_distinct(list_transform(quantile_cont(v, [0, 0.25, 0.5, 0.75, 1.0]), lambda x: round(x, 9)))
      AS edges FROM r),
e2 AS (SELECT list_sort(edges) AS edges FROM e),
bins AS (SELECT i AS bin, edges[i] AS lower, edges[i + 1] AS upper FROM e2,
         range(1, CAST(len(edges) AS BIGINT)) t(i)),
b AS (SELECT CAST(1 + len(list_filter(edges[2:len(edges) - 1], lambda x: x < v)) AS INTEGER) AS bin, score
      FROM r, e2)
SELECT CAST(bins.bin AS INTEGER) AS bin, lower, upper, count(b.score) AS responses, avg(b.score) AS mean_score,
  (SELECT avg(score) FROM r) AS overall_mean
FROM bins LEFT JOIN b ON b.bin = bins.bin GROUP BY bins.bin, lower, upper
""")

BOX_SUMMARY_SQL = with_features("," + _box("site_type AS grp", "grp", where="site_type IS NOT NULL")
                                .replace("SELECT s.grp,", 'SELECT s.grp AS "group",'))

SCORE_BY_HOUR_SQL = with_features("," + _box("CAST(hour(responded_at) AS INTEGER) AS hour", "hour"))

SCORE_BY_WEEKDAY_SQL = with_features("," + _box(
    "dayname(responded_at) AS weekday, CAST(isodow(responded_at) AS INTEGER) AS weekday_order",
    "weekday, weekday_order"))

# Seven equal-width score bins over all rows.
SCORE_HISTOGRAM_SQL = with_features("""
, r AS (SELECT CAST(min(score) AS DOUBLE) AS lo0, CAST(max(score) AS DOUBLE) AS hi0 FROM features),
rng AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
               CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r),
b AS (SELECT CAST(least(floor((score - lo) * 7 / (hi - lo)) + 1, 7) AS INTEGER) AS bin FROM features, rng),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 8) t(i))
SELECT CAST(NULL AS VARCHAR) AS "group", bins.bin, lo + (bins.bin - 1) * (hi - lo) / 7 AS lower,
  lo + bins.bin * (hi - lo) / 7 AS upper, count(b.bin) AS count
FROM bins CROSS JOIN rng LEFT JOIN b ON b.bin = bins.bin GROUP BY bins.bin, lo, hi
""")

# Flows from rollout cohort to wave with node ids.
CATEGORY_FLOWS_SQL = with_features("""
, p AS (SELECT rollout_cohort AS source, wave AS target, count(*) AS count FROM features GROUP BY 1, 2),
l AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS id
      FROM (SELECT source AS label FROM p UNION SELECT target FROM p))
SELECT source, target, ls.id AS source_id, lt.id AS target_id, count
FROM p JOIN l ls ON ls.label = p.source JOIN l lt ON lt.label = p.target
""")

# Box figures for the ten regions with most rows.
TOP_REGIONS_SQL = with_features("""
, ranked AS (SELECT region, CAST(row_number() OVER (ORDER BY count(*) DESC, region) AS INTEGER) AS rank
             FROM features WHERE region IS NOT NULL GROUP BY region),
top AS (SELECT * FROM ranked WHERE rank <= 10),
fr AS (SELECT f.* FROM features f JOIN top USING (region)),
box AS (""" + _box("region", "region", source="fr").replace("rows_ AS", "WITH rows_ AS", 1) + """)
SELECT box.region, top.rank, n, mean, q1, median, q3, lower_whisker, upper_whisker, outliers
FROM box JOIN top USING (region)
""")

# The twenty sites with most rows.
TOP_SITES_BY_RESPONSES_SQL = with_features("""
, s AS (SELECT site_id, count(*) AS responses, avg(score) AS mean_score FROM features
        WHERE site_id IS NOT NULL GROUP BY site_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY responses DESC, site_id) AS INTEGER) AS rank, site_id, responses,
    100.0 * responses / (SELECT count(*) FROM features WHERE site_id IS NOT NULL) AS share, mean_score
  FROM s) WHERE rank <= 20
""")

# Exact per-wave answer and distinct site counts.
APPROX_DISTINCT_SITES_SQL = with_features("""
SELECT wave, count(*) AS responses, count(DISTINCT site_id) AS sites FROM features GROUP BY wave
""")
