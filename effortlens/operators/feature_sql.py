"""Reference SQL (DuckDB dialect) for the cleaning and feature steps.

Each constant states in plain SQL what the matching Spark operator returns,
over the raw tables registered as views under their own names.  Tests
compare the Spark operators with these statements.
"""

TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _ts(c: str) -> str:
    t = TRIM.format(c=c)
    return (f"coalesce(try_strptime({t}, '%Y-%m-%d %H:%M:%S'), try_strptime({t}, '%Y-%m-%d'), "
            f"try_strptime({t}, '%m/%d/%Y %H:%M:%S'))")


def _id(c: str) -> str:
    inner = "regexp_replace(" + TRIM.format(c=c) + r", '\.0$', '')"
    return f"nullif({inner}, '')"


# Waves numbered in start order.
WAVES_SQL = """
SELECT wave_name, start_date, end_date,
       CAST(row_number() OVER (ORDER BY start_date, wave_name) AS INTEGER) AS wave_order
FROM survey_waves
"""

# Typed answers: timestamps parsed, everything else as exported.
TYPED_RESPONSES_SQL = f"""
SELECT response_id, score, user_type, user_ref, partner, site_id, site_name, site_type,
       addon_status, region, seats, leads, logins, page_views_30d, plan_amount,
       {_ts('responded_at')} AS responded_at,
       {_ts('account_started')} AS account_started_at
FROM effort_responses
"""

# The feature table: scored, dated answers inside a wave, lenders removed, one row per answer.
FEATURE_TABLE_SQL = f"""
WITH w AS ({WAVES_SQL}),
t AS ({TYPED_RESPONSES_SQL}),
placed AS (
  SELECT t.*,
    (SELECT min(wave_order) FROM w
      WHERE t.responded_at >= CAST(w.start_date AS TIMESTAMP)
        AND t.responded_at <= CAST(w.end_date AS TIMESTAMP)) AS wave_order
  FROM t
  WHERE score IS NOT NULL AND responded_at IS NOT NULL AND account_started_at IS NOT NULL
),
kept AS (
  SELECT p.*, w.wave_name AS wave,
    TRY_CAST(nullif(regexp_extract(user_ref, '(\\d+)-', 1), '') AS INTEGER) AS db_number
  FROM placed p JOIN w USING (wave_order)
  WHERE user_type IS DISTINCT FROM 'Lender'
)
SELECT response_id, score, responded_at, account_started_at, wave, wave_order,
  {_id('site_id')} AS site_id, site_name, site_type, user_type, addon_status, region,
  seats, leads, logins, page_views_30d, plan_amount,
  CAST(floor(date_diff('microsecond', account_started_at, responded_at) / 86400000000.0) AS BIGINT)
    AS account_age,
  CASE WHEN seats <> 0 THEN CAST(leads AS DOUBLE) / seats END AS leads_per_seat,
  db_number,
  CASE WHEN coalesce(partner, 'No') = 'No' THEN 'No' ELSE 'Yes' END AS has_partner,
  (CASE WHEN coalesce(db_number IN (2, 6, 7, 9, 11), false) THEN 'refactored' ELSE 'stable' END)
    || (CASE WHEN responded_at < TIMESTAMP '2024-07-01 00:00:00' THEN '_legacy' ELSE '_current' END)
    AS rollout_cohort
FROM kept
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY responded_at) = 1
"""

_TOKENS = "('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _text(c: str) -> str:
    return f"CASE WHEN {TRIM.format(c=c)} IN {_TOKENS} THEN NULL ELSE {c} END"


def _num(c: str, strip: str) -> str:
    inner = c
    for ch in strip:
        inner = f"replace({inner}, '{ch}', '')"
    t = TRIM.format(c=inner)
    return f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END"


def with_features(body: str) -> str:
    """A statement over the feature table, given as the CTE ``features``."""
    return f"WITH features AS ({FEATURE_TABLE_SQL}) {body}"


# The typed answer export: missing tokens to null, timestamps and page counts parsed.
READ_RESPONSES_SQL = f"""
SELECT response_id, score, {_text('score_label')} AS score_label,
  {_ts(_text('responded_at'))} AS responded_at, {_ts(_text('account_started'))} AS account_started_at,
  {_text('site_id')} AS site_id, {_text('fe_site_id')} AS fe_site_id, {_text('site_name')} AS site_name,
  {_text('site_type')} AS site_type, {_text('user_type')} AS user_type, {_text('user_ref')} AS user_ref,
  {_text('partner')} AS partner, {_text('addon_status')} AS addon_status, {_text('region')} AS region,
  seats, leads, logins, page_views_30d, plan_amount,
  {_num(_text('community_pages'), ',')} AS community_pages,
  {_num(_text('content_pages'), ',')} AS content_pages, loaded_at
FROM effort_responses
"""

# Answers left after each cleaning step, over distinct answers.
CLEANING_AUDIT_SQL = f"""
WITH t AS (SELECT DISTINCT response_id, score, responded_at, account_started_at FROM ({READ_RESPONSES_SQL}))
SELECT * FROM (
  SELECT 'input' AS measure, count(*) AS rows FROM t
  UNION ALL SELECT 'scored', count(*) FILTER (WHERE score IS NOT NULL) FROM t
  UNION ALL SELECT 'dated', count(*) FILTER (WHERE score IS NOT NULL AND responded_at IS NOT NULL
                                             AND account_started_at IS NOT NULL) FROM t
  UNION ALL SELECT 'missing_responded_at', count(*) FILTER (WHERE score IS NOT NULL AND responded_at IS NULL) FROM t
  UNION ALL SELECT 'missing_account_started_at',
                   count(*) FILTER (WHERE score IS NOT NULL AND account_started_at IS NULL) FROM t)
"""

# Second site id filled from the primary one.
BACKFILL_SITE_ID_SQL = f"""
SELECT DISTINCT response_id,
  CASE WHEN fe_site_id IS NOT NULL AND {TRIM.format(c='fe_site_id')} <> '' THEN {TRIM.format(c='fe_site_id')}
       ELSE {_id('site_id')} END AS fe_site_id
FROM ({READ_RESPONSES_SQL})
"""

# Every dated answer with its wave or 'Other'.
ASSIGN_WAVES_SQL = f"""
WITH w AS ({WAVES_SQL}), t AS (SELECT DISTINCT response_id, responded_at FROM ({READ_RESPONSES_SQL})
                               WHERE responded_at IS NOT NULL)
SELECT response_id, coalesce(w.wave_name, 'Other') AS wave, w.wave_order
FROM t LEFT JOIN w ON t.responded_at >= CAST(w.start_date AS TIMESTAMP)
                  AND t.responded_at <= CAST(w.end_date AS TIMESTAMP)
"""

# The typed ad export.
AD_SPEND_LOAD_SQL = f"""
SELECT site_name,
  CAST(try_strptime({TRIM.format(c='month')}, '%b-%y') AS DATE) AS spend_month,
  {_num('cost', '$,')} AS cost,
  CAST({_num('clicks', ',')} AS BIGINT) AS clicks,
  CAST({_num('impressions', ',')} AS BIGINT) AS impressions,
  {_num('ctr', '<>% ')} / 100.0 AS ctr,
  {_num('cpc', '$,')} AS cpc,
  {_num('conversions', ',')} AS conversions,
  {_num('cost_per_conversion', '$,')} AS cost_per_conversion,
  {_num('conversion_rate', '<>% ')} / 100.0 AS conversion_rate,
  {_num('impression_share', '<>% ')} / 100.0 AS impression_share,
  {_num('lost_share', '<>% ')} / 100.0 AS lost_share
FROM ad_spend_export
"""

# Cancellations on or after the study cutoff.
CANCELLATION_LOAD_SQL = f"""
SELECT * FROM (
  SELECT {_id('site_id')} AS site_id, {_ts(_text('cancelled_on'))} AS cancelled_at FROM site_cancellations)
WHERE cancelled_at >= TIMESTAMP '2024-02-01 00:00:00'
"""
