"""DuckDB statements of the profiling, device, exam, handoff and cache jobs.

Each restates a job's definition over views named after the tables, as an
independent oracle for tests.  Dates and hours are UTC.
"""

from sharelens.plans.geo_sql import PUBLIC_ADDRESS_CTES

EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, count(*) AS count FROM auth_events WHERE event_type IS NOT NULL GROUP BY event_type"""

DAILY_EVENT_COUNTS_SQL = """
WITH r AS (
  SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, event_type FROM auth_events
  WHERE event_timestamp IS NOT NULL AND event_type IS NOT NULL),
d AS (SELECT DISTINCT date FROM r), t AS (SELECT DISTINCT event_type FROM r),
c AS (SELECT date, event_type, count(*) AS n FROM r GROUP BY ALL)
SELECT d.date, t.event_type, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM d CROSS JOIN t LEFT JOIN c ON c.date = d.date AND c.event_type = t.event_type"""

_MONTH_FAILS = """
f AS (SELECT * FROM auth_events WHERE event_type = 'signInFailed'
      AND event_timestamp >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
      AND event_timestamp < TIMESTAMPTZ '2025-12-01 00:00:00+00')"""

FAILED_SIGNIN_REACH_SQL = "WITH " + _MONTH_FAILS + """
SELECT count(*) AS failures, count(DISTINCT user_id) AS users, count(DISTINCT ip_address) AS raw_ips FROM f"""

TOP_FAILURE_DAYS_SQL = "WITH " + _MONTH_FAILS + """,
d AS (SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS failures FROM f GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, date) AS INTEGER) AS rank, date, failures
FROM d ORDER BY failures DESC, date LIMIT 10"""

PEAK_FAILURE_DAY_HOURS_SQL = "WITH " + _MONTH_FAILS + """,
d AS (SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS failures FROM f GROUP BY 1),
w AS (SELECT date FROM d ORDER BY failures DESC, date LIMIT 1)
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(hour(event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS failures
FROM f WHERE CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) IN (SELECT date FROM w) GROUP BY 1, 2"""

TOP_FAILURE_USERS_SQL = "WITH " + _MONTH_FAILS + """,
u AS (SELECT user_id, count(*) AS failures FROM f WHERE user_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, user_id) AS INTEGER) AS rank, user_id, failures
FROM u ORDER BY failures DESC, user_id LIMIT 20"""

RECOVERY_TREND_SQL = """
WITH m AS (SELECT * FROM auth_events WHERE event_timestamp >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
           AND event_timestamp < TIMESTAMPTZ '2025-12-01 00:00:00+00'),
d AS (SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
             count(*) FILTER (WHERE event_type = 'signInFailed') AS signin_failed,
             count(*) FILTER (WHERE event_type = 'forgotPassword') AS forgot_password,
             count(*) FILTER (WHERE event_type = 'resetPassword') AS reset_password
      FROM m GROUP BY 1)
SELECT * FROM d ORDER BY date DESC LIMIT 20"""

USER_LIFECYCLE_SQL = """
SELECT user_id, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       count(event_type) AS n_events,
       CAST(floor((epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 86400000000.0) AS BIGINT)
         AS active_days
FROM auth_events WHERE user_id IS NOT NULL GROUP BY user_id"""

IP_FORMAT_COVERAGE_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE contains(ip_address, '|')) AS with_internal,
       count(*) FILTER (WHERE contains(ip_address, '|')) = count(*) AS all_have_internal,
       CAST(count(*) FILTER (WHERE contains(ip_address, '|')) AS DOUBLE) / NULLIF(count(*), 0) AS share_with_internal
FROM auth_events"""

_IP_RATIOS = """
r AS (
  SELECT user_id, count(*) AS n_events,
         count(DISTINCT split_part(ip_address, '|', 1)) AS n_public_ips,
         count(DISTINCT substr(ip_address, strpos(ip_address, '|') + 1)) AS n_internal_ips
  FROM auth_events WHERE user_id IS NOT NULL AND contains(ip_address, '|') GROUP BY user_id),
ratios AS (
  SELECT user_id, n_events, n_public_ips, n_internal_ips,
         CAST(n_public_ips AS DOUBLE) / NULLIF(n_events, 0) AS ip_per_event,
         CAST(n_internal_ips AS DOUBLE) / NULLIF(n_public_ips, 0) AS internal_to_public_ratio
  FROM r)"""

IP_RATIOS_SQL = "WITH " + _IP_RATIOS + "\nSELECT * FROM ratios"

DESCRIBE_IP_RATIOS_SQL = "WITH " + _IP_RATIOS + """,
long AS (
  SELECT 'n_public_ips' AS measure, CAST(n_public_ips AS DOUBLE) AS v FROM ratios
  UNION ALL SELECT 'n_internal_ips', CAST(n_internal_ips AS DOUBLE) FROM ratios
  UNION ALL SELECT 'ip_per_event', ip_per_event FROM ratios
  UNION ALL SELECT 'internal_to_public_ratio', internal_to_public_ratio FROM ratios)
SELECT measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM long GROUP BY measure"""

RANK_IP_USERS_SQL = "WITH " + _IP_RATIOS + """,
a AS (SELECT 'most_public_ips' AS list, user_id, CAST(n_public_ips AS DOUBLE) AS value,
             row_number() OVER (ORDER BY n_public_ips DESC, user_id) AS rank FROM ratios),
b AS (SELECT 'most_ips_per_event' AS list, user_id, ip_per_event AS value,
             row_number() OVER (ORDER BY ip_per_event DESC, user_id) AS rank FROM ratios
      WHERE ip_per_event IS NOT NULL),
c AS (SELECT 'highest_internal_ratio' AS list, user_id, internal_to_public_ratio AS value,
             row_number() OVER (ORDER BY internal_to_public_ratio DESC, user_id) AS rank FROM ratios
      WHERE internal_to_public_ratio IS NOT NULL),
d AS (SELECT 'lowest_internal_ratio' AS list, user_id, internal_to_public_ratio AS value,
             row_number() OVER (ORDER BY internal_to_public_ratio, user_id) AS rank FROM ratios
      WHERE internal_to_public_ratio IS NOT NULL)
SELECT list, CAST(rank AS INTEGER) AS rank, user_id, value FROM (
  SELECT * FROM a WHERE rank <= 20 UNION ALL SELECT * FROM b WHERE rank <= 20
  UNION ALL SELECT * FROM c WHERE rank <= 10 UNION ALL SELECT * FROM d WHERE rank <= 10)"""

ACTIVITY_BY_HOUR_SQL = """
SELECT CAST(hour(activity_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS events
FROM content_activity WHERE activity_timestamp IS NOT NULL GROUP BY 1"""

ACTIVITY_BY_WEEKDAY_SQL = """
WITH c AS (SELECT isodow(activity_timestamp AT TIME ZONE 'UTC') AS d, count(*) AS n
           FROM content_activity WHERE activity_timestamp IS NOT NULL GROUP BY 1),
days AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                               (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) AS t(day_index, weekday))
SELECT CAST(day_index AS INTEGER) AS day_index, weekday, CAST(coalesce(n, 0) AS BIGINT) AS events
FROM days LEFT JOIN c ON c.d = days.day_index"""

_IPS_PER_USER = """
ipu AS (SELECT user_id, count(DISTINCT split_part(ip_address, '|', 1)) AS n_ips
        FROM content_activity WHERE user_id IS NOT NULL GROUP BY user_id)"""

IPS_PER_USER_SQL = "WITH " + _IPS_PER_USER + "\nSELECT * FROM ipu"

IPS_PER_USER_SUMMARY_SQL = "WITH " + _IPS_PER_USER + """
SELECT count(*) AS users, avg(n_ips) AS mean_ips, max(n_ips) AS max_ips FROM ipu"""

ADDRESSES_PER_USER_HISTOGRAM_SQL = "WITH " + _IPS_PER_USER + """,
b AS (SELECT CASE WHEN min(n_ips) = max(n_ips) THEN min(n_ips) - 0.5 ELSE min(n_ips) END AS lo,
             CASE WHEN min(n_ips) = max(n_ips) THEN max(n_ips) + 0.5 ELSE max(n_ips) END AS hi FROM ipu),
c AS (SELECT least(CAST(floor((n_ips - lo) / ((hi - lo) / 30)) AS INTEGER) + 1, 30) AS bin, count(*) AS users
      FROM ipu, b GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT g.bin, lo + (g.bin - 1) * (hi - lo) / 30 AS bin_low,
       CASE WHEN g.bin = 30 THEN hi ELSE lo + g.bin * (hi - lo) / 30 END AS bin_high,
       CAST(coalesce(c.users, 0) AS BIGINT) AS users
FROM g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin WHERE b.lo IS NOT NULL"""

EVENTS_PER_USER_BOX_STATS_SQL = """
WITH v AS (SELECT user_id, count(*) AS n FROM content_activity WHERE user_id IS NOT NULL GROUP BY 1),
q AS (SELECT quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS med, quantile_cont(n, 0.75) AS q3 FROM v)
SELECT count(*) AS users, min(n) AS min, any_value(q1) AS q1, any_value(med) AS median, any_value(q3) AS q3,
       max(n) AS max,
       min(n) FILTER (WHERE n >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(n) FILTER (WHERE n <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE n < q1 - 1.5 * (q3 - q1) OR n > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v, q"""

DEVICES_PER_USER_DISTRIBUTION_SQL = """
WITH u AS (SELECT user_id, count(DISTINCT user_agent) AS n_devices FROM content_activity
           WHERE user_id IS NOT NULL GROUP BY 1)
SELECT n_devices, count(*) AS users FROM u GROUP BY 1"""

EXAM_STATUS_COUNTS_SQL = """
SELECT status, count(*) AS sessions FROM exam_sessions WHERE status IS NULL OR status <> 'ready' GROUP BY status"""

REGISTRATION_COORDINATES_SQL = r"""
WITH t AS (
  SELECT user_id, regexp_replace(registration_lat, '^\s+|\s+$', '', 'g') AS a,
         regexp_replace(registration_lng, '^\s+|\s+$', '', 'g') AS b FROM user_metadata),
p AS (
  SELECT user_id,
    CASE WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(a AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(b AS DOUBLE) END AS lng
  FROM t)
SELECT user_id, lat AS registration_lat, lng AS registration_lng FROM p
WHERE lat IS NOT NULL AND lng IS NOT NULL AND isfinite(lat) AND isfinite(lng)"""

REGISTRATION_CENTROID_SQL = "SELECT count(*) AS users, avg(registration_lat) AS mean_lat, " \
    "avg(registration_lng) AS mean_lng FROM (" + REGISTRATION_COORDINATES_SQL + ")"

REGISTRATION_DENSITY_SQL = "SELECT CAST(floor(registration_lat) AS BIGINT) AS cell_lat, " \
    "CAST(floor(registration_lng) AS BIGINT) AS cell_lng, count(*) AS registrations FROM (" \
    + REGISTRATION_COORDINATES_SQL + ") GROUP BY 1, 2"

_TURNOVER = """
tu AS (
  SELECT user_id, count(DISTINCT coalesce(split_part(user_agent, ',', 1), '<null>')) AS d1,
         count(DISTINCT split_part(user_agent, ',', 1)) AS d2, bool_or(user_agent IS NULL) AS has_null,
         min(activity_timestamp) AS first_seen, max(activity_timestamp) AS last_seen
  FROM content_activity WHERE user_id IS NOT NULL GROUP BY user_id),
turnover AS (
  SELECT user_id, d2 + CASE WHEN has_null THEN 1 ELSE 0 END AS new_devices, first_seen, last_seen,
         CAST(floor((epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000.0) AS BIGINT) + 1 AS days_active
  FROM tu),
rated AS (
  SELECT *, CAST(new_devices AS DOUBLE) / days_active AS device_turnover_rate FROM turnover)"""

DEVICE_TURNOVER_SQL = "WITH " + _TURNOVER + """
SELECT user_id, new_devices, first_seen, last_seen, days_active, device_turnover_rate,
       coalesce(device_turnover_rate >= 0.3 AND new_devices > 3, false) AS high_turnover FROM rated"""

HIGH_TURNOVER_USERS_SQL = "WITH " + _TURNOVER + """
SELECT user_id, new_devices, days_active, device_turnover_rate FROM rated
WHERE device_turnover_rate >= 0.3 AND new_devices > 3"""

MANY_DEVICE_USERS_SQL = """
SELECT user_id, count(DISTINCT split_part(user_agent, ',', 1)) AS num_devices FROM content_activity
WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT split_part(user_agent, ',', 1)) > 5"""

_SESSIONS = r"""
fin AS (
  SELECT NULLIF(regexp_replace(user_id, '^\s+|\s+$', '', 'g'), '') AS user_id, exam_session_id, started_at, finished_at
  FROM exam_sessions WHERE status = 'finished' AND started_at IS NOT NULL),
fin2 AS (SELECT * FROM fin WHERE user_id IS NOT NULL),
feats AS (
  SELECT s.exam_session_id, s.user_id, count(*) AS events, count(DISTINCT a.ip_address) AS session_ips,
         count(DISTINCT split_part(a.user_agent, ',', 1)) AS session_devices
  FROM fin2 s JOIN content_activity a ON a.user_id = s.user_id
   AND a.activity_timestamp >= s.started_at AND a.activity_timestamp <= s.finished_at
  WHERE s.finished_at IS NOT NULL
  GROUP BY 1, 2),
pairs AS (
  SELECT i.user_id, i.exam_session_id AS session1, j.exam_session_id AS session2,
         abs(epoch_us(j.started_at) - epoch_us(i.started_at)) / 60000000.0 AS start_diff_min
  FROM fin2 i JOIN fin2 j ON i.user_id = j.user_id
   AND (i.started_at < j.started_at OR (i.started_at = j.started_at AND i.exam_session_id < j.exam_session_id))
   AND j.started_at < i.finished_at),
full_pairs AS (
  SELECT p.user_id, p.session1, p.session2, p.start_diff_min, p.start_diff_min <= 10 AS start_within_10m,
         f1.session_ips AS ips_session1, f2.session_ips AS ips_session2,
         f1.session_devices AS devices_session1, f2.session_devices AS devices_session2,
         coalesce(f1.session_devices > 1, false) OR coalesce(f2.session_devices > 1, false) AS different_device_pattern
  FROM pairs p LEFT JOIN feats f1 ON f1.exam_session_id = p.session1
  LEFT JOIN feats f2 ON f2.exam_session_id = p.session2)"""

SESSION_ACTIVITY_FEATURES_SQL = "WITH " + _SESSIONS + "\nSELECT * FROM feats"
OVERLAPPING_EXAM_PAIRS_SQL = "WITH " + _SESSIONS + "\nSELECT * FROM full_pairs"
CONCURRENT_ACTIVITY_REPORT_SQL = "WITH " + _SESSIONS + """
SELECT DISTINCT user_id FROM full_pairs WHERE start_within_10m AND different_device_pattern"""
SESSION_ADDRESS_OVERLAP_SQL = "WITH " + _SESSIONS + "," + PUBLIC_ADDRESS_CTES + """,
addr2 AS (
  SELECT DISTINCT s.exam_session_id, p.ip AS public_ip
  FROM fin2 s JOIN content_activity a ON a.user_id = s.user_id
   AND a.activity_timestamp >= s.started_at AND a.activity_timestamp <= s.finished_at
  JOIN public_addresses p ON p.ip_address = a.ip_address
  WHERE s.finished_at IS NOT NULL),
n AS (SELECT exam_session_id, count(*) AS n FROM addr2 GROUP BY 1),
sh AS (
  SELECT p.session1, p.session2, count(*) AS shared FROM pairs p
  JOIN addr2 a1 ON a1.exam_session_id = p.session1
  JOIN addr2 a2 ON a2.exam_session_id = p.session2 AND a2.public_ip = a1.public_ip
  GROUP BY 1, 2),
x AS (
  SELECT p.user_id, p.session1, p.session2, p.start_diff_min,
         coalesce(n1.n, 0) AS i1, coalesce(n2.n, 0) AS i2, coalesce(sh.shared, 0) AS b
  FROM pairs p LEFT JOIN sh ON sh.session1 = p.session1 AND sh.session2 = p.session2
  LEFT JOIN n n1 ON n1.exam_session_id = p.session1
  LEFT JOIN n n2 ON n2.exam_session_id = p.session2)
SELECT user_id, session1, session2, start_diff_min, i1 AS public_ips_session1, i2 AS public_ips_session2,
       b AS shared_public_ips,
       CASE WHEN i1 + i2 - b > 0 THEN CAST(b AS DOUBLE) / (i1 + i2 - b) END AS address_jaccard,
       i1 > 0 AND i2 > 0 AND b = 0 AS separate_networks
FROM x"""
OVERLAPPING_USER_FOOTPRINT_SQL = "WITH " + _SESSIONS + """,
life AS (
  SELECT user_id, count(DISTINCT split_part(user_agent, ',', 1)) AS num_devices, count(DISTINCT ip_address) AS num_ips
  FROM content_activity GROUP BY user_id)
SELECT p.user_id, p.n AS overlapping_pairs, life.num_devices, life.num_ips
FROM (SELECT user_id, count(*) AS n FROM pairs GROUP BY user_id) p LEFT JOIN life USING (user_id)"""
OVERLAP_MANY_DEVICE_COUNT_SQL = "WITH " + _SESSIONS + """,
u AS (SELECT DISTINCT user_id FROM full_pairs),
d AS (SELECT user_id, count(DISTINCT split_part(user_agent, ',', 1)) AS n FROM content_activity GROUP BY 1)
SELECT count(*) AS overlapping_users, count(*) FILTER (WHERE d.n > 8) AS many_device_overlapping_users
FROM u LEFT JOIN d USING (user_id)"""

_CLEAN = r"""
ex AS (SELECT exam_session_id, NULLIF(regexp_replace(user_id, '^\s+|\s+$', '', 'g'), '') AS user_id, status,
              started_at, finished_at, score FROM exam_sessions),
exc AS (SELECT * FROM ex WHERE user_id IS NOT NULL),
pl AS (SELECT plan_id, NULLIF(regexp_replace(user_id, '^\s+|\s+$', '', 'g'), '') AS user_id, target_exam_date,
              created_at FROM study_plans),
plc AS (SELECT * FROM pl WHERE user_id IS NOT NULL)"""

CLEAN_EXAM_SESSIONS_SQL = "WITH " + _CLEAN + "\nSELECT * FROM exc"
CLEAN_STUDY_PLANS_SQL = "WITH " + _CLEAN + "\nSELECT * FROM plc"

_HANDOFF = _CLEAN + """,
jumps AS (
  SELECT exam_session_id, user_id, started_at, score,
         lag(score) OVER (PARTITION BY user_id ORDER BY started_at NULLS LAST, exam_session_id) AS prev_score
  FROM exc),
jumps2 AS (SELECT *, abs(score - prev_score) AS score_jump FROM jumps),
stats AS (
  SELECT user_id, count(score) AS n_scores, avg(score) AS score_mean, stddev_samp(score) AS score_std,
         max(score_jump) AS max_score_jump FROM jumps2 GROUP BY user_id),
tgt AS (SELECT user_id, min(target_exam_date) AS target_exam_date FROM plc
        WHERE target_exam_date IS NOT NULL GROUP BY user_id),
act AS (SELECT DISTINCT user_id, CAST(activity_timestamp AT TIME ZONE 'UTC' AS DATE) AS d FROM content_activity
        WHERE user_id IS NOT NULL AND activity_timestamp IS NOT NULL),
post AS (
  SELECT t.user_id, t.target_exam_date, count(a.d) AS activity_days_after_exam, max(a.d) AS last_activity_date
  FROM tgt t LEFT JOIN act a ON a.user_id = t.user_id AND a.d > t.target_exam_date GROUP BY 1, 2),
risk AS (
  SELECT p.plan_id, p.user_id, p.target_exam_date,
         CAST(coalesce(po.activity_days_after_exam, 0) AS BIGINT) AS activity_days_after_exam,
         coalesce(s.score_std, 0.0) AS score_std, coalesce(s.score_mean, 0.0) AS score_mean,
         coalesce(s.max_score_jump, 0.0) AS max_score_jump
  FROM plc p LEFT JOIN post po ON po.user_id = p.user_id LEFT JOIN stats s ON s.user_id = p.user_id),
risk2 AS (
  SELECT *, activity_days_after_exam > 60 OR score_std > 0.25 OR max_score_jump > 0.5 AS is_suspicious FROM risk),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY target_exam_date NULLS LAST, plan_id) AS rn
    FROM risk2) WHERE rn = 1)"""

_EXPORT_COLS = """user_id AS USER_ID, target_exam_date, activity_days_after_exam AS DAYS_ACTIVE_POST_EXAM,
       score_std AS PERFORMANCE_VOLATILITY_SIGMA, score_mean, max_score_jump AS MAX_SCORE_JUMP_DELTA, is_suspicious"""

SCORE_JUMPS_SQL = "WITH " + _HANDOFF + "\nSELECT * FROM jumps2"
USER_SCORE_STATS_SQL = "WITH " + _HANDOFF + "\nSELECT * FROM stats"
POST_EXAM_ACTIVITY_DAYS_SQL = "WITH " + _HANDOFF + "\nSELECT * FROM post"
HANDOFF_RISK_REPORT_SQL = "WITH " + _HANDOFF + "\nSELECT * FROM risk2"
HANDOFF_REPORT_SQL = "WITH " + _HANDOFF + """
SELECT """ + _EXPORT_COLS + """ FROM (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY target_exam_date NULLS LAST, plan_id) AS rn
    FROM risk2 WHERE is_suspicious) WHERE rn = 1)"""
ZOMBIE_REPORT_SQL = "WITH " + _HANDOFF + "\nSELECT " + _EXPORT_COLS + \
    " FROM firsts WHERE activity_days_after_exam > 30"
VOLATILITY_REPORT_SQL = "WITH " + _HANDOFF + "\nSELECT " + _EXPORT_COLS + \
    " FROM firsts WHERE score_std > 0.25 OR max_score_jump > 0.5"
HANDOFF_HEALTH_CHECK_SQL = "WITH " + _HANDOFF + """,
pu AS (SELECT DISTINCT user_id FROM plc),
au AS (SELECT count(*) AS n FROM pu WHERE user_id IN (SELECT user_id FROM content_activity)),
cov AS (SELECT (SELECT count(*) FROM pu) AS plan_users, (SELECT n FROM au) AS active_plan_users)
SELECT plan_users, active_plan_users,
       CASE WHEN plan_users > 0 THEN 100.0 * active_plan_users / plan_users ELSE 0.0 END AS coverage_pct,
       CASE WHEN plan_users = 0 OR active_plan_users = 0 THEN 'CRITICAL'
            WHEN 100.0 * active_plan_users / plan_users < 10 THEN 'WARNING' ELSE 'SUCCESS' END AS status,
       (SELECT CAST(coalesce(max(activity_days_after_exam), 0) AS BIGINT) FROM risk2) AS max_days,
       (SELECT coalesce(max(score_std), 0.0) FROM risk2) AS max_std,
       (SELECT coalesce(max(max_score_jump), 0.0) FROM risk2) AS max_jump,
       (SELECT count(*) FROM risk2 WHERE target_exam_date IS NULL) AS missing_target_dates
FROM cov"""
RANK_SUSPICIOUS_SQL = "WITH " + _HANDOFF + """
SELECT CAST(row_number() OVER (ORDER BY max_score_jump DESC, activity_days_after_exam DESC, user_id, plan_id)
            AS INTEGER) AS rank, user_id, plan_id, activity_days_after_exam, score_std, max_score_jump
FROM risk2 WHERE is_suspicious"""

READ_GEO_CACHE_SQL = """
SELECT ip, lat, lon, city, country, success, cached_at FROM (
  SELECT ip, lat, lon, city, country, coalesce(success, false) AS success, cached_at,
         row_number() OVER (PARTITION BY ip ORDER BY cached_at DESC, coalesce(success, false) DESC,
                            lat DESC NULLS LAST) AS rn
  FROM ip_geo_cache WHERE ip IS NOT NULL) WHERE rn = 1"""

GEO_CACHE_SUMMARY_SQL = """
SELECT count(*) AS cached, count(*) FILTER (WHERE success) AS succeeded,
       100.0 * count(*) FILTER (WHERE success) / NULLIF(count(*), 0) AS success_pct
FROM (""" + READ_GEO_CACHE_SQL + ")"

DECODE_GEO_RESPONSES_SQL = """
WITH j AS (
  SELECT response_id, requested_at, TRY_CAST(body AS JSON) AS b FROM geo_responses
  WHERE starts_with(trim(body), '[')),
e AS (SELECT response_id, requested_at, unnest(json_extract(b, '$[*]')) AS x FROM j
      WHERE b IS NOT NULL AND json_type(b) = 'ARRAY')
SELECT response_id, requested_at, json_extract_string(x, '$.query') AS ip,
       CASE WHEN json_extract_string(x, '$.status') = 'success' THEN CAST(json_extract(x, '$.lat') AS DOUBLE) END AS lat,
       CASE WHEN json_extract_string(x, '$.status') = 'success' THEN CAST(json_extract(x, '$.lon') AS DOUBLE) END AS lon,
       CASE WHEN json_extract_string(x, '$.status') = 'success' THEN json_extract_string(x, '$.city') END AS city,
       CASE WHEN json_extract_string(x, '$.status') = 'success' THEN json_extract_string(x, '$.countryCode') END AS country,
       coalesce(json_extract_string(x, '$.status') = 'success', false) AS success
FROM e WHERE json_extract_string(x, '$.query') IS NOT NULL"""

EXPORT_HEADER_CHECK_SQL = """
WITH f AS (SELECT DISTINCT file_name FROM export_lines),
h AS (SELECT file_name, regexp_replace(decode(raw), '\r$', '') AS header FROM export_lines WHERE line_number = 1),
n AS (SELECT file_name, count(*) FILTER (WHERE line_number > 1) AS data_lines FROM export_lines GROUP BY 1)
SELECT f.file_name,
       CASE WHEN contains(f.file_name, '/auth_events/') THEN 'auth'
            WHEN contains(f.file_name, '/content_activity/') THEN 'content' END AS kind,
       h.header,
       coalesce(CASE WHEN contains(f.file_name, '/auth_events/')
                     THEN h.header = 'user_id,event_type,event_timestamp,ip_address,user_agent'
                     WHEN contains(f.file_name, '/content_activity/')
                     THEN h.header = 'user_id,activity_timestamp,ip_address,user_agent' END, false) AS ok,
       n.data_lines
FROM f LEFT JOIN h USING (file_name) LEFT JOIN n USING (file_name)"""
