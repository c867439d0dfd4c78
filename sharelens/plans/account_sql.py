"""DuckDB statements of the jobs on who uses an account, as independent oracles for tests."""

from sharelens.plans.geo_sql import _BLOCK_TEXTS, _NORMALIZED_CTES, _PREFIX_LOOKUP, _PUBLIC_IPV4_CTES
from sharelens.plans.profile_sql import _CLEAN, _HANDOFF

# Located rows of both logs, ``e(user_id, ts, day, event_type, ip_address, user_agent, source, country)``.
_EVENTS = r"""
lev AS (
  SELECT *, NULLIF(regexp_replace(split_part(ip_address, '|', 1), '^\s+|\s+$', '', 'g'), '') AS public_ip FROM (
    SELECT user_id, event_timestamp AS ts, event_type, ip_address, user_agent, 'auth' AS source FROM auth_events
    UNION ALL
    SELECT user_id, activity_timestamp, NULL, ip_address, user_agent, 'content' FROM content_activity)
  WHERE user_id IS NOT NULL AND ts IS NOT NULL),
all_texts AS (SELECT public_ip AS txt FROM lev UNION ALL """ + _BLOCK_TEXTS + "),\n" + _PREFIX_LOOKUP + r""",
e AS MATERIALIZED (
  SELECT lev.*, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, located.country
  FROM lev LEFT JOIN located ON located.txt = lev.public_ip)"""

PEAK_DEVICE_CONCURRENCY_SQL = """
WITH d AS (
  SELECT DISTINCT user_id, user_agent, activity_timestamp AS ts FROM content_activity
  WHERE user_id IS NOT NULL AND activity_timestamp IS NOT NULL AND user_agent <> ''),
g AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS new FROM d WINDOW w AS (PARTITION BY user_id, user_agent ORDER BY ts)),
n AS (SELECT *, sum(new::INT) OVER (PARTITION BY user_id, user_agent ORDER BY ts) AS run FROM g),
s AS (SELECT user_id, user_agent, run, min(ts) AS a, max(ts) AS b FROM n GROUP BY ALL),
at_begin AS (SELECT x.user_id, x.a, count(DISTINCT (y.user_agent, y.run)) AS n FROM s x JOIN s y ON x.user_id = y.user_id AND y.a <= x.a AND x.a <= y.b GROUP BY ALL),
edges AS (SELECT user_id, a AS t FROM s UNION SELECT user_id, b FROM s),
parts AS (SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS u FROM edges),
busy AS (SELECT p.user_id, p.t, p.u FROM parts p JOIN s ON s.user_id = p.user_id AND s.a <= p.t AND p.u <= s.b GROUP BY ALL HAVING count(*) > 1),
shared AS (SELECT user_id, sum(epoch_us(u) - epoch_us(t)) / 60000000.0 AS minutes FROM busy GROUP BY 1)
SELECT user_id, (SELECT count(*) FROM s WHERE s.user_id = b.user_id) AS device_sessions, max(n) AS peak_devices,
       arg_min(a, (-n, a)) AS first_peak_at, coalesce(any_value(minutes), 0.0) AS shared_minutes
FROM at_begin b LEFT JOIN shared USING (user_id) GROUP BY user_id"""

PASSWORD_RESET_REVIEW_SQL = "WITH " + _EVENTS + """,
a AS MATERIALIZED (SELECT DISTINCT user_id, ts, event_type, ip_address, user_agent, country FROM e WHERE source = 'auth'),
r AS (SELECT DISTINCT user_id, ts AS reset_at FROM a WHERE event_type = 'resetPassword'),
r2 AS (
  SELECT user_id, reset_at,
    (SELECT max(ts) FROM a WHERE a.user_id = r.user_id AND event_type = 'signIn' AND ts < reset_at) AS last_signin,
    (SELECT min(ts) FROM a WHERE a.user_id = r.user_id AND event_type = 'signIn' AND ts > reset_at) AS next_signin_at
  FROM r),
judged AS (
  SELECT r2.user_id, reset_at,
    bool_or(NOT EXISTS (SELECT 1 FROM a b WHERE b.user_id = r2.user_id AND b.ts < reset_at AND b.user_agent IS NOT DISTINCT FROM s.user_agent)) AS new_device,
    bool_or(CASE WHEN s.country IS NOT NULL THEN NOT EXISTS (
      SELECT 1 FROM a b WHERE b.user_id = r2.user_id AND b.ts < reset_at AND b.country = s.country) END) AS new_country
  FROM r2 JOIN a s ON s.user_id = r2.user_id AND s.ts = next_signin_at AND s.event_type = 'signIn' GROUP BY ALL)
SELECT user_id, reset_at,
  (SELECT count(*) FROM a WHERE a.user_id = r2.user_id AND event_type = 'signInFailed' AND ts < reset_at
     AND (last_signin IS NULL OR ts > last_signin)) AS failures_before,
  next_signin_at, new_device, new_country
FROM r2 LEFT JOIN judged USING (user_id, reset_at)"""

EXAM_IDENTITY_REVIEW_SQL = "WITH " + _EVENTS + "," + _CLEAN + """,
c AS MATERIALIZED (SELECT user_id, ts, NULLIF(user_agent, '') AS device, country FROM e WHERE source = 'content'),
x AS (SELECT * FROM exc WHERE status = 'finished' AND started_at IS NOT NULL AND finished_at IS NOT NULL),
df AS (SELECT user_id, device, min(ts) AS since FROM c WHERE device IS NOT NULL GROUP BY ALL),
cf AS (SELECT user_id, country, min(ts) AS since FROM c WHERE country IS NOT NULL GROUP BY ALL),
i AS (SELECT exam_session_id, started_at, c.* FROM x JOIN c ON c.user_id = x.user_id AND ts BETWEEN started_at AND finished_at),
n AS (SELECT exam_session_id, count(*) AS events, count(DISTINCT i.device) AS devices,
             count(DISTINCT i.device) FILTER (df.since >= started_at) AS new_devices, count(DISTINCT i.country) AS countries,
             count(DISTINCT i.country) FILTER (cf.since >= started_at) AS new_countries
      FROM i LEFT JOIN df ON df.user_id = i.user_id AND df.device = i.device
             LEFT JOIN cf ON cf.user_id = i.user_id AND cf.country = i.country GROUP BY 1)
SELECT exam_session_id, x.user_id, started_at, coalesce(events, 0) AS events, coalesce(devices, 0) AS devices,
  CASE WHEN EXISTS (SELECT 1 FROM df WHERE df.user_id = x.user_id AND since < started_at) THEN coalesce(new_devices, 0) END AS new_devices,
  coalesce(countries, 0) AS countries,
  CASE WHEN EXISTS (SELECT 1 FROM cf WHERE cf.user_id = x.user_id AND since < started_at) THEN coalesce(new_countries, 0) END AS new_countries,
  score, (SELECT avg(score) FROM exc o WHERE o.user_id = x.user_id AND o.started_at < x.started_at) AS earlier_score
FROM x LEFT JOIN n USING (exam_session_id)"""

# Stays of all accounts, flagged or not.
ACCOUNT_TIMELINE_SQL = "WITH " + _EVENTS + """,
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, country NULLS LAST, user_agent NULLS LAST) AS n FROM e),
b AS (SELECT *, n = 1 OR country IS DISTINCT FROM lag(country) OVER w OR user_agent IS DISTINCT FROM lag(user_agent) OVER w AS moved
      FROM o WINDOW w AS (PARTITION BY user_id ORDER BY n)),
s AS (SELECT *, CAST(sum(moved::INT) OVER (PARTITION BY user_id ORDER BY n) AS BIGINT) AS stay FROM b)
SELECT user_id, stay, any_value(country) AS country, any_value(user_agent) AS user_agent, min(ts) AS first_at, max(ts) AS last_at,
       count(*) AS events, count(*) FILTER (event_type = 'signInFailed') AS failed_signins
FROM s GROUP BY user_id, stay"""

# Value of every public address in ``keys(ip_address, address)``, and rows of both logs that have one.
_ADDRESSES = _NORMALIZED_CTES + _PUBLIC_IPV4_CTES + """,
all_texts AS (SELECT normalized AS txt FROM classified UNION ALL """ + _BLOCK_TEXTS + "),\n" + _PREFIX_LOOKUP + """,
keys AS (SELECT DISTINCT ip_address, family || ':' || val AS address FROM classified JOIN valued ON txt = normalized
         WHERE public_ipv4 OR (family = 6 AND val >> CAST(125 AS UBIGINT) = 1)),
rows AS (SELECT user_id, event_timestamp AS ts, ip_address, user_agent FROM auth_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
         UNION ALL SELECT user_id, activity_timestamp, ip_address, user_agent FROM content_activity WHERE user_id IS NOT NULL AND activity_timestamp IS NOT NULL)"""

LINKED_ACCOUNT_GROUPS_SQL = "WITH RECURSIVE " + _ADDRESSES + """,
places AS (SELECT DISTINCT user_id, address, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM rows JOIN keys USING (ip_address)),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM places a JOIN places b USING (address, day)),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
SELECT a AS user_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a HAVING count(*) > 1"""

PEOPLE_PER_ACCOUNT_SQL = "WITH RECURSIVE " + _ADDRESSES + """,
d AS (SELECT rows.*, address FROM rows LEFT JOIN keys USING (ip_address) WHERE user_agent <> ''),
met AS (SELECT DISTINCT user_id, address, user_agent FROM d WHERE address IS NOT NULL),
links AS (SELECT DISTINCT user_id, a.user_agent AS a, b.user_agent AS b FROM met a JOIN met b USING (user_id, address)),
reach AS (SELECT user_id, a, b FROM links UNION SELECT user_id, reach.a, links.b FROM reach JOIN links USING (user_id) WHERE links.a = reach.b),
groups AS (SELECT user_id, a AS user_agent, min(b) AS person_key FROM reach GROUP BY ALL),
people AS (SELECT d.user_id, coalesce(person_key, d.user_agent) AS k, count(DISTINCT user_agent) AS devices, count(DISTINCT address) AS public_addresses,
                  count(*) AS events, min(ts) AS first_seen, max(ts) AS last_seen
           FROM d LEFT JOIN groups USING (user_id, user_agent) GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY first_seen, k) AS INTEGER) AS person, devices, public_addresses, events, first_seen, last_seen
FROM people"""

USER_DAY_FEATURES_SQL = "WITH " + _NORMALIZED_CTES + _PUBLIC_IPV4_CTES + "," + _EVENTS + """,
pub AS (SELECT DISTINCT ip_address, normalized FROM classified WHERE public_ipv4)
SELECT user_id, day, count(*) FILTER (event_type = 'signIn') AS signins, count(*) FILTER (event_type = 'signInFailed') AS failed_signins,
       count(*) FILTER (source = 'content') AS content_events, count(DISTINCT normalized) AS public_ips,
       count(DISTINCT user_agent) AS devices, count(DISTINCT country) AS countries
FROM e LEFT JOIN pub USING (ip_address) GROUP BY user_id, day"""

UNEXPLAINED_POST_EXAM_ACTIVITY_SQL = "WITH " + _HANDOFF + """,
active AS (SELECT DISTINCT user_id, CAST(activity_timestamp AT TIME ZONE 'UTC' AS DATE) AS d FROM content_activity WHERE activity_timestamp IS NOT NULL),
dates AS (SELECT user_id, d FROM active JOIN post USING (user_id) WHERE d > target_exam_date),
planned AS (
  SELECT dates.user_id, d, plan_id, target_exam_date,
    (SELECT arg_max({'new': CASE WHEN change = 'rescheduled' THEN new_exam_date END}, (changed_at, change_id)) FROM plan_changes c
     WHERE c.plan_id = plc.plan_id AND change IN ('rescheduled', 'cancelled') AND CAST(changed_at AT TIME ZONE 'UTC' AS DATE) <= d) AS latest
  FROM dates JOIN plc ON plc.user_id = dates.user_id AND CAST(created_at AT TIME ZONE 'UTC' AS DATE) <= d),
explained AS (SELECT DISTINCT user_id, d FROM planned WHERE CASE WHEN latest IS NULL THEN target_exam_date ELSE latest.new END >= d),
n AS (SELECT user_id, count(*) AS explained FROM explained GROUP BY 1)
SELECT user_id, activity_days_after_exam, coalesce(explained, 0) AS explained_days, activity_days_after_exam - coalesce(explained, 0) AS unexplained_days,
       activity_days_after_exam - coalesce(explained, 0) > 30 AS is_zombie
FROM post LEFT JOIN n USING (user_id)"""

HANDOFF_BEHAVIOUR_SHIFT_SQL = "WITH " + _HANDOFF + "," + _EVENTS + """,
h AS MATERIALIZED (SELECT e.user_id, target_exam_date, e.day > target_exam_date AS after, hour(ts AT TIME ZONE 'UTC') AS hour, user_agent, country
      FROM e JOIN post USING (user_id) WHERE source = 'content'),
values_ AS (
  SELECT user_id, after, 'hour' AS kind, {'v': hour::VARCHAR} AS v FROM h UNION ALL SELECT user_id, after, 'device', {'v': user_agent} FROM h
  UNION ALL SELECT user_id, after, 'country', {'v': country} FROM h WHERE country IS NOT NULL),
totals AS (SELECT user_id, kind, count(*) FILTER (NOT after) AS b, count(*) FILTER (after) AS a FROM values_ GROUP BY ALL),
per_value AS (SELECT user_id, kind, v, count(*) FILTER (NOT after) AS vb, count(*) FILTER (after) AS va FROM values_ GROUP BY ALL),
shifts AS (SELECT user_id, kind, any_value(b) AS b, any_value(a) AS a, sum(abs(vb / b - va / a)) / 2 AS shift
           FROM per_value JOIN totals USING (user_id, kind) WHERE a > 0 AND b > 0 GROUP BY ALL)
SELECT x.user_id, (SELECT target_exam_date FROM post WHERE post.user_id = x.user_id) AS target_exam_date, x.b AS events_before, x.a AS events_after,
       x.shift AS hour_shift, d.shift AS device_shift, c.shift AS country_shift
FROM shifts x JOIN shifts d ON d.user_id = x.user_id AND d.kind = 'device' LEFT JOIN shifts c ON c.user_id = x.user_id AND c.kind = 'country'
WHERE x.kind = 'hour'"""

SIGNIN_SURGE_ACCOUNTS_SQL = "WITH " + _NORMALIZED_CTES.rstrip().rstrip(",") + """,
n AS (SELECT DISTINCT ip_address, normalized AS address FROM norm),
a AS MATERIALIZED (SELECT user_id, event_type, event_timestamp AS ts, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, address
      FROM auth_events LEFT JOIN n USING (ip_address) WHERE event_timestamp IS NOT NULL),
f AS (SELECT date, count(*) AS n FROM a WHERE event_type = 'signInFailed' GROUP BY 1),
surge AS (SELECT date FROM f WHERE n >= 10 AND date - 28 >= (SELECT min(date) FROM a)
          AND n > 3 * (SELECT median(coalesce(g.n, 0)) FROM range(1, 29) r(k) LEFT JOIN f g ON g.date = f.date - CAST(k AS INTEGER))),
x AS (SELECT a.*, address IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM a s WHERE s.user_id = a.user_id AND s.event_type = 'signIn' AND s.address = a.address AND s.date < a.date) AS new
      FROM a JOIN surge USING (date) WHERE event_type = 'signInFailed' AND user_id IS NOT NULL),
entries AS (SELECT x.date, x.user_id, min(s.ts) AS entered_at FROM x JOIN a s ON s.user_id = x.user_id AND s.address = x.address
            WHERE new AND s.event_type = 'signIn' AND s.ts > x.ts AND s.date <= x.date + 7 GROUP BY ALL),
resets AS (SELECT x.date, x.user_id, min(s.ts) AS reset_at FROM x JOIN a s ON s.user_id = x.user_id
           WHERE s.event_type = 'resetPassword' AND s.ts > x.ts AND s.date <= x.date + 7 GROUP BY ALL)
SELECT date, user_id, count(*) AS failures, count(*) FILTER (new) AS new_address_failures, any_value(entered_at) AS entered_at, any_value(reset_at) AS reset_at
FROM x LEFT JOIN entries USING (date, user_id) LEFT JOIN resets USING (date, user_id) GROUP BY date, user_id"""

STREAM_COUNTRY_CLASHES_SQL = "WITH " + _EVENTS + """,
w AS (SELECT user_id, country, unnest([epoch_us(ts) // 1800000000, epoch_us(ts) // 1800000000 - 1]) AS slot FROM e WHERE country IS NOT NULL)
SELECT user_id, make_timestamptz(slot * 1800000000) AS window_start, list_sort(list(DISTINCT country)) AS countries, count(*) AS events
FROM w GROUP BY user_id, slot HAVING count(DISTINCT country) > 1"""
