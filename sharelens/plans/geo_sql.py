"""DuckDB statements of the geographic jobs, over views named after the tables.

They restate the jobs' definitions independently (a range comparison on
128-bit integers instead of the equality join) and serve as test oracles.
"""

# Longest-prefix location of every address text in ``texts(txt)``:
# ``located(txt, network, country, city, lat, lon)``, NULLs when unmatched.
_PREFIX_LOOKUP = r"""
parsed AS (
  SELECT txt,
    CASE
      WHEN regexp_full_match(txt, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}') THEN 4
      WHEN regexp_full_match(lower(txt), '([0-9a-f]{1,4}:){7}[0-9a-f]{1,4}')
        OR regexp_full_match(lower(txt), '(([0-9a-f]{1,4}:){0,6}[0-9a-f]{1,4})?::(([0-9a-f]{1,4}:){0,6}[0-9a-f]{1,4})?') THEN 6
    END AS family
  FROM (SELECT DISTINCT txt FROM all_texts WHERE txt IS NOT NULL)
),
v6parts AS (
  SELECT txt, family,
    CASE WHEN family = 6 THEN
      CASE WHEN contains(lower(txt), '::') THEN split_part(lower(txt), '::', 1) ELSE lower(txt) END END AS head,
    CASE WHEN family = 6 AND contains(lower(txt), '::') THEN split_part(lower(txt), '::', 2) ELSE '' END AS tail
  FROM parsed
),
valued AS (
  SELECT txt, family,
    CASE
      WHEN family = 4 THEN list_reduce(list_transform(string_split(txt, '.'), lambda o: o::UHUGEINT), lambda a, b: a * 256 + b)
      WHEN family = 6 THEN list_reduce(list_transform(
          (CASE WHEN head = '' THEN []::VARCHAR[] ELSE string_split(head, ':') END)
          || list_transform(range(8 - len(CASE WHEN head = '' THEN []::VARCHAR[] ELSE string_split(head, ':') END)
                                     - len(CASE WHEN tail = '' THEN []::VARCHAR[] ELSE string_split(tail, ':') END)),
                            lambda x: '0')
          || (CASE WHEN tail = '' THEN []::VARCHAR[] ELSE string_split(tail, ':') END),
          lambda g: ('0x' || g)::UHUGEINT), lambda a, b: a * 65536 + b)
    END AS val
  FROM v6parts WHERE family IS NOT NULL
),
nets AS (
  SELECT b.network, b.country, b.city, b.lat, b.lon, v.family, v.val,
         TRY_CAST(split_part(b.network, '/', 2) AS INTEGER) AS plen
  FROM geo_blocks b JOIN valued v ON v.txt = split_part(b.network, '/', 1)
  WHERE contains(b.network, '/')
),
hits AS (
  SELECT a.txt, n.network, n.country, n.city, n.lat, n.lon, n.plen
  FROM valued a JOIN nets n ON a.family = n.family
  WHERE n.plen BETWEEN 0 AND (CASE WHEN n.family = 4 THEN 32 ELSE 128 END)
    AND (n.plen = 0
         OR (a.val >> CAST((CASE WHEN n.family = 4 THEN 32 ELSE 128 END) - n.plen AS UBIGINT))
          = (n.val >> CAST((CASE WHEN n.family = 4 THEN 32 ELSE 128 END) - n.plen AS UBIGINT)))
),
best AS (
  SELECT txt, b.network, b.country, b.city, b.lat, b.lon FROM (
    SELECT txt, arg_max({'network': network, 'country': country, 'city': city, 'lat': lat, 'lon': lon}, plen) AS b
    FROM hits GROUP BY txt)
),
located AS (
  SELECT t.txt, b.network, b.country, b.city, b.lat, b.lon, b.txt IS NOT NULL AS matched
  FROM (SELECT DISTINCT txt FROM all_texts WHERE txt IS NOT NULL) t LEFT JOIN best b USING (txt)
)"""

_BLOCK_TEXTS = "SELECT split_part(network, '/', 1) AS txt FROM geo_blocks"

# Located events of both logs and the per-user feature table.
_GEO_FEATURES_CTES = r"""
ev AS (
  SELECT user_id, event_timestamp AS ts,
         NULLIF(regexp_replace(split_part(ip_address, '|', 1), '^\s+|\s+$', '', 'g'), '') AS public_ip
  FROM auth_events
  UNION ALL
  SELECT user_id, activity_timestamp,
         NULLIF(regexp_replace(split_part(ip_address, '|', 1), '^\s+|\s+$', '', 'g'), '')
  FROM content_activity
),
ev2 AS (SELECT * FROM ev WHERE user_id IS NOT NULL AND ts IS NOT NULL AND public_ip IS NOT NULL),
all_texts AS (SELECT public_ip AS txt FROM ev2 UNION ALL """ + _BLOCK_TEXTS + "),\n" + _PREFIX_LOOKUP + r""",
cd AS (
  SELECT e.user_id, CAST(e.ts AT TIME ZONE 'UTC' AS DATE) AS day, l.country, count(*) AS events
  FROM ev2 e JOIN located l ON l.txt = e.public_ip
  WHERE l.country IS NOT NULL
  GROUP BY ALL
),
pc AS (SELECT user_id, country, count(*) AS n FROM cd GROUP BY ALL),
tot AS (SELECT user_id, sum(n) AS t, count(*) AS k FROM pc GROUP BY user_id),
ent AS (
  SELECT pc.user_id, any_value(tot.k) AS k, any_value(tot.t) AS t,
         0.0 - sum((pc.n / tot.t) * ln(pc.n / tot.t)) AS h
  FROM pc JOIN tot USING (user_id) GROUP BY pc.user_id
),
dom AS (
  SELECT user_id, day, country, events, countries_that_day FROM (
    SELECT user_id, day, country, events,
           count(*) OVER (PARTITION BY user_id, day) AS countries_that_day,
           row_number() OVER (PARTITION BY user_id, day ORDER BY events DESC, country) AS rn
    FROM cd) WHERE rn = 1
),
seq AS (
  SELECT *, lag(country, 1) OVER (PARTITION BY user_id ORDER BY day) AS prev_country,
            lag(country, 2) OVER (PARTITION BY user_id ORDER BY day) AS prev2_country
  FROM dom
),
rates AS (
  SELECT user_id, count(*) AS active_days,
    coalesce(avg(CASE WHEN prev_country IS NOT NULL THEN CAST(country <> prev_country AS DOUBLE) END), 0.0) AS sw,
    coalesce(avg(CASE WHEN prev2_country IS NOT NULL
                      THEN CAST(country <> prev_country AND country = prev2_country AS DOUBLE) END), 0.0) AS alt
  FROM seq GROUP BY user_id
),
features AS (
  SELECT ent.user_id, CAST(k AS BIGINT) AS unique_countries, CAST(t AS BIGINT) AS total_country_days,
         CAST(active_days AS BIGINT) AS active_days,
         CASE WHEN k = 1 THEN 0.0 ELSE h END AS geo_entropy,
         CASE WHEN k = 1 THEN 0.0 ELSE h / ln(k) END AS geo_entropy_norm,
         exp(CASE WHEN k = 1 THEN 0.0 ELSE h END) AS effective_countries,
         sw AS country_switch_rate, alt AS country_alternation_rate,
         (k >= 4 OR (k >= 3 AND (CASE WHEN k = 1 THEN 0.0 ELSE h / ln(k) END) >= 0.7)
                 OR (k >= 2 AND sw >= 0.7)) AS geo_flag
  FROM ent JOIN rates USING (user_id)
)"""

GEO_ENTROPY_FEATURES_SQL = "WITH " + _GEO_FEATURES_CTES + "\nSELECT * FROM features"

GEO_ENTROPY_REPORT_SQL = "WITH " + _GEO_FEATURES_CTES + """
SELECT user_id, unique_countries, geo_entropy_norm, effective_countries,
       country_switch_rate, country_alternation_rate
FROM features WHERE geo_flag ORDER BY geo_entropy_norm DESC, user_id"""

GEO_FLAG_SUMMARY_SQL = "WITH " + _GEO_FEATURES_CTES + """
SELECT count(*) AS analysed, count(*) FILTER (WHERE geo_flag) AS flagged,
       CAST(count(*) FILTER (WHERE geo_flag) AS DOUBLE) / NULLIF(count(*), 0) AS share,
       CAST(round(100.0 * count(*) FILTER (WHERE geo_flag) / NULLIF(count(*), 0), 2) AS DOUBLE) AS pct
FROM features"""

GEO_SCORE_TOP_SQL = "WITH " + _GEO_FEATURES_CTES + """,
scored AS (
  SELECT *, 0.5 * geo_entropy_norm + 0.3 * unique_countries / (SELECT max(unique_countries) FROM features)
            + 0.2 * country_alternation_rate AS geo_score
  FROM features)
SELECT CAST(row_number() OVER (ORDER BY geo_score DESC, user_id) AS INTEGER) AS rank, user_id, geo_score,
       unique_countries, geo_entropy_norm, country_alternation_rate
FROM scored ORDER BY geo_score DESC, user_id LIMIT 20"""

GEO_ENTROPY_TOP_SQL = "WITH " + _GEO_FEATURES_CTES + """
SELECT CAST(row_number() OVER (ORDER BY round(geo_entropy_norm, 9) DESC, user_id) AS INTEGER) AS rank, user_id,
       geo_entropy_norm, unique_countries, effective_countries
FROM features ORDER BY rank LIMIT 20"""

COUNTRIES_PER_USER_COUNTS_SQL = "WITH " + _GEO_FEATURES_CTES + """
SELECT unique_countries, count(*) AS users FROM features GROUP BY unique_countries"""

USER_COUNTRY_BREAKDOWN_SQL = "WITH " + _GEO_FEATURES_CTES + """
SELECT user_id, country, sum(events) AS events FROM cd
WHERE user_id = (SELECT min(user_id) FROM features WHERE unique_countries = 9)
GROUP BY user_id, country"""

DOMINANT_DAILY_COUNTRY_SQL = "WITH " + _GEO_FEATURES_CTES + """
SELECT user_id, day, country, events, countries_that_day, prev_country, prev2_country FROM seq"""

LOCATE_COUNTRIES_SQL = "WITH " + r"""
ev AS (
  SELECT NULLIF(regexp_replace(split_part(ip_address, '|', 1), '^\s+|\s+$', '', 'g'), '') AS public_ip FROM auth_events
  UNION ALL
  SELECT NULLIF(regexp_replace(split_part(ip_address, '|', 1), '^\s+|\s+$', '', 'g'), '') FROM content_activity
),
all_texts AS (SELECT public_ip AS txt FROM ev UNION ALL """ + _BLOCK_TEXTS + "),\n" + _PREFIX_LOOKUP + """
SELECT DISTINCT e.public_ip, l.country AS country_code, l.network
FROM ev e JOIN located l ON l.txt = e.public_ip WHERE e.public_ip IS NOT NULL"""

# Travel legs: untrimmed public part, located, previous event per user.
_TRAVEL_CTES = r"""
ev AS (
  SELECT user_id, event_timestamp, event_type, user_agent, split_part(ip_address, '|', 1) AS public_ip
  FROM auth_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
),
all_texts AS (SELECT public_ip AS txt FROM ev UNION ALL """ + _BLOCK_TEXTS + "),\n" + _PREFIX_LOOKUP + r""",
pts AS (
  SELECT e.*, l.lat, l.lon FROM ev e LEFT JOIN located l ON l.txt = e.public_ip
),
prev AS (
  SELECT *,
    lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, lag(event_timestamp) OVER w AS pts_
  FROM pts
  WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, public_ip NULLS LAST, user_agent NULLS LAST,
               event_type NULLS LAST)
),
hav AS (
  SELECT *, pow(sin(radians(lat - plat) / 2), 2)
            + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2) AS a,
         (epoch_us(event_timestamp) - epoch_us(pts_)) / 3600000000.0 AS hours
  FROM prev
),
legs AS (
  SELECT user_id, event_timestamp, public_ip, lat, lon,
         3958.7613 * 2 * atan2(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END),
                               sqrt(1 - CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS distance_miles,
         hours AS time_diff_hours
  FROM hav
),
speeds AS (
  SELECT *, CASE WHEN time_diff_hours > 0 THEN distance_miles / time_diff_hours END AS required_mph FROM legs
),
flagged AS (
  SELECT *, coalesce(required_mph > 600, false) AS flagged,
         CASE WHEN coalesce(required_mph > 600, false) THEN (required_mph - 600) / 600 ELSE 0.0 END
           AS confidence_score
  FROM speeds
)"""

TRAVEL_LEGS_SQL = "WITH " + _TRAVEL_CTES + """
SELECT user_id, event_timestamp, public_ip, lat, lon, distance_miles, time_diff_hours, required_mph,
       flagged, confidence_score FROM flagged"""

IMPOSSIBLE_TRAVEL_REPORT_SQL = "WITH " + _TRAVEL_CTES + """
SELECT user_id, event_timestamp, public_ip, distance_miles, time_diff_hours, required_mph, confidence_score
FROM flagged WHERE flagged"""

# Location of distinct normalized public IPv4 addresses.
_NORMALIZED_CTES = r"""
raw AS (
  SELECT ip_address, true AS in_auth, false AS in_content FROM auth_events WHERE ip_address IS NOT NULL
  UNION ALL
  SELECT ip_address, false, true FROM content_activity WHERE ip_address IS NOT NULL
),
stripped AS (
  SELECT ip_address, in_auth, in_content, regexp_replace(ip_address, '^\s+|\s+$', '', 'g') AS s FROM raw
),
norm AS (
  SELECT ip_address, in_auth, in_content,
    CASE WHEN s = '' OR lower(s) IN ('null', 'none') THEN NULL
         ELSE NULLIF(CASE WHEN contains(split_part(s, '|', 1), ':')
                               AND length(split_part(s, '|', 1)) - length(replace(split_part(s, '|', 1), '.', '')) = 3
                          THEN split_part(split_part(s, '|', 1), ':', 1)
                          ELSE split_part(s, '|', 1) END, '')
    END AS normalized
  FROM stripped
),
"""
# Which texts of ``norm`` are public IPv4 addresses.
_PUBLIC_IPV4_CTES = r"""
v4 AS (
  SELECT *, CASE WHEN regexp_full_match(normalized, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}')
           THEN list_reduce(list_transform(string_split(normalized, '.'), lambda o: o::BIGINT), lambda a, b: a * 256 + b)
           END AS v
  FROM norm
),
classified AS (
  SELECT *, coalesce(v IS NOT NULL AND NOT (
      v BETWEEN 0 AND 16777215 OR v BETWEEN 167772160 AND 184549375 OR v BETWEEN 1681915904 AND 1686110207
      OR v BETWEEN 2130706432 AND 2147483647 OR v BETWEEN 2851995648 AND 2852061183
      OR v BETWEEN 2886729728 AND 2887778303 OR v BETWEEN 3221225472 AND 3221225480
      OR v BETWEEN 3221225483 AND 3221225727 OR v BETWEEN 3221225984 AND 3221226239
      OR v BETWEEN 3232235520 AND 3232301055 OR v BETWEEN 3323068416 AND 3323199487
      OR v BETWEEN 3325256704 AND 3325256959 OR v BETWEEN 3405803776 AND 3405804031
      OR v >= 4026531840), false) AS public_ipv4
  FROM v4
)"""

# Public address, IPv4 or IPv6, of every raw address text that has one.
PUBLIC_ADDRESS_CTES = r"""
cut AS (
  SELECT ip_address, regexp_replace(split_part(ip_address, '|', 1), '^\s+|\s+$', '', 'g') AS p
  FROM (SELECT ip_address FROM auth_events UNION SELECT ip_address FROM content_activity)
),
norm AS (
  SELECT ip_address, lower(CASE WHEN contains(p, ':') AND length(p) - length(replace(p, '.', '')) = 3
                                THEN split_part(p, ':', 1) ELSE p END) AS normalized
  FROM cut
),""" + _PUBLIC_IPV4_CTES + r""",
public_addresses AS (
  SELECT ip_address, normalized AS ip FROM classified
  WHERE public_ipv4
     OR (regexp_matches(normalized, '^[23][0-9a-f]{3}:') AND NOT regexp_matches(normalized, '^2001:0?db8:')
         AND len(list_filter(string_split(normalized, ':'), lambda g: g <> '')) <= CASE WHEN contains(normalized, '::') THEN 7 ELSE 8 END
         AND (regexp_full_match(normalized, '([0-9a-f]{1,4}:){7}[0-9a-f]{1,4}')
              OR regexp_full_match(normalized, '([0-9a-f]{1,4}:){0,6}[0-9a-f]{1,4}::(([0-9a-f]{1,4}:){0,6}[0-9a-f]{1,4})?')))
)"""

NORMALIZE_IP_ADDRESSES_SQL = "WITH " + _NORMALIZED_CTES + _PUBLIC_IPV4_CTES + """
SELECT DISTINCT ip_address, normalized, public_ipv4 FROM classified"""

UNIQUE_PUBLIC_IPS_SQL = "WITH " + _NORMALIZED_CTES + _PUBLIC_IPV4_CTES + """
SELECT normalized AS ip,
       CASE WHEN bool_or(in_auth) AND bool_or(in_content) THEN 'both'
            WHEN bool_or(in_auth) THEN 'auth' ELSE 'content' END AS sources
FROM classified WHERE public_ipv4 GROUP BY normalized"""

UNCACHED_IPS_SQL = "WITH " + _NORMALIZED_CTES + _PUBLIC_IPV4_CTES + """
SELECT DISTINCT normalized AS ip FROM classified
WHERE public_ipv4 AND normalized NOT IN (SELECT ip FROM ip_geo_cache WHERE ip IS NOT NULL)"""

LOCATE_CITIES_SQL = "WITH " + _NORMALIZED_CTES + _PUBLIC_IPV4_CTES + """,
all_texts AS (SELECT normalized AS txt FROM classified WHERE public_ipv4 UNION ALL """ + _BLOCK_TEXTS + "),\n" \
    + _PREFIX_LOOKUP + """
SELECT l.txt AS ip, l.lat, l.lon, l.city, l.country, l.matched AS success
FROM located l WHERE l.txt IN (SELECT normalized FROM classified WHERE public_ipv4)"""

REGISTRATION_TRAVEL_GAP_SQL = "WITH " + PUBLIC_ADDRESS_CTES + """,
ev AS (
  SELECT user_id, event_timestamp, ip AS public_ip FROM auth_events JOIN public_addresses USING (ip_address)
  WHERE event_type = 'signIn' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL),
all_texts AS (SELECT public_ip AS txt FROM ev UNION ALL """ + _BLOCK_TEXTS + "),\n" + _PREFIX_LOOKUP + r""",
pts AS (SELECT e.*, l.lat, l.lon FROM ev e JOIN located l ON l.txt = e.public_ip),
firsts AS (
  SELECT user_id, arg_min({'t': event_timestamp, 'ip': public_ip, 'lat': lat, 'lon': lon},
                          {'t': event_timestamp, 'ip': public_ip}) AS f
  FROM pts WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY user_id),
reg AS (
  SELECT user_id, regexp_replace(registration_lat, '^\s+|\s+$', '', 'g') AS a,
         regexp_replace(registration_lng, '^\s+|\s+$', '', 'g') AS b FROM user_metadata),
regp AS (
  SELECT user_id,
    CASE WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(a AS DOUBLE) END AS rlat,
    CASE WHEN regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(b AS DOUBLE) END AS rlng
  FROM reg),
regc AS (SELECT * FROM regp WHERE rlat IS NOT NULL AND rlng IS NOT NULL AND isfinite(rlat) AND isfinite(rlng)),
j AS (
  SELECT r.user_id, r.rlat, r.rlng, f.t, f.ip, f.lat, f.lon,
         pow(sin(radians(f.lat - r.rlat) / 2), 2)
           + cos(radians(r.rlat)) * cos(radians(f.lat)) * pow(sin(radians(f.lon - r.rlng) / 2), 2) AS a
  FROM regc r JOIN firsts USING (user_id))
SELECT user_id, rlat AS registration_lat, rlng AS registration_lng, t AS first_event, ip AS public_ip, lat, lon,
       3958.7613 * 2 * atan2(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END), sqrt(1 - CASE WHEN a > 1 THEN 1.0 ELSE a END))
         AS distance_miles
FROM j"""

ADDRESS_SHARING_USERS_SQL = "WITH " + PUBLIC_ADDRESS_CTES + """,
dd AS (
  SELECT DISTINCT user_id, ip, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
  FROM (SELECT user_id, event_timestamp AS ts, ip_address FROM auth_events
        UNION ALL SELECT user_id, activity_timestamp, ip_address FROM content_activity)
  JOIN public_addresses USING (ip_address)
  WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT ip, day, count(*) AS n FROM dd GROUP BY ALL)
SELECT dd.user_id, count(*) AS address_days, count(*) FILTER (WHERE c.n > 1) AS shared_address_days,
       max(c.n) - 1 AS max_co_users
FROM dd JOIN c USING (ip, day) GROUP BY dd.user_id"""
