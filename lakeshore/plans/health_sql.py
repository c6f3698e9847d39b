"""Reference SQL (DuckDB dialect) for the wearable-health queries, used as tests.

Views are named after the input tables (`bpm_topic`, `device_registrations`,
...). The CTEs decode payloads independently of the Spark code: a record
decodes when its bytes are UTF-8 and its text is a JSON object.
"""

HEALTH_BASE_CTES = r"""
WITH bpm_dec AS (
    SELECT "offset" AS o, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS t FROM bpm_topic
), bpm_valid AS (
    SELECT try_cast(json_extract(t, '$.device_id') AS BIGINT) AS device_id,
           try_cast(json_extract_string(t, '$.timestamp') AS TIMESTAMPTZ) AS ts,
           try_cast(json_extract(t, '$.heart_rate') AS DOUBLE) AS heart_rate, o
    FROM bpm_dec WHERE coalesce(json_type(t) = 'OBJECT', false)
), readings AS (
    SELECT device_id, ts AS "timestamp", arg_min(heart_rate, o) AS heart_rate
    FROM bpm_valid WHERE device_id IS NOT NULL AND ts IS NOT NULL AND heart_rate > 0
    GROUP BY device_id, ts
), reg AS (
    SELECT device_id, registration_timestamp AS valid_from,
           max(user_id) AS user_id,
           arg_max(lower(trim(mac_address)), user_id) AS mac_address
    FROM (SELECT DISTINCT * FROM device_registrations)
    GROUP BY device_id, registration_timestamp
), owners AS (
    SELECT device_id, valid_from, user_id, mac_address,
           lead(valid_from) OVER (PARTITION BY device_id ORDER BY valid_from) AS valid_to
    FROM reg
), gym_dec AS (
    SELECT "offset" AS o, "timestamp" AS rt, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS t FROM gym_topic
), gym_rec AS (
    SELECT lower(trim(json_extract_string(t, '$.mac_address'))) AS mac_address,
           json_extract_string(t, '$.gym') AS gym,
           try_cast(json_extract_string(t, '$.login_time') AS TIMESTAMPTZ) AS login_time,
           try_cast(json_extract_string(t, '$.logout_time') AS TIMESTAMPTZ) AS logout_time, rt, o
    FROM gym_dec WHERE coalesce(json_type(t) = 'OBJECT', false)
), visits AS (
    SELECT mac_address, gym, login_time, logout_time FROM (
        SELECT * FROM gym_rec
        WHERE mac_address IS NOT NULL AND gym IS NOT NULL AND login_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY mac_address, gym, login_time ORDER BY rt DESC, o DESC) = 1)
    WHERE logout_time IS NULL OR logout_time > login_time
), wk_dec AS (
    SELECT CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS t FROM workout_topic
), wk_events AS (
    SELECT try_cast(json_extract(t, '$.user_id') AS BIGINT) AS user_id,
           try_cast(json_extract(t, '$.workout_id') AS INTEGER) AS workout_id,
           try_cast(json_extract(t, '$.session_id') AS BIGINT) AS session_id,
           try_cast(json_extract_string(t, '$.timestamp') AS TIMESTAMPTZ) AS ts,
           json_extract_string(t, '$.action') AS action
    FROM wk_dec WHERE coalesce(json_type(t) = 'OBJECT', false)
), edges AS (
    SELECT user_id, workout_id, session_id,
           min(ts) FILTER (WHERE action = 'start') AS start_time,
           max(ts) FILTER (WHERE action = 'stop') AS stop_time
    FROM wk_events
    WHERE user_id IS NOT NULL AND workout_id IS NOT NULL AND session_id IS NOT NULL
      AND ts IS NOT NULL AND action IN ('start', 'stop')
    GROUP BY ALL
), sessions AS (
    SELECT * FROM edges WHERE start_time IS NOT NULL AND stop_time IS NOT NULL AND stop_time > start_time
), attributed AS (
    SELECT r.device_id, r."timestamp", r.heart_rate, o.user_id
    FROM readings r JOIN owners o ON r.device_id = o.device_id
     AND r."timestamp" >= o.valid_from AND (o.valid_to IS NULL OR r."timestamp" < o.valid_to)
), owned AS (
    SELECT v.*, o.user_id FROM visits v LEFT JOIN owners o
      ON v.mac_address = o.mac_address AND o.valid_from <= v.login_time
     AND (o.valid_to IS NULL OR v.login_time < o.valid_to)
    WHERE v.logout_time IS NOT NULL
)
"""

HEALTH_BPM_CLEAN_SQL = HEALTH_BASE_CTES + "SELECT * FROM readings"

HEALTH_REGISTRATIONS_SQL = HEALTH_BASE_CTES + """
SELECT device_id, valid_from, user_id, mac_address, valid_to FROM owners
"""

HEALTH_GYM_VISITS_SQL = HEALTH_BASE_CTES + "SELECT * FROM visits"

HEALTH_WORKOUT_SESSIONS_SQL = HEALTH_BASE_CTES + "SELECT * FROM sessions"

OPEN_WORKOUT_SESSIONS_SQL = HEALTH_BASE_CTES + """
SELECT user_id, workout_id, session_id, start_time FROM edges
WHERE start_time IS NOT NULL AND (stop_time IS NULL OR stop_time <= start_time)
"""

DEVICE_DAILY_BPM_STATS_SQL = HEALTH_BASE_CTES + """
SELECT device_id, CAST("timestamp" AS DATE) AS date, count(*) AS record_count,
       min(heart_rate) AS min_bpm, avg(heart_rate) AS avg_bpm, max(heart_rate) AS max_bpm
FROM readings GROUP BY ALL
"""

BPM_STATS_UNPIVOT_SQL = HEALTH_BASE_CTES + """
, stats AS (
    SELECT device_id, CAST("timestamp" AS DATE) AS date, min(heart_rate) AS min_bpm,
           avg(heart_rate) AS avg_bpm, max(heart_rate) AS max_bpm
    FROM readings GROUP BY ALL
)
SELECT device_id, date, 'min_bpm' AS metric, min_bpm AS value FROM stats
UNION ALL SELECT device_id, date, 'avg_bpm', avg_bpm FROM stats
UNION ALL SELECT device_id, date, 'max_bpm', max_bpm FROM stats
"""

DEVICE_READING_COUNTS_SQL = HEALTH_BASE_CTES + """
SELECT d.device_id, CAST(count(r.device_id) AS BIGINT) AS readings
FROM (SELECT DISTINCT device_id FROM owners) d LEFT JOIN readings r ON r.device_id = d.device_id
GROUP BY d.device_id
"""

READING_OWNER_ATTRIBUTION_SQL = HEALTH_BASE_CTES + "SELECT * FROM attributed"

SKEWED_READING_DEVICE_JOIN_SQL = HEALTH_BASE_CTES + """
SELECT r.device_id, r."timestamp", r.heart_rate, o.mac_address
FROM readings r JOIN owners o ON r.device_id = o.device_id AND o.valid_to IS NULL
"""

DEVICE_OFFLINE_GAPS_SQL = HEALTH_BASE_CTES + """
SELECT * FROM (
    SELECT device_id, "timestamp" AS gap_start,
           lead("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp") AS gap_end,
           (epoch_us(lead("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp"))
            - epoch_us("timestamp")) / 60000000.0 AS gap_minutes
    FROM readings)
WHERE gap_minutes > 30
"""

ROLLING_BPM_AVERAGE_SQL = HEALTH_BASE_CTES + """
SELECT device_id, "timestamp", heart_rate,
       count(*) OVER w AS rolling_count, avg(heart_rate) OVER w AS rolling_avg
FROM readings
WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp"
             RANGE BETWEEN INTERVAL '299999999 microseconds' PRECEDING AND CURRENT ROW)
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (
    SELECT partition, "offset", "timestamp",
           max("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
    FROM bpm_topic
), l AS (
    SELECT CAST("timestamp" AS DATE) AS date,
           greatest(coalesce((epoch_us(mb) - epoch_us("timestamp")) / 1e6, 0.0), 0.0) AS lag
    FROM r
)
SELECT date, count(*) AS records, count(*) FILTER (WHERE lag > 3600) AS late_records,
       max(lag) AS max_lag_seconds
FROM l GROUP BY date
"""

GYM_HOURLY_OCCUPANCY_SQL = HEALTH_BASE_CTES + """
, present AS (
    SELECT DISTINCT gym, mac_address,
           unnest(generate_series(date_trunc('hour', login_time),
                                  date_trunc('hour', logout_time - INTERVAL 1 MICROSECOND),
                                  INTERVAL 1 HOUR)) AS hour_start
    FROM visits WHERE logout_time IS NOT NULL
)
SELECT gym, hour_start, count(*) AS devices FROM present GROUP BY ALL
"""

SKEW_REPORT_SQL = HEALTH_BASE_CTES + """
, per AS (SELECT device_id, count(*) AS rows FROM readings GROUP BY device_id)
, m AS (SELECT quantile_disc(rows, 0.5) AS median, sum(rows) AS total FROM per)
SELECT device_id, rows, rows / total AS share, rows / median AS ratio_to_median
FROM per, m WHERE rows > 5 * median
"""

TOPIC_QUARANTINE_SQL = """
WITH allrec AS (
    SELECT * FROM profile_topic UNION ALL SELECT * FROM bpm_topic
    UNION ALL SELECT * FROM gym_topic UNION ALL SELECT * FROM workout_topic
), d AS (SELECT *, try(decode(value)) AS raw,
                  CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS t FROM allrec)
SELECT topic, partition, "offset", decode(key) AS key, raw AS value FROM d
WHERE NOT coalesce(json_type(t) = 'OBJECT', false)
"""

HEALTH_WORKOUT_BPM_SUMMARY_SQL = HEALTH_BASE_CTES + """
, matched AS (
    SELECT a.user_id, CAST(a."timestamp" AS DATE) AS date, s.workout_id, s.session_id, s.start_time,
           a.heart_rate
    FROM attributed a JOIN sessions s ON a.user_id = s.user_id
     AND a."timestamp" >= s.start_time AND a."timestamp" < s.stop_time
), stats AS (
    SELECT user_id, date, workout_id, session_id, start_time, count(*) AS record_count,
           min(heart_rate) AS min_bpm, avg(heart_rate) AS avg_bpm, max(heart_rate) AS max_bpm
    FROM matched GROUP BY ALL
)
SELECT s.user_id, s.date, s.workout_id, s.session_id, p.age, p.sex, p.city, p.state,
       s.record_count, s.min_bpm, s.avg_bpm, s.max_bpm
FROM stats s LEFT JOIN profiles p ON p.user_id = s.user_id AND p.valid_from <= s.start_time
 AND (p.valid_to IS NULL OR s.start_time < p.valid_to)
"""

HEALTH_GYM_SUMMARY_SQL = HEALTH_BASE_CTES + """
, groups AS (
    SELECT gym, mac_address, CAST(login_time AS DATE) AS date,
           sum((epoch_us(logout_time) - epoch_us(login_time)) / 60000000.0) AS minutes_in_gym
    FROM owned GROUP BY ALL
), ex AS (
    SELECT v.gym, v.mac_address, CAST(v.login_time AS DATE) AS date, s.workout_id AS workout,
           sum((epoch_us(least(s.stop_time, v.logout_time))
                - epoch_us(greatest(s.start_time, v.login_time))) / 60000000.0) AS minutes_exercising
    FROM owned v JOIN sessions s ON v.user_id = s.user_id
     AND s.start_time < v.logout_time AND s.stop_time > v.login_time
    GROUP BY ALL
)
SELECT g.gym, g.mac_address, g.date, e.workout, g.minutes_in_gym,
       coalesce(e.minutes_exercising, 0.0) AS minutes_exercising
FROM groups g LEFT JOIN ex e ON g.gym = e.gym AND g.mac_address = e.mac_address AND g.date = e.date
"""

USER_DAILY_ACTIVITY_SQL = HEALTH_BASE_CTES + """
, r AS (SELECT user_id, CAST("timestamp" AS DATE) AS date, count(*) AS n FROM attributed GROUP BY ALL)
, w AS (SELECT user_id, CAST(start_time AS DATE) AS date,
               sum((epoch_us(stop_time) - epoch_us(start_time)) / 60000000.0) AS m
        FROM sessions GROUP BY ALL)
, g AS (SELECT user_id, CAST(login_time AS DATE) AS date,
               sum((epoch_us(logout_time) - epoch_us(login_time)) / 60000000.0) AS m
        FROM owned WHERE user_id IS NOT NULL GROUP BY ALL)
, k AS (SELECT user_id, date FROM r UNION SELECT user_id, date FROM w UNION SELECT user_id, date FROM g)
SELECT k.user_id, k.date, CAST(coalesce(r.n, 0) AS BIGINT) AS readings,
       coalesce(w.m, 0.0) AS workout_minutes, coalesce(g.m, 0.0) AS gym_minutes
FROM k LEFT JOIN r USING (user_id, date) LEFT JOIN w USING (user_id, date) LEFT JOIN g USING (user_id, date)
WHERE coalesce(r.n, 0) > 0 OR coalesce(w.m, 0.0) <> 0 OR coalesce(g.m, 0.0) <> 0
"""

# Profile history needs the change walk; it is written with windows.
HEALTH_PROFILES_CTES = r"""
, prof_dec AS (
    SELECT "offset" AS o, "timestamp" AS rt, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS t FROM profile_topic
), prof AS (
    SELECT try_cast(json_extract(t, '$.user_id') AS BIGINT) AS user_id,
           json_extract_string(t, '$.name') AS name,
           try_cast(json_extract(t, '$.age') AS INTEGER) AS age,
           json_extract_string(t, '$.sex') AS sex, json_extract_string(t, '$.city') AS city,
           json_extract_string(t, '$.state') AS state, json_extract_string(t, '$.user_type') AS user_type,
           t AS payload, rt, o
    FROM prof_dec WHERE coalesce(json_type(t) = 'OBJECT', false)
), prof_ok AS (
    SELECT * FROM prof WHERE user_id IS NOT NULL AND user_type IN ('new', 'update', 'delete')
), prof_flag AS (
    SELECT *, user_type = 'delete' AS del,
           lag(user_type = 'delete') OVER w AS prev_del,
           (name IS DISTINCT FROM lag(name) OVER w) OR (age IS DISTINCT FROM lag(age) OVER w)
           OR (sex IS DISTINCT FROM lag(sex) OVER w) OR (city IS DISTINCT FROM lag(city) OVER w)
           OR (state IS DISTINCT FROM lag(state) OVER w) AS differs
    FROM prof_ok WINDOW w AS (PARTITION BY user_id ORDER BY rt, o)
), prof_events AS (
    SELECT *, NOT del AND (prev_del IS NULL OR prev_del OR differs) AS opens,
           del AND NOT (prev_del IS NULL OR prev_del) AS closes
    FROM prof_flag
), profiles AS (
    SELECT user_id, rt AS valid_from, name, age, sex, city, state, valid_to FROM (
        SELECT *, lead(rt) OVER (PARTITION BY user_id ORDER BY rt, o) AS valid_to
        FROM prof_events WHERE opens OR closes)
    WHERE opens
)
"""

HEALTH_PROFILES_SCD2_SQL = HEALTH_BASE_CTES + HEALTH_PROFILES_CTES + "SELECT * FROM profiles"

HEALTH_WORKOUT_BPM_SUMMARY_SQL = HEALTH_BASE_CTES + HEALTH_PROFILES_CTES + \
    HEALTH_WORKOUT_BPM_SUMMARY_SQL[len(HEALTH_BASE_CTES):]

DEVICE_REASSIGNMENTS_SQL = HEALTH_BASE_CTES + """
, iv AS (
    SELECT *, lag(user_id) OVER (PARTITION BY device_id ORDER BY valid_from) AS previous_user_id,
           count(DISTINCT user_id) OVER (PARTITION BY device_id) AS n_users
    FROM owners
), moved AS (SELECT * FROM iv WHERE n_users > 1)
SELECT m.device_id, m.valid_from, m.valid_to, m.user_id, m.previous_user_id,
       CAST(count(r.device_id) AS BIGINT) AS readings
FROM moved m LEFT JOIN readings r ON r.device_id = m.device_id AND r."timestamp" >= m.valid_from
 AND (m.valid_to IS NULL OR r."timestamp" < m.valid_to)
GROUP BY m.device_id, m.valid_from, m.valid_to, m.user_id, m.previous_user_id
"""

RESTING_HIGH_BPM_ALERTS_SQL = HEALTH_BASE_CTES + """
, flagged AS (
    SELECT a.*, heart_rate > 100 AND NOT EXISTS (
               SELECT 1 FROM sessions s WHERE s.user_id = a.user_id AND a."timestamp" >= start_time AND a."timestamp" < stop_time) AS high
    FROM attributed a
), cut AS (
    SELECT *, NOT coalesce(lag(high) OVER w AND "timestamp" - lag("timestamp") OVER w <= INTERVAL 30 MINUTE, false) AS begins
    FROM flagged WINDOW w AS (PARTITION BY user_id, device_id ORDER BY "timestamp")
), numbered AS (
    SELECT *, count(*) FILTER (WHERE begins OR NOT high) OVER (PARTITION BY user_id, device_id ORDER BY "timestamp") AS run FROM cut
)
SELECT user_id, device_id, min("timestamp") AS start_time, max("timestamp") AS end_time, count(*) AS readings, max(heart_rate) AS max_bpm
FROM numbered WHERE high GROUP BY user_id, device_id, run
HAVING max("timestamp") - min("timestamp") >= INTERVAL 10 MINUTE
"""

SESSION_HEART_RATE_ZONES_SQL = HEALTH_BASE_CTES + """
, held AS (
    SELECT s.*, heart_rate, a."timestamp" AS ts, coalesce(lead(a."timestamp") OVER w, stop_time) AS until
    FROM attributed a JOIN sessions s ON s.user_id = a.user_id AND a."timestamp" >= start_time AND a."timestamp" < stop_time
    WINDOW w AS (PARTITION BY s.user_id, workout_id, session_id ORDER BY a."timestamp", device_id)
)
SELECT user_id, workout_id, session_id,
       CASE WHEN heart_rate < 100 THEN 1 WHEN heart_rate < 120 THEN 2 WHEN heart_rate < 140 THEN 3 WHEN heart_rate < 160 THEN 4 ELSE 5 END AS zone,
       count(*) AS readings, sum(epoch_us(until) - epoch_us(ts)) / 60000000.0 AS minutes
FROM held GROUP BY ALL
"""

_AT_REST_CTE = """
, timed AS (
    SELECT a.*, EXISTS (SELECT 1 FROM sessions s WHERE s.user_id = a.user_id AND a."timestamp" >= start_time AND a."timestamp" < stop_time) AS busy
    FROM attributed a
)"""

WEEKLY_FITNESS_REPORT_SQL = HEALTH_BASE_CTES + _AT_REST_CTE + """
, rates AS (
    SELECT user_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week_start,
           avg(heart_rate) FILTER (WHERE busy) AS workout_bpm, avg(heart_rate) FILTER (WHERE NOT busy) AS resting_bpm
    FROM timed GROUP BY ALL
), trained AS (
    SELECT user_id, CAST(date_trunc('week', start_time) AS DATE) AS week_start, count(*) AS sessions,
           sum(epoch_us(stop_time) - epoch_us(start_time)) / 60000000.0 AS minutes
    FROM sessions GROUP BY ALL
)
SELECT user_id, week_start, coalesce(sessions, 0), coalesce(minutes, 0.0), r.workout_bpm, r.resting_bpm, r.resting_bpm - b.resting_bpm
FROM rates r FULL JOIN trained t USING (user_id, week_start)
LEFT JOIN rates b ON b.user_id = r.user_id AND b.week_start = r.week_start - 7
"""

RESTING_BPM_PEER_COMPARISON_SQL = HEALTH_BASE_CTES + HEALTH_PROFILES_CTES + _AT_REST_CTE + """
, listed AS (
    SELECT user_id, sex, CAST(floor(age / 10) * 10 AS INTEGER) AS age_group, count(*) AS readings, quantile_disc(heart_rate, 0.5) AS bpm
    FROM timed JOIN profiles USING (user_id)
    WHERE NOT busy AND valid_to IS NULL AND age IS NOT NULL AND sex IS NOT NULL GROUP BY ALL
)
SELECT a.user_id, a.sex, a.age_group, a.readings, a.bpm, count(b.user_id) AS peers,
       CASE WHEN count(b.user_id) > 0 THEN count(*) FILTER (WHERE b.bpm > a.bpm) / count(b.user_id) END AS higher_share
FROM listed a LEFT JOIN listed b ON b.sex = a.sex AND b.age_group = a.age_group AND b.user_id <> a.user_id
GROUP BY ALL
"""


def _faults(topic: str, required: tuple[str, ...], valid: str) -> str:
    fields = ", ".join(f"json_extract_string(t, '$.{name}') AS {name}" for name in (*required, "logout_time"))
    missing = " OR ".join(f"{name} IS NULL" for name in required)
    return f"""
    SELECT topic, "partition", "offset", t AS value, CASE WHEN {missing} THEN 'missing_field' ELSE 'invalid_value' END AS reason
    FROM (SELECT topic, "partition", "offset", t, {fields} FROM (
              SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS t FROM {topic})
          WHERE coalesce(json_type(t) = 'OBJECT', false))
    WHERE {missing} OR NOT coalesce({valid}, false)"""


def _time(field: str) -> str:
    return f"try_cast({field} AS TIMESTAMPTZ)"


HEALTH_INVALID_RECORDS_SQL = " UNION ALL ".join([
    _faults("profile_topic", ("user_id", "user_type"), "try_cast(user_id AS BIGINT) IS NOT NULL AND user_type IN ('new', 'update', 'delete')"),
    _faults("bpm_topic", ("device_id", "timestamp", "heart_rate"),
            f"try_cast(device_id AS BIGINT) IS NOT NULL AND {_time('timestamp')} IS NOT NULL AND try_cast(heart_rate AS DOUBLE) > 0"),
    _faults("gym_topic", ("mac_address", "gym", "login_time"),
            f"{_time('login_time')} IS NOT NULL AND (logout_time IS NULL OR {_time('logout_time')} > {_time('login_time')})"),
    _faults("workout_topic", ("user_id", "workout_id", "session_id", "timestamp", "action"),
            "try_cast(user_id AS BIGINT) IS NOT NULL AND try_cast(workout_id AS BIGINT) IS NOT NULL AND try_cast(session_id AS BIGINT) IS NOT NULL "
            f"AND {_time('timestamp')} IS NOT NULL AND action IN ('start', 'stop')"),
])
