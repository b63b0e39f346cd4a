"""DuckDB SQL equivalents of the engagement queries."""

ADOPTED_USERS = """
WITH days AS (
    SELECT DISTINCT user_id, time_stamp::DATE AS login_day FROM logins
    WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL
), weeks AS (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY login_day RANGE INTERVAL 7 DAYS PRECEDING) AS recent
    FROM days
)
SELECT user_id, count(*) AS login_days, max(login_day) AS last_login_day, bool_or(recent >= 4) AS adopted,
    min(login_day) FILTER (recent >= 4) AS adopted_on
FROM weeks GROUP BY user_id
"""

LOGIN_GAPS = """
SELECT *, (login_day - lag(login_day) OVER w)::INT AS gap_days, (login_day - lag(login_day, 3) OVER w)::INT AS span_days
FROM (SELECT DISTINCT user_id, time_stamp::DATE AS login_day FROM logins)
WHERE user_id IS NOT NULL AND login_day IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY login_day)
"""

ADOPTION_FEATURES = f"""
WITH everyone AS (
    SELECT *, coalesce(make_timestamp(last_session_creation_time * 1000000), last_login_day::TIMESTAMP) AS last_session
    FROM app_users FULL JOIN ({ADOPTED_USERS}) ON object_id = user_id
)
SELECT coalesce(object_id, user_id) AS user_id, coalesce(adopted, false)::INT AS adopted, last_session,
    CASE WHEN last_session IS NULL OR last_session < creation_time THEN 0
        ELSE (epoch_us(last_session) - epoch_us(creation_time)) // 86400000000 END::INT AS days_creation_login,
    CASE WHEN creation_source IS NULL THEN -1
        ELSE dense_rank() OVER (ORDER BY creation_source NULLS LAST) - 1 END::INT AS creation_source_code,
    coalesce(invited_by_user_id, 0) AS invited_by_user_id, org_id, enabled_for_marketing_drip, opted_in_to_mailing_list
FROM everyone
"""

OCCUPIED_WINDOWS = """
SELECT time_bucket(INTERVAL 15 MINUTES, time_stamp) AS window_start, count(*) AS login_count
FROM logins WHERE time_stamp IS NOT NULL GROUP BY ALL
"""

LOGIN_DEMAND = f"""
WITH counts AS ({OCCUPIED_WINDOWS}), windows AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 15 MINUTES)) AS window_start
    FROM counts
)
SELECT window_start, coalesce(login_count, 0) AS login_count FROM windows LEFT JOIN counts USING (window_start)
"""

LOGIN_TIME_OF_DAY = f"""
SELECT strftime(window_start, '%H:%M') AS slot, sum(login_count)::BIGINT AS login_count, count(*) AS windows
FROM ({LOGIN_DEMAND}) GROUP BY ALL
"""
