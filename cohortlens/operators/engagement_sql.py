"""Reference SQL for the engagement jobs. Sliding windows are written as a
brute-force range join of the calendar to member-days."""

from cohortlens.operators.adoption_sql import WEEKLY_ADOPTION_SQL

_MEMBER_DAYS = """
    SELECT DISTINCT member_id, CAST(session_start AT TIME ZONE 'UTC' AS DATE) AS day
    FROM sessions WHERE member_id IS NOT NULL AND session_start IS NOT NULL
"""

ACTIVE_USERS_SQL = f"""
WITH md AS ({_MEMBER_DAYS}),
cal AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM md
)
SELECT c.day,
       count(DISTINCT CASE WHEN md.day = c.day THEN md.member_id END) AS dau,
       count(DISTINCT CASE WHEN md.day > c.day - 7 THEN md.member_id END) AS wau,
       count(DISTINCT md.member_id) AS mau
FROM cal c LEFT JOIN md ON md.day BETWEEN c.day - 29 AND c.day
GROUP BY c.day
"""

DAU_MAU_STICKINESS_SQL = f"""
WITH md AS ({_MEMBER_DAYS}),
cal AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM md
),
daily AS (
    SELECT c.day, count(DISTINCT md.member_id) AS dau
    FROM cal c LEFT JOIN md ON md.day = c.day GROUP BY c.day
),
m AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month,
           CAST(count(*) AS INTEGER) AS n_days, avg(dau) AS avg_dau
    FROM daily GROUP BY 1
),
u AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT member_id) AS mau
    FROM md GROUP BY 1
)
SELECT m.month, m.n_days, m.avg_dau, coalesce(u.mau, 0) AS mau,
       m.avg_dau / NULLIF(coalesce(u.mau, 0), 0) AS stickiness
FROM m LEFT JOIN u USING (month)
"""

CLEAN_SESSIONS_SQL = """
SELECT DISTINCT member_id, session_start, session_end, device_type,
       (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS duration_seconds
FROM sessions
WHERE session_end IS NOT NULL AND session_end >= session_start
"""

SESSION_DURATION_BY_DEVICE_SQL = f"""
WITH c AS ({CLEAN_SESSIONS_SQL})
SELECT device_type, count(*) AS n_sessions, sum(duration_seconds) AS total_seconds,
       sum(duration_seconds) / count(*) AS avg_seconds, max(duration_seconds) AS max_seconds
FROM c GROUP BY device_type
"""

WEEKLY_ACTIVE_MEMBERS_SQL = """
SELECT CAST(date_trunc('week', metric_date) AS DATE) AS week_start,
       count(DISTINCT member_id) AS active_members
FROM daily_metrics
WHERE member_id IS NOT NULL AND metric_date IS NOT NULL
GROUP BY 1
"""

FEATURE_PENETRATION_SQL = f"""
WITH a AS ({WEEKLY_ADOPTION_SQL}),
w AS ({WEEKLY_ACTIVE_MEMBERS_SQL})
SELECT a.week_start, a.feature, a.unique_users,
       coalesce(w.active_members, 0) AS active_members,
       CAST(a.unique_users AS DOUBLE) / NULLIF(coalesce(w.active_members, 0), 0) AS penetration
FROM a LEFT JOIN w USING (week_start)
WHERE a.week_start IS NOT NULL
"""

MEMBER_ACTIVITY_SUMMARY_SQL = """
WITH ids AS (SELECT DISTINCT member_id FROM members WHERE member_id IS NOT NULL)
SELECT i.member_id,
       (SELECT count(DISTINCT metric_date) FROM daily_metrics d WHERE d.member_id = i.member_id) AS active_days,
       (SELECT min(metric_date) FROM daily_metrics d WHERE d.member_id = i.member_id) AS first_active_date,
       (SELECT max(metric_date) FROM daily_metrics d WHERE d.member_id = i.member_id) AS last_active_date,
       (SELECT count(*) FROM feature_events e WHERE e.member_id = i.member_id) AS n_events,
       (SELECT count(DISTINCT feature) FROM feature_events e WHERE e.member_id = i.member_id) AS n_features,
       (SELECT count(*) FROM sessions s WHERE s.member_id = i.member_id) AS n_sessions
FROM ids i
"""
