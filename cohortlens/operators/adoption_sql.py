"""Reference SQL for the adoption jobs, over tables
named as the raw inputs: a user is new in the first of its weeks by rank. The tests
run it on DuckDB and compare it with the Spark plans, which are shaped
differently on purpose."""

FIRST_USE_SQL = """
SELECT member_id, feature, min(event_date) AS first_event_date
FROM feature_events
WHERE member_id IS NOT NULL AND feature IS NOT NULL
GROUP BY member_id, feature
"""

_MEMBER_WEEKS = """
    SELECT *, row_number() OVER (PARTITION BY member_id, feature ORDER BY week_start NULLS LAST) AS nth_week
    FROM (SELECT DISTINCT member_id, feature, CAST(date_trunc('week', event_date) AS DATE) AS week_start
          FROM feature_events WHERE member_id IS NOT NULL AND feature IS NOT NULL)
"""

WEEKLY_ADOPTION_SQL = f"""
SELECT week_start, feature, count(*) AS unique_users,
       count(*) FILTER (WHERE nth_week = 1 AND week_start IS NOT NULL) AS new_adopters,
       count(*) FILTER (WHERE nth_week > 1 AND week_start IS NOT NULL) AS repeat_users
FROM ({_MEMBER_WEEKS}) GROUP BY ALL
"""

TOP_FEATURES_SQL = f"""
WITH adoption AS ({WEEKLY_ADOPTION_SQL}),
totals AS (
    SELECT feature, CAST(sum(unique_users) AS BIGINT) AS total_users
    FROM adoption GROUP BY feature
)
SELECT feature, total_users,
       CAST(row_number() OVER (ORDER BY total_users DESC, feature) AS INTEGER) AS rank
FROM totals
ORDER BY total_users DESC, feature
LIMIT 5
"""

TOP_FEATURE_TRENDS_SQL = f"""
WITH adoption AS ({WEEKLY_ADOPTION_SQL}),
top AS ({TOP_FEATURES_SQL})
SELECT feature, week_start, unique_users
FROM adoption WHERE feature IN (SELECT feature FROM top)
"""

NEW_VS_REPEAT_SQL = f"""
WITH adoption AS ({WEEKLY_ADOPTION_SQL})
SELECT week_start, CAST(sum(new_adopters) AS BIGINT) AS new_adopters,
       CAST(sum(repeat_users) AS BIGINT) AS repeat_users
FROM adoption WHERE week_start IS NOT NULL GROUP BY week_start
"""

FEATURE_STICKINESS_SQL = f"""
WITH adoption AS ({WEEKLY_ADOPTION_SQL})
SELECT week_start, feature, new_adopters, repeat_users,
       CAST(repeat_users AS DOUBLE) / NULLIF(new_adopters, 0) AS stickiness
FROM adoption
"""


def _adoption_by_segment_sql(segment: str) -> str:
    return f"""
SELECT week_start, feature, {segment}, count(*) AS unique_users,
       count(*) FILTER (WHERE nth_week = 1 AND week_start IS NOT NULL) AS new_adopters,
       count(*) FILTER (WHERE nth_week > 1 AND week_start IS NOT NULL) AS repeat_users
FROM ({_MEMBER_WEEKS}) LEFT JOIN (SELECT DISTINCT member_id, {segment} FROM members) USING (member_id)
GROUP BY ALL
"""


ADOPTION_BY_PLAN_SQL = _adoption_by_segment_sql("plan_type")
ADOPTION_BY_CHANNEL_SQL = _adoption_by_segment_sql("acquisition_channel")

FEATURE_CUMULATIVE_ADOPTERS_SQL = f"""
WITH adoption AS ({WEEKLY_ADOPTION_SQL}),
fe AS (
    SELECT member_id, feature,
           CAST(date_trunc('week', min(event_date)) AS DATE) AS first_week
    FROM feature_events
    WHERE member_id IS NOT NULL AND feature IS NOT NULL
    GROUP BY member_id, feature
)
SELECT a.feature, a.week_start, a.new_adopters,
       (SELECT count(*) FROM fe
        WHERE fe.feature = a.feature AND fe.first_week <= a.week_start) AS cumulative_adopters
FROM adoption a WHERE a.week_start IS NOT NULL
"""

ADOPTION_WEEK_OVER_WEEK_SQL = f"""
WITH adoption AS ({WEEKLY_ADOPTION_SQL}),
cur AS (SELECT * FROM adoption WHERE week_start IS NOT NULL)
SELECT c.feature, c.week_start, c.unique_users,
       coalesce(p.unique_users, 0) AS prev_unique_users,
       c.unique_users - coalesce(p.unique_users, 0) AS user_change,
       CAST(c.unique_users - coalesce(p.unique_users, 0) AS DOUBLE)
           / NULLIF(coalesce(p.unique_users, 0), 0) AS growth
FROM cur c
LEFT JOIN cur p ON p.feature = c.feature AND p.week_start = c.week_start - 7
"""

FEATURE_CO_USAGE_SQL = """
WITH mw AS (
    SELECT DISTINCT member_id, feature,
           CAST(date_trunc('week', event_date) AS DATE) AS week_start
    FROM feature_events
    WHERE member_id IS NOT NULL AND feature IS NOT NULL AND event_date IS NOT NULL
)
SELECT a.week_start, a.feature AS feature_a, b.feature AS feature_b,
       count(DISTINCT a.member_id) AS shared_users
FROM mw a JOIN mw b
  ON a.member_id = b.member_id AND a.week_start = b.week_start AND a.feature < b.feature
GROUP BY a.week_start, a.feature, b.feature
"""

TIME_TO_FIRST_USE_SQL = f"""
WITH fu AS ({FIRST_USE_SQL}),
su AS (
    SELECT member_id, min(signup_date) AS signup_date FROM members
    WHERE member_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY member_id
)
SELECT fu.member_id, fu.feature, su.signup_date, fu.first_event_date,
       CAST(fu.first_event_date - su.signup_date AS INTEGER) AS days_to_first_use
FROM fu JOIN su ON su.member_id = fu.member_id
WHERE fu.first_event_date IS NOT NULL
"""

COHORT_FEATURE_ADOPTION_SQL = """
WITH c AS (
    SELECT DISTINCT member_id, CAST(date_trunc('week', signup_date) AS DATE) AS cohort_week
    FROM members WHERE member_id IS NOT NULL AND signup_date IS NOT NULL
),
sz AS (SELECT cohort_week, count(DISTINCT member_id) AS cohort_size FROM c GROUP BY cohort_week),
ad AS (
    SELECT c.cohort_week, e.feature, count(DISTINCT c.member_id) AS adopters
    FROM c JOIN feature_events e ON e.member_id = c.member_id
    WHERE e.feature IS NOT NULL
    GROUP BY c.cohort_week, e.feature
)
SELECT ad.cohort_week, ad.feature, sz.cohort_size, ad.adopters,
       CAST(ad.adopters AS DOUBLE) / sz.cohort_size AS adoption_rate
FROM ad JOIN sz USING (cohort_week)
"""

FEATURE_REPEAT_RATE_SQL = """
WITH mw AS (
    SELECT DISTINCT member_id, feature, CAST(date_trunc('week', event_date) AS DATE) AS week_start
    FROM feature_events
    WHERE member_id IS NOT NULL AND feature IS NOT NULL AND event_date IS NOT NULL
),
fw AS (SELECT member_id, feature, min(week_start) AS adoption_week FROM mw GROUP BY 1, 2)
SELECT fw.feature, fw.adoption_week, count(*) AS new_adopters,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM mw WHERE mw.member_id = fw.member_id
            AND mw.feature = fw.feature AND mw.week_start = fw.adoption_week + 7)) AS returned_w1,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM mw WHERE mw.member_id = fw.member_id
            AND mw.feature = fw.feature AND mw.week_start = fw.adoption_week + 28)) AS returned_w4,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM mw WHERE mw.member_id = fw.member_id
            AND mw.feature = fw.feature AND mw.week_start = fw.adoption_week + 84)) AS returned_w12,
       CAST(returned_w1 AS DOUBLE) / count(*) AS repeat_rate_w1,
       CAST(returned_w4 AS DOUBLE) / count(*) AS repeat_rate_w4,
       CAST(returned_w12 AS DOUBLE) / count(*) AS repeat_rate_w12
FROM fw GROUP BY fw.feature, fw.adoption_week
"""
