"""Reference SQL for the subscription jobs, run on DuckDB by the tests."""

from cohortlens.operators.retention_sql import retention_cohorts_sql

PLAN_AT_SIGNUP_SQL = """
WITH k AS (
    SELECT DISTINCT member_id, signup_date FROM members WHERE member_id IS NOT NULL
),
j AS (
    SELECT k.member_id, k.signup_date, s.plan_type,
           row_number() OVER (PARTITION BY k.member_id, k.signup_date
                              ORDER BY s.start_date DESC, s.plan_type) AS rn
    FROM k JOIN subscriptions s
      ON s.member_id = k.member_id AND s.start_date <= k.signup_date
     AND (s.end_date IS NULL OR s.end_date >= k.signup_date)
)
SELECT k.member_id, k.signup_date, j.plan_type AS plan_at_signup
FROM k LEFT JOIN j
  ON j.member_id = k.member_id AND j.signup_date = k.signup_date AND j.rn = 1
"""

RETENTION_BY_SUBSCRIPTION_SQL = retention_cohorts_sql(
    f"""
    SELECT m.member_id, p.plan_at_signup, m.acquisition_channel, m.signup_date
    FROM members m
    LEFT JOIN ({PLAN_AT_SIGNUP_SQL}) p
      ON p.member_id = m.member_id AND p.signup_date = m.signup_date
    """,
    "plan_at_signup",
)

_LATEST_ORDER = (
    "start_date DESC, plan_type, (end_date IS NULL) DESC, end_date DESC NULLS LAST, "
    "auto_renew DESC NULLS LAST"
)

CURRENT_SUBSCRIPTION_SQL = f"""
WITH a AS (SELECT max(start_date) AS as_of FROM subscriptions),
f AS (
    SELECT s.*, a.as_of,
           row_number() OVER (PARTITION BY s.member_id ORDER BY {_LATEST_ORDER}) AS rn
    FROM subscriptions s, a
    WHERE s.start_date <= a.as_of AND (s.end_date IS NULL OR s.end_date >= a.as_of)
)
SELECT member_id, plan_type, start_date, end_date, auto_renew, as_of FROM f WHERE rn = 1
"""

SUBSCRIPTION_PERIODS_SQL = """
WITH r AS (
    SELECT DISTINCT member_id, plan_type, start_date, end_date, auto_renew
    FROM subscriptions
    WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
),
o AS (
    SELECT *, max(coalesce(end_date, DATE '9999-12-31')) OVER (
               PARTITION BY member_id, plan_type
               ORDER BY start_date, coalesce(end_date, DATE '9999-12-31')
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_reach
    FROM r
),
g AS (
    SELECT *, sum(CASE WHEN prev_reach IS NULL OR start_date - prev_reach > 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY member_id, plan_type
                    ORDER BY start_date, coalesce(end_date, DATE '9999-12-31')
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
    FROM o
)
SELECT member_id, plan_type, min(start_date) AS period_start,
       CASE WHEN count(*) FILTER (WHERE end_date IS NULL) > 0 THEN NULL ELSE max(end_date) END AS period_end,
       count(*) AS n_rows
FROM g GROUP BY member_id, plan_type, period
"""

PLAN_CHANGES_SQL = """
WITH r AS (
    SELECT DISTINCT member_id, plan_type, start_date, end_date, auto_renew
    FROM subscriptions WHERE start_date IS NOT NULL
),
l AS (
    SELECT start_date, plan_type,
           lag(plan_type) OVER (PARTITION BY member_id ORDER BY start_date, plan_type) AS from_plan
    FROM r
)
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, from_plan,
       plan_type AS to_plan, count(*) AS n_changes
FROM l WHERE from_plan IS NOT NULL AND from_plan <> plan_type
GROUP BY 1, 2, 3
"""

LAPSED_SUBSCRIPTIONS_SQL = f"""
WITH f AS (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY {_LATEST_ORDER}) AS rn
    FROM subscriptions WHERE start_date IS NOT NULL
)
SELECT CAST(date_trunc('month', end_date) AS DATE) AS month, plan_type, count(*) AS n_members
FROM f WHERE rn = 1 AND end_date IS NOT NULL AND auto_renew = false
GROUP BY 1, 2
"""
