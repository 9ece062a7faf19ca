"""Reference SQL for the data-quality jobs, run on DuckDB by the tests."""

from cohortlens.operators.adoption_sql import WEEKLY_ADOPTION_SQL
from cohortlens.operators.retention_sql import RETENTION_COHORTS_SQL

CHECK_NOT_NULL_ADOPTION_SQL = f"""
WITH a AS ({WEEKLY_ADOPTION_SQL})
SELECT 'week_start' AS column_name, count(*) FILTER (WHERE week_start IS NULL) AS n_failures,
       count(*) FILTER (WHERE week_start IS NULL) = 0 AS passed FROM a
UNION ALL SELECT 'feature', count(*) FILTER (WHERE feature IS NULL),
       count(*) FILTER (WHERE feature IS NULL) = 0 FROM a
UNION ALL SELECT 'unique_users', count(*) FILTER (WHERE unique_users IS NULL),
       count(*) FILTER (WHERE unique_users IS NULL) = 0 FROM a
"""

CHECK_UNIQUE_ADOPTION_SQL = f"""
WITH a AS ({WEEKLY_ADOPTION_SQL})
SELECT week_start, feature, count(*) AS n_records FROM a
WHERE week_start IS NOT NULL AND feature IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""

CHECK_NOT_NULL_RETENTION_SQL = f"""
WITH c AS ({RETENTION_COHORTS_SQL})
SELECT 'plan_type' AS column_name, count(*) FILTER (WHERE plan_type IS NULL) AS n_failures,
       count(*) FILTER (WHERE plan_type IS NULL) = 0 AS passed FROM c
UNION ALL SELECT 'acquisition_channel', count(*) FILTER (WHERE acquisition_channel IS NULL),
       count(*) FILTER (WHERE acquisition_channel IS NULL) = 0 FROM c
UNION ALL SELECT 'cohort_week', count(*) FILTER (WHERE cohort_week IS NULL),
       count(*) FILTER (WHERE cohort_week IS NULL) = 0 FROM c
UNION ALL SELECT 'cohort_size', count(*) FILTER (WHERE cohort_size IS NULL),
       count(*) FILTER (WHERE cohort_size IS NULL) = 0 FROM c
"""

CHECK_UNIQUE_RETENTION_SQL = f"""
WITH c AS ({RETENTION_COHORTS_SQL})
SELECT plan_type, acquisition_channel, cohort_week, count(*) AS n_records FROM c
WHERE plan_type IS NOT NULL AND acquisition_channel IS NOT NULL AND cohort_week IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

DUPLICATE_FEATURE_EVENTS_SQL = """
SELECT member_id, event_date, feature, event_name, count(*) AS n_rows,
       count(DISTINCT received_at) AS n_arrivals,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM feature_events
GROUP BY member_id, event_date, feature, event_name
HAVING count(*) > 1
"""

ORPHAN_ACTIVITY_SQL = """
SELECT member_id, count(*) AS n_rows, min(metric_date) AS first_metric_date,
       max(metric_date) AS last_metric_date
FROM daily_metrics d
WHERE member_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = d.member_id)
GROUP BY member_id
"""

CONFLICTING_MEMBER_ROWS_SQL = """
WITH n AS (
    SELECT member_id, count(*) AS n_rows FROM members
    WHERE member_id IS NOT NULL GROUP BY member_id HAVING count(*) > 1
),
v AS (
    SELECT member_id, count(*) AS n_versions FROM (
        SELECT DISTINCT member_id, plan_type, acquisition_channel, signup_date
        FROM members WHERE member_id IS NOT NULL
    ) GROUP BY member_id
)
SELECT n.member_id, n.n_rows, v.n_versions, v.n_versions > 1 AS conflicting
FROM n JOIN v USING (member_id)
"""

ACTIVITY_BEFORE_SIGNUP_SQL = """
WITH s AS (
    SELECT member_id, min(signup_date) AS signup_date FROM members
    WHERE member_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY member_id
)
SELECT s.member_id, s.signup_date, count(DISTINCT d.metric_date) AS n_days,
       min(d.metric_date) AS first_metric_date, max(d.metric_date) AS last_metric_date
FROM s JOIN daily_metrics d ON d.member_id = s.member_id AND d.metric_date < s.signup_date
GROUP BY s.member_id, s.signup_date
"""

EVENT_LATENESS_SQL = """
SELECT CAST(CAST(received_at AT TIME ZONE 'UTC' AS DATE) - event_date AS INTEGER) AS lag_days,
       count(*) AS n_rows
FROM feature_events GROUP BY 1
"""


def _raw_counts(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS n_nulls FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


LOAD_RAW_SOURCES_SQL = "\nUNION ALL\n".join(
    [
        _raw_counts("feature_events", ["member_id", "event_date", "feature", "event_name", "received_at"]),
        _raw_counts("members", ["member_id", "plan_type", "acquisition_channel", "signup_date"]),
        _raw_counts("daily_metrics", ["member_id", "metric_date"]),
        _raw_counts("sessions", ["member_id", "session_start", "session_end", "device_type"]),
        _raw_counts("subscriptions", ["member_id", "plan_type", "start_date", "end_date", "auto_renew"]),
    ]
)
