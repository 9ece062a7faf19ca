"""Reference SQL for the retention jobs: one row per member and horizon reached,
counted beside the cohort sizes. Run on DuckDB by the tests against the Spark plans."""


def retention_cohorts_sql(member_rows: str = "SELECT * FROM members", plan_col: str = "plan_type") -> str:
    """Retention per plan column, channel and signup week over ``member_rows``."""
    cohort = f"{plan_col}, acquisition_channel, CAST(date_trunc('week', signup_date) AS DATE) AS cohort_week"
    counts = ", ".join(f"count(DISTINCT member_id) FILTER (WHERE horizon = {n}) AS active_d{n}" for n in (7, 30, 90))
    rates = ", ".join(f"CAST(active_d{n} AS DOUBLE) / NULLIF(cohort_size, 0) AS retention_d{n}" for n in (7, 30, 90))
    return f"""
SELECT *, {rates} FROM (
    SELECT {plan_col}, acquisition_channel, cohort_week,
           count(DISTINCT member_id) FILTER (WHERE horizon = 0) AS cohort_size, {counts}
    FROM (
        SELECT member_id, {cohort}, 0 AS horizon FROM ({member_rows})
        UNION ALL
        SELECT member_id, {cohort}, horizon
        FROM ({member_rows}) JOIN daily_metrics USING (member_id)
        JOIN (VALUES (7, 1), (30, 2), (90, 2)) AS reached (horizon, slack)
          ON abs(metric_date - signup_date - horizon) <= slack
    ) GROUP BY ALL
)
"""


RETENTION_COHORTS_SQL = retention_cohorts_sql()


def _round3(a: str) -> str:
    # exact half-up rounding to three places of a / cohort_size
    return (
        f"CASE WHEN cohort_size = 0 THEN NULL "
        f"ELSE ((2000 * {a} + cohort_size) // (2 * cohort_size)) / 1000.0 END"
    )


RETENTION_COHORTS_ROUNDED_SQL = f"""
WITH c AS ({RETENTION_COHORTS_SQL})
SELECT plan_type, acquisition_channel, cohort_week, cohort_size,
       active_d7, active_d30, active_d90,
       CAST({_round3('active_d7')} AS DOUBLE) AS retention_d7,
       CAST({_round3('active_d30')} AS DOUBLE) AS retention_d30,
       CAST({_round3('active_d90')} AS DOUBLE) AS retention_d90
FROM c
ORDER BY cohort_week NULLS LAST
"""


def _rollup_sql(key: str | None) -> str:
    sel = f"{key}, " if key else ""
    where = f"WHERE {key} IS NOT NULL" if key else ""
    group = f"GROUP BY {key}" if key else ""
    return f"""
WITH c AS ({RETENTION_COHORTS_SQL}),
s AS (
    SELECT {sel}CAST(sum(cohort_size) AS BIGINT) AS cohort_size,
           CAST(sum(active_d7) AS BIGINT) AS active_d7,
           CAST(sum(active_d30) AS BIGINT) AS active_d30,
           CAST(sum(active_d90) AS BIGINT) AS active_d90
    FROM c {where} {group}
)
SELECT {sel}cohort_size, active_d7, active_d30, active_d90,
       CAST(active_d7 AS DOUBLE) / NULLIF(cohort_size, 0) AS retention_d7,
       CAST(active_d30 AS DOUBLE) / NULLIF(cohort_size, 0) AS retention_d30,
       CAST(active_d90 AS DOUBLE) / NULLIF(cohort_size, 0) AS retention_d90
FROM s
"""


RETENTION_OVERALL_SQL = _rollup_sql(None)
RETENTION_BY_WEEK_SQL = _rollup_sql("cohort_week")
RETENTION_BY_PLAN_SQL = _rollup_sql("plan_type")
RETENTION_BY_CHANNEL_SQL = _rollup_sql("acquisition_channel")


def _label(a: str) -> str:
    # 100 * a / n rounded half to even, as text with a percent sign
    q = f"((100 * {a}) // cohort_size)"
    r = f"((100 * {a}) % cohort_size)"
    return (
        f"CASE WHEN cohort_size = 0 THEN NULL ELSE CAST("
        f"CASE WHEN 2 * {r} > cohort_size THEN {q} + 1 "
        f"WHEN 2 * {r} < cohort_size THEN {q} "
        f"ELSE {q} + ({q} % 2) END AS VARCHAR) || '%' END"
    )


RETENTION_HEATMAP_SQL = f"""
WITH w AS ({RETENTION_BY_WEEK_SQL}),
e AS (SELECT * FROM w ORDER BY cohort_week LIMIT 20)
SELECT cohort_week, strftime(cohort_week, '%Y-%m-%d') AS week_label, 'D7' AS horizon,
       retention_d7 AS rate, {_label('active_d7')} AS rate_label FROM e
UNION ALL
SELECT cohort_week, strftime(cohort_week, '%Y-%m-%d'), 'D30', retention_d30,
       {_label('active_d30')} FROM e
UNION ALL
SELECT cohort_week, strftime(cohort_week, '%Y-%m-%d'), 'D90', retention_d90,
       {_label('active_d90')} FROM e
"""

RETENTION_CURVES_SQL = f"""
WITH p AS ({RETENTION_BY_PLAN_SQL}),
l AS (
    SELECT *, upper(substr(plan_type, 1, 1)) || substr(plan_type, 2) AS plan_label
    FROM p WHERE plan_type IN ('free', 'pro', 'enterprise')
)
SELECT plan_type, plan_label, 0 AS day, 1.0::DOUBLE AS rate FROM l
UNION ALL SELECT plan_type, plan_label, 7, retention_d7 FROM l
UNION ALL SELECT plan_type, plan_label, 30, retention_d30 FROM l
UNION ALL SELECT plan_type, plan_label, 90, retention_d90 FROM l
"""

COHORT_CHURN_SQL = f"""
WITH c AS ({RETENTION_COHORTS_SQL})
SELECT plan_type, acquisition_channel, cohort_week, cohort_size,
       cohort_size - active_d7 AS churned_d7,
       cohort_size - active_d30 AS churned_d30,
       cohort_size - active_d90 AS churned_d90,
       CAST(cohort_size - active_d7 AS DOUBLE) / NULLIF(cohort_size, 0) AS churn_d7,
       CAST(cohort_size - active_d30 AS DOUBLE) / NULLIF(cohort_size, 0) AS churn_d30,
       CAST(cohort_size - active_d90 AS DOUBLE) / NULLIF(cohort_size, 0) AS churn_d90
FROM c
"""

WEEKLY_RETENTION_MATRIX_SQL = """
WITH m AS (
    SELECT DISTINCT member_id, signup_date,
           CAST(date_trunc('week', signup_date) AS DATE) AS cohort_week
    FROM members WHERE member_id IS NOT NULL AND signup_date IS NOT NULL
),
sz AS (SELECT cohort_week, count(DISTINCT member_id) AS cohort_size FROM m GROUP BY cohort_week),
act AS (
    SELECT m.cohort_week,
           CAST(floor((d.metric_date - m.signup_date) / 7) AS INTEGER) AS week_number,
           count(DISTINCT m.member_id) AS active_members
    FROM m JOIN daily_metrics d ON d.member_id = m.member_id
    WHERE d.metric_date >= m.signup_date
    GROUP BY 1, 2
)
SELECT act.cohort_week, act.week_number, sz.cohort_size, act.active_members,
       CAST(act.active_members AS DOUBLE) / sz.cohort_size AS rate
FROM act JOIN sz USING (cohort_week)
"""
