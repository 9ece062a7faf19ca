"""Reference SQL for the stored marts and the demo summary, run on DuckDB by
the tests over the raw tables."""

from cohortlens.operators.adoption_sql import TOP_FEATURES_SQL, WEEKLY_ADOPTION_SQL
from cohortlens.operators.quality_sql import (
    CHECK_NOT_NULL_ADOPTION_SQL,
    CHECK_NOT_NULL_RETENTION_SQL,
    CHECK_UNIQUE_ADOPTION_SQL,
    CHECK_UNIQUE_RETENTION_SQL,
)
from cohortlens.operators.retention_sql import RETENTION_COHORTS_SQL, RETENTION_OVERALL_SQL

BUILD_FEATURE_ADOPTION_MART_SQL = WEEKLY_ADOPTION_SQL
BUILD_RETENTION_MART_SQL = RETENTION_COHORTS_SQL

BUILD_MARTS_SQL = f"""
SELECT 'fct_feature_adoption' AS table_name,
       (SELECT count(*) FROM ({WEEKLY_ADOPTION_SQL})) AS n_rows,
       (SELECT count(*) FROM ({CHECK_NOT_NULL_ADOPTION_SQL}) WHERE NOT passed)
       + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM ({CHECK_UNIQUE_ADOPTION_SQL})) AS n_failed_checks
UNION ALL
SELECT 'fct_retention_cohorts',
       (SELECT count(*) FROM ({RETENTION_COHORTS_SQL})),
       (SELECT count(*) FROM ({CHECK_NOT_NULL_RETENTION_SQL}) WHERE NOT passed)
       + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM ({CHECK_UNIQUE_RETENTION_SQL}))
"""

DEMO_SUMMARY_SQL = f"""
SELECT 'adoption' AS section, 'rows' AS item,
       CAST((SELECT count(*) FROM ({WEEKLY_ADOPTION_SQL})) AS DOUBLE) AS value
UNION ALL
SELECT 'top_features', feature, CAST(total_users AS DOUBLE) FROM ({TOP_FEATURES_SQL})
UNION ALL
SELECT 'retention', 'rows', CAST((SELECT count(*) FROM ({RETENTION_COHORTS_SQL})) AS DOUBLE)
UNION ALL SELECT 'overall', 'D7', retention_d7 FROM ({RETENTION_OVERALL_SQL})
UNION ALL SELECT 'overall', 'D30', retention_d30 FROM ({RETENTION_OVERALL_SQL})
UNION ALL SELECT 'overall', 'D90', retention_d90 FROM ({RETENTION_OVERALL_SQL})
"""
