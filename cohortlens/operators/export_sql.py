"""Reference SQL for the export record jobs, run on DuckDB by the tests."""

EVENT_PAYLOADS_SQL = """
SELECT CAST(member_id AS VARCHAR) AS user_id,
       event_name AS event_type,
       CAST(event_date - DATE '1970-01-01' AS BIGINT) * 86400000 AS time,
       CAST(member_id AS VARCHAR) || '_' || strftime(event_date, '%Y-%m-%d') || '_'
           || feature || '_' || event_name AS insert_id,
       {'feature': feature} AS event_properties
FROM feature_events
WHERE member_id IS NOT NULL AND event_date IS NOT NULL
  AND feature IS NOT NULL AND event_name IS NOT NULL
"""

EVENT_DEDUP_SQL = f"""
WITH p AS ({EVENT_PAYLOADS_SQL}),
r AS (
    SELECT *, row_number() OVER (
        PARTITION BY insert_id ORDER BY event_properties.feature, event_type) AS rn
    FROM p
)
SELECT user_id, event_type, time, insert_id, event_properties FROM r WHERE rn = 1
"""

INSERT_ID_COLLISIONS_SQL = """
WITH v AS (
    SELECT CAST(member_id AS VARCHAR) || '_' || strftime(event_date, '%Y-%m-%d') || '_'
               || feature || '_' || event_name AS insert_id,
           member_id, event_date, feature, event_name
    FROM feature_events
    WHERE member_id IS NOT NULL AND event_date IS NOT NULL
      AND feature IS NOT NULL AND event_name IS NOT NULL
),
n AS (SELECT insert_id, count(*) AS n_rows FROM v GROUP BY insert_id),
d AS (
    SELECT insert_id, count(*) AS n_variants
    FROM (SELECT DISTINCT insert_id, member_id, event_date, feature, event_name FROM v)
    GROUP BY insert_id
)
SELECT n.insert_id, n.n_rows, d.n_variants FROM n JOIN d USING (insert_id)
WHERE d.n_variants >= 2
"""
