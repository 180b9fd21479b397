"""Reference SQL (DuckDB) for the change-stream jobs.  Timestamps are turned
into UTC wall-clock values so they compare with Spark's."""

from jobsift.plans.reports_sql import JOB_COUNT_SQL, rounded_mean_sql
from jobsift.schema import PAYLOAD_COLUMNS, POSTING_COLUMNS

_PAYLOAD = ", ".join(PAYLOAD_COLUMNS)

DISTINCT_EVENTS = f"""
SELECT DISTINCT event_id, posting_id, op, timezone('UTC', event_time) AS event_time,
       timezone('UTC', arrival_time) AS arrival_time, {_PAYLOAD}
FROM posting_events
"""

DEDUP_EVENTS_SQL = DISTINCT_EVENTS

_LATEST = f"""
SELECT * FROM ({DISTINCT_EVENTS})
QUALIFY ROW_NUMBER() OVER (PARTITION BY posting_id ORDER BY event_time DESC, event_id DESC) = 1
"""

CURRENT_POSTINGS_FROM_EVENTS_SQL = f"""
SELECT posting_id, {_PAYLOAD}, event_time AS last_event_time FROM ({_LATEST}) WHERE op = 'upsert'
"""

MERGE_EVENTS_INTO_POSTINGS_SQL = f"""
SELECT {", ".join(POSTING_COLUMNS)} FROM job_postings
WHERE id IS NULL OR id NOT IN (SELECT posting_id FROM posting_events)
UNION ALL
SELECT posting_id AS id, {_PAYLOAD} FROM ({_LATEST}) WHERE op = 'upsert'
"""

POSTING_HISTORY_SQL = f"""
SELECT posting_id,
       ROW_NUMBER() OVER (PARTITION BY posting_id ORDER BY event_time, event_id) AS version,
       event_time AS valid_from, next_time AS valid_to, next_time IS NULL AS is_current, {_PAYLOAD}
FROM (SELECT *, LEAD(event_time) OVER (PARTITION BY posting_id ORDER BY event_time, event_id) AS next_time
      FROM ({DISTINCT_EVENTS}))
WHERE op = 'upsert'
"""

SALARY_CHANGE_LOG_SQL = f"""
SELECT posting_id, version, valid_from AS changed_at, old_salary, job_salary AS new_salary FROM (
  SELECT *, LAG(job_salary) OVER (PARTITION BY posting_id ORDER BY version) AS old_salary
  FROM ({POSTING_HISTORY_SQL}))
WHERE version > 1 AND old_salary IS DISTINCT FROM job_salary
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE epoch_us(arrival_time) - epoch_us(event_time) > 3600000000) AS late_events,
       MAX((epoch_us(arrival_time) - epoch_us(event_time)) / 1000000.0) AS max_delay_seconds
FROM ({DISTINCT_EVENTS}) GROUP BY 1
"""

FIRST_SEEN_POSTINGS_BY_DAY_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, job_name, COUNT(*) AS new_postings FROM (
  SELECT * FROM ({DISTINCT_EVENTS}) WHERE op = 'upsert'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY posting_id ORDER BY event_time, event_id) = 1)
GROUP BY 1, 2
"""

JOB_COUNT_CURRENT_SQL = JOB_COUNT_SQL.replace("FROM job_postings", f"FROM ({MERGE_EVENTS_INTO_POSTINGS_SQL})")

# The streaming jobs end in the same state as these batch queries.
STREAM_CURRENT_POSTINGS_SQL = CURRENT_POSTINGS_FROM_EVENTS_SQL

STREAM_JOB_COUNT_SQL = f"""
SELECT company_local, job_name, COUNT(*) AS job_count FROM ({CURRENT_POSTINGS_FROM_EVENTS_SQL})
GROUP BY company_local, job_name
"""

STREAM_SALARY_STATS_SQL = f"""
SELECT job_name, COUNT(*) AS postings, {rounded_mean_sql("job_salary")} AS avg_salary,
       MAX(job_salary) AS max_salary, MIN(job_salary) AS min_salary
FROM ({CURRENT_POSTINGS_FROM_EVENTS_SQL}) GROUP BY job_name
"""

STREAM_CATEGORY_EXTRACT_SQL = f"""
SELECT event_id, posting_id, job_name, event_time, job_salary, company_local FROM ({DISTINCT_EVENTS})
WHERE op = 'upsert' AND job_name IN ('web', 'Java')
"""

STREAM_LATE_EVENT_LOG_SQL = f"""
SELECT event_id, posting_id, op, event_time, arrival_time,
       (epoch_us(arrival_time) - epoch_us(event_time)) / 1000000.0 AS delay_seconds
FROM ({DISTINCT_EVENTS}) WHERE epoch_us(arrival_time) - epoch_us(event_time) > 3600000000
"""

STREAM_DAILY_JOB_COUNTS_SQL = f"""
SELECT date_trunc('day', event_time) AS window_start, date_trunc('day', event_time) + INTERVAL 1 DAY AS window_end,
       job_name, COUNT(*) AS upserts
FROM ({DISTINCT_EVENTS}) WHERE op = 'upsert' GROUP BY 1, 2, 3
"""

# Every posting's state at the end of every day, from all its events up to then.
DAILY_OPEN_POSTINGS_SQL = f"""
WITH e AS ({DISTINCT_EVENTS}),
days AS (SELECT CAST(unnest(generate_series(min(CAST(event_time AS DATE)), max(CAST(event_time AS DATE)),
                                            INTERVAL 1 DAY)) AS DATE) AS day FROM e),
live AS (
  SELECT day, posting_id, job_name FROM days JOIN e ON CAST(event_time AS DATE) <= day
  QUALIFY ROW_NUMBER() OVER (PARTITION BY day, posting_id ORDER BY event_time DESC, event_id DESC) = 1
          AND op = 'upsert')
SELECT day, job_name, CAST(SUM(opened) AS BIGINT) AS opened, CAST(SUM(closed) AS BIGINT) AS closed,
       CAST(SUM(is_open) AS BIGINT) AS open_at_end
FROM (
  SELECT n.day, n.job_name, CASE WHEN p.day IS NULL THEN 1 ELSE 0 END AS opened, 0 AS closed, 1 AS is_open
  FROM live n LEFT JOIN live p
    ON p.day = n.day - 1 AND p.posting_id = n.posting_id AND p.job_name IS NOT DISTINCT FROM n.job_name
  UNION ALL
  SELECT p.day + 1, p.job_name, 0, 1, 0
  FROM live p LEFT JOIN live n
    ON n.day = p.day + 1 AND p.posting_id = n.posting_id AND p.job_name IS NOT DISTINCT FROM n.job_name
  WHERE n.day IS NULL AND p.day < (SELECT max(day) FROM days))
GROUP BY day, job_name
"""

STREAM_JOB_COUNT_CHANGES_SQL = f"""
WITH e AS ({DISTINCT_EVENTS}),
days AS (SELECT CAST(unnest(generate_series(min(CAST(arrival_time AS DATE)), max(CAST(arrival_time AS DATE)),
                                            INTERVAL 1 DAY)) AS DATE) AS day FROM e),
live AS (
  SELECT day, posting_id, company_local, job_name FROM days JOIN e ON CAST(arrival_time AS DATE) <= day
  QUALIFY ROW_NUMBER() OVER (PARTITION BY day, posting_id ORDER BY event_time DESC, event_id DESC) = 1
          AND op = 'upsert')
SELECT n.day AS batch_date, n.posting_id, n.company_local, n.job_name, 1 AS change
FROM live n LEFT JOIN live p ON p.day = n.day - 1 AND p.posting_id = n.posting_id
  AND p.job_name IS NOT DISTINCT FROM n.job_name AND p.company_local IS NOT DISTINCT FROM n.company_local
WHERE p.day IS NULL
UNION ALL
SELECT p.day + 1, p.posting_id, p.company_local, p.job_name, -1
FROM live p LEFT JOIN live n ON n.day = p.day + 1 AND p.posting_id = n.posting_id
  AND p.job_name IS NOT DISTINCT FROM n.job_name AND p.company_local IS NOT DISTINCT FROM n.company_local
WHERE n.day IS NULL AND p.day < (SELECT max(day) FROM days)
"""

_NUMERIC_SALARY = "CASE WHEN NOT isnan(job_salary) THEN job_salary END"

SALARY_TREND_BY_WEEK_SQL = f"""
SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start, job_name, COUNT(*) AS upserts,
       COUNT({_NUMERIC_SALARY}) AS salaried, {rounded_mean_sql(_NUMERIC_SALARY)} AS avg_salary,
       MEDIAN(CAST({_NUMERIC_SALARY} AS DOUBLE)) AS median_salary
FROM ({DISTINCT_EVENTS}) WHERE op = 'upsert' GROUP BY 1, 2
"""
