"""Independent DuckDB formulations of the jobs, used to test them.

Each constant is a complete query over the raw tables, registered as views
named ``task_base``, ``task_event_raw``, ``worker_base`` and ``dim_dates``.
They restate the definitions in plain SQL (no shared code with the Spark
plans), so a match between the two is evidence that both are right.
Spark sorts NULLs first by default and DuckDB last, so every ORDER BY here
spells out its NULL placement.
"""

from __future__ import annotations


def minute_index(x: str) -> str:
    """Whole minutes since 1970-01-01 of event-time text, or NULL."""
    return rf"""(CASE
  WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
   AND try_strptime(substr({x}, 1, 10), '%Y-%m-%d') IS NOT NULL
   AND TRY_CAST(substr({x}, 12, 2) AS INTEGER) <= 23
   AND TRY_CAST(substr({x}, 15, 2) AS INTEGER) <= 59
   AND TRY_CAST(substr({x}, 18, 2) AS INTEGER) <= 59
  THEN date_diff('day', DATE '1970-01-01', TRY_CAST(substr({x}, 1, 10) AS DATE)) * 1440
       + CAST(substr({x}, 12, 2) AS BIGINT) * 60 + CAST(substr({x}, 15, 2) AS BIGINT)
  WHEN regexp_full_match({x}, '\d{{2}}:\d{{2}}:\d{{2}}')
   AND TRY_CAST(substr({x}, 1, 2) AS INTEGER) <= 23
   AND TRY_CAST(substr({x}, 4, 2) AS INTEGER) <= 59
   AND TRY_CAST(substr({x}, 7, 2) AS INTEGER) <= 59
  THEN CAST(substr({x}, 1, 2) AS BIGINT) * 60 + CAST(substr({x}, 4, 2) AS BIGINT)
END)"""


def is_datetime(x: str) -> str:
    """Whether text is a valid full ``yyyy-MM-dd HH:mm:ss`` time."""
    return rf"""coalesce(regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
   AND try_strptime(substr({x}, 1, 10), '%Y-%m-%d') IS NOT NULL
   AND TRY_CAST(substr({x}, 12, 2) AS INTEGER) <= 23
   AND TRY_CAST(substr({x}, 15, 2) AS INTEGER) <= 59
   AND TRY_CAST(substr({x}, 18, 2) AS INTEGER) <= 59, false)"""


def is_time_only(x: str) -> str:
    """Whether text is a valid ``HH:mm:ss`` clock time."""
    return rf"""coalesce(regexp_full_match({x}, '\d{{2}}:\d{{2}}:\d{{2}}')
   AND TRY_CAST(substr({x}, 1, 2) AS INTEGER) <= 23
   AND TRY_CAST(substr({x}, 4, 2) AS INTEGER) <= 59
   AND TRY_CAST(substr({x}, 7, 2) AS INTEGER) <= 59, false)"""


STG_TASKS = """
SELECT CAST(id AS BIGINT) AS task_id, CAST(user_id AS BIGINT) AS worker_id, CAST(item_id AS BIGINT) AS item_id,
       insert_time, CAST(insert_time AS DATE) AS task_date,
       task_submission_count, task_acquire_count, estimated_task_time,
       reviewed_by_rater_in_feedback_portal,
       coalesce(task_submission_count > 1, false) AS is_batch_task
FROM task_base
"""

STG_TASK_EVENTS = """
SELECT id AS task_id, ix0 AS event_sequence, type AS event_type, "timestamp" AS event_timestamp,
       description, additional_description,
       CASE WHEN type = 'PROJECT_REGISTRATION' THEN replace(description, 'Project ', '') END AS project_id
FROM task_event_raw
"""

STG_WORKERS = """
SELECT id AS worker_id, type AS worker_type, ix0 AS employment_cycle, hire_timestamp, fire_timestamp,
       exam_batch_id, fire_reason, fire_reason IS NOT NULL AS is_terminated
FROM worker_base
"""

_FCT_TASKS_BODY = f"""
ev AS (
  SELECT task_id,
         min(CASE WHEN event_type = 'ACQUIRED' THEN event_timestamp END) AS acquired_at,
         max(CASE WHEN event_type = 'SUBMITTED' THEN event_timestamp END) AS submitted_at,
         count(*) AS total_event_count,
         count(*) FILTER (WHERE event_type = 'SUBMITTED') AS submit_event_count,
         count(*) FILTER (WHERE event_type = 'PROJECT_REGISTRATION') AS project_reg_count,
         count(*) FILTER (WHERE event_type = 'RESULTS_RELEASED') AS results_released_count,
         max(project_id) AS project_id
  FROM stg_task_events WHERE task_id IS NOT NULL GROUP BY task_id
),
fct_tasks AS (
  SELECT t.task_id, t.worker_id, t.item_id, t.insert_time, t.task_date, t.task_submission_count,
         t.task_acquire_count, t.estimated_task_time, t.reviewed_by_rater_in_feedback_portal, t.is_batch_task,
         e.acquired_at, e.submitted_at,
         CAST({minute_index('e.submitted_at')} - {minute_index('e.acquired_at')} AS BIGINT) AS time_to_submit_minutes,
         CAST(coalesce(e.total_event_count, 0) AS BIGINT) AS total_event_count,
         CAST(coalesce(e.submit_event_count, 0) AS BIGINT) AS submit_event_count,
         CAST(coalesce(e.project_reg_count, 0) AS BIGINT) AS project_reg_count,
         CAST(coalesce(e.results_released_count, 0) AS BIGINT) AS results_released_count,
         e.project_id,
         e.submitted_at IS NOT NULL AS is_submitted,
         coalesce(e.submit_event_count, 0) > 1 AS is_resubmitted,
         coalesce(e.project_reg_count, 0) > 0 AS has_project_registration,
         coalesce(e.results_released_count, 0) > 0 AS has_results_released
  FROM stg_tasks t LEFT JOIN ev e ON t.task_id = e.task_id
)"""

#: Common table expressions that define the staged models and the task fact.
FACT_CTES = f"""WITH stg_tasks AS ({STG_TASKS}),
stg_task_events AS ({STG_TASK_EVENTS}),
{_FCT_TASKS_BODY}
"""

_DIM_WORKERS_BODY = """
w AS (SELECT * FROM stg_workers WHERE worker_id IS NOT NULL),
stats AS (
  SELECT worker_id, max(employment_cycle) AS top_cycle, min(hire_timestamp) AS first_hire_timestamp,
         count(*) AS total_employment_cycles,
         count(*) FILTER (WHERE fire_reason = 'FAILED_EXAM') AS failed_exam_count,
         count(*) FILTER (WHERE fire_reason IS NOT NULL) AS termination_count
  FROM w GROUP BY worker_id
),
dim_workers AS (
  SELECT w.worker_id, w.worker_type, w.employment_cycle AS current_cycle,
         w.hire_timestamp AS current_hire_timestamp, w.fire_timestamp AS current_fire_timestamp,
         w.exam_batch_id AS current_exam_batch_id, w.fire_reason AS current_fire_reason,
         s.first_hire_timestamp,
         CAST(s.total_employment_cycles AS BIGINT) AS total_employment_cycles,
         CAST(s.failed_exam_count AS BIGINT) AS failed_exam_count,
         CAST(s.termination_count AS BIGINT) AS termination_count,
         CASE WHEN w.fire_reason IS NULL THEN 'active' ELSE 'inactive' END AS worker_status,
         CASE WHEN w.fire_reason IS NULL THEN 'active'
              WHEN w.fire_reason = 'FAILED_EXAM' THEN 'failed_exam'
              WHEN w.fire_reason = 'FIRED' THEN 'fired'
              WHEN w.fire_reason = 'QUIT' THEN 'quit'
              WHEN w.fire_reason = 'UNKNOWN' THEN 'unknown'
              ELSE 'other' END AS termination_category,
         s.total_employment_cycles > 1 AS is_rehired_worker
  FROM w JOIN stats s ON w.worker_id = s.worker_id AND w.employment_cycle = s.top_cycle
)"""

#: Common table expressions that define the staged workers and the dimension.
DIM_CTES = f"""WITH stg_workers AS ({STG_WORKERS}),
{_DIM_WORKERS_BODY}
"""

_EVENT_FACT_BODY = f"""
lagged AS (
  SELECT *,
         lag(event_type) OVER w AS prev_event_type,
         lag(event_timestamp) OVER w AS prev_event_timestamp
  FROM stg_task_events
  WINDOW w AS (PARTITION BY task_id ORDER BY event_sequence ASC NULLS FIRST,
               event_timestamp ASC NULLS FIRST, event_type ASC NULLS FIRST,
               description ASC NULLS FIRST, additional_description ASC NULLS FIRST)
),
fct_task_events AS (
  SELECT task_id, event_sequence, event_type, event_timestamp, description, additional_description, project_id,
         prev_event_type, prev_event_timestamp,
         CAST({minute_index('event_timestamp')} - {minute_index('prev_event_timestamp')} AS BIGINT)
           AS minutes_since_prev_event,
         prev_event_type IS NULL AS is_first_event
  FROM lagged
)"""

#: Common table expressions that define the staged events and the event fact.
EVENT_FACT_CTES = f"""WITH stg_task_events AS ({STG_TASK_EVENTS}),
{_EVENT_FACT_BODY}
"""

FCT_TASK_COLUMNS = """task_id, worker_id, item_id, insert_time, task_date, task_submission_count, task_acquire_count,
estimated_task_time, reviewed_by_rater_in_feedback_portal, is_batch_task, acquired_at, submitted_at,
time_to_submit_minutes, total_event_count, submit_event_count, project_reg_count, results_released_count,
project_id, is_submitted, is_resubmitted, has_project_registration, has_results_released"""

BUILD_FCT_TASKS = FACT_CTES + f"SELECT {FCT_TASK_COLUMNS} FROM fct_tasks"

BUILD_FCT_TASK_EVENTS = EVENT_FACT_CTES + "SELECT * FROM fct_task_events"

BUILD_DIM_WORKERS = DIM_CTES + "SELECT * FROM dim_workers"

JOIN_CALENDAR = FACT_CTES + f"""
SELECT {', '.join('f.' + c.strip() for c in FCT_TASK_COLUMNS.split(','))},
       d.year, d.quarter, d.month, d.week, d.day_of_week, d.year_month, d.billing_month, d.is_ytd, d.is_qtd, d.age_days
FROM fct_tasks f JOIN dim_dates d ON f.task_date = d.date
"""

TIMED_TASKS = FACT_CTES + f"""
SELECT {FCT_TASK_COLUMNS} FROM fct_tasks
WHERE is_submitted AND NOT is_batch_task AND time_to_submit_minutes > 0
"""

TASKS_SUBMITTED = FACT_CTES + """
SELECT d.year_month, d.week, count(DISTINCT f.task_id) AS total_tasks_submitted
FROM fct_tasks f JOIN dim_dates d ON f.task_date = d.date
WHERE f.is_submitted
GROUP BY d.year_month, d.week
"""

TIME_TO_SUBMIT = FACT_CTES + """
SELECT avg(time_to_submit_minutes)::DOUBLE AS avg_minutes,
       quantile_cont(time_to_submit_minutes, 0.5)::DOUBLE AS median_minutes
FROM fct_tasks
WHERE is_submitted AND NOT is_batch_task AND time_to_submit_minutes > 0
"""

TASKS_PER_ACTIVE_WORKER = FACT_CTES + """,
per_worker AS (
  SELECT worker_id, count(DISTINCT task_id) AS tasks FROM fct_tasks WHERE is_submitted GROUP BY worker_id
)
SELECT count(worker_id) AS active_workers,
       CAST(coalesce(sum(tasks), 0) AS BIGINT) AS total_tasks,
       CAST(sum(tasks) AS DOUBLE) / NULLIF(count(worker_id), 0) AS tasks_per_worker
FROM per_worker
"""

SUBMISSION_RATE = FACT_CTES + """
SELECT CAST(count(*) FILTER (WHERE is_submitted) AS DOUBLE) / NULLIF(count(*), 0) AS submission_rate
FROM fct_tasks WHERE NOT is_batch_task
"""

WORKFORCE_STATUS = DIM_CTES + """
SELECT worker_status, termination_category, is_rehired_worker, count(*) AS worker_count
FROM dim_workers GROUP BY ALL ORDER BY worker_count DESC
"""

ACTIVE_WORKERS = DIM_CTES + """
SELECT count(*) FILTER (WHERE worker_status = 'active') AS active_workers FROM dim_workers
"""

CHURN_RATE = DIM_CTES + """
SELECT CAST(count(*) FILTER (WHERE worker_status = 'inactive') AS DOUBLE) / NULLIF(count(*), 0) AS churn_rate
FROM dim_workers
"""

SEGMENTED_METRICS = FACT_CTES + """
SELECT is_batch_task, is_resubmitted,
       count(DISTINCT task_id) AS tasks,
       count(DISTINCT CASE WHEN is_submitted THEN task_id END) AS submitted_tasks,
       CAST(count(*) FILTER (WHERE is_submitted) AS DOUBLE) / count(*) AS submission_rate,
       avg(CASE WHEN is_submitted AND time_to_submit_minutes > 0 THEN time_to_submit_minutes END)::DOUBLE AS avg_minutes,
       quantile_cont(CASE WHEN is_submitted AND time_to_submit_minutes > 0 THEN time_to_submit_minutes END, 0.5)::DOUBLE
         AS median_minutes
FROM fct_tasks GROUP BY is_batch_task, is_resubmitted
"""

_PERIOD_KPIS = """
       avg(CASE WHEN is_submitted AND NOT is_batch_task AND time_to_submit_minutes > 0
                THEN time_to_submit_minutes END)::DOUBLE AS avg_minutes,
       quantile_cont(CASE WHEN is_submitted AND NOT is_batch_task AND time_to_submit_minutes > 0
                THEN time_to_submit_minutes END, 0.5)::DOUBLE AS median_minutes,
       count(DISTINCT CASE WHEN is_submitted THEN worker_id END) AS active_workers,
       CAST(count(DISTINCT CASE WHEN is_submitted AND task_id IS NOT NULL THEN (worker_id, task_id) END) AS DOUBLE)
         / NULLIF(count(DISTINCT CASE WHEN is_submitted THEN worker_id END), 0) AS tasks_per_worker,
       CAST(count(*) FILTER (WHERE is_submitted AND NOT is_batch_task) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE NOT is_batch_task), 0) AS submission_rate"""

WEEKLY_KPIS = FACT_CTES + f"""
SELECT d.year_month, d.week,
       count(DISTINCT CASE WHEN is_submitted THEN task_id END) AS total_tasks_submitted,{_PERIOD_KPIS}
FROM fct_tasks f JOIN dim_dates d ON f.task_date = d.date
GROUP BY d.year_month, d.week
"""

DAILY_TASK_SUMMARY = FACT_CTES + f"""
SELECT task_date,
       count(DISTINCT task_id) AS tasks,
       count(DISTINCT CASE WHEN is_submitted THEN task_id END) AS submitted_tasks,
       count(DISTINCT CASE WHEN is_batch_task THEN task_id END) AS batch_tasks,{_PERIOD_KPIS}
FROM fct_tasks GROUP BY task_date
"""

RECONCILE_SUBMITTED = FACT_CTES + f""",
created AS (
  SELECT task_date AS day, count(DISTINCT task_id) AS baseline,
         count(DISTINCT CASE WHEN NOT is_batch_task THEN task_id END) AS non_batch
  FROM fct_tasks WHERE is_submitted AND task_date IS NOT NULL GROUP BY task_date
),
by_submit AS (
  SELECT CAST(strptime(submitted_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, count(DISTINCT task_id) AS by_submit_date
  FROM fct_tasks WHERE is_submitted AND {is_datetime('submitted_at')} GROUP BY 1
),
submits AS (
  SELECT id, count(*) AS n FROM task_event_raw WHERE type = 'SUBMITTED' AND id IS NOT NULL GROUP BY id
),
events AS (
  SELECT f.task_date AS day, sum(s.n) AS submit_events
  FROM fct_tasks f JOIN submits s ON f.task_id = s.id WHERE f.task_date IS NOT NULL GROUP BY 1
),
days AS (SELECT day FROM created UNION SELECT day FROM by_submit)
SELECT days.day,
       CAST(coalesce(c.baseline, 0) AS BIGINT) AS baseline,
       CAST(coalesce(b.by_submit_date, 0) AS BIGINT) AS by_submit_date,
       CAST(coalesce(b.by_submit_date, 0) - coalesce(c.baseline, 0) AS BIGINT) AS by_submit_date_diff,
       CAST(coalesce(c.non_batch, 0) AS BIGINT) AS non_batch,
       CAST(coalesce(c.non_batch, 0) - coalesce(c.baseline, 0) AS BIGINT) AS non_batch_diff,
       CAST(coalesce(e.submit_events, 0) AS BIGINT) AS submit_events,
       CAST(coalesce(e.submit_events, 0) - coalesce(c.baseline, 0) AS BIGINT) AS submit_events_diff
FROM days LEFT JOIN created c ON days.day = c.day LEFT JOIN by_submit b ON days.day = b.day
LEFT JOIN events e ON days.day = e.day
"""

STAGE_TASKS = STG_TASKS
STAGE_TASK_EVENTS = STG_TASK_EVENTS
STAGE_WORKERS = STG_WORKERS

FILTER_EVENTS = STG_TASK_EVENTS.replace(
    "FROM task_event_raw", "FROM task_event_raw WHERE type = 'ACQUIRED' AND ix0 = 0"
)

FILTER_BATCH = """
SELECT *, CASE WHEN task_submission_count > 1 THEN 'batch' ELSE 'non_batch' END AS segment
FROM task_base WHERE task_submission_count >= 1
"""


#: Columns of the source tables; floating ones also count NaN as missing.
_PROFILED_COLUMNS = {
    "task_base": ["id", "user_id", "item_id", "insert_time", "task_submission_count", "task_acquire_count",
                  "estimated_task_time", "reviewed_by_rater_in_feedback_portal"],
    "task_event_raw": ["id", "ix0", "type", "timestamp", "description", "additional_description"],
    "worker_base": ["id", "type", "ix0", "hire_timestamp", "fire_timestamp", "exam_batch_id", "fire_reason"],
    "dim_dates": ["date", "year", "quarter", "month", "week", "day_of_week", "day_of_month", "day_name",
                  "is_weekend", "billing_month", "is_ytd", "is_qtd", "year_month", "age_days"],
}
_FLOATING = {("task_base", "estimated_task_time")}

NULL_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
       count(*) FILTER (WHERE "{c}" IS NULL{f' OR isnan("{c}")' if (t, c) in _FLOATING else ''}) AS null_count,
       count(*) FILTER (WHERE NOT ("{c}" IS NULL{f' OR isnan("{c}")' if (t, c) in _FLOATING else ''})) AS non_null_count
FROM {t}"""
    for t, cols in _PROFILED_COLUMNS.items()
    for c in cols
)

SOURCE_MANIFEST = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, true AS present, count(*) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER) AS column_count
FROM {t}"""
    for t in _PROFILED_COLUMNS
)

MONITOR_SCHEMA_DRIFT = """
WITH expected(table_name, column_name, expected_type) AS (VALUES
  ('task_base', 'id', 'bigint'), ('task_base', 'user_id', 'bigint'), ('task_base', 'item_id', 'bigint'),
  ('task_base', 'insert_time', 'timestamp_ntz'), ('task_base', 'task_submission_count', 'int'),
  ('task_base', 'task_acquire_count', 'int'), ('task_base', 'estimated_task_time', 'double'),
  ('task_base', 'reviewed_by_rater_in_feedback_portal', 'boolean'),
  ('task_event_raw', 'id', 'bigint'), ('task_event_raw', 'ix0', 'int'), ('task_event_raw', 'type', 'string'),
  ('task_event_raw', 'timestamp', 'string'), ('task_event_raw', 'description', 'string'),
  ('task_event_raw', 'additional_description', 'string'),
  ('worker_base', 'id', 'bigint'), ('worker_base', 'type', 'string'), ('worker_base', 'ix0', 'int'),
  ('worker_base', 'hire_timestamp', 'timestamp_ntz'), ('worker_base', 'fire_timestamp', 'timestamp_ntz'),
  ('worker_base', 'exam_batch_id', 'bigint'), ('worker_base', 'fire_reason', 'string'),
  ('dim_dates', 'date', 'date'), ('dim_dates', 'year', 'int'), ('dim_dates', 'quarter', 'int'),
  ('dim_dates', 'month', 'int'), ('dim_dates', 'week', 'int'), ('dim_dates', 'day_of_week', 'int'),
  ('dim_dates', 'year_month', 'string'), ('dim_dates', 'billing_month', 'string'),
  ('dim_dates', 'is_ytd', 'boolean'), ('dim_dates', 'is_qtd', 'boolean'), ('dim_dates', 'age_days', 'int')
),
actual AS (
  SELECT table_name, column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                        ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns
  WHERE table_name IN ('task_base', 'task_event_raw', 'worker_base', 'dim_dates')
)
SELECT coalesce(e.table_name, a.table_name) AS table_name, coalesce(e.column_name, a.column_name) AS column_name,
       CASE WHEN e.expected_type IS NULL THEN 'added' WHEN a.actual_type IS NULL THEN 'missing' ELSE 'retyped' END
         AS change,
       e.expected_type, a.actual_type
FROM expected e FULL JOIN actual a ON e.table_name = a.table_name AND e.column_name = a.column_name
WHERE e.expected_type IS NULL OR a.actual_type IS NULL OR e.expected_type <> a.actual_type
"""

DISTINCT_COUNTS = """
SELECT 'task_base' AS table_name, 'id' AS column_name, count(DISTINCT id) AS distinct_count, count(*) AS row_count FROM task_base
UNION ALL SELECT 'task_base', 'user_id', count(DISTINCT user_id), count(*) FROM task_base
UNION ALL SELECT 'task_base', 'item_id', count(DISTINCT item_id), count(*) FROM task_base
UNION ALL SELECT 'task_event_raw', 'id', count(DISTINCT id), count(*) FROM task_event_raw
UNION ALL SELECT 'worker_base', 'id', count(DISTINCT id), count(*) FROM worker_base
UNION ALL SELECT 'dim_dates', 'date', count(DISTINCT date), count(*) FROM dim_dates
"""

VALUE_COUNTS = """
SELECT type AS value, count(*) AS count FROM task_event_raw WHERE type IS NOT NULL GROUP BY type
ORDER BY count DESC
"""

VALUE_COUNTS_WITH_NULLS = """
SELECT fire_reason AS value, count(*) AS count FROM worker_base GROUP BY fire_reason ORDER BY count DESC
"""

FANOUT_SUMMARY = """
WITH t AS (SELECT user_id, count(DISTINCT id) AS n FROM task_base WHERE user_id IS NOT NULL GROUP BY user_id),
     w AS (SELECT id, count(DISTINCT ix0) AS n FROM worker_base WHERE id IS NOT NULL GROUP BY id)
SELECT 'tasks_per_worker' AS measure, count(*) AS keys, min(n) AS min_value,
       quantile_cont(n, 0.5)::DOUBLE AS median_value, max(n) AS max_value FROM t
UNION ALL
SELECT 'cycles_per_worker', count(*), min(n), quantile_cont(n, 0.5)::DOUBLE, max(n) FROM w
"""

FANOUT_HISTOGRAM = """
WITH w AS (SELECT id, count(DISTINCT ix0) AS n FROM worker_base WHERE id IS NOT NULL GROUP BY id)
SELECT n AS cycles, count(*) AS workers FROM w GROUP BY n ORDER BY n
"""

GROUP_SIZES = """
SELECT id, count(*) AS events FROM task_event_raw WHERE id IS NOT NULL GROUP BY id
"""

DESCRIBE_NUMERIC = """
WITH x AS (SELECT CASE WHEN NOT isnan(estimated_task_time) THEN estimated_task_time END AS v
           FROM task_base WHERE task_submission_count = 1)
SELECT count(v) AS count, avg(v)::DOUBLE AS mean, stddev_samp(v)::DOUBLE AS std, min(v)::DOUBLE AS min,
       quantile_cont(v, 0.25)::DOUBLE AS p25, quantile_cont(v, 0.5)::DOUBLE AS p50,
       quantile_cont(v, 0.75)::DOUBLE AS p75, max(v)::DOUBLE AS max
FROM x
"""

COLUMN_RANGE = """
SELECT 'task_base' AS table_name, 'insert_time' AS column_name,
       strftime(min(insert_time), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(insert_time), '%Y-%m-%d %H:%M:%S') AS max_value
FROM task_base
UNION ALL SELECT 'worker_base', 'hire_timestamp', strftime(min(hire_timestamp), '%Y-%m-%d %H:%M:%S'),
       strftime(max(hire_timestamp), '%Y-%m-%d %H:%M:%S') FROM worker_base
UNION ALL SELECT 'worker_base', 'fire_timestamp', strftime(min(fire_timestamp), '%Y-%m-%d %H:%M:%S'),
       strftime(max(fire_timestamp), '%Y-%m-%d %H:%M:%S') FROM worker_base
UNION ALL SELECT 'dim_dates', 'date', strftime(min(date), '%Y-%m-%d'), strftime(max(date), '%Y-%m-%d') FROM dim_dates
"""

BATCH_SHARE = """
SELECT count(*) FILTER (WHERE task_submission_count > 1) AS batch_tasks, count(*) AS total_tasks,
       round(100.0 * count(*) FILTER (WHERE task_submission_count > 1) / NULLIF(count(*), 0), 1)::DOUBLE AS batch_pct
FROM task_base
"""

REHIRE_SHARE = """
WITH w AS (SELECT id, count(DISTINCT ix0) AS n FROM worker_base WHERE id IS NOT NULL GROUP BY id)
SELECT count(*) AS workers, count(*) FILTER (WHERE n > 1) AS rehired_workers,
       round(100.0 * count(*) FILTER (WHERE n > 1) / NULLIF(count(*), 0), 1)::DOUBLE AS rehired_pct
FROM w
"""

ACTIVE_SHARE = """
WITH ranked AS (
  SELECT id, fire_reason,
         row_number() OVER (PARTITION BY id ORDER BY ix0 DESC NULLS LAST, hire_timestamp DESC NULLS LAST,
                            fire_reason DESC NULLS LAST) AS rn
  FROM worker_base WHERE id IS NOT NULL
)
SELECT count(*) AS workers, count(*) FILTER (WHERE fire_reason IS NULL) AS active_workers,
       round(100.0 * count(*) FILTER (WHERE fire_reason IS NULL) / NULLIF(count(*), 0), 1)::DOUBLE AS active_pct
FROM ranked WHERE rn = 1
"""

SUBMITTED_COVERAGE = """
WITH s AS (SELECT count(DISTINCT id) AS submitted_ids FROM task_event_raw WHERE type = 'SUBMITTED'),
     t AS (SELECT count(DISTINCT id) AS task_ids FROM task_base)
SELECT submitted_ids, task_ids, round(100.0 * submitted_ids / NULLIF(task_ids, 0), 1)::DOUBLE AS coverage_pct FROM s, t
"""

ORDERED_HISTOGRAM = """
SELECT task_submission_count AS value, count(*) AS count FROM task_base
WHERE task_submission_count IS NOT NULL GROUP BY 1 ORDER BY 1
"""

SORTED_DISTINCT = """
SELECT DISTINCT id FROM task_event_raw WHERE id IS NOT NULL ORDER BY id
"""

SAMPLE_VALUES = """
SELECT CAST(row_number() OVER (ORDER BY insert_time ASC NULLS LAST, id ASC NULLS LAST) AS INTEGER) AS rank,
       id, insert_time
FROM task_base ORDER BY insert_time ASC NULLS LAST, id ASC NULLS LAST LIMIT 5
"""

SAMPLE_DISTINCT = """
WITH f AS (
  SELECT estimated_task_time AS value, min(insert_time) AS first_seen FROM task_base
  WHERE task_submission_count > 1 AND estimated_task_time IS NOT NULL AND NOT isnan(estimated_task_time)
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY first_seen ASC NULLS LAST, value ASC) AS INTEGER) AS rank, value, first_seen
FROM f ORDER BY first_seen ASC NULLS LAST, value ASC LIMIT 5
"""

TASK_EVENT_OVERLAP = """
WITH t AS (SELECT DISTINCT id FROM task_base WHERE id IS NOT NULL),
     e AS (SELECT DISTINCT id FROM task_event_raw WHERE id IS NOT NULL)
SELECT (SELECT count(*) FROM t) AS task_ids, (SELECT count(*) FROM e) AS event_ids,
       (SELECT count(*) FROM t WHERE id NOT IN (SELECT id FROM e)) AS tasks_without_events,
       (SELECT count(*) FROM e WHERE id NOT IN (SELECT id FROM t)) AS events_without_task
"""

TASK_WORKER_OVERLAP = """
WITH t AS (SELECT DISTINCT user_id AS id FROM task_base WHERE user_id IS NOT NULL),
     w AS (SELECT DISTINCT id FROM worker_base WHERE id IS NOT NULL)
SELECT (SELECT count(*) FROM t) AS task_worker_ids, (SELECT count(*) FROM w) AS worker_ids,
       (SELECT count(*) FROM t WHERE id NOT IN (SELECT id FROM w)) AS only_in_tasks,
       (SELECT count(*) FROM w WHERE id NOT IN (SELECT id FROM t)) AS only_in_workers
"""

CHECK_FIRST_EVENT = """
SELECT count(*) AS first_rows,
       count(*) FILTER (WHERE type IS NULL OR type <> 'ACQUIRED') AS other_rows,
       count(*) FILTER (WHERE type IS NULL OR type <> 'ACQUIRED') = 0 AS passed
FROM task_event_raw WHERE ix0 = 0
"""

CHECK_ID_TRUNCATION = """
SELECT count(DISTINCT id) AS distinct_ids, count(*) AS row_count,
       count(DISTINCT id) * 10 < count(*) AS warning
FROM task_event_raw
"""

CHECK_NULL_ALIGNMENT = """
SELECT count(*) FILTER (WHERE fire_timestamp IS NULL AND fire_reason IS NULL) AS both_null,
       count(*) FILTER (WHERE fire_timestamp IS NOT NULL AND fire_reason IS NOT NULL) AS both_present,
       count(*) FILTER (WHERE (fire_timestamp IS NULL) <> (fire_reason IS NULL)) AS mismatched
FROM worker_base
"""

CHECK_UNIQUE = """
SELECT id AS task_id, count(*) AS rows FROM task_base WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

CHECK_NOT_NULL = """
SELECT 'task_id' AS null_column, id AS task_id, user_id AS worker_id, item_id, insert_time FROM task_base WHERE id IS NULL
UNION ALL
SELECT 'worker_id', id, user_id, item_id, insert_time FROM task_base WHERE user_id IS NULL
"""

CHECK_RELATIONSHIP = DIM_CTES + """
SELECT id AS task_id, user_id AS worker_id, insert_time FROM task_base
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT worker_id FROM dim_workers)
"""

CHECK_ACCEPTED_VALUES = DIM_CTES + """
SELECT 'worker_status' AS check_name, worker_status AS value, count(*) AS rows FROM dim_workers
WHERE worker_status IS NOT NULL AND worker_status NOT IN ('active', 'inactive') GROUP BY worker_status
UNION ALL
SELECT 'event_type', type, count(*) FROM task_event_raw
WHERE type IS NOT NULL AND type NOT IN ('ACQUIRED', 'SUBMITTED', 'PROJECT_REGISTRATION', 'RESULTS_RELEASED')
GROUP BY type
"""

CHECK_HIRE_BEFORE_FIRE = """
SELECT id AS worker_id, ix0 AS employment_cycle, hire_timestamp, fire_timestamp, fire_reason FROM worker_base
WHERE fire_reason IS NOT NULL AND fire_timestamp IS NOT NULL AND hire_timestamp >= fire_timestamp
"""

CHECK_NO_ORPHAN_EVENTS = """
SELECT id AS task_id, ix0 AS event_sequence, type AS event_type, "timestamp" AS event_timestamp
FROM task_event_raw e
WHERE id IS NULL OR NOT EXISTS (SELECT 1 FROM task_base t WHERE t.id = e.id)
"""

CHECK_NO_NEGATIVE_DURATIONS = FACT_CTES + """
SELECT task_id, acquired_at, submitted_at, time_to_submit_minutes FROM fct_tasks WHERE time_to_submit_minutes < 0
"""

CHECK_GRAIN = """
SELECT 'task_base' AS table_name, 'id' AS key_columns, count(DISTINCT id) AS distinct_keys, count(*) AS row_count,
       count(DISTINCT id) = count(*) AS passed FROM task_base
UNION ALL
SELECT 'task_event_raw', 'id, ix0, type',
       count(DISTINCT (id, ix0, type)) FILTER (WHERE id IS NOT NULL AND ix0 IS NOT NULL AND type IS NOT NULL),
       count(*),
       count(DISTINCT (id, ix0, type)) FILTER (WHERE id IS NOT NULL AND ix0 IS NOT NULL AND type IS NOT NULL) = count(*)
FROM task_event_raw
UNION ALL
SELECT 'worker_base', 'id, ix0',
       count(DISTINCT (id, ix0)) FILTER (WHERE id IS NOT NULL AND ix0 IS NOT NULL), count(*),
       count(DISTINCT (id, ix0)) FILTER (WHERE id IS NOT NULL AND ix0 IS NOT NULL) = count(*)
FROM worker_base
UNION ALL
SELECT 'dim_dates', 'date', count(DISTINCT date), count(*), count(DISTINCT date) = count(*) FROM dim_dates
"""

CHECK_TIMESTAMP_FORMAT = f"""
WITH c AS (
  SELECT CASE WHEN "timestamp" IS NULL THEN 'null'
              WHEN {is_datetime('"timestamp"')} THEN 'datetime'
              WHEN {is_time_only('"timestamp"')} THEN 'time_only'
              ELSE 'invalid' END AS format
  FROM task_event_raw
),
f AS (SELECT * FROM (VALUES ('datetime'), ('time_only'), ('invalid'), ('null')) v(format))
SELECT f.format, count(c.format) AS rows FROM f LEFT JOIN c ON f.format = c.format GROUP BY f.format
"""

MONITOR_ROW_COUNTS = """
WITH daily AS (
  SELECT CAST(insert_time AS DATE) AS day, count(*) AS rows FROM task_base WHERE insert_time IS NOT NULL GROUP BY 1
),
spine AS (
  SELECT CAST(d AS DATE) AS day FROM (SELECT min(day) AS lo, max(day) AS hi FROM daily),
       generate_series(lo, hi, INTERVAL 1 DAY) g(d)
),
j AS (SELECT s.day, CAST(coalesce(d.rows, 0) AS BIGINT) AS rows FROM spine s LEFT JOIN daily d ON s.day = d.day),
w AS (
  SELECT day, rows,
         CASE WHEN count(*) OVER win = 7 THEN avg(rows) OVER win END AS trailing_avg
  FROM j WINDOW win AS (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT day, rows, trailing_avg::DOUBLE AS trailing_avg,
       coalesce(trailing_avg IS NOT NULL AND abs(rows - trailing_avg) > 0.3 * trailing_avg, false) AS anomaly
FROM w ORDER BY day
"""

MONITOR_NULL_RATES = FACT_CTES + """,
n AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE acquired_at IS NULL) AS a,
         count(*) FILTER (WHERE submitted_at IS NULL) AS s,
         count(*) FILTER (WHERE time_to_submit_minutes IS NULL) AS m,
         count(*) FILTER (WHERE project_id IS NULL) AS p
  FROM fct_tasks
),
l AS (
  SELECT 'acquired_at' AS column_name, a AS null_rows, total FROM n
  UNION ALL SELECT 'submitted_at', s, total FROM n
  UNION ALL SELECT 'time_to_submit_minutes', m, total FROM n
  UNION ALL SELECT 'project_id', p, total FROM n
)
SELECT column_name, null_rows, CAST(null_rows AS DOUBLE) / NULLIF(total, 0) AS null_rate,
       coalesce(CAST(null_rows AS DOUBLE) / NULLIF(total, 0) > 0.5, false) AS alert
FROM l
"""

MONITOR_NEW_VALUES = """
SELECT type AS value, count(*) AS rows FROM task_event_raw
WHERE type IS NOT NULL AND type NOT IN ('ACQUIRED', 'SUBMITTED', 'PROJECT_REGISTRATION', 'RESULTS_RELEASED')
GROUP BY type
"""

ID_INTEGRITY_GATE = """
WITH e AS (SELECT id, count(*) AS n FROM task_event_raw WHERE id IS NOT NULL GROUP BY id),
     t AS (SELECT DISTINCT id FROM task_base WHERE id IS NOT NULL),
     s AS (
       SELECT (SELECT count(*) FROM e) AS event_ids,
              (SELECT count(*) FROM task_event_raw) AS event_rows,
              (SELECT count(*) FROM e WHERE id IN (SELECT id FROM t)) AS matched_ids,
              (SELECT count(*) FROM e WHERE id NOT IN (SELECT id FROM t)) AS unmatched_ids,
              (SELECT max(n) FROM e) AS largest_id_rows
     )
SELECT event_ids, event_rows, event_ids * 10 < event_rows AS truncation_warning, matched_ids, unmatched_ids,
       largest_id_rows, NOT (event_ids * 10 < event_rows) AND matched_ids > 0 AS proceed
FROM s
"""

LIFECYCLE_PATTERNS = """
WITH per AS (
  SELECT id, count(*) AS n,
         count(*) FILTER (WHERE ix0 = 0 AND type = 'ACQUIRED') AS a0,
         count(*) FILTER (WHERE ix0 = 1 AND type = 'SUBMITTED') AS s1,
         count(*) FILTER (WHERE ix0 = 1 AND type = 'PROJECT_REGISTRATION') AS p1,
         count(*) FILTER (WHERE ix0 = 2 AND type = 'SUBMITTED') AS s2,
         count(*) FILTER (WHERE ix0 = 2 AND type = 'RESULTS_RELEASED') AS r2
  FROM task_event_raw WHERE id IS NOT NULL GROUP BY id
),
lab AS (
  SELECT CASE WHEN n = 2 AND a0 = 1 AND s1 = 1 THEN 'simple'
              WHEN n = 3 AND a0 = 1 AND p1 = 1 AND s2 = 1 THEN 'complex'
              WHEN n = 3 AND a0 = 1 AND s1 = 1 AND s2 = 1 THEN 'resubmit'
              WHEN n = 3 AND a0 = 1 AND s1 = 1 AND r2 = 1 THEN 'reviewed'
              ELSE 'other' END AS pattern
  FROM per
),
names AS (SELECT * FROM (VALUES ('simple'), ('complex'), ('resubmit'), ('reviewed'), ('other')) v(pattern))
SELECT names.pattern, count(lab.pattern) AS tasks FROM names LEFT JOIN lab ON names.pattern = lab.pattern
GROUP BY names.pattern
"""

STAGE_FUNNEL = FACT_CTES + """,
c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE acquired_at IS NOT NULL) AS acquired,
         count(*) FILTER (WHERE has_project_registration) AS registered,
         count(*) FILTER (WHERE is_submitted) AS submitted,
         count(*) FILTER (WHERE is_resubmitted) AS resubmitted,
         count(*) FILTER (WHERE has_results_released) AS results_released
  FROM fct_tasks
),
l AS (
  SELECT 'acquired' AS stage, acquired AS tasks, total FROM c
  UNION ALL SELECT 'registered', registered, total FROM c
  UNION ALL SELECT 'submitted', submitted, total FROM c
  UNION ALL SELECT 'resubmitted', resubmitted, total FROM c
  UNION ALL SELECT 'results_released', results_released, total FROM c
)
SELECT stage, tasks, CAST(tasks AS DOUBLE) / NULLIF(total, 0) AS share FROM l
"""

TRANSITION_TIMES = EVENT_FACT_CTES + """
SELECT prev_event_type, event_type, count(*) AS transitions,
       avg(minutes_since_prev_event)::DOUBLE AS mean_minutes,
       quantile_cont(minutes_since_prev_event, 0.5)::DOUBLE AS median_minutes,
       max(minutes_since_prev_event) AS max_minutes
FROM fct_task_events WHERE prev_event_type IS NOT NULL GROUP BY prev_event_type, event_type
"""

PROJECT_REGISTRATIONS = EVENT_FACT_CTES + """
SELECT project_id, count(*) AS registrations, count(DISTINCT task_id) AS tasks,
       avg(minutes_since_prev_event)::DOUBLE AS mean_gap_minutes
FROM fct_task_events WHERE event_type = 'PROJECT_REGISTRATION' GROUP BY project_id
"""

STUCK_TASKS = FACT_CTES + """
SELECT task_id, worker_id, item_id, insert_time, acquired_at,
       date_diff('minute', insert_time, TIMESTAMP '2026-01-08 00:00:00') AS age_minutes
FROM fct_tasks
WHERE acquired_at IS NOT NULL AND NOT is_submitted AND insert_time <= TIMESTAMP '2026-01-01 00:00:00'
"""

MONITOR_FRESHNESS = f"""
WITH n AS (
  SELECT 'task_base' AS table_name, max(insert_time) AS newest FROM task_base
  UNION ALL
  SELECT 'task_event_raw', max(CASE WHEN {is_datetime('"timestamp"')}
                                    THEN strptime("timestamp", '%Y-%m-%d %H:%M:%S') END) FROM task_event_raw
  UNION ALL
  SELECT 'worker_base', max(hire_timestamp) FROM worker_base
)
SELECT table_name, newest, date_diff('minute', newest, TIMESTAMP '2026-01-08 00:00:00') AS age_minutes,
       newest IS NULL OR date_diff('minute', newest, TIMESTAMP '2026-01-08 00:00:00') > 1440 AS stale
FROM n
"""

CALENDAR_ANCHOR = """
SELECT min(date) AS date FROM dim_dates WHERE age_days = 0 HAVING min(date) IS NOT NULL
"""


#: Staged models, both facts' inputs and the worker dimension in one WITH.
MART_CTES = f"""WITH stg_tasks AS ({STG_TASKS}),
stg_task_events AS ({STG_TASK_EVENTS}),
stg_workers AS ({STG_WORKERS}),
{_FCT_TASKS_BODY},
{_DIM_WORKERS_BODY}
"""

QUALITY_TEST_SUITE = MART_CTES + """,
r(test_name, failures) AS (
  SELECT 'unique_fct_tasks_task_id',
         (SELECT count(*) FROM (SELECT task_id FROM fct_tasks WHERE task_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'unique_dim_workers_worker_id',
         (SELECT count(*) FROM (SELECT worker_id FROM dim_workers WHERE worker_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'not_null_fct_tasks_task_id', (SELECT count(*) FROM fct_tasks WHERE task_id IS NULL)
  UNION ALL SELECT 'not_null_fct_tasks_worker_id', (SELECT count(*) FROM fct_tasks WHERE worker_id IS NULL)
  UNION ALL SELECT 'not_null_dim_workers_worker_id', (SELECT count(*) FROM dim_workers WHERE worker_id IS NULL)
  UNION ALL SELECT 'relationships_fct_tasks_worker_id',
         (SELECT count(*) FROM fct_tasks f WHERE worker_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM dim_workers d WHERE d.worker_id = f.worker_id))
  UNION ALL SELECT 'accepted_values_dim_workers_worker_status',
         (SELECT count(*) FROM dim_workers WHERE worker_status IS NOT NULL AND worker_status NOT IN ('active', 'inactive'))
  UNION ALL SELECT 'assert_hire_before_fire',
         (SELECT count(*) FROM stg_workers WHERE fire_reason IS NOT NULL AND fire_timestamp IS NOT NULL
            AND hire_timestamp >= fire_timestamp)
  UNION ALL SELECT 'assert_no_orphan_events',
         (SELECT count(*) FROM stg_task_events e WHERE task_id IS NULL
            OR NOT EXISTS (SELECT 1 FROM fct_tasks f WHERE f.task_id = e.task_id))
  UNION ALL SELECT 'assert_no_negative_durations', (SELECT count(*) FROM fct_tasks WHERE time_to_submit_minutes < 0)
)
SELECT test_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""

BUILD_ALL_MARTS = DIM_CTES + """
SELECT 'stg_tasks' AS model, (SELECT count(*) FROM task_base) AS rows
UNION ALL SELECT 'stg_task_events', (SELECT count(*) FROM task_event_raw)
UNION ALL SELECT 'stg_workers', (SELECT count(*) FROM worker_base)
UNION ALL SELECT 'fct_tasks', (SELECT count(*) FROM task_base)
UNION ALL SELECT 'fct_task_events', (SELECT count(*) FROM task_event_raw)
UNION ALL SELECT 'dim_workers', (SELECT count(*) FROM dim_workers)
"""

WORKER_TASK_OUTPUT = MART_CTES + """,
tagged AS (
  SELECT f.task_id, f.worker_id, f.is_submitted,
         CAST(date_trunc('week', f.task_date) AS DATE) AS week_start,
         CASE WHEN EXISTS (
           SELECT 1 FROM stg_workers w
           WHERE w.worker_id = f.worker_id AND w.hire_timestamp <= f.insert_time
             AND (w.fire_timestamp IS NULL OR f.insert_time < w.fire_timestamp)
         ) THEN 'employed' ELSE 'not_employed' END AS employment_status
  FROM fct_tasks f
),
cur AS (
  SELECT worker_id, CASE WHEN bool_or(worker_status = 'active') THEN 'active' ELSE 'inactive' END AS current_status
  FROM dim_workers GROUP BY worker_id
)
SELECT t.worker_id, t.week_start, t.employment_status, c.current_status,
       count(DISTINCT t.task_id) AS tasks_created,
       count(DISTINCT CASE WHEN t.is_submitted THEN t.task_id END) AS tasks_submitted
FROM tagged t LEFT JOIN cur c ON t.worker_id = c.worker_id
GROUP BY t.worker_id, t.week_start, t.employment_status, c.current_status
"""

HIRE_COHORT_RETENTION = f"""WITH stg_workers AS ({STG_WORKERS}),
a AS (SELECT CAST(min(date) AS TIMESTAMP) AS t FROM dim_dates WHERE age_days = 0),
hz(horizon_days) AS (VALUES (30), (60), (90)),
c AS (
  SELECT strftime(hire_timestamp, '%Y-%m') AS hire_month, hire_timestamp AS h, fire_timestamp AS f,
         NOT (fire_reason IS NOT NULL AND fire_timestamp IS NULL) AS known_end
  FROM stg_workers WHERE hire_timestamp IS NOT NULL
)
SELECT c.hire_month, hz.horizon_days,
       count(*) FILTER (WHERE c.known_end AND c.h + to_days(hz.horizon_days) <= a.t) AS cycles_matured,
       count(*) FILTER (WHERE c.known_end AND c.h + to_days(hz.horizon_days) <= a.t
                          AND (c.f IS NULL OR c.f > c.h + to_days(hz.horizon_days))) AS cycles_retained,
       CAST(count(*) FILTER (WHERE c.known_end AND c.h + to_days(hz.horizon_days) <= a.t
                          AND (c.f IS NULL OR c.f > c.h + to_days(hz.horizon_days))) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE c.known_end AND c.h + to_days(hz.horizon_days) <= a.t), 0) AS retention_rate
FROM c CROSS JOIN hz CROSS JOIN a
GROUP BY c.hire_month, hz.horizon_days
"""

DAILY_HEADCOUNT = f"""WITH stg_workers AS ({STG_WORKERS}),
c AS (
  SELECT CAST(hire_timestamp AS DATE) AS s, CAST(fire_timestamp AS DATE) AS e
  FROM stg_workers
  WHERE hire_timestamp IS NOT NULL
    AND NOT (fire_reason IS NOT NULL AND fire_timestamp IS NULL)
    AND (fire_timestamp IS NULL OR CAST(fire_timestamp AS DATE) > CAST(hire_timestamp AS DATE))
)
SELECT d.date,
       (SELECT count(*) FROM c WHERE c.s = d.date) AS hires,
       (SELECT count(*) FROM c WHERE c.e = d.date) AS ends,
       (SELECT count(*) FROM c WHERE c.s <= d.date AND (c.e IS NULL OR c.e > d.date)) AS running_cycles
FROM (SELECT DISTINCT date FROM dim_dates WHERE age_days >= 0) d
"""

EXAM_BATCH_OUTCOMES = f"""WITH stg_workers AS ({STG_WORKERS})
SELECT exam_batch_id,
       count(*) AS cycles,
       count(*) FILTER (WHERE fire_reason = 'FAILED_EXAM') AS failed_exam,
       CAST(count(*) FILTER (WHERE fire_reason = 'FAILED_EXAM') AS DOUBLE) / count(*) AS fail_rate,
       count(*) FILTER (WHERE fire_reason IS NULL) AS running_cycles,
       quantile_cont(date_diff('day', CAST(hire_timestamp AS DATE), CAST(fire_timestamp AS DATE)), 0.5)
         FILTER (WHERE fire_reason = 'FAILED_EXAM') AS median_days_to_fail
FROM stg_workers
GROUP BY exam_batch_id
"""

FIRST_TASK_RAMP = f"""WITH stg_workers AS ({STG_WORKERS}),
stg_tasks AS ({STG_TASKS}),
cycles AS (
  SELECT row_number() OVER () AS cycle_row, worker_id, hire_timestamp, fire_timestamp
  FROM stg_workers
  WHERE worker_id IS NOT NULL AND hire_timestamp IS NOT NULL
),
firsts AS (
  SELECT c.cycle_row, c.hire_timestamp, min(t.insert_time) AS first_task
  FROM cycles c
  LEFT JOIN stg_tasks t
    ON t.worker_id = c.worker_id
   AND t.insert_time >= c.hire_timestamp
   AND (c.fire_timestamp IS NULL OR t.insert_time < c.fire_timestamp)
  GROUP BY c.cycle_row, c.hire_timestamp
)
SELECT strftime(hire_timestamp, '%Y-%m') AS hire_month,
       count(*) AS cycles,
       count(first_task) AS cycles_with_task,
       CAST(count(first_task) AS DOUBLE) / count(*) AS task_start_rate,
       quantile_cont(date_diff('day', CAST(hire_timestamp AS DATE), CAST(first_task AS DATE)), 0.5)
         AS median_days_to_first_task
FROM firsts
GROUP BY 1
"""

#: Each event with the day its clock time falls on, counted from the last recorded day or the task's creation.
RESTORED_EVENTS_CTES = f"""
created AS (SELECT id, min(insert_time) AS created FROM task_base WHERE id IS NOT NULL GROUP BY id),
told AS (
  SELECT e.id, e.ix0, e.type, e."timestamp" AS txt, c.created,
         CASE WHEN {is_datetime('e."timestamp"')} THEN 'recorded'
              WHEN {is_time_only('e."timestamp"')} AND c.created IS NOT NULL THEN 'restored'
              ELSE 'unknown' END AS origin
  FROM task_event_raw e LEFT JOIN created c ON e.id = c.id
),
timed AS (
  SELECT *, TRY_CAST(right(txt, 8) AS TIME) AS clock,
         CASE WHEN origin = 'recorded' THEN CAST(left(txt, 10) AS DATE) END AS told_day
  FROM told WHERE origin <> 'unknown'
),
steps AS (
  SELECT *, CAST(origin = 'restored'
                 AND clock < coalesce(lag(clock) OVER (PARTITION BY id ORDER BY ix0 NULLS FIRST, txt), CAST(created AS TIME)) AS INTEGER) AS step
  FROM timed
),
stretches AS (
  SELECT *, count(told_day) OVER (PARTITION BY id ORDER BY ix0 NULLS FIRST, txt) AS stretch FROM steps
),
restored_events AS (
  SELECT id AS task_id, ix0 AS event_sequence, type AS event_type, txt AS event_timestamp,
         CASE WHEN origin = 'recorded' THEN CAST(txt AS TIMESTAMP)
              ELSE coalesce(max(told_day) OVER (PARTITION BY id, stretch), CAST(created AS DATE))
                   + CAST(sum(step) OVER (PARTITION BY id, stretch ORDER BY ix0 NULLS FIRST, txt) AS INTEGER)
                   + clock END AS event_at,
         origin
  FROM stretches
  UNION ALL
  SELECT id, ix0, type, txt, NULL, origin FROM told WHERE origin = 'unknown'
)
"""

RESTORE_EVENT_DATES = f"WITH {RESTORED_EVENTS_CTES} SELECT * FROM restored_events"

WORKER_PACE = FACT_CTES + """,
paced AS (
  SELECT worker_id, time_to_submit_minutes / estimated_task_time AS r FROM fct_tasks
  WHERE is_submitted AND NOT is_batch_task AND time_to_submit_minutes > 0
    AND worker_id IS NOT NULL AND isfinite(estimated_task_time) AND estimated_task_time > 0
)
SELECT worker_id, count(*) AS tasks, quantile_cont(r, 0.5) AS median_ratio,
       count(*) FILTER (WHERE r > 1) / CAST(count(*) AS DOUBLE) AS over_estimate_share,
       quantile_cont(r, 0.5) / (SELECT quantile_cont(r, 0.5) FROM paced) AS relative_pace
FROM paced GROUP BY worker_id
"""

SUBMISSION_MATURITY = f"""WITH {RESTORED_EVENTS_CTES},
first_submissions AS (
  SELECT task_id, min(event_at) AS first_at FROM restored_events WHERE event_type = 'SUBMITTED' GROUP BY task_id
),
due AS (
  SELECT CAST(date_trunc('week', t.insert_time) AS DATE) AS week_start, h.minutes AS horizon_minutes, f.first_at,
         t.insert_time + to_minutes(h.minutes) AS due
  FROM task_base t CROSS JOIN (VALUES (5), (15), (60), (1440)) h(minutes)
  LEFT JOIN first_submissions f ON f.task_id = t.id
  WHERE t.id IS NOT NULL AND t.insert_time IS NOT NULL AND NOT coalesce(t.task_submission_count > 1, false)
)
SELECT week_start, horizon_minutes, count(*) AS matured, count(*) FILTER (WHERE first_at <= due) AS submitted,
       count(*) FILTER (WHERE first_at <= due) / CAST(count(*) AS DOUBLE) AS share
FROM due WHERE due <= TIMESTAMP '2026-01-08 00:00:00' GROUP BY ALL
"""

TRACE_SUBMITTED_COUNT = f"""WITH reported AS ({TASKS_SUBMITTED}),
e1 AS (SELECT * FROM task_event_raw WHERE upper(trim(type, ' ')) = 'SUBMITTED'),
e2 AS (SELECT * FROM e1 WHERE type = 'SUBMITTED'),
e3 AS (SELECT * FROM e2 WHERE "timestamp" IS NOT NULL),
e4 AS (SELECT * FROM e3 WHERE id IN (SELECT id FROM task_base WHERE id IS NOT NULL)),
e5 AS (SELECT * FROM e4 WHERE id IN (
  SELECT id FROM task_base WHERE id IS NOT NULL AND CAST(insert_time AS DATE) IN (SELECT date FROM dim_dates))),
steps AS (
  SELECT 1 AS step, 'named' AS stage, count(*) AS event_rows, count(DISTINCT id) AS tasks FROM e1
  UNION ALL SELECT 2, 'typed', count(*), count(DISTINCT id) FROM e2
  UNION ALL SELECT 3, 'timed', count(*), count(DISTINCT id) FROM e3
  UNION ALL SELECT 4, 'matched', count(*), count(DISTINCT id) FROM e4
  UNION ALL SELECT 5, 'in_calendar', count(*), count(DISTINCT id) FROM e5
  UNION ALL SELECT 6, 'reported', (SELECT count(*) FROM e5), coalesce(CAST(sum(total_tasks_submitted) AS BIGINT), 0) FROM reported
)
SELECT step, stage, event_rows, coalesce(lag(event_rows) OVER (ORDER BY step) - event_rows, 0) AS lost_rows, tasks FROM steps
"""

REHIRE_OUTCOMES = """WITH cycles AS (
  SELECT id, ix0, min(hire_timestamp) AS hired, max(fire_timestamp) AS fired, max(fire_reason) AS reason
  FROM worker_base WHERE id IS NOT NULL AND ix0 IS NOT NULL GROUP BY id, ix0
),
linked AS (
  SELECT c.*, n.ix0 IS NOT NULL AS rehired, n.hired AS next_hired, n.reason AS next_reason
  FROM cycles c LEFT JOIN cycles n
    ON n.id = c.id AND n.ix0 = (SELECT min(m.ix0) FROM cycles m WHERE m.id = c.id AND m.ix0 > c.ix0)
  WHERE c.reason IS NOT NULL
)
SELECT CASE WHEN reason IN ('FAILED_EXAM', 'FIRED', 'QUIT', 'UNKNOWN') THEN lower(reason) ELSE 'other' END AS termination_category,
       count(*) AS ended, count(*) FILTER (WHERE rehired) AS rehired,
       count(*) FILTER (WHERE rehired) / CAST(count(*) AS DOUBLE) AS rehired_share,
       CAST(quantile_cont(date_diff('day', CAST(fired AS DATE), CAST(next_hired AS DATE)), 0.5) AS DOUBLE) AS median_days_to_rehire,
       count(*) FILTER (WHERE next_reason = 'FAILED_EXAM') AS failed_next
FROM linked GROUP BY 1
"""

REBUILD_CALENDAR = """WITH given AS (
  SELECT min(date) AS a, max(date) AS b, min(date) FILTER (WHERE age_days = 0) AS t FROM dim_dates
),
days AS (SELECT CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d, t FROM given WHERE t IS NOT NULL)
SELECT d AS date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       CAST(weekofyear(d) AS INTEGER) AS week, CAST(isodow(d) AS INTEGER) AS day_of_week, CAST(day(d) AS INTEGER) AS day_of_month,
       dayname(d) AS day_name, isodow(d) > 5 AS is_weekend, strftime(d, '%Y-%m') AS billing_month, strftime(d, '%Y-%m') AS year_month,
       d BETWEEN date_trunc('year', t) AND t AS is_ytd, d BETWEEN date_trunc('quarter', t) AND t AS is_qtd,
       CAST(date_diff('day', d, t) AS INTEGER) AS age_days
FROM days
"""

WORKER_STATUS_HISTORY = """WITH cycles AS (
  SELECT id, ix0, min(hire_timestamp) AS hired, max(fire_timestamp) AS fired, max(fire_reason) AS reason
  FROM worker_base WHERE id IS NOT NULL AND ix0 IS NOT NULL AND hire_timestamp IS NOT NULL GROUP BY id, ix0
),
moments AS (
  SELECT id, hired AS moment FROM cycles
  UNION SELECT id, fired FROM cycles WHERE reason IS NOT NULL AND fired > hired
),
current AS (
  SELECT m.id, m.moment, max(c.ix0) AS ix0 FROM moments m JOIN cycles c ON c.id = m.id AND c.hired <= m.moment GROUP BY m.id, m.moment
),
states AS (
  SELECT u.id, u.ix0, u.moment, CASE WHEN c.reason IS NULL OR c.fired > u.moment THEN 'active' ELSE 'inactive' END AS status, c.reason
  FROM current u JOIN cycles c ON c.id = u.id AND c.ix0 = u.ix0
),
periods AS (
  SELECT id, ix0, status, reason, min(moment) AS valid_from FROM states GROUP BY id, ix0, status, reason
)
SELECT id AS worker_id, ix0 AS employment_cycle, status AS worker_status,
       CASE WHEN status = 'active' THEN 'active'
            WHEN reason IN ('FAILED_EXAM', 'FIRED', 'QUIT', 'UNKNOWN') THEN lower(reason) ELSE 'other' END AS termination_category,
       valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to
FROM periods
"""

QUARANTINE_SOURCES = f"""WITH w AS (
  SELECT id, ix0, CASE WHEN id IS NULL OR ix0 IS NULL THEN 'missing_key'
                       WHEN fire_reason IS NOT NULL AND hire_timestamp >= fire_timestamp THEN 'fire_not_after_hire' END AS reason
  FROM worker_base
),
minutes AS (SELECT DISTINCT task_id FROM ({BUILD_FCT_TASKS}) WHERE time_to_submit_minutes < 0),
t AS (
  SELECT id, CASE WHEN id IS NULL OR user_id IS NULL THEN 'missing_key'
                  WHEN user_id NOT IN (SELECT id FROM w WHERE reason IS NULL) THEN 'unknown_worker'
                  WHEN id IN (SELECT task_id FROM minutes WHERE task_id IS NOT NULL) THEN 'negative_duration' END AS reason
  FROM task_base
)
SELECT 'worker_base' AS table_name, id, reason, count(*) AS rows FROM w WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'worker_base', id, 'repeated', CAST(sum(n - 1) AS BIGINT) FROM (SELECT id, ix0, count(*) AS n FROM w WHERE reason IS NULL GROUP BY ALL)
  GROUP BY id HAVING sum(n - 1) > 0
UNION ALL SELECT 'task_base', id, reason, count(*) FROM t WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'task_base', id, 'repeated', count(*) - 1 FROM t WHERE reason IS NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'task_event_raw', id, 'orphan', count(*) FROM task_event_raw
  WHERE id IS NULL OR id NOT IN (SELECT id FROM t WHERE reason IS NULL) GROUP BY id
"""
