-- The newest log row of every scheduled run and stage, with its duration.
SELECT DISTINCT run_at, stage, status, failed_rules, started_at, ended_at,
       date_diff('microsecond', started_at, ended_at) / 1e6 AS run_seconds, error
FROM refresh_log
QUALIFY rank() OVER (PARTITION BY run_at, stage ORDER BY logged_at DESC) = 1
