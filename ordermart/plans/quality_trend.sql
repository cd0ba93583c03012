-- Rules whose failure rate rose over each of their last three usable runs.
WITH usable AS (
    SELECT DISTINCT model_name, column_name, test_name, run_at, failures, rows_checked
    FROM rule_results WHERE failures IS NOT NULL AND rows_checked IS NOT NULL AND rows_checked <> 0
),
rated AS (
    SELECT *, CAST(failures AS DOUBLE) / rows_checked AS rate,
           row_number() OVER (PARTITION BY model_name, column_name, test_name ORDER BY run_at DESC) AS recent
    FROM usable
),
marked AS (
    SELECT *, rate > lag(rate) OVER (PARTITION BY model_name, column_name, test_name ORDER BY run_at) AS rose FROM rated
)
SELECT model_name, column_name, test_name,
       max(run_at) AS last_run_at,
       max(rate) FILTER (WHERE recent = 1) AS last_rate,
       count(*) >= 4 AND count(*) FILTER (WHERE recent <= 3 AND rose) = 3 AS rising
FROM marked GROUP BY ALL
