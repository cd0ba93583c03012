-- Customers of each first-order-month cohort active in each later month.
WITH stg_orders AS (
    SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderstatus AS order_status,
           o_totalprice AS order_total_price, o_orderdate AS order_date, o_orderpriority AS order_priority,
           o_clerk AS clerk, o_shippriority AS ship_priority, o_comment AS order_comment, loaded_at
    FROM order_headers
),
active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM stg_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
counts AS (
    SELECT c.cohort_month,
           CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER) AS months_since,
           count(*) AS active_customers
    FROM active a JOIN cohorts c USING (customer_id) GROUP BY 1, 2
)
SELECT cohort_month, months_since, active_customers, cohort_size,
       CAST(CAST(sign((active_customers) * (cohort_size)) * ((2 * abs(active_customers) * 10000 + abs(cohort_size)) // (2 * abs(cohort_size))) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(10, 4)) AS retention
FROM counts JOIN sizes USING (cohort_month)
