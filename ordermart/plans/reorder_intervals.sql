-- Per customer, days between consecutive distinct order dates.
WITH stg_orders AS (
    SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderstatus AS order_status,
           o_totalprice AS order_total_price, o_orderdate AS order_date, o_orderpriority AS order_priority,
           o_clerk AS clerk, o_shippriority AS ship_priority, o_comment AS order_comment, loaded_at
    FROM order_headers
),
days AS (SELECT DISTINCT customer_id, order_date FROM stg_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
gaps AS (SELECT customer_id, date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap FROM days)
SELECT customer_id, count(*) AS order_days,
       CAST(CAST(sign((sum(gap)) * (count(gap))) * ((2 * abs(sum(gap)) * 100 + abs(count(gap))) // (2 * abs(count(gap)))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) AS mean_gap,
       CAST(min(gap) AS INTEGER) AS min_gap, CAST(max(gap) AS INTEGER) AS max_gap
FROM gaps GROUP BY customer_id HAVING count(*) >= 2
