-- Each month's orders and revenue from first-day orders and from repeats.
WITH stg_orders AS (
    SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderstatus AS order_status,
           o_totalprice AS order_total_price, o_orderdate AS order_date, o_orderpriority AS order_priority,
           o_clerk AS clerk, o_shippriority AS ship_priority, o_comment AS order_comment, loaded_at
    FROM order_headers
),
rows AS (SELECT * FROM stg_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
tagged AS (SELECT *, order_date = min(order_date) OVER (PARTITION BY customer_id) AS is_first FROM rows)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       count(*) FILTER (WHERE is_first) AS first_orders,
       count(*) FILTER (WHERE NOT is_first) AS repeat_orders,
       CAST(coalesce(sum(order_total_price) FILTER (WHERE is_first), 0) AS DECIMAL(22, 2)) AS first_revenue,
       CAST(coalesce(sum(order_total_price) FILTER (WHERE NOT is_first), 0) AS DECIMAL(22, 2)) AS repeat_revenue
FROM tagged GROUP BY 1
