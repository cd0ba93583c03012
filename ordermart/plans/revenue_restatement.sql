WITH months AS (
    SELECT DISTINCT date_trunc('month', o_orderdate)::DATE AS order_month,
           (date_trunc('month', o_orderdate) + INTERVAL 1 MONTH + INTERVAL 5 DAY)::TIMESTAMP AS close
    FROM order_headers
),
closed AS (
    SELECT order_month, count(*) AS n, sum(coalesce(price, 0)) AS revenue
    FROM (
        SELECT m.order_month, h.o_orderkey, arg_max(h.o_orderdate, h.loaded_at) AS day, max_by(coalesce(h.o_totalprice, 0), h.loaded_at) AS price
        FROM months m JOIN order_headers h ON h.loaded_at < m.close
        GROUP BY 1, 2
    )
    WHERE date_trunc('month', day) = order_month
    GROUP BY 1
),
latest AS (
    SELECT o_orderkey, date_trunc('month', arg_max(o_orderdate, loaded_at))::DATE AS order_month,
           max_by(coalesce(o_totalprice, 0), loaded_at) AS price, min(loaded_at) AS first_load
    FROM order_headers GROUP BY 1
),
present AS (
    SELECT l.order_month, count(*) AS n, sum(price) AS revenue, count(*) FILTER (first_load >= close) AS late
    FROM latest l JOIN months USING (order_month) GROUP BY 1
)
SELECT order_month, coalesce(c.n, 0) AS closed_orders, coalesce(c.revenue, 0)::DECIMAL(22, 2) AS closed_revenue,
       coalesce(p.n, 0) AS current_orders, coalesce(p.revenue, 0)::DECIMAL(22, 2) AS current_revenue, coalesce(late, 0) AS late_orders,
       (coalesce(p.revenue, 0) - coalesce(c.revenue, 0))::DECIMAL(22, 2) AS revenue_change,
       CASE WHEN c.revenue <> 0 THEN (coalesce(p.revenue, 0) - c.revenue)::DOUBLE / c.revenue::DOUBLE END AS change_share
FROM closed c FULL JOIN present p USING (order_month)
