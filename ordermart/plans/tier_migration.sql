-- Customers moving between revenue tiers from one year end to the next.
WITH stg_orders AS (
    SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderstatus AS order_status,
           o_totalprice AS order_total_price, o_orderdate AS order_date, o_orderpriority AS order_priority,
           o_clerk AS clerk, o_shippriority AS ship_priority, o_comment AS order_comment, loaded_at
    FROM order_headers
),
rows AS (SELECT * FROM stg_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
yearly AS (SELECT customer_id, year(order_date) AS year, sum(order_total_price) AS rev FROM rows GROUP BY ALL),
firsts AS (SELECT customer_id, min(year) AS first_year FROM yearly GROUP BY customer_id),
last_year AS (SELECT max(year(order_date)) AS y FROM rows),
years AS (SELECT f.customer_id, f.first_year, g.year FROM firsts f, last_year l,
          LATERAL (SELECT unnest(range(f.first_year, l.y + 1)) AS year) g),
cum AS (
    SELECT y.customer_id, y.first_year, y.year,
           sum(yr.rev) OVER (PARTITION BY y.customer_id ORDER BY y.year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM years y LEFT JOIN yearly yr ON yr.customer_id = y.customer_id AND yr.year = y.year
),
tiers AS (
    SELECT *, CASE WHEN cum >= 1000000 THEN 'Platinum' WHEN cum >= 500000 THEN 'Gold'
                   WHEN cum >= 100000 THEN 'Silver' ELSE 'Bronze' END AS to_tier FROM cum
)
SELECT CAST(year AS INTEGER) AS year, from_tier, to_tier, count(*) AS customers FROM (
    SELECT *, lag(to_tier) OVER (PARTITION BY customer_id ORDER BY year) AS from_tier FROM tiers
) WHERE year > first_year GROUP BY ALL
