-- State of every tracked order now: each order's open version.
WITH updates AS (
    SELECT DISTINCT o_orderkey AS order_id, o_custkey AS customer_id, o_orderstatus AS order_status,
           o_totalprice AS order_total_price, o_orderdate AS order_date, o_orderpriority AS order_priority, extracted_at
    FROM order_updates
),
marked AS (
    SELECT *, row_number() OVER w AS pos, lag(order_status) OVER w AS prev_status, lag(order_total_price) OVER w AS prev_price
    FROM updates WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
),
starts AS (
    SELECT order_id, customer_id, order_status, order_total_price, order_date, order_priority, extracted_at AS valid_from
    FROM marked
    WHERE pos = 1 OR prev_status IS DISTINCT FROM order_status OR prev_price IS DISTINCT FROM order_total_price
),
history AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to
    FROM starts
)
SELECT order_id, customer_id, order_status, order_total_price, order_date, order_priority, valid_from
FROM history WHERE valid_to IS NULL
