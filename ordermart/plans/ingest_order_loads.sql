-- Each order's latest load, kept when it passes the staging rules.
WITH latest AS (
    SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY loaded_at DESC) = 1
)
SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderstatus AS order_status, o_totalprice AS order_total_price,
       o_orderdate AS order_date, o_orderpriority AS order_priority, o_clerk AS clerk, o_shippriority AS ship_priority,
       o_comment AS order_comment, loaded_at
FROM latest
WHERE o_custkey IS NOT NULL AND o_orderstatus IS NOT NULL AND o_totalprice IS NOT NULL AND o_orderdate IS NOT NULL
  AND o_orderstatus IN ('O', 'F', 'P')
