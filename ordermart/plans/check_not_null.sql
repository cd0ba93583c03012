-- Staged order rows missing a required value, one row per missing value.
WITH stg_orders AS (
    SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderstatus AS order_status,
           o_totalprice AS order_total_price, o_orderdate AS order_date, o_orderpriority AS order_priority,
           o_clerk AS clerk, o_shippriority AS ship_priority, o_comment AS order_comment, loaded_at
    FROM order_headers
)
SELECT order_id, loaded_at, 'order_id' AS column_name FROM stg_orders WHERE order_id IS NULL
UNION ALL SELECT order_id, loaded_at, 'customer_id' FROM stg_orders WHERE customer_id IS NULL
UNION ALL SELECT order_id, loaded_at, 'order_status' FROM stg_orders WHERE order_status IS NULL
UNION ALL SELECT order_id, loaded_at, 'order_total_price' FROM stg_orders WHERE order_total_price IS NULL
UNION ALL SELECT order_id, loaded_at, 'order_date' FROM stg_orders WHERE order_date IS NULL
