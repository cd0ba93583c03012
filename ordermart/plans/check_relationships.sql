-- Orders with an unknown customer and lines with an unknown order.
WITH stg_orders AS (
    SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderstatus AS order_status,
           o_totalprice AS order_total_price, o_orderdate AS order_date, o_orderpriority AS order_priority,
           o_clerk AS clerk, o_shippriority AS ship_priority, o_comment AS order_comment, loaded_at
    FROM order_headers
),
stg_lineitems AS (
    SELECT l_orderkey AS order_id, l_partkey AS part_id, l_suppkey AS supplier_id, l_linenumber AS line_number,
           l_quantity AS quantity, l_extendedprice AS gross_amount, l_discount AS discount_rate, l_tax AS tax_rate,
           CAST(round(l_extendedprice * (1 - l_discount), 2) AS DECIMAL(12, 2)) AS net_amount,
           CAST(round(l_extendedprice * (1 - l_discount) * (1 + l_tax), 2) AS DECIMAL(12, 2)) AS net_amount_with_tax,
           l_returnflag AS return_flag, l_linestatus AS line_status, l_shipdate AS ship_date,
           l_commitdate AS commit_date, l_receiptdate AS receipt_date,
           CAST(date_diff('day', l_shipdate, l_receiptdate) AS INTEGER) AS days_to_receive,
           CAST(date_diff('day', l_commitdate, l_receiptdate) AS INTEGER) AS days_late,
           l_shipinstruct AS ship_instructions, l_shipmode AS ship_mode, l_comment AS line_comment, loaded_at
    FROM order_lines
),
stg_customers AS (
    SELECT c_custkey AS customer_id, c_name AS customer_name, c_address AS customer_address, c_nationkey AS nation_id,
           c_phone AS phone, c_acctbal AS account_balance, c_mktsegment AS market_segment, c_comment AS customer_comment
    FROM customer_accounts
)
SELECT 'orders_to_customers' AS rule, o.order_id AS child_key, o.customer_id AS parent_key, o.loaded_at
FROM stg_orders o WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'lines_to_orders', l.order_id, l.order_id, l.loaded_at
FROM stg_lineitems l WHERE l.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = l.order_id)
