-- Next three months of gross revenue per region and segment: the trailing twelve-month mean.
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
),
stg_nations AS (
    SELECT n_nationkey AS nation_id, n_name AS nation_name, n_regionkey AS region_id, n_comment AS nation_comment
    FROM geo_nations
),
stg_regions AS (
    SELECT r_regionkey AS region_id, r_name AS region_name, r_comment AS region_comment FROM geo_regions
),
rollup AS (
    SELECT order_id,
           count(*) AS line_item_count,
           CAST(sum(gross_amount) AS DECIMAL(22, 2)) AS total_gross_amount,
           CAST(sum(net_amount) AS DECIMAL(22, 2)) AS total_net_amount,
           CAST(sum(net_amount_with_tax) AS DECIMAL(22, 2)) AS total_net_amount_with_tax,
           min(ship_date) AS first_ship_date,
           max(ship_date) AS last_ship_date,
           count(*) FILTER (WHERE return_flag = 'R') AS returned_line_count,
           count(*) FILTER (WHERE days_late > 0) AS late_delivery_count
    FROM stg_lineitems
    GROUP BY order_id
),
orders_enriched AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_date, o.order_priority, o.order_total_price,
           c.customer_name, c.market_segment, c.account_balance AS customer_account_balance,
           n.nation_name, r.region_name,
           ro.line_item_count, ro.total_gross_amount, ro.total_net_amount, ro.total_net_amount_with_tax,
           ro.first_ship_date, ro.last_ship_date, ro.returned_line_count, ro.late_delivery_count,
           CAST(date_diff('day', o.order_date, ro.first_ship_date) AS INTEGER) AS days_to_first_shipment,
           CAST(CASE WHEN coalesce(ro.line_item_count, 0) = 0 THEN 0
                ELSE CAST(sign((ro.returned_line_count) * (ro.line_item_count)) * ((2 * abs(ro.returned_line_count) * 10000 + abs(ro.line_item_count)) // (2 * abs(ro.line_item_count))) AS DECIMAL(38, 0)) * 0.0001 END AS DECIMAL(10, 4)) AS return_rate
    FROM stg_orders o
    LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
    LEFT JOIN stg_nations n ON c.nation_id = n.nation_id
    LEFT JOIN stg_regions r ON n.region_id = r.region_id
    LEFT JOIN rollup ro ON o.order_id = ro.order_id
),
monthly_sums AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(year(order_date) AS INTEGER) AS order_year,
           market_segment, region_name, nation_name,
           count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_id) AS active_customers,
           sum(order_total_price) AS gross,
           CAST((sum(order_total_price)) * 100 AS HUGEINT) AS gross_cents,
           count(order_total_price) AS priced,
           sum(total_net_amount) AS net,
           sum(total_net_amount_with_tax) AS net_tax,
           CAST(sum(line_item_count) AS BIGINT) AS total_line_items,
           CAST(sum(returned_line_count) AS BIGINT) AS total_returns,
           CAST(sum(late_delivery_count) AS BIGINT) AS total_late_deliveries
    FROM orders_enriched
    GROUP BY ALL
),
monthly AS (
    SELECT order_month, order_year, market_segment, region_name, nation_name, order_count, active_customers,
           CAST(gross AS DECIMAL(22, 2)) AS gross_revenue,
           CAST(net AS DECIMAL(32, 2)) AS net_revenue,
           CAST(net_tax AS DECIMAL(32, 2)) AS net_revenue_with_tax,
           CAST(CASE WHEN priced = 0 THEN NULL ELSE CAST(sign((gross_cents) * (priced * 100)) * ((2 * abs(gross_cents) * 1000000 + abs(priced * 100)) // (2 * abs(priced * 100))) AS DECIMAL(38, 0)) * 0.000001 END AS DECIMAL(38, 6)) AS avg_order_value,
           total_line_items, total_returns,
           CAST(CASE WHEN coalesce(total_line_items, 0) = 0 THEN 0
                ELSE CAST(sign((total_returns) * (total_line_items)) * ((2 * abs(total_returns) * 10000 + abs(total_line_items)) // (2 * abs(total_line_items))) AS DECIMAL(38, 0)) * 0.0001 END AS DECIMAL(10, 4)) AS overall_return_rate,
           total_late_deliveries,
           CAST(CASE WHEN coalesce(total_line_items, 0) = 0 THEN 0
                ELSE CAST(sign((total_late_deliveries) * (total_line_items)) * ((2 * abs(total_late_deliveries) * 10000 + abs(total_line_items)) // (2 * abs(total_line_items))) AS DECIMAL(38, 0)) * 0.0001 END AS DECIMAL(10, 4)) AS late_delivery_rate
    FROM monthly_sums
),
series AS (
    SELECT region_name, market_segment, order_month, sum(gross_revenue) AS revenue FROM monthly GROUP BY ALL
),
last_month AS (SELECT max(order_month) AS m FROM series),
level AS (
    SELECT s.region_name, s.market_segment,
           CAST(coalesce(sum(s.revenue) FILTER (WHERE s.order_month >= CAST(l.m - INTERVAL 11 MONTH AS DATE)), 0) AS DECIMAL(32, 2)) AS recent
    FROM series s, last_month l GROUP BY ALL
)
SELECT region_name, market_segment, CAST(l.m + to_months(step) AS DATE) AS forecast_month, CAST(step AS INTEGER) AS months_ahead,
       CAST(CAST(sign((CAST((recent) * 100 AS HUGEINT)) * (1200)) * ((2 * abs(CAST((recent) * 100 AS HUGEINT)) * 100 + abs(1200)) // (2 * abs(1200))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(32, 2)) AS forecast_revenue
FROM level, last_month l, (SELECT unnest(range(1, 4)) AS step)
