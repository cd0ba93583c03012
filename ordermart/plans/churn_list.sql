-- RFM customers in the At Risk and Lost segments.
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
mart_customers_sums AS (
    SELECT customer_id, customer_name, market_segment, nation_name, region_name, customer_account_balance,
           count(*) AS total_orders,
           sum(order_total_price) AS revenue,
           CAST((sum(order_total_price)) * 100 AS HUGEINT) AS revenue_cents,
           count(order_total_price) AS priced_orders,
           min(order_date) AS first_order_date,
           max(order_date) AS last_order_date,
           sum(line_item_count) AS total_line_items,
           sum(returned_line_count) AS total_returned_lines,
           sum(late_delivery_count) AS total_late_deliveries,
           CAST(sum(return_rate) * 10000 AS HUGEINT) AS rate_units,
           sum(days_to_first_shipment) AS ship_days,
           count(days_to_first_shipment) AS shipped_orders,
           count(*) FILTER (WHERE order_status = 'O') AS open_orders,
           count(*) FILTER (WHERE order_status = 'F') AS fulfilled_orders
    FROM orders_enriched
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
),
mart_customers AS (
    SELECT customer_id, customer_name, market_segment, nation_name, region_name, customer_account_balance,
           total_orders,
           CAST(revenue AS DECIMAL(22, 2)) AS lifetime_revenue,
           CAST(CASE WHEN priced_orders = 0 THEN NULL
                ELSE CAST(sign((revenue_cents) * (priced_orders * 100)) * ((2 * abs(revenue_cents) * 1000000 + abs(priced_orders * 100)) // (2 * abs(priced_orders * 100))) AS DECIMAL(38, 0)) * 0.000001 END AS DECIMAL(38, 6)) AS avg_order_value,
           first_order_date, last_order_date,
           CAST(date_diff('day', first_order_date, last_order_date) AS INTEGER) AS customer_tenure_days,
           CAST(total_line_items AS BIGINT) AS total_line_items,
           CAST(total_returned_lines AS BIGINT) AS total_returned_lines,
           CAST(total_late_deliveries AS BIGINT) AS total_late_deliveries,
           CAST(CAST(sign((rate_units) * (total_orders * 10000)) * ((2 * abs(rate_units) * 10000 + abs(total_orders * 10000)) // (2 * abs(total_orders * 10000))) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(10, 4)) AS avg_return_rate,
           CAST(CASE WHEN shipped_orders = 0 THEN NULL
                ELSE CAST(sign((ship_days) * (shipped_orders)) * ((2 * abs(ship_days) * 10 + abs(shipped_orders)) // (2 * abs(shipped_orders))) AS DECIMAL(38, 0)) * 0.1 END AS DECIMAL(10, 1)) AS avg_days_to_shipment,
           open_orders, fulfilled_orders,
           CASE WHEN revenue >= 1000000 THEN 'Platinum' WHEN revenue >= 500000 THEN 'Gold'
                WHEN revenue >= 100000 THEN 'Silver' ELSE 'Bronze' END AS customer_tier
    FROM mart_customers_sums
),
clock AS (SELECT max(o_orderdate) AS as_of FROM order_headers),
rfm_ranked AS (
    SELECT m.*,
           CAST(date_diff('day', m.last_order_date, clock.as_of) AS INTEGER) AS days_since_last_order,
           percent_rank() OVER (ORDER BY date_diff('day', m.last_order_date, clock.as_of) DESC NULLS FIRST) AS r_pct,
           percent_rank() OVER (ORDER BY m.total_orders ASC NULLS FIRST) AS f_pct,
           percent_rank() OVER (ORDER BY m.lifetime_revenue ASC NULLS FIRST) AS m_pct
    FROM mart_customers m, clock
),
rfm_scored AS (
    SELECT *, CAST(CASE WHEN r_pct <= 0.2 THEN 1 WHEN r_pct <= 0.4 THEN 2 WHEN r_pct <= 0.6 THEN 3 WHEN r_pct <= 0.8 THEN 4 ELSE 5 END AS INTEGER) AS recency_score, CAST(CASE WHEN f_pct <= 0.2 THEN 1 WHEN f_pct <= 0.4 THEN 2 WHEN f_pct <= 0.6 THEN 3 WHEN f_pct <= 0.8 THEN 4 ELSE 5 END AS INTEGER) AS frequency_score, CAST(CASE WHEN m_pct <= 0.2 THEN 1 WHEN m_pct <= 0.4 THEN 2 WHEN m_pct <= 0.6 THEN 3 WHEN m_pct <= 0.8 THEN 4 ELSE 5 END AS INTEGER) AS monetary_score
    FROM rfm_ranked
),
rfm AS (
    SELECT customer_id, customer_name, market_segment, nation_name, region_name, customer_tier, total_orders,
           lifetime_revenue, last_order_date, days_since_last_order, recency_score, frequency_score, monetary_score,
           rfm_score,
           CASE WHEN rfm_score >= 13 THEN 'Champions' WHEN rfm_score >= 10 THEN 'Loyal Customers'
                WHEN rfm_score >= 7 THEN 'Potential Loyalists' WHEN rfm_score >= 5 THEN 'At Risk' ELSE 'Lost' END AS rfm_segment
    FROM (SELECT *, recency_score + frequency_score + monetary_score AS rfm_score FROM rfm_scored)
)
SELECT customer_id, customer_name, rfm_segment, days_since_last_order, total_orders, lifetime_revenue
FROM rfm WHERE rfm_segment IN ('At Risk', 'Lost')
