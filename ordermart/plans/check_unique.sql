-- Key values carried by two or more rows of the staged models that must be unique.
WITH stg_orders AS (
    SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderstatus AS order_status,
           o_totalprice AS order_total_price, o_orderdate AS order_date, o_orderpriority AS order_priority,
           o_clerk AS clerk, o_shippriority AS ship_priority, o_comment AS order_comment, loaded_at
    FROM order_headers
),
stg_customers AS (
    SELECT c_custkey AS customer_id, c_name AS customer_name, c_address AS customer_address, c_nationkey AS nation_id,
           c_phone AS phone, c_acctbal AS account_balance, c_mktsegment AS market_segment, c_comment AS customer_comment
    FROM customer_accounts
),
stg_parts AS (
    SELECT p_partkey AS part_id, p_name AS part_name, p_mfgr AS manufacturer, p_brand AS brand, p_type AS part_type,
           p_size AS part_size, p_container AS container_type, p_retailprice AS retail_price, p_comment AS part_comment
    FROM catalog_parts
),
stg_suppliers AS (
    SELECT s_suppkey AS supplier_id, s_name AS supplier_name, s_address AS supplier_address, s_nationkey AS nation_id,
           s_phone AS phone, s_acctbal AS account_balance, s_comment AS supplier_comment
    FROM supply_firms
),
stg_nations AS (
    SELECT n_nationkey AS nation_id, n_name AS nation_name, n_regionkey AS region_id, n_comment AS nation_comment
    FROM geo_nations
),
stg_regions AS (
    SELECT r_regionkey AS region_id, r_name AS region_name, r_comment AS region_comment FROM geo_regions
)
SELECT 'stg_orders' AS model_name, CAST(order_id AS BIGINT) AS key_value, count(*) AS row_count FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'stg_customers', CAST(customer_id AS BIGINT), count(*) FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'stg_parts', CAST(part_id AS BIGINT), count(*) FROM stg_parts WHERE part_id IS NOT NULL GROUP BY part_id HAVING count(*) > 1
UNION ALL SELECT 'stg_suppliers', CAST(supplier_id AS BIGINT), count(*) FROM stg_suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1
UNION ALL SELECT 'stg_nations', CAST(nation_id AS BIGINT), count(*) FROM stg_nations WHERE nation_id IS NOT NULL GROUP BY nation_id HAVING count(*) > 1
UNION ALL SELECT 'stg_regions', CAST(region_id AS BIGINT), count(*) FROM stg_regions WHERE region_id IS NOT NULL GROUP BY region_id HAVING count(*) > 1
