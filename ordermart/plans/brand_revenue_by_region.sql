-- Net revenue and quantity by brand, supplier region and ship year.
WITH stg_lineitems AS (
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
),
lineitems_enriched AS (
    SELECT l.order_id, l.line_number, l.part_id, l.supplier_id, l.quantity, l.gross_amount, l.discount_rate,
           l.tax_rate, l.net_amount, l.net_amount_with_tax, l.return_flag, l.line_status, l.ship_date,
           l.commit_date, l.receipt_date, l.days_to_receive, l.days_late, l.ship_mode,
           p.part_name, p.brand, p.part_type, p.retail_price,
           CAST(CASE WHEN l.quantity IS NULL OR l.quantity = 0 THEN 0
                     WHEN l.gross_amount IS NULL THEN NULL
                     ELSE CAST(sign((CAST((l.gross_amount) * 100 AS HUGEINT)) * (CAST((l.quantity) * 100 AS HUGEINT))) * ((2 * abs(CAST((l.gross_amount) * 100 AS HUGEINT)) * 100 + abs(CAST((l.quantity) * 100 AS HUGEINT))) // (2 * abs(CAST((l.quantity) * 100 AS HUGEINT)))) AS DECIMAL(38, 0)) * 0.01 END AS DECIMAL(12, 2)) AS actual_unit_price,
           CAST(CASE WHEN l.quantity IS NULL OR l.quantity = 0 THEN p.retail_price
                     WHEN l.gross_amount IS NULL OR p.retail_price IS NULL THEN NULL
                     ELSE CAST(sign((CAST((p.retail_price) * 100 AS HUGEINT) * CAST((l.quantity) * 100 AS HUGEINT) - CAST((l.gross_amount) * 100 AS HUGEINT) * 100) * (CAST((l.quantity) * 100 AS HUGEINT) * 100)) * ((2 * abs(CAST((p.retail_price) * 100 AS HUGEINT) * CAST((l.quantity) * 100 AS HUGEINT) - CAST((l.gross_amount) * 100 AS HUGEINT) * 100) * 100 + abs(CAST((l.quantity) * 100 AS HUGEINT) * 100)) // (2 * abs(CAST((l.quantity) * 100 AS HUGEINT) * 100))) AS DECIMAL(38, 0)) * 0.01 END
                AS DECIMAL(12, 2)) AS discount_vs_retail,
           s.supplier_name, n.nation_name AS supplier_nation, r.region_name AS supplier_region
    FROM stg_lineitems l
    LEFT JOIN stg_parts p ON l.part_id = p.part_id
    LEFT JOIN stg_suppliers s ON l.supplier_id = s.supplier_id
    LEFT JOIN stg_nations n ON s.nation_id = n.nation_id
    LEFT JOIN stg_regions r ON n.region_id = r.region_id
)
SELECT brand, supplier_region, CAST(year(ship_date) AS INTEGER) AS ship_year, count(*) AS lines,
       CAST(sum(quantity) AS DECIMAL(22, 2)) AS quantity, CAST(sum(net_amount) AS DECIMAL(22, 2)) AS net_revenue,
       count(*) FILTER (WHERE return_flag = 'R') AS returned
FROM lineitems_enriched GROUP BY ALL
