-- Row count per raw source; an empty source is an error.
SELECT table_name, row_count, CASE WHEN row_count < 1 THEN 'error' ELSE 'pass' END AS status FROM (
    SELECT 'order_headers' AS table_name, count(*) AS row_count FROM order_headers
    UNION ALL SELECT 'order_lines', count(*) FROM order_lines
    UNION ALL SELECT 'customer_accounts', count(*) FROM customer_accounts
    UNION ALL SELECT 'catalog_parts', count(*) FROM catalog_parts
    UNION ALL SELECT 'supply_firms', count(*) FROM supply_firms
    UNION ALL SELECT 'geo_nations', count(*) FROM geo_nations
    UNION ALL SELECT 'geo_regions', count(*) FROM geo_regions)
