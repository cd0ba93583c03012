-- Exact re-deliveries and conflicting versions per natural key of each raw source.
SELECT 'order_headers' AS table_name,
       (SELECT count(*) FROM order_headers) AS row_count,
       (SELECT count(*) FROM order_headers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT o_orderkey FROM (SELECT DISTINCT * FROM order_headers) GROUP BY o_orderkey HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'order_lines' AS table_name,
       (SELECT count(*) FROM order_lines) AS row_count,
       (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT l_orderkey, l_linenumber FROM (SELECT DISTINCT * FROM order_lines) GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'customer_accounts' AS table_name,
       (SELECT count(*) FROM customer_accounts) AS row_count,
       (SELECT count(*) FROM customer_accounts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_accounts)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT c_custkey FROM (SELECT DISTINCT * FROM customer_accounts) GROUP BY c_custkey HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'catalog_parts' AS table_name,
       (SELECT count(*) FROM catalog_parts) AS row_count,
       (SELECT count(*) FROM catalog_parts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_parts)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT p_partkey FROM (SELECT DISTINCT * FROM catalog_parts) GROUP BY p_partkey HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'supply_firms' AS table_name,
       (SELECT count(*) FROM supply_firms) AS row_count,
       (SELECT count(*) FROM supply_firms) - (SELECT count(*) FROM (SELECT DISTINCT * FROM supply_firms)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT s_suppkey FROM (SELECT DISTINCT * FROM supply_firms) GROUP BY s_suppkey HAVING count(*) > 1)) AS conflicting_keys
