-- Rows breaking each row-level staging rule, per raw table.
SELECT 'order_headers' AS table_name, 'o_orderkey' AS column_name, 'not_null' AS test_name, count(*) FILTER (WHERE coalesce(o_orderkey IS NULL, false)) AS failing_rows, count(*) AS rows_seen FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'o_custkey' AS column_name, 'not_null' AS test_name, count(*) FILTER (WHERE coalesce(o_custkey IS NULL, false)) AS failing_rows, count(*) AS rows_seen FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'o_orderstatus' AS column_name, 'not_null' AS test_name, count(*) FILTER (WHERE coalesce(o_orderstatus IS NULL, false)) AS failing_rows, count(*) AS rows_seen FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'o_totalprice' AS column_name, 'not_null' AS test_name, count(*) FILTER (WHERE coalesce(o_totalprice IS NULL, false)) AS failing_rows, count(*) AS rows_seen FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'o_orderdate' AS column_name, 'not_null' AS test_name, count(*) FILTER (WHERE coalesce(o_orderdate IS NULL, false)) AS failing_rows, count(*) AS rows_seen FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'o_orderstatus' AS column_name, 'accepted_values' AS test_name, count(*) FILTER (WHERE coalesce(o_orderstatus NOT IN ('O', 'F', 'P'), false)) AS failing_rows, count(*) AS rows_seen FROM order_headers
UNION ALL
SELECT 'order_lines' AS table_name, 'l_orderkey' AS column_name, 'not_null' AS test_name, count(*) FILTER (WHERE coalesce(l_orderkey IS NULL, false)) AS failing_rows, count(*) AS rows_seen FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_linenumber' AS column_name, 'not_null' AS test_name, count(*) FILTER (WHERE coalesce(l_linenumber IS NULL, false)) AS failing_rows, count(*) AS rows_seen FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_extendedprice' AS column_name, 'not_null' AS test_name, count(*) FILTER (WHERE coalesce(l_extendedprice IS NULL, false)) AS failing_rows, count(*) AS rows_seen FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_discount' AS column_name, 'not_null' AS test_name, count(*) FILTER (WHERE coalesce(l_discount IS NULL, false)) AS failing_rows, count(*) AS rows_seen FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_returnflag' AS column_name, 'accepted_values' AS test_name, count(*) FILTER (WHERE coalesce(l_returnflag NOT IN ('R', 'A', 'N'), false)) AS failing_rows, count(*) AS rows_seen FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'l_discount' AS column_name, 'accepted_range' AS test_name, count(*) FILTER (WHERE coalesce(l_discount < 0 OR l_discount > 1, false)) AS failing_rows, count(*) AS rows_seen FROM order_lines
UNION ALL
SELECT 'customer_accounts' AS table_name, 'c_custkey' AS column_name, 'not_null' AS test_name, count(*) FILTER (WHERE coalesce(c_custkey IS NULL, false)) AS failing_rows, count(*) AS rows_seen FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'c_mktsegment' AS column_name, 'not_null' AS test_name, count(*) FILTER (WHERE coalesce(c_mktsegment IS NULL, false)) AS failing_rows, count(*) AS rows_seen FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'c_mktsegment' AS column_name, 'accepted_values' AS test_name, count(*) FILTER (WHERE coalesce(c_mktsegment NOT IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'MACHINERY', 'HOUSEHOLD'), false)) AS failing_rows, count(*) AS rows_seen FROM customer_accounts
