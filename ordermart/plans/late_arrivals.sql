-- Rows loaded more than seven days after their business date, per table and month.
SELECT 'order_headers' AS table_name, CAST(date_trunc('month', o_orderdate) AS DATE) AS business_month, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', o_orderdate, CAST(loaded_at AS DATE)) > 7) AS late_rows,
       CAST(max(date_diff('day', o_orderdate, CAST(loaded_at AS DATE))) AS INTEGER) AS max_lag_days
FROM order_headers GROUP BY 2
UNION ALL
SELECT 'order_lines', CAST(date_trunc('month', l_shipdate) AS DATE), count(*),
       count(*) FILTER (WHERE date_diff('day', l_shipdate, CAST(loaded_at AS DATE)) > 7),
       CAST(max(date_diff('day', l_shipdate, CAST(loaded_at AS DATE))) AS INTEGER)
FROM order_lines GROUP BY 2
